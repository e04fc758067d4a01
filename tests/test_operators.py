"""Tests for the general-purpose operators against brute-force reference implementations."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col

from roadledger import schemas
from roadledger.operators import joins, ordered
from roadledger.operators.components import connected_components
from roadledger.operators.lookups import DuplicateLookupEntry, Lookups, Recoding
from roadledger.session import overridden
from tests.builders import LABELS, make_df, label
from tests.comparison import assert_same_rows, components_of

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


class TestLookups:
    @pytest.fixture(autouse=True, params=[2**20, 0], ids=["small", "large"])
    def broadcast_limit(self, request, monkeypatch):
        monkeypatch.setattr(
            "roadledger.operators.sizing.BROADCAST_LIMIT", request.param
        )

    def test_detects_label_collisions_per_lookup(self, spark):
        lookups = Lookups(
            make_df(spark, schemas.LOOKUPS, [*LABELS, label("digits", 1, "-2")])
        )
        names = ["concessionaire", "cause", "digits", "absent"]
        assert list(map(lookups.keeps_codes_apart, names)) == [True, False, False, True]

    def test_recode_replaces_exact_matches_once(self, spark):
        entries = [*LABELS, label("weather", 'a"\\\n', "odd")]
        lookups = Lookups(make_df(spark, schemas.LOOKUPS, entries))
        expected = [
            ("GAROA", "CHUVA", "CHUVA", "GAROA"),
            ("IGNORADO", " NÃO INFORMADO", " NÃO INFORMADO", "IGNORADO"),
            ('a"\\\n', "odd", "odd", 'a"\\\n'),
            ("sol", "sol", None, "sol"),
            ("BOM", "BOM", None, "BOM"),
            (None, None, None, None),
        ]
        input_df = make_df(spark, "typed string", [row[:1] for row in expected])
        recodings = {
            "kept": Recoding("weather", col("typed")),
            "strict": Recoding("weather", col("typed"), keep_miss=False),
            "unlisted": Recoding("no such lookup", col("typed")),
        }
        assert_same_rows(lookups.recode(input_df, recodings), expected)

    def test_rejects_duplicate_lookup_keys(self, spark):
        lookup_df = make_df(
            spark, schemas.LOOKUPS, [*LABELS, label("weather", "SOL", "ÓTIMA")]
        )
        with pytest.raises(DuplicateLookupEntry, match="'weather' lists 'SOL'"):
            Lookups(lookup_df)


def test_interval_join_finds_every_containing_interval(spark):
    rng = Random(1)
    km_values = [
        -1e18,
        -4.0,
        0.0,
        3.999,
        4.0,
        8.0,
        12.5,
        999.9,
        1000.0,
        1e18,
        float("inf"),
        None,
    ]
    points = [(road, km) for road in ("A", "B", None) for km in km_values]
    intervals = [(rng.choice("AAC"), *rng.choices(km_values, k=2)) for _ in range(60)]
    expected = []
    for road, km in points:
        matching_intervals = [
            (start, end)
            for highway, start, end in intervals
            if highway == road and None not in (km, start, end) and start <= km <= end
        ]
        expected += [
            (road, km, *bounds) for bounds in matching_intervals or [(None, None)]
        ]

    joined_df = joins.join_intervals(
        make_df(spark, "road string, km double", points),
        make_df(spark, "highway string, start double, end double", intervals),
        highway="road",
        km="km",
        bounds=("start", "end"),
        how="left",
    )
    assert_same_rows(joined_df, expected)


def test_finds_non_null_neighbours_across_blocks(spark):
    rng = Random(2)
    rows = [
        (max(0, rng.randrange(-70, 30)), sort_key, rng.choice([sort_key, *[None] * 40]))
        for sort_key in range(600)
    ]
    groups = defaultdict(list)
    for group, sort_key, value in rows:
        groups[group].append((sort_key, value))
    expected = [
        (
            group,
            sort_key,
            position + 1,
            next(
                (
                    value
                    for _, value in reversed(members[:position])
                    if value is not None
                ),
                None,
            ),
            next(
                (value for _, value in members[position + 1 :] if value is not None),
                None,
            ),
        )
        for group, members in groups.items()
        for position, (sort_key, _) in enumerate(members)
    ]

    with overridden(spark, NO_COALESCE_CONF):
        input_df = make_df(spark, "g int, place int, v int", rows)
        blocks_df = ordered.assign_range_blocks(input_df, ["g", "place"])
    assert blocks_df.filter("g = 0").select("block").distinct().count() > 3
    neighbours_df = ordered.add_position_and_neighbours(
        blocks_df,
        ["g"],
        ["place"],
        previous={"before": col("v")},
        following={"after": col("v")},
    )
    assert_same_rows(
        neighbours_df.select("g", "place", "position", "before", "after"), expected
    )


@pytest.mark.parametrize(("kind", "name"), [("long", int), ("string", "nó {}".format)])
def test_connected_components_handles_chains_and_stars_across_partitions(
    spark, kind, name
):
    rng = Random(3)
    nodes = [name(number) for number in rng.sample(range(-500, 500), 400)]
    chain_nodes = nodes[:150]
    star_nodes = nodes[150:300]
    other_nodes = nodes[300:]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((star_nodes[0], node) for node in star_nodes),
        *(tuple(rng.choices(other_nodes, k=2)) for _ in range(50)),
    ]
    conf = {**NO_COALESCE_CONF, "spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    with overridden(spark, conf):
        result_df = connected_components(
            make_df(spark, f"a {kind}, b {kind}", edges * 2), chunk_edges=20
        )
    components = [component for component in components_of(edges) if len(component) > 1]
    expected = [
        (node, min(component)) for component in components for node in component
    ]
    assert_same_rows(result_df, expected)
