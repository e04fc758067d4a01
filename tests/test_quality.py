"""Tests that compare optimised data quality audits with brute-force reference results."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from roadledger.quality import queries, records
from roadledger.session import overridden
from roadledger.sources.tables import SchemaMismatch, Tables
from roadledger.specifications import get_specification
from tests.builders import (
    make_accident_tables,
    make_coordinates,
    make_detail,
    label,
    make_marker,
    occurrence,
    make_vehicle,
)
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    components_of,
    collect_rows,
)


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for left_char in left:
        previous_costs, costs = costs, [costs[0] + 1]
        for index, right_char in enumerate(right):
            substitution = previous_costs[index] + (left_char != right_char)
            costs.append(
                min(costs[-1] + 1, previous_costs[index + 1] + 1, substitution)
            )
    return costs[-1]


def words(seed: int, count: int, lengths: range) -> list[str]:
    """Generate random words of 1-, 2- and 4-byte characters; the small alphabet makes near matches common."""
    rng = Random(seed)
    return ["".join(rng.choices("AÇ𝐁", k=rng.choice(lengths))) for _ in range(count)]


def test_label_suggestions_match_brute_force_search(spark, source):
    known_spellings = sorted({*words(1, 50, range(1, 12)), ""})
    word_counts = Counter(words(2, 500, range(1, 14)))
    source_dir = source(
        vehicles=[make_vehicle(1, word.lower()) for word in word_counts.elements()],
        labels=[
            *(label("vehicle", word, f"<{word}>") for word in known_spellings),
            label("class", "AAAAA", "OF ANOTHER LOOKUP"),
        ],
    )
    expected = []
    for word, count in word_counts.items():
        distance, closest = min(
            (edit_distance(word, candidate), candidate) for candidate in known_spellings
        )
        if 0 < distance <= 2 and 2 * distance < len(word):
            expected.append(("vehicle", word, closest, f"<{closest}>", distance, count))
    assert len(expected) > 100
    assert_same_rows(queries.suggest_label_mappings(spark, source_dir), expected)


def test_spellings_one_edit_apart_are_grouped_transitively(spark, source):
    long_near_duplicates = ["Z" * 900, "Z" * 450 + "Y" + "Z" * 450]
    word_counts = Counter(
        [*words(3, 260, range(5, 9)), "1:ABCDE", "11:ABCD", *long_near_duplicates]
    )
    names = [
        *(f" {word.lower()}" for word in word_counts.elements()),
        None,
        " ",
        "não informado",
    ]
    edges = [
        pair
        for pair in combinations([word for word in word_counts if len(word) >= 6], 2)
        if abs(len(pair[0]) - len(pair[1])) <= 1 and edit_distance(*pair) == 1
    ]
    groups = components_of([*edges, *zip(word_counts, word_counts)])
    assert max(map(len, groups)) > 5
    assert_same_rows(
        queries.municipality_spelling_groups(
            spark,
            source(occurrences=[occurrence(1, nome_municipio=name) for name in names]),
        ),
        [
            (
                word,
                word_counts[word],
                min(group, key=lambda member: (-word_counts[member], member)),
                len(group),
            )
            for group in groups
            for word in group
        ],
    )


def test_snaps_to_nearest_post_including_at_antimeridian_and_pole(spark, source):
    rng = Random(4)

    def generate_point():
        inland = (-22.5, -47, 0.03)
        antimeridian = (0, 180, 0.03)
        pole = (89.97, 0, 180)
        latitude, longitude, spread = rng.choice([inland, antimeridian, pole])
        unwrapped_longitude = longitude + rng.uniform(-spread, spread)
        return (
            latitude + rng.uniform(-0.03, 0.03),
            (unwrapped_longitude + 180) % 360 - 180,
        )

    posts = [make_marker(km, *generate_point()) for km in range(60)]
    source_dir = source(
        markers=[*posts, *({**post, "rodovia": "RX050"} for post in posts[:20])],
        occurrences=[
            occurrence(number, km=None, **make_coordinates(*generate_point()))
            for number in range(600)
        ],
    )
    snapped_df = queries.snap_to_nearest_post(spark, source_dir)
    assert_matches_sql(
        snapped_df, get_specification("snap_to_nearest_post"), source_dir
    )
    assert 100 < snapped_df.dropna().count() < 600


def test_duplicate_reports_are_grouped_across_time_buckets_and_midnight(spark, source):
    rng = Random(5)

    def make_report(number):
        day, minute = divmod(22 * 60 + rng.randrange(240), 24 * 60)
        time = f"{minute // 60:02d}{minute % 60:02d}0{rng.randrange(2)}"
        code = rng.choice([1, 2])
        return occurrence(
            number, code, day=20240309 + day, time=time, km=rng.randrange(8)
        )

    source_dir = source(
        **make_accident_tables(
            [make_report(rng.randrange(-200, 1200)) for _ in range(300)]
        )
    )
    groups_df = queries.duplicate_report_groups(spark, source_dir)
    assert_matches_sql(
        groups_df, get_specification("duplicate_report_groups"), source_dir
    )
    assert groups_df.agg(F.max("group_size")).first()[0] > 5


def test_missing_numbers_are_found_across_partition_boundaries(spark, source):
    numbers = [*Random(6).sample(range(-300, 600), 600), *range(700, 1000), 9 * 10**17]
    source_dir = source(
        occurrences=[occurrence(number) for number in numbers],
        details=[make_detail(number) for number in range(-350, 2000, 3)],
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        gaps_df = queries.missing_occurrence_numbers(spark, source_dir)
        assert_matches_sql(
            gaps_df, get_specification("missing_occurrence_numbers"), source_dir
        )


def test_large_stratum_is_sampled_from_multiple_blocks(spark, source):
    source_dir = source(
        **make_accident_tables([occurrence(number) for number in range(5001)])
    )
    sample_df = queries.audit_sample(spark, source_dir)
    assert_matches_sql(sample_df, get_specification("audit_sample"), source_dir)
    assert sample_df.agg(F.count("*"), F.sum("weight")).first() == (
        101,
        pytest.approx(5001),
    )


def test_quarantine_splits_rows_losslessly_and_validates_schema(
    spark, awkward_source, tmp_path
):
    occurrences_df = Tables(spark, awkward_source).occurrences
    valid_df, quarantined_df = records.quarantine(occurrences_df, str(tmp_path))
    assert not valid_df.isEmpty() and not quarantined_df.isEmpty()
    assert_same_rows(
        valid_df.union(quarantined_df.drop("reasons")), collect_rows(occurrences_df)
    )

    wrong_type_df = occurrences_df.withColumn("num_km", col("num_km").cast("string"))
    with pytest.raises(SchemaMismatch, match="num_km should be int but is string"):
        records.quarantine(wrong_type_df, str(tmp_path))


def test_very_long_names_one_edit_apart_are_grouped(spark, source):
    name = "".join(Random(0).choices("ABÇ", k=100_000))
    names = [name, name, name[:60_000] + name[60_001:], f"X{name}X"]
    source_dir = source(
        occurrences=[occurrence(1, nome_municipio=name) for name in names]
    )
    groups_df = queries.municipality_spelling_groups(spark, source_dir)
    assert_same_rows(
        groups_df.select(length("spelling"), length("canonical"), "group_size"),
        [(100_000, 100_000, 2), (99_999, 100_000, 2), (100_002, 100_002, 1)],
    )
