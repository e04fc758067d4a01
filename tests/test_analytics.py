"""Test analytics queries on edge cases and check approximations against exact results."""

from datetime import date
from math import ceil, floor
from random import Random

import pytest

from roadledger.analytics import queries, sketches
from roadledger.operators.incidents import get_incidents
from roadledger.periods import DEFAULT_PERIODS, Periods
from roadledger.sources.tables import Tables
from roadledger.specifications import expand_sql, get_specification
from tests.builders import (
    DEAD,
    make_accident_tables,
    make_coordinates,
    make_detail,
    occurrence,
    make_victim,
)
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows, run_sql


@pytest.mark.parametrize("numbers", [2, 200], ids=["few keys", "many keys"])
def test_secondary_accidents_match_all_pairs_reference_sql(spark, source, numbers):
    rng = Random(numbers)
    events = [
        occurrence(
            rng.randrange(numbers),
            day=rng.choice([20240309, 20240310, 20240311]),
            time=f"{rng.choice([0, 1, 2, 3, 4, 21, 22, 23]):02d}000{rng.randrange(2)}",
            km=rng.randrange(12),
        )
        for _ in range(400)
    ]
    source_dir = source(
        occurrences=events,
        details=[make_detail(number) for number in range(1, numbers)],
    )
    result = queries.secondary_accidents(spark, source_dir)
    assert_matches_sql(result, get_specification("secondary_accidents"), source_dir)


def test_hotspot_cells_cluster_diagonally_and_across_axes(spark, source):
    connected_cells = [(0, -2), (-1, -1), (0, 0), (1, 0), (2, -1)]
    cells = [*connected_cells, (5, 5)] * 4 + [(9, x) for x in range(12)]
    rows = [
        occurrence(n, **make_coordinates((y + 0.5) / 100, (x + 0.5) / 100))
        for n, (y, x) in enumerate(cells)
    ]
    assert_same_rows(
        queries.hotspot_clusters(spark, source(**make_accident_tables(rows))),
        [
            *((*cell, 4, -1, -1, 5, 20) for cell in connected_cells),
            (5, 5, 4, 5, 5, 1, 4),
        ],
    )


def test_fatality_free_streaks_at_date_range_boundaries(spark, source):
    fatal_days = {"RX1": [1, 2, 3, 4, 5], "RX2": [3], "RX3": [1, 5]}
    rows = [
        occurrence(1, day=20240100 + day, highway=highway)
        for highway, days in fatal_days.items()
        for day in days
    ]
    rows.append(occurrence(2, day=20240102, highway="RX4"))
    source_dir = source(**make_accident_tables(rows), victims=[make_victim(1, DEAD)])
    assert_same_rows(
        queries.death_free_spells(
            spark, source_dir, Periods.since(2024, date(2024, 1, 5))
        ),
        [
            ("RX1", 5, 0, None, None, 0),
            ("RX2", 1, 2, date(2024, 1, 1), date(2024, 1, 2), 2),
            ("RX3", 2, 3, date(2024, 1, 2), date(2024, 1, 4), 0),
            ("RX4", 0, 5, date(2024, 1, 1), date(2024, 1, 5), 5),
        ],
    )


def test_year_to_date_on_leap_day_ends_prior_year_on_february_28(spark, source):
    days = [20230228, 20230301, 20240229, 20240301]
    source_dir = source(
        **make_accident_tables([occurrence(day, day=day) for day in days])
    )
    result = queries.period_comparison(
        spark, source_dir, Periods.since(2020, date(2024, 2, 29))
    )
    assert_same_rows(result, [("RX100", 1, 1, 0, 0, 0, 0, 0.0)])


def test_approx_distinct_sites_is_accurate_at_every_cube_level(spark, sample_source):
    exact_sql = """
        SELECT cod_concessionaria, year(day), count(*), count(DISTINCT (highway, num_km))
        FROM {incidents}
        WHERE cod_concessionaria IS NOT NULL AND num_km IS NOT NULL
          AND day BETWEEN '2020-01-01' AND '2026-11-16'
        GROUP BY CUBE (1, 2)
    """
    expected = {
        row[:3]: row[3]
        for row in collect_rows(run_sql(expand_sql(exact_sql), sample_source))
    }
    estimates = queries.approx_distinct_sites(spark, sample_source)
    actual = {row[:3]: row[3] for row in collect_rows(estimates)}
    assert actual == pytest.approx(expected, rel=0.03, abs=1)


def test_distinct_estimate_is_unaffected_by_duplicates_and_row_order(spark, source):
    source_dir = source(occurrences=[occurrence(1, km=km) for km in range(30_000)])
    df = Tables(spark, source_dir).occurrences

    def estimate_site_counts(occurrences):
        site_sketches = sketches.build_site_sketches(
            get_incidents(occurrences), DEFAULT_PERIODS
        )
        return set(
            collect_rows(
                sketches.estimate_distinct_sites(site_sketches).select("sites")
            )
        )

    assert estimate_site_counts(df) == estimate_site_counts(df.union(df).repartition(5))


def test_approx_quantiles_are_within_rank_error(spark, sample_source):
    exact_sql = """
        SELECT cod_concessionaria, list(distance_km ORDER BY distance_km)
        FROM {distances_to_post} WHERE cod_concessionaria IS NOT NULL GROUP BY ALL
    """
    errors = dict(collect_rows(run_sql(expand_sql(exact_sql), sample_source)))
    actual = collect_rows(queries.approx_location_error_quantiles(spark, sample_source))
    assert {code: count for code, count, *_ in actual} == {
        c: len(e) for c, e in errors.items()
    }
    for code, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(floor((quantile - 0.005) * count), 1)
            max_rank = min(ceil((quantile + 0.005) * count), count)
            assert (
                errors[code][min_rank - 1] - 1e-9
                <= estimate
                <= errors[code][max_rank - 1] + 1e-9
            )


def test_finds_frequent_phrases_in_high_cardinality_column(spark, source):
    phrases = [
        *(f"raro {n}" for n in range(47_110)),
        *["Seco ", "\tseco"] * 1000,
        *["ÓLEO"] * 500,
    ]
    phrases += [*["LAMA"] * 390, None, " ", "não informado"]
    Random(8).shuffle(phrases)
    source_dir = source(
        details=[make_detail(1, desc_pavimento=phrase) for phrase in phrases]
    )
    actual = collect_rows(queries.approx_frequent_phrases(spark, source_dir))
    assert {(column, total) for column, _, _, total in actual} == {
        ("desc_pavimento", 50_000)
    }
    phrase_counts = {phrase: count for _, phrase, count, _ in actual}
    assert phrase_counts == pytest.approx({"SECO": 2000, "ÓLEO": 500}, abs=50)


def test_critical_stretches_merge_sites_with_twice_mean_count_within_two_km(
    spark, source
):
    # 18 accidents across 9 sites give a mean of 2.
    counts = {10: 4, 11: 1, 12: 4, 15: 4, **dict.fromkeys(range(20, 25), 1)}
    kms = [km for km, count in counts.items() for _ in range(count)]
    source_dir = source(
        **make_accident_tables(
            [occurrence(number, km=km) for number, km in enumerate(kms)]
        )
    )
    assert_same_rows(
        queries.critical_stretches(spark, source_dir),
        [("RX100", 10, 12, 2, 9), ("RX100", 15, 15, 1, 4)],
    )


def test_anomalous_day_score_threshold_is_inclusive(spark, source):
    # 24 accidents eight weeks earlier give an expected count of 3. A count of 8 scores
    # (8 - 3) / 2 = 2.5, exactly the threshold, while 7 falls below it.
    days = (
        [(code, 20191106) for code in (1, 2)] * 24
        + [(1, 20200101)] * 8
        + [(2, 20200101)] * 7
    )
    rows = [
        occurrence(number, code, day=day) for number, (code, day) in enumerate(days)
    ]
    result = queries.unusual_days(spark, source(**make_accident_tables(rows)))
    assert_same_rows(result, [(1, date(2020, 1, 1), 8, 3.0, 2.5)])


def test_leading_causes_stop_at_exactly_80_percent_cumulative_share(spark, source):
    causes = [15, 120, 120, 111, 999, 0, None]
    source_dir = source(
        occurrences=[occurrence(number) for number in range(len(causes))],
        details=[
            make_detail(number, cod_causa_provavel=cause)
            for number, cause in enumerate(causes)
        ],
    )
    assert_same_rows(
        queries.leading_causes(spark, source_dir),
        [(1, 1, "OBRAS", 3, 0.6), (1, 2, "999", 1, 0.8)],
    )


def test_risky_condition_support_and_lift_thresholds_are_inclusive(spark, source):
    # Half of these 200 accidents are harmful. The thresholds are 1% support and a lift of 1.2.
    counts_by_condition = {
        "A": (3, 5),
        "B": (2, 2),
        "C": (1, 1),
        "D": (10, 17),
        None: (84, 175),
    }
    cases = [
        (name, n < num_harmful)
        for name, (num_harmful, total) in counts_by_condition.items()
        for n in range(total)
    ]
    source_dir = source(
        occurrences=[occurrence(number) for number in range(len(cases))],
        details=[
            make_detail(number, desc_pavimento=name)
            for number, (name, _) in enumerate(cases)
        ],
        victims=[
            make_victim(number, DEAD)
            for number, (_, is_harmful) in enumerate(cases)
            if is_harmful
        ],
    )
    assert_same_rows(
        queries.risky_condition_sets(spark, source_dir),
        [("pavimento=A", 1, 5, 3, 1.2), ("pavimento=B", 1, 2, 2, 2.0)],
    )
