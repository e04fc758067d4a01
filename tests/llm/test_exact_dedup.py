from hashlib import sha256

import duckdb

from roadledger.llm import queries
from roadledger.llm.exact_dedup import (
    find_duplicate_groups,
    drop_exact_duplicates,
    find_heavy_hitters,
)
from roadledger.specifications import get_specification
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    make_df,
    make_edge_case_rows,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

SKEWED_ROWS = [
    *[(7, "a third of all rows")] * 300,
    *((doc_id, "frequent") for doc_id in range(100)),
    *((doc_id, f"rare {doc_id // 2}") for doc_id in range(500)),
    *make_edge_case_rows(),
]


def run_reference_sql(documents):
    with duckdb.connect() as connection:
        connection.register("documents", documents)
        return connection.sql(get_specification("exact_copies")).fetchall()


def test_duplicate_groups_match_reference_sql_on_skewed_data(spark):
    docs = make_df(spark, SKEWED_ROWS)
    assert_same_rows(
        find_duplicate_groups(docs, heavy_share=0.05), run_reference_sql(docs.toArrow())
    )


def test_query_matches_reference_sql_without_python_udfs(spark, sample_source):
    result = queries.exact_copies(spark, sample_source)
    documents = spark.read.parquet(f"{sample_source}/documents.parquet").toArrow()
    assert_same_rows(result, run_reference_sql(documents))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_heavy_hitters_are_bounded_and_include_all_frequent_values(spark):
    heavy_hitters = {
        value
        for (value,) in collect_rows(
            find_heavy_hitters(make_df(spark, SKEWED_ROWS), "text", 0.1)
        )
    }
    assert {"a third of all rows", "frequent"} <= heavy_hitters and len(
        heavy_hitters
    ) <= 10


def test_keeps_one_complete_row_per_distinct_text(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (None, "a"),
        (3, "A"),
        (4, None),
        (5, ""),
        (None, "b"),
    ]
    result = drop_exact_duplicates(
        add_conflicting_columns(make_df(spark, rows)), heavy_share=0.3
    )
    assert_same_rows(
        check_and_drop_conflicting_columns(result),
        [(2, "a"), (3, "A"), (5, ""), (None, "b")],
    )


def test_null_text_is_treated_as_empty_string(spark):
    result = find_duplicate_groups(make_df(spark, [(1, None)]))
    assert collect_rows(result) == [(1, 1, 1, True, sha256(b"").hexdigest())]
