"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

from collections import Counter
from collections.abc import Iterable
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, source_dir: str) -> pa.Table:
    """Run ``query`` in DuckDB with the tables in ``source_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(query))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as a list of plain tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows and duplicate counts match in any order, within floating-point tolerance."""
    actual_counts = Counter(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_counts = Counter(expected)
    extra = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    assert len(extra) == len(
        missing
    ), f"unexpected: {extra[:3]}, missing: {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(result: DataFrame, query: str, source_dir: str) -> None:
    """Assert that ``result`` matches the column names, types and rows returned by ``query``."""
    actual = result.toArrow()
    expected = run_sql(query, source_dir)
    assert actual.schema.names == expected.schema.names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def components_of(edges: Iterable[tuple]) -> list[set]:
    """Return the connected components of the graph defined by ``edges``."""
    components: list[set] = []
    for edge in edges:
        overlapping = [nodes for nodes in components if not nodes.isdisjoint(edge)]
        components = [
            *(nodes for nodes in components if nodes not in overlapping),
            set(edge).union(*overlapping),
        ]
    return components
