import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from roadledger.llm.sharding import assign_shards, stored_size, write_shards
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    make_df,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)


def test_square_grid_is_partitioned_into_quadrants(spark):
    grid = spark.range(64).selectExpr("id AS doc_id", "id % 8 AS x", "id div 8 AS y")
    sharded = assign_shards(grid, ["x", "y"], lit(10), target_bytes=160)
    assert all(
        shard == 2 * (x // 4) + y // 4 for _, x, y, shard, _ in collect_rows(sharded)
    )


def test_splits_at_size_weighted_median(spark):
    df = spark.range(10).selectExpr("id AS doc_id", "if(id = 0, 700, 100) AS size")
    sharded = assign_shards(df, ["doc_id"], col("size"), shards=2)
    assert {doc_id for doc_id, _, shard, _ in collect_rows(sharded) if shard == 0} == {
        0,
        1,
    }


def test_shards_are_balanced_despite_ties_nulls_and_skew(spark):
    rng = random.Random(0)
    rows = [(7, "x" * 50, "en", "hot", 50)] * 1000 + [
        (None, None, None, None, None)
    ] * 20
    for doc_id in range(2000):
        text = "é" * rng.randrange(60)
        rows.append((doc_id, text, rng.choice(["en", "de", None]), "hot", len(text)))
    docs = add_conflicting_columns(make_df(spark, rows)).withColumn(
        "shard", lit("replaced")
    )
    sharded = assign_shards(
        docs, ["lang", "source", "n_chars"], stored_size(), shards=7
    )
    sharded = check_and_drop_conflicting_columns(sharded)
    assert_same_rows([row[:5] for row in sharded], rows)
    sizes, slots = defaultdict(int), defaultdict(list)
    for _, text, *_, shard, slot in sharded:
        sizes[shard] += len((text or "").encode()) + 16
        slots[shard].append(slot)
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) < 1.02 * min(
        sizes.values()
    )
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )


def test_shard_assignment_is_independent_of_input_partitioning(spark):
    x_expr = "element_at(array(double(id), double('nan'), double('inf'), null), int(id % 4 + 1)) AS x"
    df = spark.range(300).selectExpr("id AS doc_id", x_expr)
    single_partition, multi_partition = (
        assign_shards(df.repartition(n), ["x"], lit(None), shards=3) for n in (1, 5)
    )
    assert_same_rows(
        single_partition.drop("x"), collect_rows(multi_partition.drop("x"))
    )


def test_written_shards_contain_all_documents_in_slot_order(spark, tmp_path):
    rows = [(doc_id, "x" * 84, "en") for doc_id in range(40)]
    write_shards(
        make_df(spark, rows), str(tmp_path / "shards"), ["lang"], target_bytes=2000
    )
    tables = [
        pq.ParquetFile(path).read()
        for path in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert [table["slot"].to_pylist() for table in tables] == [list(range(20))] * 2
    assert_same_rows([row[:3] for table in tables for row in collect_rows(table)], rows)


def test_requires_either_shard_count_or_target_bytes(spark):
    with pytest.raises(ValueError):
        assign_shards(make_df(spark, []), ["text"], stored_size())
