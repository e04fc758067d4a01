"""Test packing string columns into a single column for shuffles."""

from itertools import product

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from roadledger.operators.bundles import (
    pack_string_columns,
    repartition_packed,
    unpack_string_columns,
)
from tests.comparison import assert_same_rows, collect_rows


def test_pack_unpack_round_trips_without_collisions(spark):
    # Synthetic edge cases: control characters and invalid UTF-8 bytes.
    edge_cases = [
        b"\x01",
        b"a\x01b",
        b"\x02",
        b"\x03",
        b"\x0461",
        b"\xc3",
        b"\xa3",
        b"\x00",
    ]
    values = [
        None,
        b"",
        b"a",
        b"b",
        "NÃO INFORMADO".encode(),
        " NÃO INFORMADO!".encode(),
        *edge_cases,
    ]
    pairs = list(product(values, repeat=2))
    binary_df = spark.createDataFrame(pairs * 2, "one binary, other binary")
    packed_df = pack_string_columns(
        binary_df.select([col(name).cast("string") for name in binary_df.columns])
    )
    assert len(packed_df.columns) == 1
    unpacked_df = unpack_string_columns(packed_df.distinct()).select(
        F.hex("one"), F.hex("other")
    )
    expected_hex = [
        tuple(None if value is None else value.hex().upper() for value in pair)
        for pair in pairs
    ]
    assert_same_rows(unpacked_df, expected_hex)


def test_repartition_preserves_common_rare_and_unseen_values(spark):
    # Synthetic edge cases: control characters and invalid UTF-8 bytes.
    edge_cases = [
        None,
        b"",
        b",",
        b"a,b",
        b"a",
        b"\n",
        b"\x01",
        b"\x05",
        b"\xc3",
        "😀".encode(),
    ]
    rows = [
        (
            n,
            edge_cases[n % len(edge_cases)],
            b"%d" % (n % 301),
            b"%d" % n if n < 4_500 else edge_cases[n % 7],
        )
        for n in range(5_000)
    ]
    rows[0] = (0, b"long" * 2_000, b"", None)
    binary_df = spark.createDataFrame(
        rows, "number int, few binary, many binary, unique binary"
    )
    string_df = binary_df.withColumns(
        {name: col(name).cast("string") for name in binary_df.columns[1:]}
    )
    packed_df = pack_string_columns(string_df)
    assert_same_rows(repartition_packed(packed_df, ["number"]), collect_rows(packed_df))
    assert repartition_packed(packed_df.limit(0), ["number"]).isEmpty()
