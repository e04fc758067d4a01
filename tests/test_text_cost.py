"""Tests that text cleaning and unpacking use codegen and that their optimisations preserve results."""

import re
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, upper

from roadledger.functions.text import NOT_REPORTED, WHITESPACE, normalise_label, strip
from roadledger.operators.bundles import pack_string_columns, unpack_string_columns
from roadledger.operators.standardise import clean_columns
from roadledger.plans import queries
from roadledger.storage import materialise
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_rows


def test_normalise_label_matches_upper_and_strip_on_edge_cases(spark):
    # Synthetic test data: control characters and invalid UTF-8 bytes.
    malformed = [b"\x00", b"\x7f", b"\xc3", b"\xc3 ", b"\xe2\x80", b"\xa0", b"\xf0a"]
    affixes = [
        *(text.encode() for text in ["", "a", "!", "~", "à", "ß", "😀", *WHITESPACE]),
        *malformed,
    ]
    values = [None, *map(b"".join, product(affixes, [b"", b"x y"], affixes))]
    raw_df = make_df(spark, "raw binary", [(value,) for value in values])
    text = col("raw").cast("string")
    for df in (raw_df, materialise(raw_df, "labels")):
        expected = collect_rows(df.select("raw", F.hex(strip(upper(text)))))
        assert_same_rows(df.select("raw", F.hex(normalise_label(text))), expected)


def test_columns_are_cleaned_in_place_without_higher_order_functions(spark, capsys):
    rows = [(None, 1, " a\t"), (None, 1, " a\t"), ("", None, "\xa0")]
    input_df = materialise(
        make_df(spark, "one string, number int, other string", rows), "texts"
    )
    cleaned_df = clean_columns(input_df, ["one", "other"])
    assert_same_rows(
        cleaned_df, [(NOT_REPORTED, 1, "A")] * 2 + [(NOT_REPORTED, None, "")]
    )
    assert clean_columns(input_df.limit(0), ["one"]).isEmpty()
    cleaned_df.explain()
    assert "lambdafunction" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "query",
    [queries.standardise_text, queries.harmonise_labels, queries.curate_corrected],
)
def test_text_cleaning_codegen_stays_under_jit_method_size_limit(
    spark, awkward_source, capsys, query
):
    df = query(spark, awkward_source)
    df.collect()
    df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000


def test_multiple_packed_columns_are_unpacked_in_one_generate_node(spark, capsys):
    # The control characters are synthetic test data.
    pairs = list(product([None, "", "a", NOT_REPORTED, "\x02", "\x04"], repeat=2))
    rows = [(number, *pair) for number, pair in enumerate(pairs)]
    input_df = materialise(
        make_df(spark, "number int, a string, b string", rows), "texts"
    )
    joined_df = pack_string_columns(input_df).join(
        pack_string_columns(input_df.toDF("number", "c", "d")), "number"
    )
    unpacked_df = unpack_string_columns(joined_df)
    unpacked_df.explain()
    assert capsys.readouterr().out.count("Generate ") == 1
    assert unpacked_df.columns == ["number", "a", "b", "c", "d"]
    assert_same_rows(unpacked_df, [(*row, *row[1:]) for row in rows])
