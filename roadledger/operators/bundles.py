"""Pack many short string columns into one to reduce shuffle size.

Each column of a shuffled row carries an offset, a length and padding, which compress poorly.
With dozens of short labels, this overhead makes up half of the shuffle or spill bytes.
"""

from collections import Counter
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    find_in_set,
    get,
    is_valid_utf8,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    unhex,
    when,
    zip_with,
)

from roadledger.functions.text import NOT_REPORTED
from roadledger.operators.evaluation import compute_once
from roadledger.schemas import STRING

# A packed column is named after its source columns, e.g. ``texts:rodovia+sentido``.
_PACKED_COLUMN_PREFIX = "texts:"
_MARKS = _SEPARATOR, _NULL, _UNREPORTED, _IN_HEX = "\x01", "\x02", "\x03", "\x04"

# Single-character dictionary codes for a column's frequent labels, ordered by byte length.
_DICTIONARY_CODES = [chr(code_point) for code_point in range(2, 256)]
_TOKEN_PATTERN = f"{_SEPARATOR}[^{_SEPARATOR}]*+{_SEPARATOR}|[^{_SEPARATOR}]"
# Sampling limits for building dictionaries: number of rows and maximum bytes per packed value.
_EXAMPLES, _EXAMPLE_BYTES = 4_000, 4_000


def pack_string_columns(df: DataFrame) -> DataFrame:
    """Pack all string columns into one. Their names must not contain special characters.

    Packing is lossless, and two packed values are equal exactly if their inputs are null-safe equal.
    """
    string_cols = [field.name for field in df.schema if field.dataType == STRING]
    if len(string_cols) < 2:
        return df
    values = col("_texts")
    delimited = col("_joined")
    undelimited = col("_bare")
    # Hex-encode rows that contain a reserved marker character or invalid UTF-8.
    is_safe = is_valid_utf8(delimited) & ~reduce(or_, map(undelimited.contains, _MARKS))
    hex_values = transform(values, lambda value: concat(lit(_IN_HEX), F.hex(value)))
    compacted = replace(delimited, lit(NOT_REPORTED), lit(_UNREPORTED))
    packed = when(is_safe, compacted).otherwise(_join_packed_values(hex_values))
    return (
        df.withColumn("_texts", array(*string_cols))
        .withColumns(
            {"_joined": _join_packed_values(values), "_bare": concat_ws("", values)}
        )
        .select(
            *df.drop(*string_cols).columns,
            packed.alias(_PACKED_COLUMN_PREFIX + "+".join(string_cols)),
        )
    )


def unpack_string_columns(df: DataFrame) -> DataFrame:
    """Unpack each packed column into its original string columns, which are placed last."""
    packed_cols = [
        name for name in df.columns if name.startswith(_PACKED_COLUMN_PREFIX)
    ]
    if not packed_cols:
        return df
    arrays_df = df.withColumns(
        {packed_col: _unpack_values(col(packed_col)) for packed_col in packed_cols}
    )
    select_exprs = (
        f"get(`{packed_col}`, {index}) AS `{name}`"
        for packed_col in packed_cols
        for index, name in enumerate(
            packed_col.removeprefix(_PACKED_COLUMN_PREFIX).split("+")
        )
    )
    return (
        compute_once(arrays_df, *packed_cols)
        .selectExpr("*", *select_exprs)
        .drop(*packed_cols)
    )


def repartition_packed(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Repartition by ``partition_cols``, dictionary-encoding the packed column for the shuffle.

    Dictionaries are built eagerly from the first rows, so ``df`` should be materialised. They only
    affect shuffle size: values not in a dictionary are sent verbatim, and all are restored exactly.
    """
    packed_col = next(
        (name for name in df.columns if name.startswith(_PACKED_COLUMN_PREFIX)), None
    )
    if packed_col is None or not (
        dictionaries := _build_label_dictionaries(df, packed_col)
    ):
        return df.repartition(*partition_cols)
    label_arrays = array(*map(_array_literal, dictionaries))
    label_sets = lit([*map(",".join, dictionaries)])
    codes = _array_literal(_DICTIONARY_CODES)
    separator = lit(_SEPARATOR)

    def encode(part: Column, dictionary: Column) -> Column:
        code = get(codes, find_in_set(part, dictionary) - 1)
        return coalesce(code, concat(separator, part, separator))

    def decode(token: Column, dictionary: Column) -> Column:
        label = get(dictionary, F.ascii(token) - ord(_DICTIONARY_CODES[0]))
        return coalesce(label, replace(token, separator))

    encoded = array_join(
        zip_with(split(packed_col, _SEPARATOR), label_sets, encode), ""
    )
    tokens = regexp_extract_all(packed_col, lit(_TOKEN_PATTERN), 0)
    shuffled_df = df.withColumn(packed_col, encoded).repartition(*partition_cols)
    return shuffled_df.withColumn(
        packed_col, _join_packed_values(zip_with(tokens, label_arrays, decode))
    )


def _build_label_dictionaries(df: DataFrame, packed_col: str) -> list[list[str]]:
    """Return each source column's repeated values in the first rows, most frequent first.

    Values containing a comma are excluded because ``find_in_set`` cannot look them up.
    """
    sample_df = df.select(
        when(octet_length(packed_col) <= _EXAMPLE_BYTES, col(packed_col))
    )
    parts = (
        packed.split(_SEPARATOR) for (packed,) in sample_df.take(_EXAMPLES) if packed
    )
    counts = (
        Counter(column).most_common(len(_DICTIONARY_CODES)) for column in zip(*parts)
    )
    return [
        [part for part, count in column if count > 1 and "," not in part]
        for column in counts
    ]


def _array_literal(parts: Sequence[str]) -> Column:
    """Build an array from one delimited literal, as thousands of literals slow down planning."""
    return split(lit(_SEPARATOR.join(parts)), _SEPARATOR)


def _join_packed_values(values: Column) -> Column:
    return array_join(values, _SEPARATOR, _NULL)


def _unpack_values(packed: Column) -> Column:
    """Unpack a value into an array. ``transform`` has no codegen, so it runs only where needed."""
    parts = split(replace(packed, lit(_UNREPORTED), lit(NOT_REPORTED)), _SEPARATOR)
    needs_decoding = packed.contains(_NULL) | packed.startswith(_IN_HEX)
    return when(needs_decoding, transform(parts, _decode_value)).otherwise(parts)


def _decode_value(part: Column) -> Column:
    hex_decoded = unhex(substr(part, lit(2))).cast(STRING)
    return when(part.startswith(_IN_HEX), hex_decoded).when(part != _NULL, part)
