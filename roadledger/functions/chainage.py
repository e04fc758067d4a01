"""Highway chainage (km positions) and the labels and join keys derived from it."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    lpad,
    regexp_extract,
    substring,
    when,
)


def km_part(part: Column) -> Column:
    """Return a whole km or its complement, defaulting null to 0."""
    return coalesce(part, lit(0))


def written_km(km: Column, complement: Column) -> Column:
    """Parse ``<km>.<complement>`` as a double.

    The complement is not zero-padded, so 12 with 5, 50 or 500 is 12.5. Null if it is negative.
    """
    text = concat_ws(
        ".", km_part(km).cast("string"), km_part(complement).cast("string")
    )
    return when(km_part(complement) >= 0, text.cast("double"))


def metre_km(km: Column, metres: Column) -> Column:
    """Add an offset in metres to a km: 12 with 50 is 12.05. Null if the offset is negative."""
    return when(
        km_part(metres) >= 0, (km_part(km).cast("long") * 1000 + km_part(metres)) / 1000
    )


def road_km_label(highway: Column, km: Column) -> Column:
    """Format a highway and a whole km as a label, e.g. ``RX100 KM 12``."""
    return concat(highway, lit(" KM "), km_part(km).cast("string"))


def accident_length_key(operator: Column, highway: Column) -> Column:
    """Build the join key from an accident to its road length, e.g. ``07_RX100``.

    The prefix is the second and third characters of ``operator``. These hold the lot number in an
    operator label, such as ``L07-NAME``, but not in an operator code.
    """
    return concat(substring(operator.cast("string"), 2, 2), lit("_"), highway)


def network_length_key(lot: Column, highway: Column) -> Column:
    """Build a road length's join key: the lot zero-padded to at least two digits, then the highway."""
    digits = lot.cast("string")
    padded = lpad(digits, greatest(length(digits), lit(2)), "0")
    return concat(padded, lit("_"), highway)


def lot_number(operator_label: Column) -> Column:
    """Extract the lot number from an operator label, e.g. 7 from ``L07-NAME``; null if absent."""
    return regexp_extract(operator_label, r"\AL([0-9]+)", 1).try_cast("int")
