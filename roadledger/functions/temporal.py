"""Date and time expressions for control-room formats. All are independent of time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    dayofmonth,
    explode,
    expr,
    floor,
    last_day,
    length,
    lit,
    lpad,
    make_date,
    regexp_replace,
    sequence,
    when,
)

from roadledger.functions.text import strip

# Hour, minute and second of one or two digits each; two digits are tried first.
_TIME_PATTERN = r"\A(2[0-3]|[01][0-9]|[0-9])([0-5][0-9]|[0-9])([0-5][0-9]|[0-9])\z"


def source_year(number: Column) -> Column:
    """Extract the year from a ``yyyyMMdd`` number without validating the date."""
    return floor(number / 10000).cast("int")


def calendar_day(number: Column) -> Column:
    """Parse a ``yyyyMMdd`` number as a date; null unless it is a valid eight-digit date."""
    year = source_year(number)
    month = floor(number / 100).cast("int") % 100
    day = number % 100
    days_in_month = dayofmonth(last_day(make_date(year, month, lit(1))))
    parsed_date = when(day.between(1, days_in_month), make_date(year, month, day))
    return when(
        number.between(10_000_000, 99_999_999) & month.between(1, 12), parsed_date
    )


def _format_time_digits(digits: Column) -> Column:
    return when(
        digits.rlike(_TIME_PATTERN), regexp_replace(digits, _TIME_PATTERN, "$1:$2:$3")
    )


def time_of_day(text: Column, pad: bool = False) -> Column:
    """Format ``HHmmss`` text as ``HH:mm:ss``; null if invalid.

    Some operators drop leading zeros, which makes ``13005`` ambiguous. By default it is parsed from
    the left, as 13:00:05. With ``pad`` it is first zero-padded to six digits, giving 01:30:05.
    """
    digits = strip(text)
    if pad:
        digits = when(length(digits).between(1, 6), lpad(digits, 6, "0"))
    return regexp_replace(_format_time_digits(digits), r"\b[0-9]\b", "0$0")


def moment(number: Column, time_text: Column) -> Column:
    """Combine a raw date and time into a ``timestamp_ntz``; null if either is invalid."""
    date_text = calendar_day(number).cast("string")
    return concat(date_text, lit(" "), _format_time_digits(strip(time_text))).cast(
        "timestamp_ntz"
    )


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to seconds since the Unix epoch, ignoring daylight saving."""
    return (timestamp - lit("1970-01-01").cast("timestamp_ntz")).cast("long")


def explode_days(start: date, end: date) -> Column:
    """Generate one row per day from ``start`` to ``end`` inclusive; none if ``end`` is earlier."""
    days = sequence(lit(start), lit(max(start, end)))
    return explode(F.filter(days, lambda day: day <= end))


def explode_months(start: date, end: date) -> Column:
    """Generate the first day of each month, from the month of ``start`` through that of ``end``."""
    first_month = start.replace(day=1)
    months = sequence(
        lit(first_month), lit(max(first_month, end)), expr("INTERVAL 1 MONTH")
    )
    return explode(F.filter(months, lambda month: month <= end))
