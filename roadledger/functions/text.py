"""Cleaning and normalisation of manually entered text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, nanvl, replace, substring, when

NOT_REPORTED = "NÃO INFORMADO"

# Unicode whitespace and the four ASCII separators. Spark's default trim removes only U+0020.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_VISIBLE_ASCII = string.ascii_letters + string.digits + string.punctuation

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE))


def _has_visible_ends(text: Column) -> Column:
    """Return true only if both ends are visible ASCII. This check is far cheaper than ``strip``."""
    last_byte = substring(text.cast("binary"), -1, 1).cast("string")
    return text.between("!", "~") & lit(_VISIBLE_ASCII).contains(last_byte)


def normalise_label(text: Column) -> Column:
    """Uppercase and strip ``text``, preserving accents and inner spaces."""
    upper = F.upper(text)
    return when(_has_visible_ends(text), upper).otherwise(strip(upper))


def clean(text: Column) -> Column:
    """Normalise ``text`` for publication, replacing null or empty values with ``NOT_REPORTED``.

    Whitespace-only input is not empty, so it becomes an empty string rather than ``NOT_REPORTED``.
    """
    return when(is_informative(text), normalise_label(text)).otherwise(NOT_REPORTED)


def is_absent(raw: Column) -> Column:
    """Check whether a raw value is null or exactly ``NOT_REPORTED``, and so may be imputed."""
    return raw.isNull() | (raw == NOT_REPORTED)


def is_informative(stripped: Column) -> Column:
    """Check that stripped text is neither empty nor ``NOT_REPORTED``; null for null input."""
    return ~stripped.isin("", NOT_REPORTED)


def remove_spaces(text: Column) -> Column:
    """Remove all ASCII spaces: ``RX 100`` becomes ``RX100``."""
    return replace(text, lit(" "), lit(""))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, because Spark orders NaN above every number."""
    return nanvl(value, lit(None).cast("double"))


def to_number(text: Column) -> Column:
    """Parse ``text`` as a finite double; null if invalid.

    A plain cast would also accept ``NaN``, ``Infinity``, ``1d`` and hexadecimal notation.
    """
    stripped = strip(text)
    value = stripped.try_cast("double")
    return when(stripped.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def lighting_label(is_lit: Column) -> Column:
    """Map the lighting flag to the published label for yes, no or "not reported"."""
    return when(is_lit, "SIM").when(~is_lit, "NÃO").otherwise(NOT_REPORTED)
