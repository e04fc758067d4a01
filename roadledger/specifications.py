"""Reference implementations of each query in plain DuckDB SQL.

The statements are the ``sql/NAME.sql`` files in each package. They favour readability over speed,
and the tests compare the Spark jobs against them. In a file, ``{other}`` expands to ``other.sql``
as a subquery, and calls such as ``@clean(column)`` expand to the macros below.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}

_WHITESPACE_PATTERN = r"[\s\x0b\x1c-\x1f\x85\pZ]+"
_TIME_PATTERN = "'^(2[0-3]|[01][0-9]|[0-9])([0-5][0-9]|[0-9])([0-5][0-9]|[0-9])$'"
_DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

# Shared SQL macros, where # is the argument placeholder.
_SQL_MACROS = {
    "strip": f"regexp_replace(#, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')",
    "label": f"upper(replace(regexp_replace(#, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g'), 'ß', 'ss'))",
    "clean": "(CASE WHEN # <> '' THEN @label(#) ELSE 'NÃO INFORMADO' END)",
    "says_something": "(@strip(#) NOT IN ('', 'NÃO INFORMADO'))",
    # Parquet statistics exclude NaN, and DuckDB would evaluate isnan from those statistics.
    "nan_to_null": "if(#::VARCHAR LIKE '%nan', NULL, #)",
    "number": f"""(CASE WHEN regexp_full_match(@strip(#), {_DECIMAL_PATTERN})
        AND isfinite(try_cast(@strip(#) AS DOUBLE)) THEN try_cast(@strip(#) AS DOUBLE) END)""",
    "day": """(CASE WHEN # BETWEEN 10000000 AND 99999999
        THEN try(make_date(# // 10000, # // 100 % 100, # % 100)) END)""",
    "time": f"""(CASE WHEN regexp_matches(@strip(#), {_TIME_PATTERN})
        THEN lpad(regexp_extract(@strip(#), {_TIME_PATTERN}, 1), 2, '0')
            || ':' || lpad(regexp_extract(@strip(#), {_TIME_PATTERN}, 2), 2, '0')
            || ':' || lpad(regexp_extract(@strip(#), {_TIME_PATTERN}, 3), 2, '0') END)""",
}


def expand_sql(statement: str) -> str:
    """Recursively expand the macros and SQL file references in ``statement``."""

    def expand_subquery(match: re.Match) -> str:
        return f"(\n{get_specification(match[1])}\n)"

    def expand_macro(match: re.Match) -> str:
        return expand_sql(_SQL_MACROS[match[1]].replace("#", match[2]))

    statement = re.sub(r"@(\w+)\(([\w.]+)\)", expand_macro, statement)
    return re.sub(r"\{([a-z_]+)\}", expand_subquery, statement)


def has_specification(name: str) -> bool:
    """Return whether a reference SQL file exists for ``name``."""
    return name in _SQL_FILES


def get_specification(name: str) -> str:
    """Return the reference SQL for ``name``, expanded to depend only on the source tables."""
    return expand_sql(_SQL_FILES[name].read_text(encoding="utf-8").strip())
