"""Text cleaning and lenient number parsing as Spark column expressions.

Spark's ANSI casts raise on bad text and its lenient double cast accepts forms such as ``1d``
or ``inf``.  Delivered case data is dirty, so every parse here first checks the text's shape
with a regular expression and only then casts, giving null for anything else.

Operators over dozens of columns build their expressions as SQL text (the ``*_sql`` helpers)
and hand them to Spark in one call per column: the expression is parsed and analysed inside
the JVM, which keeps plan construction fast however many columns a table has.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign, fraction and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A decimal number without exponent; its integer part is the whole-number reading.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?$"
# White space removed around values, as Python's str.strip removes it for ASCII text.
WHITESPACE = " \t\n\r\x0b\x0c"


def ident(name: str) -> str:
    """Quote a column name for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def lit_sql(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def in_list_sql(values: Iterable[str]) -> str:
    return "(" + ", ".join(lit_sql(v) for v in values) + ")"


def strip_ws_sql(x: str) -> str:
    return f"trim(BOTH {lit_sql(WHITESPACE)} FROM {x})"


def parse_double_sql(x: str) -> str:
    s = strip_ws_sql(x)
    return f"CASE WHEN {s} RLIKE {lit_sql(NUMBER_PATTERN)} THEN try_cast({s} AS DOUBLE) END"


def parse_whole_sql(x: str) -> str:
    s = strip_ws_sql(x)
    return (f"CASE WHEN {s} RLIKE {lit_sql(DECIMAL_PATTERN)} THEN "
            f"try_cast(regexp_extract({s}, '^([+-]?[0-9]+)', 1) AS BIGINT) END")


def whole_number_sql(x: str) -> str:
    s = strip_ws_sql(x)
    d = f"try_cast({s} AS DOUBLE)"
    return (f"CASE WHEN {s} RLIKE {lit_sql(NUMBER_PATTERN)} AND {d} = floor({d}) "
            f"THEN try_cast({d} AS BIGINT) END")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding white space of every kind (Spark's ``trim`` only removes spaces)."""
    if isinstance(c, str):
        return F.expr(strip_ws_sql(ident(c)))
    return F.trim(c, F.lit(WHITESPACE))


def is_marker(c: str | Column, markers: Iterable[str], *, case: str = "lower",
              strip: str = "spaces") -> Column:
    """True when the value, trimmed and case-folded, is one of ``markers``."""
    x = col_of(c)
    x = F.trim(x) if strip == "spaces" else strip_ws(x)
    x = F.lower(x) if case == "lower" else F.upper(x)
    return x.isin(list(markers))


def null_markers(c: str | Column, markers: Iterable[str], *, case: str = "lower",
                 strip: str = "spaces") -> Column:
    """Null the value when it is a no-data marker; otherwise keep it unchanged."""
    x = col_of(c)
    return F.when(is_marker(x, markers, case=case, strip=strip), F.lit(None)).otherwise(x)


def parse_double(c: str | Column) -> Column:
    """Read text as a double when it is a plain decimal number (white space around allowed)."""
    if isinstance(c, str):
        return F.expr(parse_double_sql(ident(c)))
    x = strip_ws(c)
    return F.when(x.rlike(NUMBER_PATTERN), x.try_cast("double"))


def parse_whole(c: str | Column) -> Column:
    """Read text as a 64-bit whole number; a decimal keeps its integer part ('25.7' -> 25)."""
    if isinstance(c, str):
        return F.expr(parse_whole_sql(ident(c)))
    x = strip_ws(c)
    int_part = F.regexp_extract(x, r"^([+-]?[0-9]+)", 1)
    return F.when(x.rlike(DECIMAL_PATTERN), int_part.try_cast("bigint"))


def whole_number(c: str | Column) -> Column:
    """Read text as a whole number only when its numeric value is whole ('2018.0' -> 2018)."""
    if isinstance(c, str):
        return F.expr(whole_number_sql(ident(c)))
    d = parse_double(c)
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def flag_yes(c: str, yes: str = "1") -> Column:
    """1 when the stripped text equals ``yes``, else 0 (nulls included)."""
    return F.expr(f"coalesce(CAST({strip_ws_sql(ident(c))} = {lit_sql(yes)} AS INT), 0)")
