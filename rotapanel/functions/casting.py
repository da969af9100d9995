"""Typed parsing of raw release text.

A strict load must stop on any value that is not a null token yet does not parse
as its column's declared type, and the quarantine report must list exactly those
values. Both use the same validity test, so "the load succeeds" and "the report
is empty" are the same statement.

The expressions are produced as Spark SQL text: a release table has a hundred or
more typed columns, and one parsed expression per column keeps plan building
cheap, while Catalyst compiles the result into the same generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rotapanel.spec import NULL_TOKENS

# Integer text: optional sign and ASCII digits, nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Floating text: decimal with a dot, optionally with an exponent.
FLOAT_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType)


def sql_string(text: str) -> str:
    """A Spark SQL string literal for ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quoted(name: str) -> str:
    """A column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def nullify_sql(col_sql: str, tokens: Sequence[str] = NULL_TOKENS) -> str:
    """SQL: the text, or null when it is exactly one of ``tokens``."""
    return f"CASE WHEN {col_sql} IN ({', '.join(sql_string(t) for t in tokens)}) THEN NULL ELSE {col_sql} END"


def _shape_sql(col_sql: str, dtype: T.DataType) -> str:
    if isinstance(dtype, _INTEGRAL):
        return f"{col_sql} RLIKE {sql_string(INTEGER_TEXT)}"
    if isinstance(dtype, _FRACTIONAL):
        return f"{col_sql} RLIKE {sql_string(FLOAT_TEXT)}"
    return "TRUE"


def valid_text_sql(col_sql: str, dtype: T.DataType) -> str:
    """SQL: true when non-null text parses as ``dtype`` (range included), null for null text."""
    if isinstance(dtype, T.StringType):
        return f"({col_sql} IS NOT NULL OR NULL)"
    typed = f"try_cast({col_sql} AS {dtype.simpleString()})"
    return f"CASE WHEN {col_sql} IS NULL THEN NULL ELSE ({_shape_sql(col_sql, dtype)} AND {typed} IS NOT NULL) END"


def strict_cast_sql(col_sql: str, dtype: T.DataType, where: str) -> str:
    """SQL: cast non-token text to ``dtype``; a value that does not parse fails the job.

    Independent of the session's ANSI setting: the shape test is explicit, an
    out-of-range value is caught by ``try_cast`` giving null, and ``raise_error``
    fails the task (and so the job) on the first offending cell. The shape test and
    the cast each run once per cell.
    """
    if isinstance(dtype, T.StringType):
        return col_sql
    t = dtype.simpleString()
    fail = f"CAST(raise_error(concat({sql_string(f'cannot parse {where} as {t}: ')}, {col_sql})) AS {t})"
    return (
        f"CASE WHEN {col_sql} IS NULL THEN CAST(NULL AS {t}) "
        f"WHEN {_shape_sql(col_sql, dtype)} THEN coalesce(try_cast({col_sql} AS {t}), {fail}) "
        f"ELSE {fail} END"
    )


def is_valid_text(name: str, dtype: T.DataType) -> Column:
    """Column: true when the named text column parses as ``dtype``; null for null text."""
    return F.expr(valid_text_sql(quoted(name), dtype))


def strict_cast(name: str, dtype: T.DataType, where: str) -> Column:
    """Column: the named text column cast to ``dtype``, failing the job on a bad value."""
    return F.expr(strict_cast_sql(quoted(name), dtype, where))


def lenient_integer(text: Column) -> Column:
    """Any decimal number text as its integer part (``'2021.0'`` gives 2021); anything else null."""
    number = F.when(F.trim(text).rlike(FLOAT_TEXT), text.try_cast("double"))
    finite = number.isNotNull() & ~F.isnan(number) & (F.abs(number) < F.lit(2.0**31))
    return F.when(finite, number.cast("int"))
