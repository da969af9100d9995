"""Declared types for raw release text: strict typed load, quarantine report, token profile."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rotapanel.functions.casting import nullify_sql, quoted, sql_string, strict_cast_sql, valid_text_sql
from rotapanel.functions.nulls import is_null_token
from rotapanel.spec import DECLARED_TYPES, NULL_TOKENS, WAVE


def declared_type(code: str, types: Mapping[str, T.DataType] = DECLARED_TYPES) -> T.DataType:
    """The code's declared type; unlisted codes (identifiers, free text) stay strings."""
    return types.get(code, T.StringType())


def type_release_table(
    raw: DataFrame,
    role: str,
    types: Mapping[str, T.DataType] = DECLARED_TYPES,
    tokens: Sequence[str] = NULL_TOKENS,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Null tokens to null, then every column to its declared type; ``carried`` columns stay as they are.

    Two projections: the first replaces tokens, the second casts, so the token
    test runs once per cell. A value that is neither a token nor parseable fails
    the job when the column is evaluated (the cast is lazy, so a column pruned from
    a plan is not checked).
    """
    codes = [c for c in raw.columns if c != WAVE and c not in carried]
    nulled = raw.selectExpr(WAVE, *carried, *[f"{nullify_sql(quoted(c), tokens)} AS {quoted(c)}" for c in codes])
    return nulled.selectExpr(
        WAVE,
        *carried,
        *[f"{strict_cast_sql(quoted(c), declared_type(c, types), f'{role}.{c}')} AS {quoted(c)}" for c in codes],
    )


def cast_failures(
    tables: Mapping[str, DataFrame],
    types: Mapping[str, T.DataType] = DECLARED_TYPES,
    tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """``(wave, role, column_code, value, n)`` for each distinct raw value that would stop a strict load.

    Each row builds an array holding only its failing cells, which is exploded and
    counted; valid cells never leave the scan's codegen stage, and the aggregate is
    partial (map-side), so a value repeated in a third of the rows is still one
    small group after the shuffle.
    """
    token_list = ", ".join(sql_string(t) for t in tokens)
    parts = []
    for role, raw in tables.items():
        typed_codes = [c for c in raw.columns if c != WAVE and not isinstance(declared_type(c, types), T.StringType)]
        if not typed_codes:
            continue
        cells = ", ".join(
            f"CASE WHEN {quoted(c)} IS NOT NULL AND NOT {quoted(c)} IN ({token_list}) "
            f"AND NOT {valid_text_sql(quoted(c), declared_type(c, types))} "
            f"THEN named_struct('column_code', {sql_string(c)}, 'value', {quoted(c)}) END"
            for c in typed_codes
        )
        failing = F.expr(f"filter(array({cells}), x -> x IS NOT NULL)")
        parts.append(
            raw.select(F.col(WAVE), F.lit(role).alias("role"), F.explode(failing).alias("cell")).select(
                WAVE, "role", "cell.column_code", "cell.value"
            )
        )
    if not parts:
        raise ValueError("no typed columns to check")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy(WAVE, "role", "column_code", "value").agg(F.count("*").alias("n"))


def null_token_profile(
    tables: Mapping[str, DataFrame], layouts: DataFrame, tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """For each file header entry ``(wave, role, column_code)``: rows of that file and token cells.

    One pass per role table: a single ``groupBy(wave)`` computes the row count and
    the token count of every column (partial aggregation, so a big wave is no
    bottleneck), the wide per-wave result is unpivoted and matched to the headers.
    """
    parts = []
    for role, raw in tables.items():
        codes = [c for c in raw.columns if c != WAVE]
        counted = raw.groupBy(WAVE).agg(
            F.count("*").alias("n_rows"),
            *[F.count_if(is_null_token(F.col(c), tokens)).alias(c) for c in codes],
        )
        parts.append(
            counted.unpivot([WAVE, "n_rows"], codes, "column_code", "n_null").withColumn("role", F.lit(role))
        )
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    entries = layouts.select(WAVE, "role", "column_code").distinct()
    per_file = counts.select(WAVE, "role", "n_rows").distinct()
    return (
        entries.join(per_file, [WAVE, "role"], "left")
        .join(counts.drop("n_rows"), [WAVE, "role", "column_code"], "left")
        .select(
            WAVE,
            "role",
            "column_code",
            F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce(F.col("n_null"), F.lit(0)).cast("bigint").alias("n_null"),
        )
    )
