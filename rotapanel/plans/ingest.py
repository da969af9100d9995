"""Ingest: release CSV files to typed tables, one per role, written once as Parquet.

Writing the typed tables is what makes the strict load strict: every declared
cast is evaluated for every cell, and the first unparseable value fails the job.
Later steps then read columnar, typed data instead of re-parsing text.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rotapanel.operators.typing import type_release_table
from rotapanel.sources.csv_release import LINE, OVERLONG, read_release_files, read_release_lines
from rotapanel.spec import DECLARED_TYPES, NULL_TOKENS, WAVE


def ingest_release_files(
    spark: SparkSession,
    files: Iterable[tuple[str, str, str, str]],
    staging: str,
    types: Mapping[str, T.DataType] = DECLARED_TYPES,
    tokens: Sequence[str] = NULL_TOKENS,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Read ``(wave, role, path, separator)`` files, type them, write them under ``staging``.

    Returns the typed tables (read back from ``staging/<role>``, partitioned by
    wave) and a ``(wave, role, n_rows, n_columns)`` count per file.
    """
    raw, n_columns = read_release_files(spark, files)
    typed: dict[str, DataFrame] = {}
    for role, df in raw.items():
        path = f"{staging.rstrip('/')}/{role}"
        type_release_table(df, role, types, tokens).write.mode("errorifexists").partitionBy(WAVE).parquet(path)
        schema = type_release_table(df, role, types, tokens).schema
        typed[role] = spark.read.schema(schema).parquet(path)
    header = spark.createDataFrame(
        [(w, r, n) for (w, r), n in n_columns.items()], "wave string, role string, n_columns int"
    )
    counts = None
    for role, df in typed.items():
        c = df.groupBy(WAVE).agg(F.count("*").alias("n_rows")).withColumn("role", F.lit(role))
        counts = c if counts is None else counts.unionByName(c)
    summary = header.join(counts, [WAVE, "role"], "left").select(
        WAVE, "role", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"), "n_columns"
    )
    return typed, summary


def salvage_release_files(
    spark: SparkSession,
    files: Iterable[tuple[str, str, str, str]],
    staging: str,
    types: Mapping[str, T.DataType] = DECLARED_TYPES,
    tokens: Sequence[str] = NULL_TOKENS,
) -> tuple[dict[str, DataFrame], dict[str, DataFrame], DataFrame]:
    """Load ``(wave, role, path, separator)`` files that contain damaged lines.

    Lines with fewer fields than their header are loaded, the missing fields as nulls.
    Lines with more are set aside with their wave and full text. Everything is written
    in one pass over each file, under ``staging/<role>``. Returns, per role, the typed
    table of loaded lines and ``(wave, damaged_line)`` of those set aside, and a report
    with a row for each file: ``wave, role, n_lines, n_short, n_long, n_loaded, n_null``,
    the last being the empty cells of loaded lines over the file's own columns.
    """
    lines, n_columns = read_release_lines(spark, files)
    loaded: dict[str, DataFrame] = {}
    aside: dict[str, DataFrame] = {}
    header = spark.createDataFrame([(w, r, n) for (w, r), n in n_columns.items()], "wave string, role string, n_columns int")
    counts = []
    for role, df in lines.items():
        path = f"{staging.rstrip('/')}/{role}"
        typed = type_release_table(df, role, types, tokens, carried=(LINE, OVERLONG))
        typed.write.mode("errorifexists").partitionBy(WAVE).parquet(path)
        staged = spark.read.schema(typed.schema).parquet(path)
        loaded[role] = staged.where(~F.col(OVERLONG)).drop(LINE, OVERLONG)
        aside[role] = staged.where(OVERLONG).select(WAVE, LINE)
        cells = [c for c in staged.columns if c not in (WAVE, LINE, OVERLONG)]
        filled = reduce(Column.__add__, [F.col(c).isNotNull().cast("int") for c in cells])
        counts.append(
            staged.groupBy(WAVE).agg(
                F.count("*").alias("n_lines"),
                F.count_if(F.col(LINE).isNotNull() & ~F.col(OVERLONG)).alias("n_short"),
                F.count_if(OVERLONG).alias("n_long"),
                F.sum(F.when(~F.col(OVERLONG), filled)).alias("_filled"),
            ).withColumn("role", F.lit(role))
        )
    found = header.join(reduce(DataFrame.unionByName, counts), [WAVE, "role"], "left").fillna(0)
    n_loaded = F.col("n_lines") - F.col("n_long")
    report = found.select(
        WAVE, "role", "n_lines", "n_short", "n_long", n_loaded.alias("n_loaded"), (n_loaded * F.col("n_columns") - F.col("_filled")).alias("n_null")
    )
    return loaded, aside, report
