"""Release CSV files: one headered text file per wave and role, separator set per wave.

Every file carries its own header, and header order and column sets differ between
waves. A multi-file CSV scan takes the first file's header and then matches the
other files by position, which silently swaps columns; so each file is scanned on
its own and the scans are unioned by column name. Each scan is lazy; Spark only
reads the header line when the scan is defined.

Lines may be damaged. One with fewer fields than its header lacks its last values,
which are null. One with more cannot be assigned to columns; by default it stops the
job, and :func:`read_release_lines` keeps it with its full text instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Full text of a line whose number of fields differs from its header's; null for others.
LINE = "damaged_line"
#: Whether such a line has more fields than its header.
OVERLONG = "overlong"


def count_fields(line: Column, separator: str) -> Column:
    """Number of fields in a line; separators inside quoted fields do not count."""
    sep = re.escape(separator)
    bare = F.regexp_replace(line, f'(^|{sep})"(?:[^"]++|"")*+"', "$1")
    return F.length(bare) - F.length(F.replace(bare, F.lit(separator), F.lit(""))) + 1


def read_release_file(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """All fields as text, exactly as written (no trimming, no null conversion), with ``damaged_line`` and ``overlong``.

    An empty field is an empty text; a field that a line lacks is null, as are all
    fields of an overlong line.
    """
    options = {
        "header": True, "sep": separator, "quote": '"', "escape": '"', "multiLine": False, "enforceSchema": True,
        "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    }
    header = spark.read.options(inferSchema=False, **options).csv(path).columns
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*header, LINE]])
    lines = spark.read.options(mode="PERMISSIVE", columnNameOfCorruptRecord=LINE, columnPruning=False, **options).schema(schema).csv(path)
    lines = lines.withColumn(OVERLONG, F.coalesce(count_fields(F.col(LINE), separator) > len(header), F.lit(False)))
    whole = F.when(F.col(LINE).isNull(), F.lit(""))
    return lines.select(*[F.when(~F.col(OVERLONG), F.coalesce(F.col(f"`{c}`"), whole)).alias(c) for c in header], LINE, OVERLONG)


def read_release_lines(
    spark: SparkSession, files: Iterable[tuple[str, str, str, str]]
) -> tuple[dict[str, DataFrame], dict[tuple[str, str], int]]:
    """Read ``(wave, role, path, separator)`` files into one raw text table per role, damaged lines marked.

    Returns the tables (each with a ``wave`` column, columns aligned by header name;
    a column missing from a file is null for that file's rows) and the number of
    header fields of each ``(wave, role)`` file.
    """
    per_role: dict[str, list[DataFrame]] = {}
    n_columns: dict[tuple[str, str], int] = {}
    for wave, role, path, separator in files:
        df = read_release_file(spark, path, separator)
        n_columns[(wave, role)] = len(df.columns) - 2
        per_role.setdefault(role, []).append(df.withColumn("wave", F.lit(wave)))
    tables = {
        role: reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
        for role, frames in per_role.items()
    }
    return tables, n_columns


def without_overlong(lines: DataFrame) -> DataFrame:
    """The lines' columns alone; an overlong line stops the job."""
    message = F.concat(F.lit("line with more fields than its header: "), F.col(LINE))
    return lines.where(F.when(F.col(OVERLONG), F.raise_error(message).cast("boolean")).otherwise(True)).drop(LINE, OVERLONG)


def read_release_files(
    spark: SparkSession, files: Iterable[tuple[str, str, str, str]]
) -> tuple[dict[str, DataFrame], dict[tuple[str, str], int]]:
    """As :func:`read_release_lines`, without the marks; a line with more fields than its header stops the job."""
    tables, n_columns = read_release_lines(spark, files)
    return {role: without_overlong(lines) for role, lines in tables.items()}, n_columns
