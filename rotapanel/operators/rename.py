"""Codebook renaming: source codes to analysis names, applied to all columns at once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rename_map(codebook_names: DataFrame) -> DataFrame:
    """``(variable_code, variable_name)``: the first row per non-null code, by ``row_no``.

    The name is kept exactly as written (untrimmed, possibly null or equal to another
    code). ``min`` over ``struct(row_no, name)`` picks the first row without a window.
    """
    return (
        codebook_names.where(F.col("variable_code").isNotNull())
        .groupBy("variable_code")
        .agg(F.min(F.struct("row_no", "variable_name")).alias("first"))
        .select("variable_code", F.col("first.variable_name").alias("variable_name"))
    )


def rename_conflicts(codebook_names: DataFrame) -> DataFrame:
    """Names that two or more codes would receive: ``(variable_name, n_codes, codes)``."""
    return (
        rename_map(codebook_names)
        .where(F.col("variable_name").isNotNull())
        .groupBy("variable_name")
        .agg(F.count("*").alias("n_codes"), F.array_sort(F.collect_list("variable_code")).alias("codes"))
        .where(F.col("n_codes") >= 2)
    )


def collect_rename_map(codebook_names: DataFrame) -> dict[str, str]:
    """The rename map on the driver. It has one entry per codebook code, a few hundred at most."""
    return {r["variable_code"]: r["variable_name"] for r in rename_map(codebook_names).collect()}


def apply_rename(df: DataFrame, mapping: Mapping[str, str | None], keep: Sequence[str] = ()) -> DataFrame:
    """Rename every column at once (so ``a->b`` and ``b->c`` give ``b`` and ``c``, never chained).

    Columns without an entry, columns in ``keep`` and entries with a null name keep
    their code. Two columns ending up with one name is an error rather than a silent
    loss of a column.
    """
    names = [c if c in keep or mapping.get(c) is None else mapping[c] for c in df.columns]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"renaming gives several columns the same name: {dupes}")
    return df.toDF(*names)
