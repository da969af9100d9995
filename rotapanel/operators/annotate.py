"""Codebook annotations: one label entry per variable, value-label maps, per-column JSON metadata.

The label sheet is a table of a few hundred rows, so entries are built with
ordinary aggregates and the per-column annotations (one per panel column) are
collected to attach them to the schema as field metadata.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rotapanel.functions.text import clean_text, codebook_json, value_label_entries

METADATA_KEY = "codebook"


def label_entries(codebook_labels: DataFrame) -> DataFrame:
    """One entry per cleaned variable name: the row with the largest ``row_no`` wins whole.

    Columns: ``variable_name, source_code, label, topic, value_labels, first_row``
    (``first_row`` is the smallest ``row_no`` of the name, which orders the code lookup).
    """
    cleaned = codebook_labels.select(
        "row_no",
        clean_text(F.col("variable_name")).alias("variable_name"),
        clean_text(F.col("variable_code")).alias("source_code"),
        clean_text(F.col("label_en")).alias("label"),
        clean_text(F.col("topic")).alias("topic"),
        clean_text(F.col("value_labels")).alias("value_labels"),
    ).where(F.col("variable_name").isNotNull())
    return cleaned.groupBy("variable_name").agg(
        F.max(F.struct("row_no", "source_code", "label", "topic", "value_labels")).alias("w"),
        F.min("row_no").alias("first_row"),
    ).select("variable_name", "w.source_code", "w.label", "w.topic", "w.value_labels", "first_row")


def value_label_maps(codebook_labels: DataFrame) -> DataFrame:
    """``(variable_name, code, label)`` for each pair of each entry's parsed value labels."""
    entries = label_entries(codebook_labels)
    return entries.select("variable_name", F.explode(value_label_entries(F.col("value_labels"))).alias("p")).select(
        "variable_name", "p.code", "p.label"
    )


def code_lookup(entries: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """``(source_code, variable_name, *carry)``: walking entries in order of each name's first row, later wins."""
    last = Window.partitionBy("source_code").orderBy(F.col("first_row").desc())
    return (
        entries.where(F.col("source_code").isNotNull())
        .withColumn("_r", F.row_number().over(last))
        .where(F.col("_r") == 1)
        .select("source_code", "variable_name", *carry)
    )


def column_codebook(spark: SparkSession, columns: Sequence[str], codebook_labels: DataFrame) -> DataFrame:
    """``(column, codebook)``: the JSON annotation of each panel column that has one.

    A column takes the entry named exactly as itself (even when that entry's
    annotation is empty), else the entry that the code lookup gives for its name
    (columns left in source codes).
    """
    entries = label_entries(codebook_labels).withColumn(
        "codebook",
        codebook_json(F.col("label"), F.col("topic"), F.col("source_code"), F.map_from_entries(value_label_entries(F.col("value_labels")))),
    )
    cols = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column string, position int")
    by_name = entries.select(F.col("variable_name").alias("column"), F.col("codebook").alias("_by_name"), F.lit(True).alias("_has"))
    by_code = code_lookup(entries, ["codebook"]).select(F.col("source_code").alias("column"), F.col("codebook").alias("_by_code"))
    return (
        cols.join(by_name, "column", "left")
        .join(by_code, "column", "left")
        .select("column", "position", F.when(F.col("_has"), F.col("_by_name")).otherwise(F.col("_by_code")).alias("codebook"))
        .where(F.col("codebook").isNotNull())
    )


def annotate(df: DataFrame, annotations: dict[str, str], key: str = METADATA_KEY) -> DataFrame:
    """Attach each column's JSON annotation as field metadata under ``key`` (last step: casts drop metadata)."""
    return df.select(
        *[
            F.col(f"`{c}`").alias(c, metadata={key: json.loads(annotations[c])}) if c in annotations else F.col(f"`{c}`")
            for c in df.columns
        ]
    )


def schema_annotations(df: DataFrame, key: str = METADATA_KEY) -> list[tuple[str, str]]:
    """``(column, json)`` for each field of ``df`` carrying metadata under ``key``."""
    out = []
    for field in df.schema.fields:
        if key in field.metadata:
            out.append((field.name, json.dumps(field.metadata[key], ensure_ascii=False, separators=(",", ":"))))
    return out


def codebook_coverage(spark: SparkSession, columns: Sequence[str], codebook_labels: DataFrame) -> DataFrame:
    """Panel columns with no annotation, and label entries that no column takes."""
    annotated = column_codebook(spark, columns, codebook_labels)
    cols = spark.createDataFrame([(c,) for c in columns], "column string")
    unlabelled = cols.join(annotated, "column", "left_anti").select(
        F.lit("unlabelled_column").alias("kind"), F.col("column").alias("name")
    )
    entries = label_entries(codebook_labels)
    taken_by_name = entries.join(cols.withColumnRenamed("column", "variable_name"), "variable_name", "left_semi").select("variable_name")
    # Columns without an entry of their own name fall back to the code lookup.
    unnamed = cols.join(entries.select(F.col("variable_name").alias("column")), "column", "left_anti")
    taken_by_code = (
        code_lookup(entries)
        .join(unnamed.withColumnRenamed("column", "source_code"), "source_code", "left_semi")
        .select("variable_name")
    )
    taken = taken_by_name.unionByName(taken_by_code)
    unused = entries.select("variable_name").join(taken, "variable_name", "left_anti").select(
        F.lit("unused_entry").alias("kind"), F.col("variable_name").alias("name")
    )
    return unlabelled.unionByName(unused)
