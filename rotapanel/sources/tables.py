"""Raw release tables stored as Parquet: one row per line of a wave's file, all text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rotapanel.spec import ROLE_TABLES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``; filters and projections push down to the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_release_tables(
    spark: SparkSession, folder: str, role_tables: dict[str, str] | None = None
) -> dict[str, DataFrame]:
    """The four raw role tables (f, fk, h, hk), each with its ``wave`` column.

    Cells hold the field text exactly as released; a Parquet null means the column
    is absent from that wave's file.
    """
    return {role: read_table(spark, folder, table) for role, table in (role_tables or ROLE_TABLES).items()}
