"""Find documents that contain items of a benchmark, so that they can be left out of training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rotapanel.llm.common import read_table
from rotapanel.llm.containment import find_contained


def contaminated_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document with a benchmark item in it, and the share of the item's five-word runs it has (0.8 or more)."""
    return find_contained(documents, benchmark)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark item that lies in it."""
    return contaminated_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
