"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rotapanel.session import fresh_folder

#: Where words end: space, tab, newline, vertical tab, form feed, carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"

#: Tables that this Python worker keeps from one task to the next.
_kept: dict = {}


def kept_by_worker(name, make):
    """The worker's tables called ``name``, made if it has none; tables of other names are dropped."""
    if name not in _kept:
        _kept.clear()
        _kept[name] = make()
    return _kept[name]


def make_room() -> None:
    """Drop what this worker keeps for tasks of other operators, whose memory it would add to."""
    _kept.clear()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder and read again.

    Cuts the lineage: later jobs read the files, also after executors were lost.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``df`` with ``position``, each row's number from 0 within its ``group``, and ``group_size``.

    ``group`` names a column without nulls. Rows are sorted over all tasks by group and ``order``, and a
    task's rows are numbered from where the tasks before it left off, so no task holds a whole group.
    Rows that are equal in ``order`` come in any order.
    """
    placed = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = written(placed.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    placed = placed.withColumn("_task", F.shiftright("_row", 33))
    tasks = placed.groupBy(group, "_task").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(group)
    so_far = F.sum("_rows").over(whole.orderBy("_task")) - F.col("_rows")
    tasks = tasks.select(group, "_task", (so_far - F.col("_first")).alias("_shift"), F.sum("_rows").over(whole).alias("group_size"))
    return placed.join(tasks, [group, "_task"]).withColumn("position", F.col("_row") + F.col("_shift")).drop("_row", "_task", "_shift")


def fold(key: Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of the key as text, modulo ``folds`` (null key: fold of the empty text)."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def span_text(spans: Column) -> Column:
    """Spans (structs with start, kind, end) as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    """Number of spans of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
