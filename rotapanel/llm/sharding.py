"""Split a table into shards of equal row counts that change little when a shard is added.

Every shard owns many points on a ring of hash values. A row belongs to the next point
clockwise from its key's hash. A shard takes only its share of the rows: those it has no room
for continue clockwise to the next shard with room.

The ring is filled arc by arc from row counts alone, one number per point. Rows are numbered
within their arc by one sort over all tasks, and their number tells shard and slot.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotapanel.llm.common import numbered, read_table, written

#: Points that each shard owns on the ring.
POINTS = 256


def ring(shards: int, points: int = POINTS) -> tuple[np.ndarray, np.ndarray]:
    """The ring's points in order and the shard that owns each; a further shard only adds points."""
    places = [(xxhash.xxh3_64_intdigest(f"{shard}:{k}") - 2**63, shard) for shard in range(shards) for k in range(points)]
    places.sort()
    return np.array([place for place, _ in places]), np.array([shard for _, shard in places])


def room(rows: int, shards: int, slack: float) -> list[int]:
    """Rows that each shard takes at most. Without slack all shards get full, their counts at most one apart."""
    if slack:
        return [math.ceil((1 + slack) * rows / shards)] * shards
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def fill(owners: np.ndarray, demand: dict[int, int], free: list[int]) -> list[tuple[int, int, int, int]]:
    """Runs (arc, first, shard, slot): an arc's rows from number ``first`` on go to a shard, from its ``slot`` on.

    ``demand`` has the rows of each arc, named by the point at its end. All arcs first ask the shard of their
    own point, then those left over move on by one point.
    """
    runs, taken, placed, waiting = [], [0] * len(free), dict.fromkeys(demand, 0), sorted(demand)
    step = 0
    while waiting:
        for arc in waiting:
            shard = int(owners[(arc + step) % len(owners)])
            rows = min(demand[arc] - placed[arc], free[shard] - taken[shard])
            if rows:
                runs.append((arc, placed[arc], shard, taken[shard]))
                placed[arc] += rows
                taken[shard] += rows
        waiting = [arc for arc in waiting if placed[arc] < demand[arc]]
        step += 1
    return runs


def assign(rows: DataFrame, key: str, shards: int, slack: float = 0.0, points: int = POINTS) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the row's number from 0 within its shard, without gaps.

    With ``slack`` 0, shards differ by one row at most; with more, shards take up to that share above the
    mean and fewer rows move when shards are added. Rows with one key, null included, lie side by side on
    the ring in the order of their other columns; equal rows come in any order. An empty table gives no rows.
    """
    places, owners = ring(shards, points)

    @F.pandas_udf("int")
    def arc(hashes: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(places, hashes.to_numpy()) % len(places))

    placed = rows.select(F.struct("*").alias("own"), F.xxhash64(key).alias("hash"))
    placed = numbered(written(placed.withColumn("arc", arc("hash")), "ring"), "arc", ["hash", "own"])
    demand = {row["arc"]: row["group_size"] for row in placed.select("arc", "group_size").distinct().collect()}
    runs = fill(owners, demand, room(sum(demand.values()), shards, slack))
    runs = rows.sparkSession.createDataFrame(runs, "arc int, first long, shard int, slot long")
    # One row per point of the ring, so always small enough to broadcast.
    runs = runs.groupBy("arc").agg(F.array_sort(F.collect_list(F.struct("first", "shard", "slot"))).alias("runs"))
    found = placed.join(F.broadcast(runs), "arc")
    run = F.element_at(F.filter("runs", lambda r: r["first"] <= F.col("position")), -1)
    return found.select("own", "position", run.alias("run")).select(
        *[F.col(f"own.`{c}`") for c in rows.columns if c not in ("shard", "slot")],
        F.col("run.shard").alias("shard"),
        (F.col("position") - F.col("run.first") + F.col("run.slot")).alias("slot"),
    )


def write_shards(table: DataFrame, key: str, assigned: DataFrame, folder: str) -> None:
    """Write ``table`` under ``folder`` with one subfolder per shard, rows in the order of their slots.

    ``assigned`` has ``key``, ``shard`` and ``slot``. ``key`` must be unique.
    """
    joined = table.drop("shard", "slot").join(assigned.select(key, "shard", "slot"), key)
    joined.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document among 24 shards with equal row counts."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return assign(documents, "doc_id", 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
