"""Bounded-load sharding: equal counts, gapless slots, little movement."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rotapanel.llm import sharding


def shards_of(rows, shards, **options):
    return {r["id"]: (r["shard"], r["slot"]) for r in sharding.assign(rows, "id", shards, **options).collect()}


def test_counts_slots_and_movement(spark):
    rows = spark.range(20_000)
    few, more = shards_of(rows, 24), shards_of(rows, 25)
    for found, shards in ((few, 24), (more, 25)):
        counts = Counter(shard for shard, _ in found.values())
        assert sorted(counts) == list(range(shards)) and max(counts.values()) - min(counts.values()) <= 1
        assert sorted(found.values()) == [(s, i) for s in range(shards) for i in range(counts[s])]
    # A twenty-fifth of the rows must move; plain modulo hashing would move 24 of 25.
    assert sum(few[i][0] != more[i][0] for i in few) < 0.25 * len(few)


def test_rows_overflow_clockwise_one_by_one():
    """The runs equal a plain walk of single rows around a small ring."""
    places, owners = sharding.ring(3, 4)
    demand, free = {0: 5, 3: 9, 4: 1, 11: 7}, [8, 7, 7]
    placed = {}
    for arc, first, shard, slot in sharding.fill(owners, demand, free):
        end = min([f for a, f, *_ in sharding.fill(owners, demand, free) if a == arc and f > first] or [demand[arc]])
        placed |= {(arc, row): (shard, slot + row - first) for row in range(first, end)}
    left, walked, waiting = list(free), {}, [(arc, row) for arc in sorted(demand) for row in range(demand[arc])]
    for step in range(len(owners)):
        for arc, row in list(waiting):
            shard = owners[(arc + step) % len(owners)]
            if left[shard]:
                walked[arc, row] = (shard, free[shard] - left[shard])
                left[shard] -= 1
                waiting.remove((arc, row))
    assert placed == walked and not waiting


def test_slack_bounds_the_load_and_moves_less(spark):
    rows = spark.range(10_000)
    few, more = (shards_of(rows, n, slack=0.1) for n in (10, 11))
    assert max(Counter(s for s, _ in few.values()).values()) <= 1100
    assert sum(few[i][0] != more[i][0] for i in few) < 0.2 * len(few)


@pytest.mark.parametrize("copies", [0, 1, 500])
def test_hot_null_and_clashing_rows(spark, copies):
    rows = spark.range(copies).select(F.lit(None).cast("long").alias("id"), F.col("id").alias("slot"), F.lit("x").alias("own"))
    rows = rows.unionByName(rows.withColumn("id", F.lit(7)))
    found = sharding.assign(rows, "id", 7).collect()
    counts = Counter(r["shard"] for r in found)
    assert len(found) == 2 * copies and (not found or max(counts.values()) - min(counts.get(s, 0) for s in range(7)) <= 1)


def test_written_shards_hold_all_rows(spark, scratch):
    rows = spark.range(300).withColumn("text", F.concat(F.lit("t"), "id"))
    sharding.write_shards(rows, "id", sharding.assign(rows.select("id"), "id", 4), str(scratch / "shards"))
    back = spark.read.parquet(str(scratch / "shards"))
    assert Counter(r["shard"] for r in back.collect()) == {0: 75, 1: 75, 2: 75, 3: 75}
    assert back.select("id", "text").exceptAll(rows).isEmpty()
