"""Exact grouped medians and running totals without holding a whole group in one task.

``percentile``/``median`` keep every distinct value of a group in one aggregation
buffer, which for a group holding a third of the data is one task holding a third
of the data. Here the median is found in two bounded passes:

1. Per group: the row count ``n`` and a quantile sketch (``percentile_approx``,
   memory bounded by its accuracy) giving values ``lo`` and ``hi`` that bracket the
   two middle ranks; the sketch's rank error is at most ``n / accuracy``, and the
   bracket is widened by three times that.
2. Only rows up to ``hi`` are histogrammed, with every value below ``lo`` folded
   into one leading bucket; the histogram is a partial aggregate (ties collapse),
   and a running sum over its buckets gives each value's rank range. The band
   ``[lo, hi]`` holds about ``6n / accuracy`` rows, so that window stays small.

The two middle values (ranks ``floor((n-1)/2)`` and ``ceil((n-1)/2)``) are read off the
running sum and averaged, which is the interpolated median. The sketch's rank
guarantee means the band always holds both middle ranks; should it ever not, the
job fails with an error instead of returning an inexact value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotapanel.session import reliable_checkpoint

ACCURACY = 10_000


def median_sketch(value: str, accuracy: int = ACCURACY) -> list[Column]:
    """Aggregate expressions for step 1: ``_n`` (non-null count) and ``_q`` (bracketing quantiles).

    Add them to another aggregate over the same groups to save a pass.
    """
    margin = 3.0 / accuracy
    v = F.col(value).cast("double")
    return [
        F.count(v).alias("_n"),
        F.percentile_approx(v, [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("_q"),
    ]


def refine_median(df: DataFrame, keys: Sequence[str], value: str, sketch: DataFrame, alias: str = "median") -> DataFrame:
    """Step 2: the exact median per group, from ``df`` and the groups' ``median_sketch`` columns."""
    keys = list(keys)
    bounds = sketch.where(F.col("_n") > 0).select(
        *keys,
        F.col("_q")[0].alias("_lo"),
        F.col("_q")[1].alias("_hi"),
        F.floor((F.col("_n") - 1) / 2).alias("_k1"),
        F.ceil((F.col("_n") - 1) / 2).alias("_k2"),
    )
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    located = vals.join(bounds, keys, "inner").where(F.col("_v") <= F.col("_hi"))
    # Values below the band share one bucket (null sorts first), so its count is the rank offset.
    hist = located.groupBy(*keys, "_k1", "_k2", F.when(F.col("_v") >= F.col("_lo"), F.col("_v")).alias("_b")).agg(
        F.count("*").alias("_c")
    )
    running = Window.partitionBy(*keys).orderBy(F.col("_b").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = hist.withColumn("_end", F.sum("_c").over(running)).withColumn("_start", F.col("_end") - F.col("_c"))
    hit1 = F.col("_b").isNotNull() & (F.col("_start") <= F.col("_k1")) & (F.col("_k1") < F.col("_end"))
    hit2 = F.col("_b").isNotNull() & (F.col("_start") <= F.col("_k2")) & (F.col("_k2") < F.col("_end"))
    picked = ranked.groupBy(*keys).agg(
        F.max(F.when(hit1, F.col("_b"))).alias("_m1"),
        F.max(F.when(hit2, F.col("_b"))).alias("_m2"),
    )
    missed = F.raise_error(F.lit("median band missed the middle ranks; raise the accuracy"))
    return picked.select(
        *keys,
        F.when(F.col("_m1").isNotNull() & F.col("_m2").isNotNull(), (F.col("_m1") + F.col("_m2")) / 2)
        .otherwise(missed.cast("double"))
        .alias(alias),
    )


def grouped_median(
    df: DataFrame, keys: Sequence[str], value: str, alias: str = "median", accuracy: int = ACCURACY
) -> DataFrame:
    """``(*keys, alias)``: exact median of non-null ``value`` per group (groups with no value are absent).

    ``df`` is read twice (sketch, then band); materialise it first if it is expensive.
    """
    sketch = df.groupBy(*keys).agg(*median_sketch(value, accuracy))
    return refine_median(df, keys, value, sketch, alias)


def running_totals(df: DataFrame, keys: Sequence[str], order: str, amount: str) -> DataFrame:
    """``df`` with ``upto``, the sum of ``amount`` over its group's rows up to this one, and ``total``, over all of them.

    ``keys`` and ``order`` have no nulls and name a row together. Rows are sorted over
    all tasks by group and ``order``; each task sums its own stretch, and a table with
    one row for each group and stretch adds what lies before, so no task holds a group.
    """
    keys = list(keys)
    placed = reliable_checkpoint(df.repartitionByRange(*keys, order).withColumn("_stretch", F.spark_partition_id()))
    sums = placed.groupBy(*keys, "_stretch").agg(F.sum(amount).alias("_sum"))
    group = Window.partitionBy(*keys)
    before = F.sum("_sum").over(group.orderBy("_stretch")) - F.col("_sum")
    sums = sums.select(*keys, "_stretch", before.alias("_before"), F.sum("_sum").over(group).alias("total"))
    upto = F.sum(amount).over(Window.partitionBy(*keys, "_stretch").orderBy(order))
    return (
        placed.withColumn("_upto", upto)
        .join(F.broadcast(sums), [*keys, "_stretch"])
        .withColumn("upto", F.col("_upto") + F.col("_before"))
        .drop("_upto", "_before", "_stretch")
    )
