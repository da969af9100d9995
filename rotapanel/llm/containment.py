"""Find short texts inside long ones: MinHash candidates, confirmed by exact shingle containment.

A text's shingles are the hashes of its runs of five words. Items are partitioned by
size, and for each size class the long texts are read in windows about half as long as
its smallest item. Each window gives one shingle per hash function, the one with the
smallest hash. If an item lies in a text, its own smallest shingle is also the smallest
of the window it falls in, unless a foreign shingle of that window is smaller. So each
hash function finds the item with a known probability, whatever the text's length, and
:func:`hash_functions` takes enough of them. Candidates are then checked exactly.

Items under five words have no such runs. They are looked up among the texts' runs of as
many words as they have themselves.

Everything is a DataFrame expression inside one row until candidates are joined, so
texts are never shuffled and long or repeated texts form no hot key.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: Items broadcast at once; more items are searched in several passes of at most so many.
ITEMS_PER_PASS = 5_000


def words(text: Column) -> Column:
    """Lower-cased words of letters and digits; an empty array for a null text."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_remove(parts, "")


def word_hashes(text: str) -> Column:
    """One hash for each word of the column ``text``."""
    return F.transform(words(F.col(text)), lambda word: F.xxhash64(word))


def with_shingles(df: DataFrame, text: str, into: str = "shingles") -> DataFrame:
    """Add the hashes of all runs of five words of ``text``; a shorter text is one run, an empty one has none."""
    hashed = df.withColumn("_words", word_hashes(text))
    own = F.col("_words")
    runs = F.transform(
        F.sequence(F.lit(0), F.size(own) - SHINGLE_WORDS),
        lambda at: F.xxhash64(*[F.get(own, at + i) for i in range(SHINGLE_WORDS)]),
    )
    shingles = (
        F.when(F.size(own) >= SHINGLE_WORDS, runs)
        .when(F.size(own) > 0, F.array(F.xxhash64(own)))
        .otherwise(F.array().cast("array<bigint>"))
    )
    return hashed.withColumn(into, shingles).drop("_words")


def window_length(size_class: int) -> int:
    """Shingles in a window for items of ``size_class / 2 + 1`` to ``size_class`` shingles: at most half an item."""
    return max(1, size_class // 4)


def hash_functions(least_containment: float, least_found: float) -> int:
    """Hash functions needed to find an item with probability ``least_found``.

    An item's smallest of n shingles is left in the text with probability
    ``least_containment``, and smallest in its window of at most n / 2 with n / (n + n / 2).
    """
    one = least_containment * 2 / 3
    return math.ceil(math.log(1 - least_found) / math.log(1 - one))


def seeds(count: int) -> list[int]:
    """One constant per hash function; a shingle's hash is its exclusive or with the constant."""
    return np.random.default_rng(5).integers(-(2**63), 2**63 - 1, count).tolist()


def smallest(shingles: Column, seed: int | Column) -> Column:
    """The shingle with the smallest hash for one hash function."""
    return F.array_min(F.transform(shingles, lambda x: x.bitwiseXOR(seed))).bitwiseXOR(seed)


def starts(size: Column, step: int) -> Column:
    """Numbers from 0 of the groups of ``step`` in ``size`` elements; group 0 is there even without elements."""
    return F.sequence(F.lit(0), F.greatest(F.floor((size - 1) / step).cast("int"), F.lit(0)))


def with_representatives(
    df: DataFrame, size_classes: list[int], functions: int, overlapping: bool, into: str = "representatives"
) -> DataFrame:
    """Add the distinct smallest ``shingles`` of all windows for the size classes (powers of two, ascending).

    With ``overlapping`` a window starts in the middle of the one before. Windows for larger
    items are put together from those for smaller ones, each step in a column of its own.
    """
    shingles = F.col("shingles")
    constants = F.array(*[F.lit(seed) for seed in seeds(functions)])
    found = [shingles] if size_classes[0] <= 4 else []  # windows of one shingle
    larger = [c for c in size_classes if c > 4]
    steps = []

    def join(rows: str, step: int, apart: int) -> Column:
        """Windows made of each ``step``-th window and the one ``apart`` behind it, if there is one."""

        def both(j: Column) -> Column:
            return F.transform(
                constants,
                lambda seed, k: F.least(
                    F.get(F.get(rows, j * step), k).bitwiseXOR(seed), F.get(F.get(rows, j * step + apart), k).bitwiseXOR(seed)
                ).bitwiseXOR(seed),
            )

        return F.transform(starts(F.size(rows), step), both)

    def add(rows: Column) -> None:
        nonlocal df
        steps.append(f"_windows{len(steps)}")
        df = df.withColumn(steps[-1], rows)

    if larger:
        stride = window_length(larger[0]) // (2 if overlapping else 1)
        add(
            F.transform(
                F.transform(starts(F.size(shingles), stride), lambda j: F.slice(shingles, j * stride + 1, stride)),
                lambda block: F.transform(constants, lambda seed: smallest(block, seed)),
            )
        )
        if overlapping:
            add(join(steps[-1], 1, 1))
        size = larger[0]
        while True:
            if size in larger:
                found.append(F.flatten(steps[-1]))
            if size >= larger[-1]:
                break
            add(join(steps[-1], 2, 2 if overlapping else 1))
            size *= 2
    return df.withColumn(into, F.array_distinct(F.concat(*found))).drop(*steps)


def find_short(documents: DataFrame, short: DataFrame, lengths: list[int]) -> DataFrame:
    """Pairs of a document and an item of ``lengths`` words (all under five) that stand in it in this order.

    ``short`` has ``item_id`` and ``representative``, the hash of all the item's words.
    """
    own = F.col("_words")

    def runs(length: int) -> Column:
        """Hashes of all runs of ``length`` words; a text with fewer words is one run."""
        return F.transform(starts(F.size(own) - length + 1, 1), lambda at: F.xxhash64(F.slice(own, at + 1, length)))

    # As below, explode_outer keeps Spark from working out the runs once more for a filter.
    texts = documents.select("doc_id", word_hashes("text").alias("_words"))
    texts = texts.select("doc_id", F.explode_outer(F.array_distinct(F.concat(*map(runs, lengths)))).alias("representative"))
    return texts.join(F.broadcast(short), "representative").select("doc_id", "item_id", F.lit(1.0).alias("containment"))


def find_contained(
    documents: DataFrame,
    items: DataFrame,
    least_containment: float = 0.8,
    least_found: float = 0.999,
    overlapping: bool = False,
    few_items: bool = False,
) -> DataFrame:
    """Pairs of a document (``doc_id``, ``text``) and an item (``item_id``, ``text``) lying in it.

    Returns ``doc_id``, ``item_id`` and ``containment``, the share of the item's distinct
    shingles that the document has, at least ``least_containment``. Null and empty texts
    contain nothing and lie in nothing. Rows with one ``doc_id`` or ``item_id`` count as one,
    with their best share. Items under five words match where all their words stand in a row.

    With ``few_items``, for a fixed list of short items, every task gets all their shingles:
    texts that have none of them are then read as if they were empty, which loses nothing.
    """
    functions = hash_functions(least_containment, least_found)
    every = with_shingles(items.select("item_id", "text"), "text", "item_shingles").select(
        "item_id", F.array_distinct("item_shingles").alias("item_shingles"), F.size(words(F.col("text"))).alias("length")
    )
    known = every.where(F.col("length") >= SHINGLE_WORDS).drop("length")
    short = every.where(F.col("length").between(1, SHINGLE_WORDS - 1)).select("item_id", "length", F.col("item_shingles")[0].alias("representative"))
    short_counts = {row[0]: row[1] for row in short.groupBy("length").count().collect()}
    size_class = F.pow(2, F.ceil(F.log2(F.size("item_shingles").cast("double")))).cast("int")
    counts = {row[0]: row[1] for row in known.groupBy(size_class).count().collect()}
    passes = max(1, math.ceil(sum(counts.values()) / ITEMS_PER_PASS))
    sketch = F.array_distinct(F.array(*[smallest(F.col("item_shingles"), seed) for seed in seeds(functions)]))
    known = known.withColumn("representative", F.explode(F.when(F.size("item_shingles") > 4, sketch).otherwise(F.col("item_shingles"))))

    # No filter on computed columns, and explode_outer, which adds none: Spark would move such a
    # filter below the columns it reads and work them out again for every element.
    texts = with_shingles(documents.select("doc_id", "text"), "text")
    if few_items:
        wanted = sorted(row[0] for row in known.select(F.explode("item_shingles")).distinct().collect())
        none = F.array().cast("array<bigint>")
        texts = texts.withColumn("shingles", F.when(F.arrays_overlap("shingles", F.lit(wanted) if wanted else none), F.col("shingles")).otherwise(none))
    chosen = with_representatives(texts, sorted(counts) or [1], functions, overlapping).select(
        "doc_id", "shingles", F.explode_outer("representatives").alias("representative")
    )
    share = F.size(F.array_intersect("item_shingles", "shingles")) / F.size("item_shingles")
    found = [
        chosen.join(F.broadcast(known.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i)), "representative")
        .select("doc_id", "item_id", share.alias("containment"))
        .where(F.col("containment") >= least_containment)
        for i in range(passes)
    ]
    short_passes = math.ceil(sum(short_counts.values()) / ITEMS_PER_PASS)
    found += [
        find_short(documents, short.where(F.pmod(F.xxhash64("item_id"), F.lit(short_passes)) == i).drop("length"), sorted(short_counts))
        for i in range(short_passes)
    ]
    return reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))
