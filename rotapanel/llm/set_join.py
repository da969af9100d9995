"""Link documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more, and group linked ones.

The join treats sets by size. For small sets it enumerates their subsets of the size that
a linked pair must share: two small sets are linked if they have such a subset in common.
Large sets scan inverted lists of their rarest shingles; a linked pair shares one of those.
The border lies where enumerating costs more than scanning.

Copies count as one set. Sets with too few shingles that any other set has are left out
first, and so are members of a list whose rarer shingles leave too few to share with any set
of the sizes in that list. The others are compared with one member of the list, the hub: first
the one with the fewest shingles of its own, as most near copies of one text link with it. Only
members still in different groups after some rounds are compared with each other, so every
link between different groups is found.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotapanel.llm.common import read_table, written

WORDS = 5
#: Share of a set's shingles, in the order of their hashes, that is looked at first; linked sets share a third of it.
FIRST_LOOK = 0.3
#: Ids broadcast at most; more are joined by a shuffle.
MAX_BROADCAST = 1_000_000
HUB_ROUNDS = 3
#: Words whose hashes one worker remembers.
REMEMBERED = 100_000
MIX = np.uint64(0x9E3779B97F4A7C15)


class Shingler:
    """Turns texts into sorted distinct 64-bit shingle hashes; remembers the hashes of words."""

    def __init__(self):
        self.known: dict[bytes, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        """Shingles of a text in lower case (A-Z); one for texts under five words, none for texts without words."""
        words = text.encode().lower().split() if text else []  # bytes: ASCII case and white space only
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        for word in set(words).difference(known):
            known[word] = xxhash.xxh3_64_intdigest(word)
        ids = np.array([known[word] for word in words], dtype=np.uint64)
        width = min(WORDS, len(ids))
        if not width:
            return np.zeros(0, dtype=np.int64)
        mixed = np.full(len(ids) - width + 1, width, dtype=np.uint64)
        for k in range(width):
            mixed = (mixed ^ ids[k : len(ids) - width + 1 + k]) * MIX
            mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed.view(np.int64))


def overlap(a: int, b: int) -> int:
    """Shingles that sets of these sizes share at least if linked: J >= 0.8 is the same as 9 * overlap >= 4 * (a + b)."""
    return -(-4 * (a + b) // 9)


def subset_sizes(size: int) -> set[int]:
    """Subset sizes by which a set can be linked to sets of any size from 4/5 to 5/4 of its own."""
    return {overlap(size, other) for other in range(-(-4 * size // 5), 5 * size // 4 + 1)}


def largest_small(mean_list: float) -> int:
    """The size up to which enumerating subsets costs less than scanning lists of ``mean_list`` sets."""
    size = 1
    while sum(math.comb(size + 1, c) for c in subset_sizes(size + 1)) <= (0.2 * (size + 1) + 1) * max(mean_list, 2):
        size += 1
    return size


def shingle_sets(documents: DataFrame, first_look: bool) -> DataFrame:
    """``doc_id``, ``size``, ``digest`` of the whole set (128 bits), and ``shingles``: all, or those of the first look."""

    @F.pandas_udf("size long, digest binary, shingles array<long>")
    def sets(texts: pd.Series) -> pd.DataFrame:
        shingler, rows = Shingler(), []
        for text in texts:
            own = shingler(text)
            part = own[: int(FIRST_LOOK * len(own)) + 1] if first_look else own
            rows.append((len(own), xxhash.xxh3_128_digest(own.tobytes()), part))
        return pd.DataFrame(rows, columns=["size", "digest", "shingles"])

    return documents.select("doc_id", sets("text").alias("s")).select("doc_id", "s.*")


def bounded(ids: DataFrame) -> DataFrame:
    """Written ids, to be broadcast if there are at most ``MAX_BROADCAST``."""
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST else ids


def possible_partners(looked: DataFrame) -> DataFrame:
    """Smallest doc_id of each set that shares enough of its first look with other sets to have a link at all.

    If two sets share at least 4/5 of the larger one's size, their first n/5 + k shingles in a
    common order share k or more. Copies are left out before shingles are listed, so a shingle
    listed twice is in two different sets, and each shuffled row is two numbers.
    """
    single = written(looked.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id"), "single")
    single = looked.join(bounded(single), "doc_id", "left_semi")
    postings = single.select("doc_id", F.explode("shingles").alias("shingle"))
    shared = postings.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").select("shingle")
    need = F.floor(F.col("size") * FIRST_LOOK).cast("int") + 1 - F.floor(F.col("size") / 5)
    found = postings.join(shared, "shingle", "left_semi").groupBy("doc_id").agg(F.count("*").alias("n"))
    return found.join(looked.select("doc_id", "size"), "doc_id").where(F.col("n") >= need).select("doc_id").distinct()


def may_start_at(before: str, size: str, other: str) -> Column:
    """Whether a set can be linked to one of size ``other`` that has none of its ``before`` rarest shingles."""
    return F.col(before) * 9 <= F.col(size) * 5 - F.col(other) * 4


def list_keys(sets: DataFrame) -> DataFrame:
    """Rows (``key``, ``set_id``, ``size``, ``own``, ``before``): the lists in which linked sets meet.

    ``own`` is the number of the set's shingles that no other set has, ``before`` that of its
    shingles rarer than the list's.
    """
    postings = sets.select("set_id", "size", F.explode("shingles").alias("shingle"))
    common = postings.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    common = written(common, "common-shingles")
    mean_list = common.agg(F.avg("n")).first()[0] or 0.0
    small = largest_small(mean_list)
    own = postings.join(common, "shingle").groupBy("set_id", "size").agg(
        F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("common")
    )
    # Shingles no other set has come first in the order of rarity and meet nobody.
    own = own.withColumn("own", (F.col("size") - F.size("common")).cast("int"))
    rare = F.floor(F.col("size") / 5).cast("int") + 1 - F.col("own")
    lists = own.where(rare > 0).select("set_id", "size", "own", F.posexplode(F.slice("common", 1, rare)).alias("at", "s"))
    lists = lists.select(F.col("s.shingle").alias("key"), "set_id", "size", "own", (F.col("own") + F.col("at")).alias("before"))
    smallest = lists.groupBy("key").agg(F.min("size").alias("smallest"))
    lists = lists.join(smallest, "key").where(may_start_at("before", "size", "smallest")).drop("smallest")

    @F.pandas_udf("array<long>")
    def subsets(shingles: pd.Series) -> pd.Series:
        def of(own: np.ndarray) -> list[int]:
            own = np.sort(np.asarray(own, dtype=np.int64))
            chosen = (c for size in sorted(subset_sizes(len(own))) for c in combinations(own, size))
            return [xxhash.xxh3_64_intdigest(np.array(c).tobytes()) - 2**63 for c in chosen]

        return shingles.map(of)

    light = sets.where(F.col("size") <= small).select(F.explode(subsets("shingles")).alias("key"), "set_id", "size")
    return lists.unionByName(light.withColumns({"own": F.lit(0), "before": F.lit(0)}))


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets have a Jaccard similarity of 0.8 or more."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(left, "a").join(right, "b").where(both * 9 >= (F.size("of_a") + F.size("of_b")) * 4).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with; only nodes with a root below themselves.

    Each round links every node's larger neighbours to its smallest, then every node's
    neighbours below it to their smallest, until nothing changes.
    """
    edges = written(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").select(F.when(F.col("v") == F.col("low"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("low").alias("v"))
        new = written(small.where("u != v").distinct(), "links")
        if new.count() == edges.count() and new.exceptAll(edges).isEmpty():
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        edges = new


def group_sets(lists: DataFrame, sets: DataFrame) -> DataFrame:
    """``set_id`` and ``root``, the smallest set id of its group, for sets that meet others in ``lists``."""

    roots = written(lists.select("set_id").distinct().withColumn("root", F.col("set_id")), "roots")
    for number in range(HUB_ROUNDS + 1):
        members = lists.join(roots, "set_id")
        open_keys = members.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
        members = members.join(open_keys.select("key"), "key", "left_semi")
        if number < HUB_ROUNDS:
            # One hub for all lists of a group at first, then another hub in each list.
            order = ["own", F.xxhash64("set_id")] if number == 0 else [F.xxhash64(F.lit(number), "key", "set_id")]
            hubs = members.groupBy("key").agg(F.min(F.struct(*order, "set_id", "root", "size")).alias("hub"))
            met = members.join(hubs, "key").select(
                "set_id", "root", "size", F.col("hub.set_id").alias("b"), F.col("hub.root").alias("root_b"), F.col("hub.size").alias("size_b")
            )
            near = (F.col("size") * 5 >= F.col("size_b") * 4) & (F.col("size_b") * 5 >= F.col("size") * 4)
        else:
            other = members.select(
                "key", F.col("set_id").alias("b"), F.col("root").alias("root_b"), F.col("size").alias("size_b"), F.col("before").alias("before_b")
            )
            met = members.join(other, "key").where("root < root_b")
            # Linked sets also meet in the list of the rarest shingle they share.
            near = may_start_at("before", "size", "size_b") & may_start_at("before_b", "size_b", "size")
        pairs = written(met.where(near & (F.col("root") != F.col("root_b"))).select(F.col("set_id").alias("a"), "b").distinct(), "pairs")
        if pairs.isEmpty():
            continue
        root_of = [roots.select(F.col("set_id").alias(side), F.col("root").alias(f"root_{side}")) for side in "ab"]
        links = linked(pairs, sets).join(root_of[0], "a").join(root_of[1], "b")
        moved = components(links.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
        roots = written(
            roots.join(moved, roots["root"] == moved["node"], "left").select(
                "set_id", F.coalesce(moved["root"], roots["root"]).alias("root")
            ),
            "roots",
        )
    return roots


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``documents`` (``doc_id``, ``text``).

    ``component_id`` is the smallest doc_id that links lead to, the row's own included. Null
    texts and texts without words have no shingles and no links. Rows with a null doc_id keep
    a null component.
    """
    looked = written(shingle_sets(documents, first_look=True), "first-look")
    partners = written(possible_partners(looked.where("size > 0 and doc_id is not null")), "partners")
    sets = shingle_sets(documents.select("doc_id", "text").join(bounded(partners), "doc_id", "left_semi"), first_look=False)
    sets = sets.groupBy("digest").agg(F.min("doc_id").alias("set_id"), F.first("size").alias("size"), F.first("shingles").alias("shingles"))
    sets = written(sets, "sets")
    roots = group_sets(written(list_keys(sets), "lists"), sets)
    # Copies: the smallest id of each set, then the smallest of the sets' group.
    copies = looked.where("size > 0 and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("set_id"))
    # Written, so that the join below reads plain exchanges, of which Spark can split a hot text.
    groups = written(copies.join(roots, "set_id", "left").select("digest", F.coalesce("root", "set_id").alias("component")), "groups")
    own = F.when((F.col("size") > 0) & F.col("doc_id").isNotNull(), F.col("component")).otherwise(F.col("doc_id"))
    return looked.drop("shingles").join(groups, "digest", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), own.alias("component_id")
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
