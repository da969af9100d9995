"""Households that split from one another, grouped by following the people who move."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotapanel.session import reliable_checkpoint
from rotapanel.spec import HOUSEHOLD, INDIVIDUAL


def lowest_reachable(links: DataFrame) -> DataFrame:
    """``member`` and ``root``, the smallest value it reaches, for every linked value but the roots themselves.

    ``links`` has ``low`` and ``high``, with ``low < high``. Each round first hangs a value's
    larger neighbours on its smallest neighbour, then does the same with its smaller ones.
    Chains shrink by about half a round, so long ones need few rounds. Links are kept as
    pairs, never as lists, and only two numbers a round reach the driver.
    """

    def distinct(pairs: DataFrame) -> DataFrame:
        return pairs.where("low < high").distinct()

    state, links = None, reliable_checkpoint(distinct(links.select("low", "high")))
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(20,0)"))).first()
        if seen == state:
            return links.select(F.col("high").alias("member"), F.col("low").alias("root"))
        state = seen
        ways = links.select(F.col("low").alias("at"), F.col("high").alias("to")).unionByName(
            links.select(F.col("high").alias("at"), F.col("low").alias("to"))
        )
        smallest = ways.groupBy("at").agg(F.least("at", F.min("to")).alias("root"))
        larger = distinct(ways.where("to > at").join(smallest, "at").select(F.col("root").alias("low"), F.col("to").alias("high")))
        larger = reliable_checkpoint(larger)
        smallest = larger.groupBy("high").agg(F.min("low").alias("root"))
        ends = F.explode(F.array("low", "high"))
        links = reliable_checkpoint(distinct(larger.join(smallest, "high").select(F.col("root").alias("low"), ends.alias("high"))))


def household_lineages(keys: DataFrame) -> DataFrame:
    """Each household with its lineage: all households it reaches through people who lived in two of them.

    ``keys`` has the panel's person and household ids, of all waves together; they are compared
    without spaces. A lineage is named by its smallest household id. Null ids relate nothing;
    a household whose members never live elsewhere is a lineage of its own.
    """
    ids = [F.replace(F.col(c), F.lit(" "), F.lit("")).alias(c) for c in (INDIVIDUAL, HOUSEHOLD)]
    stays = reliable_checkpoint(keys.select(*ids).where(F.col(HOUSEHOLD).isNotNull()).distinct())
    people = stays.where(F.col(INDIVIDUAL).isNotNull())
    first = people.groupBy(INDIVIDUAL).agg(F.min(HOUSEHOLD).alias("low"), F.max(HOUSEHOLD).alias("last"))
    moved = people.join(first.where("low < last"), INDIVIDUAL).select("low", F.col(HOUSEHOLD).alias("high"))
    roots = lowest_reachable(moved).withColumnRenamed("member", HOUSEHOLD)
    homes = stays.select(HOUSEHOLD).distinct().join(roots, HOUSEHOLD, "left")
    homes = homes.select(HOUSEHOLD, F.coalesce("root", HOUSEHOLD).alias("lineage_id"))
    # A person's households share one lineage, so each person counts once, at the first of them.
    living = first.groupBy(F.col("low").alias(HOUSEHOLD)).agg(F.count("*").alias("n"))
    sizes = homes.join(living, HOUSEHOLD, "left").groupBy("lineage_id")
    sizes = sizes.agg(F.count("*").alias("n_households"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_people"))
    return homes.join(sizes, "lineage_id").select(HOUSEHOLD, "lineage_id", "n_households", "n_people")
