"""Repeated logical keys of the panel, and the people whose rows they touch.

The logical key is (wave, max_panel_length, survey_year, individual_id), and null
key parts compare equal to each other, as grouping does. Every operator here
groups the narrow key projection first (a partial aggregate), so the wide panel
is never sorted by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotapanel.spec import DUPLICATE, HOUSEHOLD, INDIVIDUAL, KEY_COLUMNS, SURVEY_YEAR, WAVE


def repeated_keys(panel: DataFrame, key: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Keys occurring more than once, with their row count ``n``."""
    return panel.groupBy(*key).agg(F.count("*").alias("n")).where(F.col("n") > 1)


def duplicate_key_check(panel: DataFrame, key: Sequence[str] = KEY_COLUMNS, id_col: str = INDIVIDUAL) -> DataFrame:
    """One row: rows with a repeated key, distinct such keys, distinct non-null ids among them."""
    dup = repeated_keys(panel.select(*key), key)
    return dup.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("dup_rows"),
        F.count("*").alias("dup_keys"),
        F.count_distinct(id_col).alias("dup_ids"),
    )


def duplicate_key_rows(
    panel: DataFrame, key: Sequence[str] = KEY_COLUMNS, household: str = HOUSEHOLD
) -> DataFrame:
    """Each repeated key with its row count and distinct households (a null household counts once)."""
    return (
        panel.groupBy(*key)
        .agg(
            F.count("*").alias("n"),
            (F.count_distinct(household) + F.max(F.col(household).isNull().cast("int"))).cast("bigint").alias("n_households"),
        )
        .where(F.col("n") > 1)
    )


def duplicate_individuals(panel: DataFrame, id_col: str = INDIVIDUAL, flag: str = DUPLICATE) -> DataFrame:
    """Ids carrying the duplicate flag (null is one id): all their rows and waves."""
    return (
        panel.where(F.col(flag))
        .groupBy(id_col)
        .agg(F.count("*").alias("n_rows"), F.count_distinct(WAVE).alias("n_waves"))
    )


def duplicate_examples(
    panel: DataFrame,
    n: int = 30,
    seed: int = 42,
    key: Sequence[str] = KEY_COLUMNS,
    id_col: str = INDIVIDUAL,
) -> DataFrame:
    """A reproducible review sample: up to ``n`` duplicated ids, one key row each.

    Ids are ranked by the MD5 of ``'<seed>:<id>'``, a deterministic draw that does
    not depend on partitioning; the top ``n`` is a bounded top-k (per-partition
    heaps, then one merge). Each picked id shows its repeated key that sorts first,
    nulls last. Fewer candidates give fewer rows.
    """
    keys = repeated_keys(panel.select(*key), key).where(F.col(id_col).isNotNull()).select(*key)
    picked = (
        keys.select(id_col)
        .distinct()
        .withColumn("_draw", F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col))))
        .orderBy("_draw")
        .limit(n)
        .select(id_col)
    )
    order = [F.col(c).asc_nulls_last() for c in key if c != id_col]
    first = Window.partitionBy(id_col).orderBy(*order)
    return (
        keys.join(F.broadcast(picked), id_col, "left_semi")
        .withColumn("_rank", F.row_number().over(first))
        .where(F.col("_rank") == 1)
        .select(*key)
    )


def multi_household_people(
    panel: DataFrame, id_col: str = INDIVIDUAL, household: str = HOUSEHOLD, year: str = SURVEY_YEAR
) -> DataFrame:
    """People listed in two or more households in one wave and year, with those households."""
    return (
        panel.where(F.col(id_col).isNotNull() & F.col(year).isNotNull() & F.col(household).isNotNull())
        .select(WAVE, year, id_col, household)
        .distinct()
        .groupBy(WAVE, year, id_col)
        .agg(F.count("*").alias("n_households"), F.array_sort(F.collect_list(household)).alias("households"))
        .where(F.col("n_households") >= 2)
    )
