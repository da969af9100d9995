"""Counts of people and rows over the panel: sizes by panel length, per year, per household.

Distinct counts of people are computed as ``count_distinct`` per group, which
Spark plans as a distinct on (group, id) followed by a count: both stages
aggregate partially, so a wave holding a third of all rows adds no hot task.
Grouping keeps null keys as a group, so groups that must not include nulls are
filtered first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotapanel.spec import HOUSEHOLD, INDIVIDUAL, LENGTH, SURVEY_YEAR, WAVE

LENGTHS = (2, 3, 4)


def people_by_length(panel: DataFrame, lengths: Sequence[int] = LENGTHS, id_col: str = INDIVIDUAL) -> DataFrame:
    """``(wave, len_2, len_3, len_4, total)``: distinct people per panel length; empty cells null."""
    known = panel.where(F.col(LENGTH).isNotNull() & F.col(id_col).isNotNull())
    counts = known.groupBy(WAVE, LENGTH).agg(F.count_distinct(id_col).alias("n"))
    wide = counts.groupBy(WAVE).pivot(LENGTH, list(lengths)).agg(F.first("n"))
    cells = [F.col(str(n)).cast("bigint").alias(f"len_{n}") for n in lengths]
    total = sum((F.coalesce(F.col(str(n)), F.lit(0)) for n in lengths), F.lit(0)).cast("bigint")
    return wide.select(WAVE, *cells, total.alias("total"))


def people_at_least(panel: DataFrame, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """``(wave, min_length, n)``: people followed at least ``min_length`` years, per wave.

    Cumulated from the exclusive counts: the longest length is its own cell, each
    shorter one adds the longer ones, so ``n`` never grows with ``min_length``.
    """
    sizes = people_by_length(panel, lengths)
    ordered = sorted(lengths)
    rows = []
    for i, n in enumerate(ordered):
        above = sum((F.coalesce(F.col(f"len_{m}"), F.lit(0)) for m in ordered[i:]), F.lit(0))
        rows.append(F.struct(F.lit(n).alias("min_length"), above.cast("bigint").alias("n")))
    return sizes.select(WAVE, F.explode(F.array(*rows)).alias("r")).select(WAVE, "r.min_length", "r.n")


def people_from_length(panel: DataFrame, wanted: DataFrame, length: str = "panel_length") -> DataFrame:
    """``(wave, length, n)`` for each wave and length in ``wanted``: people followed at least that long, whatever the lengths."""
    known = panel.where(F.col(LENGTH).isNotNull() & F.col(INDIVIDUAL).isNotNull())
    exact = known.groupBy(WAVE, LENGTH).agg(F.count_distinct(INDIVIDUAL).alias("n"))
    asked = wanted.select(F.col(WAVE).alias("_wave"), length).distinct()
    met = exact.join(asked, (F.col(WAVE) == F.col("_wave")) & (F.col(LENGTH) >= F.col(length)))
    return met.groupBy(WAVE, length).agg(F.sum("n").alias("n"))


def people_overall(panel: DataFrame) -> DataFrame:
    """One row: distinct non-null ids over all waves (not the sum of per-wave totals)."""
    return panel.agg(F.count_distinct(INDIVIDUAL).alias("n_people"))


def people_per_year(panel: DataFrame) -> DataFrame:
    """``(wave, survey_year, n_people, n_rows)`` over non-null years."""
    return (
        panel.where(F.col(SURVEY_YEAR).isNotNull())
        .groupBy(WAVE, SURVEY_YEAR)
        .agg(F.count_distinct(INDIVIDUAL).alias("n_people"), F.count("*").alias("n_rows"))
    )


def rows_by_length(panel: DataFrame) -> DataFrame:
    """``(wave, max_panel_length, n_rows)``: rows (not people) by length, zero-filled.

    The grid is the waves with a non-null length times the lengths occurring in any
    wave, filled in on the per-wave counts (a row for each wave), so the panel is read
    once. No row when nobody has a length.
    """
    known = panel.where(F.col(LENGTH).isNotNull()).groupBy(WAVE, LENGTH).agg(F.count("*").alias("n"))
    waves = known.groupBy(WAVE).agg(F.map_from_entries(F.collect_list(F.struct(LENGTH, "n"))).alias("counts"))
    lengths = F.array_distinct(F.flatten(F.collect_list(F.map_keys("counts")).over(Window.partitionBy())))
    waves = waves.withColumn("lengths", lengths)
    return waves.select(WAVE, "counts", F.explode("lengths").alias(LENGTH)).select(
        WAVE, F.col(LENGTH).cast("tinyint").alias(LENGTH), F.coalesce(F.col("counts")[F.col(LENGTH)], F.lit(0)).alias("n_rows")
    )


def length_shares(panel: DataFrame, digits: int = 1) -> DataFrame:
    """Rows by length with each cell's percentage of its wave, rounded half to even."""
    grid = rows_by_length(panel)
    wave_total = F.sum("n_rows").over(Window.partitionBy(WAVE))
    return grid.withColumn("share", F.bround(F.col("n_rows") * 100.0 / wave_total, digits))


def household_only_rows(panel: DataFrame) -> DataFrame:
    """Per wave: rows with a null id and their distinct households (null counted once); 0 when none."""
    orphan = F.col(INDIVIDUAL).isNull()
    return panel.groupBy(WAVE).agg(
        F.count_if(orphan).alias("n_rows"),
        (
            F.count_distinct(F.when(orphan, F.col(HOUSEHOLD)))
            + F.coalesce(F.max(F.when(orphan, F.col(HOUSEHOLD).isNull().cast("int"))), F.lit(0))
        )
        .cast("bigint")
        .alias("n_households"),
    )


def household_members(panel: DataFrame) -> DataFrame:
    """Per (wave, household, year), nulls as values: distinct members, rows, and whether memberless."""
    return panel.groupBy(WAVE, HOUSEHOLD, SURVEY_YEAR).agg(
        F.count_distinct(INDIVIDUAL).alias("n_members"),
        F.count("*").alias("n_rows"),
        (F.count(INDIVIDUAL) == 0).alias("memberless"),
    )


def person_followup(panel: DataFrame) -> DataFrame:
    """Per (wave, person): first and last year, distinct years, rows, households and panel length."""
    return (
        panel.where(F.col(INDIVIDUAL).isNotNull())
        .groupBy(WAVE, INDIVIDUAL)
        .agg(
            F.min(SURVEY_YEAR).alias("first_year"),
            F.max(SURVEY_YEAR).alias("last_year"),
            F.count_distinct(SURVEY_YEAR).alias("n_years"),
            F.count("*").alias("n_rows"),
            F.count_distinct(HOUSEHOLD).alias("n_households"),
            F.max(LENGTH).alias(LENGTH),
        )
    )


def cross_wave_presence(panel: DataFrame) -> DataFrame:
    """Per person over all releases: waves holding them, first and last wave, distinct years, rows."""
    return (
        panel.where(F.col(INDIVIDUAL).isNotNull())
        .groupBy(INDIVIDUAL)
        .agg(
            F.count_distinct(WAVE).alias("n_waves"),
            F.min(WAVE).alias("first_wave"),
            F.max(WAVE).alias("last_wave"),
            F.count_distinct(SURVEY_YEAR).alias("n_years"),
            F.count("*").alias("n_rows"),
        )
    )


def person_year_latest_wave(panel: DataFrame) -> DataFrame:
    """Per (person, calendar year): the latest wave holding it, how many waves do, its rows there.

    Rows are first counted per (person, year, wave), a partial aggregate; the
    latest wave and its count are then picked with ``max`` over a struct, so no
    window sorts whole groups.
    """
    per_wave = (
        panel.where(F.col(INDIVIDUAL).isNotNull() & F.col(SURVEY_YEAR).isNotNull())
        .groupBy(INDIVIDUAL, SURVEY_YEAR, WAVE)
        .agg(F.count("*").alias("n_rows"))
    )
    return (
        per_wave.groupBy(INDIVIDUAL, SURVEY_YEAR)
        .agg(F.max(F.struct(WAVE, "n_rows")).alias("latest"), F.count("*").alias("n_waves"))
        .select(INDIVIDUAL, SURVEY_YEAR, F.col("latest.wave").alias(WAVE), "n_waves", F.col("latest.n_rows").alias("n_rows"))
    )


def panel_lengths(panel: DataFrame, id_col: str = "FKIMLIK") -> DataFrame:
    """Per (wave, person): the panel length and the person's rows in the wave."""
    return (
        panel.where(F.col(id_col).isNotNull())
        .groupBy(WAVE, id_col)
        .agg(F.max(LENGTH).alias(LENGTH), F.count("*").alias("n_rows"))
    )


def balanced_panel(panel: DataFrame, wave: str, min_length: int) -> DataFrame:
    """Person-years of the wave's balanced panel of people followed at least ``min_length`` years.

    Every such row is kept, with the person's largest ``min_length``-year panel
    weight over their rows in the wave (null if none; zero is a weight).
    """
    if min_length not in LENGTHS:
        raise ValueError(f"min_length must be one of {LENGTHS}")
    weight = f"panel_weight_{min_length}y"
    rows = panel.where(
        (F.col(WAVE) == wave) & F.col(INDIVIDUAL).isNotNull() & (F.col(LENGTH) >= min_length)
    ).select(WAVE, INDIVIDUAL, HOUSEHOLD, SURVEY_YEAR, LENGTH, weight)
    weights = rows.groupBy(INDIVIDUAL).agg(F.max(weight).alias("panel_weight"))
    return rows.join(weights, INDIVIDUAL, "left").select(
        WAVE, INDIVIDUAL, HOUSEHOLD, SURVEY_YEAR, LENGTH, "panel_weight"
    )
