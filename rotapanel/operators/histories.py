"""People over time: activity spells, one history from overlapping releases, revisions and contradictions between them.

Neighbouring releases publish many of the same person-years. Two of them write ids with
spaces, so ids and other text are compared without spaces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rotapanel.spec import AGE, BANDED_AGE_WAVES, CALENDAR, CROSS_WEIGHT, DUPLICATE, HOUSEHOLD, INDIVIDUAL, LENGTH, SURVEY_YEAR, WAVE

PERSON_YEAR = (INDIVIDUAL, HOUSEHOLD, SURVEY_YEAR)
#: Columns that hold for one release only.
OF_ONE_WAVE = (LENGTH, DUPLICATE, CROSS_WEIGHT, "panel_weight_2y", "panel_weight_3y", "panel_weight_4y")


def without_spaces(panel: DataFrame) -> DataFrame:
    """``panel`` with all spaces taken out of its text columns."""
    text = [f.name for f in panel.schema if isinstance(f.dataType, T.StringType) and f.name != WAVE]
    return panel.withColumns({c: F.replace(F.col(c), F.lit(" "), F.lit("")) for c in text})


def activity_spells(panel: DataFrame, calendar: Sequence[str] = CALENDAR) -> DataFrame:
    """Spells of one activity: the longest runs of months for which a person reports the same one in a wave.

    ``calendar`` names the columns for January to December. A month is unknown where the
    person's rows give no activity or several; unknown months and missing years end a
    spell, the end of a year does not. ``start_seen`` and ``end_seen`` tell whether the
    month next to the spell is known, so that the change itself was observed.

    Each person-year is first cut into its own runs, mostly one or two, which are then
    joined over the years of a person.
    """
    known = panel.where(F.col(INDIVIDUAL).isNotNull() & F.col(SURVEY_YEAR).isNotNull())
    month = [F.when(F.min(c) == F.max(c), F.min(c)) if c in panel.columns else F.lit(None).cast("tinyint") for c in calendar]
    years = known.groupBy(WAVE, INDIVIDUAL, SURVEY_YEAR).agg(F.array(*month).alias("months"))
    months = F.col("months")
    starts = F.filter(F.sequence(F.lit(0), F.lit(len(calendar) - 1)), lambda i: (i == 0) | ~months[i].eqNullSafe(months[F.greatest(i - 1, F.lit(0))]))
    january = F.col(SURVEY_YEAR).cast("int") * 12
    years = years.select(WAVE, INDIVIDUAL, "months", january.alias("january"), starts.alias("starts"))
    runs = F.transform(
        "starts",
        lambda start, k: F.struct(
            (F.col("january") + start).alias("first"),
            (F.col("january") + F.coalesce(F.try_element_at("starts", k + 2), F.lit(len(calendar))) - 1).alias("last"),
            months[start].alias("activity"),
        ),
    )
    runs = years.select(WAVE, INDIVIDUAL, F.inline(runs)).where(F.col("activity").isNotNull())
    person = Window.partitionBy(WAVE, INDIVIDUAL).orderBy("first")
    follows = F.coalesce(F.lag("last").over(person) == F.col("first") - 1, F.lit(False))
    followed = F.coalesce(F.lead("first").over(person) == F.col("last") + 1, F.lit(False))
    same = follows & (F.lag("activity").over(person) == F.col("activity"))
    runs = runs.select("*", follows.alias("follows"), followed.alias("followed"), (~same).cast("int").alias("new"))
    runs = runs.withColumn("spell", F.sum("new").over(person))

    def year_month(ordinal: Column) -> Column:
        return F.format_string("%04d-%02d", F.floor(ordinal / 12), ordinal % 12 + 1)

    first, last = F.min("first"), F.max("last")
    return runs.groupBy(WAVE, INDIVIDUAL, "spell", "activity").agg(
        year_month(first).alias("start_month"),
        year_month(last).alias("end_month"),
        (last - first + 1).cast("int").alias("n_months"),
        F.min_by("follows", "first").alias("start_seen"),
        F.max_by("followed", "first").alias("end_seen"),
    ).select(WAVE, INDIVIDUAL, "start_month", "end_month", "activity", "n_months", "start_seen", "end_seen")


def overlap_revisions(panel: DataFrame, waves: DataFrame) -> DataFrame:
    """Per pair of neighbouring waves and column: person-years in both, and how many have other values in the later one.

    A person-year's value in a wave is the set of values on its rows, null being a value, so
    repeated rows change nothing. A column that one wave lacks is null there. All columns are
    compared in one pass: rows are brought together by person-year once, and each wave is held
    against the next one that has the person-year. ``waves`` lists the panel's waves.
    """
    compared = [c for c in panel.columns if c not in (WAVE, *PERSON_YEAR, LENGTH, DUPLICATE)]
    labels = sorted(r[WAVE] for r in waves.select(WAVE).distinct().collect())
    rows = without_spaces(panel).where(" AND ".join(f"{c} IS NOT NULL" for c in PERSON_YEAR)).repartition(*PERSON_YEAR)
    waves = rows.groupBy(*PERSON_YEAR, WAVE).agg(F.collect_set(F.struct(*compared)).alias("now"))
    history = Window.partitionBy(*PERSON_YEAR).orderBy(WAVE)
    pairs = waves.select(
        F.col(WAVE).alias("from_wave"), F.lead(WAVE).over(history).alias("to_wave"), "now", F.lead("now").over(history).alias("next")
    )
    neighbours = F.concat_ws(" ", "from_wave", "to_wave").isin([f"{a} {b}" for a, b in zip(labels, labels[1:])])
    single = (F.size("now") == 1) & (F.size("next") == 1)

    def differs(c: str) -> Column:
        now, following = F.col("now")[c], F.col("next")[c]
        sets = F.sort_array(F.array_distinct(now)) != F.sort_array(F.array_distinct(following))
        return F.when(single, ~now[0].eqNullSafe(following[0])).otherwise(sets)

    changed = [F.count_if(differs(c)).alias(c) for c in compared]
    counts = pairs.where(neighbours).groupBy("from_wave", "to_wave").agg(F.count("*").alias("n_shared"), *changed)
    return counts.unpivot(["from_wave", "to_wave", "n_shared"], compared, "column", "n_changed").select(
        "from_wave", "to_wave", "column", "n_shared", "n_changed"
    )


def merged_history(panel: DataFrame, banded_age_waves: Sequence[str] = BANDED_AGE_WAVES) -> DataFrame:
    """One row per person, household and year over all releases, each value from the newest release that has it.

    ``n_waves`` counts the releases with the row and ``last_wave`` names the newest. Where a
    release gives several values, the largest is taken. Ages in bands count as missing.
    Weights, panel length and duplicate flag belong to one release and are left out.
    """
    rows = without_spaces(panel).where(" AND ".join(f"{c} IS NOT NULL" for c in PERSON_YEAR)).repartition(*PERSON_YEAR)
    if AGE in panel.columns:
        rows = rows.withColumn(AGE, F.when(~F.col(WAVE).isin(list(banded_age_waves)), F.col(AGE)))
    merged = [c for c in panel.columns if c not in (WAVE, *PERSON_YEAR, *OF_ONE_WAVE)]
    newest = [F.max(F.when(F.col(c).isNotNull(), F.struct(WAVE, c)))[c].alias(c) for c in merged]
    return rows.groupBy(*PERSON_YEAR).agg(
        F.size(F.collect_set(WAVE)).cast("bigint").alias("n_waves"), F.max(WAVE).alias("last_wave"), *newest
    )


def trait_conflicts(panel: DataFrame, traits: dict[str, str]) -> DataFrame:
    """People with several values of a trait that should last: the values, and the one found in most waves and years.

    ``traits`` maps a trait's column to the name reported. Ties go to the smallest value as text.
    """
    rows = without_spaces(panel).where(F.col(INDIVIDUAL).isNotNull())
    cells = F.array(*[F.struct(F.lit(name).alias("trait"), F.col(c).cast("string").alias("value")) for c, name in traits.items()])
    found = rows.select(INDIVIDUAL, WAVE, SURVEY_YEAR, F.inline(cells)).where(F.col("value").isNotNull()).distinct()
    counted = found.groupBy(INDIVIDUAL, "trait", "value").agg(F.count("*").alias("n"))
    return (
        counted.groupBy(INDIVIDUAL, "trait")
        .agg(
            F.array_sort(F.collect_list("value")).alias("seen_values"),
            F.min(F.struct((-F.col("n")).alias("rank"), "value"))["value"].alias("usual_value"),
        )
        .where(F.size("seen_values") > 1)
    )
