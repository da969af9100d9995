"""Income figures of the survey: equivalised income, poverty, inequality, mobility and their precision.

A household's income is shared by its members: it is divided by the sum of their
equivalence weights, and every member has the result. Figures weigh members to the
population by their cross-sectional weight. Lines repeated in a release count once,
because a member's values are the largest on their rows.

Weights are added as decimals, so that running totals do not depend on the order of
rows and "half of all weight" is met exactly or not at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotapanel.functions.waves import wave_first_year, wave_last_year
from rotapanel.operators.stats import running_totals
from rotapanel.spec import (
    CROSS_WEIGHT,
    EQUIVALENCE,
    HOUSEHOLD,
    INCOME,
    INDIVIDUAL,
    PANEL_WEIGHT_4Y,
    SURVEY_YEAR,
    WAVE,
)

HOME = (WAVE, SURVEY_YEAR, HOUSEHOLD)
YEARLY = (WAVE, SURVEY_YEAR)
#: Columns of the panel that the figures need.
INCOME_COLUMNS = (*HOME, INDIVIDUAL, EQUIVALENCE, CROSS_WEIGHT, PANEL_WEIGHT_4Y, INCOME)
#: The poverty line as a share of median income.
LINE_SHARE = 0.6


def exact(weight: Column) -> Column:
    """A weight as a decimal with twelve places."""
    return weight.cast("decimal(28,12)")


def member_incomes(panel: DataFrame) -> DataFrame:
    """``wave, survey_year, household_id, individual_id, income, weight``: members with a known income, once per household.

    Income is unknown, and the members are left out, where the household's income or any
    member's equivalence weight is missing, or those weights add up to 0.
    """
    placed = panel.where(F.col(HOUSEHOLD).isNotNull() & F.col(SURVEY_YEAR).isNotNull())
    members = placed.groupBy(*HOME, INDIVIDUAL).agg(
        F.max(F.col(EQUIVALENCE).cast("double")).alias("_units"), F.max(CROSS_WEIGHT).alias("weight"), F.max(INCOME).alias("_income")
    )
    person = F.col(INDIVIDUAL).isNotNull()
    homes = members.groupBy(*HOME).agg(
        F.max("_income").alias("_income"),
        F.sum(F.when(person, F.col("_units"))).alias("_units"),
        F.count_if(person & F.col("_units").isNull()).alias("_unsized"),
    )
    income = F.when(F.col("_unsized") == 0, F.try_divide("_income", "_units"))
    homes = homes.select(*HOME, income.alias("income")).where(F.col("income").isNotNull())
    return members.where(person).select(*HOME, INDIVIDUAL, "weight").join(homes, list(HOME)).select(*HOME, INDIVIDUAL, "income", "weight")


def income_distribution(members: DataFrame, keys: Sequence[str] = YEARLY) -> DataFrame:
    """``keys, income, weight, n``: weight and number of members at each income, for members with a positive weight."""
    counted = members.where(F.col("weight") > 0)
    return counted.groupBy(*keys, "income").agg(F.sum(exact(F.col("weight"))).alias("weight"), F.count("*").alias("n"))


def indicators(distribution: DataFrame, keys: Sequence[str] = YEARLY) -> DataFrame:
    """``keys, n_people, median_income, poverty_line, poverty_rate, gini`` of each group.

    The median is the smallest income that at least half of all weight does not exceed.
    The Gini index compares all pairs of members. In order of income, a member stands
    above ``upto - weight`` and below ``total - upto`` of the weight, so running totals
    give the sum over pairs. It is 0 where all incomes are equal, and null where their
    weighted sum is 0. There are as many groups as waves and years, so their medians are
    small enough for every task.
    """
    keys = list(keys)
    ranked = running_totals(distribution, keys, "income", "weight")
    medians = ranked.groupBy(*keys).agg(F.min(F.when(2 * F.col("upto") >= F.col("total"), F.col("income"))).alias("median_income"))
    medians = medians.withColumn("poverty_line", F.lit(LINE_SHARE) * F.col("median_income"))
    mass = F.col("weight").cast("double") * F.col("income")
    rank = (F.col("upto") - F.col("weight") + F.col("upto") - F.col("total")).cast("double")
    poor = F.sum(F.when(F.col("income") < F.col("poverty_line"), F.col("weight")))
    total = F.max("total").cast("double")
    return (
        ranked.join(F.broadcast(medians), keys)
        .groupBy(*keys, "median_income", "poverty_line")
        .agg(
            F.sum("n").alias("n_people"),
            (100 * F.coalesce(poor.cast("double"), F.lit(0.0)) / total).alias("poverty_rate"),
            F.try_divide(F.sum(mass * rank), total * F.sum(mass)).alias("gini"),
        )
        .select(*keys, "n_people", "median_income", "poverty_line", "poverty_rate", "gini")
    )


def income_indicators(panel: DataFrame) -> DataFrame:
    """Per wave and year: median equivalised income, poverty line, poverty rate in percent and Gini index."""
    return indicators(income_distribution(member_incomes(panel)))


def persistent_poverty(panel: DataFrame) -> DataFrame:
    """Per wave: people of the four-year panel, and those poor in its last year and in two or more of the three before.

    Each year is held against its own poverty line. A person listed in several households
    is poor if they are in one of them. Counted are people whose poverty is known in every
    year of the wave's label and whose four-year weight is above 0.
    """
    members = member_incomes(panel)
    lines = indicators(income_distribution(members)).select(*YEARLY, "poverty_line")
    first, last = wave_first_year(F.col(WAVE)), wave_last_year(F.col(WAVE))
    years = (
        members.where(F.col(SURVEY_YEAR).between(first, last))
        .join(F.broadcast(lines), list(YEARLY))
        .groupBy(WAVE, INDIVIDUAL, SURVEY_YEAR)
        .agg(F.max(F.col("income") < F.col("poverty_line")).alias("poor"))
    )
    final = F.col(SURVEY_YEAR) == last
    people = (
        years.groupBy(WAVE, INDIVIDUAL)
        .agg(
            F.count("*").alias("n_years"),
            F.count_if(F.col("poor") & final).alias("poor_last"),
            F.count_if(F.col("poor") & ~final).alias("poor_before"),
        )
        .where(F.col("n_years") == last - first + 1)
    )
    weights = panel.where(F.col(INDIVIDUAL).isNotNull()).groupBy(WAVE, INDIVIDUAL).agg(F.max(PANEL_WEIGHT_4Y).alias("weight"))
    persistent = (F.col("poor_last") == 1) & (F.col("poor_before") >= 2)
    weight = F.sum(exact(F.col("weight"))).cast("double")
    of_them = F.sum(F.when(persistent, exact(F.col("weight")))).cast("double")
    return (
        people.join(weights.where(F.col("weight") > 0), [WAVE, INDIVIDUAL])
        .groupBy(WAVE)
        .agg(
            F.count("*").alias("n_people"),
            F.count_if(persistent).alias("n_persistent"),
            (100 * F.coalesce(of_them, F.lit(0.0)) / weight).alias("persistent_rate"),
        )
    )


def income_mobility(panel: DataFrame, parts: int = 5) -> DataFrame:
    """Per wave, year and fifth of the income distribution: how many people are in each fifth a year later.

    Equal incomes share a fifth. People with incomes in several households in a year
    have no fifth in it. ``share`` is in percent of the weight that a fifth had before.
    """
    counted = member_incomes(panel).where(F.col("weight") > 0)
    people = (
        counted.groupBy(WAVE, INDIVIDUAL, SURVEY_YEAR)
        .agg(F.count("*").alias("_homes"), F.max("income").alias("income"), F.max("weight").alias("weight"))
        .where(F.col("_homes") == 1)
    )
    ranked = running_totals(income_distribution(people), YEARLY, "income", "weight")
    reached = [F.min(F.when(parts * F.col("upto") >= k * F.col("total"), F.col("income"))) for k in range(1, parts)]
    cutoffs = ranked.groupBy(*YEARLY).agg(F.array(*reached).alias("cutoffs"))
    fifth = 1 + F.size(F.filter("cutoffs", lambda c: c < F.col("income")))
    placed = people.join(F.broadcast(cutoffs), list(YEARLY)).select(WAVE, INDIVIDUAL, SURVEY_YEAR, "weight", fifth.alias("fifth"))
    later = Window.partitionBy(WAVE, INDIVIDUAL).orderBy(SURVEY_YEAR)
    moves = placed.select(
        WAVE,
        F.col(SURVEY_YEAR).alias("from_year"),
        F.col("fifth").alias("from_fifth"),
        F.when(F.lead(SURVEY_YEAR).over(later) == F.col(SURVEY_YEAR) + 1, F.lead("fifth").over(later)).alias("to_fifth"),
        exact(F.col("weight")).alias("weight"),
    ).where(F.col("to_fifth").isNotNull())
    start = [WAVE, "from_year", "from_fifth"]
    table = moves.groupBy(*start, "to_fifth").agg(F.count("*").alias("n_people"), F.sum("weight").alias("_weight"))
    share = 100 * F.col("_weight").cast("double") / F.sum("_weight").over(Window.partitionBy(*start)).cast("double")
    return table.select(*start, "to_fifth", "n_people", share.alias("share"))


def indicator_precision(panel: DataFrame, sub_samples: DataFrame) -> DataFrame:
    """Per wave and year: median income, poverty rate and Gini index with their standard errors.

    The survey's sub-samples are drawn alike, so leaving out one at a time and computing
    everything again (a delete-a-group jackknife) shows how much the figures depend on who
    was drawn. ``sub_samples`` gives ``wave, survey_year, household_id, sub_sample``, one row
    for a household; households without one are never left out. Years with fewer than two
    sub-samples are left out.
    """
    everyone = -1_000_000
    members = member_incomes(panel).join(sub_samples, list(HOME), "left")
    spread = income_distribution(members, [*YEARLY, "sub_sample"])
    groups = spread.groupBy(*YEARLY).agg(F.collect_set("sub_sample").alias("groups")).where(F.size("groups") >= 2)
    others = F.filter("groups", lambda g: ~F.col("sub_sample").eqNullSafe(g))
    without = spread.join(F.broadcast(groups), list(YEARLY)).select(
        *YEARLY, "income", "weight", "n", F.explode(F.concat(F.array(F.lit(everyone)), others.cast("array<int>"))).alias("left_out")
    )
    keys = [*YEARLY, "left_out"]
    figures = indicators(without.groupBy(*keys, "income").agg(F.sum("weight").cast("decimal(38,12)").alias("weight"), F.sum("n").alias("n")), keys)
    whole = F.col("left_out") == everyone
    n_groups = F.count_if(~whole)

    def error(figure: str) -> Column:
        part = F.when(~whole, F.col(figure))
        spread_of = F.when(F.max(part) == F.min(part), F.lit(0.0)).otherwise(F.sqrt((n_groups - 1) * F.var_pop(part)))
        return F.when(F.count(part) == n_groups, spread_of)

    columns = [n_groups.alias("n_groups")]
    for figure, name in (("median_income", "median_se"), ("poverty_rate", "poverty_se"), ("gini", "gini_se")):
        columns += [F.max(F.when(whole, F.col(figure))).alias(figure), error(figure).alias(name)]
    return figures.groupBy(*YEARLY).agg(*columns)
