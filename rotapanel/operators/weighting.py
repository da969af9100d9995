"""Weights of the four-year panel, corrected for people who dropped out of it."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotapanel.functions.waves import wave_last_year
from rotapanel.spec import AGE, BANDED_AGE_WAVES, CROSS_WEIGHT, INDIVIDUAL, PANEL_WEIGHT_4Y, SEX, SURVEY_YEAR, WAVE

#: Age groups start at these ages.
AGE_GROUPS = (0, 15, 40, 65)


def raking_factors(cells: pd.DataFrame, rounds: int) -> np.ndarray:
    """The factor of each cell (``sex``, ``band``, ``target``, ``base``) after so many rounds of fitting both margins.

    A margin's category is left as it is while its target or its current sum is 0.
    """
    factor, base, target = np.ones(len(cells)), cells["base"].to_numpy(float), cells["target"].to_numpy(float)
    margins = [pd.factorize(cells[m])[0] for m in ("sex", "band")]
    wanted = [np.bincount(m, target) for m in margins]
    for _ in range(rounds):
        for margin, goal in zip(margins, wanted):
            now = np.bincount(margin, base * factor)
            fits = (goal != 0) & (now != 0)
            factor *= np.where(fits, goal / np.where(fits, now, 1), 1)[margin]
    return factor


def attrition_weights(
    panel: DataFrame, rounds: int = 100, age_groups: Sequence[int] = AGE_GROUPS, banded_age_waves: Sequence[str] = BANDED_AGE_WAVES
) -> DataFrame:
    """``wave, individual_id, base_weight, weight``: four-year weights fitted to the full sample of the wave's last year.

    Sums by sex and by age group are matched in turn (raking). A person's weight changes by
    factors of their sex and age group alone, so the rounds run over a table with one row for
    each wave, sex and age group, however many people there are. People without sex or age
    in the last year count nowhere, nor do waves that give ages in bands.
    """
    last = F.col(SURVEY_YEAR) == wave_last_year(F.col(WAVE))
    people = (
        panel.where(F.col(INDIVIDUAL).isNotNull() & ~F.col(WAVE).isin(list(banded_age_waves)))
        .groupBy(WAVE, INDIVIDUAL)
        .agg(
            *[F.max(F.when(last, F.col(c))).alias(c) for c in (SEX, AGE, CROSS_WEIGHT)],
            F.max(PANEL_WEIGHT_4Y).alias("base_weight"),
        )
        .where(F.col(SEX).isNotNull() & F.col(AGE).isNotNull())
    )
    band = F.size(F.filter(F.array(*[F.lit(a) for a in age_groups[1:]]), lambda start: start <= F.col(AGE)))
    people = people.withColumn("band", band)
    positive = {"target": CROSS_WEIGHT, "base": "base_weight"}
    cells = people.groupBy(WAVE, F.col(SEX).alias("sex"), "band").agg(
        *[F.coalesce(F.sum(F.when(F.col(c) > 0, F.col(c))), F.lit(0.0)).alias(name) for name, c in positive.items()]
    )

    def fit(of_wave: pd.DataFrame) -> pd.DataFrame:
        return of_wave[[WAVE, "sex", "band"]].assign(factor=raking_factors(of_wave, rounds))

    factors = cells.groupBy(WAVE).applyInPandas(fit, f"{WAVE} string, sex tinyint, band int, factor double")
    return (
        people.where(F.col("base_weight") > 0)
        .withColumnRenamed(SEX, "sex")
        .join(F.broadcast(factors), [WAVE, "sex", "band"])
        .select(WAVE, INDIVIDUAL, "base_weight", (F.col("base_weight") * F.col("factor")).alias("weight"))
    )
