"""Release checks of the pooled panel. Each returns its detail rows; none stops a job.

Checks that need only a few columns select them first, so Parquet scans and
shuffles stay narrow however wide the panel is. Per-wave results are tiny (one
row per wave, or per wave and length), so their windows (``lag`` across waves,
shares within a wave) run on a handful of rows after the aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotapanel.functions.casting import lenient_integer
from rotapanel.functions.nulls import null_tokens_to_null
from rotapanel.functions.waves import wave_first_year, wave_last_year
from rotapanel.operators.counts import length_shares, people_from_length
from rotapanel.operators.stats import median_sketch, refine_median
from rotapanel.session import reliable_checkpoint
from rotapanel.spec import (
    AGE,
    BANDED_AGE_WAVES,
    INCOME,
    INDIVIDUAL,
    KEY_COLUMNS,
    LENGTH,
    METRIC_DRIFT_LIMITS,
    NULL_TOKENS,
    SEX,
    SHARE_DRIFT_LIMIT,
    SURVEY_YEAR,
    URBAN,
    WAVE,
)


def year_range_check(panel: DataFrame) -> DataFrame:
    """Waves with rows whose survey year lies outside the span the label names (bounds included).

    A null year is not a violation. Only violating waves appear.
    """
    lo, hi = wave_first_year(F.col(WAVE)), wave_last_year(F.col(WAVE))
    outside = ~F.col(SURVEY_YEAR).between(lo, hi)
    return (
        panel.select(WAVE, SURVEY_YEAR)
        .groupBy(WAVE)
        .agg(F.count_if(outside).alias("n_bad"))
        .where(F.col("n_bad") > 0)
        .select(WAVE, lo.alias("first_year"), hi.alias("last_year"), "n_bad")
    )


def raw_roster_counts(person_roster: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Distinct people per (wave, year) straight from the raw roster text, reading only id and year.

    Token ids do not count; the year is parsed leniently (``'2021.0'`` is 2021) and
    rows without a year are dropped.
    """
    parsed = person_roster.select(
        WAVE,
        null_tokens_to_null(F.col("FKIMLIK"), tokens).alias("id"),
        lenient_integer(null_tokens_to_null(F.col("FK010"), tokens)).alias("year"),
    ).where(F.col("year").isNotNull())
    return parsed.groupBy(WAVE, "year").agg(F.count_distinct("id").alias("n_raw"), F.count("*").alias("n_rows"))


def raw_count_check(panel: DataFrame, person_roster: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Pooled against raw distinct people per (wave, year); a group on one side only is a mismatch."""
    pooled = (
        panel.where(F.col(SURVEY_YEAR).isNotNull())
        .groupBy(WAVE, F.col(SURVEY_YEAR).cast("int").alias(SURVEY_YEAR))
        .agg(F.count_distinct(INDIVIDUAL).alias("n_pooled"))
    )
    raw = raw_roster_counts(person_roster, tokens).select(WAVE, F.col("year").alias(SURVEY_YEAR), "n_raw")
    delta = F.col("n_pooled") - F.col("n_raw")
    return pooled.join(raw, [WAVE, SURVEY_YEAR], "full").select(
        WAVE,
        SURVEY_YEAR,
        "n_pooled",
        "n_raw",
        delta.alias("delta"),
        F.coalesce(delta != 0, F.lit(True)).alias("mismatch"),
    )


def published_size_check(panel: DataFrame, published: DataFrame) -> DataFrame:
    """Each published (wave, length, figure) against people followed at least that long.

    A wave absent from the panel, or with nobody that long, is observed as 0 and
    reported as a mismatch. Repeated published rows stay repeated.
    """
    observed = people_from_length(panel, published).withColumnRenamed("n", "observed")
    obs = F.coalesce(F.col("observed"), F.lit(0)).cast("bigint")
    return published.join(observed, [WAVE, "panel_length"], "left").select(
        WAVE,
        F.col("panel_length").cast("int").alias("panel_length"),
        F.col("published").cast("bigint").alias("published"),
        obs.alias("observed"),
        (obs - F.col("published")).cast("bigint").alias("delta"),
    )


def null_key_check(panel: DataFrame, key: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Nulls in each key column; any non-zero count is a finding."""
    counts = panel.select(*key).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in key])
    return counts.unpivot([], list(key), "column", "n_null")


def share_drift_check(panel: DataFrame, limit: float = SHARE_DRIFT_LIMIT) -> DataFrame:
    """Change of each length's (rounded) row share between consecutive waves; flagged above ``limit``."""
    shares = length_shares(panel)
    w = Window.partitionBy(LENGTH).orderBy(WAVE)
    paired = shares.select(
        LENGTH,
        F.lag(WAVE).over(w).alias("from_wave"),
        F.col(WAVE).alias("to_wave"),
        (F.col("share") - F.lag("share").over(w)).alias("delta"),
    ).where(F.col("from_wave").isNotNull())
    return paired.withColumn("flagged", F.abs("delta") > F.lit(limit))


def last_year_snapshot(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of each wave in its latest observed survey year (not necessarily the label's last year).

    The latest year per wave is a partial aggregate with one row per wave, which is
    broadcast back: a window over ``wave`` alone would put each wave in one task.
    """
    latest = panel.groupBy(WAVE).agg(F.max(SURVEY_YEAR).alias("_last"))
    cols = list(dict.fromkeys([WAVE, SURVEY_YEAR, *columns]))
    narrow = panel.select(*cols)
    return narrow.join(
        F.broadcast(latest), (narrow[WAVE] == latest[WAVE]) & (narrow[SURVEY_YEAR] == latest["_last"]), "left_semi"
    )


def last_observed_year(panel: DataFrame) -> DataFrame:
    """Per wave: latest observed survey year, with rows and distinct people in it.

    Counted for every year in one pass; the latest is then taken from that small table.
    """
    by_year = panel.groupBy(WAVE, SURVEY_YEAR).agg(F.count("*").alias("n_rows"), F.count_distinct(INDIVIDUAL).alias("n_people"))
    return by_year.groupBy(WAVE).agg(
        F.max(SURVEY_YEAR).alias("last_year"),
        *[F.coalesce(F.max_by(n, SURVEY_YEAR), F.lit(0)).alias(n) for n in ("n_rows", "n_people")],
    )


def _metric_columns(
    panel: DataFrame, banded_age_waves: Sequence[str], sex: str, age: str, urban: str
) -> list:
    """Share female, mean age (suppressed where age is banded) and share urban; each skipped if its column is absent."""
    out = []
    if sex in panel.columns:
        out.append((F.avg((F.col(sex) == 2).cast("double")) * 100).alias("pct_female"))
    else:
        out.append(F.lit(None).cast("double").alias("pct_female"))
    if age in panel.columns:
        out.append(F.avg(F.when(~F.col(WAVE).isin(list(banded_age_waves)), F.col(age))).alias("mean_age"))
    else:
        out.append(F.lit(None).cast("double").alias("mean_age"))
    if urban in panel.columns:
        out.append((F.avg((F.col(urban) == 1).cast("double")) * 100).alias("pct_urban"))
    else:
        out.append(F.lit(None).cast("double").alias("pct_urban"))
    return out


def snapshot_profile(
    panel: DataFrame,
    banded_age_waves: Sequence[str] = BANDED_AGE_WAVES,
    sex: str = SEX,
    age: str = AGE,
    urban: str = URBAN,
    income: str = INCOME,
    digits: int = 1,
) -> DataFrame:
    """Latest-year profile by wave and length: size, % female, mean age, % urban, median income.

    Shares and means ignore nulls; the median is exact, over person rows (so a
    household counts once per member). All four are rounded half to even.
    """
    present = [c for c in (sex, age, urban, income) if c in panel.columns]
    # The snapshot is read twice (the aggregate with the median's sketch, then the
    # median's band), so it is materialised once: one year per wave, a few columns.
    snap = reliable_checkpoint(last_year_snapshot(panel, [LENGTH, *present]).where(F.col(LENGTH).isNotNull()))
    keys = [WAVE, LENGTH]
    metrics = _metric_columns(snap, banded_age_waves, sex, age, urban)
    if income in present:
        stats = snap.groupBy(*keys).agg(F.count("*").alias("n"), *metrics, *median_sketch(income))
        med = refine_median(snap, keys, income, stats, "median_hh_income")
        stats = stats.join(med, keys, "left")
    else:
        stats = snap.groupBy(*keys).agg(F.count("*").alias("n"), *metrics).withColumn(
            "median_hh_income", F.lit(None).cast("double")
        )
    return stats.select(
        *keys,
        "n",
        *[F.bround(c, digits).alias(c) for c in ("pct_female", "mean_age", "pct_urban", "median_hh_income")],
    )


def wave_metrics(
    panel: DataFrame,
    banded_age_waves: Sequence[str] = BANDED_AGE_WAVES,
    sex: str = SEX,
    age: str = AGE,
    urban: str = URBAN,
) -> DataFrame:
    """Per wave, over all latest-year rows: unrounded % female, mean age and % urban.

    Computed for every year in one pass; the latest is then taken from that small table.
    A wave without any year has null metrics.
    """
    by_year = panel.groupBy(WAVE, SURVEY_YEAR).agg(*_metric_columns(panel, banded_age_waves, sex, age, urban))
    return by_year.groupBy(WAVE).agg(*[F.max_by(m, SURVEY_YEAR).alias(m) for m in ("pct_female", "mean_age", "pct_urban")])


def metric_drift_check(
    panel: DataFrame,
    limits: Sequence[tuple[str, float]] = METRIC_DRIFT_LIMITS,
    banded_age_waves: Sequence[str] = BANDED_AGE_WAVES,
) -> DataFrame:
    """Moves of each metric between consecutive waves (all waves, in label order), flagged above its limit.

    A null on either side of a pair gives no row; pairs are never bridged over a gap.
    """
    names = [m for m, _ in limits]
    long = wave_metrics(panel, banded_age_waves).unpivot([WAVE], names, "metric", "value")
    w = Window.partitionBy("metric").orderBy(WAVE)
    paired = long.select(
        "metric",
        F.lag(WAVE).over(w).alias("from_wave"),
        F.col(WAVE).alias("to_wave"),
        F.lag("value").over(w).alias("before"),
        F.col("value").alias("after"),
    ).where(F.col("before").isNotNull() & F.col("after").isNotNull())
    limit = F.lit(None).cast("double")
    for m, lim in limits:
        limit = F.when(F.col("metric") == m, F.lit(float(lim))).otherwise(limit)
    delta = F.col("after") - F.col("before")
    return paired.select("metric", "from_wave", "to_wave", delta.alias("delta"), (F.abs(delta) > limit).alias("flagged"))


def weight_smoothness_check(
    panel: DataFrame,
    weights: Sequence[str] = ("panel_weight_2y", "panel_weight_3y", "panel_weight_4y"),
    limit: float = 0.25,
) -> DataFrame:
    """Relative change of each panel weight's total between consecutive waves, flagged above ``limit``.

    A balanced-panel weight grosses its panel up to the population, so its total
    (the estimated population) should move slowly from one release to the next; a
    jump points at a re-based or mis-scaled weight. A person counts once in a wave, with
    their largest weight, however many rows they have. Per wave and weight: the people carrying
    it, the total and mean over them, and the change of the total since the previous wave
    that carries the weight. ``flagged`` when ``|total_to / total_from - 1| > limit``.
    """
    present = [w for w in weights if w in panel.columns]
    if not present:
        raise ValueError("the panel has none of the weight columns")
    people = panel.where(F.col(INDIVIDUAL).isNotNull()).groupBy(WAVE, INDIVIDUAL).agg(*[F.max(w).alias(w) for w in present])
    figures = people.groupBy(WAVE).agg(
        F.array(
            *[
                F.struct(F.lit(w).alias("weight"), F.count(w).alias("n_people"), F.sum(w).alias("total"), F.avg(w).alias("mean"))
                for w in present
            ]
        ).alias("figures")
    )
    per_wave = figures.select(WAVE, F.inline("figures")).where("n_people > 0")
    order = Window.partitionBy("weight").orderBy(WAVE)
    paired = per_wave.select(
        "weight",
        F.lag(WAVE).over(order).alias("from_wave"),
        F.col(WAVE).alias("to_wave"),
        F.lag("n_people").over(order).alias("n_from"),
        F.col("n_people").alias("n_to"),
        F.lag("total").over(order).alias("total_from"),
        F.col("total").alias("total_to"),
        F.lag("mean").over(order).alias("mean_from"),
        F.col("mean").alias("mean_to"),
    ).where(F.col("from_wave").isNotNull())
    change = F.try_divide(F.col("total_to"), F.col("total_from")) - 1
    return paired.withColumn("rel_change", change).withColumn(
        "flagged", F.coalesce(F.abs(F.col("rel_change")) > F.lit(limit), F.lit(True))
    )
