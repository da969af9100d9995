"""Verdicts: one line per release check, and the status text a release manifest carries.

Each line is a one-row aggregate over a check's (small) detail rows, built with
column expressions; the lines are unioned, so the whole report is one Spark plan
and nothing is formatted on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotapanel.operators.duplicates import duplicate_key_check
from rotapanel.plans.checks import (
    metric_drift_check,
    null_key_check,
    published_size_check,
    raw_count_check,
    share_drift_check,
    year_range_check,
)
from rotapanel.spec import KEY_COLUMNS, METRIC_DRIFT_LIMITS

DASH = "—"
ARROW = "→"


def _verdict(check: str, rows: DataFrame, finding: Column, failing_word: str) -> DataFrame:
    n = rows.agg(F.count_if(finding).alias("findings"))
    status = F.when(F.col("findings") == 0, "passed").otherwise(failing_word)
    return n.select(F.lit(check).alias("check"), status.alias("status"), F.col("findings"))


def validation_report(panel: DataFrame, person_roster: DataFrame, published: DataFrame) -> DataFrame:
    """``(check, status, findings)`` for the seven release checks; a failing check never stops the job."""
    parts = [
        _verdict("year_range", year_range_check(panel), F.col("n_bad") > 0, "failed"),
        _verdict("raw_counts", raw_count_check(panel, person_roster), F.col("mismatch"), "failed"),
        _verdict("published_sizes", published_size_check(panel, published), F.col("delta") != 0, "flag"),
        _verdict("null_keys", null_key_check(panel), F.col("n_null") > 0, "flag"),
        _verdict("duplicates", duplicate_key_check(panel), F.col("dup_rows") > 0, "flag"),
        _verdict("share_drift", share_drift_check(panel), F.col("flagged"), "flag"),
        _verdict("metric_drift", metric_drift_check(panel), F.col("flagged"), "flag"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _thousands(n: Column) -> Column:
    """Integer with comma thousands separators: 1234567 -> '1,234,567'."""
    return F.format_number(n.cast("bigint"), 0)


def _signed_thousands(n: Column) -> Column:
    """Signed integer with separators: '+1,234', '-56', '+0'."""
    return F.concat(F.when(n >= 0, F.lit("+")).otherwise(F.lit("")), _thousands(n))


def _signed_two_decimals(x: Column) -> Column:
    """``'+1.23'`` / ``'-0.50'``: rounded half to even on the double's exact value.

    ``format_number`` rounds the exact binary value (2.675 gives 2.67), where the
    ``%+.2f`` format rounds its shortest decimal text (2.68).
    """
    return F.concat(F.when(x >= 0, F.lit("+")).otherwise(F.lit("")), F.regexp_replace(F.format_number(x, 2), ",", ""))


def _joined(rows: DataFrame, text: Column, order: Sequence[Column], sep: str) -> Column:
    """The ``text`` of all rows in ``order`` joined by ``sep`` (an aggregate expression)."""
    del rows
    ordered = F.array_sort(F.collect_list(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], text.alias("_t"))))
    return F.array_join(F.transform(ordered, lambda s: s["_t"]), sep)


def quality_summary(
    panel: DataFrame,
    published: DataFrame,
    key: Sequence[str] = KEY_COLUMNS,
    limits: Sequence[tuple[str, float]] = METRIC_DRIFT_LIMITS,
) -> DataFrame:
    """``(item, detail)``: completeness of each key column and the status of five checks."""
    nulls = null_key_check(panel, key)
    completeness = nulls.select(
        F.col("column").alias("item"),
        F.when(F.col("n_null") == 0, F.lit("OK (0 nulls)"))
        .otherwise(F.concat(F.lit(f"FLAG {DASH} "), _thousands(F.col("n_null")), F.lit(" nulls")))
        .alias("detail"),
    )

    years = year_range_check(panel)
    year_text = F.concat(
        F.col("wave"), F.lit(": "), F.col("n_bad").cast("string"), F.lit(" rows outside ["),
        F.col("first_year").cast("string"), F.lit(", "), F.col("last_year").cast("string"), F.lit("]"),
    )
    within = years.agg(
        F.when(F.count("*") == 0, F.lit("passed"))
        .otherwise(F.concat(F.lit(f"FAILED {DASH} "), _joined(years, year_text, [F.col("wave")], "; ")))
        .alias("detail")
    ).select(F.lit("within_wave_range").alias("item"), "detail")

    dups = duplicate_key_check(panel, key).select(
        F.lit("individual_duplicates").alias("item"),
        F.concat(
            _thousands(F.col("dup_rows")), F.lit(" duplicate rows across "), _thousands(F.col("dup_ids")),
            F.lit(" individual_ids (expected: same individual in multiple households)"),
        ).alias("detail"),
    )

    pub = published_size_check(panel, published).where(F.col("delta") != 0)
    pub_text = F.concat(
        F.col("wave"), F.lit(" pl="), F.col("panel_length").cast("string"), F.lit(": got "),
        _thousands(F.col("observed")), F.lit(", expected "), _thousands(F.col("published")),
        F.lit(" (delta "), _signed_thousands(F.col("delta")), F.lit(")"),
    )
    sizes = pub.agg(
        F.when(F.count("*") == 0, F.lit("passed"))
        .otherwise(
            F.concat(F.lit(f"FAILED {DASH} "), _joined(pub, pub_text, [F.col("wave"), -F.col("panel_length")], "; "))
        )
        .alias("detail")
    ).select(F.lit("sample_size_against_published_numbers").alias("item"), "detail")

    position = F.lit(None).cast("int")
    for i, c in enumerate(key):
        position = F.when(F.col("column") == c, F.lit(i)).otherwise(position)
    nonzero = nulls.where(F.col("n_null") > 0)
    null_text = F.concat(F.col("column"), F.lit(": "), F.col("n_null").cast("string"))
    null_ids = nonzero.agg(
        F.when(F.count("*") == 0, F.lit("passed"))
        .otherwise(F.concat(F.lit(f"FLAG {DASH} "), _joined(nonzero, null_text, [position], ", ")))
        .alias("detail")
    ).select(F.lit("null_key_identifiers").alias("item"), "detail")

    metric_order = F.lit(None).cast("int")
    for i, (m, _) in enumerate(limits):
        metric_order = F.when(F.col("metric") == m, F.lit(i)).otherwise(metric_order)
    flagged = metric_drift_check(panel, limits).where(F.col("flagged"))
    drift_text = F.concat(
        F.col("metric"), F.lit(": "), F.col("from_wave"), F.lit(ARROW), F.col("to_wave"), F.lit(": "),
        _signed_two_decimals(F.col("delta")),
    )
    drift = flagged.agg(
        F.when(
            F.count("*") == 0,
            F.lit(
                f"passed {DASH} no wave-to-wave shifts above thresholds "
                "(pct_female >2pp, mean_age >1yr, pct_urban >3pp)"
            ),
        )
        .otherwise(
            F.concat(
                F.lit(f"FLAG {DASH} "),
                _joined(flagged, drift_text, [F.col("from_wave"), F.col("to_wave"), metric_order], "; "),
            )
        )
        .alias("detail")
    ).select(F.lit("panel_composition_drift").alias("item"), "detail")

    return completeness.unionByName(within).unionByName(dups).unionByName(sizes).unionByName(null_ids).unionByName(drift)
