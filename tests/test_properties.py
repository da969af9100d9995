"""Laws of the panel that hold for any input: partitioning, key survival, monotone sizes."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import rows_of
from rotapanel import jobs
from rotapanel.operators import counts
from rotapanel.plans.build import build_panel, type_releases
from rotapanel.sources.tables import read_release_tables, read_table


def test_result_does_not_depend_on_partitioning(spark, data_dir):
    folder = str(data_dir / "odd")
    raw = read_release_tables(spark, folder)
    names = read_table(spark, folder, "codebook_names")
    base = build_panel(raw, names).select("wave", "individual_id", "survey_year", "max_panel_length", "is_duplicate")
    shuffled = build_panel({r: df.repartition(5).sortWithinPartitions(F.rand(3)) for r, df in raw.items()}, names).select(
        "wave", "individual_id", "survey_year", "max_panel_length", "is_duplicate"
    )
    assert rows_of(base.collect()) == rows_of(shuffled.collect())


def test_every_household_roster_key_survives(spark, data_dir):
    folder = str(data_dir / "odd")
    panel = jobs.panel(spark, folder)
    hk = type_releases(read_release_tables(spark, folder))["hk"]
    keys = hk.select("wave", F.col("HKIMLIK").alias("household_id"), F.col("HK010").alias("survey_year")).distinct()
    missing = keys.join(
        panel.select("wave", "household_id", "survey_year").distinct(),
        (keys["wave"] == panel["wave"])
        & keys["household_id"].eqNullSafe(panel["household_id"])
        & keys["survey_year"].eqNullSafe(panel["survey_year"]),
        "left_anti",
    )
    assert missing.count() == 0


def test_length_is_constant_per_person_and_wave(spark, data_dir):
    panel = jobs.panel(spark, str(data_dir / "odd"))
    varying = panel.where(F.col("individual_id").isNotNull()).groupBy("wave", "individual_id").agg(
        F.countDistinct(F.coalesce(F.col("max_panel_length"), F.lit(-1))).alias("n")
    )
    assert varying.where("n > 1").count() == 0
    assert panel.where(F.col("individual_id").isNull() & F.col("max_panel_length").isNotNull()).count() == 0


def test_cumulative_sizes_never_grow(spark, data_dir):
    rows = counts.people_at_least(jobs.panel(spark, str(data_dir / "sf0.01"))).collect()
    by_wave: dict[str, dict[int, int]] = {}
    for r in rows:
        by_wave.setdefault(r["wave"], {})[r["min_length"]] = r["n"]
    for sizes in by_wave.values():
        assert sizes[2] >= sizes[3] >= sizes[4] >= 0


def test_column_list_matches_built_panel(spark, data_dir):
    from rotapanel.plans.build import build_panel_columns

    folder = str(data_dir / "odd")
    raw = read_release_tables(spark, folder)
    names = read_table(spark, folder, "codebook_names")
    assert build_panel_columns(raw, names) == build_panel(raw, names).columns
