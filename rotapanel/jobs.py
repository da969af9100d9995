"""Runnable jobs: each takes a Spark session and the folder holding the survey tables.

The folder holds one Parquet table per name: the raw release tables
(``person_roster``, ``person_survey``, ``household_survey``, ``household_roster``,
one row per release line, all text, with ``wave``), the fixed ``wave_registry``,
``file_layouts``, ``codebook_names``, ``codebook_labels`` and ``published_sizes``.
Every job returns a lazy DataFrame except where it must write files first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotapanel.operators import annotate as ann
from rotapanel.operators import counts, duplicates, histories, income, layout, lineages, rename, typing, weighting
from rotapanel.operators.assemble import assemble_panel as _assemble
from rotapanel.operators.assemble import assembly_losses as _losses
from rotapanel.operators.assemble import align_year, key_skeleton
from rotapanel.operators.assemble import panel_keys as _keys
from rotapanel.operators.assemble import person_attributes
from rotapanel.plans import checks, release, report
from rotapanel.plans.build import build_panel as _build
from rotapanel.plans.build import build_panel_columns, build_panel_keys, build_panel_rows, type_releases
from rotapanel.session import fresh_folder, reliable_checkpoint
from rotapanel.sources.files import file_fingerprints, folder_fingerprint
from rotapanel.sources.registry import release_file_paths as _paths
from rotapanel.sources.tables import read_release_tables, read_table
from rotapanel.spec import AGE, HOUSEHOLD, INCOME, INDIVIDUAL, LASTING_TRAITS, LENGTH, SEX, SUB_SAMPLE, SURVEY_YEAR, URBAN, WAVE

# Release facts used when a caller gives none.
DEFAULT_RELEASE = {
    "dataset": "Pooled rotating household panel",
    "source_org": "National statistical office",
    "name": "pooled-panel",
    "version": "0.1.0",
    "previous_version": "",
    "created_by": "",
    "repository": "",
    "branch": "",
    "commit": "unknown",
    "codebook_file": "codebook.xlsx",
}
DEFAULT_INSTANT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)



def release_facts(facts: dict | None, created_at: dt.datetime) -> dict:
    """The caller's release facts over the defaults; the release date is the UTC day of ``created_at`` unless given."""
    return {**DEFAULT_RELEASE, "release_date": release.release_stamp(created_at)[:10], **(facts or {})}


# Columns the checks read; selecting them before a checkpoint keeps it narrow.
CHECK_COLUMNS = (WAVE, INDIVIDUAL, HOUSEHOLD, SURVEY_YEAR, LENGTH, SEX, AGE, URBAN, INCOME)


def panel(spark: SparkSession, folder: str, waves: list[str] | None = None, lengths: bool = True, whole: bool = False) -> DataFrame:
    """The cleaned pooled panel; without ``lengths``, without panel length and duplicate flag; ``whole`` if all columns are read.

    ``waves`` restricts every release table to those waves at the scan (each wave's
    rows depend only on that wave's files). The duplicate flag, which spans waves,
    is then computed within the chosen waves only.
    """
    raw = read_release_tables(spark, folder)
    if waves is not None:
        raw = {role: df.where(F.col(WAVE).isin(list(waves))) for role, df in raw.items()}
    return _build(raw, read_table(spark, folder, "codebook_names"), lengths=lengths, whole=whole)


def panel_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The panel's rows with ids, year, panel length and duplicate flag only, for jobs that need no more."""
    return build_panel_keys(read_release_tables(spark, folder), read_table(spark, folder, "codebook_names"))


def persons(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (wave, person) of the panel: ``wave, individual_id, max_panel_length``.

    Derived from the narrow key skeleton of the panel's join chain, so jobs that
    count people by panel length never run the wide joins; the result equals the
    distinct (wave, individual_id, max_panel_length) of the panel.
    """
    typed = type_releases(read_release_tables(spark, folder))
    tables = {role: align_year(df, role) for role, df in typed.items()}
    people, _ = person_attributes(key_skeleton(tables), materialize=False)
    return people.select(WAVE, F.col("FKIMLIK").alias(INDIVIDUAL), LENGTH)


def _checked_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The panel's check columns, checkpointed once for jobs that run several checks."""
    p = panel(spark, folder)
    return reliable_checkpoint(p.select(*[c for c in CHECK_COLUMNS if c in p.columns]))


# Build and ingest


def build_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The full panel: keys, panel length, duplicate flag and every renamed source column."""
    return panel(spark, folder, whole=True)


def assemble_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Joined, pooled rows in source codes with each person's panel length (before renaming)."""
    typed = type_releases(read_release_tables(spark, folder))
    return _assemble(typed, flag=None).select(
        WAVE, "FKIMLIK", "HKIMLIK", "FB010", "FG010", "HG110", "HB020", "HK110", LENGTH
    )


def panel_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's panel length per wave, with their panel rows."""
    return counts.panel_lengths(_keys(type_releases(read_release_tables(spark, folder))))


def assembly_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows the joins drop or cannot attach, per wave and reason."""
    return _losses(type_releases(read_release_tables(spark, folder)))


def cast_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Raw values that are not null tokens yet do not parse as their declared type."""
    return typing.cast_failures(read_release_tables(spark, folder))


def null_token_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null-token cells per column of each release file."""
    return typing.null_token_profile(read_release_tables(spark, folder), read_table(spark, folder, "file_layouts"))


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every release file and of the panel per wave, with the grand total."""
    raw = read_release_tables(spark, folder)
    layouts = read_table(spark, folder, "file_layouts")
    widths = layouts.select(WAVE, "role", "position").distinct().groupBy(WAVE, "role").agg(F.count("*").cast("int").alias("n_columns"))
    files = None
    for role, df in raw.items():
        c = df.groupBy(WAVE).agg(F.count("*").alias("n_rows")).withColumn("role", F.lit(role))
        files = c if files is None else files.unionByName(c)
    files = files.join(widths, [WAVE, "role"], "left").select(WAVE, "role", "n_rows", "n_columns")
    n_columns = len(build_panel_columns(raw, read_table(spark, folder, "codebook_names")))
    per_wave = panel_keys(spark, folder).groupBy(WAVE).agg(F.count("*").alias("n_rows")).select(
        WAVE, F.lit("panel").alias("role"), "n_rows", F.lit(None).cast("int").alias("n_columns")
    )
    total = per_wave.agg(F.sum("n_rows").cast("bigint").alias("n_rows")).select(
        F.lit(None).cast("string").alias(WAVE), F.lit("panel").alias("role"), "n_rows", F.lit(n_columns).alias("n_columns")
    )
    return files.unionByName(per_wave).unionByName(total)


# Layout and codebook


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Columns added, removed or reordered between consecutive waves, per file role."""
    return layout.schema_drift(read_table(spark, folder, "file_layouts"))


def column_clashes(spark: SparkSession, folder: str) -> DataFrame:
    """Non-key columns in two or more files of one wave."""
    return layout.column_clashes(read_table(spark, folder, "file_layouts"))


def release_file_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Every release file the registry implies, with separator and covered years."""
    return _paths(read_table(spark, folder, "wave_registry"))


def source_fingerprints(spark: SparkSession, folder: str, release_dir: str | None = None) -> DataFrame:
    """SHA-256 and size of every registry file under ``release_dir`` (default: ``folder``)."""
    registry = read_table(spark, folder, "wave_registry")
    files = _paths(registry).join(registry.select(WAVE, "folder"), WAVE)
    return file_fingerprints(files, release_dir or folder).select(
        WAVE, "role", "path", "folder", "separator", "sha256", "n_bytes"
    )


def rename_map(spark: SparkSession, folder: str) -> DataFrame:
    """Code-to-name map from the rename sheet."""
    return rename.rename_map(read_table(spark, folder, "codebook_names"))


def rename_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Names several codes would receive."""
    return rename.rename_conflicts(read_table(spark, folder, "codebook_names"))


def label_entries(spark: SparkSession, folder: str) -> DataFrame:
    """One cleaned annotation entry per variable name."""
    return ann.label_entries(read_table(spark, folder, "codebook_labels")).drop("first_row")


def value_label_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Code-label pairs of each variable's value labels."""
    return ann.value_label_maps(read_table(spark, folder, "codebook_labels"))


def column_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Each panel column's codebook JSON, read back from the annotated panel's schema."""
    annotated, _ = release.annotated_panel(spark, panel(spark, folder), read_table(spark, folder, "codebook_labels"))
    return spark.createDataFrame(ann.schema_annotations(annotated), "column string, codebook string")


def codebook_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Panel columns without labels and label entries no column takes."""
    columns = build_panel_columns(read_release_tables(spark, folder), read_table(spark, folder, "codebook_names"))
    return ann.codebook_coverage(spark, columns, read_table(spark, folder, "codebook_labels"))


# Counts and profiles


def panel_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct people per wave by panel length, with a row total."""
    return counts.people_by_length(persons(spark, folder))


def cumulative_panel_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """People followed at least two, three and four years per wave."""
    return counts.people_at_least(persons(spark, folder))


def people_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct people across all waves."""
    return counts.people_overall(persons(spark, folder))


def people_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct people and rows per wave and survey year."""
    return counts.people_per_year(panel_keys(spark, folder))


def length_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Rows by wave and panel length, zero-filled."""
    return counts.rows_by_length(panel_keys(spark, folder))


def length_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each length's share of its wave's rows."""
    return counts.length_shares(panel_keys(spark, folder))


def household_only_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of households with no tracked person, per wave."""
    return counts.household_only_rows(panel_keys(spark, folder))


def household_members(spark: SparkSession, folder: str) -> DataFrame:
    """Tracked members of every household-year."""
    return counts.household_members(panel_keys(spark, folder))


def person_followup(spark: SparkSession, folder: str) -> DataFrame:
    """How long and where each person was followed within each wave."""
    return counts.person_followup(panel_keys(spark, folder))


def cross_wave_presence(spark: SparkSession, folder: str) -> DataFrame:
    """In how many releases each person appears, over which years."""
    return counts.cross_wave_presence(panel_keys(spark, folder))


def person_year_latest_wave(spark: SparkSession, folder: str) -> DataFrame:
    """For each person-year, the latest wave that holds it."""
    return counts.person_year_latest_wave(panel_keys(spark, folder))


def balanced_panel(spark: SparkSession, folder: str, wave: str = "21222324", min_length: int = 4) -> DataFrame:
    """Person-years of a wave's balanced panel with each person's panel weight (reads only that wave)."""
    return counts.balanced_panel(panel(spark, folder, waves=[wave]), wave, min_length)


def multi_household_people(spark: SparkSession, folder: str) -> DataFrame:
    """People listed in two or more households in one wave and year."""
    return duplicates.multi_household_people(panel_keys(spark, folder))


def raw_roster_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct people per wave and year from the raw roster's id and year only."""
    return checks.raw_roster_counts(read_table(spark, folder, "person_roster"))


# Checks


def year_range_check(spark: SparkSession, folder: str) -> DataFrame:
    """Waves with survey years outside their label's span."""
    return checks.year_range_check(panel_keys(spark, folder))


def raw_count_check(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled against raw distinct people per wave and year."""
    return checks.raw_count_check(panel_keys(spark, folder), read_table(spark, folder, "person_roster"))


def published_size_check(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative panel sizes against published figures."""
    return checks.published_size_check(persons(spark, folder), read_table(spark, folder, "published_sizes"))


def null_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls in each key column."""
    return checks.null_key_check(panel_keys(spark, folder))


def duplicate_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, keys and people involved in repeated logical keys."""
    return duplicates.duplicate_key_check(panel_keys(spark, folder))


def duplicate_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every repeated logical key with its count and households."""
    return duplicates.duplicate_key_rows(panel_keys(spark, folder))


def duplicate_individuals(spark: SparkSession, folder: str) -> DataFrame:
    """People whose rows carry the duplicate flag."""
    return duplicates.duplicate_individuals(panel_keys(spark, folder))


def duplicate_examples(spark: SparkSession, folder: str, n: int = 30, seed: int = 42) -> DataFrame:
    """A reproducible sample of duplicated people, one key row each."""
    return duplicates.duplicate_examples(panel_keys(spark, folder), n, seed)


def share_drift_check(spark: SparkSession, folder: str) -> DataFrame:
    """Length shares moving more than ten points between waves."""
    return checks.share_drift_check(panel_keys(spark, folder))


def last_observed_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each wave's latest observed year with its rows and people."""
    return checks.last_observed_year(panel_keys(spark, folder))


def snapshot_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-year profile by wave and panel length."""
    return checks.snapshot_profile(_checked_panel(spark, folder))


def wave_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded latest-year metrics per wave."""
    return checks.wave_metrics(panel(spark, folder, lengths=False))


def metric_drift_check(spark: SparkSession, folder: str) -> DataFrame:
    """Abrupt wave-to-wave moves in the latest-year metrics."""
    return checks.metric_drift_check(panel(spark, folder, lengths=False))


def weight_smoothness_check(spark: SparkSession, folder: str) -> DataFrame:
    """Panel-weight totals that jump between consecutive waves."""
    return checks.weight_smoothness_check(panel(spark, folder, lengths=False))


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """One verdict line per release check, over one checkpointed panel."""
    p = _checked_panel(spark, folder)
    return report.validation_report(p, read_table(spark, folder, "person_roster"), read_table(spark, folder, "published_sizes"))


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Key completeness and check statuses as manifest lines."""
    return report.quality_summary(_checked_panel(spark, folder), read_table(spark, folder, "published_sizes"))


# Income and histories


def _income_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The panel's columns for income figures, written once because they are read several times."""
    names = read_table(spark, folder, "codebook_names")
    return reliable_checkpoint(build_panel_rows(read_release_tables(spark, folder), names, income.INCOME_COLUMNS))


def income_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Median income, poverty line, poverty rate and Gini index per wave and year."""
    return income.income_indicators(_income_rows(spark, folder))


def persistent_poverty(spark: SparkSession, folder: str) -> DataFrame:
    """People of each wave's four-year panel who stay poor."""
    return income.persistent_poverty(_income_rows(spark, folder))


def income_mobility(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between fifths of the income distribution from one year to the next."""
    return income.income_mobility(_income_rows(spark, folder))


def indicator_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Income figures with standard errors from the rotating sub-samples of the household roster."""
    roster = align_year(type_releases(read_release_tables(spark, folder))["hk"], "hk")
    homes = roster.groupBy(WAVE, F.col("FB010").alias(SURVEY_YEAR), F.col("HKIMLIK").alias(HOUSEHOLD))
    return income.indicator_precision(_income_rows(spark, folder), homes.agg(F.min(SUB_SAMPLE).alias("sub_sample")))


def attrition_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Four-year weights fitted to the full sample by sex and age."""
    return weighting.attrition_weights(panel(spark, folder, lengths=False))


def activity_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Spells of one activity from the monthly calendar."""
    return histories.activity_spells(panel(spark, folder, lengths=False))


def overlap_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Values revised between neighbouring releases, per column."""
    # Every line of the household roster has a row in the panel, so it names the panel's waves.
    return histories.overlap_revisions(panel(spark, folder, lengths=False), read_table(spark, folder, "household_roster"))


def merged_history(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write one history over all releases with all its columns; returns the columns most used."""
    target = out_dir or fresh_folder(spark, "history")
    merged = histories.merged_history(panel(spark, folder, lengths=False))
    merged.write.mode("errorifexists").parquet(target)
    kept = [INDIVIDUAL, HOUSEHOLD, SURVEY_YEAR, "n_waves", "last_wave", SEX, AGE, URBAN, INCOME]
    return spark.read.schema(merged.schema).parquet(target).select(*kept)


def household_lineages(spark: SparkSession, folder: str) -> DataFrame:
    """Households grouped with those that split from them, over all waves."""
    return lineages.household_lineages(panel_keys(spark, folder))


def trait_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """People whose sex, date of birth or parents differ between years or releases."""
    names = rename.collect_rename_map(read_table(spark, folder, "codebook_names"))
    traits = {names.get(code) or code: code for code in LASTING_TRAITS}
    return histories.trait_conflicts(panel(spark, folder, lengths=False), traits)


# Release


def dataset_metadata(
    spark: SparkSession, folder: str, facts: dict | None = None, created_at: dt.datetime = DEFAULT_INSTANT
) -> DataFrame:
    """The file-level key-value metadata of a published panel."""
    f = release_facts(facts, created_at)
    return release.dataset_metadata(
        read_table(spark, folder, "wave_registry"), f["dataset"], f["source_org"], created_at, f["commit"], f["codebook_file"]
    )


def output_fingerprint(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the panel as Parquet parts, then fingerprint the written folder."""
    target = out_dir or fresh_folder(spark, "panel")
    panel(spark, folder, whole=True).write.mode("errorifexists").parquet(target)
    return folder_fingerprint(spark, target)


def readback_audit(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the annotated panel, reopen it and compare types and metadata."""
    p = panel(spark, folder, whole=True)
    annotated, notes = release.annotated_panel(spark, p, read_table(spark, folder, "codebook_labels"))
    target = out_dir or fresh_folder(spark, "readback")
    _, n_rows = release.write_counted(annotated, target, {})
    return release.readback_audit(spark, target, p.schema, notes, n_rows)


def release_manifest(
    spark: SparkSession,
    folder: str,
    release_dir: str | None = None,
    facts: dict | None = None,
    created_at: dt.datetime = DEFAULT_INSTANT,
) -> DataFrame:
    """The manifest record: dataset, provenance with source hashes, schema, changelog, quality."""
    f = release_facts(facts, created_at)
    p = _checked_panel(spark, folder)
    registry = read_table(spark, folder, "wave_registry")
    fps = source_fingerprints(spark, folder, release_dir)
    waves = [r[WAVE] for r in registry.select(WAVE).collect()]
    full_cols = len(build_panel_columns(read_release_tables(spark, folder), read_table(spark, folder, "codebook_names")))
    m = release.release_manifest(spark, p, read_table(spark, folder, "published_sizes"), fps, f, None, waves)
    return m.withColumn("schema", F.col("schema").withField("n_cols", F.lit(full_cols)))


def publish_release(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    release_dir: str | None = None,
    facts: dict | None = None,
    created_at: dt.datetime = DEFAULT_INSTANT,
) -> DataFrame:
    """Build, check, annotate and write a release; returns what was written."""
    f = release_facts(facts, created_at)
    target = out_dir or fresh_folder(spark, "release")
    return release.publish(
        spark,
        panel(spark, folder, whole=True),
        read_table(spark, folder, "codebook_labels"),
        read_table(spark, folder, "published_sizes"),
        read_table(spark, folder, "wave_registry"),
        source_fingerprints(spark, folder, release_dir),
        target,
        f,
        created_at,
    )


def replace_release(spark: SparkSession, folder: str, store: str, **options) -> DataFrame:
    """Publish a release in ``store`` beside earlier ones and make it current; takes the options of :func:`publish_release`."""
    return release.replace_release(store, lambda target: publish_release(spark, folder, out_dir=target, **options))
