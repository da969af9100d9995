"""A published panel that takes in one wave at a time.

The panel lies in one folder per wave; ``current.json`` names the folders that hold at
present and the panel's columns. An update writes new folders and then replaces that
file, so readers see the panel before or after it. Folders that are no longer named are
kept; remove them when no reader needs them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rotapanel.operators.layout import column_presence
from rotapanel.plans.build import build_panel
from rotapanel.session import reliable_checkpoint
from rotapanel.sources.files import open_filesystem, read_current, switch_current
from rotapanel.spec import DUPLICATE, INDIVIDUAL, JOIN_KEY_CODES, PANEL_TIERS, SURVEY_YEAR, WAVE

_PART = "of_wave"


def _write_parts(rows: DataFrame, folder: str) -> dict[str, str]:
    """Write ``rows`` to a new folder, one part for each wave; returns each wave's part."""
    from pyarrow import fs

    name = uuid.uuid4().hex
    rows.withColumn(_PART, F.col(WAVE)).write.mode("errorifexists").partitionBy(_PART).parquet(f"{folder}/{name}")
    filesystem, root = open_filesystem(f"{folder}/{name}")
    parts = [i.base_name for i in filesystem.get_file_info(fs.FileSelector(root)) if i.base_name.startswith(f"{_PART}=")]
    return {part.partition("=")[2]: f"{name}/{part}" for part in parts}


def publish_panel(panel: DataFrame, folder: str) -> None:
    """Publish ``panel`` in ``folder``, replacing what was published there before."""
    folder = folder.rstrip("/")
    switch_current(folder, {"parts": _write_parts(panel, folder), "schema": panel.schema.jsonValue()})


def read_panel(spark: SparkSession, folder: str, waves: Sequence[str] | None = None) -> DataFrame:
    """The published panel, or some of its waves. Columns that a wave's files lack are null."""
    current = read_current(folder)
    if current is None:
        raise FileNotFoundError(f"no panel is published in {folder}")
    schema = T.StructType.fromJson(current["schema"])
    paths = [f"{folder.rstrip('/')}/{part}" for wave, part in current["parts"].items() if waves is None or wave in waves]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def delivered_columns(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Each role's table without the columns that no file of the delivery has."""
    needed = {WAVE, *JOIN_KEY_CODES, *[weight for _, weight in PANEL_TIERS]}
    codes = sorted({c for df in raw.values() for c in df.columns} - needed)
    presence = column_presence(raw, codes)
    found = {role: set().union(*[by_role.get(role, set()) for by_role in presence.values()]) for role in raw}
    return {role: df.select(*[c for c in df.columns if c in needed or c in found[role]]) for role, df in raw.items()}


def _repeats(rows: DataFrame) -> DataFrame:
    """``individual_id, repeats``: whether any of a person's waves and years has more than one row."""
    years = rows.groupBy(INDIVIDUAL, WAVE, SURVEY_YEAR).agg(F.count("*").alias("n"))
    return years.groupBy(INDIVIDUAL).agg(F.max(F.col("n") > 1).alias("repeats"))


def _with_flags(rows: DataFrame, flags: DataFrame, of_null: bool | None) -> DataFrame:
    """``rows`` with ``new_flag``: the flag of their person in ``flags``, or their present one."""
    unknown = F.col(DUPLICATE) if of_null is None else F.lit(of_null)
    flag: Column = F.when(F.col(INDIVIDUAL).isNull(), unknown).otherwise(F.coalesce(F.col("repeats"), F.col(DUPLICATE)))
    return rows.join(flags, INDIVIDUAL, "left").withColumn("new_flag", flag).drop("repeats")


def add_wave(spark: SparkSession, folder: str, raw: Mapping[str, DataFrame], codebook_names: DataFrame) -> DataFrame:
    """Bring the panel published in ``folder`` up to date with one wave's four raw tables.

    Afterwards the panel equals one built from all waves' files, but only the new ones are
    read. A wave delivered before is replaced. The duplicate flag covers a person's rows in
    all waves, so it is found again for people in the new rows or in those they replace;
    waves in which nobody's flag changes are left as they are. Rows without a person id
    count as one person. Returns ``wave, n_rows, n_new, n_reflagged`` for the new panel.
    """
    folder = folder.rstrip("/")
    new = reliable_checkpoint(build_panel(delivered_columns(raw), codebook_names, whole=True))
    labels = [r[WAVE] for r in new.select(WAVE).distinct().collect()]
    if len(labels) != 1:
        raise ValueError(f"a delivery must hold rows of one wave, not of {labels}")
    label = labels[0]
    current = read_current(folder)
    others = [wave for wave in current["parts"] if wave != label]
    older, replaced = read_panel(spark, folder, others), read_panel(spark, folder, [label])

    keys = [INDIVIDUAL, WAVE, SURVEY_YEAR]
    touched = new.select(INDIVIDUAL).unionByName(replaced.select(INDIVIDUAL)).distinct()
    touched_older = older.select(*keys).join(touched.where(F.col(INDIVIDUAL).isNotNull()), INDIVIDUAL, "left_semi")
    without_id = older.select(*keys).where(F.col(INDIVIDUAL).isNull())
    flags = reliable_checkpoint(_repeats(touched_older.unionByName(without_id).unionByName(new.select(*keys))))
    of_null = flags.where(F.col(INDIVIDUAL).isNull()).first()
    of_null = of_null and of_null["repeats"]
    flags = flags.where(F.col(INDIVIDUAL).isNotNull())

    checked = _with_flags(older.select(WAVE, INDIVIDUAL, DUPLICATE), flags, of_null)
    changes = {r[WAVE]: r["count"] for r in checked.where(F.col("new_flag") != F.col(DUPLICATE)).groupBy(WAVE).count().collect()}
    parts = {wave: part for wave, part in current["parts"].items() if wave not in changes}
    if changes:
        stale = _with_flags(read_panel(spark, folder, list(changes)), flags, of_null)
        parts |= _write_parts(stale.withColumn(DUPLICATE, F.col("new_flag")).select(*older.columns), folder)
    flagged = _with_flags(new, flags, of_null).withColumn(DUPLICATE, F.col("new_flag")).select(*new.columns)
    parts |= _write_parts(flagged, folder)
    known = T.StructType.fromJson(current["schema"])
    schema = T.StructType([*known.fields, *[f for f in new.schema.fields if f.name not in known.names]])
    switch_current(folder, {"parts": parts, "schema": schema.jsonValue()})

    reflagged = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for c in changes.items() for x in c]), F.col(WAVE)), F.lit(0)) if changes else F.lit(0)
    n_rows = F.count("*")
    return read_panel(spark, folder).groupBy(WAVE).agg(n_rows.alias("n_rows")).select(
        WAVE,
        "n_rows",
        F.when(F.col(WAVE) == label, F.col("n_rows")).otherwise(0).cast("bigint").alias("n_new"),
        reflagged.cast("bigint").alias("n_reflagged"),
    )
