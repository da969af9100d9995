"""Publishing a release: annotated Parquet parts, file metadata, manifest, read-back audit.

Spark's Parquet writer keeps column metadata only inside its own schema footer
key, which other readers do not map onto fields, and it cannot add file-level
key-value metadata. So the parts are written by ``mapInArrow``: each task turns
its Arrow batches into one Parquet file whose Arrow schema carries the codebook
JSON on each field, the release keys in the file metadata, and Spark's schema
JSON under Spark's footer key, so both Spark and PyArrow read the annotations.

Each task writes to a name unique to its partition and attempt; only the files
reported by successful tasks are kept, and files left by failed or duplicate
attempts (which this run made) are removed, so retries never duplicate rows.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rotapanel.operators.annotate import METADATA_KEY, annotate, column_codebook, schema_annotations
from rotapanel.plans.report import quality_summary
from rotapanel.spec import BANDED_AGE_WAVES, INDIVIDUAL
from rotapanel.sources.files import folder_fingerprint, open_filesystem, read_current, switch_current

SPARK_SCHEMA_KEY = "org.apache.spark.sql.parquet.row.metadata"
_WRITTEN = "path string, n_rows bigint"


def release_stamp(instant: dt.datetime) -> str:
    """UTC ISO time ending in ``Z``; microseconds only when non-zero."""
    if instant.tzinfo is not None:
        instant = instant.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return instant.isoformat() + "Z"


def dataset_metadata(
    registry: DataFrame,
    dataset: str,
    source_org: str,
    created_at: dt.datetime,
    commit: str,
    codebook_file: str,
    manifest_name: str = "manifest.yaml",
) -> DataFrame:
    """``(key, value)``: the seven file-level keys stamped on every published data file.

    ``waves`` lists the registry's labels in registry order (its row order, carried
    by a monotonically increasing id before the one small aggregate).
    """
    ordered = registry.select("wave").withColumn("_order", F.monotonically_increasing_id())
    waves = ordered.agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_order", "wave"))), lambda s: s["wave"]), " | ").alias("value")
    )
    pairs = [
        ("dataset", F.lit(dataset)),
        ("source_org", F.lit(source_org)),
        ("waves", F.col("value")),
        ("created_at", F.lit(release_stamp(created_at))),
        ("git_commit", F.lit(commit)),
        ("codebook_ref", F.lit("/" + codebook_file)),
        ("manifest_sidecar", F.lit("/" + manifest_name)),
    ]
    return waves.select(F.explode(F.array(*[F.struct(F.lit(k).alias("key"), v.alias("value")) for k, v in pairs])).alias("kv")).select(
        "kv.key", "kv.value"
    )


def _arrow_schema(df: DataFrame, file_metadata: Mapping[str, str]) -> pa.Schema:
    """The data's Arrow schema with codebook JSON on fields and the release keys on the file."""
    from pyspark.sql.pandas.types import to_arrow_schema

    base = to_arrow_schema(df.schema)
    fields = []
    for spark_field, field in zip(df.schema.fields, base):
        if METADATA_KEY in spark_field.metadata:
            text = json.dumps(spark_field.metadata[METADATA_KEY], ensure_ascii=False, separators=(",", ":"))
            field = field.with_metadata({METADATA_KEY: text.encode("utf-8")})
        fields.append(field)
    meta = {k.encode("utf-8"): v.encode("utf-8") for k, v in file_metadata.items()}
    meta[SPARK_SCHEMA_KEY.encode("utf-8")] = df.schema.json().encode("utf-8")
    return pa.schema(fields, metadata=meta)


def write_annotated_parquet(df: DataFrame, folder: str, file_metadata: Mapping[str, str]) -> list[tuple[str, int]]:
    """Write ``df`` as Snappy Parquet parts under ``folder`` (which must not exist yet).

    Returns ``(path, rows)`` of the committed parts.
    """
    filesystem, root = open_filesystem(folder)
    from pyarrow import fs

    if filesystem.get_file_info(root).type != fs.FileType.NotFound:
        raise FileExistsError(f"release folder already exists: {folder}")
    filesystem.create_dir(root, recursive=True)
    schema = _arrow_schema(df, file_metadata)
    run = uuid.uuid4().hex[:8]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.parquet as pq
        from pyspark import TaskContext

        ctx = TaskContext.get()
        name = f"part-{ctx.partitionId():05d}-{run}-{ctx.taskAttemptId()}.snappy.parquet"
        task_fs, task_root = open_filesystem(folder)
        path = f"{task_root}/{name}"
        n = 0
        with task_fs.open_output_stream(path) as sink, pq.ParquetWriter(sink, schema, compression="snappy") as writer:
            for batch in batches:
                if batch.num_rows:
                    writer.write_batch(pa.RecordBatch.from_arrays(batch.columns, schema=schema))
                    n += batch.num_rows
        yield pa.RecordBatch.from_pydict({"path": [path], "n_rows": [n]}, schema=pa.schema([("path", pa.string()), ("n_rows", pa.int64())]))

    committed = [(r["path"], r["n_rows"]) for r in df.mapInArrow(write, _WRITTEN).collect()]
    keep = {p for p, _ in committed}
    for info in filesystem.get_file_info(fs.FileSelector(root)):
        if info.type == fs.FileType.File and info.path not in keep and f"-{run}-" in info.base_name:
            filesystem.delete_file(info.path)
    return committed


def write_counted(
    df: DataFrame, folder: str, file_metadata: Mapping[str, str], write: Callable[..., list[tuple[str, int]]] = write_annotated_parquet
) -> tuple[list[tuple[str, int]], int]:
    """Write ``df`` with ``write``; returns its parts and the rows that ``df`` had, counted by Spark before the writer saw them."""
    seen = Observation()
    parts = write(df.observe(seen, F.count(F.lit(1)).alias("n_rows")), folder, file_metadata)
    return parts, seen.get["n_rows"]


def readback_audit(spark: SparkSession, folder: str, panel_schema, expected: Mapping[str, str], expected_rows: int) -> DataFrame:
    """``(column, data_type, codebook, matches)`` for each column read back from ``folder``.

    Fails when the row count read back differs from ``expected_rows``. ``matches``
    compares the type with the panel's and the decoded JSON with the expected one.
    """
    back = spark.read.parquet(folder)
    n = back.count()
    if n != expected_rows:
        raise AssertionError(f"read back {n} rows, expected {expected_rows}")
    types = {f.name: f.dataType.simpleString() for f in panel_schema.fields}
    found = dict(schema_annotations(back))
    rows = []
    for field in back.schema.fields:
        text = found.get(field.name)
        want = expected.get(field.name)
        same_meta = (text is None and want is None) or (
            text is not None and want is not None and json.loads(text) == json.loads(want)
        )
        rows.append((field.name, field.dataType.simpleString(), text, types.get(field.name) == field.dataType.simpleString() and same_meta))
    return spark.createDataFrame(rows, "column string, data_type string, codebook string, matches boolean")


def arrow_field_metadata(folder: str) -> dict[str, str]:
    """``{column: codebook JSON}`` as a plain Parquet reader (PyArrow) sees the first data file."""
    import pyarrow.parquet as pq
    from pyarrow import fs

    filesystem, root = open_filesystem(folder)
    files = sorted(
        i.path for i in filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        if i.type == fs.FileType.File and i.base_name.endswith(".parquet") and not i.base_name.startswith((".", "_"))
    )
    if not files:
        return {}
    schema = pq.read_schema(files[0], filesystem=filesystem)
    return {f.name: f.metadata[METADATA_KEY.encode()].decode("utf-8") for f in schema if f.metadata and METADATA_KEY.encode() in f.metadata}


def annotated_panel(spark: SparkSession, panel: DataFrame, codebook_labels: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The panel with codebook JSON attached as field metadata, and the annotations themselves.

    One annotation per column is collected (bounded by the column count).
    """
    notes = {r["column"]: r["codebook"] for r in column_codebook(spark, panel.columns, codebook_labels).collect()}
    return annotate(panel, notes), notes


def release_manifest(
    spark: SparkSession,
    panel: DataFrame,
    published: DataFrame,
    fingerprints: DataFrame,
    release: Mapping[str, str],
    output_sha256: str | None,
    waves: Sequence[str],
) -> DataFrame:
    """One row of sections: dataset, provenance (file hashes), schema, changelog, quality.

    ``release`` holds the caller's facts: name, version, previous_version,
    release_date, created_by, repository, branch, commit, codebook_file, and ``runtime``,
    a mapping of any facts about the run (versions, image) to their text.
    ``fingerprints`` is ``source_fingerprints`` output; ``output_sha256`` the
    published data's fingerprint.
    """
    raw_sources = fingerprints.groupBy("wave", "folder", "separator").agg(
        F.map_from_entries(F.collect_list(F.struct(F.element_at(F.split("path", "/"), -1), F.col("sha256")))).alias("files_sha256")
    )
    def by_wave(a, b):
        return F.when(a["wave"] < b["wave"], -1).when(a["wave"] > b["wave"], 1).otherwise(0)

    provenance = raw_sources.agg(
        F.array_sort(F.collect_list(F.struct("wave", "folder", "separator", "files_sha256")), by_wave).alias("raw_sources")
    )
    counts = panel.agg(F.count("*").alias("n_rows"), F.count_if(F.col(INDIVIDUAL).isNull()).alias("household_only"))
    issues = [F.format_string("%d rows describe a household without any person; their person id is null.", "household_only")]
    issues += [F.lit(f"Wave {w} gives ages in bands, not in years.") for w in BANDED_AGE_WAVES if w in waves]
    runtime = [F.lit(str(x)) for fact in (release.get("runtime") or {}).items() for x in fact]
    quality = quality_summary(panel, published).agg(F.map_from_entries(F.collect_list(F.struct("item", "detail"))).alias("validation"))
    # Each section is a one-row aggregate; a constant key joins them row to row.
    one = F.lit(1).alias("_one")
    wave_list = [f"{wave}: years 20{wave[:2]} to 20{wave[-2:]}" for wave in waves]
    return (
        counts.select("*", one)
        .join(provenance.select("*", one), "_one", "left")
        .join(quality.select("*", one), "_one", "left")
        .select(
            F.struct(
                F.lit(release.get("name", "")).alias("name"),
                F.lit(release.get("version", "")).alias("version"),
                F.lit(release.get("previous_version", "")).alias("previous_version"),
                F.lit(release.get("release_date", "")).alias("release_date"),
                F.lit(release.get("created_by", "")).alias("created_by"),
            ).alias("dataset"),
            F.struct(
                F.col("raw_sources"),
                F.struct(
                    F.lit(release.get("repository", "")).alias("repo"),
                    F.lit(release.get("branch", "")).alias("branch"),
                    F.lit(release.get("commit", "")).alias("commit"),
                    F.lit(output_sha256).alias("output_sha256"),
                    F.create_map(*runtime).cast("map<string,string>").alias("runtime"),
                ).alias("pipeline"),
            ).alias("provenance"),
            F.struct(
                F.lit("/" + release.get("codebook_file", "codebook.xlsx")).alias("codebook_ref"),
                F.col("n_rows"),
                F.lit(len(panel.columns)).alias("n_cols"),
                F.lit("one row for each person, household and survey year").alias("unit_of_observation"),
                F.array(*[F.lit(w) for w in wave_list]).alias("panel_waves"),
                F.array(*[F.lit(k) for k in ("wave", "max_panel_length", "survey_year", "individual_id")]).alias("key_variables"),
                F.array(*[F.lit(k) for k in ("panel_weight_2y", "panel_weight_3y", "panel_weight_4y")]).alias("weight_variables"),
                F.array(F.lit("max_panel_length"), F.lit("is_duplicate")).alias("derived_variables"),
            ).alias("schema"),
            F.array(
                F.struct(
                    F.lit("initial").alias("type"),
                    F.lit(release.get("changelog", "Initial pooled release.")).alias("description"),
                    F.lit("all").alias("variables_affected"),
                )
            ).alias("changelog"),
            F.struct(F.col("validation"), F.array(*issues).alias("known_issues")).alias("quality"),
        )
    )


def write_manifest(manifest_row: dict, folder: str, name: str = "manifest.yaml") -> str:
    """Write the one manifest record as YAML (JSON, which is valid YAML, if PyYAML is missing)."""
    try:
        import yaml

        text = yaml.safe_dump(manifest_row, allow_unicode=True, sort_keys=False, default_flow_style=False)
    except ImportError:
        text = json.dumps(manifest_row, ensure_ascii=False, indent=2)
    filesystem, root = open_filesystem(folder)
    path = f"{root}/{name}"
    with filesystem.open_output_stream(path) as out:
        out.write(text.encode("utf-8"))
    return path


def publish(
    spark: SparkSession,
    panel: DataFrame,
    codebook_labels: DataFrame,
    published: DataFrame,
    registry: DataFrame,
    fingerprints: DataFrame,
    folder: str,
    release: Mapping[str, str],
    created_at: dt.datetime,
) -> DataFrame:
    """Annotate and write the panel, audit the read-back, then check it and write the manifest.

    The panel plan runs once, in the write. Everything after reads the written
    Parquet parts: the audit, the fingerprint, and the quality checks, which read
    only the few columns they need. Returns one row per artifact:
    ``(artifact, path, n_files, n_rows, sha256)``.
    """
    annotated, notes = annotated_panel(spark, panel, codebook_labels)
    meta = {
        r["key"]: r["value"]
        for r in dataset_metadata(
            registry, release.get("dataset", ""), release.get("source_org", ""), created_at,
            release.get("commit", ""), release.get("codebook_file", "codebook.xlsx"),
        ).collect()
    }
    data_dir = f"{folder.rstrip('/')}/data"
    parts, n_rows = write_counted(annotated, data_dir, meta)
    audit = readback_audit(spark, data_dir, panel.schema, notes, n_rows)
    if not all(r["matches"] for r in audit.collect()):
        raise AssertionError("read-back schema or codebook metadata differs from the panel")
    fp = folder_fingerprint(spark, data_dir).first()
    written = spark.read.parquet(data_dir)
    waves = [r["wave"] for r in registry.select("wave").collect()]
    manifest = release_manifest(spark, written, published, fingerprints, release, fp["fingerprint"], waves).first().asDict(recursive=True)
    manifest_path = write_manifest(manifest, folder)
    return spark.createDataFrame(
        [
            ("data", data_dir, len(parts), n_rows, fp["fingerprint"]),
            ("manifest", manifest_path, 1, None, None),
        ],
        "artifact string, path string, n_files int, n_rows bigint, sha256 string",
    )


def replace_release(store: str, publish_to: Callable[[str], DataFrame]) -> DataFrame:
    """Publish a new release in ``store`` and make it the current one.

    ``publish_to`` writes a whole release to the new folder that it is given and returns
    what was written. Readers are sent to the new release in one step after that, so they
    see one release or the other and never a mixture; if publishing fails, the earlier one
    stays. Earlier releases are kept.
    """
    name = f"releases/{uuid.uuid4().hex}"
    written = publish_to(f"{store.rstrip('/')}/{name}")
    switch_current(store, {"release": name})
    return written


def current_release(store: str) -> str | None:
    """The folder of the current release in ``store``, or None before the first."""
    current = read_current(store)
    return current and f"{store.rstrip('/')}/{current['release']}"
