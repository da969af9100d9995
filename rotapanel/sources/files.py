"""SHA-256 fingerprints of release inputs and published outputs.

SHA-256 is sequential within a file, so one task hashes one file, streaming it in
1 MiB chunks: memory stays flat whatever the file size, and a missing file is
reported instead of failing the job. The files themselves are spread over tasks,
so many files hash in parallel. Spark's ``binaryFile`` source is avoided for the
hashing because it loads a whole file into one row (capped at 2 GiB) and skips
empty files.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urlparse

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MISSING = "file-not-found"
_CHUNK = 1 << 20
_HASHED = "path string, sha256 string, n_bytes bigint"


def open_filesystem(uri: str):
    """The PyArrow file system of a path or URI, and the path in it. ``s3a`` and ``s3n`` are Hadoop's names for S3."""
    from pyarrow import fs

    uri = re.sub(r"^s3[an]://", "s3://", uri)
    parsed = urlparse(uri)
    if parsed.scheme in ("", "file"):
        return fs.LocalFileSystem(), (parsed.path if parsed.scheme else uri)
    return fs.FileSystem.from_uri(uri)


def _hash_one(uri: str) -> tuple[str, int | None]:
    from pyarrow import fs

    filesystem, path = open_filesystem(uri)
    info = filesystem.get_file_info(path)
    if info.type != fs.FileType.File:
        return MISSING, None
    digest = hashlib.sha256()
    with filesystem.open_input_stream(path) as stream:
        while chunk := stream.read(_CHUNK):
            digest.update(chunk)
    return digest.hexdigest(), info.size


def _hash_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        hashed = [_hash_one(p) for p in batch["path"]]
        yield pd.DataFrame(
            {
                "path": batch["path"],
                "sha256": [h for h, _ in hashed],
                "n_bytes": pd.array([n for _, n in hashed], dtype="Int64"),
            }
        )


def hash_paths(paths: DataFrame, path_col: str = "path") -> DataFrame:
    """``(path, sha256, n_bytes)`` for each distinct path; ``file-not-found`` and null size when absent."""
    distinct = paths.select(F.col(path_col).alias("path")).distinct()
    # One file per partition (up to the default parallelism), so large files hash in parallel.
    n = max(1, distinct.sparkSession.sparkContext.defaultParallelism)
    return distinct.repartition(n, "path").mapInPandas(_hash_batches, _HASHED)


def file_fingerprints(files: DataFrame, base_dir: str, path_col: str = "path") -> DataFrame:
    """Add ``sha256`` and ``n_bytes`` to each row of ``files``; its paths are relative to ``base_dir``."""
    base = base_dir.rstrip("/")
    located = files.withColumn("_location", F.concat(F.lit(base + "/"), F.col(path_col)))
    hashed = hash_paths(located, "_location").withColumnRenamed("path", "_location")
    return located.join(hashed, "_location", "left").drop("_location")


def list_data_files(spark: SparkSession, folder: str, suffix: str = ".parquet") -> DataFrame:
    """Non-hidden files under ``folder`` at any depth whose names end in ``suffix``.

    Listing goes through Spark's file index, which lists large trees in parallel and
    skips hidden entries (names starting with ``.`` or ``_``); only the path and size
    columns are selected, so no file content is read.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", f"*{suffix}")
        .load(folder)
        .select("path", F.col("length").alias("n_bytes"))
    )


def folder_fingerprint(spark: SparkSession, folder: str, suffix: str = ".parquet") -> DataFrame:
    """One row: SHA-256 of the sorted per-file digests joined by newline, and the file count.

    Renaming files leaves the fingerprint unchanged; changing any byte changes it.
    Only one 64-character digest per file reaches the final aggregate.
    """
    digests = hash_paths(list_data_files(spark, folder, suffix))
    return digests.agg(
        F.sha2(F.array_join(F.array_sort(F.collect_list("sha256")), "\n"), 256).alias("fingerprint"),
        F.count("*").alias("n_files"),
    )


CURRENT = "current.json"


def switch_current(folder: str, content: dict) -> None:
    """Make ``content`` what :func:`read_current` returns for ``folder``, in one step.

    It is written beside the earlier file and then moved over it, so a reader finds either
    the old content or the new.
    """
    filesystem, root = open_filesystem(folder)
    aside = f"{root}/.{CURRENT}-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(aside) as out:
        out.write(json.dumps(content, ensure_ascii=False).encode("utf-8"))
    filesystem.move(aside, f"{root}/{CURRENT}")


def read_current(folder: str) -> dict | None:
    """What ``folder`` holds at present, or None where nothing was published in it yet."""
    from pyarrow import fs

    filesystem, root = open_filesystem(folder)
    path = f"{root}/{CURRENT}"
    if filesystem.get_file_info(path).type != fs.FileType.File:
        return None
    with filesystem.open_input_stream(path) as stream:
        return json.loads(stream.read())
