"""Where jobs put intermediate tables: the shared folder the session names for checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``, a folder every executor can reach.

    In local mode, when none is configured, a fresh temporary folder is made and
    registered; on a cluster a missing setting is an error, because a machine-local
    folder would not survive the loss of that machine.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder before running this job")
    folder = tempfile.mkdtemp(prefix="rotapanel-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder, for one run's outputs."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read again, which cuts its lineage.

    Used before several steps read one table: each then reads only the columns it
    needs instead of running the joins again, and a lost executor does not force a
    recomputation from the raw files.
    """
    path = fresh_folder(df.sparkSession, "checkpoint")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
