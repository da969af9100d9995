"""Clean a table of documents for training, stage by stage, and tokenize what is left.

Each stage takes the documents that the one before it kept, does one thing, and returns
the documents it keeps, with the same columns; the last returns their tokens. Between
stages the rows are written to the session's shared checkpoint folder.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotapanel.llm import decontamination, secret_scan, set_join, tokens, toxicity
from rotapanel.llm.common import read_table, written


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity filter accepts."""
    return docs.where(toxicity.toxicity(F.col("text"), toxicity.learn(spark, folder)) < toxicity.REJECT_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id; documents without words all stay."""
    groups = set_join.near_duplicates(docs).where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items."""
    leaks = decontamination.contaminated_documents(docs, read_table(spark, folder, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with every credential replaced by ``[secret]``; ``n_chars`` follows the new text."""
    masked = docs.withColumn("text", secret_scan.without_secrets(F.col("text"), secret_scan.train_on(docs)))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the token ids of every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.MODEL_FILE)
    coded = docs.select("doc_id", tokens.encode_and_decode(F.col("text"), path).alias("coded"))
    return coded.select("doc_id", F.size("coded.ids").cast("long").alias("n_tokens"), F.col("coded.ids").alias("ids"))


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
