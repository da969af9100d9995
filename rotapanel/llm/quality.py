"""Quality rules for texts: counts within each text, and lines that many documents of a host share.

A line is boilerplate for a host if more than ``most_share`` of that host's different texts
have it, and more than ``most_documents``. Boilerplate lines do not count as content. A document is kept if it passes
the rules on its own counts and enough words are left without its boilerplate.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotapanel.llm.common import WORD_GAP, read_table

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
MOST_SHARE = 0.05
MOST_DOCUMENTS = 5
LEAST_WORDS = 20
LEAST_SHARE = 0.3


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words in runs of three that the text has twice or more."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode().split()  # bytes split at ASCII white space only
    chars = len(text) - sum(map(text.count, SPACES))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    repeated = 0
    if len(words) > 3:
        numbers: dict[bytes, int] = {}
        ids = np.array([numbers.setdefault(word, len(numbers)) for word in words], dtype=np.int64)
        pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
        _, where, counts = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
        starts = np.flatnonzero(counts[where] > 1)
        inside = np.zeros(len(ids), dtype=bool)
        for offset in range(3):
            inside[starts + offset] = True
        repeated = int(inside.sum())
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def counts_of(text: Column) -> Column:
    """Struct of :func:`text_counts` for each text."""

    @F.pandas_udf(", ".join(f"{name} long" for name in COUNTS))
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(text) for text in texts], columns=COUNTS)

    return count(text)


def normalised_lines(text: Column) -> Column:
    """Lines with a word: a hash of the lower-cased line with digits as 0 and single spaces, and its words."""
    clean = F.transform(F.split(text, "\n"), lambda line: F.trim(F.regexp_replace(F.lower(line), WORD_GAP, " ")))
    lines = F.filter(clean, lambda line: line != "")
    return F.transform(
        lines,
        lambda line: F.struct(
            F.xxhash64(F.regexp_replace(line, "[0-9]", "0")).alias("line"), F.size(F.split(line, " ")).alias("words")
        ),
    )


def boilerplate_words(
    documents: DataFrame, most_documents: int = MOST_DOCUMENTS, most_share: float = MOST_SHARE
) -> DataFrame:
    """Words in boilerplate lines per text: ``host``, ``text_hash``, ``boilerplate``; texts without any are left out.

    ``documents`` has ``host`` and ``text``. Copies of a text count as one document. A line
    that a text repeats counts once towards the limits, but all its words are boilerplate.
    A null host is a host of its own.
    """
    texts = documents.groupBy("host", F.xxhash64("text").alias("text_hash")).agg(F.count("*").alias("copies"))
    sizes = texts.groupBy("host").agg(F.count("*").alias("texts"))
    lines = documents.select(
        "host", F.xxhash64("text").alias("text_hash"), F.explode(normalised_lines(F.col("text"))).alias("own")
    ).select("host", "text_hash", "own.line", "own.words")
    once = lines.groupBy("host", "text_hash", "line").agg(F.sum("words").alias("words"))
    # The same exchange by host and line would put a common line into one task: counts are summed per task first.
    shared = once.groupBy("host", "line").count().where(F.col("count") > most_documents)
    common = (
        shared.alias("l")
        .join(sizes.alias("s"), F.col("l.host").eqNullSafe(F.col("s.host")))
        .where(F.col("count") > most_share * F.col("texts"))
        .select("l.host", "line")
    )
    same = [F.col("o.host").eqNullSafe(F.col("c.host")), F.col("o.line") == F.col("c.line")]
    words = (
        once.alias("o")
        .join(common.alias("c"), same[0] & same[1], "left_semi")
        .groupBy("host", "text_hash")
        .agg(F.sum("words").alias("words"))
    )
    # The words were summed over all copies of a text.
    one = F.col("w.host").eqNullSafe(F.col("t.host")) & (F.col("w.text_hash") == F.col("t.text_hash"))
    each = (F.col("words") / F.col("copies")).alias("boilerplate")
    return words.alias("w").join(texts.alias("t"), one).select("w.host", "w.text_hash", each)


def judge_documents(
    documents: DataFrame,
    most_documents: int = MOST_DOCUMENTS,
    most_share: float = MOST_SHARE,
    least_words: int = LEAST_WORDS,
    least_share: float = LEAST_SHARE,
) -> DataFrame:
    """Counts and verdict for each row of ``documents`` (``doc_id``, ``host``, ``text``); null and empty texts fail.

    ``kept`` needs 50 words, at most half of them in repeated runs, and without boilerplate
    ``least_words`` words and ``least_share`` of all words.
    """
    counted = documents.select("doc_id", "host", F.xxhash64("text").alias("text_hash"), counts_of(F.col("text")).alias("c"))
    counted = counted.select("doc_id", "host", "text_hash", "c.*").withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    )
    common = boilerplate_words(documents, most_documents, most_share)
    on = F.col("d.host").eqNullSafe(F.col("b.host")) & (F.col("d.text_hash") == F.col("b.text_hash"))
    left = F.col("n_words") - F.coalesce("boilerplate", F.lit(0))
    rich = (left >= least_words) & (left >= least_share * F.col("n_words"))
    return counted.alias("d").join(common.alias("b"), on, "left").select("d.*", (~F.col("base_failed") & rich).alias("kept"))


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict for every document; its source is its host."""
    documents = read_table(spark, folder, "documents").select("doc_id", F.col("source").alias("host"), "text")
    return judge_documents(documents).drop("host", "text_hash")
