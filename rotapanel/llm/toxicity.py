"""Score texts for toxicity with a factorization machine over hashed terms.

The score of a text is ``sigmoid(bias + sum of term weights + sum over term pairs of
<v_a, v_b>)``. The pair term lets two words together say more than each alone, such as
an insult beside the name of a group. Only the text is an input.

Terms are words and word beginnings, hashed into ``BUCKETS`` buckets. Training keeps the buckets whose presence goes with
the label beyond chance, so that the many words of long texts add no noise. A second look keeps those that are neutral
alone but go with the errors of a first model in texts that have a kept term, such as a group's name beside an insult.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotapanel.llm.common import fold, make_room, read_table

#: A text is rejected from this score on.
REJECT_FROM = 0.7
#: Labelled rows used for training, at most; larger tables give the rows with the smallest hashes of their ids.
MAX_TRAINING_ROWS = 10_000
#: Labelled texts that must have a term for it to be kept.
LEAST_ROWS = 5
BUCKETS = 1 << 20

#: Lengths in bytes of the word beginnings that count as terms.
BEGINNINGS = range(3, 8)
#: Words whose terms one worker remembers.
REMEMBERED = 100_000
#: Everything in ASCII but letters becomes a space, and A-Z lower case.
PLAIN = bytes((c | 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32) for c in range(256))


def words_of(text: str | None) -> set[bytes]:
    """Distinct lower-cased words of a text, without digits and ASCII punctuation; none for a null text."""
    return set(text.lower().encode().translate(PLAIN).split()) if text else set()


def term_buckets(word: bytes, buckets: int = BUCKETS) -> list[int]:
    """Hash buckets of a word's terms: the word, and its beginnings, which its inflections share."""
    return [crc32(word + b"$") % buckets, *(crc32(word[:n]) % buckets for n in BEGINNINGS if n <= len(word))]


def text_buckets(text: str | None) -> set[int]:
    """Hash buckets of all terms of a text."""
    return {bucket for word in words_of(text) for bucket in term_buckets(word)}


@dataclass
class FactorizationMachine:
    """A trained model: weights and factor vectors of the kept buckets, in the order of ``index``."""

    index: dict[int, int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray
    known: dict[bytes, tuple[int, ...]] = field(default_factory=dict)

    def margin(self, rows: list[int]) -> float:
        """Log-odds of label 1 for the kept features in ``rows``."""
        own = self.factors[rows]
        total = own.sum(axis=0)
        return float(self.bias + self.weights[rows].sum() + 0.5 * (total @ total - (own * own).sum()))

    def features(self, text: str | None) -> list[int]:
        """Positions of the kept buckets that a text has."""
        rows: set[int] = set()
        for word in words_of(text):
            own = self.known.get(word)
            if own is None:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                own = self.known[word] = tuple(self.index[b] for b in term_buckets(word) if b in self.index)
            if own:
                rows.update(own)
        return sorted(rows)

    def score(self, text: str | None) -> float:
        """Probability of label 1; texts without words get that of a text with no telling term."""
        return float(1 / (1 + np.exp(-np.clip(self.margin(self.features(text)), -30, 30))))


def chance_bar(tried: int) -> float:
    """What a bucket's statistic must reach; rises with the number of buckets tried, so chance finds stay rare."""
    return 2 * np.log(max(tried, 1)) + 6


def telling_buckets(buckets: np.ndarray, n: np.ndarray, ones: np.ndarray, share: float) -> list[int]:
    """Buckets whose texts' labels differ from all labels beyond chance.

    ``n`` texts have a bucket, ``ones`` of them with label 1; ``share`` of all texts has label 1.
    The measure is the log-likelihood ratio of a bucket's own share against ``share``.
    """
    own = np.clip(ones / n, 1e-9, 1 - 1e-9)
    ratio = 2 * (ones * np.log(own / share) + (n - ones) * np.log((1 - own) / (1 - share)))
    return np.sort(buckets[ratio >= chance_bar(len(n))]).tolist()


def train(
    rows: list[list[int]],
    labels: list[int],
    kept: list[int],
    factors: int = 4,
    steps: int = 3000,
    rate: float = 0.3,
    seed: int = 7,
) -> FactorizationMachine:
    """Fit the machine by AdaGrad on the log loss; ``rows`` hold positions in ``kept`` for each labelled text.

    With no rows the score is 0.5 everywhere; with no telling bucket, the smoothed share of label 1.
    """
    y = np.array(labels, dtype=float)
    prior = (y.sum() + 1) / (len(y) + 2)
    rng = np.random.default_rng(seed)
    w, v, bias = np.zeros(len(kept)), rng.normal(0, 0.05, (len(kept), factors)), float(np.log(prior / (1 - prior)))
    model = FactorizationMachine({bucket: i for i, bucket in enumerate(kept)}, bias, w, v)
    if not kept:
        return model
    columns, sizes = np.concatenate([np.array(row, dtype=np.int32) for row in rows]), np.array([len(row) for row in rows])
    starts = np.cumsum(sizes) - sizes
    squares = [np.full_like(w, 1e-6), np.full_like(v, 1e-6), 1e-6]
    for _ in range(steps):
        chosen = rng.integers(0, len(y), 256)
        count = sizes[chosen]
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        part = np.zeros((len(chosen), len(kept)))
        part[np.repeat(np.arange(len(chosen)), count), columns[np.repeat(starts[chosen], count) + within]] = 1
        total = part @ v
        margin = model.bias + part @ w + 0.5 * ((total**2).sum(1) - part @ (v**2).sum(1))
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y[chosen]) / len(chosen)
        back = part.T @ error
        slopes = (back + 1e-6 * w, part.T @ (error[:, None] * total) - v * back[:, None] + 1e-5 * v, error.sum())
        squares = [square + slope**2 for square, slope in zip(squares, slopes)]
        w -= rate * slopes[0] / np.sqrt(squares[0])
        v -= rate * slopes[1] / np.sqrt(squares[1])
        model.bias -= rate * float(slopes[2] / np.sqrt(squares[2]))
    return model


def of_each_text(function: Callable[[str | None], object], kind: pa.DataType, returns: str):
    """A column function that applies ``function`` to each text, of which a worker holds one at a time as a Python string."""

    @F.arrow_udf(returns)
    def apply(texts: pa.Array) -> pa.Array:
        make_room()
        return pa.array((function(text.as_py()) for text in texts), kind, size=len(texts))

    return apply


def train_on(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> FactorizationMachine:
    """Train on the documents that ``labels`` marks (``doc_id``, ``toxic``; null labels do not count).

    Buckets are counted on the executors. The driver gets one count per bucket and, for at
    most ``max_rows`` labelled texts, the kept buckets they have.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    # The labels have at most max_rows rows of two numbers.
    labelled = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    buckets = of_each_text(lambda text: sorted(text_buckets(text)), pa.list_(pa.int32()), "array<int>")

    counts = (
        labelled.select("toxic", F.explode(buckets("text")).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("n"), F.sum("toxic").alias("ones"))
        .where(F.col("n") >= LEAST_ROWS)
        .toPandas()
    )
    toxic, total = labelled.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    kept: list[int] = []
    if 0 < toxic < total:
        kept = telling_buckets(*(counts[c].to_numpy() for c in ("bucket", "n", "ones")), share=toxic / total)
    first = fit(labelled, kept)
    if not kept:
        return first

    def judge(text: str | None) -> dict | None:
        found = text_buckets(text)
        return None if found.isdisjoint(first.index) else {"score": first.score(text), "buckets": sorted(found)}

    # A deterministic function would run twice, in two Python workers for each task: Spark also moves it into a filter.
    judged = of_each_text(
        judge, pa.struct({"score": pa.float64(), "buckets": pa.list_(pa.int32())}), "score double, buckets array<int>"
    ).asNondeterministic()
    beside = labelled.select("toxic", judged("text").alias("judged")).select("toxic", "judged.*")
    errors = (
        beside.select((F.col("toxic") - F.col("score")).alias("error"), "score", F.explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("n"), F.sum("error").alias("error"), F.sum(F.col("score") * (1 - F.col("score"))).alias("spread"))
        .where(F.col("n") >= LEAST_ROWS)
        .toPandas()
    )
    # A score test: how far the errors of a bucket's texts lie from what chance allows. Sure scores count as slightly unsure.
    measure = errors["error"] ** 2 / (errors["spread"] + 0.01 * errors["n"])
    more = set(errors["bucket"][measure >= chance_bar(len(errors))]).difference(kept)
    return fit(labelled, sorted({*kept, *map(int, more)})) if more else first


def fit(labelled: DataFrame, kept: list[int]) -> FactorizationMachine:
    """The machine for the buckets ``kept``, from the few of them that each labelled text has."""
    finder = FactorizationMachine({bucket: i for i, bucket in enumerate(kept)}, 0, np.zeros(0), np.zeros(0))

    features = of_each_text(finder.features, pa.list_(pa.int32()), "array<int>")
    rows = labelled.select("doc_id", "toxic", features("text").alias("row")).toPandas().sort_values("doc_id", kind="stable")
    return train([list(row) for row in rows["row"]], rows["toxic"].tolist(), kept)


def toxicity(text: Column, model: FactorizationMachine) -> Column:
    """Score of each text, from 0 to 1."""
    return of_each_text(model.score, pa.float64(), "double")(text)


def learn(spark: SparkSession, folder: str) -> FactorizationMachine:
    """The model of a folder's ``labels``, without the third of the documents held out for tests (fold 1 of 3)."""
    learned = read_table(spark, folder, "labels").where(fold(F.col("doc_id"), 3) != 1)
    return train_on(read_table(spark, folder, "documents"), learned)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document and whether the filter would reject it."""
    scored = read_table(spark, folder, "documents").select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), toxicity(F.col("text"), learn(spark, folder)).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= REJECT_FROM).cast("int"))
