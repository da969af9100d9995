"""Score texts with a hierarchical Pitman-Yor language model trained on the corpus itself.

Words are customers of the restaurant of their context, the last two bytes of the word
before. Tables there are customers of one restaurant without context, which all contexts
share, and its tables are labelled by spelling a word byte by byte. Each byte is drawn in
the restaurant of the two bytes before it, whose parents have a byte less. So a word that the
learned rows lack has a probability of its own, and those of all possible words sum to 1.

How many tables each dish has is sampled by Gibbs sweeps: every dish's customers are
seated anew, given all other tables. Seatings are averaged over the sweeps.

Contexts number 65,536 at most, so one row holds a word's counts in all of them, and their
totals fit into memory, whatever the size of the corpus. The most frequent pairs of context
and word, a fixed number, are sent to every task; all others are looked up by a join, in
which none is frequent enough to be hot.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotapanel.llm.common import fold, make_room, read_table, written

#: Bytes of context when a word is spelled.
CONTEXT = 2
#: Contexts of a word: the last two bytes of the word before as a number, 0 at the start of a text.
CONTEXTS = 1 << 16
FREQUENT_PAIRS = 1_000_000
SWEEPS, BURN_IN = 10, 4
WORD_SWEEPS, WORD_BURN_IN = 4, 1
STRENGTH = 1.0
#: Bytes that UTF-8 never has, written as characters.
START, STOP = "\xff", "\xfe"
#: Tokens a task counts before it passes the counts on.
FLUSH = 3_000_000
#: Words whose hashes one worker remembers.
REMEMBERED = 100_000


def tokens_of(text: str | None) -> list[bytes]:
    """Words of a text as bytes in lower case (A-Z), split at ASCII white space; then the end, as the empty word."""
    return [*text.encode().lower().split(), b""] if text else [b""]


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables after the customers of each dish sat down one after another.

    The next one opens a table with a chance of ``pull`` (the chance that a new table gets
    this dish, times the weight of new tables) against the customers already seated less the
    discount for each table. Customers of large dishes come in groups of an eighth of those seated.
    """
    tables = np.minimum(customers, 1).astype(float)
    active = np.flatnonzero(customers > 1)
    seated = 1
    while len(active):
        group = np.minimum(max(1, seated // 8), customers[active] - seated)
        own = tables[active]
        chance = pull[active] / (pull[active] + np.maximum(seated - discount * own, 1e-9))
        tables[active] = own + rng.binomial(group, chance)
        seated += max(1, seated // 8)
        active = active[customers[active] > seated]
    return tables


@dataclass
class Spelling:
    """Probabilities of bytes after bytes, each written as a character: ``seen`` for runs of bytes, ``back_off`` by context."""

    context: int
    seen: dict[str, float]
    back_off: dict[str, float]
    logs: dict[str, float] = field(default_factory=dict)

    def letter(self, run: str) -> float:
        """Probability of the last letter of ``run`` after those before it."""
        factor = 1.0
        while run:
            known = self.seen.get(run)
            if known is not None:
                return factor * known
            factor *= self.back_off.get(run[:-1], 1.0)
            run = run[1:]
        return factor / 256

    def log_word(self, word: str) -> float:
        """Natural logarithm of the probability to spell ``word`` and stop."""
        spelled = START + word.encode().decode("latin-1") + STOP
        runs = [spelled[max(0, i - self.context) : i + 1] for i in range(1, len(spelled))]
        for run in runs:
            if run not in self.logs:
                self.logs[run] = math.log(self.letter(run))
        return sum(self.logs[run] for run in runs)


def learn_spelling(runs: dict[str, int], context: int, seed: int = 11, discount: float = 0.5) -> Spelling:
    """Sample the byte restaurants from counts of runs of bytes, each a context and the byte after it."""
    rng = np.random.default_rng(seed)
    # Levels from the longest context to none; a run's parent is the run without its first letter.
    names, own = [], [Counter() for _ in range(context + 1)]
    for run, n in runs.items():
        own[len(run) - 1][run] += n
    for level in range(context, -1, -1):
        if level:
            for run in own[level]:
                own[level - 1].setdefault(run[1:], 0)
        names.append(list(own[level]))
    names.reverse()
    index = [{run: i for i, run in enumerate(level)} for level in names]
    parent = [None] + [np.array([index[k - 1][run[1:]] for run in names[k]], dtype=int) for k in range(1, context + 1)]
    contexts = [sorted({run[:-1] for run in level}) for level in names]
    where = [{c: i for i, c in enumerate(level)} for level in contexts]
    place = [np.array([where[k][run[:-1]] for run in names[k]], dtype=int) for k in range(context + 1)]
    direct = [np.array([own[k][run] for run in names[k]], dtype=np.int64) for k in range(context + 1)]
    tables = [np.ones(len(level)) for level in names]
    chance = [np.full(len(level), 1 / 256) for level in names]
    mean_tables, mean_customers = ([np.zeros(len(level)) for level in names] for _ in range(2))

    def chances(customers: list[np.ndarray], tables: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Probability of each run's last byte, and weight of its parent in each context, for a seating."""
        chance, back_off = [], []
        for k in range(context + 1):
            open_ = np.bincount(place[k], tables[k], len(contexts[k]))
            guests = np.bincount(place[k], customers[k], len(contexts[k]))
            back_off.append((STRENGTH + discount * open_) / (STRENGTH + guests))
            base = chance[k - 1][parent[k]] if k else np.full(len(names[k]), 1 / 256)
            chance.append((customers[k] - discount * tables[k]) / (STRENGTH + guests[place[k]]) + back_off[k][place[k]] * base)
        return chance, back_off

    for sweep in range(SWEEPS):
        customers = [None] * (context + 1)
        for k in range(context, -1, -1):
            customers[k] = direct[k].copy()
            if k < context and len(names[k + 1]):
                customers[k] += np.bincount(parent[k + 1], tables[k + 1], len(names[k])).astype(np.int64)
            base = chance[k - 1][parent[k]] if k else np.full(len(names[k]), 1 / 256)
            open_ = np.bincount(place[k], tables[k], len(contexts[k]))
            tables[k] = seat(customers[k], (STRENGTH + discount * open_[place[k]]) * base, discount, rng)
        chance, _ = chances(customers, tables)
        if sweep >= BURN_IN:
            for k in range(context + 1):
                mean_tables[k] += tables[k] / (SWEEPS - BURN_IN)
                mean_customers[k] += customers[k] / (SWEEPS - BURN_IN)
    chance, weights = chances(mean_customers, mean_tables)
    seen = {run: p for k in range(context + 1) for run, p in zip(names[k], chance[k].tolist())}
    back_off = {c: p for k in range(context + 1) for c, p in zip(contexts[k], weights[k].tolist())}
    return Spelling(context, seen, back_off)


def count_words(documents: DataFrame) -> DataFrame:
    """``word``, ``n``, how often it occurs in rows with ``learned``, and ``uses``: ``context`` and count ``m`` for each context.

    Words and contexts of other rows are there with their 0 too.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        make_room()

        def counted(known: dict[bytes, int], numbers: list[np.ndarray], learned: list[bool]) -> pd.DataFrame:
            word = np.concatenate(numbers)
            ends = np.array([int.from_bytes(name[-2:]) for name in known])
            before = np.concatenate([[0], ends[word[:-1]]])  # a text follows the end of another, whose context is 0
            flag = np.repeat(learned, [len(part) for part in numbers])
            pairs, m = np.unique(((word << 16 | before) << 1) | flag, return_counts=True)
            m *= pairs & 1
            pairs >>= 1
            first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
            names = np.array([name.decode() for name in known], dtype=object)
            pairs = pairs[first]
            return pd.DataFrame({"word": names[pairs >> 16], "context": pairs & (CONTEXTS - 1), "m": np.add.reduceat(m, first)})

        known, numbers, learned, size = defaultdict(itertools.count().__next__), [], [], 0
        for batch in batches:
            for text, flag in zip(batch["text"], batch["learned"]):
                numbers.append(np.fromiter(map(known.__getitem__, tokens_of(text)), dtype=np.int64))
                learned.append(bool(flag))
                size += len(numbers[-1])
                if size >= FLUSH:
                    yield counted(known, numbers, learned)
                    known, numbers, learned, size = defaultdict(itertools.count().__next__), [], [], 0
        if numbers:
            yield counted(known, numbers, learned)

    pairs = documents.select("text", "learned").mapInPandas(count, "word string, context int, m long")
    pairs = pairs.groupBy("word", "context").agg(F.sum("m").alias("m"))
    return pairs.groupBy("word").agg(F.sum("m").alias("n"), F.collect_list(F.struct("context", "m")).alias("uses"))


def spelling_of(words: DataFrame) -> Spelling:
    """Byte restaurants for the distinct learned words, each spelled once.

    The driver gets one count for each run of three bytes, of which text in UTF-8 can have a few millions at most.
    """
    spelled = F.concat(F.lit(START.encode("latin-1")), F.col("word").cast("binary"), F.lit(STOP.encode("latin-1")))
    start = F.greatest(F.col("end") - CONTEXT, F.lit(1))
    runs = (
        words.where("n > 0")
        .select(spelled.alias("spelled"))
        .select("spelled", F.explode(F.sequence(F.lit(2), F.length("spelled"))).alias("end"))
        .select(F.substring("spelled", start, F.col("end") - start + 1).alias("run"))
    )
    counted = runs.groupBy("run").count().toArrow()
    pairs = zip(counted["run"].to_pylist(), counted["count"].to_pylist())
    return learn_spelling({run.decode("latin-1"): n for run, n in sorted(pairs)}, CONTEXT)


def discount_of(once: int, twice: int) -> float:
    """The usual estimate of a discount from how many dishes have one customer, and two."""
    return min(0.95, max(0.05, once / max(once + 2 * twice, 1)))


def seat_words(words: DataFrame, spelling: Spelling, kinds: np.ndarray, different: int, discounts: tuple[float, float]) -> DataFrame:
    """Seat every word's customers in all its contexts, and the tables there in the shared restaurant.

    ``kinds`` has the number of different words in each context, ``different`` that of all words. ``discounts`` are those of the
    contexts and of the shared restaurant. Returns ``id``, the word's hash, ``n``, ``spelled``, the
    probability of its spelling, ``context``, ``m``, and the mean ``tables`` of each context; and
    ``guests`` and ``shared``, the word's mean customers and tables in the shared restaurant.
    """
    own, parent = discounts
    all_guests = kinds.sum()

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chance = np.exp([spelling.log_word(word) for word in batch["word"]])
            sizes = batch["m"].map(len).to_numpy()
            m, context = np.concatenate(batch["m"].tolist()), np.concatenate(batch["context"].tolist())
            word = np.repeat(np.arange(len(batch)), sizes)
            rng = np.random.default_rng(int(m.sum()) % 2**32)
            new_dish = (STRENGTH + parent * different) * chance
            guests = np.bincount(word, m > 0, len(batch))
            shared = np.minimum(guests, 1)
            sums = [np.zeros(len(m)), np.zeros(len(batch)), np.zeros(len(batch))]
            for sweep in range(WORD_SWEEPS):
                expected = (guests - parent * shared + new_dish) / (STRENGTH + all_guests)
                tables = seat(m, (STRENGTH + own * kinds[context]) * expected[word], own, rng)
                guests = np.bincount(word, tables, len(batch))
                shared = seat(guests.astype(np.int64), new_dish, parent, rng)
                if sweep >= WORD_BURN_IN:
                    sums = [total + now for total, now in zip(sums, (tables, guests, shared))]
            tables, mean_guests, mean_shared = (total / (WORD_SWEEPS - WORD_BURN_IN) for total in sums)
            yield batch.drop(columns="word").assign(
                spelled=chance, tables=np.split(tables, np.cumsum(sizes)[:-1]), guests=mean_guests, shared=mean_shared
            )

    rows = words.select("word", F.xxhash64("word").alias("id"), "n", "uses.context", "uses.m")
    kept = "id long, n long, context array<int>, m array<long>, spelled double"
    return rows.mapInPandas(sample, f"{kept}, tables array<float>, guests double, shared double")


def pair_key(word: Column, context: Column) -> Column:
    """One number for a word's hash and a context."""
    return word.bitwiseXOR(context.cast("long"))


def learn(documents: DataFrame) -> tuple[DataFrame, int, int]:
    """Learn from the rows with ``learned``; returns the pairs of all rows, the number of learned tokens and of different ones.

    Pairs have ``key``, ``m``, how often the pair was learned, ``n``, how often its word was, and ``own``, log10 of the
    word's probability in that context.
    """
    counts = written(count_words(documents), "word-counts")
    total, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    contexts = (
        counts.select(F.inline("uses"))
        .groupBy("context")
        .agg(F.sum("m").alias("seated"), *[F.count_if(F.expr(test)).alias(name) for name, test in (("kinds", "m > 0"), ("once", "m = 1"), ("twice", "m = 2"))])
        .toPandas()  # at most CONTEXTS rows
    )
    kinds = np.zeros(CONTEXTS)
    kinds[contexts["context"].to_numpy(dtype=int)] = contexts["kinds"]
    spread = F.size(F.filter("uses", lambda use: use["m"] > 0))
    discounts = (
        discount_of(int(contexts["once"].sum()), int(contexts["twice"].sum())),
        discount_of(*counts.agg(F.count_if(spread == 1), F.count_if(spread == 2)).first()),
    )
    words = written(seat_words(counts, spelling_of(counts), kinds, different, discounts), "words")
    own, parent = discounts
    guests, shared = words.agg(F.coalesce(F.sum("guests"), F.lit(0.0)), F.coalesce(F.sum("shared"), F.lit(0.0))).first()
    expected = (F.col("guests") - parent * F.col("shared") + (STRENGTH + parent * shared) * F.col("spelled")) / (STRENGTH + guests)
    pairs = words.select("id", "n", expected.alias("expected"), F.inline(F.arrays_zip("context", "m", "tables")))
    # One row per context, so at most CONTEXTS rows.
    rooms = pairs.groupBy("context").agg(F.sum("m").alias("seated"), F.sum("tables").alias("open"))
    chance = (F.col("m") - own * F.col("tables") + (STRENGTH + own * F.col("open")) * F.col("expected")) / (STRENGTH + F.col("seated"))
    pairs = pairs.join(F.broadcast(rooms), "context")
    return pairs.select(pair_key(F.col("id"), F.col("context")).alias("key"), "m", "n", F.log10(chance).cast("float").alias("own")), total, different


def most_frequent(pairs: DataFrame, most: int = FREQUENT_PAIRS) -> pd.DataFrame:
    """The learned pairs above a count that at most ``most`` of them reach, in the order of their keys."""
    learned = pairs.where("m > 0")
    band = F.floor(F.log2("m") * 8)
    sizes = learned.groupBy(band.alias("band")).count().toPandas().sort_values("band", ascending=False)
    fitting = sizes["band"][sizes["count"].cumsum() <= most]
    return learned.where(band >= int(fitting.min()) if len(fitting) else F.lit(False)).toArrow().sort_by("key").to_pandas()


def score_texts(documents: DataFrame) -> DataFrame:
    """Log10 probability of each text under the model, and under add-one word counts.

    ``documents`` has ``doc_id``, ``text`` and ``learned``, whether the model may learn from
    the row. Null and empty texts consist of the end alone. Returns ``doc_id``, ``learned``,
    ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score`` and ``perplexity``.
    """
    pairs, total, different = learn(documents)
    floor = math.log10(total + different + 1)
    top = most_frequent(pairs)
    base = np.log10(top["n"].to_numpy() + 1.0) - floor
    shared = documents.sparkSession.sparkContext.broadcast((top["key"].to_numpy(), base, top["own"].to_numpy(dtype=float)))

    @F.pandas_udf("n_tokens long, n_known long, base double, own double, keys array<long>, times array<int>")
    def look_up(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        make_room()
        keys, bases, owns = shared.value
        known: dict[bytes, int] = {}
        for texts in batches:
            rows = []
            for text in texts:
                words = tokens_of(text)
                if len(known) > REMEMBERED:
                    known.clear()
                for word in set(words).difference(known):
                    known[word] = xxhash.xxh64_intdigest(word, 42)  # as the function xxhash64 of Spark SQL
                before = np.array([0, *(int.from_bytes(word[-2:]) for word in words[:-1])], dtype=np.uint64)
                own = (np.array([known[word] for word in words], dtype=np.uint64) ^ before).view(np.int64)
                own, times = np.unique(own, return_counts=True)
                place = np.searchsorted(keys, own)
                found = np.zeros(len(own), dtype=bool)
                inside = place < len(keys)
                found[inside] = keys[place[inside]] == own[inside]
                at, k = place[found], times[found]
                rows.append((len(words), k.sum(), k @ bases[at], k @ owns[at], own[~found], times[~found]))
            yield pd.DataFrame(rows, columns=["n_tokens", "n_known", "base", "own", "keys", "times"])

    partly = documents.select("doc_id", "learned", look_up("text").alias("p"))
    partly = written(partly.select(F.monotonically_increasing_id().alias("row"), "doc_id", "learned", "p.*"), "scores")
    k = F.col("times")
    rest = (
        partly.select("row", F.inline(F.arrays_zip(F.col("keys").alias("key"), F.col("times").alias("times"))))
        .join(pairs.select("key", "n", F.col("own").alias("log")), "key")
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("n") > 0, k).otherwise(0)).alias("more_known"),
            F.sum(k * (F.log10(F.col("n") + 1.0) - floor)).alias("more_base"),
            F.sum(k * F.col("log").cast("double")).alias("more_own"),
        )
    )
    whole = partly.drop("keys", "times").join(rest, "row", "left").na.fill(0, ["more_known", "more_base", "more_own"])
    return whole.select(
        "doc_id",
        "learned",
        "n_tokens",
        (F.col("n_known") + F.col("more_known")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("more_base")).alias("base_score"),
        (F.col("own") + F.col("more_own")).alias("score"),
    ).withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document; fold 2 of 7 is held out from learning."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", (fold(F.col("doc_id"), 7) != 2).alias("learned"))
    return score_texts(documents).withColumn("learned", ~F.col("learned")).withColumnRenamed("learned", "held_out")
