"""Find credentials in texts: fixed patterns, and a character convolutional network for what they miss.

The network reads a candidate token with the characters around it. Corpora rarely come with
their secrets marked, so it is trained on the findings of the patterns and on keys of many
shapes drawn at random, put in the place of words of real texts (label 1). Label 0 have long
words of the texts, and names, dates and numbers put together from them. Tokens that may or may
not be secrets are left out.

Every text takes part. Four fifths are dealt to blocks of bounded size; one block is learned
first, each other block goes on from there by itself, and the mean of all is the network. On the
last fifth scores are calibrated, and the threshold is the highest that keeps a given recall.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotapanel.llm.common import count_of, make_room, read_table, span_text

# re.ASCII keeps letters such as the long s from matching in either case.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: One of these is in every text with an assignment, in small letters.
ASSIGNED = ("passw", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "learned")

#: Tokens the network judges: 16 characters or more of those that keys are made of, with a digit or a capital inside a word.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9]|[A-Z0-9+/_=-]*[a-z]++[A-Z])[A-Za-z0-9+/_=-]{16,}")
LONG_WORD = re.compile(r"(?<![^\W_])[^\W_]{9,}")

#: Texts whose findings a worker that masks them holds at once.
TEXTS_AT_ONCE = 500
#: Documents of a block on average.
BLOCK = 8_000
#: One fold of so many is for calibration and threshold.
FOLDS = 5
#: Made-up keys, and made-up names, put into each text.
MADE_UP_EACH = 2
#: Share of held-out examples that the threshold keeps. Formats unseen in training lose some more.
RECALL = 0.98
BEFORE, INSIDE, AFTER = 16, 40, 8
WIDTH = BEFORE + INSIDE + AFTER
#: Character classes: 0 nothing, digits, small and capital letters each as one of 4 groups, signs one by one, others.
SIGNS = "+/_=-.:\"' "


def character_class(code: int) -> int:
    """A small number for a character: what kind it is, and a rough place in the alphabet."""
    char = chr(code)
    if "0" <= char <= "9":
        return 1
    if "a" <= char <= "f":
        return 2
    if "g" <= char <= "z":
        return 3
    if "A" <= char <= "Z":
        return 4
    return 5 + SIGNS.index(char) if char in SIGNS else 5 + len(SIGNS)


CLASSES = np.array([character_class(code) for code in range(128)], dtype=np.int8)
N_CLASSES = 6 + len(SIGNS)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind number, end) that the patterns find, by start, then kind."""
    lower = text.lower()
    found = []
    if any(name in lower for name in ASSIGNED):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def windows_of(text: str, starts: Sequence[int], ends: Sequence[int]) -> np.ndarray:
    """For each token a row of character classes before, in and behind it, each part padded with 0."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    classes = np.zeros(BEFORE + len(codes) + INSIDE + AFTER, dtype=np.int8)
    classes[BEFORE : BEFORE + len(codes)] = np.where(codes == 0, 0, CLASSES[np.minimum(codes, 127)])
    first, last = (np.asarray(at, dtype=np.int64)[:, None] + BEFORE for at in (starts, ends))
    inside = first + np.arange(INSIDE)
    return np.concatenate(
        [
            classes[first - BEFORE + np.arange(BEFORE)],
            np.where(inside < last, classes[np.minimum(inside, len(classes) - 1)], 0),
            classes[last + np.arange(AFTER)],
        ],
        axis=1,
    )


LETTERS = string.ascii_letters
#: Alphabets of keys, and beginnings that providers put before them, the rest being random.
ALPHABETS = (LETTERS + string.digits, LETTERS + string.digits + "+/", string.ascii_lowercase + string.digits, "0123456789ABCDEF", LETTERS + string.digits + "_-")
LEADS = ("", "", "", "key-", "sk_test_", "pk.", "AIza", "glpat-", "SG.", "tok_")


def made_up_key(draw: random.Random) -> str:
    """A random key in one of many shapes."""
    body = "".join(draw.choices(draw.choice(ALPHABETS), k=draw.randint(20, 64)))
    return draw.choice(LEADS).replace(".", "_") + body


def made_up_name(words: list[str], draw: random.Random) -> str:
    """A harmless long token: words and numbers in the way of file names, paths, dates and identifiers."""
    sign = draw.choice(("-", "_", "/", ""))
    parts = [draw.choice((str.lower, str.title))(draw.choice(words)) for _ in range(draw.randint(1, 4))]
    numbers = [str(draw.randint(0, 10 ** draw.randint(1, 8))) for _ in range(draw.randint(0, 2))]
    name = sign.join(draw.sample(parts + numbers, len(parts + numbers)))
    return draw.choice((name, name, f"{draw.randint(1990, 2040)}-{draw.randint(10, 12)}-{draw.randint(10, 28)}_{numbers}", str(draw.randint(10**15, 10**24))))


def examples_of(text: str, draw: random.Random) -> tuple[np.ndarray, np.ndarray]:
    """Windows and labels from one text: all findings and long words, and made-up keys and names in the place of words."""
    found = base_spans(text)
    places = [m.span() for m in LONG_WORD.finditer(text)]
    if found:
        places = [(a, b) for a, b in places if not any(s < b and a < e for s, _, e in found)]
    spans = [(start, end) for start, _, end in found] + places
    labels = [1] * len(found) + [0] * len(places)
    own = windows_of(text, [a for a, _ in spans], [b for _, b in spans])
    if not places:
        return own, np.array(labels, dtype=np.int8)
    words = [text[a:b] for a, b in places]
    changed, starts, ends = "", [], []
    for a, b in draw.choices(places, k=MADE_UP_EACH):
        for label, token in ((1, made_up_key(draw)), (0, made_up_name(words, draw))):
            changed += "\0" * BEFORE + text[max(0, a - BEFORE) : a] + draw.choice(("", "", "key: ", "id="))
            starts.append(len(changed))
            changed += token
            ends.append(len(changed))
            changed += text[b : b + AFTER].ljust(AFTER, "\0")
            labels.append(label)
    return np.concatenate([own, windows_of(changed, starts, ends)]), np.array(labels, dtype=np.int8)


def examples_of_all(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """The examples of several texts; what is made up for a text depends on that text alone."""
    parts = [examples_of(text, random.Random(crc32(text.encode()))) for text in texts]
    if not parts:
        return np.zeros((0, WIDTH), dtype=np.int8), np.zeros(0, dtype=np.int8)
    return np.concatenate([windows for windows, _ in parts]), np.concatenate([labels for _, labels in parts])


@dataclass
class Network:
    """Convolution over one-hot character classes, the largest response of each filter, and a logistic layer."""

    filters: np.ndarray  # width x classes x filters
    shifts: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    offset: float = 0.0
    threshold: float = 1.1
    squares: np.ndarray | None = None  # sums of squared slopes so far, for further learning

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Filter responses at every place: rows x places x filters. Looks up classes in pairs, which saves additions."""
        filters = self.filters.astype(np.float32)
        width, n_classes, n = filters.shape
        places = windows.shape[1] - width + 1
        windows = windows.astype(np.intp)
        pairs = windows[:, :-1] * n_classes + windows[:, 1:]
        found = np.zeros((len(windows), places, n), dtype=np.float32) + self.shifts.astype(np.float32)
        for k in range(0, width - 1, 2):
            both = (filters[k][:, None] + filters[k + 1][None]).reshape(-1, n)
            found += both.take(pairs[:, k : k + places], axis=0)
        if width % 2:
            found += filters[-1].take(windows[:, width - 1 :], axis=0)
        return found

    def margins(self, windows: np.ndarray) -> np.ndarray:
        """Log-odds before calibration."""
        parts = [self.responses(windows[at : at + 128]).max(axis=1) for at in range(0, len(windows), 128)]
        return np.maximum(np.concatenate(parts), 0) @ self.weights + self.bias if parts else np.zeros(0)

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """Probability that each window holds a credential."""
        if not len(windows):
            return np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(windows) + self.offset, -30, 30)))

    def learn(self, windows: np.ndarray, labels: np.ndarray, batch: int = 256, least_steps: int = 0, seed: int = 3) -> None:
        """Go through all examples by AdaGrad, again until ``least_steps`` steps are done; both labels weigh the same in each step."""
        rng = np.random.default_rng(seed)
        groups = [np.flatnonzero(labels == label) for label in (0, 1)]
        if not all(map(len, groups)):
            return
        steps = max(1, min(len(labels) // batch, *map(len, groups)))
        for _ in range(max(1, -(-least_steps // steps))):
            for chosen in zip(*[np.array_split(rng.permutation(group), steps) for group in groups]):
                weights = np.concatenate([np.full(len(part), 0.5 / len(part)) for part in chosen])
                chosen = np.concatenate(chosen)
                self.step(windows[chosen], labels[chosen], weights)

    def step(self, part: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> None:
        """One step of AdaGrad on weighted examples."""
        width, n_classes, filters = self.filters.shape
        responses = self.responses(part)
        best = responses.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(responses, best[:, None], axis=1)[:, 0], 0)
        error = (1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.bias, -30, 30))) - labels) * weights
        back = error[:, None] * self.weights * (pooled > 0)
        used = np.stack([np.take_along_axis(part, best + k, axis=1).astype(np.intp) + k * n_classes for k in range(width)])
        slope = np.bincount((used * filters + np.arange(filters)).ravel(), np.tile(back.ravel(), width), self.filters.size)
        slopes = np.concatenate([slope, back.sum(0), pooled.T @ error, [error.sum()]])
        self.squares = self.squares + slopes**2
        self.place(self.flat() - 0.1 * slopes / np.sqrt(self.squares))

    def flat(self) -> np.ndarray:
        """All that is learned, in one row."""
        return np.concatenate([self.filters.ravel(), self.shifts, self.weights, [self.bias]])

    def place(self, flat: np.ndarray) -> None:
        """Take over what :meth:`flat` gave."""
        a, n = self.filters.size, len(self.shifts)
        self.filters = flat[:a].reshape(self.filters.shape)
        self.shifts, self.weights, self.bias = flat[a : a + n], flat[a + n : a + 2 * n], float(flat[-1])

    def calibrate(self, margins: np.ndarray, labels: np.ndarray, counts: np.ndarray, steps: int = 50) -> None:
        """Fit slope and offset so that scores are frequencies (Newton's method), then set the threshold.

        Takes margins of examples left out of training, with how often each occurs.
        """
        x = np.stack([margins, np.ones(len(margins))], axis=1)
        fit = np.array([1.0, 0.0])
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
            bend = x.T @ (x * (counts * p * (1 - p))[:, None]) + 0.1 * np.eye(2)
            fit -= np.linalg.solve(bend, x.T @ (counts * (p - labels)) + 0.1 * (fit - [1, 0]))
        if fit[0] > 0:
            self.slope, self.offset = map(float, fit)
        order = np.argsort(margins[labels == 1])
        missed = np.cumsum(counts[labels == 1][order])
        lowest = margins[labels == 1][order][np.searchsorted(missed, (1 - RECALL) * missed[-1], side="right")]
        self.threshold = max(0.5, float(1 / (1 + np.exp(-np.clip(self.slope * lowest + self.offset, -30, 30)))))


def new_network(filters: int = 12, width: int = 5, seed: int = 3) -> Network:
    """A network that has learned nothing; it finds nothing."""
    rng = np.random.default_rng(seed)
    net = Network(rng.normal(0, 0.3, (width, N_CLASSES, filters)), np.zeros(filters), rng.normal(0, 0.3, filters))
    net.squares = np.full(len(net.flat()), 1e-6)
    return net


def train_on(documents: DataFrame, block: int = BLOCK) -> Network:
    """Train on all texts. Where they give examples of one label only, or none to calibrate on, nothing is found.

    Blocks and their order depend on ids and texts alone, not on how the rows are stored.
    """
    known = documents.where("text is not null").select("doc_id", "text", F.xxhash64("doc_id", "text").alias("order"))
    held = F.pmod("order", F.lit(FOLDS)) == 0
    n_blocks = max(1, round(known.where(~held).count() / block))
    dealt = known.where(~held).withColumn("block", F.pmod(F.floor(F.col("order") / FOLDS), F.lit(n_blocks)))

    def learned(network: Network, rows: DataFrame, least_steps: int) -> pd.DataFrame:
        def learn(texts: pd.DataFrame) -> pd.DataFrame:
            own = replace(network)
            windows, labels = examples_of_all(texts.sort_values(["order", "text"])["text"])
            own.learn(windows, labels, least_steps=least_steps)
            return pd.DataFrame({"block": texts["block"].iloc[:1], "n": len(labels), "flat": [own.flat()], "squares": [own.squares]})

        found = rows.groupBy("block").applyInPandas(learn, "block long, n long, flat array<double>, squares array<double>")
        return found.toPandas().sort_values("block")  # about a thousand numbers for each block

    network = new_network()
    first = learned(network, dealt.where("block = 0"), least_steps=1500)
    if len(first):
        network.place(np.array(first["flat"].iloc[0]))
        network.squares = np.array(first["squares"].iloc[0])
    if n_blocks > 1:
        parts = pd.concat([first, learned(network, dealt.where("block > 0"), least_steps=0)])
        network.place(np.average(np.stack(parts["flat"]), axis=0, weights=parts["n"]))

    def margins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 100):
                windows, labels = examples_of_all(batch["text"].iloc[at : at + 100])
                found = pd.DataFrame({"label": labels, "margin": np.round(100 * network.margins(windows)).astype(np.int64)})
                yield found.value_counts().rename("n").reset_index()

    counts = known.where(held).select("text").mapInPandas(margins, "label int, margin long, n long")
    counts = counts.groupBy("label", "margin").agg(F.sum("n").alias("n")).toPandas().sort_values(["label", "margin"])
    if counts["label"].nunique() == 2:
        network.calibrate(counts["margin"].to_numpy() / 100, counts["label"].to_numpy(), counts["n"].to_numpy())
    return network


def spans_of_texts(texts: pd.Series, network: Network) -> list[list[tuple[int, int, int]]]:
    """For each text its secrets as (start, position in ``KINDS``, end), in order."""
    found = [base_spans(text) if text else [] for text in texts]
    places = [
        (i, *m.span())
        for i, text in enumerate(texts)
        for m in (CANDIDATE.finditer(text) if text else ())
        if not any(s < m.end() and m.start() < e for s, _, e in found[i])
    ]
    # A token longer than the window is read part by part.
    parts = [(i, a, b, at) for i, a, b in places for at in range(a, max(a + 1, b - INSIDE // 2), INSIDE)]
    secret = set()
    for at in range(0, len(parts), 4096):
        some = parts[at : at + 4096]
        scores = network.scores(np.concatenate([windows_of(texts.iloc[i], [start], [b]) for i, _, b, start in some]))
        secret.update(part[:3] for part, score in zip(some, scores) if score >= network.threshold)
    for i, a, b in sorted(secret):
        found[i].append((a, 3, b))
    return [sorted(spans) for spans in found]


def find_secrets(text: Column, network: Network) -> Column:
    """Array of structs (start, kind, end) by start, then kind; kind ``learned`` for the network's own findings.

    Null and empty texts have none. A learned span never overlaps a pattern's span.
    """

    @F.pandas_udf("array<struct<start: int, kind: string, end: int>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"start": s, "kind": KINDS[k], "end": e} for s, k, e in spans] for spans in spans_of_texts(texts, network)])

    return find(text)


def mask_spans(text: str | None, spans: Iterable[tuple[int, int]], by: str) -> str | None:
    """``text`` with each (start, end) replaced; ``spans`` come by start, and overlapping ones are replaced together."""
    if text is None:
        return None
    parts, done = [], 0
    for start, end in spans:
        if start >= done:
            parts += [text[done:start], by]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def masked(text: Column, spans: Column, by: str = "[secret]") -> Column:
    """``text`` with each span replaced; overlapping spans are replaced together. Null texts stay null."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([mask_spans(text, ((s["start"], s["end"]) for s in spans), by) for text, spans in zip(texts, found)], dtype=object)

    return mask(text, spans)


def without_secrets(text: Column, network: Network, by: str = "[secret]") -> Column:
    """``masked(text, find_secrets(text, network))`` in one Python worker for each task instead of two."""

    @F.pandas_udf("string")
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        make_room()
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                texts = batch.iloc[at : at + TEXTS_AT_ONCE]
                found = spans_of_texts(texts, network)
                yield pd.Series([mask_spans(text, ((s, e) for s, _, e in spans), by) for text, spans in zip(texts, found)], dtype=object)

    return mask(text)


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the credentials in every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = documents.select("doc_id", find_secrets(F.col("text"), train_on(documents)).alias("found"))
    spans = F.col("found")
    return found.select(
        "doc_id",
        *[count_of(spans, k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(span_text(F.filter(spans, lambda s: s["kind"] != "learned")).cast("binary"), 256).alias("base_sha256"),
        span_text(spans).alias("spans"),
    )
