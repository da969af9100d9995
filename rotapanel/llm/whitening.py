"""Whiten embeddings: uncorrelated components of variance one, from the largest variance down.

Vectors are turned into fixed-point numbers, so their sums and means are exact. Each task
keeps the eigendecomposition of its own rows' scatter around the mean and updates it row by
row: a rank-one change moves the eigenvalues to the roots of a secular equation. Many rows
at once are first turned into as many rows as there are dimensions, with the same scatter.
The tasks' spectra are joined by further rank-one updates, a few at a time. One more pass
over the vectors then refines the joined eigenvectors (Rayleigh-Ritz).

Only sums, one number per dimension, and matrices of dimensions by dimensions reach the
driver or a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotapanel.llm.common import read_table, written

EPS = np.finfo(float).eps
#: Parts that one task joins.
JOINED_AT_ONCE = 16
#: Fixed-point steps in one unit, and the number added to keep values positive.
STEPS, OFFSET = 1024, 100_000


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (poles - x))``, one above each pole, and every pole minus every root.

    ``poles`` ascend without ties, ``weights`` are positive. Each root is sought as its distance from the
    nearer of the poles beside it, which keeps small distances exact.
    """
    count = len(poles)
    gaps = np.append(np.diff(poles), weights.sum())
    middle = 1 + (weights[:, None] / (poles[:, None] - (poles + gaps / 2))).sum(axis=0)
    below = (middle >= 0) | (np.arange(count) == count - 1)
    nearest = np.where(below, np.arange(count), np.minimum(np.arange(count) + 1, count - 1))
    apart = poles[:, None] - poles[nearest]
    low = np.where(below, 0.0, -gaps / 2)
    high = np.where(below, np.where(np.arange(count) == count - 1, gaps, gaps / 2), 0.0)
    while True:
        at = (low + high) / 2
        if np.all((at == low) | (at == high) | (high - low <= 2 * EPS * np.abs(at))):
            break
        with np.errstate(divide="ignore"):
            above = 1 + (weights[:, None] / (apart - at)).sum(axis=0) > 0
        high, low = np.where(above, at, high), np.where(above, low, at)
    return poles[nearest] + at, apart - at


def rank_one_update(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending eigenvalues and eigenvectors (columns) after adding the outer product of ``row`` with itself.

    Eigenvectors that the row does not touch stay (deflation), also all but one of those with one eigenvalue.
    """
    values, vectors, parts = values.copy(), vectors.copy(), row @ vectors
    limit = 8 * EPS * max(np.abs(values).max(), parts @ parts)
    moved: list[int] = []
    for i in np.flatnonzero(np.abs(parts) * np.linalg.norm(parts) > limit):
        if moved:
            last = moved[-1]
            length = np.hypot(parts[i], parts[last])
            c, s = parts[i] / length, parts[last] / length
            if abs((values[i] - values[last]) * c * s) <= limit:  # turn both so that the row touches one
                parts[i], parts[last] = length, 0.0
                vectors[:, last], vectors[:, i] = c * vectors[:, last] - s * vectors[:, i], s * vectors[:, last] + c * vectors[:, i]
                values[last], values[i] = c * c * values[last] + s * s * values[i], s * s * values[last] + c * c * values[i]
                moved.pop()
        moved.append(i)
    if moved:
        poles = values[moved]
        roots, apart = secular_roots(poles, parts[moved] ** 2)
        # The row for which these roots are exact; its eigenvectors are orthogonal to full precision.
        beside = np.where(np.tri(len(poles), k=-1, dtype=bool), poles, np.append(poles[1:], 0.0)) - poles[:, None]
        beside[:, -1] = 1.0
        exact = np.sqrt(np.abs(np.prod(apart / beside, axis=1))) * np.sign(parts[moved])
        turned = exact[:, None] / apart
        vectors[:, moved] = vectors[:, moved] @ (turned / np.linalg.norm(turned, axis=0))
        values[moved] = roots
    order = np.argsort(values)
    return values[order], vectors[:, order]


def updated(rows: np.ndarray, values: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The decomposition after all ``rows``; more rows than dimensions are first replaced by rows with the same scatter."""
    if len(rows) > rows.shape[1]:
        rows = np.linalg.qr(rows, mode="r")
    for row in rows:
        if row.any():
            values, vectors = rank_one_update(values, vectors, row)
    return values, vectors


def empty(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The decomposition of no rows."""
    return np.zeros(size), np.eye(size)


def as_rows(values: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Rows whose scatter has this decomposition."""
    return (vectors * np.sqrt(np.maximum(values, 0))).T


def join_spectra(parts: np.ndarray) -> np.ndarray:
    """Rows with the scatter of all ``parts`` together."""
    found = empty(parts.shape[2])
    for rows in parts:
        found = updated(rows, *found)
    return as_rows(*found)


def per_task(vectors: DataFrame, size: int, work: Callable[[Iterator[np.ndarray]], np.ndarray]) -> DataFrame:
    """``part`` and ``matrix``: what ``work`` makes of the fixed-point ``x`` of each task's rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        arrays = (b.column(0).flatten().to_numpy().reshape(-1, size) for b in batches if b.num_rows)
        matrix = np.asarray(work(arrays), dtype=float).ravel().tolist()
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "matrix": [matrix]})

    return vectors.select("x").mapInArrow(run, "part long, matrix array<double>")


def joined(parts: DataFrame, size: int, join: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The parts' matrices joined into one, a few in each task, until one is left."""

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("part")
        matrix = join(np.stack(group["matrix"].to_list()).reshape(-1, size, size))
        return pd.DataFrame({"part": [group["part"].iloc[0] // JOINED_AT_ONCE], "matrix": [matrix.ravel()]})

    parts = written(parts, "spectra")
    while parts.count() > 1:
        parts = written(parts.groupBy(F.floor(F.col("part") / JOINED_AT_ONCE)).applyInPandas(merge, parts.schema), "spectra")
    return np.array(parts.first()["matrix"]).reshape(size, size)


def fixed_point(vector: Column) -> Column:
    """Entries as whole numbers of 1/1024, plus 100,000."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + OFFSET)


def usable(vector: Column) -> Column:
    """Whether a vector and all its entries are there and finite."""
    entry = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(entry(c.cast("double")), F.lit(False)))


RESULT = "n long, deviation long, whitened array<double>, explained array<double>, identity_error double"


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 8) -> DataFrame:
    """``key``, ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error`` for each usable vector.

    ``whitened`` holds the vector's first ``components`` components, ``explained`` their shares of the total
    variance, ``deviation`` n squared times the squared distance from the mean (null beyond a long),
    ``identity_error`` how far the components' covariance is from the identity at most.

    Left out are null and empty vectors, those with null or infinite entries, and those of another length
    than most (of equally frequent lengths the largest counts). Repeated rows count as often as they occur.
    Components without variance are null. A table without usable vectors gives no rows.
    """
    usable_rows = vectors.where(usable(F.col(vector)))
    usual = usable_rows.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None:
        return vectors.limit(0).select(F.col(key), *[F.lit(None).cast(t).alias(c) for c, t in (f.split(" ") for f in RESULT.split(", "))])
    size, n = usual["size"], usual["count"]
    exact = written(usable_rows.where(F.size(vector) == size).select(F.col(key).alias("key"), fixed_point(F.col(vector)).alias("x")), "vectors")

    sums = exact.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("sum")).collect()
    total = np.array([row["sum"] for row in sorted(sums)], dtype=np.int64)

    def spectrum(batches: Iterator[np.ndarray]) -> np.ndarray:
        found = empty(size)
        for x in batches:
            found = updated((n * x - total) / n, *found)
        return as_rows(*found)

    rows = joined(per_task(exact, size, spectrum), size, join_spectra)
    basis = updated(rows, *empty(size))[1]

    def scatter(batches: Iterator[np.ndarray]) -> np.ndarray:
        found = np.zeros((size, size))
        for x in batches:
            own = (n * x - total) / n @ basis
            found += own.T @ own
        return found

    variances, turn = np.linalg.eigh(joined(per_task(exact, size, scatter), size, lambda parts: parts.sum(axis=0)) / n)
    variances, axes = variances[::-1], (basis @ turn)[:, ::-1]
    known = int((variances[:components] > size * EPS * variances.sum()).sum())
    scaled = axes[:, :known] / np.sqrt(variances[:known])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = (n * batch.column(1).flatten().to_numpy().reshape(-1, size) - total) / n @ scaled
            whitened = pa.array([[*row, *[None] * (min(components, size) - known)] for row in own.tolist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), whitened], names=["key", "deviation", "whitened"])

    center = F.array(*[F.lit(int(s)) for s in total])
    squares = F.transform(F.zip_with("x", center, lambda x, s: x * n - s), lambda d: F.try_multiply(d, d))
    deviation = F.aggregate(squares, F.lit(0).cast("long"), F.try_add)
    id_type = exact.schema["key"].dataType.simpleString()
    found = written(exact.select("key", "x", deviation.alias("deviation")).mapInArrow(project, f"key {id_type}, deviation long, whitened array<double>"), "whitened")

    w = [F.col("whitened")[i] for i in range(known)]
    gaps = [F.abs(F.covar_pop(w[i], w[j]) - int(i == j)) for i in range(known) for j in range(i + 1)]
    error = found.agg(F.array_max(F.array(*gaps))).first()[0] if gaps else None
    shares = [float(v / variances.sum()) if variances.sum() > 0 else None for v in np.maximum(variances[:components], 0)]
    return found.select(
        F.col("key").alias(key),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*[F.lit(s).cast("double") for s in shares]).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of all embeddings, one row each."""
    found = whiten(read_table(spark, folder, "embeddings"))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "own")
    return found.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "own.whitened", "own.explained", "identity_error"
    )
