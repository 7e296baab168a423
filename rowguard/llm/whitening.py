"""Whitening of embeddings, with exact covariances from squares alone.

Covariances follow from variances by polarisation: var(a + b) = var(a) + var(b) + 2 cov(a, b). So the tasks add up squares only, of every
centred dimension and of the sum of every two. Components are whole multiples of 1/256, which makes all sums exact: the result does
not depend on how rows are dealt out, and nothing cancels. The covariance matrix is assembled on the Spark driver, its
size given by the number of dimensions, and its eigenvectors are the components.

A vector that occurs often counts once, so copies do not bend the axes. Rows without a vector, or with null or non-finite entries, take no
part; shorter vectors count as filled up with zeros. Dimensions without variance give components without variance, whose
whitened values are null. An empty table gives an empty result. Entries must stay below 2**22, so that their squares fit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.llm.tables import stored, table

SCALE = 256
LARGEST = 2**30
#: Rows whose squares are added at once.
BLOCK = 4096
#: Components with less than this share of the variance are rounding errors.
LEAST_SHARE = 1e-13
RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whole_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """(vec_id, x) of the rows that take part, with x in multiples of 1/SCALE, rounded down."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    x = F.transform(values, lambda c: F.floor(c * SCALE).cast("long"))
    return rows.where(values.isNotNull() & finite).select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("x"))


def _matrices(batches, width: int):
    """Each batch with its vectors as rows of at most BLOCK whole numbers, filled up with zeros."""
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK):
            part = batch.slice(first, BLOCK)
            length = part["x"].value_lengths().to_numpy()
            x = np.zeros((len(length), width), np.int64)
            x[np.arange(width) < length[:, None]] = part["x"].flatten().to_numpy()
            yield part, x


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector: count and sums of the fitted vectors, and components (as columns) by falling eigenvalue."""

    n: int
    sums: list[int]
    values: np.ndarray
    components: np.ndarray
    variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """n * x - sums, exactly: as 64-bit integers, or as Python's where those are too short."""
        middle = [s // self.n for s in self.sums]
        rest = [s - m * self.n for s, m in zip(self.sums, middle, strict=True)]
        near = x - np.array(middle)
        fits = (self.n * (int(np.abs(near).max(initial=0)) + 1)) ** 2 * len(self.sums) < 2**63
        kind = np.int64 if fits else object
        return near.astype(kind) * self.n - np.array(rest, kind)

    def project(self, centred: np.ndarray, k: int) -> np.ndarray:
        """The first ``k`` whitened values of each row; NaN for components without variance."""
        real = self.values[:k] > LEAST_SHARE * self.variance
        scale = np.where(real, np.sqrt(np.where(real, self.values[:k], 1)), np.nan)
        return (centred / self.n).astype(float) @ self.components[:, :k] / scale


def _square_sums(vectors: DataFrame, middle: np.ndarray) -> dict[tuple[int, int], int]:
    """The sum of (z_i + z_j)**2 over all rows for each i <= j, with z = x - middle."""
    width = len(middle)
    i, j = np.triu_indices(width)

    def add(batches):
        # Sums are held as two halves, of which neither overflows.
        high, low = np.zeros(len(i), np.int64), np.zeros(len(i), np.int64)
        for _, x in _matrices(batches, width):
            z = x - middle
            fit = max(1, 2**62 // max(1, 4 * int(np.abs(z).max(initial=0)) ** 2))
            for first in range(0, len(z), fit):
                part = z[first : first + fit]
                both = (part[:, d:] + part[:, d : d + 1] for d in range(width))
                sums = np.concatenate([np.einsum("rc,rc->c", s, s) for s in both])
                high += sums >> 32
                low += sums & 0xFFFFFFFF
        yield pa.RecordBatch.from_pydict({"i": i.astype(np.int32), "j": j.astype(np.int32), "high": high, "low": low})

    found = vectors.select("x").mapInArrow(add, "i int, j int, high long, low long")
    rows = found.groupBy("i", "j").agg(F.sum(F.col("high").cast("decimal(38,0)")).alias("high"), F.sum(F.col("low").cast("decimal(38,0)")).alias("low"))
    return {(r["i"], r["j"]): (int(r["high"]) << 32) + int(r["low"]) for r in rows.collect()}  # one row for each pair of dimensions


def fitted(vectors: DataFrame) -> Whitening | None:
    """The whitening of distinct ``vectors`` (column x); None if there are none."""
    size = vectors.agg(F.count("*").alias("n"), F.max(F.size("x")).alias("width"), F.max(F.array_max(F.transform("x", F.abs))).alias("largest")).first()
    n, width = size["n"], size["width"]
    if not n or not width:
        return None
    if (size["largest"] or 0) >= LARGEST:
        raise ValueError(f"entries must stay below {LARGEST // SCALE}")

    def add(batches):
        total = np.zeros(width, np.int64)
        for _, x in _matrices(batches, width):
            total += x.sum(axis=0)
        yield pa.RecordBatch.from_pydict({"i": np.arange(width, dtype=np.int32), "total": total})

    totals = vectors.select("x").mapInArrow(add, "i int, total long").groupBy("i").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    sums = [int(r["total"]) for r in totals.orderBy("i").collect()]
    middle = [s // n for s in sums]
    rest = [s - m * n for s, m in zip(sums, middle, strict=True)]
    squares = _square_sums(vectors, np.array(middle, np.int64))
    # n**2 times the variance of each dimension, then of each sum; all whole numbers.
    own = [n * squares[i, i] // 4 - rest[i] ** 2 for i in range(width)]
    covariance = np.empty((width, width))
    for (i, j), total in squares.items():
        both = own[i] if i == j else (n * total - (rest[i] + rest[j]) ** 2 - own[i] - own[j]) // 2
        covariance[i, j] = covariance[j, i] = both / n**2
    values, components = np.linalg.eigh(covariance)
    return Whitening(n, sums, values[::-1], components[:, ::-1], float(np.trace(covariance)))


def identity_error(vectors: DataFrame, model: Whitening, k: int) -> float:
    """How far the whitened vectors' own covariance is from the identity, at its worst entry."""
    k = min(k, int((model.values > LEAST_SHARE * model.variance).sum()))
    i, j = np.indices((k + 1, k)).reshape(2, -1)

    def add(batches):
        total = np.zeros((k + 1, k))
        for _, x in _matrices(batches, len(model.sums)):
            w = model.project(model.centred(x), k)
            total += np.vstack([w.T @ w, w.sum(axis=0)])
        yield pa.RecordBatch.from_pydict({"i": i, "j": j, "total": total.ravel()})

    total = np.zeros((k + 1, k))
    for r in vectors.select("x").mapInArrow(add, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        total[r["i"], r["j"]] = r["total"] / model.n
    return float(np.abs(total[:k] - np.outer(total[k], total[k]) - np.eye(k)).max(initial=0))


def whitened(rows: DataFrame, k: int, vector: str = "embedding") -> DataFrame:
    """The first ``k`` whitened components of every row that takes part, one row each.

    deviation: n**2 times the squared distance from the mean, null if too large for a long. explained: the component's share of the
    variance. identity_error: see ``identity_error``.
    """
    own = whole_vectors(rows, vector)
    distinct = stored(own.select("x").distinct(), "distinct-vectors")
    model = fitted(distinct)
    if model is None:
        return rows.sparkSession.createDataFrame([], RESULT)
    k = min(k, len(model.sums))
    error = identity_error(distinct, model, k)
    share = model.values[:k] / model.variance if model.variance else np.full(k, np.nan)

    def project(batches):
        for part, x in _matrices(batches, len(model.sums)):
            centred = model.centred(x)
            far = [d if d < 2**63 else None for d in (centred**2).sum(axis=1).tolist()]
            n = len(x)
            yield pa.RecordBatch.from_pydict({
                "vec_id": part["vec_id"].take(pa.array(np.repeat(np.arange(n), k))),
                "component": np.tile(np.arange(1, k + 1, dtype=np.int32), n),
                "n": np.full(n * k, model.n),
                "deviation": pa.array(far, pa.int64()).take(pa.array(np.repeat(np.arange(n), k))),
                "whitened": pa.array(model.project(centred, k).ravel(), from_pandas=True),
                "explained": pa.array(np.tile(share, n), from_pandas=True),
                "identity_error": np.full(n * k, error),
            })

    return own.mapInArrow(project, RESULT)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The four strongest whitened components of every vector."""
    return whitened(table(spark, folder, "embeddings"), k=4)
