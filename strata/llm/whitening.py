"""Embedding whitening: components of unit variance, uncorrelated over the fit list.

Vectors are put on an integer grid and each different one counts once in the fit. Two
passes over these give their sums and, centred near the mean, their products; both are sums
of whole numbers, so they don't depend on how rows are dealt to tasks. Only the covariance,
whose size is the square of a vector's width, reaches the driver, where contour integration
takes its largest eigenpairs. A last pass checks the whitened vectors' own covariance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.contour import largest_eigenpairs
from strata.llm.tables import written
from strata.session import read_table

COMPONENTS = 16
GRID_STEPS = 64


def on_grid(vector: Column, steps: int = GRID_STEPS, offset: int = 0) -> Column:
    """Entries as whole steps of 1 / ``steps``, rounded down, plus ``offset``.

    Null where the vector or one of its entries is null, not finite or too large for 64 bits.
    """
    entry = lambda c: F.when(F.abs(c.cast("double")) * steps < 2.0**62, F.floor(c.cast("double") * steps) + F.lit(offset))
    moved = F.transform(vector, lambda c: entry(F.nanvl(c, F.lit(None))))
    return F.when(F.forall(moved, lambda x: x.isNotNull()), moved)


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(vectors: DataFrame, part_sums: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The matrix ``part_sums(rows)`` summed over all of ``vectors``, each task's share row by row."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part_sums(_matrix(b.column(0))) for b in batches if len(b))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist())], ["i", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        i, total = None, 0
        for batch in batches:
            i, total = batch.column("i")[:1], total + _matrix(batch.column("sums")).sum(axis=0)
        yield pa.RecordBatch.from_arrays([i, pa.array([total.tolist()])], ["i", "sums"])

    schema = f"i int, sums array<{kind}>"
    rows = vectors.mapInArrow(sums, schema).groupBy("i").applyInArrow(add, schema).collect()
    return np.array([r["sums"] for r in sorted(rows, key=lambda r: r["i"])])


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``n`` vectors with ``sums`` per dimension, eigenvalues in falling order and their
    eigenvectors as rows, and ``trace``, the sum of all eigenvalues."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        near = self.sums // self.n
        return (x - near) - (self.sums - near * self.n) / self.n

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.vectors / np.sqrt(self.values)[:, None]).T

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Sum over dimensions of (n * x - sums) squared, exact; None where it needs over 64 bits."""
        largest = np.abs(self.centred(x)).max(initial=0) * self.n
        fits = largest * largest * x.shape[1] < 2.0**62
        away = self.n * (x if fits else x.astype(object)) - self.sums
        return [int(v) if v < 1 << 63 else None for v in (away * away).sum(axis=1)]


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit on ``vectors``, one column of equally long lists of whole numbers, each list once.

    There are at most ``components`` components, and none without variance.
    """
    n = vectors.count()
    if not n:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), 0.0)
    sums = _summed(vectors, lambda x: x.sum(axis=0, keepdims=True), "bigint")[0]
    near = sums // n

    def products(x: np.ndarray) -> np.ndarray:
        away = (x - near).astype(float)
        return away.T @ away

    rest = (sums - near * n) / n
    covariance = _summed(vectors, products, "double") / n - np.outer(rest, rest)
    trace = float(np.trace(covariance))
    values, found = largest_eigenpairs(covariance, components)
    varied = values > len(near) * np.finfo(float).eps * trace
    return Whitening(n, sums, values[varied], found[varied], trace)


def identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """The largest difference between the whitened vectors' covariance and the identity matrix."""
    if not len(fit.values):
        return 0.0

    def moments(x: np.ndarray) -> np.ndarray:
        w = np.hstack([fit.apply(x), np.ones((len(x), 1))])
        return w.T @ w

    total = _summed(vectors, moments, "double") / fit.n
    mean = total[-1, :-1]
    return float(np.abs(total[:-1, :-1] - np.outer(mean, mean) - np.eye(len(mean))).max())


def _whiten_udf(fit: Whitening):
    def whiten(vectors: pa.Array) -> pa.Array:
        x = _matrix(vectors)
        parts = [pa.array(fit.deviation(x), pa.int64()), pa.array(fit.apply(x).tolist(), pa.list_(pa.float64()))]
        return pa.StructArray.from_arrays(parts, ["deviation", "whitened"])

    return F.arrow_udf(whiten, "struct<deviation:bigint, whitened:array<double>>").asNondeterministic()


def whitened_vectors(rows: DataFrame, vector: Column, components: int = COMPONENTS) -> tuple[DataFrame, Whitening, float]:
    """Whiten ``vector``, a column of lists of whole numbers, over its different values.

    Returns ``rows`` packed as ``row`` with ``deviation`` and ``whitened`` (one value per
    component), the fit, and its identity error. Rows without a vector, with an empty one, or
    with another width than most different vectors are left out. Without variance there are
    no components, and ``whitened`` is empty.
    """
    packed = rows.select(F.struct("*").alias("row"), vector.alias("x")).where(F.size("x") > 0)
    different = written(packed.select("x").distinct(), "different-vectors")
    widths = different.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    same_width = F.size("x") == (widths["width"] if widths else 0)
    different = different.where(same_width)
    fit = fit_whitening(different, components)
    done = packed.where(same_width).select("row", _whiten_udf(fit)("x").alias("w")).select("row", "w.*")
    return done, fit, identity_error(different, fit)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 16 whitened components of every embedding, with what each explains of the variance."""
    rows = read_table(spark, root, "embeddings")
    done, fit, error = whitened_vectors(rows, on_grid(F.col("embedding"), offset=1_000_000))
    explained = F.array(*(F.lit(float(v / fit.trace)) for v in fit.values)).cast("array<double>")
    each = done.select(F.col("row.vec_id").alias("vec_id"), "deviation", F.posexplode("whitened").alias("i", "whitened"))
    return each.select(
        "vec_id",
        (F.col("i") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("i")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
