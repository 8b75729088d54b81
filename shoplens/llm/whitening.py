"""Whiten embeddings with principal components found by Golub-Kahan-Lanczos bidiagonalisation.

With X the centred rows, each step takes a right vector v, forms the left
vector u = Xv in the tasks that hold the rows, and sums X'u over them; the two
products give the next column of a small bidiagonal matrix B and the next right
vector. A left vector has one entry per row of the table, so it is never stored:
it is kept as the short vector c with u = Xc, and its product with any later w = Xq is
c'(X'w), which the same step has summed already. Both sides are fully
reorthogonalised this way without reading the rows again.

After as many steps as the vectors have dimensions, B has all singular values of
X, repeated ones included: its SVD gives the components and, divided by the square root of the row
count, the deviations along them. Each step reads a packed copy of the vectors once and
sends the driver one short sum per task, from a number of tasks that does not grow with the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import saved

COMPONENTS = 32
BLOCK_ENTRIES = 500_000  # numbers in one packed block of vectors; 4 MB
FLAT = 1e-9  # a deviation below this share of the largest is rounding, not spread
_TASKS_PER_CORE = 4


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: subtract ``sums / rows``, project on the ``components`` (columns), divide by ``deviations``."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Rows less their mean, taken off in two parts so that a large common offset costs no digits."""
        whole = np.floor(self.sums / self.rows)
        return (vectors - whole) - (self.sums - self.rows * whole) / self.rows

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.components / self.deviations)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors of one length: their ids and all entries in a row."""
    for batch in batches:
        lengths = pc.list_value_length(batch.column(1)).to_numpy(zero_copy_only=False).astype(np.int64)
        entries = batch.column(1).flatten().to_numpy(zero_copy_only=False)
        first = np.cumsum(lengths) - lengths
        for length in np.unique(lengths[lengths > 0]):
            rows = np.flatnonzero(lengths == length)
            for part in np.array_split(rows, len(rows) * length // BLOCK_ENTRIES + 1):
                block = entries[first[part, None] + np.arange(length)]
                ids = pa.array([batch.column(0).take(pa.array(part)).to_pylist()], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([length]), ids, pa.array([block.tobytes()], pa.binary())], names=["length", "ids", "entries"]
                )


def packed_vectors(vectors: DataFrame) -> DataFrame:
    """Save the usable vectors of (id, vector) rows in blocks.

    Rows whose vector is null or empty or holds null, NaN or infinite entries go. Where lengths
    differ, the most frequent one stays (of equally frequent ones the longest).
    """
    key, vector = vectors.columns
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.select(F.col(key).cast("long"), F.col(vector).cast("array<double>").alias(vector)).filter(finite)
    blocks = saved(rows.mapInArrow(_pack, "length long, ids array<long>, entries binary"), "packed_vectors")
    lengths = blocks.groupBy("length").agg(F.sum(F.size("ids")).alias("n"))
    usual = lengths.agg(F.max_by("length", F.struct("n", "length"))).first()[0]
    tasks = _TASKS_PER_CORE * vectors.sparkSession.sparkContext.defaultParallelism
    return blocks.filter(F.col("length") == F.lit(usual)).coalesce(tasks)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for length, ids, entries in zip(*batch.columns, strict=True):
            yield ids.values, np.frombuffer(entries.as_py(), dtype=np.float64).reshape(-1, length.as_py())


def _summed(blocks: DataFrame, of_block: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """Sum of ``of_block`` over all blocks: added up in each task, then over the tasks; None without blocks."""

    def in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, rows in _blocks(batches):
            part = of_block(rows)
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], names=["sums"])

    parts = [row.sums for row in blocks.mapInArrow(in_task, "sums array<double>").collect()]
    return np.sum(parts, axis=0) if parts else None


def _clear_of(vector: np.ndarray, others: np.ndarray) -> np.ndarray:
    """``vector`` without its parts along the orthonormal rows of ``others``; twice, so that rounding leaves none."""
    for _ in range(2):
        vector = vector - others.T @ (others @ vector)
    return vector


def bidiagonalised(product: Callable[[np.ndarray], tuple[np.ndarray, float]], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Upper bidiagonal B and orthonormal V (columns) with XV = UB, all ``size`` columns of them.

    ``product(q)`` returns X'(Xq) and the squared length of Xq. Where a vector has nothing new
    left, as with repeated singular values or missing rank, the next one starts at random.
    """
    draw = np.random.default_rng(7)
    right = np.zeros((size, size))  # v, by row
    left = np.zeros((size, size))  # c with u = Xc
    back = np.zeros((size, size))  # X'u
    b = np.zeros((size, size))
    v = draw.standard_normal(size)
    right[0] = v / np.linalg.norm(v)
    for j in range(size):
        q = right[j] - (b[j - 1, j] * left[j - 1] if j else 0)
        xw, square = product(q)
        for _ in range(2):
            along = left[:j] @ xw
            q, xw, square = q - along @ left[:j], xw - along @ back[:j], square - along @ along
        alpha = np.sqrt(max(square, 0))
        if alpha > 1e-13 * np.abs(b).max():
            b[j, j], left[j], back[j] = alpha, q / alpha, xw / alpha
        if j + 1 < size:
            v = _clear_of(back[j] - b[j, j] * right[j], right[: j + 1])
            beta = np.linalg.norm(v)
            if beta > 1e-13 * np.abs(b).max():
                b[j, j + 1] = beta
            else:
                v = _clear_of(draw.standard_normal(size), right[: j + 1])
            right[j + 1] = _clear_of(v / np.linalg.norm(v), right[: j + 1])
            right[j + 1] /= np.linalg.norm(right[j + 1])
    return b, right.T


def fit_whitening(blocks: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on all vectors of ``packed_vectors``; None if there are none.

    Components along which the vectors do not vary are left out, so there may be fewer than asked for.
    """
    sums = _summed(blocks, lambda rows: np.append(rows.sum(axis=0), len(rows)))
    if sums is None:
        return None
    n, size = int(sums[-1]), len(sums) - 1
    start = Whitening(n, sums[:-1], np.eye(size), np.ones(size), np.ones(size))

    def product(q: np.ndarray) -> tuple[np.ndarray, float]:
        def of_block(rows: np.ndarray) -> np.ndarray:
            centred = start.centred(rows)
            u = centred @ q
            return np.append(centred.T @ u, u @ u)

        out = _summed(blocks, of_block)
        return out[:-1], float(out[-1])

    b, right = bidiagonalised(product, size)
    _, singular, turned = np.linalg.svd(b)
    kept = np.flatnonzero(singular > FLAT * singular[0])[:components]
    explained = singular[kept] ** 2 / np.sum(singular**2) if len(kept) else np.zeros(0)
    return Whitening(n, start.sums, right @ turned[kept].T, singular[kept] / np.sqrt(n), explained)


def whitened(blocks: DataFrame, fitted: Whitening) -> DataFrame:
    """Every packed vector: ``id``, ``vector`` as it was and ``whitened``, one number per component."""

    def in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, rows in _blocks(batches):
            columns = [
                pa.ListArray.from_arrays(np.arange(len(m) + 1, dtype=np.int32) * m.shape[1], m.ravel()) for m in (rows, fitted(rows))
            ]
            yield pa.RecordBatch.from_arrays([ids, *columns], names=["id", "vector", "whitened"])

    return blocks.mapInArrow(in_task, "id long, vector array<double>, whitened array<double>")


def identity_error(blocks: DataFrame, fitted: Whitening) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity, measured on all rows."""

    def of_block(rows: np.ndarray) -> np.ndarray:
        white = fitted(rows)
        return np.append(white.T @ white, white.sum(axis=0))

    k = len(fitted.deviations)
    sums = _summed(blocks, of_block) / fitted.rows
    mean = sums[k * k :]
    return float(np.abs(sums[: k * k].reshape(k, k) - np.outer(mean, mean) - np.eye(k)).max(initial=0))


def whitened_in_steps(vectors: DataFrame, *, steps: int = 64, offset: int = 1_000_000, components: int = COMPONENTS) -> DataFrame:
    """Whiten vectors rounded down to whole ``steps`` of one, plus ``offset``, and report how exact the result is.

    Takes ``vec_id`` and ``embedding``; other columns are ignored. Returns a row for each usable vector (see
    ``packed_vectors``) and component: ``vec_id``, ``component`` from 1, ``n`` (vectors fitted on), ``deviation`` (squared
    distance from the mean, times n squared; null where no long holds it), ``whitened``, ``explained`` (the component's share of
    all variance) and ``identity_error``. Repeated vectors count each time. Without variance, or on an empty table, there are no rows.
    """
    whole = F.transform(
        F.col("embedding").cast("array<double>"), lambda c: F.when(F.abs(c) < float("inf"), F.floor(c * steps).cast("double") + offset)
    )  # NaN counts as above infinity
    blocks = packed_vectors(vectors.select("vec_id", whole.alias("x")))
    fitted = fit_whitening(blocks, components)
    result = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None or not len(fitted.deviations):
        return vectors.sparkSession.createDataFrame([], result)
    n, sums = F.lit(fitted.rows).cast("long"), F.array(*[F.lit(int(s) if abs(s) < 2**63 else None).cast("long") for s in fitted.sums])
    squares = F.transform(
        F.zip_with("vector", sums, lambda x, s: F.try_subtract(F.try_multiply(n, x.try_cast("long")), s)), lambda d: F.try_multiply(d, d)
    )
    deviation = F.aggregate(squares, F.lit(0).cast("long"), F.try_add)
    rows = whitened(blocks, fitted).select("id", deviation.alias("deviation"), "whitened")  # once per vector, not per component
    rows = rows.select("id", "deviation", F.posexplode("whitened"))
    shares = F.array(*[F.lit(float(e)) for e in fitted.explained])
    return rows.select(
        F.col("id").alias("vec_id"),
        (F.col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        shares[F.col("pos")].alias("explained"),
        F.lit(identity_error(blocks, fitted)).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened form of every row of ``embeddings`` in ``folder``, on its first 32 components."""
    return whitened_in_steps(spark.read.parquet(folder + "/embeddings.parquet"))
