"""Whitened principal components of vectors, by shifted CholeskyQR.

The centred vectors A are a tall matrix that Spark holds by rows. Each pass over
them adds up the Gram matrix G of Q = A / R, starting with R = 1. Its Cholesky factor
makes the columns of Q more nearly orthogonal and is multiplied into R, after a small
shift that keeps the factorisation possible when columns depend on each
other. When Q is orthogonal, A = Q R, so the singular values and vectors of the small
matrix R are those of all vectors.

Vectors are put on a grid of whole numbers first, so sums and centring are exact at
any number of rows. Only matrices of the vectors' length leave a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kasztel.session import shared_dir, ship_package

#: A number c becomes floor(GRID * c) + OFFSET.
GRID = 1024
OFFSET = 100_000
#: Larger numbers count as this one, so that sums stay whole numbers.
LARGEST = float(1 << 40)
#: Rows that a task multiplies at once.
BLOCK = 4096
#: Passes that orthogonalise, at most; three do for full rank.
PASSES = 6
#: Columns of Q are done when no entry of G is farther from that of a projection.
DONE = 1e-9
#: Components whose singular value is smaller than this part of the largest have no variance.
NO_VARIANCE = 1e-10


def _usable(vector: Column) -> Column:
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _grid_blocks(batch: pa.RecordBatch, column: int, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """First row and whole numbers of each block of vectors."""
    for first in range(0, len(batch), BLOCK):
        part = batch.column(column).slice(first, BLOCK)
        values = part.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(part), length)
        yield first, np.floor(GRID * np.clip(values, -LARGEST / GRID, LARGEST / GRID)).astype(np.int64) + OFFSET


def _added(rows: DataFrame, of_block: Callable[[np.ndarray], np.ndarray], length: int, kind: str) -> np.ndarray:
    """The sum of ``of_block`` over all blocks of vectors.

    Each task sends one array; Spark adds these up entry by entry."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for _, block in _grid_blocks(batch, 0, length):
                part = of_block(block)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], names=["parts"])

    parts = rows.select("vector").mapInArrow(add, f"parts array<{kind}>")
    sums = parts.select(F.posexplode("parts").alias("at", "part")).groupBy("at").agg(F.sum("part").alias("total"))
    return sums.orderBy("at").toPandas()["total"].to_numpy()


class Components:
    """Orthogonal columns of the centred vectors, and what follows from them."""

    def __init__(self, rows: DataFrame, n: int, length: int, top: int):
        self.n, self.length = n, length
        self.sums = _added(rows, lambda x: x.sum(axis=0), length, "bigint").astype(np.int64)
        r = np.eye(length)
        for k in range(PASSES):
            gram = self._gram(rows, r)
            size = np.trace(gram)
            # Directions without variance keep a zero in G; all others come to one.
            values, vectors = np.linalg.eigh(gram)
            if size == 0 or (k and np.all((np.abs(values - 1) < DONE) | (np.abs(values) < DONE))):
                break
            shift = 11 * length * (length + 1) * np.finfo(float).eps * size
            r = np.linalg.cholesky(gram + shift * np.eye(length)).T @ r
        root = np.sqrt(np.maximum(values, 0))[:, None] * vectors.T
        _, singular, axes = np.linalg.svd(root @ r)
        kept = singular[:top] > NO_VARIANCE * max(singular[0], 1e-300)
        axes, chosen = axes[:top][kept], singular[:top][kept]
        # Either sign is an eigenvector; the largest entry is made positive.
        signs = np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])
        self.explained = chosen**2 / max((singular**2).sum(), 1e-300)
        self.to_whitened = (axes * signs[:, None]).T * (np.sqrt(n) / chosen)
        n_kept = len(chosen)
        measured = _added(rows, lambda x: (w := self.whitened(x)).T @ w, length, "double").reshape(n_kept, n_kept) / n if n_kept else np.zeros((0, 0))
        self.identity_error = float(np.abs(measured - np.eye(n_kept)).max(initial=0))

    def _gram(self, rows: DataFrame, r: np.ndarray) -> np.ndarray:
        def gram(x: np.ndarray) -> np.ndarray:
            q = np.linalg.solve(r.T, self.centred(x).T)
            return q @ q.T

        return _added(rows, gram, self.length, "double").reshape(self.length, self.length)

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.to_whitened

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Exact sums of (n x - S)^2; null where they exceed a long."""
        apart = self.n * x - self.sums
        about = (apart.astype(np.float64) ** 2).sum(axis=1)
        return pa.array((apart * apart).sum(axis=1), pa.int64(), mask=about >= 2.0**63)


def with_whitened(vectors: DataFrame, *, top: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The first ``top`` whitened components of every vector.

    Returns for each row and ``component`` (from 1, by falling variance) the id,
    ``n`` (rows in all), ``deviation`` (n squared times the squared distance from the mean, on
    the grid; null if it exceeds a long), ``whitened``, ``explained`` (share of the
    variance) and ``identity_error`` (how far the covariance of ``whitened`` is from the
    identity, measured over all rows).

    Vectors that are null, hold a null or non-finite number or haven't the usual
    length (ties: the shorter) take no part. Equal vectors count as often as they
    occur. Components without variance are left out, so equal vectors alone, or a single
    one, give no rows.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    ship_package(spark)
    id_type = vectors.select(id_col).schema[0].dataType.simpleString()
    result = f"`{id_col}` {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(_usable(F.col("vector")))
    usual = rows.groupBy(F.size("vector").alias("length")).count().where("length > 0").orderBy(F.desc("count"), "length").first()
    if usual is None:
        return spark.createDataFrame([], result)
    length, n = usual["length"], usual["count"]
    rows = rows.where(F.size("vector") == length)
    found = Components(rows, n, length, top)
    shared = spark.sparkContext.broadcast(found)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = shared.value
        k = len(c.explained)
        for batch in batches:
            for first, x in _grid_blocks(batch, 1, length):
                each = pa.array(np.repeat(np.arange(len(x)), k))
                ids = batch.column(0).slice(first, BLOCK)
                columns = [ids.take(each), np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)), np.full(k * len(x), n), c.deviations(x).take(each), c.whitened(x).ravel(), np.tile(c.explained, len(x)), np.full(k * len(x), c.identity_error)]
                yield pa.RecordBatch.from_arrays([pa.array(x) if isinstance(x, np.ndarray) else x for x in columns], names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, result)
