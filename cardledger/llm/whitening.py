"""Whitening: uncorrelated components of unit variance from embedding vectors.

Entries are first put on an integer grid, ``floor(1024 * entry) + 100000``, so
sums over any number of rows are exact and don't depend on their order. Two
passes give the mean and the covariance of all vectors; entries are centred on the
whole number next to their mean before they are multiplied. The driver gets
one value for each pair of dimensions, however many rows there are, and finds
the leading eigenvectors by spectral divide and conquer (:mod:`cardledger.llm.spectral`).
They are sent to all tasks, which whiten each vector on its own. A third pass over
the whitened vectors measures how far their covariance is from the identity.

Edge cases: a row is left out if its vector is null, empty or holds a null, a
value that isn't finite or one beyond ``LARGEST``; so are vectors of another length than
the most frequent one (ties: the longest). Rows with equal or null ids are all
kept. Directions without variance have null ``whitened`` values and no
part in ``identity_error``, which is null if there are no others. ``deviation`` is
null where it exceeds 64 bits. An empty table gives an empty result. Columns other
than the id and the vector never matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.spectral import leading_eigenvectors

GRID = 1024
OFFSET = 100_000
COMPONENTS = 8
LARGEST = 2.0**50
# Vector entries that a task works on at once.
BLOCK_ENTRIES = 1 << 20
# Share of the total variance below which a direction has none.
NO_VARIANCE = 1e-14

RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def grid_vectors(batch: pa.RecordBatch, length: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Usable vectors on the grid, in blocks of equal length: (row numbers, matrix of long)."""
    vectors = batch.column("embedding")
    sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    # Null entries become NaN.
    entries = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes) if length is None else [length]:
        rows = np.flatnonzero(sizes == size)
        step = max(BLOCK_ENTRIES // max(int(size), 1), 1)
        for at in range(0, len(rows) if size else 0, step):
            part = rows[at : at + step]
            values = entries[starts[part][:, None] + np.arange(size)]
            usable = (np.abs(values) <= LARGEST).all(axis=1)
            if usable.any():
                yield part[usable], np.floor(values[usable] * GRID).astype(np.int64) + OFFSET


def _sum_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per vector length and dimension: number of vectors and exact sum, over all rows of a task."""
    totals: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        for _, x in grid_vectors(batch):
            # High and low halves are summed apart, so no sum exceeds 64 bits.
            part = (x >> 32).sum(axis=0).astype(object) * (1 << 32) + (x & 0xFFFFFFFF).sum(axis=0).astype(object)
            n, before = totals.get(x.shape[1], (0, 0))
            totals[x.shape[1]] = n + len(x), before + part
    for size, (n, total) in totals.items():
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([size] * size, pa.int32()), pa.array(range(size), pa.int32()), pa.array([n] * size, pa.int64()),
                pa.array([Decimal(v) for v in total], pa.decimal128(38, 0)),
            ],
            ["size", "dimension", "n", "total"],
        )


def _sum_products(batches: Iterator[pa.RecordBatch], centre: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sum of the products of each pair of centred entries over all rows of a task; whole numbers, exact up to 2**53."""
    size = len(centre)
    total = np.zeros((size, size))
    for batch in batches:
        for _, x in grid_vectors(batch, size):
            centred = (x - centre).astype(float)
            total += centred.T @ centred
    yield _upper_cells(total)


def _upper_cells(total: np.ndarray) -> pa.RecordBatch:
    cells = np.flatnonzero(np.triu(np.ones_like(total, bool)))
    return pa.RecordBatch.from_arrays([pa.array(cells, pa.int64()), pa.array(total.reshape(-1)[cells])], ["cell", "total"])


def _collected(parts: DataFrame, size: int) -> np.ndarray:
    """The sum of all tasks' matrices, ``size * size`` values at any number of rows."""
    sums = parts.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    matrix = np.zeros(size * size)
    matrix[sums["cell"].to_numpy()] = sums["total"].to_numpy()
    matrix = matrix.reshape(size, size)
    return matrix + np.triu(matrix, 1).T


class Whitening:
    """Mean and components of one set of vectors, small enough to be sent to every task."""

    def __init__(self, n: int, sums: list[int]):
        self.n = n
        centre = [(2 * s + n) // (2 * n) for s in sums]
        self.centre = np.array(centre, np.int64)
        # What the sums of the centred entries still amount to, at most n / 2 each.
        self.rest = np.array([s - n * c for s, c in zip(sums, centre)], np.int64)

    def fit(self, products: np.ndarray, components: int) -> Whitening:
        mean = self.rest / self.n
        covariance = products / self.n - np.outer(mean, mean)
        trace = float(np.trace(covariance))
        self.values, self.vectors = leading_eigenvectors(covariance, components)
        self.explained = self.values / trace if trace > 0 else np.zeros(len(self.values))
        self.varies = self.explained > NO_VARIANCE
        self.scaled = self.vectors[:, self.varies] / np.sqrt(self.values[self.varies])
        return self

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """One column for each component that varies."""
        return ((x - self.centre) - self.rest / self.n) @ self.scaled

    def deviations(self, x: np.ndarray) -> np.ma.MaskedArray:
        """Squared distance of ``n * x`` from the sums, masked where it exceeds 64 bits."""
        centred = x - self.centre
        rough = ((centred.astype(float) * self.n - self.rest) ** 2).sum(axis=1)
        return np.ma.masked_array(((centred * self.n - self.rest) ** 2).sum(axis=1), rough > 2.0**63 * (1 - 1e-9))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Mean and leading components of all usable vectors; None if there are none."""
    embeddings = vectors.select("embedding")
    sums = (
        embeddings.mapInArrow(_sum_entries, "size int, dimension int, n long, total decimal(38,0)")
        .groupBy("size", "dimension").agg(F.sum("n").alias("n"), F.sum("total").cast("decimal(38,0)").alias("total"))
        .groupBy("size", "n").agg(F.sort_array(F.collect_list(F.struct("dimension", "total"))).alias("totals"))
        .orderBy(F.desc("n"), F.desc("size")).first()
    )
    if not sums:
        return None
    fitted = Whitening(sums.n, [int(t.total) for t in sums.totals])
    centre = fitted.centre
    products = embeddings.mapInArrow(lambda batches: _sum_products(batches, centre), "cell long, total double")
    return fitted.fit(_collected(products, sums.size), components)


def identity_error(vectors: DataFrame, fitted: Whitening) -> float | None:
    """The largest entry by which the covariance of the whitened vectors differs from the identity."""
    size = fitted.scaled.shape[1]
    if not size:
        return None

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for _, x in grid_vectors(batch, len(fitted.centre)):
                whitened = fitted.whiten(x)
                total += whitened.T @ whitened
        yield _upper_cells(total)

    covariance = _collected(vectors.select("embedding").mapInArrow(task, "cell long, total double"), size) / fitted.n
    return float(np.abs(covariance - np.eye(size)).max())


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component: ``vec_id`` and the columns of ``RESULT``."""
    kind = vectors.schema["vec_id"].dataType.simpleString()
    columns = f"vec_id {kind}, {RESULT}"
    fitted = fit_whitening(vectors, components)
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], columns)
    error = identity_error(vectors, fitted)
    count = len(fitted.values)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in grid_vectors(batch, len(fitted.centre)):
                whitened = np.ma.masked_all((len(rows), count))
                whitened[:, fitted.varies] = fitted.whiten(x)
                deviation = fitted.deviations(x).repeat(count)
                flat, size = whitened.reshape(-1), len(rows) * count
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("vec_id").take(pa.array(rows.repeat(count))),
                        pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                        pa.array(np.full(size, fitted.n)),
                        pa.array(deviation.data, mask=np.ma.getmaskarray(deviation)),
                        pa.array(flat.data, mask=np.ma.getmaskarray(flat)),
                        pa.array(np.tile(fitted.explained, len(rows))),
                        pa.array([error] * size, pa.float64()),
                    ],
                    ["vec_id", *(c.split()[0] for c in RESULT.split(", "))],
                )

    return vectors.select("vec_id", "embedding").mapInArrow(task, columns)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first components of every vector of the embeddings table."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
