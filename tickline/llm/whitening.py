"""Whitened principal components of embeddings, from an exact integer covariance.

Entries become whole numbers. Within a task, each bit of a dimension is packed across rows into
64-bit words: one plane per dimension and bit. The product of two dimensions, summed over all
rows, is then a weighted sum of the bits that two planes share. Those sums are exact, so they add
up in any order, and the covariance is centred before it is rounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.llm.scratch import Scratch

#: An entry c becomes floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 64, 1_000_000
#: Entries beyond this size can't be told apart from each other in exact sums.
LIMIT = 2.0 ** 50
#: Vectors packed at once.
BLOCK = 1 << 15
#: An eigenvalue below this share of the largest is rounding error.
NOTHING = 1e-12

LONG = 1 << 63


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def _whole_numbers(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of finite entries as whole numbers; others are left out."""
    for batch in rows:
        ids, found = [], []
        for vec_id, vector in zip(batch.column(0), batch.column(1)):
            if vector.is_valid and len(vector.values) and not vector.values.null_count:
                values = vector.values.to_numpy(zero_copy_only=False)
                if np.isfinite(values).all():
                    ids.append(vec_id.as_py())
                    found.append((np.floor(SCALE * np.clip(values, -LIMIT, LIMIT)) + OFFSET).astype(np.int64))
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        values = np.concatenate(found) if found else np.zeros(0, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.ListArray.from_arrays(ends, values)], ["vec_id", "x"])


def bit_planes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bits of each column, packed across rows: planes, and the column and weight of each.

    ``values`` are non-negative whole numbers. Bits that no row of a column has give no plane.
    """
    planes, columns, weights = [], [], []
    padded = np.zeros((-(-len(values) // 64) * 64, values.shape[1]), dtype=np.int64)
    padded[:len(values)] = values
    for bit in range(int(values.max(initial=0)).bit_length()):
        bits = (padded >> bit & 1).astype(np.uint8)
        used = np.flatnonzero(bits.any(axis=0))
        planes.append(np.packbits(bits[:, used].T.copy(), axis=1).view(np.uint64))
        columns.append(used)
        weights += [bit] * len(used)
    if not planes:
        return np.zeros((0, len(padded) // 64), dtype=np.uint64), np.zeros(0, dtype=int), np.zeros(0, dtype=int)
    return np.concatenate(planes), np.concatenate(columns), np.array(weights)


def scatter(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sum of each column and of the product of every two, as exact Python integers."""
    low = values.min(axis=0)
    planes, columns, weights = bit_planes(values - low)
    dims, n = values.shape[1], len(values)
    # Python's integers are slow, and only needed for sums beyond 64 bits
    kind = np.int64 if n * int((values - low).max()) ** 2 < LONG else object
    worth = np.array([1 << int(w) for w in weights], dtype=kind)
    sums, products = np.zeros(dims, dtype=kind), np.zeros((dims, dims), dtype=kind)
    for i, plane in enumerate(planes):
        sums[columns[i]] += int(np.bitwise_count(plane).sum()) * worth[i]
        shared = np.bitwise_count(planes & plane).sum(axis=1, dtype=np.int64)
        np.add.at(products[columns[i]], columns, shared.astype(kind) * worth * worth[i])
    low, sums, products = low.astype(object), sums.astype(object), products.astype(object)
    products += np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)
    return sums + n * low, products


def _scatter_parts(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per pair of dimensions, with the sums over this task's vectors.

    Row -1 holds the number of vectors and the sums of single dimensions.
    """
    n, sums, products, held = 0, 0, 0, []

    def add() -> None:
        nonlocal n, sums, products
        values = np.concatenate(held)
        more = scatter(values)
        n, sums, products = n + len(values), sums + more[0], products + more[1]
        held.clear()

    for batch in rows:
        if batch.num_rows:
            held.append(_matrix(batch.column(0)))
            if sum(map(len, held)) >= BLOCK:
                add()
    if held:
        add()
    if n:
        dims = len(sums)
        cells = [(-1, -1, n), *((-1, j, sums[j]) for j in range(dims)),
                 *((i, j, products[i, j]) for i in range(dims) for j in range(i, dims))]
        left, right, total = zip(*cells)
        # sums can pass 64 bits, so each is sent as two halves that Spark adds up apart
        yield pa.RecordBatch.from_arrays(
            [pa.array(left, pa.int32()), pa.array(right, pa.int32()), pa.array([int(t) >> 40 for t in total], pa.decimal128(38)),
             pa.array([int(t) & ((1 << 40) - 1) for t in total], pa.decimal128(38))], ["i", "j", "high", "low"])


class Components:
    """Principal components of all vectors, from their exact sums."""

    def __init__(self, cells: dict[tuple[int, int], int], count: int):
        self.n = cells[-1, -1]
        dims = sum(i == -1 for i, _ in cells) - 1
        self.sums = np.array([cells[-1, j] for j in range(dims)], dtype=object)
        squared = np.array([[self.n * cells[min(i, j), max(i, j)] - self.sums[i] * self.sums[j] for j in range(dims)]
                            for i in range(dims)], dtype=object)
        covariance = np.array([[value / self.n ** 2 for value in row] for row in squared], dtype=float)
        values, vectors = np.linalg.eigh(covariance)
        self.values, self.vectors = values[::-1][:count], vectors[:, ::-1][:, :count]
        trace = float(np.trace(covariance))
        # with no variance at all, nothing is explained
        self.explained = np.maximum(self.values, 0) / trace if trace else np.zeros(len(self.values))
        self.real = self.values > NOTHING * max(self.values[0], 0)
        self.scaled = self.vectors / np.sqrt(np.where(self.real, self.values, np.inf))
        whitened = (self.scaled.T @ covariance @ self.scaled)[np.ix_(self.real, self.real)]
        self.identity_error = float(np.abs(whitened - np.eye(len(whitened))).max(initial=0))

    def project(self, values: np.ndarray) -> tuple[np.ndarray, list[int | None]]:
        """Whitened components of each row, and its exact squared distance from the mean."""
        biggest = int(np.abs(values).max()) * self.n + max(abs(int(s)) for s in self.sums)
        apart = values * self.n - self.sums.astype(np.int64) if biggest < LONG else values.astype(object) * self.n - self.sums
        if int(np.abs(apart).max()) ** 2 * values.shape[1] >= LONG:
            squares = [s if s < LONG else None for s in map(int, (apart.astype(object) ** 2).sum(axis=1))]
        else:
            squares = (apart * apart).sum(axis=1).tolist()
        return (apart / self.n).astype(float) @ self.scaled, squares


def _projected(shared):
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = shared.value
        count = len(parts.values)
        for batch in rows:
            if not batch.num_rows:
                continue
            whitened, squares = parts.project(_matrix(batch.column(1)))
            rows_of = lambda one: np.tile(one, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.repeat(np.arange(batch.num_rows), count))),
                 pa.array(rows_of(np.arange(1, count + 1, dtype=np.int32))),
                 pa.array(np.full(batch.num_rows * count, parts.n, dtype=np.int64)),
                 pa.array([s for s in squares for _ in range(count)], pa.int64()),
                 pa.array(whitened.ravel(), mask=rows_of(~parts.real)), pa.array(rows_of(parts.explained)),
                 pa.array(np.full(batch.num_rows * count, parts.identity_error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return run


def whitened_components(vectors: DataFrame, components: int = 16) -> DataFrame:
    """The first principal components of each embedding, scaled to variance 1.

    ``vectors`` has ``vec_id`` (long) and ``embedding`` (array of numbers); other columns are
    ignored. An entry c counts as ``x = floor(64 * c) + 1000000``. Mean and covariance are those of
    the distinct x vectors, so copies don't weigh more. Returns one row per embedding and component:

    * ``component``, from 1 by falling eigenvalue, at most ``components`` or the number of dimensions
    * ``n``, the number of distinct vectors
    * ``deviation``, the sum over all dimensions of (n * x - sum of x)², exact; null beyond 64 bits
    * ``whitened``, the component's value, null where the vectors don't vary in that direction
    * ``explained``, the component's share of all variance
    * ``identity_error``, how far the covariance of ``whitened`` is from the identity

    Embeddings that are null or empty, or that hold a null, NaN or infinite entry, are left out;
    so are those of another length than most (of equally common lengths, the greatest stays).
    Entries beyond 2**50 count as that. Repeated rows and null ids are kept. An empty table gives an
    empty one.
    """
    spark = vectors.sparkSession
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    with Scratch(spark, "whitening") as scratch:
        given = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        numbers = scratch.write(given.mapInArrow(_whole_numbers, "vec_id long, x array<long>"), "numbers")
        usual = numbers.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
        if usual is None:
            return spark.createDataFrame([], schema)
        numbers = numbers.where(F.size("x") == usual["size"])
        parts = numbers.select("x").distinct().mapInArrow(_scatter_parts, "i int, j int, high decimal(38,0), low decimal(38,0)")
        # one row per pair of dimensions, however many vectors there are
        cells = parts.groupBy("i", "j").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).toArrow().to_pydict()
        found = Components({(i, j): (int(high) << 40) + int(low) for i, j, high, low in zip(*cells.values())}, components)
        return scratch.keep(numbers.mapInArrow(_projected(spark.sparkContext.broadcast(found)), schema))
