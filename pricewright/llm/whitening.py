"""Whitening components of vectors by repeated, shifted Cholesky QR.

The centred vectors are the rows of a tall matrix ``A``. Each pass sums the small Gram matrix of the
rows in the tasks, factors it on the driver and orthogonalises the rows further by a triangular solve.
The triangular factors multiply up to ``R`` with ``A = Q R``; the singular vectors of ``R`` are the
components of ``A``, found without ever squaring the condition of the data. The first factor is
shifted, so that it exists for flat or repeated dimensions too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from pricewright.llm.common import slices

MAX_PASSES = 12
ORTHOGONAL = 1e-9  # largest entry by which a Gram matrix may miss the identity before the last factor
FLAT = 1e-13  # components with a smaller share of the largest deviation hold rounding only
ROWS = 4096  # rows of a block in a task


def usable(vector: str | Column) -> Column:
    """Whether a vector has entries, all of them known and finite."""
    v = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf")))
    return F.coalesce((F.size(v) > 0) & finite, F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return values.reshape(len(column), -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of what ``part`` gives for a block of rows, as a flat array.

    Each task sends one number a cell; Spark adds them up, so the driver gets one number a cell too.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in slices(batches, ROWS):
            if batch.num_rows:
                block = part(_matrix(batch.column(0))).ravel()
                total = block if total is None else total + block
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["cell", "value"])

    cells = vectors.mapInArrow(partial, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    rows = cells.collect()  # one number a cell
    out = np.zeros(len(rows))
    for row in rows:
        out[row.cell] = row.value
    return out


@dataclass(frozen=True)
class Whitening:
    """Centre, components and variances of ``n`` vectors; components are rows, the largest first.

    ``totals`` holds the sum of each dimension. The centre is ``anchor + rest``: subtracting one after
    the other keeps the digits of vectors that lie far from zero.
    """

    n: int
    totals: np.ndarray
    anchor: np.ndarray
    rest: np.ndarray
    components: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the whole variance."""
        return self.variances / self.variances.sum() if len(self.variances) else self.variances

    def apply(self, block: np.ndarray, count: int | None = None) -> np.ndarray:
        """Whitened coordinates of a block of rows."""
        scaled = self.components[:count] / np.sqrt(self.variances[:count])[:, None]
        return ((block - self.anchor) - self.rest) @ scaled.T

    def transform(self, df: DataFrame, vector: str = "vector", count: int | None = None,
                  output: str = "whitened") -> DataFrame:
        """Replace column ``vector`` by its first ``count`` whitened coordinates, as ``output``.

        Every row of ``df`` needs a usable vector of the fitted length.
        """
        others = [c for c in df.columns if c != vector]
        schema = StructType([df.schema[c] for c in others] + [StructField(output, ArrayType(DoubleType()))])

        def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, ROWS):
                if batch.num_rows:
                    rows = self.apply(_matrix(batch.column(len(others))), count)
                    offsets = pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32())
                    lists = pa.ListArray.from_arrays(offsets, pa.array(rows.ravel()))
                    yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], names=[*others, output])

        return df.select(*[F.col(f"`{c}`") for c in others], F.col(f"`{vector}`")).mapInArrow(whitened, schema)

    def identity_error(self, df: DataFrame, vector: str = "vector", count: int | None = None) -> float:
        """Largest entry by which the covariance of the whitened vectors misses the identity."""
        size = len(self.variances[:count])
        if not size:
            return 0.0

        def moments(block: np.ndarray) -> np.ndarray:
            rows = self.apply(block, count)
            return np.vstack([rows.T @ rows, rows.sum(axis=0)])

        sums = _summed(df.select(vector), moments).reshape(size + 1, size) / self.n
        return float(np.abs(sums[:-1] - np.outer(sums[-1], sums[-1]) - np.eye(size)).max())


def one_length(df: DataFrame, vector: str = "vector") -> DataFrame:
    """Rows with a usable vector of the most frequent length (the longest of several such lengths)."""
    rows = df.where(usable(vector))
    lengths = rows.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).limit(1)
    found = lengths.first()
    return rows.where(F.size(vector) == (found.length if found else 0))


def fit(df: DataFrame, vector: str = "vector") -> Whitening:
    """Fit the components of all rows of ``df``; each needs a usable vector of the same length.

    Without rows there are no components. Dimensions that never vary, repeat others or are sums of
    others add none: only components with a deviation beyond rounding are kept. Repeated rows count each time.
    The passes read ``df`` again, so it should be a stored table.
    """
    vectors = df.select(vector)
    totals = _summed(vectors, lambda rows: np.append(rows.sum(axis=0), len(rows)))
    if not len(totals):
        none = np.zeros(0)
        return Whitening(0, none, none, none, np.zeros((0, 0)), none)
    n, totals = int(totals[-1]), totals[:-1]
    anchor = np.round(totals / n)
    rest = _summed(vectors, lambda rows: (rows - anchor).sum(axis=0)) / n
    size = len(anchor)
    factor = np.eye(size)
    for turn in range(MAX_PASSES):
        def gram(rows: np.ndarray) -> np.ndarray:
            # Solving R'X = A' gives the rows that the factors so far have orthogonalised.
            q = np.linalg.solve(factor.T, ((rows - anchor) - rest).T)
            return q @ q.T

        found = _summed(vectors, gram).reshape(size, size)
        if turn == 0 and not np.trace(found):
            return Whitening(n, totals, anchor, rest, np.zeros((0, size)), np.zeros(0))
        turned, spread, _ = np.linalg.svd(factor)
        real = turned[:, spread > FLAT * spread[0]]
        missing = np.abs(real.T @ found @ real - np.eye(real.shape[1])).max()
        # The first shift outweighs the rounding of the Gram sum; later rows need none unless a dimension is flat.
        shift = 11 * size * (size + 1) * np.finfo(float).eps * np.trace(found) if turn == 0 else 0.0
        factor = _upper(found, shift) @ factor
        if missing < ORTHOGONAL:
            break
    _, spread, components = np.linalg.svd(factor)
    kept = spread > FLAT * spread[0]
    return Whitening(n, totals, anchor, rest, components[kept], spread[kept] ** 2 / n)


def _upper(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper triangular ``R`` with ``R'R = gram``, shifted as far as it must be to exist."""
    step = shift
    while True:
        try:
            return np.linalg.cholesky(gram + step * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            step = max(10 * step, np.finfo(float).eps * np.trace(gram))
