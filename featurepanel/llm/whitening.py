"""Whiten embeddings: uncorrelated components of unit variance.

The covariance matrix comes from variances alone (polarisation): for two
dimensions a and b, the variance of a + b exceeds that of a and that of b by
twice their covariance.  Spark adds up the exact squares of every dimension and
of every sum of two; only these totals, one for each pair of dimensions, reach
the driver, which takes the differences and the eigenvectors.

Components are whole numbers (see ``whole_vector``), and values are centred on
the whole number nearest to their mean before they are squared; what the mean
lies off it is taken from the totals afterwards.  All of this is integer
arithmetic, so the covariances are exact until the last division, whatever the
order of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurepanel.llm.tables import stored

TOTAL = pa.decimal128(38, 0)
WHITENED = "struct<components array<double>, deviation long>"
# Rows squared at once.
_CHUNK = 2048


def whole_vector(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component; null where the vector is null or has
    a null or non-finite component."""
    x = vector.cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.when(~bad, F.transform(x, lambda v: F.floor(v * scale)))


def _rows(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows of a matrix; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def square_totals(centred: np.ndarray) -> np.ndarray:
    """Sums of squares of each dimension (on the diagonal) and of each sum of
    two dimensions (above it), as whole numbers of any size."""
    width = centred.shape[1]
    totals = np.zeros((width, width), dtype=object)
    for at in range(0, len(centred), _CHUNK):
        z = np.ascontiguousarray(centred[at : at + _CHUNK].T)
        if 4.0 * float(np.abs(z).max()) ** 2 * z.shape[1] >= 2.0**62:
            z = z.astype(object)
        for i in range(width):
            sums = z[i:] + z[i]
            sums[0] = z[i]
            totals[i, i:] += (sums * sums).sum(axis=1) if z.dtype == object else np.einsum("ij,ij->i", sums, sums).astype(object)
    return totals


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation: ``n`` distinct vectors, their ``sums`` by
    dimension, the eigenvectors as columns of ``axes``, their ``variances`` by
    falling size, and the share of the whole variance that each explains.
    ``identity_error`` is the largest entry of the covariance matrix of the
    whitened vectors, less the identity; None if no component has variance."""

    n: int
    sums: tuple[int, ...]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float | None = None

    @property
    def centre(self) -> np.ndarray:
        """The whole number nearest to the mean of each dimension."""
        return np.array([(2 * s + self.n) // (2 * self.n) for s in self.sums], dtype=np.int64)

    def transform(self, x: np.ndarray) -> np.ndarray:
        """Centred vectors projected on the components and scaled to unit
        variance; NaN for components without variance."""
        off = np.array([(s - self.n * int(c)) / self.n for s, c in zip(self.sums, self.centre, strict=True)])
        scale = np.sqrt(np.where(self.variances > 0, self.variances, np.nan))
        return ((x - self.centre) - off) @ self.axes / scale


def _totals(vectors: DataFrame, work, schema: str) -> DataFrame:
    """Apply ``work`` to the matrix of each batch and add up what it returns,
    by its first columns, within each task and then over all tasks."""
    keys = [field.split()[0] for field in schema.split(", ")][:-1]
    return vectors.mapInArrow(work, schema).groupBy(*keys).agg(F.sum("total").alias("total"))


def fit_whitening(vectors: DataFrame, components: int = 4, vector: str = "vector") -> Whitening | None:
    """Fit on the distinct vectors of a table with a column of whole vectors.

    Null vectors take no part, repeated ones count once, and shorter ones end in
    zeros.  Returns None if no vector is left or none has a dimension.  Where
    several components have the same variance, any basis of them may come out.
    """
    vectors = vectors.select(F.col(vector).alias("x")).where("x is not null")
    width = vectors.agg(F.max(F.size("x"))).head()[0] or 0
    if not width:
        return None
    padded = F.slice(F.concat("x", F.array_repeat(F.lit(0).cast("long"), width)), 1, width)
    distinct = stored(vectors.select(padded.alias("x")).distinct(), "whitening")
    n = distinct.count()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(width, dtype=object)
        for batch in batches:
            x = _rows(batch.column(0), width)
            sums += (x >> 32).sum(axis=0).astype(object) * (1 << 32) + (x & 0xFFFFFFFF).sum(axis=0).astype(object)
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(sums.tolist(), TOTAL)], ["a", "total"])

    found = {row.a: int(row.total) for row in _totals(distinct, add_up, "a int, total decimal(38,0)").collect()}
    sums = tuple(found[a] for a in range(width))
    centre = Whitening(n, sums, np.zeros(0), np.zeros(0), np.zeros(0)).centre
    a, b = np.triu_indices(width)

    def square(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((width, width), dtype=object)
        for batch in batches:
            totals += square_totals(_rows(batch.column(0), width) - centre)
        columns = [pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(totals[a, b].tolist(), TOTAL)]
        yield pa.RecordBatch.from_arrays(columns, ["a", "b", "total"])

    squares = {(row.a, row.b): int(row.total) for row in _totals(distinct, square, "a int, b int, total decimal(38,0)").collect()}
    off = [s - n * int(c) for s, c in zip(sums, centre, strict=True)]

    def spread(i: int, j: int) -> int:
        """n * n times the variance of dimension i, or of the sum of i and j."""
        return n * squares[i, j] - (off[i] if i == j else off[i] + off[j]) ** 2

    own = [spread(i, i) for i in range(width)]
    covariance = np.zeros((width, width))
    for i, j in zip(a.tolist(), b.tolist(), strict=True):
        twice = 2 * own[i] if i == j else spread(i, j) - own[i] - own[j]
        covariance[i, j] = covariance[j, i] = twice / (2 * n * n)
    values, axes = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    whole = sum(own) / (n * n)
    # Rounding leaves tiny variances where there is none.
    variances = np.where(values[order] > whole * width * 1e-15, values[order], 0.0)
    model = Whitening(n, sums, axes[:, order], variances, variances / whole if whole else np.zeros(len(order)))
    return replace(model, identity_error=_identity_error(distinct, model))


def _identity_error(distinct: DataFrame, model: Whitening) -> float | None:
    width, some = len(model.sums), np.flatnonzero(model.variances > 0)
    if not len(some):
        return None

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(some) + 1, len(some) + 1))
        for batch in batches:
            y = model.transform(_rows(batch.column(0), width))[:, some]
            y = np.column_stack([np.ones(len(y)), y])
            totals += y.T @ y
        a, b = np.indices(totals.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(totals.ravel())], ["a", "b", "total"])

    products = np.zeros((len(some) + 1, len(some) + 1))
    for row in _totals(distinct, multiply, "a int, b int, total double").collect():
        products[row.a, row.b] = row.total
    products /= products[0, 0]
    return float(np.abs(products[1:, 1:] - np.outer(products[0, 1:], products[0, 1:]) - np.eye(len(some))).max())


def whitened(vector: Column, model: Whitening) -> Column:
    """The whitened components of each whole vector, and its ``deviation``: the
    sum over dimensions of (n * x - sum)**2, exact, or null if it needs more than
    64 bits.  Null vectors give null; components without variance are null."""
    width = len(model.sums)
    sums = np.array([(s + 2**63) % 2**64 - 2**63 for s in model.sums], dtype=np.int64)

    @F.arrow_udf(returnType=WHITENED)
    def apply(column: pa.Array) -> pa.Array:
        known = column.is_valid().to_numpy(zero_copy_only=False)
        x = _rows(column.drop_null(), width)
        y = model.transform(x)
        # Whole numbers wrap around at 64 bits, which leaves sums that fit right.
        deviation = ((x * np.int64(model.n) - sums) ** 2).sum(axis=1)
        size = ((x.astype(float) * model.n - np.array(model.sums, dtype=float)) ** 2).sum(axis=1)
        values = pa.array(y.ravel(), mask=np.isnan(y.ravel()))
        lists = pa.ListArray.from_arrays(np.arange(len(y) + 1, dtype=np.int32) * y.shape[1], values)
        found = pa.StructArray.from_arrays([lists, pa.array(deviation, mask=size >= 2.0**63)], ["components", "deviation"])
        return found.take(pa.array(np.cumsum(known) - 1, mask=~known))

    return apply(vector)
