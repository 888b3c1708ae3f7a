"""Whitening of embeddings: uncorrelated components of equal variance.

Method: covariance by polarisation. Squares of centred values are summed for
every dimension and for the sum of every two dimensions. Half of what the
variance of a sum exceeds the two variances by is their covariance.

Vectors hold whole numbers, so every sum is exact, in any order of rows and at
any size. They are centred on the whole number next to each dimension's mean,
which keeps sums small; the remainder is taken off exactly at the end.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import materialize

BLOCK = 4096  # rows squared at a time
NO_VARIANCE = 1e-13  # of all variance: a component with less is rounding


@dataclass
class Whitening:
    """A fitted whitening; `centre` + `remainder` / `n` is the mean of the `n` vectors it was fitted to."""

    n: int
    centre: np.ndarray
    remainder: list[int]
    components: np.ndarray  # one unit vector per row, by falling variance
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy()
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == size).all():
        return values.reshape(-1, size)
    out = np.zeros((len(lengths), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = values
    return out


def _exact(block: np.ndarray, terms: int) -> np.ndarray:
    """`block`, as Python's whole numbers if `terms` squares of sums of two of its values could pass 64 bits."""
    largest = max(int(block.max()), -int(block.min())) if block.size else 0
    return block.astype(object) if terms * (2 * largest) ** 2 >= 2**63 else block


def _totals(vectors: DataFrame, size: int, sums_of, names: list[str]) -> dict[tuple, int]:
    """Sum what `sums_of` gives for blocks of vectors: {keys: exact total}. Spark adds up the tasks' sums."""

    def scan(batches):
        total = 0
        for batch in batches:
            rows = _matrix(batch.column("v"), size)
            for a in range(0, len(rows), BLOCK):
                total = total + sums_of(rows[a : a + BLOCK]).astype(object)
        if isinstance(total, np.ndarray):
            keys = np.indices(total.shape).reshape(total.ndim, -1)
            sums = pa.array([int(t) for t in total.ravel()], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([*(pa.array(k, pa.int32()) for k in keys), sums], names=[*names, "total"])

    parts = vectors.select("v").mapInArrow(scan, ", ".join(f"{n} int" for n in names) + ", total decimal(38,0)")
    rows = parts.groupBy(*names).agg(F.sum("total").alias("total")).collect()  # a number for each two dimensions
    return {tuple(r[n] for n in names): int(r["total"]) for r in rows}


def fit(vectors: DataFrame, vector_col: str = "vector", most: int = 16) -> Whitening | None:
    """Whitening of the distinct vectors of `vectors`, up to `most` components; None without any vector.

    Components without variance are left out, as nothing can be scaled to 1 there.
    """
    distinct = materialize(_whole(vectors, vector_col).select("v").distinct())
    n, size = distinct.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    if not n or not size:
        return None
    sums = _totals(distinct, size, lambda rows: _exact(rows, len(rows)).sum(axis=0), ["i"])
    centre = np.array([sums[i,] // n for i in range(size)], np.int64)
    remainder = [sums[i,] - n * int(centre[i]) for i in range(size)]

    def squares(rows: np.ndarray) -> np.ndarray:
        """Row i: squares of dimension i + j added to dimension i; of dimension i alone where j is 0."""
        own = _exact(rows - centre, len(rows)).T
        out = np.zeros((size, size), own.dtype)
        for i in range(size):
            out[i, 0] = (own[i] ** 2).sum()
            if i + 1 < size:
                both = own[i + 1 :] + own[i]
                out[i, 1 : size - i] = (both * both).sum(axis=1)
        return out

    totals = _totals(distinct, size, squares, ["i", "j"])

    def variance(total: int, rest: int) -> Fraction:
        return Fraction(total * n - rest * rest, n * n)

    own = [variance(totals[i, 0], remainder[i]) for i in range(size)]
    covariance = np.diag([float(v) for v in own])
    for i in range(size):
        for j in range(i + 1, size):
            of_sum = variance(totals[i, j - i], remainder[i] + remainder[j])
            covariance[i, j] = covariance[j, i] = float((of_sum - own[i] - own[j]) / 2)

    variances, columns = np.linalg.eigh(covariance)
    trace = float(sum(own))
    kept = [k for k in np.argsort(-variances)[:most] if variances[k] > NO_VARIANCE * trace]
    scaled = columns[:, kept] / np.sqrt(variances[kept])
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(kept))).max(initial=0.0)
    return Whitening(n, centre, remainder, columns[:, kept].T, variances[kept], variances[kept] / (trace or 1), float(error))


def _whole(vectors: DataFrame, vector_col: str, *others) -> DataFrame:
    v = F.col(vector_col).cast("array<long>")
    return vectors.select(*others, v.alias("v")).where("v is not null and size(v) > 0 and forall(v, x -> x is not null)")


def whiten(vectors: DataFrame, model: Whitening | None, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """Every vector along the components of `model`: a row for each, numbered from 1.

    Vectors are arrays of whole numbers; a shorter one counts as if it ended in
    zeros, and one that is NULL, empty or holds NULL has no rows. Repeated rows
    are each returned. `whitened` has mean 0, variance 1 and no correlation over
    the distinct vectors. `deviation` is the squared distance to their mean,
    times the square of their number `n`, exactly. `explained` is the component's
    share of all variance, and `identity_error` how far the covariance of
    `whitened` is from the identity at most.
    """
    id_type = vectors.schema[id_col].dataType.simpleString()
    schema = (f"`{id_col}` {id_type}, component int, n long, deviation decimal(38,0), whitened double, "
              "explained double, identity_error double")
    rows = _whole(vectors, vector_col, F.col(id_col).alias("id"))
    if model is None or not len(model.components):
        return vectors.sparkSession.createDataFrame([], schema)
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def project(batches):
        m = shared.value
        size, k = len(m.centre), len(m.components)
        rest = np.array(m.remainder, object)
        scaled = m.components / np.sqrt(m.variances)[:, None]
        for batch in batches:
            for a in range(0, batch.num_rows, BLOCK):
                part = batch.slice(a, BLOCK)
                own = _matrix(part.column("v"), size) - m.centre
                reach = m.n * (int(np.abs(own).max()) + 1)
                small = size * reach**2 < 2**63
                apart = own * m.n - rest.astype(np.int64) if small else own.astype(object) * m.n - rest
                deviation = [int(d) for d in (apart * apart).sum(axis=1)]
                values = (own - rest.astype(float) / m.n) @ scaled.T
                each = np.repeat(np.arange(len(own)), k)
                times = len(own)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id").take(pa.array(each)),
                        pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), times)),
                        pa.array(np.full(times * k, m.n)),
                        pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(each)),
                        pa.array(values.ravel()),
                        pa.array(np.tile(m.explained, times)),
                        pa.array(np.full(times * k, m.identity_error)),
                    ],
                    names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return rows.mapInArrow(project, schema)
