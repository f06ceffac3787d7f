"""Whitening of embeddings: uncorrelated components of unit variance.

Sums and the covariance are added up in Spark, one small matrix a task. The eigenvectors
start in single precision and are then corrected by matrix products alone in extended
precision (Ogita and Aishima's iteration), which squares the error in every step. It divides
by the gaps between eigenvalues, so where these are too small to tell apart, the vectors of the
group are first turned by solving the small problem that is left within their own span.

Vectors of integers are centred exactly: a large common offset costs no digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDE = np.longdouble
#: Each step squares the error, so a few reach full precision from any usable start.
STEPS = 12
#: Eigenvalues below this share of the largest one are rounding errors of the covariance.
NO_VARIANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """A fitted transform.

    :param n: number of vectors fitted on
    :param sums: exact sum of every dimension (Python integers for integer vectors)
    :param components: unit eigenvectors of the covariance as rows, by falling variance
    :param variances: their eigenvalues; a component without variance has 0
    :param total_variance: trace of the covariance
    """

    n: int
    sums: tuple
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def finite(vector: Column) -> Column:
    """Whether a vector is not NULL and holds neither NULL nor non-finite entries."""
    number = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(F.forall(vector, number), F.lit(False))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.num_rows:
            yield batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _vectors(df: DataFrame, column: str) -> DataFrame | None:
    """The vectors to fit on, all of the most common length (ties: the shorter)."""
    vectors = df.where(finite(F.col(column)) & (F.size(column) > 0))
    length = vectors.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), "length").first()
    whole = dict(df.dtypes)[column] in ("array<tinyint>", "array<smallint>", "array<int>", "array<bigint>")
    kind = "array<bigint>" if whole else "array<double>"
    return length and vectors.where(F.size(column) == length[0]).select(F.col(column).cast(kind).alias("vector"))


def _sums(vectors: DataFrame) -> tuple[int, tuple]:
    """Number of vectors and the sum of every dimension."""
    exact = vectors.dtypes[0][1] == "array<bigint>"

    def add(batches):
        n, total = 0, 0
        for block in _matrices(batches):
            n += len(block)
            # Halves of 32 bits can be added up without overflow, whatever the integers are.
            total = total + ((block >> 32).sum(0).astype(object) * 2**32 + (block & 0xFFFFFFFF).sum(0) if exact else block.sum(0))
        if n:
            text = [str(int(s)) if exact else repr(float(s)) for s in total]
            yield pa.RecordBatch.from_pydict({"at": pa.array(range(len(text)), pa.int32()), "n": pa.array([n] * len(text), pa.int64()), "total": text})

    parts = vectors.mapInArrow(add, "at int, n long, total string")
    kind = "decimal(38,0)" if exact else "double"
    rows = parts.groupBy("at").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast(kind)).alias("total")).orderBy("at").collect()
    return (rows[0].n if rows else 0), tuple(int(r.total) if exact else r.total for r in rows)


def _centred(block: np.ndarray, n: int, sums: tuple) -> np.ndarray:
    """The vectors less their mean ``sums / n``, in double precision."""
    if block.dtype.kind != "i":
        return block - np.array(sums) / n
    whole = np.array([s // n for s in sums], np.int64)
    return (block - whole).astype(float) - np.array([s % n / n for s in sums])


def _covariance(vectors: DataFrame, n: int, sums: tuple) -> np.ndarray:
    """Covariance about the mean, divisor ``n``.

    Every task adds up one matrix; its rows then meet by their number and are added up again, so
    no task or driver holds more than one matrix, however many tasks there were.
    """
    size = len(sums)

    def products(batches):
        total, drift = np.zeros((size, size)), np.zeros(size)
        for block in _matrices(batches):
            centred = _centred(block, n, sums)
            total += centred.T @ centred
            drift += centred.sum(0)
        yield pd.DataFrame({"at": range(size + 1), "row": [*total, drift]})

    def merge(frames):
        rows: dict[int, np.ndarray] = {}
        for frame in frames:
            for at, row in zip(frame["at"], frame["row"]):
                rows[at] = rows.get(at, 0) + row
        if rows:
            yield pd.DataFrame({"at": list(rows), "row": list(rows.values())})

    def frames(batches):
        return (pa.RecordBatch.from_pandas(f, schema=pa.schema({"at": pa.int32(), "row": pa.list_(pa.float64())}), preserve_index=False) for f in products(batches))

    schema = "at int, row array<double>"
    rows = vectors.mapInArrow(frames, schema).repartition("at").mapInPandas(merge, schema).collect()
    found = {r["at"]: np.array(r["row"]) for r in rows}
    drift = found.pop(size) / n  # what rounding left of the mean
    return np.stack([found[i] for i in range(size)]) / n - np.outer(drift, drift)


def _clusters(values: np.ndarray, tolerance: float) -> list[slice]:
    """Runs of two or more ascending eigenvalues, each within ``tolerance`` of the next."""
    cuts = [0, *(np.flatnonzero(np.diff(values) > tolerance) + 1), len(values)]
    return [slice(a, b) for a, b in zip(cuts, cuts[1:]) if b - a > 1]


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, ascending, and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    scale = np.abs(matrix).max(initial=0.0)
    if scale == 0:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    wide, unit = matrix.astype(WIDE) / WIDE(scale), np.eye(len(matrix), dtype=WIDE)
    found = np.linalg.eigh((matrix / scale).astype(np.float32))[1].astype(WIDE)
    size, last = np.linalg.norm(matrix / scale), np.inf
    for _ in range(STEPS):
        skew, inside = unit - found.T @ found, found.T @ wide @ found
        values = np.diag(inside) / (1 - np.diag(skew))
        off = np.linalg.norm((inside - np.diag(values)).astype(float))
        tolerance = 2 * (off + size * np.linalg.norm(skew.astype(float)))
        order = np.argsort(values, kind="stable")
        found, skew, inside, values = found[:, order], skew[np.ix_(order, order)], inside[np.ix_(order, order)], values[order]
        gap = values[None, :] - values[:, None]
        near = np.abs(gap) <= tolerance
        step = np.where(near, skew / 2, (inside + values[None, :] * skew) / np.where(near, 1, gap))
        found = found + found @ step
        for part in _clusters(values.astype(float), tolerance):
            basis = found[:, part]
            middle = values[part].mean()
            # About their common value, what tells the cluster apart is no longer lost in rounding.
            small = basis.T @ (wide @ basis - middle * basis)
            spread = np.abs(small).max()
            if spread > 0:
                found[:, part] = basis @ np.linalg.eigh((small / spread).astype(float))[1].astype(WIDE)
        change = float(np.abs(step).max())
        if change < np.finfo(float).eps / 8 or (change < 1e-12 and change >= last):
            break
        last = change
    for _ in range(2):  # vectors of close eigenvalues can still lean on each other
        found = found @ (3 * unit - found.T @ found) / 2
    values = (found * (wide @ found)).sum(0)
    order = np.argsort(values, kind="stable")
    return (values[order] * scale).astype(float), found[:, order].astype(float)


def fit_whitening(df: DataFrame, column: str, components: int | None = None) -> Whitening | None:
    """Learn the transform from all usable vectors of ``column``.

    NULL and empty vectors and those with NULL or non-finite entries take no part, nor do vectors
    of other than the most common length; repeated rows count as often as they occur. The
    driver receives one matrix of dimension times dimension.

    :param components: how many to keep, by falling variance; all by default
    :returns: ``None`` for a table without usable vectors
    """
    vectors = _vectors(df, column)
    if vectors is None:
        return None
    n, sums = _sums(vectors)
    covariance = _covariance(vectors, n, sums)
    values, found = eigenvectors(covariance)
    values, found = values[::-1][:components], found.T[::-1][:components]
    return Whitening(n, sums, found, np.where(values > NO_VARIANCE * max(values[0], 0), values, 0.0), float(np.trace(covariance)))


def whiten(df: DataFrame, column: str, model: Whitening, out: str = "whitened") -> DataFrame:
    """Add each vector's whitened components to its row, in the order of the model.

    Rows without a usable vector get NULL, and so do components without variance.
    """
    n, sums = model.n, model.sums
    varies = model.variances > 0
    scaled = model.components[varies] / np.sqrt(model.variances[varies])[:, None]

    @F.pandas_udf("array<double>")
    def project(vectors: pd.Series) -> pd.Series:
        done: list[np.ndarray | None] = [None] * len(vectors)
        used = np.flatnonzero(vectors.notna())
        if len(used):
            result = np.full((len(used), len(varies)), None, object)
            result[:, varies] = _centred(np.stack(vectors.iloc[used].to_list()), n, sums) @ scaled.T
            for row, values in zip(used, result):
                done[row] = values
        return pd.Series(done, dtype=object)

    kind = "array<bigint>" if isinstance(sums[0], int) else "array<double>"
    usable = F.when(finite(F.col(column)) & (F.size(column) == len(sums)), F.col(column).cast(kind))
    return df.withColumn(out, project(usable))


def identity_error(df: DataFrame, column: str) -> float | None:
    """Largest difference between the covariance of whitened vectors and the identity matrix.

    Components without variance are left out; ``None`` if nothing is left.
    """
    vectors = df.where(F.col(column).isNotNull()).select(F.filter(column, lambda x: x.isNotNull()).alias("vector"))
    n, sums = _sums(vectors)
    return float(np.abs(_covariance(vectors, n, sums) - np.eye(len(sums))).max()) if sums else None
