"""Whitening of vectors: uncorrelated components of unit variance.

The covariance is taken over distinct vectors, each once.  It is never formed to
be decomposed, which would square the condition number.  Shifted CholeskyQR
makes the centred rows orthonormal instead: each pass sums their Gram matrix,
factors it (the first one shifted, so that this never fails) and solves the rows
against the triangular factor.  The factors' product R has the singular values and
right singular vectors of all the rows.  Only sums and
square matrices of the vectors' length reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.staging import staged

PASSES = 3
ROUNDING = float(np.finfo(np.float64).eps) / 2


@dataclass(frozen=True)
class Whitening:
    """What the fit found: ``count`` distinct vectors with the sums ``sums``, and the components in falling order.

    ``axes`` has a unit eigenvector of the covariance in each row, ``variances`` the
    eigenvalues and ``explained`` their shares of the total.  ``identity_error`` is the
    largest entry of the whitened vectors' covariance minus the identity, as measured.
    """

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def usable(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector is not null, holds only finite numbers and is as long as most of them."""
    def finite(c):
        return c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) != math.inf)

    whole = rows.where(F.col(vector).isNotNull() & F.forall(vector, finite))
    length = whole.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size(vector) == (length[0] if length else 0))


def rows_of(batch: pa.RecordBatch, length: int) -> np.ndarray:
    """The vectors of an Arrow batch as a matrix."""
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def centring(count: int, sums: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Subtracts the mean; whole numbers are first moved near 0 exactly, so that no digit is lost."""
    if sums.dtype.kind == "f":
        return lambda x: x - sums / count
    near = sums // count
    rest = (sums - near * count) / count
    return lambda x: (x - near) - rest


def summed(vectors: DataFrame, length: int, matrix: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``matrix(rows)`` over all blocks of rows, added up in the tasks and then entry by entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = matrix(rows_of(batch, length))
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"place": np.arange(total.size), "value": total.ravel()})

    probe = matrix(np.zeros((1, length), np.int64 if "bigint" in vectors.schema["vector"].dataType.simpleString() else float))
    kind = "double" if probe.dtype.kind == "f" else "bigint"
    found = (vectors.select("vector").mapInArrow(run, f"place bigint, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
             .toPandas().sort_values("place")["value"].to_numpy())
    return found.reshape(probe.shape)


def triangular_factor(gram: np.ndarray, count: int, shifted: bool) -> np.ndarray:
    """Upper triangular R with R'R = ``gram``, plus a shift where it is asked for or rounding has left ``gram`` indefinite."""
    size = len(gram)
    shift = 11 * (count * size + size * (size + 1)) * ROUNDING * float(np.linalg.norm(gram, 2)) * np.eye(size)
    try:
        return np.linalg.cholesky(gram + shift if shifted else gram).T
    except np.linalg.LinAlgError:
        return np.linalg.cholesky(gram + shift).T


def fit(rows: DataFrame, vector: str = "embedding", most: int = 16) -> Whitening:
    """The first ``most`` components of the distinct vectors of ``rows``.

    All vectors must be usable and of one length.  Components without variance are
    left out, so fewer than ``most`` come back when the vectors span less; none
    without two different vectors.
    """
    kind = "bigint" if rows.schema[vector].dataType.elementType.simpleString() in ("tinyint", "smallint", "int", "bigint") else "double"
    vectors = staged(rows.select(F.col(vector).cast(f"array<{kind}>").alias("vector")).distinct(), "distinct-vectors")
    count, length = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not length:
        return Whitening(count, np.zeros(0), np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    sums = summed(vectors, length, lambda x: x.sum(0))
    centred = centring(count, sums)

    factors = []

    def orthogonal(x: np.ndarray) -> np.ndarray:
        """The centred rows after the solves so far, one vector in each column."""
        columns = centred(x).T
        for factor in factors:
            columns = np.linalg.solve(factor.T, columns)
        return columns

    product = np.eye(length)
    for done in range(PASSES):
        gram = summed(vectors, length, lambda x: (q := orthogonal(x)) @ q.T)
        if not gram.any():
            return Whitening(count, sums, np.zeros((0, length)), np.zeros(0), np.zeros(0), 0.0)
        factors = [*factors, triangular_factor(gram, count, shifted=done == 0)]
        product = factors[-1] @ product
    _, singular, axes = np.linalg.svd(product)
    # The same sign on every run.
    axes = axes * np.where(axes[np.arange(length), np.abs(axes).argmax(1)] < 0, -1.0, 1.0)[:, None]
    variances = singular**2 / count
    share = variances / variances.sum()
    axes, variances, share = axes[:most], variances[:most], share[:most]
    scaled = (axes / np.sqrt(variances)[:, None]).T
    covariance = summed(vectors, length, lambda x: (w := centred(x) @ scaled).T @ w) / count
    # Directions that the vectors do not span hold only rounding errors, which scaling does not bring to unit variance.
    spanned = (singular[:most] > singular[0] * max(count, length) * 2 * ROUNDING) & (np.abs(np.diag(covariance) - 1) < 0.5)
    real = int(spanned.cumprod().sum())
    error = np.abs(covariance[:real, :real] - np.eye(real)).max() if real else 0.0
    return Whitening(count, sums, axes[:real], variances[:real], share[:real], float(error))


def whiten(rows: DataFrame, fitted: Whitening, vector: str = "embedding") -> DataFrame:
    """Each row's other columns with ``component``, counted from 1, and its ``whitened`` value: one row for each component.

    Rows that repeat come back as often as they came in.  Columns that already have these names are replaced.
    """
    others = [c for c in rows.columns if c not in (vector, "component", "whitened")]
    names = [f"c{i}" for i in range(len(others))]
    length, found = fitted.sums.size, len(fitted.axes)
    centred, scaled = centring(fitted.count, fitted.sums), (fitted.axes / np.sqrt(fitted.variances)[:, None]).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if found and batch.num_rows:
                places = pa.array(np.repeat(np.arange(batch.num_rows), found))
                yield pa.record_batch({**{name: batch.column(name).take(places) for name in names},
                                       "component": np.tile(np.arange(1, found + 1, dtype=np.int32), batch.num_rows),
                                       "whitened": (centred(rows_of(batch, length)) @ scaled).ravel()})

    kind = "bigint" if fitted.sums.dtype.kind == "i" else "double"
    given = rows.select(*[F.col(c).alias(name) for c, name in zip(others, names)], F.col(vector).cast(f"array<{kind}>").alias("vector"))
    kinds = [f"{name} {given.schema[name].dataType.simpleString()}" for name in names]
    return given.mapInArrow(run, ", ".join([*kinds, "component int", "whitened double"])).toDF(*others, "component", "whitened")
