"""Whitening of embeddings by their leading principal components.

The components are eigenvectors of the covariance matrix V of the distinct
vectors, found by a Jacobi-Davidson method.  V is never formed: a product of V
with a few directions is one Spark job over blocks of the centred vectors.  A
search space is extended by the solutions of projected correction equations
(inner MINRES, one job per step for all open components together), the best
approximations within it are taken (Rayleigh-Ritz), and components are locked in
order once their residuals are as small as double precision allows.  The driver
holds a few vectors of the embedding's dimension, never rows.

Entries are floored to whole multiples of ``1 / scale`` first, so sums are exact.
Rows whose vector is null or holds null or non-finite entries are left out, as
are vectors of another length than most.  Repeated vectors count once for the
covariance and are all returned.  Of equal eigenvalues any orthonormal basis may
result.  With fewer distinct vectors than components, or without any spread, only
the components with a positive variance are returned; an empty table gives an
empty result.  Columns besides the key and the vector are not used.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm.tables import written
from procurelake.sources.logs import read_table

SCALE = 256
COMPONENTS = 4
INNER_STEPS = 3       # of MINRES before the search space is extended
EXTRA = 12            # directions beside the wanted ones at the start
BASIS_VECTORS = 48    # before a restart with the best directions
TASK_ROWS = 50_000    # distinct vectors that one task multiplies
BLOCK_ROWS = 4_096    # of these in one stored block
LARGEST_LONG = 2.0 ** 63


class Principal(NamedTuple):
    """Components of the distinct vectors: unit columns, falling variances."""

    vectors: np.ndarray
    variances: np.ndarray
    total_variance: float
    rows: int
    sums: np.ndarray
    identity_error: float


# ---------------------------------------------------------------- eigenvectors of a matrix known by its products

def orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The part of ``new`` outside ``basis`` as orthonormal columns."""
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
        size = np.linalg.norm(new, axis=0)
        new = new[:, size > 1e-10 * max(size.max(initial=0), 1e-300)]
        if not new.shape[1]:
            return new
        left, values, _ = np.linalg.svd(new / np.linalg.norm(new, axis=0), full_matrices=False)
        new = left[:, values > 1e-10]
    return new


def solve_corrections(product: Callable[[np.ndarray], np.ndarray], known: np.ndarray, shifts: np.ndarray,
                      right: np.ndarray, steps: int) -> np.ndarray:
    """MINRES for P (V - shift) P t = right, one column per shift, where P removes
    the directions in ``known``."""

    def applied(v: np.ndarray) -> np.ndarray:
        out = product(v) - v * shifts
        return out - known @ (known.T @ out)

    right = right - known @ (known.T @ right)
    beta = np.linalg.norm(right, axis=0)
    start = np.maximum(beta, 1e-300)
    v, before = right / start, np.zeros_like(right)
    found, step1, step2 = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    rest, beta = beta, np.zeros_like(beta)
    cos1, sin1, cos2, sin2 = np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        w = applied(v) - beta * before
        alpha = (v * w).sum(axis=0)
        w = w - alpha * v
        following = np.linalg.norm(w, axis=0)
        # The new column of the tridiagonal matrix, turned by the last two rotations.
        far, near = sin2 * beta, cos2 * beta
        middle, corner = cos1 * near + sin1 * alpha, cos1 * alpha - sin1 * near
        length = np.maximum(np.hypot(corner, following), 1e-300)
        cos2, sin2, cos1, sin1 = cos1, sin1, corner / length, following / length
        step1, step2 = (v - middle * step1 - far * step2) / length, step1
        found = found + cos1 * rest * step1
        rest = -sin1 * rest
        before, v, beta = v, w / np.maximum(following, 1e-300), following
        if (np.abs(rest) <= 1e-4 * start).all():
            break
    return found


def leading_eigenvectors(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int,
                         rounds: int = 200) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(vectors, their products, values) of the ``wanted`` largest eigenvalues of a
    symmetric, non-negative matrix of this size that ``product`` multiplies by."""
    wanted = min(wanted, size)
    basis = orthonormal(np.random.default_rng(1).standard_normal((size, min(wanted + EXTRA, size))), np.zeros((size, 0)))
    images = product(basis)
    for _ in range(rounds):
        inner = basis.T @ images
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        vectors, products = basis @ turn[:, :wanted], images @ turn[:, :wanted]
        residuals = products - vectors * values[:wanted]
        close = np.linalg.norm(residuals, axis=0) <= size * np.finfo(float).eps * max(values[0], 1e-300)
        if close.all():
            return vectors, products, values[:wanted]
        if basis.shape[1] + wanted > max(BASIS_VECTORS, 3 * wanted):
            kept = turn[:, :2 * wanted]
            basis, images = basis @ kept, images @ kept
        # Components are locked in order: one is done when all before it are.
        first = int(np.argmin(close))
        more = solve_corrections(product, vectors, values[first:wanted], -residuals[:, first:], INNER_STEPS)
        more = orthonormal(more, basis)
        if not more.shape[1]:
            more = orthonormal(residuals[:, first:], basis)
        if not more.shape[1]:  # the search space is everything there is
            images = product(basis)
            continue
        basis, images = np.hstack([basis, more]), np.hstack([images, product(more)])
    raise ArithmeticError("the components did not reach double precision")


# ---------------------------------------------------------------- distributed vectors

def whole_vectors(table: DataFrame, vector: str, scale: int) -> DataFrame:
    """``table`` with ``x``, the vector in whole multiples of ``1 / scale``,
    without rows whose vector cannot be used."""
    value = F.col(vector).cast("array<double>")
    usable = F.coalesce(~F.exists(value, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))), F.lit(False))
    found = table.withColumn("x", F.when(usable, F.transform(value, lambda v: F.floor(v * F.lit(float(scale)))))).where("x is not null")
    lengths = found.groupBy(F.size("x").alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "length").first()
    return found.where(F.size("x") == (lengths["length"] if lengths else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def blocks_of(distinct: DataFrame, rows: int) -> DataFrame:
    """The vectors as blocks of rows, each in the narrowest whole-number type that holds it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                x = matrix(batch.column(0).slice(at, BLOCK_ROWS))
                kind = np.min_scalar_type(-int(np.abs(x).max(initial=0)) - 1)
                yield pa.RecordBatch.from_arrays([pa.array([kind.str]), pa.array([x.astype(kind).tobytes()], pa.binary())], ["kind", "block"])

    return written(distinct.coalesce(-(-rows // TASK_ROWS)).mapInArrow(run, "kind string, block binary"), "vector-blocks")


def summed(blocks: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...], kind: str = "double") -> np.ndarray:
    """The sum over all blocks of ``part(block)``, an array of a fixed small shape."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64 if kind == "bigint" else np.float64)
        for batch in batches:
            for name, block in zip(batch.column("kind").to_pylist(), batch.column("block").to_pylist()):
                total += part(np.frombuffer(block, name).reshape(-1, size))
        flat = total.ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["cell", "value"])

    found = blocks.mapInArrow(run, f"cell bigint, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    return found.sort_values("cell")["value"].to_numpy().reshape(shape)


def principal_components(vectors: DataFrame, wanted: int = COMPONENTS) -> Principal | None:
    """Leading components of the distinct ``x`` of ``vectors``; None without rows or entries."""
    distinct = written(vectors.select("x").distinct(), "distinct-vectors")
    rows, first = distinct.count(), distinct.first()
    if not rows or not len(first["x"]):
        return None
    size = len(first["x"])
    blocks = blocks_of(distinct, rows)
    sums = summed(blocks, size, lambda x: x.sum(axis=0, dtype=np.int64), (size,), "bigint")
    mean = sums / rows
    total = float(summed(blocks, size, lambda x: np.square(x - mean).sum(axis=0), (size,)).sum() / rows)

    def product(v: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ v)

        return summed(blocks, size, part, v.shape) / rows

    found, products, values = leading_eigenvectors(product, size, wanted)
    held = values > size * np.finfo(float).eps * max(total, 1e-300)
    found, products, values = found[:, held], products[:, held], values[held]
    spread = np.sqrt(values)
    error = np.abs(found.T @ products / np.outer(spread, spread) - np.eye(len(values))).max(initial=0.0)
    return Principal(found, values, total, rows, sums, float(error))


def whiten(table: DataFrame, key: str, vector: str, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """One row per usable row and component: ``whitened``, the centred vector's
    coordinate in units of the component's standard deviation; ``explained``, the
    component's share of all variance; ``identity_error``, how far the whitened
    covariance is from the identity at most; ``n``, the number of distinct vectors;
    and ``deviation``, the exact sum of squares of n * x minus the sum of all x
    (null beyond a 64-bit number)."""
    vectors = whole_vectors(table.select(key, vector), vector, scale)
    model = principal_components(vectors, components)
    schema = (f"`{key}` {dict(table.dtypes)[key]}, component int, n bigint, deviation bigint, whitened double, "
              "explained double, identity_error double")
    if model is None:
        return table.sparkSession.createDataFrame([], schema)
    names = [key, "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        many = len(model.variances)
        for batch in batches:
            x = matrix(batch.column(1))
            whitened = (x - model.sums / model.rows) @ (model.vectors / np.sqrt(model.variances))
            # 64-bit sums wrap around, so they are exact whenever the result fits.
            deviation = np.square(model.rows * x - model.sums).sum(axis=1)
            beyond = np.square(float(model.rows) * x - model.sums).sum(axis=1) >= LARGEST_LONG
            rows = np.repeat(np.arange(len(x)), many)
            columns = [batch.column(0).take(pa.array(rows)), np.tile(np.arange(1, many + 1, dtype=np.int32), len(x)),
                       np.full(len(rows), model.rows), pa.array(deviation[rows], mask=beyond[rows]), whitened.ravel(),
                       np.tile(model.variances / model.total_variance, len(x)), np.full(len(rows), model.identity_error)]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    return vectors.select(key, "x").mapInArrow(run, schema)


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading whitened coordinates of every embedding."""
    return whiten(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
