"""Embeddings whitened along their leading components.

The components are the leading eigenvectors of the vectors' covariance V, found
by Chebyshev-filtered subspace iteration.  V is never formed: it acts on a thin
block of directions Q by a pass over the centred vectors, X'XQ, summed by Spark.
A polynomial in V, built by the Chebyshev recurrence, stays small on the part
of the spectrum that is not wanted and grows fast above it.  After each filter
the block is made orthogonal (QR) and rotated to the best approximate
eigenvectors in it (Rayleigh-Ritz), until their residuals certify them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from avimap.llm.storage import stored
from avimap.sources.tables import read_table

COMPONENTS = 4
# Vectors are compared and summed as multiples of 1 / SCALE, so that sums are exact.
SCALE = 256
LARGEST = float(1 << 40)
BLOCK_WIDTH = 32
DEGREE = 8
BOUND_STEPS = 8
# Residuals relative to the largest eigenvalue: certified, and as small as doubles get.
CERTIFIED, EXACT = 1e-10, 1e-14
NUMBERS_AT_ONCE = 1 << 20
SEED = 12


def scaled_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, x): the vectors as whole multiples of 1 / SCALE, rounded down.

    Left out are null and empty vectors, those with null, non-finite or
    enormous entries, and those of another length than most vectors have.
    """
    scaled = F.transform("embedding", lambda c: c.cast("double") * SCALE)
    sound = F.forall("scaled", lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < LARGEST), F.lit(False)))
    rows = embeddings.select("vec_id", scaled.alias("scaled")).where((F.size("scaled") > 0) & sound)
    lengths = rows.groupBy(F.size("scaled").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), "length").first()
    rows = rows.where(F.size("scaled") == (common.length if common else 0))
    return rows.select("vec_id", F.transform("scaled", lambda c: F.floor(c)).alias("x"))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of moderate size, each with its vectors as the rows of a matrix."""
    for batch in batches:
        width = len(batch.column("x")[0]) if len(batch) else 1
        step = max(1, NUMBERS_AT_ONCE // width)
        for start in range(0, len(batch), step):
            part = batch.slice(start, step)
            yield part, part.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(part), width)


@dataclass(frozen=True)
class FitList:
    """The distinct vectors, their number and the exact sum of each dimension."""

    vectors: DataFrame
    n: int
    sums: np.ndarray

    def total(self, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum the matrices that ``part`` makes of centred vectors, over all of them.

        Each task adds up its own and hands on one matrix.
        """
        mean = self.sums / self.n
        columns = part(np.zeros((1, len(mean)))).shape[1]
        names = [f"c{k}" for k in range(columns)]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0.0
            for _, x in _matrices(batches):
                total = total + part(x - mean)
            if isinstance(total, np.ndarray):
                rows = [pa.array(np.arange(len(total), dtype=np.int32)), *map(pa.array, np.ascontiguousarray(total.T))]
                yield pa.record_batch(rows, ["row", *names])

        schema = ", ".join(["row int", *(f"{name} double" for name in names)])
        parts = self.vectors.mapInArrow(run, schema).groupBy("row").agg(*(F.sum(name).alias(name) for name in names))
        found = parts.orderBy("row").toArrow()
        return np.stack([found[name].to_numpy() for name in names], 1)

    def covariance_times(self, block: np.ndarray) -> np.ndarray:
        """V @ block, by one pass over the vectors."""
        return self.total(lambda x: x.T @ (x @ block)) / self.n


def fit_list(scaled: DataFrame) -> FitList:
    """Each distinct vector of ``scaled`` once, with exact sums."""
    vectors = stored(scaled.select("x").distinct(), "distinct-vectors")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(0, np.int64)
        for part, x in _matrices(batches):
            n, total = n + len(part), x.sum(axis=0) + (total if n else 0)
        if n:
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total), pa.array([n] * len(total))], ["row", "s", "n"])

    parts = vectors.mapInArrow(run, "row long, s long, n long")
    found = parts.groupBy("row").agg(F.sum("s").alias("s"), F.sum("n").alias("n")).orderBy("row").toArrow()
    return FitList(vectors, found["n"][0].as_py() if len(found) else 0, found["s"].to_numpy().astype(np.int64))


def lower_bound(apply: Callable[[np.ndarray], np.ndarray], width: int) -> float:
    """Estimate from below the smallest eigenvalue, by some Lanczos steps."""
    random = np.random.default_rng(SEED)
    basis = [random.standard_normal(width)]
    basis[0] /= np.linalg.norm(basis[0])
    diagonal, beside = [], []
    for _ in range(min(BOUND_STEPS, width)):
        next_ = apply(basis[-1][:, None])[:, 0]
        diagonal.append(basis[-1] @ next_)
        for _ in range(2):
            for q in basis:
                next_ = next_ - (q @ next_) * q
        beside.append(float(np.linalg.norm(next_)))
        if beside[-1] <= CERTIFIED * abs(diagonal[0]):
            break
        basis.append(next_ / beside[-1])
    values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
    return max(0.0, float(values[0] - beside[-1] * abs(vectors[-1, 0])))


def leading_eigenvectors(
    apply: Callable[[np.ndarray], np.ndarray], width: int, wanted: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and unit eigenvectors as columns.

    ``apply`` multiplies a block of columns by the matrix, which is symmetric,
    has no negative eigenvalues and ``width`` rows.
    """
    low = lower_bound(apply, width) if width > BLOCK_WIDTH else 0.0
    random = np.random.default_rng(SEED)
    block = np.linalg.qr(random.standard_normal((width, min(width, BLOCK_WIDTH))))[0]
    last = np.inf
    while True:
        image = apply(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        largest = max(float(values[0]), np.finfo(float).tiny)
        residual = np.linalg.norm(image - block * values, axis=0)[:wanted].max() / largest
        if residual <= EXACT or (residual <= CERTIFIED and residual > last / 2):
            return values[:wanted], block[:, :wanted]
        last = residual
        # Damp [low, high], the spectrum below what the block holds.
        high = max(float(values[-1]), low)
        middle, half = (high + low) / 2, max((high - low) / 2, 1e-3 * largest)
        before, now = block, (image - middle * block) / half
        for _ in range(DEGREE - 1):
            before, now = now, 2 * (apply(now) - middle * now) / half - before
        block = np.linalg.qr(now / np.linalg.norm(now, axis=0))[0]


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every sound vector along the leading components, scaled to unit variance.

    Returns a row per vector and component: vec_id; component, from 1; n, the
    distinct vectors; deviation, the exact sum over dimensions of (n x - S)^2
    (null where a long cannot hold it); whitened; explained, the component's
    share of all variance; and identity_error, how far the covariance of all
    whitened vectors is from the identity.  `scaled_vectors` says which vectors
    are left out.  Components without variance are left out as well, so a table
    of equal vectors gives no rows.  Vectors that occur often count once in the
    fit and keep all their rows; further columns are ignored.
    """
    schema = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    scaled = stored(scaled_vectors(embeddings), "scaled-vectors")
    fit = fit_list(scaled)
    variance = fit.total(lambda x: (x * x).sum(axis=0)[:, None]).sum() / fit.n if fit.n else 0.0
    if not variance:
        return embeddings.sparkSession.createDataFrame([], schema)
    width = len(fit.sums)
    values, vectors = leading_eigenvectors(fit.covariance_times, width, min(components, width))
    some = values > CERTIFIED * values[0]
    values, vectors = values[some], vectors[:, some]
    project = vectors / np.sqrt(values)
    covariance = fit.total(lambda x: (x @ project).T @ (x @ project)) / fit.n
    error = float(np.abs(covariance - np.eye(len(values))).max())
    n, sums, explained = fit.n, fit.sums, values / variance

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(explained)
        for part, x in _matrices(batches):
            # Whole numbers wrap around, so the sum is exact whenever it fits.
            away = np.int64(n) * x - sums
            exact = (away * away).sum(axis=1)
            fits = (((float(n) * x - sums) ** 2).sum(axis=1) < 1.5 * 2.0**63) & (exact >= 0)
            deviation = pa.array(np.repeat(exact, k), mask=np.repeat(~fits, k))
            rows = len(part)
            yield pa.record_batch(
                [
                    part.column("vec_id").take(pa.array(np.repeat(np.arange(rows), k))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * k, n)),
                    deviation,
                    pa.array(((x - sums / n) @ project).reshape(-1)),
                    pa.array(np.tile(explained, rows)),
                    pa.array(np.full(rows * k, error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return scaled.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings along their four leading components."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
