"""Document quality learned from pairs: the better text of a pair should score higher.

A Bradley-Terry model gives each document a strength, a linear function of
features of its text, and takes the chance that one is preferred over another
as the logistic function of the difference.  All pairs of a good and a bad
labelled document fit it.  Documents are then kept or rejected by a quantile of
the scores.

How much a document adds to a step of the fit depends on its strength and on how
the strengths of the other side are spread.  So Spark adds up the labelled
documents by strength, and the sums stand for all pairs without forming any.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from avimap.llm.storage import stored
from avimap.llm.tokens import balanced
from avimap.llm.words import split_words, text_bytes
from avimap.sources.tables import read_table

KEEP_SCORE = 0.3
HELD_OUT_FOLDS = 5
RIDGE = 1e-3
# Sums of documents are kept for so many strengths from one to the next whole number.
LEVELS = 8
# Text whose features are taken at once; they need about thirty times as much memory.
SLICE_BYTES = 1 << 18

_KINDS = ("upper", "lower", "digit", "mark", "symbol", "space", "line")
_KIND = np.full(256, len(_KINDS), np.uint8)
_KIND[0x21:0x7F] = _KINDS.index("symbol")
_KIND[list(range(ord("A"), ord("Z") + 1))] = _KINDS.index("upper")
_KIND[list(range(ord("a"), ord("z") + 1))] = _KINDS.index("lower")
_KIND[list(range(ord("0"), ord("9") + 1))] = _KINDS.index("digit")
_KIND[list(b".,;:'\"()-?")] = _KINDS.index("mark")
_KIND[list(b" \t\r")] = _KINDS.index("space")
_KIND[ord("\n")] = _KINDS.index("line")


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of features per text: shares of kinds of characters, and of repeated words."""
    data, offsets = text_bytes(texts)
    kinds, size = _KIND[data], np.maximum(np.diff(offsets), 1)

    def per_text(hits: np.ndarray, edges: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(hits, dtype=np.int64)])
        return total[edges[1:]] - total[edges[:-1]]

    shares = [per_text(kinds == k, offsets) / size for k in range(len(_KINDS))]
    words = split_words(texts)
    n = np.diff(words.first)
    some = np.maximum(n, 1)
    owner = np.repeat(np.arange(len(n)), n)
    repeats = []
    for gap in (1, 2):
        again = np.zeros(len(owner), bool)
        again[gap:] = (words.hashes[gap:] == words.hashes[:-gap]) & (owner[gap:] == owner[:-gap])
        repeats.append(per_text(again, words.first) / some)
    order = np.lexsort((words.hashes, owner))
    ordered = words.hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (ordered[1:] != ordered[:-1]) | (owner[1:] != owner[:-1])
    distinct = per_text(new, words.first)
    basic = np.stack([*shares, *repeats], 1)
    shape = [np.log1p(n), np.log1p(size / some), distinct / some, np.log1p(distinct) / np.log1p(some), n == 0]
    # Roots tell apart small shares, which matter most.
    return np.concatenate([basic, np.sqrt(basic), np.stack(shape, 1)], 1)


def _values(features: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(features.to_pylist()), "<f4").reshape(len(features), -1).astype(np.float64)


def strength(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted sum of each row; equal rows get equal ones, whatever rows are beside them."""
    return (features * weights).sum(axis=1)


@dataclass(frozen=True)
class PairwiseModel:
    """Weights of the features, and the line from strengths to scores."""

    weights: np.ndarray
    threshold: float
    scale: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; KEEP_SCORE lies at the threshold."""
        shift = np.log(KEEP_SCORE / (1 - KEEP_SCORE))
        odds = (strength(features, self.weights) - self.threshold) / self.scale + shift
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


@dataclass(frozen=True)
class Sums:
    """Documents of one side added up by strength: for each level their number, sum and products."""

    level: np.ndarray
    number: np.ndarray
    total: np.ndarray
    products: np.ndarray


def sums_by_strength(rows: DataFrame, middle: np.ndarray, spread: np.ndarray, weights: np.ndarray) -> tuple[Sums, Sums]:
    """The Sums of the good and of the bad documents among ``rows`` (features, good).

    Features count from ``middle`` in units of ``spread``.  A document between two
    levels is shared out between them, the nearer one getting more.
    """
    width = len(weights) + 1

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, bool], np.ndarray] = {}
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                values = (_values(part.column("features")) - middle) / spread
                good = part.column("good").to_numpy(zero_copy_only=False)
                place = strength(values, weights) * LEVELS
                level = np.floor(place).astype(np.int64)
                values = np.concatenate([np.ones((len(values), 1)), values], 1)
                products = (values[:, :, None] * values[:, None, :]).reshape(len(values), -1)
                for at, share in ((level, level + 1 - place), (level + 1, place - level)):
                    order = np.lexsort((good, at))
                    keys = np.stack([at[order], good[order]], 1)
                    first = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
                    found = np.add.reduceat((products * share[:, None])[order], first)
                    for (k, side), value in zip(keys[first].tolist(), found, strict=True):
                        sums[k, bool(side)] = sums.get((k, bool(side)), 0.0) + value
        columns = [pa.array([k for k, _ in sums], pa.int64()), pa.array([side for _, side in sums], pa.bool_())]
        yield pa.record_batch([*columns, pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["level", "good", "sums"])

    def merge(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        parts = np.frombuffer(b"".join(table["sums"].to_pylist())).reshape(-1, width * width)
        return pa.table({"level": [key[0].as_py()], "good": [key[1].as_py()], "sums": [parts.sum(axis=0).tobytes()]})

    schema = "level long, good boolean, sums binary"
    merged = rows.mapInArrow(add, schema).groupBy("level", "good").applyInArrow(merge, schema).collect()
    sides = []
    for side in (True, False):
        own = sorted((r.level, bytes(r.sums)) for r in merged if r.good == side)
        sums = np.frombuffer(b"".join(x for _, x in own)).reshape(-1, width, width)
        level = np.array([k for k, _ in own], float) / LEVELS
        sides.append(Sums(level, sums[:, 0, 0], sums[:, 0, 1:], sums[:, 1:, 1:]))
    return sides[0], sides[1]


def newton_step(good: Sums, bad: Sums, weights: np.ndarray) -> np.ndarray:
    """Change of ``weights`` by a Newton step on the mean logistic loss of all pairs of good and bad."""
    missed = 1 / (1 + np.exp(np.clip(good.level[:, None] - bad.level, -30, 30)))
    unsure = missed * (1 - missed)
    pairs = good.number.sum() * bad.number.sum()
    slope = (missed @ bad.number) @ good.total - (good.number @ missed) @ bad.total
    crossed = good.total.T @ unsure @ bad.total
    bend = np.tensordot(unsure @ bad.number, good.products, 1) + np.tensordot(good.number @ unsure, bad.products, 1)
    bend = (bend - crossed - crossed.T) / pairs + RIDGE * np.eye(len(weights))
    return np.linalg.solve(bend, slope / pairs - RIDGE * weights)


def between(strengths: DataFrame, below: int, number: int) -> float:
    """Halfway between the last of the ``below`` smallest of ``number`` strengths and the next one.

    An approximate quantile narrows down where they are, and the strengths there
    are counted exactly.
    """
    near = [min(max(below / number + d, 0.0), 1.0) for d in (-0.001, 0.001)]
    low, high = strengths.agg(F.percentile_approx("strength", near, 10_000)).first()[0]
    skipped = strengths.where(F.col("strength") < low).count()
    counts = strengths.where(F.col("strength").between(low, high)).groupBy("strength").count().collect()
    values = sorted((r["strength"], r["count"]) for r in counts)
    ends = skipped + np.cumsum([n for _, n in values])
    last, following = (values[int(np.searchsorted(ends, rank))][0] for rank in (below, below + 1))
    return (last + following) / 2


def fit_pairs(rows: DataFrame) -> PairwiseModel:
    """Fit a model that prefers the good rows of (features, good) to the others.

    Newton steps on the logistic loss of the feature differences of all pairs.
    The threshold is the quantile of the strengths that rejects as many rows as
    are bad.  With no row on one side all texts score alike and are kept.
    """
    width = text_features(pa.array([""])).shape[1]
    weights, middle, spread = np.zeros(width), np.zeros(width), np.ones(width)
    good, bad = sums_by_strength(rows, middle, spread, weights)
    if not len(good.level) or not len(bad.level):
        return PairwiseModel(weights, -1.0, 1.0)
    n_good, n_bad = (round(side.number.sum()) for side in (good, bad))
    middle = (good.total.sum(axis=0) + bad.total.sum(axis=0)) / (n_good + n_bad)
    products = (good.products.sum(axis=0) + bad.products.sum(axis=0)) / (n_good + n_bad)
    covariance = products - np.outer(middle, middle)
    spread = np.sqrt(np.maximum(np.diag(covariance), 0))
    spread = np.where(spread > 1e-6, spread, np.inf)
    for _ in range(25):
        step = newton_step(*sums_by_strength(rows, middle, spread, weights), weights)
        weights = weights + step
        if np.abs(step).max() < 1e-4:
            break
    # Sums differ in their last digits by the order in which tasks end; the model does not.
    weights = np.array([float(f"{w:.6g}") for w in weights / spread])

    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(strength(_values(batch.column("features")), weights))], ["strength"])

    threshold = between(rows.mapInArrow(strengths, "strength double"), n_bad, n_good + n_bad)
    deviation = float(np.sqrt(max(weights @ covariance @ weights, 0)))
    return PairwiseModel(weights, threshold, float(f"{max(deviation / 4, 1e-9):.6g}"))


def featured(docs: DataFrame) -> DataFrame:
    """(doc_id, features) of every row, the features as doubles in a row of bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in balanced(batch, limit=SLICE_BYTES):
                rows = [x.tobytes() for x in text_features(part.column("text")).astype("<f4")]
                yield pa.record_batch([part.column("doc_id"), pa.array(rows, pa.binary())], ["doc_id", "features"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, features binary")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % HELD_OUT_FOLDS == 0, F.lit(False))


def train(features: DataFrame, labels: DataFrame) -> PairwiseModel:
    """Fit on all labelled documents outside the held-out fold.

    Null labels are left out, as are ids whose repeated labels disagree.  Of
    documents that share an id, one counts.
    """
    known = (
        labels.where(~held_out() & F.col("quality").isNotNull())
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("_most"))
        .where("quality = _most AND doc_id IS NOT NULL")
    )
    rows = features.join(known, "doc_id").groupBy("doc_id")
    rows = rows.agg((F.max("quality") == 1).alias("good"), F.max("features").alias("features"))
    return fit_pairs(stored(rows.select("good", "features"), "labelled-features"))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text: (doc_id, held_out, score, predicted).

    Only the text counts; null texts score as empty ones.  Rows with null or
    repeated ids keep a row each.  Further columns are ignored.
    """
    features = stored(featured(docs), "text-features")
    model = train(features, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(_values(batch.column("features"))) if len(batch) else []
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    scored = features.mapInArrow(run, "doc_id long, score double")
    keep = (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", keep)


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores at least KEEP_SCORE, unchanged."""
    model = train(stored(featured(docs), "text-features"), labels)
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in balanced(batch, limit=SLICE_BYTES):
                rows = text_features(part.column("text")).astype("<f4").astype(np.float64)
                yield part.filter(pa.array(model.scores(rows) >= KEEP_SCORE)).select(columns)

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones."""
    return score_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
