"""Finding benchmark items inside training documents.

A window of an item's length slides over every document.  Windows and items
get SimHash fingerprints of their weighted five-word shingles (the weight is
how often a shingle occurs).  A multi-index finds the items near a window:
fingerprints are cut into blocks, and two that differ in at most RADIUS bits
differ in at most RADIUS // BLOCKS bits in some block, so looking up every
block with so many bits flipped misses none.  The items found are verified by
the exact weighted Jaccard similarity.

Windows are only fingerprinted where they can reach that similarity: an item
of m shingles needs a window with at least 0.8 m shingles of items of its length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from avimap.llm.words import SHINGLE_WORDS, Words, mix, runs, split_words
from avimap.sources.tables import read_table

SIMILARITY = 0.8
RADIUS = 20
BLOCKS = 8
BLOCK_BITS = 64 // BLOCKS
# Items searched in one pass over the documents, and the size of their texts; a larger
# benchmark takes more passes.
ITEMS_PER_PASS = 20_000
BYTES_PER_PASS = 1 << 24
# Windows fingerprinted at once.
_WINDOWS = 1 << 14

# Punctuation parts words as white space does, so it may differ between copies.
_SEPARATORS = np.zeros(256, dtype=bool)
_SEPARATORS[:0x80] = [not chr(c).isalnum() for c in range(0x80)]


def plain_words(texts: pa.Array) -> Words:
    """Hashes of the words of lower-cased texts, without punctuation."""
    return split_words(pc.utf8_lower(pc.fill_null(texts, "")), _SEPARATORS)


def fingerprints(shingles: np.ndarray, width: int) -> np.ndarray:
    """SimHash of every run of ``width`` shingles: each bit by the majority of their hashes.

    Running sums of the bits give all runs in memory that grows with the
    shingles alone, however long a run is.
    """
    bits = np.unpackbits(mix(shingles)[:, None].view(np.uint8), axis=1)
    sums = np.zeros((len(bits) + 1, bits.shape[1]), np.int32)
    np.cumsum(bits, axis=0, out=sums[1:])
    high = 2 * (sums[width:] - sums[:-width]) > width
    return np.packbits(high, axis=1).view(np.uint64)[:, 0]


def shared_weights(shingles: np.ndarray, starts: list[int], width: int, item: Counter) -> Iterator[int]:
    """The weight that the window at each of the ascending ``starts`` shares with ``item``.

    The window slides from start to start, so near ones cost only what changes.
    """
    held: Counter = Counter()
    shared, a, b = 0, 0, 0
    for start in starts:
        if start >= b:
            held, shared, a, b = Counter(), 0, start, start
        for x in shingles[b : start + width].tolist():
            held[x] += 1
            shared += held[x] <= item[x]
        for x in shingles[a:start].tolist():
            shared -= held[x] <= item[x]
            held[x] -= 1
        a, b = start, start + width
        yield shared


class ItemIndex:
    """Benchmark items by length, with a multi-index of their fingerprints."""

    def __init__(self, item_ids: list, texts: pa.Array):
        words = plain_words(texts)
        self.items: list[tuple[int, int, Counter]] = []
        prints: list[int] = []
        known: dict[int, list[np.ndarray]] = {}
        of_length: dict[int, list[np.ndarray]] = {}
        for i, item_id in enumerate(item_ids):
            own = words.hashes[words.first[i] : words.first[i + 1]]
            if not len(own):
                continue
            size = min(SHINGLE_WORDS, len(own))
            shingles = runs(own, size)
            self.items.append((item_id, len(own), Counter(shingles.tolist())))
            prints.append(int(fingerprints(shingles, len(shingles))[0]))
            known.setdefault(size, []).append(shingles)
            of_length.setdefault(len(own), []).append(shingles)
        self.prints = np.array(prints, np.uint64)
        # Shingles of the benchmark, by their number of words.
        self.known = {size: np.unique(np.concatenate(x)) for size, x in known.items()}
        # For each length of an item, which of those shingles such items have.
        self.lengths = {
            length: np.isin(self.known[min(SHINGLE_WORDS, length)], np.concatenate(x)) for length, x in of_length.items()
        }
        self.blocks: list[dict[int, list[int]]] = [{} for _ in range(BLOCKS)]
        flips = [0]
        for k in range(1, RADIUS // BLOCKS + 1):
            flips += [sum(1 << bit for bit in c) for c in combinations(range(BLOCK_BITS), k)]
        self.flips = flips
        for i, value in enumerate(prints):
            for k, table in enumerate(self.blocks):
                table.setdefault(value >> (k * BLOCK_BITS) & ((1 << BLOCK_BITS) - 1), []).append(i)

    def near(self, value: int) -> np.ndarray:
        """Items whose fingerprint differs from ``value`` in at most RADIUS bits."""
        found: set[int] = set()
        for k, table in enumerate(self.blocks):
            block = value >> (k * BLOCK_BITS) & ((1 << BLOCK_BITS) - 1)
            for flip in self.flips:
                found.update(table.get(block ^ flip, ()))
        at = np.fromiter(found, np.int64, len(found))
        return at[np.bitwise_count(self.prints[at] ^ np.uint64(value)) <= RADIUS]

    def search(
        self, own: np.ndarray, hits: dict[int, tuple[np.ndarray, np.ndarray]]
    ) -> Iterator[tuple[int, float, int, int]]:
        """(item id, similarity, first word, words) of the best window for each item found.

        ``own`` are the document's word hashes and ``hits`` the positions of its
        shingles that the benchmark has, with their indexes in ``known``.
        """
        best: dict[int, tuple[float, int, int]] = {}
        for length, member in self.lengths.items():
            size = min(SHINGLE_WORDS, length)
            at, which = hits[size]
            at, width = at[member[which]], length - size + 1
            least = int(np.ceil(SIMILARITY * width - 1e-9))
            if len(at) < least or len(own) < length:
                continue
            # Windows with enough hits are those around `least` hits in a row.
            low = np.maximum(at[least - 1 :] - width + 1, 0)
            high = np.minimum(at[: len(at) - least + 1], len(own) - length)
            some = low <= high
            around = np.zeros(len(own) - length + 2, np.int64)
            np.add.at(around, low[some], 1)
            np.add.at(around, high[some] + 1, -1)
            starts = np.flatnonzero(np.cumsum(around))
            shingles = runs(own, size)
            near: dict[int, list[int]] = {}
            while len(starts):
                first = int(starts[0])
                part, starts = np.split(starts, [np.searchsorted(starts, first + _WINDOWS)])
                prints = fingerprints(shingles[first : int(part[-1]) + width], width)
                for start, value in zip(part.tolist(), prints[part - first].tolist(), strict=True):
                    for i in self.near(value).tolist():
                        if self.items[i][1] == length:
                            near.setdefault(i, []).append(start)
            for i, found in near.items():
                for start, shared in zip(found, shared_weights(shingles, found, width, self.items[i][2]), strict=True):
                    # Weighted Jaccard similarity; window and item weigh the same.
                    score = shared / (2 * width - shared)
                    if score >= SIMILARITY and score > best.get(i, (0.0,))[0]:
                        best[i] = (score, start, length)
        for i, (score, start, length) in sorted(best.items()):
            yield self.items[i][0], score, start, length


MATCHES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("item_id", pa.int64()),
        ("similarity", pa.float64()),
        ("first_word", pa.int64()),
        ("n_words", pa.int64()),
    ]
)


def matches(texts: pa.Array, items: ItemIndex) -> list[tuple]:
    """(row, item id, similarity, first word, words) of all items found in ``texts``."""
    words = plain_words(texts)
    hits: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for size, known in items.known.items():
        shingles = runs(words.hashes, size)
        at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
        found = np.flatnonzero(known[at] == shingles)
        hits[size] = found, at[found]
    out: list[tuple] = []
    touched = [np.searchsorted(words.first, h, side="right") - 1 for h, _ in hits.values()]
    for i in np.unique(np.concatenate(touched)).tolist() if touched else []:
        a, b = int(words.first[i]), int(words.first[i + 1])
        own = {}
        for size, (at, which) in hits.items():
            # Shingles that run over into the next text do not count.
            inside = slice(np.searchsorted(at, a), np.searchsorted(at, b - size + 1))
            own[size] = at[inside] - a, which[inside]
        out += [(i, *match) for match in items.search(words.hashes[a:b], own)]
    return out


def item_indexes(
    benchmark: DataFrame, items_per_pass: int = ITEMS_PER_PASS, bytes_per_pass: int = BYTES_PER_PASS
) -> Iterator[ItemIndex]:
    """Indexes of bounded size, which together hold the whole benchmark."""
    rows = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text <> ''")
    part: list = []
    size = 0
    for row in rows.toLocalIterator():
        if part and (len(part) == items_per_pass or size + len(row.text) > bytes_per_pass):
            yield ItemIndex([r.item_id for r in part], pa.array([r.text for r in part], pa.string()))
            part, size = [], 0
        part.append(row)
        size += len(row.text)
    if part:
        yield ItemIndex([r.item_id for r in part], pa.array([r.text for r in part], pa.string()))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items in documents: (doc_id, item_id, similarity, first_word, n_words).

    A row for every item that a document holds a passage of at least SIMILARITY
    to, with the best such passage; documents without one have none.  Case and
    punctuation do not matter.  Items of under five words must occur whole.
    Null or empty texts and items match nothing; repeated rows match each.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    types = "doc_id long, item_id long, similarity double, first_word long, n_words long"
    found = spark.createDataFrame([], types)
    for index in item_indexes(benchmark):
        shared = spark.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), 512):
                    part = batch.slice(start, 512)
                    out = [
                        dict(zip(MATCHES.names, (part.column("doc_id")[i].as_py(), *rest), strict=True))
                        for i, *rest in matches(part.column("text"), shared.value)
                    ]
                    yield pa.RecordBatch.from_pylist(out, MATCHES)

        found = found.union(rows.mapInArrow(run, types))
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, unchanged."""
    schema = docs.schema
    for index in item_indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), 512):
                    part = batch.slice(start, 512)
                    clean = np.ones(len(part), bool)
                    clean[[i for i, *_ in matches(part.column("text"), shared.value)]] = False
                    yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(run, schema)
    return docs


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    docs, benchmark = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return benchmark_matches(docs, benchmark)
