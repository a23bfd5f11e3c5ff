"""Mixing sources to target weights in blocks of words.

The documents of a source stand in one long row of words, cut into blocks of
equal length.  A source whose target is t gets slots for t words, which a
multinomial draw spreads over the output shards.  Each slot takes the block
that a pseudorandom permutation of the source's block numbers gives it, so no
block comes twice before all others came once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import cycle, islice
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from avimap.llm.storage import stored
from avimap.llm.tokens import balanced
from avimap.llm.words import mix, text_bytes, word_counts, word_spans
from avimap.sources.tables import read_table

BLOCK_WORDS = 64
SHARD_SLOTS = 50_000
SHARDS_PER_TASK = 4
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_REPEATS = 2.0
SEED = 20


def mixture_targets(
    sizes: list[int], weights: list[float], total: float, most: float = MOST_REPEATS
) -> list[float]:
    """Split ``total`` by weight, with no target above ``most`` times its source's size.

    What a full source leaves goes to the others by weight, until none is above.
    """
    targets = [0.0] * len(sizes)
    open_, left = [i for i, s in enumerate(sizes) if s > 0], total
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > most * sizes[i]]
        for i in full or open_:
            targets[i] = most * sizes[i] if full else weights[i] * unit
            left -= targets[i]
        open_ = [i for i in open_ if i not in set(full)] if full else []
    return targets


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a keyed permutation of range(size) sends each index.

    A four-round Feistel network over the next even number of bits, applied
    again to results that fall outside the range.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while todo.size:
        left, right = out[todo] >> np.uint64(half), out[todo] & low
        for turn in range(4):
            salt = np.uint64((key * 4 + turn) * 0x9E3779B97F4A7C15 % (1 << 64))
            left, right = right, left ^ (mix(right + salt) & low)
        out[todo] = left << np.uint64(half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def positions(docs: DataFrame) -> DataFrame:
    """Place every document in its source's row of words.

    Returns (source, doc_id, text_hash, size, start) with ``start`` the words of
    the source before it.  Documents go by (lane, doc_id, text_hash), a lane
    being a hash of the id; with as many lanes as the square root of the number
    of documents, neither a lane nor the list of lanes grows large, even if one
    source has most rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in balanced(whole)):
            size = pa.array(word_counts(batch.column("text")), pa.int64())
            rest = [batch.column(k) for k in ("source", "doc_id", "text_hash")]
            yield pa.record_batch([*rest, size], ["source", "doc_id", "text_hash", "size"])

    sized = stored(
        docs.select(
            F.col("source").cast("string").alias("source"),
            F.col("doc_id").cast("long").alias("doc_id"),
            F.xxhash64("text").alias("text_hash"),
            "text",
        ).mapInArrow(count, "source string, doc_id long, text_hash long, size long"),
        "document-sizes",
    )
    lanes = isqrt(sized.count()) + 1
    sized = sized.withColumn("lane", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(lanes)))
    by_lane = sized.groupBy("source", "lane").agg(F.sum("size").alias("own"))
    before = F.sum("own").over(Window.partitionBy("source").orderBy("lane")) - F.col("own")
    by_lane = by_lane.select(F.col("source").alias("_s"), F.col("lane").alias("_l"), before.alias("_b"))
    order = Window.partitionBy("source", "lane").orderBy("doc_id", "text_hash")
    inner = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = sized.withColumn("inner", inner).join(
        by_lane, F.col("source").eqNullSafe(F.col("_s")) & (F.col("lane") == F.col("_l"))
    )
    start = (F.col("inner") + F.col("_b")).alias("start")
    return placed.select("source", "doc_id", "text_hash", "size", start)


def source_plan(placed: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """A row per source: its number, size, target, blocks and slots."""
    sizes = {r.source: r.size for r in placed.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    words = [sizes[s] for s in names]
    weights = list(islice(cycle(WEIGHTS), len(names)))
    targets = mixture_targets(words, weights, SHARE * sum(words))
    rows = []
    for i, (name, size, target) in enumerate(zip(names, words, targets, strict=True)):
        blocks = -(-size // block_words)
        rows.append((i, name, size, target, blocks, round(target / size * blocks) if size else 0))
    return placed.sparkSession.createDataFrame(
        rows, "number int, name string, source_size long, target double, blocks long, slots long"
    )


def draw_slots(plan: DataFrame, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """Fill the output shards: (shard, slot, number, epoch, block).

    Each source's slots go to the shards by a multinomial draw with a fixed
    seed; ``epoch`` counts how often its blocks had all been taken before.
    """
    slots = plan.agg(F.sum("slots")).first()[0] or 0
    shards = max(1, -(-slots // shard_slots))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.to_pylist():
                random = np.random.default_rng([SEED, source["number"]])
                counts = random.multinomial(source["slots"], np.full(shards, 1 / shards))
                starts = np.cumsum(counts) - counts
                full = np.flatnonzero(counts)
                same = [pa.array(np.full(len(full), source[k])) for k in ("number", "blocks")]
                yield pa.record_batch(
                    [*same, *(pa.array(x[full]) for x in (np.arange(shards), starts, counts))],
                    ["number", "blocks", "shard", "start", "n"],
                )

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                slot = part["start"] + np.arange(part["n"])
                epoch, index = np.divmod(slot, part["blocks"])
                columns = {
                    "shard": np.full(part["n"], part["shard"]),
                    "slot": slot,
                    "number": np.full(part["n"], part["number"]),
                    "epoch": epoch,
                    "block": permuted(index, part["blocks"], part["number"]),
                }
                yield pa.record_batch(list(map(pa.array, columns.values())), list(columns))

    dealt = plan.where("slots > 0").select("number", "blocks", "slots").mapInArrow(
        deal, "number long, blocks long, shard long, start long, n long"
    )
    return dealt.repartition(-(-shards // SHARDS_PER_TASK), "shard", "number").mapInArrow(
        fill, "shard long, slot long, number long, epoch long, block long"
    )


def mix_documents(docs: DataFrame, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """The mixture as (documents in their place with plan, pieces taken).

    The first has a row for every input row, with its source's size and target.
    The second has (number, start, epoch, block, shard, slot, n): the n words of
    a document that one slot takes.  Join them by (number, start).  A null text
    has no words and a null source is a source of its own.
    """
    placed = positions(docs)
    plan = source_plan(placed, block_words)
    placed = stored(
        placed.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name"))).drop("name", "slots"),
        "placed-documents",
    )
    end = F.col("start") + F.col("size")
    width = F.lit(block_words)
    last = F.floor((end - 1) / width)
    spread = placed.where("size > 0").select(
        "number", "start", end.alias("end"),
        F.explode(F.sequence(F.floor(F.col("start") / width), last)).alias("block"),
    )
    n = F.least("end", (F.col("block") + 1) * width) - F.greatest("start", F.col("block") * width)
    # Spark takes the slots for as few as the sources they are drawn for, and would broadcast them.
    slots = draw_slots(plan).hint("merge")
    pieces = spread.withColumn("n", n).drop("end").join(slots, ["number", "block"])
    return placed, pieces


def words_taken(docs: DataFrame) -> DataFrame:
    """How much of each document the mixture takes: (doc_id, size, source_size, target, taken)."""
    placed, pieces = mix_documents(docs)
    taken = pieces.groupBy("number", "start").agg(F.sum("n").alias("taken"))
    # Documents without words share their start with the next one, which alone has pieces.
    full = F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0)
    return placed.join(taken, ["number", "start"], "left").select(
        "doc_id", "size", "source_size", "target", full.cast("long").alias("taken"), "source"
    )


def mixed_documents(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mixture as documents: every column of ``docs``, one row for each time a text is used.

    A row holds the words of its document that the mixture takes in one pass
    over the source, in their order; the text is unchanged if it takes all.
    n_chars, where there is one, follows the text.
    """
    placed, pieces = mix_documents(docs, block_words)
    chosen = pieces.groupBy("number", "start", "epoch").agg(
        F.sort_array(F.collect_list("block")).alias("_blocks")
    )
    key = F.xxhash64("source", "doc_id", "text_hash").alias("_key")
    chosen = placed.where("size > 0").join(chosen, ["number", "start"]).select(
        key, F.col("start").alias("_start"), "_blocks"
    )
    source, doc_id = F.col("source").cast("string"), F.col("doc_id").cast("long")
    keyed, by = docs.withColumn("_key", F.xxhash64(source, doc_id, F.xxhash64("text"))), ["_key"]
    if not placed.where("size > 0").groupBy(key).count().where("count > 1").isEmpty():
        # Equal rows of the input are told apart by their number among themselves.
        # Where there are none, the texts need not be shuffled for that.
        equal, by = Window.partitionBy("_key"), ["_key", "_copy"]
        chosen = chosen.withColumn("_copy", F.dense_rank().over(equal.orderBy("_start")))
        keyed = keyed.withColumn("_copy", F.row_number().over(equal.orderBy(F.lit(1))))
    joined = keyed.join(chosen, by).select(*docs.columns, "_start", "_blocks")
    columns = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in balanced(whole)):
            at = batch.schema.get_field_index("text")
            texts = batch.column("text")
            data, offsets = text_bytes(texts)
            starts, ends, first = word_spans(data, offsets)
            raw, out = data.tobytes(), []
            blocks = batch.column("_blocks").to_pylist()
            for i, begin in enumerate(batch.column("_start").to_pylist()):
                a, b = int(first[i]), int(first[i + 1])
                parts, run = [], None
                for block in blocks[i]:
                    low = max(a, a + block * block_words - begin)
                    high = min(b, a + (block + 1) * block_words - begin)
                    if run and run[1] == low:
                        run[1] = high
                    else:
                        parts.append(run := [low, high])
                if parts == [[a, b]]:
                    out.append(raw[offsets[i] : offsets[i + 1]].decode("utf-8"))
                else:
                    out.append(" ".join(raw[starts[p] : ends[q - 1]].decode("utf-8") for p, q in parts))
            yield batch.set_column(at, "text", pa.array(out, texts.type)).select(columns)

    mixed = joined.mapInArrow(cut, docs.schema)
    return mixed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else mixed


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents by source and report how much of each the mixture takes."""
    return words_taken(read_table(spark, tables_dir, "documents"))
