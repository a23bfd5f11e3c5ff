"""Token-id files: documents compressed one by one with a shared dictionary.

A folder holds two Parquet tables.  ``dictionary`` has the zstandard dictionary
and its SHA-256.  ``blocks`` has the documents in ascending order of doc_id;
each row is a block of some megabytes with

* shard, before: the file's number and the ids in the file before this block,
* dictionary: the SHA-256 of the dictionary its frames need,
* doc_ids (int64, little-endian), null_ids (one byte each) and offsets (int64):
  where each document's frame starts in the payload, and where the last ends,
* payload: a zstandard frame per document, of its ids as little-endian uint32.

To read one short document, take its slice of one payload and decompress that.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from avimap.llm.token_counts import read_vocabulary
from avimap.llm.tokens import balanced, encoder
from avimap.session import work_path
from avimap.sources.tables import read_table

END_ID = 2
NO_ID = -(1 << 63)
SAMPLE_DOCUMENTS = 1000
SAMPLE_BYTES = 16_384
DICTIONARY_BYTES = 112_640
BLOCK_BYTES = 4 << 20
# Texts of so many bytes are worth a file of their own.
FILE_TEXT_BYTES = 16 << 20
BLOCKS = (
    "shard int, before long, n_tokens long, dictionary string, "
    "doc_ids binary, null_ids binary, offsets binary, payload binary"
)


def _id_arrays(texts: pa.Array, vocabulary: str, end_id: int) -> list[np.ndarray]:
    lengths, ids = encoder(vocabulary).encode(texts, with_ids=True)
    ends = np.cumsum(lengths)
    closed = np.insert(ids, ends, end_id).astype("<u4")
    return np.split(closed, ends[:-1] + np.arange(1, len(ends))) if len(ends) else []


def train_dictionary(docs: DataFrame, vocabulary: str, sample: int = SAMPLE_DOCUMENTS) -> bytes:
    """A dictionary for the ids of ``docs``, from at most ``sample`` of their shorter texts.

    It only affects how small the files get, and long texts (over SAMPLE_BYTES)
    gain nothing from one.  Too few texts to train on give a dictionary of their
    plain ids, and a table without short texts gives none.
    """
    # Tasks send few texts each, however many tasks there are: a hash leaves about 2 * sample in all.
    short = (F.col("text") != "") & (F.octet_length("text") <= SAMPLE_BYTES)
    rows = docs.where(short).select("text", F.xxhash64("doc_id", "text").alias("draw"))
    share = max(1, rows.count() // (2 * sample))
    drawn = rows.where(F.pmod("draw", F.lit(share)) == 0).orderBy("draw").limit(sample)
    texts = pa.array([r.text for r in drawn.collect()], pa.string())
    arrays = [a.tobytes() for a in _id_arrays(texts, vocabulary, END_ID)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(arrays)[:DICTIONARY_BYTES]


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def file_bounds(docs: DataFrame) -> np.ndarray:
    """The ids at which to cut ``docs`` into files of about equally many documents.

    There are as many files as the session has shuffle partitions, or fewer for
    small tables.  Null ids count as the smallest.
    """
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = min(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_bytes // FILE_TEXT_BYTES + 1)
    if files == 1:
        return np.zeros(0, np.int64)
    cuts = [i / files for i in range(1, files)]
    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    return np.array(docs.agg(F.percentile_approx(ids, cuts, max(10_000, 20 * files))).first()[0], np.int64)


def file_numbers(doc_ids: pa.Array, draws: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The file of each document, so that files in their order hold ascending ids.

    An id that several bounds share has many rows; ``draws`` spreads them over
    the files between.
    """
    ids = doc_ids.fill_null(NO_ID).to_numpy()
    first, last = (np.searchsorted(bounds, ids, side) for side in ("left", "right"))
    return first + np.where(last > first + 1, draws % (last - first + 1), 0)


def write_token_files(
    docs: DataFrame, vocabulary: str, path: str, end_id: int = END_ID
) -> None:
    """Encode every whole text, close it with ``end_id`` and write the files to ``path``.

    A null text is written as an empty one.  Rows with a null doc_id come first;
    repeated ids stay next to each other.  Further columns are ignored.
    """
    spark = docs.sparkSession
    content = train_dictionary(docs, vocabulary)
    digest = hashlib.sha256(content).hexdigest()
    bounds = file_bounds(docs)
    spark.createDataFrame([(digest, bytearray(content))], "hash string, content binary").coalesce(
        1
    ).write.parquet(f"{path}/dictionary")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(content))
        for batch in batches:
            for part in balanced(batch):
                arrays = _id_arrays(part.column("text"), vocabulary, end_id)
                file = file_numbers(part.column("doc_id"), part.column("draw").to_numpy(), bounds)
                yield pa.record_batch(
                    [
                        pa.array(file, pa.int32()),
                        part.column("doc_id"),
                        pa.array([len(a) for a in arrays], pa.int64()),
                        pa.array([packer.compress(a.tobytes()) for a in arrays], pa.binary()),
                    ],
                    ["file", "doc_id", "n_tokens", "frame"],
                )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        held: list[tuple[int | None, int, bytes]] = []
        size = 0

        def block() -> pa.RecordBatch:
            ids, lengths, frames = zip(*held, strict=True)
            row = {
                "shard": shard,
                "before": before,
                "n_tokens": sum(lengths),
                "dictionary": digest,
                "doc_ids": np.array([i or 0 for i in ids], "<i8").tobytes(),
                "null_ids": np.array([i is None for i in ids], np.uint8).tobytes(),
                "offsets": np.cumsum([0, *map(len, frames)]).astype("<i8").tobytes(),
                "payload": b"".join(frames),
            }
            fields = [("shard", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64())]
            fields += [("dictionary", pa.string())]
            fields += [(k, pa.binary()) for k in ("doc_ids", "null_ids", "offsets", "payload")]
            return pa.RecordBatch.from_pylist([row], pa.schema(fields))

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held.append(row)
                size += len(row[2])
                if size >= BLOCK_BYTES:
                    yield block()
                    before += sum(r[1] for r in held)
                    held, size = [], 0
        if held:
            yield block()

    draw = F.coalesce(F.xxhash64("text"), F.lit(0)).alias("draw")
    frames = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", draw).mapInArrow(
        compress, "file int, doc_id long, n_tokens long, frame binary"
    )
    # Every text is encoded once: the bounds are known, so Spark need not draw a sample of the frames.
    placed = frames.repartitionById(len(bounds) + 1, "file").drop("file")
    placed.sortWithinPartitions("doc_id", "n_tokens", "frame").mapInArrow(pack, BLOCKS).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decompress every document: (doc_id, start, n_tokens, ids as little-endian uint32)."""
    return _read(spark, path, "ids binary", lambda ids: pa.array(ids, pa.binary()))


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Decompress every document: (doc_id, start, n_tokens, ids_crc32), the CRC-32 of its ids."""
    return _read(spark, path, "ids_crc32 long", lambda ids: pa.array([zlib.crc32(x) for x in ids], pa.int64()))


def _read(spark: SparkSession, path: str, column: str, of_ids: Callable[[list[bytes]], pa.Array]) -> DataFrame:
    """(doc_id, start, n_tokens) of every document, and what ``of_ids`` makes of their ids."""
    known = spark.read.parquet(f"{path}/dictionary").first()
    content, digest = bytes(known.content), known.hash
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    # One row per file, however many documents there are.
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("own"))
    shards = shards.select(
        "shard", (F.sum("own").over(Window.orderBy("shard")) - F.col("own")).alias("earlier")
    )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = zstandard.ZstdDecompressor(dict_data=_dictionary(content))
        for batch in batches:
            for i in range(len(batch)):  # a block at a time, as each is some megabytes
                block = batch.slice(i, 1).to_pylist()[0]
                if block["dictionary"] != digest:
                    raise ValueError(f"the block needs dictionary {block['dictionary']}")
                offsets = np.frombuffer(block["offsets"], "<i8").tolist()
                payload = memoryview(block["payload"])
                ids = [
                    opener.decompress(payload[a:b])
                    for a, b in zip(offsets[:-1], offsets[1:], strict=True)
                ]
                lengths = np.array([len(x) // 4 for x in ids], np.int64)
                starts = block["earlier"] + block["before"] + np.cumsum(lengths) - lengths
                doc_ids = pa.array(
                    np.frombuffer(block["doc_ids"], "<i8"),
                    mask=np.frombuffer(block["null_ids"], np.uint8).astype(bool),
                )
                yield pa.record_batch(
                    [doc_ids, pa.array(starts), pa.array(lengths), of_ids(ids)],
                    ["doc_id", "start", "n_tokens", column.split()[0]],
                )

    return blocks.join(F.broadcast(shards), "shard").mapInArrow(
        unpack, f"doc_id long, start long, n_tokens long, {column}"
    )


def write_and_check(docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token files in a new shared folder and describe what they hold."""
    path = work_path(docs.sparkSession, "token-files", unique=True)
    write_token_files(docs, read_vocabulary("word_bpe_49k.json"), path)
    return read_checksums(docs.sparkSession, path)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token files, read back: position, length and checksum of each."""
    return write_and_check(read_table(spark, tables_dir, "documents"))
