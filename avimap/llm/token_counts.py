"""Token counts of documents, without keeping the tokens."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from avimap.llm.tokens import balanced, encoder
from avimap.sources.tables import read_table

CONTEXT_TOKENS = 1024


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """The content of tokenizer file ``name``; the folder defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Length of every text in tokens: (doc_id, n_bytes, n_tokens, over_limit).

    Texts are encoded whole, in batches of even size in bytes, and only the
    lengths leave Python.  A null text counts as empty (0 tokens); null and
    repeated ids are kept as they are; further columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        for batch in batches:
            for part in balanced(batch):
                lengths, _ = encode(part.column("text"), with_ids=False)
                yield pa.record_batch(
                    [part.column("doc_id"), part.column("n_bytes"), pa.array(lengths, pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"],
                )

    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "text",
    )
    counted = rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document in a byte-level vocabulary of 50,257 entries."""
    vocabulary = read_vocabulary("byte_bpe_50k.json")
    return count_tokens(read_table(spark, tables_dir, "documents"), vocabulary)
