"""From raw documents to a training corpus, stage by stage.

Each stage takes (spark, docs, tables_dir), with the documents that the stage
before it kept, and returns a DataFrame.  All but the last return the columns
of ``documents``.  ``run`` writes every result as Parquet to the cluster's
shared folder and reads it again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from avimap.llm.decontamination import without_benchmark
from avimap.llm.mixing import mixed_documents
from avimap.llm.near_duplicates import groups_with_first
from avimap.llm.quality import keep_good_documents
from avimap.llm.storage import stored
from avimap.llm.token_files import write_and_check
from avimap.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents that the quality classifier scores low."""
    return keep_good_documents(docs, read_table(spark, tables_dir, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    One without an id stays only if its whole group has none.  Of different texts
    with the smallest id one stays, and of equal rows too.
    """
    found = groups_with_first(docs)
    other = found.where("NOT is_first").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_text"))
    kept = _without(docs, stored(other.distinct(), "copies"))
    same = found.where("is_first").groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_text"))
    repeated = stored(same.count().where("count > 1").drop("count"), "repeated-rows")
    if repeated.isEmpty():
        return kept
    once = docs.join(repeated, _is_row(docs, repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return _without(kept, repeated).unionByName(once)


def _is_row(docs: DataFrame, rows: DataFrame) -> Column:
    return docs["doc_id"].eqNullSafe(rows["_id"]) & (F.xxhash64(docs["text"]) == rows["_text"])


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    return docs.join(rows, _is_row(docs, rows), "left_anti")


def remove_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents that hold an item of the benchmark."""
    return without_benchmark(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take words from each source up to its target; texts taken twice come twice."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the corpus as token files and list what they hold."""
    return write_and_check(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark),
    ("source mixture", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
