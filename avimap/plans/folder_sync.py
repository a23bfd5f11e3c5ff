"""The tagged observations of a folder whose export files come, change and go.

Each file is tagged once, into a partition of its own, named by a hash of the
file's path, size and time of change.  The current table is the partitions of
the files that the folder holds now.  So a new file costs its own rows, a changed
one counts as new, and the rows of removed and replaced files drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from avimap.plans.prepare import TAGGED_COLUMNS, tag_observations
from avimap.session import path_exists

FILE = "export"


def _version() -> F.Column:
    """Names a file's content; the reader's own listing tells path, size and time."""
    parts = ("file_path", "file_size", "file_modification_time")
    return F.sha1(F.concat_ws("|", *(F.col(f"_metadata.{part}").cast("string") for part in parts))).alias(FILE)


def export_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """The path of every file under ``folder`` by its version, without reading one."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return {r[FILE]: r.path for r in files.select("path", _version()).collect()}


def sync_folder(spark: SparkSession, folder: str, zones: DataFrame, store: str) -> list[str]:
    """Job: tag the Parquet export files of ``folder`` that ``store`` does not have yet.

    Returns their paths.  A file is listed as stored once its rows are written,
    so after a stop the next run tags it again, into the same partition.
    """
    files = export_files(spark, folder)
    if path_exists(spark, f"{store}/files/_SUCCESS"):
        for r in spark.read.parquet(f"{store}/files").collect():
            files.pop(r[FILE], None)
    if files:
        raw = spark.read.parquet(*files.values()).select("*", _version())
        tagged = tag_observations(raw, zones, keep=(FILE,)).write.mode("overwrite")
        tagged.option("partitionOverwriteMode", "dynamic").partitionBy(FILE).parquet(f"{store}/tagged")
        names = spark.createDataFrame([(name,) for name in files], f"{FILE} string")
        names.coalesce(1).write.mode("append").parquet(f"{store}/files")
    return sorted(files.values())


def synced_observations(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """The tagged observations of the files that ``folder`` holds now, as far as ``store`` has them."""
    tagged = spark.read.parquet(f"{store}/tagged")
    return tagged.where(F.col(FILE).isin(*export_files(spark, folder))).select(*TAGGED_COLUMNS)
