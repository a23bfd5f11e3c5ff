"""Tables that take rows batch by batch, each batch in a folder of its own.

A batch is complete once Spark has marked its folder.  Readers see complete
batches only, and one that is complete is not written again, so a batch replayed
after a stop changes nothing.  Of the rows with one key, readers keep those of
the greatest version, and of equal ones those of the newest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from avimap.session import path_exists

BATCH = "batch"


def write_batch(rows: DataFrame, root: str, batch: str | int) -> bool:
    """Store the rows of a batch; False when it is complete already."""
    folder = f"{root}/{BATCH}={batch}"
    if path_exists(rows.sparkSession, f"{folder}/_SUCCESS"):
        return False
    rows.write.mode("overwrite").parquet(folder)  # over what a stopped attempt left
    return True


def complete_batches(spark: SparkSession, root: str) -> list[str]:
    """The folders of all complete batches."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{BATCH}=*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def newest_rows(spark: SparkSession, root: str, key: list[str], version: str | None = None) -> DataFrame | None:
    """The current rows of each key, or None when no batch is complete.

    A key may have several rows in a batch; those of one version stay or go together.
    """
    folders = complete_batches(spark, root)
    if not folders:
        return None
    # Few keys have several rows, so ranking them before the shuffle too would only sort all rows once more.
    rows = spark.read.option("basePath", root).parquet(*folders).repartition(*key)
    order = [F.desc_nulls_last(c) for c in (version, BATCH) if c]
    best = F.rank().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("_rank", best).where("_rank = 1").drop("_rank", BATCH)
