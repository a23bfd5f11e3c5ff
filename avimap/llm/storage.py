"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from avimap.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage: an executor lost later costs no more than reading
    the files again, and Spark knows the true size of the table when it plans
    a join with it.
    """
    path = work_path(df.sparkSession, name, unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def task_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Partitions for ``rows``: the session's number, or more if tasks would grow too large."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // rows_per_task))
