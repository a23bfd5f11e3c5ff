"""Bounded-memory summaries: heavy hitters and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRACKED_VALUES = 10_000


def heavy_hitters(df: DataFrame, column: str, top: int = 20, tracked: int = TRACKED_VALUES) -> DataFrame:
    """item, est_rows for the ``top`` most frequent non-null values of a column.

    Every task keeps Spark's frequent-items sketch of at most ``tracked`` values,
    whatever the data, and the sketches are merged.  An estimate is off by at
    most 3.5 / ``tracked`` of all rows, and exact while fewer values occur.
    """
    values = df.where(F.col(column).isNotNull())
    found = values.agg(F.expr(f"approx_top_k(CAST(`{column}` AS STRING), {int(top)}, {int(tracked)})").alias("top"))
    return found.select(F.inline("top")).select("item", F.col("count").alias("est_rows"))


def count_quantiles(
    df: DataFrame, key: str, value: str, probs: tuple[float, ...] = (0.5, 0.9), accuracy: int = 10_000
) -> DataFrame:
    """key, n_values and approximate quantiles (values that occur) per key.

    ``percentile_approx`` keeps a Greenwald-Khanna sketch per key whose rank
    error is at most n / accuracy; it merges partial sketches across tasks.
    """
    q = F.percentile_approx(value, list(probs), accuracy)
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.count(value).alias("n_values"), q.alias("_q"))
        .select(key, "n_values", *[F.col("_q")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(probs)])
    )
