"""Incremental upkeep of the tagged table from export batches.

Each batch is reduced to the newest version of every record it holds, tagged
with zones, and stored; readers keep, per record, the greatest
``last_edited``, with all its zone rows, and rows of superseded
versions disappear even when the zone or species changed.  Every record also
has a marker row without a zone, so an older version cannot come back when the
newest lies in no zone; readers never see markers.
The result does not depend on how rows are split into batches or in what
order batches arrive, and applying a batch twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from avimap.operators.spatial_join import tag_points
from avimap.plans.prepare import select_observations
from avimap.plans.quality import latest_sighting_revisions
from avimap.streaming.batches import newest_rows, write_batch

UPSERT_COLUMNS = (
    "obs_id",
    "last_edited",
    "zone_id",
    "x",
    "y",
    "category",
    "common_name",
    "scientific_name",
    "observation_count",
    "observation_date",
)


def _tag_latest(batch: DataFrame, zones: DataFrame) -> DataFrame:
    """A marker row without a zone per record, and its newest version's row in each zone."""
    needed = batch.select(*(c for c in UPSERT_COLUMNS if c != "zone_id"))
    latest = select_observations(latest_sighting_revisions(needed), keep=("last_edited",))
    tagged = tag_points(latest, zones.select("zone_id", "geometry")).select(*UPSERT_COLUMNS)
    markers = batch.groupBy(F.col("obs_id").cast("string").alias("obs_id")).agg(F.max("last_edited").alias("last_edited"))
    return tagged.unionByName(markers, allowMissingColumns=True)


def apply_export_batch(
    spark: SparkSession, store_root: str, batch_id: str, batch: DataFrame, zones: DataFrame
) -> bool:
    """Merge one export batch into the tagged table; False when already applied."""
    return write_batch(_tag_latest(batch, zones), store_root, batch_id)


def upserted_table(spark: SparkSession, store_root: str) -> DataFrame | None:
    """The current tagged rows (markers of unmatched records left out)."""
    df = newest_rows(spark, store_root, ["obs_id"], version="last_edited")
    return None if df is None else df.where(F.col("zone_id").isNotNull()).select(*UPSERT_COLUMNS)


def apply_export_batches(
    spark: SparkSession, store_root: str, batches: list[tuple[str, str]], zones_path: str
) -> DataFrame | None:
    """Job: apply (batch_id, parquet path) batches in order, skipping applied ones."""
    zones = spark.read.parquet(zones_path)
    for batch_id, path in batches:
        apply_export_batch(spark, store_root, batch_id, spark.read.parquet(path), zones)
    return upserted_table(spark, store_root)
