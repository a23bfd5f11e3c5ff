"""Structured Streaming jobs that keep the tagged tables current.

All three read sightings from a folder that export files arrive in, keep
their progress in a checkpoint under the shared checkpoint folder, and can be
stopped and restarted at any point without losing or repeating rows:

* ``stream_zone_tagging`` appends tagged rows through Spark's Parquet file
  sink, whose commit log makes each micro-batch land exactly once;
* ``stream_daily_zone_totals`` keeps running totals per (zone, day) in the
  streaming state store with no watermark, so late rows are never dropped,
  and upserts the changed totals into a keyed table;
* ``stream_latest_revisions`` upserts each micro-batch's newest versions into
  a keyed table, where a newer version always wins.

Each micro-batch has a folder of its own, and a complete one is not written
again, so a restart cannot apply it twice (see ``batches``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from avimap.functions.counts import normalise_count
from avimap.operators.spatial_join import tag_points, zone_index
from avimap.plans.prepare import select_observations
from avimap.plans.quality import latest_sighting_revisions
from avimap.streaming.batches import newest_rows, write_batch

TAGGED_STREAM_COLUMNS = (
    "x",
    "y",
    "obs_id",
    "last_edited",
    "category",
    "common_name",
    "scientific_name",
    "observation_count",
    "observation_date",
    "zone_id",
)


def sighting_stream(spark: SparkSession, source: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Sighting export files arriving under ``source`` as a stream (declared schema).

    Files are picked up in any sub-folder, so each delivery may be a folder of
    part files.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def daily_zone_totals(spark: SparkSession, root: str) -> DataFrame | None:
    """The totals that ``stream_daily_zone_totals`` stored; the newest batch counts."""
    return newest_rows(spark, root, ["zone_id", "observation_date"])


def latest_revisions(spark: SparkSession, root: str) -> DataFrame | None:
    """The records that ``stream_latest_revisions`` stored; the version saved last counts."""
    return newest_rows(spark, root, ["obs_id"], version="last_edited")


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def stream_zone_tagging(
    spark: SparkSession,
    source: str,
    zones: DataFrame,
    output: str,
    checkpoint: str,
    schema,
    *,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Tag arriving sightings with zones and append them to a Parquet table.

    The zone index is built once from the static zone table, kept for the
    stream's life and broadcast to every micro-batch (a stream-static join).  Spark's file sink records each
    batch in its commit log, so a restart neither loses nor repeats one.
    """
    rows = select_observations(sighting_stream(spark, source, schema, files_per_batch), keep=("last_edited",))
    index = zone_index(zones.select("zone_id", "geometry"), persist=True)
    tagged = tag_points(rows, None, index=index, spread=False).select(*TAGGED_STREAM_COLUMNS)
    writer = (
        tagged.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return _run(writer.start(output), available_now)


def stream_daily_zone_totals(
    spark: SparkSession,
    source: str,
    zones: DataFrame,
    store_root: str,
    checkpoint: str,
    schema,
    *,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep n_rows and total_observations per (zone_id, observation_date) current.

    The aggregation has no watermark: records saved years after the outing
    still update their day.  Update mode emits the new totals of the keys a
    batch changed, and readers take each key's newest ones.
    """
    rows = select_observations(sighting_stream(spark, source, schema, files_per_batch))
    index = zone_index(zones.select("zone_id", "geometry"), persist=True)
    tagged = tag_points(rows, None, index=index, spread=False)
    totals = (
        tagged.where(F.col("observation_date").isNotNull())
        .groupBy("zone_id", "observation_date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(normalise_count("observation_count")).cast("bigint").alias("total_observations"),
        )
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, store_root, batch_id)

    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return _run(writer.start(), available_now)


def stream_latest_revisions(
    spark: SparkSession,
    source: str,
    store_root: str,
    checkpoint: str,
    schema,
    *,
    columns: tuple[str, ...] | None = None,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Store each micro-batch's newest record versions."""
    stream = sighting_stream(spark, source, schema, files_per_batch)
    if columns:
        stream = stream.select(*columns)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_sighting_revisions(batch), store_root, batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return _run(writer.start(), available_now)
