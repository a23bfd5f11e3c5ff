"""Preparing observations: tag every sighting with its zones and store Parquet.

This is the first job of the pipeline.  Every other analysis reads the tagged
table it writes, so the costly spatial join runs once per input rather than
once per report.
"""

from __future__ import annotations

import hashlib
import sys
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from avimap.functions.dates import parse_observation_date
from avimap.operators.spatial_join import finite, tag_points
from avimap.session import code_digest, path_exists, publish, work_path
from avimap.sources import tables

# Columns of the prepared (tagged) observation table, in order.
TAGGED_COLUMNS = (
    "x",
    "y",
    "obs_id",
    "category",
    "common_name",
    "scientific_name",
    "observation_count",
    "observation_date",
    "zone_id",
)
# Extra columns kept in the shared tagged table for record-level reports.
LINEAGE_COLUMNS = ("last_edited", "checklist_id", "observer_id")
# What reports need of a tagged checklist.
CHECKLIST_COLUMNS = (
    "checklist_id",
    "observer_id",
    "x",
    "y",
    "observation_date",
    "duration_minutes",
    "all_species_reported",
)


# Steps of the curve that orders the prepared table, about as fine as ranges asked for.
CURVE_STEPS_PER_DEGREE = 16
CURVE_DAYS = 8
_CURVE_BITS = 13


def curve_position() -> Column:
    """Place of a row on a Z-order curve through x, y and day.

    The bits of the three step numbers take turns, so rows close on the curve
    are close in place and time.  Steps outside the globe or before 1970 wrap
    around, which costs skipping, not rows.
    """
    days = F.datediff("observation_date", F.lit("1970-01-01").cast("date"))
    steps = [
        F.floor((F.col("x") + 180) * CURVE_STEPS_PER_DEGREE),
        F.floor((F.col("y") + 90) * CURVE_STEPS_PER_DEGREE),
        F.coalesce(F.floor(days / CURVE_DAYS), F.lit(0)),
    ]
    bits = [
        F.shiftleft(F.shiftright(step.cast("long"), bit).bitwiseAND(F.lit(1).cast("long")), 3 * bit + axis)
        for bit in range(_CURVE_BITS)
        for axis, step in enumerate(steps)
    ]
    return reduce(Column.bitwiseOR, bits)


def along_curve(observations: DataFrame, files: int | None = None) -> DataFrame:
    """The observations with a place, in partitions that each cover a small range of place and time.

    Files written from them have narrow bounds in their footers, so a range
    report skips most of them.  A busy place is spread by record id.  ``files``
    fixes the number of partitions; otherwise their size decides.
    """
    keys = [curve_position(), F.col("obs_id")]
    located = observations.where(finite(F.col("x")) & finite(F.col("y")))
    spread = located.repartitionByRange(*([files] if files else []), *keys)
    return spread.sortWithinPartitions(*keys)


def select_observations(raw: DataFrame, *, keep: tuple[str, ...] = ()) -> DataFrame:
    """The eight observation columns by name, with declared types.

    Counts and names are copied unchanged; the date text is read strictly as
    ``yyyy-MM-dd``.  ``keep`` names further columns to carry along.
    """
    return raw.select(
        F.col("x").cast("double").alias("x"),
        F.col("y").cast("double").alias("y"),
        F.col("obs_id").cast("string").alias("obs_id"),
        F.col("category").cast("string").alias("category"),
        F.col("common_name").cast("string").alias("common_name"),
        F.col("scientific_name").cast("string").alias("scientific_name"),
        F.col("observation_count").cast("string").alias("observation_count"),
        parse_observation_date("observation_date").alias("observation_date"),
        *[F.col(c) for c in keep],
    )


def tag_observations(
    raw: DataFrame,
    zones: DataFrame,
    *,
    keep: tuple[str, ...] = (),
    ordered: bool = False,
    files: int | None = None,
    **join_options,
) -> DataFrame:
    """Tagged observations: one row per (sighting row, containing zone).

    ``ordered`` lays them out for range reports (see ``along_curve``).  That
    happens before the tagging, which keeps the order, so that finding the
    ranges reads three columns and no row is tagged twice.
    """
    obs = select_observations(raw, keep=keep)
    if ordered:
        obs = along_curve(obs, files)
        join_options["spread"] = False
    tagged = tag_points(obs, zones.select("zone_id", "geometry"), **join_options)
    return tagged.select(*TAGGED_COLUMNS, *keep)


def prepare_observations(
    spark: SparkSession,
    sightings_path: str,
    zones_path: str,
    output_path: str,
    *,
    input_format: str = "parquet",
    files: int | None = None,
) -> DataFrame:
    """Job: tag raw sightings with zones and write one Parquet table.

    ``input_format`` is ``parquet`` or ``csv`` (a headered export).  The output
    is replaced as a whole, so a rerun after a stop rebuilds it completely.  Its
    files each cover a small range of place and time; ``files`` fixes their number.
    Returns the written table.
    """
    if input_format == "csv":
        from avimap.sources.csv import read_sightings_csv

        raw = read_sightings_csv(spark, sightings_path)
    else:
        raw = spark.read.parquet(sightings_path)
    zones = spark.read.parquet(zones_path)
    tag_observations(raw, zones, ordered=True, files=files).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def _fingerprint(spark: SparkSession, paths: list[str], salt: str = "") -> str | None:
    """Hash of the inputs' paths, sizes and modification times (None if unknown)."""
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        parts = []
        for p in paths:
            hp = jvm.org.apache.hadoop.fs.Path(p)
            fs = hp.getFileSystem(conf)
            qualified = fs.makeQualified(hp)
            summary = fs.getContentSummary(qualified)
            status = fs.getFileStatus(qualified)
            parts.append(
                f"{qualified.toString()}|{summary.getLength()}|{summary.getFileCount()}|"
                f"{status.getModificationTime()}"
            )
    except Exception:
        return None
    return hashlib.sha1("\n".join([salt, *parts]).encode()).hexdigest()[:16]


def _tagged_once(
    spark: SparkSession, tables_dir: str, table: str, build: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """What ``build`` makes of a folder's ``table`` and zones, written once per input.

    It is kept under the shared checkpoint folder and read back by later
    reports.  Without a shared folder it is computed in place.
    """
    from avimap.functions import counts, dates, geometry
    from avimap.operators import spatial_join

    paths = [tables.table_path(tables_dir, name) for name in (table, "zones")]
    code = code_digest(sys.modules[__name__], spatial_join, geometry, dates, counts)
    key = _fingerprint(spark, paths, code)
    try:
        out = work_path(spark, f"tagged-{table}-{key}") if key else None
    except RuntimeError:
        out = None
    # The table is written to its own staging folder and renamed into place,
    # so a stop mid-write or a concurrent builder never exposes a partial one.
    if out is None or not path_exists(spark, f"{out}/_SUCCESS"):
        tagged = build(*[spark.read.parquet(p) for p in paths])
        if out is None:
            return tagged
        staged = f"{out}-staging-{uuid.uuid4().hex[:12]}"
        tagged.write.parquet(staged)
        publish(spark, staged, out)
    return spark.read.parquet(out)


def tagged_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tagged table (plus lineage columns) of a folder's sightings and zones."""
    return _tagged_once(
        spark,
        tables_dir,
        "sightings",
        lambda raw, zones: tag_observations(raw, zones, keep=LINEAGE_COLUMNS, ordered=True),
    )


def tagged_checklists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The checklists of a folder, one row per zone that contains their location."""
    return _tagged_once(
        spark,
        tables_dir,
        "checklists",
        lambda rows, zones: tag_points(rows.select(*CHECKLIST_COLUMNS), zones.select("zone_id", "geometry")),
    )


def prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared observation table (nine columns) of a folder's tables."""
    return tagged_observations(spark, tables_dir).select(*TAGGED_COLUMNS)
