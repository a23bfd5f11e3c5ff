"""Reading the input tables of a folder (one Parquet table per name)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SIGHTING_COLUMNS = (
    "obs_id",
    "last_edited",
    "checklist_id",
    "taxon_order",
    "category",
    "common_name",
    "scientific_name",
    "observation_count",
    "breeding_code",
    "x",
    "y",
    "observation_date",
    "observer_id",
    "locality",
    "approved",
    "reviewed",
    "has_media",
    "species_comments",
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder holding ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sightings")


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "zones")


def checklists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "checklists")


def taxonomy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "taxonomy")
