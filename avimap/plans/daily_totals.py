"""Birds counted per zone, name and day, stored so that reports need no sightings.

Sums over days, zones or names add up to those over the sightings themselves, so
one pass serves every period and species.  The totals of two separate sets of
sightings add up as well: new exports are summed alone and appended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avimap.functions.counts import normalise_count
from avimap.functions.dates import parse_bound
from avimap.plans.zone_share import DEFAULT_SPECIES, species_shares

KEY = ("zone_id", "common_name", "observation_date")


def daily_totals(tagged: DataFrame) -> DataFrame:
    """zone_id, common_name, observation_date, n_rows, total_observations.

    Names are compared exactly; a null name or date is a value of its own.  A
    total is null when no count of its rows can be read.
    """
    return tagged.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(normalise_count("observation_count")).cast("bigint").alias("total_observations"),
    )


def store_daily_totals(tagged: DataFrame, path: str) -> DataFrame:
    """Job: store the totals in order of days, so that a period reads few of them."""
    totals = daily_totals(tagged).repartitionByRange("observation_date").sortWithinPartitions("observation_date", "zone_id")
    totals.write.mode("overwrite").parquet(path)
    return tagged.sparkSession.read.parquet(path)


def merged_totals(*stored: DataFrame) -> DataFrame:
    """The totals over several separate sets of sightings together."""
    every = stored[0]
    for more in stored[1:]:
        every = every.unionByName(more)
    return every.groupBy(*KEY).agg(*(F.sum(c).cast("bigint").alias(c) for c in ("n_rows", "total_observations")))


def period_totals(totals: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """common_name, num_observations between two dates, as from the sightings."""
    days = F.col("observation_date").between(F.lit(parse_bound(start)), F.lit(parse_bound(end)))
    found = totals.where(days).groupBy("common_name").agg(F.sum("total_observations").cast("bigint").alias("num_observations"))
    return found.orderBy(F.desc_nulls_last("num_observations"), F.asc_nulls_first("common_name"))


def zone_shares(totals: DataFrame, species: str = DEFAULT_SPECIES) -> DataFrame:
    """zone_id, total_observations, species_observations, ratio, as from the sightings."""
    return species_shares(totals, F.col("total_observations"), species)
