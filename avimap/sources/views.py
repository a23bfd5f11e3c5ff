"""Tables as named session views, and reports written in SQL over them.

Analysts often prefer SQL; the views expose the prepared table and the input
tables under stable names, and parameters are bound (never pasted into the
text), so names with apostrophes and dates need no quoting.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from avimap.functions.dates import parse_bound

# Period totals in SQL: the same result as species.species_totals_in_period.
SPECIES_TOTALS_IN_PERIOD_SQL = """
SELECT common_name,
       CAST(SUM(avimap_count(observation_count)) AS BIGINT) AS num_observations
FROM observations
WHERE observation_date BETWEEN :start AND :end
GROUP BY common_name
ORDER BY num_observations DESC NULLS LAST, common_name ASC NULLS FIRST
"""

# One species' share per zone in SQL: the same result as zone_share.zone_species_share.
ZONE_SPECIES_SHARE_SQL = """
SELECT zone_id, total_observations, species_observations,
       CASE WHEN total_observations > 0
            THEN CAST(species_observations AS DOUBLE) / total_observations ELSE 0.0 END AS ratio
FROM (
  SELECT zone_id,
         CAST(SUM(avimap_count(observation_count)) AS BIGINT) AS total_observations,
         CAST(COALESCE(SUM(CASE WHEN common_name = :species
                                THEN avimap_count(observation_count) END), 0) AS BIGINT)
           AS species_observations
  FROM observations
  GROUP BY zone_id)
"""


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Register each frame as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def register_count_function(spark: SparkSession) -> None:
    """Define ``avimap_count(text)`` as a SQL function with the count rules.

    It is a SQL macro-like temporary function built from built-in
    expressions (no Python runs per row).
    """
    spark.sql(
        r"""
CREATE OR REPLACE TEMPORARY FUNCTION avimap_count(c STRING) RETURNS INT RETURN
  CASE WHEN c IS NULL THEN 0
       WHEN c = 'X' THEN 1
       WHEN regexp_extract(trim(c), '^([+-]?[0-9]+)([.][0-9]*)?\\z', 1) <> ''
         THEN try_cast(regexp_extract(trim(c), '^([+-]?[0-9]+)([.][0-9]*)?\\z', 1) AS INT)
       WHEN trim(c) RLIKE '^[+-]?[.][0-9]+\\z' THEN 0
       ELSE CAST(NULL AS INT) END
"""
    )


def species_totals_in_period_sql(
    spark: SparkSession,
    observations: DataFrame,
    start: str | _dt.date = "02/21/2015",
    end: str | _dt.date = "05/22/2015",
) -> DataFrame:
    """Period totals through the ``observations`` view with bound date parameters."""
    register_views(spark, {"observations": observations})
    register_count_function(spark)
    return spark.sql(
        SPECIES_TOTALS_IN_PERIOD_SQL, args={"start": parse_bound(start), "end": parse_bound(end)}
    )


def zone_species_share_sql(spark: SparkSession, observations: DataFrame, species: str) -> DataFrame:
    """One species' share per zone through the ``observations`` view (bound name)."""
    register_views(spark, {"observations": observations})
    register_count_function(spark)
    return spark.sql(ZONE_SPECIES_SHARE_SQL, args={"species": species})
