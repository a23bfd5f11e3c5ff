"""Species shares per zone: the map layers of the pipeline.

All functions take the prepared (tagged) observation table.  Every row counts,
including repeats and the extra rows of points on shared borders.  Totals are
sums of the normalised count ``n``; a group whose every ``n`` is null totals
null, as SQL ``SUM`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from avimap.functions.counts import normalise_count
from avimap.operators.region_union import merge_zones

DEFAULT_SPECIES = "Dusky Marsh Tovin"


def _n() -> F.Column:
    return normalise_count("observation_count")


def _ratio(part: str, total: str) -> F.Column:
    """part / total when total > 0, else 0.0 (also for a null total)."""
    return (
        F.when(F.col(total) > 0, F.col(part).cast("double") / F.col(total).cast("double"))
        .otherwise(F.lit(0.0))
        .alias("ratio")
    )


def zone_totals(tagged: DataFrame) -> DataFrame:
    """zone_id, total_observations: birds counted per zone."""
    return tagged.groupBy("zone_id").agg(F.sum(_n()).cast("bigint").alias("total_observations"))


def zone_species_totals(tagged: DataFrame, species: str = DEFAULT_SPECIES) -> DataFrame:
    """zone_id, species_observations: birds of one species per zone.

    The species is a bound literal compared exactly (case, spaces, accents and
    apostrophes all count), so any name works.
    """
    return (
        tagged.where(F.col("common_name") == F.lit(species))
        .groupBy("zone_id")
        .agg(F.sum(_n()).cast("bigint").alias("species_observations"))
    )


def zone_species_share(tagged: DataFrame, species: str = DEFAULT_SPECIES) -> DataFrame:
    """zone_id, total_observations, species_observations, ratio.

    One conditional aggregate replaces the two aggregates and left join of a
    naive plan: zones with sightings but not the species get 0 and ratio 0.0.
    """
    return species_shares(tagged, _n(), species)


def species_shares(rows: DataFrame, n: F.Column, species: str) -> DataFrame:
    """``zone_species_share`` of rows that each stand for ``n`` birds."""
    return (
        rows.groupBy("zone_id")
        .agg(
            F.sum(n).cast("bigint").alias("total_observations"),
            F.sum(F.when(F.col("common_name") == F.lit(species), n)).cast("bigint").alias("_part"),
        )
        .select(
            "zone_id",
            "total_observations",
            F.coalesce(F.col("_part"), F.lit(0).cast("bigint")).alias("species_observations"),
        )
        .select("*", _ratio("species_observations", "total_observations"))
    )


def zone_species_share_layer(
    tagged: DataFrame, zones: DataFrame, species: str = DEFAULT_SPECIES
) -> DataFrame:
    """zone_id, geometry, ratio: the share layer with each zone's polygon.

    The per-zone shares (one row per zone) are joined to the fixed-size zone
    table; Spark picks a broadcast join from the tables' measured sizes.
    """
    shares = zone_species_share(tagged, species).select("zone_id", "ratio")
    return zones.select("zone_id", "geometry").join(shares, "zone_id", "inner")


def region_share_layer(
    tagged: DataFrame, zones: DataFrame, species: str = DEFAULT_SPECIES, prefix_length: int = 1
) -> DataFrame:
    """region_id, n_zones, geometry, area, ratio: the share layer for merged zones.

    Zones whose ids start with the same ``prefix_length`` characters form a
    region with one outline.  Sightings on a border between zones of a region
    count once in it.  Regions without sightings are left out.
    """
    region = F.substring("zone_id", 1, prefix_length).alias("region_id")
    members = zones.where("geometry IS NOT NULL").select(region, "zone_id", "geometry")
    n = _n()
    counts = [F.sum(n).alias("total"), F.sum(F.when(F.col("common_name") == F.lit(species), n)).alias("part")]
    # Sightings at one place are in the same zones, so any zone of a region has the place's counts.
    shares = (
        tagged.groupBy("zone_id", "x", "y")
        .agg(*counts)
        .groupBy(region, "x", "y")
        .agg(F.max("total").alias("total"), F.max("part").alias("part"))
        .groupBy("region_id")
        .agg(F.sum("total").alias("total"), F.coalesce(F.sum("part"), F.lit(0)).alias("part"))
        .select("region_id", _ratio("part", "total"))
    )
    sizes = members.groupBy("region_id").agg(F.count(F.lit(1)).alias("n_zones"))
    return (
        merge_zones(members)
        .join(sizes, "region_id")
        .join(shares, "region_id")
        .select("region_id", "n_zones", "geometry", "area", "ratio")
    )


def all_species_zone_shares(tagged: DataFrame) -> DataFrame:
    """zone_id, common_name, species_observations, total_observations, ratio.

    Partial aggregation collapses the rows per (zone, name) before the only
    shuffle of raw rows; the zone totals are then a window over that small
    result, so a hot zone or species never lands whole on one task.
    """
    per_name = tagged.groupBy("zone_id", "common_name").agg(
        F.sum(_n()).cast("bigint").alias("_part")
    )
    w = Window.partitionBy("zone_id")
    return per_name.select(
        "zone_id",
        "common_name",
        F.coalesce(F.col("_part"), F.lit(0).cast("bigint")).alias("species_observations"),
        F.sum("_part").over(w).cast("bigint").alias("total_observations"),
    ).select("*", _ratio("species_observations", "total_observations"))


def zone_monthly_share(tagged: DataFrame, species: str = DEFAULT_SPECIES) -> DataFrame:
    """zone_id, month, total, part, ratio: the share layer as a monthly series."""
    n = _n()
    return (
        tagged.where(F.col("observation_date").isNotNull())
        .groupBy("zone_id", F.trunc("observation_date", "month").alias("month"))
        .agg(
            F.sum(n).cast("bigint").alias("total"),
            F.sum(F.when(F.col("common_name") == F.lit(species), n)).cast("bigint").alias("_part"),
        )
        .select(
            "zone_id",
            "month",
            "total",
            F.coalesce(F.col("_part"), F.lit(0).cast("bigint")).alias("part"),
        )
        .select("*", _ratio("part", "total"))
    )


def category_totals_per_zone(tagged: DataFrame) -> DataFrame:
    """zone_id, category, n_rows, total_observations."""
    return tagged.groupBy("zone_id", "category").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(_n()).cast("bigint").alias("total_observations"),
    )


def zone_species_richness(tagged: DataFrame) -> DataFrame:
    """zone_id, n_names, n_species: distinct names, and those of category species."""
    return tagged.groupBy("zone_id").agg(
        F.countDistinct("common_name").alias("n_names"),
        F.countDistinct(
            F.when(F.col("category") == F.lit("species"), F.col("common_name"))
        ).alias("n_species"),
    )


def approx_zone_species_richness(tagged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """zone_id, n_names_est: HyperLogLog++ estimate of distinct names per zone.

    Each task keeps a fixed-size sketch per zone instead of the name sets, so
    the cost does not grow with the number of distinct names.
    """
    return tagged.groupBy("zone_id").agg(
        F.approx_count_distinct("common_name", rsd).cast("bigint").alias("n_names_est")
    )


def top_species_per_zone(tagged: DataFrame, k: int = 5) -> DataFrame:
    """zone_id, rank, common_name, total: the k names with most birds per zone.

    Ranking runs over the (zone, name) totals, never the raw rows; ties go to
    the smaller name by code point.
    """
    totals = (
        tagged.where(F.col("common_name").isNotNull())
        .groupBy("zone_id", "common_name")
        .agg(F.sum(_n()).cast("bigint").alias("total"))
    )
    w = Window.partitionBy("zone_id").orderBy(F.desc_nulls_last("total"), F.asc("common_name"))
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("zone_id", F.col("rank").cast("int"), "common_name", "total")
    )


def zone_share_clusters(layer: DataFrame) -> DataFrame:
    """zone_id, ratio, n_neighbours, z: where neighbouring zones have high or low shares.

    ``layer`` is a share layer.  Zones that have a vertex in common are
    neighbours.  z is the Getis-Ord Gi* statistic with equal weights: how far the
    mean share of a zone and its neighbours lies from that of all zones, in
    standard deviations.  It is null when all shares are equal or a zone
    neighbours all others.
    """
    points = (
        layer.select("zone_id", F.explode(F.flatten(F.flatten("geometry"))).alias("at"))
        .select("zone_id", (F.col("at.x") + 0.0).alias("x"), (F.col("at.y") + 0.0).alias("y"))
        .distinct()
    )
    # Few zones meet in a point, so this join makes few rows per vertex.
    near = points.join(points.withColumnRenamed("zone_id", "near"), ["x", "y"]).where("zone_id <> near")
    shares = layer.select(F.col("zone_id").alias("near"), F.col("ratio").alias("_near_ratio"))
    around = (
        near.select("zone_id", "near")
        .distinct()
        .join(shares, "near")
        .groupBy("zone_id")
        .agg(F.count(F.lit(1)).alias("n_neighbours"), F.sum("_near_ratio").alias("_sum"))
    )
    overall = layer.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("ratio").alias("mean"),
        F.stddev_pop("ratio").alias("deviation"),
        (F.min("ratio") < F.max("ratio")).alias("varied"),
    )
    k, n = F.col("n_neighbours") + 1, F.col("n")
    total = F.col("ratio") + F.coalesce("_sum", F.lit(0.0))
    z = (total - k * F.col("mean")) / (F.col("deviation") * F.sqrt((n * k - k * k) / (n - 1)))
    return (
        layer.select("zone_id", "ratio")
        .join(around, "zone_id", "left")
        .withColumn("n_neighbours", F.coalesce("n_neighbours", F.lit(0)).cast("bigint"))
        .join(F.broadcast(overall))  # one row
        .select("zone_id", "ratio", "n_neighbours", F.when(F.col("varied") & (k < n), z).alias("z"))
    )
