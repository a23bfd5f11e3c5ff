"""Zone-level reports: geometry checks, coverage, density and unmatched points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avimap.functions.counts import normalise_count
from avimap.functions.geometry import ring_signed_area_sql
from avimap.operators.spatial_join import finite


def zone_geometry_profile(zones: DataFrame) -> DataFrame:
    """Parts, holes, vertices, bounds, area and ring validity per zone.

    All measures are built-in higher-order functions over the nested
    geometry; a null geometry gives nulls.  Area is the shell's absolute
    shoelace area minus its holes', summed over parts, in square degrees.
    Valid rings have four or more vertices, are closed, and run clockwise
    (shells) or anticlockwise (holes).
    """
    g = "geometry"
    verts = f"flatten(flatten({g}))"
    area = (
        f"aggregate({g}, CAST(0.0 AS DOUBLE), (acc, p) -> acc + "
        f"aggregate(transform(p, (r, ri) -> IF(ri = 0, 1.0, -1.0) * abs({ring_signed_area_sql('r')})), "
        "CAST(0.0 AS DOUBLE), (a, v) -> a + v))"
    )
    valid = (
        f"forall({g}, p -> forall(transform(p, (r, ri) -> named_struct('r', r, 'ri', ri)), q -> "
        "size(q.r) >= 4 AND q.r[0].x = q.r[size(q.r) - 1].x AND q.r[0].y = q.r[size(q.r) - 1].y "
        f"AND IF(q.ri = 0, {ring_signed_area_sql('q.r')} < 0, {ring_signed_area_sql('q.r')} > 0)))"
    )
    return zones.select(
        "zone_id",
        F.size(g).cast("int").alias("n_parts"),
        F.expr(f"aggregate({g}, 0, (acc, p) -> acc + size(p) - 1)").cast("int").alias("n_holes"),
        F.expr(f"size({verts})").cast("int").alias("n_vertices"),
        F.expr(f"array_min(transform({verts}, v -> v.x))").alias("xmin"),
        F.expr(f"array_min(transform({verts}, v -> v.y))").alias("ymin"),
        F.expr(f"array_max(transform({verts}, v -> v.x))").alias("xmax"),
        F.expr(f"array_max(transform({verts}, v -> v.y))").alias("ymax"),
        F.expr(area).alias("area"),
        F.expr(valid).alias("rings_valid"),
    ).select(
        "zone_id",
        *[
            F.when(F.col("n_parts") >= 0, F.col(c)).alias(c)
            for c in (
                "n_parts",
                "n_holes",
                "n_vertices",
                "xmin",
                "ymin",
                "xmax",
                "ymax",
                "area",
                "rings_valid",
            )
        ],
    )


def zone_sighting_density(tagged: DataFrame, zones: DataFrame) -> DataFrame:
    """zone_id, area, n_rows, total_observations, density for zones with geometry."""
    prof = zone_geometry_profile(zones.where(F.col("geometry").isNotNull())).select(
        "zone_id", "area"
    )
    per_zone = tagged.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(normalise_count("observation_count")).cast("bigint").alias("total_observations"),
    )
    return prof.join(per_zone, "zone_id", "left").select(
        "zone_id",
        "area",
        F.coalesce("_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        "total_observations",
        (F.col("total_observations").cast("double") / F.col("area")).alias("density"),
    )


def zones_without_sightings(tagged: DataFrame, zones: DataFrame) -> DataFrame:
    """zone_id, has_geometry of zones with no tagged row."""
    used = tagged.select("zone_id").distinct()
    return zones.join(used, "zone_id", "left_anti").select(
        "zone_id", F.col("geometry").isNotNull().alias("has_geometry")
    )


def unmatched_sightings(sightings: DataFrame, tagged: DataFrame) -> DataFrame:
    """obs_id, last_edited, x, y, reason for sighting rows in no zone.

    Rows sharing (obs_id, last_edited) are copies, so an anti join on that key
    against the tagged table keeps every unmatched row, repeats included.
    """
    keys = tagged.select("obs_id", "last_edited").distinct()
    reason = F.when(
        F.col("x").isNull() | F.col("y").isNull() | F.isnan("x") | F.isnan("y"),
        F.lit("no_coordinates"),
    ).otherwise(F.lit("outside_all_zones"))
    return sightings.join(keys, ["obs_id", "last_edited"], "left_anti").select(
        "obs_id", "last_edited", "x", "y", reason.alias("reason")
    )


def multi_zone_sightings(tagged: DataFrame) -> DataFrame:
    """obs_id, last_edited, x, y, n_zones, zone_ids for points in two or more zones."""
    return (
        tagged.groupBy("obs_id", "last_edited")
        .agg(
            F.first("x").alias("x"),
            F.first("y").alias("y"),
            F.array_sort(F.collect_set("zone_id")).alias("zone_ids"),
        )
        .select(
            "obs_id",
            "last_edited",
            "x",
            "y",
            F.size("zone_ids").cast("int").alias("n_zones"),
            "zone_ids",
        )
        .where(F.col("n_zones") >= 2)
    )


def grid_cell_heatmap(sightings: DataFrame, cells_per_degree: int = 16) -> DataFrame:
    """cell_x, cell_y, n_rows, total_observations, n_species on a square grid."""
    k = float(cells_per_degree)
    return (
        sightings.where(finite(F.col("x")) & finite(F.col("y")))
        .groupBy(
            F.floor(F.col("x") * k).cast("bigint").alias("cell_x"),
            F.floor(F.col("y") * k).cast("bigint").alias("cell_y"),
        )
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(normalise_count("observation_count")).cast("bigint").alias("total_observations"),
            F.countDistinct("common_name").alias("n_species"),
        )
    )


def approx_grid_distinct_observers(
    sightings: DataFrame, cells_per_degree: int = 16, rsd: float = 0.01
) -> DataFrame:
    """cell_x, cell_y, n_observers_est: HyperLogLog++ distinct observers per cell."""
    k = float(cells_per_degree)
    return (
        sightings.where(finite(F.col("x")) & finite(F.col("y")))
        .groupBy(
            F.floor(F.col("x") * k).cast("bigint").alias("cell_x"),
            F.floor(F.col("y") * k).cast("bigint").alias("cell_y"),
        )
        .agg(F.approx_count_distinct("observer_id", rsd).cast("bigint").alias("n_observers_est"))
    )
