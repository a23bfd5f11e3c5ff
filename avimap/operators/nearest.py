"""Nearest zone of points that lie in no zone, by a multi-level grid search.

The bounding boxes of the zones' parts are indexed in square cells at
power-of-two sizes.  A point is looked up in the 3 x 3 block of cells around it
at its current level: every part closer than one cell size touches that block,
so when the best distance found is at most the cell size it is exact.  Points
not settled move to the next, twice coarser level, until none is left.

Of the parts found, only those whose box may be the closest are compared edge
by edge: a part is at least as far as its box, and at most as far as the
farthest corner of it.  So a point far outside the region meets many boxes, but
few edges.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from avimap.functions.geometry import ring_edges_sql

_SEG_DIST = (
    "CASE WHEN (e.x2 - e.x1) * (e.x2 - e.x1) + (e.y2 - e.y1) * (e.y2 - e.y1) = 0 "
    "THEN sqrt((px - e.x1) * (px - e.x1) + (py - e.y1) * (py - e.y1)) "
    "ELSE sqrt(pow(px - (e.x1 + greatest(0.0, least(1.0, ((px - e.x1) * (e.x2 - e.x1) + (py - e.y1) * (e.y2 - e.y1)) "
    "/ ((e.x2 - e.x1) * (e.x2 - e.x1) + (e.y2 - e.y1) * (e.y2 - e.y1)))) * (e.x2 - e.x1)), 2) + "
    "pow(py - (e.y1 + greatest(0.0, least(1.0, ((px - e.x1) * (e.x2 - e.x1) + (py - e.y1) * (e.y2 - e.y1)) "
    "/ ((e.x2 - e.x1) * (e.x2 - e.x1) + (e.y2 - e.y1) * (e.y2 - e.y1)))) * (e.y2 - e.y1)), 2)) END"
)


def zone_edges(zones: DataFrame) -> DataFrame:
    """zone_id, x1, y1, x2, y2 for every edge of every ring (null geometry skipped)."""
    rings = zones.where(F.col("geometry").isNotNull()).select(
        "zone_id", F.explode(F.flatten("geometry")).alias("r")
    )
    return rings.where(F.size("r") > 0).select(
        "zone_id", F.explode(F.expr(ring_edges_sql("r"))).alias("e")
    ).select("zone_id", "e.x1", "e.y1", "e.x2", "e.y2")


def _parts(zones: DataFrame) -> DataFrame:
    """zone_id, part, its edges and its bounding box, for every part with edges."""
    parts = zones.where(F.col("geometry").isNotNull()).select(
        "zone_id", F.posexplode("geometry").alias("part", "rings")
    )
    edges = F.expr(f"flatten(transform(filter(rings, r -> size(r) > 0), r -> {ring_edges_sql('r')}))")
    parts = parts.select("zone_id", "part", edges.alias("edges")).where(F.size("edges") > 0)
    sides = {
        "bx0": "array_min(transform(edges, e -> e.x1))",
        "bx1": "array_max(transform(edges, e -> e.x1))",
        "by0": "array_min(transform(edges, e -> e.y1))",
        "by1": "array_max(transform(edges, e -> e.y1))",
    }
    return parts.select("*", *(F.expr(rule).alias(side) for side, rule in sides.items()))


def _box_cells(parts: DataFrame, levels: list[int], base: float) -> DataFrame:
    """(_level, _cx, _cy, zone_id, part, box): every part in each cell its box touches."""
    size = F.lit(base) * F.pow(F.lit(2.0), F.col("_level"))

    def span(low: str, high: str) -> Column:
        return F.explode(F.sequence(F.floor(F.col(low) / size), F.floor(F.col(high) / size)))

    box = ["zone_id", "part", "bx0", "bx1", "by0", "by1"]
    every = parts.select(*box, F.explode(F.array(*map(F.lit, levels))).alias("_level"))
    return every.select("*", span("bx0", "bx1").alias("_cx")).select("*", span("by0", "by1").alias("_cy"))


def nearest_zone(
    points: DataFrame,
    zones: DataFrame,
    *,
    base_cell: float = 1.0 / 16,
    max_broadcast_probes: int = 2_000_000,
) -> DataFrame:
    """x, y, zone_id, distance: the zone whose boundary is closest to each point.

    ``points`` holds distinct finite ``x, y``.  Distance is planar, in the
    coordinates' units, to the closest segment of any ring; ties go to the
    smallest zone_id.

    Every point starts at the level whose cell size first reaches its
    distance to the bounding box of all zones (a lower bound of its answer),
    so a point far outside the region needs no fine levels.  Rounds checkpoint
    to the shared folder to keep lineage short.
    """
    from pyspark import StorageLevel

    keep = StorageLevel.MEMORY_AND_DISK
    parts = _parts(zones).persist(keep)
    ext = parts.agg(F.min("bx0"), F.max("bx1"), F.min("by0"), F.max("by1")).first()
    if ext is None or ext[0] is None:
        parts.unpersist()
        return points.sparkSession.createDataFrame([], "x double, y double, zone_id string, distance double")
    x0, x1, y0, y1 = ext
    gap = F.hypot(
        F.greatest(F.lit(x0) - F.col("x"), F.lit(0.0), F.col("x") - F.lit(x1)),
        F.greatest(F.lit(y0) - F.col("y"), F.lit(0.0), F.col("y") - F.lit(y1)),
    )
    start = F.greatest(F.lit(0), F.ceil(F.log2(gap / F.lit(base_cell))).cast("int"))
    # A block of cells of this size around a point holds every zone.
    reach = gap + F.lit(math.hypot(x1 - x0, y1 - y0))
    pending = points.select("x", "y", reach.alias("_reach"), F.coalesce(start, F.lit(0)).alias("_level"))
    pending = pending.checkpoint()
    size = F.lit(base_cell) * F.pow(F.lit(2.0), F.col("_level"))
    nearest_corner = F.hypot(
        F.greatest(F.col("bx0") - F.col("x"), F.lit(0.0), F.col("x") - F.col("bx1")),
        F.greatest(F.col("by0") - F.col("y"), F.lit(0.0), F.col("y") - F.col("by1")),
    )
    farthest_corner = F.hypot(
        F.greatest(F.abs(F.col("x") - F.col("bx0")), F.abs(F.col("x") - F.col("bx1"))),
        F.greatest(F.abs(F.col("y") - F.col("by0")), F.abs(F.col("y") - F.col("by1"))),
    )
    distance = F.expr(_SEG_DIST.replace("px", "x").replace("py", "y"))
    settled = None
    while level_counts := pending.groupBy("_level").count().collect():
        n_pending = sum(r[1] for r in level_counts)
        cells = _box_cells(parts, sorted(r[0] for r in level_counts), base_cell)
        around = F.sequence(F.lit(-1), F.lit(1))
        probes = (
            pending.select("x", "y", "_level", F.explode(around).alias("dx"))
            .select("*", F.explode(around).alias("dy"))
            .select(
                "x",
                "y",
                "_level",
                (F.floor(F.col("x") / size) + F.col("dx")).alias("_cx"),
                (F.floor(F.col("y") / size) + F.col("dy")).alias("_cy"),
            )
        )
        # Few pending points: broadcast their probes (counted above, nine per
        # point) and stream the boxes past them without a shuffle.
        if 9 * n_pending <= max_broadcast_probes:
            probes = F.broadcast(probes)
        found = (
            probes.join(cells, ["_level", "_cx", "_cy"])
            .select("x", "y", farthest_corner.alias("most"), F.struct(nearest_corner.alias("least"), "zone_id", "part").alias("p"))
            .groupBy("x", "y")
            .agg(F.min("most").alias("most"), F.collect_set("p").alias("near"))
        )
        # The margin covers rounding in the two bounds.
        may_win = F.filter("near", lambda p: p["least"] <= F.col("most") * (1 + 1e-9))
        best = (
            found.select("x", "y", F.explode(may_win).alias("p"))
            .select("x", "y", "p.zone_id", "p.part")
            .join(parts.select("zone_id", "part", "edges"), ["zone_id", "part"])
            # A row per edge: Spark compiles the distance then, but not inside a function of an array.
            .select("x", "y", "zone_id", F.explode("edges").alias("e"))
            .groupBy("x", "y", "zone_id")
            .agg(F.min(distance).alias("d"))
            .groupBy("x", "y")
            .agg(F.min(F.struct("d", "zone_id")).alias("b"))
            .select("x", "y", F.col("b.zone_id").alias("zone_id"), F.col("b.d").alias("distance"))
        )
        done = (F.col("distance") <= size) | (size >= F.col("_reach"))
        judged = pending.join(best, ["x", "y"], "left").withColumn("_done", F.coalesce(done, F.lit(False)))
        judged = judged.checkpoint()
        part = judged.where("_done").select("x", "y", "zone_id", "distance")
        settled = part if settled is None else settled.unionByName(part)
        pending = judged.where(~F.col("_done")).select("x", "y", "_reach", (F.col("_level") + 1).alias("_level"))
    parts.unpersist()
    if settled is None:
        return points.sparkSession.createDataFrame([], "x double, y double, zone_id string, distance double")
    return settled
