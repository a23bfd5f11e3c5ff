"""Nearest zone of unmatched points equals a brute-force search over all edges."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from avimap.operators.nearest import nearest_zone, zone_edges


def _seg(px, py, x1, y1, x2, y2):
    dx, dy = x2 - x1, y2 - y1
    ll = dx * dx + dy * dy
    t = 0.0 if ll == 0 else max(0.0, min(1.0, ((px - x1) * dx + (py - y1) * dy) / ll))
    return math.hypot(px - (x1 + t * dx), py - (y1 + t * dy))


def test_matches_brute_force(spark, small_dir):
    zones = spark.read.parquet(f"{small_dir}/zones.parquet")
    # Made-up probe points: inside the region, just outside it, and far away.
    pts = [(-118.37, 33.91), (-121.4, 33.0), (-115.5, 36.9), (0.0, 0.0), (-117.0, 32.2), (-119.99, 34.51)]
    pdf = spark.createDataFrame(pts, "x double, y double")
    got = {(r.x, r.y): (r.zone_id, r.distance) for r in nearest_zone(pdf, zones).collect()}
    edges = zone_edges(zones).select("zone_id", "x1", "y1", "x2", "y2").collect()
    for px, py in pts:
        best = min((_seg(px, py, e.x1, e.y1, e.x2, e.y2), e.zone_id) for e in edges)
        zid, dist = got[(px, py)]
        assert zid == best[1]
        assert math.isclose(dist, best[0], rel_tol=1e-12, abs_tol=1e-12)


def test_zone_edges_skip_null_geometry(spark, small_dir):
    zones = spark.read.parquet(f"{small_dir}/zones.parquet")
    nulls = zones.where(F.col("geometry").isNull()).select("zone_id").collect()
    ids = {r.zone_id for r in zone_edges(zones).select("zone_id").distinct().collect()}
    assert not ({r.zone_id for r in nulls} & ids)


def test_many_far_points_match_brute_force(spark, small_dir):
    zones = spark.read.parquet(f"{small_dir}/zones.parquet")
    # Made-up points on a wide ring around the region, and one at an extreme distance.
    pts = [(-118.5 + r * math.cos(k), 34.5 + r * math.sin(k)) for k in range(12) for r in (20.0, 3000.0)]
    pts.append((1e200, -1e200))
    found = nearest_zone(spark.createDataFrame(pts, "x double, y double"), zones).collect()
    assert len(found) == len(pts)
    got = {(r.x, r.y): r.distance for r in found}
    edges = zone_edges(zones).select("x1", "y1", "x2", "y2").collect()
    for px, py in pts[:-1]:
        assert math.isclose(got[(px, py)], min(_seg(px, py, *e) for e in edges), rel_tol=1e-9)


def test_distances_to_edges_are_compiled(spark, small_dir, monkeypatch):
    written = []
    point = spark.createDataFrame([(-121.4, 33.0)], "x double, y double")  # made up
    plain = type(point).checkpoint

    def checkpoint(df, *args):
        written.append(df._jdf.queryExecution().optimizedPlan().toString())
        return plain(df, *args)

    monkeypatch.setattr(type(point), "checkpoint", checkpoint)
    nearest_zone(point, spark.read.parquet(f"{small_dir}/zones.parquet"))
    # The square root of a distance within a function of an array would be interpreted for each edge.
    assert any("SQRT" in plan for plan in written)
    assert not any("transform(edges" in line and "SQRT" in line for plan in written for line in plan.splitlines())
