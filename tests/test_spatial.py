"""Point-in-polygon join: exact containment, cell-size and direction independence."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from fixture_data import sightings_df, zones_df

from avimap.functions.geometry import exact_contains
from avimap.operators.spatial_join import build_cell_index, tag_points, zone_rings


def _pairs(df):
    return sorted((r.obs_id, r.zone_id) for r in df.collect())


@pytest.mark.parametrize("cell", [1.0, 0.25, 1 / 64])
def test_cell_size_does_not_matter(spark, cell):
    pts = sightings_df(spark).select("obs_id", "x", "y")
    base = _pairs(tag_points(pts, zones_df(spark)))
    assert _pairs(tag_points(pts, zones_df(spark), cell_size=cell)) == base


def test_ring_direction_does_not_matter(spark):
    pts = sightings_df(spark).select("obs_id", "x", "y")
    assert _pairs(tag_points(pts, zones_df(spark, reverse=True))) == _pairs(tag_points(pts, zones_df(spark)))


def test_partitioning_does_not_matter(spark):
    pts = sightings_df(spark).select("obs_id", "x", "y")
    assert _pairs(tag_points(pts.repartition(5), zones_df(spark))) == _pairs(tag_points(pts.coalesce(1), zones_df(spark)))


def _brute(points, zones):
    out = []
    for oid, x, y in points:
        for zid, parts in zones.items():
            rings = []
            for pi, part in enumerate(parts):
                for ri, ring in enumerate(part):
                    edges = [
                        {"x1": ring[i][0], "y1": ring[i][1], "x2": ring[i + 1][0], "y2": ring[i + 1][1]}
                        for i in range(len(ring) - 1)
                    ]
                    rings.append({"part": pi, "shell": ri == 0, "edges": edges})
            if exact_contains(x, y, rings):
                out.append((oid, zid))
    return sorted(out)


def test_random_points_match_exact_brute_force(spark):
    # Made-up slanted polygons with a hole, and points on a grid that hits
    # vertices and edges exactly, plus random points.
    rnd = random.Random(7)
    zones = {
        "A": [[[(0, 0), (3, 1), (4, 4), (1, 3), (0, 0)], [(1.5, 1.5), (2.5, 1.75), (2, 2.5), (1.5, 1.5)]]],
        "B": [[[(3, 1), (6, 0), (6, 5), (4, 4), (3, 1)]]],
        "C": [[[(2, 2.5), (2.5, 1.75), (1.5, 1.5), (2, 2.5)]]],
    }
    points = [(f"p{i}", i / 4, j / 4) for i in range(0, 26) for j in range(0, 22)]
    points += [(f"r{i}", rnd.uniform(-0.5, 6.5), rnd.uniform(-0.5, 5.5)) for i in range(400)]
    points += [(f"m{i}", (a[0] + b[0]) / 2, (a[1] + b[1]) / 2) for i, (a, b) in enumerate(
        [((0, 0), (3, 1)), ((3, 1), (4, 4)), ((4, 4), (1, 3)), ((6, 5), (4, 4)), ((2.5, 1.75), (2, 2.5))])]
    pdf = spark.createDataFrame(points, "obs_id string, x double, y double")
    zdf = spark.createDataFrame(
        [(z, [[[{"x": float(x), "y": float(y)} for x, y in r] for r in p] for p in parts]) for z, parts in zones.items()],
        "zone_id string, geometry array<array<array<struct<x:double,y:double>>>>",
    )
    want = _brute(points, zones)
    for cell in (2.0, 0.5, 0.125):
        assert _pairs(tag_points(pdf, zdf, cell_size=cell)) == want


def test_cells_keep_only_their_own_edges(spark):
    # A made-up square with a square hole, in cells a fifth of its width.
    def square(a, b):
        return [{"x": x, "y": y} for x, y in ((a, a), (a, b), (b, b), (b, a), (a, a))]

    zdf = spark.createDataFrame(
        [("Z", [[square(0.5, 4.5), square(2.25, 2.75)]])],
        "zone_id string, geometry array<array<array<struct<x:double,y:double>>>>",
    )
    cells = {(r._cx, r._cy): r.cell_rings for r in build_cell_index(zone_rings(zdf), 1.0).collect()}
    assert len(cells) == 25
    inside = cells[1, 2]
    assert [(r.shell, r.odd, r.edges) for r in inside] == [(True, True, [])]
    assert all(len(r.edges) <= 5 for rings in cells.values() for r in rings)


def test_cells_that_a_zone_fills_need_no_test_of_edges(spark):
    # A made-up square with a square hole that is three cells wide.
    def square(a, b):
        return [{"x": x, "y": y} for x, y in ((a, a), (a, b), (b, b), (b, a), (a, a))]

    zdf = spark.createDataFrame(
        [("Z", [[square(0.5, 8.5), square(2.5, 6.5)]])],
        "zone_id string, geometry array<array<array<struct<x:double,y:double>>>>",
    )
    filled = {(r._cx, r._cy): r._filled for r in build_cell_index(zone_rings(zdf), 1.0).collect()}
    hole = {(x, y) for x in range(3, 6) for y in range(3, 6)}
    assert set(filled) == {(x, y) for x in range(9) for y in range(9)} - hole
    assert {cell for cell, whole in filled.items() if whole} == {
        (x, y) for x in range(1, 8) for y in range(1, 8) if x in (1, 7) or y in (1, 7)
    }


def test_winding_rings_match_exact_brute_force(spark):
    # Made-up rings with many turns within a cell's row, corners on cell sides included.
    rnd = random.Random(3)
    zones = {}
    for z in range(12):
        ring = [(rnd.randrange(0, 33) / 8, rnd.randrange(0, 33) / 8) for _ in range(rnd.randrange(3, 14))]
        zones[f"Z{z}"] = [[ring + ring[:1]]]
    points = [(f"g{i}-{j}", i / 8, j / 8) for i in range(34) for j in range(34)]
    points += [(f"r{i}", rnd.uniform(0, 4), rnd.uniform(0, 4)) for i in range(300)]
    pdf = spark.createDataFrame(points, "obs_id string, x double, y double")
    zdf = spark.createDataFrame(
        [(z, [[[{"x": x, "y": y} for x, y in r] for r in p] for p in parts]) for z, parts in zones.items()],
        "zone_id string, geometry array<array<array<struct<x:double,y:double>>>>",
    )
    want = _brute(points, zones)
    for cell in (1.0, 0.25):
        assert _pairs(tag_points(pdf, zdf, cell_size=cell)) == want


def test_null_geometry_and_nan_points_match_nothing(spark):
    zdf = spark.createDataFrame(
        [("Z1", None), ("Z2", [[[{"x": 0.0, "y": 0.0}, {"x": 1.0, "y": 0.0}, {"x": 1.0, "y": 1.0}, {"x": 0.0, "y": 0.0}]]])],
        "zone_id string, geometry array<array<array<struct<x:double,y:double>>>>",
    )
    pdf = spark.createDataFrame(
        [("a", float("nan"), 0.5), ("b", None, 0.5), ("c", 0.9, 0.1), ("d", float("inf"), 0.0)],
        "obs_id string, x double, y double",
    )
    assert _pairs(tag_points(pdf, zdf)) == [("c", "Z2")]


def test_plan_has_no_nested_loop(spark):
    pts = sightings_df(spark).select("obs_id", "x", "y")
    plan = tag_points(pts, zones_df(spark))._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_zone_rings_drop_null_geometry(spark):
    zdf = spark.createDataFrame([("Z1", None)], "zone_id string, geometry array<array<array<struct<x:double,y:double>>>>")
    assert zone_rings(zdf).count() == 0


def test_exact_fallback_decides_near_edge_points():
    # A point off a slanted edge by far less than double rounding of the
    # cross product; exact rationals still decide it.
    x = 0.1 + 0.2
    ring = [{"part": 0, "shell": True, "edges": [
        {"x1": 0.0, "y1": 0.0, "x2": 1.0, "y2": 1.0},
        {"x1": 1.0, "y1": 1.0, "x2": 1.0, "y2": 0.0},
        {"x1": 1.0, "y1": 0.0, "x2": 0.0, "y2": 0.0}]}]
    on_line = Fraction(x) == Fraction(0.3)
    assert exact_contains(x, 0.3, ring) == (Fraction(x) >= Fraction(0.3) or on_line)


def test_points_within_rounding_of_slanted_edges(spark):
    # Made-up zones with slanted shared edges; points interpolated along the
    # edges land within rounding distance of them, where only exact
    # arithmetic decides the side.
    rnd = random.Random(11)
    zones = {
        "L": [[[(-120.3, 33.1), (-119.7, 33.45), (-119.9, 34.05), (-120.6, 33.8), (-120.3, 33.1)]]],
        "R": [[[(-119.7, 33.45), (-119.1, 33.2), (-119.2, 34.2), (-119.9, 34.05), (-119.7, 33.45)]]],
    }
    edges = [((-119.7, 33.45), (-119.9, 34.05)), ((-120.3, 33.1), (-119.7, 33.45)), ((-119.1, 33.2), (-119.2, 34.2))]
    points = []
    for i in range(600):
        (x1, y1), (x2, y2) = edges[i % len(edges)]
        t = rnd.random()
        points.append((f"n{i}", x1 + t * (x2 - x1), y1 + t * (y2 - y1)))
    pdf = spark.createDataFrame(points, "obs_id string, x double, y double")
    zdf = spark.createDataFrame(
        [(z, [[[{"x": float(x), "y": float(y)} for x, y in r] for r in p] for p in parts]) for z, parts in zones.items()],
        "zone_id string, geometry array<array<array<struct<x:double,y:double>>>>",
    )
    assert _pairs(tag_points(pdf, zdf)) == _brute(points, zones)
