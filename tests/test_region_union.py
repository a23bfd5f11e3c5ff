"""Merged zones hold exactly the points of their zones.  All polygons are made up for the tests."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from avimap.functions.geometry import GEOMETRY_DDL
from avimap.operators.region_union import merge_zones
from avimap.operators.spatial_join import tag_points
from avimap.plans import catalog

SCHEMA = f"region_id string, zone_id string, geometry {GEOMETRY_DDL}"


def ring(*points):
    return [{"x": float(x), "y": float(y)} for x, y in (*points, points[0])]


def box(x, y, width, height):
    return ring((x, y), (x, y + height), (x + width, y + height), (x + width, y))


def area(points):
    return sum(a["x"] * b["y"] - b["x"] * a["y"] for a, b in zip(points, points[1:])) / 2


# Zones, and the parts, holes and area of their union.
SMALL = [
    ([[[box(0, 0, 1, 1)]], [[box(1, 0, 1, 1)]]], 1, 0, 2),  # a whole edge in common
    ([[[box(0, 0, 1, 3)]], [[box(1, 1, 1, 1)]]], 1, 0, 4),  # part of an edge
    ([[[box(0, 0, 2, 2)]], [[box(1, 1, 2, 2)]]], 1, 0, 7),  # overlapping
    ([[[box(0, 0, 2, 2)]], [[box(0, 0, 2, 2)]], [[box(0.5, 0.5, 1, 1)]]], 1, 0, 4),  # the same, and one within
    ([[[box(0, 0, 1, 1)]], [[box(1, 1, 1, 1)]]], 2, 0, 2),  # one point in common
    ([[[box(0, 0, 3, 3), box(1, 1, 1, 1)]]], 1, 1, 8),
    ([[[box(0, 0, 3, 3), box(1, 1, 1, 1)]], [[box(1, 1, 1, 1)]]], 1, 0, 9),  # a hole filled by another zone
    ([[[box(0, 0, 3, 3), box(1, 1, 1, 1)]], [[box(1, 1, 0.5, 1)]]], 1, 1, 8.5),  # half filled
    ([[[box(0, 0, 3, 1)]], [[box(0, 2, 3, 1)]], [[box(0, 1, 1, 1)]], [[box(2, 1, 1, 1)]]], 1, 1, 8),  # closed around one
    ([[[box(0, 0, 3, 3), ring((0, 0), (2, 1), (1, 2))]]], 1, 1, 7.5),  # a hole that touches the shell
    ([None, [[box(0, 0, 1, 1)], [box(5, 5, 1, 1)]]], 2, 0, 2),
    ([[[ring((0, 0), (2, 0), (3, 0), (1, 0), (3, 0), (3, 1), (0, 1))]]], 1, 0, 3),  # a ring that goes to and fro
]


def test_small_unions(spark):
    rows = [(str(i), f"z{k}", parts) for i, (zones, *_) in enumerate(SMALL) for k, parts in enumerate(zones)]
    merged = {int(r.region_id): r for r in merge_zones(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, (_, parts, holes, size) in enumerate(SMALL):
        found = merged[i]
        assert found.area == pytest.approx(size)
        assert (len(found.geometry), sum(len(part) - 1 for part in found.geometry)) == (parts, holes), i
        assert all(r[0] == r[-1] for part in found.geometry for r in part)
        assert all(area(part[0]) < 0 and all(area(r) > 0 for r in part[1:]) for part in found.geometry)


def test_random_overlapping_zones(spark):
    r = random.Random(8)
    rows = []
    for i in range(60):
        x, y, n = r.uniform(0, 10), r.uniform(0, 10), r.randrange(3, 12)
        star = [(x + d * math.cos(t), y + d * math.sin(t)) for t, d in ((2 * math.pi * k / n, r.uniform(0.3, 2)) for k in range(n))]
        rows.append((f"r{i % 3}", f"z{i}", [[ring(*star)]]))
        if i % 10 == 0:
            rows.append((f"r{i % 3}", f"copy{i}", [[ring(*reversed(star))]]))
    check_points(spark, spark.createDataFrame(rows, SCHEMA), [(r.uniform(-1, 11), r.uniform(-1, 11)) for _ in range(4000)])


def check_points(spark, zones, points):
    points = spark.createDataFrame(list(enumerate(points)), "id int, at struct<x:double,y:double>").select("id", "at.*")
    inside = tag_points(points, zones, out_col="zone_id").join(zones.select("zone_id", "region_id"), "zone_id")
    expected = {(r.id, r.region_id) for r in inside.select("id", "region_id").distinct().collect()}
    regions = merge_zones(zones)
    found = [(r.id, r.region_id) for r in tag_points(points, regions, zone_id="region_id", out_col="region_id").collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_regions_of_the_zone_table(spark, small_dir):
    zones = spark.read.parquet(f"{small_dir}/zones.parquet")
    r = random.Random(9)
    points = [(r.uniform(-121, -116), r.uniform(32.5, 36.5)) for _ in range(4000)]
    check_points(spark, zones.select(F.substring("zone_id", 1, 1).alias("region_id"), "zone_id", "geometry"), points)


def test_region_shares_count_border_sightings_once(spark, small_dir):
    layer = {x.region_id: x for x in catalog.region_share_layer(spark, small_dir).collect()}
    sightings = spark.read.parquet(f"{small_dir}/sightings.parquet").withColumn("row", F.monotonically_increasing_id())
    zones = spark.read.parquet(f"{small_dir}/zones.parquet")
    counts = catalog.count_normalise(spark, small_dir)
    rows = tag_points(sightings, zones)
    rows = rows.select("row", F.substring("zone_id", 1, 1).alias("region_id"), "common_name", "observation_count").distinct()
    rows = rows.join(counts, rows["observation_count"].eqNullSafe(counts["observation_count"]))
    species = F.coalesce(F.sum(F.when(F.col("common_name") == "Dusky Marsh Tovin", F.col("n"))), F.lit(0))
    expected = {x.region_id: x.ratio for x in rows.groupBy("region_id").agg((species / F.sum("n")).alias("ratio")).collect()}
    assert {region: x.ratio for region, x in layer.items()} == pytest.approx(expected)
    assert sum(x.n_zones for x in layer.values()) == zones.where("geometry IS NOT NULL").count()
