"""The prepared table's files cover small ranges, so range reports skip most of them."""

from __future__ import annotations

import datetime as dt
import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from avimap.plans.prepare import prepare_observations, tag_observations
from avimap.plans.range_report import RangeQuery


def _bounds(path: str) -> dict:
    """Smallest and largest value per column, from a file's footer."""
    footer = pq.read_metadata(path)
    out: dict = {}
    for g in range(footer.num_row_groups):
        for c in range(footer.num_columns):
            column = footer.row_group(g).column(c)
            if column.statistics is not None and column.statistics.has_min_max:
                low, high = out.get(column.path_in_schema, (column.statistics.min, column.statistics.max))
                out[column.path_in_schema] = min(low, column.statistics.min), max(high, column.statistics.max)
    return out


def test_small_ranges_touch_few_files(spark, scratch):
    # Made-up sightings all over a square zone and three years, a third of them at one place.
    n = 30_000
    place = [F.when(F.col("id") % 3 == 0, F.lit(-119.03)).otherwise(-121 + 4 * F.rand(1)).alias("x"),
             F.when(F.col("id") % 3 == 0, F.lit(35.01)).otherwise(33 + 4 * F.rand(2)).alias("y")]
    day = F.date_add(F.lit("2014-01-01"), (F.rand(3) * 1096).cast("int")).cast("string")
    texts = [F.lit("a").alias(c) for c in ("category", "common_name", "scientific_name", "observation_count")]
    raw = spark.range(n).select(F.col("id").cast("string").alias("obs_id"), *place, day.alias("observation_date"), *texts)
    raw.write.parquet(f"{scratch}/raw")
    corners = [{"x": x, "y": y} for x, y in ((-122.0, 32.0), (-122.0, 38.0), (-116.0, 38.0), (-116.0, 32.0), (-122.0, 32.0))]
    zones = spark.createDataFrame([("Z", [[corners]])], "zone_id string, geometry array<array<array<struct<x:double,y:double>>>>")
    zones.write.parquet(f"{scratch}/zones")

    table = prepare_observations(spark, f"{scratch}/raw", f"{scratch}/zones", f"{scratch}/out", files=160)
    files = [_bounds(f) for f in glob.glob(f"{scratch}/out/*.parquet")]
    assert len(files) >= 150
    rows = [pq.read_metadata(f).num_rows for f in glob.glob(f"{scratch}/out/*.parquet")]
    assert sum(rows) == n and max(rows) < 4 * n / 160

    query = RangeQuery.parse("02/21/2015", "04/21/2015", (-120.5, 33.5, -119.5, 34.5))
    asked = {"x": (query.xmin, query.xmax), "y": (query.ymin, query.ymax), "observation_date": (query.start, query.end)}
    touched = [f for f in files if all(f[c][0] <= high and f[c][1] >= low for c, (low, high) in asked.items())]
    assert 0 < len(touched) <= len(files) / 6
    assert isinstance(files[0]["observation_date"][0], dt.date)

    plain = tag_observations(spark.read.parquet(f"{scratch}/raw"), zones)
    assert table.exceptAll(plain).count() == 0
    assert table.where(query.predicate()).count() == plain.where(query.predicate()).count() > 0
