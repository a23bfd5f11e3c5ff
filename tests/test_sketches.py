"""Sketch-based reports stay within their error bounds of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from avimap.plans import catalog
from avimap.sources import tables


def test_heavy_hitters_bounds(spark, odd_dir):
    s = tables.sightings(spark, odd_dir).where(F.col("common_name").isNotNull())
    exact = {r[0]: r[1] for r in s.groupBy("common_name").count().collect()}
    n = sum(exact.values())
    t = sorted(exact.values(), reverse=True)[19]
    got = {r.common_name: r.est_rows for r in catalog.approx_heavy_hitter_species(spark, odd_dir).collect()}
    assert len(got) == min(20, len(exact))
    for name, est in got.items():
        assert abs(est - exact[name]) <= 0.001 * n
        assert exact[name] >= t - 0.002 * n
    for name, c in exact.items():
        if c > t + 0.002 * n:
            assert name in got


def test_distinct_estimates_within_five_percent(spark, odd_dir):
    s = tables.sightings(spark, odd_dir)
    finite = (F.abs("x") < float("inf")) & (F.abs("y") < float("inf"))
    exact = {
        (r[0], r[1]): r[2]
        for r in s.where(finite)
        .groupBy(F.floor(F.col("x") * 16).cast("bigint"), F.floor(F.col("y") * 16).cast("bigint"))
        .agg(F.countDistinct("observer_id"))
        .collect()
    }
    got = {(r.cell_x, r.cell_y): r.n_observers_est for r in catalog.approx_grid_distinct_observers(spark, odd_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - v) <= 0.05 * v + 1 for k, v in exact.items())


def test_quantiles_rank_bounds(spark, small_dir):
    from avimap.functions.counts import normalise_count
    from avimap.plans.prepare import prepared

    rows = prepared(spark, small_dir).select("common_name", normalise_count("observation_count").alias("n"))
    values: dict = {}
    for r in rows.where("n IS NOT NULL").collect():
        values.setdefault(r.common_name, []).append(r.n)
    for r in catalog.approx_count_quantiles(spark, small_dir).collect():
        vals = values[r.common_name]
        n = len(vals)
        assert r.n_values == n
        for q, p in ((0.5, r.p50), (0.9, r.p90)):
            assert p in vals
            assert sum(v <= p for v in vals) >= (q - 0.01) * n
            assert sum(v < p for v in vals) <= (q + 0.01) * n
