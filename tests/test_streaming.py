"""Streams survive restarts: nothing lost or doubled when files keep arriving."""

from __future__ import annotations

from fixture_data import sightings_df, zones_df

from avimap.plans.prepare import tag_observations
from avimap.streaming.jobs import daily_zone_totals, stream_daily_zone_totals, stream_zone_tagging


def _deliver(spark, folder, part):
    rows = sightings_df(spark).drop("NOTE")
    rows.where(f"pmod(hash(obs_id), 3) = {part}").coalesce(1).write.mode("overwrite").parquet(f"{folder}/d{part}")


def test_tagging_stream_restarts_exactly_once(spark, scratch):
    src = f"{scratch}/src"
    schema = sightings_df(spark).drop("NOTE").schema
    zones = zones_df(spark)
    _deliver(spark, src, 0)
    _deliver(spark, src, 1)
    stream_zone_tagging(spark, src, zones, f"{scratch}/out", f"{scratch}/ck", schema)
    _deliver(spark, src, 2)
    stream_zone_tagging(spark, src, zones, f"{scratch}/out", f"{scratch}/ck", schema)
    stream_zone_tagging(spark, src, zones, f"{scratch}/out", f"{scratch}/ck", schema)
    got = sorted((r.obs_id, r.zone_id) for r in spark.read.parquet(f"{scratch}/out").collect())
    want = sorted((r.obs_id, r.zone_id) for r in tag_observations(sightings_df(spark), zones).collect())
    assert got == want


def test_daily_totals_stream(spark, scratch):
    src = f"{scratch}/src"
    schema = sightings_df(spark).drop("NOTE").schema
    zones = zones_df(spark)
    for part in range(3):
        _deliver(spark, src, part)
        stream_daily_zone_totals(spark, src, zones, f"{scratch}/store", f"{scratch}/ck", schema)
    got = daily_zone_totals(spark, f"{scratch}/store")
    got = {(r.zone_id, str(r.observation_date)): (r.n_rows, r.total_observations) for r in got.collect()}
    assert got[("00501", "2015-03-01")] == (1, 2)
    assert got[("00502", "2015-03-01")] == (1, 2)
    assert got[("00506", "2015-04-03")] == (1, None)
    assert ("00503", "None") not in got and all(d != "None" for _, d in got)
