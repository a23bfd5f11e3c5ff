"""Batch upserts keep only the newest version of every record, in any order."""

from __future__ import annotations

import datetime as dt

from fixture_data import zones_df

from avimap.streaming import batches
from avimap.streaming.upsert import apply_export_batch, upserted_table

COLS = ("obs_id string, last_edited timestamp, x double, y double, category string, common_name string, "
        "scientific_name string, observation_count string, observation_date string")


def _row(oid, day, x, y, name="Teal Duck"):
    # Made-up record versions: the same obs_id saved on several days.
    return (oid, dt.datetime(2016, 1, day), x, y, "species", name, "Anas una", "2", "2015-03-01")


DELIVERIES = {
    "b1": [_row("r1", 1, 0.5, 0.5), _row("r2", 1, 6.0, 2.0), _row("r3", 5, 0.5, 0.5)],
    "b2": [_row("r1", 3, 6.0, 2.0, "Grey Heron"), _row("r1", 3, 6.0, 2.0, "Grey Heron"), _row("r3", 2, 6.0, 2.0)],
    "b3": [_row("r2", 4, 99.0, 99.0), _row("r4", 1, 4.0, 2.0)],
}


def _final(spark, root, order):
    zones = zones_df(spark)
    for name in order:
        apply_export_batch(spark, root, name, spark.createDataFrame(DELIVERIES[name], COLS), zones)
    return sorted((r.obs_id, r.zone_id, r.common_name, r.last_edited.day) for r in upserted_table(spark, root).collect())


def test_order_and_replay_do_not_matter(spark, scratch):
    want = [
        ("r1", "00502", "Grey Heron", 3),
        ("r3", "00501", "Teal Duck", 5),
        ("r4", "00501", "Teal Duck", 1),
        ("r4", "00502", "Teal Duck", 1),
    ]
    assert _final(spark, f"{scratch}/a", ["b1", "b2", "b3"]) == want
    assert _final(spark, f"{scratch}/b", ["b3", "b2", "b1", "b2"]) == want


def test_newest_versions_win_in_every_batch(spark, scratch):
    root, want = f"{scratch}/s", {}
    for batch in range(5):
        rows = [(k, (batch * 5 + k) % 7, batch) for k in range(batch % 4, 12)]
        assert batches.write_batch(spark.createDataFrame(rows, "k long, v long, made long"), root, batch)
        for k, v, made in rows:
            want[k] = max(want.get(k, (-1, -1)), (v, made))
        assert {r.k: (r.v, r.made) for r in batches.newest_rows(spark, root, ["k"], "v").collect()} == want
    assert not batches.write_batch(spark.createDataFrame([(0, 99, 99)], "k long, v long, made long"), root, 4)
    assert {r.k: (r.v, r.made) for r in batches.newest_rows(spark, root, ["k"], "v").collect()} == want


def test_newest_rows_are_sorted_once(spark, scratch):
    batches.write_batch(spark.createDataFrame([(1, 1)], "k long, v long"), scratch, 0)
    plan = batches.newest_rows(spark, scratch, ["k"], "v")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("Sort [") == 1


def test_incomplete_batches_are_not_read_and_are_written_anew(spark, scratch):
    root = f"{scratch}/s"
    assert batches.newest_rows(spark, root, ["k"]) is None
    batches.write_batch(spark.createDataFrame([(1, "whole")], "k long, text string"), root, 0)
    spark.createDataFrame([(1, "half"), (2, "half")], "k long, text string").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{root}/batch=1")
    assert [tuple(r) for r in batches.newest_rows(spark, root, ["k"]).collect()] == [(1, "whole")]
    assert batches.write_batch(spark.createDataFrame([(1, "new")], "k long, text string"), root, 1)
    assert [tuple(r) for r in batches.newest_rows(spark, root, ["k"]).collect()] == [(1, "new")]


def test_markers_hold_only_record_and_version(spark, scratch):
    _final(spark, scratch, ["b1", "b3"])
    stored = spark.read.parquet(*batches.complete_batches(spark, scratch)).where("zone_id IS NULL")
    got = sorted((r.obs_id, r.last_edited.day, r.x, r.common_name) for r in stored.collect())
    assert got == [("r1", 1, None, None), ("r2", 1, None, None), ("r2", 4, None, None), ("r3", 5, None, None), ("r4", 1, None, None)]
