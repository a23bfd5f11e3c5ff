"""The synced table follows its folder, and only new files are tagged."""

from __future__ import annotations

import os

from fixture_data import sightings_df, zones_df
from frames import rows_of_spark

from avimap.plans.folder_sync import sync_folder, synced_observations
from avimap.plans.prepare import tag_observations


def test_files_come_change_and_go(spark, scratch):
    folder, store, zones = f"{scratch}/exports", f"{scratch}/store", zones_df(spark)
    rows = sightings_df(spark).drop("NOTE").coalesce(1)

    def deliver(name, condition):
        rows.where(condition).write.mode("overwrite").parquet(f"{folder}/{name}")

    def sync():
        tagged = [path.split("/")[-2] for path in sync_folder(spark, folder, zones, store)]
        return tagged, rows_of_spark(synced_observations(spark, folder, store))

    def expected(*conditions):
        total = rows_of_spark(tag_observations(rows.where("false"), zones))
        for condition in conditions:
            total += rows_of_spark(tag_observations(rows.where(condition), zones))
        return total

    deliver("a", "obs_id < 'o04'")
    deliver("b", "obs_id >= 'o04' AND obs_id < 'o08'")
    assert sync() == (["a", "b"], expected("obs_id < 'o08'"))
    assert sync() == ([], expected("obs_id < 'o08'"))
    deliver("c", "obs_id < 'o03' OR obs_id >= 'o08'")  # repeats count, also across files
    assert sync() == (["c"], expected("obs_id < 'o08'", "obs_id < 'o03' OR obs_id >= 'o08'"))
    deliver("b", "obs_id = 'o06'")
    for name in os.listdir(f"{folder}/a"):
        os.remove(f"{folder}/a/{name}")
    assert sync() == (["b"], expected("obs_id = 'o06'", "obs_id < 'o03' OR obs_id >= 'o08'"))
