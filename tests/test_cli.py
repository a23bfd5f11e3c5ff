"""The command-line jobs run end to end on the hand-made fixture."""

from __future__ import annotations

import glob

from fixture_data import sightings_df, zones_df

from avimap.__main__ import main


def test_prepare_and_reports(spark, scratch):
    sightings_df(spark).write.parquet(f"{scratch}/s")
    zones_df(spark).write.parquet(f"{scratch}/z")
    assert main(["prepare", f"{scratch}/s", f"{scratch}/z", f"{scratch}/prepared"]) == 0
    assert spark.read.parquet(f"{scratch}/prepared").count() == 11
    assert main(["period-totals", f"{scratch}/prepared", f"{scratch}/period"]) == 0
    lines = open(glob.glob(f"{scratch}/period/part-*.csv")[0]).read().splitlines()
    assert lines[0] == "common_name,num_observations" and lines[1] == "Teal Duck,8"
    assert main(["range-report", f"{scratch}/prepared", f"{scratch}/range", "--box", "0", "0", "4", "3"]) == 0
    assert len(open(glob.glob(f"{scratch}/range/part-*.csv")[0]).read().splitlines()) == 6
    assert main(["share-layer", f"{scratch}/prepared", f"{scratch}/z", f"{scratch}/layer", "--species", "Teal Duck"]) == 0
    assert sorted(glob.glob(f"{scratch}/layer/*.shp"))
