"""Plan shapes that matter at scale: pushed filters, partial aggregation, no Python."""

from __future__ import annotations

from fixture_data import sightings_df, zones_df
from pyspark.sql import functions as F

from avimap.plans import catalog, checklists, quality, range_report, species, zone_share
from avimap.plans.prepare import tag_observations


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_range_filters_reach_the_scan(spark, scratch):
    tag_observations(sightings_df(spark), zones_df(spark)).write.parquet(f"{scratch}/t")
    tagged = spark.read.parquet(f"{scratch}/t")
    plan = _plan(range_report.range_rows(tagged))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "GreaterThanOrEqual(observation_date" in scan and "LessThanOrEqual(x" in scan
    plan = _plan(species.species_totals_in_period(tagged))
    assert "GreaterThanOrEqual(observation_date" in plan


def test_shares_aggregate_partially_without_python(spark, scratch):
    tag_observations(sightings_df(spark), zones_df(spark)).write.parquet(f"{scratch}/t")
    tagged = spark.read.parquet(f"{scratch}/t")
    plan = _plan(zone_share.all_species_zone_shares(tagged))
    assert "partial_sum" in plan
    assert "EvalPython" not in plan


def test_latest_revisions_sort_and_shuffle_once(spark, scratch):
    sightings_df(spark).write.parquet(f"{scratch}/s")
    plan = _plan(quality.latest_sighting_revisions(spark.read.parquet(f"{scratch}/s")))
    assert plan.count("Exchange") == 1
    assert plan.count("Sort [") == 1


def test_target_species_make_no_rows_for_known_names(spark):
    names = [("c1", "a", "species", f"Bird {i:02d}") for i in range(30)]
    names += [("c2", "b", "species", f"Bird {i:02d}") for i in range(0, 30, 2)]
    records = spark.createDataFrame(names, "checklist_id string, observer_id string, category string, common_name string")
    visits = [("c1", "a", "z", True), ("c2", "b", "z", True), ("c3", "new", "z", False)]
    tagged = spark.createDataFrame(
        visits, "checklist_id string, observer_id string, zone_id string, all_species_reported boolean"
    )
    found = checklists.observer_target_species(records, tagged, k=3)
    got = sorted((r.observer_id, r["rank"], r.common_name, r.n_reporting, r.rate) for r in found.collect())
    assert [r[:2] + r[3:] for r in got] == [("b", i, 1, 0.5) for i in (1, 2, 3)] + [("new", i, 2, 1.0) for i in (1, 2, 3)]
    assert [r[2].lower() for r in got] == ["bird 01", "bird 03", "bird 05", "bird 00", "bird 02", "bird 04"]
    plan = _plan(found)
    assert "Window" not in plan and "LeftAnti" not in plan


def test_reports_on_latest_records_move_only_their_columns(spark, small_dir):
    for report in (catalog.shared_checklist_dedup, catalog.observer_life_lists):
        assert "species_comments" not in _plan(report(spark, small_dir))


def test_duplicates_are_grouped_without_whole_rows(spark):
    rows = [("r1", "x", None), ("r1", None, "x"), ("r2", "x", None), ("r2", "x", None)]
    table = spark.createDataFrame(rows, "obs_id string, category string, locality string")
    found = quality.exact_duplicate_sightings(table.withColumn("last_edited", F.lit("2020-01-01").cast("timestamp")))
    assert [(r.obs_id, r.copies) for r in found.collect()] == [("r2", 2)]
    assert "locality" not in _plan(found).split("Exchange")[0]


def test_first_arrival_gathers_zones_of_first_days_only(spark):
    days = [("a", "2015-02-01", "z2"), ("a", "2015-02-01", "z1"), ("a", "2015-03-01", "z3"), ("a", "2016-01-05", "z3")]
    tagged = spark.createDataFrame(days, "common_name string, observation_date string, zone_id string")
    found = species.species_first_arrival(tagged.withColumn("observation_date", F.to_date("observation_date")))
    got = {(r.year, str(r.first_date), tuple(r.first_zones), r.n_days) for r in found.collect()}
    assert got == {(2015, "2015-02-01", ("z1", "z2"), 2), (2016, "2016-01-05", ("z3",), 1)}
    assert "Join" in _plan(found).split("collect_set")[-1]
