"""The five jobs on the hand-made fixture, against hand-derived answers."""

from __future__ import annotations

import datetime as dt

import pytest
from fixture_data import sightings_df, zones_df

from avimap.plans import classify, range_report, species, zone_share
from avimap.plans.prepare import tag_observations


@pytest.fixture(scope="module")
def tagged(spark):
    return tag_observations(sightings_df(spark), zones_df(spark)).cache()


def test_prepare_rows(tagged):
    pairs = sorted((r.obs_id, r.zone_id) for r in tagged.collect())
    assert len(pairs) == 11
    assert ("o03", "00501") in pairs and ("o03", "00502") in pairs
    ids = {p[0] for p in pairs}
    assert not ids & {"o04", "o08", "o12"}
    assert dict(pairs)["o13"] == "00501"


def test_prepare_columns(tagged):
    assert tagged.columns == [
        "x", "y", "obs_id", "category", "common_name", "scientific_name",
        "observation_count", "observation_date", "zone_id",
    ]
    row = tagged.where("obs_id = 'o09'").first()
    assert row.observation_date is None and row.zone_id == "00503"


def test_zone_share_teal(tagged):
    got = {r.zone_id: (r.total_observations, r.species_observations, r.ratio)
           for r in zone_share.zone_species_share(tagged, "Teal Duck").collect()}
    assert got == {
        "00501": (10, 6, 0.6),
        "00502": (8, 2, 0.25),
        "00503": (4, 1, 0.25),
        "00505": (0, 0, 0.0),
        "00506": (None, 0, 0.0),
    }


def test_zone_share_apostrophe(tagged):
    got = {r.zone_id: r.ratio for r in zone_share.zone_species_share(tagged, "Ada's Hawk").collect()}
    assert got["00502"] == 0.75
    assert all(v == 0.0 for k, v in got.items() if k != "00502")


def test_species_totals_order(tagged):
    rows = species.species_totals_in_period(tagged, "02/21/2015", "05/22/2015").collect()
    assert [(r.common_name, r.num_observations) for r in rows] == [
        ("Teal Duck", 8), ("Teal/Rust Duck", 3), ("Grey Heron", 1), ("duck sp.", 0), ("Rock Dove (Town)", None),
    ]


@pytest.mark.parametrize("bad", ["2015-02-21", "02/30/2015", "2/21/2015", ""])
def test_bad_bounds_rejected(tagged, bad):
    with pytest.raises(ValueError):
        species.species_totals_in_period(tagged, bad, "05/22/2015")


def test_range_report(tagged, scratch):
    q = range_report.RangeQuery.parse("02/21/2015", "05/22/2015", (0, 0, 4, 3))
    rows = sorted(r.obs_id for r in range_report.range_rows(tagged, q).collect())
    assert rows == ["o01", "o02", "o03", "o03", "o13"]
    rep = range_report.space_time_range_report(tagged, f"{scratch}/report", q)
    assert (rep.min_x, rep.max_x, rep.min_y, rep.max_y) == (0.0, 50.5, 0.0, 3.0)
    assert (rep.min_date, rep.max_date) == (dt.date(2015, 2, 20), dt.date(2015, 5, 23))
    assert (rep.total_rows, rep.matched_rows, rep.written) == (11, 5, True)
    import glob
    files = glob.glob(f"{scratch}/report/part-*.csv")
    assert len(files) == 1
    assert open(files[0]).read().splitlines()[0] == "x,y,obs_id,observation_date"


def test_empty_range_keeps_output(tagged, scratch):
    q = range_report.RangeQuery.parse("05/22/2015", "02/21/2015", (0, 0, 4, 3))
    rep = range_report.space_time_range_report(tagged, f"{scratch}/none", q)
    assert rep.matched_rows == 0 and not rep.written


def test_category_filter(tagged):
    kept = classify.training_rows(tagged)
    assert kept.count() == 10
    assert kept.where("obs_id = 'o10'").count() == 0


def test_metrics_example(spark):
    preds = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (2.0, 0.0)], "label double, prediction double")
    m = classify.classification_metrics(preds).first()
    assert m.n_rows == 5
    assert m.accuracy == pytest.approx(0.6)
    assert m.weighted_precision == pytest.approx(0.5)
    assert m.weighted_recall == pytest.approx(0.6)
