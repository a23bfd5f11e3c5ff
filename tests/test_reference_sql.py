"""Every report with reference SQL equals DuckDB's answer on the same tables."""

from __future__ import annotations

import pytest
from frames import diff, duck, rows_of_duck, rows_of_spark

from avimap.plans import catalog
from avimap.plans.oracles import oracle_queries

ORACLES = oracle_queries()
# Reports to repeat on tables with nulls, repeated rows and repeated keys: all that
# need no tagged rows, and of the others one for each kind of step.
ON_ODD_TABLES = {
    "count_normalise", "observation_date_parse", "grid_cell_heatmap", "quarantine_bad_sightings",
    "latest_sighting_revisions", "exact_duplicate_sightings", "late_edit_lag_profile",
    "quarantine_bad_checklists", "orphan_sightings", "observer_activity_summary",
    "species_cooccurrence_pairs", "hotspot_localities", "shared_checklist_dedup",
    "name_variant_groups", "zone_geometry_profile", "taxonomy_name_mismatches",
    "species_frequency_trend", "species_presence_absence", "export_release_changes",
    "zone_tagging", "checklist_zone_tagging", "zone_species_share", "space_time_range_report",
    "sliding_7day_species_totals", "checklist_reporting_rate", "observer_target_species",
    "species_level_records", "unsupported_records",
}


@pytest.fixture(scope="module")
def small_con(small_dir):
    return duck(small_dir)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_small_tables(spark, small_dir, small_con, name):
    got = rows_of_spark(getattr(catalog, name)(spark, small_dir))
    want = rows_of_duck(small_con, ORACLES[name])
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", sorted(ON_ODD_TABLES))
def test_odd_tables(spark, odd_dir, odd_con, name):
    got = rows_of_spark(getattr(catalog, name)(spark, odd_dir))
    want = rows_of_duck(odd_con, ORACLES[name])
    assert got == want, diff(got, want)


def test_period_totals_order(spark, small_dir):
    rows = catalog.species_totals_in_period(spark, small_dir).collect()
    keys = [(-(r.num_observations if r.num_observations is not None else -(10**18)), r.common_name or "") for r in rows]
    assert keys == sorted(keys)
