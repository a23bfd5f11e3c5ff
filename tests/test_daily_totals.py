"""Reports from stored daily totals equal those from the sightings."""

from __future__ import annotations

import pytest
from frames import rows_of_spark

from avimap.plans import species, zone_share
from avimap.plans.daily_totals import daily_totals, merged_totals, period_totals, store_daily_totals, zone_shares
from avimap.plans.prepare import prepared


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_reports_add_up_from_the_stored_totals(spark, request, scratch, folder):
    tagged = prepared(spark, request.getfixturevalue(folder))
    stored = store_daily_totals(tagged, f"{scratch}/totals")
    for period in (("02/21/2015", "05/22/2015"), ("01/01/2014", "12/31/2016")):
        assert period_totals(stored, *period).collect() == species.species_totals_in_period(tagged, *period).collect()
    for name in (zone_share.DEFAULT_SPECIES, "none such"):
        assert rows_of_spark(zone_shares(stored, name)) == rows_of_spark(zone_share.zone_species_share(tagged, name))
    half = "pmod(hash(obs_id, observation_count), 2) = 0"
    apart = merged_totals(daily_totals(tagged.where(half)), daily_totals(tagged.where(f"NOT ({half})")))
    assert rows_of_spark(apart) == rows_of_spark(stored)
