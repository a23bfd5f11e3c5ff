"""SQL over named views agrees with the DataFrame reports."""

from __future__ import annotations

from fixture_data import sightings_df, zones_df
from frames import rows_of_spark

from avimap.plans import species, zone_share
from avimap.plans.prepare import tag_observations
from avimap.sources import views


def test_sql_reports_match(spark):
    tagged = tag_observations(sightings_df(spark), zones_df(spark)).cache()
    a = views.species_totals_in_period_sql(spark, tagged)
    b = species.species_totals_in_period(tagged)
    assert a.collect() == b.collect()
    for name in ("Teal Duck", "Ada's Hawk"):
        assert rows_of_spark(views.zone_species_share_sql(spark, tagged, name)) == rows_of_spark(
            zone_share.zone_species_share(tagged, name)
        )
