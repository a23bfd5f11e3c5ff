"""The encounter model on held-out outings: as good as a constant guess, and right where place decides."""

from __future__ import annotations

from pyspark.sql import functions as F

from avimap.plans import catalog, encounter
from avimap.sources import tables


def test_species_of_the_west(spark, small_dir, scratch):
    # Made-up checklists, two an outing; those west of -119 report the species.
    rows = spark.range(4000).select(
        F.col("id").cast("string").alias("checklist_id"),
        F.floor(F.col("id") / 2).cast("string").alias("group_id"),
        (-121 + 4 * F.rand(1)).alias("x"),
        (33 + 3 * F.rand(2)).alias("y"),
        F.date_add(F.lit("2015-01-01"), (F.rand(3) * 365).cast("int")).alias("observation_date"),
        F.when(F.rand(4) < 0.9, F.lit("07:30:00")).alias("time_started"),
        F.lit("Traveling").alias("protocol"),
        (F.rand(5) * 200).cast("int").alias("duration_minutes"),
        F.lit(None).cast("double").alias("effort_distance_km"),
        F.lit(2).alias("number_observers"),
    )
    presence = rows.withColumn("detected", F.col("x") < -119)
    scored = encounter.species_encounter_model(presence, tables.zones(spark, small_dir), f"{scratch}/model")
    got = scored.collect()
    assert 600 < len(got) < 1000
    assert sum((r.probability > 0.5) == r.detected for r in got) >= 0.97 * len(got)
    held = {int(r.checklist_id) for r in got}
    assert all(i ^ 1 in held for i in held)
    fit = spark.read.parquet(f"{scratch}/model/fit").first()
    assert fit.n_rows == len(got) and fit.log_loss < 0.2 < fit.constant_log_loss
    chances = spark.read.parquet(f"{scratch}/model/map")
    zones = tables.zones(spark, small_dir)
    assert chances.count() == 12 * zones.count()
    assert chances.where("probability < 0 OR probability > 1 OR probability IS NULL").count() == 0

    never = encounter.EncounterModel(presence.withColumn("detected", F.lit(False)))
    assert never.predict(presence).agg(F.max("probability")).first()[0] == 0


def test_close_to_a_constant_guess_at_worst(spark, odd_dir):
    got = catalog.species_encounter_model(spark, odd_dir)
    fit = encounter.fit_report(got).first()
    share, chance = got.agg(F.avg(F.col("detected").cast("double")), F.avg("probability")).first()
    assert fit.log_loss <= fit.constant_log_loss + 0.02
    assert abs(share - chance) <= 0.02 + 2 / fit.n_rows**0.5
