"""How likely a complete checklist is to report a species, given place, season and effort.

A random forest learns it from the table of presences and absences.  Whole
outings are held out, since the checklists of one outing repeat each other.
The job stores the chance per held-out checklist, the fit beside that of a
constant guess, and a map of the chance per zone and month at one effort.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_PERCENT = 20
PROTOCOLS = ("Stationary", "Traveling", "Incidental", "Area", "Historical")
# The outing that the map shows: an hour in the morning from one place, alone.
MAP_EFFORT = {
    "time_started": "08:00:00",
    "protocol": "Stationary",
    "duration_minutes": 60,
    "effort_distance_km": 0.0,
    "number_observers": 1,
}
# Weight of the overall share in every chance, as no sample proves a chance of 0 or 1.
SHARE_WEIGHT = 0.02


def _features() -> dict[str, Column]:
    """What the model sees of a checklist; -1 stands for unknown, which trees can split off."""
    clock = F.split("time_started", ":")
    turn = F.dayofyear("observation_date") * (2 * math.pi / 366)
    known = {
        "f_x": F.col("x"),
        "f_y": F.col("y"),
        "f_day": F.dayofyear("observation_date"),
        "f_winter": F.cos(turn) + 1,
        "f_spring": F.sin(turn) + 1,
        "f_time": F.try_element_at(clock, F.lit(1)).try_cast("int") * 60
        + F.try_element_at(clock, F.lit(2)).try_cast("int"),
        "f_minutes": F.col("duration_minutes"),
        "f_distance": F.col("effort_distance_km"),
        "f_party": F.col("number_observers"),
        **{f"f_{p.lower()}": (F.col("protocol") == p).cast("int") for p in PROTOCOLS},
    }
    return {
        name: F.coalesce(F.nanvl(c.cast("double"), F.lit(None).cast("double")), F.lit(-1.0)) for name, c in known.items()
    }


def with_held_out(presence: DataFrame, seed: int = 42) -> DataFrame:
    """``presence`` with ``held_out``, alike for all checklists of an outing."""
    outing = F.coalesce("group_id", "checklist_id")
    return presence.withColumn("held_out", F.pmod(F.xxhash64(outing, F.lit(seed)), F.lit(100)) < HELD_OUT_PERCENT)


class EncounterModel:
    """A forest fitted to rows with ``detected``; without both outcomes it knows only their share."""

    def __init__(self, rows: DataFrame, seed: int = 42, trees: int = 40, depth: int = 7):
        self.share = rows.agg(F.avg(F.col("detected").cast("double"))).first()[0] or 0.0
        self.assembler = VectorAssembler(inputCols=list(_features()), outputCol="features")
        self.forest = None
        if 0 < self.share < 1:
            learner = RandomForestClassifier(
                numTrees=trees, maxDepth=depth, minInstancesPerNode=10, maxBins=64, featureSubsetStrategy="0.6", seed=seed
            )
            label = F.col("detected").cast("double").alias("label")
            self.forest = learner.fit(self.assembler.transform(rows.select(label, *self._named())).select("label", "features"))

    @staticmethod
    def _named() -> list[Column]:
        return [c.alias(name) for name, c in _features().items()]

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``probability``, the chance that the species is reported."""
        if self.forest is None:
            return rows.withColumn("probability", F.lit(float(self.share)))
        seen = self.assembler.transform(rows.select(F.struct("*").alias("row"), *self._named()))
        chance = vector_to_array("probability")[1] * (1 - SHARE_WEIGHT) + self.share * SHARE_WEIGHT
        return self.forest.transform(seen.select("row", "features")).select("row.*", chance.alias("probability"))


def encounter_map(model: EncounterModel, zones: DataFrame) -> DataFrame:
    """zone_id, month, probability, geometry: the chance at each zone's inner point in mid-month."""
    places = zones.select(
        "zone_id",
        F.expr("try_cast(intpt_lon AS double)").alias("x"),
        F.expr("try_cast(intpt_lat AS double)").alias("y"),
        F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"),
    )
    visits = places.select(
        "*",
        F.make_date(F.lit(2015), "month", F.lit(15)).alias("observation_date"),
        *[F.lit(value).alias(name) for name, value in MAP_EFFORT.items()],
    )
    chances = model.predict(visits).select("zone_id", "month", "probability")
    return chances.join(zones.select("zone_id", "geometry"), "zone_id")


def fit_report(scored: DataFrame) -> DataFrame:
    """n_rows, log_loss, constant_log_loss of held-out checklists; the constant is their own share."""
    hit = F.col("detected").cast("double")
    chance = F.when(F.col("detected"), F.col("probability")).otherwise(1 - F.col("probability"))
    share = F.avg(hit)
    constant = F.when((share > 0) & (share < 1), -share * F.log(share) - (1 - share) * F.log(1 - share)).otherwise(0.0)
    return scored.agg(
        F.count(F.lit(1)).alias("n_rows"), (-F.avg(F.log(chance))).alias("log_loss"), constant.alias("constant_log_loss")
    )


def species_encounter_model(presence: DataFrame, zones: DataFrame, output_path: str, seed: int = 42) -> DataFrame:
    """Job: learn the chance of a report and store what follows from it under ``output_path``.

    ``held_out`` has the chance per held-out checklist and is returned, ``fit``
    compares it with a constant guess, and ``map`` has the chance per zone and month.
    """
    spark = presence.sparkSession
    with_held_out(presence, seed).write.mode("overwrite").parquet(f"{output_path}/visits")
    visits = spark.read.parquet(f"{output_path}/visits")
    model = EncounterModel(visits.where("NOT held_out"), seed)
    scored = model.predict(visits.where("held_out")).select("checklist_id", "detected", "probability")
    scored.write.mode("overwrite").parquet(f"{output_path}/held_out")
    held_out = spark.read.parquet(f"{output_path}/held_out")
    fit_report(held_out).write.mode("overwrite").parquet(f"{output_path}/fit")
    encounter_map(model, zones).write.mode("overwrite").parquet(f"{output_path}/map")
    return held_out
