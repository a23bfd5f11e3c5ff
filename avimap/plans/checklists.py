"""Checklist-level statistics: reporting rates, effort, observers and places.

``tagged_checklists`` has a row for every zone that contains a checklist's location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avimap.functions.counts import normalise_count
from avimap.functions.dates import parse_observation_date
from avimap.functions.names import normalised_name


def _checklist_names(sightings: DataFrame) -> DataFrame:
    """Distinct (checklist_id, common_name) pairs, any version, names non-null."""
    return (
        sightings.where(F.col("common_name").isNotNull())
        .select("checklist_id", "common_name")
        .distinct()
    )


def checklist_reporting_rate(sightings: DataFrame, tagged_checklists: DataFrame) -> DataFrame:
    """zone_id, common_name, n_checklists, n_reporting, rate over complete checklists."""
    in_zone = tagged_checklists.where("all_species_reported").select("checklist_id", "zone_id")
    per_zone = in_zone.groupBy("zone_id").agg(F.count(F.lit(1)).alias("n_checklists"))
    reporting = (
        in_zone.join(_checklist_names(sightings), "checklist_id")
        .groupBy("zone_id", "common_name")
        .agg(F.count(F.lit(1)).alias("n_reporting"))
    )
    return reporting.join(per_zone, "zone_id").select(
        "zone_id",
        "common_name",
        "n_checklists",
        "n_reporting",
        (F.col("n_reporting") / F.col("n_checklists")).alias("rate"),
    )


def effort_normalised_rates(sightings: DataFrame, tagged_checklists: DataFrame) -> DataFrame:
    """zone_id, n_checklists, hours, birds, birds_per_hour over effort checklists."""
    in_zone = tagged_checklists.where(F.col("duration_minutes").between(1, 1440))
    birds = sightings.groupBy("checklist_id").agg(
        F.sum(F.coalesce(normalise_count("observation_count"), F.lit(0))).cast("bigint").alias("_birds")
    )
    return (
        in_zone.join(birds, "checklist_id", "left")
        .groupBy("zone_id")
        .agg(
            F.count(F.lit(1)).alias("n_checklists"),
            (F.sum("duration_minutes") / F.lit(60.0)).alias("hours"),
            F.coalesce(F.sum("_birds"), F.lit(0)).cast("bigint").alias("birds"),
        )
        .withColumn("birds_per_hour", F.col("birds") / F.col("hours"))
    )


def observer_activity_summary(sightings: DataFrame, checklists: DataFrame) -> DataFrame:
    """Checklists, complete ones, active period, places, records and names per observer."""
    base = checklists.groupBy("observer_id").agg(
        F.count(F.lit(1)).alias("n_checklists"),
        F.count_if(F.col("all_species_reported") == F.lit(True)).alias("n_complete"),
        F.min("observation_date").alias("first_date"),
        F.max("observation_date").alias("last_date"),
        F.countDistinct("locality_id").alias("n_localities"),
    )
    owner = checklists.select("checklist_id", F.col("observer_id").alias("_owner"))
    records = (
        sightings.select("checklist_id", "obs_id", "common_name")
        .join(owner, "checklist_id")
        .groupBy("_owner")
        .agg(
            F.countDistinct("obs_id").alias("n_records"),
            F.countDistinct("common_name").alias("n_names"),
        )
    )
    return base.join(records, base["observer_id"] == records["_owner"], "left").select(
        "observer_id",
        "n_checklists",
        "n_complete",
        "first_date",
        "last_date",
        "n_localities",
        F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
        F.coalesce("n_names", F.lit(0)).cast("bigint").alias("n_names"),
    )


def species_cooccurrence_pairs(sightings: DataFrame) -> DataFrame:
    """name_a, name_b, n_checklists for names reported together on a checklist.

    The (checklist, name) pairs are made distinct first, so each checklist
    contributes one row per name; the self-join on checklist_id then yields
    the name pairs of each checklist, which is the quantity counted.  A
    checklist holds at most as many names as the species list, so its pair
    count is bounded, and the pair counts are partially aggregated before the
    final shuffle.
    """
    cn = _checklist_names(sightings)
    a = cn.select("checklist_id", F.col("common_name").alias("name_a"))
    b = cn.select("checklist_id", F.col("common_name").alias("name_b"))
    return (
        a.join(b, "checklist_id")
        .where(F.col("name_a") < F.col("name_b"))
        .groupBy("name_a", "name_b")
        .agg(F.count(F.lit(1)).alias("n_checklists"))
    )


def hotspot_localities(sightings: DataFrame, checklists: DataFrame) -> DataFrame:
    """locality_id, n_checklists, n_observers, n_names, last_date of public hotspots."""
    hot = checklists.where(F.col("locality_type") == F.lit("H"))
    base = hot.groupBy("locality_id").agg(
        F.count(F.lit(1)).alias("n_checklists"),
        F.countDistinct("observer_id").alias("n_observers"),
        F.max("observation_date").alias("last_date"),
    )
    names = (
        _checklist_names(sightings)
        .join(hot.select("checklist_id", F.col("locality_id").alias("_loc")), "checklist_id")
        .groupBy("_loc")
        .agg(F.countDistinct("common_name").alias("n_names"))
    )
    return base.join(names, base["locality_id"] == names["_loc"], "left").select(
        "locality_id",
        "n_checklists",
        "n_observers",
        F.coalesce("n_names", F.lit(0)).cast("bigint").alias("n_names"),
        "last_date",
    )


def shared_checklist_dedup(latest: DataFrame, checklists: DataFrame) -> DataFrame:
    """outing_id, common_name, n_checklists, max_count: shared outings counted once."""
    outing = checklists.select(
        "checklist_id", F.coalesce("group_id", "checklist_id").alias("outing_id")
    )
    return (
        latest.select("checklist_id", "common_name", normalise_count("observation_count").alias("n"))
        .join(outing, "checklist_id")
        .groupBy("outing_id", "common_name")
        .agg(
            F.countDistinct("checklist_id").alias("n_checklists"),
            F.max("n").cast("int").alias("max_count"),
        )
    )


def observer_life_lists(latest: DataFrame, tagged: DataFrame) -> DataFrame:
    """observer_id, common_name, first_date, n_records, first_zones.

    ``latest`` holds the latest version of each record; ``tagged`` is the
    tagged table with ``last_edited`` and ``observer_id``, of which only the
    rows of latest versions are used (semi join on the version key).
    """
    day = parse_observation_date("observation_date")
    life = (
        latest.where(F.col("common_name").isNotNull() & day.isNotNull())
        .groupBy("observer_id", "common_name")
        .agg(F.min(day).alias("first_date"), F.countDistinct("obs_id").alias("n_records"))
    )
    latest_keys = latest.select("obs_id", "last_edited")
    zoned = (
        tagged.where(F.col("common_name").isNotNull() & F.col("observation_date").isNotNull())
        .join(latest_keys, ["obs_id", "last_edited"], "left_semi")
        .groupBy("observer_id", "common_name", "observation_date")
        .agg(F.collect_set("zone_id").alias("_zones"))
    )
    return (
        life.join(
            zoned,
            (life["observer_id"] == zoned["observer_id"])
            & (life["common_name"] == zoned["common_name"])
            & (life["first_date"] == zoned["observation_date"]),
            "left",
        )
        .select(
            life["observer_id"],
            life["common_name"],
            "first_date",
            "n_records",
            F.array_sort(F.coalesce("_zones", F.array().cast("array<string>"))).alias("first_zones"),
        )
    )


def zone_species_frequency_layer(
    sightings: DataFrame, tagged_checklists: DataFrame, zones: DataFrame, species: str
) -> DataFrame:
    """zone_id, geometry, n_checklists, n_reporting, frequency for one species.

    The atlas-style alternative to the count share: per zone, the share of
    complete checklists whose sightings report the exact name.  Zones with
    complete checklists but no report get 0.0; the zone table (fixed size)
    supplies the geometry.
    """
    in_zone = tagged_checklists.where("all_species_reported").select("checklist_id", "zone_id")
    reporting = (
        sightings.where(F.col("common_name") == F.lit(species)).select("checklist_id").distinct()
    )
    per_zone = (
        in_zone.join(reporting.withColumn("_hit", F.lit(1)), "checklist_id", "left")
        .groupBy("zone_id")
        .agg(
            F.count(F.lit(1)).alias("n_checklists"),
            F.count("_hit").alias("n_reporting"),
        )
    )
    return zones.select("zone_id", "geometry").join(per_zone, "zone_id").select(
        "zone_id",
        "geometry",
        "n_checklists",
        "n_reporting",
        (F.col("n_reporting") / F.col("n_checklists")).alias("frequency"),
    )


def species_frequency_trend(sightings: DataFrame, checklists: DataFrame) -> DataFrame:
    """common_name, year, n_checklists, n_reporting, frequency, region-wide.

    Per calendar year of the checklist date: complete checklists, those
    reporting the exact name, and their share, the usual trend measure that
    corrects for changing effort.  Names are reduced to distinct (checklist,
    name) pairs before the join, so a busy checklist counts once per name.
    """
    complete = checklists.where(F.col("all_species_reported") == F.lit(True)).select(
        "checklist_id", F.year("observation_date").cast("int").alias("year")
    )
    per_year = complete.groupBy("year").agg(F.count(F.lit(1)).alias("n_checklists"))
    reporting = (
        _checklist_names(sightings)
        .join(complete, "checklist_id")
        .groupBy("common_name", "year")
        .agg(F.count(F.lit(1)).alias("n_reporting"))
    )
    return reporting.join(per_year, "year").select(
        "common_name",
        "year",
        "n_checklists",
        "n_reporting",
        (F.col("n_reporting") / F.col("n_checklists")).alias("frequency"),
    )


def species_presence_absence(latest: DataFrame, checklists: DataFrame, species: str) -> DataFrame:
    """Every complete checklist with whether it reports ``species``, and how many birds.

    ``latest`` holds the latest version of each record.  birds is 0 where the
    species was not detected, and null where none of its counts can be read.
    """
    found = (
        latest.where(F.col("common_name") == F.lit(species))
        .groupBy("checklist_id")
        .agg(F.sum(normalise_count("observation_count")).cast("bigint").alias("_birds"), F.lit(True).alias("_found"))
    )
    return (
        checklists.where("all_species_reported")
        .join(found, "checklist_id", "left")
        .select(
            "checklist_id",
            "group_id",
            "observer_id",
            "x",
            "y",
            "observation_date",
            "time_started",
            "protocol",
            "duration_minutes",
            "effort_distance_km",
            "number_observers",
            F.col("_found").isNotNull().alias("detected"),
            F.when(F.col("_found"), F.col("_birds")).otherwise(F.lit(0)).cast("bigint").alias("birds"),
        )
    )


def observer_zone_coverage(tagged_checklists: DataFrame) -> DataFrame:
    """observer_id, zone_id, first_date, last_date of the zones each observer visited."""
    return tagged_checklists.groupBy("observer_id", "zone_id").agg(
        F.min("observation_date").alias("first_date"), F.max("observation_date").alias("last_date")
    )


def observer_target_species(latest: DataFrame, tagged_checklists: DataFrame, k: int = 10) -> DataFrame:
    """observer_id, zone_id, rank, common_name, n_reporting, rate: species still to find.

    For each observer and zone visited, the k species that most complete
    checklists there report and the observer never has, anywhere.  Names that
    differ only in case, spacing or Unicode form are the same.  Each zone has one
    list of its names by rank.  An observer with n names finds k new ones among
    the first n + k of it, if it has that many, so only the rows returned are
    ever made.  These lists are bounded by zones times species.
    """
    named = latest.where("common_name IS NOT NULL")
    spellings = named.select("common_name").distinct().select("common_name", normalised_name("common_name").alias("name"))
    named = named.join(F.broadcast(spellings), "common_name")
    own = named.groupBy("observer_id").agg(F.collect_set("name").alias("own"))
    reported = named.where("category = 'species'").select("checklist_id", "name").distinct()
    complete = tagged_checklists.where("all_species_reported").select("checklist_id", "zone_id")
    per_zone = complete.groupBy("zone_id").agg(F.count(F.lit(1)).alias("n_checklists"))
    ranked = (
        complete.join(reported, "checklist_id")
        .groupBy("zone_id", "name")
        .agg(F.count(F.lit(1)).alias("n_reporting"))
        .groupBy("zone_id")
        .agg(F.array_sort(F.collect_list(F.struct((-F.col("n_reporting")).alias("order"), "name"))).alias("ranked"))
        .join(per_zone, "zone_id")
        .select("zone_id", "n_checklists", F.col("ranked.name").alias("names"), F.col("ranked.order").alias("orders"))
    )
    visited = tagged_checklists.select("observer_id", "zone_id").distinct()
    none = F.array().cast("array<string>")
    enough = F.slice("names", F.lit(1), F.size("own") + k)
    return (
        visited.join(own, "observer_id", "left")
        .withColumn("own", F.coalesce("own", none))
        .join(F.broadcast(ranked), "zone_id")
        .withColumn("new", F.slice(F.array_except(enough, "own"), 1, k))
        .select("*", F.posexplode("new").alias("place", "common_name"))
        .withColumn("n_reporting", -F.get("orders", F.array_position("names", F.col("common_name")).cast("int") - 1))
        .select(
            "observer_id",
            "zone_id",
            (F.col("place") + 1).alias("rank"),
            "common_name",
            "n_reporting",
            (F.col("n_reporting") / F.col("n_checklists")).alias("rate"),
        )
    )
