"""Data-quality checks on the raw sighting export and the checklists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from avimap.functions.counts import normalise_count
from avimap.functions.dates import parse_observation_date, utc_day
from avimap.functions.names import normalised_name
from avimap.operators.spatial_join import finite
from avimap.sources.tables import SIGHTING_COLUMNS


def _reasons(rules: list[tuple[str, Column]]) -> Column:
    """Sorted distinct names of the failed rules (a null test counts as passed)."""
    return F.array_sort(
        F.array_compact(
            F.array(*[F.when(F.coalesce(test, F.lit(False)), F.lit(name)) for name, test in rules])
        )
    )


def _missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def sighting_rules() -> list[tuple[str, Column]]:
    x, y = F.col("x"), F.col("y")
    return [
        ("bad_coordinates", _missing(x) | _missing(y) | ((x == 0) & (y == 0))),
        ("bad_date", parse_observation_date("observation_date").isNull()),
        (
            "bad_count",
            F.col("observation_count").isNotNull()
            & normalise_count("observation_count").isNull(),
        ),
        (
            "missing_name",
            F.col("common_name").isNull()
            | ~F.col("common_name").rlike(r"(?U)\S")
            | F.col("scientific_name").isNull(),
        ),
        ("missing_category", F.col("category").isNull()),
    ]


def with_sighting_reasons(sightings: DataFrame) -> DataFrame:
    """All sighting columns plus ``reasons`` (empty when the row is clean)."""
    return sightings.withColumn("reasons", _reasons(sighting_rules()))


def quarantine_bad_sightings(sightings: DataFrame) -> DataFrame:
    """obs_id, last_edited, reasons of every row failing a rule (repeats repeat)."""
    return (
        with_sighting_reasons(sightings)
        .where(F.size("reasons") > 0)
        .select("obs_id", "last_edited", "reasons")
    )


def split_sightings(sightings: DataFrame, quarantine_path: str, clean_path: str) -> None:
    """Job: write failing rows (all columns and reasons) and clean rows apart.

    Every input row lands in exactly one of the two tables.  The reasons are
    computed in one projection; both outputs are filters of that projection.
    """
    checked = with_sighting_reasons(sightings)
    checked.where(F.size("reasons") > 0).write.mode("overwrite").parquet(quarantine_path)
    checked.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(
        clean_path
    )


def checklist_rules() -> list[tuple[str, Column]]:
    d = F.col("duration_minutes")
    dist = F.col("effort_distance_km")
    return [
        ("bad_duration", d.isNotNull() & ~d.between(1, 1440)),
        ("missing_distance", (F.col("protocol") == F.lit("Traveling")) & dist.isNull()),
        ("bad_distance", dist < 0),
        ("bad_party", F.col("number_observers").isNull() | (F.col("number_observers") < 1)),
        (
            "bad_time",
            F.col("time_started").isNotNull()
            & ~F.col("time_started").rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"),
        ),
    ]


def quarantine_bad_checklists(checklists: DataFrame) -> DataFrame:
    """checklist_id, reasons of every checklist failing an effort rule."""
    return (
        checklists.withColumn("reasons", _reasons(checklist_rules()))
        .where(F.size("reasons") > 0)
        .select("checklist_id", "reasons")
    )


def write_checklist_quarantine(checklists: DataFrame, path: str) -> None:
    """Job: store failing checklists (all columns and reasons)."""
    (
        checklists.withColumn("reasons", _reasons(checklist_rules()))
        .where(F.size("reasons") > 0)
        .write.mode("overwrite")
        .parquet(path)
    )


def latest_sighting_revisions(sightings: DataFrame) -> DataFrame:
    """The latest version (greatest last_edited) of every record, all columns.

    Few records have several versions, so picking one before the shuffle would
    save little and sort all rows once more; rows go to their record's task first.
    Rows equal in (obs_id, last_edited) are full copies, so the pick is exact.
    """
    cols = [c for c in sightings.columns if c != "obs_id"]
    return (
        sightings.repartition("obs_id")
        .groupBy("obs_id")
        .agg(F.max_by(F.struct(*cols), "last_edited").alias("_r"))
        .select("obs_id", *[F.col(f"_r.{c}").alias(c) for c in cols])
    )


def exact_duplicate_sightings(sightings: DataFrame) -> DataFrame:
    """obs_id, last_edited, copies for full rows occurring twice or more.

    Null counts as equal to null and NaN to NaN.  Rows of one record version are
    told apart by a 64-bit hash of all columns and of which are null, so that
    grouping holds and moves three short columns, not whole rows.
    """
    cols = [c for c in SIGHTING_COLUMNS if c in sightings.columns]
    whole = F.xxhash64(*cols, *(F.isnull(c) for c in cols))
    return (
        sightings.groupBy("obs_id", "last_edited", whole.alias("_row"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("obs_id", "last_edited", "copies")
    )


def export_release_changes(sightings: DataFrame, earlier: str, later: str) -> DataFrame:
    """obs_id, change, changed_columns of records added or changed between two releases.

    The release at an instant (UTC text) holds every record's latest version
    saved before it.  Both releases come from one grouping of the export.
    """
    cols = sorted(c for c in sightings.columns if c not in ("obs_id", "last_edited"))
    saved = F.col("last_edited")
    row = F.struct("last_edited", *cols)

    def release(instant: str) -> Column:
        before = saved < F.to_timestamp(F.lit(f"{instant}+00:00"))
        return F.max_by(F.when(before, row), F.when(before, saved))

    both = (
        sightings.repartition("obs_id")
        .groupBy("obs_id")
        .agg(release(earlier).alias("old"), release(later).alias("new"))
    )
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in cols])
    )
    added = F.col("old").isNull()
    return both.where(
        F.col("new").isNotNull() & (added | (F.col("old.last_edited") < F.col("new.last_edited")))
    ).select(
        "obs_id",
        F.when(added, "added").otherwise("changed").alias("change"),
        F.when(added, F.array().cast("array<string>")).otherwise(differing).alias("changed_columns"),
    )


def late_edit_lag_profile(sightings: DataFrame) -> DataFrame:
    """bucket, n_rows, n_records: days from the observation to its saved version."""
    lag = F.datediff(utc_day("last_edited"), parse_observation_date("observation_date"))
    bucket = (
        F.when(lag.isNull(), "unknown")
        .when(lag < 0, "<0")
        .when(lag == 0, "0")
        .when(lag == 1, "1")
        .when(lag <= 7, "2-7")
        .when(lag <= 30, "8-30")
        .when(lag <= 365, "31-365")
        .otherwise(">365")
    )
    return (
        sightings.select(bucket.alias("bucket"), "obs_id")
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("obs_id").alias("n_records"))
    )


def orphan_sightings(sightings: DataFrame, checklists: DataFrame) -> DataFrame:
    """obs_id, last_edited, checklist_id, reasons for rows disagreeing with their checklist.

    A left join on checklist_id (unique in checklists); adaptive execution
    splits a hot checklist's partition if one holds many rows.
    """
    c = checklists.select(
        F.col("checklist_id").alias("_cid"),
        F.col("x").alias("_cx"),
        F.col("y").alias("_cy"),
        F.col("observation_date").alias("_cdate"),
    )
    j = sightings.select(
        "obs_id", "last_edited", "checklist_id", "x", "y", "observation_date"
    ).join(c, F.col("checklist_id") == F.col("_cid"), "left")
    x, y = F.col("x"), F.col("y")
    same_place = finite(x) & finite(y) & (x == F.col("_cx")) & (y == F.col("_cy"))
    parsed = parse_observation_date("observation_date")
    missing = F.col("_cid").isNull()
    rules = [
        ("no_checklist", missing),
        ("location_differs", ~missing & ~F.coalesce(same_place, F.lit(False))),
        (
            "date_differs",
            ~missing & (parsed.isNull() | (parsed != F.col("_cdate"))),
        ),
    ]
    return (
        j.withColumn("reasons", _reasons(rules))
        .where(F.size("reasons") > 0)
        .select("obs_id", "last_edited", "checklist_id", "reasons")
    )


def name_variant_groups(sightings: DataFrame) -> DataFrame:
    """norm_name, n_variants, n_rows, variants for names differing in form only.

    Raw names are first reduced to (name, rows) by a partial aggregation; the
    Unicode normalisation then runs once per distinct spelling.
    """
    names = (
        sightings.where(F.col("common_name").isNotNull())
        .groupBy("common_name")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        names.withColumn("norm_name", normalised_name(F.col("common_name")))
        .groupBy("norm_name")
        .agg(
            F.count(F.lit(1)).alias("n_variants"),
            F.sum("_rows").cast("bigint").alias("n_rows"),
            F.array_sort(F.collect_list("common_name")).alias("variants"),
        )
        .where(F.col("n_variants") >= 2)
    )


def taxonomy_name_mismatches(sightings: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """common_name, scientific_name, n_rows, suggested_name for unknown name pairs."""
    pairs = sightings.groupBy("common_name", "scientific_name").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    tax = taxonomy.select(
        F.col("common_name").alias("_tc"), F.col("scientific_name").alias("_ts")
    )
    unknown = pairs.join(
        tax,
        (pairs["common_name"] == tax["_tc"]) & (pairs["scientific_name"] == tax["_ts"]),
        "left_anti",
    )
    norm_tax = taxonomy.select(
        F.col("common_name").alias("suggested_name"),
        normalised_name(F.col("common_name")).alias("_norm"),
    )
    return (
        unknown.withColumn("_norm", normalised_name(F.col("common_name")))
        .join(norm_tax, "_norm", "left")
        .select("common_name", "scientific_name", "n_rows", "suggested_name")
    )
