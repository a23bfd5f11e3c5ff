"""Every report as a function of (spark, tables_dir).

``tables_dir`` is a folder holding one Parquet table per name
(``sightings.parquet``, ``zones.parquet``, ``checklists.parquet``,
``taxonomy.parquet``).  Reports that work on tagged observations read the
prepared table of that folder (built once, see ``prepare.tagged_observations``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from avimap.functions.counts import normalise_count
from avimap.functions.dates import parse_observation_date
from avimap.operators.thin_borders import thin_borders
from avimap.plans import checklists as ck
from avimap.plans import quality, range_report, species, species_records, zone_share, zones
from avimap.plans.daily_totals import store_daily_totals
from avimap.plans.layers import NAD83_PRJ
from avimap.plans.prepare import prepared, tagged_checklists, tagged_observations
from avimap.session import work_path
from avimap.sources import tables
from avimap.sources.csv import read_report_csv
from avimap.sources.shapefile import write_layer


def _sightings(spark: SparkSession, d: str) -> DataFrame:
    return tables.sightings(spark, d)


def _latest(spark: SparkSession, d: str, *columns: str) -> DataFrame:
    """These columns of every record's latest version; Spark moves no others to find it."""
    return quality.latest_sighting_revisions(_sightings(spark, d).select("obs_id", "last_edited", *columns))


# Parsing -----------------------------------------------------------------


def count_normalise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw count text and its number of birds."""
    return (
        _sightings(spark, tables_dir)
        .select("observation_count")
        .distinct()
        .select("observation_count", normalise_count("observation_count").alias("n"))
    )


def observation_date_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw date text and its strictly parsed day."""
    return (
        _sightings(spark, tables_dir)
        .select("observation_date")
        .distinct()
        .select("observation_date", parse_observation_date("observation_date").alias("observation_day"))
    )


# Tagging -----------------------------------------------------------------


def zone_tagging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sighting rows joined to the zones containing them (the prepared rows)."""
    return prepared(spark, tables_dir)


def prepare_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared observation table of the folder."""
    return prepared(spark, tables_dir)


def checklist_zone_tagging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checklists joined to the zones containing their location."""
    return tagged_checklists(spark, tables_dir).select("checklist_id", "zone_id", "observation_date")


def unmatched_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.unmatched_sightings(_sightings(spark, tables_dir), tagged_observations(spark, tables_dir))


def multi_zone_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.multi_zone_sightings(tagged_observations(spark, tables_dir))


def zones_without_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.zones_without_sightings(prepared(spark, tables_dir), tables.zones(spark, tables_dir))


# Zone shares ---------------------------------------------------------------


def zone_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_share.zone_totals(prepared(spark, tables_dir))


def zone_species_totals(
    spark: SparkSession, tables_dir: str, species_name: str = zone_share.DEFAULT_SPECIES
) -> DataFrame:
    return zone_share.zone_species_totals(prepared(spark, tables_dir), species_name)


def zone_species_share(
    spark: SparkSession, tables_dir: str, species_name: str = zone_share.DEFAULT_SPECIES
) -> DataFrame:
    return zone_share.zone_species_share(prepared(spark, tables_dir), species_name)


def zone_species_share_layer(
    spark: SparkSession, tables_dir: str, species_name: str = zone_share.DEFAULT_SPECIES
) -> DataFrame:
    """Export the species' share layer as a shapefile set and return its rows."""
    layer = zone_share.zone_species_share_layer(
        prepared(spark, tables_dir), tables.zones(spark, tables_dir), species_name
    )
    write_layer(layer, work_path(spark, "share-layer", unique=True), name="share", prj=NAD83_PRJ)
    return layer


def region_share_layer(
    spark: SparkSession, tables_dir: str, species_name: str = zone_share.DEFAULT_SPECIES
) -> DataFrame:
    """One species' share per region, each region being the zones that share a first digit."""
    return zone_share.region_share_layer(prepared(spark, tables_dir), tables.zones(spark, tables_dir), species_name)


def simplified_zone_layer(spark: SparkSession, tables_dir: str, tolerance: float = 0.01) -> DataFrame:
    """Zone borders with fewer vertices, for maps that draw fast; neighbours still share their borders."""
    return thin_borders(tables.zones(spark, tables_dir), tolerance)


def zone_share_clusters(
    spark: SparkSession, tables_dir: str, species_name: str = zone_share.DEFAULT_SPECIES
) -> DataFrame:
    """Where neighbouring zones have a high or low share of one species."""
    layer = zone_share.zone_species_share_layer(
        prepared(spark, tables_dir), tables.zones(spark, tables_dir), species_name
    )
    return zone_share.zone_share_clusters(layer)


def all_species_zone_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_share.all_species_zone_shares(prepared(spark, tables_dir))


def zone_monthly_share(
    spark: SparkSession, tables_dir: str, species_name: str = zone_share.DEFAULT_SPECIES
) -> DataFrame:
    return zone_share.zone_monthly_share(prepared(spark, tables_dir), species_name)


def category_totals_per_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_share.category_totals_per_zone(prepared(spark, tables_dir))


def zone_species_richness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_share.zone_species_richness(prepared(spark, tables_dir))


def approx_zone_species_richness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_share.approx_zone_species_richness(prepared(spark, tables_dir))


def top_species_per_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_share.top_species_per_zone(prepared(spark, tables_dir))


def daily_totals_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Birds counted per zone, name and day, as a stored table that other reports can add up."""
    return store_daily_totals(prepared(spark, tables_dir), work_path(spark, "daily-totals", unique=True))


# Species -------------------------------------------------------------------


def species_totals_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return species.species_totals_all(prepared(spark, tables_dir))


def species_totals_in_period(
    spark: SparkSession,
    tables_dir: str,
    start: str = species.DEFAULT_START,
    end: str = species.DEFAULT_END,
) -> DataFrame:
    """Write the period's totals as a one-file CSV report and return them."""
    totals = species.species_totals_in_period(prepared(spark, tables_dir), start, end)
    species.write_species_totals_report(totals, work_path(spark, "period-totals", unique=True))
    return totals


def species_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return species.species_monthly_totals(prepared(spark, tables_dir))


def species_range_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return species.species_range_extent(prepared(spark, tables_dir))


def sliding_7day_species_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return species.sliding_7day_species_totals(prepared(spark, tables_dir))


def species_rank_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return species.species_rank_change(prepared(spark, tables_dir))


def species_yearly_zone_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return species.species_yearly_zone_change(prepared(spark, tables_dir))


def species_first_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return species.species_first_arrival(prepared(spark, tables_dir))


def species_totals_by_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    return species.species_totals_by_family(prepared(spark, tables_dir), tables.taxonomy(spark, tables_dir))


# Ranges --------------------------------------------------------------------


def dataset_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return range_report.dataset_extent(prepared(spark, tables_dir))


def range_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return range_report.range_counts(prepared(spark, tables_dir))


def space_time_range_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the range report job (profile, counts, one-file CSV) and return the rows it wrote."""
    tagged = prepared(spark, tables_dir)
    query = range_report.RangeQuery.parse()
    rows = range_report.range_rows(tagged, query)
    out = work_path(spark, "range-report", unique=True)
    report = range_report.space_time_range_report(tagged, out, query)
    return read_report_csv(spark, out, rows.schema) if report.written else rows


def range_zone_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return range_report.range_zone_summary(prepared(spark, tables_dir))


# Quality -------------------------------------------------------------------


def quarantine_bad_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write failing and clean rows to tables of their own and list the failing ones."""
    home = work_path(spark, "checked-sightings", unique=True)
    quality.split_sightings(_sightings(spark, tables_dir), f"{home}/quarantine", f"{home}/clean")
    return spark.read.parquet(f"{home}/quarantine").select("obs_id", "last_edited", "reasons")


def latest_sighting_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.latest_sighting_revisions(_sightings(spark, tables_dir))


def exact_duplicate_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.exact_duplicate_sightings(_sightings(spark, tables_dir))


def late_edit_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_edit_lag_profile(_sightings(spark, tables_dir))


def quarantine_bad_checklists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write failing checklists with their reasons to a table and list them."""
    checklists = tables.checklists(spark, tables_dir)
    quality.write_checklist_quarantine(checklists, work_path(spark, "checked-checklists", unique=True))
    return quality.quarantine_bad_checklists(checklists)


def export_release_changes(
    spark: SparkSession, tables_dir: str, earlier: str = "2016-01-01 00:00:00", later: str = "2017-01-01 00:00:00"
) -> DataFrame:
    """Records added or changed between the releases at two instants (UTC)."""
    return quality.export_release_changes(_sightings(spark, tables_dir), earlier, later)


def orphan_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_sightings(_sightings(spark, tables_dir), tables.checklists(spark, tables_dir))


def name_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.name_variant_groups(_sightings(spark, tables_dir))


def taxonomy_name_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.taxonomy_name_mismatches(_sightings(spark, tables_dir), tables.taxonomy(spark, tables_dir))


# Checklists ----------------------------------------------------------------


def checklist_reporting_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ck.checklist_reporting_rate(_sightings(spark, tables_dir), tagged_checklists(spark, tables_dir))


def effort_normalised_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ck.effort_normalised_rates(_sightings(spark, tables_dir), tagged_checklists(spark, tables_dir))


def observer_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ck.observer_activity_summary(_sightings(spark, tables_dir), tables.checklists(spark, tables_dir))


def species_cooccurrence_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ck.species_cooccurrence_pairs(_sightings(spark, tables_dir))


def hotspot_localities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ck.hotspot_localities(_sightings(spark, tables_dir), tables.checklists(spark, tables_dir))


def shared_checklist_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = _latest(spark, tables_dir, "checklist_id", "common_name", "observation_count")
    return ck.shared_checklist_dedup(latest, tables.checklists(spark, tables_dir))


def observer_life_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = _latest(spark, tables_dir, "observer_id", "common_name", "observation_date")
    return ck.observer_life_lists(latest, tagged_observations(spark, tables_dir))


def species_presence_absence(
    spark: SparkSession, tables_dir: str, species_name: str = zone_share.DEFAULT_SPECIES
) -> DataFrame:
    """Every complete checklist, with whether it reports one species."""
    latest = _latest(spark, tables_dir, "checklist_id", "common_name", "observation_count")
    return ck.species_presence_absence(latest, tables.checklists(spark, tables_dir), species_name)


def observer_zone_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zones each observer visited, with the first and last date."""
    return ck.observer_zone_coverage(tagged_checklists(spark, tables_dir))


def observer_target_species(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Species often reported in a zone that an observer who visits it never reported."""
    latest = _latest(spark, tables_dir, "checklist_id", "observer_id", "category", "common_name")
    return ck.observer_target_species(latest, tagged_checklists(spark, tables_dir))


# Zones ---------------------------------------------------------------------


def zone_geometry_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.zone_geometry_profile(tables.zones(spark, tables_dir))


def zone_sighting_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.zone_sighting_density(prepared(spark, tables_dir), tables.zones(spark, tables_dir))


def grid_cell_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.grid_cell_heatmap(_sightings(spark, tables_dir))


def approx_grid_distinct_observers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.approx_grid_distinct_observers(_sightings(spark, tables_dir))


def category_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tagged rows of the four training categories (see ``classify``)."""
    from avimap.plans.classify import training_rows

    return training_rows(prepared(spark, tables_dir)).select(
        "obs_id", "zone_id", "common_name", "scientific_name", "category"
    )


# Category classifier ---------------------------------------------------------


def _training(spark: SparkSession, tables_dir: str) -> DataFrame:
    from avimap.plans.classify import training_rows

    return training_rows(prepared(spark, tables_dir))


def name_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    from avimap.plans.classify import name_tokens as tokens

    return tokens(_training(spark, tables_dir))


def hashed_name_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    from avimap.plans.classify import hashed_name_features as features

    return features(_training(spark, tables_dir))


def category_label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    from avimap.plans.classify import category_label_index as index

    return index(_training(spark, tables_dir))


def holdout_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    from avimap.plans.classify import holdout_split as split

    return split(_training(spark, tables_dir), seed)


def category_prediction(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Train, tune and evaluate the classifier; one summary row."""
    from avimap.plans import category_jobs

    return category_jobs.category_prediction(spark, tables_dir, seed)


def category_model_tuning(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    from avimap.plans import category_jobs

    return category_jobs.category_model_tuning(spark, tables_dir, seed)


def category_scoring(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    from avimap.plans import category_jobs

    return category_jobs.category_scoring(spark, tables_dir, seed)


def category_job_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five rows that the category classifier reads and ten held-out rows that it scored."""
    columns = ["common_name", "scientific_name", "category"]
    nothing = [F.lit(None).cast("double").alias(c) for c in ("label", "prediction")]
    read = category_filter(spark, tables_dir).limit(5)
    scored = category_scoring(spark, tables_dir).limit(10)
    return read.select(F.lit("input").alias("preview"), *columns, *nothing).unionByName(
        scored.select(F.lit("prediction").alias("preview"), *columns, "label", "prediction")
    )


def category_batch_scoring(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    from avimap.plans import category_jobs

    return category_jobs.category_batch_scoring(spark, tables_dir, seed)


def category_model_grouped_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    from avimap.plans import category_jobs

    return category_jobs.category_model_grouped_split(spark, tables_dir, seed)


# Sketches and nearest zones -------------------------------------------------


def approx_heavy_hitter_species(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The most reported names in the raw export, from mergeable summaries."""
    from avimap.operators.sketches import heavy_hitters

    return heavy_hitters(_sightings(spark, tables_dir), "common_name", top).select(
        F.col("item").alias("common_name"), F.col("est_rows").cast("bigint").alias("est_rows")
    )


def approx_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the flock size per name."""
    from avimap.operators.sketches import count_quantiles

    rows = prepared(spark, tables_dir).select(
        "common_name", normalise_count("observation_count").alias("n")
    )
    return count_quantiles(rows, "common_name", "n").select(
        "common_name", "n_values", F.col("p50").cast("int"), F.col("p90").cast("int")
    )


def nearest_zone_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest zone and distance for distinct sighting points in no zone."""
    from avimap.operators.nearest import nearest_zone
    from avimap.operators.spatial_join import finite

    unmatched = zones.unmatched_sightings(_sightings(spark, tables_dir), tagged_observations(spark, tables_dir))
    points = unmatched.where(finite(F.col("x")) & finite(F.col("y"))).select("x", "y").distinct()
    return nearest_zone(points, tables.zones(spark, tables_dir))


# Layers ----------------------------------------------------------------------


def layer_export(
    spark: SparkSession, tables_dir: str, species_name: str = zone_share.DEFAULT_SPECIES
) -> DataFrame:
    """The species-share layer written as a shapefile set and read back."""
    from avimap.plans.layers import export_share_layer
    from avimap.session import work_path

    folder = work_path(spark, "share-layer", unique=True)
    return export_share_layer(
        prepared(spark, tables_dir), tables.zones(spark, tables_dir), folder, species_name
    )


def zone_species_frequency_layer(
    spark: SparkSession, tables_dir: str, species_name: str = zone_share.DEFAULT_SPECIES
) -> DataFrame:
    """Share of complete checklists reporting one species per zone, with geometry."""
    return ck.zone_species_frequency_layer(
        _sightings(spark, tables_dir),
        tagged_checklists(spark, tables_dir),
        tables.zones(spark, tables_dir),
        species_name,
    )


def species_frequency_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each species' yearly share of complete checklists reporting it."""
    return ck.species_frequency_trend(_sightings(spark, tables_dir), tables.checklists(spark, tables_dir))


# Clean species records -----------------------------------------------------


def species_level_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved latest records by species, shared outings counted once."""
    names = ("sightings", "checklists", "taxonomy")
    return species_records.species_level_records(*(tables.read_table(spark, tables_dir, n) for n in names))


def _stored_species_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean species records, written once for a report that reads them several times."""
    path = work_path(spark, "species-records", unique=True)
    species_level_records(spark, tables_dir).write.parquet(path)
    return spark.read.parquet(path)


def unsupported_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Species reports that no other observer backs up, for expert review."""
    return species_records.unsupported_records(_stored_species_records(spark, tables_dir))


def species_range_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The range of every species as one polygon, with its extent and occupied cells."""
    return species_records.species_range_maps(_stored_species_records(spark, tables_dir))


def conservation_priority_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Few zones that together hold every species, most useful first."""
    records = species_level_records(spark, tables_dir)
    return species_records.conservation_priority_zones(records, tables.zones(spark, tables_dir))


def species_encounter_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that a held-out complete checklist reports the species, with its map stored."""
    from avimap.plans import encounter

    presence = species_presence_absence(spark, tables_dir)
    path = work_path(spark, "encounter-model", unique=True)
    return encounter.species_encounter_model(presence, tables.zones(spark, tables_dir), path)
