"""Species totals over time and space, from the prepared observation table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from avimap.functions.counts import normalise_count
from avimap.functions.dates import parse_bound
from avimap.sources.csv import write_report_csv

DEFAULT_START = "02/21/2015"
DEFAULT_END = "05/22/2015"


def _n() -> F.Column:
    return normalise_count("observation_count")


def _n0() -> F.Column:
    """The normalised count with null read as 0."""
    return F.coalesce(normalise_count("observation_count"), F.lit(0))


def species_totals_all(tagged: DataFrame) -> DataFrame:
    """common_name, num_observations over the whole table (null name is a group)."""
    return tagged.groupBy("common_name").agg(
        F.sum(_n()).cast("bigint").alias("num_observations")
    )


def species_totals_in_period(
    tagged: DataFrame,
    start: str | _dt.date = DEFAULT_START,
    end: str | _dt.date = DEFAULT_END,
) -> DataFrame:
    """common_name, num_observations between two dates, largest first.

    Bounds are ``MM/dd/yyyy`` texts validated on the driver before any work;
    they reach the scan as date literals, so Parquet can skip row groups.
    Ties are broken by name, and null totals sort last.
    """
    lo, hi = parse_bound(start), parse_bound(end)
    return (
        tagged.where(F.col("observation_date").between(F.lit(lo), F.lit(hi)))
        .groupBy("common_name")
        .agg(F.sum(_n()).cast("bigint").alias("num_observations"))
        .orderBy(F.desc_nulls_last("num_observations"), F.asc_nulls_first("common_name"))
    )


def write_species_totals_report(result: DataFrame, output_path: str) -> None:
    """Write the period totals as one headered CSV file, keeping their order."""
    write_report_csv(
        result,
        output_path,
        ordered_by=[F.desc_nulls_last("num_observations"), F.asc_nulls_first("common_name")],
    )


def species_monthly_totals(tagged: DataFrame) -> DataFrame:
    """common_name, month, n_rows, total_observations (dated rows only)."""
    return (
        tagged.where(F.col("observation_date").isNotNull())
        .groupBy("common_name", F.trunc("observation_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(_n()).cast("bigint").alias("total_observations"),
        )
    )


def species_range_extent(tagged: DataFrame) -> DataFrame:
    """Bounding box, date span, number of zones and rows per name."""
    return tagged.groupBy("common_name").agg(
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
        F.min("y").alias("min_y"),
        F.max("y").alias("max_y"),
        F.min("observation_date").alias("first_date"),
        F.max("observation_date").alias("last_date"),
        F.countDistinct("zone_id").alias("n_zones"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def sliding_7day_species_totals(tagged: DataFrame, days: int = 7) -> DataFrame:
    """common_name, end_date, total_7d, rows_7d: rolling totals per reported day.

    Rows are first reduced to one per (name, day); the rolling sum is a range
    window over those daily totals, so a busy species costs one row per day,
    not one per sighting.
    """
    daily = (
        tagged.where(F.col("observation_date").isNotNull() & F.col("common_name").isNotNull())
        .groupBy("common_name", F.col("observation_date").alias("end_date"))
        .agg(F.sum(_n0()).cast("bigint").alias("_t"), F.count(F.lit(1)).alias("_r"))
    )
    day_no = F.unix_date("end_date")
    w = (
        Window.partitionBy("common_name")
        .orderBy(day_no)
        .rangeBetween(-(days - 1), 0)
    )
    return daily.select(
        "common_name",
        "end_date",
        F.sum("_t").over(w).cast("bigint").alias("total_7d"),
        F.sum("_r").over(w).cast("bigint").alias("rows_7d"),
    )


def species_rank_change(
    tagged: DataFrame,
    first: tuple[str, str] = ("2015-01-01", "2015-12-31"),
    second: tuple[str, str] = ("2016-01-01", "2016-12-31"),
) -> DataFrame:
    """common_name, rank_2015, rank_2016, change between two periods.

    Totals per (name, period) come from one aggregation; ranks are
    ``row_number`` windows over those totals (ties by name).
    """
    f0, f1 = (_dt.date.fromisoformat(d) for d in first)
    s0, s1 = (_dt.date.fromisoformat(d) for d in second)
    d = F.col("observation_date")
    period = F.when(d.between(F.lit(f0), F.lit(f1)), F.lit(1)).when(
        d.between(F.lit(s0), F.lit(s1)), F.lit(2)
    )
    totals = (
        tagged.where(F.col("common_name").isNotNull())
        .select("common_name", period.alias("period"), _n0().alias("n"))
        .where(F.col("period").isNotNull())
        .groupBy("common_name", "period")
        .agg(F.sum("n").cast("bigint").alias("total"))
    )
    w = Window.partitionBy("period").orderBy(F.desc("total"), F.asc("common_name"))
    ranked = totals.withColumn("rank", F.row_number().over(w).cast("int"))
    wide = ranked.groupBy("common_name").agg(
        F.max(F.when(F.col("period") == 1, F.col("rank"))).alias("rank_2015"),
        F.max(F.when(F.col("period") == 2, F.col("rank"))).alias("rank_2016"),
    )
    return wide.select(
        "common_name",
        "rank_2015",
        "rank_2016",
        (F.col("rank_2015") - F.col("rank_2016")).cast("int").alias("change"),
    )


def species_yearly_zone_change(
    tagged: DataFrame, years: tuple[int, ...] = (2015, 2016)
) -> DataFrame:
    """zone_id, common_name, year, prev_total, curr_total, change.

    One aggregation per (zone, name) computes the yearly sums needed as
    conditional sums; each requested year then becomes a row when the pair
    has rows in that year or the year before.
    """
    yr = F.year("observation_date")
    needed = sorted({y for y in years} | {y - 1 for y in years})
    base = tagged.where(
        F.col("observation_date").isNotNull() & F.col("common_name").isNotNull()
    ).where(yr.isin(needed))
    aggs = []
    for y in needed:
        aggs.append(F.sum(F.when(yr == y, _n0()).otherwise(0)).cast("bigint").alias(f"s{y}"))
        aggs.append(F.max(F.when(yr == y, F.lit(1)).otherwise(0)).alias(f"h{y}"))
    wide = base.groupBy("zone_id", "common_name").agg(*aggs)
    rows = F.array(
        *[
            F.when(
                (F.col(f"h{y}") == 1) | (F.col(f"h{y - 1}") == 1),
                F.struct(
                    F.lit(y).alias("year"),
                    F.col(f"s{y - 1}").alias("prev_total"),
                    F.col(f"s{y}").alias("curr_total"),
                ),
            )
            for y in years
        ]
    )
    return (
        wide.select("zone_id", "common_name", F.explode(F.array_compact(rows)).alias("r"))
        .select(
            "zone_id",
            "common_name",
            F.col("r.year").cast("int").alias("year"),
            F.col("r.prev_total").alias("prev_total"),
            F.col("r.curr_total").alias("curr_total"),
            (F.col("r.curr_total") - F.col("r.prev_total")).alias("change"),
        )
    )


def species_first_arrival(tagged: DataFrame) -> DataFrame:
    """common_name, year, first_date, first_zones, n_days.

    The days on which a name was reported come first, as plain counts; zones are
    gathered only from the rows of each first day.
    """
    dated = tagged.where(F.col("observation_date").isNotNull() & F.col("common_name").isNotNull())
    year = F.year("observation_date").cast("int").alias("year")
    days = dated.select("common_name", "observation_date").distinct()
    first = days.groupBy("common_name", year).agg(
        F.min("observation_date").alias("observation_date"), F.count(F.lit(1)).alias("n_days")
    )
    on_first_day = dated.select("common_name", "observation_date", "zone_id").join(first, ["common_name", "observation_date"])
    return on_first_day.groupBy("common_name", "year", F.col("observation_date").alias("first_date"), "n_days").agg(
        F.array_sort(F.collect_set("zone_id")).alias("first_zones")
    ).select("common_name", "year", "first_date", "first_zones", "n_days")


def species_totals_by_family(tagged: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """family, n_rows, total_observations, n_taxa through an exact name match.

    The species list is a fixed-size reference table; Spark broadcasts it from
    its measured size, so the tagged rows are not shuffled for the join.
    """
    tax = taxonomy.select(
        F.col("common_name").alias("_tax_name"), F.col("family").alias("family")
    )
    joined = tagged.join(tax, tagged["common_name"] == tax["_tax_name"], "left")
    return joined.groupBy("family").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(_n()).cast("bigint").alias("total_observations"),
        F.countDistinct("_tax_name").alias("n_taxa"),
    )


def species_totals_report(
    tagged: DataFrame,
    output_path: str,
    start: str | _dt.date = DEFAULT_START,
    end: str | _dt.date = DEFAULT_END,
) -> DataFrame:
    """Job: validate the bounds, total the period and write the one-file CSV report.

    Bad bounds raise before any Spark work.  Returns the written report.
    """
    result = species_totals_in_period(tagged, start, end)
    write_species_totals_report(result, output_path)
    return tagged.sparkSession.read.option("header", True).schema(
        "common_name string, num_observations bigint"
    ).csv(output_path)
