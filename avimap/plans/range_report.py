"""Space-time range reports over the prepared observation table."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from avimap.functions.counts import normalise_count
from avimap.functions.dates import parse_bound
from avimap.sources.csv import write_report_csv

DEFAULT_DATES = ("02/21/2015", "05/22/2015")
DEFAULT_BOX = (-120.0, 34.0, -118.0, 36.0)


@dataclass(frozen=True)
class RangeQuery:
    """A closed date range and a closed box; reversed bounds match nothing."""

    start: _dt.date
    end: _dt.date
    xmin: float
    ymin: float
    xmax: float
    ymax: float

    @classmethod
    def parse(
        cls,
        start: str | _dt.date = DEFAULT_DATES[0],
        end: str | _dt.date = DEFAULT_DATES[1],
        box: tuple[float, float, float, float] = DEFAULT_BOX,
    ) -> "RangeQuery":
        xmin, ymin, xmax, ymax = (float(v) for v in box)
        return cls(parse_bound(start), parse_bound(end), xmin, ymin, xmax, ymax)

    def predicate(self) -> Column:
        """Plain column comparisons, so Parquet receives them as pushed filters."""
        return (
            (F.col("observation_date") >= F.lit(self.start))
            & (F.col("observation_date") <= F.lit(self.end))
            & (F.col("x") >= F.lit(self.xmin))
            & (F.col("x") <= F.lit(self.xmax))
            & (F.col("y") >= F.lit(self.ymin))
            & (F.col("y") <= F.lit(self.ymax))
        )


def dataset_extent(tagged: DataFrame) -> DataFrame:
    """min/max of x, y and date over all tagged rows, plus the row count."""
    return tagged.agg(
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
        F.min("y").alias("min_y"),
        F.max("y").alias("max_y"),
        F.min("observation_date").alias("min_date"),
        F.max("observation_date").alias("max_date"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def range_counts(tagged: DataFrame, query: RangeQuery | None = None) -> DataFrame:
    """total_rows, matched_rows in one pass (the filter becomes a count_if)."""
    q = query or RangeQuery.parse()
    return tagged.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.coalesce(q.predicate(), F.lit(False))).alias("matched_rows"),
    )


def range_profile(tagged: DataFrame, query: RangeQuery | None = None) -> DataFrame:
    """Extent of all rows and both counts, from a single scan."""
    q = query or RangeQuery.parse()
    return tagged.agg(
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
        F.min("y").alias("min_y"),
        F.max("y").alias("max_y"),
        F.min("observation_date").alias("min_date"),
        F.max("observation_date").alias("max_date"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.coalesce(q.predicate(), F.lit(False))).alias("matched_rows"),
    )


def range_rows(tagged: DataFrame, query: RangeQuery | None = None) -> DataFrame:
    """x, y, obs_id, observation_date of the rows inside the range."""
    q = query or RangeQuery.parse()
    return tagged.where(q.predicate()).select("x", "y", "obs_id", "observation_date")


@dataclass(frozen=True)
class RangeReport:
    """What the range report job found and did."""

    min_x: float | None
    max_x: float | None
    min_y: float | None
    max_y: float | None
    min_date: _dt.date | None
    max_date: _dt.date | None
    total_rows: int
    matched_rows: int
    written: bool
    message: str


def space_time_range_report(
    tagged: DataFrame,
    output_path: str,
    query: RangeQuery | None = None,
    *,
    write_empty: bool = False,
) -> RangeReport:
    """Job: profile the table, count matches and write the matching rows as CSV.

    The extent and both counts come from one aggregation.  When rows match,
    they are written with a header as one CSV file, replacing earlier output;
    when none match, nothing is written (earlier output stays) unless
    ``write_empty`` is set, and the returned report says so.
    """
    q = query or RangeQuery.parse()
    p = range_profile(tagged, q).first()
    matched = int(p["matched_rows"])
    if matched > 0 or write_empty:
        write_report_csv(range_rows(tagged, q), output_path)
        written, msg = True, f"wrote {matched} rows to {output_path}"
    else:
        written, msg = False, "no rows matched; earlier output left in place"
    return RangeReport(
        p["min_x"],
        p["max_x"],
        p["min_y"],
        p["max_y"],
        p["min_date"],
        p["max_date"],
        int(p["total_rows"]),
        matched,
        written,
        msg,
    )


def range_zone_summary(tagged: DataFrame, query: RangeQuery | None = None) -> DataFrame:
    """zone_id, n_rows, total_observations, n_species of the range's rows."""
    q = query or RangeQuery.parse()
    return (
        tagged.where(q.predicate())
        .groupBy("zone_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(normalise_count("observation_count")).cast("bigint").alias("total_observations"),
            F.countDistinct("common_name").alias("n_species"),
        )
    )


def multi_box_range_counts(
    tagged: DataFrame,
    boxes: DataFrame,
    start: str | _dt.date = DEFAULT_DATES[0],
    end: str | _dt.date = DEFAULT_DATES[1],
    *,
    cell_size: float = 0.125,
) -> DataFrame:
    """box_id, n_rows: rows inside each of many boxes, all in one job.

    ``boxes`` has ``box_id, xmin, ymin, xmax, ymax``.  Instead of one scan per
    box, every box is cut into the grid cells it covers and the dated rows are
    equi-joined to those cells; the exact box test then runs on the joined
    pairs.  Each row has one cell, so a (row, box) pair is counted once.  The
    box table is broadcast when small; boxes with no rows get 0.
    """
    lo, hi = parse_bound(start), parse_bound(end)
    inv = 1.0 / cell_size
    cells = boxes.select(
        "box_id",
        "xmin",
        "ymin",
        "xmax",
        "ymax",
        F.explode(F.sequence(F.floor(F.col("xmin") * inv), F.floor(F.col("xmax") * inv))).alias("_cx"),
    ).select(
        "*",
        F.explode(F.sequence(F.floor(F.col("ymin") * inv), F.floor(F.col("ymax") * inv))).alias("_cy"),
    )
    rows = (
        tagged.where(F.col("observation_date").between(F.lit(lo), F.lit(hi)))
        .where((F.abs("x") < float("inf")) & (F.abs("y") < float("inf")))
        .select("x", "y", F.floor(F.col("x") * inv).alias("_cx"), F.floor(F.col("y") * inv).alias("_cy"))
    )
    hits = (
        rows.join(cells, ["_cx", "_cy"])
        .where(F.col("x").between(F.col("xmin"), F.col("xmax")) & F.col("y").between(F.col("ymin"), F.col("ymax")))
        .groupBy("box_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return (
        boxes.select("box_id")
        .join(hits, "box_id", "left")
        .select("box_id", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))
    )
