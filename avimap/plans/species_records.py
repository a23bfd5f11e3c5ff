"""Species analyses on clean records: one row per outing and species.

An outing is what several observers share when they report together.  The
clean table holds approved latest records only, with subspecies and forms
counted for their species.  From it come the reports no one else backs up, the
range of every species, and the zones that together hold all of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from avimap.functions.counts import normalise_count
from avimap.functions.geometry import GEOMETRY_DDL
from avimap.operators.spatial_join import finite, tag_points
from avimap.plans.quality import latest_sighting_revisions
from avimap.session import work_path

# Categories whose taxa are kinds of a species, named "<species> (<kind>)".
KINDS_OF_SPECIES = ("issf", "form", "domestic", "intergrade")
SUPPORT_DEGREES = 0.25
SUPPORT_DAYS = 15
# A leap year, in which every day of the year has its place.
_YEAR, _YEAR_DAYS, _BIN_DAYS = 2000, 366, 16
# Cells and seasons in which a row looks for support: larger than its reach, so that few copies of it do.
_SEARCH_DEGREES, _SEARCH_DAYS = 2 * SUPPORT_DEGREES, 2 * _BIN_DAYS
RANGE_CELLS_PER_DEGREE = 16
# Places that a task gathers before it reduces them to outlines.
PLACES_AT_ONCE = 200_000
# Places closer to a line than this lie on it.
_FLAT = 1e-9


def species_of_taxa(taxonomy: DataFrame) -> DataFrame:
    """taxon_order, species_code, common_name: the species that each taxon counts for."""

    def first(key: str) -> DataFrame:
        return taxonomy.groupBy(key).agg(
            F.min_by(F.struct("category", "common_name", "species_code"), "species_code").alias("t")
        )

    species = (
        taxonomy.where("category = 'species'")
        .groupBy("common_name")
        .agg(F.min("species_code").alias("species_code"))
    )
    kind_of = F.when(F.contains("t.common_name", F.lit(" (")), F.regexp_extract("t.common_name", r"(?s)^(.*) \(", 1))
    named = first("taxon_order").select(
        "taxon_order",
        F.when(F.col("t.category") == "species", F.col("t.common_name"))
        .when(F.col("t.category").isin(*KINDS_OF_SPECIES), kind_of)
        .alias("common_name"),
        F.when(F.col("t.category") == "species", F.col("t.species_code")).alias("own_code"),
    )
    return named.join(species, "common_name").select(
        "taxon_order", F.coalesce("own_code", "species_code").alias("species_code"), "common_name"
    )


def species_level_records(sightings: DataFrame, checklists: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """One row per outing and species, from the approved latest records.

    ``birds`` is the most that one checklist of the outing counted, ``observers``
    are those who reported the species, and day and place are those of the
    outing's first checklist.
    """
    columns = ("obs_id", "last_edited", "checklist_id", "taxon_order", "observation_count", "approved")
    records = latest_sighting_revisions(sightings.select(*columns)).where("approved = 1")
    visits = checklists.withColumn("outing_id", F.coalesce("group_id", "checklist_id"))
    outings = visits.groupBy("outing_id").agg(
        F.min_by(F.struct("observation_date", "x", "y"), "checklist_id").alias("at")
    )
    per_checklist = (
        records.join(F.broadcast(species_of_taxa(taxonomy)), "taxon_order")
        .groupBy("checklist_id", "species_code", "common_name")
        .agg(F.sum(normalise_count("observation_count")).cast("bigint").alias("n"))
    )
    return (
        per_checklist.join(visits.select("checklist_id", "outing_id", "observer_id"), "checklist_id")
        .groupBy("outing_id", "species_code", "common_name")
        .agg(F.array_sort(F.collect_set("observer_id")).alias("observers"), F.max("n").alias("birds"))
        .join(outings, "outing_id")
        .select("outing_id", "species_code", "common_name", "observers", "birds", "at.*")
    )


def _disjoint(a: str, b: str) -> Column:
    return F.coalesce(~F.arrays_overlap(a, b), F.lit(False))


def _search_cells(rows: DataFrame) -> DataFrame:
    """``rows`` once for each search cell and season (season, cx, cy) that their reach touches."""
    # Steps of half the days, so that no season within reach is passed over.
    steps = [s * SUPPORT_DAYS // 2 for s in (-2, -1, 0, 1, 2)]
    seasons = F.array_distinct(
        F.array(*(F.floor(F.pmod(F.col("day") + s, F.lit(_YEAR_DAYS)) / _SEARCH_DAYS) for s in steps))
    )
    reach = SUPPORT_DEGREES * (1 + 1e-9)  # the margin covers rounding

    def touched(c: str) -> Column:
        return F.explode(F.sequence(*(F.floor((F.col(c) + r) / _SEARCH_DEGREES) for r in (-reach, reach))))

    return (
        rows.select("*", F.explode(seasons).alias("season"))
        .select("*", touched("x").alias("cx"))
        .select("*", touched("y").alias("cy"))
    )


def unsupported_records(records: DataFrame) -> DataFrame:
    """The rows of ``records`` that no other observer's report nearby in place and season backs up.

    Rows in one small cell and season are all near each other.  The first and
    last list of observers there already back up every row that shares no one
    with either, however many rows the cell has.  Only the rest look for support
    row by row, in joins that stop at the first one found: first in the search
    cell that they lie in, and those still open in all that their reach touches.
    """
    day = F.dayofyear(F.make_date(F.lit(_YEAR), F.month("observation_date"), F.dayofmonth("observation_date"))) - 1
    placed = finite(F.col("x")) & finite(F.col("y")) & F.col("observation_date").isNotNull()
    rows = records.withColumn("day", F.when(placed, day))

    def cell(c: str, size: float) -> Column:
        return F.floor(F.col(c) / size)

    near = ["species_code", "cx", "cy", "season"]
    # Half the distance: a cell's diagonal is shorter than the distance itself.
    small = rows.select(
        "*",
        cell("x", SUPPORT_DEGREES / 2).alias("cx"),
        cell("y", SUPPORT_DEGREES / 2).alias("cy"),
        F.floor(F.col("day") / _BIN_DAYS).alias("season"),
    )
    ends = small.where("day IS NOT NULL").groupBy(*near).agg(
        F.min("observers").alias("first"), F.max("observers").alias("last")
    )
    open_rows = (
        small.join(ends, near, "left")
        .where(~(_disjoint("observers", "first") | _disjoint("observers", "last")))
        .select(*rows.columns)
    )
    searched = (
        F.floor(F.col("day") / _SEARCH_DAYS).alias("season"),
        cell("x", _SEARCH_DEGREES).alias("cx"),
        cell("y", _SEARCH_DEGREES).alias("cy"),
    )
    asked = ["outing_id", "species_code", "observers", "x", "y", "day"]
    others = rows.where("day IS NOT NULL").select(*asked, *searched).alias("b")
    apart = F.abs(F.col("a.day") - F.col("b.day"))
    dx, dy = F.col("a.x") - F.col("b.x"), F.col("a.y") - F.col("b.y")
    backs = (
        (F.col("a.outing_id") != F.col("b.outing_id"))
        & _disjoint("a.observers", "b.observers")
        & (dx * dx + dy * dy <= SUPPORT_DEGREES**2)
        & (F.least(apart, _YEAR_DAYS - apart) <= SUPPORT_DAYS)
    )
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in near]
    alone = open_rows.select("*", *searched).alias("a").join(others, [*same, backs], "left_anti")
    path = work_path(records.sparkSession, "open-records", unique=True)
    alone.select(*rows.columns).write.parquet(path)  # read twice below
    alone = records.sparkSession.read.parquet(path)
    asking = _search_cells(alone.where("day IS NOT NULL").select(*asked)).alias("a")
    backed = asking.join(others, [*same, backs], "left_semi").select("outing_id", "species_code").distinct()
    return alone.join(backed, ["outing_id", "species_code"], "left_anti").select(*records.columns)


def outline(points: np.ndarray) -> np.ndarray:
    """Corners of the smallest convex polygon around ``points``, clockwise (monotone chain)."""
    points = points[np.lexsort(points.T[::-1])]
    # Of places with one x, only the lowest and the highest can be corners.
    turns = points[1:, 0] != points[:-1, 0]
    points = points[np.append(True, turns) | np.append(turns, True)]
    points = points[np.append(True, (points[1:] != points[:-1]).any(axis=1))]
    if len(points) < 3:
        return points

    def upper(ordered: list) -> list:
        kept: list = []
        for x, y in ordered:
            while len(kept) > 1:
                (x0, y0), (x1, y1) = kept[-2:]
                if (x1 - x0) * (y - y0) - (y1 - y0) * (x - x0) < 0:
                    break
                kept.pop()
            kept.append((x, y))
        return kept[:-1]

    ordered = points.tolist()
    return np.array(upper(ordered) + upper(ordered[::-1]))


def _area(corners: np.ndarray) -> float:
    """Area of a clockwise polygon, 0 when its corners lie on one line."""
    if len(corners) < 3:
        return 0.0
    x, y = (corners - corners[0]).T
    area = float(np.sum(np.roll(x, -1) * y - x * np.roll(y, -1))) / 2
    return area if area > _FLAT * np.hypot(x, y).max() else 0.0


def _corners(parts: list[pd.DataFrame]) -> pd.DataFrame:
    """The corners of each species' places."""
    places = pd.concat(parts).dropna(subset="species_code")
    if places.empty:
        return places
    code, names = pd.factorize(places["species_code"])
    points = places[["x", "y"]].to_numpy()[np.argsort(code, kind="stable")]
    corners = [outline(own) for own in np.split(points, np.cumsum(np.bincount(code))[:-1])]
    x, y = np.concatenate(corners).T
    return pd.DataFrame({"species_code": np.repeat(names.to_numpy(), [len(c) for c in corners]), "x": x, "y": y})


def _outlines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The corners of each species' places in a partition.

    Many batches are reduced at once, as a species has few places in one batch.
    """
    held: list[pd.DataFrame] = []
    waiting = 0
    for batch in batches:
        held.append(batch)
        waiting += len(batch)
        if waiting >= PLACES_AT_ONCE:
            held, waiting = [_corners(held)], 0
    if held:
        yield _corners(held)


def _range(rows: pd.DataFrame) -> pd.DataFrame:
    corners = outline(rows[["x", "y"]].to_numpy())
    area = _area(corners)
    ring = [{"x": x, "y": y} for x, y in [*corners.tolist(), corners[0].tolist()]]
    return pd.DataFrame(
        {"species_code": [rows["species_code"].iloc[0]], "geometry": [[[ring]] if area else None], "area": [area]}
    )


def species_range_maps(records: DataFrame) -> DataFrame:
    """Per species the smallest convex polygon around its places, its area and the grid cells occupied.

    Every partition reduces its places to outlines first, so a species seen
    everywhere brings only a few corners to the task that joins them.  Places
    on one line have no polygon and area 0.
    """
    places = records.where(finite(F.col("x")) & finite(F.col("y")))
    cells = [F.floor(F.col(c) * RANGE_CELLS_PER_DEGREE) for c in ("x", "y")]
    occupied = places.groupBy("species_code", "common_name").agg(F.countDistinct(*cells).alias("n_cells"))
    ranges = (
        places.select("species_code", "x", "y")
        .mapInPandas(_outlines, "species_code string, x double, y double")
        .groupBy("species_code")
        .applyInPandas(_range, f"species_code string, geometry {GEOMETRY_DDL}, area double")
    )
    return occupied.join(ranges, "species_code").select("species_code", "common_name", "geometry", "area", "n_cells")


def _choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Zones in greedy order; what a zone adds only falls, so stale numbers are renewed when met."""
    held = {zone: set(species) for b in batches for zone, species in zip(b["zone_id"], b["species"], strict=True)}
    queue = [(-len(species), zone) for zone, species in held.items()]
    heapq.heapify(queue)
    covered: set[str] = set()
    chosen = []
    while queue:
        claimed, zone = heapq.heappop(queue)
        new = held[zone] - covered
        if len(new) == -claimed:
            covered |= new
            chosen.append((len(chosen) + 1, zone, len(new), len(covered)))
        elif new:
            heapq.heappush(queue, (-len(new), zone))
    yield pd.DataFrame(chosen, columns=["rank", "zone_id", "n_new", "n_covered"])


def conservation_priority_zones(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Zones in the order in which each adds the most species that none before it holds.

    Spark reduces the records to the species of each zone.  That table is
    bounded by the lists of zones and species, not by the records, so one task
    makes the choice.
    """
    places = records.select("species_code", "x", "y").distinct()
    held = (
        tag_points(places, zones.select("zone_id", "geometry"))
        .groupBy("zone_id")
        .agg(F.collect_set("species_code").alias("species"))
    )
    return held.repartition(1).mapInPandas(_choose, "rank int, zone_id string, n_new bigint, n_covered bigint")
