"""Merging zones into regions with one outline each.

A border piece belongs to a region's outline when the region lies on exactly
one side of it.  The steps, all but the last as joins and groupings of borders:

1. Turn all rings so that their part lies to the left, and cut every border
   where another one of the region meets or crosses it.  After that two pieces
   are either the same or have at most an end in common.
2. Note for each piece which parts lie to its left and to its right.  Pieces with parts on both sides are inside the region.
3. Drop pieces that lie within a further part, where zones overlap, by the same
   containment join that tags sightings.
4. Chain what is left into rings.  This happens once per region, on pieces that
   all end up in the region's geometry.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from avimap.functions.geometry import GEOMETRY_DDL, ring_edges_sql, ring_signed_area_sql
from avimap.operators.spatial_join import tag_points
from avimap.session import work_path

# A vertex so close to a border, in coordinate units, lies on it.
ON_BORDER = 1e-11
ENDS = ("x1", "y1", "x2", "y2")
BACKWARDS = ("x2", "y2", "x1", "y1")


def _pieces(rows: DataFrame) -> DataFrame:
    """Borders of each part from their lower end to the higher: (region_id, x1, y1, x2, y2, part_id, side).

    ``side`` is positive where the part lies to the left.  Borders that a ring
    follows to and fro cancel out.
    """
    turned = (F.col("x1") > F.col("x2")) | ((F.col("x1") == F.col("x2")) & (F.col("y1") > F.col("y2")))
    ends = (F.when(turned, F.col(b)).otherwise(F.col(a)).alias(a) for a, b in zip(ENDS, BACKWARDS, strict=True))
    side = F.when(turned, -F.col("side")).otherwise(F.col("side")).alias("side")
    lined = rows.select("region_id", "part_id", side, *ends)
    return lined.groupBy("region_id", *ENDS, "part_id").agg(F.sum("side").alias("side")).where("side <> 0")


def _borders(parts: DataFrame) -> DataFrame:
    """All borders of parts, each with its part to the left."""
    rings = parts.select("region_id", "part_id", F.posexplode("part").alias("hole", "ring")).where(F.size("ring") > 2)
    anticlockwise = F.expr(ring_signed_area_sql("ring")) > 0
    rings = rings.withColumn("ring", F.when(anticlockwise == (F.col("hole") == 0), F.col("ring")).otherwise(F.reverse("ring")))
    edges = rings.select("region_id", "part_id", F.explode(F.expr(ring_edges_sql("ring"))).alias("e"))
    # Adding zero makes -0.0 equal to 0.0 in groupings.
    ends = [(F.col(f"e.{name}") + 0.0).alias(name) for name in ENDS]
    return edges.select("region_id", *ends, "part_id", F.lit(1).alias("side")).where("x1 <> x2 OR y1 <> y2")


def _cells(pieces: DataFrame, size: float) -> DataFrame:
    """Each piece with every grid cell it passes through (and maybe a neighbour)."""
    low, high = F.least("y1", "y2"), F.greatest("y1", "y2")
    slope = F.when(F.col("x2") > F.col("x1"), (F.col("y2") - F.col("y1")) / (F.col("x2") - F.col("x1")))
    first, last = F.floor((F.col("x1") - ON_BORDER) / size), F.floor((F.col("x2") + ON_BORDER) / size)
    columns = pieces.withColumn("cx", F.explode(F.sequence(first, last)))

    def at(x: Column) -> Column:
        return F.col("y1") + (F.greatest(F.least(x, "x2"), "x1") - F.col("x1")) * slope

    enter, leave = at(F.col("cx") * size), at((F.col("cx") + 1) * size)
    bottom = F.greatest(low, F.coalesce(F.least(enter, leave), low)) - ON_BORDER
    top = F.least(high, F.coalesce(F.greatest(enter, leave), high)) + ON_BORDER
    return columns.withColumn("cy", F.explode(F.sequence(F.floor(bottom / size), F.floor(top / size))))


def _cuts(pieces: DataFrame, size: float) -> DataFrame:
    """Points at which pieces have to be cut: (region_id, x1, y1, x2, y2, cuts)."""
    cells = _cells(pieces.select("region_id", *ENDS).distinct(), size)
    a = cells.select("region_id", "cx", "cy", F.struct(*ENDS).alias("a"))
    b = cells.select("region_id", "cx", "cy", F.struct(*ENDS).alias("b"))
    near = (
        F.greatest("a.x1", "b.x1") <= F.least("a.x2", "b.x2") + ON_BORDER
    ) & (
        F.greatest(F.least("a.y1", "a.y2"), F.least("b.y1", "b.y2"))
        <= F.least(F.greatest("a.y1", "a.y2"), F.greatest("b.y1", "b.y2")) + ON_BORDER
    )
    pairs = a.join(b, ["region_id", "cx", "cy"]).where((F.col("a") < F.col("b")) & near)

    def away(line: str, x: str, y: str) -> Column:
        """Distance of a point from the line through a piece, positive on its left."""
        across = (F.col(f"{line}.x2") - F.col(f"{line}.x1")) * (F.col(y) - F.col(f"{line}.y1"))
        across -= (F.col(f"{line}.y2") - F.col(f"{line}.y1")) * (F.col(x) - F.col(f"{line}.x1"))
        length = F.hypot(F.col(f"{line}.x2") - F.col(f"{line}.x1"), F.col(f"{line}.y2") - F.col(f"{line}.y1"))
        return across / length

    distances = {
        f"{line}{end}": away(line, f"{other}.x{end}", f"{other}.y{end}")
        for line, other in (("a", "b"), ("b", "a"))
        for end in (1, 2)
    }
    pairs = pairs.select("region_id", "a", "b", *(d.alias(name) for name, d in distances.items()))

    def cut(line: str, x: Column, y: Column) -> Column:
        return F.struct(F.col(line).alias("piece"), x.alias("x"), y.alias("y"))

    def meets(line: str, other: str, end: int) -> Column:
        """An end of one piece that lies on the other, between its ends."""
        x, y = F.col(f"{other}.x{end}"), F.col(f"{other}.y{end}")
        along = (x - F.col(f"{line}.x1")) * (F.col(f"{line}.x2") - x) + (y - F.col(f"{line}.y1")) * (F.col(f"{line}.y2") - y)
        return F.when((F.abs(f"{line}{end}") <= ON_BORDER) & (along > 0), cut(line, x, y))

    apart = [F.abs(name) > ON_BORDER for name in distances]
    crosses = apart[0] & apart[1] & apart[2] & apart[3]
    crosses &= (F.signum("a1") != F.signum("a2")) & (F.signum("b1") != F.signum("b2"))
    share = F.col("b1") / (F.col("b1") - F.col("b2"))
    x = F.col("a.x1") + share * (F.col("a.x2") - F.col("a.x1"))
    y = F.col("a.y1") + share * (F.col("a.y2") - F.col("a.y1"))
    found = [meets("a", "b", 1), meets("a", "b", 2), meets("b", "a", 1), meets("b", "a", 2)]
    found += [F.when(crosses, cut("a", x, y)), F.when(crosses, cut("b", x, y))]
    cuts = pairs.select("region_id", F.inline(F.array_compact(F.array(*found))))
    points = F.collect_set(F.struct("x", "y")).alias("cuts")
    return cuts.groupBy("region_id", "piece").agg(points).select("region_id", "piece.*", "cuts")


def _cut_up(pieces: DataFrame, cuts: DataFrame) -> DataFrame:
    """Pieces divided at their cuts."""
    inner = F.transform(
        F.coalesce("cuts", F.array().cast("array<struct<x:double,y:double>>")),
        lambda p: F.struct(
            ((p["x"] - F.col("x1")) * (F.col("x2") - F.col("x1")) + (p["y"] - F.col("y1")) * (F.col("y2") - F.col("y1"))).alias("at"),
            p["x"].alias("x"),
            p["y"].alias("y"),
        ),
    )
    ends = [F.struct(F.lit(at).alias("at"), F.col(x).alias("x"), F.col(y).alias("y")) for at, x, y in ((-1.0, "x1", "y1"), (math.inf, "x2", "y2"))]
    stops = pieces.join(cuts, ["region_id", *ENDS], "left").withColumn(
        "stops", F.concat(F.array(ends[0]), F.array_sort(inner), F.array(ends[1]))
    )
    steps = F.transform(
        F.sequence(F.lit(1), F.size("stops") - 1),
        lambda i: F.struct(
            F.get("stops", i - 1)["x"].alias("x1"),
            F.get("stops", i - 1)["y"].alias("y1"),
            F.get("stops", i)["x"].alias("x2"),
            F.get("stops", i)["y"].alias("y2"),
        ),
    )
    short = stops.select("region_id", "part_id", "side", F.inline(steps)).where("x1 <> x2 OR y1 <> y2")
    return _pieces(short)


def outline_pieces(zones: DataFrame) -> DataFrame:
    """The outlines of regions in pieces, each with its region to the left.

    ``zones`` has region_id, zone_id and geometry.
    """
    parts = zones.where("geometry IS NOT NULL").select("region_id", "zone_id", F.posexplode("geometry").alias("n", "part"))
    parts = parts.withColumn("part_id", F.to_json(F.struct("region_id", "zone_id", "n"))).select("region_id", "part_id", "part")
    pieces = _pieces(_borders(parts))
    length = pieces.agg(F.avg(F.hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")))).first()[0]
    size = 2.0 ** math.ceil(math.log2(2 * length)) if length else 1.0
    sides = (F.collect_list(F.when(side, F.col("part_id"))).alias(name) for name, side in (("left", F.col("side") > 0), ("right", F.col("side") < 0)))
    edge = _cut_up(pieces, _cuts(pieces, size)).groupBy("region_id", *ENDS).agg(*sides)
    edge = edge.where((F.size("left") == 0) != (F.size("right") == 0))
    to_left = F.size("left") > 0
    edge = edge.select(
        "region_id",
        *(F.when(to_left, F.col(a)).otherwise(F.col(b)).alias(a) for a, b in zip(ENDS, BACKWARDS, strict=True)),
        F.concat("left", "right").alias("own"),
        ((F.col("x1") + F.col("x2")) / 2).alias("x"),
        ((F.col("y1") + F.col("y2")) / 2).alias("y"),
    )
    path = work_path(zones.sparkSession, "region-borders", unique=True)
    edge.write.parquet(path)
    edge = zones.sparkSession.read.parquet(path)
    single = parts.select(F.struct("region_id", "part_id").alias("of"), F.array("part").alias("geometry"))
    inside = tag_points(edge, single, zone_id="of", out_col="of")
    inside = inside.where((F.col("of.region_id") == F.col("region_id")) & ~F.array_contains("own", F.col("of.part_id")))
    return edge.join(inside.select("region_id", *ENDS).distinct(), ["region_id", *ENDS], "left_anti").select("region_id", *ENDS)


def _rings(pieces: np.ndarray) -> list[np.ndarray]:
    """Chain directed pieces into closed rings that pass no point twice."""
    leaving: dict[tuple[float, float], list[int]] = {}
    starts, ends = [list(map(tuple, pieces[:, k : k + 2].tolist())) for k in (0, 2)]
    for i, point in enumerate(starts):
        leaving.setdefault(point, []).append(i)
    angles = np.arctan2(pieces[:, 3] - pieces[:, 1], pieces[:, 2] - pieces[:, 0])
    unused = set(range(len(pieces)))
    rings = []
    for first in range(len(pieces)):
        if first not in unused:
            continue
        path: list[tuple[float, float]] = []
        place: dict[tuple[float, float], int] = {}
        at: int | None = first
        while at is not None:
            unused.discard(at)
            place[starts[at]] = len(path)
            path.append(starts[at])
            end = ends[at]
            if end in place:  # a ring is complete; go on with what came before it
                ring = path[place[end] :]
                rings.append(np.array([*ring, end]))
                del path[place[end] :]
                for point in ring:
                    del place[point]
            # Where several pieces leave, the next one clockwise keeps to the same part.
            back = angles[at] + np.pi
            choices = [i for i in leaving.get(end, ()) if i in unused]
            at = min(choices, key=lambda i: (back - angles[i]) % (2 * np.pi)) if choices else None
            if not path and at is not None:
                at = None  # the rest starts its own rings
    return rings


def _area(ring: np.ndarray) -> float:
    """Signed area, positive when anticlockwise."""
    x, y = (ring - ring[0]).T
    return float((x[:-1] * y[1:] - x[1:] * y[:-1]).sum() / 2)


def _holds(ring: np.ndarray, point: np.ndarray) -> bool:
    (x1, y1), (x2, y2) = ring[:-1].T, ring[1:].T
    over = (y1 > point[1]) != (y2 > point[1])
    right = x1[over] + (point[1] - y1[over]) / (y2[over] - y1[over]) * (x2[over] - x1[over]) > point[0]
    return bool(right.sum() % 2)


def outline(pieces: np.ndarray) -> tuple[list, float]:
    """Parts and area of a region from the pieces of its outline: rows of x1, y1, x2, y2."""
    sized = [(_area(ring), ring) for ring in _rings(pieces)]
    shells = sorted((x for x in sized if x[0] > 0), key=lambda x: x[0])
    parts = [[ring] for _, ring in shells]
    boxes = np.array([[*ring.min(axis=0), *ring.max(axis=0)] for _, ring in shells]).reshape(-1, 4)
    for area, ring in sized:
        if area < 0:
            middle = (ring[0] + ring[1]) / 2
            around = (boxes[:, :2] <= middle).all(axis=1) & (boxes[:, 2:] >= middle).all(axis=1)
            holder = next((i for i in np.flatnonzero(around) if _holds(shells[i][1], middle)), None)
            if holder is not None:
                parts[holder].append(ring)
    geometry = [[[{"x": x, "y": y} for x, y in ring[::-1].tolist()] for ring in part] for part in parts]
    return geometry, sum(area for area, _ in sized)


def merge_zones(zones: DataFrame) -> DataFrame:
    """One outline per region: (region_id, geometry, area).

    ``zones`` has region_id, zone_id and geometry.  A point is in a region when
    it is in one of its zones, up to single points and lines.  Zones may overlap
    and may share parts of borders.  Geometries have the form of those of zones:
    clockwise shells, each followed by its anticlockwise holes.  Regions whose
    zones have no area are left out.  Rings may run to and fro on a line, but
    must not cross themselves.
    """
    pieces = outline_pieces(zones)
    kind = pa.list_(pa.list_(pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())]))))

    def chain(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in ENDS])
        geometry, area = outline(np.stack([table[name].to_numpy() for name in ENDS], 1))
        return pa.table({"region_id": pa.array([key[0].as_py()], pa.string()), "geometry": pa.array([geometry], kind), "area": [area]})

    return pieces.groupBy("region_id").applyInArrow(chain, f"region_id string, geometry {GEOMETRY_DDL}, area double")
