"""Thinning out the borders of zones so that neighbours still fit together.

A vertex is a fixed one if the rings that pass it come from or go to different
places, as where three zones meet.  Between fixed vertices run chains, which all
zones on them share.  Each distinct chain is thinned out once, and the rings are
put together again from the thinned chains:

1. Vertices are grouped by place to find the fixed ones.
2. Rings are cut there into chains, written in one direction and grouped.
3. A chain loses vertices one by one, as long as all lost ones stay within the
   tolerance of the line that replaces them, until none can go.

Rings with fewer than three fixed vertices must not lose too many others.  Their
chains run between the same two fixed vertices and are thinned out together.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import hypot

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from avimap.functions.geometry import GEOMETRY_DDL

Point = tuple[float, float]
RING = ["zone_id", "part", "ring"]
POINTS_DDL = "array<struct<x:double,y:double>>"
POINTS = pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())]))
LEAST_VERTICES = 3


def _open_ring(ring: str) -> Column:
    """A ring without its closing vertex and without vertices repeated in a row."""
    points = F.filter(ring, lambda p, i: (i == 0) | (p != F.get(ring, i - 1)))
    closed = (F.size(points) > 1) & (F.get(points, F.lit(0)) == F.element_at(points, -1))
    return F.when(closed, F.slice(points, 1, F.size(points) - 1)).otherwise(points)


def _fixed_vertices(rings: DataFrame) -> DataFrame:
    """The fixed vertices of each ring that has any: (zone_id, part, ring, fixed)."""
    n = F.size("points")
    at = rings.select(*RING, "points", F.posexplode("points").alias("i", "vertex"))
    before, after = F.get("points", (F.col("i") + n - 1) % n), F.get("points", (F.col("i") + 1) % n)
    at = at.select(*RING, "vertex", F.array_sort(F.array(before, after)).alias("beside"))
    fixed = at.groupBy("vertex").agg(F.min("beside").alias("low"), F.max("beside").alias("high"))
    fixed = fixed.where("low <> high").select("vertex")
    return at.join(fixed, "vertex").groupBy(*RING).agg(F.collect_set("vertex").alias("fixed"))


def chains_of(points: list[Point], fixed: set[Point]) -> list[tuple[list[Point], bool]]:
    """Cut an open ring at its fixed vertices: chains in their order, and whether each was turned.

    A chain holds both its ends.  A ring without fixed vertices is one chain,
    which starts and ends at its smallest vertex.
    """
    if not points:
        return [([], False)]
    stops = [i for i, p in enumerate(points) if p in fixed] or [min(range(len(points)), key=points.__getitem__)]
    turned = points[stops[0] :] + points[: stops[0]] + [points[stops[0]]]
    edges = [i - stops[0] for i in stops] + [len(points)]
    chains = [turned[a : b + 1] for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return [(min(c, c[::-1]), c[::-1] < c) for c in chains]


def _away(p: Point, a: Point, b: Point) -> float:
    """Distance of a point from the straight piece between two others."""
    dx, dy = b[0] - a[0], b[1] - a[1]
    length = dx * dx + dy * dy
    along = min(1.0, max(0.0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / length)) if length else 0.0
    return hypot(p[0] - a[0] - along * dx, p[1] - a[1] - along * dy)


def thin_chains(
    chains: list[list[Point]], closed: list[bool], rings: list[dict[str, int]], tolerance: float
) -> list[list[Point]]:
    """Drop vertices from chains until no single further one can go.

    ``closed`` marks rings without fixed vertices, whose ends may go as well.
    ``rings`` gives for each chain the rings that depend on it, each with the
    number of its fixed vertices.
    """
    kept = [[True] * (len(c) - loop) for c, loop in zip(chains, closed, strict=True)]
    places = [{} for _ in chains]
    left: dict[str, int] = {}
    for c, chain in enumerate(chains):
        for i in range(len(kept[c])) if closed[c] else range(1, len(chain) - 1):
            places[c].setdefault(chain[i], []).append(i)
        for ring, own in rings[c].items():
            left[ring] = left.get(ring, own) + len(places[c])

    def fits(c: int, i: int) -> bool:
        chain, stays, n = chains[c], kept[c], len(kept[c])
        a, b = i - 1, i + 1
        while not stays[a % n]:
            a -= 1
        while not stays[b % n]:
            b += 1
        return all(_away(chain[k % n], chain[a % n], chain[b % n]) <= tolerance for k in range(a + 1, b))

    dropped = True
    while dropped:
        dropped = False
        for c, own in enumerate(places):
            for vertex, at in list(own.items()):
                if any(left[ring] <= LEAST_VERTICES for ring in rings[c]):
                    break
                for i in at:
                    kept[c][i] = False
                if all(fits(c, i) for i in at):
                    del own[vertex]
                    for ring in rings[c]:
                        left[ring] -= 1
                    dropped = True
                else:
                    for i in at:
                        kept[c][i] = True
    thin = [[p for p, stays in zip(c, k) if stays] for c, k in zip(chains, kept)]
    return [c + c[:1] if loop else c for c, loop in zip(thin, closed, strict=True)]


def thin_borders(zones: DataFrame, tolerance: float) -> DataFrame:
    """(zone_id, geometry) of every zone, with as few vertices as the tolerance allows.

    Parts and rings stay, in their order, and each ring keeps three different
    vertices at least, or all if it has no more.  A vertex stays in all rings or
    in none.  Null geometries stay null.  Lines may come to cross each other
    where they are closer than the tolerance.  ``zone_id`` must be unique.
    """
    parts = zones.select("zone_id", F.posexplode("geometry").alias("part", "rings"))
    rings = parts.select("zone_id", "part", F.posexplode("rings").alias("ring", "line"))
    # Adding zero makes -0.0 equal to 0.0.
    line = F.transform("line", lambda p: F.struct((p["x"] + 0.0).alias("x"), (p["y"] + 0.0).alias("y")))
    rings = rings.withColumn("line", line).select(*RING, _open_ring("line").alias("points"))
    rings = rings.join(_fixed_vertices(rings), RING, "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                fixed = {(p["x"], p["y"]) for p in row["fixed"] or ()}
                few = len(fixed) < LEAST_VERTICES
                for i, (chain, turned) in enumerate(chains_of([(p["x"], p["y"]) for p in row["points"]], fixed)):
                    group = repr(min(fixed or chain, default=None)) if few else None
                    points = [{"x": x, "y": y} for x, y in chain]
                    place = {k: row[k] for k in RING}
                    rows.append({**place, "i": i, "turned": turned, "chain": points, "closed": not fixed, "own": len(fixed), "together": group})
            yield pa.RecordBatch.from_pylist(rows, kinds)

    kinds = pa.schema(
        [("zone_id", pa.string()), ("part", pa.int32()), ("ring", pa.int32()), ("i", pa.int32()), ("turned", pa.bool_())]
        + [("chain", POINTS), ("closed", pa.bool_()), ("own", pa.int32()), ("together", pa.string())]
    )
    pieces = rings.mapInArrow(
        cut,
        f"zone_id string, part int, ring int, i int, turned boolean, chain {POINTS_DDL}, "
        "closed boolean, own int, together string",
    )
    needs = F.when(F.col("together").isNotNull(), F.struct(F.to_json(F.struct(*RING)).alias("ring"), "own"))
    chains = pieces.groupBy("chain", "closed").agg(F.min("together").alias("together"), F.collect_set(needs).alias("needs"))
    chains = chains.withColumn("together", F.coalesce("together", F.xxhash64("chain").cast("string")))

    def thin(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: [(p["x"], p["y"]) for p in r["chain"]])
        found = thin_chains(
            [[(p["x"], p["y"]) for p in r["chain"]] for r in rows],
            [r["closed"] and len(r["chain"]) > 0 for r in rows],
            [{n["ring"]: n["own"] for n in r["needs"]} for r in rows],
            tolerance,
        )
        thinned = [[{"x": x, "y": y} for x, y in c] for c in found]
        return pa.table(
            {"chain": pa.array([r["chain"] for r in rows], POINTS), "closed": [r["closed"] for r in rows], "thin": pa.array(thinned, POINTS)}
        )

    thinned = chains.groupBy("together").applyInArrow(thin, f"chain {POINTS_DDL}, closed boolean, thin {POINTS_DDL}")
    pieces = pieces.join(thinned, ["chain", "closed"])
    points = F.when(F.col("turned"), F.reverse("thin")).otherwise(F.col("thin"))
    # Each chain ends where the next one starts.
    points = F.when(F.size("thin") > 0, F.slice(points, 1, F.size("thin") - 1)).otherwise(points)

    def in_order(rows: DataFrame, keys: list[str], number: str, value: Column) -> DataFrame:
        listed = F.array_sort(F.collect_list(F.struct(F.col(number).alias("number"), value.alias("value"))))
        return rows.groupBy(*keys).agg(F.transform(listed, lambda r: r["value"]).alias("value"))

    whole = in_order(pieces, RING, "i", points).withColumn("value", F.flatten("value"))
    whole = whole.withColumn("value", F.concat("value", F.slice("value", 1, 1)))
    whole = in_order(whole, RING[:2], "ring", F.col("value"))
    whole = in_order(whole, RING[:1], "part", F.col("value"))
    geometry = F.coalesce("value", "geometry").cast(GEOMETRY_DDL).alias("geometry")
    return zones.select("zone_id", "geometry").join(whole, "zone_id", "left").select("zone_id", geometry)
