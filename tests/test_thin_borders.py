"""Thinned borders keep to their rules, checked vertex by vertex.  Small polygons are made up for the tests."""

from __future__ import annotations

from collections import defaultdict
from math import hypot

from avimap.functions.geometry import GEOMETRY_DDL
from avimap.operators.thin_borders import thin_borders
from avimap.plans import catalog
from avimap.sources import tables

SCHEMA = f"zone_id string, geometry {GEOMETRY_DDL}"


def open_ring(ring):
    points = [(p["x"], p["y"]) for p in ring]
    return [p for i, p in enumerate(points) if p != points[i - 1]] if len(set(points)) > 1 else points[:1]


def distance(p, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    t = ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / (dx * dx + dy * dy) if a != b else 0
    t = min(1, max(0, t))
    return hypot(p[0] - a[0] - t * dx, p[1] - a[1] - t * dy)


def gap_distance(ring, at, stays):
    """How far the lost vertices around position ``at`` are from the line that replaces them."""
    n, a, b = len(ring), at - 1, at + 1
    while not stays(ring[a % n]):
        a -= 1
    while not stays(ring[b % n]):
        b += 1
    return max(distance(ring[k % n], ring[a % n], ring[b % n]) for k in range(a + 1, b))


def check(before, after, tolerance):
    """Assert all rules; returns how many vertices there were and how many stay."""
    rings, found = {}, {}
    for rows, to in ((before, rings), (after, found)):
        for r in rows:
            for i, part in enumerate(r["geometry"] or ()):
                to |= {(r["zone_id"], i, j): ring for j, ring in enumerate(part)}
    assert len(before) == len(after) and rings.keys() == found.keys()
    assert {r["zone_id"] for r in before if r["geometry"] is None} == {r["zone_id"] for r in after if r["geometry"] is None}
    assert all(ring[0] == ring[-1] for ring in found.values())
    rings = {k: open_ring(r) for k, r in rings.items()}
    found = {k: open_ring(r) for k, r in found.items()}
    kept = {p for r in found.values() for p in r}
    beside, where = defaultdict(set), defaultdict(set)
    for k, ring in rings.items():
        for i, p in enumerate(ring):
            beside[p].add(tuple(sorted((ring[i - 1], ring[(i + 1) % len(ring)]))))
            where[p].add((k, i))
        stays = [p for p in ring if p in kept]
        stays = [p for i, p in enumerate(stays) if p != stays[i - 1]]
        at = stays.index(found[k][0])
        assert any(found[k] == stays[i:] + stays[:i] for i, p in enumerate(stays) if p == stays[at])
        assert len(set(stays)) >= min(3, len(set(ring)))
        assert all(gap_distance(ring, i, kept.__contains__) <= tolerance for i, p in enumerate(ring) if p not in kept)
    assert all(p in kept for p, pairs in beside.items() if len(pairs) > 1)
    spare = {k: len(kept.intersection(ring)) > 3 for k, ring in rings.items()}
    for p in kept:
        if len(beside[p]) == 1 and all(spare[k] for k, _ in where[p]):
            assert max(gap_distance(rings[k], i, lambda q: q != p and q in kept) for k, i in where[p]) > tolerance, p
    return len(beside), len(kept)


def ring(*points):
    return [{"x": float(x), "y": float(y)} for x, y in (*points, points[0])]


def test_small_zones(spark):
    border = [(1 + 0.02 * (i % 2), i / 10) for i in range(11)]
    left = ring((0, 0), (0, 0.5), (0, 1), *border[::-1])
    right = ring(*border, (2, 1), (2, 0.5), (2, 0.5), (2, 0))
    hole = ring((1.5, 0.4), (1.6, 0.4), (1.6, 0.45), (1.6, 0.5), (1.5, 0.5))
    tiny = [(3, 3), (3, 3.001), (3.001, 3.001), (3.001, 3)]
    zones = [
        ("left", [[left]]),
        ("right", [[right, hole]]),
        ("enclave", [[hole[::-1]]]),
        ("tiny", [[ring(*tiny)], [ring((5, 5), (5, 6), (6, 6), (7, 6), (6, 6))]]),
        ("triangle", [[ring((8, 8), (8, 8.001), (8.001, 8))]]),
        ("none", None),
    ]
    table = spark.createDataFrame(zones, SCHEMA)
    after = {r.zone_id: r for r in thin_borders(table, 0.05).collect()}
    n, left_over = check([r.asDict() for r in table.collect()], [r.asDict() for r in after.values()], 0.05)
    assert left_over < n
    assert len(after["tiny"].geometry[0][0]) == 4 and len(after["triangle"].geometry[0][0]) == 4
    assert thin_borders(table.limit(0), 0.05).count() == 0


def test_zone_table(spark, small_dir):
    before = tables.zones(spark, small_dir).select("zone_id", "geometry").collect()
    n, left_over = check(before, catalog.simplified_zone_layer(spark, small_dir).collect(), 0.01)
    assert left_over < n / 2
