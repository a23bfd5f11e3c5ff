"""Polygon helpers: ring expressions in Spark SQL and an exact fallback test.

Geometry is stored as ``array<array<array<struct<x:double,y:double>>>>``:
parts, then rings (the first ring of a part is its shell, later rings are
holes), then closed vertex lists.
"""

from __future__ import annotations

from fractions import Fraction

GEOMETRY_DDL = "array<array<array<struct<x:double,y:double>>>>"

# Error bound of the double-precision orientation test, (3 + 16 eps) * eps with
# eps = 2**-53 (Shewchuk, "Adaptive Precision Floating-Point Arithmetic", 1997).
# When |det| exceeds bound * (|left| + |right|) the computed sign is exact.
ORIENTATION_ERROR_BOUND = 3.3306690738754716e-16


def ring_edges_sql(ring: str) -> str:
    """SQL for the edges of a ring as ``array<struct<x1,y1,x2,y2>>``.

    The last vertex is joined back to the first, so an unclosed ring is closed;
    for a closed ring that extra edge has zero length and changes nothing.
    """
    return (
        f"transform(sequence(0, size({ring}) - 1), i -> named_struct("
        f"'x1', {ring}[i].x, 'y1', {ring}[i].y, "
        f"'x2', {ring}[(i + 1) % size({ring})].x, 'y2', {ring}[(i + 1) % size({ring})].y))"
    )


def ring_signed_area_sql(ring: str) -> str:
    """Shoelace signed area of a ring (positive when anticlockwise)."""
    return (
        f"aggregate(sequence(0, size({ring}) - 1), CAST(0.0 AS DOUBLE), (acc, i) -> acc + "
        f"({ring}[i].x * {ring}[(i + 1) % size({ring})].y - "
        f"{ring}[(i + 1) % size({ring})].x * {ring}[i].y)) / 2.0"
    )


def _orientation(px: Fraction, py: Fraction, e: dict) -> Fraction:
    x1, y1, x2, y2 = (Fraction(e[k]) for k in ("x1", "y1", "x2", "y2"))
    return (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)


def exact_ring_state(px: float, py: float, edges) -> tuple[bool, bool]:
    """(on boundary, odd crossings) of a ring for a point, in exact rationals."""
    fx, fy = Fraction(px), Fraction(py)
    on = False
    crossings = 0
    for e in edges:
        x1, y1, x2, y2 = e["x1"], e["y1"], e["x2"], e["y2"]
        d = _orientation(fx, fy, e)
        if (
            d == 0
            and min(x1, x2) <= px <= max(x1, x2)
            and min(y1, y2) <= py <= max(y1, y2)
        ):
            on = True
        if (y1 > py) != (y2 > py) and ((d > 0) if y2 > y1 else (d < 0)):
            crossings += 1
    return on, crossings % 2 == 1


def exact_contains(px: float, py: float, rings) -> bool:
    """Closed-shell, open-hole containment of a point, decided exactly.

    A plain-Python statement of the rule in rational arithmetic, used to
    verify the distributed join on small inputs.

    ``rings`` holds the rings of one zone near the point, each a mapping with
    ``part``, ``shell`` and ``edges``.  A point is inside when it is inside or
    on the shell of some part and not strictly inside one of that part's holes.
    """
    states = []
    for r in rings:
        on, odd = exact_ring_state(px, py, r["edges"])
        states.append((r["part"], bool(r["shell"]), on, odd))
    for part, shell, on, odd in states:
        if shell and (on or odd):
            if not any(
                p == part and not s and o and not n for p, s, n, o in states
            ):
                return True
    return False


def point(x, y):
    """A point column ``struct<x: double, y: double>`` from two coordinate columns."""
    from pyspark.sql import functions as F

    cx = F.col(x) if isinstance(x, str) else x
    cy = F.col(y) if isinstance(y, str) else y
    return F.struct(cx.cast("double").alias("x"), cy.cast("double").alias("y"))
