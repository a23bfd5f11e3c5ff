"""Distributed point-in-polygon join of points to zone polygons.

Spark has no spatial predicate, and a bare containment condition would plan as
a nested-loop join.  Instead the join is an equi-join on square grid cells:

1. Every zone is cut into the cells its bounding box covers.  A cell keeps,
   per ring, the edges that touch it and one bit: whether a ray to the right
   from the cell's lower side crosses an odd number of the edges that lie
   wholly beyond the cell.  Cells that the zone does not reach are dropped, and
   cells without edges that it fills are marked, so that their points need no
   test.  The index depends on the
   zones only, whose number is fixed, not on the number of sightings.
2. Every point gets exactly one cell, ``floor(x / size), floor(y / size)``, and
   is joined to the index rows of that cell.  The index is broadcast when its
   measured size is below a limit (no shuffle of the points at all); above it
   the join shuffles on the cell key and adaptive execution splits hot cells.
3. The exact test runs as built-in higher-order functions on the joined row:
   a point is in a part when it is on or inside the shell (ray crossing
   parity) and not strictly inside a hole of that part.  The cell's bit holds at
   its lower side; further up it flips at each corner passed where the ring
   turns from the cell's own edges to those beyond.  Orientation signs are
   computed in doubles with a proven error bound (Shewchuk); when the bound
   cannot certify a sign, an exactness check of every rounding step
   (TwoSum/TwoProduct errors all zero) settles points placed exactly on
   edges, and the remaining near-degenerate cases take the exact sign of an
   error-free expansion.  Everything stays in the JVM.

Because each point has one cell, a (point, zone) pair is produced at most once
and no ``distinct`` is needed.  The result does not depend on the cell size or
on partitioning; the size only changes the cost.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from avimap.functions.geometry import ORIENTATION_ERROR_BOUND, ring_edges_sql

# Candidate cell sizes, 2**-k degrees: powers of two keep cell bounds exact.
_CELL_EXPONENTS = tuple(range(1, 11))
DEFAULT_EDGE_BUDGET = 400_000
DEFAULT_BROADCAST_BYTES = 512 * 1024 * 1024
_BYTES_PER_EDGE = 40
_BYTES_PER_CELL = 96


def finite(col: Column) -> Column:
    """True for a non-null, non-NaN, finite double (NaN sorts above +inf in Spark)."""
    return F.coalesce(F.abs(col) < F.lit(float("inf")), F.lit(False))


def zone_rings(zones: DataFrame, id_col: str = "zone_id", geom_col: str = "geometry") -> DataFrame:
    """One row per zone with its rings as edge lists and its bounding box.

    Columns: zone key, ``rings`` as ``array<struct<part, shell, edges>>`` and
    ``xmin, ymin, xmax, ymax``.  Zones with null or empty geometry are dropped,
    because they contain nothing.
    """
    rings = (
        f"filter(flatten(transform(`{geom_col}`, (p, pi) -> transform(p, (r, ri) -> "
        f"named_struct('part', pi, 'shell', ri = 0, 'edges', "
        f"IF(size(r) > 0, {ring_edges_sql('r')}, array()))))), r -> size(r.edges) > 0)"
    )
    verts = f"flatten(flatten(`{geom_col}`))"
    return (
        zones.where(F.col(geom_col).isNotNull())
        .select(
            F.col(id_col).alias("_zone"),
            F.expr(rings).alias("rings"),
            F.expr(f"array_min(transform({verts}, v -> v.x))").alias("xmin"),
            F.expr(f"array_min(transform({verts}, v -> v.y))").alias("ymin"),
            F.expr(f"array_max(transform({verts}, v -> v.x))").alias("xmax"),
            F.expr(f"array_max(transform({verts}, v -> v.y))").alias("ymax"),
        )
    )


@dataclass(frozen=True)
class GridPlan:
    """Chosen cell size and the measured size of the zone index."""

    cell_size: float
    edge_copies: int
    cells: int

    @property
    def index_bytes(self) -> int:
        return self.edge_copies * _BYTES_PER_EDGE + self.cells * _BYTES_PER_CELL


def plan_grid(rings: DataFrame, edge_budget: int = DEFAULT_EDGE_BUDGET) -> GridPlan:
    """Pick the finest power-of-two cell size whose index fits ``edge_budget``.

    Two small aggregations over the zone table (fixed size) count, for every
    candidate size, the index cells and the edge copies exactly; they run as
    plain column arithmetic over exploded edges.  Finer cells mean fewer
    edges to test per point but a larger index.
    """
    edges = rings.select(
        F.explode(F.flatten(F.transform("rings", lambda r: r["edges"]))).alias("e")
    ).select("e.x1", "e.y1", "e.x2", "e.y2")
    copy_aggs, cell_aggs = [], []
    for k in _CELL_EXPONENTS:
        scale = float(2**k)
        rows_spanned = (
            F.floor(F.greatest("y1", "y2") * scale) - F.floor(F.least("y1", "y2") * scale) + 1
        )
        columns_spanned = (
            F.floor(F.greatest("x1", "x2") * scale) - F.floor(F.least("x1", "x2") * scale) + 1
        )
        copy_aggs.append(F.sum(rows_spanned * columns_spanned).alias(f"copies_{k}"))
        cell_aggs.append(
            F.sum(
                (F.floor(F.col("xmax") * scale) - F.floor(F.col("xmin") * scale) + 1)
                * (F.floor(F.col("ymax") * scale) - F.floor(F.col("ymin") * scale) + 1)
            ).alias(f"cells_{k}")
        )
    copies = edges.agg(*copy_aggs).first()
    cells = rings.agg(*cell_aggs).first()
    if copies is None or copies[0] is None:
        return GridPlan(cell_size=1.0, edge_copies=0, cells=0)
    chosen = None
    for k in _CELL_EXPONENTS:
        n_copies, n_cells = int(copies[f"copies_{k}"]), int(cells[f"cells_{k}"])
        if chosen is None or (n_copies <= edge_budget and n_cells <= edge_budget):
            chosen = GridPlan(cell_size=2.0**-k, edge_copies=n_copies, cells=n_cells)
    return chosen


def build_cell_index(rings: DataFrame, cell_size: float) -> DataFrame:
    """Explode zone rings into ``(_cx, _cy, _zone, cell_rings, _filled)`` index rows.

    Rows are generated per grid row, then per cell, each as an ``explode`` of
    an already filtered array, so every edge list is computed once and cells
    outside the zone never materialise.  ``_filled`` cells have no edges and lie
    within the zone.
    """
    if cell_size <= 0 or math.log2(cell_size) != int(math.log2(cell_size)):
        raise ValueError("cell_size must be a power of two, such as 1/64")
    size = f"{float(cell_size)!r}D"
    inv = f"{float(2 ** round(-math.log2(cell_size)))!r}D"
    grid_rows = (
        f"filter(transform(sequence(floor(ymin * {inv}), floor(ymax * {inv})), cy -> named_struct("
        "'cy', cy, 'rings', filter(transform(rings, r -> named_struct('part', r.part, 'shell', r.shell, "
        f"'edges', filter(r.edges, e -> greatest(e.y1, e.y2) >= cy * {size} "
        f"AND least(e.y1, e.y2) <= (cy + 1) * {size}))), r -> size(r.edges) > 0))), "
        "g -> exists(g.rings, r -> r.shell))"
    )
    beyond = (
        f"least(e.x1, e.x2) > (cx + 1) * {size} AND (e.y1 > _g.cy * {size}) <> (e.y2 > _g.cy * {size})"
    )
    cells = (
        f"filter(transform(sequence(floor(xmin * {inv}), floor(xmax * {inv})), cx -> named_struct("
        "'cx', cx, 'rings', filter(transform(_g.rings, r -> named_struct('part', r.part, 'shell', r.shell, "
        f"'odd', size(filter(r.edges, e -> {beyond})) % 2 = 1, "
        f"'edges', filter(r.edges, e -> greatest(e.x1, e.x2) >= cx * {size} "
        f"AND least(e.x1, e.x2) <= (cx + 1) * {size}))), "
        "r -> r.odd OR size(r.edges) > 0))), c -> exists(c.rings, r -> r.shell))"
    )
    # Without edges, each ring left goes around the whole cell.
    bordered = F.expr("exists(cell_rings, r -> size(r.edges) > 0)")
    inside = F.expr(
        "exists(cell_rings, r -> r.shell AND NOT exists(cell_rings, h -> h.part = r.part AND NOT h.shell))"
    )
    return (
        rings.select("_zone", "xmin", "xmax", F.explode(F.expr(grid_rows)).alias("_g"))
        .select("_zone", "_g", F.explode(F.expr(cells)).alias("_c"))
        .select(
            F.col("_c.cx").alias("_cx"),
            F.col("_g.cy").alias("_cy"),
            "_zone",
            F.col("_c.rings").alias("cell_rings"),
        )
        .withColumn("_filled", ~bordered)
        .where(~F.col("_filled") | inside)
    )


_SPLIT = 134217729.0  # 2**27 + 1, Dekker's splitting constant for doubles


def _diff_error_sql(a: str, b: str) -> str:
    """Rounding error of the double difference a - b (Knuth's TwoSum); 0 when exact."""
    s = f"({a} - {b})"
    bb = f"({s} - {a})"
    return f"(({a} - ({s} - {bb})) + ((-{b}) - {bb}))"


def _product_error_sql(a: str, b: str) -> str:
    """Rounding error of the double product a * b (Dekker's TwoProduct); 0 when exact."""

    def split(v: str) -> tuple[str, str]:
        c = f"({_SPLIT!r} * {v})"
        hi = f"({c} - ({c} - {v}))"
        return hi, f"({v} - {hi})"

    ah, al = split(a)
    bh, bl = split(b)
    p = f"({a} * {b})"
    return f"(((({ah} * {bh}) - {p}) + {ah} * {bl} + {al} * {bh}) + {al} * {bl})"


_ASIDE = 2.0


def _two_sum_low_sql(a: str, b: str) -> str:
    """The exact rounding error of a + b (Knuth's TwoSum)."""
    return f"(({a} - (({a} + {b}) - (({a} + {b}) - {a}))) + ({b} - (({a} + {b}) - {a})))"


def _exact_sign_sql() -> str:
    """Exact sign of the edge determinant, from error-free transformations.

    The determinant expands into six products of input coordinates; each
    product is split exactly into its double value and its rounding error
    (Dekker), and the twelve terms are summed exactly into non-overlapping
    partials (Shewchuk's grow-expansion, as in Python's ``math.fsum``).  The
    largest partial carries the sign of the exact sum.
    """
    products = [
        ("e.x2", "_py", 1),
        ("e.x2", "e.y1", -1),
        ("e.x1", "_py", -1),
        ("e.y2", "_px", -1),
        ("e.y2", "e.x1", 1),
        ("e.y1", "_px", 1),
    ]
    terms = []
    for a, b, sign in products:
        neg = "" if sign > 0 else "-"
        terms.append(f"{neg}({a} * {b})")
        terms.append(f"{neg}{_product_error_sql(a, b)}")
    low = _two_sum_low_sql("st.v", "pp")
    partials = (
        f"aggregate(array({', '.join(terms)}), CAST(array() AS array<double>), (ps, xx) -> "
        "aggregate(ps, named_struct('v', xx, 'out', CAST(array() AS array<double>)), "
        f"(st, pp) -> named_struct('v', st.v + pp, 'out', IF({low} <> 0, concat(st.out, array({low})), st.out)), "
        "st -> concat(st.out, array(st.v))))"
    )
    return f"signum(aggregate({partials}, 0D, (best, w) -> IF(abs(w) > abs(best), w, best)))"


def _edge_terms(bound: float) -> dict[str, str]:
    """The side of an edge that the point is on, and whether its ray crosses edge ``i``.

    ``side`` is 1 left of the edge, -1 right of it and 0 on it; it is ``_ASIDE``
    when the point is outside the edge's bounding box, where no sign is needed.
    """
    ex, ey = "(e.x2 - e.x1)", "(e.y2 - e.y1)"
    qx, qy = "(_px - e.x1)", "(_py - e.y1)"
    left, right = f"({ex} * {qy})", f"({ey} * {qx})"
    d = f"({left} - {right})"
    mag = f"(abs({left}) + abs({right}))"
    inbox = (
        "((e.y1 <= _py OR e.y2 <= _py) AND (e.y1 >= _py OR e.y2 >= _py) "
        "AND (e.x1 <= _px OR e.x2 <= _px) AND (e.x1 >= _px OR e.x2 >= _px))"
    )
    straddle = "((e.y1 > _py) <> (e.y2 > _py))"
    # The computed determinant is exact when every difference and product in
    # it was exact; that certifies points placed exactly on edges.
    exact = " AND ".join(
        f"{err} = 0"
        for err in (
            _diff_error_sql("e.x2", "e.x1"),
            _diff_error_sql("e.y2", "e.y1"),
            _diff_error_sql("_px", "e.x1"),
            _diff_error_sql("_py", "e.y1"),
            _product_error_sql(ex, qy),
            _product_error_sql(ey, qx),
            _diff_error_sql(left, right),
        )
    )
    # Sign of the determinant: the double result when the error bound or the
    # exactness check certifies it, else the exact expansion (rare rows).
    sign = (
        f"(CASE WHEN abs({d}) > {bound!r} * {mag} THEN signum({d}) "
        f"WHEN {mag} = 0 OR ({exact}) THEN signum({d}) ELSE {_exact_sign_sql()} END)"
    )
    # Left of both ends of a straddling edge the ray crosses it, right of both it does not.
    return {
        "side": f"IF({inbox}, {sign}, {_ASIDE!r}D)",
        "cross": f"({straddle} AND ((e.x1 > _px AND e.x2 > _px) OR r.sides[i] = IF(e.y2 > e.y1, 1D, -1D)))",
    }


def _verdict_sql() -> str:
    """One SQL expression deciding containment from ``cell_rings``.

    A ring's edges beyond the cell follow one another between corners that they
    share with the cell's own edges.  So how their crossings change from the
    cell's lower side up to the point is told by those corners alone; a corner
    between two of the cell's own edges counts twice, which cancels out.

    Each ring is summarised by two passes over its edges (the point's side of
    each, odd crossings) into one small struct; an ``aggregate`` then
    folds the rings, which arrive grouped by part with the shell first, into
    the part state: inside a part means on or inside its shell and not
    strictly inside one of its holes.
    """
    t = _edge_terms(ORIENTATION_ERROR_BOUND)
    corners = [f"(e.x{i} > _right AND e.y{i} > _low AND e.y{i} <= _py)" for i in (1, 2)]
    flips = f"({t['cross']} <> ({corners[0]} <> {corners[1]}))"
    sided = (
        "transform(cell_rings, r -> named_struct('part', r.part, 'shell', r.shell, 'odd', r.odd, "
        f"'edges', r.edges, 'sides', transform(r.edges, e -> {t['side']})))"
    )
    states = (
        f"transform({sided}, r -> named_struct('part', r.part, 'shell', r.shell, "
        "'on', array_contains(r.sides, 0D), "
        f"'odd', r.odd <> (size(filter(r.edges, (e, i) -> {flips})) % 2 = 1)))"
    )
    ring_in = "(st.shell AND (st.on OR st.odd))"
    hole_in = "(NOT st.shell AND st.odd AND NOT st.on)"
    return (
        f"aggregate({states}, named_struct('inside', false, 'part', -1, 'pin', false, 'phole', false), "
        "(acc, st) -> named_struct("
        "'inside', acc.inside OR (st.part <> acc.part AND acc.pin AND NOT acc.phole), "
        "'part', st.part, "
        f"'pin', IF(st.part <> acc.part, {ring_in}, acc.pin OR {ring_in}), "
        f"'phole', IF(st.part <> acc.part, {hole_in}, acc.phole OR {hole_in})), "
        "acc -> acc.inside OR (acc.pin AND NOT acc.phole))"
    )


@dataclass
class ZoneIndex:
    """A built zone index: its cell size and its (possibly broadcast) rows."""

    cell_size: float
    frame: DataFrame
    broadcast: bool

    def rows(self) -> DataFrame:
        return F.broadcast(self.frame) if self.broadcast else self.frame


_PLANS: dict[int, GridPlan] = {}


def zone_index(
    zones: DataFrame,
    *,
    zone_id: str = "zone_id",
    geometry: str = "geometry",
    cell_size: float | None = None,
    edge_budget: int = DEFAULT_EDGE_BUDGET,
    broadcast_limit: int = DEFAULT_BROADCAST_BYTES,
    persist: bool = False,
) -> ZoneIndex:
    """Build the grid index of a zone table (see the module doc).

    The cell-size plan is remembered per zone plan for the session, so
    repeated joins against the same zones skip its measuring job.  With
    ``persist`` the index rows are kept (memory, spilling to disk) for reuse
    by many joins, such as every micro-batch of a stream.
    """
    spark = zones.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    # The zone table is small and often a single file: spread the index
    # build over the cluster instead of one task.
    rings = zone_rings(zones, zone_id, geometry).repartition(parallelism)
    plan = None
    if cell_size is None:
        key = hash((zones.semanticHash(), zone_id, geometry, edge_budget))
        plan = _PLANS.get(key)
        if plan is None:
            plan = _PLANS[key] = plan_grid(rings, edge_budget)
    size = cell_size if cell_size is not None else plan.cell_size
    frame = build_cell_index(rings, size)
    if persist:
        from pyspark import StorageLevel

        frame = frame.persist(StorageLevel.MEMORY_AND_DISK)
    return ZoneIndex(size, frame, plan is None or plan.index_bytes <= broadcast_limit)


def tag_points(
    points: DataFrame,
    zones: DataFrame | None,
    *,
    x: str = "x",
    y: str = "y",
    zone_id: str = "zone_id",
    geometry: str = "geometry",
    out_col: str = "zone_id",
    cell_size: float | None = None,
    edge_budget: int = DEFAULT_EDGE_BUDGET,
    broadcast_limit: int = DEFAULT_BROADCAST_BYTES,
    spread: bool = True,
    index: ZoneIndex | None = None,
) -> DataFrame:
    """Inner join of points to the zones whose closed region contains them.

    Returns every column of ``points`` plus ``out_col`` (the zone key), one row
    per (point row, containing zone).  Points with null, NaN or infinite
    coordinates and zones with null geometry match nothing.  A point on a
    border shared by k zones yields k rows.  ``spread`` repartitions inputs
    that arrive in fewer splits than the cluster has cores (off for streams).
    A prebuilt ``index`` replaces ``zones``.
    """
    spark = points.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if index is None:
        index = zone_index(
            zones,
            zone_id=zone_id,
            geometry=geometry,
            cell_size=cell_size,
            edge_budget=edge_budget,
            broadcast_limit=broadcast_limit,
        )
    inv = float(2 ** round(-math.log2(index.cell_size)))
    cols = points.columns
    located = points.where(finite(F.col(x)) & finite(F.col(y)))
    if spread and not points.isStreaming and located.rdd.getNumPartitions() < parallelism:
        # Few large input splits (small files): spread the per-point tests.
        # Large inputs already have enough splits and are never reshuffled.
        located = located.repartition(parallelism)
    cand = (
        located
        .withColumn("_px", F.col(x).cast("double"))
        .withColumn("_py", F.col(y).cast("double"))
        .withColumn("_cx", F.floor(F.col("_px") * inv))
        .withColumn("_cy", F.floor(F.col("_py") * inv))
        .withColumn("_right", (F.col("_cx") + 1) * index.cell_size)
        .withColumn("_low", F.col("_cy") * index.cell_size)
        .join(index.rows(), ["_cx", "_cy"], "inner")
    )
    return cand.where(F.col("_filled") | F.expr(_verdict_sql())).select(
        *[F.col(c) for c in cols], F.col("_zone").alias(out_col)
    )
