"""Near-duplicate embeddings by lattice hashing.

Random projections send the unit vectors to blocks of eight dimensions, where
the nearest point of the E8 lattice names the cell a vector lies in.  Vectors
close to each other mostly share a cell, or lie in neighbouring ones, so each
vector is looked up in its own cell and the likeliest neighbours, in several
tables with projections of their own.  Pairs that meet are compared by a
64-bit sketch of their directions and then by their exact cosine.

At a cosine of exactly 0.9 a pair is found with a chance of about 99 %, at 0.95
practically always.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from avimap.llm.components import connected_components
from avimap.llm.storage import stored, task_count
from avimap.llm.words import mix
from avimap.sources.tables import read_table

COSINE = 0.9
TABLES = 12
LATTICE_BLOCKS = 2
CELL = 0.7
PROBES = 8
SEED = 10
# Of 64 random hyperplanes, nine on average part two vectors at the threshold, and 32 unrelated ones.
SKETCH_BITS = 22
ENTRIES_PER_TASK = 2_000_000
LARGEST_CELL = 512


@lru_cache(maxsize=1)
def shortest_vectors() -> np.ndarray:
    """The 240 steps from an E8 lattice point to its nearest neighbours."""
    steps = []
    for p, q in combinations(range(8), 2):
        for signs in product((1.0, -1.0), repeat=2):
            step = np.zeros(8)
            step[[p, q]] = signs
            steps.append(step)
    halves = [np.array(s) / 2 for s in product((1.0, -1.0), repeat=8) if np.prod(s) > 0]
    return np.array(steps + halves)


def nearest_lattice_points(x: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row.

    E8 is the integer points with an even sum, and the same moved by one half.
    """

    def even(y: np.ndarray) -> np.ndarray:
        found = np.rint(y)
        error = y - found
        odd = np.flatnonzero(found.sum(1) % 2)
        worst = np.abs(error[odd]).argmax(1)
        found[odd, worst] += np.where(error[odd, worst] >= 0, 1, -1)
        return found

    a, b = even(x), even(x - 0.5) + 0.5
    nearer = ((x - a) ** 2).sum(1) <= ((x - b) ** 2).sum(1)
    return np.where(nearer[:, None], a, b)


def _cell_hash(points: np.ndarray, salt: int) -> np.ndarray:
    out = np.full(points.shape[:-1], salt, np.uint64)
    for k in range(8):
        out = mix(out * np.uint64(31) + (2 * points[..., k]).astype(np.int64).view(np.uint64))
    return out


def cells(unit: np.ndarray, table: int) -> np.ndarray:
    """A row per vector: the cell it lies in, then the PROBES likeliest neighbours."""
    random = np.random.default_rng([SEED, table])
    steps = shortest_vectors()
    homes, moved, gains = [], [], []
    for block in range(LATTICE_BLOCKS):
        x = unit @ random.normal(size=(unit.shape[1], 8)) / np.sqrt(8) / CELL
        point = nearest_lattice_points(x)
        gain = (x - point) @ steps.T
        best = np.argpartition(-gain, PROBES, axis=1)[:, :PROBES]
        salt = table * LATTICE_BLOCKS + block + 1
        homes.append(_cell_hash(point, salt))
        moved.append(_cell_hash(point[:, None, :] + steps[best], salt))
        gains.append(np.take_along_axis(gain, best, 1))
    home = np.bitwise_xor.reduce(homes)
    near = np.concatenate([(home ^ h)[:, None] ^ m for h, m in zip(homes, moved, strict=True)], 1)
    order = np.argsort(-np.concatenate(gains, 1), axis=1, kind="stable")[:, :PROBES]
    return np.concatenate([home[:, None], np.take_along_axis(near, order, 1)], 1)


def unit_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of equal length as unit vectors in double precision, packed as bytes before."""
    joined = np.frombuffer(b"".join(column.to_pylist()), "<f8")
    rows = joined.reshape(len(column), -1) if len(column) else joined.reshape(0, 1)
    largest = np.abs(rows).max(axis=1, keepdims=True) if len(rows) else 1.0
    rows = rows / largest  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True), rows


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, width, vector) with the vector as packed doubles, or null if it links with nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed, widths = [], []
            for vector in batch.column("embedding").to_pylist():
                values = np.array([np.nan if x is None else x for x in vector or ()], "<f8")
                fine = len(values) > 0 and np.isfinite(values).all() and values.any()
                packed.append((values + 0.0).tobytes() if fine else None)
                widths.append(len(values))
            columns = [batch.column("vec_id"), pa.array(widths, pa.int32()), pa.array(packed, pa.binary())]
            yield pa.record_batch(columns, ["vec_id", "width", "vector"])

    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    return rows.mapInArrow(run, "vec_id long, width int, vector binary")


def _close(sketch_a: np.ndarray, sketch_b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(sketch_a ^ sketch_b) <= SKETCH_BITS


def _meetings(home: np.ndarray, visit: np.ndarray, ids: np.ndarray, sketches: np.ndarray) -> np.ndarray:
    """Pairs of ids with close sketches between two lists of rows, the smaller id first."""
    found = [np.zeros((0, 2), np.int64)]
    for i in home:
        other = visit[_close(sketches[i], sketches[visit]) & (ids[visit] != ids[i])]
        found.append(np.stack([np.minimum(ids[i], ids[other]), np.maximum(ids[i], ids[other])], 1))
    return np.concatenate(found)


def candidate_pairs(vectors: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of ``vectors`` (key, width, vector) that meet in a cell.

    Cells with more than LARGEST_CELL vectors are dealt into blocks, and each
    two blocks are compared in a task of their own.
    """
    n = vectors.count() * TABLES * (PROBES + 1)
    tasks = task_count(vectors.sparkSession, n, ENTRIES_PER_TASK)
    names = ("cells", "ids", "sketches", "homes")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width in np.unique(batch.column("width").to_numpy()).tolist():
                rows = batch.filter(pa.array(batch.column("width").to_numpy() == width))
                for start in range(0, len(rows), 2048):
                    yield entries(rows.slice(start, 2048), width)

    def entries(part: pa.RecordBatch, width: int) -> pa.RecordBatch:
        unit, _ = unit_vectors(part.column("vector"))
        planes = np.random.default_rng([SEED, TABLES]).normal(size=(width, 64))
        sketch = np.packbits(unit @ planes > 0, axis=1).view(np.uint64)[:, 0]
        found = np.stack([cells(unit, t) for t in range(TABLES)], 1)
        home = np.zeros(found.shape, np.uint8)
        home[:, :, 0] = 1
        copies = TABLES * (PROBES + 1)
        ids = np.repeat(part.column("key").to_numpy(), copies)
        columns = [found.ravel() ^ mix(np.array([width], np.uint64)), ids, np.repeat(sketch, copies), home.ravel()]
        task = (columns[0] >> np.uint64(32)).astype(np.int64) % tasks
        order = np.argsort(task, kind="stable")
        edges = np.flatnonzero(np.diff(task[order], prepend=-1, append=tasks)).tolist()
        cut = list(zip(edges[:-1], edges[1:], strict=True))
        packed = [pa.array([c[order[a:b]].tobytes() for a, b in cut], pa.binary()) for c in columns]
        return pa.record_batch([pa.array(task[order[edges[:-1]]]), *packed], ["task", *names])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns: list[list[np.ndarray]] = [[], [], [], []]
        for batch in batches:
            for held, name, kind in zip(columns, names, ("<u8", "<i8", "<u8", "u1"), strict=True):
                held += [np.frombuffer(x.as_buffer(), kind) for x in batch.column(name)]
        if not columns[0]:
            return
        cell, ids, sketches, home = (np.concatenate(c) for c in columns)
        order = np.lexsort((1 - home, cell))
        cell, ids, sketches, home = cell[order], ids[order], sketches[order], home[order] == 1
        first = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
        last = np.append(first[1:], len(cell))
        total = np.concatenate([[0], np.cumsum(home)])
        homes = total[last] - total[first]
        found = []
        for g in np.flatnonzero((homes > 0) & (last - first > 1)):
            a, b = first[g], last[g]
            if b - a > LARGEST_CELL:
                own = slice(a, b)
                yield pa.record_batch(
                    [
                        pa.array(ids[own]),
                        pa.array(sketches[own].view(np.int64)),
                        pa.array(cell[own].view(np.int64)),
                        pa.array(home[own]),
                    ],
                    ["a", "b", "cell", "home"],
                )
            else:
                found.append(_meetings(np.arange(a, a + homes[g]), np.arange(a, b), ids, sketches))
        pairs = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.int64)
        nothing = [pa.nulls(len(pairs), pa.int64()), pa.nulls(len(pairs), pa.bool_())]
        yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), *nothing], ["a", "b", "cell", "home"])

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        batch = table.combine_chunks()
        ids = batch.column("id").to_numpy()
        sketches = batch.column("sketch").to_numpy().view(np.uint64)
        home = batch.column("home").to_numpy()
        pairs = np.unique(_meetings(np.flatnonzero(home), np.arange(len(ids)), ids, sketches), axis=0)
        return pa.table({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})

    packed = vectors.mapInArrow(index, "task long, " + ", ".join(f"{x} binary" for x in names))
    met = packed.repartition(tasks, "task").mapInArrow(match, "a long, b long, cell long, home boolean")
    met = stored(met, "lattice-meetings")
    large = met.where("cell IS NOT NULL").select("cell", F.col("a").alias("id"), F.col("b").alias("sketch"), "home")
    blocks = large.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / LARGEST_CELL).alias("blocks"))
    own = F.pmod(F.xxhash64("id"), "blocks")
    # A vector at home in the cell meets the visitors of every block; all vectors visit.
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    large = large.join(blocks, "cell")
    at_home = large.where("home").select("cell", own.alias("x"), every.alias("y"), "id", "sketch", "home")
    visiting = large.select("cell", every.alias("x"), own.alias("y"), "id", "sketch", F.lit(False).alias("home"))
    rest = at_home.union(visiting).groupBy("cell", "x", "y").applyInArrow(compare, "a long, b long")
    return met.where("cell IS NULL").select("a", "b").union(rest).distinct()


def linked_vectors(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose cosine in double precision is at least COSINE."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (a, _), (b, _) = unit_vectors(batch.column("vector_a")), unit_vectors(batch.column("vector_b"))
            keep = np.einsum("ij,ij->i", a, b) >= COSINE if len(batch) else np.zeros(0, bool)
            yield batch.filter(pa.array(keep)).select(["a", "b"])

    for end in ("a", "b"):
        pairs = pairs.join(vectors.select(F.col("key").alias(end), F.col("vector").alias(f"vector_{end}")), end)
    return pairs.mapInArrow(compare, "a long, b long")


def near_duplicate_vectors(embeddings: DataFrame) -> DataFrame:
    """Link vectors with a cosine of at least COSINE: (vec_id, n_links, component_id, kept).

    A row for every input row.  component_id is the smallest vec_id reachable by
    links, and ``kept`` marks the row that has it.  Vectors that are null, empty
    or zero, or hold null or non-finite values, link with nothing, and nor do
    vectors of different lengths.  Equal vectors are compared once and count as
    linked.  Further columns are ignored.
    """
    rows = usable_vectors(embeddings).withColumn("key", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    rows = stored(rows, "vectors")
    distinct = rows.where("key IS NOT NULL").groupBy("key").agg(
        F.min("vec_id").alias("lowest"),
        F.count(F.lit(1)).alias("copies"),
        F.max("width").alias("width"),
        F.max("vector").alias("vector"),
    )
    distinct = stored(distinct, "distinct-vectors")
    vectors = distinct.select("key", "width", "vector")
    links = stored(linked_vectors(candidate_pairs(vectors), vectors), "vector-links")
    labels = connected_components(links)
    both = links.union(links.select("b", "a"))
    copies = distinct.select(F.col("key").alias("b"), "copies")
    degrees = both.join(copies, "b").groupBy(F.col("a").alias("key")).agg(F.sum("copies").alias("near"))
    named = distinct.select("key", "lowest", "copies").join(labels.withColumnRenamed("node", "key"), "key", "left")
    named = named.withColumn("component", F.coalesce("component", "key"))
    lowest = named.groupBy("component").agg(F.min("lowest").alias("component_id"))
    named = named.join(lowest, "component").join(degrees, "key", "left")
    named = named.select("key", "component_id", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"))
    found = rows.select("vec_id", "key").join(stored(named, "named-vectors"), "key", "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
