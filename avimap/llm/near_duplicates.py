"""Near-duplicate documents: an exact Jaccard join of their word shingles.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 0.8.  Such sets share most of their shingles, so they
share one of the first few in any fixed order, and it is enough to index those
(prefix filtering).  The order puts rare shingles first.  A rare shingle is a
signature by itself.  Frequent ones, which many documents share without being
alike, are indexed in combinations of two: they fall into small classes, and
each pair of shingles of one class is a signature.  A class of c shingles then
survives c - 1 differences, so a prefix is extended until its rare shingles and
classes together survive more differences than linked documents can have.

Documents with equal sets count as one throughout.  Other candidates are first
compared by bitmaps of their shingles: two sets differ in at least as many
shingles as their bitmaps do in bits.  Pairs that this does not rule out are
verified on their whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from avimap.llm.components import connected_components
from avimap.llm.storage import stored, task_count
from avimap.llm.words import mix, shingle_sets, split_words
from avimap.sources.tables import read_table

SIMILARITY_PERCENT = 80
# Counters for shingle frequencies, in blocks of which each becomes one row.
COUNTERS = 1 << 22
COUNTER_BLOCK = 1 << 16
# A signature shared by more sets is linked through one of them first.
DIRECT_GROUP = 16
# Counts up to so many above chance are still rare.
RARE_SETS = 3
ID_BITS = 1 << 24
SIGNATURES_PER_TASK = 2_000_000
SETS_PER_CHECK = 64
# A set's bitmap has 2 to 4 bits for each shingle, and so many at least.
LEAST_BITS = 256
# Sets and shingles of a block of a large group; two blocks meet in a task.
GROUP_BLOCK = 2048
BLOCK_SHINGLES = 500_000


def set_id(shingles: np.ndarray) -> int:
    """Identity of a set of shingles (signed 64 bits); equal sets have equal ones."""
    total = np.bitwise_xor.reduce(mix(shingles), keepdims=True)
    total += np.sum(shingles, keepdims=True) * np.uint64(len(shingles) | 1)
    return int(mix(total).view(np.int64)[0])


def bitmap(shingles: np.ndarray) -> bytes:
    """Bits that each shingle of its hash flips; larger sets have more of them.

    The upper half of a bitmap flips the lower one to give the bitmap of half
    the size, so sets of similar size can be compared.
    """
    bits = max(LEAST_BITS, 1 << (2 * len(shingles) - 1).bit_length()) if len(shingles) else LEAST_BITS
    flips = np.bincount((shingles >> np.uint64(40)).astype(np.int64) % bits, minlength=bits)
    return np.packbits((flips & 1).astype(bool)).tobytes()


def stacked(bitmaps: list[bytes], size: int) -> np.ndarray:
    """Bitmaps of ``size`` bytes, or of twice as many, as rows of ``size`` bytes."""
    rows = np.empty((len(bitmaps), size // 8), np.uint64)
    long = np.array([len(x) > size for x in bitmaps], bool)
    rows[~long] = np.frombuffer(b"".join(x for x in bitmaps if len(x) == size), np.uint64).reshape(-1, size // 8)
    halves = np.frombuffer(b"".join(x for x in bitmaps if len(x) > size), np.uint64).reshape(-1, 2, size // 8)
    rows[long] = halves[:, 0] ^ halves[:, 1]
    return rows


def may_link(bits_a: np.ndarray, n_a: np.ndarray, bits_b: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """False only where two sets differ in too many shingles to link.

    They differ in at least as many shingles as their bitmaps do in bits.
    """
    differing = np.bitwise_count(bits_a ^ bits_b).sum(axis=-1, dtype=np.int64)
    return (100 + SIMILARITY_PERCENT) * differing <= (100 - SIMILARITY_PERCENT) * (n_a + n_b)


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """The documents of a batch that have words, in slices of moderate size."""
    for start in range(0, len(batch), 512):
        part = batch.column("text").slice(start, 512)
        for i, shingles in enumerate(shingle_sets(split_words(part))):
            yield start + i, shingles


def identify(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, n_shingles, set_id, bits) of every row; no words give a null set_id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, bits = [], [], []
            for _, shingles in _sets(batch):
                sizes.append(len(shingles))
                ids.append(set_id(shingles) if len(shingles) else None)
                bits.append(bitmap(shingles))
            columns = [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64())]
            columns += [pa.array(ids, pa.int64()), pa.array(bits, pa.binary())]
            yield pa.record_batch(columns, ["doc_id", "text_hash", "n_shingles", "set_id", "bits"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(run, "doc_id long, text_hash long, n_shingles long, set_id long, bits binary")


def frequency_levels(docs: DataFrame, n_shingles: int) -> np.ndarray:
    """For each of COUNTERS hash slots, whether its shingles count as frequent, as bits.

    The counters cover every shingle of every document; their number is fixed,
    and so is the size of what comes back.  A slot is frequent if its count is
    far above what chance puts there when ``n_shingles``, the sizes of all sets
    together, are dealt out.  The choice only affects speed.
    """
    mean = n_shingles / COUNTERS
    limit = mean + 2.5 * mean**0.5 + RARE_SETS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for _, shingles in _sets(batch):
                np.add.at(counts, (shingles % np.uint64(COUNTERS)).astype(np.int64), 1)
        blocks = counts.reshape(-1, COUNTER_BLOCK)
        full = np.flatnonzero(blocks.any(axis=1))
        yield pa.record_batch(
            [pa.array(full), pa.array([np.minimum(blocks[b], 65535).astype("<u2").tobytes() for b in full])],
            ["block", "counts"],
        )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                part = np.frombuffer(counts, "<u2").astype(np.uint64)
                sums[block] = sums.get(block, np.uint64(0)) + part
        bits = [np.packbits(s > limit).tobytes() for s in sums.values()]
        yield pa.record_batch([pa.array(list(sums), pa.int64()), pa.array(bits, pa.binary())], ["block", "bits"])

    parts = docs.select("text").mapInArrow(count, "block long, counts binary")
    parts = parts.repartition(COUNTERS // COUNTER_BLOCK, "block").mapInArrow(add, "block long, bits binary")
    frequent = np.zeros((COUNTERS // COUNTER_BLOCK, COUNTER_BLOCK // 8), np.uint8)
    for row in parts.collect():
        frequent[row.block] = np.frombuffer(row.bits, np.uint8)
    return frequent.ravel()


def signatures(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Signatures of a set: any two sets that link have one in common."""
    n = len(shingles)
    needed = n - -(-SIMILARITY_PERCENT * n // 100) + 1
    slot = (shingles % np.uint64(COUNTERS)).astype(np.int64)
    often = (frequent[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 == 1
    rare = shingles[~often][:needed]
    needed -= len(rare)
    if needed == 0:
        return rare
    common, found = shingles[often], [rare]
    # Linked sets are of similar size, so one size band always holds both.
    band = n.bit_length() - 1
    bands = [band, band + 1] if 100 * n >= SIMILARITY_PERCENT * (2 << band) else [band]
    for b in bands:
        if b < 3:
            found.append(common[:needed])
            continue
        classes = (mix(common + np.uint64(b)) % np.uint64((1 << b) // 3)).astype(np.int64)
        order = np.argsort(classes, kind="stable")
        classes, tokens = classes[order], common[order]
        survives = np.concatenate([[0], np.cumsum(classes[1:] == classes[:-1])])
        end = int(np.searchsorted(survives, needed)) + 1
        classes, tokens = classes[:end], tokens[:end]
        for step in range(1, end):
            same = classes[step:] == classes[:-step]
            if not same.any():
                break
            found.append(mix(mix(tokens[:-step][same]) * np.uint64(2 * b + 1) + tokens[step:][same]))
    return np.concatenate(found)


def _similar_size(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return 100 * np.minimum(a, b) >= SIMILARITY_PERCENT * np.maximum(a, b)


def candidates(docs: DataFrame, n_shingles: int) -> DataFrame:
    """Pairs of sets that share a signature, and the groups too large for that.

    Rows are (a, b, group).  Where ``group`` is null, a and b are a pair of
    set ids.  Signatures of more than DIRECT_GROUP sets give pairs of each set
    with one of them (a), and a row (null, set id, group) per member as well.
    """
    spark = docs.sparkSession
    tasks = task_count(spark, n_shingles * (101 - SIMILARITY_PERCENT) // 100, SIGNATURES_PER_TASK)
    frequent = spark.sparkContext.broadcast(frequency_levels(docs, n_shingles))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, int, int]] = []
        size = 0

        def rows() -> pa.RecordBatch:
            keys = np.concatenate([s for s, _, _ in held])
            lengths = [len(s) for s, _, _ in held]
            ids = np.repeat(np.array([i for _, i, _ in held], np.int64), lengths)
            sizes = np.repeat(np.array([n for _, _, n in held], np.int32), lengths)
            part = (keys >> np.uint64(32)).astype(np.int64) % tasks
            order = np.lexsort((ids, keys, part))
            keys, ids, sizes, part = keys[order], ids[order], sizes[order], part[order]
            new = np.ones(len(keys), bool)  # copies within a task count once
            new[1:] = (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])
            keys, ids, sizes, part = keys[new], ids[new], sizes[new], part[new]
            edges = np.flatnonzero(np.diff(part, prepend=-1, append=tasks)).tolist()
            cut = [(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True)]
            packed = [pa.array([x[a:b].tobytes() for a, b in cut], pa.binary()) for x in (keys, ids, sizes)]
            return pa.record_batch([pa.array(part[edges[:-1]]), *packed], ["part", "keys", "ids", "sizes"])

        for batch in batches:
            for _, shingles in _sets(batch):
                if len(shingles):
                    found = signatures(shingles, frequent.value)
                    held.append((found, set_id(shingles), len(shingles)))
                    size += len(found)
                    if size > SIGNATURES_PER_TASK:
                        yield rows()
                        held, size = [], 0
        if held:
            yield rows()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns: list[list[np.ndarray]] = [[], [], []]
        for batch in batches:
            for held, name, kind in zip(columns, ("keys", "ids", "sizes"), ("<u8", "<i8", "<i4"), strict=True):
                held += [np.frombuffer(x.as_buffer(), kind) for x in batch.column(name)]
        if not columns[0]:
            return
        keys, ids, sizes = (np.concatenate(c) for c in columns)
        columns.clear()
        order = np.argsort(keys, kind="stable")
        shared = np.zeros(len(keys), bool)
        same = keys[order][1:] == keys[order][:-1]
        shared[1:] |= same
        shared[:-1] |= same
        order = order[shared]
        keys, ids, sizes = keys[order], ids[order], sizes[order]
        order = np.lexsort((ids, keys))
        keys, ids, sizes = keys[order], ids[order], sizes[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])
        keys, ids, sizes = keys[new], ids[new], sizes[new]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
        length = np.diff(np.append(first, len(keys)))
        group = np.repeat(np.arange(len(first)), length)
        large = length[group] > DIRECT_GROUP
        # The set in most large groups is likely the one that the others derive from.
        _, which, often = np.unique(ids[large], return_inverse=True, return_counts=True)
        members = np.flatnonzero(large)
        members = members[np.lexsort((ids[large], -often[which], group[large]))]
        hub = np.zeros(len(first), np.int64)
        hub[group[members[::-1]]] = members[::-1]
        pairs = [(hub[group[members]], members)]
        small = np.flatnonzero(~large)
        for step in range(1, DIRECT_GROUP):
            left, right = small[:-step], small[step:]
            both = group[left] == group[right]
            pairs.append((left[both], right[both]))
        a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
        near = (ids[a] != ids[b]) & _similar_size(sizes[a], sizes[b])
        both = np.unique(np.stack([ids[a[near]], ids[b[near]]], 1), axis=0)
        yield pa.record_batch(
            [pa.array(both[:, 0]), pa.array(both[:, 1]), pa.nulls(len(both), pa.int64())], ["a", "b", "group"]
        )
        seen: set[int] = set()
        for g in np.flatnonzero(length > DIRECT_GROUP):
            own = slice(first[g], first[g] + length[g])
            key = set_id(ids[own].view(np.uint64))  # many signatures have the same members
            if key not in seen:
                seen.add(key)
                yield pa.record_batch(
                    [pa.nulls(length[g], pa.int64()), pa.array(ids[own]), pa.array(np.full(length[g], key))],
                    ["a", "b", "group"],
                )

    packed = docs.select("text").mapInArrow(index, "part long, keys binary, ids binary, sizes binary")
    return packed.repartition(tasks, "part").mapInArrow(match, "a long, b long, group long")


def plausible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) that the bitmaps of their sets do not rule out."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_a, n_b = (batch.column(k).to_numpy() for k in ("n_a", "n_b"))
            bits_a, bits_b = (batch.column(k).to_pylist() for k in ("bits_a", "bits_b"))
            sizes = np.array([[len(x), len(y)] for x, y in zip(bits_a, bits_b, strict=True)]).reshape(-1, 2)
            small, large = sizes.min(axis=1), sizes.max(axis=1)
            keep = np.zeros(len(batch), bool)  # sets of too different sizes cannot link
            for size in np.unique(small).tolist():
                at = np.flatnonzero((small == size) & (large <= 2 * size))
                rows_a, rows_b = (stacked([bits[i] for i in at], size) for bits in (bits_a, bits_b))
                keep[at] = may_link(rows_a, n_a[at], rows_b, n_b[at])
            yield batch.filter(pa.array(keep)).select(["a", "b"])

    for end in ("a", "b"):
        own = sets.select(
            F.col("set_id").alias(end), F.col("n").alias(f"n_{end}"), F.col("bits").alias(f"bits_{end}")
        )
        pairs = pairs.join(own, end)
    return pairs.mapInArrow(compare, "a long, b long")


def members_to_check(members: DataFrame) -> DataFrame:
    """The sets that may link to another one of their group but not yet of their component.

    ``members`` has (group, node, component, n, bits).  A group is dealt into
    blocks of about GROUP_BLOCK sets, and each two blocks meet in a task of
    their own, so no task holds a whole large group.  Rows are (group, low,
    high, set_id, component), where low and high number the two blocks.
    """
    size = F.greatest(F.count(F.lit(1)) / GROUP_BLOCK, F.sum("n") / BLOCK_SHINGLES)
    blocks = members.groupBy("group").agg(F.ceil(size).alias("blocks"))
    spread = members.join(blocks, "group").withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    spread = spread.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    spread = spread.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        batch = table.combine_chunks()
        own, component, n = (batch.column(k).to_numpy() for k in ("own", "component", "n"))
        bits = batch.column("bits").to_pylist()
        sizes = np.array([len(x) for x in bits])
        low, high = own == key[1].as_py(), own == key[2].as_py()
        open_sets = np.zeros(len(batch), bool)
        for size in np.unique(sizes).tolist():
            near = np.flatnonzero((sizes == size) | (sizes == 2 * size))
            rows, larger = stacked([bits[i] for i in near], size), sizes[near] > size
            for k in np.flatnonzero(~larger):
                i = near[k]
                other = ((low[i] & high[near]) | (high[i] & low[near])) & (component[near] != component[i])
                other &= larger | (np.arange(len(near)) > k)
                other = np.flatnonzero(other & _similar_size(n[near], n[i]))
                other = near[other[may_link(rows[k], n[i], rows[other], n[near[other]])]]
                open_sets[other] = True
                open_sets[i] |= len(other) > 0
        return batch.select(["group", "low", "high", "set_id", "component"]).filter(pa.array(open_sets))

    columns = ["group", "low", "high", "own", F.col("node").alias("set_id"), "component", "n", "bits"]
    schema = "group long, low long, high long, set_id long, component long"
    return spread.select(*columns).groupBy("group", "low", "high").applyInArrow(compare, schema)


def joining_links(ids: np.ndarray, component: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links between ``sets`` that join their components as far as any links do.

    One link is enough to join two components, so there are fewer than sets.
    """
    if not sets:
        return []
    component, links = component.copy(), []
    sizes = np.array([len(x) for x in sets])
    first = np.cumsum(sizes) - sizes
    known, place = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.zeros(len(known), bool)
    for i in range(len(sets)):
        if (component == component[i]).all():
            continue
        mine = place[first[i] : first[i] + sizes[i]]
        own[mine] = True
        shared = np.add.reduceat(own[place], first, dtype=np.int64)
        own[mine] = False
        linked = 100 * shared >= SIMILARITY_PERCENT * (sizes + sizes[i] - shared)
        for c, j in zip(*np.unique(component[linked], return_index=True), strict=True):
            if c != component[i]:
                links.append((int(ids[i]), int(ids[np.flatnonzero(linked)[j]])))
        component[np.isin(component, component[linked])] = component[i]
    return links


def links_within(docs: DataFrame, sets: DataFrame, members: DataFrame) -> DataFrame:
    """Links (a, b) that join the components in each group of ``members``, by their whole texts.

    A set that links to several of another component gets one link to it.
    """

    def compare(table: pa.Table) -> pa.Table:
        batch = table.combine_chunks()
        set_ids, components = (batch.column(k).to_numpy() for k in ("set_id", "component"))
        found: dict[int, tuple[int, np.ndarray]] = {}
        for i, shingles in _sets(batch):
            # Rows that share an id may hold other texts; only the set asked for counts.
            if len(shingles) and set_id(shingles) == set_ids[i]:
                found[int(set_ids[i])] = int(components[i]), shingles
        component = np.array([c for c, _ in found.values()], np.int64)
        links = joining_links(np.array(list(found), np.int64), component, [x for _, x in found.values()])
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})

    texts = with_texts(docs, sets, members_to_check(members))
    return texts.groupBy("group", "low", "high").applyInArrow(compare, "a long, b long")


def having_ids(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(_id, _hash, text) of the rows whose doc_id may be one of ``wanted``.

    The wanted ids set bits in a bitmap of fixed size, so most other texts are
    left out before a join has to move them; a join must still follow.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS))
    # Spark numbers positions and parts from 1.
    place = wanted.select((slot + 1).alias("slot"))
    bits = place.groupBy(F.bitmap_bucket_number("slot").alias("part"))
    rows = bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect()
    flat = np.zeros(ID_BITS // 8, np.uint8)
    for r in rows:
        start = (r.part - 1) * len(r.bits)
        flat[start : start + len(r.bits)] = np.frombuffer(r.bits, np.uint8)
    known = docs.sparkSession.sparkContext.broadcast(flat)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("slot").to_numpy()
            hit = known.value[at >> 3] >> (at & 7).astype(np.uint8) & 1
            yield batch.filter(pa.array(hit == 1)).select(["_id", "_hash", "text"])

    texts = docs.where("text <> ''").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = texts.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"), "text", slot.alias("slot"))
    return texts.mapInArrow(keep, "_id long, _hash long, text string")


def with_texts(docs: DataFrame, sets: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` with the text of each row's set_id."""
    # A set's first row has its smallest id; the hash tells its text from others under that id, or under none.
    sets = sets.select("set_id", "doc_id", F.col("first.text").alias("text_hash"))
    columns = wanted.columns
    wanted = stored(wanted.join(sets, "set_id"), "sets-to-check")
    texts = having_ids(docs, wanted)
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    return wanted.join(texts, same).select(*columns, "text")


def verified(docs: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the distinct ``pairs`` (a, b) of sets that link, by their whole texts.

    Each check gets the text of one set and those of up to about SETS_PER_CHECK
    others to compare with it.
    """
    pairs = stored(pairs, "plausible-pairs")
    many = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / SETS_PER_CHECK).alias("checks"))
    pairs = pairs.join(many, "a").withColumn("check", F.pmod(F.xxhash64("b"), "checks")).drop("checks")
    ends = pairs.select("a", "check", F.col("b").alias("set_id")).union(
        pairs.select("a", "check", F.col("a").alias("set_id")).distinct()
    )
    wanted = with_texts(docs, sets, ends)

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        a, found = key[0].as_py(), {}
        batch = table.combine_chunks()
        wanted_ids = batch.column("set_id").to_pylist()
        for i, shingles in enumerate(shingle_sets(split_words(batch.column("text")))):
            # Rows that share an id may hold other texts; only the set asked for counts.
            if len(shingles) and set_id(shingles) == wanted_ids[i]:
                found[wanted_ids[i]] = shingles
        own, linked = found.pop(a), []
        for b, other in found.items():
            at = np.searchsorted(own, other)
            shared = int(np.count_nonzero(own[np.minimum(at, len(own) - 1)] == other))
            if 100 * shared >= SIMILARITY_PERCENT * (len(own) + len(other) - shared):
                linked.append(b)
        return pa.table({"a": pa.array([a] * len(linked), pa.int64()), "b": pa.array(linked, pa.int64())})

    return wanted.groupBy("a", "check").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents by near-duplicate links: (doc_id, n_shingles, component_id, text_hash).

    component_id is the smallest doc_id reachable by links.  Texts that are
    null or have no words link with nothing.  Repeated ids keep a row each;
    null ids count as larger than all others.  text_hash is Spark's xxhash64 of
    the text, to tell rows with the same id apart.  Further columns are ignored.
    """
    return groups_with_first(docs).drop("is_first")


def groups_with_first(docs: DataFrame) -> DataFrame:
    """``near_duplicates`` and is_first, which marks one (doc_id, text_hash) of each group.

    It is the smallest, with null ids last.  Texts without words are all marked.
    """
    rows = stored(identify(docs), "shingle-sets")
    sets = rows.where("set_id IS NOT NULL").groupBy("set_id")
    sets = stored(
        sets.agg(
            F.min("doc_id").alias("doc_id"),
            F.max("n_shingles").alias("n"),
            F.max("bits").alias("bits"),
            F.min(_row_order()).alias("first"),
        ),
        "distinct-sets",
    )
    rows = rows.drop("bits")
    n = rows.agg(F.sum("n_shingles")).first()[0] or 0
    found = stored(candidates(docs, n), "candidates")
    pairs = found.where("group IS NULL").select("a", "b").distinct()
    links = stored(verified(docs, sets, plausible(pairs, sets)), "verified-links")
    labels = connected_components(links)

    # What is left of the large groups: members that are not connected yet.
    members = found.where("group IS NOT NULL").select("group", F.col("b").alias("node"))
    members = members.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = members.groupBy("group").agg(F.min("component").alias("x"), F.max("component").alias("y"))
    members = members.join(apart.where("x <> y").select("group"), "group")
    members = stored(members.join(sets.withColumnRenamed("set_id", "node"), "node"), "open-groups")
    more = stored(links_within(docs, sets, members), "verified-links")
    if not more.isEmpty():
        # The components found so far stand for their links.
        labels = connected_components(labels.select("node", "component").union(more))

    sets = sets.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
    sets = sets.withColumn("component", F.coalesce("component", "set_id"))
    lowest = sets.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.min("first").alias("lowest"))
    named = stored(sets.join(lowest, "component").select("set_id", "component_id", "lowest"), "named-sets")
    return rows.join(named, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        "text_hash",
        (F.col("lowest").isNull() | (F.col("lowest") == _row_order())).alias("is_first"),
    )


def _row_order() -> F.Column:
    """Sorts rows by id, null ids last, and then by text."""
    return F.struct(
        F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.col("text_hash").alias("text")
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
