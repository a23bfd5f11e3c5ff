"""Conversations repaired into turns that alternate, by the cheapest edits.

A conversation may open with a system turn; then user and assistant take turns,
and the assistant has the last word.  Each turn is kept, given another role or
deleted, and turns may be inserted.  The choices form a lattice: a node is a
place between turns and the role that spoke last, an edit is an arc with a whole
number as its cost.

The auction algorithm finds the cheapest way through.  Every node has a price,
never above an arc's cost plus the price of the arc's end.  A path grows from
the start along arcs where the two are equal (tight ones).  Where none is tight,
the price of its last node rises until one is, and the path falls back by a
node.  All cheapest ways are tight in the end, and as the path always grows by
the first letter, it is the first of them by alphabet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avimap.llm.storage import stored

DELETE, RENAME, INSERT, TRUNCATED_TURN = 2, 1, 5, 5

# A turn's code: 4 * the role it starts like + its fault.
ROLES = ("system", "user", "assistant")
FAULTS = ("none", "truncated", "blank", "duplicate")
OTHER_ROLE = len(ROLES)
SYSTEM, USER, ASSISTANT, NOBODY = range(4)  # who spoke last
NEXT_ROLE = {NOBODY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
# Prices after the last turn, and the turns still to insert.
END_PRICES = (2 * INSERT, INSERT, 0, 0)
END_EDITS = ("iI", "I", "", "")

# Edits in the order of their letters.  Small ones make a user turn, capital ones an assistant turn.
AUDIT = str.maketrans({"i": "I", "r": "R"})

TURNS_AT_ONCE = 8
SEGMENT_TURNS = 4096
SEGMENT_BYTES = 1 << 22
# So much of a text decides into which task it goes, if all before it is equal.
TEXT_KEY = 64


def _arcs(code: int, last: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits possible at a turn, by letter: (edit, cost, turns passed, who spoke last then)."""
    following = NEXT_ROLE[last]
    yield "D", DELETE, 1, last
    yield "iI"[following == ASSISTANT], INSERT, 0, following
    if code % 4 >= FAULTS.index("blank"):
        return
    role, extra = code // 4, TRUNCATED_TURN * (code % 4)
    if role == following or (role == SYSTEM and last == NOBODY):
        yield "K", extra, 1, role
    else:
        yield "rR"[following == ASSISTANT], RENAME + extra, 1, following
    if role == SYSTEM and last == NOBODY:
        yield "r", RENAME + extra, 1, USER


@lru_cache(1 << 15)
def _auction(codes: bytes, exits: tuple[int, ...]) -> tuple[tuple[int, str, int], ...]:
    """Cheapest ways through some turns, given the prices behind them.

    For each role that may have spoken last: (price, edits, who speaks last).
    """
    n = len(codes)
    # No way costs less than the cheapest edit of every turn and the cheapest exit.
    least = [min(exits)]
    for code in reversed(codes):
        least.append(least[-1] + (0 if code % 4 == 0 else DELETE))
    prices = [[price] * 4 for price in reversed(least[1:])] + [list(exits)]
    arcs = [[list(_arcs(code, last)) for last in range(4)] for code in codes]
    found = []
    for origin in range(4):
        path, edits = [(0, origin)], []
        while path[-1][0] < n:
            at, last = path[-1]
            costs = [cost + prices[at + step][then] for _, cost, step, then in arcs[at][last]]
            lowest = min(costs)
            if prices[at][last] < lowest:
                prices[at][last] = lowest
                if edits:
                    path.pop()
                    edits.pop()
            else:
                edit, _, step, then = arcs[at][last][costs.index(lowest)]
                path.append((at + step, then))
                edits.append(edit)
        found.append((prices[0][origin], "".join(edits), path[-1][1]))
    return tuple(found)


def _through(codes: bytes, exits: tuple[int, ...]) -> tuple[tuple[int, ...], list[tuple[tuple[int, str, int], ...]]]:
    """Prices before ``codes``, from those behind them, and the ways through each few turns."""
    ways = []
    for start in reversed(range(0, len(codes), TURNS_AT_ONCE)):
        base = min(exits)
        ways.append(_auction(codes[start : start + TURNS_AT_ONCE], tuple(price - base for price in exits)))
        exits = tuple(price + base for price, _, _ in ways[-1])
    return exits, ways[::-1]


def cheapest_edits(segments: list[bytes]) -> tuple[int, list[str]]:
    """Cost of the cheapest repair of a conversation, and its edits for each segment of codes.

    Prices are found from the last segment to the first; the edits are then
    traced forwards, so that only one segment's ways are held at a time.
    """
    exits = [END_PRICES]
    for codes in reversed(segments):
        exits.append(_through(codes, exits[-1])[0])
    cost, last, edits = exits[-1][NOBODY], NOBODY, []
    for codes, behind in zip(segments, reversed(exits[:-1]), strict=True):
        traced = []
        for ways in _through(codes, behind)[1]:
            _, some, last = ways[last]
            traced.append(some)
        edits.append("".join(traced))
    edits[-1] += END_EDITS[last]
    return cost, edits


def coded_turns(turns: DataFrame) -> DataFrame:
    """Equal turns as one row: (conv_id, turn, role, text, code, copies).

    The code tells the role and the first fault of: blank, without a character
    that is no white space; duplicate, if the role said the same earlier;
    truncated, if the last such character is none of ``.!?``.
    """
    space = F.lit(" ")
    ids = (F.col(name).cast("long").alias(name) for name in ("conv_id", "turn"))
    words = (F.coalesce(name, space).alias(name) for name in ("role", "text"))
    rows = turns.select(*ids, *words).groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    rows = rows.withColumn("said", F.sha2("text", 256)).withColumn("at", F.struct(F.col("turn").isNotNull().alias("known"), "turn"))
    repeated = (
        rows.groupBy(F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), F.col("said").alias("_said"))
        .agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
    )
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role")) & (F.col("said") == F.col("_said"))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), FAULTS.index("blank"))
        .when(~F.col("at").eqNullSafe(F.coalesce("first", "at")), FAULTS.index("duplicate"))
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), FAULTS.index("truncated"))
        .otherwise(FAULTS.index("none"))
    )
    role = F.lit(OTHER_ROLE)
    for number, name in enumerate(ROLES):
        role = F.when(F.col("role").startswith(name[0]), number).otherwise(role)
    return rows.join(repeated, same, "left").select(
        "conv_id", "turn", "role", "text", (4 * role + fault).cast("int").alias("code"), "copies"
    )


def _segments(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[pa.RecordBatch]:
    """Pack sorted turns into rows of bounded size, each of one conversation."""
    names = ["conv_id", "seq", "first_turn", "last_turn", "n_turns", "codes", "roles", "texts"]
    types = [pa.int64()] * 5 + [pa.binary(), pa.list_(pa.string()), pa.list_(pa.string())]
    blank, duplicate = FAULTS.index("blank"), FAULTS.index("duplicate")
    full: list[tuple] = []
    seq = size = held = 0
    conv, turns, codes, roles, texts = None, [None, None, 0], bytearray(), [], []

    def close() -> None:
        nonlocal seq, size, turns, codes, roles, texts
        if codes:
            full.append((conv, seq, *turns, bytes(codes), roles, texts))
            seq += 1
        size, turns, codes, roles, texts = 0, [None, None, 0], bytearray(), [], []

    def batch() -> pa.RecordBatch:
        columns = [pa.array(column, kind) for column, kind in zip(zip(*full, strict=True), types, strict=True)]
        full.clear()
        return pa.record_batch(columns, names)

    for rows in batches:
        for start in range(0, len(rows), 256):
            for row in rows.slice(start, 256).to_pylist():
                if row["conv_id"] != conv or size > SEGMENT_BYTES or len(codes) >= longest:
                    close()
                    conv = row["conv_id"]
                code, left = row["code"], row["copies"]
                if code % 4 < blank:
                    roles.append(row["role"])
                    texts.append(row["text"])
                    size += len(row["text"])
                    held += len(row["text"])
                while left:
                    if len(codes) >= longest:
                        close()
                    if row["turn"] is not None and row["turn"] != turns[1]:
                        turns = [row["turn"] if turns[0] is None else turns[0], row["turn"], turns[2] + 1]
                    some = min(left, longest - len(codes))
                    again = code if code % 4 >= blank else code - code % 4 + duplicate
                    codes += bytes([code]) + bytes([again]) * (some - 1)
                    code, left = again, left - some
                if full and (held > SEGMENT_BYTES or len(full) >= 1024):
                    held = 0
                    yield batch()
    close()
    if full:
        yield batch()


def packed_conversations(turns: DataFrame, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """All turns in order, in segments of bounded size; a long conversation spans several tasks."""
    order = ["conv_id", "turn", "role"]
    key = F.substring("text", 1, TEXT_KEY)
    rows = coded_turns(turns).repartitionByRange(*order, key).sortWithinPartitions(*order, "text")
    schema = (
        "conv_id long, seq long, first_turn long, last_turn long, n_turns long, "
        "codes binary, roles array<string>, texts array<string>"
    )
    packed = rows.mapInArrow(lambda batches: _segments(batches, segment_turns), schema)
    return stored(packed.withColumn("part", F.spark_partition_id()), "conversations")


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    legal = np.zeros((4, 4), bool)
    legal[SYSTEM, USER] = legal[USER, ASSISTANT] = legal[ASSISTANT, USER] = True
    for batch in batches:
        out = []
        for conv, segments in zip(batch.column("conv_id").to_pylist(), batch.column("segments"), strict=True):
            segments = segments.as_py()
            codes = np.frombuffer(b"".join(s["codes"] for s in segments), np.uint8)
            faults = np.bincount(codes % 4, minlength=4)
            known = [s for s in segments if s["n_turns"]]
            shared = sum(a["last_turn"] == b["first_turn"] for a, b in zip(known, known[1:]))
            distinct = sum(s["n_turns"] for s in known) - shared
            cost, edits = cheapest_edits([s["codes"] for s in segments])
            orders, start = [], 0
            for s, some in zip(segments, edits, strict=True):
                orders.append({"part": s["part"], "seq": s["seq"], "start": start, "edits": some})
                start += len(some) - some.count("D")
            row = {
                "conv_id": conv,
                "gaps": known[-1]["last_turn"] - known[0]["first_turn"] + 1 - distinct if known else 0,
                "illegal": len(codes) - 1 - int(legal[codes[:-1] // 4, codes[1:] // 4].sum()),
                "cost": cost,
                "audit": "".join(edits).translate(AUDIT),
                "orders": orders,
            }
            out.append(row | {name: int(n) for name, n in zip(FAULTS, faults, strict=True) if name != "none"})
        yield pa.RecordBatch.from_pylist(out, SOLVED)


SOLVED = pa.schema(
    [
        ("conv_id", pa.int64()),
        *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        ("audit", pa.string()),
        (
            "orders",
            pa.list_(pa.struct([("part", pa.int32()), ("seq", pa.int64()), ("start", pa.int64()), ("edits", pa.string())])),
        ),
    ]
)


def planned_repairs(packed: DataFrame) -> DataFrame:
    """The faults of each conversation, its cheapest edits, and the orders for its segments.

    A conversation's codes meet in one task, a byte for each turn, as its audit
    does in one value of the result; its texts do not.
    """
    parts = F.struct("part", "seq", "first_turn", "last_turn", "n_turns", "codes")
    grouped = packed.groupBy("conv_id").agg(F.sort_array(F.collect_list(parts)).alias("segments"))
    schema = (
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "orders array<struct<part:int,seq:long,start:long,edits:string>>"
    )
    return stored(grouped.mapInArrow(_solve, schema), "repairs")


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out the orders of each segment."""
    for batch in batches:
        for start in range(0, len(batch), 64):
            part = batch.slice(start, 64)
            all_roles, all_texts = [], []
            columns = (part.column(name).to_pylist() for name in ("codes", "edits", "roles", "texts"))
            for codes, edits, roles, texts in zip(*columns, strict=True):
                turns, held = iter(codes), iter(zip(roles, texts, strict=True))
                new_roles, new_texts = [], []
                for edit in edits:
                    role, text = "", ""
                    if edit not in "iI" and next(turns) % 4 < FAULTS.index("blank"):
                        role, text = next(held)
                    if edit != "D":
                        new_roles.append(role if edit == "K" else ROLES[USER] if edit in "ir" else ROLES[ASSISTANT])
                        new_texts.append(text)
                all_roles.append(new_roles)
                all_texts.append(new_texts)
            kept = [part.column(name) for name in ("conv_id", "part", "seq", "start")]
            strings = pa.list_(pa.string())
            yield pa.record_batch(
                [*kept, pa.array(all_roles, strings), pa.array(all_texts, strings)],
                ["conv_id", "part", "seq", "start", "roles", "texts"],
            )


def _repaired(packed: DataFrame, orders: DataFrame) -> DataFrame:
    """Segments after their edits: (conv_id, part, seq, start, roles, texts)."""
    rows = packed.join(orders.select("part", "seq", "start", "edits"), ["part", "seq"])
    return rows.mapInArrow(
        _edit, "conv_id long, part int, seq long, start long, roles array<string>, texts array<string>"
    )


def repaired_turns(turns: DataFrame, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """The turns of all conversations after repair: (conv_id, turn, role, text), turns from 0."""
    packed = packed_conversations(turns, segment_turns)
    rows = _repaired(packed, planned_repairs(packed).select(F.inline("orders")))
    both = rows.select("conv_id", "start", F.posexplode(F.arrays_zip("roles", "texts")).alias("i", "said"))
    return both.select("conv_id", (F.col("start") + F.col("i")).alias("turn"), "said.roles", "said.texts").toDF(
        "conv_id", "turn", "role", "text"
    )


def _lines() -> F.Column:
    return F.array_join(F.zip_with("roles", "texts", lambda role, text: F.concat(role, F.lit(":"), text)), "\n")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation, read segment by segment."""
    key, digest, empty = None, None, True

    def done() -> pa.RecordBatch:
        return pa.record_batch({"part": pa.array([key[0]], pa.int32()), "seq": pa.array([key[1]]), "sha": pa.array([digest.hexdigest()])})

    for batch in batches:
        for i in range(len(batch)):
            of, at, size, lines = (batch.column(name)[i].as_py() for name in ("part", "first", "size", "lines"))
            if (of, at) != key:
                if key is not None:
                    yield done()
                key, digest, empty = (of, at), hashlib.sha256(), True
            if size:
                digest.update(b"" if empty else b"\n")
                digest.update(lines.encode())
                empty = False
    if key is not None:
        yield done()


def repair_reports(turns: DataFrame, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    Takes conv_id, turn, role and text, in any order; further columns are
    ignored.  Turns are taken by number, null ones first, then by role and text.
    Returns for each conversation: conv_id; gaps, the numbers missing between
    its first and last turn; blank, duplicate and truncated turns (the first
    fault counts, see `coded_turns`); illegal, the neighbours whose roles do not
    follow each other; cost and audit, the cheapest edits' letters, Delete,
    Insert, Keep or Rerole, the first by alphabet among equals; and
    repaired_sha256, of the repaired turns as lines of ``role:text``.

    Null roles and texts count as a space, null conv_ids as a conversation.
    Blank and duplicate turns must go.  An empty table gives no rows.
    """
    packed = packed_conversations(turns, segment_turns)
    repairs = planned_repairs(packed)
    first = F.col("orders")[0]
    orders = repairs.select(
        first["part"].alias("of"), first["seq"].alias("first"), (F.size("orders") > 1).alias("long"), F.inline("orders")
    )
    # A digest needs its conversation in order; only the few that span segments are sorted for it.
    whole = _repaired(packed, orders.where("NOT long")).select("part", "seq", F.sha2(_lines(), 256).alias("sha"))
    spread = (
        _repaired(packed, orders.where("long"))
        .select(F.col("part").alias("in"), "seq", F.size("roles").alias("size"), _lines().alias("lines"))
        .join(orders.where("long").select("of", "first", F.col("part").alias("in"), "seq"), ["in", "seq"])
        .select(F.col("of").alias("part"), "first", "in", "seq", "size", "lines")
        .repartition("part", "first")
        .sortWithinPartitions("part", "first", "in", "seq")
        .mapInArrow(_digests, "part int, seq long, sha string")
    )
    digests = whole.union(spread).toDF("_part", "_seq", "repaired_sha256")
    return repairs.join(digests, (first["part"] == F.col("_part")) & (first["seq"] == F.col("_seq"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"
    )
