"""Conversation repair against all possible edits.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest

from avimap.llm import conversations
from avimap.llm.conversations import repair_reports, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, part string, seq int"
FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def cheapest(rows):
    """(cost, audit, lines) of the best way through rows of (role, text, fault), by trying every edit."""

    @cache
    def best(i, last, inserted):
        ways = [(0, "", ())] if i == len(rows) and last in ("", "a") else []

        def add(cost, letter, line, rest):
            if rest:
                ways.append((cost + rest[0], letter + rest[1], (*line, *rest[2])))

        for role in ("user", "assistant"):
            if (last, role[0]) in FOLLOWS and inserted < 2:
                add(5, "I", (f"{role}:",), best(i, role[0], inserted + 1))
        if i < len(rows):
            role, text, fault = rows[i]
            add(2, "D", (), best(i + 1, last, 0))
            if fault in ("", "truncated"):
                extra = 5 * (fault == "truncated")
                if (last, role[:1]) in FOLLOWS:
                    add(extra, "K", (f"{role}:{text}",), best(i + 1, role[0], 0))
                for new in ("user", "assistant"):
                    if (last, new[0]) in FOLLOWS:
                        add(1 + extra, "R", (f"{new}:{text}",), best(i + 1, new[0], 0))
        return min(ways, default=None)

    return best(0, "", 0)


def brute_force(rows):
    rows = sorted(
        ((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for _, t, r, x, *_ in rows)
    )
    seen, checked = set(), []
    for _, _, role, text in rows:
        full = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not full else "duplicate" if (role, text) in seen else "" if full[-1] in ".!?" else "truncated"
        seen.add((role, text))
        checked.append((role, text, fault))
    turns = [t for known, t, *_ in rows if known]
    faults = [f for *_, f in checked]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(checked, checked[1:]))
    cost, audit, lines = cheapest(tuple(checked))
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        illegal,
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
        lines,
    )


def made_up(seed, conversations, longest):
    r = random.Random(seed)
    roles = ["user", "assistant"] * 6 + ["system", "tool", None, " "]
    texts = ["Yes.", "No!", "Why?", "so", "", None, " \n", "Ends. \t", "é", "(Right.)"]
    rows = []
    for c in range(conversations):
        for turn in range(r.randrange(1, longest)):
            text = r.choice(texts) if r.random() < 0.4 else f"Line {r.randrange(10**6)}."
            row = (None if c == 0 else c, None if r.random() < 0.05 else turn + r.randrange(2), r.choice(roles), text, "x", 1)
            rows += [row] * r.choice([1, 1, 1, 1, 2])
    r.shuffle(rows)
    return rows


@pytest.mark.parametrize("segment_turns", [3, conversations.SEGMENT_TURNS])
def test_repairs_match_brute_force(spark, segment_turns):
    rows = made_up(3, 150, 14)
    by_conv = {}
    for row in rows:
        by_conv.setdefault(row[0], []).append(row)
    turns = spark.createDataFrame(rows, SCHEMA)
    found = {r.conv_id: tuple(r)[1:] for r in repair_reports(turns, segment_turns).collect()}
    expected = {conv: brute_force(some) for conv, some in by_conv.items()}
    assert found == {conv: e[:-1] for conv, e in expected.items()}
    lines = {}
    for r in repaired_turns(turns, segment_turns).orderBy("conv_id", "turn").collect():
        lines.setdefault(r.conv_id, []).append((r.turn, f"{r.role}:{r.text}"))
    assert lines == {conv: list(enumerate(e[-1])) for conv, e in expected.items() if e[-1]}


def test_a_long_conversation_is_repaired_in_parts(spark):
    rows = [(7, i, "user" if i % 2 else "assistant", f"Line {i}.", "x", 1) for i in range(1, 20_001)]
    rows += [(7, 30_000, "user", "Copied.", "x", 1)] * 9_000
    found = repair_reports(spark.createDataFrame(rows, SCHEMA)).collect()
    audit = "K" * 20_000 + "D" * 9_000
    lines = "\n".join(f"{'user' if i % 2 else 'assistant'}:Line {i}." for i in range(1, 20_001))
    digest = hashlib.sha256(lines.encode()).hexdigest()
    assert [tuple(r) for r in found] == [(7, 9_999, 0, 8_999, 0, 9_000 - 1, 18_000, audit, digest)]


def test_no_conversations(spark):
    assert repair_reports(spark.createDataFrame([], SCHEMA)).collect() == []
