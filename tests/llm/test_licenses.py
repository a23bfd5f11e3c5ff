"""Licence scans against plain word loops.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re

from avimap.llm.licenses import NAMED_LICENCES, NOTICES, Notice, find_licences


def brute_force(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = []
    for phrase, label in NAMED_LICENCES.items():
        parts = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(parts)] == parts]
    starts = [i for i, _ in found]
    return (
        len(words),
        len(found),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(sorted({label for _, label in found})),
    )


def test_named_licences_match_brute_force(documents):
    r = random.Random(5)
    pieces = ["MIT", "License", "apache", "general", "GNU", "public", "license,", "the", "é", "mit-license", "x2", "\n", "--"]
    texts = [" ".join(r.choice(pieces) for _ in range(r.choice([0, 1, 3, 30, 400]))) for _ in range(150)]
    texts += [None, "", " . ", "MIT license", "İMIT License", "ﬁn general\x00public_license", "mit license " * 20_000]
    rows = [(i % 140, text, "s") for i, text in enumerate(texts)] + [(None, "The MIT License", None)] * 2
    found = find_licences(documents(rows)).collect()
    got = sorted((str(x.doc_id), repr((x.n_words, x.n_base, x.first_word, x.last_word, x.base_labels))) for x in found)
    assert got == sorted((str(i), repr(brute_force(text))) for i, text, _ in rows)
    assert all(0 <= x.score <= 1 and set(x.base_labels.split(",")) - {""} <= set(x.labels.split(",")) for x in found)


def test_notices_are_found_inside_other_text_and_need_their_key_phrases(documents):
    prose = "lorem ipsum any copy of the software free and open "
    rows = [(i, prose * 3 + notice.text.upper() + " . " + prose, "s") for i, notice in enumerate(NOTICES)]
    rows += [(100, "Permission is hereby denied, free of charge, to any person obtaining a copy of this software", "s")]
    rows += [(101, prose * 50, "s"), (102, "by nc cc licensed under 0 4", "s")]
    rows += [(103, " ".join(notice.text for notice in NOTICES), "s")]
    found = {x.doc_id: x.labels.split(",") for x in find_licences(documents(rows)).collect()}
    assert all(notice.label in found[i] for i, notice in enumerate(NOTICES))
    assert found[100] == found[101] == found[102] == [""]
    assert found[103] == sorted({notice.label for notice in NOTICES})


def test_other_notices_and_an_empty_table(documents):
    notice = Notice("house", "for the use of the house only", ("use of the house",))
    found = find_licences(documents([(1, "For the use of the house only!", "s"), (2, "the house only", "s")]), [notice], {"the house": "h"})
    assert {x.doc_id: (x.labels, x.n_base, x.first_word) for x in found.collect()} == {1: ("h,house", 1, 4), 2: ("h", 1, 0)}
    assert find_licences(documents([])).collect() == []
