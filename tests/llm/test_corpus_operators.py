"""Each corpus operator against a brute-force version, a round trip or held-out rows.

All texts, pages and vectors are made up for the tests.
"""

from __future__ import annotations

import glob
import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from avimap.llm import (
    decontamination,
    embedding_duplicates,
    line_dedup,
    main_text,
    mixing,
    near_duplicates,
    quality,
    token_counts,
    token_files,
    warc,
)
from avimap.llm.tokens import balanced

ODD_TEXTS = ["", None, "   ", "one", "a  b\n\n c", "<|endoftext|> x", "é́ ü 字 　 y", "word " * 30_000, "x" * 20_000]


def words(seed, n, vocabulary=4000):
    r = random.Random(seed)
    return [f"w{r.randrange(vocabulary)}" for _ in range(n)]


def odd_rows():
    rows = [(i, t, None if i % 3 == 0 else f"s{i % 2}") for i, t in enumerate(ODD_TEXTS)]
    return [*rows, rows[3], rows[3], (None, "no id here", "s0"), (3, "another text under a used id", "s1")]


def test_token_counts_match_the_library(documents):
    from tokenizers import Tokenizer

    rows = [(i, t, s) for i, t, s in odd_rows()]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        vocabulary = token_counts.read_vocabulary(name)
        library = Tokenizer.from_str(vocabulary)
        found = token_counts.count_tokens(documents(rows), vocabulary).collect()
        expected = [
            (i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows
        ]
        assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in found) == sorted((str(i), b, n) for i, b, n in expected)


def test_token_files_round_trip(spark, documents, scratch):
    from tokenizers import Tokenizer

    vocabulary = token_counts.read_vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_str(vocabulary)
    rows = [(100 - i, " ".join(words(i, 50)), "s") for i in range(40)] + [(7, None, "s"), (8, "", None)]
    token_files.write_token_files(documents(rows), vocabulary, f"{scratch}/tokens")
    found = {r.doc_id: r for r in token_files.read_token_files(spark, f"{scratch}/tokens").collect()}
    start = 0
    for i, text, _ in sorted(rows):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert (found[i].start, found[i].n_tokens) == (start, len(ids))
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids
        start += len(ids)


def test_several_token_files_hold_ascending_ids(spark, documents, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_TEXT_BYTES", 2000)
    # Half the rows have no id, and a sixth share one.
    ids = [None if i % 2 else 50 if i % 3 == 0 else i for i in range(300)]
    rows = [(i, " ".join(words(k, 20)), "s") for k, i in enumerate(ids)]
    token_files.write_token_files(documents(rows), token_files.read_vocabulary("word_bpe_49k.json"), f"{scratch}/tokens")
    files = spark.read.parquet(f"{scratch}/tokens/blocks")
    assert files.select("shard").distinct().count() > 5
    assert files.where("doc_ids IS NOT NULL").agg({"n_tokens": "max"}).first()[0] < files.agg({"n_tokens": "sum"}).first()[0] / 3
    found = sorted(token_files.read_token_files(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted(ids, key=lambda i: (i is not None, i or 0))
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()


def test_the_dictionary_sample_is_spread_and_bounded(documents, monkeypatch):
    seen = []
    monkeypatch.setattr(token_files, "_id_arrays", lambda texts, *_: seen.extend(texts.to_pylist()) or [])
    rows = [(i, f"text {i}" if i % 2 else "one text that many share", "s") for i in range(2000)]
    assert token_files.train_dictionary(documents(rows), "", sample=50) == b""
    assert len(seen) == 50 and 10 < len(set(seen)) < 50


def brute_force_groups(rows):
    sets = []
    for _, text, _ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    lowest = {g: min((r[0] for r, h in zip(rows, group) if g == h and r[0] is not None), default=None) for g in group}
    return sorted(((str(r[0]), len(s), str(lowest[g])) for r, s, g in zip(rows, sets, group)))


def test_near_duplicates_match_brute_force(documents):
    r = random.Random(1)
    rows = [(i, " ".join(words(i, r.choice([3, 5, 12, 60, 200]))), "s") for i in range(60)]
    passage = words(999, 60)
    rows += [(100 + i, " ".join(passage + words(500 + i, 40)), "s") for i in range(30)]  # alike, but not enough
    base = words(998, 150)
    for i in range(60):  # one large group of near copies, some too far from each other to link
        copy = list(base)
        for _ in range(r.randrange(5)):
            copy[r.randrange(len(copy))] = f"new{i}"
        rows.append((200 + i, " ".join(copy).upper(), "s"))
    rows += odd_rows()
    found = near_duplicates.near_duplicates(documents(rows)).collect()
    assert sorted((str(x.doc_id), x.n_shingles, str(x.component_id)) for x in found) == brute_force_groups(rows)


def test_near_copies_without_their_original(documents):
    r = random.Random(4)
    base, rows = words(997, 160), []
    for i in range(250):  # each copy is close to the original, few to each other
        copy = list(base)
        for _ in range(r.randrange(2, 5)):
            copy[r.randrange(len(copy))] = f"new{r.randrange(10**6)}"
        rows.append((i if i % 9 else None, " ".join(copy), "s"))
    found = near_duplicates.near_duplicates(documents(rows)).collect()
    assert sorted((str(x.doc_id), x.n_shingles, str(x.component_id)) for x in found) == brute_force_groups(rows)


def test_a_large_group_is_checked_without_listing_its_pairs(spark):
    r = np.random.default_rng(6)
    base = r.integers(0, 1 << 62, 200).astype(np.uint64)
    sets = [np.unique(np.concatenate([r.permutation(base)[:k], r.integers(0, 1 << 62, 200 - k).astype(np.uint64)]))
            for k in r.integers(170, 200, 120)]
    rows = [(1, i, i, len(x), bytearray(near_duplicates.bitmap(x))) for i, x in enumerate(sets)]
    members = spark.createDataFrame(rows, "group long, node long, component long, n long, bits binary")
    found = near_duplicates.members_to_check(members).collect()
    links = near_duplicates.joining_links(np.arange(120), np.arange(120), sets)
    assert all(100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b])) for a, b in links)

    def groups(pairs):
        group = list(range(120))
        for a, b in pairs:
            group = [group[a] if g == group[b] else g for g in group]
        return len(set(group)), {(i, group.index(g)) for i, g in enumerate(group)}

    every = [(i, j) for i in range(120) for j in range(i)
             if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))]
    assert len(every) > 500 and groups(links) == groups(every)
    assert len(links) == 120 - groups(every)[0] and {x for pair in every for x in pair} <= {x.set_id for x in found}
    assert len(found) <= 120


def test_bitmaps_rule_out_no_linked_sets():
    r = np.random.default_rng(3)
    for n in (1, 9, 100, 127, 128, 129, 1000, 30_000):
        a = np.unique(r.integers(0, 1 << 62, n).astype(np.uint64))
        for extra in (0, n // 9, n // 4):
            b = np.concatenate([a, r.integers(0, 1 << 62, extra).astype(np.uint64)])
            bits = [near_duplicates.bitmap(x) for x in (a, b)]
            rows = near_duplicates.stacked(bits, min(map(len, bits)))
            assert near_duplicates.may_link(rows[:1], np.array([len(a)]), rows[1:], np.array([len(b)])).all()
        other = near_duplicates.bitmap(r.integers(0, 1 << 62, n).astype(np.uint64))
        rows = near_duplicates.stacked([near_duplicates.bitmap(a), other], len(other))
        assert n < 9 or not near_duplicates.may_link(rows[:1], np.array([n]), rows[1:], np.array([n])).any()


def test_linked_sets_share_a_signature_whatever_is_frequent():
    r = np.random.default_rng(2)
    for n in (1, 4, 7, 8, 15, 40, 300):
        for share in (0, 40, 100):
            often = np.packbits(r.integers(0, 100, near_duplicates.COUNTERS) < share)
            a = np.unique(r.integers(0, 1 << 62, n).astype(np.uint64))
            for change in range(n // 5 + 1):
                b = np.unique(np.concatenate([a[change:], r.integers(0, 1 << 62, change // 9).astype(np.uint64)]))
                if 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)):
                    assert len(np.intersect1d(near_duplicates.signatures(a, often), near_duplicates.signatures(b, often)))


def test_benchmark_items_are_found_and_others_left_alone(spark, documents):
    items = [(i, " ".join(words(i, n))) for i, n in enumerate((3, 5, 20, 45, 45))] + [(8, None), (9, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(i, " ".join([*words(50 + i, 80), (t or "").upper().replace(" ", ", "), *words(70 + i, 9)]), "s") for i, t in items]
    near = items[3][1].split()
    near[-2] = "changed"
    rows += [(20, " ".join(near), "s"), (21, " ".join(near[:20]), "s"), *((30 + i, t, s) for i, t, s in odd_rows() if i)]
    found = decontamination.benchmark_matches(documents(rows), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (20, 3)]
    kept = decontamination.without_benchmark(documents(rows), benchmark)
    assert kept.count() == len(rows) - 6 and kept.columns == documents(rows).columns


def test_multi_index_finds_all_fingerprints_within_the_radius():
    import pyarrow as pa

    index = decontamination.ItemIndex(list(range(50)), pa.array([" ".join(words(i, 30)) for i in range(50)]))
    r = random.Random(3)
    for i in range(50):
        value = int(index.prints[i])
        for bit in r.sample(range(64), decontamination.RADIUS):
            value ^= 1 << bit
        near = np.flatnonzero(np.bitwise_count(index.prints ^ np.uint64(value)) <= decontamination.RADIUS)
        assert sorted(index.near(value).tolist()) == near.tolist()


def test_windows_have_their_own_fingerprints_and_shared_weights():
    shingles = np.array([random.Random(i % 37).getrandbits(64) for i in range(300)], np.uint64)
    item = Counter(shingles[20:60].tolist())
    starts = [0, 1, 5, 44, 45, 200, 260]
    shared = decontamination.shared_weights(shingles, starts, 40, item)
    assert list(shared) == [sum((Counter(shingles[s : s + 40].tolist()) & item).values()) for s in starts]
    prints = decontamination.fingerprints(shingles, 40)
    assert len(prints) == 261
    assert all(prints[s] == decontamination.fingerprints(shingles[s : s + 40], 40)[0] for s in starts)


def test_a_very_long_item_is_found_in_memory_that_grows_with_its_length():
    import pyarrow as pa

    item = words(1, 10_000)
    copy = [*words(2, 500), *item[:5000], *words(3, 500), *item[5500:], *words(4, 500)]
    index = decontamination.ItemIndex([7], pa.array([" ".join(item)]))
    tracemalloc.start()
    [(row, item_id, score, first, n)] = decontamination.matches(pa.array([" ".join(copy), "a b c"]), index)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (row, item_id, first, n) == (0, 7, 500, 10_000) and 0.9 < score < 0.91
    assert peak < 40 << 20


def test_passes_over_the_benchmark_are_bounded_by_items_and_bytes(spark):
    benchmark = spark.createDataFrame([(i, " ".join(words(i, 50))) for i in range(10)], "item_id long, text string")

    def sizes(*limits):
        return [len(x.items) for x in decontamination.item_indexes(benchmark, *limits)]

    assert sizes(4, 1 << 20) == [4, 4, 2] and sizes(100, 100) == [1] * 10 and sizes() == [10]


def test_quality_on_held_out_documents(spark, documents):
    good = [(i, ". ".join(" ".join(words(10 * i + k, 9)) for k in range(8)), "s") for i in range(300)]
    bad = [(i, " ".join(f"{w.upper()}!!" for w in words(i, 70)), "s") for i in range(300, 400)]
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(400)] + [(5, None), (None, 1)], "doc_id long, quality int")
    found = quality.score_documents(documents(good + bad + odd_rows()[:3]), labels).collect()
    assert len(found) == 403 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    held = [r for r in found if r.held_out]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in found)
    right = sum(r.predicted == (r.doc_id < 300) for r in held if r.doc_id > 2)
    assert right >= 0.95 * sum(r.doc_id > 2 for r in held)


def test_quality_learns_from_every_label(spark):
    import pandas as pd
    import pyarrow as pa

    r = np.random.default_rng(5)
    n, width = 25_500, quality.text_features(pa.array([""])).shape[1]
    good = np.arange(n) % 60 > 0
    values = r.normal(size=(n, width)).astype("<f4")  # made up for the test, not taken from texts
    values[good, :3] += (0.5, 1, 0.2)
    rows = pd.DataFrame({"doc_id": range(n), "features": [x.tobytes() for x in values]})
    labels = pd.DataFrame({"doc_id": range(n), "quality": good.astype(int)})
    model = quality.train(spark.createDataFrame(rows, "doc_id long, features binary"), spark.createDataFrame(labels))

    learned = np.array([zlib.crc32(str(i).encode()) % 5 > 0 for i in range(n)])
    x, good = values[learned].astype(float), good[learned]
    strengths, bad = np.sort(x @ model.weights), int((~good).sum())
    assert learned.sum() > 20_000 and model.threshold == pytest.approx(strengths[bad - 1 : bad + 1].mean(), abs=1e-9)
    # At the best weights the loss of all pairs, with its penalty, has no slope.
    spread = x.std(axis=0)
    missed = 1 / (1 + np.exp((x[good] @ model.weights)[:, None] - x[~good] @ model.weights))
    slope = (missed.sum(axis=1) @ x[good] - missed.sum(axis=0) @ x[~good]) / missed.size / spread
    assert np.abs(slope - quality.RIDGE * model.weights * spread).max() < 2e-4


@pytest.mark.parametrize("values", [[1.0, 2.0], [3.0] * 9 + [4.0], [float(i % 700) for i in range(5000)]])
def test_strengths_are_cut_between_two_neighbours(spark, values):
    strengths = spark.createDataFrame([(v,) for v in values], "strength double")
    for below in {1, len(values) // 2, len(values) - 1}:
        assert quality.between(strengths, below, len(values)) == sum(sorted(values)[below - 1 : below + 1]) / 2


PAGE = (
    '<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href="/x">Menu {0}</a></nav>'
    '<div class="ad">Buy {0}</div><{1}><h1>Title&nbsp;{0}</h1><p>Some <b>bold</b>\n text &amp; more<br>line<p>Next {0}'
    '<section class="user-comments"><p>I agree</p></section></{2}><footer>&copy; site</footer></body></html>'
)


def test_main_text_by_site_template(spark):
    rows = [(i, f"http://a.example/{i}", PAGE.format(i, "article", "article")) for i in range(5)]
    rows += [(i, f"http://b.example/{i}", PAGE.format(i, 'div class="story"', "div")) for i in range(5, 10)]
    rows += [(10, None, None), (11, "http://a.example/", ""), (None, "x", "plain &lt;text&gt;")]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert [texts[i] for i in range(10)] == [f"Title {i} Some bold text & more line Next {i}" for i in range(10)]
    assert (texts[10], texts[11], texts[None]) == ("", "", "plain <text>")


def test_elements_around_the_article_do_not_hide_it(spark):
    article = "<article><h1>Title {0}</h1><p title="+'"5" tall"'+">Text of {0}</p></article>"
    layouts = [
        '<body class="post no-sidebar"><nav><a href="/">Home</a></nav>' + article + "<footer>Imprint</footer></body>",
        "<body>" + article.replace("<article", '<article class="has-comments"') + '<div class="comments"><p>I agree {0}</p></div></body>',
        "<body><form><div class='menu'><a href='/'>Home</a></div>" + article + "</form></body>",
        "<body><nav><a href='/'>Home</a>" + article + "</body>",
        '<body class="sidebar"><div class="menu"><a href="/">Home</a></div><div class="story"><p>Title {0}</p><p>Text of {0}</p></div></body>',
    ]
    rows = [(10 * k + i, f"http://{k}.example/{i}", page.format(10 * k + i)) for k, page in enumerate(layouts) for i in range(8)]
    rows.append((99, "http://none.example", "<body><nav>Home</nav><footer>Imprint</footer></body>"))
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Title {i} Text of {i}" for i, *_ in rows[:-1]} | {99: ""}


def test_main_text_without_article_elements(spark):
    links = "".join(f'<li><a href="/{i}">Story {{0}} {i}</a></li>' for i in range(5))
    page = f'<body><div class="top"><ul>{links}</ul></div><div class="post"><div class="title">Title {{0}}</div>{{1}}</div></body>'
    whole = '<div class="text"><p>One {0}</p><p>' + "long{0} " * 99 + "</p></div>"
    parts = "".join(f'<div class="part">Part {n} of {{0}}</div>' for n in range(3))
    rows = [(i, f"http://a.example/{i}", page.format(i, whole.format(i))) for i in range(6)]
    rows += [(i, f"http://b.example/{i}", page.format(i, parts.format(i))) for i in range(6, 12)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    expected = {i: f"Title {i} One {i} " + " ".join([f"long{i}"] * 99) for i in range(6)}
    expected |= {i: f"Title {i} Part 0 of {i} Part 1 of {i} Part 2 of {i}" for i in range(6, 12)}
    assert {r.page_id: r.text for r in found} == expected


def test_texts_of_the_template_are_no_part_of_articles(spark):
    page = (
        "<body><article><h1>Title {0}</h1><p>Read our offers today.</p><p>Text of {0}</p>{1}"
        '<div class="extra"><ul><li>Home</li><li>Shop</li></ul></div></article></body>'
    )
    rows = [(i, f"http://a.example/{i}", page.format(i, "<h2>Summary</h2>" if i < 5 else "")) for i in range(8)]
    same = "<article><p>One text, often copied.</p></article>"
    rows += [(i, f"http://b.example/{i}", same if i < 18 else f"<article><p>Text {i}</p></article>") for i in range(8, 20)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    expected = {i: f"Title {i} Text of {i}" + " Summary" * (i < 5) for i in range(8)}
    expected |= {i: "One text, often copied." if i < 18 else f"Text {i}" for i in range(8, 20)}
    assert {r.page_id: r.text for r in found} == expected


def test_archives_round_trip(spark, scratch):
    long = "<p>" + "ab" * (1 << 23) + "</p>"  # over 16 MiB
    pages = [(3, "http://a/ b", "x" * 100), (2, "http://a", "x" * 100), (4, None, "y" * 99), (5, "u", "y" * 99)]
    pages += [(6, "u", None), (7, "u", long), (8, "http://ü", "é" * 60), (2, "http://a", "x" * 100)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/warc")
    found = warc.read_archives(spark, f"{scratch}/warc").collect()
    expected = []
    for i, _, html in pages:
        data = (html or "").encode()
        copy = i == 3
        digest = hashlib.sha256(data).hexdigest()
        expected.append((i, len(data), digest, "revisit" if copy else "response", 2 if copy else None, None if copy else data))
    key = lambda r: (r[0], r[1])
    got = [
        (r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload and bytes(r.payload))
        if r.payload != b"" else (r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, b"")
        for r in found
    ]
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_archive_files_are_bounded_by_bytes(spark, scratch):
    pages = [(i, "u", "".join(random.Random(i).choices("0123456789abcdef", k=40_000 if i == 5 else 2_000))) for i in range(40)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    warc.write_archives(frame, f"{scratch}/warc", row_bytes=4_000, rows_per_file=3)
    sizes = [os.path.getsize(f) for f in glob.glob(f"{scratch}/warc/part-*")]
    assert len(sizes) > 5 and sorted(sizes)[-2] < 20_000
    found = warc.read_archives(spark, f"{scratch}/warc").collect()
    assert sorted((r.page_id, bytes(r.payload).decode()) for r in found) == [(i, html) for i, _, html in pages]


def test_a_damaged_record_raises():
    record = warc._record({"page_id": 1, "url": "u", "html": "hello", "refers_to": None})
    assert warc.read_record(record)["payload"] == b"hello"
    with pytest.raises(ValueError, match="damaged"):
        warc.read_record(record.replace(b"hello", b"hallo"))


def test_lines_of_a_site_are_dropped(documents):
    rows = [(i, f"About us\nline {i}\n\n About us ", "a") for i in range(10)]
    rows += [(20 + i, f"About us\nown {i}" if i == 0 else f"own {i}", None) for i in range(10)] + [(40, None, "a")]
    found = {r.doc_id: r for r in line_dedup.drop_boilerplate(documents(rows)).collect()}
    assert found[3].text == "line 3\n" and (found[3].n_lines, found[3].n_dropped) == (4, 2)
    assert found[20].text == "About us\nown 0" and found[40].text is None and len(found) == len(rows)


def test_rare_notices_are_dropped_but_not_the_lines_of_copies(documents):
    rows = [(i, f"own {i}\nAll rights reserved." if i < 4 else f"own {i}", "a") for i in range(500)]
    rows += [(500 + i, "copied article\nits second line", "a") for i in range(9)]
    found = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(documents(rows)).collect()}
    assert found == {i: "copied article\nits second line" if i >= 500 else f"own {i}" for i in range(509)}


def test_mixture_meets_its_targets(documents):
    rows = [(i, " ".join(words(i, 100 + i)), f"s{i % 3}" if i % 7 else None) for i in range(300)] + [(999, None, "s0")]
    found = mixing.words_taken(documents(rows)).collect()
    assert len(found) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in found)
    total = sum(r.size for r in found)
    assert abs(sum({r.source: r.target for r in found}.values()) - 1.5 * total) < 1
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2 * mixing.BLOCK_WORDS
    assert sorted(map(str, found)) == sorted(map(str, mixing.words_taken(documents(rows)).collect()))
    texts = mixing.mixed_documents(documents(rows)).collect()
    assert sum(len(r.text.split()) for r in texts) == sum(r.taken for r in found)


def test_equal_rows_are_mixed_like_different_ones(documents):
    rows = [(i // 3, " ".join(words(i // 3, 100)), f"s{i % 3 // 2}") for i in range(90)]
    found = mixing.words_taken(documents(rows)).collect()
    texts = mixing.mixed_documents(documents(rows)).collect()
    assert sum(len(r.text.split()) for r in texts) == sum(r.taken for r in found) > 0


def test_slots_of_the_mixture_are_shuffled_not_broadcast(documents):
    _, pieces = mixing.mix_documents(documents([(i, "a few words", "s") for i in range(9)]))
    assert "Broadcast" not in pieces._jdf.queryExecution().executedPlan().toString()


def test_permutation_reaches_every_index_once():
    for size in (1, 2, 3, 100, 1025):
        assert sorted(mixing.permuted(np.arange(size), size, 7)) == list(range(size))


def test_vectors_match_brute_force(spark):
    r = np.random.default_rng(5)
    base = r.normal(size=(60, 16))
    near = np.repeat(base[:6], 20, axis=0) + 0.15 * r.normal(size=(120, 16))
    vectors = [*base.tolist(), *near.tolist(), base[0].tolist(), (2 * base[1]).tolist()]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3]
    rows = [(i, v) for i, v in enumerate([*vectors, *odd])]
    found = embedding_duplicates.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    np.fill_diagonal(links, False)
    got = {r.vec_id: r for r in found.collect()}
    assert len(got) == len(rows) and all(got[len(vectors) + k].n_links == 0 for k in range(len(odd)))
    total = sum(got[i].n_links for i in range(len(vectors)))
    assert 0.95 * links.sum() <= total <= links.sum()
    assert got[0].component_id == got[180].component_id == 0


def test_empty_tables(spark, documents):
    none = documents([])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [
        token_counts.count_tokens(none, token_counts.read_vocabulary("byte_bpe_50k.json")),
        decontamination.benchmark_matches(none, benchmark),
        main_text.extract_main_text(pages),
        quality.score_documents(none, labels),
        near_duplicates.near_duplicates(none),
        line_dedup.drop_boilerplate(none),
        mixing.words_taken(none),
        mixing.mixed_documents(none),
        token_files.write_and_check(none),
        embedding_duplicates.near_duplicate_vectors(vectors),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_one_document_of_each_group_stays(spark, documents):
    text = " ".join(words(1, 50))
    rows = [(5, text, "s"), (3, text + " more", "s"), (3, text + " more", "s"), (9, " ".join(words(2, 50)), "s"), (None, text, "s")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents(rows), "")
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "9"]


def test_groups_without_ids_or_with_a_shared_id_keep_one_document(spark, documents):
    first, second = (" ".join(words(seed, 50)) for seed in (1, 2))
    rows = [(None, first, "s"), (None, first, "s"), (None, first + " more", "s"), (4, second, "s"), (4, second + " more", "s")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents(rows), "").collect()
    assert sorted((str(r.doc_id), r.text.split()[0]) for r in kept) == [("4", second.split()[0]), ("None", first.split()[0])]


def test_texts_are_sliced_by_their_bytes():
    texts = ["é" * n for n in (3, 40, 2, 200, 1, 1, 30, 0)]
    parts = list(balanced(pa.record_batch([pa.array(texts)], ["text"]), limit=100))
    assert [t for part in parts for t in part["text"].to_pylist()] == texts
    after_first = [part["text"].to_pylist()[1:] for part in parts]
    assert len(parts) == 3 and all(len("".join(rest).encode()) < 100 for rest in after_first)
