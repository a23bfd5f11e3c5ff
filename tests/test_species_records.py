"""Ranges and zone priorities against plain versions; shared outings and kinds of species."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd

from avimap.operators.spatial_join import tag_points
from avimap.plans import catalog, species_records
from avimap.sources import tables


def test_range_polygons_hold_all_places(spark, small_dir):
    places: dict = {}
    for r in catalog.species_level_records(spark, small_dir).collect():
        places.setdefault(r.species_code, set()).add((r.x, r.y))
    got = {r.species_code: r for r in catalog.species_range_maps(spark, small_dir).collect()}
    assert got.keys() == places.keys()
    for code, points in places.items():
        row = got[code]
        assert row.n_cells == len({(np.floor(x * 16), np.floor(y * 16)) for x, y in points})
        if row.geometry is None:
            assert row.area == 0
            continue
        [[ring]] = row.geometry
        corners = [(p.x, p.y) for p in ring]
        assert corners[0] == corners[-1] and set(corners) <= points and row.area > 0
        for (ax, ay), (bx, by) in zip(corners, corners[1:]):
            assert all((bx - ax) * (y - ay) - (by - ay) * (x - ax) <= 1e-9 for x, y in points)


def test_outline_of_a_square_and_of_a_line():
    square = np.array([(i / 4, j / 4) for i in range(5) for j in range(5)])
    corners = species_records.outline(square)
    assert sorted(map(tuple, corners.tolist())) == [(0, 0), (0, 1), (1, 0), (1, 1)]
    assert species_records._area(corners) == 1
    line = species_records.outline(np.array([(0.1 * i, 0.3 * i) for i in range(9)]))
    assert species_records._area(line) == 0


def test_priority_zones_are_the_greedy_choice(spark, small_dir):
    records = catalog.species_level_records(spark, small_dir).select("species_code", "x", "y")
    held: dict = {}
    for r in tag_points(records, tables.zones(spark, small_dir)).collect():
        held.setdefault(r.zone_id, set()).add(r.species_code)
    want, covered = [], set()
    while any(species - covered for species in held.values()):
        zone = min(held, key=lambda z: (-len(held[z] - covered), z))
        new = held[zone] - covered
        covered |= new
        want.append((len(want) + 1, zone, len(new), len(covered)))
    assert sorted(map(tuple, catalog.conservation_priority_zones(spark, small_dir).collect())) == want


def test_kinds_count_for_their_species(spark):
    # Made-up names.
    taxa = [
        ("a1", 1, "species", "Red Tit"), ("a2", 2, "form", "Red Tit (Pale)"), ("a3", 3, "spuh", "tit sp."),
        ("a4", 4, "issf", "Red Tit (Old) (Pale)"), ("a5", 5, "domestic", "Goose"), ("a6", 6, "hybrid", "Red Tit (hybrid)"),
    ]
    frame = spark.createDataFrame(taxa, "species_code string, taxon_order long, category string, common_name string")
    got = sorted(map(tuple, species_records.species_of_taxa(frame).collect()))
    assert got == [(1, "a1", "Red Tit"), (2, "a1", "Red Tit")]


def test_outlines_reduce_many_batches_at_once(monkeypatch):
    calls = []
    plain = species_records.outline
    monkeypatch.setattr(species_records, "outline", lambda points: calls.append(1) or plain(points))
    places = np.random.default_rng(1).random((900, 2)).round(2)
    codes = np.array(["a", "b", None], object)[np.arange(900) % 3]
    frame = pd.DataFrame({"species_code": codes, "x": places[:, 0], "y": places[:, 1]})
    [found] = species_records._outlines(frame[k : k + 9] for k in range(0, 900, 9))
    assert len(calls) == 2
    for code in ("a", "b"):
        corners = found.loc[found["species_code"] == code, ["x", "y"]].to_numpy()
        assert np.array_equal(corners, plain(places[codes == code]))
    assert set(found["species_code"]) == {"a", "b"}


def _made_up_records(spark):
    """Made-up reports by few observers in a few places, some of them exactly in reach of others."""
    rng = np.random.default_rng(7)
    rows = []
    for k in range(400):
        x, y = (rng.integers(-16, 16, 2) / 8).tolist()
        day = date(2015 + k % 3, 1, 1) + timedelta(days=int(rng.integers(0, 365)))
        observers = sorted({f"o{i}" for i in rng.integers(0, 4, rng.integers(1, 3))})
        place = (float("nan"), y) if k % 50 == 0 else (x, y)
        rows.append((f"g{k}", f"s{k % 2}", "Tit", observers, k, None if k % 70 == 0 else day, *place))
    columns = "outing_id string, species_code string, common_name string, observers array<string>, birds long"
    return rows, spark.createDataFrame(rows, f"{columns}, observation_date date, x double, y double")


def test_unsupported_records_match_brute_force(spark):
    rows, frame = _made_up_records(spark)

    def day(d):
        return date(2000, d.month, d.day).timetuple().tm_yday

    def backs(a, b):
        if a[0] == b[0] or a[1] != b[1] or set(a[3]) & set(b[3]) or a[5] is None or b[5] is None:
            return False
        apart = abs(day(a[5]) - day(b[5]))
        return (a[6] - b[6]) ** 2 + (a[7] - b[7]) ** 2 <= 0.25**2 and min(apart, 366 - apart) <= 15

    want = {a[0] for a in rows if not any(backs(a, b) for b in rows)}
    found = [r.outing_id for r in species_records.unsupported_records(frame).collect()]
    assert 0 < len(want) < len(rows) and sorted(found) == sorted(want)


def test_few_copies_of_a_record_look_for_support(spark):
    days = spark.range(366).selectExpr("id AS day", "id * 0.37D AS x", "id * -0.11D AS y")
    assert species_records._search_cells(days).count() < 10 * 366
