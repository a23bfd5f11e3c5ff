"""The hand-made edge-case fixture: six zones and thirteen sightings.

All names, ids and places are made up for the tests.  Each sighting's NOTE
says what it exercises (holes, borders, vertices, parts, counts, dates).
"""

from __future__ import annotations

import datetime as dt

ZONES = {
    "00501": [[[(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)], [(1, 1), (1, 2), (2, 2), (2, 1), (1, 1)]]],
    "00502": [[[(4, 0), (8, 0), (8, 4), (4, 4), (4, 0)]]],
    "00503": [[[(10, 0), (14, 0), (10, 4), (10, 0)]], [[(20, 0), (21, 0), (21, 1), (20, 1), (20, 0)]]],
    "00504": [[[(30, 0), (31, 0), (31, 1), (30, 1), (30, 0)]]],
    "00505": [[[(40, 0), (41, 0), (41, 1), (40, 1), (40, 0)]]],
    "00506": [[[(50, 0), (51, 0), (51, 1), (50, 1), (50, 0)]]],
}

# obs_id, x, y, category, common name, scientific name, count, date, note
SIGHTINGS = [
    ("o01", 3.0, 3.0, "species", "Teal Duck", "Anas una", "4", "2015-02-21", "first day; box edge"),
    ("o02", 0.5, 0.5, "species", "Grey Heron", "Ardea una", "X", "2015-05-22", "last day; X count"),
    ("o03", 4.0, 2.0, "species", "Teal Duck", "Anas una", "2", "2015-03-01", "shared border"),
    ("o04", 1.5, 1.5, "species", "Teal Duck", "Anas una", "9", "2015-03-01", "inside the hole"),
    ("o05", 1.0, 1.5, "issf", "Grey Heron (Coast)", "Ardea una maris", "3", "2015-02-20", "hole edge"),
    ("o06", 6.0, 2.0, "species", "Ada's Hawk", "Buteo adae", "6", "2015-05-23", "apostrophe"),
    ("o07", 11.0, 1.0, "slash", "Teal/Rust Duck", "Anas una/rufa", "3.7", "2015-04-01", "fraction"),
    ("o08", 13.0, 3.0, "species", "Teal Duck", "Anas una", "9", "2015-04-01", "bounding box only"),
    ("o09", 20.5, 0.5, "species", "Teal Duck", "Anas una", "1", None, "second part; no date"),
    ("o10", 40.5, 0.5, "spuh", "duck sp.", "Anas sp.", None, "2015-04-02", "no count"),
    ("o11", 50.5, 0.5, "form", "Rock Dove (Town)", None, "x", "2015-04-03", "malformed count"),
    ("o12", None, 1.0, "species", "Teal Duck", "Anas una", "9", "2015-04-04", "no coordinate"),
    ("o13", 0.0, 0.0, "species", "Grey Heron", "Ardea una", "0", "2015-03-15", "vertex; zero count"),
]

LAST_EDITED = dt.datetime(2016, 1, 1, 12, 0, 0)


def zones_df(spark, reverse: bool = False):
    rows = []
    for zid, parts in ZONES.items():
        geom = [
            [[{"x": float(x), "y": float(y)} for x, y in (ring[::-1] if reverse else ring)] for ring in part]
            for part in parts
        ]
        rows.append((zid, geom))
    return spark.createDataFrame(
        rows, "zone_id string, geometry array<array<array<struct<x:double,y:double>>>>"
    )


def sightings_df(spark):
    return spark.createDataFrame(
        [
            (o, LAST_EDITED, x, y, c, cn, sn, cnt, d, note)
            for o, x, y, c, cn, sn, cnt, d, note in SIGHTINGS
        ],
        "obs_id string, last_edited timestamp, x double, y double, category string, "
        "common_name string, scientific_name string, observation_count string, "
        "observation_date string, NOTE string",
    )
