"""Count normalisation and strict date parsing, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt

import pytest

from avimap.functions.counts import normalise_count
from avimap.functions.dates import parse_bound, parse_observation_date

COUNTS = [
    (None, 0), ("X", 1), ("7", 7), (" 7 ", 7), ("+4", 4), ("-2", -2), ("3.7", 3), ("-3.7", -3),
    ("5.", 5), (".5", 0), ("-.5", 0), ("x", None), (" X", None), ("", None), (".", None), ("1e2", None),
    ("1,000", None), ("3000000000", None), ("5-10", None), ("many", None), ("５", None),
    ("2147483647", 2147483647), ("-2147483648", -2147483648), ("007", 7), ("5\n", None), ("3.0", 3),
]

DATES = [
    ("2015-03-07", dt.date(2015, 3, 7)), ("2016-02-29", dt.date(2016, 2, 29)), ("2015-02-30", None),
    ("2015/03/07", None), ("03/07/2015", None), ("20150307", None), (" 2015-03-07", None),
    ("2015-2-3", None), ("2015-03-07T00:00:00", None), ("07.03.2015", None), (None, None),
    ("2015-13-01", None), ("2015-03-07 ", None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_counts(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(c,) for c, _ in COUNTS], "c string")
        got = dict(df.select("c", normalise_count("c").alias("n")).collect())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert got == dict(COUNTS)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_dates(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(d,) for d, _ in DATES], "d string")
        got = dict(df.select("d", parse_observation_date("d").alias("v")).collect())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert got == dict(DATES)


def test_bounds():
    assert parse_bound("02/21/2015") == dt.date(2015, 2, 21)
    assert parse_bound(dt.date(2015, 1, 2)) == dt.date(2015, 1, 2)
    for bad in ("2/21/2015", "02/30/2015", "2015-02-21", "02/21/15", ""):
        with pytest.raises(ValueError):
            parse_bound(bad)
