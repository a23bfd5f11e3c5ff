"""Strict date parsing for observation dates and report bounds."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_BOUND = re.compile(r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$")


def parse_observation_date(text: Column | str) -> Column:
    """Date for a text that is exactly ``yyyy-MM-dd`` and a real day, else null.

    Other layouts, surrounding spaces, time parts and impossible days such as
    ``2015-02-30`` give null.  The regular expression guards the length and the
    digits; ``try_to_date`` rejects days that do not exist.
    """
    c = F.col(text) if isinstance(text, str) else text
    s = c.cast("string")
    return F.when(s.rlike(_ISO_DAY), F.try_to_date(s, "yyyy-MM-dd")).otherwise(
        F.lit(None).cast("date")
    )


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def parse_bound(value: str | _dt.date) -> _dt.date:
    """Parse a report bound given as ``MM/dd/yyyy`` text (or a ``date``).

    Raises ``ValueError`` for anything that is not a real day in that layout, so
    a bad bound is rejected before any Spark work starts.
    """
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    m = _BOUND.match(str(value))
    if not m:
        raise ValueError(f"date bound {value!r} is not MM/dd/yyyy")
    month, day, year = (int(g) for g in m.groups())
    try:
        return _dt.date(year, month, day)
    except ValueError as exc:
        raise ValueError(f"date bound {value!r} is not a real day") from exc
