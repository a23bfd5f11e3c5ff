"""Normalising the raw observation count text into a number of birds.

Exports write the count as free text: digits, ``X`` ("present, not counted")
or anything an observer typed.  The analyses add birds up, so every text is
mapped to an integer once, with built-in SQL expressions that stay inside
whole-stage code generation:

* null text is 0 and exactly ``X`` is 1;
* otherwise surrounding spaces are removed; a signed decimal number gives its
  whole part when that fits a 32-bit integer (``3.7`` -> 3, ``5.`` -> 5) and a
  fraction with no leading digit gives 0 (``.5``);
* anything else (``1e2``, ``1,200``, ``many``, overflow, non-ASCII digits) is
  null, so ``SUM`` skips it and an all-malformed group totals null.

The result never depends on other rows and is the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z rather than $: Java's $ also matches before a trailing line break.
_WHOLE_NUMBER = r"^([+-]?[0-9]+)([.][0-9]*)?\z"
_BARE_FRACTION = r"^[+-]?[.][0-9]+\z"


def normalise_count(count: Column | str) -> Column:
    """Integer number of birds for a raw count text (see the module doc)."""
    c = F.col(count) if isinstance(count, str) else count
    text = c.cast("string")
    trimmed = F.trim(text)
    whole = F.regexp_extract(trimmed, _WHOLE_NUMBER, 1)
    return (
        F.when(text.isNull(), F.lit(0))
        .when(text == F.lit("X"), F.lit(1))
        .when(whole != F.lit(""), whole.try_cast("int"))
        .when(trimmed.rlike(_BARE_FRACTION), F.lit(0))
        .otherwise(F.lit(None).cast("int"))
    )
