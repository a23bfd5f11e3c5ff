"""Name normalisation for matching reported names to the species list."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalise_name_text(name: str | None) -> str | None:
    """NFC form, surrounding whitespace removed, inner runs made one space, lower case."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFC", name).split()).lower()


@F.pandas_udf(T.StringType())
def _normalise_names(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else normalise_name_text(s))


def normalised_name(col: Column) -> Column:
    """Normalised form of a name column.

    Spark has no Unicode normalisation function, so this is an Arrow-batched
    pandas UDF.  Callers apply it to distinct names only (after an
    aggregation), never to every sighting row.
    """
    return _normalise_names(col)
