"""Normalised keys for place names typed by brokers.

Brokers type the same state or city with different case, surrounding or
doubled spaces, and composed or decomposed accents.  The keys below make those
spellings compare equal.  Unicode normalisation has no Spark SQL equivalent,
so the keys are computed by a vectorised (Arrow-batched) pandas function -
callers apply it to the *distinct* raw values and join the result back, so the
Python work is proportional to the number of spellings, not of rows.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INNER_SPACE = re.compile(r"\s+")


def state_text_key(value: str | None) -> str | None:
    """NFC, trimmed, case-folded."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip().casefold()


def city_text_key(value: str | None) -> str | None:
    """NFC, trimmed, inner white-space runs collapsed to one space, lower-cased."""
    if value is None:
        return None
    return _INNER_SPACE.sub(" ", unicodedata.normalize("NFC", value).strip()).lower()


@F.pandas_udf(T.StringType())
def state_key(values: pd.Series) -> pd.Series:
    return values.map(state_text_key, na_action="ignore")


@F.pandas_udf(T.StringType())
def city_key(values: pd.Series) -> pd.Series:
    return values.map(city_text_key, na_action="ignore")
