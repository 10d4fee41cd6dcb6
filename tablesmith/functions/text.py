"""Text normalisation for free-text fields.

Spark has no Unicode normalisation function, so NFC runs in a vectorised (Arrow-batched) pandas
UDF; it is a per-value helper only, and everything around it stays in Spark.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Maximal runs of Unicode letters and digits (any script, accents included).
TERM_PATTERN = r"[\p{L}\p{N}]+"


def _nfc_lower(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).lower(), na_action="ignore")


def _nfc_strip_lower(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower(), na_action="ignore")


_nfc_lower_udf = F.pandas_udf(_nfc_lower, StringType())
_nfc_strip_lower_udf = F.pandas_udf(_nfc_strip_lower, StringType())


def nfc_lower(text: Column | str) -> Column:
    """NFC-normalised, fully Unicode lower-cased text (null stays null)."""
    return _nfc_lower_udf(F.col(text) if isinstance(text, str) else text)


def comparable_text(text: Column | str) -> Column:
    """NFC-normalised, white-space-trimmed, fully lower-cased text, for equality of free text."""
    return _nfc_strip_lower_udf(F.col(text) if isinstance(text, str) else text)


def terms(text: Column) -> Column:
    """Array of the maximal letter/digit runs of ``text``."""
    return F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0)
