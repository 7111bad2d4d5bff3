"""Cleaning rules for customer master data."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode NFC normalization (Spark has no built-in for it); Arrow-batched."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t) if isinstance(t, str) else None)


def clean_name(col: Column) -> Column:
    """A name trimmed of spaces and NFC-normalized."""
    return nfc(F.trim(col))


def clean_email(col: Column) -> Column:
    """Trimmed, lower-cased email; null unless it has exactly one @ with text on both sides."""
    e = F.lower(F.trim(col))
    return F.when(e.rlike("^[^@]+@[^@]+$"), e)


def _name_key(text):
    if not isinstance(text, str):
        return None
    key = " ".join(p for p in unicodedata.normalize("NFC", text).strip(" ").split(" ") if p)
    return key.casefold() or None


@pandas_udf(StringType())
def name_key(texts: pd.Series) -> pd.Series:
    """Name for identity matching: NFC, trimmed, inner runs of spaces made one, case-folded."""
    return texts.map(_name_key)
