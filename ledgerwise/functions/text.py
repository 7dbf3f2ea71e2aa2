"""Column expressions for the bank's text conventions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def norm(col: str | Column) -> Column:
    """Trimmed, lower-cased text: how status-like codes are compared."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def is_code(col: str | Column, value: str) -> Column:
    """True when a code equals ``value`` trimmed and case-insensitively."""
    return norm(col) == value.lower()


def in_codes(col: str | Column, values) -> Column:
    return norm(col).isin([v.lower() for v in values])


@F.pandas_udf(T.StringType())
def _nfc_batch(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(col: str | Column) -> Column:
    """Unicode NFC form, so that composed and decomposed accents group together.

    Spark has no built-in Unicode normalisation, so this one helper runs as an
    Arrow-batched pandas UDF. It is only applied to the accounts dimension
    (before any join with the ledger), never to ledger-sized columns.
    """
    c = F.col(col) if isinstance(col, str) else col
    return _nfc_batch(c)


def id_text(*cols: str) -> Column:
    """Key of a row as decimal text; composite keys joined by commas."""
    return F.concat_ws(",", *[F.col(c).cast("string") for c in cols])


def money_text(col: str | Column) -> Column:
    """Decimal printed with exactly two places and no grouping."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, 2).cast(T.DecimalType(38, 2)).cast("string")
