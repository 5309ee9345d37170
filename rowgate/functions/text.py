"""Text normalisation used to group and compare person fields."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Surrounding whitespace, in the Unicode sense (Java's (?U)\s).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"


def strip_space(text: Column) -> Column:
    """Text with leading and trailing whitespace removed."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def office_code(office: Column) -> Column:
    """Office with surrounding whitespace removed and letters upper-cased."""
    return F.upper(strip_space(office))


def office_code_or_null(office: Column) -> Column:
    """Like ``office_code`` but NULL when the code is empty."""
    return F.nullif(office_code(office), F.lit(""))


@F.pandas_udf(StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC normalisation (Arrow-batched; Spark has no built-in for it)."""
    return text.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def name_key(name: Column) -> Column:
    """Name in Unicode NFC, trimmed, inner whitespace runs collapsed, lower-cased.

    ASCII names are already in NFC; only other names are shipped to ``nfc``
    (ASCII ones are passed as NULL, which costs almost nothing to transfer).
    """
    ascii_only = name.rlike(r"^[\x00-\x7f]*$")
    normal = F.when(ascii_only, name).otherwise(nfc(F.when(~ascii_only, name)))
    return F.lower(F.regexp_replace(strip_space(normal), _INNER_SPACE, " "))
