"""Small helpers for the operators' tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.operators.sequence import discard, materialize, part_of
from rowgate.session import read_table

__all__ = ["discard", "documents", "materialize", "part_of", "training_side"]


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return read_table(spark, tables_dir, "documents")


def training_side(doc_id, parts: int, held_out: int):
    """True for documents to learn from: all whose id's CRC-32 leaves another remainder than ``held_out``.

    A NULL id counts as the empty string.
    """
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts != held_out
