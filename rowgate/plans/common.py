"""Building blocks shared by the jobs and reports over the intake tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.operators.validate import INTAKE_RULES, with_verdict
from rowgate.session import read_table
from rowgate.sources.records import parse_records

# Landing globs of the two declared sources.
PERSON_GLOB = "/data/input/events/person/*/*.jsonl"
PARTNER_GLOB = "/data/input/events/partner/*/*.jsonl"

# Fixed processing time used by reports that must be reproducible.
REPORT_RUN_TIME = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "person_lines")


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person records of every landed line (blank lines give none)."""
    return parse_records(lines(spark, tables_dir))


def checked_records(spark: SparkSession, tables_dir: str, rules=INTAKE_RULES) -> DataFrame:
    """Records with ``branch`` and ``errors`` under ``rules`` (default: intake rules)."""
    return with_verdict(records(spark, tables_dir), rules)


def flat_record(df: DataFrame) -> DataFrame:
    """Replace the ``addr`` struct with the flat ``addr_city`` column."""
    cols = [F.col("addr.city").alias("addr_city") if c == "addr" else F.col(c) for c in df.columns]
    return df.select(*cols)


def file_attributes(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """``file_id`` plus ``cols`` of every landed file."""
    return read_table(spark, tables_dir, "landing_files").select("file_id", *cols)
