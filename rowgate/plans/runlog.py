"""Reports over the run log and the landing manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.functions.times import minutes_between
from rowgate.operators.joins import join_dimension
from rowgate.plans.common import file_attributes, lines
from rowgate.session import read_table


def attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run log with rows shipped twice counted once."""
    return read_table(spark, tables_dir, "run_log").dropDuplicates()


def _latest(order_cols):
    return F.struct(*[F.col(c) for c in order_cols])


def run_status_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts, last status, whether any committed, and last start per file and flow."""
    log = attempts(spark, tables_dir)
    return log.groupBy("file_id", "flow_name").agg(
        F.count_distinct("attempt_id").alias("attempts"),
        F.max_by("status", _latest(["started_at", "attempt_id"])).alias("last_status"),
        F.max(F.col("status") == "committed").alias("committed"),
        F.max("started_at").alias("last_started_at"),
    )


def stopped_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest attempts of each file and flow that stopped without finishing."""
    log = attempts(spark, tables_dir)
    latest = log.groupBy("file_id", "flow_name").agg(
        F.max_by(F.struct("attempt_id", "status", "started_at"), _latest(["started_at", "attempt_id"])).alias("a")
    )
    return latest.filter(F.col("a.status") == "started").select(
        F.col("a.attempt_id").alias("attempt_id"), "file_id", "flow_name", F.col("a.started_at").alias("started_at")
    )


def file_processing_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes from landing to the first committed finish, per file and flow."""
    log = attempts(spark, tables_dir).filter(F.col("status") == "committed")
    first = log.groupBy("file_id", "flow_name").agg(F.min("finished_at").alias("finished_at"))
    joined = join_dimension(first, file_attributes(spark, tables_dir, "landed_at"), "file_id")
    return joined.select(
        "file_id", "flow_name", minutes_between(F.col("finished_at"), F.col("landed_at")).alias("lag_minutes")
    )


def line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines actually present per file, blank and malformed lines included."""
    return lines(spark, tables_dir).groupBy("file_id").agg(F.count(F.lit(1)).alias("actual_lines"))


def manifest_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared against actual line counts per landed file: match, mismatch or undeclared."""
    files = read_table(spark, tables_dir, "landing_files").select("file_id", "path", "declared_lines")
    joined = files.join(line_counts(spark, tables_dir), "file_id", "left")
    actual = F.coalesce(F.col("actual_lines"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("declared_lines").isNull(), "undeclared")
        .when(F.col("declared_lines") == actual, "match")
        .otherwise("mismatch")
    )
    return joined.select("file_id", "path", actual.alias("actual_lines"), "declared_lines", status.alias("status"))


def held_back_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose manifest disagrees with their content; intake skips them until resolved."""
    return manifest_check(spark, tables_dir).filter(F.col("status") == "mismatch").select("file_id")


# DuckDB statements of the run-log reports, over views named like the tables.
RUN_STATUS_BY_FILE_SQL = """
WITH log AS (SELECT DISTINCT * FROM run_log)
SELECT file_id, flow_name,
       count(DISTINCT attempt_id) AS attempts,
       arg_max(status, (started_at, attempt_id)) AS last_status,
       bool_or(status = 'committed') AS committed,
       max(started_at) AS last_started_at
FROM log GROUP BY file_id, flow_name
"""

STOPPED_ATTEMPTS_SQL = """
WITH log AS (SELECT DISTINCT * FROM run_log),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY file_id, flow_name
                               ORDER BY started_at DESC, attempt_id DESC) AS rn
  FROM log)
SELECT attempt_id, file_id, flow_name, started_at FROM latest
WHERE rn = 1 AND status = 'started'
"""

FILE_PROCESSING_LAG_SQL = """
WITH firsts AS (
  SELECT file_id, flow_name, min(finished_at) AS finished_at
  FROM (SELECT DISTINCT * FROM run_log) WHERE status = 'committed'
  GROUP BY file_id, flow_name)
SELECT f.file_id, f.flow_name,
       (epoch_us(f.finished_at) - epoch_us(l.landed_at)) / 60000000.0 AS lag_minutes
FROM firsts f JOIN landing_files l USING (file_id)
"""

MANIFEST_CHECK_SQL = """
WITH counts AS (SELECT file_id, count(*) AS actual_lines FROM person_lines GROUP BY file_id)
SELECT l.file_id, l.path, coalesce(c.actual_lines, 0) AS actual_lines, l.declared_lines,
       CASE WHEN l.declared_lines IS NULL THEN 'undeclared'
            WHEN l.declared_lines = coalesce(c.actual_lines, 0) THEN 'match'
            ELSE 'mismatch' END AS status
FROM landing_files l LEFT JOIN counts c USING (file_id)
"""
