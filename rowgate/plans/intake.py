"""The intake jobs: person and partner flows, restarts, quarantine and archives.

The jobs are written as dataflow specs and run by ``rowgate.plans.dataflow``;
their sources are the landed files recorded in ``landing_files`` whose lines
are stored in ``person_lines``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.functions.messages import person_message
from rowgate.functions.rules import error_list_text
from rowgate.functions.times import timestamp_literal, utc_date
from rowgate.operators.joins import join_dimension
from rowgate.operators.validate import ERRORS_COLUMN, INTAKE_RULES, PARTNER_RULES, annotate, validate_fields, with_verdict
from rowgate.plans.common import PARTNER_GLOB, PERSON_GLOB, file_attributes, records
from rowgate.plans.dataflow import run_flow
from rowgate.session import read_table, run_folder
from rowgate.sinks.files import location, read_files, write_files
from rowgate.sources.files import landed_records, lines_of_files, matching_files
from rowgate.sources.records import parse_records

# The person intake: office must not be "", age must not be null; stamped
# valid records go to topic person as name/age/office messages, rejects to files.
PERSON_INTAKE_FLOW = {
    "name": "person_intake",
    "sources": [{"name": "person_inputs", "path": PERSON_GLOB, "format": "JSONL"}],
    "transformations": [
        {
            "name": "validation",
            "type": "validate_fields",
            "params": {
                "input": "person_inputs",
                "validations": [
                    {"field": "office", "validations": ["notEmpty"]},
                    {"field": "age", "validations": ["notNull"]},
                ],
            },
        },
        {
            "name": "ok_with_date",
            "type": "add_fields",
            "params": {"input": "validation_ok", "addFields": [{"name": "dt", "function": "current_timestamp"}]},
        },
    ],
    "sinks": [
        {"input": "ok_with_date", "name": "raw-ok", "topics": ["person"], "format": "KAFKA",
         "fields": ["name", "age", "office"]},
        {"input": "validation_ko", "name": "raw-ko", "paths": ["/data/output/discards/person/"],
         "format": "JSON", "saveMode": "OVERWRITE"},
    ],
}

# The partner flow: office not null and not "", age not null; stamped valid
# rows appended as Parquet, rejects appended as JSON.
PARTNER_FLOW = {
    "name": "partner_people",
    "sources": [{"name": "partner_inputs", "path": PARTNER_GLOB, "format": "JSONL"}],
    "transformations": [
        {
            "name": "check",
            "type": "validate_fields",
            "params": {
                "input": "partner_inputs",
                "validations": [
                    {"field": "office", "validations": ["notNull", "notEmpty"]},
                    {"field": "age", "validations": ["notNull"]},
                ],
            },
        },
        {
            "name": "stamped",
            "type": "add_fields",
            "params": {"input": "check_ok", "addFields": [{"name": "dt", "function": "current_timestamp"}]},
        },
    ],
    "sinks": [
        {"input": "stamped", "name": "clean", "paths": ["/data/output/clean/partner/"],
         "format": "PARQUET", "saveMode": "APPEND"},
        {"input": "check_ko", "name": "raw-ko", "paths": ["/data/output/discards/partner/"],
         "format": "JSON", "saveMode": "APPEND"},
    ],
}


def table_sources(spark: SparkSession, tables_dir: str):
    """A source reader resolving a flow source's glob against ``landing_files``."""
    return lambda source: landed_records(spark, tables_dir, source["path"])


def _outcome(recs: DataFrame, rules, with_message: bool = False) -> DataFrame:
    """Branch, errors and, if asked for, message of each record, in one pass."""
    message = [F.when(F.col("branch") == "ok", person_message()).alias("message")] if with_message else []
    return with_verdict(recs, rules).select("line_id", "file_id", "branch", "errors", *message)


def person_intake_job(spark: SparkSession, tables_dir: str, base_uri: str | None = None, run_time=None) -> DataFrame:
    """Run the person intake end to end and report each record's branch and message."""
    base_uri = base_uri or run_folder(spark, "person-intake")
    run = run_flow(spark, PERSON_INTAKE_FLOW, table_sources(spark, tables_dir), base_uri, run_time)
    return _outcome(run.frames["person_inputs"], INTAKE_RULES, with_message=True)


def partner_intake_job(spark: SparkSession, tables_dir: str, base_uri: str | None = None, run_time=None) -> DataFrame:
    """Run the partner flow end to end and report each record's branch."""
    base_uri = base_uri or run_folder(spark, "partner-intake")
    run = run_flow(spark, PARTNER_FLOW, table_sources(spark, tables_dir), base_uri, run_time)
    return _outcome(run.frames["partner_inputs"], PARTNER_RULES)


RESUMED_REJECTS = "/data/output/discards/person/raw-ko"


def _committed_files(spark: SparkSession, tables_dir: str, flow_name: str, state_dir: str | None) -> DataFrame:
    log = read_table(spark, tables_dir, "run_log").select("file_id", "flow_name", "status")
    if state_dir is not None:
        try:
            extra = spark.read.parquet(location(state_dir, "/run_log")).select("file_id", "flow_name", "status")
            log = log.unionByName(extra)
        except Exception as exc:  # no attempts recorded yet
            if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
                raise
    return log.filter((F.col("flow_name") == flow_name) & (F.col("status") == "committed")).select("file_id").distinct()


def restart_after_stop(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, run_time: dt.datetime | None = None
) -> DataFrame:
    """Resume the person intake: process only files without a committed attempt.

    Each run writes its rejects to a folder of its own under ``state_dir``; one
    committed attempt per processed file, with that folder's name, is appended
    to ``<state_dir>/run_log``.  So a second run right after finds nothing
    pending and writes nothing, and ``committed_rejects`` leaves out what a
    stopped run wrote.
    """
    state_dir = state_dir or run_folder(spark, "person-intake-resume")
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    files = matching_files(read_table(spark, tables_dir, "landing_files"), PERSON_GLOB).select("file_id")
    pending = files.join(_committed_files(spark, tables_dir, "person_intake", state_dir), "file_id", "left_anti")
    pending = pending.persist()
    if pending.limit(1).count() == 0:
        pending.unpersist()
        return spark.createDataFrame([], "line_id BIGINT, file_id BIGINT, branch STRING, errors STRING")
    recs = parse_records(lines_of_files(read_table(spark, tables_dir, "person_lines"), pending))
    _, ko = validate_fields(recs, INTAKE_RULES)
    run = uuid.uuid4().hex
    write_files(ko, location(state_dir, f"{RESUMED_REJECTS}/run={run}"), "JSON", "ERRORIFEXISTS")
    started = timestamp_literal(run_time)
    attempts = pending.select(
        F.xxhash64(F.lit(int(run_time.timestamp() * 1_000_000)), F.col("file_id")).alias("attempt_id"),
        "file_id",
        F.lit("person_intake").alias("flow_name"),
        F.lit("committed").alias("status"),
        started.alias("started_at"),
        F.current_timestamp().alias("finished_at"),
        F.lit(run).alias("run"),
    )
    # The outcome is stored before the attempts are logged: once logged, these
    # files are no longer pending, so the lazy plan above must not be re-read.
    outcome_path = location(state_dir, f"/outcomes/run={run}")
    _outcome(recs, INTAKE_RULES).write.parquet(outcome_path)
    attempts.write.mode("append").parquet(location(state_dir, "/run_log"))
    pending.unpersist()
    return spark.read.parquet(outcome_path)


def committed_rejects(spark: SparkSession, state_dir: str) -> DataFrame:
    """Line and file of each reject that resumed intakes under ``state_dir`` wrote and committed, with its run."""
    written = spark.read.schema("line_id BIGINT, file_id BIGINT, run STRING").json(location(state_dir, RESUMED_REJECTS))
    runs = spark.read.parquet(location(state_dir, "/run_log")).select("run").distinct()
    return written.join(runs, "run", "left_semi").select("line_id", "file_id", "run")


def corrupt_line_quarantine(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Lines that are not readable JSON objects, with file path and line number.

    They are written as JSON to ``target`` (default: a fresh run folder) and
    returned as read back.
    """
    recs = records(spark, tables_dir).filter(F.col("corrupt_text").isNotNull())
    bad = recs.select("line_id", "file_id", "line_no", F.col("corrupt_text").alias("line"))
    joined = join_dimension(bad, file_attributes(spark, tables_dir, "path"), "file_id")
    out = joined.select("line_id", "file_id", "path", "line_no", "line")
    target = target or location(run_folder(spark, "quarantine"), "/quarantine")
    out.write.mode("append").parquet(target)
    return spark.read.parquet(target)


def partitioned_reject_archive(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Person rejects archived in ``day=YYYY-MM-DD`` folders by the file's landing date.

    Writes use dynamic partition overwrite, so rerunning some days replaces
    only those days' folders.  Returns the rows found per day folder.
    """
    recs = landed_records(spark, tables_dir, PERSON_GLOB, file_cols=("landed_at",))
    _, ko = validate_fields(recs, INTAKE_RULES)
    dated = ko.withColumn("day", utc_date(F.col("landed_at"))).drop("landed_at")
    root = root or location(run_folder(spark, "reject-archive"), "/archive/person")
    archive_days(dated, root)
    back = spark.read.schema("line_id BIGINT, day DATE").option("basePath", root).json(root)
    return back.groupBy("day").agg(F.count(F.lit(1)).alias("rejects"))


def archive_days(df: DataFrame, root: str) -> None:
    """Write ``df`` as JSON under ``root/day=...``, replacing only the days present.

    Rows of a day are brought together, and a day with many rows is split over several tasks.
    """
    (
        df.hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .json(root)
    )


def reject_reprocess(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Read written rejects back and validate them again with a fresh error list."""
    _, ko = validate_fields(records(spark, tables_dir), INTAKE_RULES)
    root = root or location(run_folder(spark, "reprocess"), "/rejects")
    write_files(ko, root, "JSON", "OVERWRITE")
    back = read_files(spark, root, "JSON", schema=ko.schema)
    again = annotate(back, INTAKE_RULES)
    return again.select("line_id", error_list_text(F.col(ERRORS_COLUMN)).alias("errors"))
