"""Flow compositions and sink behaviour, each run end to end on the intake tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rowgate.functions.rules import error_list_text
from rowgate.operators.validate import ERRORS_COLUMN, INTAKE_RULES, validate_fields
from rowgate.plans.common import PARTNER_GLOB, PERSON_GLOB, REPORT_RUN_TIME, records
from rowgate.plans.dataflow import run_flow
from rowgate.plans.intake import table_sources
from rowgate.session import run_folder
from rowgate.sinks.files import location, read_files, sink_target, write_files
from rowgate.sinks.topics import FolderTopics

_OFFICE_AGE = [
    {"field": "office", "validations": ["notEmpty"]},
    {"field": "age", "validations": ["notNull"]},
]


def _step(name, kind, input_, **params):
    return {"name": name, "type": kind, "params": {"input": input_, **params}}


def _all_records_source(spark: SparkSession, tables_dir: str):
    return lambda source: records(spark, tables_dir)


def sink_files(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rejects written as JSON, Parquet and ORC, each read back with the written schema."""
    _, ko = validate_fields(records(spark, tables_dir), INTAKE_RULES)
    root = root or run_folder(spark, "sink-files")
    parts = []
    for fmt in ("JSON", "PARQUET", "ORC"):
        target = location(root, f"/{fmt.lower()}")
        write_files(ko, target, fmt, "ERROR")
        back = read_files(spark, target, fmt, schema=ko.schema)
        parts.append(
            back.select(
                F.lit(fmt.lower()).alias("format"), "line_id",
                error_list_text(F.col(ERRORS_COLUMN)).alias("errors"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def sink_save_modes(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """What a folder holds after a second write of the rejects in each save mode."""
    _, ko = validate_fields(records(spark, tables_dir), INTAKE_RULES)
    root = root or run_folder(spark, "save-modes")
    staged = location(root, "/rejects")
    write_files(ko, staged, "PARQUET", "ERROR")
    rejects = spark.read.parquet(staged)
    rows = []
    for mode in ("OVERWRITE", "APPEND", "IGNORE", "ERROR"):
        target = location(root, f"/{mode.lower()}")
        write_files(rejects, target, "JSON", "ERROR")
        failed = False
        try:
            write_files(rejects, target, "JSON", mode)
        except AnalysisException:
            failed = True
        count = read_files(spark, target, "JSON", schema=ko.schema).count()
        rows.append((mode.lower(), count, failed))
    return spark.createDataFrame(rows, "mode STRING, rows_after BIGINT, second_failed BOOLEAN")


def sink_multi_path(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """A JSON reject sink listing two paths writes a full copy to each."""
    root = root or run_folder(spark, "multi-path")
    flow = {
        "name": "multi_path",
        "sources": [{"name": "records", "path": "*", "format": "JSONL"}],
        "transformations": [_step("validation", "validate_fields", "records", validations=_OFFICE_AGE)],
        "sinks": [{"input": "validation_ko", "name": "raw-ko", "paths": ["a/", "b"], "format": "JSON",
                   "saveMode": "OVERWRITE"}],
    }
    run = run_flow(spark, flow, _all_records_source(spark, tables_dir), root)
    ko_schema = run.frames["validation_ko"].schema
    parts = []
    for path in ("a/", "b"):
        target = sink_target(path, "raw-ko")
        back = read_files(spark, location(root, target), "JSON", schema=ko_schema)
        parts.append(back.select(F.lit(target).alias("target"), "line_id"))
    return parts[0].unionByName(parts[1])


# A two-step validation ending in a stamp: records that pass the intake rules are
# checked again on nested and identity fields before they are stamped.
RECHECK_FLOW = {
    "name": "person_recheck",
    "sources": [{"name": "records", "path": "*", "format": "JSONL"}],
    "transformations": [
        _step("first", "validate_fields", "records", validations=_OFFICE_AGE),
        _step("second", "validate_fields", "first_ok", validations=[
            {"field": "addr.city", "validations": ["notEmpty"]},
            {"field": "id", "validations": ["notNull"]},
        ]),
        _step("final", "add_fields", "second_ok", addFields=[{"name": "dt", "function": "current_timestamp"}]),
    ],
    "sinks": [],
}


def flow_chain(spark: SparkSession, tables_dir: str, run_time: dt.datetime = REPORT_RUN_TIME) -> DataFrame:
    """Validate, validate the survivors again on nested fields, then stamp the rest."""
    run = run_flow(spark, RECHECK_FLOW, _all_records_source(spark, tables_dir), run_folder(spark, "chain"), run_time)
    f = run.frames
    none_ts = F.lit(None).cast("timestamp")
    first = f["first_ko"].select("line_id", F.lit("first_ko").alias("stage"),
                                 error_list_text(F.col(ERRORS_COLUMN)).alias("errors"), none_ts.alias("dt"))
    second = f["second_ko"].select("line_id", F.lit("second_ko").alias("stage"),
                                   error_list_text(F.col(ERRORS_COLUMN)).alias("errors"), none_ts.alias("dt"))
    final = f["final"].select("line_id", F.lit("final").alias("stage"), F.lit(None).cast("string").alias("errors"), "dt")
    return first.unionByName(second).unionByName(final)


def flow_routing(spark: SparkSession, tables_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """One run delivering stamped valid rows to a topic and a file sink, rejects to files."""
    root = run_folder(spark, "routing")
    flow = {
        "name": "routing",
        "sources": [{"name": "records", "path": "*", "format": "JSONL"}],
        "transformations": [
            _step("validation", "validate_fields", "records", validations=_OFFICE_AGE),
            _step("stamped", "add_fields", "validation_ok", addFields=[{"name": "dt", "function": "current_timestamp"}]),
        ],
        "sinks": [
            {"input": "stamped", "name": "person", "topics": ["person"], "format": "KAFKA"},
            {"input": "stamped", "name": "ok", "paths": ["/files"], "format": "JSON", "saveMode": "OVERWRITE"},
            {"input": "validation_ko", "name": "ko", "paths": ["/files"], "format": "JSON", "saveMode": "OVERWRITE"},
        ],
    }
    topics = FolderTopics(location(root, "/topics"))
    run = run_flow(spark, flow, _all_records_source(spark, tables_dir), root, run_time, topics=topics)
    published = topics.read(spark, "person").select(
        F.lit("topic:person").alias("sink"),
        F.get_json_object(F.col("value"), "$.line_id").cast("bigint").alias("line_id"),
    )
    ok_schema = run.frames["stamped"].schema
    ko_schema = run.frames["validation_ko"].schema
    ok_files = read_files(spark, location(root, "/files/ok"), "JSON", ok_schema).select(
        F.lit("files:ok").alias("sink"), "line_id")
    ko_files = read_files(spark, location(root, "/files/ko"), "JSON", ko_schema).select(
        F.lit("files:ko").alias("sink"), "line_id")
    return published.unionByName(ok_files).unionByName(ko_files)


def _landed_source(spark: SparkSession, tables_dir: str):
    return table_sources(spark, tables_dir)


def flow_multi_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two sources through one validation and one overwriting reject sink, written once."""
    root = run_folder(spark, "multi-source")
    flow = {
        "name": "all_people",
        "sourceColumn": "source",
        "sources": [
            {"name": "person_inputs", "path": PERSON_GLOB, "format": "JSONL"},
            {"name": "partner_inputs", "path": PARTNER_GLOB, "format": "JSONL"},
        ],
        "transformations": [
            _step("validation", "validate_fields", ["person_inputs", "partner_inputs"], validations=_OFFICE_AGE)
        ],
        "sinks": [{"input": "validation_ko", "name": "raw-ko", "paths": ["/data/output/discards/all/"],
                   "format": "JSON", "saveMode": "OVERWRITE"}],
    }
    run = run_flow(spark, flow, _landed_source(spark, tables_dir), root)
    back = read_files(spark, location(root, "/data/output/discards/all/raw-ko"), "JSON",
                      run.frames["validation_ko"].schema)
    return back.select("line_id", "source", error_list_text(F.col(ERRORS_COLUMN)).alias("errors"))


def flow_multi_dataflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two flows in one job, with the row count of each flow's branches."""
    from rowgate.plans.intake import PARTNER_FLOW, PERSON_INTAKE_FLOW

    parts = []
    for flow, step in ((PERSON_INTAKE_FLOW, "validation"), (PARTNER_FLOW, "check")):
        trimmed = {**flow, "transformations": flow["transformations"][:1], "sinks": []}
        run = run_flow(spark, trimmed, _landed_source(spark, tables_dir), run_folder(spark, "two-flows"))
        for branch in ("ok", "ko"):
            parts.append(
                run.frames[f"{step}_{branch}"].agg(F.count(F.lit(1)).alias("rows")).select(
                    F.lit(flow["name"]).alias("flow"), F.lit(branch).alias("branch"), "rows"
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
