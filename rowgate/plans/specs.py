"""Queries over the stored dataflow specs: checks, version differences, coverage, runs.

The spec table holds configuration, not data: a handful of rows per flow.
Checks run per spec row in Spark (``mapInPandas`` over the JSON text), and
only the latest spec of each flow is brought to the driver to launch a run.
"""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowgate.plans.dataflow import flow_problems, run_flow
from rowgate.plans.intake import table_sources
from rowgate.session import read_table, run_folder
from rowgate.sources.files import matches_glob

_PROBLEM_SCHEMA = "flow_id BIGINT, flow_name STRING, problem STRING, subject STRING"
_ITEM_SCHEMA = "flow_id BIGINT, flow_name STRING, version INT, item_kind STRING, item STRING"


def _problems_of(batches):
    for pdf in batches:
        rows = []
        for flow_id, flow_name, text in zip(pdf["flow_id"], pdf["flow_name"], pdf["spec"]):
            spec = json.loads(text)
            for flow in spec.get("dataflows", []):
                for problem, subject in flow_problems(flow):
                    rows.append((flow_id, flow_name, problem, subject))
        yield pd.DataFrame(rows, columns=["flow_id", "flow_name", "problem", "subject"])


def spec_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems of every spec version: unknown names, unused sources, overwritten sources."""
    return spec_problems_of(read_table(spark, tables_dir, "dataflow_specs"))


def spec_problems_of(specs: DataFrame) -> DataFrame:
    """Problems of the specs in a ``flow_id, flow_name, spec`` frame, one row each."""
    found = specs.select("flow_id", "flow_name", "spec").mapInPandas(_problems_of, _PROBLEM_SCHEMA)
    return found.dropDuplicates(["flow_id", "problem", "subject"])


def _items_of(batches):
    for pdf in batches:
        rows = []
        for flow_id, flow_name, version, text in zip(pdf["flow_id"], pdf["flow_name"], pdf["version"], pdf["spec"]):
            spec = json.loads(text)
            for flow in spec.get("dataflows", []):
                for step in flow.get("transformations", []):
                    if step.get("type") != "validate_fields":
                        continue
                    for entry in (step.get("params") or {}).get("validations", []):
                        for rule in entry.get("validations", []):
                            rows.append((flow_id, flow_name, version, "rule", f"{entry.get('field')}:{rule}"))
                for sink in flow.get("sinks", []):
                    if (sink.get("format") or "").upper() == "KAFKA":
                        rows += [(flow_id, flow_name, version, "topic", t) for t in sink.get("topics", [])]
                    else:
                        rows += [(flow_id, flow_name, version, "path", p) for p in sink.get("paths", [])]
        yield pd.DataFrame(rows, columns=["flow_id", "flow_name", "version", "item_kind", "item"])


def spec_version_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules, topics and paths added or removed between consecutive spec versions."""
    specs = read_table(spark, tables_dir, "dataflow_specs")
    items = (
        specs.select("flow_id", "flow_name", "version", "spec")
        .mapInPandas(_items_of, _ITEM_SCHEMA)
        .select("flow_name", "version", "item_kind", "item")
        .distinct()
    )
    versions = specs.select("flow_name", "version").distinct()
    older = F.lag("version").over(Window.partitionBy("flow_name").orderBy("version"))
    pairs = versions.select("flow_name", "version", older.alias("older")).filter(F.col("older").isNotNull())
    new_items = pairs.join(items, ["flow_name", "version"])
    old_items = pairs.join(
        items.withColumnRenamed("version", "older"), ["flow_name", "older"]
    )
    keys = ["flow_name", "version", "older", "item_kind", "item"]
    added = new_items.select(*keys).join(old_items.select(*keys), keys, "left_anti").withColumn("change", F.lit("added"))
    removed = old_items.select(*keys).join(new_items.select(*keys), keys, "left_anti").withColumn("change", F.lit("removed"))
    return added.unionByName(removed).select("flow_name", "version", "change", "item_kind", "item")


def latest_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest version of each flow."""
    specs = read_table(spark, tables_dir, "dataflow_specs")
    return specs.groupBy("flow_name").agg(F.max_by("spec", "version").alias("spec"), F.max("version").alias("version"))


def unclaimed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files that no declared flow's source glob would read."""
    globs = sorted(
        {
            src["path"]
            for row in latest_specs(spark, tables_dir).select("spec").collect()
            for flow in json.loads(row["spec"]).get("dataflows", [])
            for src in flow.get("sources", [])
        }
    )
    files = read_table(spark, tables_dir, "landing_files").select("file_id", "path")
    claimed = F.lit(False)
    for g in globs:
        claimed = claimed | matches_glob(F.col("path"), g)
    return files.filter(~claimed)


def spec_dataflow_job(spark: SparkSession, tables_dir: str, base_uri: str | None = None, run_time=None) -> DataFrame:
    """Run every flow's latest spec (flows with problems are skipped) and count each target.

    All specs are checked before any data is read.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    base_uri = base_uri or run_folder(spark, "dataflows")
    latest = latest_specs(spark, tables_dir).select("flow_name", "spec").orderBy("flow_name").collect()
    runnable = []
    for row in latest:
        flows = json.loads(row["spec"]).get("dataflows", [])
        if all(not flow_problems(f) for f in flows):
            runnable.append((row["flow_name"], flows))
    report = []
    read = table_sources(spark, tables_dir)
    parsed: dict[str, DataFrame] = {}

    def shared_source(source: dict) -> DataFrame:
        # Flows reading the same glob share one parsed, persisted frame.
        if source["path"] not in parsed:
            parsed[source["path"]] = read(source).persist(StorageLevel.MEMORY_AND_DISK)
        return parsed[source["path"]]

    for flow_name, flows in runnable:
        for flow in flows:
            run = run_flow(spark, flow, shared_source, base_uri, run_time)
            report += [(flow_name, target, rows) for _, target, rows in run.delivered]
    for df in parsed.values():
        df.unpersist()
    return spark.createDataFrame(report, "flow_name STRING, target STRING, rows BIGINT")
