"""Try a new version of a dataflow spec against the one before it, without delivering anything.

Both versions are turned into columns over one scan of the landed records: where a
record stands after each step is a boolean, so any number of versions share the scan.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.functions.rules import NOT_NULL, Rule, compile_rules, violated
from rowgate.operators.joins import join_dimension
from rowgate.plans.common import file_attributes, records
from rowgate.plans.dataflow import flow_problems
from rowgate.session import read_table
from rowgate.sources.files import matches_glob


@dataclass(frozen=True)
class Part:
    """Records for which ``member`` holds, with ``stamped`` fields added on their way."""

    member: Column
    stamped: frozenset[str] = frozenset()


def _fails(df: DataFrame, rule: Rule, stamped: frozenset[str]) -> Column:
    """True where the rule fails; added fields hold a time, and fields that records lack are NULL."""
    if rule.field in stamped:
        return F.lit(False)
    if rule.field.split(".")[0] not in df.columns:
        return F.lit(rule.rule == NOT_NULL)
    return violated(df, rule)


def _inputs(frames: dict[str, list[Part]], names) -> list[Part]:
    return [p for name in ([names] if isinstance(names, str) else names) for p in frames[name]]


def flow_outcome(df: DataFrame, flow: dict) -> tuple[Column, list[Column]]:
    """Whether the flow reads a record of ``df``, and its failures as texts (NULL where a rule holds)."""
    frames = {s["name"]: [Part(matches_glob(F.col("path"), s["path"]))] for s in flow.get("sources", [])}
    read = reduce(or_, (p.member for parts in frames.values() for p in parts), F.lit(False))
    failures = []
    for step in flow.get("transformations", []):
        params = step.get("params") or {}
        parts = _inputs(frames, params.get("input"))
        if step["type"] == "add_fields":
            added = frozenset(f["name"] for f in params.get("addFields", []))
            frames[step["name"]] = [Part(p.member, p.stamped | added) for p in parts]
            continue
        rules, ok, ko = compile_rules(params.get("validations", [])), [], []
        for part in parts:
            checks = [(r, part.member & _fails(df, r, part.stamped)) for r in rules]
            failed = reduce(or_, (c for _, c in checks), F.lit(False))
            ok.append(Part(part.member & ~failed, part.stamped))
            ko.append(Part(part.member & failed, part.stamped))
            failures += [F.when(c, F.lit(f"{r.field}: {r.message}")) for r, c in checks]
        frames[f"{step['name']}_ok"], frames[f"{step['name']}_ko"] = ok, ko
    return read, failures


def spec_outcome(df: DataFrame, spec: dict) -> Column:
    """``outcome`` ('unread', 'accepted' or 'rejected') and ``errors`` of each record under a spec."""
    flows = [flow_outcome(df, flow) for flow in spec.get("dataflows", [])]
    failures = [f for _, found in flows for f in found]
    errors = F.nullif(F.array_join(F.array_distinct(F.array_compact(F.array(F.lit(None).cast("string"), *failures))), "; "), F.lit(""))
    read = reduce(or_, (r for r, _ in flows), F.lit(False))
    outcome = F.when(errors.isNotNull(), "rejected").when(read, "accepted").otherwise("unread")
    return F.struct(outcome.alias("outcome"), errors.alias("errors"))


def version_pairs(spark: SparkSession, tables_dir: str) -> list[tuple[str, int, dict, dict]]:
    """``(flow name, version, spec before, spec)`` for each version that follows another, if both have no problems.

    Specs are configuration: a few rows, read by the driver.
    """
    specs: dict[str, dict[int, dict]] = {}
    for row in read_table(spark, tables_dir, "dataflow_specs").orderBy("flow_id").collect():
        specs.setdefault(row.flow_name, {})[row.version] = json.loads(row.spec)
    pairs = []
    for name, versions in specs.items():
        numbers = sorted(versions)
        for older, newer in zip(numbers, numbers[1:]):
            if not any(flow_problems(f) for v in (older, newer) for f in versions[v].get("dataflows", [])):
                pairs.append((name, newer, versions[older], versions[newer]))
    return pairs


def spec_upgrade_dry_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that a spec version accepts, rejects or leaves unread unlike the version before it."""
    recs = join_dimension(records(spark, tables_dir), file_attributes(spark, tables_dir, "path"), "file_id")
    outcomes = [
        F.struct(F.lit(name).alias("flow_name"), F.lit(version).alias("version"), spec_outcome(recs, old).alias("old"), spec_outcome(recs, new).alias("new"))
        for name, version, old, new in version_pairs(spark, tables_dir)
    ]
    if not outcomes:
        return spark.createDataFrame([], "flow_name STRING, version INT, line_id BIGINT, before STRING, after STRING, errors STRING")
    differ = F.filter(F.array(*outcomes), lambda o: o["old"]["outcome"] != o["new"]["outcome"])
    found = recs.select("line_id", F.explode(differ).alias("o"))
    return found.select("o.flow_name", "o.version", "line_id", F.col("o.old.outcome").alias("before"), F.col("o.new.outcome").alias("after"), "o.new.errors")
