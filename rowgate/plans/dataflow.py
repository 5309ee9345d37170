"""Declarative dataflows: check a spec, build its frames, deliver its sinks.

A spec is ``{"dataflows": [flow, ...]}``; a flow has

* ``sources``: ``[{name, path, format}]``, ``path`` a glob of JSON Lines files;
* ``transformations``: ordered steps ``{name, type, params}``.  A
  ``validate_fields`` step ``x`` reads ``params.input`` (a name or a list of
  names, unioned) and makes ``x_ok`` and ``x_ko``; an ``add_fields`` step
  ``x`` makes ``x`` from ``params.input`` and ``params.addFields``;
* ``sinks``: ``{input, name, format: KAFKA, topics[, fields]}`` or
  ``{input, name, paths, format, saveMode}``.

A flow may also name a ``sourceColumn``: every row then holds there the name of
the source that it came from.

Everything is checked before any data is read.  A run writes all file sinks
first and publishes topics last, so a failed file write publishes nothing.
Rows are counted while they are written; nothing is cached.  All stamped fields
of one run share one processing time.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowgate.functions.rules import RULE_MESSAGES, SpecError, compile_rules
from rowgate.operators.fields import KNOWN_FUNCTIONS, add_fields
from rowgate.operators.validate import validate_fields
from rowgate.sinks.files import location, sink_target, write_files
from rowgate.sinks.topics import topic_writer
from rowgate.sources.files import glob_prefix

STEP_TYPES = ("validate_fields", "add_fields")


def _names(value) -> list[str]:
    if value is None:
        return []
    return [value] if isinstance(value, str) else list(value)


def flow_problems(flow: dict) -> list[tuple[str, str]]:
    """Problems of one flow as ``(problem, subject)`` pairs, in discovery order."""
    problems: list[tuple[str, str]] = []
    sources = [s.get("name") for s in flow.get("sources", [])]
    available = set(sources)
    read_sources: set[str] = set()
    for step in flow.get("transformations", []):
        params = step.get("params", {}) or {}
        for name in _names(params.get("input")):
            if name in sources:
                read_sources.add(name)
            if name not in available:
                problems.append(("unknown_input", name))
        kind = step.get("type")
        if kind == "validate_fields":
            for entry in params.get("validations", []):
                for rule in entry.get("validations", []):
                    if rule not in RULE_MESSAGES:
                        problems.append(("unknown_rule", rule))
            available |= {f"{step['name']}_ok", f"{step['name']}_ko"}
        elif kind == "add_fields":
            for f in params.get("addFields", []):
                if f.get("function") not in KNOWN_FUNCTIONS:
                    problems.append(("unknown_function", str(f.get("function"))))
            available.add(step["name"])
        else:
            problems.append(("unknown_step_type", str(kind)))
    for sink in flow.get("sinks", []):
        for name in _names(sink.get("input")):
            if name not in available:
                problems.append(("unknown_input", name))
    for s in sources:
        if s not in read_sources:
            problems.append(("unused_source", s))
    prefixes = [glob_prefix(s.get("path", "")) for s in flow.get("sources", [])]
    for sink in flow.get("sinks", []):
        if (sink.get("saveMode") or "").lower() != "overwrite" or "paths" not in sink:
            continue
        for path in sink.get("paths", []):
            if any(p.startswith(path) for p in prefixes):
                problems.append(("overwrite_source", path))
    seen, out = set(), []
    for p in problems:
        if p not in seen:
            seen.add(p)
            out.append(p)
    return out


def spec_problems(spec: dict) -> list[tuple[str, str, str]]:
    """``(flow name, problem, subject)`` for every flow of a spec."""
    return [(f.get("name"), p, s) for f in spec.get("dataflows", []) for p, s in flow_problems(f)]


def check_spec(spec: dict) -> None:
    """Raise ``SpecError`` listing every problem; nothing is read before this passes."""
    problems = spec_problems(spec)
    if problems:
        raise SpecError("; ".join(f"{n}: {p} {s!r}" for n, p, s in problems))


@dataclass
class FlowRun:
    """What one run of a flow built and delivered."""

    frames: dict[str, DataFrame]
    delivered: list[tuple[str, str, int]] = field(default_factory=list)  # (kind, target, rows it received)


def build_frames(flow: dict, read_source: Callable[[dict], DataFrame], run_time: dt.datetime) -> dict[str, DataFrame]:
    """Lazily build every named frame of a flow (sources, branches, enriched frames)."""
    frames: dict[str, DataFrame] = {}
    column = flow.get("sourceColumn")
    for src in flow.get("sources", []):
        df = read_source(src)
        frames[src["name"]] = df.withColumn(column, F.lit(src["name"])) if column else df
    for step in flow.get("transformations", []):
        params = step.get("params", {}) or {}
        inputs = [frames[n] for n in _names(params.get("input"))]
        df = inputs[0]
        for other in inputs[1:]:
            df = df.unionByName(other, allowMissingColumns=True)
        if step["type"] == "validate_fields":
            ok, ko = validate_fields(df, compile_rules(params.get("validations", [])))
            frames[f"{step['name']}_ok"] = ok
            frames[f"{step['name']}_ko"] = ko
        else:
            frames[step["name"]] = add_fields(df, params.get("addFields", []), run_time)
    return frames


def _sink_input(frames: dict[str, DataFrame], sink: dict) -> DataFrame:
    inputs = [frames[n] for n in _names(sink.get("input"))]
    df = inputs[0]
    for other in inputs[1:]:
        df = df.unionByName(other, allowMissingColumns=True)
    return df


def _is_topic(sink: dict) -> bool:
    return (sink.get("format") or "").upper() == "KAFKA"


def _counted(df: DataFrame, rows: Observation) -> DataFrame:
    """``df``, whose rows ``rows`` counts while they are written."""
    return df.observe(rows, F.count(F.lit(1)).alias("rows"))


def messages_of(df: DataFrame, fields=None) -> DataFrame:
    """One compact JSON text per row: ``fields`` in order, or all columns."""
    cols = list(fields) if fields else df.columns
    return df.select(F.to_json(F.struct(*[F.col(c) for c in cols])).alias("value"))


def run_flow(
    spark: SparkSession,
    flow: dict,
    read_source: Callable[[dict], DataFrame],
    base_uri: str,
    run_time: dt.datetime | None = None,
    topics=None,
) -> FlowRun:
    """Check, build and deliver one flow.  File targets go under ``base_uri``."""
    problems = flow_problems(flow)
    if problems:
        raise SpecError(f"{flow.get('name')}: " + "; ".join(f"{p} {s!r}" for p, s in problems))
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    topics = topics or topic_writer(spark, location(base_uri, "/topics"))
    frames = build_frames(flow, read_source, run_time)
    run = FlowRun(frames)
    sinks = [(sink, _sink_input(frames, sink)) for sink in flow.get("sinks", [])]
    for sink, df in sinks:
        if _is_topic(sink):
            continue
        for path in sink.get("paths", []):
            target, rows = sink_target(path, sink.get("name", "")), Observation()
            write_files(_counted(df, rows), location(base_uri, target), sink.get("format"), sink.get("saveMode"))
            run.delivered.append(("files", target, rows.get["rows"]))
    for sink, df in sinks:
        if not _is_topic(sink):
            continue
        for topic in sink.get("topics", []):
            rows = Observation()
            messages = messages_of(_counted(df, rows), sink.get("fields"))
            topics.publish(messages.select(F.lit(topic).alias("topic"), "value"))
            run.delivered.append(("topic", topic, rows.get["rows"]))
    return run


def run_spec(
    spark: SparkSession,
    spec: dict,
    read_source: Callable[[dict], DataFrame],
    base_uri: str,
    run_time: dt.datetime | None = None,
) -> list[FlowRun]:
    """Check every flow of a spec first, then run them in order with one run time."""
    check_spec(spec)
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    runs = []
    for flow in spec.get("dataflows", []):
        runs.append(run_flow(spark, flow, read_source, base_uri, run_time))
    return runs
