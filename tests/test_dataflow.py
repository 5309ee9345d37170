"""Spec checks, sinks, restarts and flow wiring."""

import collections
import copy
import json
import uuid

import pytest
from pyspark.sql import functions as F

from rowgate.functions.rules import SpecError
from rowgate.plans import flows, intake, specs
from rowgate.plans.dataflow import check_spec, flow_problems, run_flow
from rowgate.plans.intake import PERSON_INTAKE_FLOW
from rowgate.session import shared_root
from rowgate.sinks.files import sink_target
from rowgate.sources.files import glob_regex


def test_glob_regex():
    import re

    rx = re.compile(glob_regex("/data/input/events/person/*/*.jsonl"))
    assert rx.match("/data/input/events/person/2026-10-01/batch-1.jsonl")
    assert rx.match("/data/input/events/person/2026-10-01/batch-1-resend.jsonl")
    assert not rx.match("/data/input/events/person/2026-10-01/batch-1.JSONL")
    assert not rx.match("/data/input/events/person/a/b/c.jsonl")
    assert not rx.match("/data/input/events/partner/p001/x.jsonl")
    assert not rx.match("/data/input/events/person/_staging/x.jsonl.tmp")


def test_sink_target_single_slash():
    assert sink_target("/data/output/discards/person/", "raw-ko") == "/data/output/discards/person/raw-ko"
    assert sink_target("b", "raw-ko") == "b/raw-ko"


def test_flow_problems():
    flow = copy.deepcopy(PERSON_INTAKE_FLOW)
    assert flow_problems(flow) == []
    flow["transformations"][0]["params"]["validations"][0]["validations"] = ["notBlank"]
    flow["transformations"][1]["params"]["addFields"][0]["function"] = "uuid"
    flow["transformations"].append({"name": "x", "type": "lookup", "params": {"input": "nowhere"}})
    flow["sources"].append({"name": "spare", "path": "/other/*.jsonl"})
    flow["sinks"].append({"input": "validation_ko", "name": "", "paths": ["/data/input/events/"],
                          "format": "JSON", "saveMode": "overwrite"})
    problems = set(flow_problems(flow))
    assert problems == {
        ("unknown_rule", "notBlank"), ("unknown_function", "uuid"), ("unknown_step_type", "lookup"),
        ("unknown_input", "nowhere"), ("unused_source", "spare"), ("overwrite_source", "/data/input/events/"),
    }
    with pytest.raises(SpecError):
        check_spec({"dataflows": [flow]})


def test_broken_flow_reads_nothing(spark):
    flow = copy.deepcopy(PERSON_INTAKE_FLOW)
    flow["transformations"][0]["params"]["validations"][0]["validations"] = ["notBlank"]
    reads = []
    with pytest.raises(SpecError):
        run_flow(spark, flow, lambda src: reads.append(src), f"{shared_root(spark)}/x-{uuid.uuid4().hex}")
    assert reads == []


def test_spec_check_table(spark, small_dir):
    got = {(r.flow_id, r.problem, r.subject) for r in specs.spec_check(spark, small_dir).collect()}
    assert (6, "unknown_rule", "notBlank") in got
    assert (6, "unknown_function", "uuid") in got
    assert (7, "overwrite_source", "/data/input/events/person/") in got
    assert (7, "unknown_input", "missing_branch") in got
    assert all(fid in (6, 7) for fid, _, _ in got)


def test_save_modes(spark, small_dir):
    got = {r.mode: (r.rows_after, r.second_failed) for r in flows.sink_save_modes(spark, small_dir).collect()}
    n = got["overwrite"][0]
    assert got == {"overwrite": (n, False), "append": (2 * n, False), "ignore": (n, False), "error": (n, True)}


def test_sink_round_trips(spark, small_dir):
    from rowgate.plans.records import invalid_rows

    want = {(r.line_id, r.errors) for r in invalid_rows(spark, small_dir).collect()}
    got = flows.sink_files(spark, small_dir).collect()
    for fmt in ("json", "parquet", "orc"):
        assert {(r.line_id, r.errors) for r in got if r.format == fmt} == want
    multi = flows.sink_multi_path(spark, small_dir).collect()
    for target in ("a/raw-ko", "b/raw-ko"):
        assert sorted(r.line_id for r in multi if r.target == target) == sorted(k for k, _ in want)
    again = intake.reject_reprocess(spark, small_dir).collect()
    assert {(r.line_id, r.errors) for r in again} == want


def test_restart_processes_pending_once(spark, small_dir):
    state = f"{shared_root(spark)}/resume-{uuid.uuid4().hex}"
    first = intake.restart_after_stop(spark, small_dir, state)
    assert first.count() > 0
    second = intake.restart_after_stop(spark, small_dir, state)
    assert second.count() == 0


def test_routing_law(spark, small_dir):
    rows = flows.flow_routing(spark, small_dir).collect()
    by_sink = {}
    for r in rows:
        by_sink.setdefault(r.sink, []).append(r.line_id)
    assert sorted(by_sink["topic:person"]) == sorted(by_sink["files:ok"])
    assert not set(by_sink["files:ok"]) & set(by_sink["files:ko"])


def test_intake_job_writes_and_publishes(spark, small_dir):
    base = f"{shared_root(spark)}/intake-{uuid.uuid4().hex}"
    out = intake.person_intake_job(spark, small_dir, base_uri=base)
    ko = out.filter(F.col("branch") == "ko").count()
    ok = out.filter(F.col("branch") == "ok").count()
    rejects = spark.read.json(f"{base}/data/output/discards/person/raw-ko")
    assert rejects.count() == ko
    topic = spark.read.parquet(f"{base}/topics").filter(F.col("topic") == "person")
    assert topic.count() == ok
    assert set(json.loads(topic.first().value)) <= {"name", "age", "office"}


def test_job_reports_what_each_target_received_and_caches_nothing(spark, small_dir, tmp_path):
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    report = specs.spec_dataflow_job(spark, small_dir, str(tmp_path)).collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached
    files = [r for r in report if "/" in r.target]
    assert files and len(files) < len(report)
    for r in files:
        kind = "parquet" if list((tmp_path / r.target.lstrip("/")).glob("*.parquet")) else "json"
        assert spark.read.format(kind).load(f"{tmp_path}{r.target}").count() == r.rows > 0
    sent = collections.Counter(r.topic for r in spark.read.parquet(f"{tmp_path}/topics").select("topic").collect())
    want = collections.Counter()
    for r in report:
        want[r.target] += r.rows * ("/" not in r.target)
    assert sent == +want
