"""Stamps, messages and flows of several steps, sources or topics against plain Python."""

import collections
import datetime as dt

import pytest

from rowgate.plans import flows, intake, records as record_queries
from tables import PARTNER_PATH, PERSON_PATH, landed_records, message, records, rows, same, table

RUN_TIME = dt.datetime(2027, 1, 1)


@pytest.fixture(params=["small_dir", "odd_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def valid(tables_dir):
    return [r for r in records(tables_dir) if r["errors"] is None]


def test_stamps(spark, tables_dir):
    ids = [r["line_id"] for r in valid(tables_dir)]
    same(record_queries.add_timestamp(spark, tables_dir), [(i, RUN_TIME) for i in ids])
    same(record_queries.add_fields_list(spark, tables_dir), [(i, RUN_TIME, RUN_TIME, RUN_TIME) for i in ids])


def test_messages(spark, tables_dir):
    ok = valid(tables_dir)
    same(record_queries.encode_messages(spark, tables_dir), [(r["line_id"], message(r)) for r in ok])
    same(record_queries.topic_fanout(spark, tables_dir), [(t, message(r)) for r in ok for t in ("person", "person_audit")])
    keyed = [(r["line_id"], "person", None if r["id"] is None else str(r["id"]), message(r)) for r in ok]
    same(record_queries.keyed_message_records(spark, tables_dir), keyed)


def test_first_rejects_of_each_reason(spark, tables_dir):
    wanted = []
    for field, error in (("office", "Error: empty field"), ("age", "Error: null field")):
        hits = sorted(r["line_id"] for r in records(tables_dir) if f"{field}: {error}" in (r["errors"] or ""))
        wanted += [(field, error, rank, line_id) for rank, line_id in enumerate(hits[:5], 1)]
    same(record_queries.reject_sample_per_reason(spark, tables_dir), wanted)


def test_second_validation_sees_only_survivors(spark, tables_dir):
    wanted = []
    for r in records(tables_dir):
        second = ["addr.city: Error: empty field"] * (r["addr_city"] == "") + ["id: Error: null field"] * (r["id"] is None)
        if r["errors"]:
            wanted.append((r["line_id"], "first_ko", r["errors"], None))
        elif second:
            wanted.append((r["line_id"], "second_ko", "; ".join(second), None))
        else:
            wanted.append((r["line_id"], "final", None, RUN_TIME))
    same(flows.flow_chain(spark, tables_dir), wanted)


def test_one_sink_holds_rejects_of_both_sources(spark, small_dir):
    sources = (("person_inputs", PERSON_PATH), ("partner_inputs", PARTNER_PATH))
    rejected = [r for r in landed_records(small_dir) if r["errors"]]
    wanted = [(r["line_id"], name, r["errors"]) for name, path in sources for r in rejected if path.fullmatch(r["path"])]
    assert {w[1] for w in wanted} == {"person_inputs", "partner_inputs"}
    same(flows.flow_multi_source(spark, small_dir), wanted)


def test_two_flows_in_one_job(spark, small_dir):
    counts = collections.Counter()
    for r in landed_records(small_dir):
        if PERSON_PATH.fullmatch(r["path"]):
            counts["person_intake", "ko" if r["errors"] else "ok"] += 1
        if PARTNER_PATH.fullmatch(r["path"]):
            counts["partner_people", "ko" if r["errors"] or r["office"] is None else "ok"] += 1
    got = rows(flows.flow_multi_dataflow(spark, small_dir))
    assert got == sorted((*branch, n) for branch, n in counts.items()) and len(got) == 4


def test_rejects_of_a_stopped_run_do_not_count(spark, small_dir, tmp_path, monkeypatch):
    def stop(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(intake, "_outcome", stop)  # the run stops after it wrote its rejects
        with pytest.raises(InterruptedError):
            intake.restart_after_stop(spark, small_dir, str(tmp_path))
    done = {r["file_id"] for r in table(small_dir, "run_log") if (r["flow_name"], r["status"]) == ("person_intake", "committed")}
    pending = [r for r in landed_records(small_dir) if PERSON_PATH.fullmatch(r["path"]) and r["file_id"] not in done]
    wanted = [(r["line_id"], r["file_id"], "ko" if r["errors"] else "ok", r["errors"]) for r in pending]
    same(intake.restart_after_stop(spark, small_dir, str(tmp_path)), wanted)
    assert intake.restart_after_stop(spark, small_dir, str(tmp_path)).count() == 0
    rejects = [w[:2] for w in wanted if w[2] == "ko"]
    assert rejects
    same(intake.committed_rejects(spark, str(tmp_path)).select("line_id", "file_id"), rejects)
