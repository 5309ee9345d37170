"""Rejected records, guarded files, the archive and topic checks against plain-Python versions."""

import collections
import json
import unicodedata

import pytest

from record_model import event_time, intake_errors, office_code
from rowgate.operators.sequence import with_next_match
from rowgate.plans import archive, guarded, people, records, rejects, upgrades
from rowgate.sinks.topics import FolderTopics
from tables import PERSON_PATH, arrival, landed_records, naive, rows, same, table
from tables import records as all_records

from pyspark.sql import functions as F


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def d(request):
    return request.getfixturevalue(request.param)


def test_next_match_reaches_over_slices(spark):
    keys = [1] * 500 + [2] * 20 + [3] * 3 + [4]
    data = [(k, i, i % 173 == 0 or k == 2) for i, k in enumerate(keys)]
    want = [(i, next((j for k2, j, m in data if k2 == k and j > i and m), None)) for k, i, _ in data]
    df = spark.createDataFrame(data, "k int, i int, m boolean")
    same(with_next_match(df, ["k"], ["i"], F.col("m"), ["i"], "next", slices=16).select("i", "next.i"), want)


def test_reject_resolution(spark, d):
    fixes, want = {}, []
    for r in reversed(landed_records(d)):
        if r["id"] is None:
            continue
        if not r["errors"]:
            fixes[r["id"]] = r
            continue
        fix = fixes.get(r["id"])
        wait = None if fix is None else round((fix["landed_at"] - r["landed_at"]).total_seconds() / 3600, 6)
        want.append((r["line_id"], r["id"], fix and fix["line_id"], wait))
    got = rejects.reject_resolution(spark, d)
    same(got.withColumn("wait_hours", F.round("wait_hours", 6)), want)
    assert any(w[2] for w in want)


def who(name, office):
    key = " ".join(unicodedata.normalize("NFC", name or "").split()).lower()
    return (key, office_code(office)) if key and office_code(office) else None


def test_missing_id_resolution(spark, d):
    persons = collections.defaultdict(list)
    for p in table(d, "person_directory"):
        persons[who(p["name"], p["office"])].append(p["person_id"])
    persons[None] = []
    found = [(r["line_id"], persons[who(r["name"], r["office"])]) for r in all_records(d) if r["id"] is None and not r["errors"]]
    same(rejects.missing_id_resolution(spark, d), [(i, len(p), p[0] if len(p) == 1 else None) for i, p in found])


def test_reject_repair(spark, d, tmp_path):
    persons, want, messages = {p["person_id"]: p for p in table(d, "person_directory")}, [], []
    for r in all_records(d):
        if not r["errors"]:
            continue
        known = persons.get(r["id"], {"office": None, "age": None})
        office = known["office"] or "" if r["office"] == "" else r["office"]
        age = known["age"] if r["age"] is None else r["age"]
        errors = intake_errors({"office": office, "age": age})
        want.append((r["line_id"], office, age, "ko" if errors else "ok", errors))
        if not errors:
            messages.append({k: v for k, v in (("name", r["name"]), ("age", age), ("office", office)) if v is not None})
    topics = FolderTopics(f"{tmp_path}/topics")
    same(rejects.reject_repair_job(spark, d, str(tmp_path), topics), want)
    assert sorted(r.value for r in topics.read(spark, "person").collect()) == sorted(json.dumps(m, ensure_ascii=False, separators=(",", ":")) for m in messages)
    written = spark.read.json(f"{tmp_path}/data/output/discards/person/repair-ko")
    assert written.count() == sum(w[3] == "ko" for w in want) and "arraycoderrorbyfield" in written.columns


def committed(d):
    return {a["file_id"] for a in table(d, "run_log") if a["flow_name"] == "person_intake" and a["status"] == "committed"}


def content(d):
    lines = collections.defaultdict(list)
    for r in sorted(table(d, "person_lines"), key=lambda r: (r["line_no"], r["line_id"])):
        lines[r["file_id"]].append(r["line"])
    return lines


def test_guarded_intake(spark, d, tmp_path):
    lines, taken, want = content(d), set(), []
    tally = collections.defaultdict(lambda: [0, 0])
    for r in all_records(d):
        tally[r["file_id"]][r["errors"] is not None] += 1
    for f in sorted(table(d, "landing_files"), key=lambda f: (f["landed_at"], f["file_id"])):
        text = tuple(lines[f["file_id"]])
        if not PERSON_PATH.fullmatch(f["path"]):
            continue
        status = "held" if f["declared_lines"] not in (None, len(text)) else "repeated" if text and text in taken else "taken"
        taken |= {text} if status == "taken" else set()
        want.append((f["file_id"], status, *(tally[f["file_id"]] if status == "taken" else (0, 0))))
    topics = FolderTopics(f"{tmp_path}/topics")
    same(guarded.guarded_person_intake(spark, d, str(tmp_path), topics), want)
    assert topics.read(spark).count() == sum(w[2] for w in want)
    same(guarded.guarded_person_intake(spark, d, str(tmp_path), topics), [w for w in want if w[1] == "held"])
    assert topics.read(spark).count() == sum(w[2] for w in want)


def test_a_held_file_is_taken_once_its_count_agrees(spark, tmp_path):
    files = [(1, 2), (2, 1), (3, None), (4, 1)]  # the first two have the same line, and the first declares one more
    landed = [(i, f"/data/input/events/person/d/{i}.jsonl", declared) for i, declared in files]
    lines = [(1, 1, 1, '{"age": 1}'), (2, 2, 1, '{"age": 1}'), (3, 4, 1, '{"office": ""}')]
    spark.createDataFrame(lines, "line_id long, file_id long, line_no int, line string").write.parquet(f"{tmp_path}/a/person_lines.parquet")
    frame = spark.createDataFrame(landed, "file_id long, path string, declared_lines long").withColumn("landed_at", F.timestamp_seconds("file_id"))
    frame.write.parquet(f"{tmp_path}/a/landing_files.parquet")
    same(guarded.guarded_person_intake(spark, f"{tmp_path}/a", f"{tmp_path}/s"), [(1, "held", 0, 0), (2, "taken", 1, 0), (3, "taken", 0, 0), (4, "taken", 0, 1)])
    more = spark.createDataFrame([(4, 1, 2, '{"age": 2}')], "line_id long, file_id long, line_no int, line string")
    spark.read.parquet(f"{tmp_path}/a/person_lines.parquet").union(more).write.parquet(f"{tmp_path}/b/person_lines.parquet")
    frame.write.parquet(f"{tmp_path}/b/landing_files.parquet")
    same(guarded.guarded_person_intake(spark, f"{tmp_path}/b", f"{tmp_path}/s"), [(1, "taken", 2, 0)])


def test_archive_keeps_the_first_of_equal_records(spark, small_dir, tmp_path):
    stored = {}
    for r in landed_records(small_dir):
        if PERSON_PATH.fullmatch(r["path"]) and not r["errors"]:
            t = event_time(r["ts"])
            key = tuple(r[c] for c in ("id", "name", "age", "office", "ts", "addr_city"))
            stored.setdefault(key, (r["line_id"], t and naive(t).date(), r["landed_at"].date()))
    root = f"{tmp_path}/archive"
    same(archive.person_record_archive(spark, small_dir, root), stored.values())
    files = sorted(p.name for p in tmp_path.glob("archive/*/part-*"))
    same(archive.person_record_archive(spark, small_dir, root), stored.values())
    assert sorted(p.name for p in tmp_path.glob("archive/*/part-*")) == files


def test_masters_hold_the_latest_filled_values(spark, d, tmp_path):
    clusters = {r.line_id: r.cluster_id for r in people.person_duplicate_clusters(spark, d).collect()}
    members = collections.defaultdict(list)
    for r in all_records(d):
        if not r["errors"]:
            members[clusters[r["line_id"]]].append(r)
    want, ids = [], []
    for cluster, recs in members.items():
        recs.sort(key=lambda r: (event_time(r["ts"]) is not None, event_time(r["ts"]) or 0, r["line_id"]))
        own = {r["id"] for r in recs} - {None}
        last = [next((r[c] for r in reversed(recs) if r[c] is not None and str(r[c]).strip()), None) for c in ("name", "age", "office")]
        want.append((cluster, min(own, default=None), len(own), len(recs), *last))
        ids += [(i, min(own)) for i in own]
    same(people.person_master_merge(spark, d, f"{tmp_path}/ids"), want)
    same(spark.read.parquet(f"{tmp_path}/ids").select("id", "person_id"), ids)


def test_upgrade_dry_run_agrees_with_running_both_versions(spark, d):
    import datetime as dt

    from rowgate.plans.dataflow import build_frames
    from rowgate.plans.intake import table_sources

    def outcomes(spec):
        read, failures = set(), collections.defaultdict(list)
        for flow in spec["dataflows"]:
            frames = build_frames(flow, table_sources(spark, d), dt.datetime(2027, 1, 1))
            for source in flow["sources"]:
                read |= {r.line_id for r in frames[source["name"]].select("line_id").collect()}
            for step in flow["transformations"]:
                if step["type"] == "validate_fields":
                    for r in frames[f"{step['name']}_ko"].select("line_id", "arraycoderrorbyfield").collect():
                        failures[r.line_id] += [f"{e.field}: {e.error}" for e in r.arraycoderrorbyfield]
        return {i: ("rejected", "; ".join(dict.fromkeys(failures[i]))) if i in failures else ("accepted", None) for i in read}

    want = []
    for name, version, old, new in upgrades.version_pairs(spark, d):
        a, b = outcomes(old), outcomes(new)
        for i in a.keys() | b.keys():
            before, after = a.get(i, ("unread", None)), b.get(i, ("unread", None))
            if before[0] != after[0]:
                want.append((name, version, i, before[0], after[0], after[1]))
    assert want
    same(upgrades.spec_upgrade_dry_run(spark, d), want)
