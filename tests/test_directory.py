"""The person directory: merges, daily runs, erasure and recalls against plain-Python versions."""

import collections

import pytest

from pyspark.sql import functions as F

from rowgate.plans import directory
from rowgate.sinks.versions import VersionedTable
from tables import PERSON_PATH, arrival, landed_records, rows, same, table

VALUES = ("name", "age", "office")


def found(tables_dir):
    return [r for r in landed_records(tables_dir) if PERSON_PATH.fullmatch(r["path"]) and not r["errors"] and r["id"] is not None]


def person(rec):
    return (*(rec[c] for c in VALUES), rec["landed_at"])


def before_intake(tables_dir):
    return {p["person_id"]: (*(p[c] for c in VALUES), p["updated_at"]) for p in table(tables_dir, "person_directory")}


def upserted(tables_dir, keep=lambda rec: True):
    return before_intake(tables_dir) | {r["id"]: person(r) for r in found(tables_dir) if keep(r)}


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_upsert_replaces_persons_by_their_latest_record(spark, request, tmp_path, scale):
    d = request.getfixturevalue(scale)
    want = [(i, *p) for i, p in upserted(d).items()]
    same(directory.person_directory_upsert(spark, d, f"{tmp_path}/t"), want)
    same(directory.person_directory_upsert(spark, d, f"{tmp_path}/t"), want)
    assert len(VersionedTable(spark, f"{tmp_path}/t").versions()) == 1


def test_daily_runs_log_what_they_change(spark, small_dir, tmp_path):
    state, want, days = before_intake(small_dir), [], collections.defaultdict(dict)
    for rec in found(small_dir):
        days[rec["landed_at"].date()][rec["id"]] = rec
    for day, latest in sorted(days.items()):
        for i, rec in latest.items():
            if i not in state or state[i][:3] != person(rec)[:3]:
                want.append((day, i, "update" if i in state else "insert", *person(rec)))
                state[i] = person(rec)
    root = f"{tmp_path}/feed"
    same(directory.directory_change_feed(spark, small_dir, root), want)
    table_of_days = VersionedTable(spark, root)
    runs = table_of_days.versions()
    same(table_of_days.current().select("person_id", *VALUES), [(i, *p[:3]) for i, p in state.items()])
    assert {i: p[:3] for i, p in state.items()} == {i: p[:3] for i, p in upserted(small_dir).items()}

    # A run that is done again, after its version is current, finds nothing to change.
    last = directory.latest_candidates(directory.candidates(spark, small_dir).filter(F.to_date("landed_at") == runs[-1].run))
    assert directory.changed_persons(table_of_days.current(), last).isEmpty()
    same(directory.directory_change_feed(spark, small_dir, root), want)
    assert VersionedTable(spark, root).versions() == runs


def test_erased_persons_leave_no_line_and_no_row(spark, odd_dir, tmp_path):
    persons = table(odd_dir, "person_directory")
    heavy = collections.Counter(r["id"] for r in landed_records(odd_dir) if r["id"]).most_common(1)[0][0]
    gone = {p["person_id"] for p in persons if p["person_id"] % 40 == 0} | {heavy, -5}
    lines = {r["line_id"]: r["id"] for r in landed_records(odd_dir)}
    removed, kept = collections.defaultdict(list), collections.defaultdict(list)
    for row in sorted(table(odd_dir, "person_lines"), key=lambda r: (r["file_id"], r["line_no"], r["line_id"])):
        owner = lines.get(row["line_id"])
        (removed[owner] if owner in gone else kept[row["file_id"]]).append(row["file_id"] if owner in gone else row["line"])
    requests = spark.createDataFrame([(i,) for i in gone] + [(heavy,)], "person_id long")
    same(directory.erase_persons(spark, odd_dir, requests, str(tmp_path)), [(i, len(removed[i]), len(set(removed[i]))) for i in gone])

    left = VersionedTable(spark, f"{tmp_path}/directory").current()
    assert {r.person_id for r in left.collect()} == {p["person_id"] for p in persons} - gone
    files = {f for ids in removed.values() for f in ids}
    assert {int(p.name.split("=")[1]) for p in tmp_path.glob("files/file_id=*")} == {f for f in files if kept[f]}
    for f in files:
        parts = sorted(tmp_path.glob(f"files/file_id={f}/part-*"))
        assert "".join(p.read_bytes().decode() for p in parts) == "".join(line + "\n" for line in kept[f])


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_recall_leaves_what_other_senders_say(spark, request, tmp_path, scale):
    d = request.getfixturevalue(scale)
    sizes, files = collections.Counter(), {f["file_id"]: f for f in table(d, "landing_files")}
    for row in table(d, "person_lines"):
        f = files.get(row["file_id"])
        if f and f["sender"] is not None and PERSON_PATH.fullmatch(f["path"]):
            sizes[f["sender"]] += 1
    sender = min(sizes, key=lambda s: (-sizes[s], s))
    after = upserted(d, lambda r: r["sender"] != sender)
    last = {r["id"]: r for r in sorted(found(d), key=arrival)}
    affected = [i for i, r in last.items() if r["sender"] == sender]
    want = [(i, "restored", *after[i]) if i in after else (i, "removed", None, None, None, None) for i in affected]
    root = str(tmp_path)
    same(directory.sender_recall_job(spark, d, root), want)
    current = VersionedTable(spark, root)
    same(current.current().select("person_id", *VALUES, "updated_at"), [(i, *p) for i, p in after.items()])
    same(directory.sender_recall_job(spark, d, root), want)
    assert VersionedTable(spark, root).versions() == current.versions() and len(rows(current.current())) == len(after)
