"""Reports against brute-force Python versions over the same small tables."""

import collections
import datetime as dt

import pyarrow.parquet as pq
import pytest

from record_model import event_time, intake_errors, office_code, parse_line
from rowgate.plans import people, quality, records, review

SCALES = ["small_dir", "odd_dir"]


def _table(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def _records(tables_dir):
    out = []
    for row in _table(tables_dir, "person_lines"):
        rec = parse_line(row["line"])
        if rec is not None:
            out.append({**row, **rec})
    return out


def _valid(recs):
    return [r for r in recs if intake_errors(r) is None]


def _naive(t):
    if t is None:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


@pytest.fixture(scope="module", params=SCALES)
def tables(request):
    d = request.getfixturevalue(request.param)
    return d, _records(d)


def test_reject_reason_counts(spark, tables):
    d, recs = tables
    got = {(r.field, r.error): (r.violations, r.share) for r in quality.reject_reason_counts(spark, d).collect()}
    empty = sum(r["office"] == "" for r in recs)
    null = sum(r["age"] is None for r in recs)
    assert got[("office", "Error: empty field")][0] == empty
    assert got[("age", "Error: null field")][0] == null
    assert abs(got[("age", "Error: null field")][1] - null / len(recs)) < 1e-12


def test_validate_split(spark, tables):
    d, recs = tables
    want = collections.defaultdict(lambda: [0, 0])
    for r in recs:
        want[r["file_id"]][intake_errors(r) is not None] += 1
    got = {r.file_id: [r.ok_rows, r.ko_rows] for r in records.validate_split(spark, d).collect()}
    assert got == dict(want)


def test_dedupe_records(spark, tables):
    d, recs = tables
    keys = ["id", "name", "age", "office", "ts", "addr_city", "corrupt_text"]
    groups = collections.defaultdict(list)
    for r in recs:
        groups[tuple(r[k] for k in keys)].append(r["line_id"])
    want = {min(v): len(v) for v in groups.values()}
    got = {r.line_id: r.copies for r in quality.dedupe_records(spark, d).collect()}
    assert got == want


def test_duplicate_lines(spark, tables):
    d, _ = tables
    groups = collections.defaultdict(list)
    for row in _table(d, "person_lines"):
        if parse_line(row["line"]) is not None:
            groups[row["line"]].append(row)
    want = {k: (len(v), len({x["file_id"] for x in v}), min(x["line_id"] for x in v))
            for k, v in groups.items() if len(v) > 1}
    got = {r.line: (r.copies, r.files, r.first_line_id) for r in quality.duplicate_line_report(spark, d).collect()}
    assert got == want


def test_latest_record_per_person(spark, tables):
    d, recs = tables
    best = {}
    for r in _valid(recs):
        if r["id"] is None:
            continue
        t = event_time(r["ts"])
        key = (t is not None, t or dt.datetime.min.replace(tzinfo=dt.timezone.utc), r["line_id"])
        if r["id"] not in best or key > best[r["id"]][0]:
            best[r["id"]] = (key, r, t)
    got = {r.id: (r.line_id, r.event_time) for r in people.latest_record_per_person(spark, d).collect()}
    assert got == {k: (v[1]["line_id"], _naive(v[2])) for k, v in best.items()}


def test_person_office_history(spark, tables):
    d, recs = tables
    per = collections.defaultdict(list)
    for r in _valid(recs):
        t = event_time(r["ts"])
        code = office_code(r["office"])
        if r["id"] is None or t is None or not code:
            continue
        per[r["id"]].append((t, r["line_id"], code))
    want = set()
    for pid, rows in per.items():
        rows.sort()
        periods = []
        for t, _, code in rows:
            if not periods or periods[-1][1] != code:
                periods.append((t, code))
        for i, (t, code) in enumerate(periods):
            nxt = periods[i + 1][0] if i + 1 < len(periods) else None
            want.add((pid, i + 1, code, _naive(t), _naive(nxt)))
    got = {tuple(r) for r in people.person_office_history(spark, d).collect()}
    assert got == want


def test_canary_gaps(spark, tables):
    d, recs = tables
    counts = collections.Counter(r["id"] for r in recs if r["id"] is not None)
    canary = min(counts, key=lambda k: (-counts[k], k))
    times = sorted({t for r in recs if r["id"] == canary for t in [event_time(r["ts"])] if t is not None})
    want = {(_naive(a), _naive(b)) for a, b in zip(times, times[1:]) if (b - a).total_seconds() > 3600}
    got = {(r.gap_start, r.gap_end) for r in people.canary_gaps(spark, d).collect()}
    assert got == want


def test_person_duplicate_clusters(spark, tables):
    import unicodedata

    d, recs = tables
    ok = _valid(recs)
    parent = {r["line_id"]: r["line_id"] for r in ok}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first = {}
    for r in ok:
        keys = []
        if r["id"] is not None:
            keys.append(("id", r["id"]))
        if r["name"] is not None and r["age"] is not None:
            nk = " ".join(unicodedata.normalize("NFC", r["name"]).split()).lower()
            if nk:
                keys.append(("who", nk, office_code(r["office"]), r["age"]))
        for k in keys:
            if k in first:
                union(first[k], r["line_id"])
            else:
                first[k] = r["line_id"]
    want = {r["line_id"]: find(r["line_id"]) for r in ok}
    got = {r.line_id: r.cluster_id for r in people.person_duplicate_clusters(spark, d).collect()}
    assert got == want


def test_redelivered_files(spark, tables):
    d, _ = tables
    files = {f["file_id"]: f for f in _table(d, "landing_files")}
    content = collections.defaultdict(list)
    for row in _table(d, "person_lines"):
        content[row["file_id"]].append((row["line_no"], row["line"]))
    seqs = {k: tuple(x for _, x in sorted(v)) for k, v in content.items()}
    want = {}
    for fid, seq in seqs.items():
        earlier = [g for g, s in seqs.items() if s == seq and g != fid
                   and (files[g]["landed_at"], g) < (files[fid]["landed_at"], fid)]
        if earlier:
            orig = min(earlier, key=lambda g: (files[g]["landed_at"], g))
            want[fid] = (orig, len(seq))
    got = {r.file_id: (r.original_file_id, r.lines) for r in review.redelivered_file_detection(spark, d).collect()}
    assert got == want


def test_preview_and_samples(spark, tables):
    d, recs = tables
    ok = sorted(r["line_id"] for r in recs if intake_errors(r) is None)[:20]
    ko = sorted(r["line_id"] for r in recs if intake_errors(r) is not None)[:20]
    got = records.preview_branches(spark, d).collect()
    assert [r.line_id for r in sorted(got, key=lambda r: r.rank) if r.branch == "ok"] == ok
    assert [r.line_id for r in sorted(got, key=lambda r: r.rank) if r.branch == "ko"] == ko
    sample = review.sample_rejects_for_review(spark, d, seed=7).collect()
    again = review.sample_rejects_for_review(spark, d, seed=7).collect()
    assert sorted(sample) == sorted(again)
    errs = {r["line_id"]: intake_errors(r) for r in recs}
    assert all(errs[r.line_id] == r.errors and r.errors for r in sample)
