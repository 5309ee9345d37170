"""Quality, person and spec reports against brute-force versions over the same tables."""

import collections
import datetime as dt
import json
import statistics

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from conftest import data_dir
from record_model import Written, event_time, first_value, is_blank, office_code
from rowgate.plans import classifier, intake, people, quality, records as record_queries, review, specs
from tables import PARTNER_PATH, PERSON_PATH, landed_records, message, records, same, table

KEYS = ("id", "name", "age", "office", "ts", "addr")


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def d(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def recs(d):
    return records(d)


@pytest.fixture(scope="module")
def landed(d):
    return landed_records(d)


@pytest.fixture(scope="module")
def ok(recs):
    return [r for r in recs if r["errors"] is None]


def code(rec):
    return office_code(rec["office"]) or None


def grouped(items, key):
    groups = collections.defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def rate(group):
    failed = sum(r["errors"] is not None for r in group)
    return len(group), failed, failed / len(group)


def day(rec):
    return rec["landed_at"].date()


def objects(recs):
    """Records that are objects, each with its raw top-level values."""
    return [(r, first_value(r["line"])[1]) for r in recs if r["corrupt_text"] is None]


def kind(value):
    kinds = {bool: "boolean", int: "integer", Written: "decimal", str: "string", dict: "object", list: "array"}
    return kinds.get(type(value))


def test_violations_keep_their_order(spark, d, recs):
    empty, null = "Error: empty field", "Error: null field"
    want = []
    for r in recs:
        broken = [(f, e) for f, value, e in (("office", "", empty), ("office", None, null), ("age", None, null), ("name", None, null),
                                             ("name", "", empty), ("addr_city", "", empty)) if r[f] == value]
        want += [(r["line_id"], i, f.replace("_", "."), e) for i, (f, e) in enumerate(broken, 1)]
    same(record_queries.error_list(spark, d), want)
    same(record_queries.rule_not_empty(spark, d).select("line_id"), [(r["line_id"],) for r in recs if r["office"] == ""])
    same(record_queries.rule_not_null(spark, d).select("line_id"), [(r["line_id"],) for r in recs if r["age"] is None])


def test_reject_rates(spark, d, recs, landed):
    same(quality.reject_rate_by_sender(spark, d), [(k, *rate(g)) for k, g in grouped(landed, lambda r: r["sender"]).items()])
    same(quality.reject_rate_by_office(spark, d), [(k, *rate(g)) for k, g in grouped(recs, code).items()])


def test_daily_trend(spark, d, landed):
    files = {f["file_id"]: f for f in table(d, "landing_files")}
    found = [{**files[r["file_id"]], **r} for r in table(d, "person_lines") if r["file_id"] in files]
    key = lambda r: (day(r), r["source_name"])
    per_day = grouped(landed, key)
    want = []
    for k, group in grouped(found, key).items():
        failed = [r for r in per_day[k] if r["errors"]]
        blank = sum(is_blank(r["line"]) for r in group)
        want.append((*k, len(group), blank, len(per_day[k]) - len(failed), len(failed),
                     sum(r["corrupt_text"] is not None for r in failed)))
    same(quality.daily_quality_trend(spark, d), want)


def test_value_kinds_by_file(spark, d, recs):
    counts = collections.Counter((r["file_id"], k, kind(o.get(k))) for r, o in objects(recs) for k in KEYS)
    same(quality.schema_drift_by_file(spark, d), [(*k, n) for k, n in counts.items() if k[2]])


def test_fill_profile(spark, d, recs):
    expected = {"id": ("integer",), "age": ("integer",), "name": ("string",), "office": ("string",),
                "ts": ("string", "integer", "decimal"), "addr": ("object",)}

    def fill(obj, key):
        value = obj.get(key, KeyError)
        if value is KeyError:
            return "absent"
        if value is None:
            return "json_null"
        if isinstance(value, str) and not value.strip():
            return "blank" if value else "empty"
        return "filled" if kind(value) in expected[key] else "wrong_type"

    counts = collections.Counter((k, fill(o, k)) for _, o in objects(recs) for k in KEYS)
    classes = ("absent", "json_null", "empty", "blank", "wrong_type", "filled")
    same(quality.field_fill_profile(spark, d), [(k, *(counts[k, c] for c in classes)) for k in KEYS])


def test_unknown_fields_and_long_values(spark, d, recs):
    unknown = grouped([(r, k) for r, o in objects(recs) for k in o if k not in KEYS], lambda pair: pair[1])
    want = [(k, len(g), len({r["file_id"] for r, _ in g})) for k, g in unknown.items()]
    same(quality.unknown_field_report(spark, d), want)
    want = [(r["line_id"], k, len(v)) for r, o in objects(recs) for k, v in o.items() if isinstance(v, str) and len(v) > 256]
    same(quality.long_value_report(spark, d), want)


def test_late_records(spark, d, landed):
    want = {}
    for r in landed:
        at = event_time(r["ts"])
        if at is not None:
            hours = (r["landed_at"].replace(tzinfo=at.tzinfo) - at) / dt.timedelta(hours=1)
            if hours > 24:
                want[r["line_id"], r["file_id"], at.replace(tzinfo=None)] = hours
    got = {tuple(r)[:3]: r.lateness_hours for r in quality.late_record_report(spark, d).collect()}
    assert got == pytest.approx(want)


def test_heavy_ids(spark, d, recs):
    counts = collections.Counter(r["id"] for r in recs if r["id"] is not None)
    same(quality.heavy_person_ids(spark, d), [(k, n, n / len(recs)) for k, n in counts.items() if n > len(recs) / 100])


def test_office_spellings(spark, d, recs, ok):
    counts = collections.Counter((code(r), r["office"]) for r in recs if code(r))
    same(quality.office_value_variants(spark, d), [(*k, n) for k, n in counts.items()])
    top = sorted(((-n, k) for k, n in collections.Counter(map(code, ok)).items() if k))[:10]
    same(quality.top_offices_by_valid(spark, d), [(i, k, -n) for i, (n, k) in enumerate(top, 1)])

    def tidiness(office):
        if office is None:
            return "null"
        if not office.strip():
            return "blank"
        if office != office.strip():
            return "padded"
        return "lower" if any(c.islower() for c in office) else "clean"

    same(quality.lenient_pass_report(spark, d), collections.Counter(tidiness(r["office"]) for r in ok).items())


def test_message_sizes(spark, d, landed):
    sizes = grouped([r for r in landed if r["errors"] is None], lambda r: r["source_name"])
    sizes = {k: [len(message(r).encode()) for r in g] for k, g in sizes.items()}
    same(quality.message_size_stats(spark, d), [(k, len(g), sum(g), max(g)) for k, g in sizes.items()])


def test_suggested_rules(spark, d, recs):
    want = []
    for field, rule, broken in [(f, "notNull", None) for f in ("id", "name", "age", "office", "ts", "addr_city")] + [
            (f, "notEmpty", "") for f in ("name", "office", "ts", "addr_city")]:
        share = sum(r[field] == broken for r in recs) / len(recs)
        want.append((field, rule, share, share <= 0.05))
    same(quality.rule_suggestion(spark, d), want)


def test_persons_against_the_directory(spark, d, ok):
    known = {p["person_id"]: code(p) for p in table(d, "person_directory")}
    per_id = grouped([r for r in ok if r["id"] is not None], lambda r: r["id"])
    new = [(k, len(g), min(r["line_id"] for r in g)) for k, g in per_id.items() if k not in known]
    same(people.new_person_ids(spark, d), new)
    moved = [(k, len(g), sum(code(r) != known[k] for r in g)) for k, g in per_id.items() if k in known]
    same(people.directory_office_mismatch(spark, d), [m for m in moved if m[2]])


def test_estimates_per_office(spark, d, ok):
    groups = grouped(ok, code)
    distinct = {k: len({r["id"] for r in g} - {None}) for k, g in groups.items()}
    got = dict(map(tuple, quality.approx_distinct_persons_per_office(spark, d).collect()))
    assert got == pytest.approx({k: n for k, n in distinct.items() if n}, rel=0.05)

    quantiles = quality.approx_age_quantiles_per_office(spark, d).collect()
    assert {r.office_code for r in quantiles} == set(groups) and len(quantiles) == len(groups)
    for r in quantiles:
        ages = sorted(x["age"] for x in groups[r.office_code])
        for share, age in ((0.5, r.age_p50), (0.9, r.age_p90)):
            first, last = ages.index(age) + 1, len(ages) - ages[::-1].index(age)
            assert first - 1 <= share * len(ages) + 0.01 * len(ages) and last >= share * len(ages) - 0.01 * len(ages)

    same(quality.approx_top_offices(spark, d), [(k, float(len(g))) for k, g in groups.items() if k and len(g) >= 0.05 * len(ok)])


def test_quarantine_and_archive(spark, d, landed, tmp_path):
    corrupt = [(r["line_id"], r["file_id"], r["path"], r["line_no"], r["line"]) for r in landed if r["corrupt_text"] is not None]
    same(intake.corrupt_line_quarantine(spark, d, str(tmp_path / "lines")), corrupt)
    rejected = [day(r) for r in landed if r["errors"] and PERSON_PATH.fullmatch(r["path"])]
    for _ in range(2):  # a second run replaces the days that it writes
        same(intake.partitioned_reject_archive(spark, d, str(tmp_path / "days")), collections.Counter(rejected).items())


def test_partner_intake_reports_what_it_writes(spark, d, landed, tmp_path):
    want = []
    for r in landed:
        if PARTNER_PATH.fullmatch(r["path"]):
            office = {None: ["office: Error: null field"], "": ["office: Error: empty field"]}.get(r["office"], [])
            errors = office + ["age: Error: null field"] * (r["age"] is None)
            want.append((r["line_id"], r["file_id"], "ko" if errors else "ok", "; ".join(errors) or None))
    same(intake.partner_intake_job(spark, d, str(tmp_path)), want)
    clean = spark.read.parquet(f"{tmp_path}/data/output/clean/partner/clean")
    assert sorted(r.line_id for r in clean.collect()) == sorted(w[0] for w in want if w[2] == "ok")
    assert clean.select("dt").distinct().count() == 1
    rejects = spark.read.json(f"{tmp_path}/data/output/discards/partner/raw-ko")
    assert sorted(r.line_id for r in rejects.collect()) == sorted(w[0] for w in want if w[2] == "ko")


def test_spec_reports(spark, d):
    def items(spec):
        for flow in json.loads(spec)["dataflows"]:
            for step in flow["transformations"]:
                for entry in step.get("params", {}).get("validations", []):
                    yield from (("rule", f"{entry['field']}:{rule}") for rule in entry["validations"])
            for sink in flow["sinks"]:
                yield from (("topic", t) for t in sink.get("topics", []))
                yield from (("path", p) for p in sink.get("paths", []))

    want, globs = set(), set()
    for name, versions in grouped(table(d, "dataflow_specs"), lambda s: s["flow_name"]).items():
        versions = sorted({v["version"]: v["spec"] for v in versions}.items())
        for (_, old), (version, new) in zip(versions, versions[1:]):
            old, new = set(items(old)), set(items(new))
            want |= {(name, version, "added", *i) for i in new - old} | {(name, version, "removed", *i) for i in old - new}
        globs |= {s["path"] for flow in json.loads(versions[-1][1])["dataflows"] for s in flow["sources"]}
    same(specs.spec_version_diff(spark, d), want)

    def claimed(path):
        parts = path.split("/")
        return any(len(parts) == len(g.split("/")) and all(
            p == q or ("*" in q and p.startswith(q.split("*")[0]) and p.endswith(q.split("*")[1]))
            for p, q in zip(parts, g.split("/"))) for g in globs)

    same(specs.unclaimed_files(spark, d), [(f["file_id"], f["path"]) for f in table(d, "landing_files") if not claimed(f["path"])])


def test_a_day_far_above_its_baseline_is_flagged(spark, tmp_path):
    # Made up for the test: gateway a fails more on its last day, b always fails alike, c has too few days before its bad one.
    failing = {"a": [1, 2, 1, 2, 1, 2, 1, 2, 9], "b": [2] * 9, "c": [1, 2, 1, 9]}
    start, files, lines = dt.datetime(2026, 10, 1, 12), [], []
    for sender, days in failing.items():
        for i, failed in enumerate(days):
            files.append((len(files), f"/data/input/events/person/d/{len(files)}.jsonl", start + dt.timedelta(days=i), sender))
            lines += [(len(lines) + n, files[-1][0], n, '{"age": null}' if n < failed else '{"age": 4}') for n in range(10)]
    spark.createDataFrame(files, "file_id LONG, path STRING, landed_at TIMESTAMP, sender STRING").write.parquet(f"{tmp_path}/landing_files.parquet")
    spark.createDataFrame(lines, "line_id LONG, file_id LONG, line_no INT, line STRING").write.parquet(f"{tmp_path}/person_lines.parquet")
    [flagged] = review.reject_rate_anomaly(spark, str(tmp_path)).collect()
    before = [n / 10 for n in failing["a"][:-1]]
    assert (flagged.sender, flagged.day, flagged.reject_rate) == ("a", dt.date(2026, 10, 9), 0.9)
    assert (flagged.baseline_mean, flagged.baseline_std) == pytest.approx((statistics.mean(before), statistics.pstdev(before)))


def test_junk_scores(spark, small_dir, tmp_path):
    scores = dict(map(tuple, classifier.junk_line_classifier(spark, small_dir, str(tmp_path / "model")).collect()))
    assert scores.keys() == {r["line_id"] for r in records(small_dir)} and all(0 <= p <= 1 for p in scores.values())
    features = classifier.line_features(spark.read.parquet(f"{small_dir}/person_lines.parquet"))
    stored = classifier.PipelineModel.load(str(tmp_path / "model"))
    assert dict(map(tuple, classifier.score_lines(stored, features).collect())) == pytest.approx(scores)


def test_junk_scores_in_a_session_that_has_observed_rows(spark, small_dir):
    rows = Observation()
    spark.range(3).observe(rows, F.count(F.lit(1)).alias("n")).collect()
    assert rows.get == {"n": 3}
    cached = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert classifier.junk_line_classifier(spark, small_dir).filter("p_junk BETWEEN 0 AND 1").count() == len(records(small_dir))
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached  # no line's features stay in memory


def test_junk_model_tells_unseen_lines_apart(spark):
    folder = data_dir("sf0.01")
    features = classifier.line_features(spark.read.parquet(f"{folder}/person_lines.parquet"))
    labels = classifier.majority_labels(spark.read.parquet(f"{folder}/review_labels.parquet"))
    assert classifier.cross_validated_auc(features, labels) >= 0.8
