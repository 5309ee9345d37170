"""The record scan and the intake rules against a plain-Python model."""

import pyarrow.parquet as pq
import pytest

from record_model import intake_errors, parse_line
from rowgate.plans import quality
from rowgate.plans import records as rq
from rowgate.sources.records import parse_records

FIELDS = ["id", "name", "age", "office", "ts", "addr_city", "corrupt_text"]


def _model(tables_dir):
    t = pq.read_table(f"{tables_dir}/person_lines.parquet").to_pylist()
    out = {}
    for row in t:
        rec = parse_line(row["line"])
        if rec is not None:
            out[row["line_id"]] = rec
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_scan_matches_model(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    expected = _model(tables_dir)
    got = {r["line_id"]: r.asDict() for r in rq.scan_jsonl(spark, tables_dir).collect()}
    assert set(got) == set(expected)
    bad = [(k, {f: (got[k][f], expected[k][f]) for f in FIELDS if got[k][f] != expected[k][f]})
           for k in expected if any(got[k][f] != expected[k][f] for f in FIELDS)]
    assert not bad[:5]


def test_filtered_records_parse_each_line_once(spark):
    lines = spark.createDataFrame([(1, '{"age": 3, "office": "BOS"}'), (2, '{"age": null}'), (3, "{"), (4, " ")], "line_id long, line string")
    kept = parse_records(lines).filter("age > 0 AND office <> ''").select("line_id", "age", "office")
    assert [tuple(r) for r in kept.collect()] == [(1, 3, "BOS")]
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_branches_partition_records(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    expected = _model(tables_dir)
    ok = {r.line_id for r in rq.valid_rows(spark, tables_dir).select("line_id").collect()}
    ko = {r.line_id: r.errors for r in rq.invalid_rows(spark, tables_dir).collect()}
    assert not ok & set(ko)
    assert ok | set(ko) == set(expected)
    for k, rec in expected.items():
        assert ko.get(k) == intake_errors(rec)


def test_odd_lines(spark):
    # Made-up lines covering the malformed forms the scan must accept or flag.
    lines = [
        '{"id": 1, "age": "41", "office": "", "name": "Zoë"}',
        '{"office": "TEO"} {"office": "MIR"}',
        '{"name":"x","age":3,}',
        "null",
        "[1, 2, 3]",
        "﻿{\"age\": 5, \"office\": \" \"}",
        '{"age": 41.0, "Age": 3, "id": 99999999999999999999}',
        "   ",
        "\r",
        '{"addr": {"city": 5}, "ts": 1790874816955}',
        '{"addr": null, "age": null}',
        '{"addr": {"city": "Oslo", "city": "Rome"}, "age": 1, "age": 2}',
        '{"ts": 12345.50, "x": {"ts": 7.0}}',
        '{"x": {"ts": 1000.0}, "ts" : 1e3}',
        '{"ts": -0.10, "note": "\\"ts\\": 5.5"}',
        '{"ts": 99999999999999999999, "id": -9223372036854775808}',
        '{"ts": 1' + "0" * 50 + "}",
    ]
    df = spark.createDataFrame([(i, 1, i, l) for i, l in enumerate(lines)],
                               "line_id long, file_id long, line_no int, line string")
    from rowgate.sources.records import parse_records
    from rowgate.plans.common import flat_record

    got = {r.line_id: r.asDict() for r in flat_record(parse_records(df)).collect()}
    for i, line in enumerate(lines):
        rec = parse_line(line)
        if rec is None:
            assert i not in got
        else:
            assert {f: got[i][f] for f in FIELDS} == rec, line


def test_value_kinds_of_long_numbers(spark, tmp_path):
    # Made-up ages in every form that a JSON number can take.
    ages = ["5", "-0", "5.0", "5e1", "99999999999999999999", "-1" + "0" * 60, "99999999999999999999.0", "1e40",
            '"99999999999999999999"']
    lines = [(i, i, 1, f'{{"age": {age}}}') for i, age in enumerate(ages)]
    spark.createDataFrame(lines, "line_id long, file_id long, line_no int, line string").write.parquet(
        f"{tmp_path}/person_lines.parquet")
    kinds = {r.file_id: r.kind for r in quality.schema_drift_by_file(spark, str(tmp_path)).collect()}
    wanted = ["integer", "integer", "decimal", "decimal", "integer", "integer", "decimal", "decimal", "string"]
    assert [kinds[i] for i in range(len(ages))] == wanted
    age = quality.field_fill_profile(spark, str(tmp_path)).filter("field = 'age'").first()
    assert (age.filled, age.wrong_type) == (4, 5)
