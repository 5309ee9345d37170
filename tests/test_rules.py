"""Rule semantics on small frames built by the tests, including odd values."""

import pytest
from pyspark.sql import functions as F

from rowgate.functions.rules import SpecError, compile_rules, error_list_text
from rowgate.operators.validate import ERRORS_COLUMN, INTAKE_RULES, validate_fields, with_verdict

SCHEMA = "id BIGINT, age BIGINT, office STRING, addr STRUCT<city: STRING>"
ROWS = [
    (1, 30, None, None),            # null office passes notEmpty
    (2, 30, " ", ("X",)),           # blank office passes
    (3, 0, "A", ("",)),             # age 0 passes; empty city
    (4, None, "", None),            # both rules fail
    (5, 5, "B", ("Y",)),            # clean
    (6, None, "", None),            # identical invalid rows are both kept
    (6, None, "", None),
]


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _errors(df, rules):
    ok, ko = validate_fields(df, rules)
    got = ko.select("id", error_list_text(F.col(ERRORS_COLUMN)).alias("e")).collect()
    return sorted(r.id for r in ok.collect()), sorted((r.id, r.e) for r in got)


def test_default_rules(frame):
    ok, ko = _errors(frame, INTAKE_RULES)
    assert ok == [1, 2, 3, 5]
    assert ko == [(4, "office: Error: empty field; age: Error: null field")] + [
        (6, "office: Error: empty field; age: Error: null field")] * 2


def test_order_follows_entries(frame):
    rules = compile_rules([{"field": "age", "validations": ["notNull"]},
                           {"field": "office", "validations": ["notEmpty"]}])
    _, ko = _errors(frame.filter("id = 4"), rules)
    assert ko == [(4, "age: Error: null field; office: Error: empty field")]


def test_repeated_pairs_count_once(frame):
    rules = compile_rules([{"field": "office", "validations": ["notEmpty", "notEmpty"]},
                           {"field": "office", "validations": ["notEmpty"]}])
    _, ko = _errors(frame.filter("id = 4"), rules)
    assert ko == [(4, "office: Error: empty field")]


def test_not_null_catches_null_office(frame):
    rules = compile_rules([{"field": "office", "validations": ["notEmpty", "notNull"]}])
    _, ko = _errors(frame.filter("id = 1"), rules)
    assert ko == [(1, "office: Error: null field")]


def test_no_rules_everything_valid(frame):
    ok, ko = validate_fields(frame, [])
    assert ok.count() == frame.count() and ko.count() == 0
    assert ko.schema[ERRORS_COLUMN].dataType.simpleString() == "array<struct<field:string,error:string>>"


def test_dotted_fields(frame):
    rules = compile_rules([{"field": "addr.city", "validations": ["notEmpty"]}])
    _, ko = _errors(frame, rules)
    assert ko == [(3, "addr.city: Error: empty field")]
    rules = compile_rules([{"field": "addr.city", "validations": ["notNull"]}])
    _, ko = _errors(frame, rules)
    assert [k for k, _ in ko] == [1, 4, 6, 6]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_not_empty_on_number_passes(spark, frame, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rules = compile_rules([{"field": "age", "validations": ["notEmpty"]}])
        ok, ko = _errors(frame, rules)
        assert ko == [] and len(ok) == len(ROWS)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_unknown_rule_raises():
    with pytest.raises(SpecError):
        compile_rules([{"field": "office", "validations": ["notBlank"]}])


def test_verdict_never_drops_rows(frame):
    v = with_verdict(frame, INTAKE_RULES)
    assert v.filter(F.col("branch").isNull()).count() == 0
    assert v.count() == frame.count()


def test_valid_branch_drops_inherited_error_column(spark):
    df = spark.createDataFrame([(1, "A", 3)], "id BIGINT, office STRING, age BIGINT").withColumn(
        ERRORS_COLUMN, F.array().cast("array<struct<field:string,error:string>>"))
    ok, _ = validate_fields(df, INTAKE_RULES)
    assert ERRORS_COLUMN not in ok.columns
