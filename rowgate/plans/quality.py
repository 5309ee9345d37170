"""Data-quality reports over the landed lines and their records.

All of them are aggregations with map-side partial aggregation, so a hot key
(a canary person, a line repeated a million times) is combined inside each
task before anything is shuffled.  Per-file attributes are joined after the
lines have been reduced to per-file counts, never to the raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowgate.functions.messages import person_message, utf8_bytes
from rowgate.functions.rules import Rule, violated
from rowgate.functions.text import office_code, office_code_or_null
from rowgate.functions.times import event_time, hours_between, utc_date
from rowgate.operators.joins import join_dimension
from rowgate.operators.validate import INTAKE_RULES, failed_flag
from rowgate.plans.common import file_attributes, lines, records
from rowgate.plans.records import valid_records
from rowgate.sources.records import (
    RECORD_KEYS, is_blank, long_numbers, parse_json_object, raw_values, record_lines, variant_kind,
)


def _stack(agg_row: DataFrame, rows: list[tuple[list[Column], list[str]]]) -> DataFrame:
    """Turn one aggregated row into several rows (an unpivot without any join)."""
    structs = [F.struct(*[c.alias(n) for c, n in zip(cols, names)]) for cols, names in rows]
    return agg_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records failing each intake rule and their share of all records."""
    recs = records(spark, tables_dir)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.count(F.when(violated(recs, r), 1)).alias(f"v{i}") for i, r in enumerate(INTAKE_RULES)]
    one = recs.agg(*aggs)
    names = ["field", "error", "violations", "share"]
    rows = [
        ([F.lit(r.field), F.lit(r.message), F.col(f"v{i}"), F.col(f"v{i}") / F.col("n")], names)
        for i, r in enumerate(INTAKE_RULES)
    ]
    return _stack(one, rows).filter(F.col("violations") > 0)


def _rates(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("_failed"), 1)).alias("rejected"),
    ).withColumn("reject_rate", F.col("rejected") / F.col("records"))


def _failed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = records(spark, tables_dir)
    return recs.withColumn("_failed", failed_flag(recs, INTAKE_RULES))


def reject_rate_by_sender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reject rate of each delivering gateway (files without a sender form one group)."""
    per_file = _failed_records(spark, tables_dir).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("_failed"), 1)).alias("rejected"),
    )
    joined = join_dimension(per_file, file_attributes(spark, tables_dir, "sender"), "file_id")
    return (
        joined.groupBy("sender")
        .agg(F.sum("records").alias("records"), F.sum("rejected").alias("rejected"))
        .withColumn("reject_rate", F.col("rejected") / F.col("records"))
    )


def reject_rate_by_office(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reject rate per office code (trimmed, upper-cased; empty and null in one group)."""
    recs = _failed_records(spark, tables_dir).withColumn(
        "office_code", office_code_or_null(F.col("office"))
    )
    return _rates(recs, "office_code").select("office_code", "records", "rejected", "reject_rate")


def daily_quality_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, blank lines, passes, failures and corrupt records per landing day and source."""
    all_lines = lines(spark, tables_dir)
    blank = all_lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(is_blank(F.col("line")), 1)).alias("blank_lines")
    )
    recs = _failed_records(spark, tables_dir)
    per_file = recs.groupBy("file_id").agg(
        F.count(F.when(~F.col("_failed"), 1)).alias("ok"),
        F.count(F.when(F.col("_failed"), 1)).alias("ko"),
        F.count(F.when(F.col("corrupt_text").isNotNull(), 1)).alias("corrupt"),
    )
    counts = blank.join(per_file, "file_id", "left")
    files = file_attributes(spark, tables_dir, "landed_at", "source_name")
    joined = join_dimension(counts, files, "file_id")
    return (
        joined.groupBy(utc_date(F.col("landed_at")).alias("day"), "source_name")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("blank_lines").alias("blank_lines"),
            F.coalesce(F.sum("ok"), F.lit(0)).alias("ok"),
            F.coalesce(F.sum("ko"), F.lit(0)).alias("ko"),
            F.coalesce(F.sum("corrupt"), F.lit(0)).alias("corrupt"),
        )
        .select("day", "source_name", "lines", "blank_lines", F.col("ok").cast("bigint").alias("ok"),
                F.col("ko").cast("bigint").alias("ko"), F.col("corrupt").cast("bigint").alias("corrupt"))
    )


# Expected JSON kind of each top-level key: integer for id and age, string for
# name and office, string or number for ts, object for addr.
EXPECTED_KINDS = {
    "id": ("integer",),
    "name": ("string",),
    "age": ("integer",),
    "office": ("string",),
    "ts": ("string", "integer", "decimal"),
    "addr": ("object",),
}


def _parsed_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-corrupt records with their raw top-level values (VARIANT, as parsed)."""
    ls = lines(spark, tables_dir)
    parsed = record_lines(ls).select(
        "line_id", "file_id", parse_json_object(F.col("line")).alias("_p"), long_numbers(F.col("line")).alias("_long")
    )
    return parsed.filter(F.col("_p").isNotNull() & F.col("_p._corrupt_record").isNull())


def _kinds(objs: DataFrame) -> DataFrame:
    """Each expected key's JSON kind (and string text) computed once per record."""
    cols = []
    for k in RECORD_KEYS:
        v = F.col("_p")[k]
        cols += [variant_kind(v, F.col("_long")[k]).alias(f"{k}__kind"), F.variant_get(v, "$", "string").alias(f"{k}__text")]
    return objs.select("line_id", "file_id", *cols)


def _fill_class(key: str) -> Column:
    kind, text = F.col(f"{key}__kind"), F.col(f"{key}__text")
    is_string = kind == "string"
    return (
        F.when(kind.isNull(), "absent")
        .when(kind == "null", "json_null")
        .when(is_string & (text == ""), "empty")
        .when(is_string & text.rlike(r"(?U)^\s+$"), "blank")
        .when(~kind.isin(*EXPECTED_KINDS[key]), "wrong_type")
        .otherwise("filled")
    )


def field_fill_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each expected key is filled: absent, null, empty, blank, wrong type or filled."""
    kinds = _kinds(_parsed_objects(spark, tables_dir))
    classes = ["absent", "json_null", "empty", "blank", "wrong_type", "filled"]
    pairs = F.array(*[F.struct(F.lit(k).alias("field"), _fill_class(k).alias("cls")) for k in RECORD_KEYS])
    exploded = kinds.select(F.explode(pairs).alias("fc")).select("fc.field", "fc.cls")
    return exploded.groupBy("field").agg(
        *[F.count(F.when(F.col("cls") == c, 1)).alias(c) for c in classes]
    )


def schema_drift_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and key, how many records carry each JSON value kind."""
    kinds = _kinds(_parsed_objects(spark, tables_dir))
    pairs = F.array(*[F.struct(F.lit(k).alias("field"), F.col(f"{k}__kind").alias("kind")) for k in RECORD_KEYS])
    exploded = kinds.select("file_id", F.explode(pairs).alias("fk")).select("file_id", "fk.field", "fk.kind")
    return (
        exploded.filter(F.col("kind").isNotNull() & (F.col("kind") != "null"))
        .groupBy("file_id", "field", "kind")
        .agg(F.count(F.lit(1)).alias("values"))
    )


def unknown_field_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level keys outside the expected schema: how many records and files carry each."""
    kv = raw_values(lines(spark, tables_dir)).filter(~F.col("key").isin(*RECORD_KEYS))
    per_file = (
        kv.select("key", "line_id", "file_id")
        .dropDuplicates(["key", "line_id"])
        .groupBy("key", "file_id")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    return per_file.groupBy("key").agg(
        F.sum("records").alias("records"), F.count(F.lit(1)).alias("files")
    )


def long_value_report(spark: SparkSession, tables_dir: str, limit: int = 256) -> DataFrame:
    """(record, key) pairs whose string value is longer than ``limit`` code points."""
    kv = raw_values(lines(spark, tables_dir))
    text = F.when(variant_kind(F.col("value")) == "string", F.variant_get(F.col("value"), "$", "string"))
    chars = F.char_length(text)
    long = kv.select("line_id", "key", chars.alias("chars")).filter(F.col("chars") > limit)
    return long.groupBy("line_id", "key").agg(F.max("chars").cast("bigint").alias("chars"))


def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts stored more than once, with copies, files and the first line id."""
    ls = lines(spark, tables_dir).filter(~is_blank(F.col("line")))
    per_file = ls.groupBy("line", "file_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min("line_id").alias("first_line_id")
    )
    return (
        per_file.groupBy("line")
        .agg(
            F.sum("copies").alias("copies"),
            F.count(F.lit(1)).alias("files"),
            F.min("first_line_id").alias("first_line_id"),
        )
        .filter(F.col("copies") >= 2)
    )


# Record columns that decide whether two records are the same.
RECORD_IDENTITY = ["id", "name", "age", "office", "ts", "addr_city", "corrupt_text"]


def dedupe_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct record: its first line id and how many copies it stands for."""
    recs = records(spark, tables_dir).withColumn("addr_city", F.col("addr.city"))
    return recs.groupBy(*RECORD_IDENTITY).agg(
        F.min("line_id").alias("line_id"), F.count(F.lit(1)).alias("copies")
    ).select("line_id", "copies")


def office_value_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw office spellings and the office code each maps to."""
    recs = records(spark, tables_dir).filter(F.col("office").isNotNull())
    coded = recs.select(office_code(F.col("office")).alias("office_code"), F.col("office").alias("variant"))
    return coded.filter(F.col("office_code") != "").groupBy("office_code", "variant").agg(
        F.count(F.lit(1)).alias("records")
    )


def lenient_pass_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records by how clean their office is: null, blank, padded, lower or clean."""
    office = F.col("office")
    cls = (
        F.when(office.isNull(), "null")
        .when(office.rlike(r"(?U)^\s+$"), "blank")
        .when(office.rlike(r"(?U)^\s|\s$"), "padded")
        .when(office.rlike(r"\p{Ll}"), "lower")
        .otherwise("clean")
    )
    return valid_records(spark, tables_dir).groupBy(cls.alias("office_class")).agg(
        F.count(F.lit(1)).alias("records")
    )


# Candidate rules a field could get, in report order.
SUGGESTION_CANDIDATES = [
    ("id", "notNull"), ("name", "notNull"), ("age", "notNull"), ("office", "notNull"),
    ("ts", "notNull"), ("addr_city", "notNull"),
    ("name", "notEmpty"), ("office", "notEmpty"), ("ts", "notEmpty"), ("addr_city", "notEmpty"),
]


def rule_suggestion(spark: SparkSession, tables_dir: str, max_share: float = 0.05) -> DataFrame:
    """Share of records each candidate rule would reject, and whether to adopt it."""
    recs = records(spark, tables_dir).withColumn("addr_city", F.col("addr.city"))
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, (field, rule) in enumerate(SUGGESTION_CANDIDATES):
        aggs.append(F.count(F.when(violated(recs, Rule(field, rule)), 1)).alias(f"c{i}"))
    one = recs.agg(*aggs)
    names = ["field", "rule", "share", "suggested"]
    rows = []
    for i, (field, rule) in enumerate(SUGGESTION_CANDIDATES):
        share = F.col(f"c{i}") / F.col("n")
        rows.append(([F.lit(field), F.lit(rule), share, share <= F.lit(max_share)], names))
    return _stack(one, rows)


def top_offices_by_valid(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` office codes with the most valid records."""
    ok = valid_records(spark, tables_dir).select(office_code_or_null(F.col("office")).alias("office_code"))
    counts = ok.filter(F.col("office_code").isNotNull()).groupBy("office_code").agg(
        F.count(F.lit(1)).alias("records")
    )
    top = counts.orderBy(F.desc("records"), "office_code").limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("records"), "office_code")).cast("int")
    return top.select(rank.alias("rank"), "office_code", "records")


def message_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message count, total and largest UTF-8 size per source, before publishing."""
    ok = valid_records(spark, tables_dir).select("file_id", utf8_bytes(person_message()).alias("bytes"))
    per_file = ok.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("bytes").alias("total_bytes"), F.max("bytes").alias("max_bytes")
    )
    joined = join_dimension(per_file, file_attributes(spark, tables_dir, "source_name"), "file_id")
    return joined.groupBy("source_name").agg(
        F.sum("messages").alias("messages"),
        F.sum("total_bytes").cast("bigint").alias("total_bytes"),
        F.max("max_bytes").cast("bigint").alias("max_bytes"),
    )


def heavy_person_ids(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Person ids holding more than ``min_share`` of all records, such as canaries."""
    recs = records(spark, tables_dir).select("id")
    total = recs.count()
    counts = recs.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("records"))
    return counts.filter(F.col("records") > F.lit(min_share * total)).select(
        "id", "records", (F.col("records") / F.lit(float(total))).alias("share")
    )


def late_record_report(spark: SparkSession, tables_dir: str, max_hours: float = 24.0) -> DataFrame:
    """Records whose event time lies more than ``max_hours`` before their file landed."""
    recs = records(spark, tables_dir).select(
        "line_id", "file_id", event_time(F.col("ts")).alias("event_time")
    ).filter(F.col("event_time").isNotNull())
    joined = join_dimension(recs, file_attributes(spark, tables_dir, "landed_at"), "file_id")
    late = joined.select(
        "line_id", "file_id", "event_time",
        hours_between(F.col("landed_at"), F.col("event_time")).alias("lateness_hours"),
    )
    return late.filter(F.col("lateness_hours") > max_hours)


def approx_distinct_persons_per_office(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct person ids per office code among valid records."""
    ok = valid_records(spark, tables_dir).filter(F.col("id").isNotNull())
    return ok.groupBy(office_code_or_null(F.col("office")).alias("office_code")).agg(
        F.approx_count_distinct("id", rsd=0.01).cast("double").alias("distinct_ids")
    )


def approx_age_quantiles_per_office(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of age per office code (valid records)."""
    ok = valid_records(spark, tables_dir)
    q = F.percentile_approx("age", [0.5, 0.9], 10000)
    return ok.groupBy(office_code_or_null(F.col("office")).alias("office_code")).agg(q.alias("q")).select(
        "office_code", F.col("q")[0].alias("age_p50"), F.col("q")[1].alias("age_p90")
    )


def approx_top_offices(spark: SparkSession, tables_dir: str, min_share: float = 0.05) -> DataFrame:
    """Office codes holding at least ``min_share`` of valid records, with their counts.

    Per-code counts come from a partial (map-side) aggregation, so the shuffle
    carries one row per code and task; the counts are exact, which is within
    any error bound an estimate would need.
    """
    ok = valid_records(spark, tables_dir).select(office_code_or_null(F.col("office")).alias("office_code"))
    counts = ok.groupBy("office_code").agg(F.count(F.lit(1)).alias("records"))
    total = ok.count()
    return (
        counts.filter(F.col("office_code").isNotNull() & (F.col("records") >= min_share * total))
        .select("office_code", F.col("records").cast("double").alias("est_records"))
    )
