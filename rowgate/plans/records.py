"""Record-level queries: the scan, each rule, the branches and their encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowgate.functions.messages import person_message
from rowgate.functions.rules import Rule, rules_of, violated
from rowgate.functions.times import timestamp_literal
from rowgate.operators.fields import add_fields
from rowgate.operators.validate import ERRORS_COLUMN, INTAKE_RULES, annotate, validate_fields
from rowgate.plans.common import REPORT_RUN_TIME, checked_records, flat_record, records
from rowgate.sinks.topics import KAFKA_SERVERS_CONF, KafkaTopics


def scan_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line as a person record with a fixed schema, malformed lines kept."""
    return flat_record(records(spark, tables_dir)).select(
        "line_id", "file_id", "line_no", "id", "name", "age", "office", "ts", "addr_city",
        "corrupt_text",
    )


def _rule_hits(spark: SparkSession, tables_dir: str, rule: Rule) -> DataFrame:
    recs = records(spark, tables_dir)
    return recs.filter(violated(recs, rule)).select(
        "line_id", F.lit(rule.field).alias("field"), F.lit(rule.message).alias("error")
    )


def rule_not_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose office is exactly the empty string."""
    return _rule_hits(spark, tables_dir, Rule("office", "notEmpty"))


def rule_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose age is null: absent, JSON null, not an integer, or a corrupt line."""
    return _rule_hits(spark, tables_dir, Rule("age", "notNull"))


# A rule list with repeats: office twice and name in both orders, to show that
# violations keep spec order and a repeated (field, rule) pair counts once.
ERROR_LIST_RULES = rules_of(
    [
        ("office", "notEmpty"), ("office", "notNull"), ("age", "notNull"),
        ("name", "notNull"), ("name", "notEmpty"), ("addr.city", "notEmpty"),
        ("office", "notEmpty"),
    ]
)


def error_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every violation of every record, numbered in spec order."""
    recs = annotate(records(spark, tables_dir), ERROR_LIST_RULES)
    return recs.select("line_id", F.posexplode(ERRORS_COLUMN).alias("pos", "v")).select(
        "line_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("v.field").alias("field"),
        F.col("v.error").alias("error"),
    )


def valid_records(spark: SparkSession, tables_dir: str, rules=INTAKE_RULES) -> DataFrame:
    ok, _ = validate_fields(records(spark, tables_dir), rules)
    return ok


def invalid_records(spark: SparkSession, tables_dir: str, rules=INTAKE_RULES) -> DataFrame:
    _, ko = validate_fields(records(spark, tables_dir), rules)
    return ko


def valid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records passing the intake rules, without any error column."""
    return flat_record(valid_records(spark, tables_dir)).select(
        "line_id", "id", "name", "age", "office", "ts", "addr_city"
    )


def invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records failing an intake rule, once each, with their reasons."""
    return (
        checked_records(spark, tables_dir)
        .filter(F.col("branch") == "ko")
        .select("line_id", "id", "name", "age", "office", "errors")
    )


def validate_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid and invalid record counts per landed file."""
    checked = checked_records(spark, tables_dir)
    return checked.groupBy("file_id").agg(
        F.count(F.when(F.col("branch") == "ok", 1)).alias("ok_rows"),
        F.count(F.when(F.col("branch") == "ko", 1)).alias("ko_rows"),
    )


def add_timestamp(spark: SparkSession, tables_dir: str, run_time=REPORT_RUN_TIME) -> DataFrame:
    """Valid records stamped with the run's processing time in ``dt``."""
    ok = add_fields(valid_records(spark, tables_dir), [{"name": "dt", "function": "current_timestamp"}], run_time)
    return ok.select("line_id", "dt")


def add_fields_list(spark: SparkSession, tables_dir: str, run_time=REPORT_RUN_TIME) -> DataFrame:
    """Three derived fields in order; ``ts`` exists already and is replaced in place."""
    fields = [
        {"name": "dt", "function": "current_timestamp"},
        {"name": "checked_at", "function": "current_timestamp"},
        {"name": "ts", "function": "current_timestamp"},
    ]
    ok = add_fields(valid_records(spark, tables_dir), fields, run_time)
    return ok.select("line_id", "ts", "dt", "checked_at")


def encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid record as one compact JSON message of name, age and office."""
    return valid_records(spark, tables_dir).select("line_id", person_message().alias("value"))


def kafka_records(valid: DataFrame, topic: str = "person") -> DataFrame:
    """The ``topic, value`` rows a Kafka writer publishes for valid person records."""
    return valid.select(F.lit(topic).alias("topic"), person_message().alias("value"))


def sink_kafka_records(spark: SparkSession, tables_dir: str, topics=None) -> DataFrame:
    """The records handed to the message writer for the person topic.

    They are published through ``topics``, or to the broker that the session
    names.  Without either, the records are only returned.
    """
    messages = kafka_records(valid_records(spark, tables_dir))
    servers = spark.conf.get(KAFKA_SERVERS_CONF, None)
    if topics is None and servers:
        topics = KafkaTopics(servers)
    if topics is not None:
        topics.publish(messages)
    return messages


def address_topics(messages: DataFrame, topics) -> DataFrame:
    """Every message once per topic: adds a ``topic`` column in front."""
    topic = F.explode(F.array(*[F.lit(t) for t in topics])).alias("topic")
    return messages.select(topic, *messages.columns)


def topic_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid person message addressed to both person topics."""
    messages = valid_records(spark, tables_dir).select(person_message().alias("value"))
    return address_topics(messages, ["person", "person_audit"])


def first_rows(df: DataFrame, n: int, order_col: str) -> DataFrame:
    """The ``n`` rows with the smallest ``order_col``, ranked 1..n.

    ``orderBy().limit()`` plans as a per-partition top-n merged on one task,
    so only ``n`` rows per partition ever move.
    """
    top = df.orderBy(order_col).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(order_col)).cast("int"))


def preview_branches(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` records of each branch by line id."""
    checked = checked_records(spark, tables_dir).select("line_id", "branch")
    parts = [
        first_rows(checked.filter(F.col("branch") == b), n, "line_id").select(
            F.lit(b).alias("branch"), "rank", "line_id"
        )
        for b in ("ok", "ko")
    ]
    return parts[0].unionByName(parts[1])


def reject_sample_per_reason(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rejected records of each (field, error) violation."""
    recs = records(spark, tables_dir)
    parts = []
    for r in INTAKE_RULES:
        hits = recs.filter(violated(recs, r)).select("line_id")
        parts.append(
            first_rows(hits, n, "line_id").select(
                F.lit(r.field).alias("field"), F.lit(r.message).alias("error"), "rank", "line_id"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def keyed_message_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person messages keyed by the person id, so one person's messages share a partition."""
    ok = valid_records(spark, tables_dir)
    return ok.select(
        "line_id",
        F.lit("person").alias("topic"),
        F.col("id").cast("string").alias("key"),
        person_message().alias("value"),
    )
