"""Person-level views of the intake: latest records, histories, directory checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.functions.text import name_key, office_code, office_code_or_null, strip_space
from rowgate.functions.times import event_time, minutes_between
from rowgate.operators.components import connected_components
from rowgate.operators.sequence import materialize, with_neighbours
from rowgate.plans.common import records
from rowgate.plans.records import valid_records
from rowgate.session import read_table, run_folder


def _valid_with_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_records(spark, tables_dir).filter(F.col("id").isNotNull()).withColumn(
        "event_time", event_time(F.col("ts"))
    )


def latest_record_per_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's valid record with the latest event time (ties: greater line id).

    A grouped ``max`` of an ordered struct: partial aggregation keeps one
    candidate per task and person, so a canary person costs no more than others.
    """
    ok = _valid_with_time(spark, tables_dir)
    best = F.max(F.struct("event_time", "line_id", "name", "age", "office")).alias("r")
    return ok.groupBy("id").agg(best).select(
        "id", "r.line_id", "r.name", "r.age", "r.office", "r.event_time"
    )


def person_office_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's office assignments as consecutive periods in event time."""
    ok = _valid_with_time(spark, tables_dir).filter(F.col("event_time").isNotNull())
    coded = ok.select("id", "event_time", "line_id", office_code(F.col("office")).alias("office_code")).filter(
        F.col("office_code").isNotNull() & (F.col("office_code") != "")
    )
    order = ["event_time", "line_id"]
    marked = with_neighbours(coded, ["id"], order, ["office_code"])
    starts = marked.filter(
        F.col("prev_office_code").isNull() | (F.col("prev_office_code") != F.col("office_code"))
    ).select("id", "event_time", "line_id", "office_code")
    periods = with_neighbours(starts, ["id"], order, ["event_time"], position="seq")
    return periods.select(
        "id", "seq", "office_code", F.col("event_time").alias("valid_from"),
        F.col("next_event_time").alias("valid_to"),
    )


def canary_gaps(spark: SparkSession, tables_dir: str, max_minutes: float = 60.0) -> DataFrame:
    """Gaps longer than ``max_minutes`` between the canary's consecutive event times."""
    recs = records(spark, tables_dir).filter(F.col("id").isNotNull())
    canary = (
        recs.groupBy("id").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "id").limit(1).select("id")
    )
    times = (
        recs.join(F.broadcast(canary), "id", "left_semi")
        .select(event_time(F.col("ts")).alias("event_time"))
        .filter(F.col("event_time").isNotNull())
        .distinct()
    )
    nb = with_neighbours(times, [], ["event_time"], ["event_time"])
    gaps = nb.filter(F.col("next_event_time").isNotNull()).select(
        F.col("event_time").alias("gap_start"),
        F.col("next_event_time").alias("gap_end"),
        minutes_between(F.col("next_event_time"), F.col("event_time")).alias("gap_minutes"),
    )
    return gaps.filter(F.col("gap_minutes") > max_minutes)


def new_person_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons seen in valid records but missing from the person directory."""
    ok = valid_records(spark, tables_dir).filter(F.col("id").isNotNull())
    per_id = ok.groupBy("id").agg(F.count(F.lit(1)).alias("records"), F.min("line_id").alias("first_line_id"))
    directory = read_table(spark, tables_dir, "person_directory").select(F.col("person_id").alias("id"))
    return per_id.join(directory, "id", "left_anti")


def directory_office_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory persons whose valid records report another office code than the directory."""
    ok = valid_records(spark, tables_dir).filter(F.col("id").isNotNull())
    directory = read_table(spark, tables_dir, "person_directory").select(
        F.col("person_id").alias("id"), office_code_or_null(F.col("office")).alias("dir_code")
    )
    # Pre-aggregate per (person, code) so the join sees one row per pair, not per record.
    per_code = ok.groupBy("id", office_code_or_null(F.col("office")).alias("code")).agg(
        F.count(F.lit(1)).alias("n")
    )
    joined = per_code.join(directory, "id")
    differ = ~F.col("code").eqNullSafe(F.col("dir_code"))
    return (
        joined.groupBy(F.col("id").alias("person_id"))
        .agg(F.sum("n").alias("records"), F.sum(F.when(differ, F.col("n")).otherwise(0)).alias("differing"))
        .filter(F.col("differing") > 0)
        .select("person_id", F.col("records").cast("bigint"), F.col("differing").cast("bigint"))
    )


def _cluster_records(ok: DataFrame, *cols: str | Column) -> DataFrame:
    """Parse valid records once: their ``line_id``, the two keys that link them, and ``cols``."""
    nk = name_key(F.col("name"))
    found = ok.withColumn("_name_key", nk)
    named = F.md5(F.to_json(F.struct(F.col("_name_key").alias("n"), office_code(F.col("office")).alias("o"), F.col("age").alias("a"))))
    identity = F.when((F.col("_name_key") != "") & F.col("age").isNotNull(), named)
    return materialize(found.select("line_id", F.col("id").alias("id_key"), identity.alias("identity_key"), *cols), "cluster-records")


def _clusters(found: DataFrame) -> DataFrame:
    comps = connected_components(found, "line_id", ["id_key", "identity_key"])
    return comps.select("line_id", F.col("component").alias("cluster_id"))


def person_duplicate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records grouped into clusters of the same person.

    Records link when they share a non-null id, or the same non-empty name key,
    office code and non-null age; clusters are the connected components.
    """
    return _clusters(_cluster_records(valid_records(spark, tables_dir)))


def person_master_merge(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """One master record for each cluster of records of the same person.

    Name, age and office are each taken from the latest record that fills them, by event
    time, then line id.  A table that maps every id in use to its master's ``person_id`` is
    written to ``target`` (default: a fresh folder).
    """
    found = _cluster_records(valid_records(spark, tables_dir), "id", "name", "age", "office", event_time(F.col("ts")).alias("at"))
    ok = found.join(_clusters(found), "line_id")

    def latest(column: str, filled) -> Column:
        order = [F.col("at"), F.col("line_id")]
        return F.max(F.when(filled, F.struct(*order, F.col(column).alias("value")))).alias(column)

    text = lambda column: F.coalesce(strip_space(F.col(column)) != "", F.lit(False))
    masters = materialize(
        ok.groupBy("cluster_id").agg(
            F.min("id").alias("person_id"), F.count(F.lit(1)).alias("records"),
            latest("name", text("name")), latest("age", F.col("age").isNotNull()), latest("office", text("office"))),
        "masters")
    ids = ok.filter(F.col("id").isNotNull()).select("cluster_id", "id").distinct()
    mapping = ids.join(masters.select("cluster_id", "person_id"), "cluster_id").select("id", "person_id", "cluster_id")
    target = target or f"{run_folder(spark, 'person-masters')}/ids"
    mapping.write.parquet(target)
    counted = spark.read.parquet(target).groupBy("cluster_id").agg(F.count(F.lit(1)).alias("ids"))
    return masters.join(counted, "cluster_id", "left").select(
        "cluster_id", "person_id", F.coalesce("ids", F.lit(0)).alias("ids"), "records",
        F.col("name.value").alias("name"), F.col("age.value").alias("age"), F.col("office.value").alias("office"))
