"""What becomes of rejected records: corrected later, repaired from the directory, or linked to a person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.functions.messages import person_message
from rowgate.functions.rules import error_list_text
from rowgate.functions.text import name_key, office_code
from rowgate.functions.times import hours_between
from rowgate.operators.joins import join_dimension
from rowgate.operators.sequence import materialize, with_next_match
from rowgate.operators.validate import ERRORS_COLUMN, INTAKE_RULES, failed_flag, validate_fields
from rowgate.plans.common import file_attributes, records
from rowgate.plans.records import invalid_records, valid_records
from rowgate.session import read_table, run_folder
from rowgate.sinks.files import location, write_files
from rowgate.sinks.topics import topic_writer


def reject_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first valid record of the same person that arrives after each rejected one.

    Records arrive in the order of their files' landing, then of their lines.  Rejects
    without such a record are still open: ``resolved_by`` and ``wait_hours`` are NULL.
    """
    recs = records(spark, tables_dir).filter(F.col("id").isNotNull())
    recs = recs.select("line_id", "file_id", "line_no", "id", (~failed_flag(recs, INTAKE_RULES)).alias("ok"))
    arrived = join_dimension(recs, file_attributes(spark, tables_dir, "landed_at"), "file_id")
    order = ["landed_at", "file_id", "line_no", "line_id"]
    followed = with_next_match(arrived, ["id"], order, F.col("ok"), ["line_id", "landed_at"], "fix")
    wait = hours_between(F.col("fix.landed_at"), F.col("landed_at"))
    return followed.filter("NOT ok").select("line_id", "id", F.col("fix.line_id").alias("resolved_by"), wait.alias("wait_hours"))


def missing_id_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The directory persons with the name and office of each valid record that has no id.

    ``person_id`` is given where there is exactly one candidate.  Names are compared by
    ``name_key`` and offices by ``office_code``; a missing or empty one matches nobody.
    """
    keys = {"name_key": name_key(F.col("name")), "office_code": office_code(F.col("office"))}
    filled = (F.col("name_key") != "") & (F.col("office_code") != "")
    persons = read_table(spark, tables_dir, "person_directory").select("person_id", "name", "office").withColumns(keys)
    persons = persons.filter(filled).groupBy("name_key", "office_code").agg(
        F.count(F.lit(1)).alias("candidates"), F.min("person_id").alias("person_id"))
    nameless = valid_records(spark, tables_dir).filter(F.col("id").isNull()).select("line_id", "name", "office").withColumns(keys)
    found = nameless.join(persons, ["name_key", "office_code"], "left")
    return found.select("line_id", F.coalesce("candidates", F.lit(0)).alias("candidates"), F.when(F.col("candidates") == 1, F.col("person_id")).alias("person_id"))


def repair(rejects: DataFrame, directory: DataFrame) -> DataFrame:
    """Fill an empty office and a missing age with the directory's values, where it has any."""
    known = directory.select(F.col("person_id").alias("id"), F.nullif("office", F.lit("")).alias("_office"), F.col("age").alias("_age"))
    filled = join_dimension(rejects, known, "id", "left")
    office = F.when(F.col("office") == "", F.coalesce("_office", "office")).otherwise(F.col("office"))
    return filled.withColumns({"office": office, "age": F.coalesce("age", "_age")}).select(*rejects.columns)


def reject_repair_job(spark: SparkSession, tables_dir: str, base_uri: str | None = None, topics=None) -> DataFrame:
    """Repair rejected records from the directory, validate them again and deliver the outcome.

    Records that still fail are written as files with their new error list; those that pass
    are then published as messages to topic ``person``.
    """
    base_uri = base_uri or run_folder(spark, "reject-repair")
    rejects = invalid_records(spark, tables_dir).drop(ERRORS_COLUMN)
    repaired = materialize(repair(rejects, read_table(spark, tables_dir, "person_directory")), "repaired")
    ok, ko = validate_fields(repaired, INTAKE_RULES)
    write_files(ko, location(base_uri, "/data/output/discards/person/repair-ko"), "JSON", "OVERWRITE")
    topics = topics or topic_writer(spark, location(base_uri, "/topics"))
    topics.publish(ok.select(F.lit("person").alias("topic"), person_message().alias("value")))
    columns = ["line_id", "office", "age"]
    passed = ok.select(*columns, F.lit("ok").alias("branch"), F.lit(None).cast("string").alias("errors"))
    return passed.unionByName(ko.select(*columns, F.lit("ko").alias("branch"), error_list_text(F.col(ERRORS_COLUMN)).alias("errors")))
