"""The person intake over trustworthy files only.

Every landed file is judged before any record is delivered.  A file whose line count
disagrees with what its sender declared is held; a file whose content repeats another
one is passed over; all others are taken.  The verdicts are kept in ``<state>/files``,
so later runs judge only new and held files, and deliver a held one once its counts agree.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.functions.messages import person_message
from rowgate.operators.joins import join_dimension
from rowgate.operators.sequence import materialize, with_position
from rowgate.operators.validate import INTAKE_RULES, failed_flag, validate_fields
from rowgate.plans.common import PERSON_GLOB, lines
from rowgate.session import read_table, run_folder
from rowgate.sinks.files import write_files
from rowgate.sinks.topics import topic_writer
from rowgate.sinks.versions import read_if_present
from rowgate.sources.files import lines_of_files, matching_files
from rowgate.sources.records import parse_records

VERDICTS = "file_id long, status string, lines long, h1 long, h2 long, run string"


def content_prints(landed: DataFrame) -> DataFrame:
    """``file_id``, number of ``lines`` and a 128-bit print ``h1, h2`` of each file's texts in their order."""
    hashed = landed.select("file_id", "line_no", "line_id", F.xxhash64(F.lit(1), "line").alias("a"), F.xxhash64(F.lit(2), "line").alias("b"))
    placed = with_position(hashed, ["file_id"], ["line_no", "line_id"], "at")
    return placed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"), F.bit_xor(F.xxhash64("at", "a", "b")).alias("h1"), F.bit_xor(F.xxhash64("b", "at", "a")).alias("h2"))


def judge_files(files: DataFrame, landed: DataFrame, taken_before: DataFrame) -> DataFrame:
    """``file_id, status, lines, h1, h2`` of ``files``: held, repeated or taken.

    ``files`` has ``file_id, landed_at, declared_lines``.  Of files with equal content the first
    to land is taken, unless ``taken_before`` has that content already.  Held files and files
    without lines make no other file repeated.
    """
    found = files.join(content_prints(landed), "file_id", "left").fillna(0, ["lines"])
    found = found.withColumn("held", F.coalesce(F.col("declared_lines") != F.col("lines"), F.lit(False)))
    content = ["lines", "h1", "h2"]
    ready = found.filter("NOT held AND lines > 0").select(*content, F.struct(F.lit(1).alias("new"), "landed_at", "file_id").alias("place"))
    before = taken_before.filter("lines > 0").select(
        *content, F.struct(F.lit(0).alias("new"), F.lit(None).cast("timestamp").alias("landed_at"), "file_id").alias("place"))
    first = ready.unionByName(before).groupBy(*content).agg(F.min("place.new").alias("new"), F.min("place").alias("first"))
    judged = found.join(first.select(*content, F.col("first.file_id").alias("original")), content, "left")
    repeated = (F.col("lines") > 0) & (F.col("original") != F.col("file_id"))
    status = F.when(F.col("held"), "held").when(repeated, "repeated").otherwise("taken")
    return judged.select("file_id", status.alias("status"), *content)


def guarded_person_intake(spark: SparkSession, tables_dir: str, state_dir: str | None = None, topics=None) -> DataFrame:
    """Judge the landed person files, deliver the records of those taken, and report each file judged.

    Rejects are written below ``<state>/rejects/run=...`` with their error list; valid records are
    then published to topic ``person``.  The verdicts are logged last, so a run that stops early is
    done again.  ``ok_rows`` and ``ko_rows`` are 0 for files that were not taken.
    """
    state_dir, run = state_dir or run_folder(spark, "guarded-intake"), uuid.uuid4().hex[:12]
    log = read_if_present(spark, f"{state_dir}/files", VERDICTS)
    settled = log.filter("status <> 'held'")
    files = matching_files(read_table(spark, tables_dir, "landing_files"), PERSON_GLOB).join(settled.select("file_id"), "file_id", "left_anti")
    every = lines(spark, tables_dir)
    verdicts = materialize(judge_files(files, lines_of_files(every, files), settled.filter("status = 'taken'")), "verdicts")

    recs = parse_records(lines_of_files(every, verdicts.filter("status = 'taken'")))
    ok, ko = validate_fields(recs, INTAKE_RULES)
    write_files(ko, f"{state_dir}/rejects/run={run}", "JSON")
    topics = topics or topic_writer(spark, f"{state_dir}/topics")
    topics.publish(ok.select(F.lit("person").alias("topic"), person_message().alias("value")))
    counts = recs.withColumn("failed", failed_flag(recs, INTAKE_RULES)).groupBy("file_id").agg(
        F.count_if(~F.col("failed")).alias("ok_rows"), F.count_if("failed").alias("ko_rows"))
    report = materialize(join_dimension(verdicts.select("file_id", "status"), counts, "file_id", "left").fillna(0), "guarded-report")
    verdicts.withColumn("run", F.lit(run)).write.mode("append").parquet(f"{state_dir}/files")
    return report
