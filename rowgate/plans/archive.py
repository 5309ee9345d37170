"""An archive of all valid person records by event day, extended with each landing day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.functions.times import event_time, utc_date
from rowgate.operators.sequence import materialize
from rowgate.operators.validate import INTAKE_RULES, validate_fields
from rowgate.plans.common import PERSON_GLOB
from rowgate.session import run_folder
from rowgate.sinks.versions import read_if_present
from rowgate.sources.files import landed_records

#: The fields that make two records equal.
FIELDS = ("id", "name", "age", "office", "ts", "addr")
ARCHIVE_SCHEMA = (
    "line_id long, file_id long, line_no int, id long, name string, age long, office string, ts string, "
    "addr struct<city: string>, record string, event_day date, run_day date"
)


def archive_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid landed records with ``event_day``, the ``run_day`` their file landed, and a digest ``record`` of their fields.

    Of equal records, the first to arrive stands for all.
    """
    ok, _ = validate_fields(landed_records(spark, tables_dir, PERSON_GLOB, ("landed_at",)), INTAKE_RULES)
    text = F.to_json(F.struct("id", "name", "age", "office", "ts", F.col("addr.city").alias("city")))
    rows = ok.withColumns({"record": F.sha2(text, 256), "event_day": utc_date(event_time(F.col("ts"))), "run_day": utc_date(F.col("landed_at"))})
    arrival = F.struct("landed_at", "file_id", "line_no", "line_id")
    first = rows.groupBy("event_day", "record").agg(F.min_by(F.struct("line_id", "file_id", "line_no", *FIELDS, "run_day"), arrival).alias("r"))
    return first.select(*[f"r.{c}" for c in ("line_id", "file_id", "line_no", *FIELDS)], "record", "event_day", "r.run_day")


def person_record_archive(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Archive valid records under ``root`` in one folder per event day, one run per landing day.

    A run adds the records that the archive lacks, so re-sent files add nothing, and running a
    day again changes nothing.  Folders of event days without new records stay untouched.
    What the archive lacks is found once for all runs; each run then writes its own day's part.
    Returns which run stored each archived record.
    """
    root = root or run_folder(spark, "person-archive")
    stored = read_if_present(spark, root, ARCHIVE_SCHEMA).select(F.col("event_day").alias("_day"), F.col("record").alias("_record"))
    same = F.col("event_day").eqNullSafe(F.col("_day")) & (F.col("record") == F.col("_record"))
    new = archive_candidates(spark, tables_dir).join(stored, same, "left_anti")
    new = materialize(new.repartitionByRange("run_day", "event_day", "record"), "archive-news")
    for day in sorted(r.run_day for r in new.select("run_day").distinct().collect()):
        new.filter(F.col("run_day") == day).write.mode("append").partitionBy("event_day").parquet(root)
    return read_if_present(spark, root, ARCHIVE_SCHEMA).select("line_id", "event_day", "run_day")
