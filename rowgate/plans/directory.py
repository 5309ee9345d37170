"""Keep the person directory up to date: merges, daily runs, erasure and recalls.

The directory is a versioned table.  Every job starts from its current version (the
``person_directory`` table before the first one) and writes a new one only if a person
changes, so running a job again does nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.functions.times import utc_date
from rowgate.operators.joins import join_dimension
from rowgate.operators.sequence import materialize
from rowgate.operators.validate import INTAKE_RULES, validate_fields
from rowgate.plans.common import PERSON_GLOB, lines
from rowgate.session import read_table, run_folder
from rowgate.sinks.versions import VersionedTable
from rowgate.sources.files import landed_records, matching_files
from rowgate.sources.records import parse_records

PERSON = ("person_id", "name", "age", "office", "updated_at")
VALUES = ("name", "age", "office")
#: The ``change`` of persons that a run left alone.
UNCHANGED = "none"


def candidates(spark: SparkSession, tables_dir: str, *file_cols: str) -> DataFrame:
    """Valid records with an id from the landed person files, with ``landed_at`` and ``file_cols`` of their file."""
    ok, _ = validate_fields(landed_records(spark, tables_dir, PERSON_GLOB, ("landed_at", *file_cols)), INTAKE_RULES)
    return ok.filter(F.col("id").isNotNull())


def latest_candidates(found: DataFrame, *keys: Column, extra: tuple[str, ...] = ()) -> DataFrame:
    """The candidate of each person (and of each of ``keys``) that landed last, as directory rows."""
    last = F.max(F.struct("landed_at", "file_id", "line_no", "line_id", *VALUES, *extra)).alias("r")
    rows = found.groupBy(F.col("id").alias("person_id"), *keys).agg(last)
    kept = [c for c in rows.columns if c not in ("person_id", "r")]
    return rows.select(*kept, "person_id", *[f"r.{c}" for c in (*VALUES, *extra)], F.col("r.landed_at").alias("updated_at"))


def directory(spark: SparkSession, tables_dir: str, table: VersionedTable) -> DataFrame:
    """The current version, or the stored directory where there is none yet."""
    current = table.current()
    return (read_table(spark, tables_dir, "person_directory") if current is None else current).select(*PERSON)


def changed_persons(before: DataFrame, latest: DataFrame, compare: tuple[str, ...] = VALUES) -> DataFrame:
    """Rows of ``latest`` that the directory lacks ('insert') or holds with other values ('update')."""
    old = before.select(F.col("person_id").alias("_id"), F.struct(*compare).alias("_old"))
    differ = F.col("_id").isNull() | ~F.struct(*compare).eqNullSafe(F.col("_old"))
    joined = latest.join(old, F.col("person_id") == F.col("_id"), "left").filter(differ)
    return joined.select(F.when(F.col("_id").isNull(), "insert").otherwise("update").alias("change"), *PERSON)


def merge(table: VersionedTable, before: DataFrame, latest: DataFrame, run: str, compare: tuple[str, ...] = VALUES) -> None:
    """Write the directory with the changes that ``latest`` makes to it as the next version.

    One join finds the changes and the new directory.  A version keeps its rows in folders by
    ``change``: what the run inserted, what it updated, and the rest.  If ``latest`` is empty,
    the next version is the data of the one before.
    """
    if latest.isEmpty():
        log = table.versions()
        table.mark_current(log[-1].folder if log else table.store(before, "version"), run)
        return
    old, new = (df.select("person_id", F.struct(*VALUES, "updated_at").alias(name)) for df, name in ((before, "old"), (latest, "new")))
    same = F.struct(*[f"old.{c}" for c in compare]).eqNullSafe(F.struct(*[f"new.{c}" for c in compare]))
    change = F.when(F.col("new").isNull(), UNCHANGED).when(F.col("old").isNull(), "insert").when(same, UNCHANGED).otherwise("update")
    rows = old.join(new, "person_id", "full").withColumn("change", change)
    person = F.when(F.col("change") == UNCHANGED, F.col("old")).otherwise(F.col("new")).alias("r")
    folder = table.store(rows.select("change", "person_id", person).select("change", "person_id", "r.*"), "version", "change")
    table.mark_current(folder, run, folder)


def person_directory_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge each person's latest valid intake record into the person directory.

    The latest record of a person is the one whose file landed last (then greater
    file id, then greater line number).  The merged directory becomes the current
    version of the table under ``root`` (default: a fresh folder).  If no record is
    news to the current version, no version is added.
    """
    table = VersionedTable(spark, root or run_folder(spark, "person-directory"))
    before = directory(spark, tables_dir, table)
    latest = materialize(latest_candidates(candidates(spark, tables_dir)), "latest")
    compare = (*VALUES, "updated_at")
    if not table.versions() or not changed_persons(before, latest, compare).isEmpty():
        merge(table, before, latest, "upsert", compare)
    return directory(spark, tables_dir, table)


def directory_change_feed(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Update the directory day by day and return what every run changed.

    There is one run for each UTC date on which files landed, in order.  Each starts from
    the version that the run before it left; days that already have a version are passed
    over.  A person whose values stay the same is left alone.
    """
    table = VersionedTable(spark, root or run_folder(spark, "directory-feed"))
    done = {v.run for v in table.versions()}
    landed = read_table(spark, tables_dir, "landing_files").select(utc_date(F.col("landed_at")).alias("day")).distinct()
    days = [d for d in sorted(r.day for r in landed.collect()) if str(d) not in done]
    if days:
        latest = latest_candidates(candidates(spark, tables_dir), utc_date(F.col("landed_at")).alias("day"))
        daily = materialize(latest.filter(F.col("day") >= days[0]).repartitionByRange("day"), "daily-candidates")
        for day in days:
            merge(table, directory(spark, tables_dir, table), daily.filter(F.col("day") == day).drop("day"), str(day))
    return read_changes(table)


def read_changes(table: VersionedTable) -> DataFrame:
    """The changes of all daily runs."""
    changed = [v for v in table.versions() if v.changes]
    feed = "day DATE, person_id BIGINT, change STRING, name STRING, age BIGINT, office STRING, updated_at TIMESTAMP"
    if not changed:
        return table.spark.createDataFrame([], feed)
    runs = table.spark.createDataFrame([(v.run, v.changes.rsplit("=", 1)[-1]) for v in changed], "day string, version string")
    rows = table.spark.read.option("basePath", table.root).parquet(*[v.changes for v in changed]).filter(F.col("change") != UNCHANGED)
    return rows.join(F.broadcast(runs), "version").select(F.to_date("day").alias("day"), "person_id", "change", *VALUES, "updated_at")


def erase_persons(spark: SparkSession, tables_dir: str, requests: DataFrame, root: str | None = None) -> DataFrame:
    """Erase the persons in ``requests`` (``person_id``) from the landed files and the directory.

    A line belongs to a person if its record has that id.  Files that hold such a line are
    written anew below ``<root>/files/file_id=...``, without it and with all other lines as
    they were, in their order; a large file has several parts, in the order of their names.
    The directory without these persons becomes the current version.  Returns, for each
    person, how many ``lines`` were removed from how many ``files``.
    """
    root = root or run_folder(spark, "erasure")
    requests = requests.select("person_id").distinct()
    every = lines(spark, tables_dir)
    found = parse_records(every).select("line_id", "file_id", F.col("id").alias("person_id"))
    removed = materialize(join_dimension(found.filter("person_id IS NOT NULL"), requests, "person_id"), "removed-lines")

    affected = join_dimension(every, removed.select("file_id").distinct(), "file_id", "left_semi")
    kept = affected.join(removed.select("line_id"), "line_id", "left_anti")
    order = ["file_id", "line_no", "line_id"]
    ordered = kept.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.select("file_id", "line").write.partitionBy("file_id").text(f"{root}/files")

    table = VersionedTable(spark, f"{root}/directory")
    before = directory(spark, tables_dir, table)
    table.mark_current(table.store(before.join(requests, "person_id", "left_anti"), "version"), "erasure")
    proof = removed.groupBy("person_id").agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("file_id").alias("files"))
    return requests.join(proof, "person_id", "left").fillna(0, ["lines", "files"])


def most_active_sender(spark: SparkSession, tables_dir: str) -> str | None:
    """The sender whose person files hold the most lines, of equal ones the first by name."""
    files = read_table(spark, tables_dir, "landing_files").filter("sender IS NOT NULL")
    counts = lines(spark, tables_dir).groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    sizes = matching_files(files, PERSON_GLOB).join(counts, "file_id").groupBy("sender").agg(F.sum("n").alias("n"))
    first = sizes.orderBy(F.desc("n"), "sender").first()
    return first.sender if first else None


def recall_sender(spark: SparkSession, tables_dir: str, sender: str | None, root: str | None = None) -> DataFrame:
    """Take back what ``sender`` delivered: affected persons get what all other files say.

    The directory to correct is that of ``person_directory_upsert`` with the same ``root``.  A
    person whose latest record came from the sender takes the latest one of another sender, or
    the values from before the intake, or is removed if there are neither.  The corrected
    directory becomes the current version, and a second recall finds it corrected already.
    """
    root = root or run_folder(spark, "recall")
    if not VersionedTable(spark, root).versions():
        person_directory_upsert(spark, tables_dir, root)
    table = VersionedTable(spark, root)
    found = candidates(spark, tables_dir, "sender").withColumn("recalled", F.col("sender").eqNullSafe(F.lit(sender)))
    last = latest_candidates(found, extra=("recalled",)).filter("recalled").select("person_id")
    rest = latest_candidates(found.filter("NOT recalled"))
    before = read_table(spark, tables_dir, "person_directory").select(*PERSON)
    restored = rest.unionByName(before.join(rest, "person_id", "left_anti")).withColumn("change", F.lit("restored"))
    change = F.coalesce("change", F.lit("removed")).alias("change")
    corrected = last.join(restored, "person_id", "left").select("person_id", change, *VALUES, "updated_at")
    corrected = materialize(corrected, "recalled")

    current, restored = directory(spark, tables_dir, table), corrected.filter("change = 'restored'").select(*PERSON)
    removed = current.join(corrected.filter("change = 'removed'"), "person_id", "left_semi")
    if not removed.isEmpty() or not changed_persons(current, restored, (*VALUES, "updated_at")).isEmpty():
        after = current.join(corrected, "person_id", "left_anti").unionByName(restored)
        table.mark_current(table.store(after, "version"), f"recall of {sender}")
    return corrected


def sender_recall_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Recall the most active sender and return each affected person as the directory now has it."""
    return recall_sender(spark, tables_dir, most_active_sender(spark, tables_dir), root)
