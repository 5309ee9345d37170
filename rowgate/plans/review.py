"""Review and monitoring jobs: reject samples, rate anomalies, redelivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowgate.functions.times import utc_date
from rowgate.operators.joins import join_dimension
from rowgate.operators.validate import INTAKE_RULES, failed_flag, with_verdict
from rowgate.plans.common import file_attributes, lines, records

_HASH_SPACE = float(2**63)

#: Rates that differ by less are equal: a mean of equal rates may be off in its last digits.
_SAME_RATE = 1e-9


def keep_with_probability(seed: int, fraction: float, *cols) -> "F.Column":
    """Deterministic Bernoulli choice per row from a seeded hash of ``cols``.

    Unlike ``DataFrame.sample`` the choice depends only on the row's values and
    the seed, not on how the input happens to be split into partitions.
    """
    h = F.xxhash64(F.lit(seed), *cols)
    unit = (F.abs(h.cast("double")) / F.lit(_HASH_SPACE))
    return unit < F.lit(fraction)


def sample_rejects_for_review(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A reproducible ``fraction`` sample of the rejected records, with their errors."""
    ko = with_verdict(records(spark, tables_dir), INTAKE_RULES).filter(F.col("branch") == "ko")
    return ko.filter(keep_with_probability(seed, fraction, F.col("line_id"))).select("line_id", "errors")


def reject_rate_anomaly(
    spark: SparkSession, tables_dir: str, days: int = 14, min_days: int = 7, sigmas: float = 3.0
) -> DataFrame:
    """Days on which a gateway's reject rate exceeds mean + ``sigmas`` * std of its recent days."""
    recs = records(spark, tables_dir)
    per_file = recs.withColumn("_failed", failed_flag(recs, INTAKE_RULES)).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("_failed"), 1)).alias("rejected")
    )
    files = file_attributes(spark, tables_dir, "sender", "landed_at")
    joined = join_dimension(per_file, files, "file_id")
    daily = joined.groupBy("sender", utc_date(F.col("landed_at")).alias("day")).agg(
        F.sum("records").alias("records"), F.sum("rejected").alias("rejected")
    )
    daily = daily.withColumn("rate", F.col("rejected") / F.col("records")).withColumn(
        "_d", F.unix_date(F.col("day"))
    )
    window = Window.partitionBy("sender").orderBy("_d").rangeBetween(-days, -1)
    stats = daily.select(
        "sender", "day", "rate",
        F.count("rate").over(window).alias("_n"),
        F.avg("rate").over(window).alias("baseline_mean"),
        F.stddev_pop("rate").over(window).alias("baseline_std"),
    )
    flagged = stats.filter(
        (F.col("_n") >= min_days) & (F.col("rate") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_std") + _SAME_RATE)
    )
    return flagged.select("sender", "day", F.col("rate").alias("reject_rate"), "baseline_mean", "baseline_std")


def redelivered_file_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose whole content (line texts in order) repeats an earlier landed file.

    Each file gets a 128-bit content fingerprint from a grouped XOR of hashes
    of ``(line_no, line)`` pairs, with no per-file sort.  Candidates sharing a
    fingerprint are then confirmed line by line against their original, so a
    hash collision can never report a false redelivery.
    """
    ls = lines(spark, tables_dir)
    prints = ls.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.bit_xor(F.xxhash64(F.lit(1), "line_no", "line")).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit(2), F.col("line"), F.col("line_no"))).alias("h2"),
    )
    files = join_dimension(prints, file_attributes(spark, tables_dir, "landed_at"), "file_id")
    earliest = files.groupBy("lines", "h1", "h2").agg(
        F.min(F.struct("landed_at", "file_id")).alias("first")
    )
    candidates = files.join(earliest, ["lines", "h1", "h2"]).select(
        "file_id", F.col("first.file_id").alias("original_file_id"), "lines"
    ).filter(F.col("file_id") != F.col("original_file_id"))
    # Confirm: every line of the candidate equals the original's line at the same position.
    copy = ls.select("file_id", "line_no", "line").join(candidates.select("file_id", "original_file_id"), "file_id")
    orig = ls.select(F.col("file_id").alias("original_file_id"), "line_no", F.col("line").alias("orig_line"))
    same = copy.join(orig, ["original_file_id", "line_no"], "left").groupBy("file_id").agg(
        F.count(F.when(F.col("line") == F.col("orig_line"), 1)).alias("equal")
    )
    return candidates.join(same, "file_id").filter(F.col("equal") == F.col("lines")).select(
        "file_id", "original_file_id", "lines"
    )
