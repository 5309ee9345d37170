"""Fingerprints of texts as sums of hashed paragraphs.

A text is the multiset of its paragraphs.  Each paragraph is hashed to a wide
vector, and the fingerprint is the sum of these vectors, each number modulo
2**32.  The order of paragraphs does not matter, and a paragraph is inserted or
deleted by adding or subtracting its vector, without the rest of the text.

A paragraph's vector has two parts:

* four 32-bit numbers from its whole content, which tell texts apart;
* the number of its runs, and 128 sums over these runs.  A run is a clause, or
  a piece of a long one, so every text has some.  Each run adds 1 or -1, by its
  hash, to one of the sums.  Comparing two texts' sums gives a likeness between
  0 and 1, in which a run that repeats many times can't outweigh all others.

Everything is built-in column expressions; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.llm.tables import documents
from rowgate.operators.sequence import with_neighbours

PARAGRAPH_END = "\n"
#: Up to 32 characters within a line, with the marks that end a clause.
RUN = r"[^.,;:!?|、。！？\n]{1,32}+[.,;:!?|、。！？]{0,8}+|[.,;:!?|、。！？]{1,8}+"
LOW = (1 << 32) - 1
#: Number of sums over runs.
RUN_SUMS = 128
#: Texts without a document id come last.
NO_ID = -(2**63)


def _halves(value: Column) -> list[Column]:
    return [value.bitwiseAND(LOW), F.shiftrightunsigned(value, 32)]


def _summed(parts: Column, numbers, count: int) -> Column:
    """Sum the ``count`` numbers that ``numbers`` makes of each element of an array."""
    zeros = F.array_repeat(F.lit(0).cast("long"), count)
    return F.aggregate(parts, zeros, lambda total, p: F.zip_with(total, F.array(*numbers(p)), lambda x, y: x + y))


def _split_by(runs: Column, first_bit: int, bits: int) -> Column:
    """Hashed runs as an array of arrays, by the value of some bits of the hash."""
    one, last = 1 << first_bit, ((1 << bits) - 1) << first_bit
    values = F.sequence(F.lit(0), F.lit(last), F.lit(one))
    return F.transform(values, lambda value: F.filter(runs, lambda run: run.bitwiseAND(last) == value))


def _run_sums(runs: Column) -> Column:
    """Sum the signs of hashed runs by their last 7 bits, in two steps, so that few runs are looked at often."""

    def total(same: Column) -> Column:
        return F.aggregate(same, F.lit(0).cast("long"), lambda t, run: t + F.when(run < 0, -1).otherwise(1))

    return F.flatten(F.transform(_split_by(runs, 0, 4), lambda group: F.transform(_split_by(group, 4, 3), total)))


def fingerprint_sums(text: Column) -> Column:
    """The fingerprint as ``array<long>``: 4 strong sums, the number of runs, 128 sums over runs.

    NULL and empty texts have no paragraphs, so all their sums are 0.
    """
    filled = F.when(F.length(text) > 0, text)
    none = F.array().cast("array<string>")
    paragraphs = F.coalesce(F.split(filled, PARAGRAPH_END), none)
    runs = F.transform(F.coalesce(F.regexp_extract_all(filled, F.lit(RUN), F.lit(0)), none), lambda r: F.xxhash64(r))
    strong = _summed(paragraphs, lambda p: [*_halves(F.xxhash64(F.lit(1), p)), *_halves(F.xxhash64(F.lit(2), p))], 4)
    # An array of one array, so that the runs are found once and not once for each group.
    weak = F.transform(F.array(runs), lambda r: F.concat(F.array(F.size(r).cast("long")), _run_sums(r)))[0]
    return F.concat(F.transform(strong, lambda s: s.bitwiseAND(LOW)), weak)


def _combined(a: Column, b: Column, sign: int) -> Column:
    sums = F.zip_with(a, b, lambda x, y: x + sign * y)
    return F.transform(sums, lambda s, i: F.when(i < 4, s.bitwiseAND(LOW)).otherwise(s))


def add_sums(a: Column, b: Column) -> Column:
    """The fingerprint of two texts' paragraphs together: that of a text after ``b`` was inserted."""
    return _combined(a, b, 1)


def subtract_sums(a: Column, b: Column) -> Column:
    """The fingerprint of a text after the paragraphs of ``b``, which it must have, were deleted."""
    return _combined(a, b, -1)


def fingerprint_text(sums: Column) -> Column:
    """The sums modulo 2**32 as fixed-width hexadecimal digits."""
    return F.lower(F.array_join(F.transform(sums, lambda s: F.lpad(F.hex(s.bitwiseAND(LOW)), 8, "0")), ""))


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda t, x: t + x)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of runs that two fingerprints have in common, 0 to 1.

    It is the mean of two shares: one counts a run as often as it occurs, the
    other gives each sum the same weight, however often its runs repeat.  Equal
    fingerprints give exactly 1; a text with runs and one without give 0.
    """

    def numbers(sums: Column) -> Column:
        return F.slice(sums, 6, RUN_SUMS).cast("array<double>")

    products = F.zip_with(numbers(a), numbers(b), lambda x, y: 2 * x * y)
    squares = F.zip_with(numbers(a), numbers(b), lambda x, y: x * x + y * y)
    used = F.size(F.filter(squares, lambda x: x > 0))
    by_count = _total(products) / F.when(used > 0, _total(squares))
    mean = _total(F.zip_with(products, squares, lambda p, q: F.when(q > 0, p / q).otherwise(0.0))) / F.when(used > 0, used)
    # For sums of many runs, a share s of common runs gives a mean m with s = 2m / (1 + m * m).
    by_kind = 2 * mean / (1 + mean * mean)
    share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (by_count + by_kind) / 2))
    return F.when(a == b, 1.0).when((a[4] == 0) | (b[4] == 0), 0.0).otherwise(F.coalesce(share, F.lit(0.0)))


def edited_with_next(docs: DataFrame) -> DataFrame:
    """Each document with the second half of its text replaced by the beginning of the next one.

    ``docs`` has ``doc_id`` (an integer) and ``text``; other columns are
    ignored.  The next document is the one with the next smaller id; after the
    smallest comes the largest.  Of a text with n code points, the last n // 2
    make way for as many (or all) of the next text.  Returns ``doc_id``,
    ``text``, ``edited`` and ``next_sums``, the next text's fingerprint.

    A NULL text is empty.  A NULL id counts as smaller than all others.  Of
    texts that share an id, the smallest one is what comes next to others, and
    each of them is edited.  A single document is its own next one.
    """
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce("text", F.lit("")).alias("text")
    )
    lengths = rows.groupBy("id").agg(F.max(F.length("text")).alias("n"))
    last = F.lit(lengths.agg(F.max("id")).first()[0]).cast("long")
    wanted = with_neighbours(lengths, [], ["id"], ["id"]).select(
        F.coalesce("prev_id", last).alias("id"), F.col("id").alias("_for"), F.floor(F.col("n") / 2).cast("int").alias("_half")
    )
    following = (
        rows.join(wanted.hint("shuffle_hash"), "id")
        .select(F.col("_for").alias("id"), F.substring("text", F.lit(1), F.col("_half")).alias("_start"),
                fingerprint_sums(F.col("text")).alias("_sums"))
        .groupBy("id").agg(F.min(F.struct("_start", "_sums")).alias("_next"))
    )
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("_next._start", F.lit(1), half))
    return rows.join(following, "id").select(
        F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), "text", edited.alias("edited"),
        F.col("_next._sums").alias("next_sums"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document before and after an edit, with their likeness to each other and to the next."""
    rows = edited_with_next(documents(spark, tables_dir)).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint_sums(F.col("text")).alias("sums"),
        fingerprint_sums(F.col("edited")).alias("edited_sums"),
        "next_sums",
    )
    return rows.select(
        "doc_id", "n_chars", "edited_sha256",
        fingerprint_text(F.col("sums")).alias("fingerprint"),
        fingerprint_text(F.col("edited_sums")).alias("edited_fingerprint"),
        likeness(F.col("sums"), F.col("edited_sums")).alias("near_edited"),
        likeness(F.col("sums"), F.col("next_sums")).alias("near_next"),
    )
