"""Remove lines that many documents share, such as licence notices and page furniture.

Only built-in expressions are used.  Long enough lines are hashed and written as
numbers: document, position and hash.  Counting documents per hash, and finding the
positions to drop, then moves those numbers; texts move once, to meet their positions.
A line may stand in a third of all documents: the few hashes of that kind are joined
by broadcast, and all others have few rows each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.llm.tables import documents, materialize

#: White space that does not count at either end of a line.
EDGES = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: A line is crowded if it makes up this share of all long lines, so there are at most 1 / CROWDED of them.
CROWDED = 0.0005


def lines_of(text: Column) -> Column:
    """The lines of a text; a NULL or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """What counts when lines are compared: no white space at the ends, A to Z in small letters."""
    return F.translate(F.btrim(line, F.lit(EDGES)), UPPER, UPPER.lower())


def long_lines(docs: DataFrame, least_length: int) -> DataFrame:
    """``doc_id``, ``body`` (a hash of its text), ``at`` (position from 1) and the hash ``h1, h2`` of each long line."""
    named = docs.filter(F.col("doc_id").isNotNull())
    lines = named.select("doc_id", F.xxhash64("text").alias("body"), F.posexplode(lines_of(F.col("text"))).alias("at", "line"))
    keys = lines.select("doc_id", "body", (F.col("at") + 1).alias("at"), line_key(F.col("line")).alias("key"))
    keys = keys.filter(F.char_length("key") >= least_length)
    return keys.select("doc_id", "body", "at", F.xxhash64(F.lit(1), "key").alias("h1"), F.xxhash64(F.lit(2), "key").alias("h2"))


def dropped_positions(docs: DataFrame, least_length: int, least_docs: int) -> DataFrame:
    """``doc_id``, ``body`` and the positions ``dropped`` of common lines; documents that lose none have no row."""
    lines = materialize(long_lines(docs, least_length), "long-lines")
    common = lines.groupBy("h1", "h2").agg(
        F.count_distinct("doc_id").alias("docs"), F.max("doc_id").alias("keeper"), F.count(F.lit(1)).alias("lines"))
    common = materialize(common.filter(F.col("docs") >= least_docs), "common-lines")
    crowded = F.col("lines") > CROWDED * lines.count()
    hot = F.broadcast(common.filter(crowded).select("h1", "h2", "keeper"))
    marked = lines.join(hot, ["h1", "h2"], "left")
    rest = marked.filter("keeper IS NULL").drop("keeper").join(common.filter(~crowded).select("h1", "h2", "keeper"), ["h1", "h2"])
    drops = marked.filter("keeper IS NOT NULL").unionByName(rest).filter("doc_id <> keeper")
    return drops.groupBy("doc_id", "body").agg(F.collect_set("at").alias("dropped"))


def drop_common_lines(docs: DataFrame, least_length: int = 40, least_docs: int = 5) -> DataFrame:
    """Drop lines of ``least_length`` characters or more that stand in ``least_docs`` documents or more.

    The document with the largest ``doc_id`` keeps them, each time it has them.  Lines are compared
    without white space at their ends and without the case of A to Z.  All columns of ``docs`` stay;
    ``kept_text``, ``n_lines`` (before dropping) and ``n_dropped`` are added, in place of columns of
    those names.  A NULL text is one empty line.  Rows without an id keep all lines and do not count
    as documents; rows that repeat an id count as one document.
    """
    dropped = dropped_positions(docs, least_length, least_docs).toDF("_of", "_body", "_dropped")
    joined = docs.join(dropped, (docs["doc_id"] == F.col("_of")) & (F.xxhash64(docs["text"]) == F.col("_body")), "left")
    lines = lines_of(F.col("text"))
    n_lines = F.size(lines)
    stay = F.array_except(F.sequence(F.lit(1), n_lines), F.col("_dropped"))
    rebuilt = F.array_join(F.transform(stay, lambda at: F.element_at(lines, at)), "\n")
    return joined.withColumns({
        "kept_text": F.when(F.col("_dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(rebuilt),
        "n_lines": n_lines.cast("long"),
        "n_dropped": F.when(F.col("_dropped").isNull(), 0).otherwise(F.size("_dropped")).cast("long"),
    }).drop("_of", "_body", "_dropped")


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each of ``documents`` has and loses, and the digest of the rest."""
    found = drop_common_lines(documents(spark, tables_dir).select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
