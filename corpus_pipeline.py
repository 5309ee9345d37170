"""Prepare a corpus for training: from raw documents to a mix of clean ones.

Each stage takes ``(spark, docs, tables_dir)``, where ``docs`` has the columns of
the ``documents`` table, and returns the documents that go on.  ``run`` writes
each stage's result to the cluster's shared folder and reads it back for the next
one, so a lost executor costs a stage's tasks and not the stages before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.llm import language_id, mixing, near_duplicates, phrase_index, secret_scan
from rowgate.llm.tables import documents, materialize
from rowgate.session import read_table, run_folder

#: Tells rows apart within a stage, whatever their ids are.
KEY = "_document_key"


def with_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in a language; ``lang`` is filled in where it was missing.  Texts without letters go."""
    model = language_id.train(docs)
    found = language_id.identify(docs, model).filter(F.col("lang_pred") != language_id.UNKNOWN) if model else docs
    return found.withColumn("lang", F.coalesce("lang", "lang_pred") if model else F.col("lang")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and one row of each id.

    Documents without an id come after all others, and each text among them counts as one document.
    """
    own = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(1 << 62)
    keyed = docs.withColumn(KEY, F.coalesce(F.col("doc_id").cast("long"), own))
    groups = near_duplicates.near_duplicate_groups(keyed.select(F.col(KEY).alias("doc_id"), "text"))
    kept = groups.filter("doc_id = component_id").select(F.col("doc_id").alias(KEY)).distinct()
    return keyed.join(kept, KEY, "left_semi").dropDuplicates([KEY]).select(*docs.columns)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more, each judged by its own text."""
    keyed = docs.withColumn(KEY, F.xxhash64("doc_id", "text"))
    found, matches = phrase_index.find_items(keyed.select(F.col(KEY).alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark"))
    hits = phrase_index.covered_words(matches.filter("exact"))
    dirty = found.join(hits, "row").filter(phrase_index.contaminated(F.col("n_hit"), F.col("n_words")))
    return keyed.join(dirty.select(F.col("doc_id").alias(KEY)).distinct(), KEY, "left_anti").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every credential in a text by a mark of its kind; all documents stay."""
    found = secret_scan.scan_versions(docs, "text", run_folder(spark, "secret-ledger"))
    text = secret_scan.masked(F.col("text"), F.col("findings"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix of sources takes, with the number of words ``taken`` from each."""
    return mixing.mix_sources(docs).filter("taken > 0")


STAGES = [
    ("language", with_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark text", without_benchmark_text),
    ("secrets", without_secrets),
    ("mix", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"stage-{name.replace(' ', '-')}")
    return docs
