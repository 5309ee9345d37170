"""Score the quality of texts with a sparse set of readable rules.

A random forest over a few text statistics proposes rules: every path from a
tree's root to a node is a conjunction such as "few distinct words and many
capitals".  A logistic regression with a lasso penalty keeps the few that help
and gives each a weight.  The result is compiled to one Spark column, so a
fitted scorer runs inside whole-stage code, can be printed and be stored as SQL.

Training uses at most TRAIN_ROWS labelled documents; statistics and scores
cover every document in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.llm.tables import documents, materialize, training_side
from rowgate.llm.words import Words, blocks, byte_set
from rowgate.session import read_table

TRAIN_ROWS = 20_000
TREES, DEPTH, LASSO = 20, 3, 0.002

CAPITALS = byte_set(bytes(range(65, 91)))
LETTERS = byte_set(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))
DIGITS = byte_set(bytes(range(48, 58)))
SIGNS = byte_set(bytes([*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]))
LINE_END = byte_set(b"\n")

STATISTICS = (
    "words", "word_length", "capitals", "digits", "signs", "lines", "distinct_words", "repeated_runs",
    "words_with_sign_end", "words_without_letters",
)


def text_statistics(texts: pa.Array) -> list[np.ndarray]:
    """The statistics named in STATISTICS, one value per text; all 0 for NULL and empty texts."""
    words = Words(texts)
    size = np.diff(words.offsets).astype(float)
    count = words.per_row().astype(float)
    some, bytes_ = np.maximum(count, 1), np.maximum(size, 1)

    def share_of_bytes(members: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(members[words.data])])[words.offsets])

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values)])[words.first])

    def distinct(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
        keys = np.sort((values & np.uint64(2**40 - 1)) | (rows.astype(np.uint64) << np.uint64(40)))
        new = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)
        return np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=len(size))

    hashes, rows = words.hashes(), words.rows()
    pairs = hashes[:-1] * np.uint64(3) + hashes[1:]
    together = rows[:-1] == rows[1:]
    n_pairs = np.maximum(count - 1, 0)
    letters = np.concatenate([[0], np.cumsum(LETTERS[words.data])])
    no_letter = letters[words.end] == letters[words.start]
    return [
        np.log1p(count),
        per_text(words.end - words.start) / some,
        share_of_bytes(CAPITALS) / bytes_, share_of_bytes(DIGITS) / bytes_, share_of_bytes(SIGNS) / bytes_,
        share_of_bytes(LINE_END) / some,
        distinct(hashes, rows) / some,
        1 - np.where(n_pairs > 0, distinct(pairs[together], rows[:-1][together]) / np.maximum(n_pairs, 1), 1),
        per_text(SIGNS[words.data[words.end - 1]]) / some if len(words) else np.zeros(len(size)),
        per_text(no_letter) / some,
    ]


def with_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the statistics of each row's text, as doubles."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            columns = [pa.array(np.asarray(v, float)) for v in text_statistics(block.column(1))]
            yield pa.RecordBatch.from_arrays([block.column(0), *columns], names=["key", *STATISTICS])

    schema = f"key {dict(docs.dtypes)[key]}, " + ", ".join(f"{s} double" for s in STATISTICS)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(measured, schema).withColumnRenamed("key", key)


@dataclass(frozen=True)
class Rule:
    """A conjunction of ``(statistic, is above, threshold)`` conditions and its weight."""

    conditions: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def column(self) -> Column:
        met = F.lit(True)
        for name, above, threshold in self.conditions:
            met = met & (F.col(name) > threshold if above else F.col(name) <= threshold)
        return met


def tree_rules(node, path: tuple = ()) -> Iterator[Rule]:
    """The path to every node below the root of a fitted tree."""
    if path:
        yield Rule(path)
    if node.getClass().getSimpleName() == "InternalNode":
        split = node.split()
        name, threshold = STATISTICS[split.featureIndex()], split.threshold()
        yield from tree_rules(node.leftChild(), (*path, (name, False, threshold)))
        yield from tree_rules(node.rightChild(), (*path, (name, True, threshold)))


@dataclass
class RuleScorer:
    """A logistic model over rules: ``intercept`` plus the weights of the rules that a text meets."""

    rules: list[Rule]
    intercept: float

    def column(self) -> Column:
        """The probability of label 1 as a column over the statistics."""
        total = F.lit(self.intercept)
        for rule in self.rules:
            total = total + F.when(rule.column(), rule.weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_rules(labelled: DataFrame, label: str = "quality", rows: int = TRAIN_ROWS) -> RuleScorer:
    """Fit a scorer to rows with STATISTICS and a 0/1 ``label``; other labels are ignored.

    With fewer than two classes the scorer has no rules and gives their share
    (one half without any rows).  More than about ``rows`` rows are sampled by
    a hash of their statistics, so reruns learn the same.
    """
    known = labelled.select(*STATISTICS, F.col(label).cast("double").alias("label")).filter("label in (0, 1)")
    total, ones = known.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if ones in (0, total):
        return RuleScorer([], 0.0 if not total else 4.0 if ones else -4.0)
    draw = F.pmod(F.xxhash64(*STATISTICS), F.lit(1 << 30)) / float(1 << 30)
    sample = materialize(known.filter(draw < rows / total).coalesce(4), "quality-sample")
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, labelCol="label", seed=7, minInstancesPerNode=5)
    fitted = forest.fit(vectors.transform(sample))
    rules = list(dict.fromkeys(r for tree in fitted.trees for r in tree_rules(tree._call_java("rootNode"))))
    if not rules:
        return RuleScorer([], float(np.log(ones / (total - ones))))
    names = [f"r{i}" for i in range(len(rules))]
    met = sample.select("label", *[r.column().cast("double").alias(n) for n, r in zip(names, rules, strict=True)])
    lasso = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=LASSO, maxIter=100)
    model = lasso.fit(VectorAssembler(inputCols=names, outputCol="features").transform(met))
    weights = model.coefficients.toArray()
    return RuleScorer([Rule(r.conditions, float(w)) for r, w in zip(rules, weights, strict=True) if w], float(model.intercept))


def learning_side(doc_id: Column) -> Column:
    """Two thirds of the documents are for learning; the others test what was learned."""
    return training_side(doc_id, 3, 1)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document, learned from two thirds of the labelled ones."""
    measured = materialize(with_statistics(documents(spark, tables_dir)), "text-statistics")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    scorer = fit_rules(measured.filter(learning_side(F.col("doc_id"))).join(labels, "doc_id"))
    scored = measured.withColumn("score", scorer.column())
    return scored.select(
        "doc_id", (~learning_side(F.col("doc_id"))).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
