"""Identify the language of texts with a string kernel.

Two texts are alike when they share many character n-grams.  The kernel counts
the n-grams of one to three bytes that occur in both (present or not, however
often), scaled to 1 for equal sets.  A classifier needs the kernel between each
text and the training texts; the Nystroem method replaces these by a fixed
number of *landmark* texts.  One ridge regression per language on that basis
gives a linear rule, so scoring a batch of texts is two matrix products.

Training uses about TRAIN_ROWS different labelled texts, and more where there are so
many languages that each would have fewer than TRAIN_EACH (whole texts, reduced to
their n-grams on the executors); scoring reads all texts in full.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.llm.tables import documents, training_side
from rowgate.llm.words import blocks, offsets_of

UNKNOWN = "und"
GRAMS = (1, 2, 3)
#: n-grams are hashed to this many features.
FEATURE_BITS = 13
LANDMARKS = 192
TRAIN_ROWS = 6000
#: With many languages, each has so many landmarks and training texts.
LANDMARKS_EACH = 2
TRAIN_EACH = 20
RIDGE = 1.0
ROWS_AT_ONCE = 256

ASCII_LETTER = re.compile(rb"[A-Za-z]")
#: Small letters, bytes beyond ASCII, and a blank for everything else.
FOLDED = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)


def presence(texts: pa.Array) -> np.ndarray:
    """Which hashed n-grams occur in each text: a row of booleans per text."""
    offsets = offsets_of(texts)
    base, end = int(offsets[0]), int(offsets[-1])
    found = np.zeros((len(texts), 1 << FEATURE_BITS), bool)
    if end == base:
        return found
    data = FOLDED[np.frombuffer(texts.buffers()[2], np.uint8)[base:end]]
    offsets = offsets - base
    flat = found.reshape(-1)
    starts = (np.repeat(np.arange(len(texts)), np.diff(offsets)) << FEATURE_BITS).astype(np.int64)
    code = np.zeros(len(data), np.uint32)
    for n in range(1, max(GRAMS) + 1):
        code = code[: len(data) - n + 1] * np.uint32(256) + data[n - 1 :]
        if n not in GRAMS or not len(code):
            continue
        slot = (code * np.uint32(2654435761) + np.uint32(n * 40503)) >> np.uint32(32 - FEATURE_BITS)
        inside = np.ones(len(code), bool)
        for back in range(1, n):  # n-grams that run into the next text
            edges = offsets[1:-1] - back
            inside[edges[(edges >= 0) & (edges < len(code))]] = False
        flat[(starts[: len(code)] + slot)[inside]] = True
    return found


def has_letter(text: bytes) -> bool:
    return bool(ASCII_LETTER.search(text)) or any(map(str.isalpha, text.decode()))


@dataclass
class KernelClassifier:
    """Landmark texts and the weight of each for every language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    @staticmethod
    def scaled(found: np.ndarray) -> np.ndarray:
        rows = found.astype(np.float32)
        return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))

    @classmethod
    def fit(cls, found: np.ndarray, labels: list[str], landmarks: int = LANDMARKS) -> KernelClassifier:
        """Ridge regression of one language against the rest, for each language."""
        languages = sorted(set(labels))
        # Landmarks alternate between the languages, so that rare ones have some too.
        rank: dict[str, int] = {}
        order = []
        for i, label in enumerate(labels):
            rank[label] = rank.get(label, -1) + 1
            order.append((rank[label], label, i))
        landmarks = max(landmarks, LANDMARKS_EACH * len(languages))
        marks = cls.scaled(found[[i for _, _, i in sorted(order)[:landmarks]]])
        values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
        kept = values > 1e-6 * values.max()
        basis = vectors[:, kept] / np.sqrt(values[kept])
        kernel = [cls.scaled(found[at : at + ROWS_AT_ONCE]) @ marks.T for at in range(0, len(found), ROWS_AT_ONCE)]
        x = np.concatenate(kernel) @ basis
        y = np.array([[float(label == k) for k in languages] for label in labels])
        per_label = y.sum(axis=0)
        importance = (y / per_label).sum(axis=1) * len(labels) / len(languages)
        xw = x * importance[:, None]
        solution = np.linalg.solve(x.T @ xw + RIDGE * np.eye(x.shape[1]), xw.T @ y)
        return cls(languages, marks, (basis @ solution).astype(np.float32))

    def scores(self, found: np.ndarray) -> np.ndarray:
        """Support for each language, about 1 for a typical text of it and 0 for others."""
        return (self.scaled(found) @ self.landmarks.T) @ self.weights


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", rows: int = TRAIN_ROWS) -> KernelClassifier | None:
    """Learn from a sample of ``labelled`` with about as many texts of each language; None without any.

    The sample is drawn by a hash of the text, so reruns learn the same.  Copies of a text count once.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).filter("text != '' and lang is not null")
    counts = known.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect()
    if not counts:
        return None
    quota = max(rows / len(counts), TRAIN_EACH)
    shares = labelled.sparkSession.createDataFrame([(c["lang"], min(1.0, quota / c["count"])) for c in counts], "lang string, share double")
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            for at in range(0, block.num_rows, ROWS_AT_ONCE):
                part = block.slice(at, ROWS_AT_ONCE)
                packed = [row.tobytes() for row in np.packbits(presence(part.column(0)), axis=1)]
                yield pa.RecordBatch.from_arrays([part.column(1), pa.array(packed, pa.binary())], names=["lang", "bits"])

    sample = known.join(F.broadcast(shares), "lang").filter(draw < F.col("share")).select("text", "lang").distinct()
    found = sorted(tuple(r) for r in sample.mapInArrow(features, "lang string, bits binary").collect())
    if not found:
        return None
    bits = np.unpackbits(np.frombuffer(b"".join(bytes(b) for _, b in found), np.uint8).reshape(len(found), -1), axis=1)
    return KernelClassifier.fit(bits.astype(bool), [label for label, _ in found])


def identify(docs: DataFrame, model: KernelClassifier | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row; columns of these names are replaced.

    A text that is NULL or has no letter, and every text without a model, gets
    ``und`` with score 0.
    """
    docs = docs.drop("lang_pred", "score")
    at = docs.columns.index(text)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            texts = block.column(at)
            names, scores = [], []
            for start in range(0, block.num_rows, ROWS_AT_ONCE):
                part = texts.slice(start, ROWS_AT_ONCE)
                letters = [t is not None and has_letter(t) for t in part.cast(pa.binary()).to_pylist()]
                support = model.scores(presence(part)) if model else np.zeros((len(part), 1))
                best = support.argmax(axis=1)
                top = np.clip(support.max(axis=1), 0, 1).astype(float)
                names += [model.languages[b] if ok and model else UNKNOWN for b, ok in zip(best, letters, strict=True)]
                scores += [s if ok else 0.0 for s, ok in zip(top, letters, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*block.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=[*block.schema.names, "lang_pred", "score"],
            )

    schema = ", ".join(f"`{n}` {kind}" for n, kind in docs.dtypes)
    return docs.mapInArrow(scored, f"{schema}, lang_pred string, score double")


def learning_side(doc_id: Column) -> Column:
    """Two thirds of the documents are for learning; the others test what was learned."""
    return training_side(doc_id, 3, 1)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from the labels of two thirds of them."""
    docs = documents(spark, tables_dir)
    model = train(docs.filter(learning_side(F.col("doc_id"))))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (~learning_side(F.col("doc_id"))).alias("held_out"), "lang_pred", "score")
