"""Hard negatives: rows of another label that score nearly as high as a true match.

Scores are exact integer inner products, found by table lookups.  Each anchor vector
is cut into groups of eight components, and the sums of all 256 subsets of a group are
tabulated.  The integers of a candidate are stored bit by bit: one byte holds one bit
of eight components, and so is the place in the table.  Adding the looked-up sums of
all groups, and doubling the total from one bit to the next, gives the inner product.

Anchors are a stated part of all rows.  They go out in batches of bounded size, and
every batch is scored against all rows where these lie, so no candidate vector is ever
shuffled; a task only passes on what can still rank.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowgate.llm.tables import materialize

#: Components that share a byte, and so a table.
GROUP = 8
#: A batch of anchors has about this many bytes.
BATCH_BYTES = 16_000_000
#: Tables are made for so many anchors at a time, and rows scored so many at a time.
ANCHORS, ROWS = 128, 4096

FOUND_SCHEMA = "anchor_id long, place int, id long, score long"
FOUND_ARROW = pa.schema([("anchor_id", pa.int64()), ("place", pa.int32()), ("id", pa.int64()), ("score", pa.int64())])


def subset_sums(vectors: np.ndarray) -> np.ndarray:
    """For each group of eight components: the sum of each subset, for each vector (groups, 256, vectors)."""
    count, size = vectors.shape
    groups = -(-size // GROUP)
    parts = np.zeros((groups * GROUP, count), np.int64)
    parts[:size] = vectors.T
    parts = parts.reshape(groups, GROUP, count)
    table = np.zeros((groups, 1 << GROUP, count), np.int64)
    for k in range(GROUP):
        table[:, 1 << k : 2 << k] = table[:, : 1 << k] + parts[:, k, None]
    return table


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Integers bit by bit, the sign first: one byte per eight components (planes, rows, groups)."""
    reach = max(int(vectors.max(initial=0)), -int(vectors.min(initial=0)) - 1, 0)
    return np.stack([np.packbits((vectors >> k & 1).astype(bool), axis=1, bitorder="little") for k in range(reach.bit_length(), -1, -1)])


def table_scores(table: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """The inner products of the tabulated vectors (columns) with the stored ones (rows)."""
    total = np.zeros((planes.shape[1], table.shape[2]), np.int64)
    for number, plane in enumerate(planes):
        total += total
        for group in range(plane.shape[1]):
            total += table[group][plane[:, group]]
        if number == 0:  # the sign bit counts against all others
            np.negative(total, out=total)
    return total


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """A list column as rows of ``size`` integers; vectors that are shorter end in zeros."""
    out = np.zeros((len(column), size), np.int64)
    lengths = column.value_lengths().to_numpy()
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy()
    return out


@dataclass
class Batch:
    """Anchors with, for each, up to ``len(low[0])`` score ranges to search."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Search:
    """Finds, for each anchor and score range, the first rows that have the anchor's label, or have another."""

    def __init__(self, anchors, size: int, same_label: bool, count: int):
        self.anchors, self.size, self.same_label, self.count = anchors, size, same_label, count

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch: Batch = self.anchors.value
        for rows in batches:
            for at in range(0, rows.num_rows, ROWS):
                part = rows.slice(at, ROWS).sort_by("id")
                ids, labels = (part.column(c).to_numpy() for c in ("id", "label"))
                planes = bit_planes(_matrix(part.column("vector"), self.size))
                found = [self._best(batch, slice(a, a + ANCHORS), ids, labels, planes) for a in range(0, len(batch.ids), ANCHORS)]
                yield pa.RecordBatch.from_arrays([np.concatenate(x) for x in zip(*found, strict=True)], schema=FOUND_ARROW)

    def _best(self, batch: Batch, some: slice, ids: np.ndarray, labels: np.ndarray, planes: np.ndarray):
        own = batch.ids[some, None]
        allowed = ((batch.labels[some, None] == labels) == self.same_label) & (own != ids)
        scores = table_scores(subset_sums(batch.vectors[some]), planes).T
        # Rows come by id, and the sort is stable, so of equal scores the smaller id comes first.
        order = np.lexsort((-scores, ~allowed), axis=1)
        scores, allowed, ids = (np.take_along_axis(x, order, 1) for x in (scores, allowed, np.broadcast_to(ids, scores.shape)))
        out = []
        for place in range(batch.low.shape[1]):
            low, high = batch.low[some, place, None], batch.high[some, place, None]
            first = (allowed & (scores > high)).sum(1)[:, None]
            take = np.minimum(first + np.arange(self.count), scores.shape[1] - 1)
            score = np.take_along_axis(scores, take, 1)
            good = (first + np.arange(self.count) < allowed.sum(1)[:, None]) & (score >= low) & (score <= high)
            anchor = np.broadcast_to(own, good.shape)
            out.append((anchor[good], np.full(good.sum(), place, np.int32), np.take_along_axis(ids, take, 1)[good], score[good]))
        return [np.concatenate(x) for x in zip(*out, strict=True)]


def _first(found: DataFrame, count: int, *keys: str) -> DataFrame:
    """The ``count`` highest scores of each key, ties by smaller id, ranked from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def integer_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``id, label, vector`` with components as integers, without rows that lack a label or a finite vector."""
    usable = F.col("label").isNotNull() & F.col("vector").isNotNull() & F.col("id").isNotNull()
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return rows.filter(usable & finite).select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole.alias("vector"))


def mine_hard_negatives(
    rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, share: tuple[int, int] = (30, 90), scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its best matches, the best rows of another label within a range of scores.

    ``rows`` has ``id``, ``label`` and ``vector``; other columns are ignored.  ``anchor`` is a condition on
    ``id``.  Components count as ``floor(scale * x)``, a score is the inner product of these integers, and
    ties go to the smaller id.  An anchor's positives are its first ``positives`` rows of the same label.
    A negative scores between ``share[0]`` and ``share[1]`` percent of the positive; the first ``negatives``
    are returned as ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows with a NULL id, label, vector or component, or an infinite one, take no part.  A shorter vector
    counts as ending in zeros.  A row that repeats an anchor's id is no partner of it; of rows that repeat
    another id, each takes a rank.  Scores must fit 64 bits.  Without anchors the result is empty.
    """
    vectors = materialize(integer_vectors(rows, scale), "vectors")
    anchors = vectors.filter(anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.*")
    count, size = anchors.count(), vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    parts = -(-count * 8 * max(size, 1) // BATCH_BYTES)
    mined = [_mine_batch(vectors, anchors.filter(F.pmod(F.xxhash64("id"), F.lit(parts)) == k), size, positives, negatives, share) for k in range(parts)]
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return reduce(DataFrame.unionByName, mined) if mined else rows.sparkSession.createDataFrame([], columns)


def _mine_batch(vectors: DataFrame, anchors: DataFrame, size: int, positives: int, negatives: int, share: tuple[int, int]) -> DataFrame:
    spark = vectors.sparkSession
    table = anchors.orderBy("id").toArrow().combine_chunks()
    ids, labels = (table.column(c).to_numpy() for c in ("id", "label"))
    matrix = _matrix(pa.concat_arrays(table.column("vector").chunks), size) if len(ids) else np.zeros((0, size), np.int64)
    ends = np.iinfo(np.int64)
    anything = Batch(ids, labels, matrix, np.full((len(ids), 1), ends.min), np.full((len(ids), 1), ends.max))
    search = Search(spark.sparkContext.broadcast(anything), size, True, positives)
    found = _first(vectors.mapInArrow(search, FOUND_SCHEMA), positives, "anchor_id")
    matches = materialize(found.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    low, high = np.full((len(ids), positives), 1, np.int64), np.zeros((len(ids), positives), np.int64)
    best = matches.select("anchor_id", "place", "positive_score").toArrow()
    row, place = np.searchsorted(ids, best.column("anchor_id").to_numpy()), best.column("place").to_numpy()
    for at, column, score in zip(row.tolist(), place.tolist(), best.column("positive_score").to_pylist(), strict=True):
        if score >= 0:
            low[at, column], high[at, column] = -(-share[0] * score // 100), share[1] * score // 100
    search = Search(spark.sparkContext.broadcast(Batch(ids, labels, matrix, low, high)), size, False, negatives)
    found = _first(vectors.mapInArrow(search, FOUND_SCHEMA), negatives, "anchor_id", "place")
    return found.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).join(matches, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
