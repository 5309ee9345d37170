"""Groups of near-duplicate texts by circulant MinHash.

A text is the set of its word shingles, and two texts are linked when their
sets' Jaccard similarity reaches a threshold.  The work runs in four steps:

1. *Signatures.*  Classic MinHash draws a new permutation for each coordinate.
   Here there are two: the first scrambles the shingles once, the second is
   shifted round by one place per coordinate.  Texts with equal sets form one
   class, which is handled once from here on.
2. *Buckets.*  Signatures are cut into bands; classes that agree on a whole band
   share a bucket.  Buckets with the same members are kept once.
3. *Links.*  Each bucket is checked on the full sets.  Only links that join
   parts not yet connected are returned, one less than there are members at
   most.  A large bucket is cut into parts, and each pair of parts is a cell of
   bounded size of its own, so every pair of members is still covered.
4. *Components* of the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.llm.tables import documents, materialize
from rowgate.llm.words import Words, blocks, mix, run_hashes
from rowgate.operators.components import LABEL, linked_components

SHINGLE_WORDS = 5
#: Link texts whose sets share this many percent of all their shingles.
SIMILAR_PERCENT = 80
#: A pair at 80 % misses all of 22 bands of 4 rows with a chance of 1 in 100,000.
BANDS, BAND_ROWS = 22, 4
#: Members of one part of a large bucket.
PART = 512
#: Documents without an id count as larger than all others.
NO_ID = 2**63 - 1


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted hashes, and where each text's part begins.

    A text of fewer words than a shingle has is one shingle; one without words has none.
    """
    words = Words(texts, lower=True)
    hashes, rows, count = words.hashes(), words.rows(), words.per_row()
    runs = run_hashes(hashes, length)
    whole = rows[: len(runs)] == rows[length - 1 :] if len(runs) else np.zeros(0, bool)
    short = np.flatnonzero((count > 0) & (count < length))
    alone = [mix(run_hashes(hashes[words.first[i] : words.first[i + 1]], int(count[i])) + np.uint64(count[i])) for i in short]
    values = np.concatenate([runs[whole], *alone])
    owner = np.concatenate([rows[: len(runs)][whole], short])
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    values, owner = values[new], owner[new]
    return values, np.searchsorted(owner, np.arange(len(texts) + 1))


def scramble(x: np.ndarray) -> np.ndarray:
    """A permutation of all 32-bit numbers."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x7FEB352D)
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x846CA68B)
    return x ^ (x >> np.uint32(16))


def signatures(values: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Circulant MinHash coordinates, ``size`` per non-empty set of shingles.

    Coordinate k is the least place of any element once the second permutation
    has been shifted round by k.
    """
    placed = scramble((values >> np.uint64(32)).astype(np.uint32) ^ np.uint32(0x9E3779B9))
    starts = first[:-1][np.diff(first) > 0]
    out = np.empty((len(starts), size), np.uint32)
    for k in range(size if len(starts) else 0):
        out[:, k] = np.minimum.reduceat(scramble(placed + np.uint32(k)), starts)
    return out


def set_classes(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set: equal sets have equal names."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values))])
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _sketch(texts: DataFrame, length: int) -> DataFrame:
    """``id``, ``n_shingles``, ``class`` and ``bands`` of each text; without shingles the last two are NULL."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            values, first = shingle_sets(block.column(1), length)
            count = np.diff(first)
            found = signatures(values, first, BANDS * BAND_ROWS).reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
            bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), found.shape[:2])
            for row in range(BAND_ROWS):
                bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + found[:, :, row])
            cuts = np.concatenate([[0], np.cumsum((count > 0) * BANDS)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(cuts), pa.array(bands.reshape(-1).view(np.int64)))
            columns = [block.column(0), pa.array(count), pa.array(set_classes(values, first), mask=count == 0), lists]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_shingles", "class", "bands"])

    return texts.mapInArrow(sketched, "id long, n_shingles long, class long, bands array<long>")


def _cells(classes: DataFrame) -> DataFrame:
    """Which classes to compare: ``cell``, ``class``."""
    entries = classes.select("class", F.explode("bands").alias("band"))
    buckets = (
        entries.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("class")).alias("_m"), F.min("class").alias("_c"))
        .filter("n > 1")
        .groupBy("n", "_m", "_c").agg(F.min("band").alias("band"))  # buckets with the same members
        .select("band", F.ceil(F.col("n") / PART).cast("int").alias("parts"))
    )
    own = F.pmod(F.xxhash64("class", F.lit(1)), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return entries.join(buckets, "band").select("band", "class", own.alias("own"), other.alias("other")).select(
        F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "class"
    )


def joining_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets that connect all that any links connect, without rings.

    A set is compared with all others at once through the lists of which sets
    hold each element.  Members of the largest connected part need no turn of
    their own: the others' turns cover every pair that could still matter.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    if n == 2:
        shared = len(np.intersect1d(sets[0], sets[1], assume_unique=True)) if 100 * sizes.min() >= percent * sizes.max() else 0
        return [(0, 1)] if 100 * shared >= percent * (sizes.sum() - shared) else []
    first = np.concatenate([[0], np.cumsum(sizes)])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    holder = np.repeat(np.arange(n), sizes)[order]
    ordered = values[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    held = np.diff(np.concatenate([starts, [len(values)]]))
    element = np.empty(len(values), np.int64)
    element[order] = np.repeat(np.arange(len(starts)), held)
    label, done, links = np.arange(n), np.zeros(n, bool), []
    while True:
        largest = np.bincount(label).argmax()
        waiting = np.flatnonzero(~done & (label != largest))
        if not len(waiting):
            return links
        i = waiting[0]
        done[i] = True
        mine = element[first[i] : first[i + 1]]
        size = held[mine]
        at = np.repeat(starts[mine] - (np.cumsum(size) - size), size) + np.arange(int(size.sum()))
        shared = np.bincount(holder[at], minlength=n)
        similar = np.flatnonzero((100 * shared >= percent * (sizes + sizes[i] - shared)) & (label != label[i]))
        for part in np.unique(label[similar]):
            links.append((int(i), int(similar[label[similar] == part][0])))
        label[np.isin(label, label[similar])] = label[i]


def _links(members: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between the classes of each cell; ``members`` has ``cell``, ``class``, ``shingles``."""

    def cell_links(names: list[int], sets: list[bytes]) -> list[tuple[int, int]]:
        distinct = dict(zip(names, sets, strict=True))
        if len(distinct) < 2:
            return []
        names = list(distinct)
        found = joining_links([np.frombuffer(distinct[c], np.uint64) for c in names], percent)
        return [(names[i], names[j]) for i, j in found]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, names, sets = None, [], []
        for batch in batches:
            found = []
            for c, name, shingles in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                if c != cell:
                    found += cell_links(names, sets)
                    cell, names, sets = c, [], []
                names.append(name)
                sets.append(shingles)
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])
        last = cell_links(names, sets)
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in last], pa.int64()) for i in (0, 1)], names=["a", "b"])

    together = members.select("cell", "class", "shingles").repartition("cell").sortWithinPartitions("cell")
    return together.mapInArrow(compared, "a long, b long")


def _sets(texts: DataFrame, length: int) -> DataFrame:
    """``class`` and ``shingles`` (sorted 64-bit hashes as bytes) of each text with any."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            values, first = shingle_sets(block.column(0), length)
            some = np.flatnonzero(np.diff(first))
            names = set_classes(values, first)[some]
            sets = [values[first[i] : first[i + 1]].tobytes() for i in some]
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(sets, pa.binary())], names=["class", "shingles"])

    return texts.select("text").mapInArrow(listed, "class long, shingles binary")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of each row of ``docs``.

    Letters A to Z count as small ones.  Texts are in one component when a chain
    of links joins them; its id is the smallest ``key`` (an integer) among them.
    A text without words, or NULL, is linked with nothing.  A NULL key counts as
    larger than all others.  Repeated rows are in the same component; other
    columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text).alias("text"))
    sketches = materialize(_sketch(texts, shingle_words), "sketches")
    classes = sketches.filter("class is not null").groupBy("class").agg(F.min(F.struct("id", "bands")).alias("_r"))
    classes = materialize(classes.select("class", "_r.id", "_r.bands"), "classes")
    cells = materialize(_cells(classes), "cells")
    wanted = classes.join(cells.select("class").distinct(), "class", "left_semi").select("id").distinct()
    sets = _sets(texts.join(wanted.hint("shuffle_hash"), "id", "left_semi"), shingle_words)
    links = _links(cells.join(sets, "class"), percent)
    parts = linked_components(links, "a", "b").withColumnRenamed("node", "class")

    named = classes.select("class", "id").join(parts, "class", "left").withColumn(LABEL, F.coalesce(LABEL, "class"))
    smallest = named.groupBy(LABEL).agg(F.min("id").alias("component_id"))
    components = named.join(smallest, LABEL).select("class", "component_id")
    found = sketches.select("id", "n_shingles", "class").join(components, "class", "left")
    component = F.coalesce("component_id", "id")
    return found.select(
        F.when(F.col("id") != NO_ID, F.col("id")).alias(key), "n_shingles", F.when(component != NO_ID, component).alias("component_id")
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of each document by shingles of four words, and whether the document stays."""
    found = near_duplicate_groups(documents(spark, tables_dir), shingle_words=4)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
