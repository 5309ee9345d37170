"""Remove passages that repeat across documents.

A window is a run of consecutive words.  To find windows that occur in several
documents, equal windows must meet in one task.  Sending each window on its own
would copy every word as often as a window is long.  Instead, a window goes to
the bucket of its *minimiser*, one word chosen by a fixed order of all words.
Neighbouring windows mostly share their minimiser, and such a run of windows
travels as one packed string (a super-k-mer).  Each bucket unpacks its strings,
sorts the windows and compares.

The word order puts long words first.  They are rare, so no bucket fills up
with the windows around a frequent word.  Where a long word is frequent all the
same, such as a link on many pages, its windows travel one by one, each to the
bucket of its own content.  A string that several documents of a
block share travels once for all of them, which keeps passages that stand in a
large part of the corpus small.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.llm.tables import documents
from rowgate.llm.words import WORD_FACTOR, Words, blocks, gather, mix, pack, powers, run_hashes, unpack

WINDOW = 13
#: Bytes of text per bucket: its windows are sorted in one task's memory.
BUCKET_BYTES = 8_000_000
#: A minimiser with more different windows than this (at most twice as many) doesn't keep them in one bucket.
CROWD = 1_000_000
#: Documents without an id count as later than all others.
NO_ID = 2**63 - 1
#: A word's hash loses one bit per byte of length, up to this many.
LENGTH_BITS = 24

_PACKED = "bucket int, size int, packed binary"


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[: len(out) - step], out[step:])
        have += step
    return out


#: What a packed value holds: the strings and their sizes, how many documents have each, and those
#: documents' ids, row keys and positions.
_KINDS = [np.uint8, np.int32, np.int32, np.int64, np.int64, np.int32]


def window_runs(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share a minimiser: first word, the word after the last one, and the minimiser."""
    if len(words) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    rows = words.rows()
    lengths = np.minimum(words.end - words.start, LENGTH_BITS).astype(np.uint64)
    least = sliding_min(hashes >> lengths, window)
    valid = rows[: len(least)] == rows[window - 1 :]
    same = np.zeros(len(least) + 1, bool)  # window i has the minimiser of window i - 1
    same[1:-1] = valid[1:] & valid[:-1] & (least[1:] == least[:-1])
    first = np.flatnonzero(valid & ~same[:-1])
    return first, np.flatnonzero(valid & ~same[1:]) + window, least[first]


def contents(hashes: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A hash of the words ``first`` to ``stop`` (exclusive) of each run, the same wherever they stand."""
    up, down = powers(WORD_FACTOR, len(hashes))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[: len(hashes)])])
    return mix((sums[stop] - sums[first]) * down[first]) + (stop - first).astype(np.uint64)


def crowds(block: pa.RecordBatch, window: int, total: int, most: int) -> pa.RecordBatch:
    """Minimisers with more than the block's share of ``most`` windows, by its part of all ``total`` bytes.

    A minimiser has ``most`` windows at most in all the blocks that leave it out.  Equal runs count once.
    """
    words = Words(block.column(2))
    hashes = words.hashes()
    first, stop, least = window_runs(words, hashes, window)
    _, distinct = np.unique(contents(hashes, first, stop), return_index=True)
    found, where = np.unique(least[distinct], return_inverse=True)
    n = np.bincount(where, (stop - first - window + 1)[distinct], minlength=len(found)).astype(np.int64)
    many = n * total > most * len(words.data)
    return pa.RecordBatch.from_arrays([pa.array(found[many].view(np.int64)), pa.array(n[many])], names=["least", "n"])


def pack_windows(block: pa.RecordBatch, window: int, buckets: int, crowded: np.ndarray) -> pa.RecordBatch:
    """The windows of a block (``id``, ``key``, ``text``) as packed strings, one row per bucket.

    The windows of the minimisers in ``crowded`` are strings of their own, dealt out by their content.
    """
    words = Words(block.column(2))
    hashes, rows = words.hashes(), words.rows()
    first, stop, least = window_runs(words, hashes, window)
    if not len(first):
        return pa.RecordBatch.from_pylist([], pa.schema([("bucket", pa.int32()), ("size", pa.int32()), ("packed", pa.binary())]))
    alone = np.isin(least, crowded)
    count = np.where(alone, stop - first - window + 1, 1)
    number = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
    alone, least = np.repeat(alone, count), np.repeat(least, count)
    first = np.repeat(first, count) + number
    stop = np.where(alone, first + window, np.repeat(stop, count))
    content = contents(hashes, first, stop)
    bucket = (mix(np.where(alone, content, least)) % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((content, bucket))
    first, stop, content, bucket = first[order], stop[order], content[order], bucket[order]
    new = np.concatenate([[True], (content[1:] != content[:-1]) | (bucket[1:] != bucket[:-1])])[: len(first)]
    distinct = np.flatnonzero(new)
    shared = np.diff(np.concatenate([distinct, [len(first)]]))
    start = words.start[first[distinct]]
    size = words.end[stop[distinct] - 1] - start
    ids, keys = (np.asarray(block.column(i))[rows[first]] for i in (0, 1))
    position = first - words.first[rows[first]]

    found, cuts = np.unique(bucket[distinct], return_index=True)
    out = []
    for b, lo, hi in zip(found, cuts, [*cuts[1:], len(distinct)], strict=True):
        a, z = distinct[lo], distinct[hi - 1] + shared[hi - 1]
        values = [gather(words.data, start[lo:hi], size[lo:hi]), size[lo:hi], shared[lo:hi], ids[a:z], keys[a:z], position[a:z]]
        out.append((b, *pack([v.astype(k, copy=False) for v, k in zip(values, _KINDS, strict=True)])))
    number, sizes, packed = zip(*out, strict=True) if out else ((), (), ())
    columns = [pa.array(number, pa.int32()), pa.array(sizes, pa.int32()), pa.array(packed, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["bucket", "size", "packed"])


def _least_per_key(keys: np.ndarray, others: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each element, the least id among those with equal ``keys`` and ``others``."""
    order = np.argsort(keys)
    k, o = keys[order], others[order]
    new = np.concatenate([[True], k[1:] != k[:-1]])
    if (o[1:][~new[1:]] != o[:-1][~new[1:]]).any():  # different windows with one hash
        order = np.lexsort((others, keys))
        k, o = keys[order], others[order]
        new = np.concatenate([[True], (k[1:] != k[:-1]) | (o[1:] != o[:-1])])
    starts = np.flatnonzero(new)
    least = np.minimum.reduceat(ids[order], starts)
    out = np.empty(len(keys), np.int64)
    out[order] = np.repeat(least, np.diff(np.concatenate([starts, [len(keys)]])))
    return out


def repeated_runs(packed: Iterator[tuple[int, bytes]], window: int) -> Iterator[pa.RecordBatch]:
    """Runs of words of one bucket's windows that also start in an earlier document: ``key``, ``start``, ``end``."""
    parts: list[list[np.ndarray]] = []
    for size, value in packed:
        data, sizes, shared, ids, keys, positions = unpack(size, value, _KINDS)
        offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        texts = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data)])
        words = Words(texts)
        hashes, count = words.hashes(), words.per_row() - window + 1
        starts = gather(np.arange(len(words)), words.first[:-1], count)
        earliest = np.minimum.reduceat(ids, np.cumsum(shared) - shared)
        parts.append([
            run_hashes(hashes, window)[starts], run_hashes(mix(hashes), window)[starts], np.repeat(earliest, count),
            count, shared, ids, keys, positions,
        ])
    if not parts:
        return
    one, two, earliest, count, shared, ids, keys, positions = (np.concatenate(p) for p in zip(*parts, strict=True))
    del parts
    least = _least_per_key(one, two, earliest)
    first = np.cumsum(count) - count
    string = np.repeat(np.arange(len(count)), shared)  # the string of each document's copy
    step = 500_000
    for at in range(0, len(string), step):
        of = string[at : at + step]
        n = count[of]
        copy = np.repeat(np.arange(at, at + len(of)), n)
        number = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
        late = least[np.repeat(first[of], n) + number] < ids[copy]
        before = np.concatenate([[False], late[:-1] & (copy[1:] == copy[:-1])])
        after = np.concatenate([late[1:] & (copy[1:] == copy[:-1]), [False]])
        begins, ends = np.flatnonzero(late & ~before), np.flatnonzero(late & ~after)
        place = positions[copy[begins]]
        columns = [keys[copy[begins]], (place + number[begins]).astype(np.int32), (place + number[ends] + window).astype(np.int32)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "start", "end"])


def remove_repeats(docs: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and ``kept`` (the remaining words joined by blanks) of each document.

    Removed is each word inside a window of ``window`` words that also starts in
    a document with a smaller ``key`` (an integer).  A NULL text has no words.
    A NULL key counts as larger than all others, and rows with equal keys don't
    remove each other's words.  Other columns are ignored.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    keyed = rows.select(F.coalesce("id", F.lit(NO_ID)).alias("id"), F.xxhash64("id", "text").alias("key"), "text")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-total // BUCKET_BYTES))

    most = CROWD

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            yield crowds(block, window, total, most)

    # Each of them has more windows than CROWD, which bounds their number.
    windows = keyed.mapInArrow(counted, "least long, n long").groupBy("least").agg(F.sum("n").alias("n"))
    crowded = np.asarray(windows.filter(F.col("n") > most).select("least").toArrow()["least"], np.int64).view(np.uint64)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            yield pack_windows(block, window, buckets, crowded)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = ((s.as_py(), p.as_py()) for b in batches for s, p in zip(b.column(1), b.column(2), strict=True))
        yield from repeated_runs(values, window)

    runs = keyed.mapInArrow(packed, _PACKED).repartitionById(buckets, F.col("bucket")).mapInArrow(
        compared, "key long, start int, `end` int"
    )
    by_row = runs.groupBy("key").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            counts, removed, kept = [], [], []
            for words, starts, ends in zip(*[block.column(i).to_pylist() for i in (1, 2, 3)], strict=True):
                words = words.encode().split()
                gone = 0
                if starts:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, starts, 1)
                    np.subtract.at(change, ends, 1)
                    stay = np.cumsum(change[:-1]) == 0
                    gone = len(words) - int(stay.sum())
                counts.append(len(words))
                removed.append(gone)
                kept.append(b" ".join(compress(words, stay) if gone else words))
            columns = [block.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_words", "n_removed", "kept"])

    joined = keyed.join(by_row.hint("shuffle_hash"), "key", "left").select("id", "text", "starts", "ends")
    done = joined.mapInArrow(cut, "id long, n_words long, n_removed long, kept string")
    return done.select(_as_key(F.col("id")).alias(key), "n_words", "n_removed", "kept")


def _as_key(value: Column) -> Column:
    return F.when(value != NO_ID, value)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that repeat from earlier documents, and a digest of those kept."""
    cleaned = remove_repeats(documents(spark, tables_dir))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
