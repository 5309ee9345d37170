"""Find benchmark passages in a corpus through a positional inverted index.

Each benchmark item is a list of windows (runs of consecutive words), and the
question is which documents contain one.  The work goes from rare to frequent:

1. count how often the benchmark's words occur in the corpus, and name each
   window's rarest word its *anchor* (a window with an absent word can't occur);
2. store an index of postings (document, word, position) for benchmark words
   that stand close enough to an anchor to share a window with it;
3. start from the anchors' postings: the distance between a word's position in
   the document and its offset in the item says where the item would begin, and
   the other words' lists, shifted by their offsets, are intersected there.

Runs of matching offsets as long as a window are exact phrases.  Places where
most of the item's words stand as in the item, but no whole window does, are
reported as proximity matches.

Tasks learn which words matter from bitmaps of fixed size, so nothing that
grows with the benchmark is broadcast; the joins that follow are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowgate.llm.tables import documents, materialize
from rowgate.llm.words import Words, blocks, byte_set
from rowgate.session import read_table

#: Words are runs of digits, letters and bytes beyond ASCII.
BREAKS = byte_set(bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
WINDOW = 13
#: Share of an item's words that must stand in place for a proximity match.
NEAR_SHARE = 0.8
#: A bitmap has 2**SLOT_BITS bits: half a megabyte, however many words there are.
SLOT_BITS = 22
_BITMAP_BITS = 32_768  # that each row of Spark's bitmap aggregation holds


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def term_bitmap(terms: DataFrame) -> np.ndarray:
    """Which of the 2**SLOT_BITS slots hold a word of ``terms`` (column ``term``)."""
    slot = F.shiftrightunsigned("term", 64 - SLOT_BITS) + 1
    parts = terms.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    bitmap = np.zeros(1 << SLOT_BITS, bool)
    for bucket, bits in parts.collect():  # 2**SLOT_BITS / 32768 rows at most
        at = (bucket - 1) * _BITMAP_BITS
        bitmap[at : at + _BITMAP_BITS] = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
    return bitmap


def item_words(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """One row per word of each item: ``item``, ``item_id`` (as string), ``n``, ``offset``, ``term``.

    Items repeated as a whole count once; texts without words give no rows.
    """
    names = ["item", "item_id", "n", "offset", "term"]

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            found = Words(block.column(2), BREAKS, lower=True)
            rows = found.rows()
            columns = [
                block.column(0).take(pa.array(rows)), block.column(1).take(pa.array(rows)),
                pa.array(found.per_row()[rows].astype(np.int32)),
                pa.array((np.arange(len(found)) - found.first[rows]).astype(np.int32)),
                pa.array(found.hashes().view(np.int64)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    rows = items.select(F.col(item_id).cast("string").alias("item_id"), F.col(text).alias("text")).distinct()
    rows = rows.select(F.xxhash64("item_id", "text").alias("item"), "item_id", "text")
    return rows.mapInArrow(words, "item long, item_id string, n int, offset int, term long")


def term_frequencies(docs: DataFrame, wanted: np.ndarray, text: str) -> DataFrame:
    """How often words whose slots are ``wanted`` occur in the corpus: ``term``, ``frequency``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            hashes = Words(block.column(0), BREAKS, lower=True).hashes()
            terms, counts = np.unique(hashes[wanted[_slots(hashes)]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts)], names=["term", "n"])

    counts = docs.select(F.col(text).alias("text")).mapInArrow(counted, "term long, n long")
    return counts.groupBy("term").agg(F.sum("n").alias("frequency"))


def anchors(words: DataFrame, frequencies: DataFrame, window: int) -> DataFrame:
    """The rarest word of every window that can occur: distinct ``item``, ``offset``, ``term``, ``n``, ``item_id``."""
    rare = words.join(frequencies, "term", "left").withColumn("frequency", F.coalesce("frequency", F.lit(0)))
    ahead = Window.partitionBy("item").orderBy("offset").rowsBetween(0, window - 1)
    least = F.min(F.struct("frequency", "offset", "term")).over(ahead)
    whole = F.col("offset") <= F.greatest(F.col("n") - window, F.lit(0))
    return (
        rare.withColumn("_a", least).filter(whole & (F.col("_a.frequency") > 0))
        .select("item", "item_id", "n", "_a.offset", "_a.term").distinct()
    )


def posting_rows(docs: DataFrame, key: str, text: str, terms: np.ndarray, starts: np.ndarray, window: int) -> DataFrame:
    """One row per document: ``key``, ``n_words`` and ``postings`` of ``terms`` within a window of ``starts``."""
    posting = pa.struct([("term", pa.int64()), ("position", pa.int32())])

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            words = Words(block.column(1), BREAKS, lower=True)
            hashes, rows = words.hashes(), words.rows()
            slots = _slots(hashes)
            near = np.zeros(len(words) + 1, np.int64)
            at = np.flatnonzero(starts[slots])
            np.add.at(near, np.maximum(at - window + 1, 0), 1)
            np.add.at(near, np.minimum(at + window, len(words)), -1)
            kept = np.flatnonzero((np.cumsum(near[:-1]) > 0) & terms[slots])
            values = pa.StructArray.from_arrays(
                [pa.array(hashes[kept].view(np.int64)), pa.array((kept - words.first[rows[kept]]).astype(np.int32))],
                fields=list(posting),
            )
            cuts = pa.array(np.searchsorted(kept, words.first).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [block.column(0), pa.array(words.per_row()), pa.ListArray.from_arrays(cuts, values)],
                names=["key", "n_words", "postings"],
            )

    kind = dict(docs.dtypes)[key]
    schema = f"key {kind}, n_words long, postings array<struct<term:long,position:int>>"
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(indexed, schema)


def find_items(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Search every document for every item; ``items`` has ``item_id`` and ``text``.

    Returns two tables.  The first has a row per document: ``row``, ``key``,
    ``n_words``.  The second has the matches: ``row``, ``item_id``, ``start``
    and ``end`` (word positions, end exclusive) and ``exact``.  An exact match
    covers ``window`` or more consecutive item words (an item of fewer words:
    all of them).  A NULL text has no words.  Repeated documents each get a row;
    other columns are ignored.
    """
    words = materialize(item_words(items), "item-words")
    frequencies = term_frequencies(docs, term_bitmap(words), text)
    starts = materialize(anchors(words, frequencies, window), "anchors")
    index = posting_rows(docs, key, text, term_bitmap(words), term_bitmap(starts), window)
    index = materialize(index.withColumn("row", F.monotonically_increasing_id()), "postings")

    postings = index.select("row", F.explode("postings").alias("_p")).select("row", "_p.term", "_p.position")
    begin = F.col("position") - F.col("offset")
    places = postings.join(starts, "term").select("row", "item", begin.alias("begin")).distinct()
    found = (
        places.join(words, "item").withColumn("position", F.col("begin") + F.col("offset"))
        .join(postings, ["row", "position", "term"], "left_semi")
    )
    place = ["row", "item", "item_id", "n", "begin"]
    order = F.row_number().over(Window.partitionBy(*place).orderBy("offset"))
    runs = found.withColumn("_run", F.col("offset") - order).groupBy(*place, "_run").agg(
        F.min("position").alias("start"), (F.max("position") + 1).alias("end")
    )
    length = F.col("end") - F.col("start")
    at = Window.partitionBy(*place)
    matched, longest = F.sum(length).over(at), F.max(length).over(at)
    enough = F.least(F.lit(window), F.col("n"))
    matches = runs.withColumns({"exact": length >= enough, "_near": (longest < enough) & (matched >= NEAR_SHARE * F.col("n"))})
    return index.select("row", F.col("key").alias(key), "n_words"), matches.filter("exact or _near").select(
        "row", "item_id", "start", "end", "exact"
    )


def covered_words(matches: DataFrame) -> DataFrame:
    """Per ``row``: words inside any match (``n_hit``) and the sorted ``items`` matched."""
    earlier = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest(F.col("start"), F.coalesce(F.max("end").over(earlier), F.lit(0)))
    return matches.withColumn("_fresh", F.greatest(fresh, F.lit(0))).groupBy("row").agg(
        F.sum("_fresh").cast("long").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items")
    )


def contaminated(n_hit: Column, n_words: Column) -> Column:
    """A document is contaminated when benchmark passages make up a twentieth of its words."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is text of the ``benchmark`` table, and of which items."""
    docs, matches = find_items(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    hits = covered_words(matches.filter("exact"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return docs.join(hits, "row", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        contaminated(n_hit, F.col("n_words")).alias("contaminated"),
    )
