"""Mix the sources of a corpus to target weights.

Every source gets a target in words.  Whole passes (epochs) over a source come
first; what is left of its target is drawn from it without replacement, where
better documents have a better chance (Efraimidis and Spirakis): a document of
weight w gets the key u ** (1 / w) for a uniform random u, and documents are
taken from the highest key down until their sizes add up to the rest.

The draw needs no sorted list of a source.  Sizes are added up in equal slices
of the key range, one slice per source is found in which the target is reached,
and only the documents of that slice are put in order.  This gives a *cut* per
source, and each document's part follows from its own key and the cut.
Random numbers are hashes of the document's id, so a rerun draws the same mix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowgate.llm.tables import documents, materialize
from rowgate.operators.joins import fits_broadcast
from rowgate.llm.words import Words, blocks, byte_set

#: Weights of the sources in order of their names, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
#: Size of the mix as a share of the corpus, and the most passes over one source.
MIX_SHARE, MAX_EPOCHS = 1.5, 2
SLICES = 4096
#: A document's weight lies between this and 1.
LEAST_WEIGHT = 0.25
LETTERS = byte_set(bytes([*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100), 0x20]))


def with_sizes(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``_size`` (words in the text; NULL has none) and ``_weight`` (its quality).

    Quality is the share of letters and blanks in the text, scaled to
    LEAST_WEIGHT .. 1: markup, tables and junk have less of them than prose.
    """
    at = docs.columns.index(text)

    def sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            words = Words(block.column(at))
            letters = np.concatenate([[0], np.cumsum(LETTERS[words.data])])
            share = np.diff(letters[words.offsets]) / np.maximum(np.diff(words.offsets), 1)
            kept = [c for i, c in enumerate(block.columns) if keep_text or i != at]
            names = [n for i, n in enumerate(block.schema.names) if keep_text or i != at]
            weight = LEAST_WEIGHT + (1 - LEAST_WEIGHT) * share
            yield pa.RecordBatch.from_arrays([*kept, pa.array(words.per_row()), pa.array(weight)], [*names, "_size", "_weight"])

    kept = [f"`{n}` {kind}" for n, kind in docs.dtypes if keep_text or n != text]
    return docs.mapInArrow(sized, ", ".join([*kept, "_size long", "_weight double"]))


def sampling_key(key: Column, weight: Column, seed: int) -> Column:
    """The weighted random key of a document, 0 to 1; the highest are taken first."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return F.pow(uniform, 1 / weight)


def source_targets(totals: DataFrame) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``, one row per source.

    The mix is shared by weight.  No source gives more than MAX_EPOCHS times its
    size; the excess is shared anew by weight among the others.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in SOURCE_WEIGHTS])
    rows = totals.withColumn("_w", F.get(weights, order % len(SOURCE_WEIGHTS))).withColumn("_cap", F.col("source_size") * float(MAX_EPOCHS))
    # Sources in order of words available per weight: the first ones are used up first.
    ratio = F.col("_cap") / F.col("_w")
    everything = Window.partitionBy()
    later = Window.orderBy(F.col("_ratio"), "source").rowsBetween(0, Window.unboundedFollowing)
    rows = rows.withColumn("_ratio", ratio).withColumns({
        "_mix": MIX_SHARE * F.sum("source_size").over(everything),
        "_used": F.sum("_cap").over(everything) - F.sum("_cap").over(later),
        "_left": F.sum("_w").over(later),
    })
    level = (F.col("_mix") - F.col("_used")) / F.col("_left")
    rows = rows.withColumn("_level", F.min(F.when(F.col("_ratio") >= level, F.struct("_ratio", level.alias("at")))).over(everything)["at"])
    return rows.select("source", "source_size", F.least("_cap", F.col("_w") * F.col("_level")).alias("target"))


def source_cuts(sized: DataFrame) -> DataFrame:
    """Per source: ``source_size``, ``target``, ``_epochs``, and the cut of the fractional draw.

    ``sized`` has ``source``, ``_size`` and ``_key``.  Documents with keys above
    ``_cut`` are drawn whole.  Those at the cut share the ``_rest`` words that
    remain, by size (``_tied`` words in all).
    """
    slot = F.least(F.floor((1 - F.col("_key")) * SLICES), F.lit(SLICES - 1)).alias("_slot")
    slices = materialize(sized.groupBy("source", slot).agg(F.sum("_size").alias("_n")), "mix-slices")
    targets = source_targets(slices.groupBy("source").agg(F.sum("_n").alias("source_size")))
    epochs = F.coalesce(F.floor(F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size"))), F.lit(0))
    plan = targets.withColumn("_epochs", epochs).withColumn(
        "_rest", F.floor(F.col("target") - F.col("_epochs") * F.col("source_size")).cast("long")
    )
    plan = materialize(plan, "mix-targets")

    def same(a: DataFrame, b: DataFrame) -> Column:
        return a["source"].eqNullSafe(b["source"])

    before = F.coalesce(
        F.sum("_n").over(Window.partitionBy("source").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    reached = slices.withColumn("_before", before)
    reached = reached.join(plan.select("source", "_rest"), same(reached, plan)).drop(plan["source"])
    reached = reached.filter((F.col("_before") <= F.col("_rest")) & (F.col("_rest") < F.col("_before") + F.col("_n")))
    last = sized.withColumn("_slot", slot)
    last = last.join(reached, same(last, reached) & (last["_slot"] == reached["_slot"])).drop(reached["source"])
    last = last.groupBy("source", "_key", "_before", "_rest").agg(F.sum("_size").alias("_tied"))
    above = F.sum("_tied").over(Window.partitionBy("source").orderBy(F.desc("_key")).rowsBetween(Window.unboundedPreceding, 0))
    left = F.col("_rest") - F.col("_before") - above + F.col("_tied")
    cuts = last.withColumn("_left", left).filter((F.col("_left") >= 0) & (F.col("_left") < F.col("_tied"))).select(
        F.col("source").alias("_s"), F.col("_key").alias("_cut"), "_tied", F.col("_left").alias("_last")
    )
    joined = plan.join(cuts, plan["source"].eqNullSafe(cuts["_s"]), "left")
    return joined.select("source", "source_size", "target", "_epochs", "_cut", "_tied", "_last")


def mix_sources(docs: DataFrame, seed: int = 0, keep_text: bool = True) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``epochs`` and ``taken`` to every document.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are kept,
    but those named like an added one are replaced.  ``taken`` is the number of
    words that the mix takes from the document, repeats counted: whole copies,
    and for the document at the cut its first words, so that a source meets its
    target to the word.  NULL is a source of its own.  Equal ids draw equal
    keys; documents tied at the cut share what is left of the target.
    """
    added = ["size", "source_size", "target", "epochs", "taken"]
    docs = docs.drop(*added, "_size", "_weight", "_key")
    sized = with_sizes(docs, keep_text=keep_text).withColumn("_key", sampling_key(F.col("doc_id"), F.col("_weight"), seed))
    if not keep_text:
        sized = materialize(sized, "mix-sizes")
        small = sized
    else:
        small = materialize(sized.select("source", "_size", "_key"), "mix-sizes")
    cuts = source_cuts(small).withColumnRenamed("source", "_source")
    part = F.when(F.col("_cut").isNull(), F.lit(0)).when(F.col("_key") > F.col("_cut"), F.col("_size")).when(
        F.col("_key") == F.col("_cut"), F.floor(F.col("_last") * F.col("_size") / F.col("_tied"))
    ).otherwise(0)
    if fits_broadcast(cuts):  # one row for each source, so documents stay where they are
        cuts = F.broadcast(cuts)
    return sized.join(cuts, sized["source"].eqNullSafe(cuts["_source"]), "left").select(
        *[c for c in docs.columns if keep_text or c != "text"],
        F.col("_size").alias("size"), F.col("source_size").cast("long").alias("source_size"), "target",
        F.col("_epochs").cast("int").alias("epochs"),
        (F.col("_epochs") * F.col("_size") + part).cast("long").alias("taken"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = documents(spark, tables_dir).select("doc_id", "source", "text")
    return mix_sources(docs, keep_text=False).select("doc_id", "size", "source_size", "target", "taken", "source", "epochs")
