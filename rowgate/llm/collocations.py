"""Phrases whose words stand together more often than their parts would suggest.

A phrase has two to four words and never crosses punctuation or a line break.
Everything is counted exactly, in these steps:

1. Blocks of texts of one language become numbers of words.  Each block sends its
   distinct words with their counts, never its tokens, to the vocabulary.
2. A phrase is at most as frequent as its words, so only words that are frequent
   enough get a number; all others end a piece just like punctuation.
3. Each block counts its pairs of neighbouring words in quotient filters, one for
   each range of the permuted pairs.  Filters of the same range are merged, and
   every block learns which of its pairs are frequent.
4. Longer phrases can only consist of frequent pairs, so few of them are counted,
   in the same way.

Parts, scores and longer phrases around a phrase are then joins over the frequent
phrases.  A NULL language counts as ``und`` and a NULL text as empty; other columns
are ignored, and an empty table gives no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowgate.llm import counting_filters as filters
from rowgate.llm.phrase_counts import PhraseCounter
from rowgate.llm.tables import documents, materialize
from rowgate.llm.words import Words, blocks, byte_set, gather
from rowgate.operators.sequence import with_position

UNKNOWN = "und"
#: Pieces end at these characters; words also end at blanks and tabs.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
WORD_ENDS = byte_set(PIECE_ENDS + b" \t")
PIECE_BREAKS = byte_set(PIECE_ENDS)
#: Texts are numbered in blocks of about this many bytes.
BLOCK_BYTES = 8_000_000

BLOCK_SCHEMA = "block long, lang string, tokens binary, words array<string>, counts array<long>"


def _number_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Words as numbers from 1 with 0 between pieces, the distinct words, and their counts."""
    words = Words(texts, WORD_ENDS, lower=True)
    size = words.end - words.start
    ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
    spelled = pa.LargeStringArray.from_buffers(len(words), pa.py_buffer(ends), pa.py_buffer(gather(words.data, words.start, size)))
    coded = spelled.dictionary_encode()
    number = coded.indices.to_numpy() + 1
    broken = np.concatenate([[0], np.cumsum(PIECE_BREAKS[words.data])])
    piece = broken[words.start]
    new = np.flatnonzero((piece[1:] != piece[:-1]) | (np.diff(words.rows()) > 0)) + 1
    return np.insert(number, new, 0), coded.dictionary, np.bincount(number, minlength=1)[1:]


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for lang in batch.column("lang").unique():
            rows = batch.filter(pa.compute.equal(batch.column("lang"), lang))
            for part in blocks(iter([rows]), "text", BLOCK_BYTES):
                numbers, words, counts = _number_words(part.column("text"))
                if len(words):
                    row = {"block": block, "lang": lang.as_py(), "tokens": filters.write_numbers(numbers), "words": words.to_pylist(), "counts": counts}
                    yield pa.RecordBatch.from_pylist([row])
                block += 1


def _renumber(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of a block by their number in the vocabulary; 0, once, wherever other words or breaks stand."""
    for batch in batches:
        for row in batch.to_pylist():
            (local,) = filters.read_numbers(row["tokens"], 1)
            table = np.zeros(int(local.max()) + 1, np.int64)
            for known in row["known"]:
                table[known["pos"] + 1] = known["id"]
            number = table[local.astype(np.int64)]
            keep = number > 0
            keep[1:] |= number[:-1] > 0
            row = {"block": row["block"], "lang": row["lang"], "tokens": filters.write_numbers(number[keep])}
            yield pa.RecordBatch.from_pylist([row])


def count_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The frequent words, the frequent phrases and the number of words of each language.

    Words have ``lang, word, id, f``; phrases ``lang, ids, f`` with the numbers of their words.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    found = materialize(texts.mapInArrow(_word_blocks, BLOCK_SCHEMA), "word-blocks")
    local = found.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("pos", "w")).select(
        "block", "lang", "pos", F.col("w.words").alias("word"), F.col("w.counts").alias("count"))
    totals = found.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    frequent = local.groupBy("lang", "word").agg(F.sum("count").alias("f")).filter(F.col("f") >= least)
    vocabulary = materialize(with_position(frequent, ["lang"], ["word"], "id"), "vocabulary")
    known = local.join(vocabulary, ["lang", "word"]).groupBy("block").agg(F.collect_list(F.struct("pos", "id")).alias("known"))
    numbered = materialize(
        found.select("block", "lang", "tokens").join(known, "block").mapInArrow(_renumber, "block long, lang string, tokens binary"), "numbered")

    size = vocabulary.agg(F.max("id"), F.sum("f")).first()
    counter = PhraseCounter(size[0], size[1], least)
    pairs, longer = counter.count(numbered, ["lang"])
    phrases = pairs.unionByName(longer).filter("block IS NULL").select("lang", "ids", "f")
    return vocabulary, materialize(phrases, "phrases"), totals


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80) -> DataFrame:
    """The ``top`` phrases of each language by how strongly their weakest cut holds together.

    A phrase occurs ``a`` times, at least ``least``.  Cutting it in two gives parts that occur ``l``
    and ``r`` times and the score ``2000000 * a / (l + r)``, rounded down; the cut with the lowest
    score counts, of equal ones the first.  A phrase goes if a longer one holds ``covered`` percent
    or more of its occurrences.  Returns ``lang, rank, phrase, a, l, r, n, score``, where ``n`` is the
    number of words in the language.
    """
    vocabulary, phrases, totals = count_phrases(docs, least)
    counted = phrases.unionByName(vocabulary.select("lang", F.array("id").alias("ids"), "f"))
    cuts = phrases.select("lang", "ids", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k")).withColumns(
        {"first": F.slice("ids", 1, F.col("k")), "rest": F.slice("ids", F.col("k") + 1, F.size("ids"))})
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counted.select("lang", F.col("ids").alias(part), F.col("f").alias(name)), ["lang", part])
    score = F.expr("CAST(a AS DECIMAL(20)) * 2000000 DIV CAST(l + r AS DECIMAL(20))")
    scored = cuts.groupBy("lang", "ids", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("ids") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.size("ids") - n + 1), lambda at: F.slice("ids", at, n))))
    around = phrases.filter(F.size("ids") > 2).select("lang", "f", F.explode(inner).alias("ids"))
    around = around.groupBy("lang", "ids").agg(F.max("f").alias("longer"))
    kept = scored.join(around, ["lang", "ids"], "left").filter(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))

    spelled = kept.select("lang", "ids", "a", "cut", F.posexplode("ids").alias("pos", "id")).join(vocabulary.select("lang", "id", "word"), ["lang", "id"])
    spelled = spelled.groupBy("lang", "ids", "a", "cut").agg(F.array_sort(F.collect_list(F.struct("pos", "word"))).alias("words"))
    spelled = spelled.select("lang", "a", "cut.*", F.array_join("words.word", " ").alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelled.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language in ``documents``."""
    return collocations(documents(spark, tables_dir))
