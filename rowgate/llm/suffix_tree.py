"""Score texts with a probabilistic suffix tree of words, learned from a corpus.

The tree predicts each word, and the end of a text, from the words before it.  Its
states are contexts of one to three words:

* A context is considered when it occurs with a word after it LEAST times or more (LEAST_LONGER
  for two or three words), on corpora of any size.  So the tree grows with the corpus; it is a distributed table.
* It is retained as a state when the words after it diverge from those after its
  longest proper suffix by more than chance explains (a likelihood-ratio test).
* The distribution of a state gives a small part of what it has seen, and all that is
  too rare to be counted, to the distribution of its suffix.  The root predicts words by
  their smoothed frequency; words that never occurred have the same small chance each.

A word's probability comes from the longest state that the words before it end in.
Texts stay in blocks.  A block sends its distinct words in packed lists, and later its distinct frequent
phrases, and gets back their numbers and chances: no word of a text is shuffled by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.llm import counting_filters as filters
from rowgate.llm.phrase_counts import PhraseCounter, each_row, with_answers
from rowgate.llm.tables import discard, documents, materialize, part_of, training_side
from rowgate.llm.words import Words, blocks, gather, mix, offsets_of, slice_hashes

#: Words and pairs of words that occur less often are not counted, and neither are longer phrases below LEAST_LONGER.
LEAST, LEAST_LONGER = 25, 100
#: Twice the log-likelihood gained per word that may follow must exceed this.
DIVERGENCE = 4.0
#: Taken from every count after a state, for its suffix to share out.
DISCOUNT = 0.5
#: The frequency of a word is smoothed by adding this to its count.
ADDED = 0.1
#: Documents are grouped into blocks of about this many bytes.
BLOCK_BYTES = 2_000_000
#: Blocks exchange words and phrases with the tree in portions of about this many, but in MOST_PORTIONS at most.
#: What a portion has exchanged is deleted before the next one, which bounds the disk space in use.
PORTION_BLOCKS, MOST_PORTIONS = 150, 4
#: The part of the blocks' table that has the lists of distinct words.
WORDS = MOST_PORTIONS
#: Words are counted by ranges of their hashes, one for about this many blocks, and 2 ** RANGE_BITS at most.
RANGE_BLOCKS, RANGE_BITS = 10, 12
COUNTED_SCHEMA = "range int, block long, packed binary, f array<long>, words long, kinds long"
COUNTED_ARROW = pa.schema([
    ("range", pa.int32()), ("block", pa.int64()), ("packed", pa.binary()), ("f", pa.list_(pa.int64())), ("words", pa.int64()), ("kinds", pa.int64()),
])
#: What a block is told about each of its phrases that is in the tree; NaN where ``p`` or ``rest`` does not apply.
STATE = ("high", "low", "p", "rest")


def read_small(value: bytes, arrays: int) -> list[np.ndarray]:
    """What ``write_numbers`` has packed, as signed numbers."""
    return [a.astype(np.int64) for a in filters.read_numbers(value, arrays)]


def _binary(size: np.ndarray, data: np.ndarray) -> pa.Array:
    """An Arrow column of words from their sizes and their bytes, one after another."""
    ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents by blocks, each as two rows: the texts in one of the portions, and the distinct words in ``WORDS``.

    The texts have the number of words of each document, whether it is for learning, and its words by their
    place in the list of distinct ones.  That list is in the order of the words' hashes.  With it are stored
    how often each word occurs in learning texts, and where the finest ranges of hashes begin.
    """
    number = TaskContext.get().partitionId()
    number += number << 32
    for block in blocks(batches, "text", BLOCK_BYTES):
        words = Words(block.column("text"), lower=True)
        size = words.end - words.start
        coded = _binary(size, gather(words.data, words.start, size)).dictionary_encode()
        ends = offsets_of(coded.dictionary)
        data = np.frombuffer(coded.dictionary.buffers()[2] or b"", np.uint8)
        hashes = slice_hashes(data, ends[:-1], ends[1:])
        order = np.argsort(hashes)
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        place = rank[coded.indices.to_numpy()]
        learn = np.asarray(block.column("learn").cast(pa.int64()))
        seen = np.bincount(place[learn[words.rows()] > 0], minlength=len(order))
        edges = np.searchsorted(hashes[order] >> np.uint64(64 - RANGE_BITS), np.arange((1 << RANGE_BITS) + 1, dtype=np.uint64))
        size = np.diff(ends)[order]
        packed = [filters.write_numbers(words.per_row(), learn, place), filters.write_numbers(size, seen, edges, gather(data, ends[:-1][order], size))]
        keys = pa.ListArray.from_arrays(pa.array([0, len(block), len(block)], pa.int32()), block.column("key"))
        yield pa.RecordBatch.from_arrays(
            [pa.array([number % MOST_PORTIONS, WORDS], pa.int32()), pa.array([number] * 2), keys, pa.array(packed, pa.binary())], names=["part", "block", "keys", "packed"])
        number += 1


def _count_words(lists: DataFrame, ranges_bits: int, turn: int, turns: int, least: int) -> DataFrame:
    """Add up the counts of the blocks' distinct words by ranges of their hashes, of which each turn takes its share.

    A row without a ``block`` has the counts ``f`` of the range's frequent words, which are numbered from 1 in
    that order, and the number of all its ``words`` and of their ``kinds``, in learning texts.  The other rows
    give a block the numbers (0 for rare words) and counts of its own words.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each_row(batches, ["block", "packed"]):
            size, seen, edges, data = read_small(row["packed"], 4)
            edges, ends = edges[:: 1 << (RANGE_BITS - ranges_bits)], np.concatenate([[0], np.cumsum(size)])
            ranges = np.flatnonzero(np.diff(edges))
            ranges = ranges[ranges % turns == turn]
            cuts = [(edges[k], edges[k + 1]) for k in ranges]
            packed = [filters.write_numbers(size[a:b], seen[a:b], data[ends[a] : ends[b]]) for a, b in cuts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ranges, pa.int32()), pa.array([row["block"]] * len(cuts), pa.int64()), pa.array(packed, pa.binary())], names=["range", "block", "packed"])

    def merged(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        parts = [(size, seen, data.astype(np.uint8)) for size, seen, data in (read_small(v.as_py(), 3) for v in table.column("packed"))]
        size, seen, data = (np.concatenate(x) for x in zip(*parts, strict=True))
        coded = _binary(size, data).dictionary_encode()
        which = coded.indices.to_numpy()
        f = np.zeros(len(coded.dictionary), np.int64)
        np.add.at(f, which, seen)
        often = f >= least
        number = np.where(often, np.cumsum(often), 0)
        rows = [{"f": f[often].tolist(), "words": int(f.sum()), "kinds": int((f > 0).sum())}]
        for block, own in zip(table.column("block").to_pylist(), np.split(which, np.cumsum([len(p[0]) for p in parts])[:-1]), strict=True):
            rows.append({"block": block, "packed": filters.write_numbers(number[own], f[own])})
        return pa.Table.from_pylist([{"range": key[0].as_py()} | row for row in rows], COUNTED_ARROW)

    found = lists.select("block", "packed").mapInArrow(split, "range int, block long, packed binary")
    return materialize(found.groupBy("range").applyInArrow(merged, COUNTED_SCHEMA), "counts")


def _with_numbers(texts: DataFrame, counted: DataFrame, before: dict[int, int], kind: str) -> DataFrame:
    """Blocks with the numbers and counts of their words.  ``before`` has how many frequent words earlier ranges have."""

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                number, n = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                for part in sorted(batch.column("known")[i].as_py() or (), key=lambda part: part["range"]):
                    own, f = read_small(part["packed"], 2)
                    number.append(np.where(own > 0, own + before[part["range"]], 0))
                    n.append(f)
                number, n = np.concatenate(number), np.concatenate(n)
                count, learn, place = read_small(batch.column("packed")[i].as_py(), 3)
                order = np.argsort(-np.bincount(place, minlength=len(n)), kind="stable")  # small places for frequent words take less space
                rank = np.empty_like(order)
                rank[order] = np.arange(len(order))
                packed = [filters.write_numbers(count, learn, rank[place], number[order]), filters.write_numbers(n[order])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("block").slice(i, 1), batch.column("keys").slice(i, 1), *[pa.array([p], pa.binary()) for p in packed]], names=["block", "keys", "packed", "counts"])

    known = counted.groupBy("block").agg(F.collect_list(F.struct("range", "packed")).alias("known"))
    return texts.join(known, "block", "left").mapInArrow(numbered, f"block long, keys array<{kind}>, packed binary, counts binary")


class TreeCounter(PhraseCounter):
    """Counts phrases in learning texts and looks up those of all texts.  Phrases end where a text does."""

    def tokens(self, row: dict):
        """For each word and each text's end: number (0: rare or an end), place (-1: an end), learning or not; and the ends."""
        count, learn, place, number = read_small(row["packed"], 4)
        ends = np.cumsum(count + 1) - 1
        is_word = np.ones(int((count + 1).sum()), bool)
        is_word[ends] = False
        places = np.full(len(is_word), -1)
        places[is_word] = place
        return np.append(number, 0)[places], places, np.repeat(learn, count + 1), ends

    def sequence(self, row: dict) -> tuple[np.ndarray, np.ndarray]:
        numbers, _, learn, _ = self.tokens(row)
        return numbers, learn

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The distinct frequent words and phrases of each block, packed into two longs."""
        for row in each_row(batches, ["block", "packed", "pair_parts", "longer_parts"]):
            number, at, _, entries = self.longer_of(row)
            often = self._often(entries, row["longer_parts"])
            longer = filters.restore(entries[0][often], entries[1][often], 2 * self.word_bits)
            shorter = [np.unique(self.packed(number, x, n)[0]) for n, x in ((1, np.flatnonzero(number)), (2, at))]
            high = np.concatenate([*shorter, longer[0]])
            low = np.concatenate([np.zeros(len(high) - len(longer[1]), np.uint64), longer[1]])
            columns = [np.full(len(high), row["block"]), high.astype(np.int64), low.astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["block", "high", "low"])

    def packed(self, number: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        return filters.pack_words([number[at + k] for k in range(length)], self.word_bits, 2)

    def packed_columns(self) -> tuple[Column, Column]:
        """The same packing of the column ``ids``."""
        word = [F.coalesce(F.get("ids", F.lit(k)), F.lit(0)).cast("long") for k in range(4)]
        high, low = (F.shiftleft(word[k], self.word_bits).bitwiseOR(word[k + 1]) for k in (0, 2))
        return high.alias("high"), low.alias("low")


def retained_states(vocabulary: DataFrame, phrases: DataFrame, total: float) -> DataFrame:
    """The tree: for phrases ``ids``, the chance ``p`` of the last word after the others and the share ``rest``.

    ``p`` is NULL where the words before the last are no state.  ``rest`` is what the whole phrase, as a
    context, leaves to its suffix; it is NULL where the phrase is no state.  ``total`` is what all smoothed
    counts add up to.
    """
    shorter = vocabulary.select(F.array("id").alias("ids"), "f", ((F.col("f") + ADDED) / total).alias("p"))
    chances, shares = [], []
    for size in (2, 3, 4):
        cut = phrases.filter(F.size("ids") == size).select(
            "ids", "f", F.slice("ids", 1, size - 1).alias("context"), F.slice("ids", 2, size - 1).alias("suffix"))
        joined = cut.join(shorter.select(F.col("ids").alias("suffix"), F.col("p").alias("lower")), "suffix").join(
            shorter.select(F.col("ids").alias("context"), F.col("f").alias("n")), "context")
        gain = F.sum(F.col("f") * F.log(F.col("f") / F.col("n") / F.col("lower")))
        context = joined.groupBy("context", "n").agg(
            gain.alias("gain"), F.sum("f").alias("seen"), F.count(F.lit(1)).alias("kinds"), F.sum("lower").alias("covered"))
        rare = F.greatest(F.col("n") - F.col("seen"), F.lit(0))
        left = F.greatest(1 - F.col("covered"), F.lit(1e-12))
        gain = F.col("gain") + F.when(rare > 0, rare * F.log(rare / F.col("n") / left)).otherwise(0)
        states = context.filter(2 * gain > DIVERGENCE * (F.col("kinds") + 1)).select(
            "context", ((rare + DISCOUNT * F.col("kinds")) / F.col("n")).alias("rest"))
        states = materialize(states, "states")
        found = joined.join(states, "context", "left").select(
            "ids", "f", F.coalesce((F.col("f") - DISCOUNT) / F.col("n") + F.col("rest") * F.col("lower"), "lower").alias("p"), F.col("rest").isNotNull().alias("own"))
        shorter = materialize(found, "chances")
        chances.append(shorter.filter("own").select("ids", "p"))
        shares.append(states.select(F.col("context").alias("ids"), "rest"))
    chances, shares = (x[0].unionByName(x[1]).unionByName(x[2]) for x in (chances, shares))
    return chances.join(shares, "ids", "full")


class States:
    """The part of the tree that one block asked for, by packed phrase."""

    def __init__(self, high: np.ndarray, low: np.ndarray, p: np.ndarray, rest: np.ndarray):
        self.high, self.low, self.p, self.rest = high.astype(np.uint64), low.astype(np.uint64), p.astype(float), rest.astype(float)
        codes = self._code(self.high, self.low)
        self.order = np.argsort(codes)
        self.codes = codes[self.order]
        self.any = np.zeros(1 << 22, bool)  # most phrases of a text are not in the tree, which this tells at once
        self.any[codes >> np.uint64(42)] = True

    @staticmethod
    def _code(high: np.ndarray, low: np.ndarray) -> np.ndarray:
        return mix(high ^ mix(low + np.uint64(1)))

    def find(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the given phrases are in the tree, and where."""
        codes = self._code(high, low)
        asked = np.flatnonzero(self.any[codes >> np.uint64(42)])
        at = self.order[np.minimum(np.searchsorted(self.codes, codes[asked]), len(self.codes) - 1)]
        same = (self.high[at] == high[asked]) & (self.low[at] == low[asked])
        return asked[same], at[same]


class Scorer:
    """Sums up the chances of each text's words."""

    def __init__(self, counter: TreeCounter, ends: int, total: float):
        self.counter, self.ends, self.total = counter, ends, total

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {"packed": batch.column("packed")[i].as_py()}
                number, place, _, ends = self.counter.tokens(row)
                count = np.append(*read_small(batch.column("counts")[i].as_py(), 1), self.ends)[place]
                base = (count + ADDED) / self.total
                states = [np.asarray(batch.column(c).slice(i, 1).flatten()) for c in STATE]
                scores = self._chances(number, base, States(*states)) if len(states[0]) else base
                starts = np.concatenate([[0], ends[:-1] + 1])
                sums = [np.add.reduceat(x, starts) for x in (count > 0, np.log10(base), np.log10(scores))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("keys").slice(i, 1).flatten(), *map(pa.array, (np.diff(ends, prepend=-1), sums[0].astype(np.int64), *sums[1:]))],
                    names=["key", "n_tokens", "n_known", "base_score", "score"])

    def _chances(self, number: np.ndarray, chance: np.ndarray, states: States) -> np.ndarray:
        chance, known = chance.copy(), number > 0
        for size in (1, 2, 3):
            # Contexts of this size begin at ``at``; the word they predict is ``size`` places on.
            at = np.flatnonzero(np.logical_and.reduce([known[k : len(number) - size + k] for k in range(size)]))
            context, state = states.find(*self.counter.packed(number, at, size))
            left = ~np.isnan(states.rest[state])
            at = at[context[left]]
            chance[at + size] *= states.rest[state[left]]
            at = at[known[at + size]]
            phrase, state = states.find(*self.counter.packed(number, at, size + 1))
            own = ~np.isnan(states.p[state])
            chance[at[phrase[own]] + size] = states.p[state[own]]
        return chance


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text of ``docs`` with models learned from the rows where ``learn`` holds.

    Returns ``key``, ``n_tokens`` (words and the end of the text), ``n_known``
    (those that occur in learning texts), ``train_tokens``, ``base_score`` (log10
    probability by smoothed word frequencies) and ``score`` (log10 probability by
    the suffix tree).  Letters A to Z count as small ones.  A NULL text has only
    its end.  Without learning texts, all words are equally unlikely.  Repeated
    rows are scored each; other columns are ignored.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    spark, kind = docs.sparkSession, dict(texts.dtypes)["key"]
    found = materialize(texts.mapInArrow(_word_blocks, f"part int, block long, keys array<{kind}>, packed binary"), "word-blocks", "part")
    lists = part_of(found, "part", [WORDS])
    size = lists.count()
    portions = min(MOST_PORTIONS, 1 + size // PORTION_BLOCKS)
    turns = min(2, portions)
    tables = [_count_words(lists, min(RANGE_BITS, (size // RANGE_BLOCKS).bit_length()), turn, turns, LEAST) for turn in range(turns)]
    counted = reduce(DataFrame.unionByName, tables)
    discard(lists)
    sums = counted.filter("block IS NULL").select("range", F.size("f"), "words", "kinds").orderBy("range").collect()
    before = dict(zip([r[0] for r in sums], accumulate([r[1] for r in sums], initial=0)))
    ends, words, kinds = texts.filter("learn").count(), sum(r.words for r in sums), sum(r.kinds for r in sums)
    total = words + ends + ADDED * (kinds + (ends > 0) + 1)
    first = spark.createDataFrame(list(before.items()), "range int, before int")
    vocabulary = counted.filter("block IS NULL").join(F.broadcast(first), "range").select("before", F.posexplode("f").alias("at", "f"))
    vocabulary = materialize(vocabulary.select((F.col("before") + F.col("at") + 1).alias("id"), "f"), "vocabulary")

    numbered, owned = [], [F.col("block") % MOST_PORTIONS % portions == k for k in range(portions)]
    for k, own in enumerate(owned):
        part = part_of(found, "part", list(range(k, MOST_PORTIONS, portions)))
        numbered.append(materialize(_with_numbers(part, counted.filter(own), before, kind), "numbered"))
        discard(part)
    discard(found, *tables)

    counter = TreeCounter(sum(r[1] for r in sums), words, LEAST, LEAST_LONGER)
    pairs, longer = counter.count([part.select("block", "packed") for part in numbered], [])
    phrases = pairs.unionByName(longer).filter("block IS NULL").select("ids", "f")
    tree = retained_states(vocabulary, phrases, total).select(*counter.packed_columns(), *[F.coalesce(F.col(c).cast("float"), F.lit(float("nan")).cast("float")).alias(c) for c in ("p", "rest")])
    tree = materialize(tree, "tree")
    scored = []
    for part, own in zip(numbered, owned, strict=True):
        # Asking and scoring join all columns of the blocks, so Spark shuffles them once for both.
        asking = with_answers(with_answers(part, pairs.filter(own), "pair_parts", "left"), longer.filter(own), "longer_parts", "left")
        asked = asking.mapInArrow(counter.ask, "block long, high long, low long")
        states = asked.join(tree, ["high", "low"]).groupBy("block").agg(*[F.collect_list(c).alias(c) for c in STATE])
        scored.append(materialize(part.join(states, "block", "left").mapInArrow(
            Scorer(counter, ends, total), f"key {kind}, n_tokens long, n_known long, base_score double, score double"), "scored"))
        discard(part)
    discard(pairs, longer, tree)
    return reduce(DataFrame.unionByName, scored).select(
        F.col("key").alias(key), "n_tokens", "n_known", F.lit(words + ends).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is, learned from nine tenths of them."""
    learn = training_side(F.col("doc_id"), 10, 0)
    scored = score_texts(documents(spark, tables_dir), learn)
    return scored.select("doc_id", (~learn).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
