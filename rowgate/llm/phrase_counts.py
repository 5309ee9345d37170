"""Count the frequent phrases of two to four words in numbered texts, exactly.

Each block of texts counts its pairs of neighbouring words in quotient filters, one for
each range of the permuted pairs.  Filters of the same range are merged, and every block
learns which of its pairs are frequent.  Longer phrases can only consist of pairs that
occur as often as they must themselves, so few of them are counted, in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.llm import counting_filters as filters
from rowgate.llm.tables import discard, materialize

#: Filters are split so that about this many words of text fall into each range of pairs.
RANGE_WORDS = 2_000_000

FILTER_ARROW = pa.schema([("range", pa.int32()), ("block", pa.int64()), ("filter", pa.binary())])
MERGED_ARROW = pa.schema([
    ("range", pa.int32()), ("block", pa.int64()), ("frequent", pa.binary()), ("ids", pa.list_(pa.int32())), ("f", pa.int64()),
])
FILTER_SCHEMA = "range int, block long, filter binary"
MERGED_SCHEMA = "range int, block long, frequent binary, ids array<int>, f long"


def each_row(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[dict]:
    """One row after another, so that only one block's values are copied at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.select(columns).slice(i, 1).to_pylist()[0]


class PhraseCounter:
    """Finds phrases that occur ``least`` times in texts whose words have numbers up to ``kinds``.

    Phrases of three and four words must occur ``least_longer`` times, if that is given.

    Rows to count have a ``block`` number, columns that ``sequence`` understands, and group columns:
    phrases are counted for each group by itself.
    """

    def __init__(self, kinds: int | None, words: int | None, least: int, least_longer: int | None = None):
        self.word_bits, self.least = int(kinds or 1).bit_length(), {1: least, 2: max(least, least_longer or 0)}
        self.range_bits = min((int(words or 0) // RANGE_WORDS).bit_length(), self.word_bits)

    def sequence(self, row: dict) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of a block's words, 0 wherever a phrase must end, and how often each place counts."""
        (number,) = filters.read_numbers(row["tokens"], 1)
        return number, np.ones(len(number), np.int64)

    def _entries(self, number: np.ndarray, weight: np.ndarray, places: dict[int, np.ndarray], per_half: int):
        """Phrases of the given lengths at ``places`` as sorted distinct entries.

        Returns their halves and counts, where each range begins, and the entry of each place.
        """
        bits = self.word_bits * per_half
        packed = [filters.pack_words([number[at + k] for k in range(n)], self.word_bits, per_half) for n, at in places.items()]
        high, low = (np.concatenate(part) for part in zip(*packed, strict=True))
        weights = np.concatenate([weight[at] for at in places.values()])
        high, low, counts, which = filters.sum_equal(*filters.permute(high, low, bits), weights, bits)
        edges = np.searchsorted(high >> np.uint64(bits - self.range_bits), np.arange((1 << self.range_bits) + 1))
        return high, low, counts, edges, np.split(which, np.cumsum([len(at) for at in places.values()])[:-1])

    @staticmethod
    def _often(entries, parts: list[dict] | None, level: int = 0) -> np.ndarray:
        """Which entries are frequent, as merging their filters has told; at level 1, which pairs are so for longer phrases."""
        out, edges = np.zeros(len(entries[2]), bool), entries[3]
        for part in parts or ():
            a, b = edges[part["range"]], edges[part["range"] + 1]
            out[a:b] = np.unpackbits(np.frombuffer(part["frequent"], np.uint8, offset=level * ((b - a + 7) // 8)), count=b - a)
        return out

    def pairs_of(self, row: dict):
        number, weight = self.sequence(row)
        at = np.flatnonzero((number[:-1] > 0) & (number[1:] > 0))
        return number, weight, at, self._entries(number, weight, {2: at}, 1)

    def longer_of(self, row: dict):
        """The places of frequent pairs, the places of phrases that may be frequent and longer, and the entries of these."""
        number, weight, at, entries = self.pairs_of(row)
        frequent, part_of_longer = (at[self._often(entries, row["pair_parts"], level)[entries[4][0]]] for level in (0, 1))
        pair = np.zeros(len(number) + 3, bool)
        pair[part_of_longer] = True
        three = np.flatnonzero(pair[:-1] & pair[1:])
        places = {3: three, 4: three[pair[three + 2]]}
        return number, frequent, places, self._entries(number, weight, places, 2)

    def frequent_places(self, row: dict) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """The numbers of a block's words, and where its frequent phrases of each length begin."""
        number, at, places, entries = self.longer_of(row)
        often = self._often(entries, row["longer_parts"])
        return number, {2: at} | {n: places[n][often[which]] for n, which in zip(places, entries[4], strict=True)}

    def _filters(self, groups: list[str], per_half: int):
        find = self.pairs_of if per_half == 1 else self.longer_of

        def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in each_row([batch], batch.schema.names):
                    high, low, counts, edges, _ = find(row)[3]
                    out = []
                    for k in np.flatnonzero(np.diff(edges)).tolist():
                        part = slice(edges[k], edges[k + 1])
                        value = filters.write_filter(high[part], low[part], counts[part], self.word_bits * per_half - self.range_bits)
                        out.append({"range": k, "block": row["block"], "filter": value} | {g: row[g] for g in groups})
                    if out:
                        yield pa.RecordBatch.from_pylist(out, pa.schema([*[batch.schema.field(g) for g in groups], *FILTER_ARROW]))

        return written

    def _merged(self, groups: list[str], per_half: int):
        """A function that merges the filters of one range into the frequent phrases, and the answers to the blocks."""
        bits = self.word_bits * per_half
        levels = [self.least[k] for k in range(per_half, 3)]

        def merged(key: tuple, table: pa.Table) -> pa.Table:
            number = key[-1].as_py()
            parts = [filters.read_filter(v.as_py(), bits - self.range_bits) for v in table.column("filter")]
            high, low, counts, which = filters.sum_equal(*(np.concatenate(x) for x in zip(*parts, strict=True)), bits)
            often = counts >= levels[0]
            high = high[often] | np.uint64(number << (bits - self.range_bits))
            words = filters.unpack_words(*filters.restore(high, low[often], bits), self.word_bits, per_half)
            rows = [{"ids": [i for i in ids if i], "f": f} for ids, f in zip(words.tolist(), counts[often].tolist(), strict=True)]
            ends = np.cumsum([len(p[0]) for p in parts])
            for block, own in zip(table.column("block").to_pylist(), np.split(counts[which], ends[:-1]), strict=True):
                if (own >= levels[0]).any():
                    rows.append({"range": number, "block": block, "frequent": b"".join(np.packbits(own >= n).tobytes() for n in levels)})
            named = {g: k.as_py() for g, k in zip(groups, key, strict=False)}
            return pa.Table.from_pylist([row | named for row in rows], pa.schema([*[table.schema.field(g) for g in groups], *MERGED_ARROW]))

        return merged

    def _count(self, parts: list[DataFrame], groups: list[str], per_half: int, label: str) -> DataFrame:
        kinds = "".join(f"{g} {dict(parts[0].dtypes)[g]}, " for g in groups)
        found = [rows.mapInArrow(self._filters(groups, per_half), kinds + FILTER_SCHEMA) for rows in parts]
        stored = [materialize(f, "filters") for f in found] if len(parts) > 1 else []
        merged = reduce(DataFrame.unionByName, stored or found).groupBy(*groups, "range").applyInArrow(self._merged(groups, per_half), kinds + MERGED_SCHEMA)
        merged = materialize(merged, label)
        discard(*stored)
        return merged

    def count(self, rows: DataFrame | list[DataFrame], groups: list[str]) -> tuple[DataFrame, DataFrame]:
        """The frequent pairs and the frequent longer phrases: ``ids`` and ``f`` where ``block`` is NULL.

        The other rows tell each block which of its phrases are frequent; see ``with_answers``.  Of ``rows``
        in several parts, only one at a time is shuffled to its answers, which takes less disk space.
        """
        parts = rows if isinstance(rows, list) else [rows]
        pairs = self._count([reduce(DataFrame.unionByName, parts)], groups, 1, "pairs")
        return pairs, self._count([with_answers(part, pairs, "pair_parts") for part in parts], groups, 2, "longer")


def with_answers(rows: DataFrame, merged: DataFrame, name: str, how: str = "inner") -> DataFrame:
    """Add what ``merged`` tells each block as the column ``name``; blocks without frequent phrases go, unless ``how`` is left."""
    answers = merged.filter("block IS NOT NULL").groupBy("block").agg(F.collect_list(F.struct("range", "frequent")).alias(name))
    return rows.join(answers, "block", how)
