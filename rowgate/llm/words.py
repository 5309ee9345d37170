"""Words of many texts at once, as positions in the UTF-8 bytes of an Arrow column.

The texts of an Arrow batch lie one after another in a single buffer.  Finding
words, hashing them and combining the hashes of neighbouring words are then a
few passes of numpy over that buffer, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that are no part of a word when words are runs of anything but white space.
SPACE_BYTES = b" \t\n\x0b\x0c\r"
#: Texts are handled in blocks of about this many bytes, which bounds a task's memory.
BLOCK_BYTES = 4_000_000
#: Hashing works through slices of this many bytes.
SLICE_BYTES = 1_000_000

_RANDOM = np.random.default_rng(20240229)
#: One random 64-bit value per byte value; random odd factors for bytes and for words.
BYTE_VALUES = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
BYTE_FACTOR, WORD_FACTOR = (int(x) | 1 for x in _RANDOM.integers(0, 2**64, 2, dtype=np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (a permutation of all 64-bit integers)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_set(members: bytes) -> np.ndarray:
    """A lookup table over byte values: True for those in ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


SPACES = byte_set(SPACE_BYTES)


def blocks(batches: Iterator[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows whose texts have about ``limit`` bytes (one row at least)."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        sizes = np.cumsum(text_sizes(texts))
        at = 0
        while at < batch.num_rows:
            before = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, before + limit, "right")))
            yield batch.slice(at, end - at)
            at = end


def offsets_of(texts: pa.Array) -> np.ndarray:
    """Byte offsets of each text in the column's data buffer."""
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    kind = np.int64 if wide else np.int32
    if len(texts) == 0 or texts.buffers()[1] is None:
        return np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def text_sizes(texts: pa.Array) -> np.ndarray:
    """UTF-8 bytes of each text; 0 for NULL."""
    return np.diff(offsets_of(texts))


class Words:
    """The words of each text in an Arrow string column.

    ``start`` and ``end`` are byte positions in ``data``; the words of row ``i``
    are numbers ``first[i]`` to ``first[i + 1]``.  A NULL text has no words.
    ``lower`` turns the letters A to Z into small ones before anything else.
    """

    def __init__(self, texts: pa.Array, breaks: np.ndarray = SPACES, lower: bool = False):
        offsets = offsets_of(texts)
        base, stop = int(offsets[0]), int(offsets[-1])
        buffer = texts.buffers()[2] if stop > base else None
        data = np.frombuffer(buffer, np.uint8)[base:stop] if buffer is not None else np.zeros(0, np.uint8)
        if lower:
            data = np.frombuffer(data.tobytes().lower(), np.uint8)
        self.data, self.offsets = data, offsets - base
        inside = ~breaks[data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(data))]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, self.offsets)

    def __len__(self) -> int:
        return len(self.start)

    def per_row(self) -> np.ndarray:
        """Number of words of each row."""
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """Row number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.per_row())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, the same wherever the word stands."""
        return slice_hashes(self.data, self.start, self.end)

    def text(self, a: int, b: int) -> bytes:
        """Words ``a`` to ``b`` (exclusive) joined by one space."""
        return b" ".join(self.data[self.start[a] : self.end[b - 1]].tobytes().split()) if b > a else b""


def slice_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice ``data[start:end]``; slices lie in order."""
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        base = int(start[at])
        stop = max(at + 1, int(np.searchsorted(end, base + SLICE_BYTES, "right")))
        piece = data[base : int(end[stop - 1])]
        up, down = powers(BYTE_FACTOR, len(piece))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[piece] * up[: len(piece)], out=sums[1:])
        s, e = start[at:stop] - base, end[at:stop] - base
        out[at:stop] = mix((sums[e] - sums[s]) * down[s])
        at = stop
    return out


_POWER_TABLES: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(factor: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to ``n`` of an odd factor and of its inverse, modulo 2**64."""
    if len(_POWER_TABLES.get(factor, ((),))[0]) <= n:
        size = max(n, SLICE_BYTES + 4096) + 1
        tables = []
        for base in (factor, pow(factor, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps))
        if size > 4 * SLICE_BYTES:
            return tables[0], tables[1]
        _POWER_TABLES[factor] = (tables[0], tables[1])
    return _POWER_TABLES[factor]


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, by the run's first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for j in range(1, length):
        total = total * np.uint64(WORD_FACTOR) + hashes[j : j + n]
    return mix(total)


def gather(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The slices ``data[start : start + size]``, one after another."""
    before = np.cumsum(size) - size
    return data[np.repeat(start - before, size) + np.arange(int(size.sum()))]


def pack(arrays: list[np.ndarray]) -> tuple[int, bytes]:
    """Arrays of any type as one compressed value, and its size before compression."""
    body = b"".join([np.array([a.nbytes for a in arrays], np.int64).tobytes(), *[a.tobytes() for a in arrays]])
    return len(body), pa.compress(body, codec="zstd", asbytes=True)


def unpack(size: int, packed: bytes, kinds: list) -> list[np.ndarray]:
    body = pa.decompress(packed, size, codec="zstd", asbytes=True)
    at, out = 8 * len(kinds), []
    for kind, n in zip(kinds, np.frombuffer(body, np.int64, len(kinds)), strict=True):
        out.append(np.frombuffer(body[at : at + n], kind))
        at += n
    return out
