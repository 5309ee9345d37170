"""Exact counts of word n-grams in sorted counting quotient filters.

An n-gram is up to four word numbers, each of the same few bits.  Its numbers are
packed into two halves, which a permutation then scrambles evenly; it can be
reversed, so no two n-grams ever share a counter.  The leading bits, the quotient,
say where in the filter an entry lies and are stored as one run length per slot;
only the remaining bits are stored with each entry.  Filters are sorted, so those
of different parts of a corpus merge in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from rowgate.llm.words import mix

#: Added in each step of the permutation, so that the steps differ.
STEPS = tuple(np.uint64(k * 0x9E3779B97F4A7C15 % 2**64) for k in range(1, 5))


def _scrambled(half: np.ndarray, step: np.uint64, bits: int) -> np.ndarray:
    return mix(half + step) & np.uint64((1 << bits) - 1)


def permute(high: np.ndarray, low: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Scramble pairs of ``bits`` wide halves one to one."""
    for step in STEPS:
        high, low = low, high ^ _scrambled(low, step, bits)
    return high, low


def restore(high: np.ndarray, low: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Undo ``permute``."""
    for step in reversed(STEPS):
        high, low = low ^ _scrambled(high, step, bits), high
    return high, low


def pack_words(numbers: Sequence[np.ndarray], word_bits: int, per_half: int) -> tuple[np.ndarray, np.ndarray]:
    """N-grams, given as one array of word numbers per place, as two halves.  Absent last words count as 0."""
    empty = np.zeros_like(numbers[0])
    places = [*numbers, *[empty] * (2 * per_half - len(numbers))]
    halves = []
    for part in (places[:per_half], places[per_half:]):
        total = part[0].astype(np.uint64)
        for more in part[1:]:
            total = total << np.uint64(word_bits) | more.astype(np.uint64)
        halves.append(total)
    return halves[0], halves[1]


def unpack_words(high: np.ndarray, low: np.ndarray, word_bits: int, per_half: int) -> np.ndarray:
    """The word numbers of each n-gram, one row each, 0 for absent words."""
    mask = np.uint64((1 << word_bits) - 1)
    return np.stack([half >> np.uint64(word_bits * k) & mask for half in (high, low) for k in reversed(range(per_half))], 1)


def sorting(high: np.ndarray, low: np.ndarray, bits: int) -> np.ndarray:
    """The order of pairs of ``bits`` wide halves.  Sorting by the leading 64 bits is enough, unless these tie."""
    if 2 * bits <= 64:
        return np.argsort(high << np.uint64(bits) | low)
    lead = high << np.uint64(64 - bits) | low >> np.uint64(2 * bits - 64)
    order = np.argsort(lead)
    lead, last = lead[order], low[order]
    tied = (lead[1:] == lead[:-1]) & (last[1:] != last[:-1])
    return np.lexsort((low, high)) if tied.any() else order


def sum_equal(high: np.ndarray, low: np.ndarray, counts: np.ndarray, bits: int):
    """Sort entries with ``bits`` wide halves and add the counts of equal ones.

    Returns both halves and the sums of the distinct entries, and for each entry
    given the number of its sum.
    """
    order = sorting(high, low, bits)
    high, low = high[order], low[order]
    new = np.ones(len(high), bool)
    new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    at = np.flatnonzero(new)
    which = np.empty(len(high), np.int64)
    which[order] = np.cumsum(new) - 1
    return high[at], low[at], np.add.reduceat(counts[order], at) if len(at) else counts[:0], which


def _planes(values: np.ndarray) -> tuple[int, bytes]:
    """Numbers as planes of their low bytes, as many as the largest one needs."""
    width = (int(values.max()).bit_length() + 7) // 8 if len(values) else 0
    return width, np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def _from_planes(body: np.ndarray, width: int, n: int) -> np.ndarray:
    out = np.zeros((n, 8), np.uint8)
    out[:, :width] = body.reshape(width, n).T
    return out.view("<u8").ravel()


def write_numbers(*arrays: np.ndarray) -> bytes:
    """Arrays of numbers from 0 up as one compressed value."""
    parts = [_planes(a) for a in arrays]
    head = np.array([x for a, (width, _) in zip(arrays, parts, strict=True) for x in (len(a), width)], np.int64)
    body = b"".join(p for _, p in parts)
    return np.int64(len(body)).tobytes() + head.tobytes() + pa.compress(body, codec="zstd", asbytes=True)


def read_numbers(value: bytes, arrays: int) -> list[np.ndarray]:
    size, *head = np.frombuffer(value, np.int64, 1 + 2 * arrays).tolist()
    body = np.frombuffer(pa.decompress(value[8 + 16 * arrays :], size, codec="zstd", asbytes=True), np.uint8)
    out, at = [], 0
    for n, width in zip(head[::2], head[1::2], strict=True):
        out.append(_from_planes(body[at : at + n * width], width, n))
        at += n * width
    return out


def write_filter(high: np.ndarray, low: np.ndarray, counts: np.ndarray, high_bits: int) -> bytes:
    """A filter of sorted, distinct entries, of which the high halves have ``high_bits`` bits that differ."""
    quotient_bits = min(high_bits, max(0, len(high).bit_length() - 1))
    rest = np.uint64(high_bits - quotient_bits)
    high = high & np.uint64((1 << high_bits) - 1)
    runs = np.bincount((high >> rest).astype(np.int64), minlength=1 << quotient_bits)
    return write_numbers(runs, high & np.uint64((1 << int(rest)) - 1), low, counts)


def read_filter(value: bytes, high_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries of a filter in order: high halves (their last ``high_bits`` bits), low halves and counts."""
    runs, remainder, low, counts = read_numbers(value, 4)
    rest = high_bits - (len(runs).bit_length() - 1)
    quotient = np.repeat(np.arange(len(runs), dtype=np.uint64), runs.astype(np.int64))
    return quotient << np.uint64(rest) | remainder, low, counts.astype(np.int64)
