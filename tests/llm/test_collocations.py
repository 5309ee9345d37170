"""Collocations against a plain-Python version, on texts that the test makes up."""

import collections
import random
import re

import numpy as np
import pytest

from rowgate.llm import collocations, counting_filters, phrase_counts


def small(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def strongest(rows, least=30, top=2000):
    """``rows`` are (text, lang); phrases of up to four words counted in a dictionary."""
    f, n = collections.Counter(), collections.Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", small(text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i : i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    often = {k: a for k, a in f.items() if a >= least and len(k[1]) > 1}
    around = collections.Counter()
    for (lang, p), a in often.items():
        for k in range(2, len(p)):
            for i in range(len(p) - k + 1):
                around[lang, p[i : i + k]] = max(around[lang, p[i : i + k]], a)
    out = collections.defaultdict(list)
    for (lang, p), a in often.items():
        if 100 * around[lang, p] >= 80 * a:
            continue
        cuts = [(2_000_000 * a // (f[lang, p[:k]] + f[lang, p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        out[lang].append((-score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]]))
    return sorted((lang, rank, p.decode(), -a, left, right, n[lang], -score)
                  for lang, found in out.items() for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1))


def made_up_texts():
    rnd = random.Random(7)
    words = [*"abcdefghijkl", "É", "é", "語", "It's", "-", "x y", "(a"]
    chance = [1 / (k + 1) for k in range(len(words))]
    fixed = ["New York city hall", "in spite of", "ha ha ha ha ha", "é\tÉ  語"]
    rows = []
    for i in range(400):
        parts = []
        for _ in range(rnd.randint(0, 30)):
            parts += rnd.choices(words, chance, k=rnd.randint(1, 5)) + [rnd.choice([*fixed, "rare%d" % i])]
            parts[-1] += rnd.choice(["", "", ".", ", ", "!\n", "\r", ":;"])
        rows.append((" ".join(parts), rnd.choice(["aa", "aa", "aa", "bb", None, "und"])))
    return rows + [(None, "aa"), ("", None), (" \t ", "aa"), ("?!", "cc"), ("one word", "dd"), ("so so " * 3000, "ee")]


@pytest.mark.parametrize("ranges", [2_000_000, 300])
def test_collocations_of_each_language(spark, monkeypatch, ranges):
    monkeypatch.setattr(phrase_counts, "RANGE_WORDS", ranges)
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 5_000)
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, 1, "k") for r in rows], "text string, lang string, block int, word string").repartition(3)
    got = sorted(map(tuple, collocations.collocations(docs).collect()))
    want = strongest(rows)
    assert got == want and len({r[0] for r in want}) == 4 and len(want) > 60
    assert sorted(map(tuple, collocations.collocations(docs, top=3).collect())) == strongest(rows, top=3)


def test_no_texts(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_filters_give_back_every_entry():
    rnd = np.random.default_rng(3)
    for word_bits, per_half in ((1, 1), (5, 1), (14, 2), (31, 2)):
        bits = word_bits * per_half
        places = [rnd.integers(0, 2**word_bits, 5000) for _ in range(2 * per_half)]
        high, low = counting_filters.pack_words(places, word_bits, per_half)
        mixed = counting_filters.permute(high, low, bits)
        back = counting_filters.unpack_words(*counting_filters.restore(*mixed, bits), word_bits, per_half)
        assert (back == np.stack(places, 1)).all()
        high, low, counts, which = counting_filters.sum_equal(*mixed, np.full(5000, 2**33), bits)
        assert (high[which] == mixed[0]).all() and (low[which] == mixed[1]).all() and counts.sum() == 5000 * 2**33
        stored = counting_filters.read_filter(counting_filters.write_filter(high, low, counts, bits), bits)
        assert all((a == b).all() for a, b in zip(stored, (high, low, counts), strict=True))


def test_entries_are_sorted_by_all_their_bits():
    rnd = np.random.default_rng(5)
    for bits in (3, 32, 40, 62):
        high, low = (rnd.integers(0, 2**min(bits, 3), 4000).astype(np.uint64) for _ in range(2))  # many ties
        order = counting_filters.sorting(high, low, bits)
        assert sorted(zip(high.tolist(), low.tolist(), strict=True)) == list(zip(high[order].tolist(), low[order].tolist(), strict=True))
