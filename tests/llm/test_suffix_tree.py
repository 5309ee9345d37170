"""Suffix-tree scores against a plain-Python tree, on texts that the test makes up."""

import collections
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowgate.llm import counting_filters, phrase_counts, suffix_tree

LEAST, LONGER = 4, 7


class Tree:
    """The same tree in dictionaries, looked up from the longest context down."""

    def __init__(self, texts):
        self.f = collections.Counter(tuple(t[i : i + n]) for t in texts for n in (1, 2, 3, 4) for i in range(len(t) - n + 1))
        self.ends = len(texts)
        kinds = sum(len(k) == 1 for k in self.f)
        self.total = sum(map(len, texts)) + self.ends + 0.1 * (kinds + (self.ends > 0) + 1)
        self.after = collections.defaultdict(dict)
        for phrase, n in self.f.items():
            if len(phrase) > 1 and n >= (LEAST if len(phrase) == 2 else LONGER):
                self.after[phrase[:-1]][phrase[-1]] = n
        self.states = {}
        for context in sorted(self.after, key=len):
            n, seen = self.f[context], self.after[context]
            lower = {w: self.chance(context[1:], w) for w in seen}
            rare = n - sum(seen.values())
            gain = sum(c * math.log(c / n / lower[w]) for w, c in seen.items())
            gain += rare * math.log(rare / n / max(1 - sum(lower.values()), 1e-12)) if rare else 0
            if 2 * gain > 4 * (len(seen) + 1):
                self.states[context] = (rare + 0.5 * len(seen)) / n

    def chance(self, context, word):
        if not context:
            return ((self.ends if word is None else self.f[word,]) + 0.1) / self.total
        lower = self.chance(context[1:], word)
        if context not in self.states:
            return lower
        own = self.after[context].get(word)
        return self.states[context] * lower + ((own - 0.5) / self.f[context] if own else 0)

    def score(self, text):
        return sum(math.log10(self.chance(tuple(text[max(0, i - 3) : i]), word)) for i, word in enumerate([*text, None]))


def made_up_texts():
    rnd = random.Random(11)
    words, passage = [*"abcdefgh", "É", "語"], "to be or not to be that is the question".split()
    texts = [rnd.choices(words, range(1, 11), k=rnd.randint(0, 60)) for _ in range(150)]
    for t in texts[::3]:
        t[len(t) // 2 : len(t) // 2] = passage
    for t in texts[1::3]:  # what follows "r" depends on the word before it
        t += [*"prxqry", *rnd.choices(words, k=2), *"qryprx"]
    return [*texts, [], ["a"], ["a", "u" * 400], ["never", "u" * 3000, "a"], ["to"] * 300, passage * 20]


@pytest.mark.parametrize("ranges", [2_000_000, 100])
def test_every_text_gets_the_chance_of_its_words(spark, monkeypatch, ranges):
    monkeypatch.setattr(suffix_tree, "LEAST", LEAST)
    monkeypatch.setattr(suffix_tree, "LEAST_LONGER", LONGER)
    monkeypatch.setattr(suffix_tree, "BLOCK_BYTES", 700)
    monkeypatch.setattr(phrase_counts, "RANGE_WORDS", ranges)
    monkeypatch.setattr(suffix_tree, "PORTION_BLOCKS", ranges // 20)
    texts = made_up_texts()
    tree = Tree([t for i, t in enumerate(texts) if i % 5 and i < 153])
    assert {len(s) for s in tree.states} == {1, 2, 3}
    docs = spark.createDataFrame([(i, " ".join(t), "k", 1) for i, t in enumerate(texts)], "doc_id long, text string, key string, block int").repartition(4)
    learn = (F.col("doc_id") % 5 != 0) & (F.col("doc_id") < 153)
    got = {r.doc_id: r.score for r in suffix_tree.score_texts(docs, learn).collect()}
    assert got == {i: pytest.approx(tree.score(t)) for i, t in enumerate(texts)}


def test_chances_after_a_state_add_up_to_one():
    tree = Tree([t for t in made_up_texts() if len(t) < 100])
    unknown = 1 - sum(tree.chance((), w) for w in [None, *(k[0] for k in tree.f if len(k) == 1)])
    for context in tree.states:
        known = sum(tree.chance(context, w) for w in [None, *(k[0] for k in tree.f if len(k) == 1)])
        assert known <= 1 and known + unknown >= 1 - 1e-9


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None), (2, "")], "doc_id long, text string")
    rows = suffix_tree.score_texts(docs, F.lit(False)).collect()
    assert len(rows) == 3 and all(r.train_tokens == r.n_known == 0 and r.score == r.base_score == 0 for r in rows)
    assert suffix_tree.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_longer_phrases_are_counted_only_where_their_pairs_are_frequent_enough(spark):
    text = np.array([1, 2, 3, 0] * 4)
    rows = spark.createDataFrame([(1, counting_filters.write_numbers(text))], "block long, tokens binary")
    for least_longer, counted in ((4, 4), (5, 0)):
        counter = phrase_counts.PhraseCounter(3, len(text), 2, least_longer)
        pairs, longer = counter.count(rows, [])
        row = phrase_counts.with_answers(rows, pairs, "pair_parts").first().asDict(recursive=True)
        _, frequent, places, _ = counter.longer_of(row)
        assert (len(frequent), len(places[3])) == (8, counted)
        assert [tuple(r) for r in longer.filter("block IS NULL").select("ids", "f").collect()] == [([1, 2, 3], 4)] * (counted > 0)
