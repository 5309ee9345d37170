"""Hard negatives against a plain-Python version, on vectors that the test makes up."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowgate.llm import hard_negatives

SCHEMA = "id long, label int, vector array<float>, score string"


def mined(rows, is_anchor, positives=5, negatives=10):
    """``rows`` are (id, label, vector); every anchor against every other row."""
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
              if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, own, a in usable:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, label) for i, label, v in usable if i != anchor)
        matches = [(-s, i) for s, i, label in scored if label == own][:positives]
        for p, positive in matches:
            hard = [(i, -s) for s, i, label in scored if label != own and 30 * p <= -100 * s <= 90 * p][:negatives]
            out += [(anchor, positive, rank, i, p, s) for rank, (i, s) in enumerate(hard, 1)]
    return sorted(out)


def made_up_vectors(size):
    rnd = random.Random(size)
    vector = lambda: [float(np.float32(rnd.gauss(0.1, 0.3))) for _ in range(size)]
    rows = [(i, rnd.randrange(4), vector()) for i in range(300)]
    rows += [(1000 + i, i % 4, rows[40][2]) for i in range(80)]  # ties
    rows += [(2000, 9, vector()), (2010, 1, [0.0] * size), (2020, 1, [900.0] * size), (2030, 2, [-900.0] * size)]
    odd = [None, [None] * size, [float("nan")] * size, [float("inf")] * size, [-math.inf] * size, vector()[: size // 2], []]
    return rows + [(3000 + 10 * i, 1, v) for i, v in enumerate(odd)] + [(4000, None, vector()), (None, 1, vector())]


@pytest.mark.parametrize("size", [1, 11, 64])
def test_every_anchor_gets_its_hard_negatives(spark, size, monkeypatch):
    rows = made_up_vectors(size)
    frame = spark.createDataFrame([(*r, "other column") for r in rows], SCHEMA).repartition(5)
    want = mined(rows, lambda i: i % 10 == 0)
    assert len(want) > 100
    got = hard_negatives.mine_hard_negatives(frame, F.col("id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == want
    monkeypatch.setattr(hard_negatives, "BATCH_BYTES", 8 * size * 20)  # several batches of anchors
    monkeypatch.setattr(hard_negatives, "ROWS", 50)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    got = hard_negatives.mine_hard_negatives(frame, F.col("id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == want


def test_no_rows_no_anchors_and_repeated_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(empty, F.lit(True)).count() == 0
    rows = spark.createDataFrame([(1, 1, [1.0], ""), (1, 1, [1.0], ""), (2, 1, [1.0], ""), (3, 2, [0.5], ""), (3, 2, [0.5], "")], SCHEMA)
    assert hard_negatives.mine_hard_negatives(rows, F.col("id") == 9).count() == 0
    got = hard_negatives.mine_hard_negatives(rows, F.col("id") == 1).collect()
    assert sorted(map(tuple, got)) == [(1, 2, 1, 3, 65536, 32768), (1, 2, 2, 3, 65536, 32768)]


def test_table_lookups_give_inner_products():
    rnd = np.random.default_rng(4)
    for reach, size in ((1, 3), (300, 64), (2**25, 17)):
        a, b = rnd.integers(-reach, reach, (9, size)), rnd.integers(-reach, reach, (31, size))
        assert (hard_negatives.table_scores(hard_negatives.subset_sums(a), hard_negatives.bit_planes(b)) == b @ a.T).all()
