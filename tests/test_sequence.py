"""Skew-safe ordered scans against plain window functions on built rows.

One key holds most rows, so it spans many slices and the slice borders matter.
"""

import random
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from rowgate.operators.components import connected_components
from rowgate.operators.sequence import materialize, with_neighbours, with_position


def _rows():
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = 1 if i % 4 else rnd.randint(2, 40)   # key 1 is hot
        rows.append((key, rnd.randint(0, 10_000), i, rnd.choice("ABC")))
    rows.append((None, 5, 99_999, "A"))               # a NULL key is its own group
    return rows


def test_neighbours_and_positions_match_windows(spark):
    df = spark.createDataFrame(_rows(), "k INT, t INT, seq LONG, v STRING")
    w = Window.partitionBy("k").orderBy("t", "seq")
    want = {
        r.seq: (r.p, r.n, r.pos)
        for r in df.select(
            "seq", F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("n"),
            F.row_number().over(w).alias("pos"),
        ).collect()
    }
    got = with_neighbours(df, ["k"], ["t", "seq"], ["v"], slices=16, position="pos")
    assert {r.seq: (r.prev_v, r.next_v, r.pos) for r in got.collect()} == want
    only_pos = with_position(df, ["k"], ["t", "seq"], "pos", slices=16)
    assert {r.seq: r.pos for r in only_pos.collect()} == {k: v[2] for k, v in want.items()}


def test_neighbours_without_key(spark):
    df = spark.createDataFrame([(i * 3 % 101,) for i in range(101)], "t INT")
    got = with_neighbours(df, [], ["t"], ["t"], slices=7).collect()
    assert {(r.t, r.prev_t, r.next_t) for r in got} == {
        (t, t - 1 if t else None, t + 1 if t < 100 else None) for t in range(101)
    }


def test_components_with_hot_key(spark):
    # Node i links to others through key a (hot: most nodes share a=0) and key b.
    rows = [(i, 0 if i % 3 else None, i // 2 if i % 3 == 0 else None) for i in range(600)]
    rows += [(1000, None, None), (1001, 77, None), (1002, 77, 5000), (1003, None, 5000)]
    df = spark.createDataFrame(rows, "node LONG, a LONG, b LONG")
    got = {r.node: r.component for r in connected_components(df, "node", ["a", "b"]).collect()}
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    first = {}
    for node, a, b in rows:
        for key in (("a", a), ("b", b)):
            if key[1] is None:
                continue
            if key in first:
                ra, rb = find(first[key]), find(node)
                parent[max(ra, rb)] = min(ra, rb)
            else:
                first[key] = node
    assert got == {node: find(node) for node, _, _ in rows}


def test_materialize_leaves_no_shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {f for f in files.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}
    before = shuffled()
    table = materialize(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counted")
    deadline = time.monotonic() + 10  # the files are deleted in the background
    while shuffled() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffled() - before
    assert {(r["k"], r["count"]) for r in table.collect()} == {(k, 143 if k < 6 else 142) for k in range(7)}
