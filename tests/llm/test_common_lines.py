"""Common lines against a plain-Python version, on lines that the test makes up."""

import collections
import hashlib
import random

from pyspark.sql import functions as F

from rowgate.llm import common_lines

EDGES = " \t\n\x0b\x0c\r"


def key_of(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(EDGES))


def without_common_lines(rows, length=40, docs=5):
    holders = collections.defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(key_of(line)) >= length and doc is not None:
                holders[key_of(line)].add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(holders[key_of(x)]) < docs or doc == max(holders[key_of(x)])]
        out.append((doc, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return out


def made_up_rows():
    rnd = random.Random(2)
    notice = "This notice stands at the end of many documents. É"
    lines = [notice, notice.upper(), f" \t{notice}\r", f" {notice}", "x" * 39, "y" * 40, "Ä" * 40, "ä" * 40, "short", "", "z" * 5000]
    rows = [(i, "\n".join(rnd.choices(lines, k=rnd.randint(1, 12)))) for i in range(60)]
    rows += [(100 + i, notice) for i in range(200)]
    rows += [(None, notice), (None, None), (400, None), (401, ""), (402, "\n\n"), (403, f"{notice}\n{notice}"), (5, f"other\n{notice}"), (5, rows[5][1])]
    return rows


def test_common_lines_stay_in_the_last_document_only(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, 1, "k") for d, t in rows], "doc_id long, text string, n_lines int, at string").repartition(4)
    want = sorted(without_common_lines(rows), key=str)
    for crowded in (common_lines.CROWDED, 0.1, 2.0):  # all common lines, some, and none of them are joined by broadcast
        monkeypatch.setattr(common_lines, "CROWDED", crowded)
        found = common_lines.drop_common_lines(docs)
        assert found.columns == ["doc_id", "text", "n_lines", "at", "kept_text", "n_dropped"]
        got = found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256)).collect()
        assert sorted(map(tuple, got), key=str) == want
    assert sum(r[2] for r in want) > 250


def test_no_documents(spark):
    assert common_lines.drop_common_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_table_of_documents(spark, odd_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()]
    got = common_lines.documents_without_common_lines(spark, odd_dir).collect()
    assert sorted(map(tuple, got), key=str) == sorted(without_common_lines(rows), key=str)
