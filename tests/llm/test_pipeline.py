"""The stages of the corpus pipeline on repeated rows, rows without an id, extra columns and empty tables."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, findings string, size int"


def rows_and_items():
    rnd = random.Random(1)
    words = ["".join(rnd.choices("abcdefghijklmnop", k=6)) for _ in range(400)]
    texts = [" ".join(rnd.choices(words, k=80)) for _ in range(12)]
    # The password is made up for this test.
    named = [*[(i, t) for i, t in enumerate(texts[:8])], (3, texts[3]), (20, texts[0]), (21, "password=abcdef99 " + texts[8]), (22, None), (23, "12 34")]
    nameless = [(None, t) for t in (texts[9], texts[9], texts[10], texts[1], None)]
    rows = [(i, t, "aa", ("s", None)[n % 2], len(t or ""), "x", 1) for n, (i, t) in enumerate(named + nameless)]
    return rows, texts


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("pipeline"))
    rows, texts = rows_and_items()
    spark.createDataFrame([(1, texts[2]), (2, texts[10])], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_judge_every_row_by_itself(spark, tables):
    rows, texts = rows_and_items()
    stages = dict(corpus_pipeline.STAGES)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    run = lambda name, frame: stages[name](spark, frame, tables)
    kept = lambda frame: sorted(((r.doc_id, r.text) for r in frame.collect()), key=str)

    assert len(kept(run("language", docs))) == len(rows) - 3  # all but those without letters
    once = [(i, texts[i]) for i in range(8)] + [(21, rows[10][1]), (22, None), (23, "12 34"), (None, texts[9]), (None, texts[10])]
    found = [r for r in kept(run("near duplicates", docs)) if r != (None, None)]
    assert found == sorted(once, key=str)
    assert kept(run("benchmark text", docs)) == sorted(((r[0], r[1]) for r in rows if r[1] not in (texts[2], texts[10])), key=str)
    secrets = run("secrets", docs)
    assert secrets.columns == docs.columns and kept(secrets) == sorted(((r[0], r[1] and r[1].replace("password=abcdef99", "[assign]")) for r in rows), key=str)
    assert run("mix", docs).count() > 0


def test_empty_table(spark, tables):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], SCHEMA), tables).count() == 0
