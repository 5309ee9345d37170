"""The corpus operators against brute-force versions, on small texts that the tests make up."""

import collections
import hashlib
import itertools
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rowgate.llm import (
    fingerprints, language_id, mixing, near_duplicates, passages, phrase_index, quality_rules, secret_scan, suffix_tree,
    token_counts,
)

SCHEMA = "doc_id long, text string, lang string, source string, size long, key string, row long"
WORD = re.compile("[^\x20\x09-\x0D]+")
BENCHMARK_WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def small(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def made_up_texts():
    """Random prose with copies, near copies, shared passages, and odd texts."""
    rnd = random.Random(5)
    letters = {"aa": "abcdeil", "bb": "mnopqrsu"}
    words = {k: ["".join(rnd.choices(v, k=rnd.randint(1, 7))) for _ in range(300)] for k, v in letters.items()}
    passage = " ".join(rnd.choices(words["aa"], k=30))
    rows = []
    for i in range(60):
        lang = "aa" if i % 3 else "bb"
        body = rnd.choices(words[lang], k=rnd.choice([3, 20, 80, 200]))
        if i % 7 == 0:
            body[5:5] = passage.split()
        rows.append((i * 3, " ".join(body).capitalize() + ".\nEnd É.", lang))
    text = rows[10][1].split(" ")
    for i in range(12):  # a chain of near copies, each a little further from the first
        text[(i * 11) % len(text)] = f"new{i}"
        rows.append((200 + i, " ".join(text), "aa"))
    rows += [(300 + i, rows[20][1], None) for i in range(40)]  # a large group of exact copies
    odd = [None, "", " \n\t", "12 34", "x", "é" * 50, "word " * 400, "w" * 5000, "a b\x00c\x1f d", "\n\n"]
    rows += [(400 + i, t, "aa") for i, t in enumerate(odd)]
    return [(i, t, lang, ("s1", "s2", None)[n % 3], 7, "k", 1) for n, (i, t, lang) in enumerate(rows)]


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(TEXTS, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def tables(spark, docs, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], int(r[1] is not None and len(set(r[1].split())) > 5)) for r in TEXTS]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    items = [(1, TEXTS[0][1]), (2, "x"), (3, None), (4, " ".join(TEXTS[7][1].split()[2:25])), (4, "nowhere at all")]
    spark.createDataFrame(items, "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_secrets_found_once_per_text_and_joined_to_every_copy(spark, tmp_path):
    # The credentials below are made up for this test.
    rows = [(1, "é PassWord: 'abc123' token=ab"), (2, "AKIA" + "Q7" * 8 + " " + "0f" * 12), (3, None), (4, "é PassWord: 'abc123' token=ab"), (4, "")]
    versions = spark.createDataFrame(rows, "path int, text string")
    ledger = f"{tmp_path}/ledger"
    found = secret_scan.scan_versions(versions, "text", ledger)
    spans = {(r.path, r.text): [(f.kind, f.start, f.end) for f in r.findings] for r in found.collect()}
    assert spans[1, rows[0][1]] == spans[4, rows[0][1]] == [("assign", 2, 19)]
    assert spans[2, rows[1][1]] == [("access", 0, 20), ("hex", 21, 45)]
    assert spans[3, None] == spans[4, ""] == []
    masked = found.select("path", secret_scan.masked(F.col("text"), F.col("findings")).alias("m")).filter("path = 1").first()
    assert masked.m == "é [assign]' token=ab"

    scanned = secret_scan.read_ledger(spark, ledger).count()
    more = versions.union(spark.createDataFrame([(9, "new secret=zzzzzz")], versions.schema))
    assert secret_scan.scan_versions(more, "text", ledger).filter("size(findings) > 0").count() == 4
    assert secret_scan.read_ledger(spark, ledger).count() == scanned + 1
    secret_scan.scan_versions(more, "text", ledger, rule_version="next").count()
    assert secret_scan.read_ledger(spark, ledger).count() == 2 * (scanned + 1)


def test_secrets_of_odd_texts(spark, tmp_path):
    # The logins and tokens below are made up for this test.
    find = lambda text: [text[a:b] for a, b, _ in secret_scan.find_secrets(text)]
    assert find("ftp://me:a:b/c@host http://site:8080/page@2x") == ["me:a:b/c"]
    token = "eyJ" + "a1" * 5
    assert find(f"see {token}.{token}.x-_9, or") == [f"{token}.{token}.x-_9"]
    start = time.perf_counter()
    assert find("eyJ" * 300_000) == []
    sums = " ".join(f"{i:032x}" for i in range(30_000))
    rows = spark.createDataFrame([(sums, 1, "x")], "text string, findings int, blob string")
    found = secret_scan.scan_versions(rows, "text", f"{tmp_path}/odd")
    assert found.select(secret_scan.masked(F.col("text"), F.col("findings")).alias("m")).first().m == " ".join(["[hex]"] * 30_000)
    assert time.perf_counter() - start < 60


def test_no_part_of_a_private_key_survives_masking(spark, tmp_path):
    # The keys and the login below are random letters, made up for this test.
    rnd = random.Random(3)
    lines = ["".join(rnd.choices("ABCDEFGHabcdefgh0123456789+/", k=n)) for n in (64, 64, 64, 10)]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    body, header = "\n".join(lines), "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0123456789ABCDEF\n\n"
    texts = [
        f"before {begin}\n{body}\n{end} after", f"before {begin}\n{header}{body}\n{end} after",
        f"before {begin}\n{body}\n\n after", f"before {begin}\n{header}{body}\n\n after", f"before {begin}\n{body}",
        "before " + "\\n".join([begin, *lines, end]) + " after", "before " + "\\n".join([begin, *lines]) + '" after',
        f"before {begin}\n{body}\n\n {begin}\n{body}\n{end} after", f"before {begin} {' '.join(lines)} {end} after",
        f"before {begin} {' '.join(lines)}", "before " + '" +\n  "'.join([begin, *lines]) + '"; after',
    ]
    texts.append(f"before http://{'u' * 300}:{lines[0].replace('/', '') * 9}@host after")
    rows = spark.createDataFrame(list(enumerate(texts)), "path int, text string")
    found = secret_scan.scan_versions(rows, "text", f"{tmp_path}/keys")
    for row in found.select("text", secret_scan.masked(F.col("text"), F.col("findings")).alias("m")).collect():
        assert row.m.startswith("before ") and row.m.endswith("after") == row.text.endswith("after")
        assert not any(part in row.m for line in lines for part in (line[:8], line[-8:])), row.m
    assert secret_scan.find_secrets(f"the line {begin} starts a key") == [(9, 9 + len(begin), "private_key")]


def test_token_counts_equal_the_tokenizers(docs, tables, spark):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.document_tokens(spark, tables).collect()}
    assert got == {r[0]: (len((r[1] or "").encode()), len(tokenizer.encode(r[1] or "", add_special_tokens=False))) for r in TEXTS}
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        counter = token_counts.PieceCounter(f.read())
    odd = ["it's  <|endoftext|> 's\n\n x", "<|endoftext|>", "   ", "a  b  c", None]
    assert counter.count(odd) == [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in odd]


def test_fingerprints(spark, docs, tables):
    got = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, tables).collect()}
    order = sorted(TEXTS, key=lambda r: -r[0])
    for row, after in zip(order, order[1:] + order[:1], strict=True):
        text, half = row[1] or "", len(row[1] or "") // 2
        edited = text[: len(text) - half] + (after[1] or "")[:half]
        assert got[row[0]].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[row[0]].near_edited <= 1 and 0 <= got[row[0]].near_next <= 1
    texts = {}
    for row in TEXTS:
        texts.setdefault(got[row[0]].fingerprint, set()).add(row[1] or "")
    assert all(len(same) == 1 for same in texts.values())
    a, b, both, turned = (F.lit(t) for t in ("one. two\nthree", "four", "one. two\nthree\nfour", "four\none. two\nthree"))
    sums = fingerprints.fingerprint_sums
    row = spark.range(1).select(fingerprints.likeness(sums(both), sums(turned)).alias("same"), sums(both).alias("x"), sums(a).alias("a"), sums(b).alias("b")).first()
    assert row.same == 1.0 and row.x[4:] == [p + q for p, q in zip(row.a, row.b, strict=True)][4:]
    updated = spark.range(1).select(
        (fingerprints.add_sums(sums(a), sums(b)) == sums(turned)).alias("inserted"),
        (fingerprints.subtract_sums(sums(both), sums(b)) == sums(a)).alias("deleted")).first()
    assert updated.inserted and updated.deleted


def test_fingerprint_likeness_after_half_was_replaced(spark):
    rnd = random.Random(3)
    words = ["".join(rnd.choices("abcdefghij", k=6)) for _ in range(2000)]
    plain, other = " ".join(words[:1000]), " ".join(words[1000:])
    lines = "\n".join(["the same line again"] * 100 + words[:200])
    mixed = "\n".join(w for pair in zip(words[:200], ["the same line again"] * 200, strict=True) for w in pair)
    dense = "".join(chr(0x4E00 + rnd.randrange(5000)) for _ in range(3000))
    texts = [plain, lines, mixed, dense, "the same line again\n" * 100]
    rows = [(t, t[: len(t) - len(t) // 2] + other[: len(t) // 2], other) for t in texts]
    sums = fingerprints.fingerprint_sums
    got = spark.createDataFrame(rows, "a string, b string, c string").select(
        fingerprints.likeness(sums(F.col("a")), sums(F.col("b"))).alias("edited"),
        fingerprints.likeness(sums(F.col("a")), sums(F.col("c"))).alias("unrelated"),
        fingerprints.likeness(sums(F.col("a")), sums(F.lit(""))).alias("empty")).collect()
    for row in got:
        assert row.edited > 0.2 and row.unrelated < 0.4 and row.edited > row.unrelated and row.empty == 0, got


def test_benchmark_passages(spark, tables):
    items = [(str(r.item_id), BENCHMARK_WORD.findall(small(r.text))) for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()]
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in phrase_index.benchmark_overlap(spark, tables).collect()}
    hits = 0
    for row in TEXTS:
        words, covered, found = BENCHMARK_WORD.findall(small(row[1])), set(), set()
        for name, item in items:
            size = min(13, len(item))
            windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    covered |= set(range(i, i + size))
                    found.add(name)
        hits += len(covered)
        assert got[row[0]] == (len(words), len(covered), len(found), bool(covered) and 20 * len(covered) >= len(words))
    assert hits > 50


def test_near_duplicate_groups(docs):
    sets, parent = {}, {r[0]: r[0] for r in TEXTS}
    for row in TEXTS:
        words = WORD.findall(small(row[1]))
        sets[row[0]] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            x, y = find(a), find(b)
            parent[max(x, y)] = min(x, y)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs, 4).collect()}
    assert got == {d: (len(s), find(d)) for d, s in sets.items()}
    assert len({c for _, c in got.values()}) < len(got) - 45


def test_large_buckets_are_cut_into_cells(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART", 4)
    base = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join([*base[: i * 3], f"n{i}", *base[i * 3 + 1 :]])) for i in range(30)]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    assert {r.component_id for r in got} == {0}


def test_windows_around_a_frequent_long_word_are_spread(spark, monkeypatch):
    rnd = random.Random(8)
    link = "https://example.org/" + "x" * 40
    texts = [[*rnd.choices("abcdefghijk", k=12), link, *rnd.choices("lmnopqrstuv", k=12)] for _ in range(300)]
    texts += texts[:20]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    monkeypatch.setattr(passages, "BUCKET_BYTES", 5_000)
    monkeypatch.setattr(passages, "CROWD", 200)
    got = {r.doc_id: r.n_removed for r in passages.remove_repeats(rows).collect()}
    assert got == {i: 25 if i >= 300 else 0 for i in range(320)}

    block = pa.RecordBatch.from_pydict({"id": range(320), "key": range(320), "text": [" ".join(t) for t in texts]})
    found = passages.crowds(block, 13, block.column(2).nbytes, 200).column(0).to_numpy().view(np.uint64)
    assert len(found) == 1

    def windows(crowded):
        packed = passages.pack_windows(block, 13, 50, crowded)
        strings = [passages.unpack(n.as_py(), v.as_py(), passages._KINDS) for n, v in zip(packed.column(1), packed.column(2), strict=True)]
        return [len(data.tobytes().split(link.encode())) - 1 if len(crowded) else 13 * len(sizes) for data, sizes, *_ in strings]

    assert max(windows(found[:0])) == sum(windows(found)) == 13 * 300
    assert max(windows(found)) < 13 * 300 / 10


def test_repeated_passages(docs):
    words = {r[0]: WORD.findall(r[1] or "") for r in TEXTS}
    first = {}
    for doc in sorted(words):
        for i in range(len(words[doc]) - 12):
            first.setdefault(tuple(words[doc][i : i + 13]), doc)
    removed = 0
    for row in passages.remove_repeats(docs).collect():
        own, gone = words[row.doc_id], set()
        for i in range(len(own) - 12):
            if first[tuple(own[i : i + 13])] < row.doc_id:
                gone |= set(range(i, i + 13))
        removed += len(gone)
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert row.kept == " ".join(w for i, w in enumerate(own) if i not in gone)
    assert removed > 1000


def test_languages_of_held_out_texts(spark, tables):
    truth = {r[0]: r for r in TEXTS}
    rows = language_id.document_languages(spark, tables).collect()
    judged = [r for r in rows if r.held_out and truth[r.doc_id][2] and len(truth[r.doc_id][1] or "") > 60 and r.doc_id < 300]
    assert np.mean([r.lang_pred == truth[r.doc_id][2] for r in judged]) > 0.9
    assert {r.lang_pred for r in rows if r.doc_id in (400, 401, 402, 403, 409)} == {"und"}
    assert all(0 <= r.score <= 1 for r in rows)


def test_all_languages_are_learned_beside_a_frequent_text(spark):
    rnd = random.Random(4)
    words = {f"l{i:03}": ["".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(12)] for i in range(230)}
    rows = [(" ".join(rnd.choices(own, k=30)), lang) for lang, own in words.items() for _ in range(4)]
    rows += [(rows[0][0], "l000")] * 3000
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"), rows=500)
    assert model.languages == sorted(words)
    new = pa.array([" ".join(rnd.choices(own, k=30)) for own in words.values()])
    best = model.scores(language_id.presence(new)).argmax(axis=1)
    assert np.mean(best == np.arange(len(words))) > 0.9


def test_mix_meets_its_targets(docs):
    rows = mixing.mix_sources(docs, keep_text=False).collect()
    taken, targets = collections.Counter(), {}
    for r in rows:
        assert r["size"] == len(WORD.findall(next(t[1] or "" for t in TEXTS if t[0] == r.doc_id))) and r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
        targets[r.source] = (r.target, r.source_size)
    sizes = {s: n for s, (_, n) in targets.items()}
    expected, free, left = {}, dict(zip(("s1", "s2", None), (5, 2, 1), strict=True)), 1.5 * sum(sizes.values())
    while free:
        full = [s for s, w in free.items() if left * w / sum(free.values()) > 2 * sizes[s]]
        if not full:
            expected |= {s: left * w / sum(free.values()) for s, w in free.items()}
            break
        for s in full:
            expected[s] = 2 * sizes[s]
            left -= expected[s]
            del free[s]
    for s in sizes:
        assert targets[s][0] == pytest.approx(expected[s]) and abs(taken[s] - expected[s]) < 2
    again = mixing.mix_sources(docs.repartition(3), keep_text=False).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in rows}


def test_quality_rules_separate_held_out_texts(spark, tables):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    rows = quality_rules.document_quality(spark, tables).collect()
    held_out = [r for r in rows if r.held_out]
    assert np.mean([r.predicted == labels[r.doc_id] for r in held_out]) > 0.9
    assert len(rows) == len(TEXTS) and all(0 <= r.score <= 1 for r in rows)


def test_letters():
    assert [language_id.has_letter(t.encode()) for t in ("x", "12 é", "語", "½ ²", "Ⅷ", "_ 1", "")] == [True] * 3 + [False] * 4


def test_suffix_tree_scores(spark, tables):
    rows = {r.doc_id: r for r in suffix_tree.document_scores(spark, tables).collect()}
    counts = collections.Counter()
    tokens = {r[0]: [*WORD.findall(small(r[1])), None] for r in TEXTS}
    for doc, words in tokens.items():
        if not rows[doc].held_out:
            counts.update(words)
    total = sum(counts.values())
    for doc, words in tokens.items():
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        row = rows[doc]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert row.base_score == pytest.approx(base) and np.isfinite(row.score) and row.score < 0
    copies = [r for d, r in rows.items() if 300 <= d < 340 and r.held_out]
    assert copies and all(r.score > r.base_score / 2 for r in copies)


ALL = {
    "near": lambda d: near_duplicates.near_duplicate_groups(d),
    "passages": lambda d: passages.remove_repeats(d),
    "mix": lambda d: mixing.mix_sources(d),
    "languages": lambda d: language_id.identify(d, language_id.train(d)),
    "scores": lambda d: suffix_tree.score_texts(d, F.lit(True)),
    "statistics": lambda d: quality_rules.with_statistics(d),
    "passage index": lambda d: phrase_index.find_items(d, d.select(F.col("doc_id").alias("item_id"), "text"))[0],
}


@pytest.mark.parametrize("name", ALL)
def test_empty_tables_null_ids_and_repeated_rows(spark, name):
    rows = [(None, "a b c d e f", None, None, 1, "x", 2), (None, None, None, None, None, None, None), (5, "a b c d e f", "aa", "s", 1, "x", 2)]
    for given in ([], rows, rows + rows):
        assert ALL[name](spark.createDataFrame(given, SCHEMA)).count() == len(given)
