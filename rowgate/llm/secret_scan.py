"""Find credentials in texts, scanning each distinct text once per rule version.

Every version of every file is addressed by the SHA-256 of its content (its
*blob*).  A ledger table records which (blob, rule version) pairs were scanned
and what was found.  A run scans only pairs that the ledger lacks, appends them
to it, and joins the findings back to all rows that hold the blob.  Copies,
moved files and unchanged versions therefore cost a hash and no scan, and a new
rule version rescans every blob once.

The ledger is append-only.  A run that is stopped half-way leaves no partial
entry (each append is one committed Parquet write), and a pair that was written
twice by two concurrent runs counts once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rowgate.llm.tables import documents
from rowgate.llm.words import blocks
from rowgate.session import run_folder

RULE_VERSION = "3"

#: Kinds in the order in which spans with the same start are listed.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "url_login", "private_key", "github", "jwt")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
#: The value assigned must have this many characters at least.
ASSIGN_LENGTH = 6
#: A keyword's beginning must occur for ASSIGN to match, and is much faster to look for.
KEYWORDS = ("passw", "secret", "token", "apikey", "api_key")

#: A private key runs from its BEGIN line to its END line.  Where that is missing, the key ends with its base64
#: text: long runs, between line breaks (also escaped or quoted ones), and a shorter last one.  Text that
#: follows without an empty line can lose its first word that way, but no part of the key stays.
PRIVATE_KEY = re.compile(
    r"""-----BEGIN\x20(?:[A-Z0-9]+\x20){0,3}PRIVATE\x20KEY(?:\x20BLOCK)?-----
    (?: (?:(?!-----BEGIN\x20).)*?-----END\x20(?:[A-Z0-9]+\x20){0,3}PRIVATE\x20KEY(?:\x20BLOCK)?-----
      | (?: (?:\\[nrt]|[\s"'\\,;>\#*|]|\+(?=["'\s]))*+
            (?: (?:Proc-Type|DEK-Info):\x20*[^\s\\]+ | (?:Version|Comment|Hash|Charset):[^\n\\]* | [A-Za-z0-9+/=]{16,}+ )
        )++
        (?: (?:\\r)?(?:\\n)?["'\x20+,]*\r?\n?[\x20\t"'>\#*|]*+ [A-Za-z0-9+/=]{1,15}+ )?
    )?""",
    re.S | re.X,
)

#: Runs of a character class: a shorter run holds no match, so the length stands in the pattern.
PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
    "url_login": re.compile(r"(?<=://)[^\s/:@]++:(?!\d{1,5}/)(?:(?!://)[^\s@])++(?=@)"),
    "private_key": PRIVATE_KEY,
    "github": re.compile(r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    "jwt": re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]++"),
}

FINDINGS = "array<struct<start:int,`end`:int,kind:string>>"
_FINDINGS_ARROW = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Spans ``(start, end, kind)`` in code points, by start, then in the order of ``KINDS``."""
    found = []
    small = text.lower()
    if any(word in small for word in KEYWORDS):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LENGTH]
    for kind, pattern in PATTERNS.items():
        found += [(*m.span(), kind) for m in pattern.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "content"):
        found = [find_secrets(text) for text in block.column(1).to_pylist()]
        rows = [[{"start": s, "end": e, "kind": k} for s, e, k in spans] for spans in found]
        yield pa.RecordBatch.from_arrays(
            [block.column(0), pa.array(rows, _FINDINGS_ARROW)], names=["blob", "findings"]
        )


def scan_versions(versions: DataFrame, content: str, ledger_path: str, rule_version: str = RULE_VERSION) -> DataFrame:
    """Add ``blob`` and ``findings`` to every row of ``versions``.

    ``content`` names the text column; NULL counts as an empty text.  All other
    columns are kept; an input column called ``blob`` or ``findings`` is
    replaced.  ``findings`` is an empty array where nothing was found.
    ``ledger_path`` is a folder that all executors share; it is created when it
    does not exist yet, and later runs given the same folder scan only what is new.
    """
    spark = versions.sparkSession
    versions = versions.drop(*({"blob", "findings"} - {content}))
    text = F.coalesce(F.col(f"`{content}`"), F.lit(""))
    addressed = versions.withColumn("blob", F.sha2(text.cast("binary"), 256))

    scanned = read_ledger(spark, ledger_path).filter(F.col("rule_version") == rule_version)
    # One copy stands for its blob.  It is picked by row key, so that only short keys are grouped;
    # rows with equal keys and contents are both scanned, and count once below.
    row_key = F.xxhash64(F.lit(0), *[F.col(f"`{c}`") for c, kind in versions.dtypes if c != content and "map" not in kind])
    unseen = (
        addressed.groupBy("blob").agg(F.min(row_key).alias("_row"))
        .join(scanned.select("blob"), "blob", "left_anti")
    )
    fresh = (
        addressed.select("blob", text.alias("content"), row_key.alias("_row"))
        .join(unseen.hint("shuffle_hash"), ["blob", "_row"], "left_semi")
        .select("blob", "content")
        .mapInArrow(_scan, f"blob string, findings {FINDINGS}")
        .withColumn("rule_version", F.lit(rule_version))
    )
    fresh.write.mode("append").parquet(ledger_path)

    hits = (
        read_ledger(spark, ledger_path)
        .filter((F.col("rule_version") == rule_version) & (F.size("findings") > 0))
        .dropDuplicates(["blob"])
        .select("blob", "findings")
    )
    return addressed.join(hits, "blob", "left").withColumn(
        "findings", F.coalesce("findings", F.array().cast(FINDINGS))
    )


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The ledger's rows; none when the folder does not exist yet."""
    schema = f"blob string, findings {FINDINGS}, rule_version string"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(ledger_path)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(ledger_path)


def of_kinds(findings: Column, kinds) -> Column:
    """The findings of the given kinds."""
    return F.filter(findings, lambda f: f["kind"].isin(*kinds))


def spans_text(findings: Column) -> Column:
    """Findings as text ``kind:start:end,...``."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


@F.pandas_udf(StringType())
def _cut_out(texts: pd.Series, findings: pd.Series) -> pd.Series:
    """Texts with their findings, which come by start, replaced by marks."""

    def cut(text: str | None, found) -> str | None:
        if text is None:
            return None
        parts, at = [], 0
        for f in found:
            if f["start"] >= at:
                parts += [text[at : f["start"]], f"[{f['kind']}]"]
            at = max(at, f["end"])
        return "".join([*parts, text[at:]])

    return pd.Series([cut(*row) for row in zip(texts, findings, strict=True)], dtype=object)


def masked(text: Column, findings: Column) -> Column:
    """``text`` with every span of ``findings`` replaced by its kind in brackets; overlapping spans become one mark."""
    hit = F.size(findings) > 0
    return F.when(hit, _cut_out(F.when(hit, text), findings)).otherwise(text)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document: counts by kind, all spans, and a digest of the base kinds' spans."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    found = scan_versions(docs, "text", run_folder(spark, "secret-ledger"))
    return found.select(
        "doc_id",
        *[F.size(of_kinds(F.col("findings"), [k])).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(spans_text(of_kinds(F.col("findings"), BASE_KINDS)).cast("binary"), 256).alias("base_sha256"),
        spans_text(F.col("findings")).alias("spans"),
        "blob",
    )
