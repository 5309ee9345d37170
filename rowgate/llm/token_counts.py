"""Count a tokenizer's tokens per document without producing token ids.

A byte-level BPE tokenizer first splits a text into pre-tokens (a word with its
leading blank, a number, a run of signs) and then merges bytes inside each one.
The number of pieces of a pre-token never depends on its neighbours, so each
block of documents is counted in three steps: the frequencies of its distinct
pre-tokens per document, the number of pieces of each distinct pre-token, and
the sum of frequency times pieces.  Pieces that are already known are kept for
later blocks of the same task, in a table of bounded size.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from rowgate.llm.tables import documents
from rowgate.llm.words import blocks, text_sizes

#: How byte-level BPE vocabularies of this family split a text.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens whose number of pieces a task remembers.
REMEMBERED = 1_000_000
#: Longer pre-tokens are counted but not remembered, which bounds the table's bytes.
REMEMBERED_LENGTH = 64
#: A document above this many tokens does not fit one training context.
CONTEXT_TOKENS = 1024


class PieceCounter:
    """Counts the tokens of texts with a tokenizer file of the ``tokenizers`` library."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.split = regex.compile(PRE_TOKENS)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.pieces: dict[str, int] = {}

    def frequencies(self, text: str) -> tuple[Counter, int]:
        """Frequencies of the text's pre-tokens, and the number of special tokens it spells out."""
        if self.special is None or not self.special.search(text):
            return Counter(self.split.findall(text)), 0
        parts = self.special.split(text)
        return Counter(p for part in parts for p in self.split.findall(part)), len(parts) - 1

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; 0 for None."""
        found = [self.frequencies(text or "") for text in texts]
        distinct = set().union(*(f for f, _ in found))
        unknown = [p for p in distinct if p not in self.pieces]
        encoded = self.tokenizer.encode_batch_fast(unknown, add_special_tokens=False)
        self.pieces.update((p, len(e)) for p, e in zip(unknown, encoded, strict=True))
        out = [special + sum(n * self.pieces[p] for p, n in f.items()) for f, special in found]
        if len(self.pieces) > REMEMBERED:
            self.pieces.clear()
        else:
            for p in unknown:
                if len(p) > REMEMBERED_LENGTH:
                    del self.pieces[p]
        return out


def count_tokens(docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each row of ``docs``.

    ``definition`` is the content of a tokenizer's JSON file with byte-level
    pre-tokens.  A NULL or empty text has no bytes and no tokens; repeated rows
    are each counted; other columns are ignored.
    """
    kind = dict(docs.dtypes)[key]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        counter = PieceCounter(definition)
        for block in blocks(batches, "text"):
            texts = block.column(1)
            tokens = pa.array(counter.count(texts.to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [block.column(0), pa.array(text_sizes(texts)), tokens], names=["key", "n_bytes", "n_tokens"]
            )

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return rows.mapInArrow(counted, f"key {kind}, n_bytes long, n_tokens long").withColumnRenamed("key", key)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds one training context.

    ``tokenizer_file`` is a local JSON file; by default ``byte_bpe_50k.json`` in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        counted = count_tokens(documents(spark, tables_dir), f.read())
    return counted.withColumn("over_limit", counted["n_tokens"] > CONTEXT_TOKENS)
