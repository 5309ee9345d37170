"""Landed files: path globs, file selection, and reading JSON Lines folders.

A glob matches a path case-sensitively; ``*`` and ``?`` stay within one folder
level, ``[...]`` is a character class and ``{a,b}`` an alternation, as in
Hadoop's path globs.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.operators.joins import join_dimension
from rowgate.session import read_table
from rowgate.sources.records import parse_records


def glob_regex(glob: str) -> str:
    """Translate a path glob into an anchored Java regular expression."""
    out = ["^"]
    i = 0
    depth = 0
    while i < len(glob):
        c = glob[i]
        if c == "*":
            out.append("[^/]*")
        elif c == "?":
            out.append("[^/]")
        elif c == "[":
            j = glob.find("]", i + 1)
            if j < 0:
                out.append(re.escape(c))
            else:
                body = glob[i + 1 : j]
                if body.startswith("!") or body.startswith("^"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        elif c == "{":
            depth += 1
            out.append("(?:")
        elif c == "}" and depth:
            depth -= 1
            out.append(")")
        elif c == "," and depth:
            out.append("|")
        elif c == "\\" and i + 1 < len(glob):
            i += 1
            out.append(re.escape(glob[i]))
        else:
            out.append(re.escape(c))
        i += 1
    out.append("$")
    return "".join(out)


def matches_glob(path: Column, glob: str) -> Column:
    """True where ``path`` matches ``glob``."""
    return path.rlike(glob_regex(glob))


def glob_prefix(glob: str) -> str:
    """The literal text of a glob before its first wildcard."""
    m = re.search(r"[*?\[{]", glob)
    return glob if m is None else glob[: m.start()]


def matching_files(landing_files: DataFrame, globs) -> DataFrame:
    """Landing-file rows whose path matches any of ``globs``."""
    if isinstance(globs, str):
        globs = [globs]
    cond = F.lit(False)
    for g in globs:
        cond = cond | matches_glob(F.col("path"), g)
    return landing_files.filter(cond)


def lines_of_files(lines: DataFrame, files: DataFrame, file_cols=()) -> DataFrame:
    """Lines whose ``file_id`` is in ``files``; ``file_cols`` are carried along."""
    small = files.select("file_id", *file_cols)
    if not file_cols:
        return join_dimension(lines, small.distinct(), "file_id", "left_semi")
    return join_dimension(lines, small, "file_id", "inner")


def landed_records(
    spark: SparkSession, tables_dir: str, globs, file_cols=()
) -> DataFrame:
    """Person records of the lines of files whose landing path matches ``globs``."""
    files = matching_files(read_table(spark, tables_dir, "landing_files"), globs)
    lines = lines_of_files(read_table(spark, tables_dir, "person_lines"), files, file_cols)
    return parse_records(lines)


def read_jsonl_lines(spark: SparkSession, root: str, glob: str) -> DataFrame:
    """Lines of the JSON Lines files under ``root`` matching ``glob``.

    Returns ``path`` (relative to ``root``, as the glob names it) and ``line``.
    Lines are split on ``\\n`` only, so a carriage return stays in the text.
    A glob matching no file raises Spark's ``PATH_NOT_FOUND`` error.
    """
    root = root.rstrip("/")
    df = (
        spark.read.option("lineSep", "\n")
        .option("encoding", "UTF-8")
        .text(root + glob)
        .select(F.col("_metadata.file_path").alias("_uri"), F.col("value").alias("line"))
    )
    bare_root = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", "", root).lstrip("/")
    start = F.instr(F.col("_uri"), F.lit(bare_root)) + F.lit(len(bare_root))
    return df.select(F.substring(F.col("_uri"), start, F.lit(1 << 30)).alias("path"), "line")


def read_jsonl_records(spark: SparkSession, root: str, glob: str) -> DataFrame:
    """Person records of every file under ``root`` matching ``glob``, with ``path``."""
    return parse_records(read_jsonl_lines(spark, root, glob))
