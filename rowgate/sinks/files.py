"""File sinks: one full copy of a frame per target, in the spec's format and mode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowgate.functions.rules import SpecError

# Spec format names and the Spark data source each one writes.
FILE_FORMATS = {"JSON": "json", "PARQUET": "parquet", "ORC": "orc"}

# Save modes a spec may name (case-insensitive).
SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


def save_mode(mode: str) -> str:
    m = (mode or "error").lower()
    if m not in SAVE_MODES:
        raise SpecError(f"unknown save mode {mode!r}")
    return m


def file_format(fmt: str) -> str:
    f = FILE_FORMATS.get((fmt or "").upper())
    if f is None:
        raise SpecError(f"unknown file format {fmt!r}")
    return f


def sink_target(path: str, name: str) -> str:
    """A sink path and the sink name joined by exactly one '/'."""
    if not name:
        return path.rstrip("/") or "/"
    return f"{path.rstrip('/')}/{name.lstrip('/')}"


def location(base_uri: str, target: str) -> str:
    """A target path placed under a base URI."""
    return f"{base_uri.rstrip('/')}/{target.lstrip('/')}"


def write_files(df: DataFrame, target_uri: str, fmt: str = "JSON", mode: str = "error") -> None:
    """Write ``df`` to ``target_uri`` in ``fmt`` with save ``mode``; failures propagate."""
    df.write.format(file_format(fmt)).mode(save_mode(mode)).save(target_uri)


def read_files(spark: SparkSession, target_uri: str, fmt: str = "JSON", schema=None) -> DataFrame:
    """Read a written target back, optionally with the schema it was written with."""
    reader = spark.read.format(file_format(fmt))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(target_uri)
