"""Derived fields added to a branch, in order."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame

from rowgate.functions.rules import SpecError
from rowgate.functions.times import timestamp_literal

# Functions a derived field may name.
KNOWN_FUNCTIONS = ("current_timestamp",)


def field_value(function: str, run_time: dt.datetime) -> Column:
    """The column a derived-field function yields for one run."""
    if function == "current_timestamp":
        return timestamp_literal(run_time)
    raise SpecError(f"unknown function {function!r}")


def add_fields(
    df: DataFrame, fields: Iterable[dict], run_time: dt.datetime | None = None
) -> DataFrame:
    """Apply ``[{name, function}, ...]`` in order.

    A new name is appended after the existing columns; an existing name is
    replaced in its own position.  Every field of one call shares ``run_time``
    (default: now), so all sinks of a run see the same instant.
    """
    if run_time is None:
        run_time = dt.datetime.now(dt.timezone.utc)
    out = df
    for f in fields:
        out = out.withColumn(f["name"], field_value(f["function"], run_time))
    return out
