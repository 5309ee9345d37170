"""Joins of the large line/record tables with small per-file tables.

A per-file table (one row per landed file) is usually tiny next to the lines,
but it still grows with the data.  ``join_dimension`` counts the (already
filtered and projected) small side first and broadcasts it only below a row
bound; above the bound it falls back to a shuffle join, where adaptive query
execution can still split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows of a narrow per-file table that is broadcast.  At a
# few dozen bytes per projected row this keeps a broadcast below ~50 MB.
BROADCAST_MAX_ROWS = 1_000_000


def fits_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``small`` has at most ``max_rows`` rows (one cheap counting job)."""
    return small.limit(max_rows + 1).count() <= max_rows


def join_dimension(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``big`` with a small table, broadcasting it only when its size is proven."""
    if fits_broadcast(small, max_rows):
        small = F.broadcast(small)
    return big.join(small, on, how)
