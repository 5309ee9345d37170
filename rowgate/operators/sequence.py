"""Ordered scans per key that stay balanced when one key holds a large share of rows.

A window ``partitionBy(key).orderBy(...)`` puts every row of a key into one
task.  When one person id (a monitoring canary) carries a third of all
records, that task alone would read a third of the data.  The operators here
range-partition on ``(key, order)`` instead, so a hot key is cut into many
consecutive slices of similar size.  Windows then run per ``(slice, key)``,
and the few rows at slice borders are stitched together through a small
table with one row per ``(slice, key)``.

The sliced layout is written once as a table in the shared checkpoint folder,
which pins the slice numbers (a recomputed range shuffle could draw other
bounds) and cuts the lineage for executor-loss recovery.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowgate.session import shared_root

SLICE = "_slice"

#: With this setting, Spark deletes a query's shuffle files when the query ends, not at some later garbage collection.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


#: So many folders can be written side by side without sorting the rows first.
WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def materialize(df: DataFrame, label: str, split: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Nothing reads the shuffle files of ``df`` after that, so they are deleted at once.  Rows with the same
    value of ``split``, a column of few integers, get a folder of their own; see ``part_of``.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/rowgate-tables/{label}-{uuid.uuid4().hex[:12]}"
    settings = {SHUFFLE_CLEANUP: "true"} | ({WRITERS: "16"} if split else {})
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        df.write.parquet(path, partitionBy=split)
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    table = (spark.read.schema(df.schema) if split else spark.read).parquet(path)
    table._written_to = [path]
    return table


def part_of(table: DataFrame, split: str, values: list[int]) -> DataFrame:
    """The rows of a table written with ``split`` that have one of ``values``.  They can be discarded before the others."""
    part = table.filter(F.col(split).isin(values)).drop(split)
    part._written_to = [f"{table._written_to[0]}/{split}={value}" for value in values]
    return part


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``materialize`` has written, once nothing reads them any more.  Other frames are left alone."""
    for table in tables:
        for path in vars(table).pop("_written_to", ()):
            jvm, session = table.sparkSession._jvm, table.sparkSession._jsparkSession
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(session.sessionState().newHadoopConf()).delete(folder, True)


def sliced(df: DataFrame, key_cols, order_cols, slices: int | None = None) -> DataFrame:
    """Range-partition on ``key_cols + order_cols`` and record each row's slice number."""
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [*key_cols, *order_cols]
    laid = df.repartitionByRange(n, *cols).withColumn(SLICE, F.spark_partition_id())
    return materialize(laid, "sliced")


def _join_groups(rows: DataFrame, table: DataFrame, group) -> DataFrame:
    """Left join on the group columns with NULL matching NULL (a NULL key is a group too)."""
    renamed = table.select(*[F.col(c).alias(f"_g_{c}") for c in group],
                           *[c for c in table.columns if c not in group])
    cond = [rows[c].eqNullSafe(renamed[f"_g_{c}"]) for c in group]
    return rows.join(renamed, cond, "left").drop(*[f"_g_{c}" for c in group])


def _order(order_cols, descending: bool = False) -> list[Column]:
    return [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first() for c in order_cols]


def with_neighbours(
    df: DataFrame, key_cols, order_cols, value_cols, slices: int | None = None, position: str | None = None
) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>`` for each of ``value_cols``.

    They hold the values of the previous and next row of the same key in
    ``order_cols`` order (ties must not occur in ``key_cols + order_cols``),
    NULL at either end.  With ``position`` set, also add the row's 1-based
    position within its key, from the same sliced layout.
    """
    key_cols, order_cols, value_cols = list(key_cols), list(order_cols), list(value_cols)
    s = sliced(df, key_cols, order_cols, slices)
    group = [SLICE, *key_cols]
    carried_cols = order_cols + [c for c in value_cols if c not in order_cols]
    carried = [F.struct(*[F.col(c) for c in carried_cols])]

    # First and last row of every (slice, key) group: a small table.
    ends = s.groupBy(*group).agg(
        F.min(carried[0]).alias("_first"), F.max(carried[0]).alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    by_key = Window.partitionBy(*key_cols).orderBy(SLICE) if key_cols else Window.orderBy(SLICE)
    earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(
        *group,
        F.lag("_last").over(by_key).alias("_before"),
        F.lead("_first").over(by_key).alias("_after"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
    )

    w = Window.partitionBy(*group).orderBy(*_order(order_cols))
    joined = _join_groups(s, ends, group)
    out = joined
    for c in value_cols:
        out = out.withColumn(
            f"prev_{c}",
            F.when(F.lag(F.lit(1)).over(w).isNull(), F.col("_before")[c]).otherwise(F.lag(c).over(w)),
        ).withColumn(
            f"next_{c}",
            F.when(F.lead(F.lit(1)).over(w).isNull(), F.col("_after")[c]).otherwise(F.lead(c).over(w)),
        )
    if position:
        out = out.withColumn(position, (F.row_number().over(w) + F.col("_offset")).cast("int"))
    return out.drop("_before", "_after", "_offset", SLICE)


def with_position(df: DataFrame, key_cols, order_cols, name: str = "position", slices: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its key, in order.

    Positions inside a slice come from a bounded window; each slice adds the
    row counts of the same key's earlier slices, taken from a small table.
    """
    key_cols, order_cols = list(key_cols), list(order_cols)
    s = sliced(df, key_cols, order_cols, slices)
    group = [SLICE, *key_cols]
    counts = s.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    by_key = Window.partitionBy(*key_cols).orderBy(SLICE) if key_cols else Window.orderBy(SLICE)
    earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    w = Window.partitionBy(*group).orderBy(*_order(order_cols))
    out = _join_groups(s, offsets, group).withColumn(
        name, (F.row_number().over(w) + F.col("_offset")).cast("int")
    )
    return out.drop("_offset", SLICE)


def with_next_match(df: DataFrame, key_cols, order_cols, match: Column, value_cols, name: str, slices: int | None = None) -> DataFrame:
    """Add ``name``: the ``value_cols`` of the next row of the same key on which ``match`` holds, as a struct.

    It is NULL where no later row matches.  Ties must not occur in ``key_cols + order_cols``.  A search
    may reach over any number of rows: within a slice it is one backward scan, and only the first and
    last key of a slice can go on in another one, so two rows per slice tell what follows.
    """
    key_cols, order_cols = list(key_cols), list(order_cols)
    s = sliced(df.withColumn("_match", F.coalesce(match, F.lit(False))), key_cols, order_cols, slices)
    group = [SLICE, *key_cols]
    value = F.struct(*value_cols)

    edges = s.groupBy(SLICE).agg(F.min(F.struct(*key_cols)).alias("a"), F.max(F.struct(*key_cols)).alias("b"))
    edges = edges.select(SLICE, F.explode(F.array_distinct(F.array("a", "b"))).alias("k")).select(SLICE, "k.*")
    firsts = s.filter("_match").groupBy(*group).agg(F.min_by(value, F.struct(*order_cols)).alias("_first"))
    edges = _join_groups(edges, firsts, group)
    later = Window.partitionBy(*key_cols).orderBy(F.desc(SLICE)).rowsBetween(Window.unboundedPreceding, -1)
    edges = edges.select(*group, F.last("_first", ignorenulls=True).over(later).alias("_after"))

    below = Window.partitionBy(*group).orderBy(*_order(order_cols, descending=True)).rowsBetween(Window.unboundedPreceding, -1)
    found = F.coalesce(F.last(F.when(F.col("_match"), value), ignorenulls=True).over(below), F.col("_after"))
    return _join_groups(s, F.broadcast(edges), group).withColumn(name, found).drop("_match", "_after", SLICE)
