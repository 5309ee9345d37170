"""Connected components of a graph given as pairs of numbers.

The pairs are rewritten until every node points straight at the smallest node
of its component.  A round has two steps, each a grouped minimum and a join:

1. every node's larger neighbours are tied to its smallest neighbour;
2. every node's smaller neighbours are tied to its smallest neighbour.

Each step keeps all components connected, and the longest path shrinks by a
constant factor per round, so a chain of thousands of links settles in about a
dozen rounds.  Rows are two numbers wide.  Each round's pairs are written to the
shared checkpoint folder, which cuts the lineage of the loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.operators.sequence import discard, materialize

LABEL = "component"


def _tie_to_smallest(pairs: DataFrame) -> DataFrame:
    """For pairs ``(node, other)``: tie each ``other`` and the node itself to the smallest of them all."""
    least = pairs.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    return pairs.join(least, "node")


def _round(pairs: DataFrame) -> DataFrame:
    """One round over pairs ``(node, other)`` with ``node > other``."""
    both = pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
    larger = _tie_to_smallest(both).filter("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    smaller = _tie_to_smallest(larger.distinct())
    return (
        smaller.select(F.col("other").alias("node"), F.col("least").alias("other"))
        .unionByName(smaller.select("node", F.col("least").alias("other")))
        .filter("node > other")
        .distinct()
    )


def linked_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Label the nodes of ``links`` with the smallest node of their component.

    ``links`` has one row per link between the numbers in ``a`` and ``b``;
    repeated links, both directions and links of a node to itself are fine, and
    links with a NULL end are ignored.  Returns ``node`` and ``component`` for
    every node that is not the smallest of its component; all others, and nodes
    without links, are their own component.
    """
    pairs = materialize(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
        .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") > F.col("other")))
        .distinct(),
        "links",
    )
    state = None
    while True:
        content = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if content == state or content[0] == 0:
            return pairs.select("node", F.col("other").alias(LABEL))
        state, before = content, pairs
        pairs = materialize(_round(pairs), "links")
        discard(before)


def connected_components(nodes: DataFrame, node_col: str, key_cols) -> DataFrame:
    """Label each node with the smallest ``node_col`` of its connected component.

    ``nodes`` has one row per node; nodes that share a non-null value in any of
    ``key_cols`` are linked.  Each value stands for its smallest node from the
    start, so only distinct pairs of such nodes take part in the rounds, however
    many rows a value has.  Returns ``node_col`` and ``component``.
    """
    key_cols = list(key_cols)
    tied = nodes.select(node_col, *key_cols)
    least = [f"_least{i}" for i in range(len(key_cols))]
    for key, name in zip(key_cols, least, strict=True):
        groups = nodes.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(node_col).alias(name))
        tied = tied.join(groups, key, "left")
    tied = materialize(tied.select(node_col, *least, F.coalesce(*least, F.col(node_col)).alias("_tie")), "tied")
    pairs = [tied.select("_tie", F.col(name).alias("_other")).distinct() for name in least[1:]]
    if not pairs:
        return tied.select(node_col, F.col("_tie").alias(LABEL))
    links = pairs[0]
    for more in pairs[1:]:
        links = links.unionByName(more)
    labels = linked_components(links, "_tie", "_other").withColumnRenamed("node", "_tie")
    return tied.join(labels, "_tie", "left").select(node_col, F.coalesce(LABEL, "_tie").alias(LABEL))
