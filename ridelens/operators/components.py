"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.session import scratch_path


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _state(edges: DataFrame) -> tuple:
    """Edge count and an order-free digest: equal states mean equal edge sets."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has an edge to another node.

    ``edges`` has two bigint columns ``a`` and ``b``; direction, repeats, loops
    and NULL ends do not matter. ``component`` is the smallest node reachable.
    Nodes without an edge are absent: they are their own component.

    Alternates two joins until the edges stop changing. The large-star step
    links every larger neighbour of a node to its smallest neighbour; the
    small-star step links the node and its smaller neighbours to that
    smallest. Components shrink to stars in a logarithmic number of rounds
    even on long chains, and no node's neighbour list is ever gathered in one
    row. Each round is written to the shared checkpoint folder, so a lost
    executor costs at most one round.
    """
    a, b = F.col("a"), F.col("b")
    current = _stored(edges.where(a != b).select(F.greatest(a, b).cast("bigint").alias("a"),
                                                 F.least(a, b).cast("bigint").alias("b")).distinct(), "components")
    state = _state(current)
    while True:
        both = current.unionByName(current.select(b.alias("a"), a.alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), a).alias("m"))
        large = both.where(b > a).join(smallest, "a").select(b.alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(lowest, "a")
                      .select(F.when(b == F.col("m"), a).otherwise(b).alias("a"), F.col("m").alias("b")).distinct())
        # A node whose other neighbours were moved away keeps its own link to the smallest.
        current = _stored(small.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct(), "components")
        previous, state = state, _state(current)
        if state == previous:
            break
    return current.select(a.alias("node"), b.alias("component")).unionByName(
        current.select(b.alias("node"), b.alias("component")).distinct())
