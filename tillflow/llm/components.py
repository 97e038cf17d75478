"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node.

    ``edges`` has two long columns, ``a`` and ``b``; direction and repeats do not matter. Returns ``node`` and
    ``component``, without the smallest nodes themselves and without nodes that have no edge. Alternates
    linking all larger neighbours, then all smaller ones, to the smallest neighbour, until every edge
    points straight at its component. Each step is two grouped minima; no neighbourhood is ever gathered.
    """
    current = materialize(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = current.select("a", "b").union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        linked = larger.join(low, "a")
        smaller = (linked.select("a", F.col("low").alias("b"))
                   .union(linked.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct())
        current = materialize(smaller, "edges")
        after = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after
