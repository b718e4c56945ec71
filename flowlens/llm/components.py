"""Connected components of large sparse graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.frames import stored


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Tie the neighbours ``v`` of each node ``u`` to the smallest node among ``u`` and its neighbours."""
    smallest = edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
    joined = edges.join(smallest, "u")
    if larger_only:
        return joined.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return joined.select("v", "low").union(smallest.select("u", "low")).toDF("u", "v").where("u != v")


def connected(links: DataFrame) -> DataFrame:
    """For each node of the links (``a``, ``b``), the smallest node it is connected to, as ``group``.

    Alternates between tying larger and smaller neighbours to the smallest one
    until every node hangs on its group's smallest; the number of passes grows
    with the logarithm of the largest group. The links stay in Spark, one
    table per pass in the shared folder. No links give no rows.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    before = None
    while True:
        edges = stored(edges, "components")
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("group")).union(
                edges.select("v", "v").distinct())
        before = mark
        both = edges.union(edges.select("v", "u"))
        larger = _to_smallest(both, larger_only=True).where("u != v").distinct()
        edges = _to_smallest(larger, larger_only=False).distinct()
