"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.corpus import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns ``node, root``.

    ``links`` has two columns of longs. Nodes without a link to another node, and
    roots themselves, have no row. Each pass first hands a node's larger
    neighbours, then its smaller ones, to the smallest neighbour, so the graph
    keeps its components, never gains links, and ends as one star for each. A
    node with very many neighbours is only ever aggregated or joined, so its rows
    can be split over tasks.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    edges = stored(edges.distinct(), "components")
    before = None
    while (now := _signature(edges)) != before:
        edges, before = stored(_small_star(_large_star(edges)), "components"), now
    return edges


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    return tuple(row)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("root", "node")).toDF("at", "to")
    low = both.groupBy("at").agg(F.min("to").alias("low")).select("at", F.least("at", "low").alias("low"))
    return both.where("to > at").join(low, "at").select(F.col("to").alias("node"), F.col("low").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("node").agg(F.min("root").alias("low"))
    moved = edges.join(low, "node").where("root > low").select("root", "low")
    return moved.union(low.select("node", "low")).toDF("node", "root").distinct()
