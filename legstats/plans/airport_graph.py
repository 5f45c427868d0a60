"""The route network as a graph: airports are nodes, each cleaned leg with
both ends known is a directed edge.  One pass reduces the legs to a stored row
per directed airport pair; nodes, edges and the iterations of
``legstats.operators.graph`` read that table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legstats import schema as S
from legstats.operators import graph as G


def _pairs(legs: DataFrame) -> DataFrame:
    """Legs per directed airport pair, null ends included, stored in the
    checkpoint folder: ``(origin, destination, weight)``."""
    return legs.groupBy(S.ORIGIN, S.DESTINATION).agg(F.count(F.lit(1)).alias(G.WEIGHT)).checkpoint(eager=True)


def _weighted(legs: DataFrame) -> DataFrame:
    """``legs`` with the number of legs that each row stands for."""
    return legs if G.WEIGHT in legs.columns else legs.withColumn(G.WEIGHT, F.lit(1))


def airport_nodes(legs: DataFrame) -> DataFrame:
    """Distinct non-null codes at either end of the legs: ``(node)``."""
    ends = legs.select(F.explode(F.array(S.ORIGIN, S.DESTINATION)).alias(G.NODE))
    return ends.where(F.col(G.NODE).isNotNull()).distinct()


def route_edges(legs: DataFrame) -> DataFrame:
    """``(src, dst, weight)``: legs per directed pair with both ends known,
    self-loops included."""
    both = _weighted(legs).where(F.col(S.ORIGIN).isNotNull() & F.col(S.DESTINATION).isNotNull())
    return both.groupBy(F.col(S.ORIGIN).alias(G.SRC), F.col(S.DESTINATION).alias(G.DST)).agg(
        F.sum(G.WEIGHT).alias(G.WEIGHT)
    )


def airport_pagerank(legs: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """PageRank of every airport over routes weighted by leg counts."""
    pairs = _pairs(legs)
    ranks = G.pagerank(airport_nodes(pairs), route_edges(pairs), tolerance=tolerance)
    return ranks.select(F.col(G.NODE).alias("airport"), F.col("rank").alias("pagerank")).orderBy(
        F.col("pagerank").desc(), "airport"
    )


def route_network_components(legs: DataFrame) -> DataFrame:
    """Connected groups of airports ignoring direction, each named by its
    smallest code, with its size."""
    pairs = _pairs(legs)
    labels = G.connected_components(airport_nodes(pairs), route_edges(pairs))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (
        labels.join(sizes, "component")
        .select(F.col(G.NODE).alias("airport"), "component", "component_size")
        .orderBy("airport")
    )


def busiest_origin(legs: DataFrame) -> DataFrame:
    """One row ``(node)``: the origin with the most legs, ties to the smaller
    code (a top-1 over the per-origin counts)."""
    counts = _weighted(legs).where(F.col(S.ORIGIN).isNotNull()).groupBy(F.col(S.ORIGIN).alias(G.NODE)).agg(
        F.sum(G.WEIGHT).alias("_legs")
    )
    return counts.orderBy(F.col("_legs").desc(), F.col(G.NODE).asc()).limit(1).select(G.NODE)


def hub_hop_distance(legs: DataFrame) -> DataFrame:
    """Fewest legs from the busiest departure airport to every reachable
    airport."""
    pairs = _pairs(legs)
    hops = G.hop_distances(busiest_origin(pairs), route_edges(pairs))
    return hops.select(F.col(G.NODE).alias("airport"), F.col("hops").cast("int").alias("hops")).orderBy(
        "hops", "airport"
    )
