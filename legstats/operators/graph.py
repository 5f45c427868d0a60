"""Iterative graph computations on a weighted edge table, as DataFrame jobs.

The edge table is an aggregate (one row per directed airport pair), so every
iteration joins two tables whose size is bounded by the number of airports
and routes, not by the number of legs.  Each iteration's result is
checkpointed to the session's checkpoint folder, which cuts the lineage (the
plan does not grow with the iteration count) and lets a lost executor
recompute from the last iteration instead of from the legs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SRC, DST, WEIGHT, NODE = "src", "dst", "weight", "node"


def _materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return the reread table."""
    return df.checkpoint(eager=True)


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iterations: int = 200,
) -> DataFrame:
    """Weighted PageRank: ``(node, rank)`` summing to 1.

    ``r(v) = (1 - d) / N + d * (sum_u r(u) w(u, v) / W(u) + D / N)`` where
    ``W(u)`` is u's outgoing weight and ``D`` the rank held by nodes without
    outgoing edges, spread evenly.  Iterates until the L1 change is below
    ``tolerance``, and raises ``RuntimeError`` if ``max_iterations`` don't suffice.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col(NODE), F.lit(0.0).alias("rank")).limit(0)
    out_weight = edges.groupBy(SRC).agg(F.sum(WEIGHT).alias("_out"))
    links = _materialise(
        edges.join(out_weight, SRC).select(SRC, DST, (F.col(WEIGHT) / F.col("_out")).alias("_p"))
    )
    has_out = out_weight.select(F.col(SRC).alias(NODE), F.lit(True).alias("_has_out"))
    base = _materialise(nodes.select(NODE).join(has_out, NODE, "left").fillna(False, ["_has_out"]))
    ranks = _materialise(base.select(NODE, "_has_out", F.lit(1.0 / n).alias("rank")))
    for _ in range(max_iterations):
        dangling = ranks.where(~F.col("_has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("_dangling"))
        flow = (
            links.join(ranks.select(F.col(NODE).alias(SRC), "rank"), SRC)
            .groupBy(F.col(DST).alias(NODE))
            .agg(F.sum(F.col("rank") * F.col("_p")).alias("_in"))
        )
        teleport = F.lit((1.0 - damping) / n)
        spread = F.coalesce(F.col("_in"), F.lit(0.0)) + F.col("_dangling") / F.lit(float(n))
        # Each iteration keeps the previous rank beside the new one, so the
        # convergence check reads the checkpointed table alone.
        ranks = _materialise(
            ranks.join(flow, NODE, "left")
            .crossJoin(F.broadcast(dangling))
            .select(NODE, "_has_out", (teleport + F.lit(damping) * spread).alias("rank"), F.col("rank").alias("_old"))
        )
        change = ranks.agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0]
        ranks = ranks.drop("_old")
        if change is None or change < tolerance:
            return ranks.select(NODE, "rank")
    raise RuntimeError(f"PageRank changed by {change} in iteration {max_iterations}; the tolerance is {tolerance}")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)``: the smallest node id reachable ignoring edge
    direction, by min-label propagation until no label changes."""
    undirected = _materialise(
        edges.select(F.col(SRC).alias("a"), F.col(DST).alias("b"))
        .unionByName(edges.select(F.col(DST).alias("a"), F.col(SRC).alias("b")))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )
    labels = _materialise(nodes.select(NODE, F.col(NODE).alias("component")))
    while True:
        offered = (
            undirected.join(labels.select(F.col(NODE).alias("a"), F.col("component").alias("_l")), "a")
            .groupBy(F.col("b").alias(NODE))
            .agg(F.min("_l").alias("_offer"))
        )
        labels = _materialise(
            labels.join(offered, NODE, "left").select(
                NODE,
                F.least(F.col("component"), F.coalesce(F.col("_offer"), F.col("component"))).alias("component"),
                F.col("component").alias("_old"),
            )
        )
        changed = labels.where(F.col("component") != F.col("_old")).limit(1).count()
        labels = labels.drop("_old")
        if changed == 0:
            return labels


def hop_distances(source: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, hops)``: fewest directed edges from the single node in
    ``source`` (column ``node``), by breadth-first frontier expansion; nodes
    that cannot be reached are absent."""
    links = _materialise(edges.select(SRC, DST).distinct())
    reached = _materialise(source.select(NODE, F.lit(0).alias("hops")))
    frontier = reached
    hop = 0
    while True:
        hop += 1
        step = (
            links.join(frontier.select(F.col(NODE).alias(SRC)), SRC)
            .select(F.col(DST).alias(NODE))
            .distinct()
            .join(reached.select(NODE), NODE, "left_anti")
            .select(NODE, F.lit(hop).alias("hops"))
        )
        frontier = _materialise(step)
        if frontier.limit(1).count() == 0:
            return reached
        reached = _materialise(reached.unionByName(frontier))
