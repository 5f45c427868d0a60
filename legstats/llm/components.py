"""Connected components of a large, sparse link table.

Alternating large-star and small-star steps: every step relinks each node to
the smallest neighbour it knows, so the number of rounds grows with the
logarithm of the longest chain.  Each round is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legstats.llm.tables import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Relink the larger (or the smaller) neighbours of every node to the
    smallest node among it and its neighbours."""
    both = links.select("a", "b")
    if larger:
        both = both.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    near = both.join(least, "a")
    if larger:
        moved = near.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = near.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b"))
        )
    return moved.where(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (``a``, ``b``: long)
    that is not itself the smallest of its component."""
    links = stored(links.where(F.col("a") != F.col("b")).distinct(), "links")
    mark = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = None
    while True:
        now = links.agg(mark).first()[0]
        if now == before or now[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
        links = stored(_star(_star(links, larger=True), larger=False), "links")
