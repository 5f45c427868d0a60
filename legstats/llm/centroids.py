"""Clusters of vectors around centroids, computed with Spark's own expressions.

Vectors are turned into integers first, so every distance and every centroid is
exact and a rerun after a lost executor gives the same clusters.  The centroids of a
round are literals of its plan: ``zip_with`` and ``aggregate`` give the distance to
each, ``array_min`` over ``(distance, number)`` picks the nearest, and plain column
sums, combined in every task before they are shuffled, move the centroids.  Only
these sums, one row for each cluster, reach the driver.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legstats.llm.tables import stored

#: Integer steps in one unit of a component.
SCALE = 64
#: Components beyond this size could make a squared distance overflow.
LARGEST = 1 << 27


def quantised(vector: Column, dimensions: int) -> Column:
    """``floor(SCALE * x)`` of every component; null unless the vector has exactly
    ``dimensions`` components, all of them finite.  A finite component too large for
    exact distances raises an error."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def step(x: Column) -> Column:
        scaled = F.floor(x.cast("double") * SCALE)
        too_large = F.raise_error(F.lit(f"a component exceeds {LARGEST // SCALE}")).cast("long")
        return F.when(F.abs(x.cast("double") * SCALE) < LARGEST, scaled).otherwise(too_large)

    return F.when((F.size(vector) == dimensions) & finite, F.transform(vector, step))


def nearest(vector: Column, centroids: list[list[int]]) -> Column:
    """``(distance, cluster)`` of the nearest centroid; ties go to the smaller number."""

    def distance(centroid: list[int]) -> Column:
        squares = F.zip_with(vector, F.lit(np.array(centroid, np.int64)), lambda x, c: (x - c) * (x - c))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, square: total + square)

    return F.array_min(
        F.array(
            *[
                F.struct(distance(centroid).alias("distance"), F.lit(number).alias("cluster"))
                for number, centroid in enumerate(centroids)
            ]
        )
    )


def first_centroids(vectors: DataFrame, clusters: int) -> list[list[int]]:
    """The vectors whose ids have the smallest hashes, which is a fixed random choice."""
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    return [row["vector"] for row in vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()]


def moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """The centroids after one round: the floored mean of each one's vectors, or the
    centroid itself if it has none."""
    dimensions = range(len(centroids[0]))
    sums = (
        vectors.select("vector", nearest(F.col("vector"), centroids)["cluster"].alias("cluster"))
        .groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("vectors"), *[F.sum(F.col("vector")[i]).alias(f"sum_{i}") for i in dimensions])
    )
    after = list(centroids)
    for row in sums.collect():
        after[row["cluster"]] = [row[f"sum_{i}"] // row["vectors"] for i in dimensions]
    return after


def clustered(embeddings: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` for
    every row of ``embeddings`` (``vec_id``, ``embedding``) with a usable vector.

    Null vectors, vectors of another length and those with a null or non-finite
    component are left out.  Repeated rows each count, rows without an id are clustered
    like any other but start no cluster while others can.  With fewer vectors than
    clusters each vector starts one; an empty table gives an empty result.
    """
    spark = embeddings.sparkSession
    vectors = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), quantised(F.col("embedding"), dimensions).alias("vector")
    )
    vectors = stored(vectors.where(F.col("vector").isNotNull()), "vectors")
    centroids = first_centroids(vectors, clusters)
    for _ in range(rounds if centroids else 0):
        centroids = moved(vectors, centroids)
    near = nearest(F.col("vector"), centroids or [[0] * dimensions])
    placed = stored(vectors.select("vec_id", near.alias("near")).select("vec_id", "near.*"), "clusters")
    spread = {row["cluster"]: row["spread"] for row in placed.groupBy("cluster").agg(F.sum("distance").alias("spread")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids]
    totals = spark.createDataFrame(
        [(number, own, sum(spread.values()), digests[number]) for number, own in spread.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return placed.join(totals, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
