"""Approximate analyses from mergeable summaries: distinct routes per year,
passenger quantiles per carrier, the most frequent routes and the dataset
summary with estimated distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legstats import schema as S
from legstats.functions import valid_year
from legstats.operators.sketches import HLL_LG_K, approx_distinct, approx_quantiles, approx_top_items



def approx_distinct_routes_by_year(legs: DataFrame) -> DataFrame:
    """Estimated distinct directed routes (both ends known) per valid year."""
    known = legs.where(F.col(S.ORIGIN).isNotNull() & F.col(S.DESTINATION).isNotNull() & valid_year(S.YEAR))
    est = approx_distinct(known, [S.YEAR], [S.ORIGIN, S.DESTINATION], "distinct_routes")
    return est.select(F.col(S.YEAR).alias("year"), "distinct_routes").orderBy("year")


def approx_passenger_quantiles_by_carrier(legs: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of passengers per leg for
    each known carrier, with its exact leg count."""
    known = legs.where(F.col(S.CARRIER).isNotNull())
    q = approx_quantiles(known, [S.CARRIER], S.PASSENGERS, [0.5, 0.9, 0.99], ["p50", "p90", "p99"])
    return q.select(F.col(S.CARRIER).alias("carrier"), F.col("_n").alias("legs"), "p50", "p90", "p99").orderBy(
        "carrier"
    )


def approx_top_routes(legs: DataFrame, k: int = 10, capacity: int = 2000) -> DataFrame:
    """The ``k`` most frequent directed routes by legs, from a Misra-Gries
    summary of ``capacity`` counters per task."""
    routes = legs.select(F.col(S.ORIGIN).alias("origin"), F.col(S.DESTINATION).alias("destination"))
    top = approx_top_items(routes, ["origin", "destination"], k, capacity)
    return top.select("origin", "destination", F.col("estimate").alias("estimated_legs"))


def approx_dataset_summary(legs: DataFrame) -> DataFrame:
    """The dataset summary with HyperLogLog estimates of the distinct counts
    (one fixed-size sketch per column, merged across tasks)."""

    def estimate(column: str) -> F.Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, HLL_LG_K)), F.lit(0)).cast("long")

    return legs.agg(
        F.count(F.lit(1)).alias("total_rows"),
        estimate(S.CARRIER).alias("carriers"),
        estimate(S.ORIGIN).alias("origins"),
        estimate(S.DESTINATION).alias("destinations"),
        F.sum(S.PASSENGERS).alias("total_passengers"),
        F.sum(S.CARGO).alias("total_cargo_kg"),
        F.min(S.YEAR).alias("first_year"),
        F.max(S.YEAR).alias("last_year"),
    )
