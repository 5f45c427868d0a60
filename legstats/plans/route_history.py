"""Routes compared between any two periods, from one small stored summary a month.

A summary is a theta sketch of the month's routes.  Sketches can be united, intersected and
subtracted, so once they are stored no question about periods reads the legs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legstats import schema as S
from legstats.functions import valid_month, valid_year
from legstats.operators.cleaning import keep_codes
from legstats.sources import store

#: Base-2 logarithm of a sketch's entries; counts are off by about 0.8% of the routes of both periods.
SKETCH_LG_ENTRIES = 14


def store_route_summaries(legs: DataFrame, path: str) -> None:
    """Store ``(year, month, routes)`` for every valid month of the regular and extra legs."""
    known = keep_codes(legs).where(
        valid_year(S.YEAR) & valid_month(S.MONTH) & F.col(S.ORIGIN).isNotNull() & F.col(S.DESTINATION).isNotNull()
    )
    route = F.to_json(F.struct(S.ORIGIN, S.DESTINATION))
    summaries = known.groupBy(F.col(S.YEAR).alias("year"), F.col(S.MONTH).alias("month")).agg(
        F.theta_sketch_agg(route, SKETCH_LG_ENTRIES).alias("routes")
    )
    store.write_dataset(summaries, path)


def united(summaries: DataFrame, *period: str) -> DataFrame:
    """One summary for each ``period``, which names columns of ``summaries``."""
    return summaries.groupBy(*period).agg(F.theta_union_agg("routes", SKETCH_LG_ENTRIES).alias("routes"))


def turnover(before: F.Column, after: F.Column) -> list[F.Column]:
    """Estimated routes of two summaries: in both, only after, only before."""
    return [
        F.theta_sketch_estimate(F.theta_intersection(before, after)).alias("kept_routes"),
        F.theta_sketch_estimate(F.theta_difference(after, before)).alias("won_routes"),
        F.theta_sketch_estimate(F.theta_difference(before, after)).alias("lost_routes"),
    ]


def route_turnover_between_years(spark: SparkSession, path: str) -> DataFrame:
    """Routes kept, won and lost between every two years of the summaries at ``path``."""
    years = united(store.read_dataset(spark, path), "year")
    before = years.select(F.col("year").alias("from_year"), F.col("routes").alias("before"))
    after = years.select(F.col("year").alias("to_year"), F.col("routes").alias("after"))
    pairs = before.join(after, F.col("from_year") < F.col("to_year"))
    return pairs.select("from_year", "to_year", *turnover(F.col("before"), F.col("after")))


# Exact counts, which the estimates come close to.
ROUTE_TURNOVER_SQL = """WITH routes AS (
    SELECT DISTINCT nr_ano_referencia AS year, sg_icao_origem AS origin, sg_icao_destino AS destination FROM flight_legs
    WHERE cd_di IN ('0', '2') AND nr_ano_referencia BETWEEN 2000 AND 2025 AND nr_mes_referencia BETWEEN 1 AND 12
      AND sg_icao_origem IS NOT NULL AND sg_icao_destino IS NOT NULL),
sizes AS (SELECT year, count(*) AS n FROM routes GROUP BY 1),
kept AS (
    SELECT a.year AS from_year, b.year AS to_year, count(*) AS n
    FROM routes a JOIN routes b USING (origin, destination) WHERE a.year < b.year GROUP BY 1, 2)
SELECT a.year AS from_year, b.year AS to_year, coalesce(k.n, 0) AS kept_routes,
       b.n - coalesce(k.n, 0) AS won_routes, a.n - coalesce(k.n, 0) AS lost_routes
FROM sizes a JOIN sizes b ON a.year < b.year LEFT JOIN kept k ON k.from_year = a.year AND k.to_year = b.year"""
