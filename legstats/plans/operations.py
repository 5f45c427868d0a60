"""Operational measures: how full the routes fly, how carriers enter and
leave the market, and how late the deliveries arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legstats import schema as S
from legstats.functions import late_days, percent, trimmed_code, valid_month, valid_year
from legstats.operators.aggregate import ranking_order
from legstats.plans.sql import CLEAN_LEGS_CTE, percent_sql


def route_load_factor(legs: DataFrame) -> DataFrame:
    """Per directed route with both ends known: passengers, seats offered
    (missing seats count as 0), legs and the load factor, the percentage of
    offered seats sold (null when no seat was offered)."""
    known = legs.where(F.col(S.ORIGIN).isNotNull() & F.col(S.DESTINATION).isNotNull())
    totals = known.groupBy(F.col(S.ORIGIN).alias("origin"), F.col(S.DESTINATION).alias("destination")).agg(
        F.sum(S.PASSENGERS).alias("total_passengers"),
        F.sum(F.coalesce(F.col(S.SEATS).cast("long"), F.lit(0))).alias("seats_offered"),
        F.count(F.lit(1)).alias("total_legs"),
    )
    return totals.withColumn("load_factor_pct", percent("total_passengers", "seats_offered")).orderBy(
        *ranking_order("total_passengers", ["origin", "destination"])
    )


ROUTE_LOAD_FACTOR_SQL = f"""WITH {CLEAN_LEGS_CTE}
SELECT sg_icao_origem AS origin, sg_icao_destino AS destination,
       CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passengers,
       CAST(sum(coalesce(nr_assentos_ofertados, 0)) AS BIGINT) AS seats_offered, count(*) AS total_legs,
       {percent_sql('sum(nr_passag_pagos)', 'sum(coalesce(nr_assentos_ofertados, 0))')} AS load_factor_pct
FROM clean WHERE sg_icao_origem IS NOT NULL AND sg_icao_destino IS NOT NULL
GROUP BY 1, 2 ORDER BY total_passengers DESC, origin, destination"""


def carrier_entry_exit_by_year(legs: DataFrame) -> DataFrame:
    """Per valid year: carriers flying, carriers flying for the first time and
    carriers flying for the last time (known carriers, codes as written)."""
    years = (
        legs.where(valid_year(S.YEAR) & F.col(S.CARRIER).isNotNull())
        .select(F.col(S.CARRIER).alias("carrier"), F.col(S.YEAR).alias("year"))
        .distinct()
    )
    # A window over the carrier's own years (at most one row per valid year).
    carrier = Window.partitionBy("carrier")
    y = F.col("year")
    spans = years.select(y, F.min(y).over(carrier).alias("_first"), F.max(y).over(carrier).alias("_last"))
    return (
        spans.groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("active_carriers"),
            F.count_if(y == F.col("_first")).alias("entering_carriers"),
            F.count_if(y == F.col("_last")).alias("exiting_carriers"),
        )
        .orderBy("year")
    )


CARRIER_ENTRY_EXIT_BY_YEAR_SQL = f"""WITH {CLEAN_LEGS_CTE},
cy AS (SELECT DISTINCT sg_empresa_icao AS carrier, nr_ano_referencia AS year FROM clean
       WHERE sg_empresa_icao IS NOT NULL AND nr_ano_referencia BETWEEN 2000 AND 2025),
s AS (SELECT carrier, min(year) AS f, max(year) AS l FROM cy GROUP BY 1)
SELECT year, count(*) AS active_carriers, count(*) FILTER (WHERE year = f) AS entering_carriers,
       count(*) FILTER (WHERE year = l) AS exiting_carriers
FROM cy JOIN s USING (carrier) GROUP BY 1 ORDER BY 1"""


def delivery_lag_by_month(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per valid reference month of the raw rows: rows, mean and maximum
    delivery lag in whole days after the month ended, and the approximate
    median and 90th percentile lag (a bounded summary per month, so a month
    holding a third of the rows still fits in memory)."""
    lagged = raw.where(valid_year(S.YEAR) & valid_month(S.MONTH)).withColumn("_lag", late_days())
    q = F.percentile_approx("_lag", [0.5, 0.9], accuracy)
    return (
        lagged.groupBy(F.col(S.YEAR).alias("year"), F.col(S.MONTH).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("_lag").alias("mean_lag_days"),
            F.max("_lag").alias("max_lag_days"),
            q.alias("_q"),
        )
        .select(
            "year",
            "month",
            "rows",
            "mean_lag_days",
            F.col("_q")[0].alias("median_lag_days"),
            F.col("_q")[1].alias("p90_lag_days"),
            "max_lag_days",
        )
        .orderBy("year", "month")
    )


def revenue_passenger_km_by_carrier(legs: DataFrame) -> DataFrame:
    """Per (valid year, carrier): revenue passenger-kilometres (paying
    passengers times leg distance), available seat-kilometres (seats offered
    times distance) and their ratio, the distance-weighted load factor.
    Legs without a distance add nothing to either measure."""
    km = F.col(S.DISTANCE)
    known = legs.where(valid_year(S.YEAR) & km.isNotNull() & ~F.isnan(km))
    totals = known.groupBy(F.col(S.YEAR).alias("year"), F.col(S.CARRIER).alias("carrier")).agg(
        F.sum(F.col(S.PASSENGERS) * km).alias("rpk"),
        F.sum(F.coalesce(F.col(S.SEATS).cast("long"), F.lit(0)) * km).alias("ask"),
        F.count(F.lit(1)).alias("legs"),
    )
    return totals.withColumn(
        "load_factor_pct", F.when(F.col("ask") != 0, F.col("rpk") * 100.0 / F.col("ask"))
    ).orderBy("year", F.col("rpk").desc(), F.col("carrier").asc_nulls_last())


REVENUE_PASSENGER_KM_BY_CARRIER_SQL = f"""WITH {CLEAN_LEGS_CTE},
t AS (SELECT nr_ano_referencia AS year, sg_empresa_icao AS carrier,
             sum(nr_passag_pagos * km_distancia) AS rpk,
             sum(coalesce(nr_assentos_ofertados, 0) * km_distancia) AS ask, count(*) AS legs
      FROM clean WHERE nr_ano_referencia BETWEEN 2000 AND 2025 AND km_distancia IS NOT NULL
        AND NOT isnan(km_distancia) GROUP BY 1, 2)
SELECT *, CASE WHEN ask <> 0 THEN rpk * 100.0 / ask END AS load_factor_pct FROM t
ORDER BY year, rpk DESC, carrier ASC NULLS LAST"""


def airport_peak_hour(legs: DataFrame) -> DataFrame:
    """Per UTC year and airport, the clock hour with the most take-offs and
    landings (ties: the earliest), its movements and the year's.  Copies of a leg
    count once; a movement without airport or time is left out."""
    movement = F.explode(
        F.array(
            F.struct(F.col(S.ORIGIN).alias("airport"), F.col(S.DEPARTED).alias("at")),
            F.struct(F.col(S.DESTINATION).alias("airport"), F.col(S.ARRIVED).alias("at")),
        )
    )
    once = legs.select(S.ID, S.ORIGIN, S.DESTINATION, S.DEPARTED, S.ARRIVED).dropDuplicates([S.ID])
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("m.at") / 3600) * 3600)
    by_hour = (
        once.select(movement.alias("m"))
        .where(F.col("m.airport").isNotNull() & F.col("m.at").isNotNull())
        .groupBy(F.col("m.airport").alias("airport"), hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("movements"))
    )
    year = F.year(F.to_utc_timestamp("hour", F.current_timezone()))
    busiest = F.min(F.struct((-F.col("movements")).alias("fewer"), "hour"))
    return (
        by_hour.groupBy(year.alias("year"), "airport")
        .agg(busiest.alias("peak"), F.sum("movements").alias("total_movements"))
        .select(
            "year",
            "airport",
            F.col("peak.hour").alias("peak_hour"),
            (-F.col("peak.fewer")).alias("peak_movements"),
            "total_movements",
        )
    )


AIRPORT_PEAK_HOUR_SQL = """WITH legs AS (SELECT DISTINCT * FROM flight_legs WHERE cd_di IN ('0', '2')),
m AS (SELECT sg_icao_origem AS airport, dt_partida_real AS moved FROM legs
      UNION ALL SELECT sg_icao_destino, dt_chegada_real FROM legs),
h AS (SELECT airport, date_trunc('hour', moved) AS hour, count(*) AS movements FROM m
      WHERE airport IS NOT NULL AND moved IS NOT NULL GROUP BY 1, 2),
r AS (SELECT CAST(year(hour) AS INTEGER) AS year, *, row_number() OVER (
          PARTITION BY airport, year(hour) ORDER BY movements DESC, hour) AS place,
          sum(movements) OVER (PARTITION BY airport, year(hour)) AS total FROM h)
SELECT year, airport, hour AS peak_hour, movements AS peak_movements, CAST(total AS BIGINT) AS total_movements
FROM r WHERE place = 1"""


def merger_overlap_by_year(legs: DataFrame) -> DataFrame:
    """Per year and pair of carriers with a common directed route: the routes both fly,
    those that no third carrier flies, and the passengers of both on the common ones.

    Legs are summed per route and carrier first, so the pairs are those of carriers on a
    route and not of legs.
    """
    flown = legs.where(F.col(S.PASSENGERS) > 0).select(
        S.ID,
        F.col(S.YEAR).alias("year"),
        trimmed_code(S.CARRIER).alias("carrier"),
        trimmed_code(S.ORIGIN).alias("origin"),
        trimmed_code(S.DESTINATION).alias("destination"),
        F.col(S.PASSENGERS).alias("passengers"),
    )
    known = flown.distinct().na.drop().where(
        (F.col("origin") != S.UNKNOWN_AIRPORT) & (F.col("destination") != S.UNKNOWN_AIRPORT)
    )
    by_carrier = known.groupBy("year", "origin", "destination", "carrier").agg(F.sum("passengers").alias("passengers"))
    routes = by_carrier.groupBy("year", "origin", "destination").agg(
        F.array_sort(F.collect_list(F.struct("carrier", "passengers"))).alias("carriers")
    )
    # Each carrier of a route meets those behind it in the sorted list.
    pairs = (
        routes.where(F.size("carriers") > 1)
        .select("year", "carriers", F.posexplode("carriers").alias("at", "a"))
        .select("year", "a", F.size("carriers").alias("flying"), F.explode(F.slice("carriers", F.col("at") + 2, F.size("carriers"))).alias("b"))
    )
    return pairs.groupBy("year", F.col("a.carrier").alias("carrier_a"), F.col("b.carrier").alias("carrier_b")).agg(
        F.count(F.lit(1)).alias("common_routes"),
        F.count_if(F.col("flying") == 2).alias("sole_routes"),
        F.sum(F.col("a.passengers") + F.col("b.passengers")).alias("joint_passengers"),
    )


MERGER_OVERLAP_BY_YEAR_SQL = """WITH legs AS (
    SELECT DISTINCT id_basica, nr_ano_referencia AS year, upper(trim(sg_empresa_icao)) AS carrier,
           upper(trim(sg_icao_origem)) AS o, upper(trim(sg_icao_destino)) AS d, nr_passag_pagos AS passengers
    FROM flight_legs WHERE cd_di IN ('0', '2') AND nr_passag_pagos > 0),
flown AS (
    SELECT year, o, d, carrier, sum(passengers) AS passengers, count(*) OVER (PARTITION BY year, o, d) AS flying
    FROM legs WHERE year IS NOT NULL AND carrier IS NOT NULL AND o <> 'ZZZZ' AND d <> 'ZZZZ' GROUP BY 1, 2, 3, 4)
SELECT a.year, a.carrier AS carrier_a, b.carrier AS carrier_b, count(*) AS common_routes,
       count(*) FILTER (a.flying = 2) AS sole_routes, CAST(sum(a.passengers + b.passengers) AS BIGINT) AS joint_passengers
FROM flown a JOIN flown b ON a.year = b.year AND a.o = b.o AND a.d = b.d AND a.carrier < b.carrier GROUP BY 1, 2, 3"""
