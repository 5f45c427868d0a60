"""How well airports connect arriving with departing legs.

Pairs of an arrival and a departure within some hours of each other are counted, never
listed: at a hub they outnumber the legs by far.  Departures are numbered in order of time,
and the number of those between two moments is the difference of two running counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legstats import schema as S
from legstats.operators.cleaning import keep_codes

#: Minutes between an arrival and a departure that a passenger can connect to.
SHORTEST, LONGEST = 45, 240

_MINUTE = 60_000_000
_DAY = 24 * 60 * _MINUTE


def hub_connections_by_year(legs: DataFrame, shortest: int = SHORTEST, longest: int = LONGEST) -> DataFrame:
    """Per reference year and airport of arrival: ``arrivals``, those with a connection and
    all ``connections``.

    Regular and extra legs with passengers and both airports count, once per record.  A
    connection leaves the arrival's airport ``shortest`` to ``longest`` minutes later, both
    included, for another airport than the one the arrival came from.

    Running counts start anew every day, so the legs of one airport are spread over as many
    groups as there are days.  Departures are counted for the airport as a whole and for
    each airport they go to; the way back is taken off the whole.
    """
    if not 0 <= shortest <= longest < 24 * 60:
        raise ValueError("connections must take less than a day")
    flown = keep_codes(legs).where((F.col(S.PASSENGERS) > 0) & F.col(S.ORIGIN).isNotNull() & F.col(S.DESTINATION).isNotNull())
    flown = flown.select(
        S.ID, S.YEAR, S.ORIGIN, S.DESTINATION, F.unix_micros(S.DEPARTED).alias("left"), F.unix_micros(S.ARRIVED).alias("arrived")
    ).distinct()

    first, last = F.col("arrived") + shortest * _MINUTE, F.col("arrived") + longest * _MINUTE

    def day(moment: Column) -> Column:
        return F.floor(moment / _DAY)

    def probe(moment: Column, order: int, factor: int) -> Column:
        # Order 0 stands before departures of the same moment, 2 after them.
        return F.struct(moment.alias("moment"), F.lit(order).alias("order"), F.lit(factor).alias("factor"))

    next_day = day(first) + 1
    probes = F.array(probe(first, 0, -1), probe(last, 2, 1))
    probes = F.when(day(last) < next_day, probes).otherwise(F.array_append(probes, probe(next_day * _DAY - 1, 2, 1)))
    asked = (
        flown.where(F.col("arrived").isNotNull())
        .select(S.ID, S.YEAR, F.col(S.DESTINATION).alias("airport"), F.col(S.ORIGIN).alias("other"), F.explode(probes).alias("probe"))
        .select(S.ID, S.YEAR, "airport", "other", "probe.*")
    )
    departures = flown.where(F.col("left").isNotNull()).select(
        F.lit(None).cast("long").alias(S.ID),
        F.lit(None).cast("int").alias(S.YEAR),
        F.col(S.ORIGIN).alias("airport"),
        F.col(S.DESTINATION).alias("other"),
        F.col("left").alias("moment"),
        F.lit(1).alias("order"),
        F.lit(0).alias("factor"),
    )
    # Every event stands once among all of its airport and once, taken off, among those
    # of the two airports.
    ends = F.array(
        F.struct(F.lit(None).cast("string").alias("to"), F.lit(1).alias("sign")),
        F.struct(F.col("other").alias("to"), F.lit(-1).alias("sign")),
    )
    events = departures.unionByName(asked).withColumn("end", F.explode(ends)).withColumn("day", day(F.col("moment")))
    so_far = Window.partitionBy("airport", "end.to", "day").orderBy("moment", "order").rowsBetween(Window.unboundedPreceding, 0)
    counted = events.withColumn("departures", F.count_if(F.col("order") == 1).over(so_far)).where(F.col(S.ID).isNotNull())
    per_arrival = counted.groupBy(S.ID, F.col(S.YEAR).alias("year"), "airport").agg(
        F.sum(F.col("departures") * F.col("factor") * F.col("end.sign")).alias("connections")
    )
    return per_arrival.groupBy("year", "airport").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count_if(F.col("connections") > 0).alias("connected_arrivals"),
        F.sum("connections").alias("connections"),
    )


HUB_CONNECTIONS_BY_YEAR_SQL = """WITH legs AS (
    SELECT DISTINCT id_basica, nr_ano_referencia, sg_icao_origem, sg_icao_destino, dt_partida_real, dt_chegada_real
    FROM flight_legs
    WHERE cd_di IN ('0', '2') AND nr_passag_pagos > 0 AND sg_icao_origem IS NOT NULL AND sg_icao_destino IS NOT NULL),
counted AS (
    SELECT a.id_basica, count(d.id_basica) AS connections
    FROM legs a LEFT JOIN legs d
      ON d.sg_icao_origem = a.sg_icao_destino AND d.sg_icao_destino <> a.sg_icao_origem
     AND d.dt_partida_real >= a.dt_chegada_real + INTERVAL 45 MINUTE
     AND d.dt_partida_real <= a.dt_chegada_real + INTERVAL 240 MINUTE
    WHERE a.dt_chegada_real IS NOT NULL GROUP BY 1)
SELECT nr_ano_referencia AS year, sg_icao_destino AS airport, count(*) AS arrivals,
       count(*) FILTER (connections > 0) AS connected_arrivals, CAST(sum(connections) AS BIGINT) AS connections
FROM counted JOIN legs USING (id_basica) GROUP BY 1, 2"""
