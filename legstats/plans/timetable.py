"""Legs held against the timetable: which planned flight each leg flew, how
punctual carriers are, which aircraft types they fly, and how likely a planned
flight is to leave late.

A leg and a planned flight belong together when carrier, flight number, origin and
destination agree and the departures are at most half a day apart.  The nearest flight
is found by sorting both by time, without listing pairs, so a flight number that stands
for a large part of all rows costs no more than its rows.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legstats import schema as S
from legstats.functions import trimmed_code
from legstats.operators.cleaning import keep_codes

_MINUTE = 60_000_000
_HALF_DAY = 12 * 60 * _MINUTE

#: Minutes after the planned departure from which a flight is late.
LATE_MINUTES = 15
#: First planned departure that is forecast; later departures are not learned from.
FORECAST_FROM = datetime(2024, 1, 1, tzinfo=timezone.utc)
#: Flights of the average late share that are added to every group learned from.
PRIOR_FLIGHTS = 20

_SAME_FLIGHT = [S.CARRIER, S.FLIGHT_NUMBER, S.ORIGIN, S.DESTINATION]


def _flight_key() -> list[Column]:
    return [trimmed_code(c).alias(c) for c in _SAME_FLIGHT]


def nearest_flights(legs: DataFrame, flights: DataFrame) -> DataFrame:
    """The planned flight nearest to each leg, ties to the smaller flight id:
    ``(id_basica, apart, id_programacao, delay, aircraft_type)``, times in microseconds.

    Legs without a fitting flight are absent.  Each leg looks into the two days (counted
    from midnight UTC) that its half day before and after can touch.
    """
    day = 2 * _HALF_DAY
    left, planned = F.unix_micros(S.DEPARTED), F.unix_micros(S.PLANNED_DEPARTURE)
    flight = F.struct(
        F.col(S.FLIGHT_ID).alias("id"), planned.alias("planned"), trimmed_code(S.AIRCRAFT_TYPE).alias("aircraft_type")
    )
    offered = flights.select(
        *_flight_key(), F.floor(planned / day).alias("day"), planned.alias("moment"), flight.alias("flight"),
        F.lit(None).cast("long").alias(S.ID),
    )
    days = F.array(F.floor((left - _HALF_DAY) / day), F.floor((left + _HALF_DAY) / day))
    asked = legs.select(*_flight_key(), F.explode(days).alias("day"), left.alias("moment"), F.lit(None).alias("flight"), S.ID)
    events = offered.unionByName(asked).na.drop(subset=[*_SAME_FLIGHT, "moment"])

    # Flights stand before legs of the same moment, the smallest id last and so nearest.
    group = Window.partitionBy(*_SAME_FLIGHT, "day")
    same_moment = [F.col("flight").isNull(), F.col("flight.id").desc()]
    before = F.last("flight", ignorenulls=True).over(group.orderBy("moment", *same_moment))
    after = F.last("flight", ignorenulls=True).over(group.orderBy(F.col("moment").desc(), *same_moment))

    def candidate(name: str) -> Column:
        delay = F.col("moment") - F.col(f"{name}.planned")
        found = F.struct(
            F.abs(delay).alias("apart"), F.col(f"{name}.id").alias(S.FLIGHT_ID), delay.alias("delay"),
            F.col(f"{name}.aircraft_type").alias("aircraft_type"),
        )
        return F.when(F.abs(delay) <= _HALF_DAY, found)

    looked = events.withColumn("before", before).withColumn("after", after).where(F.col(S.ID).isNotNull())
    nearest = looked.groupBy(S.ID).agg(F.min(F.array_min(F.array(candidate("before"), candidate("after")))).alias("found"))
    return nearest.where(F.col("found").isNotNull()).select(S.ID, "found.*")


def flown_flights(legs: DataFrame, flights: DataFrame) -> DataFrame:
    """``(id_programacao, delay)`` of the planned flights that were flown: of the legs
    nearest to a flight, the nearest one flew it, ties to the smaller leg id."""
    flown = keep_codes(legs).select(S.ID, *_SAME_FLIGHT, S.DEPARTED).distinct()
    return (
        nearest_flights(flown, flights)
        .groupBy(S.FLIGHT_ID)
        .agg(F.min(F.struct("apart", S.ID, "delay")).alias("leg"))
        .select(S.FLIGHT_ID, "leg.delay")
    )


def punctuality_by_carrier(legs: DataFrame, flights: DataFrame) -> DataFrame:
    """Per UTC year of the planned departure and carrier: flights planned, flown and on
    time (less than ``LATE_MINUTES`` late), and the mean delay of those flown."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(S.PLANNED_DEPARTURE) / 86_400).cast("int"))  # UTC in any session
    planned = flights.select(S.FLIGHT_ID, F.year(day).alias("year"), trimmed_code(S.CARRIER).alias("carrier"))
    return (
        planned.join(flown_flights(legs, flights), S.FLIGHT_ID, "left")
        .groupBy("year", "carrier")
        .agg(
            F.count(F.lit(1)).alias("planned_flights"),
            F.count("delay").alias("flown_flights"),
            F.count_if(F.col("delay") < LATE_MINUTES * _MINUTE).alias("on_time_flights"),
            (F.sum("delay") / F.count("delay") / _MINUTE).alias("mean_delay_minutes"),
        )
    )


def fleet_mix_by_carrier(legs: DataFrame, flights: DataFrame) -> DataFrame:
    """Per reference year, carrier and aircraft type: legs, passengers and the share of
    the carrier's legs in that year.  The type is that of the nearest planned flight, null
    where none fits; several legs may share a planned flight."""
    flown = keep_codes(legs).select(S.ID, *_SAME_FLIGHT, S.DEPARTED, S.YEAR, S.PASSENGERS).distinct()
    types = nearest_flights(flown, flights).select(S.ID, "aircraft_type")
    mix = (
        flown.join(types, S.ID, "left")
        .groupBy(F.col(S.YEAR).alias("year"), trimmed_code(S.CARRIER).alias("carrier"), "aircraft_type")
        .agg(F.count(F.lit(1)).alias("legs"), F.sum(F.coalesce(S.PASSENGERS, F.lit(0))).alias("total_passengers"))
    )
    all_legs = F.sum("legs").over(Window.partitionBy("year", "carrier"))
    return mix.withColumn("leg_share_pct", 100 * F.col("legs") / all_legs)


def _log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def late_departure_forecast(legs: DataFrame, flights: DataFrame, start: datetime = FORECAST_FROM) -> DataFrame:
    """``(id_programacao, late_probability)`` of every flight planned from ``start`` on.

    Learned from the flights flown by legs that left before ``start``.  Carrier, origin,
    month and hour each shift the odds of a late departure by what flights with the same
    value show, as if they acted independently; rare values stay close to the average,
    and unknown or missing ones leave it as it is.  Without any past flight every
    probability is one half.
    """
    signs = F.array(
        *[
            F.struct(F.lit(name).alias("sign"), value.cast("string").alias("value"))
            for name, value in {
                "carrier": trimmed_code(S.CARRIER),
                "origin": trimmed_code(S.ORIGIN),
                "month": F.month(S.PLANNED_DEPARTURE),
                "hour": F.hour(S.PLANNED_DEPARTURE),
            }.items()
        ]
    )
    signed = flights.select(S.FLIGHT_ID, S.PLANNED_DEPARTURE, F.inline(signs))
    past = flown_flights(legs.where(F.col(S.DEPARTED) < F.lit(start)), flights.where(F.col(S.PLANNED_DEPARTURE) < F.lit(start)))
    groups = (
        signed.join(past, S.FLIGHT_ID)
        .groupBy("sign", "value")
        .agg(F.count_if(F.col("delay") >= LATE_MINUTES * _MINUTE).alias("late"), F.count(F.lit(1)).alias("flown"))
    )
    # Every flight has one value for each sign, so each sign's groups add up to all flights.
    of_sign = Window.partitionBy("sign")
    average = (F.sum("late").over(of_sign) + 1) / (F.sum("flown").over(of_sign) + 2)
    shifts = groups.withColumn("average", average).select(
        "sign",
        "value",
        _log_odds(F.col("average")).alias("usual"),
        (_log_odds((F.col("late") + PRIOR_FLIGHTS * F.col("average")) / (F.col("flown") + PRIOR_FLIGHTS))).alias("odds"),
    )
    usual = shifts.agg(F.coalesce(F.max("usual"), F.lit(0.0)).alias("start"))
    score = F.sum(F.coalesce(F.col("odds") - F.col("usual"), F.lit(0.0)))
    return (
        signed.where(F.col(S.PLANNED_DEPARTURE) >= F.lit(start))
        .join(shifts, ["sign", "value"], "left")
        .groupBy(S.FLIGHT_ID)
        .agg(score.alias("shift"))
        .crossJoin(F.broadcast(usual))  # one row
        .select(S.FLIGHT_ID, (1 / (1 + F.exp(-F.col("start") - F.col("shift")))).alias("late_probability"))
    )


_NEAREST_SQL = """WITH legs AS (
    SELECT DISTINCT id_basica, nr_ano_referencia, nr_passag_pagos, dt_partida_real, upper(trim(sg_empresa_icao)) AS carrier,
           upper(trim(nr_voo)) AS flight, upper(trim(sg_icao_origem)) AS origin, upper(trim(sg_icao_destino)) AS destination
    FROM flight_legs WHERE cd_di IN ('0', '2')),
flights AS (
    SELECT id_programacao, dt_partida_prevista, upper(trim(sg_equipamento)) AS aircraft_type,
           upper(trim(sg_empresa_icao)) AS carrier, upper(trim(nr_voo)) AS flight,
           upper(trim(sg_icao_origem)) AS origin, upper(trim(sg_icao_destino)) AS destination
    FROM planned_flights),
nearest AS (
    SELECT id_basica, id_programacao, aircraft_type, epoch_us(dt_partida_real) - epoch_us(dt_partida_prevista) AS delay
    FROM legs JOIN flights USING (carrier, flight, origin, destination)
    WHERE abs(epoch_us(dt_partida_real) - epoch_us(dt_partida_prevista)) <= 43200000000
    QUALIFY row_number() OVER (PARTITION BY id_basica ORDER BY abs(delay), id_programacao) = 1)"""

PUNCTUALITY_BY_CARRIER_SQL = f"""{_NEAREST_SQL},
flown AS (
    SELECT id_programacao, delay FROM nearest
    QUALIFY row_number() OVER (PARTITION BY id_programacao ORDER BY abs(delay), id_basica) = 1)
SELECT CAST(year(dt_partida_prevista) AS INTEGER) AS year, carrier, count(*) AS planned_flights, count(delay) AS flown_flights,
       count(*) FILTER (delay < 900000000) AS on_time_flights, avg(delay) / 60000000 AS mean_delay_minutes
FROM flights LEFT JOIN flown USING (id_programacao) GROUP BY 1, 2"""

FLEET_MIX_BY_CARRIER_SQL = f"""{_NEAREST_SQL}
SELECT nr_ano_referencia AS year, carrier, aircraft_type, count(*) AS legs,
       CAST(sum(coalesce(nr_passag_pagos, 0)) AS BIGINT) AS total_passengers,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY nr_ano_referencia, carrier) AS leg_share_pct
FROM legs LEFT JOIN nearest USING (id_basica) GROUP BY 1, 2, 3"""
