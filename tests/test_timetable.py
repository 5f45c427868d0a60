"""Matching legs with planned flights, and the forecast of late departures."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from legstats import schema as S
from legstats.plans import timetable
from legstats.sources.tables import read_legs, read_planned_flights

NOON = datetime(2022, 5, 1, 12, tzinfo=timezone.utc)


def test_nearest_flights_and_ties(spark):
    """Made-up flights of one number; legs between two of them, at the limit and beyond it."""
    hours = {1: 0, 2: 4, 3: 4, 4: 30}
    flights = spark.createDataFrame(
        [(i, "AB", "1", "X", "Y", NOON + timedelta(hours=h), None, "t ") for i, h in hours.items()], S.FLIGHT_SCHEMA
    )
    left = {10: 2, 11: 3, 12: 4, 13: 18, 14: 17, 15: 42, 16: 43, 17: -12, 18: None}
    legs = spark.createDataFrame(
        [(i, "ab ", "1", "X", "y", None if h is None else NOON + timedelta(hours=h)) for i, h in left.items()]
        + [(19, None, "1", "X", "Y", NOON)],
        f"{S.ID} long, {S.CARRIER} string, {S.FLIGHT_NUMBER} string, {S.ORIGIN} string, {S.DESTINATION} string, {S.DEPARTED} timestamp",
    )
    found = {r[S.ID]: r[S.FLIGHT_ID] for r in timetable.nearest_flights(legs, flights).collect()}
    assert found == {10: 1, 11: 2, 12: 2, 13: 4, 15: 4, 17: 1}
    by_flight = {r[S.FLIGHT_ID]: r["delay"] for r in timetable.flown_flights(legs.withColumn(S.LEG_CODE, F.lit("0")), flights).collect()}
    hour = 3_600_000_000
    assert by_flight == {1: 2 * hour, 2: 0, 4: -12 * hour}


def test_forecast_ranks_late_flights_higher(spark, sf001):
    legs, flights = read_legs(spark, sf001), read_planned_flights(spark, sf001)
    forecast = timetable.late_departure_forecast(legs, flights)
    planned = flights.where(F.col(S.PLANNED_DEPARTURE) >= F.lit(timetable.FORECAST_FROM)).count()
    rows = forecast.join(timetable.flown_flights(legs, flights), S.FLIGHT_ID, "left").toPandas()
    assert len(rows) == planned and rows["late_probability"].between(0, 1).all()
    flown = rows[rows["delay"].notna()]
    late = flown["delay"] >= 15 * 60_000_000
    ranks = flown["late_probability"].rank()
    better = (ranks[late].sum() - late.sum() * (late.sum() + 1) / 2) / (late.sum() * (~late).sum())
    assert better >= 0.7


def test_forecast_without_history(spark, sf001):
    flights = read_planned_flights(spark, sf001)
    rows = timetable.late_departure_forecast(read_legs(spark, sf001).limit(0), flights).select("late_probability").distinct().collect()
    assert [r[0] for r in rows] == [0.5]


def test_years_are_utc_in_any_session(spark):
    """A made-up flight just before the year ends in UTC."""
    at = datetime(2021, 12, 31, 23, 30, tzinfo=timezone.utc)
    flights = spark.createDataFrame([(1, "AB", "1", "X", "Y", at, None, None)], S.FLIGHT_SCHEMA)
    legs = spark.createDataFrame([], S.LEG_SCHEMA)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        rows = timetable.punctuality_by_carrier(legs, flights).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in rows] == [(2021, "AB", 1, 0, 0, None)]
