"""Learned analyses judged on held-out data."""

from __future__ import annotations

from pyspark.sql import functions as F

from legstats import schema as S
from legstats.operators.cleaning import clean_legs
from legstats.plans import models, reference
from legstats.sources.tables import read_aerodromes, read_legs


def test_forecast_beats_seasonal_naive(spark, sf001):
    legs = clean_legs(read_legs(spark, sf001))
    history = legs.where(F.col(S.YEAR) <= 2023)
    forecast = models.monthly_traffic_forecast(history)
    rows = forecast.collect()
    assert [r.month for r in rows] == list(range(1, 13)) and all(r.year == 2024 for r in rows)
    assert all(r.forecast_passengers >= 0 for r in rows)
    actual = models.actual_months(legs, 2024)
    ours = models.forecast_mape(forecast, actual).first()[0]
    naive = models.forecast_mape(models.seasonal_naive(history), actual).first()[0]
    assert ours <= 1.1 * naive


def test_forecast_uses_no_future_rows(spark, sf001):
    legs = clean_legs(read_legs(spark, sf001))
    a = models.monthly_traffic_forecast(legs).collect()
    b = models.monthly_traffic_forecast(legs.where(F.col(S.YEAR).isNull() | (F.col(S.YEAR) <= 2023))).collect()
    assert a == b


def test_classifier_agrees_with_aerodrome_countries(spark, odd):
    legs = clean_legs(read_legs(spark, odd))
    aerodromes = read_aerodromes(spark, odd)
    predicted = models.nature_classifier(legs, aerodromes)
    unlabelled = models.nature_labels(legs).where(F.col("label_nature").isNull()).select(S.ID).distinct()
    assert predicted.count() == unlabelled.count()
    assert predicted.where((F.col("probability") < 0.5) | (F.col("probability") > 1.0)).count() == 0
    exact_ends = legs.select(S.ID, S.ORIGIN, S.DESTINATION).dropDuplicates([S.ID])
    o = aerodromes.select(F.col(S.AERODROME).alias(S.ORIGIN), F.col(S.AERODROME_COUNTRY).alias("_oc"))
    d = aerodromes.select(F.col(S.AERODROME).alias(S.DESTINATION), F.col(S.AERODROME_COUNTRY).alias("_dc"))
    checked = predicted.join(exact_ends, S.ID).join(o, S.ORIGIN).join(d, S.DESTINATION)
    home = (F.col("_oc") == S.HOME_COUNTRY) & (F.col("_dc") == S.HOME_COUNTRY)
    expected = F.when(home, S.DOMESTIC).otherwise(S.INTERNATIONAL)
    agree = checked.agg(F.avg((F.col("predicted_nature") == expected).cast("double"))).first()[0]
    assert checked.count() > 0 and agree >= 0.95


def test_passenger_estimates_beat_the_median(spark, sf001):
    legs = read_legs(spark, sf001)
    found = models.missing_passenger_estimates(legs).toPandas().set_index(S.ID)
    kept = legs.where(F.col(S.LEG_CODE).isin("0", "2")).select(S.ID, S.PASSENGERS).distinct().toPandas().set_index(S.ID)
    counts = kept[S.PASSENGERS]
    held_out = counts[(counts >= 0) & (counts.index % 10 == 0)]
    assert found.index.is_unique and (found["estimated_passengers"] >= 0).all()
    assert set(found.index[found["held_out"]]) == set(held_out.index)
    assert set(found.index[~found["held_out"]]) == set(counts.index[counts.isna()])
    median = counts[(counts >= 0) & (counts.index % 10 != 0)].median()
    error = (found["estimated_passengers"].loc[held_out.index] - held_out).abs().mean()
    assert error <= 0.8 * (held_out - median).abs().mean()


def test_passenger_estimates_of_bare_legs(spark):
    """Legs with nothing but an id, with and without others to learn from."""
    blank = [None] * len(S.LEG_COLUMNS)

    def leg(**values):
        return tuple({**dict(zip(S.LEG_COLUMNS, blank, strict=True)), S.LEG_CODE: "0", **values}.values())

    bare = [leg(id_basica=1), leg(id_basica=1), leg(id_basica=3, kg_carga_paga=float("nan")), leg(id_basica=4, nr_passag_pagos=-2)]
    known = [leg(id_basica=k, nr_passag_pagos=80, nr_assentos_ofertados=100) for k in range(10, 15)]
    for rows, expected in ((bare, [(1, False, 0.0), (3, False, 0.0)]), (bare + known, [(1, False, 80.0), (3, False, 80.0), (10, True, 80.0)])):
        found = models.missing_passenger_estimates(spark.createDataFrame(rows, S.LEG_SCHEMA))
        assert sorted(map(tuple, found.collect())) == expected


def test_clustering_covers_every_seen_airport(spark, sf001):
    legs = clean_legs(read_legs(spark, sf001))
    aerodromes = read_aerodromes(spark, sf001)
    clusters = models.airport_clustering(legs, k=4)
    ends = legs.select(F.explode(F.array(S.ORIGIN, S.DESTINATION)).alias("airport")).distinct().collect()
    seen = {r.airport.strip().upper() for r in ends if r.airport and r.airport.strip()}
    assert sorted(r.airport for r in clusters.collect()) == sorted(seen)
    assert {r.cluster for r in clusters.select("cluster").distinct().collect()} <= set(range(4))
    profiles = clusters.where((F.col("domestic_share") < 0) | (F.col("domestic_share") > 1)).count()
    assert profiles == 0
    assert reference.expected_nature(legs, aerodromes).count() > 0
