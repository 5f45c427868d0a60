"""Approximate analyses within their error bounds, against exact answers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from legstats import schema as S
from legstats.operators.cleaning import clean_legs
from legstats.operators.sketches import frequent_items
from legstats.plans import approximate, traffic
from legstats.sources.tables import read_legs


def test_distinct_routes_within_five_percent(spark, sf001):
    legs = clean_legs(read_legs(spark, sf001))
    exact = {
        r.year: r.n
        for r in legs.where("sg_icao_origem IS NOT NULL AND sg_icao_destino IS NOT NULL AND nr_ano_referencia BETWEEN 2000 AND 2025")
        .groupBy(F.col(S.YEAR).alias("year"))
        .agg(F.count_distinct(S.ORIGIN, S.DESTINATION).alias("n"))
        .collect()
    }
    got = {r.year: r.distinct_routes for r in approximate.approx_distinct_routes_by_year(legs).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[y] - exact[y]) <= 0.05 * exact[y] for y in exact)


def test_quantiles_within_rank_error(spark, odd):
    legs = clean_legs(read_legs(spark, odd))
    values = {}
    for r in legs.where(F.col(S.CARRIER).isNotNull()).groupBy(S.CARRIER).agg(F.collect_list(S.PASSENGERS).alias("v")).collect():
        values[r[0]] = np.array(sorted(r.v))
    for r in approximate.approx_passenger_quantiles_by_carrier(legs).collect():
        v = values[r.carrier]
        n = len(v)
        assert r.legs == n
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert x in v
            assert (v < x).sum() <= q * n + 0.01 * n
            assert (v <= x).sum() >= q * n - 0.01 * n


def test_top_routes_within_error(spark, sf001):
    legs = clean_legs(read_legs(spark, sf001))
    n = legs.count()
    exact = {
        (r.origin, r.destination): r.c
        for r in legs.groupBy(F.col(S.ORIGIN).alias("origin"), F.col(S.DESTINATION).alias("destination"))
        .agg(F.count(F.lit(1)).alias("c"))
        .collect()
    }
    got = approximate.approx_top_routes(legs).collect()
    assert len(got) == 10
    for r in got:
        assert abs(r.estimated_legs - exact[(r.origin, r.destination)]) <= 0.001 * n
    tenth = sorted(exact.values(), reverse=True)[9]
    returned = {(r.origin, r.destination) for r in got}
    assert all(k in returned for k, c in exact.items() if c > tenth + 0.002 * n)


def test_misra_gries_bound_holds_with_small_capacity(spark):
    # Made-up skewed keys: one key holds a third of the rows.
    rows = [("hot",)] * 3000 + [(f"k{i % 400}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "key string").repartition(4)
    capacity = 50
    est = {r.key: r.estimate for r in frequent_items(df, ["key"], capacity).collect()}
    assert 3000 - len(rows) / (capacity + 1) <= est["hot"] <= 3000
    assert all(v <= 15 for k, v in est.items() if k != "hot")


def test_approx_summary_within_five_percent(spark, odd):
    legs = clean_legs(read_legs(spark, odd))
    exact = traffic.dataset_summary(legs).first().asDict()
    got = approximate.approx_dataset_summary(legs).first().asDict()
    for k in ("total_rows", "total_passengers", "first_year", "last_year"):
        assert got[k] == exact[k]
    assert abs(got["total_cargo_kg"] - exact["total_cargo_kg"]) <= 1e-9 * abs(exact["total_cargo_kg"])
    for k in ("carriers", "origins", "destinations"):
        assert abs(got[k] - exact[k]) <= 0.05 * exact[k]


def test_delivery_lag_quantiles_within_rank_error(spark, sf001):
    from legstats.plans import operations
    from legstats.functions import late_days

    raw = read_legs(spark, sf001)
    lags = {}
    valid = raw.where("nr_ano_referencia BETWEEN 2000 AND 2025 AND nr_mes_referencia BETWEEN 1 AND 12")
    for r in valid.groupBy(S.YEAR, S.MONTH).agg(F.collect_list(late_days()).alias("v")).collect():
        lags[(r[0], r[1])] = np.array(sorted(r.v))
    got = operations.delivery_lag_by_month(raw).collect()
    assert len(got) == len(lags)
    for r in got:
        v = lags[(r.year, r.month)]
        n = len(v)
        assert r.rows == n and r.max_lag_days == v.max() and abs(r.mean_lag_days - v.mean()) < 1e-9
        for q, x in ((0.5, r.median_lag_days), (0.9, r.p90_lag_days)):
            assert (v < x).sum() <= q * n + 0.01 * n and (v <= x).sum() >= q * n - 0.01 * n
