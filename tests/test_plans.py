"""Physical plans: filters reach the scan, columns are pruned, no Python
evaluation in the hot path, one scan for both airport ends, bounded top-k."""

from __future__ import annotations

import re

import pytest

from legstats import jobs
from legstats.plans import network, traffic


def plan(df) -> str:
    session = df.sparkSession
    session.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        session.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    "job",
    [jobs.carrier_ranking, jobs.top_routes, jobs.yearly_traffic, jobs.top_airports, jobs.market_share,
     jobs.dataset_summary, jobs.route_competition, jobs.carrier_network_breadth, jobs.traffic_anomaly_flags],
)
def test_no_python_and_pushed_code_filter(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert re.search(r"PushedFilters: \[[^\]]*In\(cd_di, \[0,2\]\)", text)


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan(jobs.top_carriers(spark, sf001))
    read = text.split("ReadSchema: ")[1].split("\n")[0]
    assert read.startswith("struct<sg_empresa_icao:string,cd_di:string,nr_passag_pagos:bigint")
    assert "ds_justificativa" not in read


def test_top_airports_scans_once(spark, sf001):
    text = plan(jobs.top_airports(spark, sf001))
    assert text.count("FileScan parquet") == 1
    assert "TakeOrderedAndProject" in text


def test_per_group_top_k_limits_before_the_shuffle(spark, sf001):
    legs = jobs.cleaned_legs(spark, sf001)
    df = network.top_routes_by_year(legs)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_year_filter_reaches_the_scan(spark, sf001):
    text = plan(traffic.year_range_filter(jobs.cleaned_legs(spark, sf001)))
    assert "GreaterThanOrEqual(nr_ano_referencia,2018)" in text and "LessThanOrEqual(nr_ano_referencia,2024)" in text


@pytest.mark.parametrize(
    "job",
    [jobs.market_share, jobs.top_carriers_with_others, jobs.nature_shares, jobs.yearly_growth, jobs.covid_recovery_index],
)
def test_repeated_subplans_share_one_scan(spark, sf001, job):
    df = job(spark, sf001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1


ONE_PASS = [
    "carrier_ranking", "top_carriers", "top_routes", "labelled_top_routes", "yearly_traffic", "yearly_traffic_known",
    "monthly_seasonality", "labelled_months", "nature_distribution", "nature_shares", "top_airports", "market_share",
    "top_carriers_with_others", "top_cargo_carriers", "year_month_series", "dataset_summary", "summary_metrics",
    "stage_counts", "grand_total_passengers", "year_range_filter", "airport_endpoint_rows", "top_routes_by_year",
    "city_pair_ranking", "route_direction_imbalance", "airport_traffic_by_year", "airport_departures_arrivals",
    "top_cargo_routes", "cargo_by_airport", "carrier_network_breadth", "route_competition", "route_lifespan",
    "routes_opened_closed_by_year", "top_routes_per_carrier", "carrier_ranking_by_year", "market_share_by_year",
    "carrier_concentration_by_year", "yearly_growth", "covid_recovery_index", "seasonality_share_by_year",
    "busiest_month_per_year", "cumulative_passengers_by_carrier", "nature_by_year", "carrier_nature_mix",
    "carrier_month_gaps", "traffic_anomaly_flags", "leg_code_profile", "data_quality_profile",
    "file_delivery_summary", "normalized_legs", "dedupe_legs", "keyed_sample", "carrier_enrichment",
    "unknown_codes_report", "passengers_by_state", "international_by_country", "nature_consistency_check",
    "legs_as_of", "revision_impact_by_month", "approx_distinct_routes_by_year",
    "approx_passenger_quantiles_by_carrier", "approx_top_routes", "approx_dataset_summary", "route_load_factor",
    "carrier_entry_exit_by_year", "delivery_lag_by_month", "revenue_passenger_km_by_carrier",
    "revised_share_by_carrier", "city_pair_seasonality",
]


@pytest.mark.parametrize("name", ONE_PASS)
def test_every_analysis_reads_the_legs_once(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("flight_legs.parquet") == 1


def test_building_analyses_starts_no_job(spark, sf001):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("legstats-build", "building analyses only")
    try:
        for name in ONE_PASS:
            getattr(jobs, name)(spark, sf001)
        assert list(tracker.getJobIdsForGroup("legstats-build")) == []
    finally:
        spark.sparkContext.setJobGroup("", "")
