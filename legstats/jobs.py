"""Runnable jobs: each takes a SparkSession and the folder holding the stored
tables (``flight_legs.parquet``, ``leg_revisions.parquet``, ``planned_flights.parquet``,
``carriers.parquet``, ``aerodromes.parquet``) and returns a lazy DataFrame.

These are the entry points a scheduler calls.  Analyses start from the whole
raw leg table, cleaned on the way (the leg-type filter reaches the Parquet scan
as a pushed filter); jobs that store data write into a fresh folder inside the
cluster's shared folder (``spark.checkpoint.dir``) and return what they read
back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legstats import pipeline
from legstats import schema as S
from legstats.operators.cleaning import clean_legs, sample_rows
from legstats.operators.cleaning import stage_counts as _stage_counts
from legstats.plans import (
    airport_graph,
    approximate,
    connections,
    models,
    network,
    operations,
    quality,
    reachability,
    reasons,
    reference,
    repairs,
    revisions,
    route_history,
    timetable,
    traffic,
    trends,
)
from legstats.sources import leg_table
from legstats.sources.store import ETL_MAX_FILES, read_dataset, write_dataset
from legstats.sources.tables import (
    fresh_dir,
    read_aerodromes,
    read_carriers,
    read_legs,
    read_planned_flights,
    read_revisions,
    shared_dir,
    table_path,
)


def cleaned_legs(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned leg table every traffic analysis starts from."""
    return clean_legs(read_legs(spark, root))


def carrier_ranking(spark: SparkSession, root: str) -> DataFrame:
    return traffic.carrier_ranking(cleaned_legs(spark, root))


def top_carriers(spark: SparkSession, root: str) -> DataFrame:
    return traffic.top_carriers(cleaned_legs(spark, root))


def top_routes(spark: SparkSession, root: str) -> DataFrame:
    return traffic.top_routes(cleaned_legs(spark, root))


def labelled_top_routes(spark: SparkSession, root: str) -> DataFrame:
    return traffic.labelled_top_routes(cleaned_legs(spark, root))


def yearly_traffic(spark: SparkSession, root: str) -> DataFrame:
    return traffic.yearly_traffic(cleaned_legs(spark, root))


def yearly_traffic_known(spark: SparkSession, root: str) -> DataFrame:
    return traffic.yearly_traffic_known(cleaned_legs(spark, root))


def monthly_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return traffic.monthly_seasonality(cleaned_legs(spark, root))


def labelled_months(spark: SparkSession, root: str) -> DataFrame:
    return traffic.labelled_months(cleaned_legs(spark, root))


def nature_distribution(spark: SparkSession, root: str) -> DataFrame:
    return traffic.nature_distribution(cleaned_legs(spark, root))


def nature_shares(spark: SparkSession, root: str) -> DataFrame:
    return traffic.nature_shares(cleaned_legs(spark, root))


def top_airports(spark: SparkSession, root: str) -> DataFrame:
    return traffic.top_airports(cleaned_legs(spark, root))


def market_share(spark: SparkSession, root: str) -> DataFrame:
    return traffic.market_share(cleaned_legs(spark, root))


def top_carriers_with_others(spark: SparkSession, root: str) -> DataFrame:
    return traffic.top_carriers_with_others(cleaned_legs(spark, root))


def top_cargo_carriers(spark: SparkSession, root: str) -> DataFrame:
    return traffic.top_cargo_carriers(cleaned_legs(spark, root))


def year_month_series(spark: SparkSession, root: str) -> DataFrame:
    return traffic.year_month_series(cleaned_legs(spark, root))


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    return traffic.dataset_summary(cleaned_legs(spark, root))


def summary_metrics(spark: SparkSession, root: str) -> DataFrame:
    return traffic.summary_metrics(cleaned_legs(spark, root))


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    return _stage_counts(read_legs(spark, root))


def grand_total_passengers(spark: SparkSession, root: str) -> DataFrame:
    return traffic.grand_total_passengers(cleaned_legs(spark, root))


def year_range_filter(spark: SparkSession, root: str) -> DataFrame:
    return traffic.year_range_filter(cleaned_legs(spark, root))


def airport_endpoint_rows(spark: SparkSession, root: str) -> DataFrame:
    return traffic.airport_endpoint_rows(cleaned_legs(spark, root))


def top_routes_by_year(spark: SparkSession, root: str) -> DataFrame:
    return network.top_routes_by_year(cleaned_legs(spark, root))


def city_pair_ranking(spark: SparkSession, root: str) -> DataFrame:
    return network.city_pair_ranking(cleaned_legs(spark, root))


def route_direction_imbalance(spark: SparkSession, root: str) -> DataFrame:
    return network.route_direction_imbalance(cleaned_legs(spark, root))


def airport_traffic_by_year(spark: SparkSession, root: str) -> DataFrame:
    return network.airport_traffic_by_year(cleaned_legs(spark, root))


def airport_departures_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return network.airport_departures_arrivals(cleaned_legs(spark, root))


def top_cargo_routes(spark: SparkSession, root: str) -> DataFrame:
    return network.top_cargo_routes(cleaned_legs(spark, root))


def cargo_by_airport(spark: SparkSession, root: str) -> DataFrame:
    return network.cargo_by_airport(cleaned_legs(spark, root))


def carrier_network_breadth(spark: SparkSession, root: str) -> DataFrame:
    return network.carrier_network_breadth(cleaned_legs(spark, root))


def route_competition(spark: SparkSession, root: str) -> DataFrame:
    return network.route_competition(cleaned_legs(spark, root))


def route_lifespan(spark: SparkSession, root: str) -> DataFrame:
    return network.route_lifespan(cleaned_legs(spark, root))


def routes_opened_closed_by_year(spark: SparkSession, root: str) -> DataFrame:
    return network.routes_opened_closed_by_year(cleaned_legs(spark, root))


def top_routes_per_carrier(spark: SparkSession, root: str) -> DataFrame:
    return network.top_routes_per_carrier(cleaned_legs(spark, root))


def carrier_ranking_by_year(spark: SparkSession, root: str) -> DataFrame:
    return trends.carrier_ranking_by_year(cleaned_legs(spark, root))


def market_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    return trends.market_share_by_year(cleaned_legs(spark, root))


def carrier_concentration_by_year(spark: SparkSession, root: str) -> DataFrame:
    return trends.carrier_concentration_by_year(cleaned_legs(spark, root))


def yearly_growth(spark: SparkSession, root: str) -> DataFrame:
    return trends.yearly_growth(cleaned_legs(spark, root))


def covid_recovery_index(spark: SparkSession, root: str) -> DataFrame:
    return trends.covid_recovery_index(cleaned_legs(spark, root))


def seasonality_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    return trends.seasonality_share_by_year(cleaned_legs(spark, root))


def busiest_month_per_year(spark: SparkSession, root: str) -> DataFrame:
    return trends.busiest_month_per_year(cleaned_legs(spark, root))


def cumulative_passengers_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    return trends.cumulative_passengers_by_carrier(cleaned_legs(spark, root))


def nature_by_year(spark: SparkSession, root: str) -> DataFrame:
    return trends.nature_by_year(cleaned_legs(spark, root))


def carrier_nature_mix(spark: SparkSession, root: str) -> DataFrame:
    return trends.carrier_nature_mix(cleaned_legs(spark, root))


def carrier_month_gaps(spark: SparkSession, root: str) -> DataFrame:
    return trends.carrier_month_gaps(cleaned_legs(spark, root))


def traffic_anomaly_flags(spark: SparkSession, root: str) -> DataFrame:
    return trends.traffic_anomaly_flags(cleaned_legs(spark, root))


def leg_code_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.leg_code_profile(read_legs(spark, root))


def data_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.data_quality_profile(read_legs(spark, root))


def file_delivery_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.file_delivery_summary(read_legs(spark, root))


def normalized_legs(spark: SparkSession, root: str) -> DataFrame:
    return quality.normalized_legs(read_legs(spark, root))


def dedupe_legs(spark: SparkSession, root: str) -> DataFrame:
    return quality.dedupe_legs(read_legs(spark, root))


def keyed_sample(spark: SparkSession, root: str) -> DataFrame:
    """2% of the records, chosen by a hash of seed 42 and the record id."""
    return quality.keyed_legs_sample(read_legs(spark, root))


def bernoulli_sample(spark: SparkSession, root: str) -> DataFrame:
    """2% Bernoulli sample of the raw rows with seed 42, as taken before
    cleaning."""
    return sample_rows(read_legs(spark, root), 0.02, 42)


def carrier_enrichment(spark: SparkSession, root: str) -> DataFrame:
    return reference.carrier_enrichment(cleaned_legs(spark, root), read_carriers(spark, root))


def unknown_codes_report(spark: SparkSession, root: str) -> DataFrame:
    return reference.unknown_codes_report(
        cleaned_legs(spark, root), read_carriers(spark, root), read_aerodromes(spark, root)
    )


def passengers_by_state(spark: SparkSession, root: str) -> DataFrame:
    return reference.passengers_by_state(cleaned_legs(spark, root), read_aerodromes(spark, root))


def international_by_country(spark: SparkSession, root: str) -> DataFrame:
    return reference.international_by_country(cleaned_legs(spark, root), read_aerodromes(spark, root))


def nature_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    return reference.nature_consistency_check(cleaned_legs(spark, root), read_aerodromes(spark, root))


def apply_leg_revisions(spark: SparkSession, root: str) -> DataFrame:
    """The legs stored as a table, all revisions merged into it, and the table
    read back."""
    table = fresh_dir(spark, "apply_leg_revisions")
    leg_table.create_leg_table(read_legs(spark, root), table)
    leg_table.merge_revisions(read_revisions(spark, root), table, version=1)
    return leg_table.current_legs(spark, table)


def legs_as_of(spark: SparkSession, root: str) -> DataFrame:
    return revisions.legs_as_of(read_legs(spark, root), read_revisions(spark, root))


def revision_impact_by_month(spark: SparkSession, root: str) -> DataFrame:
    return revisions.revision_impact_by_month(read_legs(spark, root), read_revisions(spark, root))


def airport_pagerank(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    return airport_graph.airport_pagerank(cleaned_legs(spark, root))


def route_network_components(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    return airport_graph.route_network_components(cleaned_legs(spark, root))


def hub_hop_distance(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    return airport_graph.hub_hop_distance(cleaned_legs(spark, root))


def approx_distinct_routes_by_year(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_distinct_routes_by_year(cleaned_legs(spark, root))


def approx_passenger_quantiles_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_passenger_quantiles_by_carrier(cleaned_legs(spark, root))


def approx_top_routes(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_top_routes(cleaned_legs(spark, root))


def approx_dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_dataset_summary(cleaned_legs(spark, root))


def clean_legs_etl(spark: SparkSession, root: str) -> DataFrame:
    """Every raw leg cleaned and stored as Parquet (at most 8 files) in a
    fresh folder of the shared folder; returns the stored table.

    Nearly all legs are kept, so each file is written by the task that reads its
    share of the raw legs: shuffled rows take twice the space of stored ones."""
    raw = pipeline.read_raw_legs(spark, table_path(root, S.LEGS_TABLE)).coalesce(ETL_MAX_FILES)
    output = fresh_dir(spark, "clean_legs_etl")
    return pipeline.clean_and_store(raw, output, fraction=1.0, mode="overwrite").table


def sampled_clean_etl(spark: SparkSession, root: str) -> DataFrame:
    """2% Bernoulli sample (seed 42) of the raw legs, cleaned and stored."""
    raw = pipeline.read_raw_legs(spark, table_path(root, S.LEGS_TABLE))
    output = fresh_dir(spark, "sampled_clean_etl")
    return pipeline.clean_and_store(raw, output, fraction=0.02, max_files=ETL_MAX_FILES, mode="overwrite").table


def _bundle(results: dict[str, DataFrame]) -> DataFrame:
    """Named results as one long table: ``(analysis, position, row)`` with
    each row as JSON.  ``position`` increases with each result's own order
    (it is Spark's partition-ordered row id, so no task has to gather a whole
    result to number it)."""
    parts = [
        df.select(
            F.lit(name).alias("analysis"),
            F.monotonically_increasing_id().alias("position"),
            F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"),
        )
        for name, df in results.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _stored_totals(legs: DataFrame) -> DataFrame:
    """The totals that the reports need, stored, so that the legs are read once."""
    output = fresh_dir(legs.sparkSession, "leg_totals")
    write_dataset(traffic.leg_totals(legs), output)
    return read_dataset(legs.sparkSession, output)


def eda_report(spark: SparkSession, root: str) -> DataFrame:
    """The seven named traffic analyses, computed from the stored cleaned
    legs, as one long table."""
    raw = pipeline.read_raw_legs(spark, table_path(root, S.LEGS_TABLE))
    stored = pipeline.clean_and_store(raw, fresh_dir(spark, "eda_report"), fraction=1.0).table
    return _bundle(traffic.report_from_totals(_stored_totals(stored)))


def load_or_build_legs(spark: SparkSession, root: str) -> DataFrame:
    """Builds the stored cleaned legs on the first call, then reuses them;
    returns the second call's table, read from the store alone."""
    output = fresh_dir(spark, "load_or_build_legs")
    source = table_path(root, S.LEGS_TABLE)
    pipeline.load_or_build_legs(spark, source, output)
    return pipeline.load_or_build_legs(spark, source, output)


def chart_report(spark: SparkSession, root: str) -> DataFrame:
    """The chart-ready results over the reused or built stored legs, as one
    long table."""
    output = fresh_dir(spark, "chart_report")
    stored = pipeline.load_or_build_legs(spark, table_path(root, S.LEGS_TABLE), output)
    return _bundle(traffic.chart_report_from_totals(_stored_totals(stored)))


def partitioned_legs_write(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned legs stored partitioned by year and month, then the months of
    the latest valid year reloaded (replacing only their partitions); returns
    the whole store."""
    legs = cleaned_legs(spark, root)
    output = fresh_dir(spark, "partitioned_legs_write")
    pipeline.store_partitioned(spark, legs, output)
    return pipeline.store_partitioned(spark, legs.where(F.col(S.YEAR) == S.LAST_VALID_YEAR), output)


def incremental_file_load(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows of every delivered file loaded file by file into a
    stored table with a commit log; returns the committed table."""
    return pipeline.load_incrementally(spark, read_legs(spark, root), fresh_dir(spark, "incremental_file_load"))


def quarantine_invalid_legs(spark: SparkSession, root: str) -> DataFrame:
    """Valid rows and quarantined records stored apart; returns the
    quarantined records with their reasons."""
    return pipeline.quarantine(read_legs(spark, root), fresh_dir(spark, "quarantine_invalid_legs")).table


def monthly_traffic_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.monthly_traffic_forecast(cleaned_legs(spark, root))


def nature_classifier(spark: SparkSession, root: str) -> DataFrame:
    return models.nature_classifier(cleaned_legs(spark, root), read_aerodromes(spark, root))


def missing_passenger_estimates(spark: SparkSession, root: str) -> DataFrame:
    return models.missing_passenger_estimates(read_legs(spark, root))


def airport_clustering(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    return models.airport_clustering(cleaned_legs(spark, root))


def route_load_factor(spark: SparkSession, root: str) -> DataFrame:
    return operations.route_load_factor(cleaned_legs(spark, root))


def carrier_entry_exit_by_year(spark: SparkSession, root: str) -> DataFrame:
    return operations.carrier_entry_exit_by_year(cleaned_legs(spark, root))


def delivery_lag_by_month(spark: SparkSession, root: str) -> DataFrame:
    return operations.delivery_lag_by_month(read_legs(spark, root))


def revenue_passenger_km_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    return operations.revenue_passenger_km_by_carrier(cleaned_legs(spark, root))


def revised_share_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    return revisions.revised_share_by_carrier(read_legs(spark, root), read_revisions(spark, root))


def city_pair_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return network.city_pair_seasonality(cleaned_legs(spark, root))


def airport_connectivity_by_year(spark: SparkSession, root: str) -> DataFrame:
    return network.airport_connectivity_by_year(cleaned_legs(spark, root))


def cargo_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    return trends.cargo_share_by_year(cleaned_legs(spark, root))


def airport_peak_hour(spark: SparkSession, root: str) -> DataFrame:
    return operations.airport_peak_hour(cleaned_legs(spark, root))


def hub_connections_by_year(spark: SparkSession, root: str) -> DataFrame:
    return connections.hub_connections_by_year(read_legs(spark, root))


def leg_version_history(spark: SparkSession, root: str) -> DataFrame:
    return revisions.leg_version_history(read_legs(spark, root), read_revisions(spark, root))


def leg_reasons_by_code(spark: SparkSession, root: str) -> DataFrame:
    return reasons.leg_reasons_by_code(read_legs(spark, root))


def route_turnover_between_years(spark: SparkSession, root: str) -> DataFrame:
    """One summary of routes stored for every month, then all pairs of years compared
    from these alone."""
    summaries = fresh_dir(spark, "route_summaries")
    route_history.store_route_summaries(read_legs(spark, root), summaries)
    return route_history.route_turnover_between_years(spark, summaries)


def route_cumulative_share(spark: SparkSession, root: str) -> DataFrame:
    return network.route_cumulative_share(cleaned_legs(spark, root), fresh_dir(spark, "ranked_routes"))


def punctuality_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    return timetable.punctuality_by_carrier(read_legs(spark, root), read_planned_flights(spark, root))


def fleet_mix_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    return timetable.fleet_mix_by_carrier(read_legs(spark, root), read_planned_flights(spark, root))


def late_departure_forecast(spark: SparkSession, root: str) -> DataFrame:
    return timetable.late_departure_forecast(read_legs(spark, root), read_planned_flights(spark, root))


def merger_overlap_by_year(spark: SparkSession, root: str) -> DataFrame:
    return operations.merger_overlap_by_year(cleaned_legs(spark, root))


def critical_airports_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reachability.critical_airports_by_month(read_legs(spark, root))


def earliest_arrival_from_hub(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    return reachability.earliest_arrival_from_hub(read_legs(spark, root))


def repaired_legs(spark: SparkSession, root: str) -> DataFrame:
    return repairs.repaired_legs(read_legs(spark, root), read_aerodromes(spark, root))
