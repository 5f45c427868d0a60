"""The traffic report: carrier, route, airport, year, month, nature and cargo
analyses of the cleaned legs, and the dataset summary.

Every function takes the cleaned leg table.  Rankings order by the total
descending and break ties by the keys ascending with nulls last, so results are
deterministic; time series order by their keys ascending with nulls first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legstats import schema as S
from legstats.functions import month_label, percent, route_label
from legstats.operators.aggregate import (
    ROWS,
    grand_total,
    ranking_order,
    row_count,
    stack_endpoints,
    to_metric_rows,
    top_k,
    top_k_with_rest,
    totals_by,
    with_share,
)
from legstats.operators.cleaning import drop_null_keys, keep_range
from legstats.plans.sql import CLEAN_LEGS_CTE, percent_sql

# Label of the remainder slice in the carrier pie chart ("others").
OTHERS_LABEL = "Outras"


def carrier_totals(legs: DataFrame) -> DataFrame:
    """``(carrier, total_passengers)`` for every carrier, unordered."""
    return totals_by(legs, [S.CARRIER], S.PASSENGERS, "total_passengers", names={S.CARRIER: "carrier"})


def carrier_ranking(legs: DataFrame) -> DataFrame:
    """Passengers per carrier, every carrier, largest first."""
    return carrier_totals(legs).orderBy(*ranking_order("total_passengers", ["carrier"]))


CARRIER_RANKING_SQL = f"""WITH {CLEAN_LEGS_CTE}
SELECT sg_empresa_icao AS carrier, CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passengers
FROM clean GROUP BY 1
ORDER BY total_passengers DESC, carrier ASC NULLS LAST"""


def top_carriers(legs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` carriers with the most paying passengers."""
    return top_k(carrier_totals(legs), "total_passengers", ["carrier"], k)


TOP_CARRIERS_SQL = CARRIER_RANKING_SQL + "\nLIMIT 10"


def route_totals(legs: DataFrame) -> DataFrame:
    """Passengers per directed route (origin, destination), null ends included."""
    return totals_by(
        legs,
        [S.ORIGIN, S.DESTINATION],
        S.PASSENGERS,
        "total_passengers",
        names={S.ORIGIN: "origin", S.DESTINATION: "destination"},
    )


def top_routes(legs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest directed routes; A to B and B to A are separate."""
    return top_k(route_totals(legs), "total_passengers", ["origin", "destination"], k)


TOP_ROUTES_SQL = f"""WITH {CLEAN_LEGS_CTE}
SELECT sg_icao_origem AS origin, sg_icao_destino AS destination,
       CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passengers
FROM clean GROUP BY 1, 2
ORDER BY total_passengers DESC, origin ASC NULLS LAST, destination ASC NULLS LAST
LIMIT 10"""


def labelled_top_routes(legs: DataFrame, k: int = 10) -> DataFrame:
    """Top routes with a display label ``origin → destination``."""
    return top_routes(legs, k).withColumn("route", route_label("origin", "destination"))


LABELLED_TOP_ROUTES_SQL = f"""SELECT *, origin || ' → ' || destination AS route
FROM ({TOP_ROUTES_SQL}) t
ORDER BY total_passengers DESC, origin ASC NULLS LAST, destination ASC NULLS LAST"""


def yearly_traffic(legs: DataFrame) -> DataFrame:
    """Passengers and legs per reference year, null and invalid years included."""
    totals = totals_by(legs, [S.YEAR], S.PASSENGERS, "total_passengers", "total_legs", {S.YEAR: "year"})
    return totals.orderBy(F.col("year").asc_nulls_first())


YEARLY_TRAFFIC_SQL = f"""WITH {CLEAN_LEGS_CTE}
SELECT nr_ano_referencia AS year, CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passengers,
       count(*) AS total_legs
FROM clean GROUP BY 1 ORDER BY year ASC NULLS FIRST"""


def yearly_traffic_known(legs: DataFrame) -> DataFrame:
    """Yearly traffic without the group of legs lacking a year, for charts."""
    return drop_null_keys(yearly_traffic(legs), ["year"])


YEARLY_TRAFFIC_KNOWN_SQL = f"""WITH {CLEAN_LEGS_CTE}
SELECT nr_ano_referencia AS year, CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passengers,
       count(*) AS total_legs
FROM clean WHERE nr_ano_referencia IS NOT NULL GROUP BY 1 ORDER BY year"""


def monthly_seasonality(legs: DataFrame) -> DataFrame:
    """Passengers per calendar month, summed (not averaged) over all years."""
    totals = totals_by(legs, [S.MONTH], S.PASSENGERS, "total_passengers", names={S.MONTH: "month"})
    return totals.orderBy(F.col("month").asc_nulls_first())


MONTHLY_SEASONALITY_SQL = f"""WITH {CLEAN_LEGS_CTE}
SELECT nr_mes_referencia AS month, CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passengers
FROM clean GROUP BY 1 ORDER BY month ASC NULLS FIRST"""


def labelled_months(legs: DataFrame) -> DataFrame:
    """Monthly seasonality with short month labels, without the null month."""
    known = drop_null_keys(monthly_seasonality(legs), ["month"])
    return known.withColumn("month_label", month_label("month"))


LABELLED_MONTHS_SQL = f"""WITH {CLEAN_LEGS_CTE}
SELECT nr_mes_referencia AS month, CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passengers,
       CASE WHEN nr_mes_referencia BETWEEN 1 AND 12
            THEN ['Jan','Fev','Mar','Abr','Mai','Jun','Jul','Ago','Set','Out','Nov','Dez'][nr_mes_referencia]
            ELSE CAST(nr_mes_referencia AS VARCHAR) END AS month_label
FROM clean WHERE nr_mes_referencia IS NOT NULL GROUP BY 1 ORDER BY month"""


def nature_distribution(legs: DataFrame) -> DataFrame:
    """Passengers and legs per stated nature, each spelling its own group."""
    totals = totals_by(legs, [S.NATURE], S.PASSENGERS, "total_passengers", "total_legs", {S.NATURE: "nature"})
    return totals.orderBy(*ranking_order("total_passengers", ["nature"]))


NATURE_DISTRIBUTION_SQL = f"""WITH {CLEAN_LEGS_CTE}
SELECT ds_natureza_etapa AS nature, CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passengers,
       count(*) AS total_legs
FROM clean GROUP BY 1 ORDER BY total_passengers DESC, nature ASC NULLS LAST"""


def nature_shares(legs: DataFrame) -> DataFrame:
    """Each stated nature's percentage of passengers and of legs.  The null
    group is dropped before the totals are taken."""
    groups = drop_null_keys(
        totals_by(legs, [S.NATURE], S.PASSENGERS, "total_passengers", "total_legs", {S.NATURE: "nature"}),
        ["nature"],
    )
    totals = groups.agg(F.sum("total_passengers").alias("_p"), F.sum("total_legs").alias("_l"))
    return (
        groups.crossJoin(F.broadcast(totals))
        .select(
            "nature",
            percent("total_passengers", "_p").alias("passenger_pct"),
            percent("total_legs", "_l").alias("leg_pct"),
        )
        .orderBy(F.col("passenger_pct").desc_nulls_last(), F.col("nature").asc())
    )


NATURE_SHARES_SQL = f"""WITH {CLEAN_LEGS_CTE},
g AS (SELECT ds_natureza_etapa AS nature, sum(nr_passag_pagos) AS p, count(*) AS l
      FROM clean WHERE ds_natureza_etapa IS NOT NULL GROUP BY 1),
t AS (SELECT sum(p) AS tp, sum(l) AS tl FROM g)
SELECT nature, {percent_sql('p', 'tp')} AS passenger_pct, {percent_sql('l', 'tl')} AS leg_pct
FROM g, t ORDER BY passenger_pct DESC NULLS LAST, nature"""


def airport_endpoint_rows(legs: DataFrame) -> DataFrame:
    """Each leg twice: ``(origin, passengers)`` and ``(destination, passengers)``."""
    return stack_endpoints(legs, [S.ORIGIN, S.DESTINATION], "airport", [S.PASSENGERS]).withColumnRenamed(
        S.PASSENGERS, "passengers"
    )


AIRPORT_ENDPOINT_ROWS_SQL = f"""WITH {CLEAN_LEGS_CTE}
SELECT sg_icao_origem AS airport, nr_passag_pagos AS passengers FROM clean
UNION ALL
SELECT sg_icao_destino AS airport, nr_passag_pagos AS passengers FROM clean"""


def airport_totals(legs: DataFrame) -> DataFrame:
    """Passengers per airport counting both ends of every leg, from one scan."""
    return totals_by(airport_endpoint_rows(legs), ["airport"], "passengers", "total_passengers")


def top_airports(legs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest airports; a same-airport leg counts twice."""
    return top_k(airport_totals(legs), "total_passengers", ["airport"], k)


TOP_AIRPORTS_SQL = f"""WITH {CLEAN_LEGS_CTE},
ends AS (SELECT sg_icao_origem AS airport, nr_passag_pagos AS passengers FROM clean
         UNION ALL
         SELECT sg_icao_destino, nr_passag_pagos FROM clean)
SELECT airport, CAST(sum(passengers) AS BIGINT) AS total_passengers
FROM ends GROUP BY 1 ORDER BY total_passengers DESC, airport ASC NULLS LAST LIMIT 10"""


def grand_total_passengers(legs: DataFrame) -> DataFrame:
    """One row: all paying passengers on the cleaned legs (0 when none)."""
    return grand_total(legs, S.PASSENGERS, "total_passengers")


GRAND_TOTAL_PASSENGERS_SQL = f"""WITH {CLEAN_LEGS_CTE}
SELECT CAST(coalesce(sum(nr_passag_pagos), 0) AS BIGINT) AS total_passengers FROM clean"""


def market_share(legs: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` carriers with their percentage of all passengers (every
    carrier and the null group in the denominator, so the rows need not add
    to 100).  The total is a one-row aggregate joined back, not collected."""
    totals = carrier_totals(legs)
    top = top_k(totals, "total_passengers", ["carrier"], k)
    # The denominator sums the same per-carrier aggregate, so both sides share
    # one scan and one shuffle.
    overall = grand_total(totals, "total_passengers", "_total")
    shared = with_share(top, "total_passengers", overall, "_total", "market_share_pct")
    return shared.orderBy(*ranking_order("total_passengers", ["carrier"]))


MARKET_SHARE_SQL = f"""WITH {CLEAN_LEGS_CTE},
c AS (SELECT sg_empresa_icao AS carrier, sum(nr_passag_pagos) AS p FROM clean GROUP BY 1),
t AS (SELECT sum(nr_passag_pagos) AS tp FROM clean)
SELECT carrier, CAST(p AS BIGINT) AS total_passengers, {percent_sql('p', 'tp')} AS market_share_pct
FROM c, t ORDER BY p DESC, carrier ASC NULLS LAST LIMIT 10"""


def top_carriers_with_others(legs: DataFrame, k: int = 7) -> DataFrame:
    """Top ``k`` carriers plus an ``Outras`` row for the rest, with shares."""
    return top_k_with_rest(carrier_totals(legs), "carrier", "total_passengers", k, OTHERS_LABEL, "share_pct")


TOP_CARRIERS_WITH_OTHERS_SQL = f"""WITH {CLEAN_LEGS_CTE},
c AS (SELECT sg_empresa_icao AS carrier, sum(nr_passag_pagos) AS p FROM clean GROUP BY 1),
top AS (SELECT * FROM c ORDER BY p DESC, carrier ASC NULLS LAST LIMIT 7),
t AS (SELECT coalesce(sum(nr_passag_pagos), 0) AS tp FROM clean),
rows AS (SELECT carrier, p, false AS is_other FROM top
         UNION ALL
         SELECT '{OTHERS_LABEL}', (SELECT tp FROM t) - coalesce((SELECT sum(p) FROM top), 0), true)
SELECT carrier, CAST(p AS BIGINT) AS total_passengers, {percent_sql('p', 'tp')} AS share_pct, is_other
FROM rows, t ORDER BY is_other, p DESC, carrier ASC NULLS LAST"""


def top_cargo_carriers(legs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` carriers with the most paid cargo (kg)."""
    totals = totals_by(legs, [S.CARRIER], S.CARGO, "total_cargo_kg", names={S.CARRIER: "carrier"})
    return top_k(totals, "total_cargo_kg", ["carrier"], k)


TOP_CARGO_CARRIERS_SQL = f"""WITH {CLEAN_LEGS_CTE}
SELECT sg_empresa_icao AS carrier, sum(kg_carga_paga) AS total_cargo_kg
FROM clean GROUP BY 1 ORDER BY total_cargo_kg DESC, carrier ASC NULLS LAST LIMIT 10"""


def year_month_series(legs: DataFrame, first_year: int = 2018, last_year: int = 2024) -> DataFrame:
    """Passengers per (year, month) for the pandemic comparison window.  Legs
    without a month are left out; gaps are not filled."""
    window = keep_range(legs, S.YEAR, first_year, last_year).where(F.col(S.MONTH).isNotNull())
    names = {S.YEAR: "year", S.MONTH: "month"}
    totals = totals_by(window, [S.YEAR, S.MONTH], S.PASSENGERS, "total_passengers", names=names)
    return totals.orderBy("year", "month")


YEAR_MONTH_SERIES_SQL = f"""WITH {CLEAN_LEGS_CTE}
SELECT nr_ano_referencia AS year, nr_mes_referencia AS month,
       CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passengers
FROM clean WHERE nr_ano_referencia BETWEEN 2018 AND 2024 AND nr_mes_referencia IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2"""


def year_range_filter(legs: DataFrame, first_year: int = 2018, last_year: int = 2024) -> DataFrame:
    """Cleaned legs of the reference years ``first_year`` to ``last_year``."""
    return keep_range(legs, S.YEAR, first_year, last_year)


YEAR_RANGE_FILTER_SQL = f"""WITH {CLEAN_LEGS_CTE}
SELECT * FROM clean WHERE nr_ano_referencia BETWEEN 2018 AND 2024"""


SUMMARY_COLUMNS = [
    "total_rows",
    "carriers",
    "origins",
    "destinations",
    "total_passengers",
    "total_cargo_kg",
    "first_year",
    "last_year",
]


def dataset_summary(legs: DataFrame) -> DataFrame:
    """One row: legs, exact distinct carriers, origins and destinations,
    passenger and cargo totals, first and last year."""
    return legs.agg(
        row_count(legs).alias("total_rows"),
        F.count_distinct(S.CARRIER).alias("carriers"),
        F.count_distinct(S.ORIGIN).alias("origins"),
        F.count_distinct(S.DESTINATION).alias("destinations"),
        F.sum(S.PASSENGERS).alias("total_passengers"),
        F.sum(S.CARGO).alias("total_cargo_kg"),
        F.min(S.YEAR).alias("first_year"),
        F.max(S.YEAR).alias("last_year"),
    )


DATASET_SUMMARY_SQL = f"""WITH {CLEAN_LEGS_CTE}
SELECT count(*) AS total_rows, count(DISTINCT sg_empresa_icao) AS carriers,
       count(DISTINCT sg_icao_origem) AS origins, count(DISTINCT sg_icao_destino) AS destinations,
       CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passengers, sum(kg_carga_paga) AS total_cargo_kg,
       min(nr_ano_referencia) AS first_year, max(nr_ano_referencia) AS last_year
FROM clean"""


def summary_metrics(legs: DataFrame) -> DataFrame:
    """The dataset summary as eight ``(metric, value)`` rows."""
    return to_metric_rows(dataset_summary(legs))


SUMMARY_METRICS_SQL = f"""WITH s AS ({DATASET_SUMMARY_SQL})
UNPIVOT (SELECT {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in SUMMARY_COLUMNS)} FROM s)
ON {', '.join(SUMMARY_COLUMNS)} INTO NAME metric VALUE value"""


# The groups of legs that the reports are made of, and all their keys.
GROUPINGS = [[S.CARRIER], [S.ORIGIN, S.DESTINATION], [S.YEAR, S.MONTH], [S.NATURE]]
_GROUPED = [key for keys in GROUPINGS for key in keys]


def leg_totals(legs: DataFrame) -> DataFrame:
    """Passengers, cargo and number of legs for every carrier, route, month and
    nature, from one pass over the legs.  Once stored, this small table carries
    both reports."""
    return legs.groupingSets(GROUPINGS, *_GROUPED).agg(
        F.sum(S.PASSENGERS).alias(S.PASSENGERS),
        F.sum(S.CARGO).alias(S.CARGO),
        F.count(F.lit(1)).alias(ROWS),
        F.grouping_id().alias("_grouping"),
    )


def _grouped_by(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of :func:`leg_totals` for one grouping, which the analyses take for legs.
    Without keys: all rows, of which only the carriers' count legs and measures."""
    own = set(keys or GROUPINGS[0])
    grouping = int("".join("0" if key in own else "1" for key in _GROUPED), 2)
    if keys:
        return totals.where(F.col("_grouping") == grouping)
    return totals.withColumns({c: F.when(F.col("_grouping") == grouping, F.col(c)) for c in (S.PASSENGERS, S.CARGO, ROWS)})


def report(legs: DataFrame) -> dict[str, DataFrame]:
    """The seven named traffic analyses of one cleaned table, as lazy
    DataFrames: carriers (all of them), top routes, yearly traffic, monthly
    seasonality, nature split, top airports and market share."""
    return _report(lambda *keys: legs)


def report_from_totals(totals: DataFrame) -> dict[str, DataFrame]:
    """The analyses of :func:`report` from stored :func:`leg_totals`."""
    return _report(lambda *keys: _grouped_by(totals, keys))


def _report(legs_by: Callable[..., DataFrame]) -> dict[str, DataFrame]:
    return {
        "passengers_by_airline": carrier_ranking(legs_by(S.CARRIER)),
        "top_routes": top_routes(legs_by(S.ORIGIN, S.DESTINATION)),
        "yearly_traffic": yearly_traffic(legs_by(S.YEAR, S.MONTH)),
        "monthly_seasonality": monthly_seasonality(legs_by(S.YEAR, S.MONTH)),
        "nature_distribution": nature_distribution(legs_by(S.NATURE)),
        "top_airports": top_airports(legs_by(S.ORIGIN, S.DESTINATION)),
        "market_share": market_share(legs_by(S.CARRIER)),
    }


def chart_report(legs: DataFrame) -> dict[str, DataFrame]:
    """The chart-ready results: ten carriers, labelled routes, known years,
    labelled months, nature shares, airports, top seven plus others, cargo,
    the pandemic-window series and the summary table."""
    return _chart_report(lambda *keys: legs)


def chart_report_from_totals(totals: DataFrame) -> dict[str, DataFrame]:
    """The results of :func:`chart_report` from stored :func:`leg_totals`."""
    return _chart_report(lambda *keys: _grouped_by(totals, keys))


def _chart_report(legs_by: Callable[..., DataFrame]) -> dict[str, DataFrame]:
    carriers, routes = legs_by(S.CARRIER), legs_by(S.ORIGIN, S.DESTINATION)
    months, natures = legs_by(S.YEAR, S.MONTH), legs_by(S.NATURE)
    return {
        "top_carriers": top_carriers(carriers),
        "labelled_top_routes": labelled_top_routes(routes),
        "yearly_traffic_known": yearly_traffic_known(months),
        "labelled_months": labelled_months(months),
        "nature_distribution": drop_null_keys(nature_distribution(natures), ["nature"]),
        "nature_shares": nature_shares(natures),
        "top_airports": top_airports(routes),
        "top_carriers_with_others": top_carriers_with_others(carriers),
        "top_cargo_carriers": top_cargo_carriers(carriers),
        "year_month_series": year_month_series(months),
        "summary_metrics": summary_metrics(legs_by()),
    }
