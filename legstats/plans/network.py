"""Route and airport analyses: rankings per year, undirected city pairs,
direction imbalance, airport sides, cargo flows, competition on routes, route
lifespans and carriers' network breadth.

All take the cleaned leg table.  Each starts with one grouping of the legs by
the finest key it needs (a partial + final aggregate), and does the rest of its
work on that much smaller aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legstats import schema as S
from legstats.functions import percent, valid_year
from legstats.operators.aggregate import rank_within, ranking_order, top_k, totals_by
from legstats.operators.running import with_running_totals
from legstats.plans.sql import CLEAN_LEGS_CTE, percent_sql


def _both_ends() -> F.Column:
    return F.col(S.ORIGIN).isNotNull() & F.col(S.DESTINATION).isNotNull()


def top_routes_by_year(legs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest directed routes of every reference year (null year
    included), ranked 1 to k."""
    totals = totals_by(
        legs,
        [S.YEAR, S.ORIGIN, S.DESTINATION],
        S.PASSENGERS,
        "total_passengers",
        names={S.YEAR: "year", S.ORIGIN: "origin", S.DESTINATION: "destination"},
    )
    ranked = rank_within(totals, ["year"], "total_passengers", ["origin", "destination"], "rank", k)
    return ranked.orderBy(F.col("year").asc_nulls_first(), "rank")


TOP_ROUTES_BY_YEAR_SQL = f"""WITH {CLEAN_LEGS_CTE},
t AS (SELECT nr_ano_referencia AS year, sg_icao_origem AS origin, sg_icao_destino AS destination,
             CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passengers
      FROM clean GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY total_passengers DESC,
             origin ASC NULLS LAST, destination ASC NULLS LAST) AS INTEGER) AS rank FROM t)
SELECT * FROM r WHERE rank <= 5 ORDER BY year ASC NULLS FIRST, rank"""


def city_pair_ranking(legs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest airport pairs regardless of direction (smaller code
    first, byte order); legs with a null end are left out."""
    pairs = legs.where(_both_ends()).groupBy(
        F.least(S.ORIGIN, S.DESTINATION).alias("airport_a"),
        F.greatest(S.ORIGIN, S.DESTINATION).alias("airport_b"),
    ).agg(F.sum(S.PASSENGERS).alias("total_passengers"), F.count(F.lit(1)).alias("total_legs"))
    return top_k(pairs, "total_passengers", ["airport_a", "airport_b"], k)


CITY_PAIR_RANKING_SQL = f"""WITH {CLEAN_LEGS_CTE}
SELECT least(sg_icao_origem, sg_icao_destino) AS airport_a,
       greatest(sg_icao_origem, sg_icao_destino) AS airport_b,
       CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passengers, count(*) AS total_legs
FROM clean WHERE sg_icao_origem IS NOT NULL AND sg_icao_destino IS NOT NULL
GROUP BY 1, 2 ORDER BY total_passengers DESC, airport_a, airport_b LIMIT 10"""


def route_direction_imbalance(legs: DataFrame) -> DataFrame:
    """Passengers and legs each way between every pair of distinct airports."""
    forward = F.col(S.ORIGIN) < F.col(S.DESTINATION)
    p = F.col(S.PASSENGERS)
    return (
        legs.where(_both_ends() & (F.col(S.ORIGIN) != F.col(S.DESTINATION)))
        .groupBy(
            F.least(S.ORIGIN, S.DESTINATION).alias("airport_a"),
            F.greatest(S.ORIGIN, S.DESTINATION).alias("airport_b"),
        )
        .agg(
            F.sum(F.when(forward, p).otherwise(F.lit(0))).alias("passengers_ab"),
            F.sum(F.when(~forward, p).otherwise(F.lit(0))).alias("passengers_ba"),
            F.count_if(forward).alias("legs_ab"),
            F.count_if(~forward).alias("legs_ba"),
        )
        .orderBy("airport_a", "airport_b")
    )


ROUTE_DIRECTION_IMBALANCE_SQL = f"""WITH {CLEAN_LEGS_CTE}
SELECT least(sg_icao_origem, sg_icao_destino) AS airport_a,
       greatest(sg_icao_origem, sg_icao_destino) AS airport_b,
       CAST(sum(CASE WHEN sg_icao_origem < sg_icao_destino THEN nr_passag_pagos ELSE 0 END) AS BIGINT) AS passengers_ab,
       CAST(sum(CASE WHEN sg_icao_origem > sg_icao_destino THEN nr_passag_pagos ELSE 0 END) AS BIGINT) AS passengers_ba,
       count(*) FILTER (WHERE sg_icao_origem < sg_icao_destino) AS legs_ab,
       count(*) FILTER (WHERE sg_icao_origem > sg_icao_destino) AS legs_ba
FROM clean
WHERE sg_icao_origem IS NOT NULL AND sg_icao_destino IS NOT NULL AND sg_icao_origem <> sg_icao_destino
GROUP BY 1, 2 ORDER BY 1, 2"""


def _endpoints(legs: DataFrame, *keep: str) -> DataFrame:
    """``(airport, departs, <keep>...)``: one row per end of every leg, in one
    scan; ``departs`` is true for the origin end."""
    ends = F.explode(
        F.array(
            F.struct(F.col(S.ORIGIN).alias("airport"), F.lit(True).alias("departs")),
            F.struct(F.col(S.DESTINATION).alias("airport"), F.lit(False).alias("departs")),
        )
    ).alias("_end")
    return legs.select(ends, *keep).select("_end.airport", "_end.departs", *keep)


def airport_traffic_by_year(legs: DataFrame) -> DataFrame:
    """Passengers and leg ends per (year, airport), both ends of each leg."""
    ends = _endpoints(legs, S.YEAR, S.PASSENGERS)
    return (
        ends.groupBy(F.col(S.YEAR).alias("year"), "airport")
        .agg(F.sum(S.PASSENGERS).alias("total_passengers"), F.count(F.lit(1)).alias("leg_ends"))
        .orderBy(F.col("year").asc_nulls_first(), F.col("total_passengers").desc(), F.col("airport").asc_nulls_last())
    )


AIRPORT_TRAFFIC_BY_YEAR_SQL = f"""WITH {CLEAN_LEGS_CTE},
ends AS (SELECT nr_ano_referencia AS year, sg_icao_origem AS airport, nr_passag_pagos AS p FROM clean
         UNION ALL
         SELECT nr_ano_referencia, sg_icao_destino, nr_passag_pagos FROM clean)
SELECT year, airport, CAST(sum(p) AS BIGINT) AS total_passengers, count(*) AS leg_ends
FROM ends GROUP BY 1, 2"""


def airport_departures_arrivals(legs: DataFrame) -> DataFrame:
    """Per airport (null included): passengers and legs departing and
    arriving, kept apart; a missing side is 0."""
    ends = _endpoints(legs, S.PASSENGERS)
    dep = F.col("departs")
    p = F.col(S.PASSENGERS)
    return (
        ends.groupBy("airport")
        .agg(
            F.sum(F.when(dep, p).otherwise(F.lit(0))).alias("departing_passengers"),
            F.count_if(dep).alias("departures"),
            F.sum(F.when(~dep, p).otherwise(F.lit(0))).alias("arriving_passengers"),
            F.count_if(~dep).alias("arrivals"),
        )
        .orderBy(F.col("airport").asc_nulls_last())
    )


AIRPORT_DEPARTURES_ARRIVALS_SQL = f"""WITH {CLEAN_LEGS_CTE},
ends AS (SELECT sg_icao_origem AS airport, true AS departs, nr_passag_pagos AS p FROM clean
         UNION ALL
         SELECT sg_icao_destino, false, nr_passag_pagos FROM clean)
SELECT airport,
       CAST(sum(CASE WHEN departs THEN p ELSE 0 END) AS BIGINT) AS departing_passengers,
       count(*) FILTER (WHERE departs) AS departures,
       CAST(sum(CASE WHEN NOT departs THEN p ELSE 0 END) AS BIGINT) AS arriving_passengers,
       count(*) FILTER (WHERE NOT departs) AS arrivals
FROM ends GROUP BY 1 ORDER BY airport ASC NULLS LAST"""


def top_cargo_routes(legs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` directed routes with the most paid cargo, with their legs."""
    totals = totals_by(
        legs,
        [S.ORIGIN, S.DESTINATION],
        S.CARGO,
        "total_cargo_kg",
        "total_legs",
        names={S.ORIGIN: "origin", S.DESTINATION: "destination"},
    )
    return top_k(totals, "total_cargo_kg", ["origin", "destination"], k)


TOP_CARGO_ROUTES_SQL = f"""WITH {CLEAN_LEGS_CTE}
SELECT sg_icao_origem AS origin, sg_icao_destino AS destination,
       sum(kg_carga_paga) AS total_cargo_kg, count(*) AS total_legs
FROM clean GROUP BY 1, 2
ORDER BY total_cargo_kg DESC, origin ASC NULLS LAST, destination ASC NULLS LAST LIMIT 10"""


def cargo_by_airport(legs: DataFrame) -> DataFrame:
    """Paid cargo loaded (departing) and unloaded (arriving) per airport."""
    ends = _endpoints(legs, S.CARGO)
    dep = F.col("departs")
    kg = F.col(S.CARGO)
    return (
        ends.groupBy("airport")
        .agg(
            F.sum(F.when(dep, kg).otherwise(F.lit(0.0))).alias("cargo_out_kg"),
            F.sum(F.when(~dep, kg).otherwise(F.lit(0.0))).alias("cargo_in_kg"),
        )
        .orderBy(F.col("airport").asc_nulls_last())
    )


CARGO_BY_AIRPORT_SQL = f"""WITH {CLEAN_LEGS_CTE},
ends AS (SELECT sg_icao_origem AS airport, true AS departs, kg_carga_paga AS kg FROM clean
         UNION ALL
         SELECT sg_icao_destino, false, kg_carga_paga FROM clean)
SELECT airport, sum(CASE WHEN departs THEN kg ELSE 0.0 END) AS cargo_out_kg,
       sum(CASE WHEN NOT departs THEN kg ELSE 0.0 END) AS cargo_in_kg
FROM ends GROUP BY 1 ORDER BY airport ASC NULLS LAST"""


def carrier_network_breadth(legs: DataFrame) -> DataFrame:
    """Per (year, carrier): distinct directed routes with both ends known,
    distinct airports at either end, and legs.

    The legs are first reduced to one row per (year, carrier, route); that
    aggregate is exploded into its two ends and grouped once more, so the
    distinct counts run on the aggregate, in the same pass.
    """
    routes = legs.groupBy(S.YEAR, S.CARRIER, S.ORIGIN, S.DESTINATION).agg(F.count(F.lit(1)).alias("_n"))
    ends = routes.select(
        S.YEAR,
        S.CARRIER,
        "_n",
        _both_ends().alias("_known"),
        F.posexplode(F.array(S.ORIGIN, S.DESTINATION)).alias("_end", "airport"),
    )
    first_end = F.col("_end") == 0
    return ends.groupBy(F.col(S.YEAR).alias("year"), F.col(S.CARRIER).alias("carrier")).agg(
        F.count_if(first_end & F.col("_known")).alias("routes"),
        F.count_distinct("airport").alias("airports"),
        F.sum(F.when(first_end, F.col("_n")).otherwise(F.lit(0))).alias("legs"),
    )


CARRIER_NETWORK_BREADTH_SQL = f"""WITH {CLEAN_LEGS_CTE},
ends AS (SELECT nr_ano_referencia AS y, sg_empresa_icao AS c, sg_icao_origem AS a FROM clean
         UNION ALL SELECT nr_ano_referencia, sg_empresa_icao, sg_icao_destino FROM clean),
ap AS (SELECT y, c, count(DISTINCT a) AS airports FROM ends GROUP BY ALL),
per AS (SELECT nr_ano_referencia AS y, sg_empresa_icao AS c,
               count(DISTINCT CASE WHEN sg_icao_origem IS NOT NULL AND sg_icao_destino IS NOT NULL
                              THEN sg_icao_origem || chr(0) || sg_icao_destino END) AS routes,
               count(*) AS legs
        FROM clean GROUP BY ALL)
SELECT per.y AS year, per.c AS carrier, routes, coalesce(airports, 0) AS airports, legs
FROM per LEFT JOIN ap ON per.y IS NOT DISTINCT FROM ap.y AND per.c IS NOT DISTINCT FROM ap.c"""


def route_competition(legs: DataFrame) -> DataFrame:
    """Per directed route with both ends known: passengers, distinct carriers,
    the leading carrier (most passengers, ties to the smaller code) and its
    share of the route's passengers."""
    per_carrier = legs.where(_both_ends()).groupBy(S.ORIGIN, S.DESTINATION, S.CARRIER).agg(
        F.sum(S.PASSENGERS).alias("_p")
    )
    c = F.col(S.CARRIER)
    # Smallest (-passengers, carrier) over known carriers: the leader.
    lead_key = F.when(c.isNotNull(), F.struct((-F.col("_p")).alias("neg"), c.alias("carrier")))
    per_route = per_carrier.groupBy(S.ORIGIN, S.DESTINATION).agg(
        F.sum("_p").alias("total_passengers"),
        F.count(c).alias("carriers"),
        F.min(lead_key).alias("_lead"),
    )
    return per_route.select(
        F.col(S.ORIGIN).alias("origin"),
        F.col(S.DESTINATION).alias("destination"),
        "total_passengers",
        "carriers",
        F.col("_lead.carrier").alias("leader"),
        F.when(F.col("_lead").isNotNull(), percent(-F.col("_lead.neg"), F.col("total_passengers"))).alias(
            "leader_share_pct"
        ),
    ).orderBy(*ranking_order("total_passengers", ["origin", "destination"]))


ROUTE_COMPETITION_SQL = f"""WITH {CLEAN_LEGS_CTE},
rc AS (SELECT sg_icao_origem AS o, sg_icao_destino AS d, sg_empresa_icao AS c, sum(nr_passag_pagos) AS p
       FROM clean WHERE sg_icao_origem IS NOT NULL AND sg_icao_destino IS NOT NULL GROUP BY ALL),
lead AS (SELECT o, d, c, p, row_number() OVER (PARTITION BY o, d ORDER BY p DESC, c ASC) AS rn
         FROM rc WHERE c IS NOT NULL),
r AS (SELECT o, d, sum(p) AS tp, count(c) AS carriers FROM rc GROUP BY ALL)
SELECT r.o AS origin, r.d AS destination, CAST(tp AS BIGINT) AS total_passengers, carriers,
       lead.c AS leader,
       CASE WHEN lead.c IS NOT NULL THEN {percent_sql('lead.p', 'tp')} END AS leader_share_pct
FROM r LEFT JOIN lead ON lead.o = r.o AND lead.d = r.d AND lead.rn = 1"""


def route_years(legs: DataFrame) -> DataFrame:
    """One row per (route, valid year) flown, with that year's passengers;
    legs with a null end or an invalid year are left out."""
    return (
        legs.where(_both_ends() & valid_year(S.YEAR))
        .groupBy(S.ORIGIN, S.DESTINATION, S.YEAR)
        .agg(F.sum(S.PASSENGERS).alias("_p"))
    )


def route_lifespan(legs: DataFrame) -> DataFrame:
    """First and last year each directed route was flown, in how many years,
    and its passengers."""
    return (
        route_years(legs)
        .groupBy(F.col(S.ORIGIN).alias("origin"), F.col(S.DESTINATION).alias("destination"))
        .agg(
            F.min(S.YEAR).alias("first_year"),
            F.max(S.YEAR).alias("last_year"),
            F.count(F.lit(1)).alias("active_years"),
            F.sum("_p").alias("total_passengers"),
        )
        .orderBy("origin", "destination")
    )


ROUTE_LIFESPAN_SQL = f"""WITH {CLEAN_LEGS_CTE}
SELECT sg_icao_origem AS origin, sg_icao_destino AS destination,
       min(nr_ano_referencia) AS first_year, max(nr_ano_referencia) AS last_year,
       count(DISTINCT nr_ano_referencia) AS active_years, CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passengers
FROM clean
WHERE sg_icao_origem IS NOT NULL AND sg_icao_destino IS NOT NULL AND nr_ano_referencia BETWEEN 2000 AND 2025
GROUP BY 1, 2 ORDER BY 1, 2"""


def routes_opened_closed_by_year(legs: DataFrame) -> DataFrame:
    """Per valid year: routes flown, routes flown for the first time and
    routes flown for the last time.  A route's first and last year come from
    a window over its own years (at most one row per valid year)."""
    route = Window.partitionBy(S.ORIGIN, S.DESTINATION)
    y = F.col(S.YEAR)
    spans = route_years(legs).select(y, F.min(y).over(route).alias("_first"), F.max(y).over(route).alias("_last"))
    return (
        spans.groupBy(y.alias("year"))
        .agg(
            F.count(F.lit(1)).alias("active_routes"),
            F.count_if(y == F.col("_first")).alias("opened_routes"),
            F.count_if(y == F.col("_last")).alias("closed_routes"),
        )
        .orderBy("year")
    )


ROUTES_OPENED_CLOSED_BY_YEAR_SQL = f"""WITH {CLEAN_LEGS_CTE},
ry AS (SELECT DISTINCT sg_icao_origem AS o, sg_icao_destino AS d, nr_ano_referencia AS y FROM clean
       WHERE sg_icao_origem IS NOT NULL AND sg_icao_destino IS NOT NULL AND nr_ano_referencia BETWEEN 2000 AND 2025),
span AS (SELECT o, d, min(y) AS f, max(y) AS l FROM ry GROUP BY ALL)
SELECT y AS year, count(*) AS active_routes, count(*) FILTER (WHERE y = f) AS opened_routes,
       count(*) FILTER (WHERE y = l) AS closed_routes
FROM ry JOIN span USING (o, d) GROUP BY 1 ORDER BY 1"""


def top_routes_per_carrier(legs: DataFrame, k: int = 3) -> DataFrame:
    """Each carrier's ``k`` busiest directed routes with both ends known; the
    null carrier is a group of its own."""
    totals = totals_by(
        legs.where(_both_ends()),
        [S.CARRIER, S.ORIGIN, S.DESTINATION],
        S.PASSENGERS,
        "total_passengers",
        names={S.CARRIER: "carrier", S.ORIGIN: "origin", S.DESTINATION: "destination"},
    )
    ranked = rank_within(totals, ["carrier"], "total_passengers", ["origin", "destination"], "rank", k)
    return ranked.orderBy(F.col("carrier").asc_nulls_last(), "rank")


TOP_ROUTES_PER_CARRIER_SQL = f"""WITH {CLEAN_LEGS_CTE},
t AS (SELECT sg_empresa_icao AS carrier, sg_icao_origem AS origin, sg_icao_destino AS destination,
             CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passengers
      FROM clean WHERE sg_icao_origem IS NOT NULL AND sg_icao_destino IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY carrier ORDER BY total_passengers DESC,
             origin, destination) AS INTEGER) AS rank FROM t)
SELECT * FROM r WHERE rank <= 3 ORDER BY carrier ASC NULLS LAST, rank"""


def city_pair_seasonality(legs: DataFrame) -> DataFrame:
    """Month profile of every undirected airport pair (both ends known, codes
    as written): passengers per valid calendar month summed over all years,
    and each month's share of the pair's total, to tell holiday routes from
    business routes.  The share is a window over the pair's own months."""
    known = legs.where(_both_ends() & F.col(S.MONTH).between(1, 12))
    months = known.groupBy(
        F.least(S.ORIGIN, S.DESTINATION).alias("airport_a"),
        F.greatest(S.ORIGIN, S.DESTINATION).alias("airport_b"),
        F.col(S.MONTH).alias("month"),
    ).agg(F.sum(S.PASSENGERS).alias("total_passengers"))
    pair_total = F.sum("total_passengers").over(Window.partitionBy("airport_a", "airport_b"))
    return months.withColumn("month_share_pct", percent(F.col("total_passengers"), pair_total)).orderBy(
        "airport_a", "airport_b", "month"
    )


CITY_PAIR_SEASONALITY_SQL = f"""WITH {CLEAN_LEGS_CTE},
m AS (SELECT least(sg_icao_origem, sg_icao_destino) AS airport_a,
             greatest(sg_icao_origem, sg_icao_destino) AS airport_b,
             nr_mes_referencia AS month, sum(nr_passag_pagos) AS p
      FROM clean WHERE sg_icao_origem IS NOT NULL AND sg_icao_destino IS NOT NULL
        AND nr_mes_referencia BETWEEN 1 AND 12 GROUP BY 1, 2, 3),
t AS (SELECT *, sum(p) OVER (PARTITION BY airport_a, airport_b) AS pair_p FROM m)
SELECT airport_a, airport_b, month, CAST(p AS BIGINT) AS total_passengers,
       {percent_sql('p', 'pair_p')} AS month_share_pct
FROM t ORDER BY 1, 2, 3"""


def airport_connectivity_by_year(legs: DataFrame) -> DataFrame:
    """Per year and departure airport, the different nonstop destinations and the
    passengers flown to them.  Legs that return to their origin, or lack an
    airport, don't count."""
    routes = (
        legs.where(F.col(S.ORIGIN) != F.col(S.DESTINATION))
        .groupBy(F.col(S.YEAR).alias("year"), F.col(S.ORIGIN).alias("airport"), S.DESTINATION)
        .agg(F.sum(S.PASSENGERS).alias("passengers"))
    )
    return routes.groupBy("year", "airport").agg(
        F.count(F.lit(1)).alias("destinations"), F.sum("passengers").alias("total_passengers")
    )


AIRPORT_CONNECTIVITY_BY_YEAR_SQL = f"""WITH {CLEAN_LEGS_CTE}
SELECT nr_ano_referencia AS year, sg_icao_origem AS airport, count(DISTINCT sg_icao_destino) AS destinations,
       CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passengers
FROM clean WHERE sg_icao_origem <> sg_icao_destino GROUP BY 1, 2"""


def route_cumulative_share(legs: DataFrame, path: str) -> DataFrame:
    """All directed routes from busiest to quietest with the running sum and share of the
    passengers they carry; the ranking is stored at ``path``.  The share is unrounded, and
    null without passengers."""
    routes = legs.groupBy(F.col(S.ORIGIN).alias("origin"), F.col(S.DESTINATION).alias("destination")).agg(
        F.sum(S.PASSENGERS).alias("total_passengers")
    )
    ranked = with_running_totals(routes, ranking_order("total_passengers", ["origin", "destination"]), "total_passengers", path)
    share = F.when(F.col("whole") != 0, 100 * F.col("cumulative") / F.col("whole"))
    return ranked.select(
        "position",
        "origin",
        "destination",
        "total_passengers",
        F.col("cumulative").alias("cumulative_passengers"),
        share.alias("cumulative_share_pct"),
    )


ROUTE_CUMULATIVE_SHARE_SQL = f"""WITH {CLEAN_LEGS_CTE},
routes AS (
    SELECT sg_icao_origem AS origin, sg_icao_destino AS destination, CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passengers
    FROM clean GROUP BY 1, 2)
SELECT row_number() OVER w AS position, origin, destination, total_passengers,
       CAST(sum(total_passengers) OVER (w ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative_passengers,
       100.0::DOUBLE * sum(total_passengers) OVER (w ROWS UNBOUNDED PRECEDING) / nullif(sum(total_passengers) OVER (), 0) AS cumulative_share_pct
FROM routes WINDOW w AS (ORDER BY total_passengers DESC, origin ASC NULLS LAST, destination ASC NULLS LAST)"""
