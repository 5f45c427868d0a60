"""Time analyses: rankings and shares per year, market concentration, growth,
pandemic recovery, seasonality, running totals, reporting gaps and anomalies.

All take the cleaned leg table.  Windows here always run over an aggregate
(at most one row per carrier, year and month), never over raw legs, so a
window partition is bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legstats import schema as S
from legstats.functions import percent, valid_month, valid_year
from legstats.operators.aggregate import rank_within, ranking_order, totals_by
from legstats.plans.sql import CLEAN_LEGS_CTE, percent_sql

def _valid_period() -> F.Column:
    return valid_year(S.YEAR) & valid_month(S.MONTH)


def _carrier_years(legs: DataFrame) -> DataFrame:
    return totals_by(
        legs, [S.YEAR, S.CARRIER], S.PASSENGERS, "total_passengers", names={S.YEAR: "year", S.CARRIER: "carrier"}
    )


def carrier_ranking_by_year(legs: DataFrame) -> DataFrame:
    """Carriers ranked 1, 2, 3... by passengers within each reference year."""
    ranked = rank_within(_carrier_years(legs), ["year"], "total_passengers", ["carrier"], "rank_in_year")
    return ranked.orderBy(F.col("year").asc_nulls_first(), "rank_in_year")


CARRIER_RANKING_BY_YEAR_SQL = f"""WITH {CLEAN_LEGS_CTE},
t AS (SELECT nr_ano_referencia AS year, sg_empresa_icao AS carrier,
             CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passengers FROM clean GROUP BY 1, 2)
SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY total_passengers DESC, carrier ASC NULLS LAST)
               AS INTEGER) AS rank_in_year
FROM t ORDER BY year ASC NULLS FIRST, rank_in_year"""


def market_share_by_year(legs: DataFrame) -> DataFrame:
    """Each carrier's percentage of its year's passengers (null year a year of
    its own)."""
    cy = _carrier_years(legs)
    year_total = F.sum("total_passengers").over(Window.partitionBy("year"))
    return (
        cy.withColumn("market_share_pct", percent(F.col("total_passengers"), year_total))
        .orderBy(F.col("year").asc_nulls_first(), *ranking_order("total_passengers", ["carrier"]))
    )


MARKET_SHARE_BY_YEAR_SQL = f"""WITH {CLEAN_LEGS_CTE},
t AS (SELECT nr_ano_referencia AS year, sg_empresa_icao AS carrier, sum(nr_passag_pagos) AS p
      FROM clean GROUP BY 1, 2),
y AS (SELECT *, sum(p) OVER (PARTITION BY year) AS yp FROM t)
SELECT year, carrier, CAST(p AS BIGINT) AS total_passengers, {percent_sql('p', 'yp')} AS market_share_pct FROM y"""


def carrier_concentration_by_year(legs: DataFrame) -> DataFrame:
    """Per year: carrier groups and the Herfindahl-Hirschman index of their
    passenger shares (10000 means one carrier).

    The index is ``10000 * sum(p^2) / (sum p)^2``, the squares summed exactly
    in 38-digit decimals and divided once, so it does not depend on how the
    rows are partitioned.
    """
    cy = _carrier_years(legs)
    p = F.col("total_passengers").cast("decimal(38,0)")
    agg = cy.groupBy("year").agg(
        F.count(F.lit(1)).alias("carriers"),
        F.sum(p * p).alias("_sq"),
        F.sum(p).alias("_total"),
    )
    hhi = (F.col("_sq") * F.lit(10000)).cast("double") / (F.col("_total") * F.col("_total")).cast("double")
    return agg.select(
        "year", "carriers", F.when(F.col("_total") != 0, hhi).alias("hhi")
    ).orderBy(F.col("year").asc_nulls_first())


CARRIER_CONCENTRATION_BY_YEAR_SQL = f"""WITH {CLEAN_LEGS_CTE},
t AS (SELECT nr_ano_referencia AS year, sg_empresa_icao AS carrier, CAST(sum(nr_passag_pagos) AS HUGEINT) AS p
      FROM clean GROUP BY 1, 2)
SELECT year, count(*) AS carriers,
       CASE WHEN sum(p) <> 0 THEN CAST(sum(p * p) * 10000 AS DOUBLE) / CAST(sum(p) * sum(p) AS DOUBLE) END AS hhi
FROM t GROUP BY 1 ORDER BY year ASC NULLS FIRST"""


def _valid_year_totals(legs: DataFrame) -> DataFrame:
    return totals_by(legs.where(valid_year(S.YEAR)), [S.YEAR], S.PASSENGERS, "total_passengers", names={S.YEAR: "year"})


def yearly_growth(legs: DataFrame) -> DataFrame:
    """Year-over-year change in passengers over the valid years.  The previous
    total is that of the calendar year before (null when it had no legs)."""
    totals = _valid_year_totals(legs)
    # The window runs over at most one row per valid year.
    by_year = Window.partitionBy(F.lit(0)).orderBy("year")
    prev = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("total_passengers").over(by_year))
    with_prev = totals.withColumn("prev_passengers", prev)
    change = F.col("total_passengers") - F.col("prev_passengers")
    return with_prev.select(
        "year", "total_passengers", "prev_passengers", percent(change, F.col("prev_passengers")).alias("growth_pct")
    ).orderBy("year")


YEARLY_GROWTH_SQL = f"""WITH {CLEAN_LEGS_CTE},
t AS (SELECT nr_ano_referencia AS year, sum(nr_passag_pagos) AS p FROM clean
      WHERE nr_ano_referencia BETWEEN 2000 AND 2025 GROUP BY 1)
SELECT t.year, CAST(t.p AS BIGINT) AS total_passengers, CAST(pr.p AS BIGINT) AS prev_passengers,
       {percent_sql('t.p - pr.p', 'pr.p')} AS growth_pct
FROM t LEFT JOIN t AS pr ON pr.year = t.year - 1 ORDER BY 1"""


def _valid_months(legs: DataFrame) -> DataFrame:
    return totals_by(
        legs.where(_valid_period()),
        [S.YEAR, S.MONTH],
        S.PASSENGERS,
        "total_passengers",
        names={S.YEAR: "year", S.MONTH: "month"},
    )


def covid_recovery_index(legs: DataFrame, base_year: int = 2019, from_year: int = 2020) -> DataFrame:
    """Monthly passengers from ``from_year`` on as a percentage of the same
    month of ``base_year``."""
    months = _valid_months(legs)
    # The base of each month is found within that month's rows (one per year).
    same_month = Window.partitionBy("month")
    base = F.max(F.when(F.col("year") == base_year, F.col("total_passengers"))).over(same_month)
    return (
        months.withColumn("base_passengers", base)
        .where(F.col("year") >= from_year)
        .select(
            "year",
            "month",
            "total_passengers",
            "base_passengers",
            percent(F.col("total_passengers"), F.col("base_passengers")).alias("recovery_pct"),
        )
        .orderBy("year", "month")
    )


COVID_RECOVERY_INDEX_SQL = f"""WITH {CLEAN_LEGS_CTE},
m AS (SELECT nr_ano_referencia AS year, nr_mes_referencia AS month, sum(nr_passag_pagos) AS p FROM clean
      WHERE nr_ano_referencia BETWEEN 2000 AND 2025 AND nr_mes_referencia BETWEEN 1 AND 12 GROUP BY 1, 2)
SELECT m.year, m.month, CAST(m.p AS BIGINT) AS total_passengers, CAST(b.p AS BIGINT) AS base_passengers,
       {percent_sql('m.p', 'b.p')} AS recovery_pct
FROM m LEFT JOIN m AS b ON b.year = 2019 AND b.month = m.month
WHERE m.year >= 2020 ORDER BY 1, 2"""


def seasonality_share_by_year(legs: DataFrame) -> DataFrame:
    """Each valid month's share of its year's passengers."""
    months = _valid_months(legs)
    year_total = F.sum("total_passengers").over(Window.partitionBy("year"))
    return months.withColumn("month_share_pct", percent(F.col("total_passengers"), year_total)).orderBy(
        "year", "month"
    )


SEASONALITY_SHARE_BY_YEAR_SQL = f"""WITH {CLEAN_LEGS_CTE},
m AS (SELECT nr_ano_referencia AS year, nr_mes_referencia AS month, sum(nr_passag_pagos) AS p FROM clean
      WHERE nr_ano_referencia BETWEEN 2000 AND 2025 AND nr_mes_referencia BETWEEN 1 AND 12 GROUP BY 1, 2),
y AS (SELECT *, sum(p) OVER (PARTITION BY year) AS yp FROM m)
SELECT year, month, CAST(p AS BIGINT) AS total_passengers, {percent_sql('p', 'yp')} AS month_share_pct
FROM y ORDER BY 1, 2"""


def busiest_month_per_year(legs: DataFrame) -> DataFrame:
    """The valid month with the most passengers in each valid year (ties go
    to the earlier month)."""
    ranked = rank_within(_valid_months(legs), ["year"], "total_passengers", ["month"], "_rank", 1)
    return ranked.select("year", "month", "total_passengers").orderBy("year")


BUSIEST_MONTH_PER_YEAR_SQL = f"""WITH {CLEAN_LEGS_CTE},
m AS (SELECT nr_ano_referencia AS year, nr_mes_referencia AS month, sum(nr_passag_pagos) AS p FROM clean
      WHERE nr_ano_referencia BETWEEN 2000 AND 2025 AND nr_mes_referencia BETWEEN 1 AND 12 GROUP BY 1, 2)
SELECT year, month, CAST(p AS BIGINT) AS total_passengers FROM m
QUALIFY row_number() OVER (PARTITION BY year ORDER BY p DESC, month) = 1 ORDER BY 1"""


def cumulative_passengers_by_carrier(legs: DataFrame) -> DataFrame:
    """Each carrier's yearly passengers (valid years) and its running total
    since its first year; the null carrier is a group of its own."""
    cy = _carrier_years(legs.where(valid_year(S.YEAR)))
    running = Window.partitionBy("carrier").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return cy.select(
        "carrier", "year", "total_passengers", F.sum("total_passengers").over(running).alias("cumulative_passengers")
    ).orderBy(F.col("carrier").asc_nulls_last(), "year")


CUMULATIVE_PASSENGERS_BY_CARRIER_SQL = f"""WITH {CLEAN_LEGS_CTE},
t AS (SELECT sg_empresa_icao AS carrier, nr_ano_referencia AS year, sum(nr_passag_pagos) AS p FROM clean
      WHERE nr_ano_referencia BETWEEN 2000 AND 2025 GROUP BY 1, 2)
SELECT carrier, year, CAST(p AS BIGINT) AS total_passengers,
       CAST(sum(p) OVER (PARTITION BY carrier ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS BIGINT) AS cumulative_passengers
FROM t ORDER BY carrier ASC NULLS LAST, year"""


def nature_by_year(legs: DataFrame) -> DataFrame:
    """Passengers and legs per (year, stated nature), every spelling apart."""
    return totals_by(
        legs,
        [S.YEAR, S.NATURE],
        S.PASSENGERS,
        "total_passengers",
        "total_legs",
        {S.YEAR: "year", S.NATURE: "nature"},
    ).orderBy(F.col("year").asc_nulls_first(), *ranking_order("total_passengers", ["nature"]))


NATURE_BY_YEAR_SQL = f"""WITH {CLEAN_LEGS_CTE}
SELECT nr_ano_referencia AS year, ds_natureza_etapa AS nature,
       CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passengers, count(*) AS total_legs
FROM clean GROUP BY 1, 2"""


def carrier_nature_mix(legs: DataFrame) -> DataFrame:
    """Per carrier: passengers on legs stated exactly as domestic, exactly as
    international, and on every other leg (null and variant spellings)."""
    n = F.col(S.NATURE)
    p = F.col(S.PASSENGERS)
    dom = F.coalesce(n == S.DOMESTIC, F.lit(False))
    intl = F.coalesce(n == S.INTERNATIONAL, F.lit(False))
    return (
        legs.groupBy(F.col(S.CARRIER).alias("carrier"))
        .agg(
            F.sum(F.when(dom, p).otherwise(F.lit(0))).alias("domestic_passengers"),
            F.sum(F.when(intl, p).otherwise(F.lit(0))).alias("international_passengers"),
            F.sum(F.when(dom | intl, F.lit(0)).otherwise(p)).alias("other_passengers"),
        )
        .orderBy(F.col("carrier").asc_nulls_last())
    )


CARRIER_NATURE_MIX_SQL = f"""WITH {CLEAN_LEGS_CTE}
SELECT sg_empresa_icao AS carrier,
       CAST(sum(CASE WHEN ds_natureza_etapa = '{S.DOMESTIC}' THEN nr_passag_pagos ELSE 0 END) AS BIGINT)
           AS domestic_passengers,
       CAST(sum(CASE WHEN ds_natureza_etapa = '{S.INTERNATIONAL}' THEN nr_passag_pagos ELSE 0 END) AS BIGINT)
           AS international_passengers,
       CAST(sum(CASE WHEN ds_natureza_etapa IN ('{S.DOMESTIC}', '{S.INTERNATIONAL}') THEN 0
                     ELSE nr_passag_pagos END) AS BIGINT) AS other_passengers
FROM clean GROUP BY 1 ORDER BY carrier ASC NULLS LAST"""


def carrier_month_gaps(legs: DataFrame) -> DataFrame:
    """Calendar months inside each known carrier's active period (first to
    last valid month with a leg) in which it reported no leg.

    Each active month is paired with the carrier's next active month (a
    window over at most one row per calendar month); the months strictly
    between them are the gaps.  One pass, no calendar to anti-join.
    """
    idx = F.col(S.YEAR) * 12 + F.col(S.MONTH) - 1
    active = (
        legs.where(_valid_period() & F.col(S.CARRIER).isNotNull())
        .select(F.col(S.CARRIER).alias("carrier"), idx.alias("_m"))
        .distinct()
    )
    following = F.lead("_m").over(Window.partitionBy("carrier").orderBy("_m"))
    pairs = active.withColumn("_next", following).where(F.col("_next") - F.col("_m") > 1)
    gaps = pairs.select("carrier", F.explode(F.sequence(F.col("_m") + 1, F.col("_next") - 1)).alias("_m"))
    return gaps.select(
        "carrier",
        F.floor(F.col("_m") / 12).cast("int").alias("year"),
        (F.col("_m") % 12 + 1).cast("int").alias("month"),
    ).orderBy("carrier", "year", "month")


CARRIER_MONTH_GAPS_SQL = f"""WITH {CLEAN_LEGS_CTE},
a AS (SELECT DISTINCT sg_empresa_icao AS carrier, nr_ano_referencia * 12 + nr_mes_referencia - 1 AS m FROM clean
      WHERE nr_ano_referencia BETWEEN 2000 AND 2025 AND nr_mes_referencia BETWEEN 1 AND 12
        AND sg_empresa_icao IS NOT NULL),
s AS (SELECT carrier, min(m) AS f, max(m) AS l FROM a GROUP BY 1),
cal AS (SELECT carrier, unnest(range(f, l + 1)) AS m FROM s)
SELECT carrier, CAST(m // 12 AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS month
FROM cal ANTI JOIN a USING (carrier, m) ORDER BY 1, 2, 3"""


def traffic_anomaly_flags(legs: DataFrame, min_months: int = 12, threshold: float = 3.0) -> DataFrame:
    """Carrier months whose passengers deviate from the carrier's usual
    monthly level: z-scores against the mean and population standard
    deviation of its months, for carriers with at least ``min_months``
    months; ``is_anomaly`` when ``|z| > threshold``."""
    months = totals_by(
        legs.where(_valid_period() & F.col(S.CARRIER).isNotNull()),
        [S.CARRIER, S.YEAR, S.MONTH],
        S.PASSENGERS,
        "total_passengers",
        names={S.CARRIER: "carrier", S.YEAR: "year", S.MONTH: "month"},
    )
    w = Window.partitionBy("carrier")
    p = F.col("total_passengers").cast("double")
    stats = months.select(
        "*",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg(p).over(w).alias("_mean"),
        F.stddev_pop(p).over(w).alias("_sd"),
    ).where(F.col("_n") >= min_months)
    z = F.when(F.col("_sd") != 0, (p - F.col("_mean")) / F.col("_sd"))
    return (
        stats.withColumn("z_score", z)
        .select(
            "carrier",
            "year",
            "month",
            "total_passengers",
            "z_score",
            F.coalesce(F.abs(F.col("z_score")) > threshold, F.lit(False)).alias("is_anomaly"),
        )
        .orderBy("carrier", "year", "month")
    )


TRAFFIC_ANOMALY_FLAGS_SQL = f"""WITH {CLEAN_LEGS_CTE},
m AS (SELECT sg_empresa_icao AS carrier, nr_ano_referencia AS year, nr_mes_referencia AS month,
             sum(nr_passag_pagos) AS p FROM clean
      WHERE nr_ano_referencia BETWEEN 2000 AND 2025 AND nr_mes_referencia BETWEEN 1 AND 12
        AND sg_empresa_icao IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT *, count(*) OVER (PARTITION BY carrier) AS n, avg(CAST(p AS DOUBLE)) OVER (PARTITION BY carrier) AS mu,
             stddev_pop(CAST(p AS DOUBLE)) OVER (PARTITION BY carrier) AS sd FROM m)
SELECT carrier, year, month, CAST(p AS BIGINT) AS total_passengers,
       CASE WHEN sd <> 0 THEN (p - mu) / sd END AS z_score,
       coalesce(abs(CASE WHEN sd <> 0 THEN (p - mu) / sd END) > 3, false) AS is_anomaly
FROM s WHERE n >= 12 ORDER BY 1, 2, 3"""



def cargo_share_by_year(legs: DataFrame) -> DataFrame:
    """Each carrier's paid cargo per year and its percentage of the year's; null
    years and carriers are groups of their own."""
    cargo = legs.groupBy(F.col(S.YEAR).alias("year"), F.col(S.CARRIER).alias("carrier")).agg(
        F.sum(S.CARGO).alias("total_cargo_kg")
    )
    of_year = F.sum("total_cargo_kg").over(Window.partitionBy("year"))
    share = F.when(of_year != 0, F.round(100 * F.col("total_cargo_kg") / of_year, 2))
    return cargo.withColumn("cargo_share_pct", share)


CARGO_SHARE_BY_YEAR_SQL = f"""WITH {CLEAN_LEGS_CTE},
t AS (SELECT nr_ano_referencia AS year, sg_empresa_icao AS carrier, sum(kg_carga_paga) AS total_cargo_kg
      FROM clean GROUP BY 1, 2),
y AS (SELECT year, sum(total_cargo_kg) AS cargo FROM t GROUP BY 1)
SELECT t.*, CASE WHEN cargo <> 0 THEN round(100 * total_cargo_kg / cargo, 2) END AS cargo_share_pct
FROM t JOIN y ON t.year IS NOT DISTINCT FROM y.year"""
