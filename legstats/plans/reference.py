"""Analyses that join the legs with the reference lists of carriers and
aerodromes: enrichment, unknown codes, traffic by state and by foreign
country, and the check of stated nature against aerodrome countries.

The reference lists are small dimension tables; Spark broadcasts them when
their size (checked by the planner from file statistics, and again at run
time by adaptive execution) is under the broadcast threshold, and falls back
to a shuffle join otherwise.  Codes compare exactly as written unless a
function says it normalises them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legstats import schema as S
from legstats.functions import normalize_code, normalize_nature
from legstats.operators.aggregate import ranking_order, totals_by
from legstats.operators.cleaning import dedupe_records
from legstats.plans.sql import CLEAN_LEGS_CTE
from legstats.plans.quality import NORMALIZED_NATURE_SQL, TRIM_SQL


def carrier_enrichment(legs: DataFrame, carriers: DataFrame) -> DataFrame:
    """Carrier totals with the registered name and nationality of the carrier
    whose code matches exactly (both null when none does)."""
    totals = totals_by(legs, [S.CARRIER], S.PASSENGERS, "total_passengers", "total_legs", {S.CARRIER: "carrier"})
    names = carriers.select(
        F.col(S.CARRIER).alias("carrier"),
        F.col(S.CARRIER_NAME).alias("carrier_name"),
        F.col(S.NATIONALITY).alias("nationality"),
    )
    return (
        totals.join(names, "carrier", "left")
        .select("carrier", "carrier_name", "nationality", "total_passengers", "total_legs")
        .orderBy(*ranking_order("total_passengers", ["carrier"]))
    )


CARRIER_ENRICHMENT_SQL = f"""WITH {CLEAN_LEGS_CTE},
t AS (SELECT sg_empresa_icao AS carrier, CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passengers,
             count(*) AS total_legs FROM clean GROUP BY 1)
SELECT t.carrier, c.nm_empresa AS carrier_name, c.ds_nacionalidade AS nationality, total_passengers, total_legs
FROM t LEFT JOIN carriers c ON c.sg_empresa_icao = t.carrier"""


def unknown_codes_report(legs: DataFrame, carriers: DataFrame, aerodromes: DataFrame) -> DataFrame:
    """Codes on the legs missing from the reference lists, with the number of
    legs carrying each; a leg with one code at both ends counts once.

    One scan: each leg yields its distinct ``(kind, code)`` pairs, which are
    counted and then anti-joined with the listed codes of both kinds at once.
    """

    def coded(kind: str, column: str) -> F.Column:
        return F.struct(F.lit(kind).alias("kind"), F.col(column).alias("code"))

    pairs = F.array_distinct(
        F.array(coded("carrier", S.CARRIER), coded("aerodrome", S.ORIGIN), coded("aerodrome", S.DESTINATION))
    )
    found = legs.select(F.explode(pairs).alias("_p")).select("_p.*").where(F.col("code").isNotNull())
    counts = found.groupBy("kind", "code").agg(F.count(F.lit(1)).alias("legs"))
    listed = carriers.select(F.lit("carrier").alias("kind"), F.col(S.CARRIER).alias("code")).unionByName(
        aerodromes.select(F.lit("aerodrome").alias("kind"), F.col(S.AERODROME).alias("code"))
    )
    return (
        counts.join(listed, ["kind", "code"], "left_anti")
        .orderBy("kind", F.col("legs").desc(), "code")
    )


UNKNOWN_CODES_REPORT_SQL = f"""WITH {CLEAN_LEGS_CTE}
SELECT 'carrier' AS kind, sg_empresa_icao AS code, count(*) AS legs FROM clean
WHERE sg_empresa_icao IS NOT NULL AND sg_empresa_icao NOT IN (SELECT sg_empresa_icao FROM carriers)
GROUP BY 2
UNION ALL
SELECT 'aerodrome', code, count(*) FROM (
    SELECT unnest(list_distinct([sg_icao_origem, sg_icao_destino])) AS code FROM clean) e
WHERE code IS NOT NULL AND code NOT IN (SELECT sg_icao FROM aerodromes)
GROUP BY 2"""


def passengers_by_state(legs: DataFrame, aerodromes: DataFrame) -> DataFrame:
    """Passengers and legs per Brazilian state of the departure aerodrome;
    unmatched, null and foreign origins form one null state."""
    states = aerodromes.select(F.col(S.AERODROME).alias(S.ORIGIN), F.col(S.AERODROME_STATE).alias("state"))
    by_origin = totals_by(legs, [S.ORIGIN], S.PASSENGERS, "_passengers", "_legs")
    return (
        by_origin.join(states, S.ORIGIN, "left")
        .groupBy("state")
        .agg(F.sum("_passengers").alias("total_passengers"), F.sum("_legs").alias("total_legs"))
        .orderBy(*ranking_order("total_passengers", ["state"]))
    )


PASSENGERS_BY_STATE_SQL = f"""WITH {CLEAN_LEGS_CTE}
SELECT a.sg_uf AS state, CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passengers, count(*) AS total_legs
FROM clean LEFT JOIN aerodromes a ON a.sg_icao = clean.sg_icao_origem GROUP BY 1"""


def international_by_country(legs: DataFrame, aerodromes: DataFrame) -> DataFrame:
    """Passengers and leg ends per foreign country served: every end matched
    to a non-Brazilian aerodrome adds the leg to that country."""
    ends = legs.select(F.explode(F.array(S.ORIGIN, S.DESTINATION)).alias("code"), S.PASSENGERS)
    by_code = totals_by(ends, ["code"], S.PASSENGERS, "_passengers", "_ends")
    countries = aerodromes.where(F.col(S.AERODROME_COUNTRY) != S.HOME_COUNTRY).select(
        F.col(S.AERODROME).alias("code"), F.col(S.AERODROME_COUNTRY).alias("country")
    )
    return (
        by_code.join(countries, "code")
        .groupBy("country")
        .agg(F.sum("_passengers").alias("total_passengers"), F.sum("_ends").alias("leg_ends"))
        .orderBy(*ranking_order("total_passengers", ["country"]))
    )


INTERNATIONAL_BY_COUNTRY_SQL = f"""WITH {CLEAN_LEGS_CTE},
e AS (SELECT sg_icao_origem AS code, nr_passag_pagos AS p FROM clean
      UNION ALL SELECT sg_icao_destino, nr_passag_pagos FROM clean)
SELECT a.nm_pais AS country, CAST(sum(p) AS BIGINT) AS total_passengers, count(*) AS leg_ends
FROM e JOIN aerodromes a ON a.sg_icao = e.code WHERE a.nm_pais <> '{S.HOME_COUNTRY}' GROUP BY 1"""


def expected_nature(legs: DataFrame, aerodromes: DataFrame) -> DataFrame:
    """Legs whose two ends (trimmed, upper-cased) both match an aerodrome,
    with ``expected_nature``: domestic when both are Brazilian."""
    countries = aerodromes.select(F.col(S.AERODROME).alias("_code"), F.col(S.AERODROME_COUNTRY).alias("_country"))
    o = countries.select(F.col("_code").alias("_o"), F.col("_country").alias("_o_country"))
    d = countries.select(F.col("_code").alias("_d"), F.col("_country").alias("_d_country"))
    keyed = legs.withColumn("_o", normalize_code(S.ORIGIN)).withColumn("_d", normalize_code(S.DESTINATION))
    both = keyed.join(o, "_o").join(d, "_d")
    home = (F.col("_o_country") == S.HOME_COUNTRY) & (F.col("_d_country") == S.HOME_COUNTRY)
    expected = F.when(home, F.lit(S.DOMESTIC)).otherwise(F.lit(S.INTERNATIONAL))
    return both.withColumn("expected_nature", expected).drop("_o", "_d", "_o_country", "_d_country")


def nature_consistency_check(legs: DataFrame, aerodromes: DataFrame) -> DataFrame:
    """Records whose stated nature, once normalised, contradicts the
    countries of their aerodromes."""
    checked = expected_nature(legs, aerodromes).withColumn("_stated", normalize_nature(S.NATURE))
    wrong = checked.where(F.col("_stated").isNotNull() & (F.col("_stated") != F.col("expected_nature")))
    narrow = wrong.select(S.ID, F.col(S.NATURE).alias("nature"), "expected_nature")
    return dedupe_records(narrow)


NATURE_CONSISTENCY_CHECK_SQL = f"""WITH {CLEAN_LEGS_CTE},
k AS (SELECT *, upper(trim(sg_icao_origem, {TRIM_SQL})) AS o,
             upper(trim(sg_icao_destino, {TRIM_SQL})) AS d,
             {NORMALIZED_NATURE_SQL} AS stated FROM clean),
j AS (SELECT k.*, CASE WHEN ao.nm_pais = '{S.HOME_COUNTRY}' AND ad.nm_pais = '{S.HOME_COUNTRY}'
                      THEN '{S.DOMESTIC}' ELSE '{S.INTERNATIONAL}' END AS expected_nature
      FROM k JOIN aerodromes ao ON ao.sg_icao = k.o JOIN aerodromes ad ON ad.sg_icao = k.d)
SELECT DISTINCT id_basica, ds_natureza_etapa AS nature, expected_nature FROM j
WHERE stated IS NOT NULL AND stated <> expected_nature"""
