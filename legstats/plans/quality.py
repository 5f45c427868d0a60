"""Data-quality analyses of the raw legs: stage counts, leg-type code
profile, per-column profile, per-file delivery checks, validation with
quarantine reasons, canonical values, deduplication and samples.

Unlike the traffic analyses these take the raw leg table, as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legstats import schema as S
from legstats.functions import normalize_code, normalize_nature, valid_month, valid_year
from legstats.functions.expressions import WHITE_SPACE
from legstats.operators.cleaning import dedupe_records, is_kept_code, keyed_sample

STAGE_COUNTS_SQL = """SELECT count(*) AS input_rows,
       count(*) FILTER (WHERE cd_di IN ('0', '2')) AS kept_rows
FROM flight_legs"""


def leg_code_profile(raw: DataFrame) -> DataFrame:
    """Legs and passengers per leg-type code as written, and whether
    cleaning keeps the code."""
    return (
        raw.groupBy(F.col(S.LEG_CODE).alias("leg_code"))
        .agg(
            F.count(F.lit(1)).alias("legs"),
            F.coalesce(F.sum(F.coalesce(F.col(S.PASSENGERS), F.lit(0))), F.lit(0)).cast("long").alias("passengers"),
        )
        .withColumn("kept", is_kept_code("leg_code"))
        .orderBy(F.col("legs").desc(), F.col("leg_code").asc_nulls_last())
    )


LEG_CODE_PROFILE_SQL = """SELECT cd_di AS leg_code, count(*) AS legs,
       CAST(sum(coalesce(nr_passag_pagos, 0)) AS BIGINT) AS passengers,
       coalesce(cd_di IN ('0', '2'), false) AS kept
FROM flight_legs GROUP BY 1 ORDER BY legs DESC, leg_code ASC NULLS LAST"""


def data_quality_profile(raw: DataFrame) -> DataFrame:
    """One row per column: nulls, NaN values (floating columns only; NaN is
    not null) and exact distinct non-null values (NaN one value).

    The table is unpivoted to ``(column_name, value)`` cells in one scan and
    grouped by cell, so repeated values collapse map-side before the single
    shuffle; values are compared through an exact text form (timestamps as
    epoch microseconds, ``-0.0`` as ``0.0``).
    """
    fields = {f.name: f.dataType for f in raw.schema.fields}
    floating = {c for c, t in fields.items() if isinstance(t, (T.DoubleType, T.FloatType))}
    cells = []
    for c in raw.columns:
        v = F.col(c)
        if c in floating:
            v = F.when(v == 0.0, F.lit(0.0)).otherwise(v)
        elif isinstance(fields[c], (T.TimestampType, T.TimestampNTZType)):
            v = F.unix_micros(v.cast("timestamp"))
        cells.append(F.struct(F.lit(c).alias("column_name"), v.cast("string").alias("value")))
    long = raw.select(F.explode(F.array(*cells)).alias("_cell")).select("_cell.*")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    nan = F.col("value") == "NaN"
    profile = per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_count"),
        F.coalesce(F.sum(F.when(nan & F.col("column_name").isin(sorted(floating) or [""]), F.col("_n"))), F.lit(0))
        .cast("long")
        .alias("nan_count"),
        F.count("value").alias("distinct_values"),
    )
    # Every column has its row, also when the table is empty.
    names = raw.sparkSession.range(1).select(
        F.posexplode(F.array(*[F.lit(c) for c in raw.columns])).alias("_position", "column_name")
    )
    counts = ["null_count", "nan_count", "distinct_values"]
    return names.join(profile, "column_name", "left").fillna(0, counts).orderBy("_position").select("column_name", *counts)


def data_quality_profile_sql(columns: list[str], floating: set[str]) -> str:
    parts = []
    for c in columns:
        nan = f"count(*) FILTER (WHERE isnan({c}))" if c in floating else "CAST(0 AS BIGINT)"
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
            f"{nan} AS nan_count, count(DISTINCT {c}) AS distinct_values FROM flight_legs"
        )
    return "\nUNION ALL\n".join(parts)


DATA_QUALITY_PROFILE_SQL = data_quality_profile_sql(S.LEG_COLUMNS, {S.CARGO, S.MAIL, S.BAGGAGE, S.DISTANCE})


def file_delivery_summary(raw: DataFrame) -> DataFrame:
    """Per delivered file: rows, distinct records, re-delivered copies, rows
    the cleaning keeps, rows with an invalid month, and the load time span."""
    m = F.col(S.MONTH)
    return (
        raw.groupBy(F.col(S.FILE_NAME).alias("file_name"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(S.ID).alias("distinct_ids"),
            F.count_if(is_kept_code()).alias("kept_rows"),
            F.count_if(m.isNull() | ~valid_month(m)).alias("invalid_month_rows"),
            F.min(S.LOADED).alias("first_loaded"),
            F.max(S.LOADED).alias("last_loaded"),
        )
        .select(
            "file_name",
            "rows",
            "distinct_ids",
            (F.col("rows") - F.col("distinct_ids")).alias("repeated_rows"),
            "kept_rows",
            "invalid_month_rows",
            "first_loaded",
            "last_loaded",
        )
        .orderBy("first_loaded", "file_name")
    )


FILE_DELIVERY_SUMMARY_SQL = """SELECT nm_arquivo AS file_name, count(*) AS rows, count(DISTINCT id_basica) AS distinct_ids,
       count(*) - count(DISTINCT id_basica) AS repeated_rows,
       count(*) FILTER (WHERE cd_di IN ('0', '2')) AS kept_rows,
       count(*) FILTER (WHERE nr_mes_referencia IS NULL OR nr_mes_referencia NOT BETWEEN 1 AND 12)
           AS invalid_month_rows,
       min(dt_carga) AS first_loaded, max(dt_carga) AS last_loaded
FROM flight_legs GROUP BY 1 ORDER BY first_loaded, file_name"""


# Validation rules, each named by the reason it reports.
def validation_rules() -> list[tuple[str, F.Column]]:
    """``(reason, breach)`` pairs, in ascending order of reason."""
    y, m, p, kg = F.col(S.YEAR), F.col(S.MONTH), F.col(S.PASSENGERS), F.col(S.CARGO)
    rules = [
        ("carrier_missing", F.col(S.CARRIER).isNull()),
        ("cargo_invalid", F.isnan(kg) | (kg < 0)),
        ("code_missing", F.col(S.LEG_CODE).isNull()),
        ("destination_missing", F.col(S.DESTINATION).isNull()),
        ("month_invalid", m.isNull() | ~valid_month(m)),
        ("origin_missing", F.col(S.ORIGIN).isNull()),
        ("passengers_negative", p < 0),
        ("year_invalid", y.isNull() | ~valid_year(y)),
    ]
    return sorted(rules, key=lambda r: r[0])


def with_reasons(raw: DataFrame, column: str = "reasons") -> DataFrame:
    """Add ``reasons``: the sorted names of the rules each row breaks (empty
    when it breaks none)."""
    flags = [F.when(F.coalesce(breach, F.lit(False)), F.lit(name)) for name, breach in validation_rules()]
    return raw.withColumn(column, F.array_sort(F.array_compact(F.array(*flags))))


def quarantined_legs(raw: DataFrame) -> DataFrame:
    """One row per record that breaks at least one rule: ``(id_basica,
    reasons)``.  Only the id and reasons are shuffled to drop the copies."""
    flagged = with_reasons(raw).where(F.size("reasons") > 0).select(S.ID, "reasons")
    return dedupe_records(flagged)


QUARANTINED_LEGS_SQL = """SELECT DISTINCT id_basica, list_sort(list_filter([
    CASE WHEN sg_empresa_icao IS NULL THEN 'carrier_missing' END,
    CASE WHEN isnan(kg_carga_paga) OR kg_carga_paga < 0 THEN 'cargo_invalid' END,
    CASE WHEN cd_di IS NULL THEN 'code_missing' END,
    CASE WHEN sg_icao_destino IS NULL THEN 'destination_missing' END,
    CASE WHEN nr_mes_referencia IS NULL OR nr_mes_referencia NOT BETWEEN 1 AND 12 THEN 'month_invalid' END,
    CASE WHEN sg_icao_origem IS NULL THEN 'origin_missing' END,
    CASE WHEN nr_passag_pagos < 0 THEN 'passengers_negative' END,
    CASE WHEN nr_ano_referencia IS NULL OR nr_ano_referencia NOT BETWEEN 2000 AND 2025 THEN 'year_invalid' END
    ], lambda x: x IS NOT NULL)) AS reasons
FROM flight_legs
WHERE sg_empresa_icao IS NULL OR isnan(kg_carga_paga) OR kg_carga_paga < 0 OR cd_di IS NULL
   OR sg_icao_destino IS NULL OR nr_mes_referencia IS NULL OR nr_mes_referencia NOT BETWEEN 1 AND 12
   OR sg_icao_origem IS NULL OR nr_passag_pagos < 0
   OR nr_ano_referencia IS NULL OR nr_ano_referencia NOT BETWEEN 2000 AND 2025"""


def valid_legs(raw: DataFrame) -> DataFrame:
    """Rows that break no rule, unchanged."""
    return with_reasons(raw).where(F.size("reasons") == 0).drop("reasons")


def reason_counts(raw: DataFrame) -> DataFrame:
    """Rows (copies included) breaking each rule: ``(reason, rows)``."""
    return (
        with_reasons(raw)
        .select(F.explode("reasons").alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("reason")
    )


def normalized_legs(raw: DataFrame) -> DataFrame:
    """Canonical carrier, airport and nature values per record, so that case,
    white space and Unicode variants group together.  Only the five narrow
    columns are shuffled to drop copies."""
    narrow = raw.select(
        S.ID,
        normalize_code(S.CARRIER).alias("carrier"),
        normalize_code(S.ORIGIN).alias("origin"),
        normalize_code(S.DESTINATION).alias("destination"),
        normalize_nature(S.NATURE).alias("nature"),
    )
    return dedupe_records(narrow)


# The white space that the library trims.
TRIM_SQL = " || ".join(f"chr({ord(c)})" for c in WHITE_SPACE)


def _norm_code_sql(c: str) -> str:
    return f"nullif(upper(trim({c}, {TRIM_SQL})), '')"


NORMALIZED_NATURE_SQL = f"""CASE strip_accents(lower(trim(ds_natureza_etapa, {TRIM_SQL})))
       WHEN 'domestica' THEN 'Doméstica' WHEN 'internacional' THEN 'Internacional' END"""

NORMALIZED_LEGS_SQL = f"""SELECT DISTINCT id_basica, {_norm_code_sql('sg_empresa_icao')} AS carrier,
       {_norm_code_sql('sg_icao_origem')} AS origin, {_norm_code_sql('sg_icao_destino')} AS destination,
       {NORMALIZED_NATURE_SQL} AS nature
FROM flight_legs"""


def dedupe_legs(raw: DataFrame) -> DataFrame:
    """Each source record once; nothing else changes."""
    return dedupe_records(raw)


DEDUPE_LEGS_SQL = "SELECT DISTINCT * FROM flight_legs"


def keyed_legs_sample(raw: DataFrame, fraction: float = 0.02, seed: int = 42) -> DataFrame:
    """Repeatable sample of records by a hash of seed and record id."""
    return keyed_sample(raw, S.ID, fraction, seed)


KEYED_LEGS_SAMPLE_SQL = """SELECT * FROM flight_legs
WHERE substr(md5('42|' || CAST(id_basica AS VARCHAR)), 1, 8) < '051eb851'"""
