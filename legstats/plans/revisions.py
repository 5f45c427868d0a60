"""Analyses over corrected legs: the merged table, the table as it stood at a
past instant, and the effect of revisions per reference month.

The legs are first reduced to one row per record (copies are identical);
that shuffle is on the leg id, and the join with the latest revisions reuses
the same hash partitioning, so only the (much smaller) revisions are
shuffled for it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legstats import schema as S
from legstats.functions import percent
from legstats.operators.cleaning import clean_legs, dedupe_records, is_kept_code
from legstats.operators.revisions import apply_revisions, latest_revisions
from legstats.plans.sql import percent_sql

# Default instant of the point-in-time view.
DEFAULT_AS_OF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def apply_leg_revisions(raw: DataFrame, revisions: DataFrame) -> DataFrame:
    """One row per record with its latest revision applied, then cleaned."""
    return clean_legs(apply_revisions(dedupe_records(raw), latest_revisions(revisions)))


_LATEST_SQL = """latest AS (
    SELECT * FROM leg_revisions
    QUALIFY row_number() OVER (PARTITION BY id_basica ORDER BY dt_publicacao DESC, id_revisao DESC) = 1)"""

_MERGED_SQL = """merged AS (
    SELECT l.* REPLACE (
        CASE WHEN r.tp_operacao = 'U' THEN r.cd_di ELSE l.cd_di END AS cd_di,
        CASE WHEN r.tp_operacao = 'U' THEN r.nr_passag_pagos ELSE l.nr_passag_pagos END AS nr_passag_pagos,
        CASE WHEN r.tp_operacao = 'U' THEN r.kg_carga_paga ELSE l.kg_carga_paga END AS kg_carga_paga)
    FROM legs l LEFT JOIN latest r USING (id_basica)
    WHERE r.tp_operacao IS DISTINCT FROM 'D')"""

_CLEAN_MERGED_SQL = """SELECT * REPLACE (
    coalesce(nr_passag_pagos, 0) AS nr_passag_pagos,
    CASE WHEN kg_carga_paga IS NULL OR isnan(kg_carga_paga) THEN 0.0 ELSE kg_carga_paga END AS kg_carga_paga)
FROM merged WHERE cd_di IN ('0', '2')"""

APPLY_LEG_REVISIONS_SQL = f"""WITH legs AS (SELECT DISTINCT * FROM flight_legs),
{_LATEST_SQL},
{_MERGED_SQL}
{_CLEAN_MERGED_SQL}"""


def legs_as_of(raw: DataFrame, revisions: DataFrame, instant: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """The cleaned, corrected leg table as it stood at ``instant``: records
    delivered and revisions published by then."""
    at = F.lit(instant).cast("timestamp")
    delivered = dedupe_records(raw.where(F.col(S.LOADED) <= at))
    return clean_legs(apply_revisions(delivered, latest_revisions(revisions, instant)))


LEGS_AS_OF_SQL = f"""WITH legs AS (SELECT DISTINCT * FROM flight_legs WHERE dt_carga <= TIMESTAMPTZ '2024-01-01 00:00:00+00'),
latest AS (
    SELECT * FROM leg_revisions WHERE dt_publicacao <= TIMESTAMPTZ '2024-01-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY id_basica ORDER BY dt_publicacao DESC, id_revisao DESC) = 1),
{_MERGED_SQL}
{_CLEAN_MERGED_SQL}"""


def revision_impact_by_month(raw: DataFrame, revisions: DataFrame) -> DataFrame:
    """Per (year, month) of the legs: passengers and legs before and after
    the revisions, and how many existing records were revised.

    One pass: each record is joined with its latest revision once, and the
    before and after measures are conditional sums of the same aggregation.
    """
    latest = latest_revisions(revisions)
    joined = dedupe_records(raw).join(latest, S.ID, "left")
    op = F.col("_latest.operation")
    updated = op == S.UPDATE
    code_after = F.when(updated, F.col(f"_latest.{S.LEG_CODE}")).otherwise(F.col(S.LEG_CODE))
    passengers_after = F.when(updated, F.col(f"_latest.{S.PASSENGERS}")).otherwise(F.col(S.PASSENGERS))
    kept_before = is_kept_code(F.col(S.LEG_CODE))
    kept_after = (op.isNull() | (op != S.DELETE)) & is_kept_code(code_after)
    zero = F.lit(0).cast("long")
    totals = joined.groupBy(F.col(S.YEAR).alias("year"), F.col(S.MONTH).alias("month")).agg(
        F.sum(F.when(kept_before, F.coalesce(F.col(S.PASSENGERS), zero)).otherwise(zero)).alias("passengers_before"),
        F.sum(F.when(kept_after, F.coalesce(passengers_after, zero)).otherwise(zero)).alias("passengers_after"),
        F.count_if(kept_before).alias("legs_before"),
        F.count_if(kept_after).alias("legs_after"),
        F.count_if(op.isNotNull()).alias("revised_legs"),
    )
    return totals.where((F.col("legs_before") > 0) | (F.col("legs_after") > 0)).orderBy(
        F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first()
    )


REVISION_IMPACT_BY_MONTH_SQL = f"""WITH legs AS (SELECT DISTINCT * FROM flight_legs),
{_LATEST_SQL},
{_MERGED_SQL},
b AS (SELECT nr_ano_referencia AS year, nr_mes_referencia AS month, sum(coalesce(nr_passag_pagos, 0)) AS p,
             count(*) AS n FROM legs WHERE cd_di IN ('0', '2') GROUP BY 1, 2),
a AS (SELECT nr_ano_referencia AS year, nr_mes_referencia AS month, sum(coalesce(nr_passag_pagos, 0)) AS p,
             count(*) AS n FROM merged WHERE cd_di IN ('0', '2') GROUP BY 1, 2),
r AS (SELECT nr_ano_referencia AS year, nr_mes_referencia AS month, count(*) AS revised FROM legs
      WHERE id_basica IN (SELECT id_basica FROM leg_revisions) GROUP BY 1, 2),
ym AS (SELECT year, month FROM b UNION SELECT year, month FROM a)
SELECT ym.year, ym.month, CAST(coalesce(b.p, 0) AS BIGINT) AS passengers_before,
       CAST(coalesce(a.p, 0) AS BIGINT) AS passengers_after, coalesce(b.n, 0) AS legs_before,
       coalesce(a.n, 0) AS legs_after, coalesce(r.revised, 0) AS revised_legs
FROM ym
LEFT JOIN b ON b.year IS NOT DISTINCT FROM ym.year AND b.month IS NOT DISTINCT FROM ym.month
LEFT JOIN a ON a.year IS NOT DISTINCT FROM ym.year AND a.month IS NOT DISTINCT FROM ym.month
LEFT JOIN r ON r.year IS NOT DISTINCT FROM ym.year AND r.month IS NOT DISTINCT FROM ym.month"""


def revised_share_by_carrier(raw: DataFrame, revisions: DataFrame) -> DataFrame:
    """Per carrier as written (null a group): its records, how many have at
    least one revision, how many are withdrawn by their latest revision, and
    the revised share of its records in percent.  Shows carriers whose first
    deliveries need correcting most."""
    latest = latest_revisions(revisions)
    op = F.col("_latest.operation")
    joined = dedupe_records(raw.select(S.ID, S.CARRIER)).join(latest.select(S.ID, "_latest"), S.ID, "left")
    totals = joined.groupBy(F.col(S.CARRIER).alias("carrier")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(op.isNotNull()).alias("revised_records"),
        F.count_if(op == S.DELETE).alias("withdrawn_records"),
    )
    return totals.withColumn("revised_pct", percent("revised_records", "records")).orderBy(
        F.col("revised_pct").desc_nulls_last(), F.col("carrier").asc_nulls_last()
    )


REVISED_SHARE_BY_CARRIER_SQL = f"""WITH legs AS (SELECT DISTINCT id_basica, sg_empresa_icao FROM flight_legs),
{_LATEST_SQL},
t AS (SELECT l.sg_empresa_icao AS carrier, count(*) AS records,
             count(*) FILTER (WHERE r.tp_operacao IS NOT NULL) AS revised_records,
             count(*) FILTER (WHERE r.tp_operacao = 'D') AS withdrawn_records
      FROM legs l LEFT JOIN latest r USING (id_basica) GROUP BY 1)
SELECT *, {percent_sql('revised_records', 'records')} AS revised_pct FROM t
ORDER BY revised_pct DESC NULLS LAST, carrier ASC NULLS LAST"""


def leg_version_history(raw: DataFrame, revisions: DataFrame) -> DataFrame:
    """Every state that each record has had, with the time it was valid.

    A version starts when the leg is delivered and at every later publication of one of its
    revisions.  It shows the latest revision by then, or the delivered values if there is
    none; a withdrawn leg has no values.  Versions with equal values stay apart, and
    revisions of unknown legs are ignored.  The last version has no end.

    Legs and revisions meet in one shuffle by record; all steps after it reuse it.
    """
    states = ["withdrawn", *S.REVISED_FIELDS]
    delivered = raw.select(
        S.ID,
        F.col(S.LOADED).alias("delivered_at"),
        F.col(S.LOADED).alias("valid_from"),
        F.struct(F.lit(None).cast("long").alias("revision_id"), F.lit(False).alias("withdrawn"), *S.REVISED_FIELDS).alias("state"),
    ).distinct()
    withdrawn = F.col(S.OPERATION) == S.DELETE
    published = revisions.select(
        S.ID,
        F.lit(None).cast("timestamp").alias("delivered_at"),
        F.col(S.PUBLISHED).alias("valid_from"),
        F.struct(
            F.col(S.REVISION_ID).alias("revision_id"),
            withdrawn.alias("withdrawn"),
            *[F.when(~withdrawn, F.col(c)).alias(c) for c in S.REVISED_FIELDS],
        ).alias("state"),
    )
    record = Window.partitionBy(S.ID)
    events = delivered.unionByName(published).withColumn("delivered_at", F.max("delivered_at").over(record))
    # A null revision id sorts first, so the delivered values yield to any revision; one
    # published before the delivery belongs to the first version.
    started = events.where(F.col("delivered_at").isNotNull()).select(
        S.ID,
        F.greatest("valid_from", "delivered_at").alias("valid_from"),
        F.struct((F.col("state.revision_id").isNotNull()).alias("revised"), "valid_from", "state").alias("event"),
    )
    versions = started.groupBy(S.ID, "valid_from").agg(F.max("event").alias("event"))
    in_time = record.orderBy("valid_from")
    return versions.select(
        S.ID,
        F.row_number().over(in_time).alias("version"),
        "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
        *[F.col(f"event.state.{c}").alias(c) for c in states],
    )


LEG_VERSION_HISTORY_SQL = """WITH legs AS (SELECT DISTINCT id_basica, dt_carga, cd_di, nr_passag_pagos, kg_carga_paga FROM flight_legs),
starts AS (
    SELECT id_basica, dt_carga AS valid_from FROM legs
    UNION SELECT id_basica, dt_publicacao FROM leg_revisions JOIN legs USING (id_basica) WHERE dt_publicacao > dt_carga),
shown AS (
    SELECT s.id_basica, s.valid_from, r.id_revisao, r.tp_operacao, r.cd_di, r.nr_passag_pagos, r.kg_carga_paga
    FROM starts s LEFT JOIN leg_revisions r ON r.id_basica = s.id_basica AND r.dt_publicacao <= s.valid_from
    QUALIFY row_number() OVER (PARTITION BY s.id_basica, s.valid_from ORDER BY r.dt_publicacao DESC NULLS LAST, r.id_revisao DESC) = 1)
SELECT id_basica, CAST(row_number() OVER w AS INTEGER) AS version, valid_from, lead(valid_from) OVER w AS valid_to,
       coalesce(s.tp_operacao = 'D', false) AS withdrawn,
       CASE WHEN s.id_revisao IS NULL THEN l.cd_di WHEN s.tp_operacao = 'U' THEN s.cd_di END AS cd_di,
       CASE WHEN s.id_revisao IS NULL THEN l.nr_passag_pagos WHEN s.tp_operacao = 'U' THEN s.nr_passag_pagos END AS nr_passag_pagos,
       CASE WHEN s.id_revisao IS NULL THEN l.kg_carga_paga WHEN s.tp_operacao = 'U' THEN s.kg_carga_paga END AS kg_carga_paga
FROM shown s JOIN legs l USING (id_basica) WINDOW w AS (PARTITION BY id_basica ORDER BY valid_from)"""

# The report that successive rounds of legs and revisions must end in.
MONTHLY_REPORT_SQL = f"""SELECT nr_ano_referencia AS year, nr_mes_referencia AS month, sg_empresa_icao AS carrier,
       CAST(sum(nr_passag_pagos) AS BIGINT) AS total_passengers, sum(kg_carga_paga) AS total_cargo_kg, count(*) AS total_legs
FROM ({APPLY_LEG_REVISIONS_SQL}) GROUP BY 1, 2, 3"""
