"""Running shares in many ranges, route summaries against exact counts, and spellings of reasons."""

from __future__ import annotations

from pyspark.sql import functions as F

from legstats import jobs
from legstats.operators.running import with_running_totals
from legstats.plans.reasons import canonical_reasons
from legstats.plans.route_history import ROUTE_TURNOVER_SQL
from legstats.sources.tables import fresh_dir
from tests.conftest import duck


def test_running_totals_over_many_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(1000).selectExpr("id", "id * 7 % 13 AS amount")
        order = [F.col("amount").desc_nulls_last(), F.col("id").asc_nulls_last()]
        found = with_running_totals(rows, order, "amount", fresh_dir(spark, "running")).orderBy("position").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    total = 0
    for at, (i, amount) in enumerate(sorted(((i, i * 7 % 13) for i in range(1000)), key=lambda row: (-row[1], row[0])), 1):
        total += amount
        assert (found[at - 1]["id"], found[at - 1]["position"], found[at - 1]["cumulative"]) == (i, at, total)
    assert {row["whole"] for row in found} == {total}


def test_turnover_is_close_to_exact_counts(spark, sf001):
    found = {tuple(row)[:2]: tuple(row)[2:] for row in jobs.route_turnover_between_years(spark, sf001).collect()}
    exact = {row[:2]: row[2:] for row in duck(sf001).execute(ROUTE_TURNOVER_SQL).fetchall()}
    assert set(found) == set(exact)
    for years, counts in exact.items():
        assert max(abs(a - b) for a, b in zip(found[years], counts, strict=True)) <= 0.05 * sum(counts)


def test_spellings_of_a_reason_fall_together():
    assert canonical_reasons("\u00a0Manutenc\u0327a\u0303o ; MANUTEN\u00c7\u00c3O;;\t; Clima\n") == ["clima", "manuten\u00e7\u00e3o"]
