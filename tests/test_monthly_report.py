"""The monthly report over rounds of legs and revisions, against one computed at once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from legstats import schema as S
from legstats.plans.revisions import MONTHLY_REPORT_SQL
from legstats.sources import monthly_report, store
from legstats.sources.tables import fresh_dir, read_legs, read_revisions
from tests.conftest import assert_same_rows, duck


def report(spark, path):
    return monthly_report.current_report(spark, path).toPandas()


def test_any_cut_gives_the_same_report(spark, odd):
    """Legs and revisions come in arbitrary parts, revisions also before their legs."""
    legs, revisions, path = read_legs(spark, odd), read_revisions(spark, odd), fresh_dir(spark, "monthly_report")
    part = F.pmod(F.xxhash64(S.ID, F.lit(1)), F.lit(3))
    for number in range(3):
        monthly_report.refresh(legs.where(part == number), revisions.where(part == (number + 1) % 3), path, number)
    expected = duck(odd).execute(MONTHLY_REPORT_SQL).df()
    assert_same_rows(report(spark, path), expected)
    monthly_report.refresh(legs.where(part == 1), revisions.where(part == 2), path, 1)
    assert_same_rows(report(spark, path), expected)


LEGS = "id_basica long, nr_ano_referencia int, nr_mes_referencia int, sg_empresa_icao string, cd_di string, nr_passag_pagos long, kg_carga_paga double"


def test_only_touched_months_are_written(spark, monkeypatch):
    """Made-up legs: the second round withdraws the only leg of one month."""
    path = fresh_dir(spark, "monthly_report")
    legs = spark.createDataFrame([(1, 2020, 1, "AAA", "0", 5, 1.5), (2, 2020, 2, "AAA", "0", 7, None), (3, None, 2, None, "2", None, 2.0)], LEGS)
    no_revisions = spark.createDataFrame([], S.REVISION_SCHEMA)
    monthly_report.refresh(legs, no_revisions, path, 0)
    rows = {(2020, 1, "AAA", 5, 1.5, 1), (2020, 2, "AAA", 7, 0.0, 1), (None, 2, None, 0, 2.0, 1)}
    assert {tuple(r) for r in monthly_report.current_report(spark, path).collect()} == rows
    withdrawn = spark.sql("SELECT 9L id_revisao, 2L id_basica, 'D' tp_operacao, '' cd_di, 0L nr_passag_pagos, 0D kg_carga_paga, now() dt_publicacao")
    write = store.write_dataset

    def stops(df, target, **options):
        if "/report/" in target:
            raise OSError("stopped")
        write(df, target, **options)

    with monkeypatch.context() as patch:
        patch.setattr(store, "write_dataset", stops)
        with pytest.raises(OSError, match="stopped"):
            monthly_report.refresh(legs.limit(0), withdrawn, path, 1)
    assert {tuple(r) for r in monthly_report.current_report(spark, path).collect()} == rows
    monthly_report.refresh(legs.limit(0), withdrawn, path, 1)
    assert {tuple(r) for r in monthly_report.current_report(spark, path).collect()} == {r for r in rows if r[:2] != (2020, 2)}
    assert [r["period"] for r in spark.read.parquet(f"{path}/report/version=1").collect()] == ["2020-2"]
