"""The stored leg table: small merges, compaction, and stops at any step."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from legstats import schema as S
from legstats.plans import revisions
from legstats.sources import leg_table, store
from legstats.sources.tables import fresh_dir, read_legs, read_revisions
from tests.conftest import assert_same_rows


@pytest.fixture()
def table(spark, odd):
    path = fresh_dir(spark, "leg_table")
    leg_table.create_leg_table(read_legs(spark, odd), path)
    return path


@pytest.fixture()
def revs(spark, odd):
    return read_revisions(spark, odd)


@pytest.fixture()
def expected(spark, odd, revs):
    return revisions.apply_leg_revisions(read_legs(spark, odd), revs).toPandas()


def current(spark, path):
    return leg_table.current_legs(spark, path).toPandas()


def test_merge_writes_as_many_rows_as_it_has_revisions(spark, table, revs):
    before = spark.read.parquet(f"{table}/rows").count()
    few = revs.limit(20)
    leg_table.merge_revisions(few, table, 1, compact_from=1)
    assert spark.read.parquet(f"{table}/changes").count() == few.select(S.ID).distinct().count()
    assert spark.read.parquet(f"{table}/rows").count() == before


@pytest.mark.parametrize("compact_from", [0, 1])
def test_any_order_of_merges_gives_the_batch_result(spark, table, revs, expected, compact_from):
    part = F.pmod(F.xxhash64(S.REVISION_ID), F.lit(3))
    for version, number in enumerate([2, 0, 1, 0]):  # the last one repeats a merge
        leg_table.merge_revisions(revs.where(part == number), table, version, compact_from=compact_from)
    assert_same_rows(current(spark, table), expected)
    kept = store.complete_parts(spark, f"{table}/rows")
    assert kept == ([0] if compact_from else [3, 4])


@pytest.mark.parametrize("step", ["changes", "rows"])
def test_stop_and_replay(spark, table, revs, expected, monkeypatch, step):
    """The merge stops before its changes, or its compaction before the new rows, are complete."""
    before = current(spark, table)
    write = store.write_dataset

    def stops(df, path, **options):
        if f"/{step}/" in path:
            df.limit(3).write.parquet(path)
            (marker, fs) = store._hadoop_path(spark, f"{path}/{store.SUCCESS_MARKER}")
            fs.delete(marker, False)
            raise OSError("stopped")
        write(df, path, **options)

    with monkeypatch.context() as patch:
        patch.setattr(store, "write_dataset", stops)
        with pytest.raises(OSError, match="stopped"):
            leg_table.merge_revisions(revs, table, 1, compact_from=0)
    assert_same_rows(current(spark, table), before if step == "changes" else expected)
    leg_table.merge_revisions(revs, table, 1, compact_from=0)
    assert_same_rows(current(spark, table), expected)
