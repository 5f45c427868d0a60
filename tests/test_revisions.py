"""Revision merges: idempotence, point-in-time views, and small made-up cases."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from legstats import schema as S
from legstats.operators.revisions import apply_revisions, latest_revisions
from legstats.plans import revisions
from legstats.sources.tables import read_legs, read_revisions
from tests.conftest import assert_same_rows


def test_merge_is_idempotent(spark, odd, scratch):
    raw, revs = read_legs(spark, odd), read_revisions(spark, odd)
    stored = os.path.join(scratch, "merged", uuid.uuid4().hex)
    revisions.apply_leg_revisions(raw, revs).write.parquet(stored)
    once = spark.read.parquet(stored)
    # Merging the stored table again with the same revisions changes nothing.
    twice = revisions.apply_leg_revisions(once, revs)
    assert_same_rows(twice.toPandas(), once.toPandas())
    assert once.select(S.ID).distinct().count() == once.count()


def test_as_of_after_everything_equals_the_merge(spark, sf001):
    raw, revs = read_legs(spark, sf001), read_revisions(spark, sf001)
    late = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    a = revisions.legs_as_of(raw, revs, late)
    b = revisions.apply_leg_revisions(raw, revs)
    assert_same_rows(a.toPandas(), b.toPandas())


def test_latest_revision_wins_with_ties_to_larger_id(spark):
    # Made-up legs and revisions.
    legs = spark.createDataFrame(
        [(1, "0", 10, 1.0), (2, "0", 20, 2.0), (3, "2", 30, 3.0), (4, "0", 40, 4.0)],
        f"{S.ID} long, {S.LEG_CODE} string, {S.PASSENGERS} long, {S.CARGO} double",
    )
    t0, t1 = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)
    revs = spark.createDataFrame(
        [
            (10, 1, "U", "2", 11, None, t0),
            (11, 1, "U", "0", None, 5.0, t1),
            (20, 2, "D", None, None, None, t0),
            (21, 2, "U", "2", 22, 2.5, t0),
            (30, 3, "U", "1", 33, 3.5, t1),
            (31, 3, "D", None, None, None, t0),
            (40, 99, "D", None, None, None, t0),
        ],
        f"{S.REVISION_ID} long, {S.ID} long, {S.OPERATION} string, {S.LEG_CODE} string, "
        f"{S.PASSENGERS} long, {S.CARGO} double, {S.PUBLISHED} timestamp",
    )
    merged = {r[0]: tuple(r)[1:] for r in apply_revisions(legs, latest_revisions(revs)).collect()}
    assert merged == {1: ("0", None, 5.0), 2: ("2", 22, 2.5), 3: ("1", 33, 3.5), 4: ("0", 40, 4.0)}
    cleaned = revisions.clean_legs(apply_revisions(legs, latest_revisions(revs)))
    assert sorted(tuple(r) for r in cleaned.collect()) == [(1, "0", 0, 5.0), (2, "2", 22, 2.5), (4, "0", 40, 4.0)]
    early = apply_revisions(legs, latest_revisions(revs, dt.datetime(2020, 1, 15)))
    assert {r[0] for r in early.collect()} == {1, 2, 4}
    assert early.where(F.col(S.ID) == 1).first()[S.PASSENGERS] == 11


@pytest.mark.parametrize("instant", ["2010-05-01", "2019-12-31 23:00:00", "2024-01-01"])
def test_versions_valid_at_a_moment_are_the_legs_of_that_moment(spark, odd, instant):
    raw, revs = read_legs(spark, odd), read_revisions(spark, odd)
    moment = F.lit(instant).cast("timestamp")
    valid = (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)) & ~F.col("withdrawn")
    columns = [S.ID, *S.REVISED_FIELDS]
    then = revisions.clean_legs(revisions.leg_version_history(raw, revs).where(valid)).select(columns)
    assert_same_rows(then.toPandas(), revisions.legs_as_of(raw, revs, instant).select(columns).toPandas())
