"""Bernoulli and keyed samples."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from legstats import schema as S
from legstats.operators.cleaning import keyed_sample, sample_rows
from legstats.sources.tables import read_legs


def within_binomial(k: int, n: int, f: float) -> bool:
    return abs(k - f * n) <= 5 * math.sqrt(f * (1 - f) * n) + 1


def test_bernoulli_size_containment_and_repeatability(spark, sf001):
    raw = read_legs(spark, sf001)
    n = raw.count()
    sample = sample_rows(raw, 0.02, 42)
    k = sample.count()
    assert within_binomial(k, n, 0.02)
    assert sample.exceptAll(raw).count() == 0
    again = sample_rows(read_legs(spark, sf001), 0.02, 42)
    assert again.exceptAll(sample).count() == 0 and sample.exceptAll(again).count() == 0


def test_bernoulli_edges(spark, sf001):
    raw = read_legs(spark, sf001)
    assert sample_rows(raw, 1.0).count() == raw.count()
    assert sample_rows(raw, 0.0).count() == 0
    with pytest.raises(ValueError):
        sample_rows(raw, 1.5)


def test_keyed_sample_ignores_partitioning_and_keeps_copies_together(spark, odd):
    raw = read_legs(spark, odd)
    a = keyed_sample(raw, S.ID, 0.02, 42)
    b = keyed_sample(raw.repartition(7, F.rand(3)), S.ID, 0.02, 42)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    kept_ids = a.select(S.ID).distinct()
    copies = raw.join(kept_ids, S.ID, "left_semi").count()
    assert copies == a.count()
    assert within_binomial(kept_ids.count(), raw.select(S.ID).distinct().count(), 0.02)
