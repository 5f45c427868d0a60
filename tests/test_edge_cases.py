"""Empty tables, and spellings that mean the same."""

from __future__ import annotations

from legstats import schema as S
from legstats.functions import normalize_code, normalize_nature
from legstats.plans import models, quality


def test_every_spelling_of_a_nature(spark):
    # Invented spellings: other accents, combining marks, no-break and wide spaces.
    spellings = {
        "Domēstica": S.DOMESTIC,
        "\u00a0DOME\u0301STICA\u3000": S.DOMESTIC,
        "\tinternacionál\u2003": S.INTERNATIONAL,
        "domesticas": None,
        "dome stica": None,
        "\u00a0": None,
    }
    rows = spark.createDataFrame([(s,) for s in spellings], "s string").select("s", normalize_nature("s").alias("n"))
    assert dict(rows.collect()) == spellings
    codes = spark.createDataFrame([("\u00a0sbgr\u2009",), ("\u3000",)], "c string").select(normalize_code("c"))
    assert [r[0] for r in codes.collect()] == ["SBGR", None]


def test_empty_legs(spark, scratch):
    spark.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    legs = spark.createDataFrame([], S.LEG_SCHEMA)
    profile = quality.data_quality_profile(legs).collect()
    assert [tuple(r) for r in profile] == [(c, 0, 0, 0) for c in S.LEG_COLUMNS]
    forecast = models.monthly_traffic_forecast(legs).collect()
    assert [(r.month, r.forecast_passengers) for r in forecast] == [(m, 0.0) for m in range(1, 13)]
    assert models.airport_clustering(legs).collect() == []
