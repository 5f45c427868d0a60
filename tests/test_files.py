"""CSV trees, stored datasets, reuse, partitioned stores, incremental loads
and the validation split.

The small CSV files written here are made up for the tests, including the
deliberately broken ones (reordered headers, ragged rows, decoy names).
"""

from __future__ import annotations

import glob
import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legstats import schema as S
from legstats import jobs, pipeline
from legstats.functions import percent
from legstats.operators.cleaning import clean_legs, keep_codes
from legstats.plans import quality
from legstats.sources import incremental, store
from legstats.sources.tables import read_legs

AB = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])


@pytest.fixture
def folder(scratch):
    path = os.path.join(scratch, "files", uuid.uuid4().hex)
    os.makedirs(path)
    return path


def put(path, text, encoding="latin-1"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding) as fh:
        fh.write(text)


def test_fill_replaces_null_and_nan_and_skips_missing_columns(spark):
    df = spark.createDataFrame(
        [(None, float("nan")), (5, None), (7, 1.5)], f"{S.PASSENGERS} bigint, {S.CARGO} double"
    ).withColumn(S.LEG_CODE, F.lit("0"))
    got = sorted(tuple(r)[:2] for r in clean_legs(df).collect())
    assert got == [(0, 0.0), (5, 0.0), (7, 1.5)]
    narrow = df.drop(S.CARGO)
    assert clean_legs(narrow).count() == 3


def test_half_way_share_rounds_away_from_zero(spark):
    got = spark.createDataFrame([(201, 20000), (-201, 20000), (201, -20000), (1, 3), (0, -5), (5, 0)], "p long, t long")
    values = [r[0] for r in got.select(percent("p", "t")).collect()]
    assert values == [1.01, -1.01, -1.01, 33.33, 0.0, None]


def test_write_caps_files_and_marks_completion(spark, folder):
    df = spark.range(100).repartition(2)
    few = os.path.join(folder, "few")
    store.write_dataset(df, few, max_files=8)
    assert 1 <= len(glob.glob(f"{few}/part-*.parquet")) <= 8
    assert store.is_complete(spark, few)
    # An existing target is kept unless replacing is asked for.
    with pytest.raises(RuntimeError):
        store.write_dataset(df, few)
    store.write_dataset(spark.range(5), few, mode="overwrite")
    assert spark.read.parquet(few).count() == 5
    many = spark.range(1000).repartition(40)
    out = os.path.join(folder, "many")
    store.write_dataset(many, out, max_files=8)
    assert len(glob.glob(f"{out}/part-*.parquet")) <= 8
    assert spark.read.parquet(out).count() == 1000


def test_load_or_build_reuses_complete_output_and_rebuilds_without_marker(spark, folder, sf001):
    source = f"{sf001}/{S.LEGS_TABLE}.parquet"
    out = os.path.join(folder, "legs")
    first = pipeline.load_or_build_legs(spark, source, out)
    expected = clean_legs(read_legs(spark, sf001))
    assert first.exceptAll(expected).count() == 0 and expected.exceptAll(first).count() == 0
    # A complete store is read as it is: the source is not needed any more.
    reused = pipeline.load_or_build_legs(spark, os.path.join(folder, "no-such-source"), out)
    assert reused.count() == expected.count()
    # Without the marker (an interrupted write) the store is rebuilt.
    os.remove(os.path.join(out, store.SUCCESS_MARKER))
    with pytest.raises(FileNotFoundError):
        pipeline.load_or_build_legs(spark, os.path.join(folder, "no-such-source"), out)
    rebuilt = pipeline.load_or_build_legs(spark, source, out)
    assert rebuilt.count() == expected.count() and store.is_complete(spark, out)


def test_clean_etl_counts_and_files(spark, folder, sf001):
    raw = pipeline.read_raw_legs(spark, f"{sf001}/{S.LEGS_TABLE}.parquet")
    result = pipeline.clean_and_store(raw, os.path.join(folder, "clean"), max_files=8)
    assert result.counts["input_rows"] == raw.count()
    assert result.counts["kept_rows"] == keep_codes(raw).count() == result.table.count()
    assert len(glob.glob(f"{result.path}/part-*")) <= 8
    with pytest.raises(FileNotFoundError):
        pipeline.read_raw_legs(spark, os.path.join(folder, "empty-source"))


def test_clean_etl_writes_few_files_without_moving_rows(spark, folder):
    """Made-up legs in 24 stored files: each is read by the task that writes its rows."""
    given = {S.ID: F.col("id"), S.LEG_CODE: F.lit("2"), S.FILE_NAME: F.spark_partition_id()}
    columns = [given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in S.LEG_SCHEMA]
    spark.range(0, 2400, 1, 24).select(*columns).write.parquet(f"{folder}/{S.LEGS_TABLE}.parquet")
    spark.conf.set("spark.sql.files.openCostInBytes", "128m")  # a task for each file
    try:
        stored = jobs.clean_legs_etl(spark, folder)
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert stored.count() == 2400 and len(stored.inputFiles()) == 8
    assert stored.select(S.FILE_NAME, F.input_file_name()).distinct().count() == 24


def test_partitioned_reload_replaces_only_its_months(spark, folder, sf001):
    legs = clean_legs(read_legs(spark, sf001))
    out = os.path.join(folder, "by_month")
    store.write_partitioned(legs, out)
    before = {
        p: os.listdir(os.path.join(out, p))
        for p in os.listdir(out)
        if not p.startswith(("_", ".")) and p != f"{S.YEAR}=2024"
    }
    # Reload 2024 with its passengers doubled: only 2024 changes.
    doubled = legs.where(F.col(S.YEAR) == 2024).withColumn(S.PASSENGERS, F.col(S.PASSENGERS) * 2)
    table = pipeline.store_partitioned(spark, doubled, out)
    assert dict(table.dtypes)[S.YEAR] == "int" and dict(table.dtypes)[S.MONTH] == "int"
    assert table.columns == S.LEG_COLUMNS
    after = {p: os.listdir(os.path.join(out, p)) for p in before}
    assert after == before
    expected = legs.where(F.col(S.YEAR).isNull() | (F.col(S.YEAR) != 2024)).unionByName(doubled)
    assert table.exceptAll(expected).count() == 0 and expected.exceptAll(table).count() == 0
    assert os.path.isdir(os.path.join(out, f"{S.YEAR}=__HIVE_DEFAULT_PARTITION__"))


def test_incremental_load_resumes_without_loss_or_doubles(spark, folder, sf001):
    raw = read_legs(spark, sf001)
    out = os.path.join(folder, "incremental")
    first = incremental.load_files(spark, raw, out, files_per_batch=40, max_batches=2)
    assert len(first) == 80
    # Simulate a stop in the middle of the next batch: its first file has
    # rows written but is not committed.
    files = [r.file_name for r in incremental.delivered_files(raw).collect()]
    partly = files[80]
    half = clean_legs(raw.where(F.col(S.FILE_NAME) == partly)).limit(3)
    half.write.mode("append").partitionBy(S.FILE_NAME).parquet(f"{out}/{incremental.DATA}")
    assert partly not in incremental.committed_files(spark, out)
    rest = incremental.load_files(spark, raw, out, files_per_batch=40)
    assert set(first).isdisjoint(rest) and len(first) + len(rest) == len(files)
    table = incremental.read_loaded(spark, out)
    expected = clean_legs(raw)
    assert table.columns == S.LEG_COLUMNS
    assert table.exceptAll(expected).count() == 0 and expected.exceptAll(table).count() == 0
    assert incremental.load_files(spark, raw, out) == []


def test_quarantine_splits_and_counts(spark, folder, odd):
    raw = read_legs(spark, odd)
    result = pipeline.quarantine(raw, os.path.join(folder, "quarantine"))
    valid = spark.read.parquet(os.path.join(folder, "quarantine", "valid"))
    flagged = quality.with_reasons(raw)
    assert valid.count() == flagged.where(F.size("reasons") == 0).count()
    assert result.table.count() == flagged.where(F.size("reasons") > 0).select(S.ID).distinct().count()
    for name, count in result.counts.items():
        assert count == flagged.where(F.array_contains("reasons", name)).count()
    assert all(list(r.reasons) == sorted(r.reasons) for r in result.table.collect())


def test_batch_etl_from_csv_tree_to_report(spark, folder):
    from tests.conftest import assert_same_rows, data_dir
    from legstats.plans import traffic

    tables = data_dir("sf0.001")
    legs = read_legs(spark, tables)
    tree = os.path.join(folder, "deliveries")
    (
        legs.repartition(3)
        .write.option("header", "true")
        .option("encoding", "ISO-8859-1")
        .option("quoteAll", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(os.path.join(tree, "2024", "lote"))
    )
    report = pipeline.run_etl(spark, tree, os.path.join(folder, "stored"), fraction=1.0, source_format="csv")
    expected = traffic.report(clean_legs(legs))
    assert list(report) == list(expected)
    for name in report:
        assert_same_rows(report[name].toPandas(), expected[name].toPandas(), ordered=True)


@pytest.mark.parametrize("source_format", ["csv", "parquet"])
def test_etl_keeps_every_delivered_column(spark, scratch, source_format):
    """Invented legs with two columns that the library doesn't know."""
    from legstats.pipeline import run_etl

    source, output = os.path.join(scratch, f"wide-{source_format}"), os.path.join(scratch, f"wide-{source_format}-legs")
    rows = [(1, "0", 5, "a", "x y"), (2, "7", 6, "b", None), (3, "2", None, None, "z")]
    legs = spark.createDataFrame(rows, "id_basica long, cd_di string, nr_passag_pagos long, extra string, other string")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in S.LEG_SCHEMA if f.name not in legs.columns]
    legs = legs.select("*", *missing)
    if source_format == "csv":
        legs.coalesce(1).write.option("header", "true").csv(source)
    else:
        legs.write.parquet(source)
    report = run_etl(spark, source, output, fraction=1.0, source_format=source_format)
    assert report
    stored = spark.read.parquet(output)
    assert stored.columns == legs.columns
    found = stored.select("id_basica", "cd_di", "nr_passag_pagos", "extra", "other").orderBy("id_basica").collect()
    assert [tuple(r) for r in found] == [(1, "0", 5, "a", "x y"), (3, "2", 0, None, "z")]


def test_partitioned_store_has_few_files_and_a_marker(spark, scratch, sf001):
    from legstats.pipeline import store_partitioned
    from legstats.sources.tables import read_legs

    path = os.path.join(scratch, "few-files")
    legs = read_legs(spark, sf001).repartition(16)
    store_partitioned(spark, legs, path)
    months = legs.select(S.YEAR, S.MONTH).distinct().count()
    assert len(spark.read.parquet(path).inputFiles()) == months
    assert os.path.exists(os.path.join(path, "_SUCCESS"))


def test_reload_that_stops_half_way_leaves_the_store_incomplete(spark, folder, monkeypatch):
    months = spark.range(12).selectExpr("id", "int(2020 + id % 2) AS year", "int(id) AS month")
    path = os.path.join(folder, "months")
    store.write_partitioned(months, path, by=("year", "month"))
    assert store.is_complete(spark, path)

    def stops(*args, **kwargs):
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(type(months.write), "parquet", stops)
        with pytest.raises(RuntimeError):
            store.write_partitioned(months, path, by=("year", "month"))
    assert not store.is_complete(spark, path)
    store.write_partitioned(months, path, by=("year", "month"))
    assert store.is_complete(spark, path)
    assert spark.read.parquet(path).count() == 12
