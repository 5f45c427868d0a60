"""Loading delivered files into a stored table one file at a time, with a
commit log so that a stopped load resumes without losing or doubling a file.

Layout of a stored table at ``path``:

* ``path/data/nm_arquivo=<file>/...`` -- the cleaned rows of each delivered
  file in a partition of its own;
* ``path/_commits/`` -- an append-only Parquet log with one row per committed
  file.

A batch of files is written with dynamic partition overwrite, which replaces
the partitions of exactly those files; only after that write has committed
are their names appended to the log.  A stop before the log append leaves
the files uncommitted, so the next run writes them again from scratch and
their partitions are replaced, not appended to.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from legstats import schema as S
from legstats.operators.cleaning import clean_legs
from legstats.sources.store import path_exists

COMMITS = "_commits"
DATA = "data"


def delivered_files(raw: DataFrame) -> DataFrame:
    """One row per delivered file: ``(file_name, first_loaded)``, in delivery
    order (earliest load time, ties by name)."""
    return (
        raw.groupBy(F.col(S.FILE_NAME).alias("file_name"))
        .agg(F.min(S.LOADED).alias("first_loaded"))
        .orderBy("first_loaded", "file_name")
    )


def committed_files(spark: SparkSession, path: str) -> set[str]:
    log = f"{path.rstrip('/')}/{COMMITS}"
    if not path_exists(spark, log):
        return set()
    return {r.file_name for r in spark.read.parquet(log).select("file_name").distinct().collect()}


def load_files(
    spark: SparkSession,
    raw: DataFrame,
    path: str,
    clean: Callable[[DataFrame], DataFrame] = clean_legs,
    files_per_batch: int | None = None,
    max_batches: int | None = None,
) -> list[str]:
    """Append the cleaned rows of every delivered file not yet committed to
    the table at ``path``, in delivery order, and return the names committed
    by this call.

    By default all pending files go through one pass over ``raw``; with
    ``files_per_batch`` each write covers that many files, so a stop loses at
    most one batch of work.  ``max_batches`` stops early (a planned stop; the
    next call resumes).  Either way every file lands in a partition of its
    own and is committed by name only after its write has committed.

    The list of delivered files (one row per file, small next to the rows)
    is the only thing brought to the driver.
    """
    done = committed_files(spark, path)
    pending = [r.file_name for r in delivered_files(raw).collect() if r.file_name not in done]
    data = f"{path.rstrip('/')}/{DATA}"
    log = f"{path.rstrip('/')}/{COMMITS}"
    size = files_per_batch or max(len(pending), 1)
    committed: list[str] = []
    for start in range(0, len(pending), size):
        if max_batches is not None and start // size >= max_batches:
            break
        batch = pending[start : start + size]
        names = spark.createDataFrame([(name,) for name in batch], f"{S.FILE_NAME} string")
        rows = clean(raw.join(names, S.FILE_NAME, "left_semi"))
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(S.FILE_NAME)
            .parquet(data)
        )
        spark.createDataFrame([(name,) for name in batch], "file_name string").withColumn(
            "committed_at", F.current_timestamp()
        ).coalesce(1).write.mode("append").parquet(log)
        committed.extend(batch)
    return committed


def read_loaded(spark: SparkSession, path: str, schema: StructType = S.LEG_SCHEMA) -> DataFrame:
    """The rows of every committed file, in the table's column order.  Files
    written but not committed are left out."""
    data = f"{path.rstrip('/')}/{DATA}"
    log = f"{path.rstrip('/')}/{COMMITS}"
    names = spark.read.parquet(log).select(F.col("file_name").alias(S.FILE_NAME)).distinct()
    rows = spark.read.schema(schema).parquet(data)
    return rows.join(names, S.FILE_NAME, "left_semi").select(*schema.fieldNames())
