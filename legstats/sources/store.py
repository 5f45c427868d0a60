"""Stored leg datasets: Parquet writes with a bounded number of files,
completion markers, reuse of a complete output, and partitioned stores whose
reloads replace only the partitions they carry."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from legstats import schema as S

SUCCESS_MARKER = "_SUCCESS"
RELOAD_MARKER = "_RELOADING"  # there while some partitions are being replaced


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster file system (any scheme the
    Hadoop configuration knows: file, hdfs, s3a, abfs...)."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when the dataset at ``path`` carries its completion marker, which
    Spark's committer writes only after every task of the write committed, and no
    reload of some of its partitions has stopped half-way."""
    path = path.rstrip("/")
    return path_exists(spark, f"{path}/{SUCCESS_MARKER}") and not path_exists(spark, f"{path}/{RELOAD_MARKER}")


def complete_parts(spark: SparkSession, path: str) -> list[int]:
    """The numbers of the subfolders ``<name>=<number>`` of ``path`` whose writes have
    completed, rising."""
    folder, fs = _hadoop_path(spark, path)
    names = [entry.getPath().getName() for entry in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(int(name.partition("=")[2]) for name in names if "=" in name and is_complete(spark, f"{path}/{name}"))


_written: set[str] = set()


def remove_written(spark: SparkSession, path: str) -> None:
    """Remove the folder at ``path`` and its subfolders, as far as this process wrote them
    with :func:`write_dataset`.  Anything else stays."""
    for written in [p for p in _written if p == path or p.startswith(f"{path}/")]:
        folder, fs = _hadoop_path(spark, written)
        fs.delete(folder, True)
        _written.discard(written)


def _mark(spark: SparkSession, path: str, marker: str) -> None:
    file, fs = _hadoop_path(spark, f"{path.rstrip('/')}/{marker}")
    fs.create(file, True).close()


# File cap of the cleaning ETL jobs' stored output (at most 8 Parquet files).
ETL_MAX_FILES = 8


def limit_files(df: DataFrame, max_files: int | None) -> DataFrame:
    """``df`` in ``max_files`` output partitions (as it is when None).  The
    shuffle keeps the scan and filter before it fully parallel."""
    return df if max_files is None else df.repartition(max_files)


def write_dataset(
    df: DataFrame,
    path: str,
    max_files: int | None = None,
    mode: str = "errorifexists",
    partition_by: Sequence[str] | None = None,
) -> None:
    """Write ``df`` as Parquet to ``path``, in at most ``max_files`` files
    when given (otherwise one file per task, so large inputs keep their
    parallelism).  An existing target is an error unless the caller passes
    ``mode='overwrite'`` to replace it.  A failed write raises
    ``RuntimeError`` naming the target."""
    writer = limit_files(df, max_files).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    is_new = not path_exists(df.sparkSession, path)
    try:
        writer.parquet(path)
        if is_new:
            _written.add(path)
    except Exception as exc:
        raise RuntimeError(f"writing Parquet to {path} failed: {exc}") from exc


def read_dataset(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a stored dataset, with its own schema unless one is given."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def load_or_build(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    refresh: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Return the stored dataset at ``path`` when it is complete; otherwise
    (no marker, for example after an interrupted write, or ``refresh``) build
    it, store it and return what was stored.

    The returned rows are always read from the store, so a reused store and a
    fresh build give the same table, and a reuse reads no raw data.
    """
    if refresh or not is_complete(spark, path):
        # The folder is this job's own output: a missing marker means an
        # earlier build stopped half-way, so it is replaced, not reused.
        write_dataset(build(), path, max_files=max_files, mode="overwrite")
    return read_dataset(spark, path)


def write_partitioned(
    df: DataFrame,
    path: str,
    by: Sequence[str] = (S.YEAR, S.MONTH),
) -> None:
    """Store ``df`` partitioned by ``by``; a later write replaces exactly the
    partitions it carries and leaves all others untouched (dynamic partition
    overwrite).  Null and invalid key values get partitions of their own.

    Rows are gathered by partition first, so the number of files follows the
    data and not tasks times months; a month with very many rows is still
    split over several tasks.  While months are being replaced a second marker
    says so, so a reload that stops half-way leaves the store incomplete, whatever
    an earlier write has marked."""
    spark = df.sparkSession
    _mark(spark, path, RELOAD_MARKER)
    try:
        (
            df.hint("rebalance", *by)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*by)
            .parquet(path)
        )
    except Exception as exc:
        raise RuntimeError(f"writing partitioned Parquet to {path} failed: {exc}") from exc
    _mark(spark, path, SUCCESS_MARKER)
    marker, fs = _hadoop_path(spark, f"{path.rstrip('/')}/{RELOAD_MARKER}")
    fs.delete(marker, False)


def read_partitioned(spark: SparkSession, path: str, schema: StructType = S.LEG_SCHEMA) -> DataFrame:
    """Read a partitioned store with the table schema, so partition columns
    keep their types, in the schema's column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
