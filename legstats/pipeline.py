"""Batch jobs that store data: the cleaning ETL (optionally sampled), reuse
of a stored output, the partitioned store, the incremental file load and the
validation split.

Each returns what it stored, read back from the store, and the row counts it
observed.  Counts are taken with ``DataFrame.observe`` during the write, so
they cost no extra pass over the data.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from legstats.operators.cleaning import clean_legs, sample_rows
from legstats.plans import quality, traffic
from legstats.plans.sql import CLEAN_LEGS_CTE
from legstats.sources import incremental, store
from legstats.sources.csv_tree import read_csv_tree_by_name

log = logging.getLogger(__name__)


@dataclass
class StoredResult:
    """A job's stored table, read back, and what the job counted."""

    table: DataFrame
    path: str
    counts: dict[str, int] = field(default_factory=dict)


def read_raw_legs(spark: SparkSession, source: str, source_format: str = "parquet", **csv_options) -> DataFrame:
    """Raw legs from a Parquet dataset or a CSV delivery tree, with every
    column that was delivered.  ``csv_options`` (schema, encoding, sep,
    timestamp_format, multi_line) go to :func:`read_csv_tree_by_name`.  No data
    files raises ``FileNotFoundError``."""
    if source_format == "csv":
        return read_csv_tree_by_name(spark, source, **{"schema": None, **csv_options})
    try:
        df = spark.read.parquet(source)
        files = df.inputFiles()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            raise FileNotFoundError(f"no leg data under {source}") from exc
        raise
    if not files:
        raise FileNotFoundError(f"no leg data under {source}")
    return df


def clean_and_store(
    raw: DataFrame,
    output: str,
    fraction: float = 1.0,
    seed: int = 42,
    max_files: int | None = None,
    mode: str = "errorifexists",
) -> StoredResult:
    """Sample (before cleaning), clean and store the legs as Parquet at
    ``output``, in at most ``max_files`` files when given; ``mode='overwrite'``
    replaces an existing output.  Counts: ``input_rows`` (rows after sampling)
    and ``kept_rows`` (rows after the leg-type filter)."""
    spark = raw.sparkSession
    sampled_obs, kept_obs = Observation("sampled"), Observation("kept")
    sampled = sample_rows(raw, fraction, seed).observe(sampled_obs, F.count(F.lit(1)).alias("rows"))
    cleaned = clean_legs(sampled).observe(kept_obs, F.count(F.lit(1)).alias("rows"))
    store.write_dataset(cleaned, output, max_files=max_files, mode=mode)
    counts = {"input_rows": int(sampled_obs.get["rows"]), "kept_rows": int(kept_obs.get["rows"])}
    log.info("%s: %s", output, counts)
    return StoredResult(store.read_dataset(spark, output), output, counts)


def run_etl(
    spark: SparkSession,
    source: str,
    output: str,
    fraction: float = 0.02,
    seed: int = 42,
    source_format: str = "csv",
    max_files: int | None = None,
    mode: str = "errorifexists",
    **csv_options,
) -> dict[str, DataFrame]:
    """The whole batch job: read the delivered legs, sample, clean, store,
    and return the traffic report computed from the stored dataset.
    ``mode='overwrite'`` replaces an existing output; ``csv_options`` are those
    of :func:`read_raw_legs`."""
    raw = read_raw_legs(spark, source, source_format, **csv_options)
    stored = clean_and_store(raw, output, fraction, seed, max_files, mode)
    return traffic.report(stored.table)


def load_or_build_legs(
    spark: SparkSession,
    source: str,
    output: str,
    refresh: bool = False,
    source_format: str = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Stored cleaned legs at ``output`` if complete, else built from
    ``source`` (every row, no sampling), stored and read back."""
    return store.load_or_build(
        spark,
        output,
        lambda: clean_legs(read_raw_legs(spark, source, source_format)),
        refresh=refresh,
        max_files=max_files,
    )


def store_partitioned(spark: SparkSession, legs: DataFrame, output: str) -> DataFrame:
    """Store cleaned legs partitioned by reference year and month and return
    the whole store read back."""
    store.write_partitioned(legs, output)
    return store.read_partitioned(spark, output)


def load_incrementally(
    spark: SparkSession,
    raw: DataFrame,
    output: str,
    files_per_batch: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Load the cleaned rows of each delivered file into ``output``,
    resuming after any stop; returns the committed table."""
    incremental.load_files(spark, raw, output, files_per_batch=files_per_batch, max_batches=max_batches)
    return incremental.read_loaded(spark, output)


def quarantine(raw: DataFrame, output: str) -> StoredResult:
    """Split raw legs into ``valid`` rows (unchanged) and ``quarantined``
    records with the rules they break, storing both under ``output``.
    Counts: rows breaking each rule."""
    spark = raw.sparkSession
    valid_path, bad_path = f"{output}/valid", f"{output}/quarantined"
    rules = [name for name, _ in quality.validation_rules()]
    observed = Observation("reasons")
    flagged = quality.with_reasons(raw).observe(
        observed, *[F.count_if(F.array_contains("reasons", name)).alias(name) for name in rules]
    )
    store.write_dataset(flagged.where(F.size("reasons") == 0).drop("reasons"), valid_path)
    store.write_dataset(quality.quarantined_legs(raw), bad_path)
    counts = {name: int(observed.get[name]) for name in rules}
    log.info("%s: %s", bad_path, counts)
    return StoredResult(store.read_dataset(spark, bad_path), bad_path, counts)


# The rows every cleaning store holds: regular and extra legs, missing
# passengers and cargo as 0, all columns, repeated rows kept.
CLEANED_LEGS_SQL = f"WITH {CLEAN_LEGS_CTE}\nSELECT * FROM clean"
