"""Row-level operators: sampling, the leg-type filter, measure filling,
range filters and record deduplication."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legstats import schema as S


def sample_rows(df: DataFrame, fraction: float = 0.02, seed: int = 42) -> DataFrame:
    """Bernoulli sample without replacement: each row kept with ``fraction``.

    The same seed keeps the same rows only for the same input partitioning.
    A fraction of 1.0 returns the input untouched, which keeps filters pushed
    into the scan; a fraction outside [0, 1] is an error.  Totals computed on a
    sample are not scaled back up.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"sample fraction must lie in [0, 1], got {fraction}")
    if fraction == 1.0:
        return df
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def keyed_sample(
    df: DataFrame, key: str = S.ID, fraction: float = 0.02, seed: int = 42
) -> DataFrame:
    """Sample decided by a hash of the seed and a record key.

    A row is kept when the first 32 bits of ``md5('<seed>|<key>')`` fall below
    ``fraction * 2**32``.  Copies of a record share the key, so they are kept
    or dropped together, and neither partitioning nor file layout changes the
    result.  The threshold is compared as 8 lower-case hex digits.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"sample fraction must lie in [0, 1], got {fraction}")
    threshold = format(min(int(fraction * 2**32), 2**32 - 1), "08x")
    digest = F.md5(F.concat(F.lit(f"{seed}|"), F.col(key).cast("string")))
    keep = F.substring(digest, 1, 8) < F.lit(threshold)
    if fraction >= 1.0:
        return df
    return df.where(keep)


def is_kept_code(code: Column | str = S.LEG_CODE, codes: Sequence[str] = S.KEPT_CODES) -> Column:
    """True when the leg-type code, read as text exactly as written, is kept.

    No trimming: ``'02'``, ``' 2'`` and ``'2.0'`` are different codes.  Null is
    never kept.
    """
    c = F.col(code) if isinstance(code, str) else code
    return F.coalesce(c.cast("string").isin(list(codes)), F.lit(False))


def keep_codes(df: DataFrame, codes: Sequence[str] = S.KEPT_CODES, column: str = S.LEG_CODE) -> DataFrame:
    """Keep regular and extra legs (codes '0' and '2' by default)."""
    return df.where(F.col(column).cast("string").isin(list(codes)))


def fill_measures(df: DataFrame, measures: Iterable[str] = S.FILLED_MEASURES) -> DataFrame:
    """Count missing measures as zero.

    Null, and for floating columns NaN, become 0 of the column's own type.
    A measure absent from the table is skipped, so narrow tables clean too.
    """
    present = [m for m in measures if m in df.columns]
    if not present:
        return df
    return df.na.fill(0, subset=present)


def clean_legs(df: DataFrame) -> DataFrame:
    """The cleaning every analysis starts from: the leg-type filter, then the
    measure fill.  Repeated rows are kept; nothing else changes."""
    return fill_measures(keep_codes(df))


def keep_range(df: DataFrame, column: str = S.YEAR, low: int = 2018, high: int = 2024) -> DataFrame:
    """Rows whose ``column`` lies between ``low`` and ``high``, both included;
    nulls dropped.  The bare column comparison reaches the Parquet scan."""
    return df.where(F.col(column).between(low, high))


def drop_null_keys(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Remove result rows with a null in any of ``subset`` (all columns when
    None), as charts need."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def dedupe_records(df: DataFrame, key: str = S.ID) -> DataFrame:
    """One row per record key.

    Re-delivered copies of a record are equal in every column, so any one of
    them can stay.  The first row per key is kept with a ``row_number``
    window; Spark plans its filter as a partial WindowGroupLimit, so copies
    that meet in the same input partition collapse before the one shuffle on
    the key, and no wide aggregate buffer is built.
    """
    first = Window.partitionBy(key).orderBy(F.lit(1))
    return df.withColumn("_copy", F.row_number().over(first)).where(F.col("_copy") == 1).drop("_copy")


def stage_counts(raw: DataFrame, code: str = S.LEG_CODE) -> DataFrame:
    """One row ``(input_rows, kept_rows)``: rows read and rows the leg-type
    filter keeps, in a single pass."""
    return raw.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(is_kept_code(code)).alias("kept_rows"),
    )
