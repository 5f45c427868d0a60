"""Running totals over a ranking of any length."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legstats.sources.store import read_dataset, write_dataset

_PART = "_part"


def with_running_totals(rows: DataFrame, order: Sequence[Column], measure: str, path: str) -> DataFrame:
    """``rows`` with ``position`` (from 1), ``cumulative`` (``measure`` summed up to and
    including the row) and ``whole`` (over all rows), in ``order``, which must tell any two
    rows apart.

    The rows are dealt out by ranges of the order and stored at ``path``, so that the ranges
    stay what they are.  Each range adds up its own rows; what lies before it comes from one
    total for each range.  No task sees more than its range.
    """
    write_dataset(rows.repartitionByRange(*order).withColumn(_PART, F.spark_partition_id()), path)
    ranged = read_dataset(rows.sparkSession, path)
    totals = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_rows"), F.sum(measure).alias("_sum"))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        _PART,
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum"),
        F.sum("_sum").over(Window.partitionBy()).alias("whole"),
    )
    inside = Window.partitionBy(_PART).orderBy(*order)
    return ranged.join(totals, _PART).select(
        *rows.columns,
        (F.col("_rows") + F.row_number().over(inside)).alias("position"),
        (F.col("_sum") + F.sum(measure).over(inside.rowsBetween(Window.unboundedPreceding, 0))).alias("cumulative"),
        "whole",
    )
