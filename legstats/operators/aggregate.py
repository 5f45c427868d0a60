"""Aggregation, ranking and reshaping operators.

Every grouping here is a partial + final hash aggregate: each task sums its
own rows before the shuffle, so a key that holds a third of the table sends
one partial row per task, not a third of the table, across the network.
Rankings are ``orderBy + limit`` (TakeOrderedAndProject: a bounded top-k per
task, merged on one task) or ``row_number`` windows whose filter Spark turns
into a partial WindowGroupLimit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legstats.functions import percent


#: In a table of totals, how many of the original rows each row stands for.
ROWS = "_rows"


def row_count(df: DataFrame) -> Column:
    """Counts the rows of ``df``, or those that its rows stand for."""
    return F.coalesce(F.sum(ROWS), F.lit(0)) if ROWS in df.columns else F.count(F.lit(1))


def ranking_order(total: str, keys: Sequence[str]) -> list[Column]:
    """Largest total first; ties by each key ascending, nulls last."""
    return [F.col(total).desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]


def totals_by(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    total: str = "total",
    count: str | None = None,
    names: dict[str, str] | None = None,
) -> DataFrame:
    """Sum ``measure`` per group of ``keys`` (null is a group of its own), and
    optionally count the group's rows into ``count``.  ``names`` renames keys."""
    names = names or {}
    aggs = [F.sum(measure).alias(total)]
    if count:
        aggs.append(row_count(df).alias(count))
    grouped = df.groupBy(*[F.col(k).alias(names.get(k, k)) for k in keys]).agg(*aggs)
    return grouped


def grand_total(df: DataFrame, measure: str, total: str = "total") -> DataFrame:
    """One row with the sum of ``measure``; 0 (not null) for empty input."""
    return df.agg(F.coalesce(F.sum(measure), F.lit(0)).cast("long").alias(total))


def top_k(df: DataFrame, total: str, keys: Sequence[str], k: int) -> DataFrame:
    """The ``k`` rows with the largest ``total``; ties by keys ascending, nulls last."""
    return df.orderBy(*ranking_order(total, keys)).limit(k)


def rank_within(
    df: DataFrame,
    groups: Sequence[str],
    total: str,
    keys: Sequence[str],
    rank: str = "rank",
    k: int | None = None,
) -> DataFrame:
    """Number rows 1, 2, 3... within each group by descending ``total``, ties
    by keys ascending with nulls last; keep the first ``k`` when given."""
    w = Window.partitionBy(*groups).orderBy(*ranking_order(total, keys))
    ranked = df.withColumn(rank, F.row_number().over(w))
    return ranked.where(F.col(rank) <= k) if k is not None else ranked


def with_share(
    df: DataFrame,
    part: str,
    denominator: DataFrame,
    total: str,
    share: str,
    digits: int = 2,
) -> DataFrame:
    """Add ``share = 100 * part / total``, rounded half away from zero.

    ``denominator`` is a one-row table holding the total; it is joined as a
    one-row broadcast, never collected to the driver.  Per-group totals are
    window sums over the (small) aggregate instead, see the yearly shares.
    The share is null where the total is 0.
    """
    joined = df.crossJoin(F.broadcast(denominator))
    return joined.withColumn(share, percent(F.col(part), F.col(total), digits)).drop(total)


def stack_endpoints(
    df: DataFrame,
    ends: Sequence[str],
    column: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per end of each input row: ``ends`` stacked into ``column``
    beside ``keep``.  One scan, duplicates kept (a same-airport leg gives two
    equal rows), nulls kept."""
    exploded = F.explode(F.array(*[F.col(e) for e in ends])).alias(column)
    return df.select(exploded, *[F.col(c) for c in keep])


def top_k_with_rest(
    totals: DataFrame,
    key: str,
    total: str,
    k: int,
    rest_label: str,
    share: str,
    flag: str = "is_other",
    digits: int = 2,
) -> DataFrame:
    """Top ``k`` groups plus one remainder row labelled ``rest_label``.

    The remainder is the grand total minus the top totals, taken from global
    aggregates so that it exists (at 0) for k or fewer groups and for empty
    input.  ``flag`` separates it from a real group of the same name.
    """
    top = top_k(totals, total, [key], k).withColumn(flag, F.lit(False))
    overall = totals.agg(F.coalesce(F.sum(total), F.lit(0)).cast("long").alias("_grand"))
    top_sum = top.agg(F.coalesce(F.sum(total), F.lit(0)).cast("long").alias("_top"))
    rest = overall.crossJoin(top_sum).select(
        F.lit(rest_label).alias(key),
        (F.col("_grand") - F.col("_top")).alias(total),
        F.lit(True).alias(flag),
    )
    rows = top.unionByName(rest)
    shared = rows.crossJoin(F.broadcast(overall)).withColumn(
        share, percent(F.col(total), F.col("_grand"), digits)
    )
    order = [F.col(flag).asc()] + ranking_order(total, [key])
    return shared.select(key, total, share, flag).orderBy(*order)


def to_metric_rows(row: DataFrame, metric: str = "metric", value: str = "value") -> DataFrame:
    """Turn a one-row table into ``(metric, value)`` rows, values as doubles,
    in column order; nulls stay null."""
    cast = row.select(*[F.col(c).cast("double").alias(c) for c in row.columns])
    return cast.unpivot([], row.columns, metric, value)
