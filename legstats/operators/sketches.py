"""Approximate, mergeable summaries.

* Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``): one
  fixed-size sketch per group, merged map-side and across tasks.
* Quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna summary
  with a chosen relative rank error).
* Frequent items use a Misra-Gries summary: every task keeps at most ``m``
  counters over its Arrow batches, the per-task summaries are merged with a
  sum shuffle, and each count is an underestimate by at most ``N / (m + 1)``
  (Agarwal et al., "Mergeable Summaries", 2012).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legstats.operators.aggregate import top_k

# log2 of the HLL register count: 2**14 registers give a relative standard
# error near 0.8%.
HLL_LG_K = 14


def approx_distinct(df: DataFrame, groups: Sequence[str], columns: Sequence[str], name: str) -> DataFrame:
    """Estimated number of distinct non-null ``columns`` tuples per group,
    from one HyperLogLog sketch per group."""
    if len(columns) == 1:
        key = F.col(columns[0])
    else:
        known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
        key = F.when(known, F.concat_ws("\u0001", *[F.col(c).cast("string") for c in columns]))
    sketches = df.groupBy(*groups).agg(F.hll_sketch_agg(key, HLL_LG_K).alias("_sketch"))
    return sketches.select(*groups, F.hll_sketch_estimate("_sketch").alias(name))


def approx_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    quantiles: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles of ``value`` per group; each result is a value
    of the group.  Rank error is at most ``1 / accuracy`` of the group size."""
    q = F.percentile_approx(value, list(quantiles), accuracy)
    agg = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"), q.alias("_q"))
    return agg.select(*groups, "_n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def frequent_items(df: DataFrame, keys: Sequence[str], capacity: int = 2000) -> DataFrame:
    """Misra-Gries estimates of the most frequent ``keys`` tuples (nulls are
    values): ``(keys..., estimate)``.

    Each task summarises its own rows in at most ``capacity`` counters, so
    task memory stays bounded whatever the data size or skew; the merged
    estimate of any item is below its true count by at most
    ``rows / (capacity + 1)``.
    """
    key_fields = [df.schema[k] for k in keys]
    out_schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in key_fields] + [T.StructField("_count", T.LongType())]
    )
    names = list(keys)

    # The task function refers to nothing of this package, so executors only
    # need pandas to run it.
    def shrink(counts: dict) -> dict:
        """At most ``capacity`` counters: subtract the (capacity+1)-th largest
        count from all and drop those left at 0 or below."""
        if len(counts) <= capacity:
            return counts
        cut = sorted(counts.values(), reverse=True)[capacity]
        return {k: v - cut for k, v in counts.items() if v > cut}

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        for batch in batches:
            sizes = batch.groupby(names, dropna=False, sort=False).size()
            for key, n in sizes.items():
                k = key if isinstance(key, tuple) else (key,)
                k = tuple(None if (v is None or v != v) else v for v in k)
                counts[k] = counts.get(k, 0) + int(n)
            counts = shrink(counts)
        rows = [list(k) + [v] for k, v in counts.items()]
        yield pd.DataFrame(rows, columns=names + ["_count"]) if rows else pd.DataFrame(
            {c: pd.Series(dtype=object) for c in names} | {"_count": pd.Series(dtype="int64")}
        )

    partial = df.select(*keys).mapInPandas(summarise, out_schema)
    return partial.groupBy(*keys).agg(F.sum("_count").alias("estimate"))


def approx_top_items(df: DataFrame, keys: Sequence[str], k: int = 10, capacity: int = 2000) -> DataFrame:
    """The ``k`` items with the largest Misra-Gries estimates, ties by keys."""
    return top_k(frequent_items(df, keys, capacity), "estimate", keys, k)
