"""Reading the corpus tables and keeping intermediate results.

Intermediate results go to the session's shared folder as Parquet, so a lost
executor rereads them instead of recomputing everything before them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from legstats.sources.tables import fresh_dir, read_table


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder in the shared folder, and reread."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def whole_keys(batches: Iterator[pa.RecordBatch], rows: int = 1 << 16) -> Iterator[pa.Table]:
    """``batches``, sorted by their first column, as tables of about ``rows`` rows
    that hold every row of each of their keys."""
    held, amount = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        amount += batch.num_rows
        if amount < rows or held[0].column(0)[0] == batch.column(0)[-1]:
            continue
        table = pa.Table.from_batches(held)
        last = pc.index(table.column(0), batch.column(0)[-1]).as_py()
        yield table.slice(0, last)
        held = table.slice(last).to_batches()
        amount = table.num_rows - last
    if held:
        yield pa.Table.from_batches(held)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")
