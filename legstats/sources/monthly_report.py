"""A stored monthly report per carrier that is kept right while legs and their revisions
keep arriving.

Layout at ``path``:

* ``path/legs/round=<n>/``, sorted by month, and ``path/revisions/round=<n>/`` - what
  arrived, with only the columns that the report needs;
* ``path/report/version=<v>/`` - the report's rows for the months that one refresh touched.

A refresh computes the months anew that have new legs or legs with new revisions, from the
stored legs of those months alone, and leaves all others as they are.  Sums are never
corrected by differences, so no rounding errors build up.  Readers take each month from the
newest version that has it.

A folder counts only once its write has completed: a refresh that stops anywhere leaves the
report as it was, and repeating one changes nothing.  Rounds may hold anything: copies of
legs, revisions that come before their leg, or nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from legstats import schema as S
from legstats.operators.cleaning import clean_legs, dedupe_records
from legstats.operators.revisions import apply_revisions, latest_revisions
from legstats.sources import store

_PERIOD, _VERSION = "period", "version"
_LEG_COLUMNS = [S.ID, S.YEAR, S.MONTH, S.CARRIER, S.LEG_CODE, S.PASSENGERS, S.CARGO]
_LEGS = StructType([*[S.LEG_SCHEMA[c] for c in _LEG_COLUMNS], StructField(_PERIOD, StringType())])
_REPORT = "year int, month int, carrier string, total_passengers long, total_cargo_kg double, total_legs long, period string"


def _arrived(spark: SparkSession, path: str, kind: str, schema: StructType) -> DataFrame:
    folder = f"{path}/{kind}"
    rounds = [f"{folder}/round={number}" for number in store.complete_parts(spark, folder)]
    return spark.read.schema(schema).option("basePath", folder).parquet(*rounds).select(schema.fieldNames())


def refresh(legs: DataFrame, revisions: DataFrame, path: str, number: int) -> None:
    """Take in round ``number``: newly delivered ``legs`` and newly published ``revisions``."""
    spark = legs.sparkSession
    period = F.concat_ws("-", *[F.coalesce(F.col(c).cast("string"), F.lit("none")) for c in (S.YEAR, S.MONTH)])
    new = legs.select(*_LEG_COLUMNS).withColumn(_PERIOD, period)
    by_month = new.repartitionByRange(_PERIOD).sortWithinPartitions(_PERIOD)
    store.write_dataset(by_month, f"{path}/legs/round={number}", mode="overwrite")
    store.write_dataset(revisions, f"{path}/revisions/round={number}", mode="overwrite")

    all_legs = _arrived(spark, path, "legs", _LEGS)
    all_revisions = _arrived(spark, path, "revisions", revisions.schema)
    revised = all_legs.join(revisions.select(S.ID).distinct(), S.ID, "left_semi")
    # One short text for each touched month, so that the scan skips the others.
    touched = [row[0] for row in new.select(_PERIOD).union(revised.select(_PERIOD)).distinct().collect()]
    if not touched:
        return
    current = apply_revisions(dedupe_records(all_legs.where(F.col(_PERIOD).isin(touched))), latest_revisions(all_revisions))
    groups = [F.col(S.YEAR).alias("year"), F.col(S.MONTH).alias("month"), F.col(S.CARRIER).alias("carrier"), F.col(_PERIOD)]
    rows = clean_legs(current).groupBy(*groups).agg(
        F.sum(S.PASSENGERS).alias("total_passengers"), F.sum(S.CARGO).alias("total_cargo_kg"), F.count(F.lit(1)).alias("total_legs")
    )
    # A month that has lost all its legs still needs a row, to replace its earlier ones.
    seen = spark.createDataFrame([(None, None, None, 0, 0.0, 0, name) for name in touched], _REPORT)
    version = max(store.complete_parts(spark, f"{path}/report"), default=-1) + 1
    store.write_dataset(rows.unionByName(seen).coalesce(1), f"{path}/report/{_VERSION}={version}", mode="overwrite")


def current_report(spark: SparkSession, path: str) -> DataFrame:
    """``(year, month, carrier, total_passengers, total_cargo_kg, total_legs)`` of all legs
    so far, cleaned and as revised, one row for each group that has a leg left."""
    versions = [f"{path}/report/{_VERSION}={version}" for version in store.complete_parts(spark, f"{path}/report")]
    rows = spark.read.schema(f"{_REPORT}, {_VERSION} int").option("basePath", f"{path}/report").parquet(*versions)
    newest = F.max(_VERSION).over(Window.partitionBy(_PERIOD))
    kept = rows.withColumn("newest", newest).where((F.col(_VERSION) == F.col("newest")) & (F.col("total_legs") > 0))
    return kept.drop(_PERIOD, _VERSION, "newest")
