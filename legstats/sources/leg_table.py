"""A stored leg table that takes published revisions as upserts, merged on read.

Layout of a table at ``path``:

* ``path/rows/generation=<g>/`` - all legs, one row per record, as delivered, each with
  the latest revision known when the generation was written;
* ``path/changes/generation=<g>/version=<v>/`` - the revisions merged since, one row per
  revised leg and merge.

A merge writes as many rows as it has revisions and touches nothing else.  Readers take
the newest complete generation and join each leg with the latest of its revisions, so
neither the order of merges nor repeating one matters.  When the changes have grown to a
share of the legs they are compacted: folded into a new generation.

A folder counts only once its write has completed, so a merge or compaction that stops
anywhere leaves the table as it was and can simply be run again.  One job writes at a time;
any number may read.

Withdrawn legs stay in the table with the revision that withdrew them: a later one can
restore them, and an older one that arrives late changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legstats import schema as S
from legstats.operators.cleaning import clean_legs, dedupe_records
from legstats.operators.revisions import LATEST, latest_revisions, revised
from legstats.sources import store

#: Changed legs, as a share of all legs, from which on a merge compacts the table.
COMPACT_FROM = 0.1


def _generation(spark: SparkSession, path: str) -> int:
    return max(store.complete_parts(spark, f"{path}/rows"))


def _changes(spark: SparkSession, path: str, generation: int) -> DataFrame | None:
    """The latest revision of every leg changed since ``generation`` was written."""
    folder = f"{path}/changes/generation={generation}"
    parts = [f"{folder}/version={version}" for version in store.complete_parts(spark, folder)]
    return spark.read.parquet(*parts).groupBy(S.ID).agg(F.max(LATEST).alias(LATEST)) if parts else None


def _merged(spark: SparkSession, path: str, generation: int) -> DataFrame:
    """All legs as delivered, each with its latest revision."""
    rows = spark.read.parquet(f"{path}/rows/generation={generation}")
    changes = _changes(spark, path, generation)
    if changes is None:
        return rows
    newer = changes.withColumnRenamed(LATEST, "_newer")
    return rows.join(newer, S.ID, "left").withColumn(LATEST, F.greatest(LATEST, "_newer")).select(rows.columns)


def create_leg_table(legs: DataFrame, path: str) -> None:
    """Store ``legs`` as a new table, one row per record."""
    no_revision = latest_revisions(legs.sparkSession.createDataFrame([], S.REVISION_SCHEMA)).schema[LATEST].dataType
    rows = dedupe_records(legs).withColumn(LATEST, F.lit(None).cast(no_revision))
    store.write_dataset(rows, f"{path}/rows/generation=0")


def merge_revisions(revisions: DataFrame, path: str, version: int, compact_from: float = COMPACT_FROM) -> None:
    """Upsert ``revisions`` into the table as merge number ``version``.

    Per leg the latest revision wins, of these and of all merged before.  Revisions of
    legs that the table lacks have no effect.
    """
    spark = revisions.sparkSession
    generation = _generation(spark, path)
    changes = f"{path}/changes/generation={generation}"
    store.write_dataset(latest_revisions(revisions), f"{changes}/version={version}", mode="overwrite")
    changed = spark.read.parquet(*[f"{changes}/version={v}" for v in store.complete_parts(spark, changes)]).count()
    if changed > compact_from * spark.read.parquet(f"{path}/rows/generation={generation}").count():
        compact(spark, path)


def compact(spark: SparkSession, path: str) -> None:
    """Fold all changes into a new generation of the table.

    The generation before stays for jobs that are reading it.  Older ones go if this
    process wrote them; those of earlier processes are left to the table's owner.
    """
    generation = _generation(spark, path)
    store.write_dataset(_merged(spark, path, generation), f"{path}/rows/generation={generation + 1}", mode="overwrite")
    for old in range(generation):
        for kind in ("rows", "changes"):
            store.remove_written(spark, f"{path}/{kind}/generation={old}")


def current_legs(spark: SparkSession, path: str) -> DataFrame:
    """The table's legs as revised so far, without withdrawn ones, cleaned."""
    legs = clean_legs(revised(_merged(spark, path, _generation(spark, path))))
    known = [c for c in S.LEG_COLUMNS if c in legs.columns]
    return legs.select(*known, *(c for c in legs.columns if c not in known))
