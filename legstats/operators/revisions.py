"""Merging published corrections into the leg table.

A revision either replaces the three revisable fields of a leg ('U': code,
paying passengers and paid cargo, nulls included) or withdraws it ('D').  Per
leg only the latest revision counts: latest publication time, ties broken by
the larger revision id.  The merge is a pure function of the legs and the set
of revisions, so running it again with the same revisions changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legstats import schema as S

#: Column that holds the latest revision of a leg.
LATEST = "_latest"


def latest_revisions(revisions: DataFrame, until: dt.datetime | str | None = None) -> DataFrame:
    """One row per revised leg: ``(id_basica, _latest)`` where ``_latest`` is
    the struct of its winning revision.  ``until`` keeps only revisions
    published at or before that instant.

    The winner is the maximum of a struct led by (publication time, revision
    id), a partial + final aggregate on the leg id: each task keeps one
    candidate per leg before the shuffle, however many revisions a leg has.
    """
    if until is not None:
        revisions = revisions.where(F.col(S.PUBLISHED) <= F.lit(until).cast("timestamp"))
    order = F.struct(
        F.col(S.PUBLISHED).alias("published"),
        F.col(S.REVISION_ID).alias("revision_id"),
        F.col(S.OPERATION).alias("operation"),
        *[F.col(c).alias(c) for c in S.REVISED_FIELDS],
    )
    return revisions.groupBy(S.ID).agg(F.max(order).alias(LATEST))


def revised(legs: DataFrame) -> DataFrame:
    """``legs`` (with ``_latest``, null where a leg has no revision) as their revisions
    leave them: withdrawn legs dropped, revisable fields of updated ones replaced."""
    operation = F.col(f"{LATEST}.operation")
    updated = operation == S.UPDATE
    return legs.where(operation.isNull() | (operation != S.DELETE)).select(
        *[
            F.when(updated, F.col(f"{LATEST}.{c}")).otherwise(F.col(c)).alias(c) if c in S.REVISED_FIELDS else F.col(c)
            for c in legs.columns
            if c != LATEST
        ]
    )


def apply_revisions(legs: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply each leg's latest revision.  Revisions of legs that are not in ``legs``
    are ignored.  Column order is kept."""
    return revised(legs.join(latest, S.ID, "left").select(*legs.columns, LATEST))
