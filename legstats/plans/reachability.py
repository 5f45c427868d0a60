"""What flights connect: airports that hold a month's network together, and how soon
each airport can be reached from the busiest one."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legstats import schema as S
from legstats.functions import trimmed_code, valid_month, valid_year
from legstats.operators.cleaning import keep_codes

#: When journeys may start.
JOURNEY_START = datetime(2020, 1, 1, tzinfo=timezone.utc)


def _known_ends(legs: DataFrame) -> DataFrame:
    """Regular and extra legs between two known airports, as ``origin`` and ``destination``."""
    ends = keep_codes(legs).withColumn("origin", trimmed_code(S.ORIGIN)).withColumn("destination", trimmed_code(S.DESTINATION))
    return ends.where((F.col("origin") != S.UNKNOWN_AIRPORT) & (F.col("destination") != S.UNKNOWN_AIRPORT))


def separations(links: list[tuple[str, str]]) -> Iterator[tuple[str, int, int]]:
    """``(airport, parts, cut_off)`` of every airport whose removal splits its group.

    One depth-first walk: an airport reached from ``v`` stays connected without ``v`` only
    if a link leads from it, or from what was reached through it, to before ``v``.
    """
    near: dict[str, list[str]] = {}
    for a, b in links:
        near.setdefault(a, []).append(b)
        near.setdefault(b, []).append(a)
    order: dict[str, int] = {}
    for root in near:
        if root in order:
            continue
        order[root] = len(order)
        first, earliest, size = order[root], {root: order[root]}, {root: 1}
        split: dict[str, list[int]] = {}
        path = [(root, iter(near[root]))]
        while path:
            here, links_left = path[-1]
            for other in links_left:
                if other not in order:
                    order[other] = earliest[other] = len(order)
                    size[other] = 1
                    path.append((other, iter(near[other])))
                    break
                earliest[here] = min(earliest[here], order[other])
            else:
                path.pop()
                if path:
                    parent = path[-1][0]
                    size[parent] += size[here]
                    earliest[parent] = min(earliest[parent], earliest[here])
                    if earliest[here] >= order[parent]:
                        split.setdefault(parent, []).append(size[here])
        others = len(order) - first - 1
        for airport, parts in split.items():
            rest = others - sum(parts)
            parts = parts + [rest] if rest else parts
            if len(parts) > 1:
                yield airport, len(parts), others - max(parts)


def critical_airports_by_month(legs: DataFrame) -> DataFrame:
    """Per valid month, the airports whose closure splits their group: ``parts`` left and
    the airports ``cut_off_airports`` outside the largest.

    A month's links are its distinct airport pairs, however many legs fly them; each
    month is walked on its own.
    """
    links = (
        _known_ends(legs.where(valid_year(S.YEAR) & valid_month(S.MONTH)))
        .where(F.col("origin") != F.col("destination"))
        .select(
            F.col(S.YEAR).alias("year"),
            F.col(S.MONTH).alias("month"),
            F.least("origin", "destination").alias("a"),
            F.greatest("origin", "destination").alias("b"),
        )
        .distinct()
    )

    def walk(key: tuple, month: pd.DataFrame) -> pd.DataFrame:
        found = [(*key, *row) for row in separations(list(zip(month["a"], month["b"], strict=True)))]
        return pd.DataFrame(found, columns=["year", "month", "airport", "parts", "cut_off_airports"])

    return links.groupBy("year", "month").applyInPandas(
        walk, "year int, month int, airport string, parts long, cut_off_airports long"
    )


def earliest_arrival_from_hub(legs: DataFrame, start: datetime = JOURNEY_START, airport: str | None = None) -> DataFrame:
    """``(airport, arrived_at)``: the earliest arrival by legs with passengers, on a journey
    that starts at ``airport`` (default: the origin with the most such legs) at ``start``.

    Each step lets only the airports whose arrival improved pass it on along the legs that
    leave them later, until nothing improves.  Results of a step hold one row per airport.
    """
    left, arrived = F.col(S.DEPARTED), F.col(S.ARRIVED)
    flown = _known_ends(legs.where((F.col(S.PASSENGERS) > 0) & (arrived > left))).select(
        S.ID, "origin", "destination", left.alias("left"), arrived.alias("arrived")
    )
    if airport is None:
        busiest = flown.groupBy("origin").agg(F.count_distinct(S.ID).alias("legs")).orderBy(F.desc("legs"), "origin").first()
        if busiest is None:
            return legs.sparkSession.createDataFrame([], "airport string, arrived_at timestamp")
        airport = busiest["origin"]
    later = flown.where(F.col("left") >= F.lit(start)).drop(S.ID).distinct().checkpoint()
    source = legs.sparkSession.range(1).select(F.lit(airport).alias("airport"), F.lit(start).cast("timestamp").alias("arrived_at"))
    reached = improved = source.checkpoint()
    while not improved.isEmpty():
        offers = (
            later.join(improved, (F.col("origin") == F.col("airport")) & (F.col("left") >= F.col("arrived_at")))
            .groupBy(F.col("destination").alias("airport"))
            .agg(F.min("arrived").alias("offer"))
        )
        merged = (
            reached.join(offers, "airport", "full")
            .select(
                "airport",
                F.least("arrived_at", "offer").alias("arrived_at"),
                (F.col("arrived_at").isNull() | (F.col("offer") < F.col("arrived_at"))).alias("improved"),
            )
            .checkpoint()
        )
        reached = merged.drop("improved")
        improved = merged.where("improved").drop("improved")
    return reached
