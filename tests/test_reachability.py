"""Critical airports and earliest arrivals against plain versions in the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest

from legstats import jobs
from legstats import schema as S
from legstats.plans import reachability
from legstats.sources.tables import read_legs


def groups(airports: set[str], links: set[tuple[str, str]]) -> list[set[str]]:
    found, left = [], set(airports)
    while left:
        group, new = set(), {left.pop()}
        while new:
            group |= new
            new = {b for a, b in links | {(b, a) for a, b in links} if a in new and b in airports} - group
        found.append(group)
        left -= group
    return found


@pytest.mark.parametrize("seed", range(30))
def test_separations_equal_closing_each_airport(seed):
    rng = random.Random(seed)
    names = "ABCDEFGHIJKL"
    links = {tuple(sorted(rng.sample(names, 2))) for _ in range(rng.randint(1, 16))}
    airports = {end for link in links for end in link}
    expected = set()
    for group in groups(airports, links):
        for closed in group:
            parts = sorted(map(len, groups(group - {closed}, links)))
            if len(parts) > 1:
                expected.add((closed, len(parts), sum(parts[:-1])))
    assert set(reachability.separations(sorted(links))) == expected


def test_critical_airports_of_a_month(spark):
    """Made-up legs: B joins A, C and D; the lower-case copy and the unknown airport change nothing."""
    rows = [(1, "0", 2020, 1, "A", "B"), (2, "0", 2020, 1, "b ", "C"), (3, "2", 2020, 1, "D", "B"), (4, "0", 2020, 1, "c", "D"),
            (5, "0", 2020, 1, "C", "ZZZZ"), (6, "9", 2020, 1, "A", "C"), (7, "0", 2020, 2, "A", None), (8, "0", None, 1, "A", "B")]
    legs = spark.createDataFrame(rows, f"{S.ID} long, {S.LEG_CODE} string, {S.YEAR} int, {S.MONTH} int, {S.ORIGIN} string, {S.DESTINATION} string")
    assert [tuple(r) for r in reachability.critical_airports_by_month(legs).collect()] == [(2020, 1, "B", 2, 1)]
    assert reachability.critical_airports_by_month(legs.limit(0)).collect() == []


def test_earliest_arrivals_equal_one_pass_in_time_order(spark, sf001):
    # A leg arrives after it leaves, so legs in order of departure settle every airport once.
    start = reachability.JOURNEY_START
    legs = read_legs(spark, sf001).where("cd_di IN ('0', '2') AND nr_passag_pagos > 0 AND dt_chegada_real > dt_partida_real")
    flown = legs.selectExpr(
        "id_basica", "upper(trim(sg_icao_origem)) AS o", "upper(trim(sg_icao_destino)) AS d",
        "unix_micros(dt_partida_real) AS l", "unix_micros(dt_chegada_real) AS a",
    ).where("o <> 'ZZZZ' AND d <> 'ZZZZ'").distinct().toPandas().sort_values("l")
    hub = flown["o"].value_counts().sort_index().idxmax()
    begin = int(start.timestamp()) * 1_000_000
    expected = {hub: begin}
    for leg in flown[flown["l"] >= begin].itertuples():
        if expected.get(leg.o, leg.l + 1) <= leg.l:
            expected[leg.d] = min(leg.a, expected.get(leg.d, leg.a))
    found = jobs.earliest_arrival_from_hub(spark, sf001).selectExpr("airport", "unix_micros(arrived_at) AS at").collect()
    assert len(found) == len(expected) > 10
    assert {r["airport"]: r["at"] for r in found} == expected


def test_earliest_arrivals_without_legs(spark, sf001):
    none = read_legs(spark, sf001).limit(0)
    assert reachability.earliest_arrival_from_hub(none).collect() == []
    at = datetime(2021, 1, 1, tzinfo=timezone.utc) + timedelta(hours=1)
    assert [r["airport"] for r in reachability.earliest_arrival_from_hub(none, at, "SBGR").collect()] == ["SBGR"]
