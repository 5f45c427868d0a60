"""Clusters of vectors against a plain version."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from legstats.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster int, vector string"


def plain_clusters(rows, clusters, rounds, dimensions):
    kept = []
    for vec_id, vector, *_ in rows:
        if vector is not None and len(vector) == dimensions and all(x is not None and math.isfinite(x) for x in vector):
            kept.append((vec_id, [math.floor(64 * x) for x in vector]))
    named = [row for row in kept if row[0] is not None]
    middle = [v for _, v in sorted(named, key=lambda row: (hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(), row[1]))][:clusters]

    def place(vector):
        return min((sum((x - c) ** 2 for x, c in zip(vector, m, strict=True)), i) for i, m in enumerate(middle))

    for _ in range(rounds):
        members = [[] for _ in middle]
        for _, vector in kept:
            members[place(vector)[1]].append(vector)
        middle = [[sum(x) // len(own) for x in zip(*own, strict=True)] if own else m for own, m in zip(members, middle, strict=True)]
    placed = [(vec_id, *place(vector)[::-1]) for vec_id, vector in kept]
    spread = [sum(d for _, c, d in placed if c == i) for i in range(len(middle))]
    digests = [hashlib.sha256(",".join(map(str, m)).encode()).hexdigest() for m in middle]
    return [(i, c, d, spread[c], sum(spread), digests[c]) for i, c, d in placed]


def made_up_vectors(amount: int):
    random.seed(amount)
    rows = [(i, [random.choice((-1, 0, 1.5)) + random.gauss(0, 0.2) for _ in range(6)], 1, "x") for i in range(amount)]
    odd = [None, [], [1.0] * 5, [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [1.0] * 5 + [float("inf")]]
    return rows + [(1000 + i, vector, 1, "x") for i, vector in enumerate(odd)] + [(None, [0.5] * 6, 1, "x")] + rows[:5]


@pytest.mark.parametrize(("amount", "clusters"), [(200, 7), (12, 5), (0, 3)])
def test_clusters(spark, amount, clusters):
    rows = made_up_vectors(amount)
    if not amount:  # nothing but vectors that can't be used
        rows = rows[:6]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    stored = [(*row[:2], *row[2:]) for row in table.collect()]  # as single-precision numbers
    found = centroids.clustered(table, clusters=clusters, rounds=3, dimensions=6).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(plain_clusters(stored, clusters, 3, 6), key=repr)


def test_components_too_large_for_exact_distances_are_an_error(spark):
    table = spark.createDataFrame([(1, [1e30, 0.0])], "vec_id long, embedding array<float>")
    with pytest.raises(Exception, match="exceeds"):
        centroids.clustered(table, dimensions=2).collect()
