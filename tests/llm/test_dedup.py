"""Exact copies, near-duplicates and repeated passages against plain versions."""

from __future__ import annotations

import hashlib
import random
import string
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from legstats.llm import exact_dedup, repeats, simhash
from legstats.llm.components import components
from legstats.llm.tables import whole_keys

#: The second "hash" and "bits" columns clash with names the operators use.
SCHEMA = "doc_id long, text string, hash string, bits int, n_chars long"


def table(spark, texts: dict[int, str | None]):
    rows = [(i, t, "x", 1, len(t or "")) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def made_up_texts() -> dict[int, str | None]:
    """Invented texts: copies, near copies, shared passages, empty and long ones."""
    random.seed(7)
    words = ["".join(random.choices("abcdefgé", k=random.randint(2, 6))) for _ in range(300)]
    texts: dict[int, str | None] = {i: " ".join(random.choices(words, k=random.randint(1, 120))) for i in range(10, 90)}
    passage = " ".join(random.choices(words, k=40))
    for i in range(10, 40, 3):
        texts[i] = f"{texts[i]} {passage}\n{texts[i + 1]}"
    texts |= {i: texts[20].upper() for i in range(100, 140)}
    texts |= {i: f"{texts[30]} {words[i]}" for i in range(140, 170)}
    texts |= {1: None, 2: "", 3: " \t\n", 4: "É", 5: "é", 6: "a" * 5000, 7: "a" * 49, 8: "a" * 50, 9: "ab " * 20000}
    return texts


@pytest.mark.parametrize("same_key", [False, True])
def test_exact_duplicates(spark, monkeypatch, same_key):
    if same_key:  # every text collides, so only comparing them tells them apart
        monkeypatch.setattr(exact_dedup, "key_hash", lambda body: F.length(body) * 0 + F.lit(7).cast("long"))
    texts = made_up_texts()
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[lower(text)].append(i)
    expected = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }
    # A bucket of 2000 bytes is split several times on the way.
    found = exact_dedup.exact_duplicates(table(spark, texts), bucket_bytes=2000).collect()
    assert {tuple(row) for row in found} == expected
    assert len(found) == len(texts)


def test_texts_are_dealt_out_by_bucket(spark):
    """Short keys share buckets of their range, long ones are cut into slices."""
    keys = spark.createDataFrame([(i << 56, 50) for i in range(-128, 128)] + [(5, 2500)], "hash long, bytes long")
    owners = exact_dedup.key_owners(keys, 1000).collect()
    assert sorted(r["hash"] for r in owners) == sorted(r["hash"] for r in keys.collect())
    assert {(r["bucket"], r["slices"]) for r in owners if r["hash"] == 5} == {("chain/5", 3)}
    buckets = defaultdict(list)
    for row in owners:
        if row["hash"] != 5:
            buckets[row["bucket"]].append(row["hash"] % 2**64 >> 56)
    assert all(len(held) <= 20 and max(held) - min(held) == len(held) - 1 for held in buckets.values())


def test_directory_covers_every_prefix_once(spark):
    keys = spark.range(3000).selectExpr("xxhash64(id) AS hash", "100 + id % 7 AS bytes")
    directory, depth = exact_dedup.bucket_directory(keys, 5000)
    rows = directory.collect()
    assert sorted(row["prefix"] for row in rows) == list(range(2**depth))
    assert len({row["bucket"] for row in rows}) <= len(rows)


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or [b" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark):
    texts = made_up_texts()
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for a in texts:
        for b in texts:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 4:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    expected = {(i, f"{prints[i]:016x}", root(i)) for i in texts}
    assert {tuple(row) for row in simhash.near_duplicates(table(spark, texts)).collect()} == expected


@pytest.mark.parametrize("spread", [3, 64])
def test_groups_of_one_owner(spread):
    """Dense and sparse sets of codes, large enough for the index."""
    random.seed(spread)
    codes = {0}
    while len(codes) < 300:
        codes.add(random.choice(sorted(codes)) ^ sum({1 << random.randrange(64) for _ in range(random.randint(1, spread))}))
    codes = np.array(sorted(codes), np.uint64)
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    group = simhash.near_groups(codes, 4)
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 4
    expected = np.arange(len(codes))
    while True:
        smaller = np.where(near, expected[None, :], len(codes)).min(axis=1)
        if (smaller == expected).all():
            break
        expected = smaller
    assert (group == expected).all()


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 150)}


def test_repeated_passages(spark):
    texts = made_up_texts()
    first: dict[bytes, int] = {}
    expected = set()
    for i, text in sorted(texts.items()):
        raw = (text or "").encode()
        covered = np.zeros(len(raw), bool)
        for at in range(len(raw) - 49):
            if first.setdefault(raw[at : at + 50], i) < i:
                covered[at : at + 50] = True
        runs = int((np.diff(np.concatenate(([0], covered.astype(int)))) == 1).sum())
        kept = np.frombuffer(raw, np.uint8)[~covered].tobytes()
        expected.add((i, len(raw), int(covered.sum()), runs, hashlib.sha256(kept).hexdigest()))
    assert {tuple(row) for row in repeats.repeat_report(table(spark, texts)).collect()} == expected


def test_cut_texts_are_valid_and_keep_their_columns(spark):
    shared = "é" * 60
    docs = table(spark, {1: f"one {shared} three", 2: f"two {shared} three", 3: shared, 4: None})
    found = {row["doc_id"]: row for row in repeats.drop_repeats(docs).collect()}
    assert sorted(found) == [1, 2, 4]
    assert found[1]["text"] == f"one {shared} three"
    assert (found[2]["text"], found[2]["n_chars"]) == ("two", 3)
    assert found[4]["text"] is None
    assert found[2]["hash"] == "x"


def test_dropping_keeps_one_of_each_group(spark):
    docs = table(spark, {1: "Same text", 2: "same TEXT", 3: "another", 4: None, 5: ""})
    assert {r["doc_id"] for r in exact_dedup.drop_exact_duplicates(docs).collect()} == {2, 3, 5}
    assert {r["doc_id"] for r in simhash.drop_near_duplicates(docs).collect()} == {1, 3, 4}


def test_rows_without_an_id_and_repeated_rows(spark):
    """Made-up rows: some without an id, some there twice."""
    text = "a made up sentence about rivers that is long enough to be cut"
    rows = [(None, text), (None, None), (None, text), (1, text), (2, text), (2, text), (3, f"{text} twice"), (3, f"{text} twice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    found = exact_dedup.exact_duplicates(docs).collect()
    assert sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["group_size"], r["kept"]) for r in found) == [
        (0, 0, 1, True), (0, 2, 5, False), (0, 2, 5, False), (1, 2, 5, False), (2, 2, 5, True), (2, 2, 5, True),
        (3, 3, 2, True), (3, 3, 2, True),
    ]
    assert sorted(r["doc_id"] or 0 for r in exact_dedup.drop_exact_duplicates(docs).collect()) == [0, 0, 0, 2, 3]
    groups = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs.where("text IS NOT NULL")).collect()}
    assert {(None, 1), (1, 1), (2, 1)} <= groups
    assert sorted(r["doc_id"] or 0 for r in simhash.drop_near_duplicates(docs.where("doc_id <= 2 OR text IS NULL")).collect()) == [0, 1]
    removed = sorted((r["doc_id"] or 0, r["n_removed"]) for r in repeats.repeat_report(docs).collect())
    size = len(text)
    assert removed == [(0, 0), (0, 0), (0, 0), (1, 0), (2, size), (2, size), (3, size), (3, size)]
    cut = sorted((r["doc_id"] or 0, r["text"] or "", r["n_chars"]) for r in repeats.drop_repeats(docs.where("doc_id > 0 OR text IS NOT NULL")).collect())
    assert cut == [(0, text, size), (0, text, size), (1, text, size), (3, " twice", 6), (3, " twice", 6)]


@pytest.mark.parametrize("rows", [1, 3, 100])
def test_tables_of_whole_keys(rows):
    keys = [1, 1, 2, 2, 2, 2, 2, 3, 4, 4]
    batches = [pa.record_batch({"key": keys[at : at + 2]}) for at in range(0, len(keys), 2)]
    tables = [table["key"].to_pylist() for table in whole_keys(iter(batches), rows)]
    assert sum(tables, []) == keys
    assert all(a[-1] != b[0] for a, b in zip(tables, tables[1:], strict=False))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for operator in (
        exact_dedup.exact_duplicates,
        exact_dedup.drop_exact_duplicates,
        simhash.near_duplicates,
        simhash.drop_near_duplicates,
        repeats.repeat_report,
        repeats.drop_repeats,
    ):
        assert operator(empty).collect() == []


def test_different_texts_under_one_id_both_stay(spark):
    docs = spark.createDataFrame([(1, "one"), (1, "two"), (1, "two"), (2, "three")], "doc_id long, text string")
    found = exact_dedup.drop_exact_duplicates(docs).collect()
    assert sorted(map(tuple, found)) == [(1, "one"), (1, "two"), (2, "three")]


def test_buckets_overfull_at_the_deepest_level_stay(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "DEEPEST", 3)
    keys = spark.range(160).selectExpr("xxhash64(id) AS hash", "1 AS bytes")
    assert sorted(row["prefix"] for row in exact_dedup.bucket_directory(keys, 20)[0].collect()) == list(range(8))
