"""Personal data in made-up texts: the patterns, the tagger and both together.

All names, addresses and numbers here are invented for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from legstats.llm import private_data, queries, tagger


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """The patterns written down plainly, in quadratic time for long runs."""

    def digits(found: str) -> str:
        return re.sub("[^0-9]", "", found)

    def check_digit(found: str) -> bool:
        total = 0
        for i, digit in enumerate(reversed(digits(found))):
            total += int(digit) if i % 2 == 0 else sum(map(int, str(2 * int(digit))))
        return total % 10 == 0

    patterns = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda f: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda f: all(int(part) <= 255 for part in f.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda f: 16 <= len(digits(f)) <= 19 and check_digit(f)),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda f: 8 <= len(digits(f)) <= 15),
    ]
    return [
        (kind, m.start(), m.end()) for kind, (pattern, check) in enumerate(patterns, 1) for m in re.finditer(pattern, text) if check(m[0])
    ]


def test_patterns():
    random.seed(3)
    parts = ["a", "b.c", "@", ".", "_", "12", "255", "256", "007", "+", "+1 (20", ") ", " ", "-", "4111 1111 1111 1111", "é", "٣", "\n"]
    texts = ["".join(random.choices(parts, k=random.randint(1, 25))) for _ in range(20_000)]
    texts += ["", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "x@y@z.org", "+49 30 1234567"]
    for text in texts:
        assert private_data.pattern_spans(text) == plain_spans(text), text


def test_patterns_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000 + "@", "@" * 300_000, "1." * 150_000, "+1 " * 100_000):
        private_data.pattern_spans(text)


def test_gradients():
    model = tagger.Tagger(2, hidden=3)
    draw = np.random.default_rng(3)
    model.weights = {name: draw.normal(size=w.shape) for name, w in model.weights.items()}
    inputs, tags = draw.integers(0, tagger.SYMBOLS, (2, 7)), np.array([[0, 1, 2, 0, 3, 4, 4], [1, 2, 2, 1, 0, 0, 3]])
    _, gradients = model.loss(inputs, tags)
    for name, at in [("symbol", (1, inputs[0, 3], 5)), ("state", (0, 1, 7)), ("tag", (4, 2)), ("bias", (3,)), ("follow", (1, 2))]:
        around = []
        for step in (1e-5, -2e-5):
            model.weights[name][at] += step
            around.append(model.loss(inputs, tags)[0])
        model.weights[name][at] += 1e-5
        assert (around[0] - around[1]) / 2e-5 == pytest.approx(gradients[name][at], abs=1e-5)


def filler(size: int) -> str:
    return " ".join(random.choices(["the", "house", "was", "sold", "before", "winter", "and", "nobody", "asked.", "Then", "she"], k=size))


def card(pick: random.Random) -> str:
    digits = "".join(str(pick.randrange(10)) for _ in range(15))
    return next(f"{digits}{last}" for last in range(10) if private_data.passes_luhn(f"{digits}{last}"))


def made_up_documents(amount: int) -> list[tuple[int, str]]:
    pick = random.Random(9)
    random.seed(9)
    docs = []
    for i in range(amount):
        data = [
            f"{pick.choice(['anna', 'lee', 'k.ito'])}.{i}@mail{i % 9}.example.com",
            ".".join(str(pick.randrange(256)) for _ in range(4)),
            card(pick),
            f"+1 ({pick.randrange(200, 999)}) 555-{pick.randrange(1000, 9999)}",
            f"{pick.getrandbits(80):x}",
        ][i % 5]
        docs.append((i, f"{filler(30)} {data} {filler(30)}"))
    return docs


@pytest.fixture(scope="module")
def learnt(spark):
    return private_data.learnt_tagger(spark.createDataFrame(made_up_documents(600), "doc_id long, text string"))


def test_tagger_finds_other_spellings(learnt):
    random.seed(4)
    pick = random.Random(8)
    found = expected = right = 0
    for i in range(200):
        data, kind = [
            (f"k.ito.{i} (at) mail{i % 9}.example (dot) com", 1),
            ("[.]".join(str(pick.randrange(256)) for _ in range(4)), 2),
            (re.sub(r"(....)(?=.)", r"\1.", card(pick)), 3),
            (f"({pick.randrange(200, 999)}) 555-{pick.randrange(1000, 9999)}", 4),
            (f"2021-0{i % 9 + 1}-1{i % 10}", 0),
        ][i % 5]
        text = f"{filler(40)} {data} {filler(20)}"
        start = text.index(data)
        spans = private_data.added_spans([text], [private_data.pattern_spans(text)], learnt)[0]
        found += len(spans)
        expected += kind > 0
        right += (kind, start, start + len(data)) in spans
    assert right >= 0.8 * expected
    assert right >= 0.9 * found


def test_spans_of_documents(spark, learnt):
    rows = [(i, text, "x") for i, text in made_up_documents(100)]
    rows += [(1000, None, "x"), (None, "a@b.org", "x"), (1001, "", "x"), (5, "+49 30 1234567 " * 9000, "x"), (5, "1.2.3.4", "x"), (5, "1.2.3.4", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, found string").repartition(3)
    got = private_data.private_spans(table).collect()
    expected = [(i, [(private_data.KINDS[k - 1], s, e) for k, s, e in plain_spans(text or "")]) for i, text, _ in rows]
    assert sorted(((row["doc_id"], [tuple(s) for s in row["found"]]) for row in got), key=repr) == sorted(expected, key=repr)


def test_nothing_to_learn_from(spark):
    table = spark.createDataFrame([(1, "call (499) 555-6503"), (2, None)], "doc_id long, text string")
    assert [(row["found"], row["added"]) for row in private_data.private_spans(table).collect()] == [([], [])] * 2
    assert private_data.private_spans(table.limit(0)).collect() == []


def test_report(spark, tmp_path):
    texts = [(1, "b@c.org 1.2.3.4 a@b.org +49 30 1234567"), (2, None)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {row["doc_id"]: row for row in queries.private_data_report(spark, str(tmp_path)).collect()}
    spans = "email:0:7,email:16:23,ip:8:15,phone:24:38"
    assert tuple(rows[1])[1:] == (2, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)
    assert tuple(rows[2])[1:] == (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
