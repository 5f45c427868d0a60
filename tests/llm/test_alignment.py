"""Token links of two tokenizers against a plain version."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer, pre_tokenizers

from legstats.llm import alignment

SCHEMA = "doc_id long, text string, groups string, n_a int"


@pytest.fixture(scope="module")
def plain():
    """Text -> its groups as lists of ids, found token by token; None without tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    # The signs that stand for bytes in A's tokens: printable ones for themselves, the
    # others numbered from 256 on.
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [i for i in range(256) if i not in own]
    byte = {chr(i): i for i in own} | {chr(256 + n): i for n, i in enumerate(others)}
    assert set(byte) == set(pre_tokenizers.ByteLevel.alphabet())

    def groups(text: str | None) -> list[tuple[list[int], list[int]]] | None:
        if not text:
            return None
        sides = [], []
        for i in a.encode(f" {text}", add_special_tokens=False).ids:
            sides[0].append((i, bytes(byte[c] for c in a.id_to_token(i))))
        for i in b.encode(text):
            piece = b.id_to_piece(i)
            sides[1].append((i, bytes([int(piece[1:-1], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
        if any(b"".join(raw for _, raw in side) != f" {text}".encode() for side in sides):
            return None
        found, group, ends, at = [], ([], []), [0, 0], [0, 0]
        while at[0] < len(sides[0]) or at[1] < len(sides[1]):
            side = 0 if ends[0] <= ends[1] else 1
            i, raw = sides[side][at[side]]
            group[side].append(i)
            ends[side] += len(raw)
            at[side] += 1
            if ends[0] == ends[1]:
                found.append(group)
                group = [], []
        return found

    return groups


def made_up_texts() -> dict[int, str | None]:
    """Invented texts of words, odd white space, other scripts and strings of special tokens."""
    random.seed(11)
    parts = ["the ", "house", " ", "\n", "\t", "é", "中文", "　", "\x1c", "<s>", "<|endoftext|>", "'s", "12", "\x00", "ﬁ", "."]
    texts: dict[int, str | None] = {i: "".join(random.choices(parts, k=random.randint(1, 40))) for i in range(10, 120)}
    return texts | {1: None, 2: "", 3: " ", 4: "a▁b", 5: "word " * 30_000, 6: texts[10], 7: "x" * 5000, 8: "  two  spaces  "}


def test_links_and_counts(spark, plain):
    texts = made_up_texts()
    rows = [(i, t, "x", 1) for i, t in texts.items()] + [(None, "the house", "x", 1), (10, texts[10], "x", 1)]
    expected, links = [], Counter()
    for _, text, *_ in rows:
        links.update((a[-1], b[-1]) for a, b in plain(text) or ())
    highest: dict[int, int] = {}
    for (_, b), n in links.items():
        highest[b] = max(highest.get(b, 0), n)
    for i, text, *_ in rows:
        found = plain(text) or []
        counts = [links[a[-1], b[-1]] for a, b in found]
        best = sum(n == highest[b[-1]] for n, (_, b) in zip(counts, found, strict=True))
        told = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found)
        tokens = (sum(len(group[side]) for group in found) for side in (0, 1))
        expected.append((i, *tokens, len(found), len(found), best, sum(counts), told))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = [tuple(row) for row in alignment.aligned_tokens(docs).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_counts_are_summed_over_many_tasks(spark):
    docs = spark.range(400).selectExpr("id AS doc_id", "'the same words' AS text").repartition(70)
    assert {(row["n_links"], row["count_sum"]) for row in alignment.aligned_tokens(docs).collect()} == {(3, 1200)}


def test_empty_table(spark):
    assert alignment.aligned_tokens(spark.createDataFrame([], SCHEMA)).collect() == []


def test_every_key_has_its_own_number():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 60, 20_000).astype(np.uint64))
    places = alignment.PairHash(keys)
    assert sorted(places.numbers(keys).tolist()) == list(range(len(keys)))
    with pytest.raises(KeyError):
        places.numbers(np.array([1 << 61], np.uint64))
    assert len(alignment.PairHash(keys[:0]).numbers(keys[:0])) == 0
