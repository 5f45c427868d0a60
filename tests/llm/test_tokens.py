"""Packing and piece encoding: exact ids, gapless places, round trips."""

from __future__ import annotations

import itertools
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from legstats.llm import packing, pieces
from legstats.llm.tokens import read_vocabulary

SCHEMA = "doc_id long, text string, members int, ids string"

#: Invented texts with odd white space, signs and scripts.
TEXTS = {
    1: None,
    2: "",
    3: " ",
    4: "two  spaces   and\n\nlines \n end ",
    5: "It's 12 o'clock; we'll see… “quoted” ▁ sign ▁▁",
    6: "日本語のテキスト 한국어 العربية 🙂🙂",
    7: "word " * 5000,
    8: "x" * 9000,
    9: "\tTabs\tand a no-break space   line",
    10: "repeat",
    11: "repeat",
}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 0, "clash") for i, t in TEXTS.items()], SCHEMA).repartition(3)


def test_packed_ids_and_places(docs):
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    own.encode_special_tokens = True
    rows = packing.packed_documents(docs, length=100).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for row in rows:
        by_doc[row["doc_id"]].append(row)
        by_sequence[row["sequence_id"]].append(row)
    assert set(by_doc) == set(TEXTS)
    for doc_id, parts in by_doc.items():
        ids = np.array([*own.encode(TEXTS[doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        parts.sort(key=lambda r: r["piece"])
        assert [r["piece"] for r in parts] == list(range(-(-len(ids) // 100)))
        assert all(r["length"] == 100 for r in parts[1:])
        at = 0
        for row in parts:
            assert row["start"] == at
            assert row["ids_crc32"] == zlib.crc32(ids[at : at + row["length"]].tobytes())
            at += row["length"]
        assert at == len(ids)
    for members in by_sequence.values():
        at = 0
        for row in sorted(members, key=lambda r: r["offset"]):
            assert row["offset"] == at
            at += row["length"]
        assert at <= 100


def test_packing_in_rounds_is_tight(spark, monkeypatch):
    """Many tasks whose underfull sequences meet in later rounds."""
    monkeypatch.setattr(packing, "TASK_ITEMS", 200)
    monkeypatch.setattr(packing, "PASSED_ON", 20)
    random.seed(3)
    sizes = [random.randint(1, 2048) for _ in range(1500)]
    made = spark.createDataFrame(
        [(i, 0, 0, n, 0) for i, n in enumerate(sizes)], "doc_id long, piece int, start long, length long, ids_crc32 long"
    )
    rows = packing.pack(made).collect()
    assert sorted((r["doc_id"], r["length"]) for r in rows) == list(enumerate(sizes))
    fill = defaultdict(int)
    for row in rows:
        fill[row["sequence_id"]] += row["length"]
    assert max(fill.values()) <= 2048
    assert len(fill) <= 1.03 * sum(sizes) / 2048 + 1


def test_best_fit_takes_the_fullest_bin():
    assert best(packing.best_fit([6, 5, 4, 3, 2], 10)) == [{0, 2}, {1, 3, 4}]
    assert packing.best_fit([], 10) == []


def best(bins: list[list[int]]) -> list[set[int]]:
    return [set(b) for b in bins]


@pytest.mark.parametrize("chunk", [40, 1 << 16])
def test_pieces_round_trip(docs, chunk):
    rows = pieces.decoded(pieces.encoded(docs, chunk=chunk)).orderBy("doc_id", "part").collect()
    texts = defaultdict(bytes)
    for row in rows:
        texts[row["doc_id"]] += bytes(row["text"])
    assert texts == {i: (t or "").encode() for i, t in TEXTS.items()}
    assert (len(rows) > len(TEXTS)) == (chunk == 40)


@pytest.mark.parametrize("chunk", [16, 40, 1 << 16])
def test_pieces_are_those_of_the_library(docs, chunk):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    found = defaultdict(list)
    for row in pieces.encoded(docs, chunk=chunk).orderBy("part").collect():
        found[row["doc_id"]] += row["ids"]
    for doc_id, text in TEXTS.items():
        if "▁" not in (text or ""):  # the library takes this sign for a space
            assert found[doc_id] == library.encode(text or "")


def test_chunks_of_random_words_join_up():
    """Long words without a space, whose pieces depend on what stands far before them."""
    own = pieces.Vocabulary(read_vocabulary(None, "piece_bpe_32k.model"))
    random.seed(5)
    for letters in ("ab", "aeinrst", "=-_", "0123", "▁a", "the▁漢\U0010ffff" + pieces.LITERAL):
        for _ in range(20):
            text = "▁" + "".join(random.choices(letters, k=random.randint(60, 200)))
            cuts = [0, 20, 43, len(text)]
            made = [own.transfer(text, at, end - at) for at, end in zip(cuts, cuts[1:], strict=False)]
            places = [0]
            for state, (_, over), cut in zip(pieces.crossings([m for m, _ in made]), made, cuts[1:], strict=True):
                places.append(cut + over[state])
            parts = [own.encode(text[at:end]).tolist() for at, end in zip(places, places[1:], strict=False)]
            assert sum(parts, []) == own.encode(text).tolist()


def test_combining_matrices_in_a_tree_finds_the_best_path():
    rng = np.random.default_rng(2)
    for count in range(1, 7):
        sizes = [1, *rng.integers(1, 4, count)]
        matrices = [rng.random((a, b)) for a, b in zip(sizes, sizes[1:], strict=False)]
        paths = itertools.product(*map(range, sizes[1:]))
        best = max(paths, key=lambda path: sum(m[a, b] for m, a, b in zip(matrices, (0, *path), path, strict=False)))
        assert pieces.crossings(matrices) == list(best)


def test_long_rows_without_an_id_or_with_a_shared_one_are_all_encoded(spark):
    texts = [(None, "no id " * 30), (None, "none either " * 30), (7, "twice " * 30), (7, "twice " * 30), (7, "other text " * 30)]
    rows = pieces.decoded(pieces.encoded(spark.createDataFrame(texts, "doc_id long, text string"), chunk=50)).collect()
    found = defaultdict(bytes)
    for row in sorted(rows, key=lambda r: r["part"]):
        found[row["doc_id"], row["text_id"]] += bytes(row["text"])
    assert sorted(map(str, ((i, t.decode()) for (i, _), t in found.items()))) == sorted(map(str, texts))


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert packing.packed_documents(empty).collect() == []
    assert pieces.decoded(pieces.encoded(empty)).collect() == []
