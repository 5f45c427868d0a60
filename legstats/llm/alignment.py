"""Which tokens of two tokenizers stand for the same text, and how often.

A text is cut into tokens by a byte-level BPE vocabulary (A) and by a SentencePiece
vocabulary (B).  Where a token of each ends at the same byte the two are linked, and
the bytes between two such places form a group.

How often each pair of ids is linked in the whole corpus is counted in dense vectors:

1. A minimal perfect hash gives every pair that can be linked a place in the vector.
   Of two tokens that end together one ends with the other, so the two vocabularies
   alone bound these pairs: there are never more than their tokens have bytes.
2. Every task fills one vector.  The vectors are summed as a tree, a few at a time.
3. A second pass aligns the texts again and looks the counts up.  Each place of the
   vector also holds its pair, which is compared, so a foreign pair can't pass unseen.

Both vocabularies treat a text word by word, so a worker aligns a new word once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legstats.llm.tables import stored
from legstats.llm.tokens import BytePairEncoder, read_vocabulary

#: Places of a count vector in one row.
BLOCK = 1 << 14
#: Count vectors summed at once.
FAN_IN = 32
#: Words remembered by one worker, at about 500 bytes each.
REMEMBERED = 300_000
#: Links gathered before they are added to the counts.
GATHERED = 1 << 22

#: Texts whose new words are aligned together.
TEXTS = 128

SPACE = "▁"  # stands for a space in B's pieces
# No token of either vocabulary crosses these places, whatever stands around them.
_WORDS = re.compile(r"(?<=\S)(?= \S)")

_aligners: dict[str, Aligner] = {}


class PairHash:
    """A minimal perfect hash: each of ``n`` different keys has its own number below ``n``.

    Keys alone in their slot of a bit table are settled there; the others go on to the
    next, smaller table.  A key's number is the number of settled slots before its own.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self._tables: list[tuple[np.ndarray, np.ndarray]] = []
        left, before = np.unique(keys.astype(np.uint64)), 0
        self.keys = np.zeros(len(left), np.uint64)
        while len(left):
            slots = self._slots(left, len(self._tables), 2 * len(left))
            taken = np.bincount(slots, minlength=2 * len(left)) == 1
            numbers = before + np.cumsum(taken) - 1
            self._tables.append((taken, numbers))
            settled = taken[slots]
            self.keys[numbers[slots[settled]]] = left[settled]
            before += int(settled.sum())
            left = left[~settled]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
        return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers; a key that was not hashed raises ``KeyError``."""
        keys = keys.astype(np.uint64)
        found = np.full(len(keys), -1, np.int64)
        for level, (taken, numbers) in enumerate(self._tables):
            open_ = np.flatnonzero(found < 0)
            slots = self._slots(keys[open_], level, len(taken))
            settled = taken[slots]
            found[open_[settled]] = numbers[slots[settled]]
        if len(keys) and (found.min() < 0 or (self.keys[found] != keys).any()):
            raise KeyError("a pair of tokens that can't end together")
        return found


def pair_key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64)


def possible_pairs(a_bytes: list[bytes], b_bytes: list[bytes]) -> np.ndarray:
    """Keys of all pairs of tokens of which one ends with the other."""
    by_bytes: tuple[dict[bytes, list[int]], ...] = ({}, {})
    for tokens, places in zip((a_bytes, b_bytes), by_bytes, strict=True):
        for i, token in enumerate(tokens):
            places.setdefault(token, []).append(i)
    pairs = [
        (a, b) for a, token in enumerate(a_bytes) for at in range(len(token)) for b in by_bytes[1].get(token[at:], ())
    ]
    pairs += [
        (a, b) for b, token in enumerate(b_bytes) for at in range(1, len(token)) for a in by_bytes[0].get(token[at:], ())
    ]
    found = np.array(pairs, np.uint64).reshape(-1, 2)
    return np.unique(pair_key(found[:, 0], found[:, 1]))


class Aligner(dict):
    """Word, with the space before it -> ``(A tokens, B tokens, groups, links)``: two
    numbers, the groups as text and the links' places as 32-bit bytes; None for a word
    that B's pieces don't spell."""

    def __init__(self, ranks_file: bytes, model: bytes) -> None:
        super().__init__()
        self._a = BytePairEncoder(ranks_file)
        self._b = sentencepiece.SentencePieceProcessor(model_proto=model)
        a_bytes = self._a.token_bytes()
        ids = range(self._b.get_piece_size())
        b_bytes = [
            bytes([int(piece[1:-1], 16)]) if self._b.is_byte(i) else piece.replace(SPACE, " ").encode()
            for i, piece in ((i, self._b.id_to_piece(i)) for i in ids)
        ]
        if any(SPACE in self._b.id_to_piece(i).lstrip(SPACE) for i in ids):
            raise ValueError("a piece spans two words; words can't be aligned apart")
        self._b_bytes = b_bytes
        self._lengths = tuple(np.array(list(map(len, tokens)), np.int64) for tokens in (a_bytes, b_bytes))
        # Every id as text, followed by what stands after it inside and at the end of a group.
        self._texts = tuple(
            tuple(np.array([f"{i}{mark}".encode() for i in range(len(tokens))], object) for mark in marks)
            for tokens, marks in ((a_bytes, ",|"), (b_bytes, ",;"))
        )
        self._text_lengths = [np.array(list(map(len, inside)), np.int64) for inside, _ in self._texts]
        self.pairs = PairHash(possible_pairs(a_bytes, b_bytes))

    def learn(self, words: set[str]) -> None:
        """Aligns those of ``words`` that are new.  Words that begin and end with a letter
        or sign, but for the space before them, are encoded in one piece."""
        if len(self) > REMEMBERED:
            self.clear()
        joinable = []
        for word in words - self.keys():
            if word[-1].isspace() or word[1].isspace():
                self._align([word])
            else:
                joinable.append(word)
        if joinable:
            self._align(joinable)

    def _align(self, words: list[str]) -> None:
        text = "".join(words)
        ids = self._a.ids(text), self._b.encode(text[1:])
        if b"".join(map(self._b_bytes.__getitem__, ids[1])) != text.encode():
            half = len(words) // 2
            if half:
                self._align(words[:half])
                self._align(words[half:])
            else:
                self[text] = None
            return
        ids = [np.array(side, np.int64) for side in ids]
        ends = [np.cumsum(lengths[side]) for lengths, side in zip(self._lengths, ids, strict=True)]
        _, *links = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        places = self.pairs.numbers(pair_key(ids[0][links[0]], ids[1][links[1]])).astype("<i4").tobytes()
        texts, sizes, order = [], [], []
        for side in (0, 1):
            last = np.zeros(len(ids[side]), bool)
            last[links[side]] = True
            inside, closing = self._texts[side]
            texts.append(np.where(last, closing[ids[side]], inside[ids[side]]))
            sizes.append(self._text_lengths[side][ids[side]])
            order.append(2 * (np.cumsum(last) - last) + side)  # group by group, A before B
        order = np.argsort(np.concatenate(order), kind="stable")
        groups = b"".join(np.concatenate(texts)[order].tolist())
        group_ends = np.cumsum(np.concatenate(sizes)[order])
        word_ends = np.cumsum([len(word.encode()) for word in words])
        tokens = [np.searchsorted(side, word_ends, "right") for side in ends]
        cuts = [
            np.diff(tokens[0], prepend=0),
            np.diff(tokens[1], prepend=0),
            group_ends[tokens[0] + tokens[1] - 1],
            4 * np.searchsorted(links[0], tokens[0]),
        ]
        text_at = link_at = 0
        for word, a, b, text_to, link_to in zip(words, *(cut.tolist() for cut in cuts), strict=True):
            self[word] = a, b, groups[text_at:text_to], places[link_at:link_to]
            text_at, link_at = text_to, link_to

    def align(self, texts: list[str | None]) -> Iterator[tuple[tuple, ...]]:
        """For each text the entries of all its words; none for a text without tokens."""
        split = [_WORDS.split(f" {text}") if text else [] for text in texts]
        self.learn(set().union(*split))
        for words in split:
            entries = tuple(map(self.__getitem__, words))
            yield () if None in entries else entries


def _aligner(ranks_file: bytes, model: bytes) -> Aligner:
    key = hashlib.sha256(ranks_file + model).hexdigest()
    if key not in _aligners:
        _aligners[key] = Aligner(ranks_file, model)
    return _aligners[key]


def _blocks(counts: np.ndarray, branch: int) -> Iterator[pa.RecordBatch]:
    """The parts of a count vector that hold any counts, one row each."""
    for at in range(0, len(counts), BLOCK):
        part = counts[at : at + BLOCK]
        if part.any():
            yield pa.RecordBatch.from_pylist([{"block": at // BLOCK, "branch": branch, "counts": part.tobytes()}], schema=_COUNTS)


_COUNTS = pa.schema([("block", pa.int32()), ("branch", pa.int32()), ("counts", pa.binary())])


def _summed(vectors: pd.DataFrame) -> pd.DataFrame:
    total = np.sum([np.frombuffer(v, np.int64) for v in vectors["counts"]], axis=0, dtype=np.int64)
    return pd.DataFrame({"block": vectors["block"][:1], "branch": vectors["branch"][:1] // FAN_IN, "counts": [total.tobytes()]})


def link_counts(texts: DataFrame, tokenizers: str | None = None) -> np.ndarray:
    """How often each pair is linked in all of ``texts`` (``text``), by the pair's place."""
    files = _broadcast_vocabularies(texts, tokenizers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _aligner(*files.value)
        counts = np.zeros(len(own.pairs.keys), np.int64)
        held, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                for entries in own.align(batch.column(0).slice(at, TEXTS).to_pylist()):
                    links = b"".join([entry[3] for entry in entries])
                    held.append(links)
                    size += len(links) // 4
                    if size >= GATHERED:
                        counts += np.bincount(np.frombuffer(b"".join(held), "<i4"), minlength=len(counts))
                        held, size = [], 0
        counts += np.bincount(np.frombuffer(b"".join(held), "<i4"), minlength=len(counts))
        yield from _blocks(counts, TaskContext.get().partitionId())

    schema = "block int, branch int, counts binary"
    vectors = stored(texts.select("text").mapInArrow(count, schema), "link_counts")
    while (vectors.agg(F.max("branch")).first()[0] or 0) > 0:
        branches = vectors.groupBy("block", F.floor(F.col("branch") / FAN_IN))
        vectors = stored(branches.applyInPandas(_summed, schema), "link_counts")
    counts = np.zeros(len(_aligner(*files.value).pairs.keys), np.int64)
    for row in vectors.collect():
        part = np.frombuffer(row["counts"], np.int64)
        counts[row["block"] * BLOCK :][: len(part)] = part
    return counts


def best_links(pairs: PairHash, counts: np.ndarray) -> np.ndarray:
    """Whether each pair is linked as often as any pair with the same B id."""
    b = (pairs.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    highest = np.zeros(b.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, b, counts)
    return counts == highest[b]


def _broadcast_vocabularies(df: DataFrame, tokenizers: str | None):
    files = [read_vocabulary(tokenizers, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    return df.sparkSession.sparkContext.broadcast(files)


def aligned_tokens(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """One row for every row of ``docs`` (``doc_id``, ``text``): ``doc_id``, the numbers
    of A and B tokens, groups and links, ``n_best`` (links whose pair is the commonest of
    its B id in the corpus, ties included), ``count_sum`` (corpus-wide counts of all links)
    and ``groups``, the ids of each group as text: ``a1,a2|b1;a3|b2,b3``.

    Both vocabularies encode the text with a space before it.  A null or empty text and
    one that B's pieces don't spell byte by byte has no tokens: zeros and empty groups.
    Repeated rows each count; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    files = _broadcast_vocabularies(docs, tokenizers)
    counted = docs.sparkSession.sparkContext.broadcast(link_counts(docs, tokenizers))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _aligner(*files.value)
        counts = counted.value
        best = best_links(own.pairs, counts)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                rows = [_row(entries, counts, best) for entries in own.align(part.column(1).to_pylist())]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _RESULT_TYPES, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], _RESULT)

    return docs.mapInArrow(
        look_up,
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string",
    )


_RESULT = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
_RESULT_TYPES = [pa.int64()] * 6 + [pa.string()]


def _row(entries: tuple[tuple, ...], counts: np.ndarray, best: np.ndarray) -> tuple:
    if not entries:
        return 0, 0, 0, 0, 0, 0, ""
    a, b, groups, places = zip(*entries, strict=True)
    links = np.frombuffer(b"".join(places), "<i4")
    # Tokens are never empty, so exactly one link closes each group.
    return sum(a), sum(b), len(links), len(links), int(best[links].sum()), int(counts[links].sum()), b"".join(groups)[:-1].decode()
