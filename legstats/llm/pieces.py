"""SentencePiece encoding and decoding of texts of any length.

The model merges neighbouring symbols, best merge first.  A row of pieces is what
it makes of a text exactly if every two neighbours are what it makes of those two
alone.  That rule is local, so a giant text can be cut into chunks anywhere, also
inside a piece:

1. A chunk's boundary states are the pieces that can hold the last character
   before a cut.  Its transfer matrix has 0 where a row of pieces that keeps the
   rule leads from one state to another, and minus infinity elsewhere.
2. The matrices of a text are combined by max-plus products in a tree.  Going back
   down the tree gives the one state at every cut that the whole text allows.
3. Between those places every chunk is encoded on its own.

Decoding gives back exactly the text that was encoded.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legstats.llm.tables import stored
from legstats.llm.tokens import read_vocabulary

#: Characters in one chunk of a giant text.
CHUNK = 1 << 16
#: Words, and pairs of pieces, remembered by one worker.
REMEMBERED = 400_000
#: Words from this length on are not remembered.
LONG_WORD = 64

SPACE = "▁"  # stands for a space in pieces
LITERAL = "\ud800"  # stands for that sign where a text itself has it; not a valid character
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_WORD_START = re.compile(f"(?<=[^{SPACE}]){SPACE}")
# Fields that, put after a serialised model, make the library take words as they are
# spelt: no character map, no space put before them, none removed or replaced.
_AS_SPELT = b"\x1a\x08\x12\x00\x18\x00\x20\x00\x28\x00"

_vocabularies: dict[str, Vocabulary] = {}


class Vocabulary(dict):
    """Word (with the spaces before it) -> its ids as 32-bit bytes."""

    def __init__(self, model: bytes) -> None:
        super().__init__()
        self._library = own = sentencepiece.SentencePieceProcessor(model_proto=model + _AS_SPELT)
        ids = range(own.get_piece_size())
        self.bytes = {int(own.id_to_piece(i)[1:-1], 16): i for i in ids if own.is_byte(i)}
        plain = [i for i in ids if not (own.is_byte(i) or own.is_control(i) or own.is_unknown(i) or own.is_unused(i))]
        self.pieces = {own.id_to_piece(i): i for i in plain}
        self.longest = max(map(len, self.pieces))
        self.text = {i: piece.replace(SPACE, " ").encode() for piece, i in self.pieces.items()}
        self.text |= {i: bytes([byte]) for byte, i in self.bytes.items()}
        self._literal = array("i", [self.bytes[byte] for byte in SPACE.encode()]).tobytes()
        self._neighbours: dict[tuple[str, str], bool] = {}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.pieces):
            raise ValueError("a piece spans two words; words can't be encoded apart")

    def __missing__(self, word: str) -> bytes:
        spelt = self._library.encode(word.split(LITERAL), num_threads=1)
        return self._literal.join(array("i", ids).tobytes() for ids in spelt)

    def learn(self, words: list[str]) -> None:
        """Remembers the ids of the short ones of ``words``, found in one call."""
        short = {w for w in words if len(w) < LONG_WORD and LITERAL not in w}
        new = [w for w in short if w not in self]
        if len(self) + len(new) > REMEMBERED:
            self.clear()
            new = list(short)
        if new:
            self.update(zip(new, (array("i", ids).tobytes() for ids in self._library.encode(new, num_threads=1)), strict=True))

    def encode(self, escaped: str) -> np.ndarray:
        """Ids of an escaped text."""
        words = _WORD.findall(escaped)
        self.learn(words)
        return np.frombuffer(b"".join(map(self.__getitem__, words)), "<i4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text of ids, with the space that was put before the text."""
        return b"".join(map(self.text.__getitem__, ids.tolist()))

    def _is_piece(self, part: str) -> bool:
        return len(part) == 1 or part in self.pieces  # other characters become bytes

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether two neighbouring pieces are what the model makes of both."""
        if left not in self.pieces or right not in self.pieces:
            return True
        pair = left, right
        if pair not in self._neighbours:
            if len(self._neighbours) >= REMEMBERED:
                self._neighbours.clear()
            self._neighbours[pair] = self._library.encode(left + right) == [self.pieces[left], self.pieces[right]]
        return self._neighbours[pair]

    def states(self, text: str, cut: int) -> list[tuple[int, int]]:
        """Start and end of every piece that can hold the character before ``cut``;
        before a text there is one state, which holds nothing."""
        if cut == 0:
            return [(0, 0)]
        starts = range(max(0, cut - self.longest), cut)
        return [
            (start, end)
            for start in starts
            for end in range(cut, min(len(text), start + self.longest) + 1)
            if self._is_piece(text[start:end])
        ]

    def transfer(self, text: str, first: int, size: int) -> tuple[np.ndarray, list[int]]:
        """The transfer matrix of the ``size`` characters from ``first`` on, and by
        how many characters each state at their end reaches over it.  ``text`` also
        has the characters around them that a piece can reach."""
        cut = first + size
        before, after = self.states(text, first), self.states(text, cut)
        # End of a piece -> its start -> the states (one bit each) that lead to it.
        came: defaultdict[int, defaultdict[int, int]] = defaultdict(lambda: defaultdict(int))
        for bit, (start, end) in enumerate(before):
            came[end][start] |= 1 << bit
        words = [word.start() for word in _WORD_START.finditer(text, first, cut)]
        at = first
        while at < cut:
            if words and at == words[0]:  # every row of pieces has a cut here and at the last word
                led = 0
                for bits in came[at].values():
                    led |= bits
                at = words[-1]
                came[at] = defaultdict(int, {at: led})
                words = []
            if at in came:
                for end in range(at + 1, min(len(text), at + self.longest) + 1):
                    piece = text[at:end]
                    if self._is_piece(piece):
                        for start, bits in came[at].items():
                            if start == at or self._stay_apart(text[start:at], piece):
                                came[end][at] |= bits
            at += 1
        led = [came[end][start] if end in came else 0 for start, end in after]
        matrix = [[0 if bits >> bit & 1 else -np.inf for bits in led] for bit in range(len(before))]
        return np.array(matrix, "<f4"), [end - cut for _, end in after]


def escape(text: str) -> str:
    """``text`` as pieces spell it: with a space before it, and visible spaces."""
    return SPACE + text.replace(SPACE, LITERAL).replace(" ", SPACE) if text else ""


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The transfer matrix of two stretches of text, one after the other."""
    return np.stack([(row[:, None] + right).max(axis=0) for row in left])


def crossings(matrices: list[np.ndarray]) -> list[int]:
    """The state at the end of every chunk of a text, given their matrices in order."""
    levels = [matrices]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([max_plus(*below[k : k + 2]) if k + 1 < len(below) else below[k] for k in range(0, len(below), 2)])
    states = [0, int(levels.pop()[0][0].argmax())]
    for below in reversed(levels):
        finer = [0]
        for k, (enter, leave) in enumerate(zip(states, states[1:], strict=False)):
            if 2 * k + 1 < len(below):
                finer.append(int((below[2 * k][enter] + below[2 * k + 1][:, leave]).argmax()))
            finer.append(leave)
        states = finer
    return states[1:]


def _vocabulary(model: bytes) -> Vocabulary:
    key = str(hash(model))
    if key not in _vocabularies:
        _vocabularies[key] = Vocabulary(model)
    return _vocabularies[key]


def _lists(ids: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate(([0], np.cumsum([len(x) for x in ids], dtype=np.int64)))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*ids, np.zeros(0, "<i4")])))


def encoded(docs: DataFrame, tokenizers: str | None = None, chunk: int = CHUNK) -> DataFrame:
    """``(doc_id, part, ids, text_id)``: the piece ids of every text, in order of ``part``.

    The ids are those that the SentencePiece library gives for the whole text.  Texts
    of at most ``chunk`` characters have one part.  A null or empty text has one part
    without ids.  Characters outside the vocabulary become byte pieces, and so does the
    sign that pieces use for a space.  Every row is encoded, also without an id or
    with that of another row; ``text_id`` is the same only for parts of one row.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizers, "piece_bpe_32k.model"))
    if chunk < _vocabulary(model.value).longest:
        raise ValueError("a chunk must be at least as long as the longest piece")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    giant = F.length("text") > chunk
    row = F.monotonically_increasing_id()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _vocabulary(model.value)
        for batch in batches:
            ids = _lists([own.encode(escape(text.as_py())) for text in batch["text"]])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], ids, batch["text_id"]], _ENCODED)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longest = _vocabulary(model.value).longest
        for batch in batches:
            for text_id, doc_id, text in zip(batch["text_id"].to_pylist(), batch["doc_id"].to_pylist(), batch["text"], strict=True):
                text = escape(text.as_py())
                starts = [*range(0, len(text) - longest, chunk), len(text)]
                for part, (at, end) in enumerate(zip(starts, starts[1:], strict=False)):
                    first = max(0, at - longest)
                    around = text[first : end + longest].encode("utf-8", "surrogatepass")
                    made = {"text_id": text_id, "doc_id": doc_id, "part": part, "first": at - first, "size": end - at, "around": around}
                    yield pa.RecordBatch.from_pylist([made], schema=_CHUNKS)

    def transfer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _vocabulary(model.value)
        for batch in batches:
            for r in batch.to_pylist():
                matrix, over = own.transfer(r["around"].decode("utf-8", "surrogatepass"), r["first"], r["size"])
                made = {"text_id": r["text_id"], "part": r["part"], "matrix": matrix.tobytes(), "over": over}
                yield pa.RecordBatch.from_pylist([made], schema=_MATRICES)

    def cross(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("part")
        matrices = [np.frombuffer(m, "<f4").reshape(-1, len(over)) for m, over in zip(parts["matrix"], parts["over"], strict=True)]
        leave = [int(over[state]) for over, state in zip(parts["over"], crossings(matrices), strict=True)]
        return pd.DataFrame({"text_id": parts["text_id"], "part": parts["part"], "enter": [0, *leave[:-1]], "leave": leave})

    def between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _vocabulary(model.value)
        for batch in batches:
            ids = []
            for r in batch.to_pylist():
                text = r["around"].decode("utf-8", "surrogatepass")
                ids.append(own.encode(text[r["first"] + r["enter"] : r["first"] + r["size"] + r["leave"]]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], _lists(ids), batch["text_id"]], _ENCODED)

    result = "doc_id long, part int, ids array<int>, text_id long"
    whole = docs.where(~giant).select("doc_id", F.lit(0).alias("part"), "text", row.alias("text_id")).mapInArrow(encode, result)
    cuts = docs.where(giant).select((-1 - row).alias("text_id"), "doc_id", "text")
    cuts = cuts.mapInArrow(cut, "text_id long, doc_id long, part int, first int, size int, around binary")
    cuts = stored(cuts.repartition("text_id", "part"), "text_chunks")
    matrices = cuts.mapInArrow(transfer, "text_id long, part int, matrix binary, over array<int>")
    places = matrices.groupBy("text_id").applyInPandas(cross, "text_id long, part int, enter int, leave int")
    parts = cuts.join(stored(places, "chunk_crossings"), ["text_id", "part"])
    return whole.unionByName(parts.mapInArrow(between, result))


_ENCODED = ["doc_id", "part", "ids", "text_id"]
_CHUNKS = pa.schema(
    [
        ("text_id", pa.int64()),
        ("doc_id", pa.int64()),
        ("part", pa.int32()),
        ("first", pa.int32()),
        ("size", pa.int32()),
        ("around", pa.binary()),
    ]
)
_MATRICES = pa.schema([("text_id", pa.int64()), ("part", pa.int32()), ("matrix", pa.binary()), ("over", pa.list_(pa.int32()))])


def decoded(parts: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """``parts`` of :func:`encoded` with ``text``, the bytes that each one stands
    for.  Parts of a giant text can begin or end inside a character; joined in
    order they give the text."""
    model = parts.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizers, "piece_bpe_32k.model"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _vocabulary(model.value)
        for batch in batches:
            texts = [
                own.decode(ids.values.to_numpy())[part == 0 :]
                for part, ids in zip(batch["part"].to_pylist(), batch["ids"], strict=True)
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], batch["ids"], pa.array(texts, pa.binary()), batch["text_id"]], names)

    names = ["doc_id", "part", "ids", "text", "text_id"]
    return parts.select(_ENCODED).mapInArrow(run, "doc_id long, part int, ids array<int>, text binary, text_id long")
