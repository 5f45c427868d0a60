"""Removal of passages that repeat text of an earlier document.

A byte goes if a string of ``LENGTH`` bytes that covers it also occurs in a
document with a smaller id.  Comparing all suffixes of all documents at once would
take as many rounds as the longest document has bytes, so the work is dealt out
by content first:

1. Every string of 50 bytes has an *anchor*, the 16 bytes in it with the smallest
   hash.  Neighbouring strings with one anchor form a *segment* of at most 84
   bytes.  Equal strings have equal anchors, so the owner of an anchor sees all
   their occurrences; only hashes and places travel.
2. A segment that occurs as a whole in an earlier document is a repeat.  Tasks
   settle the repeats within their own input first, so a passage that a third of
   the corpus shares reaches its owner about once from every task.
3. Segments that agree with others in part are fetched, and their strings sorted
   column by column: each round puts one more symbol before every string, sorts
   by it on top of the order so far, and updates which neighbours share their
   whole prefix.  Strings that share all 50 symbols are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legstats.llm.tables import stored, whole_keys

#: Bytes of the shortest repeat, and of an anchor.
LENGTH, ANCHOR = 50, 16
#: Bytes beside the anchor of which an overlap must hold all on one side.
SIDE = (LENGTH - ANCHOR) // 2
#: Bytes of text scanned at once.
AT_ONCE = 1 << 21
#: Repeated segments that a task remembers while it reads on.
REMEMBERED = 1 << 19
#: Segments compared symbol by symbol at once.
COMPARED = 1 << 13

_BASE = 0x9E3779B97F4A7C15 | 1
_U = np.uint64


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> _U(32)) * _U(0xD6E8FEB86659FD93)
    return x ^ x >> _U(32)


class _Powers:
    """Powers of the hash base and of its inverse, modulo 2**64."""

    up = down = np.ones(0, np.uint64)

    @classmethod
    def to(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < size:
            with np.errstate(over="ignore"):
                cls.up = np.cumprod(np.append(_U(1), np.full(size - 1, _BASE, np.uint64)), dtype=np.uint64)
                cls.down = np.cumprod(np.append(_U(1), np.full(size - 1, pow(_BASE, -1, 1 << 64), np.uint64)), dtype=np.uint64)
        return cls.up, cls.down


_SYMBOLS = _mixed(np.arange(1, 257, dtype=np.uint64) * _U(_BASE))


def segments(data: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, ...]:
    """All segments of ``data``, in which ``owner`` tells the texts apart: their
    starts, sizes, anchor hashes, content hashes and the hashes of both sides."""
    size = len(data)
    if size < LENGTH:
        return tuple(np.zeros(0, np.uint64) for _ in range(6))
    up, down = _Powers.to(size + 1)
    total = np.concatenate(([_U(0)], np.cumsum(_SYMBOLS[data] * up[:size], dtype=np.uint64)))

    def hashed(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((total[end] - total[start]) * down[start])

    grams = _mixed((total[ANCHOR:] - total[:-ANCHOR]) * down[: size - ANCHOR + 1])
    # The smallest hash of every window, with its place in the low bits: of equal
    # ones the first.
    low = _U((1 << 32) - 1)
    least = grams & ~low | np.arange(len(grams), dtype=np.uint64)
    width, span = LENGTH - ANCHOR + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[: -(width - span)], least[width - span :])
    anchor = (least & low).astype(np.int64)
    inside = owner[: len(anchor)] == owner[LENGTH - 1 :]
    first = inside & np.concatenate(([True], (anchor[1:] != anchor[:-1]) | ~inside[:-1]))
    final = inside & np.concatenate(((anchor[1:] != anchor[:-1]) | ~inside[1:], [True]))
    start, end = np.flatnonzero(first), np.flatnonzero(final) + LENGTH
    anchor = anchor[start]
    # A side that reaches over the end of its text can't be shared as a whole.
    left, right = np.maximum(anchor - SIDE, 0), np.minimum(anchor + ANCHOR + SIDE, size)
    alone = _mixed(anchor.astype(np.uint64))
    whole_left = (anchor >= SIDE) & (owner[left] == owner[anchor])
    whole_right = (anchor + ANCHOR + SIDE <= size) & (owner[right - 1] == owner[anchor])
    return (
        start,
        end - start,
        grams[anchor],
        hashed(start, end) + (end - start).astype(np.uint64),
        np.where(whole_left, hashed(left, anchor), alone),
        np.where(whole_right, hashed(anchor + ANCHOR, right), alone),
    )


_FOUND = "doc_id long, start long, size int, anchor long"


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows by ``keys`` and, in that order, where groups start."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    return order, np.flatnonzero(new)


class _Repeats:
    """Segments that a task has met in more than one document, each with the
    smallest id it has seen there."""

    def __init__(self) -> None:
        self.content, self.anchor = np.zeros((2, 0), np.uint64)
        self.doc_id = np.zeros(0, np.int64)

    def settled(self, anchor: np.ndarray, content: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
        """Which segments repeat an earlier document of this task."""
        order, starts = _groups(anchor, content)
        ids = doc_id[order]
        least, most = np.minimum.reduceat(ids, starts), np.maximum.reduceat(ids, starts)
        known = self._known(anchor, content)
        repeat = known < doc_id
        repeat[order] |= ids > np.repeat(least, np.diff(np.append(starts, len(ids))))
        first = order[starts]
        new = (most > least) & (known[first] == np.iinfo(np.int64).max)
        if len(self.content) + new.sum() > REMEMBERED:
            self.__init__()
        merged = [
            np.concatenate(both)
            for both in ((self.content, content[first][new]), (self.anchor, anchor[first][new]), (self.doc_id, least[new]))
        ]
        by_content = np.argsort(merged[0], kind="stable")
        self.content, self.anchor, self.doc_id = (column[by_content] for column in merged)
        return repeat

    def _known(self, anchor: np.ndarray, content: np.ndarray) -> np.ndarray:
        """The remembered id of every segment, the largest number if there is none."""
        found = np.full(len(content), np.iinfo(np.int64).max)
        if len(self.content):
            at = np.minimum(np.searchsorted(self.content, content), len(self.content) - 1)
            same = (self.content[at] == content) & (self.anchor[at] == anchor)
            found[same] = self.doc_id[at[same]]
        return found


def _segments(docs: DataFrame) -> DataFrame:
    """``(anchor, content, doc_id, place)`` of every segment.  ``place`` packs its
    start, its size and 12 bits of the hash of each side.

    Repeats that the task has settled come as ranges: their size in ``place`` is 0
    and stands in ``content``, and ``anchor`` only spreads them over the owners.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeats = _Repeats()
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), batch.column(1)
            held, amount = [], 0
            for row in range(len(ids)):
                held.append((ids[row], (texts[row].as_py() or "").encode("utf-8", "replace")))
                amount += len(held[-1][1])
                if amount < AT_ONCE and row + 1 < len(ids):
                    continue
                sizes = np.array([len(text) for _, text in held])
                owner = np.repeat(np.arange(len(held), dtype=np.int32), sizes)
                start, size, anchor, content, left, right = segments(np.frombuffer(b"".join(t for _, t in held), np.uint8), owner)
                if len(start):
                    of = owner[start]
                    before = np.cumsum(sizes) - sizes
                    own = (start - before[of]).astype(np.uint64)
                    place = own << _U(32) | size.astype(np.uint64) << _U(24) | left >> _U(52) << _U(12) | right >> _U(52)
                    doc_ids = np.array([i for i, _ in held], np.int64)[of]
                    settled = repeats.settled(anchor, content, doc_ids)
                    first, last = _ranges(np.flatnonzero(settled), of, start, start + size)
                    spread = _mixed(doc_ids[first].view(np.uint64) * _U(_BASE) + own[first])
                    length = (start[last] + size[last] - start[first]).astype(np.uint64)
                    columns = (
                        (anchor[~settled], spread),
                        (content[~settled], length),
                        (doc_ids[~settled], doc_ids[first]),
                        (place[~settled], own[first] << _U(32)),
                    )
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(both).view(np.int64)) for both in columns], schema=_SEGMENT
                    )
                held, amount = [], 0

    return docs.mapInArrow(run, "anchor long, content long, doc_id long, place long")


def _ranges(rows: np.ndarray, of: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of ``rows`` that overlap or touch in one text."""
    new = np.ones(len(rows), bool)
    new[1:] = (of[rows[1:]] != of[rows[:-1]]) | (start[rows[1:]] > end[rows[:-1]])
    return rows[new], rows[np.append(new[1:], True)[: len(rows)]]


def _least(values: np.ndarray, *keys: np.ndarray, most: bool = False) -> np.ndarray:
    """For each row the least (or largest) of ``values`` among rows with its keys."""
    order, starts = _groups(*keys)
    best = (np.maximum if most else np.minimum).reduceat(values[order], starts)
    found = np.empty_like(values)
    found[order] = np.repeat(best, np.diff(np.append(starts, len(order))))
    return found


def _owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole repeats (without an anchor), and segments to compare symbol by symbol."""
    for table in whole_keys(batches):
        anchor, content, doc_id, place = (column.to_numpy() for column in table.columns)
        size = place >> 24 & 0xFF
        repeat = size == 0
        size = np.where(repeat, content, size)
        rest = np.flatnonzero(~repeat)
        if len(rest):
            repeat[rest] = doc_id[rest] > _least(doc_id[rest], anchor[rest], content[rest])
        keep = ~repeat
        compare = np.zeros(len(doc_id), bool)
        # Only first occurrences can hold something new; of those, the ones that share
        # a side of the anchor with another document.
        for side in (place >> 12 & 0xFFF, place & 0xFFF):
            if keep.any():
                own = (anchor[keep], side[keep])
                compare[keep] |= _least(doc_id[keep], *own) < _least(doc_id[keep], *own, most=True)
        chosen = repeat | compare
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(doc_id[chosen]),
                pa.array(place[chosen].view(np.uint64) >> _U(32)).cast(pa.int64()),
                pa.array(size[chosen].astype(np.int32)),
                pa.array(anchor[chosen], mask=repeat[chosen]),
            ],
            ["doc_id", "start", "size", "anchor"],
        )


_SEGMENT = pa.schema([("anchor", pa.int64()), ("content", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int64())])


def equal_strings(symbols: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Numbers the strings of ``length`` symbols at ``starts``; equal ones alike.

    Round by round the strings grow by one symbol at the front.  Their order stays
    sorted: a stable sort by the new symbol on top of the last order.
    """
    order = np.arange(len(starts))
    shared = np.zeros(len(starts), np.int64)  # number of each string's prefix so far
    for column in range(length - 1, -1, -1):
        front = symbols[starts[order] + column]
        by_front = np.argsort(front, kind="stable")
        order, front = order[by_front], front[by_front]
        before = shared[order]
        new = (front[1:] != front[:-1]) | (before[1:] != before[:-1])
        shared[order] = np.concatenate(([0], np.cumsum(new)))
    return shared


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among the segments of a task's anchors."""
    for table in whole_keys(batches, COMPARED):
        doc_id, start = table["doc_id"].to_numpy(), table["start"].to_numpy()
        texts = table["text"].to_pylist()
        sizes = np.array([len(t) for t in texts])
        symbols = np.frombuffer(b"".join(texts), np.uint8)
        counts = sizes - LENGTH + 1
        of = np.repeat(np.arange(len(texts)), counts)
        within = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
        same = equal_strings(symbols, (np.cumsum(sizes) - sizes)[of] + within)
        first = np.full(int(same.max()) + 1, np.iinfo(np.int64).max)
        np.minimum.at(first, same, doc_id[of])
        hit = np.flatnonzero(first[same] < doc_id[of])
        if not len(hit):
            continue
        new = np.concatenate(([True], (np.diff(hit) > 1) | (of[hit][1:] != of[hit][:-1])))
        begin, end = hit[new], hit[np.append(new[1:], True)]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(doc_id[of[begin]]),
                pa.array(start[of[begin]] + within[begin]),
                pa.array((within[end] - within[begin] + LENGTH).astype(np.int32)),
            ],
            ["doc_id", "start", "size"],
        )


_TEXTS = pa.schema([("anchor", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("text", pa.binary())])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, start, size)``: byte ranges of ``docs`` (``doc_id``, ``text``) that
    repeat an earlier document.  Ranges can overlap; together they are complete."""
    found = _segments(docs).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_owned, _FOUND)
    found = stored(found, "repeat_segments")
    wanted = (
        found.where(F.col("anchor").isNotNull())
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("anchor", "start", "size")).alias("wanted"))
    )

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, own in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                text = text.as_py().encode("utf-8", "replace")
                anchor, start, size = (column.to_pylist() for column in own.values.flatten())
                cuts = [text[a : a + n] for a, n in zip(start, size, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array([doc_id] * len(cuts), pa.int64()), pa.array(start), pa.array(cuts, pa.binary())],
                    schema=_TEXTS,
                )

    fetched = docs.join(wanted, "doc_id").select("doc_id", "text", "wanted")
    fetched = fetched.mapInArrow(fetch, "anchor long, doc_id long, start long, text binary")
    partial = fetched.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compared, "doc_id long, start long, size int")
    whole = found.where(F.col("anchor").isNull()).select("doc_id", "start", "size")
    return whole.unionByName(stored(partial, "partial_repeats"))


def _merged(spans: pa.Scalar) -> list[tuple[int, int]]:
    """Ranges in order, those that touch or overlap as one."""
    if spans.values is None or not len(spans.values):
        return []
    start, size = (column.to_numpy() for column in spans.values.flatten())
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate((start + size)[order])
    new = np.concatenate(([True], start[1:] > end[:-1]))
    return list(zip(start[new].tolist(), end[np.append(new[1:], True)].tolist(), strict=True))


def _spans(texts: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` of the documents that repeat something."""
    spans = repeated_spans(texts.where(F.col("doc_id").isNotNull()))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("spans"))


def _kept(text: bytes, spans: list[tuple[int, int]]) -> Iterator[bytes]:
    at = 0
    for start, end in spans:
        yield text[at:start]
        at = end
    yield text[at:]


def repeat_report(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)`` for every row of ``docs``.

    Texts count as UTF-8 bytes, a null text as empty.  Repeats are judged on the
    input, not on what is left of it.  Rows with the same id are one document; a
    row without an id is compared with nothing and keeps all its bytes.  An empty
    table gives an empty result; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                text, spans = text.as_py().encode("utf-8", "replace"), _merged(spans)
                digest = hashlib.sha256(b"".join(_kept(text, spans))).hexdigest()
                rows.append((len(text), sum(b - a for a, b in spans), len(spans), digest))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(_spans(texts), "doc_id", "left").mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def _cut(text: str, spans: pa.Scalar) -> str:
    """``text`` without the whole characters in ``spans``."""
    raw, whole = text.encode("utf-8", "replace"), []
    for start, end in _merged(spans):
        while start < end and raw[start] & 0xC0 == 0x80:  # inside a character
            start += 1
        while end > start and end < len(raw) and raw[end] & 0xC0 == 0x80:
            end -= 1
        whole.append((start, end))
    return b"".join(_kept(raw, whole)).decode()


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeats cut from their texts, in whole characters, and
    ``n_chars`` to match.  Documents of which nothing is left go; those without a
    repeat or without an id stay as they are."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts, spans, strict=True)
        return pa.array([_cut(text.as_py(), own) if own.is_valid else None for text, own in rows], pa.string())

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    spans = _spans(texts).alias("found")
    joined = docs.alias("docs").join(spans, F.col("docs.doc_id") == F.col("found.doc_id"), "left")
    touched = F.when(F.col("found.spans").isNotNull(), F.col("docs.text"))
    left = joined.select(F.struct("docs.*").alias("doc"), cut.asNondeterministic()(touched, F.col("found.spans")).alias("left"))
    text = F.coalesce("left", "doc.text")
    columns = {"text": text, "n_chars": F.length(text).cast("long")}
    return left.where(F.col("left").isNull() | (F.col("left") != "")).select(
        *(columns.get(c, F.col("doc")[c]).alias(c) for c in docs.columns)
    )
