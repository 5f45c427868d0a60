"""SimHash near-duplicates through a Gray-ordered hierarchical index.

1. Every document gets a 64-bit fingerprint of its word shingles.  Equal
   fingerprints are folded into one before any comparison.
2. The 64 bits are cut into six blocks.  Fingerprints that differ in at most
   four bits agree in at least two blocks, so each fingerprint is sent to the
   owner of each of its 15 pairs of blocks, and no link is missed.
3. An owner sorts its fingerprints by Gray rank, which puts similar bit patterns
   side by side, and factors the patterns they share into upper nodes.  A search
   adds up differences on the way down and drops a whole node as soon as they
   exceed the limit.
4. An owner reports groups, not pairs: each member is linked to one member of
   its group.  The groups of all owners are joined as connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legstats.llm.components import components
from legstats.llm.tables import stored

HASH_SEED = 42
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
#: Groups up to this size are leaves: their members are compared directly.
LEAF = 32


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The SimHash of all shingles of ``text``, repeats included; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.concatenate((gaps, [len(joined)]))[width - 1 :]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), 1 << 16):
        cuts = map(slice, starts[at : at + (1 << 16)].tolist(), ends[at : at + (1 << 16)].tolist())
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, cuts), repeat(HASH_SEED)), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``(doc_id, bits)``: the fingerprint of every document as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, bits long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray sequence."""
    rank = codes.copy()
    for step in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(step)
    return rank


class GrayIndex:
    """Codes in Gray order under nodes that hold the bits their codes share.

    Level 0 has one node for each different value of the highest 16 bits; the
    levels below add 16 bits each, and the last level has the codes themselves.
    """

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.patterns, self.first = [], []
        above = np.zeros(1, np.int64)
        for shift in (48, 32, 16, 0):
            upper = codes >> np.uint64(shift)
            starts = np.flatnonzero(np.concatenate(([True], upper[1:] != upper[:-1])))
            self.patterns.append((upper[starts] & np.uint64(0xFFFF)).astype(np.uint16))
            self.first.append(np.append(np.searchsorted(starts, above), len(starts)))
            above = starts

    def search(self, code: int, limit: int) -> np.ndarray:
        """Positions of all codes within ``limit`` bits of ``code``."""
        nodes, gaps = np.zeros(1, np.int64), np.zeros(1, np.int64)
        for level, shift in enumerate((48, 32, 16, 0)):
            begin, end = self.first[level][nodes], self.first[level][nodes + 1]
            counts = end - begin
            children = np.repeat(begin - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            part = np.uint16((code >> shift) & 0xFFFF)
            total = np.repeat(gaps, counts) + np.bitwise_count(self.patterns[level][children] ^ part)
            near = total <= limit
            nodes, gaps = children[near], total[near]
        return nodes


def near_groups(codes: np.ndarray, limit: int) -> np.ndarray:
    """For different ``codes`` in Gray order, the position of the first code of
    each one's group; a group is linked by steps of at most ``limit`` bits."""
    group = np.full(len(codes), -1)
    left = np.arange(len(codes))
    index, waiting = GrayIndex(codes), []
    for seed in range(len(codes)):
        if group[seed] >= 0:
            continue
        group[seed] = seed
        waiting.append(seed)
        while waiting:
            found = left[index.search(int(codes[waiting.pop()]), limit)]
            found = found[group[found] < 0]
            group[found] = seed
            waiting.extend(found.tolist())
            if len(found) * 2 > len(left):  # most are placed: index only the others
                left = left[group[left] < 0]
                if not len(left):
                    return group
                index = GrayIndex(codes[left])
    return group


def _links(keys: np.ndarray, codes: np.ndarray, ids: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between ids whose codes are near; ``keys`` has each row's owner key."""
    order = np.lexsort((gray_rank(codes), keys))
    keys, codes, ids = keys[order], codes[order], ids[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    size = np.repeat(sizes, sizes)
    a, b = [], []
    for step in range(1, min(LEAF, int(sizes.max(initial=1)))):
        near = (keys[step:] == keys[:-step]) & (size[step:] <= LEAF)
        at = np.flatnonzero(near)
        at = at[np.bitwise_count(codes[at] ^ codes[at + step]) <= limit]
        a.append(ids[at])
        b.append(ids[at + step])
    for start, count in zip(starts[sizes > LEAF], sizes[sizes > LEAF], strict=True):
        own = ids[start : start + count]
        group = near_groups(codes[start : start + count], limit)
        a.append(own)
        b.append(own[group])
    a, b = np.concatenate(a or [ids[:0]]), np.concatenate(b or [ids[:0]])
    return a[a != b], b[a != b]


def near_links(codes: DataFrame, limit: int = 4) -> DataFrame:
    """Links ``(a, b)`` that join all of ``codes`` (``id``, ``bits``; different
    bits in every row) that are within ``limit`` (at most 4) bits by chains."""
    if not 0 <= limit <= 4:
        raise ValueError("limit must be 0 to 4 bits: two of six blocks then always agree")
    masks = []
    for pair in combinations(BLOCKS, 2):
        mask = sum(((1 << width) - 1) << low for low, width in pair)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    owned = codes.select(
        "id", "bits", F.explode(F.array(*(F.xxhash64(F.lit(m), F.col("bits").bitwiseAND(F.lit(m))) for m in masks))).alias("key")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in _and_end(batches):
            if batch is None:
                rows, held = (np.concatenate(held, axis=1) if held else np.zeros((3, 0), np.int64)), []
            else:
                held.append(np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]))
                if held[0][0, 0] == held[-1][0, -1]:
                    continue  # one key so far; its rows must stay together
                rows = np.concatenate(held, axis=1)
                cut = int(np.searchsorted(rows[0], rows[0, -1]))
                rows, held = rows[:, :cut], [rows[:, cut:]]
            if rows.shape[1] > 1:
                a, b = _links(rows[0], rows[1].view(np.uint64), rows[2], limit)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return (
        owned.select("key", "bits", "id").repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")
    )


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    for batch in batches:
        if batch.num_rows:
            yield batch
    yield None


def near_duplicates(docs: DataFrame, shingle_words: int = 4, limit: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    The fingerprint is 16 lower-case hex digits; ``component_id`` is the smallest
    id reachable over links of at most ``limit`` differing bits.  Null and empty
    texts have fingerprint zero and are linked like any other.  A row without an id
    links nothing; its component is that of its own fingerprint, null if no other
    row has it.  An empty table gives an empty result; other columns are ignored.
    """
    marked = stored(fingerprints(docs, shingle_words), "simhash")
    named = marked.where(F.col("doc_id").isNotNull())
    codes = stored(named.groupBy("bits").agg(F.min("doc_id").alias("id")), "simhash_codes")
    found = components(near_links(codes, limit)).withColumnRenamed("node", "id")
    classes = codes.join(found, "id", "left").select("bits", F.coalesce("component", "id").alias("component_id"))
    digits = F.lpad(F.lower(F.hex("bits")), 16, "0")
    return marked.join(classes, "bits", "left").select("doc_id", digits.alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with the smallest id of each group of near-duplicates, and the
    rows without an id."""
    gone = near_duplicates(docs).where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
