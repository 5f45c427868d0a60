"""Best-fit packing of tokenised documents into fixed-length sequences.

Every task packs its own pieces by best fit and is done with the sequences that
are nearly full.  Underfull ones go up a tree: the next round treats them as
items and packs those of several tasks together, until one task is left.  A
task passes on a bounded number of sequences, the emptiest, so every round is
far smaller than the last; a sequence carries its members along.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legstats.llm.tables import stored
from legstats.llm.tokens import encoder, read_vocabulary

#: Ends every document.
END_ID = 0
#: Sequences filled to this share are finished.
NEARLY_FULL = 0.995
#: Underfull sequences that one task hands to the next round.
PASSED_ON = 256
#: Items that one task packs.
TASK_ITEMS = 100_000

_BIN = "fill int, open boolean, members array<struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,offset:bigint>>"


def token_pieces(docs: DataFrame, length: int = 2048, tokenizers: str | None = None) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: every document's tokens and
    its end id, in one piece or, if longer than ``length``, in pieces of which
    only the first may be shorter."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizers, "byte_bpe_50k.tiktoken"))
    end = END_ID.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder("byte_bpe_50k", ranks.value).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = memoryview(encode(text.as_py() or "") + end)
                count = len(ids) // 4
                cuts = [0, *range(count % length or length, count, length), count]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _PIECE.types, strict=True)] if rows
                else [pa.array([], t) for t in _PIECE.types], schema=_PIECE)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


_PIECE = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
)


def best_fit(sizes: Iterable[int], capacity: int) -> list[list[int]]:
    """Positions of ``sizes`` by bin: largest first, each into the fullest bin
    that still holds it."""
    sizes = list(sizes)
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r: some bin has room r
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size = sizes[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(bins)
            bins.append([])
        bins[at].append(item)
        by_room[room - size].append(at)
        rooms |= 1 << (room - size)
    return bins


def _packed(bins: DataFrame, capacity: int) -> DataFrame:
    """One round: the bins of each task packed as items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not sum(batch.num_rows for batch in batches):
            return
        items = pa.Table.from_batches(batches).combine_chunks()
        sizes = items["fill"].to_numpy()
        groups = best_fit(sizes.tolist(), capacity)
        order = np.concatenate(groups)
        first = np.cumsum([0, *map(len, groups)])
        before = np.concatenate(([0], np.cumsum(sizes[order], dtype=np.int64)))
        fills = np.diff(before[first])
        places = before[:-1] - np.repeat(before[first[:-1]], np.diff(first))
        members = items["members"].combine_chunks().take(pa.array(order))
        counts = members.value_lengths().to_numpy()
        flat = members.flatten()
        *columns, offsets = flat.flatten()
        offsets = pa.array(offsets.to_numpy() + np.repeat(places, counts))
        moved = pa.StructArray.from_arrays([*columns, offsets], fields=list(flat.type))
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts))[first], pa.int32()), moved)
        waits = fills < NEARLY_FULL * capacity
        waits[np.argsort(fills, kind="stable")[PASSED_ON:]] = False
        made = pa.Table.from_arrays(
            [pa.array(fills, pa.int32()), pa.array(waits), lists.cast(_BIN_ARROW.field("members").type)], schema=_BIN_ARROW
        )
        yield from made.to_batches(max_chunksize=4096)

    return bins.mapInArrow(run, _BIN)


_BIN_ARROW = pa.schema(
    [
        ("fill", pa.int32()),
        ("open", pa.bool_()),
        ("members", pa.list_(pa.struct([*_PIECE, pa.field("offset", pa.int64())]))),
    ]
)


def _dealt(bins: DataFrame, tasks: int) -> DataFrame:
    """``bins`` dealt out to ``tasks`` in order of size, so that every task gets
    large and small ones alike and few of its sequences stay underfull."""
    turn = (F.monotonically_increasing_id() % tasks).cast("int")
    return bins.sortWithinPartitions("fill").withColumn("turn", turn).repartitionById(tasks, "turn").drop("turn")


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their places in sequences
    of at most ``capacity`` tokens, without gaps."""
    member = F.struct("doc_id", "piece", "start", "length", "ids_crc32", F.lit(0).cast("long").alias("offset"))
    whole = F.col("length") == capacity
    bins = pieces.select(F.col("length").cast("int").alias("fill"), (~whole).alias("open"), F.array(member).alias("members"))
    done, waiting, tasks = bins.where(~F.col("open")), bins.where("open"), 0
    while tasks != 1:
        tasks = max(1, -(-waiting.count() // TASK_ITEMS))
        packed = stored(_packed(_dealt(waiting, tasks), capacity), "packed")
        done = done.unionByName(packed if tasks == 1 else packed.where(~F.col("open")))
        waiting = packed.where("open")
    return (
        done.withColumn("sequence_id", F.monotonically_increasing_id())
        .select("sequence_id", F.explode("members").alias("m"))
        .select("m.doc_id", "m.piece", "m.start", "m.length", "m.ids_crc32", "sequence_id", "m.offset")
    )


def packed_documents(docs: DataFrame, length: int = 2048, tokenizers: str | None = None) -> DataFrame:
    """Where each document's tokens lie in the packed sequences: one row per
    piece, ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A null text is empty and still takes its end id.  An empty table gives an
    empty result; other columns are ignored.
    """
    return pack(stored(token_pieces(docs, length, tokenizers), "token_pieces"), length)
