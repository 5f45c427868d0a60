"""Exact top-k inner products over a bit-sliced index.

The index stores blocks of vectors by bit: one bitmap for each component and bit
holds that bit of every vector in the block.  A query's scores for the whole
block are added up with bitmap arithmetic, which leaves one bitmap per bit of the
score.  Reading those from the most significant down splits the block into rows
that are surely among the best and rows on the boundary, without looking at any
single score.  Rows still on the boundary after the last bitmap have equal
scores; their ids decide.

Queries and index blocks meet block by block, so memory stays bounded however
many there are of either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legstats.llm.tables import stored

#: Vectors in one block of the index, and queries in one block.
INDEX_ROWS, QUERY_ROWS = 16_384, 1_024
#: Queries whose bitmaps are added up at once.
AT_ONCE = 32
#: Components are integers below this in size, so that no sum overflows.
LARGEST = 1 << 40


def quantised(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component, as longs; null if the vector is
    null or holds a null or a component that is not finite."""
    doubles = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(
        doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    return F.when(usable, F.transform(doubles, lambda x: F.floor(x * scale)))


def sliced(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """Bitmaps ``[component, bit, word]`` of ``vectors`` less the smallest value."""
    low = int(vectors.min(initial=0))
    bits = max(1, (int(vectors.max(initial=0)) - low).bit_length())
    shifted = (vectors - low).T.astype(np.uint64)
    padded = np.zeros((shifted.shape[0], -(-shifted.shape[1] // 64) * 64), np.uint64)
    padded[:, : shifted.shape[1]] = shifted
    planes = [np.packbits((padded >> np.uint64(b)).astype(np.uint8) & 1, axis=1, bitorder="little") for b in range(bits)]
    return np.stack(planes, axis=1).view(np.uint64), bits


def added(planes: list[list[np.ndarray]]) -> list[np.ndarray]:
    """The sum of bitmaps, ``planes[w]`` weighing 2**w, as one bitmap per bit."""
    total = []
    weight = 0
    while weight < len(planes):
        column = planes[weight]
        if weight + 1 == len(planes) and len(column) > 1:
            planes.append([])
        while len(column) > 2:  # three bits of one weight make a sum and a carry
            a, b, c = column.pop(), column.pop(), column.pop()
            half = a ^ b
            planes[weight + 1].append(a & b | half & c)
            column.insert(0, half ^ c)
        if len(column) == 2:
            a, b = column
            planes[weight + 1].append(a & b)
            column[:] = [a ^ b]
        total.append(column[0] if column else None)
        weight += 1
    return total


def best_rows(queries: np.ndarray, index: np.ndarray, rows: int, k: int) -> Iterator[np.ndarray]:
    """For each query, the rows of the block that are or tie with its ``k`` best."""
    words = index.shape[2]
    valid = np.zeros(words * 64, np.uint8)
    valid[:rows] = 1
    valid = np.packbits(valid, bitorder="little").view(np.uint64)
    size = np.abs(queries)
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    # A negative factor takes the complement: -q * u = q * (max - u) - q * max,
    # and the last term is the same for every row.
    flip = np.where(queries < 0, full, np.uint64(0))
    planes: list[list[np.ndarray]] = [[] for _ in range(index.shape[1] + max(1, int(size.max(initial=0)).bit_length()))]
    for component in range(queries.shape[1]):
        for bit in range(index.shape[1]):
            own = index[component, bit] ^ flip[:, component, None]
            for weight in range(int(size[:, component].max(initial=0)).bit_length()):
                used = (size[:, component] >> weight & 1).astype(bool)
                planes[bit + weight].append(own & np.where(used, full, np.uint64(0))[:, None])
    score = added(planes)
    sure = np.zeros((len(queries), words), np.uint64)
    edge = np.broadcast_to(valid, sure.shape).copy()
    for plane in reversed(score):
        if plane is None:
            continue
        ahead = sure | edge & plane
        enough = (np.bitwise_count(ahead).sum(axis=1) >= k)[:, None]
        edge = np.where(enough, edge & plane, edge & ~plane)
        sure = np.where(enough, sure, ahead)
    for chosen in np.unpackbits((sure | edge).view(np.uint8), axis=1, bitorder="little"):
        yield np.flatnonzero(chosen[:rows])


def _blocks(rows: DataFrame, name: str, size: int) -> tuple[DataFrame, int]:
    """``rows`` (``id``, ``vector``) in blocks of one vector length each, and the
    number of parts that the blocks lie in."""
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull())
    parts = max(1, -(-rows.count() // size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            lengths = batch.column(1).value_lengths().to_numpy()
            for length in np.unique(lengths):
                own = pa.array(np.flatnonzero(lengths == length))
                values = batch.column(1).take(own).flatten().to_numpy().astype("<i8")
                if np.abs(values).max(initial=0) >= LARGEST:
                    raise ValueError(f"a quantised component is {LARGEST} or more")
                own = ids[own.to_numpy()]
                for at in range(0, len(own), size):
                    part = own[at : at + size]
                    cut = values[at * length : (at + len(part)) * length]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(length)]), pa.array([part.tobytes()]), pa.array([cut.tobytes()])],
                        ["width", "ids", "vectors"],
                    )

    blocks = rows.repartition(parts).mapInArrow(run, "width long, ids binary, vectors binary")
    return stored(blocks.withColumn("part", F.spark_partition_id()), name), parts


def top_inner_products(candidates: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` best candidates: ``query_id, rank, vec_id, score``.

    Both tables have ``id`` (long) and ``vector`` (array of long, or null).  The
    score is the inner product; equal scores rank by the smaller id.  A vector is
    compared with vectors of its own length, and never with its own id.  Null
    vectors and rows without an id take no part, and a query without candidates has no rows.
    """
    index, index_parts = _blocks(candidates, "vector_blocks", INDEX_ROWS)
    asked, query_parts = _blocks(queries, "query_blocks", QUERY_ROWS)
    asked = asked.select(
        "width",
        F.col("ids").alias("query_ids"),
        F.col("vectors").alias("query_vectors"),
        F.col("part").alias("query_part"),
        F.explode(F.sequence(F.lit(0), F.lit(index_parts - 1))).alias("part"),
    )
    index = index.withColumn("query_part", F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))))
    pairs = index.join(asked, ["width", "part", "query_part"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, ids, vectors, query_ids, query_vectors in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids, asked_ids = np.frombuffer(ids, "<i8"), np.frombuffer(query_ids, "<i8")
                own = np.frombuffer(vectors, "<i8").reshape(len(ids), width)
                their = np.frombuffer(query_vectors, "<i8").reshape(len(asked_ids), width)
                planes, _ = sliced(own)
                found = []
                for at in range(0, len(their), AT_ONCE):
                    # One more than k, since the query itself may be among them.
                    best = best_rows(their[at : at + AT_ONCE], planes, len(ids), k + 1)
                    for query, rows in enumerate(best, at):
                        rows = rows[ids[rows] != asked_ids[query]]
                        scores = own[rows] @ their[query]
                        order = np.lexsort((ids[rows], -scores))[:k]
                        found.append((np.full(len(order), asked_ids[query]), ids[rows][order], scores[order]))
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["query_id", "vec_id", "score"]
                    )

    scored = pairs.select("width", "ids", "vectors", "query_ids", "query_vectors").mapInArrow(
        run, "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        scored.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
