"""Exact deduplication of texts with an extendible-hash index.

The index is a set of Parquet tables in the shared folder:

* ``fingerprints`` - one small row per document: 64-bit hash, digest, size.
* ``repeated_keys`` - the hashes that several documents have.  Only their texts move.
* the *directory* - which bucket holds a range of hash values.  It starts with
  buckets sized for all repeated texts; a bucket holding more than its capacity is
  split in two by the next hash bit (the directory doubles) until it fits or
  holds a single hash value.
* ``slots`` - one row per different repeated text.

Texts are dealt out by bucket: one task owns a bucket's range of keys and compares its
texts byte for byte, so texts that merely collide in the hash stay apart in the chain.
A hash with a large part of a bucket's capacity has a chain of its own, cut into slices
of a bucket's size; equal texts of different slices are then put together.  So a text
that makes up a third of the corpus is spread over as many tasks as its copies need.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legstats.llm.tables import stored

#: Bytes of texts that one bucket holds before it is split.
BUCKET_BYTES = 32 << 20
#: A hash with more than this part of a bucket's bytes has a chain of its own.
CHAIN_SHARE = 1 / 16
#: Bytes that a document takes beside its text.
ROW_BYTES = 16
#: Hash bits by which buckets are split at most; then they stay as they are.
DEEPEST = 48


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def key_hash(body: Column) -> Column:
    """The 64-bit key of a text in the index; equal keys don't make equal texts."""
    return F.xxhash64(body)


def _prefix(hashed: Column, depth: int) -> Column:
    return F.shiftrightunsigned(hashed, 64 - depth)


def bucket_directory(keys: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> tuple[DataFrame, int]:
    """The directory over ``keys`` (``hash``, ``bytes``; one row per hash) and
    its depth: ``(prefix, bucket)``, one entry for each value of the first
    ``depth`` hash bits.  Several entries may point to one bucket."""
    total = keys.agg(F.sum("bytes")).first()[0] or 0
    depth = max(1, math.ceil(math.log2(max(total / bucket_bytes, 1))))
    pending, leaves = keys, []
    while True:
        loads = pending.groupBy(_prefix(F.col("hash"), depth).alias("leaf")).agg(
            F.sum("bytes").alias("load"), F.count_distinct("hash").alias("hashes")
        )
        loads = stored(loads.withColumn("overfull", (F.col("load") > bucket_bytes) & (F.col("hashes") > 1)), "bucket_loads")
        leaves.append((depth, loads.where(~F.col("overfull") | F.lit(depth >= DEEPEST)).select("leaf")))
        if depth >= DEEPEST or not loads.where("overfull").limit(1).count():
            break
        split = loads.where("overfull").select("leaf")
        pending = pending.join(split, _prefix(F.col("hash"), depth) == F.col("leaf"), "left_semi")
        depth += 1
    directory = None
    for at, leaf in leaves:
        width = 1 << (depth - at)
        first = F.col("leaf") * width
        entries = leaf.select(
            F.explode(F.sequence(first, first + (width - 1))).alias("prefix"),
            F.concat_ws("/", F.lit(at), F.col("leaf")).alias("bucket"),
        )
        directory = entries if directory is None else directory.unionByName(entries)
    return directory, depth


def key_owners(keys: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``(hash, bucket, slices)`` for ``keys`` (``hash``, ``bytes``; one row per hash)."""
    long = F.col("bytes") > bucket_bytes * CHAIN_SHARE
    short = keys.where(~long)
    directory, depth = bucket_directory(short, bucket_bytes)
    in_buckets = short.withColumn("prefix", _prefix(F.col("hash"), depth)).join(directory, "prefix")
    chains = keys.where(long).select(
        "hash", F.concat_ws("/", F.lit("chain"), "hash").alias("bucket"), F.ceil(F.col("bytes") / bucket_bytes).alias("slices")
    )
    return in_buckets.select("hash", "bucket", F.lit(1).cast("long").alias("slices")).unionByName(chains)


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after lower-casing A-Z; a null text
    equals an empty one.  Of equal texts the row with the largest id stays;
    a row without an id stays only if no row of its group has one.  An empty table
    gives an empty result; other columns are ignored.
    """
    bodies = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("body")).withColumn(
        "hash", key_hash(F.col("body"))
    )
    size = (F.octet_length("body") + ROW_BYTES).cast("long")
    fingerprints = stored(
        bodies.select("doc_id", "hash", F.sha2("body", 256).alias("text_sha256"), size.alias("bytes")), "fingerprints"
    )
    keys = fingerprints.groupBy("hash").agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("times"))
    owners = stored(key_owners(stored(keys.where("times > 1"), "repeated_keys"), bucket_bytes), "key_owners")
    compared = (
        bodies.join(owners, "hash")
        .withColumn("slice", F.pmod(F.xxhash64("doc_id"), "slices"))
        .repartition("bucket", "slice")
        .groupBy("bucket", "slice", "hash", "slices", "body")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    # Only texts of sliced chains can be in several slots and move once more.
    slots = (
        compared.groupBy("hash", F.sha2("body", 256).alias("text_sha256"), F.when(F.col("slices") > 1, F.col("body")).alias("sliced"))
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .drop("sliced")
    )
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return fingerprints.join(stored(slots, "dedup_slots"), ["hash", "text_sha256"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each different text, all columns kept.  A row that
    is there several times stays once; rows without an id all stay.  Different texts
    under one id are different documents."""
    key = ["doc_id", "_text_digest"]
    found = exact_duplicates(docs).withColumnRenamed("text_sha256", "_text_digest")
    found = found.groupBy(*key).agg(F.bool_or("kept").alias("kept"), F.count(F.lit(1)).alias("times"))
    settled = stored(found.where(~F.col("kept") | (F.col("times") > 1)), "dropped_rows")
    keyed = docs.withColumn("_text_digest", F.sha2(normalised(F.col("text")), 256))
    kept = keyed.join(settled, key, "left_anti")
    repeated = settled.where("kept")
    if not repeated.isEmpty():  # a join that would move every text for nothing
        kept = kept.unionByName(keyed.join(repeated, key, "left_semi").dropDuplicates(key))
    return kept.select(docs.columns)
