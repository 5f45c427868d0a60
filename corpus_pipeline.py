"""From raw documents to packed training sequences.

Every stage takes ``(spark, docs, root)`` and works on all documents that the one
before it kept; each result is stored and reread, so a lost executor costs no more
than the stage it interrupts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from legstats.llm import exact_dedup, packing, quality, repeats, simhash
from legstats.llm.tables import documents, stored


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Rejects documents that the quality scorer finds poor."""
    return quality.drop_poor(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cuts passages that an earlier document has."""
    return repeats.drop_repeats(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Places the documents' tokens in training sequences."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("repeats", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents stored under ``root``."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus_{name}")
    return docs
