"""The corpus operators over the stored tables: ``(spark, tables_root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legstats.llm import (
    alignment,
    centroids,
    exact_dedup,
    html_text,
    language,
    packing,
    pieces,
    private_data,
    quality,
    repeats,
    simhash,
    topk,
)
from legstats.llm.tables import documents
from legstats.sources.tables import read_table


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat an earlier text exactly, and which copy stays."""
    return exact_dedup.exact_duplicates(documents(spark, root))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(documents(spark, root))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 2048 tokens."""
    return packing.packed_documents(documents(spark, root))


def identified_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learnt from three quarters of them."""
    return language.identified_languages(documents(spark, root))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best inner products for every fiftieth vector, against all others."""
    vectors = read_table(spark, root, "embeddings").select(
        F.col("vec_id").alias("id"), topk.quantised(F.col("embedding")).alias("vector")
    )
    return topk.top_inner_products(vectors, vectors.where(F.col("id") % 50 == 0))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.page_texts(read_table(spark, root, "pages"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones."""
    return repeats.repeat_report(documents(spark, root))


def encoded_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document's piece ids, and the text decoded from them."""
    return pieces.decoded(pieces.encoded(documents(spark, root)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality and whether it is good enough to keep."""
    return quality.document_quality(documents(spark, root))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    groups = F.col("groups")
    digest = F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    return alignment.aligned_tokens(documents(spark, root)).withColumn("groups_sha256", digest).drop("groups")


def private_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Where every document has personal data: counts and a digest of what the patterns
    find, and all spans, those the tagger adds included."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda s: s["kind"] == kind)

    found = F.col("found")
    both = F.concat(found, F.col("added"))
    by_kind = F.flatten(F.array(*[F.array_sort(of_kind(both, kind)) for kind in private_data.KINDS]))
    counts = [F.size(of_kind(found, kind)).cast("long").alias(f"n_{kind}") for kind in private_data.KINDS]
    return private_data.private_spans(documents(spark, root)).select(
        "doc_id", *counts, F.sha2(listed(found), 256).alias("base_sha256"), listed(by_kind).alias("spans")
    )


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's cluster among 16, after three rounds."""
    return centroids.clustered(read_table(spark, root, "embeddings"))
