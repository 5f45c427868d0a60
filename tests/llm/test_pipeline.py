"""All stages of the corpus pipeline over the small stored documents."""

from __future__ import annotations

import os
from collections import defaultdict

import corpus_pipeline


def test_stages_from_documents_to_sequences(spark, monkeypatch):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    results = {}

    def kept(df, name):
        results[name] = stored(df, name)
        return results[name]

    stored = corpus_pipeline.stored
    monkeypatch.setattr(corpus_pipeline, "stored", kept)
    packed = corpus_pipeline.run(spark, root).collect()
    documents = spark.read.parquet(f"{root}/documents.parquet")
    before = {row["doc_id"]: row["text"] for row in documents.collect()}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        after = results[f"corpus_{name}"]
        assert after.columns == documents.columns
        ids = [row["doc_id"] for row in after.collect()]
        assert len(ids) == len(set(ids)) and set(ids) <= set(before)
        before = {i: before[i] for i in ids}
    texts = [row["text"] for row in results["corpus_exact_dedup"].collect()]
    assert len(texts) == len(set(texts)) > 0.5 * documents.count()
    assert {row["doc_id"] for row in packed} == set(before)
    filled = defaultdict(int)
    for row in sorted(packed, key=lambda row: (row["sequence_id"], row["offset"])):
        assert row["offset"] == filled[row["sequence_id"]]
        filled[row["sequence_id"]] += row["length"]
    assert max(filled.values()) <= 2048
