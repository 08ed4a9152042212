"""The corpus pipeline from documents to shards, on a small table with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, start long, score double"


def test_pipeline_keeps_clean_documents_once(spark, scratch):
    rnd = random.Random(1)
    words = [f"word{k}" for k in range(500)]
    clean = [" ".join(rnd.choice(words) for _ in range(60)) for _ in range(30)]
    item = " ".join(f"question{k}" for k in range(20))
    texts = [*clean, clean[3], clean[3], f"{clean[4]} {item}", None, "", "  "]
    rows = [(k, text, rnd.choice(["en", None]), "web", None, k + 100, None) for k, text in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(0, 1, 0), (1, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch).collect()
    assert sorted((r.doc_id, r.text, r.start) for r in found) == [(k, text, k + 100) for k, text in enumerate(clean)]
    places = sorted((r.shard, r.slot) for r in found)
    assert len(set(places)) == len(places) and {shard for shard, _ in places} <= set(range(corpus_pipeline.SHARDS))
