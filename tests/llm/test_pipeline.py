from __future__ import annotations

import uuid

import corpus_pipeline
from stockroom.session import checkpoint_dir


def test_pipeline_takes_odd_and_empty_tables(spark, odd_docs):
    benchmark = spark.createDataFrame([(1, "one two three"), (2, None)], "item_id long, text string")
    for docs in (odd_docs, odd_docs.limit(0)):
        root = f"{checkpoint_dir(spark)}/tables-{uuid.uuid4().hex}"
        docs.write.parquet(f"{root}/documents.parquet")
        benchmark.write.parquet(f"{root}/benchmark.parquet")
        found = corpus_pipeline.run(spark, root)
        assert {"doc_id", "text", "shard", "slot"} <= set(found.columns)
        texts = [r["text"] for r in found.select("doc_id", "text").distinct().collect()]
        assert len(texts) == len(set(texts))
