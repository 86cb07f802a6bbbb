"""The stages from raw documents to packed sequences."""

import os

import corpus_pipeline


def test_each_stage_keeps_columns_and_clean_documents(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, small)
        assert after.dtypes == docs.dtypes
        docs = spark.createDataFrame(after.collect(), docs.schema)
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] // 2
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert {r.doc_id for r in pieces.collect()} == {r.doc_id for r in docs.collect()}


def test_run_packs_the_documents(spark, small):
    assert corpus_pipeline.run(spark, small).count() > 0
