"""The whole pipeline on a small corpus folder."""

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_only_drop_rows(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    before = {tuple(r) for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf001)
        assert after.dtypes == docs.dtypes
        rows = {tuple(r) for r in after.collect()}
        assert rows and rows <= before
        docs, before = corpus_pipeline.session.materialise(after), rows
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert {r["doc_id"] for r in packed.collect()} == {r[0] for r in before}
