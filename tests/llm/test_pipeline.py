"""The corpus pipeline: every stage passes on what the next one needs."""

import os

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_stages(spark, data_root, size):
    folder = os.path.join(data_root, size)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    left = [docs.count()]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(spark, docs, folder).checkpoint()
        left.append(docs.count())
        assert {r.doc_id for r in docs.select("doc_id").collect()} <= ids
    assert left[0] > left[1] >= left[2] > left[3] and left[4] == left[5] > 0
    assert docs.columns == [*columns, "token_ids"]
    assert docs.where("size(token_ids) = 0").count() == 0


def test_no_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
