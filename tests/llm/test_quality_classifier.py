"""The quality classifier's accuracy on documents it has not learnt from."""

import os

from pyspark.sql import functions as F

from districtflow.llm.quality_classifier import score_documents


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = score_documents(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    rows = scored.where("held_out").join(labels, "doc_id").groupBy("quality", "predicted").count().collect()
    counts = {(r.quality, r.predicted): r["count"] for r in rows}
    good = counts.get((1, 1), 0) / (counts.get((1, 1), 0) + counts.get((1, 0), 0))
    bad = counts.get((0, 0), 0) / (counts.get((0, 0), 0) + counts.get((0, 1), 0))
    assert good > 0.99 and bad > 0.95, counts


def test_held_out_labels_have_no_influence(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    hidden = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    turned = labels.withColumn("quality", F.when(hidden, 1 - F.col("quality")).otherwise(F.col("quality")))
    assert sorted(score_documents(docs, labels).collect()) == sorted(score_documents(docs, turned).collect())


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None, "p"), (2, "", "q"), (2, "", "q"), (None, "word " * 50_000, "r"), (5, "\n\n \t", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1)], "doc_id long, quality int")
    found = score_documents(docs, labels).collect()
    assert len(found) == 5
    assert all(r.score == 1.0 and r.predicted == 1 for r in found)  # one class only: its share
    assert {r.score for r in score_documents(docs, labels.limit(0)).collect()} == {0.5}
    assert score_documents(docs.limit(0), labels).count() == 0
