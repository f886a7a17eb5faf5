"""Quality rules: exact statistics, exact bounds, and what is rejected."""

import os
import re
from collections import Counter
from math import comb

import pytest
from pyspark.sql import functions as F

from districtflow.llm.quality_rules import binomial_tail, calibrated, judge_documents, keep_documents

SPACE = " \t\n\x0b\x0c\r"


def plain_statistics(text):
    text = text or ""
    words = re.findall(f"[^{SPACE}]+", text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    return (
        len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)),
        len(repeated), failed,
    )


def check_statistics(docs, labels):
    got = Counter(tuple(r)[:7] for r in judge_documents(docs, labels).collect())
    assert got == Counter((r.doc_id, *plain_statistics(r.text)) for r in docs.collect())


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_statistics_are_exact(spark, data_root, size):
    folder = os.path.join(data_root, size)
    check_statistics(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))


def test_odd_texts(spark):
    texts = [None, "", " \n\x0b", "a", "a a a", "a a a a", "a b c a b c a", "x y x y x y x", "é|<>\n\n é|<>\n é|<>", "w " * 30_000, "b" * 200_000]
    docs = spark.createDataFrame([(i, t, None, "k") for i, t in enumerate(texts)], "doc_id long, text string, lang string, kept string")
    labels = spark.createDataFrame([(1, 1), (1, None), (None, 0)], "doc_id long, quality int")
    check_statistics(docs, labels)
    check_statistics(docs, labels.limit(0))
    check_statistics(docs.limit(0), labels)
    assert keep_documents(docs, labels).schema == docs.schema


def test_binomial_tail_is_exact(spark):
    cases = [(0, 1), (0, 5000), (1, 900), (3, 1000), (9, 5000), (19, 5000), (20, 5000), (90, 25_000)]
    rows = spark.createDataFrame(cases, "k long, n long").select("k", "n", binomial_tail(F.col("k"), F.col("n"), 0.004).alias("p"))
    for k, n, p in rows.collect():
        exact = sum(comb(n, i) * 0.004**i * 0.996 ** (n - i) for i in range(k + 1)) if k < n * 0.004 else 1
        assert p == pytest.approx(exact, rel=1e-9)


def test_good_documents_stay_and_bad_ones_go(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("lang", F.lit("all"))
    rows = judge_documents(docs, labels).where("not base_failed").join(labels, "doc_id").groupBy("quality", "kept").count()
    counts = {(r.quality, r.kept): r["count"] for r in rows.collect()}
    assert counts.get((1, False), 0) < 0.02 * counts[1, True]
    assert counts.get((0, True), 0) < 0.1 * counts[0, False]


def test_a_few_hundred_labels_of_each_language_suffice(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(4 * 230)]
    rows = [(i, text, "abcd"[i % 4]) for i, text in enumerate(texts)]
    rows += [(1000 + i, texts[i] + " #" * 40, "abcd"[i % 4]) for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.range(4 * 230).selectExpr("id doc_id", "1 quality")
    assert {r.doc_id for r in judge_documents(docs, labels).where("not kept").collect()} == set(range(1000, 1008))


def test_too_few_labels_give_no_cutoff(spark):
    stats = "named_struct('n_words', 100L, 'word_chars', 500L, 'n_symbols', 0L, 'n_dup_lines', 0L, 'n_repeat_words', 0L, 'n_lines', 5L, 'n_capitals', 5L)"
    docs = spark.range(2000).selectExpr("id doc_id", "if(id < 100, null, 'x') stratum", f"{stats} stats")
    cutoffs = calibrated(docs, spark.range(2000).selectExpr("id doc_id", "1 quality")).collect()
    assert [r.stratum for r in cutoffs] == ["x"]
    assert cutoffs[0].cutoffs == {"symbols": 10, "capitals": 20, "repeats": 20, "lines": 40, "word_length": 1200}
