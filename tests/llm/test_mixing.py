"""Mixtures: exact targets, amounts near them, and the texts of the mixture."""

import os
import re
from collections import Counter, defaultdict

import pytest

from districtflow.llm import mixing
from districtflow.llm.mixing import mix_documents, mixed_parts, taken_words

WORDS = re.compile(r"[^ \t-\r]+")


def plain_targets(sizes):
    """Share out again and again until no source is above three times its size."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    fixed = {}
    while True:
        left = sum(sizes.values()) - sum(fixed.values())
        free = [s for s in names if s not in fixed]
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s: 3.0 * sizes[s] for s in free if share[s] > 3 * sizes[s]}
        if not above:
            return fixed | share
        fixed |= above


def check_amounts(docs, off):
    rows = taken_words(docs).collect()
    source_of = defaultdict(list)
    for r in docs.collect():
        source_of[r.source].append((r.doc_id or -1, len(WORDS.findall(r.text or ""))))
    sizes = {s: sum(n for _, n in rows) for s, rows in source_of.items()}
    targets = plain_targets(sizes)
    want = sorted((i, n, sizes[s], round(targets[s], 3)) for s, rows in source_of.items() for i, n in rows)
    assert sorted((r.doc_id or -1, r.size, r.source_size, round(r.target, 3)) for r in rows) == want
    taken = Counter()
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source_size, r.target] += r.taken
    for (size, target), amount in taken.items():
        same = sum(s == size for s in sizes.values())
        assert amount == pytest.approx(same * target, abs=off)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_targets_are_exact_and_amounts_near(spark, data_root, size):
    check_amounts(spark.read.parquet(os.path.join(data_root, size, "documents.parquet")), 400)


def test_odd_sources(spark):
    rows = [(i, "w " * n, s, "x") for i, (n, s) in enumerate([(30_000, "b"), (40, "a"), (9, "é"), (700, None), (0, "z"), (3000, "c")])]
    rows += [(None, "a b", "b", "y"), (8, None, "a", "y"), (9, "same text", "c", "z"), (9, "same text", "c", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    check_amounts(docs, 400)
    assert taken_words(docs.limit(0)).count() == 0


def test_small_sources_get_their_amount_among_many_shards(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLOTS_PER_SHARD", 8)
    sizes = {"a": 128 * 900} | {f"b{i:02}": 128 * (1 + i % 10) for i in range(30)}
    docs = spark.createDataFrame([(i, "w " * n, s) for i, (s, n) in enumerate(sizes.items())], "doc_id long, text string, source string")
    rows = taken_words(docs).collect()
    assert len(rows) == len(sizes) and all(abs(r.taken - r.target) <= 64 for r in rows)


def test_no_source_is_lost_from_a_small_mixture(spark):
    docs = spark.createDataFrame([(1, "w " * 100, "a"), (2, "w " * 20, "b"), (3, "w " * 20, "c")], "doc_id long, text string, source string")
    assert all(r.taken > 0 for r in taken_words(docs).collect())


def test_result_does_not_depend_on_storage(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    assert sorted(map(str, taken_words(docs).collect())) == sorted(map(str, taken_words(docs.repartition(7)).collect()))


def test_mixture_holds_the_parts_it_takes(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    texts = {(r.doc_id, r.text) for r in docs.collect()}
    mixed = mix_documents(docs, block_words=200)
    assert mixed.schema == docs.schema
    rows = mixed.collect()
    parts = mixed_parts(docs, block_words=200).collect()
    assert sum(len(WORDS.findall(r.text)) for r in rows) == sum(p.n_words * p.uses for r in parts for p in r.parts)
    by_id = defaultdict(list)
    for i, text in texts:
        by_id[i].append(text or "")
    assert all(any(r.text in t for t in by_id[r.doc_id]) and r.n_chars == len(r.text) for r in rows)
