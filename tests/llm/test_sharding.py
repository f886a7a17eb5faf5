"""Shards: every document once, gapless slots and nearly equal bytes."""

import os
import zlib
from collections import Counter, defaultdict

from districtflow.llm.sharding import shard_documents


def check_shards(docs, rows, shards=24):
    def size(text):
        return len((text or "").encode()) + 8

    want = Counter((r.doc_id, size(r.text), zlib.crc32((r.text or "").encode())) for r in docs.collect())
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == want
    slots, total = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        total[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max((r.size for r in rows), default=0)
    fair = sum(total.values()) / shards
    assert all(0 <= s < shards and abs(total[s] - fair) <= largest for s in total)


def test_tables(spark, data_root):
    for size in ("sf0.01", "odd"):
        docs = spark.read.parquet(os.path.join(data_root, size, "documents.parquet"))
        check_shards(docs, shard_documents(docs).collect())


def test_a_text_that_most_documents_share_is_split(spark):
    rows = [(i, "the same text", 1) for i in range(3000)] + [(i, f"text {i}", 2) for i in range(900)]
    rows += [(None, None, 3), (5, "", 4), (5, "", 4), (7, "é" * 100, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    found = shard_documents(docs).collect()
    check_shards(docs, found)
    shared = Counter(r.shard for r in found if r.text_crc32 == zlib.crc32(b"the same text"))
    assert len(shared) > 12
    assert sorted(map(str, found)) == sorted(map(str, shard_documents(docs.repartition(5)).collect()))
    assert shard_documents(docs.limit(0)).count() == 0


def test_copies_stay_together_beside_a_text_with_many(spark):
    rows = [(i, "same") for i in range(6000)] + [(6000 + i, f"t{i % 1500}") for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    shards = {}
    for r in shard_documents(docs).collect():
        shards.setdefault(r.text_crc32, set()).add(r.shard)
    assert sum(len(s) > 1 for s in shards.values()) < 24
    assert sorted(max(s) - min(s) for s in shards.values())[-2] <= 1
