"""The Merkle manifest against a tree built recursively."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from districtflow.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, digest string, tree int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row):
    fields = (row[0], row[1], row[2], row[3], row[4])
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def plain_tree(leaves, fanout):
    """The root, and for each leaf the digests of its siblings from the bottom up."""
    siblings = [[] for _ in leaves]
    nodes = [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        parents = []
        for at in range(0, len(nodes), fanout):
            run = nodes[at : at + fanout]
            for k, (_, below) in enumerate(run):
                for i in below:
                    siblings[i] += [d for j, (d, _) in enumerate(run) if j != k]
            parents.append((digest("".join(d for d, _ in run)), [i for _, below in run for i in below]))
        nodes = parents
    return nodes[0][0], siblings


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_equals_a_recursive_tree(spark, fanout):
    draw = random.Random(fanout)
    rows = [
        (i * 3 - 50, draw.choice(["a", None]), draw.choice(["en", "en", "en", "dé", None]), draw.choice([None, 5]),
         draw.choice([None, "", "päge", "x" * 5000]), "clash", 1)
        for i in range(150)
    ] + [(9999, "b", "zz", 1, "alone", "clash", 1), (10000, "b", "", 1, "a", "clash", 1), (10000, "b", "", 1, "a", "clash", 1)]
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = {}
    for lang in langs:
        mine = sorted(((r[0], plain_leaf(r)) for r in rows if r[2] == lang))
        trees[lang] = (mine, *plain_tree([leaf for _, leaf in mine], fanout))
    root, tops = plain_tree([trees[lang][1] for lang in langs], fanout)
    want = sorted(
        (doc_id, leaf, trees[lang][1], root, digest("".join(trees[lang][2][i] + top)), root, True)
        for lang, top in zip(langs, tops)
        for i, (doc_id, leaf) in enumerate(trees[lang][0])
    )
    draw.shuffle(rows)
    found = merkle.manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), fanout=fanout, at_once=2)
    got = merkle.verify(found.withColumn("delivered", F.col("leaf"))).collect()
    assert sorted(map(tuple, got)) == want


def test_altered_documents_lead_to_another_root(spark):
    docs = spark.createDataFrame([(i, "s", "en", i, f"t{i}", "", 0) for i in range(9)], SCHEMA)
    delivered = F.when(F.col("doc_id") == 4, merkle.leaf_digest(text=F.lit("forged"))).otherwise(merkle.leaf_digest())
    found = merkle.manifest(docs.withColumn("delivered", delivered), keep=("delivered",))
    assert {r.doc_id for r in merkle.verify(found).collect() if not r.verified} == {4}


def test_no_documents_give_no_rows(spark):
    assert merkle.manifest(spark.createDataFrame([], SCHEMA)).collect() == []
