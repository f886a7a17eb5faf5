"""Reply trees: best branches, and formatted conversations that read back exactly."""

import hashlib
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from districtflow.llm.chat import best_paths, conversation_digests, format_conversations, learnt_text, read_back

MESSAGE = "tree long, id long, parent long, role string, text string, score double"


def plain_digests(rows):
    talks = defaultdict(list)
    for conv, turn, role, text in rows:
        talks[conv].append((turn is not None, turn or 0, role is not None, role or "", text is not None, text or ""))
    for conv, turns in talks.items():
        turns.sort()
        told = "".join(f"{t[3]}\n{t[5]}\n" for t in turns)
        learnt = "".join(t[5] for t in turns if t[3] == "assistant")
        yield conv, len(turns), hashlib.sha256(told.encode()).hexdigest(), len(learnt), hashlib.sha256(learnt.encode()).hexdigest()


def check_digests(df):
    got = [tuple(r)[:5] for r in conversation_digests(df).collect()]
    rows = [tuple(r) for r in df.select("conv_id", "turn", "role", "text").collect()]
    assert sorted(got, key=str) == sorted(plain_digests(rows), key=str)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_tables_read_back(spark, data_root, size):
    check_digests(spark.read.parquet(os.path.join(data_root, size, "conversations.parquet")))


def test_texts_that_imitate_the_marks(spark):
    """The turns are invented; they try to end or to start turns themselves."""
    draw = random.Random(9)
    parts = ["<|im_end|>", "<|im_start|>", "<", "|", "\\", "\n", "assistant", "%0A", "%", "<\\|", "$1", "é😀", " "]
    rows = [(i // 9, i % 9, draw.choice(["user", "assistant", "<|im_start|>%3C\nx", None]), "".join(draw.choice(parts) for _ in range(9))) for i in range(900)]
    rows += [(200, 0, "assistant", "x" * 300_000), (201, None, None, None), (201, None, None, None)]
    rows += [(300, i, "user", f"turn {i}") for i in range(700)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("id", F.lit("other"))
    check_digests(df)
    assert conversation_digests(df.limit(0)).count() == 0


def made_up_trees():
    draw = random.Random(11)
    for tree in range(40):
        for i in range(draw.randint(1, 60)):
            yield tree, i, draw.randrange(i) if i and draw.random() < 0.95 else None, "user", f"m{i}", draw.choice([None, 0.5, 1.0, -1.0])
    yield None, 1, None, "user", "root", 1.0
    yield None, 2, 1, "assistant", "answer", None
    yield 99, 5, 77, "user", "answers a message that is missing", None


def test_best_branches_equal_those_of_a_walk(spark):
    rows = list(made_up_trees())
    trees = defaultdict(dict)
    for tree, i, parent, _, _, score in rows:
        trees[tree][i] = (parent, score or 0.0)
    want = set()
    for tree, messages in trees.items():
        branches = []
        for leaf in messages.keys() - {p for p, _ in messages.values()}:
            path = [leaf]
            while messages[path[0]][0] in messages:
                path.insert(0, messages[path[0]][0])
            branches.append((-sum(messages[i][1] for i in path), -len(path), leaf, path))
        for number, branch in enumerate(sorted(branches)[:3], start=1):
            want |= {(tree, number, step, i) for step, i in enumerate(branch[3])}
    found = best_paths(spark.createDataFrame(rows, MESSAGE), paths=3).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_one_row_for_each_branch(spark):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "good", 2.0), (1, 3, 1, "assistant", "bad", 1.0)]
    done = format_conversations(spark.createDataFrame(rows, MESSAGE), paths=2)
    got = done.orderBy("path").select("score", "formatted", read_back(F.col("formatted")).alias("turns"), learnt_text(F.col("pieces")).alias("learnt")).collect()
    assert [(r.score, r.learnt) for r in got] == [(2.0, "good"), (1.0, "bad")]
    assert got[0].formatted == "<|im_start|>user\nq<|im_end|>\n<|im_start|>assistant\ngood<|im_end|>\n"
    assert [tuple(t) for t in got[1].turns] == [("user", "q"), ("assistant", "bad")]


def test_circles_are_refused(spark):
    rows = [(1, 1, 2, "user", "a", None), (1, 2, 1, "user", "b", None)]
    with pytest.raises(ValueError):
        best_paths(spark.createDataFrame(rows, MESSAGE))
