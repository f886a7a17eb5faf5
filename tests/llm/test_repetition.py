"""Runs against a search that tries every period at every place."""

import random

from districtflow.llm.repetition import collapse_runs, find_runs, run_digests


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if at > start and length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            at += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def drawn_texts():
    draw = random.Random(1)
    texts = [[], ["a"], ["a"] * 23, ["a"] * 24, ["a"] * 25, [f"w{i}" for i in range(40)] * 3]
    for _ in range(300):
        names, words = draw.choice([1, 2, 3, 5, 50]), []
        while len(words) < draw.choice([10, 100, 300]):
            words += [str(draw.randrange(names)) for _ in range(draw.randint(1, 20))] * draw.randint(1, 12)
        texts.append(words * draw.choice([1, 1, 2]))
    return texts


def test_runs_equal_those_of_every_period():
    texts = drawn_texts()
    assert find_runs(texts) == [plain_runs(words) for words in texts]
    assert sum(map(len, find_runs(texts))) > 300


def test_texts_are_collapsed_and_digests_name_the_run_with_most_rounds(spark):
    cell, line = "eé b\tc\n", " ".join(f"l{i}" for i in range(10)) + " "
    rows = [(1, None, 0), (2, "", 0), (3, "a  b\n", 0), (4, "x " + cell * 9 + "y " + line * 4 + "z", 0), (4, cell * 9, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect()]
    assert sorted(got) == [
        (1, [], ""), (2, [], ""), (3, [], "a b"), (4, [(0, 27, 3)], "eé b c"),
        (4, [(1, 27, 3), (29, 40, 10)], "x eé b c y " + line + "z"),
    ]
    digests = {r.n_runs: r for r in run_digests(docs).where("doc_id = 4").collect()}
    assert (digests[2].start, digests[2].length, digests[2].period, digests[2].exponent_milli) == (1, 27, 3, 9000)
    assert run_digests(docs.limit(0)).collect() == []
