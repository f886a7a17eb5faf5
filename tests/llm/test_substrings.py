"""Removed passages against a comparison of every window with all earlier documents."""

import random

from districtflow.llm import substrings
from districtflow.llm.substrings import SuffixAutomaton, remove_repeated


def plain(rows):
    """``(doc_id, n_words, n_removed, kept)`` straight from the definition."""
    split = [(d, (t or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ")) for d, t in rows]
    split = [(d, [w for w in words if w]) for d, words in split]
    first = {}
    for d, words in split:
        for i in range(len(words) - 12):
            window = tuple(words[i : i + 13])
            if d is not None:
                first[window] = min(d, first.get(window, d))
    out = []
    for d, words in split:
        gone = {
            i + k for i in range(len(words) - 12) for k in range(13) if d is not None and first[tuple(words[i : i + 13])] < d
        }
        out.append((d, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=str)


def drawn_rows():
    draw = random.Random(3)
    words = [f"wé{i}" for i in range(60)]
    passages = [[draw.choice(words) for _ in range(draw.choice([12, 13, 14, 40]))] for _ in range(12)]
    rows = [(None, " ".join(passages[3])), (-5, None), (4, ""), (5, "a " * 40), (6, "a " * 25), (7, "a\t" * 12)]
    for i in range(120):
        text = []
        for _ in range(draw.randint(0, 6)):
            text += draw.choice(passages) if draw.random() < 0.5 else [draw.choice(words) for _ in range(draw.randint(1, 30))]
        rows.append((i * 7 % 100, draw.choice([" ", "\n", "  "]).join(text)))
    return rows + rows[-3:]


def test_removed_words_equal_those_of_the_definition(spark):
    rows = drawn_rows()
    docs = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, windows int").repartition(4)
    assert sorted(map(tuple, remove_repeated(docs).collect()), key=str) == plain(rows)
    assert remove_repeated(docs.limit(0)).collect() == []


def test_common_anchors_give_the_same_result(spark, monkeypatch):
    monkeypatch.setattr(substrings, "COMMON_ANCHOR", 3)
    monkeypatch.setattr(substrings, "PASSAGES_PER_SHARD", 20)
    rows = drawn_rows()
    got = remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == plain(rows)


def test_automaton_knows_the_first_text_of_every_sequence():
    draw, automaton, first = random.Random(1), SuffixAutomaton(), {}
    texts = [[draw.choice("ab") for _ in range(draw.randint(1, 15))] for _ in range(60)]
    for words in texts:
        number = draw.randrange(100)
        automaton.add(words, number)
        for i in range(len(words) - 3):
            window = tuple(words[i : i + 4])
            first[window] = min(number, first.get(window, number))
    automaton.finish()
    for words in [*texts, list("abcabbabab")]:
        assert automaton.least_numbers(words, 4) == [first.get(tuple(words[i : i + 4])) for i in range(len(words) - 3)]
