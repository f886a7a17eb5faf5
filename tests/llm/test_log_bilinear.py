"""The language model: exact counts, normalised probabilities and held-out gain."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np

from districtflow.llm import log_bilinear as lm


def plain_words(text):
    small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [w for w in small.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]


def check_counts(rows, texts):
    training = Counter()
    for key, text in texts:
        if zlib.crc32(("" if key is None else str(key)).encode()) % 7 != 2:
            training.update([*plain_words(text), lm.END])
    total, distinct = sum(training.values()), len(training)
    want = sorted(
        (
            -1 if key is None else key,
            len(tokens := [*plain_words(text), lm.END]),
            sum(t in training for t in tokens),
            total,
            round(sum(math.log10((training[t] + 1) / (total + distinct + 1)) for t in tokens), 5),
        )
        for key, text in texts
    )
    got = sorted(
        (-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in rows
    )
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert np.allclose([g[4] for g in got], [w[4] for w in want])


def test_counts_are_exact_and_held_out_texts_are_likelier_than_by_frequency(spark, data_root, monkeypatch):
    monkeypatch.setattr(lm, "FREQUENT_WORDS", 500)  # so that many words take the join
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    rows = lm.score_documents(docs).collect()
    check_counts(rows, [(r.doc_id, r.text) for r in docs.collect()])
    hidden = [r for r in rows if r.held_out]
    assert sum(r.score for r in hidden) > sum(r.base_score for r in hidden)
    assert all(r.score < 0 for r in rows)


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "b"), (2, "", "b"), (None, "Be \x0b bE é", "c"), (7, "x " * 100_000, "d"), (9, "zz", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    check_counts(lm.score_documents(docs).collect(), [(i, t) for i, t, _ in rows])
    assert lm.score_documents(docs.limit(0)).count() == 0


def test_a_last_text_that_completes_a_learning_step(spark):
    key = next(i for i in range(100) if zlib.crc32(str(i).encode()) % 7 != 2)
    text = "x " * lm.LEARNT_AT_ONCE
    docs = spark.createDataFrame([(key, text)], "doc_id long, text string")
    check_counts(lm.score_documents(docs).collect(), [(key, text)])


def test_order_of_numbers_with_several_digits_is_stable():
    keys = np.random.default_rng(1).choice([0, 3, 65_535, 65_536, 65_539, 1 << 33], 1000)
    assert (lm._order(keys) == np.argsort(keys, kind="stable")).all()
    assert len(lm._order(keys[:0])) == 0


def test_without_training_documents_scores_are_finite(spark):
    key = next(i for i in range(100) if zlib.crc32(str(i).encode()) % 7 == 2)
    docs = spark.createDataFrame([(key, "some words")], "doc_id long, text string")
    row = lm.score_documents(docs).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and math.isfinite(row.score)


def slow_log10(model, words, earlier, token):
    """The model's formula for one token, by loops; ``earlier`` are the text's tokens before it, the last one first."""
    start = len(words.frequency)

    def number(word):
        place = words.index.get(word.encode())
        return words.others[words.class_of(word.encode())] if place is None else words.number[place]

    before = [number(w) for w in earlier[: lm.CONTEXT]]
    before += [start] * (lm.CONTEXT - len(before))
    hidden = [
        sum(float(model.context[c][d]) * float(model.position[i][d]) for i, c in enumerate(before))
        for d in range(lm.DIMENSIONS)
    ]

    def chance(target, bias, chosen, among):
        score = {k: math.exp(float(bias[k]) + sum(h * float(q) for h, q in zip(hidden, target[k], strict=True))) for k in among}
        return score[chosen] / sum(score.values())

    own = words.class_of(token.encode())
    members = range(words.first[own], words.first[own + 1])
    return math.log10(
        chance(model.class_target, model.class_bias, own, range(words.classes)) * chance(model.target, model.bias, number(token), members)
    )


def test_scores_equal_a_slow_computation_and_probabilities_add_up(spark, monkeypatch):
    monkeypatch.setattr(lm, "FREQUENT_WORDS", 12)  # so that there are joined words, and classes with other words
    monkeypatch.setattr(lm, "OWN_PER_ROOT", 1)
    draw = random.Random(2)
    common = ["a", "bé", "ccc", "dddd", "e", "f"]
    texts = [" ".join(draw.choice([*common * 6, *(f"w{n}" for n in range(40))]) for _ in range(draw.randint(0, 30))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    training = docs.where(~lm.held_out("doc_id"))
    counts = lm.count_words(training)
    count = {r.word: r.n for r in counts.collect()}
    words = lm.vocabulary(counts)
    assert 0 < (words.number[:, None] == words.others).any(axis=1).sum() and len(words.index) < len(count)
    model = lm.train(training, words)

    own = {w for w, i in words.index.items() if words.number[i] not in words.others}
    others = {}
    for w, n in count.items():
        if w.encode() not in own:
            others.setdefault(words.class_of(w.encode()), {})[w] = n

    def share(word):
        if word.encode() in own:
            return 1
        same = others.get(words.class_of(word.encode()), {})
        if not same:
            return 1
        return (same[word] - words.discount if word in same else words.discount * len(same)) / sum(same.values())

    def slow(earlier, token):
        return slow_log10(model, words, earlier, token) + math.log10(share(token))

    got = {r.doc_id: r.score for r in lm.score_documents(docs).collect()}
    for key, text in enumerate(texts):
        tokens = [*plain_words(text), lm.END]
        want = sum(slow(tokens[:i][::-1], t) for i, t in enumerate(tokens))
        assert math.isclose(got[key], want, rel_tol=1e-4)

    unknown = {}  # one word that no text has for each class
    for n in range(1000):
        unknown.setdefault(words.class_of(f"?{n}".encode()), f"?{n}")
    assert len(unknown) == words.classes
    for earlier in ([], ["w3"], ["a", "bé", "?"]):
        assert math.isclose(sum(10 ** slow(earlier, w) for w in [*count, *unknown.values()]), 1, rel_tol=1e-4)

    again = {r.doc_id: r.score for r in lm.score_documents(docs.repartition(9)).collect()}
    assert all(math.isclose(got[k], again[k], rel_tol=1e-6) for k in got)


def test_order_is_learnt():
    top = [(w, 4000) for w in ("one", "two", "three", "four")]
    words = lm.Vocabulary(top, 4, 1, {0: (16_000, 4)}, 0.5)
    start = lm.Parameters.initial(words)
    trainer = lm.NoiseContrastive(start, start.filled(np.full(len(start.flat()), 1e-4)), words)
    numbers = np.tile(words.number, 4000)
    before = lm._contexts(numbers, np.array([len(numbers)]), len(words.frequency))
    for _ in range(150):
        trainer.learn(before, numbers)
    assert (10 ** lm.log10_probability(trainer.model, words, before, numbers)).mean() > 0.9
    assert (10 ** lm.log10_probability(start, words, before, numbers)).mean() < 0.5
