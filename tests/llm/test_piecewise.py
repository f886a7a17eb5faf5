"""Piecewise fingerprints of equal, edited and unrelated texts."""

import random

from pyspark.sql import functions as F

from districtflow.llm.piecewise import MOST_CUTS, fingerprint, fingerprint_of, likeness


def compared(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    both = df.select("i", fingerprint("a").alias("x"), fingerprint("b").alias("y"))
    return [r.near for r in both.select("i", likeness("x", "y").alias("near")).orderBy("i").collect()]


def made_up_text(draw, words):
    return " ".join("".join(draw.choice("abcdefghéß") for _ in range(draw.randint(2, 9))) for _ in range(words))


def test_likeness_follows_the_shared_part(spark):
    draw = random.Random(6)
    texts = [made_up_text(draw, n) for n in (60, 300, 2000, 20_000) for _ in range(5)]
    others = [made_up_text(draw, 500) for _ in texts]
    assert compared(spark, [(t, t) for t in texts]) == [1.0] * len(texts)
    assert max(compared(spark, list(zip(texts, others, strict=True)))) < 0.2
    replaced = [t[: 2 * len(t) // 3] + o[: len(t) // 3] for t, o in zip(texts, others, strict=True)]
    near = compared(spark, list(zip(texts, replaced, strict=True)))
    assert min(near) > 0.2 and 0.4 < sum(near) / len(near) < 0.8
    inserted = [t[:99] + "an inserted word " + t[99:] for t in texts]
    assert min(compared(spark, list(zip(texts, inserted, strict=True)))) > 0.7


def test_texts_that_repeat_a_line_stay_comparable(spark):
    draw = random.Random(8)
    lines = [made_up_text(draw, n) + "\n" for n in (3, 8, 20, 60) for _ in range(5)]
    texts = [line * 400 for line in lines]
    texts += ["".join(line + made_up_text(draw, 5) + "\n" for _ in range(400)) for line in lines]
    replaced = [t[: 2 * len(t) // 3] + made_up_text(draw, len(t) // 6)[: len(t) // 3] for t in texts]
    near = compared(spark, list(zip(texts, replaced, strict=True)))
    assert min(near) > 0.2 and 0.4 < sum(near) / len(near) < 0.8
    assert max(compared(spark, list(zip(texts, texts[1:], strict=False)))) < 0.25


def test_odd_texts(spark):
    text = "some words"
    assert compared(spark, [("", ""), (None, ""), ("", text), (text, text * 400)]) == [1.0, 1.0, 0.0, 0.0]
    for odd in ("a", "a" * 100_000, "ab" * 100_000, "\n", "\x00" * 70):
        level, one, two = fingerprint_of(odd.encode()).split(":")
        assert 1 <= len(one) <= MOST_CUTS + 1 and len(two) <= len(one)
    assert spark.range(1).select(likeness(F.lit(None).cast("string"), F.lit("0::"))).first()[0] is None
