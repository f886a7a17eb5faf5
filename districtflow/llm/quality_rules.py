"""Rules that reject low-quality documents, with cutoffs that rarely reject good ones.

Each rule compares one statistic of a text with a cutoff. Cutoffs are chosen for
every stratum (language) from labelled documents. Settings of all rules together are
tested in one fixed order from lenient to strict: a setting may be used if an exact
binomial test shows that it rejects less than the allowed share of good documents.
Along that order the rejected documents only grow in number, so the strictest
setting that passes ends the test, and the error level is divided by the number of
strata alone. Where the labels don't suffice for any setting, the rules reject nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log, pi

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import WORD, broadcast_up_to, let, stored

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")


@dataclass(frozen=True)
class Rule:
    """Rejects where ``100 * part > cutoff * whole``; cutoffs run from lenient to strict."""

    name: str
    part: str
    whole: str
    cutoffs: tuple[int, ...]


RULES = (
    Rule("symbols", "n_symbols", "n_words", (200, 100, 50, 30, 20, 10)),
    Rule("capitals", "n_capitals", "word_chars", (60, 50, 40, 30, 20)),
    Rule("repeats", "n_repeat_words", "n_words", (45, 40, 30, 20)),
    Rule("lines", "n_dup_lines", "n_lines", (80, 60, 50, 40)),
    Rule("word_length", "word_chars", "n_words", (3000, 2000, 1500, 1200)),
)

# Each step takes one rule to its next cutoff; all rules get stricter at the same pace and end together.
STEPS = tuple(
    (rule, cutoff)
    for _, _, rule, cutoff in sorted(
        ((i / len(rule.cutoffs), number, rule, cutoff) for number, rule in enumerate(RULES) for i, cutoff in enumerate(rule.cutoffs, 1)),
        key=lambda step: step[:2],
    )
)

# Strata up to this number are shipped to every task; beyond it their cutoffs are joined by a shuffle.
SHIPPED_STRATA = 10_000


def _repeated_words(words: Column) -> Column:
    """Words within three-word windows that occur twice or more; windows are compared by 64-bit hashes."""

    def covered(windows: Column) -> Column:
        def count(ordered: Column) -> Column:
            def same(x: Column, i: Column) -> Column:
                return F.coalesce(F.get(ordered, i)["key"] == x["key"], F.lit(False))

            repeated = F.filter(ordered, lambda x, i: same(x, i + 1) | same(x, i - 1))
            starts = F.sort_array(F.transform(repeated, lambda x: x["at"]))
            return let(
                starts,
                lambda s: F.aggregate(
                    F.transform(s, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(s, i + 1) - at, F.lit(3)))),
                    F.lit(0),
                    lambda total, n: total + n,
                ),
            )

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            let(F.sort_array(F.transform(windows, lambda key, at: F.struct(key.alias("key"), at.alias("at")))), count)
        )

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    )
    return F.when(F.size(words) < 4, 0).otherwise(let(windows, covered))


def _only(text: Column, signs: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{signs}]+", ""))


def measured(text: Column | str) -> Column:
    """A struct of the ``STATISTICS`` of a text column, as longs; null counts as empty."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))

    def of(text: Column) -> Column:
        lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
        return let(
            F.struct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"), lines.alias("lines")),
            lambda parts: F.struct(
                *(
                    value.cast("long").alias(name)
                    for name, value in zip(
                        STATISTICS,
                        (
                            F.size(parts["words"]),
                            F.length(F.array_join(parts["words"], "")),
                            _only(text, "#*$%&|<>"),
                            F.size(parts["lines"]) - F.size(F.array_distinct(parts["lines"])),
                            let(parts["words"], _repeated_words),
                            F.size(parts["lines"]),
                            _only(text, "A-Z"),
                        ),
                        strict=True,
                    )
                )
            ),
        )

    return let(text, of)


def base_failed(stats: Column) -> Column:
    """Too short, or more than half repeated."""
    return (stats["n_words"] < 50) | (100 * stats["n_repeat_words"] > 50 * stats["n_words"])


def _log_gamma(x: Column) -> Column:
    """Logarithm of the gamma function for x of 1 or more, by Stirling's series at x + 7."""
    y = x + 7
    series = (y - 0.5) * F.log(y) - y + 0.5 * log(2 * pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - F.log(reduce(lambda a, b: a * b, (x + i for i in range(7))))


def binomial_tail(k: Column, n: Column, share: float) -> Column:
    """Probability of ``k`` or fewer hits in ``n`` trials of probability ``share``; 1 from the mean on.

    Terms are added from ``k`` downwards. Below the mean they shrink so fast that
    those further than 12 standard deviations away are lost to rounding anyway.
    """
    k, n = k.cast("double"), n.cast("double")
    largest = F.exp(
        _log_gamma(n + 1) - _log_gamma(k + 1) - _log_gamma(n - k + 1) + k * log(share) + (n - k) * log(1 - share)
    )
    terms = F.least(k, F.ceil(12 * F.sqrt(n * share)) + 50).cast("int")
    summed = F.aggregate(
        F.sequence(F.lit(1), F.greatest(terms, F.lit(1))),
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total")),
        lambda s, i: let(
            s["term"] * (k - i + 1) * (1 - share) / ((n - k + i) * share),
            lambda t: F.struct(t.alias("term"), (s["total"] + t).alias("total")),
        ),
        lambda s: s["total"],
    )
    return F.when(k >= n * share, 1.0).otherwise(F.least(F.lit(1.0), largest * summed))


def _breaks(stats: Column, rule: Rule, cutoff: Column) -> Column:
    return 100 * stats[rule.part] > cutoff * stats[rule.whole]


def calibrated(stats: DataFrame, labels: DataFrame, false_rejection: float = 0.02, error: float = 0.05) -> DataFrame:
    """``(stratum, cutoffs)``: the strictest usable setting, as a map from each rule's name to its cutoff.

    ``stats`` has ``doc_id``, ``stratum`` and ``stats``. With probability
    ``1 - error`` no stratum loses more than the share ``false_rejection`` of its
    good documents to all rules together. ``labels`` has ``doc_id`` and ``quality``;
    a document labelled both ways counts as good.
    """
    good = labels.groupBy("doc_id").agg(F.max("quality").alias("quality")).where("quality = 1").select("doc_id")
    holdout = stats.join(good, "doc_id").where(~base_failed(F.col("stats")))
    # A setting is known by its last step; it rejects what any step up to that one rejects.
    rejecting = F.array_min(
        F.array(*(F.when(_breaks(F.col("stats"), rule, F.lit(cutoff)), i) for i, (rule, cutoff) in enumerate(STEPS)))
    )
    counted = stored(
        holdout.select("stratum", rejecting.alias("step"))
        .groupBy("stratum")
        .agg(F.count(F.lit(1)).alias("n"), F.array(*(F.count_if(F.col("step") <= i) for i in range(len(STEPS)))).alias("rejected"))
    )
    settings = F.array(
        *(
            F.create_map(*(F.lit(v) for item in {r.name: c for r, c in STEPS[: i + 1]}.items() for v in item))
            for i in range(len(STEPS))
        )
    )
    return (
        counted.select("stratum", "n", F.posexplode("rejected").alias("setting", "k"))
        .where(binomial_tail(F.col("k"), F.col("n"), false_rejection) <= error / max(1, counted.count()))
        .groupBy("stratum")
        .agg(F.max("setting").alias("setting"))
        .select("stratum", F.get(settings, F.col("setting")).alias("cutoffs"))
    )


def with_cutoffs(docs: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``docs`` and the map ``cutoffs`` of each one's ``stratum``; null where there is none."""
    cutoffs = broadcast_up_to(stored(cutoffs.withColumnRenamed("stratum", "_stratum")), SHIPPED_STRATA)
    return docs.join(cutoffs, F.col("stratum").eqNullSafe(F.col("_stratum")), "left").drop("_stratum")


def kept(stats: Column, cutoffs: Column) -> Column:
    """True where neither the base rules nor a cutoff reject a text."""
    breaks = [F.coalesce(_breaks(stats, r, F.try_element_at(cutoffs, F.lit(r.name))), F.lit(False)) for r in RULES]
    return ~reduce(lambda a, b: a | b, breaks, base_failed(stats))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document with its statistics and whether it is kept.

    Strata are the values of ``lang``, null being one of them.
    """
    stats = stored(docs.select("doc_id", F.col("lang").alias("stratum"), measured("text").alias("stats")))
    return with_cutoffs(stats, calibrated(stats, labels)).select(
        "doc_id",
        *(F.col(f"stats.{name}") for name in STATISTICS[:5]),
        base_failed(F.col("stats")).alias("base_failed"),
        kept(F.col("stats"), F.col("cutoffs")).alias("kept"),
    )


def keep_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are kept, with their own columns."""
    stats = stored(docs.select("doc_id", F.col("lang").alias("stratum"), measured("text").alias("stats")))
    own = F.struct(*(F.col(c) for c in docs.columns)).alias("own")
    ruled = with_cutoffs(docs.select(own, F.col("lang").alias("stratum")), calibrated(stats, labels))
    return ruled.where(let(measured("own.text"), lambda s: kept(s, F.col("cutoffs")))).select("own.*")
