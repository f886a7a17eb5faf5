"""Document quality by regularised quadratic discriminant analysis.

Each text is described by a few transformed statistics. Labelled documents give
both classes' means and covariances; each covariance is shrunk towards the
pooled one and its diagonal. A document's score is the probability of the good
class, from the difference of the classes' log densities.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log, log1p
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored

SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SMALL = CAPITALS.lower()

STATISTICS = ("symbols", "capitals", "exclamations", "stutter", "word_length")


def describe(text: bytes) -> list[float]:
    """The statistics of one text, in the order of ``STATISTICS``.

    They don't depend on language or length; a text without words gives the values
    of an unremarkable one-word text.
    """
    words = text.split()
    n = len(words)
    if not n:
        return [0.0, 0.0, 0.0, 0.0, log(5.0)]
    capitals = len(text) - len(text.translate(None, CAPITALS))
    letters = capitals + len(text) - len(text.translate(None, SMALL))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return [
        log1p(symbols / n),
        # A capital starts most short texts: two of them are expected in any text.
        max(0, capitals - 2) / (letters + 20),
        log1p(text.count(b"!") / n),
        log1p(10 * sum(map(eq, words, words[1:])) / n),
        log(sum(map(len, words)) / n),
    ]


def statistics(text: Column | str) -> Column:
    """:func:`describe` of a text column, as ``array<double>``; null counts as empty."""

    @F.arrow_udf("array<double>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array((describe(t.as_py() or b"") for t in texts.cast(pa.binary())), pa.list_(pa.float64()))

    return of(text)


@dataclass(frozen=True)
class Discriminant:
    """Means and inverse Cholesky factors of both classes, bad first."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row of ``x``."""
        density = [
            c - 0.5 * np.square((x - m) @ f.T).sum(axis=1)
            for m, f, c in zip(self.means, self.factors, self.constants, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit(
    stats: DataFrame, to_pooled: float = 0.1, to_diagonal: float = 0.02, floor: float = 1e-4, prior_rows: int = 50
) -> Discriminant | float:
    """Fit on all rows of ``stats`` (``label`` 0 or 1, ``x`` the statistics).

    Only both classes' counts, means and covariances reach the driver. The
    covariances move by ``to_pooled`` towards the pooled covariance and by
    ``to_diagonal`` towards their diagonal; ``floor`` is added to each variance.
    A class of few rows moves further towards the pooled covariance, which counts as
    ``prior_rows`` rows.
    If a class has fewer than two rows there is nothing to tell apart: the share
    of label 1 is returned (0.5 without any label).
    """
    size = len(STATISTICS)
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    rows = {
        r["label"]: r
        for r in stats.where("label in (0, 1)")
        .groupBy("label")
        .agg(
            F.count(F.lit(1)).alias("n"),
            *(F.avg(F.col("x")[i]).alias(f"m{i}") for i in range(size)),
            *(F.covar_pop(F.col("x")[i], F.col("x")[j]).alias(f"c{i}_{j}") for i, j in pairs),
        )
        .collect()
    }
    counts = np.array([rows[k]["n"] if k in rows else 0 for k in (0, 1)], dtype=float)
    if counts.min() < 2:
        return float(counts[1] / counts.sum()) if counts.sum() else 0.5
    means = np.array([[rows[k][f"m{i}"] for i in range(size)] for k in (0, 1)])
    spread = np.zeros((2, size, size))
    for k in (0, 1):
        for i, j in pairs:
            spread[k, i, j] = spread[k, j, i] = rows[k][f"c{i}_{j}"]
    pooled = np.tensordot(counts / counts.sum(), spread, axes=1)
    factors, constants = [], []
    for k in (0, 1):
        common = max(to_pooled, prior_rows / (prior_rows + counts[k]))
        cov = (1 - common) * spread[k] + common * pooled
        cov = (1 - to_diagonal) * cov + to_diagonal * np.diag(np.diag(cov)) + floor * np.eye(size)
        lower = np.linalg.cholesky(cov)
        factors.append(np.linalg.inv(lower))
        constants.append(log(counts[k] / counts.sum()) - np.log(np.diag(lower)).sum())
    return Discriminant(means, np.array(factors), np.array(constants))


def quality(x: Column | str, model: Discriminant | float) -> Column:
    """The score of a column of statistics."""
    if isinstance(model, float):
        return F.lit(model)

    @F.arrow_udf("double")
    def of(rows: pa.Array) -> pa.Array:
        return pa.array(model.probability(rows.flatten().to_numpy().reshape(-1, len(STATISTICS))))

    return of(x)


def held_out(key: Column | str) -> Column:
    """True for the quarter of the keys whose labels are never learnt from."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % 4 == 2


def learnt(described: DataFrame, labels: DataFrame) -> Discriminant | float:
    """The model for ``described`` documents (doc_id, x), from labels that are not held out."""
    known = (
        labels.where(~held_out("doc_id") & F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("quality").alias("label"))
    )
    return fit(described.join(known, "doc_id"))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """One row ``(doc_id, held_out, score, predicted)`` per document.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); a document labelled both
    ways counts as good, null labels are ignored. Labels are learnt from where
    :func:`held_out` is false.
    """
    described = stored(docs.select("doc_id", statistics("text").alias("x")))
    return described.select(
        "doc_id", held_out("doc_id").alias("held_out"), quality("x", learnt(described, labels)).alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents whose score reaches ``threshold``, with their own columns."""
    model = learnt(docs.select("doc_id", statistics("text").alias("x")), labels)
    return docs.where(quality(statistics("text"), model) >= threshold)
