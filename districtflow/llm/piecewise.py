"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over the last few bytes decides where a text is cut, so an edit
moves only the cuts next to it. Each chunk gives one letter of the signature.
Fingerprints have the form ``level:signature:signature``: a cut is kept with
probability ``2 ** -level``, and the second signature is that of the next level.
So texts of up to about twice each other's length can be compared.

Where a text repeats a line or passage many times, the same few bytes would be cut
everywhere or nowhere. Their later occurrences are therefore kept or not one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 7
MOST_CUTS = 64
# Occurrences of the same bytes that are cut alike; later ones also depend on their number.
ALIKE = 8
LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", dtype=np.uint8)

# Odd multipliers of the rolling hash and of its mixing steps.
_STEP, _MIX, _MIX_AGAIN = 0x01000193, 0x85EBCA6B, 0xC2B2AE35

# Share of letters that stand alike in the best alignment of two unrelated signatures.
CHANCE = 0.2


def _rolling(text: bytes) -> np.ndarray:
    """A mixed 32-bit hash of the ``WINDOW`` bytes that end at each position."""
    padded = np.zeros(len(text) + WINDOW - 1, dtype=np.uint32)
    padded[WINDOW - 1 :] = np.frombuffer(text, dtype=np.uint8)
    hashed = padded[: len(text)].copy()
    for i in range(1, WINDOW):
        hashed *= np.uint32(_STEP)
        hashed += padded[i : i + len(text)]
    for factor in (_MIX, _MIX_AGAIN):
        hashed *= np.uint32(factor)
        hashed ^= hashed >> np.uint32(15)
    return hashed


def _cut_values(hashed: np.ndarray) -> np.ndarray:
    """What decides on a cut at each position: its hash, mixed with its number from the ``ALIKE``-th repeat on."""
    ordered = np.sort(hashed)
    frequent = np.unique(ordered[ALIKE:][ordered[ALIKE:] == ordered[:-ALIKE]])
    if not len(frequent):
        return hashed
    at = np.flatnonzero(np.isin(hashed, frequent))
    at = at[np.argsort(hashed[at], kind="stable")]
    same = hashed[at]
    number = np.arange(len(at)) - np.searchsorted(same, same)
    later = number >= ALIKE
    mixed = same[later] + number[later].astype(np.uint32) * np.uint32(_STEP)
    for factor in (_MIX, _MIX_AGAIN):
        mixed ^= mixed >> np.uint32(16)
        mixed *= np.uint32(factor)
    values = hashed.copy()
    values[at[later]] = mixed ^ (mixed >> np.uint32(16))
    return values


def _signature(hashed: np.ndarray, cuts: np.ndarray) -> str:
    """One letter for each chunk; ``cuts`` are the chunks' last positions."""
    starts = np.concatenate([[0], cuts + 1])
    sums = np.add.reduceat(hashed, starts[starts < len(hashed)], dtype=np.uint64)
    return LETTERS[(sums * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(58)].tobytes().decode()


def fingerprint_of(text: bytes) -> str:
    """The fingerprint of one text; that of an empty text is ``0::``.

    The level is the lowest that leaves ``MOST_CUTS`` cuts or fewer.
    """
    if not text:
        return "0::"
    hashed = _rolling(text)
    values = _cut_values(hashed)
    level = 0
    if len(values) > MOST_CUTS:
        level = 33 - int(np.partition(values, MOST_CUTS)[MOST_CUTS]).bit_length()
    cuts = np.flatnonzero(values < 2.0 ** (32 - level)) if level < 33 else np.empty(0, np.int64)
    fewer = cuts[values[cuts] < 2.0 ** (31 - level)]
    return f"{level}:{_signature(hashed, cuts)}:{_signature(hashed, fewer)}"


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text column, over whole texts; null counts as empty."""

    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint_of(t.as_py() or b"") for t in texts.cast(pa.binary())), pa.string())

    return of(text)


def _alike(a: Column, b: Column) -> Column:
    """1 for equal signatures, about 0 for unrelated ones."""
    longest = F.greatest(F.length(a), F.length(b))
    share = 1 - F.levenshtein(a, b) / longest
    return F.when(longest == 0, 1.0).otherwise(F.greatest(F.lit(0.0), (share - CHANCE) / (1 - CHANCE)))


def likeness(a: Column | str, b: Column | str) -> Column:
    """How alike two fingerprints are, 0 to 1, by the edit distance of signatures of the same level.

    Fingerprints more than one level apart, and those of an empty and another
    text, have nothing to compare: 0. Null if one of them is null.
    """
    one, other = (F.split(F.col(c) if isinstance(c, str) else c, ":") for c in (a, b))
    step = one[0].cast("int") - other[0].cast("int")
    empty = (one[1] == "") != (other[1] == "")
    return (
        F.when(step.isNull(), None)
        .when(empty, 0.0)
        .when(step == 0, F.greatest(_alike(one[1], other[1]), _alike(one[2], other[2])))
        .when(step == 1, _alike(one[1], other[2]))
        .when(step == -1, _alike(one[2], other[1]))
        .otherwise(0.0)
    )
