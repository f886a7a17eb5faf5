"""Runs of a text: passages that repeat themselves at once, three times or more.

A run of period ``p`` shows as a maximal pair: two occurrences of the same words,
``p`` apart, with different words before them and different words behind them. The
occurrences come from the intervals of the LCP table over the text's suffixes, taken
from the longest common prefix down. Each interval lists its suffixes in text order
with the class of each, the word to its left, so that merging two intervals pairs
neighbours of different classes only. A pair that is close enough for its length is a
whole run; nothing has to be extended.

Only suffixes whose first words occur twice in the text can begin such a pair. All
others are left out before any sorting, so ordinary prose costs little more than
splitting it into words.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import WORD

LEAST_WORDS = 24
LEAST_ROUNDS = 3
# A run's two occurrences share at least so many words.
SHARED_WORDS = -(-LEAST_WORDS * (LEAST_ROUNDS - 1) // LEAST_ROUNDS)
WORDS_AT_ONCE = 500_000
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _repeated(ids: np.ndarray, length: int) -> np.ndarray:
    """Positions whose next ``length`` ids occur elsewhere too, by doubling; positions drop out as soon as they are unique."""
    groups = np.append(ids, -1)
    alive = np.flatnonzero(np.bincount(ids)[ids] > 1)
    done = 1
    while done < length and len(alive):
        step = min(done, length - done)
        groups_left = np.full_like(groups, -1)
        groups_left[alive] = groups[alive]
        alive = alive[alive + step < len(ids)]
        behind = groups_left[alive + step]
        alive, behind = alive[behind >= 0], behind[behind >= 0]
        _, group, size = np.unique(groups[alive] * len(groups) + behind, return_inverse=True, return_counts=True)
        groups[alive] = group
        alive = alive[size[group] > 1]
        done += step
    return alive


def _suffixes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in order, and the ids that each has in common with the next one."""
    n = len(ids)
    ranks, width = [np.append(np.unique(ids, return_inverse=True)[1], -1)], 1
    while ranks[-1].max() < n - 1:
        rank = ranks[-1]
        behind = np.full(n, -1)
        behind[: max(0, n - width)] = rank[width:n]
        ranks.append(np.append(np.unique(rank[:n] * (n + 1) + behind + 1, return_inverse=True)[1], -1))
        width *= 2
    order = np.argsort(ranks[-1][:n])
    one, other, common = order[:-1].copy(), order[1:].copy(), np.zeros(max(0, n - 1), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        rank = ranks[level]
        same = np.flatnonzero((rank[np.minimum(one, n)] == rank[np.minimum(other, n)]) & (np.maximum(one, other) < n))
        for x in (one, other, common):
            x[same] += 1 << level
    return order, common


def _close_pairs(order: np.ndarray, common: np.ndarray, left: list[int]) -> Iterator[tuple[int, int, int]]:
    """``(start, length, period)`` of the maximal pairs that are runs; a run may also come with multiples of its period."""
    place = order.tolist()
    interval = list(range(len(place)))  # of each suffix, by rank: a parent in its tree, or itself
    members: dict[int, list[int]] = {}

    def top(i: int) -> int:
        while interval[i] != i:
            interval[i] = i = interval[interval[i]]
        return i

    joints = np.flatnonzero(common >= SHARED_WORDS)
    for at in joints[np.argsort(-common[joints], kind="stable")].tolist():
        shared, a, b = int(common[at]), top(at), top(at + 1)
        few, many = members.pop(a, None) or [place[a]], members.pop(b, None) or [place[b]]
        if len(few) > len(many):
            a, b, few, many = b, a, many, few
        interval[a] = b
        found = []
        for p in few:
            k = bisect_left(many, p)
            for q in many[max(0, k - 1) : k + 1]:
                period = abs(p - q)
                if left[p] != left[q] and shared + period >= max(LEAST_WORDS, LEAST_ROUNDS * period):
                    found.append((min(p, q), shared + period, period))
        if len(few) * 8 < len(many):
            for p in few:
                many.insert(bisect_left(many, p), p)
        else:
            many = sorted(few + many)
        members[b] = many
        yield from found


def find_runs(texts: list[list[str]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as its words: ``(start, length, period)`` in words, by start, then period."""
    ids, starts, used = [], [0], 0
    for words in texts:  # a text's ids are its own, so nothing is shared between texts
        numbers = defaultdict(count(used).__next__)
        ids.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
        used += len(numbers)
        starts.append(starts[-1] + len(words))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    whole = np.concatenate([np.empty(0, np.int64), *ids])
    begins = _repeated(whole, SHARED_WORDS) if len(whole) else whole
    if not len(begins):
        return runs
    # What remains: the repeated passages, each closed by an id of its own.
    covered = np.zeros(len(whole) + 2, np.int64)
    np.add.at(covered, begins, 1)
    np.add.at(covered, begins + SHARED_WORDS, -1)
    kept = np.cumsum(covered)[:-1] > 0
    ends = np.flatnonzero(kept[:-1] & ~kept[1:]) + 1
    at = np.sort(np.concatenate([np.flatnonzero(kept), ends]))
    closing = np.isin(at, ends, assume_unique=True)
    passages = np.where(closing, used + np.arange(len(at)), np.append(whole, -1)[at])
    left = np.where(np.isin(at, starts), -2 - at, np.append(whole, -1)[at - 1])
    periods: dict[tuple[int, int], int] = {}
    for start, length, period in _close_pairs(*_suffixes(passages), left.tolist()):
        key = (int(at[start]), length)
        periods[key] = min(period, periods.get(key, period))
    text_of = np.searchsorted(starts, [start for start, _ in periods], side="right") - 1
    for ((start, length), period), text in zip(periods.items(), text_of.tolist(), strict=True):
        runs[text].append((start - starts[text], length, period))
    return [sorted(found, key=lambda run: (run[0], run[2])) for found in runs]


def _collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words without each run's repetitions."""
    if not runs:
        return " ".join(words)
    dropped = bytearray(len(words))
    for start, length, period in runs:
        dropped[start + period : start + length] = b"\x01" * (length - period)
    return " ".join([word for word, gone in zip(words, dropped, strict=True) if not gone])


def _batches(texts: pa.Array) -> Iterator[list[list[str]]]:
    """The texts' words, about ``WORDS_AT_ONCE`` at a time; a text is never cut."""
    split = re.compile(WORD).findall
    batch, words = [], 0
    for text in texts:
        batch.append(split(text.as_py() or ""))
        words += len(batch[-1])
        if words >= WORDS_AT_ONCE:
            yield batch
            batch, words = [], 0
    if batch:
        yield batch


def _runs_and_rest(documents: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for doc_ids, texts in documents:
        runs, rest = [], []
        for batch in _batches(texts):
            found = find_runs(batch)
            runs += found
            rest += map(_collapsed, batch, found)
        columns = np.array(list(chain.from_iterable(runs)), np.int64).reshape(-1, 3).T
        each = pa.StructArray.from_arrays(list(map(pa.array, columns)), ["start", "length", "period"])
        offsets = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [doc_ids, pa.ListArray.from_arrays(offsets, each), pa.array(rest, pa.string())], ["doc_id", "runs", "collapsed"]
        )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Per document its ``runs``, and its text ``collapsed`` to the first round of each run.

    A run is a stretch of at least ``LEAST_WORDS`` words that repeats its first ``period``
    words three times or more and can't be extended. Starts and lengths are in words. The
    collapsed text has one space between words. Null and empty texts have no runs and
    collapse to an empty text. Repeated rows are dealt with one by one; other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    return texts.mapInArrow(_runs_and_rest, f"doc_id {texts.dtypes[0][1]}, runs {RUNS}, collapsed string")


def _more_rounds_first(a: Column, b: Column) -> Column:
    """Order of runs: by length over period, greatest first, then by start and period."""
    difference = b["length"] * a["period"] - a["length"] * b["period"]
    tie = F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
    return F.signum(F.when(difference != 0, difference).otherwise(tie)).cast("int")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the run with most rounds, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs)
    first = F.get(F.array_sort("runs", _more_rounds_first), 0)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        first["start"].alias("start"),
        first["length"].alias("length"),
        first["period"].alias("period"),
        F.floor(first["length"] * 1000 / first["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
