"""Removal of passages that an earlier document has already, by suffix automata.

The reference of a document are all documents with a smaller doc_id, so it is as large as
the corpus and can't go to every task. It is cut down and sharded by anchors: the anchor
of a window of ``WINDOW`` words is the least hash among its ``ANCHOR``-word sequences, so
equal windows have equal anchors wherever they stand. Only anchors that several documents
have matter. The passages around them, each text once, are dealt to shards by anchor. A
shard's suffix automaton knows for every state the first document that has its words;
streaming the passages through it tells, where the match is long enough, which windows
were there before. Documents then lose every word that such a window covers.

An anchor found in very many documents, such as one in a common line, has as many
different surroundings. Its windows are dealt out one by one, each by its own hash.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import WORD, stored

WINDOW = 13
ANCHOR = 7
COMMON_ANCHOR = 2_000
PASSAGES_PER_SHARD = 4_000
BYTES_AT_ONCE = 2_000_000
SPACES = bytes(32 if 9 <= byte <= 13 else byte for byte in range(256))


class _Windows:
    """The windows of some texts: each one's text (``row``), first word (``start``, within the text), ``anchor`` and ``own`` hash.

    Words are hashed all at once, byte by byte. Equal hashes of different words would only
    add a candidate, since the automata compare the words themselves.
    """

    def __init__(self, texts: pa.Array) -> None:
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        self.data = texts.buffers()[2].to_pybytes()[offsets[0] : offsets[-1]] if offsets[-1] > offsets[0] else b""
        offsets -= offsets[0]
        data = np.frombuffer(self.data, np.uint8)
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        self.begin = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        self.end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        # Each byte's place in its word, or since the last word began.
        place = np.arange(len(data)) - np.repeat(np.append(0, self.begin), np.diff(np.concatenate([[0], self.begin, [len(data)]])))
        powers = np.cumprod(np.full(place.max(initial=0) + 1, 0x9E3779B97F4A7C15, np.uint64))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers[place], dtype=np.uint64)])
        hashes = total[self.end] - total[self.begin]
        hashes ^= hashes >> np.uint64(29)
        text = np.searchsorted(offsets, self.begin, side="right") - 1
        n = max(0, len(hashes) - WINDOW + 1)
        whole = np.flatnonzero(text[:n] == text[len(text) - n :])
        self.row, self.word = text[whole], whole
        self.start = whole - np.searchsorted(text, self.row)
        if n:
            anchors = np.lib.stride_tricks.sliding_window_view(_rolled(hashes, ANCHOR), WINDOW - ANCHOR + 1).min(axis=1)
            self.anchor, self.own = anchors[whole].view(np.int64), _rolled(hashes, WINDOW)[whole].view(np.int64)
        else:
            self.anchor = self.own = np.empty(0, np.int64)

    def words(self, first: int, last: int) -> str:
        """The words from window ``first`` to the end of window ``last``, joined by single spaces."""
        text = self.data[self.begin[self.word[first]] : self.end[self.word[last] + WINDOW - 1]].translate(SPACES).decode()
        return " ".join(filter(None, text.split(" "))) if "  " in text else text


def _rolled(hashes: np.ndarray, words: int) -> np.ndarray:
    """A hash of each sequence of ``words`` words."""
    out = np.zeros(len(hashes) - words + 1, np.uint64)
    for i in range(words):
        out = out * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[i : i + len(out)]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def _slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Stretches of about ``BYTES_AT_ONCE`` with the row each starts at; a text is never cut."""
    texts = texts.fill_null("")
    ends = np.cumsum(pa.compute.binary_length(texts).to_numpy(zero_copy_only=False))
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + BYTES_AT_ONCE)))
        yield row, texts.slice(row, stop - row)
        row = stop


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before; true for the first."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return changed


def _anchors(documents: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for doc_ids, texts in documents:
        for row, some in _slices(texts):
            found = _Windows(some)
            new = _changes(found.row, found.anchor)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.anchor[new]), doc_ids.take(pa.array(found.row[new] + row))], ["anchor", "doc_id"]
            )


def _member(found: _Windows, lists: pa.Array) -> np.ndarray:
    """Whether each window's anchor is in its text's list."""
    sizes = np.diff(lists.offsets.to_numpy())
    rows = np.repeat(np.arange(len(lists)), sizes)
    return np.isin(found.anchor ^ (found.row << 40), lists.flatten().to_numpy() ^ (rows << 40))


def _passages(documents: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The passages around shared anchors, each with the anchor and the word it starts at."""
    for doc_ids, versions, texts, shared, common in documents:
        for row, some in _slices(texts):
            found = _Windows(some)
            wanted = _member(found, shared.slice(row, len(some)))
            key = np.where(_member(found, common.slice(row, len(some))), found.own, found.anchor)
            new = _changes(found.row, key, wanted)
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(new)) - 1
            first, last = first[wanted[first]], last[wanted[first]]
            at = pa.array(found.row[first] + row)
            passages = pa.array(map(found.words, first.tolist(), last.tolist()), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[first]), passages, doc_ids.take(at), versions.take(at), pa.array(found.start[first].astype(np.int32))],
                ["anchor", "passage", "doc_id", "version", "start"],
            )


class SuffixAutomaton:
    """All word sequences of the texts added, each with the least of the numbers its texts came with."""

    def __init__(self) -> None:
        self.length, self.link, self.following, self.least = [0], [-1], [{}], [1 << 63]

    def _state(self, length: int, link: int, following: dict[str, int], least: int) -> int:
        self.length.append(length)
        self.link.append(link)
        self.following.append(following)
        self.least.append(least)
        return len(self.length) - 1

    def _split(self, state: int, word: str, long: int) -> int:
        """The state of what ``state`` and ``word`` make, taken out of ``long`` if that has longer sequences too."""
        if self.length[long] == self.length[state] + 1:
            return long
        copy = self._state(self.length[state] + 1, self.link[long], dict(self.following[long]), self.least[long])
        self.link[long] = copy
        while state >= 0 and self.following[state].get(word) == long:
            self.following[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[str], number: int) -> None:
        last = 0
        for word in words:
            if word in self.following[last]:
                last = self._split(last, word, self.following[last][word])
            else:
                new, state = self._state(self.length[last] + 1, 0, {}, number), last
                while state >= 0 and word not in self.following[state]:
                    self.following[state][word] = new
                    state = self.link[state]
                if state >= 0:
                    self.link[new] = self._split(state, word, self.following[state][word])
                last = new
            self.least[last] = min(self.least[last], number)

    def finish(self) -> None:
        """Hand the numbers on to the sequences that end the same texts."""
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            above = self.link[state]
            self.least[above] = min(self.least[above], self.least[state])

    def least_numbers(self, words: list[str], window: int) -> list[int | None]:
        """For each window of ``words`` the least number it came with; None where the match is shorter."""
        state, matched, found = 0, 0, []
        for at, word in enumerate(words, 1):
            while state and word not in self.following[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.following[state]:
                state, matched = self.following[state][word], matched + 1
            while matched > window and self.length[self.link[state]] >= window:
                state = self.link[state]
                matched = self.length[state]
            if at >= window:
                found.append(self.least[state] if matched >= window else None)
        return found


def _first_documents(shard: pa.Table) -> pa.Table:
    automaton = SuffixAutomaton()
    passages = [passage.split(" ") for passage in shard["passage"].to_pylist()]
    for words, doc_id in zip(passages, shard["doc_id"].to_pylist(), strict=True):
        automaton.add(words, doc_id)
    automaton.finish()
    firsts = pa.array([automaton.least_numbers(words, WINDOW) for words in passages], pa.list_(pa.int64()))
    return shard.select(["anchor", "mark"]).append_column("firsts", firsts)


def _kept(documents: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    split = re.compile(WORD).findall
    for doc_ids, texts, repeated, copies in documents:
        sizes, removed, kept = [], [], []
        for text, windows, copy in zip(texts, repeated, copies.to_pylist(), strict=True):
            words = split(text.as_py() or "")
            gone = np.zeros(len(words) + 1, np.int64)
            if windows.is_valid:
                starts = windows.values.to_numpy()
                np.add.at(gone, starts, 1)
                np.add.at(gone, starts + WINDOW, -1)
            gone = (np.cumsum(gone)[:-1] > 0) | (copy is True and len(words) >= WINDOW)
            sizes.append(len(words))
            removed.append(int(gone.sum()))
            kept.append(" ".join([w for w, out in zip(words, gone.tolist(), strict=True) if not out] if removed[-1] else words))
        yield pa.RecordBatch.from_arrays(
            [doc_ids, pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            ["doc_id", "n_words", "n_removed", "kept"],
        )


def repeated_windows(texts: DataFrame) -> DataFrame:
    """Where documents repeat ``WINDOW`` words of one with a smaller doc_id: ``doc_id, version, windows, copy``.

    ``version`` is a hash of the text, to tell apart rows that share a doc_id. Of equal texts
    only the first is searched; the others are a ``copy`` and repeat every window.
    """
    versions = texts.where("doc_id is not null").select("doc_id", "version")
    same = versions.groupBy("version").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = stored(versions.join(same, "version").where("doc_id > first").select("doc_id", "version").distinct())

    documents = texts.where("doc_id is not null").select("doc_id", "text")
    anchors = documents.mapInArrow(_anchors, "anchor long, doc_id long")
    shared = (
        anchors.groupBy("anchor")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("n"))
        .where("first < last")
        .select("anchor", (F.col("n") > COMMON_ANCHOR).alias("common"))
    )
    hits = anchors.join(shared, "anchor").groupBy("doc_id").agg(
        F.collect_set("anchor").alias("shared"), F.collect_set(F.when(F.col("common"), F.col("anchor"))).alias("common")
    )
    found = texts.join(hits, "doc_id").join(copies, ["doc_id", "version"], "left_anti")
    passages = stored(
        found.select("doc_id", "version", "text", "shared", "common")
        .mapInArrow(_passages, "anchor long, passage string, doc_id long, version long, start int")
        .withColumn("mark", F.xxhash64("passage"))
    )
    reference = stored(passages.groupBy("anchor", "mark", "passage").agg(F.min("doc_id").alias("doc_id")))
    shards = reference.count() // PASSAGES_PER_SHARD + 1
    firsts = reference.groupBy(F.pmod("anchor", F.lit(shards))).applyInArrow(
        _first_documents, "anchor long, mark long, firsts array<long>"
    )
    earlier = F.filter(
        F.transform("firsts", lambda first, i: F.when(first < F.col("doc_id"), F.col("start") + i)), lambda start: start.isNotNull()
    )
    return (
        passages.drop("passage")
        .join(firsts, ["anchor", "mark"])
        .select("doc_id", "version", earlier.alias("windows"))
        .where("size(windows) > 0")
        .groupBy("doc_id", "version")
        .agg(F.flatten(F.collect_list("windows")).alias("windows"))
        .withColumn("copy", F.lit(False))
        .unionByName(copies.select("doc_id", "version", F.array().cast("array<int>").alias("windows"), F.lit(True).alias("copy")))
    )


def remove_repeated(docs: DataFrame) -> DataFrame:
    """Per document ``n_words``, ``n_removed`` and the words ``kept``, joined by single spaces.

    A word goes if it lies in ``WINDOW`` words that also stand in a document with a smaller
    doc_id; all is judged on the texts as given. Rows with the same doc_id don't take from
    each other. Null and empty texts have no words; rows without a doc_id lose none and
    take none from others. Other columns are ignored.
    """
    texts = docs.select("doc_id", "text").withColumn("version", F.xxhash64("text"))
    marked = texts.join(repeated_windows(texts), ["doc_id", "version"], "left").select("doc_id", "text", "windows", "copy")
    return marked.mapInArrow(_kept, "doc_id long, n_words long, n_removed long, kept string")


def removal_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of words, of removed words, and a digest of the kept ones."""
    return remove_repeated(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
