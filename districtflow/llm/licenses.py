"""Licence statements in documents, found through a positional index of rare words.

Every licence notice is a template. Of its words only those are indexed, with
their positions, that are rarest over the whole corpus. A document's occurrences
of indexed words are looked up; where several agree on where a template would
start, the template's key phrase is checked word by word at that place. Some notices name their
version in a second phrase, which must follow soon.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of digits, letters a to z (A to Z lower-cased) and non-ASCII characters.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


@dataclass(frozen=True)
class Notice:
    """A licence notice as words; ``key`` is the part that must stand there word by word.

    ``version``, if there is one, must begin ``NEAR`` words after the key or earlier.
    """

    label: str
    text: str
    key: str
    version: str = ""


NEAR = 8


SPDX = "spdx license identifier"


def spdx_line(label: str, identifier: str) -> Notice:
    """The SPDX line of a licence, which may stand there as one of several."""
    return Notice(label, f"{SPDX} {identifier}", SPDX, identifier)


def gnu_notices(label: str, name: str, number: str, identifier: str) -> tuple[Notice, Notice]:
    """The published file header of a GNU licence, and its SPDX line."""
    key = f"gnu {name} public license as published by the free software foundation"
    header = f"{key} either version {number} of the license or at your option any later version"
    return Notice(label, header, key, f"version {number}"), spdx_line(label, identifier)


# Statements that must stand exactly as they are; their places are counted.
STATEMENTS = (
    Notice("mit", "under the mit license", "under the mit license"),
    Notice("apache-2", "apache license version 2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc", "cc by nc"),
)

# Usual notices of common licences, with the words that tell them apart.
NOTICES = (
    Notice("mit", "released under the mit license", "mit license"),
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
        " documentation files",
        "permission is hereby granted free of charge to any person",
    ),
    Notice("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    Notice("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Notice("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice(
        "lgpl-3",
        "licensed under the gnu lesser general public license version 3",
        "gnu lesser general public license version 3",
    ),
    Notice(
        "agpl-3",
        "licensed under the gnu affero general public license version 3",
        "gnu affero general public license version 3",
    ),
    *gnu_notices("gpl-2", "general", "2", "gpl 2 0"),
    *gnu_notices("gpl-3", "general", "3", "gpl 3 0"),
    *gnu_notices("lgpl-2", "library general", "2", "lgpl 2 0"),
    *gnu_notices("lgpl-2.1", "lesser general", "2 1", "lgpl 2 1"),
    *gnu_notices("lgpl-3", "lesser general", "3", "lgpl 3 0"),
    *gnu_notices("agpl-3", "affero general", "3", "agpl 3 0"),
    Notice(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that"
        " the following conditions are met",
        "redistribution and use in source and binary forms",
    ),
    Notice(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
        " granted",
        "permission to use copy modify and or distribute this software",
    ),
    Notice(
        "mpl-2",
        "this source code form is subject to the terms of the mozilla public license v 2 0",
        "mozilla public license v 2",
    ),
    Notice("cc-by", "licensed under cc by 4 0", "cc by 4"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice(
        "cc-by-nc",
        "licensed under a creative commons attribution noncommercial 4 0 international license",
        "creative commons attribution noncommercial",
    ),
    Notice("cc0", "cc0 1 0 universal public domain dedication", "cc0 1 0"),
    Notice(
        "unlicense",
        "this is free and unencumbered software released into the public domain",
        "free and unencumbered software released into the public domain",
    ),
    Notice("gpl-2", "gplv2", "gplv2"),
    Notice("gpl-3", "gplv3", "gplv3"),
    Notice("lgpl-3", "lgplv3", "lgplv3"),
    Notice("agpl-3", "agplv3", "agplv3"),
    Notice(
        "bsd-3",
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
        " products derived from this software without specific prior written permission",
        "may be used to endorse or promote products derived from this software",
    ),
    Notice("mpl-2", "mozilla public license version 2 0", "mozilla public license version 2"),
    Notice("cc-by", "creative commons attribution 4 0 international", "creative commons attribution 4 0"),
    Notice("cc-by-sa", "creative commons attribution sharealike 4 0 international", "creative commons attribution sharealike"),
    Notice("epl-2", "eclipse public license v 2 0", "eclipse public license v 2"),
    Notice("epl-2", "eclipse public license version 2 0", "eclipse public license version 2"),
    Notice("bsl-1", "boost software license version 1 0", "boost software license version 1"),
    Notice("eupl", "licensed under the eupl", "licensed under the eupl"),
    Notice("eupl", "european union public licence", "european union public licence"),
    # "mit" and "isc" are words of other languages, too, so they must follow at once or after "or".
    Notice("mit", f"{SPDX} mit", f"{SPDX} mit"),
    spdx_line("mit", "or mit"),
    Notice("isc", f"{SPDX} isc", f"{SPDX} isc"),
    spdx_line("isc", "or isc"),
    spdx_line("apache-2", "apache 2 0"),
    spdx_line("bsd-2", "bsd 2 clause"),
    spdx_line("bsd-3", "bsd 3 clause"),
    spdx_line("mpl-2", "mpl 2 0"),
    spdx_line("epl-2", "epl 2 0"),
    spdx_line("bsl-1", "bsl 1 0"),
    spdx_line("eupl", "eupl 1"),
    spdx_line("cc-by", "cc by 4 0"),
    spdx_line("cc-by-sa", "cc by sa 4 0"),
    spdx_line("cc-by-nc", "cc by nc 4 0"),
    spdx_line("cc0", "cc0 1 0"),
    spdx_line("unlicense", "unlicense"),
    Notice("all-rights-reserved", "all rights reserved", "all rights reserved"),
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class NoticeIndex:
    """Postings of each notice's rarest words.

    ``seen_in`` is the number of documents that hold each word; ``rarest`` words
    of each notice are indexed, two of which must agree on a place (all, if a
    notice has fewer).
    """

    def __init__(self, statements: Sequence[Notice], notices: Sequence[Notice], seen_in: dict[str, int], rarest: int = 4):
        self.exact = len(statements)
        self.notices = [*statements, *notices]
        self.words = [n.text.encode().split() for n in self.notices]
        self.versions = [n.version.encode().split() for n in self.notices]
        self.keys = []
        self.needed = []
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, (notice, words) in enumerate(zip(self.notices, self.words, strict=True)):
            key = notice.key.encode().split()
            self.keys.append((next(i for i in range(len(words)) if words[i : i + len(key)] == key), key))
            rare = sorted(set(key), key=lambda w: (seen_in.get(w.decode(), 0), w))[:rarest]
            at = [(w, i) for i, w in enumerate(words) if w in rare]
            self.needed.append(min(2, len(at)))
            for word, position in at:
                self.postings[word].append((number, position))
        self.indexed = frozenset(self.postings)

    def places(self, words: list[bytes]) -> list[tuple[int, int]]:
        """``(notice, start)`` wherever a notice's key phrase stands; starts may precede the text."""
        if self.indexed.isdisjoint(words):
            return []
        votes: Counter[tuple[int, int]] = Counter()
        for i, word in enumerate(words):
            if word in self.indexed:
                votes.update((number, i - position) for number, position in self.postings[word])
        found = []
        for (number, start), agreed in votes.items():
            offset, key = self.keys[number]
            at = start + offset
            if agreed < self.needed[number] or at < 0 or words[at : at + len(key)] != key:
                continue
            version, end = self.versions[number], at + len(key)
            if any(words[i : i + len(version)] == version for i in range(end, end + NEAR + 1)):
                found.append((number, start))
        return found

    def scan(self, text: bytes) -> dict:
        words = words_of(text)
        places = self.places(words)
        exact = [(start, self.notices[n].label) for n, start in places if n < self.exact]
        starts = [start for start, _ in exact]
        return {
            "n_words": len(words),
            "n_base": len(exact),
            "first_word": min(starts, default=None),
            "last_word": max(starts, default=None),
            "base_labels": sorted({label for _, label in exact}),
            "labels": sorted({self.notices[n].label for n, _ in places}),
            "score": max((self._agreement(words, n, start) for n, start in places), default=0.0),
        }

    def _agreement(self, words: list[bytes], number: int, start: int) -> float:
        """Share of a notice's words that stand at their places."""
        own = self.words[number]
        return sum(0 <= start + i < len(words) and words[start + i] == w for i, w in enumerate(own)) / len(own)


_SCAN = pa.struct(
    {
        "n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
        "base_labels": pa.list_(pa.string()), "labels": pa.list_(pa.string()), "score": pa.float64(),
    }
)


def document_counts(docs: DataFrame, words: set[str], text: str = "text") -> dict[str, int]:
    """The number of documents, out of all, that hold each of ``words``."""
    wanted = frozenset(w.encode() for w in words)

    def count(batches):
        for batch in batches:
            seen: Counter[bytes] = Counter()
            for value in batch.column(0).cast(pa.binary()):
                seen.update(wanted.intersection(words_of(value.as_py() or b"")))
            yield pa.RecordBatch.from_pydict(
                {"word": [w.decode() for w in seen], "n": list(seen.values())},
                pa.schema({"word": pa.string(), "n": pa.int64()}),
            )

    counted = docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r["word"]: r["n"] for r in counted.collect()}


def licence_scan(
    docs: DataFrame, text: str = "text", statements: Sequence[Notice] = STATEMENTS, notices: Sequence[Notice] = NOTICES
) -> Column:
    """A struct of what each text says about its licence; null counts as empty.

    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` for
    the exact ``statements`` (word numbers from 0, null if there are none);
    ``labels`` for statements and ``notices`` together; ``score``, the best
    notice's share of words in place. ``docs`` gives the word counts.
    """
    vocabulary = {w for n in [*statements, *notices] for w in n.text.split()}
    index = NoticeIndex(statements, notices, document_counts(docs, vocabulary, text))

    @F.arrow_udf(
        "n_words long, n_base long, first_word long, last_word long, base_labels array<string>,"
        " labels array<string>, score double"
    )
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array((index.scan(t.as_py() or b"") for t in texts.cast(pa.binary())), _SCAN)

    return scan(text)


def scan_documents(docs: DataFrame) -> DataFrame:
    """One row per document with its licence scan; labels are joined by commas."""
    return docs.select("doc_id", licence_scan(docs).alias("_scan")).select(
        "doc_id",
        *(F.col(f"_scan.{c}") for c in ("n_words", "n_base", "first_word", "last_word")),
        *(F.array_join(f"_scan.{c}", ",").alias(c) for c in ("base_labels", "labels")),
        "_scan.score",
    )
