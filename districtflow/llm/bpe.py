"""Byte-level BPE encoding and decoding with a published vocabulary.

A batch of documents is cut at white space into chunks. Chunks that a worker
has not met before are split into pieces (words with their leading space,
numbers, punctuation), and these are encoded together: the symbols of all of
them lie in one flat array, and each round finds every piece's lowest-ranked
pair of neighbours by binary search over the sorted pair keys and merges it
wherever it stands in that piece. Pieces without a pair left drop out.
Documents are then put together from their chunks' ids.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The split pattern of the byte-level vocabularies: English contractions, then
# letters, numbers and other signs with one leading space, then white space.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# White space as the split pattern means it. No piece crosses from other signs to
# white space, so a text can be cut into these chunks first.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
CHUNK = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

# Memory in bytes, roughly, for chunks that a worker remembers during a task, and from one task
# to the next (idle workers stay beside other stages). What was met last is forgotten first:
# what was met first is what occurs most.
REMEMBERED_BYTES = 200_000_000
RESTING_BYTES = 20_000_000
_BYTES_PER_CHUNK = 180

# Characters of text that are encoded together at most (a longer text stands alone).
BATCH_CHARS = 2_000_000

_NO_PAIR = np.iinfo(np.int32).max


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in a vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of the elements of many runs, one run after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)


class BytePairCoder:
    """Encodes and decodes batches of texts; holds what it has learnt about pieces."""

    def __init__(self, vocabulary_json: str) -> None:
        stored = json.loads(vocabulary_json)
        ids: dict[str, int] = stored["model"]["vocab"]
        letters = _byte_letters()
        byte_of = {letter: b for b, letter in enumerate(letters)}
        self.byte_id = np.array([ids[letter] for letter in letters], dtype=np.int32)
        self.special = {t["content"]: t["id"] for t in stored.get("added_tokens") or []}
        self.special_at = (
            regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
            if self.special
            else None
        )

        pairs = [m if isinstance(m, list) else m.split(" ") for m in stored["model"]["merges"]]
        self.width = max([*ids.values(), *self.special.values()]) + 1
        keys = np.array([ids[a] * self.width + ids[b] for a, b in pairs], dtype=np.int64)
        by_key = np.argsort(keys, kind="stable")
        self.pair_keys = keys[by_key]
        self.pair_rank = by_key.astype(np.int32)
        self.merged_id = np.array([ids[a + b] for a, b in pairs], dtype=np.int32)

        spelled = [b""] * self.width
        for token, i in ids.items():
            spelled[i] = bytes(byte_of[letter] for letter in token)
        for token, i in self.special.items():
            spelled[i] = token.encode()
        self.token_bytes = np.frombuffer(b"".join(spelled), dtype=np.uint8)
        self.token_length = np.array([len(s) for s in spelled], dtype=np.int64)
        self.token_start = np.cumsum(self.token_length) - self.token_length
        self.known = {token: n for n, token in enumerate(self.special)}
        self.used = 0
        self.ids = np.array(list(self.special.values()), dtype=np.int32)
        self.lengths = np.ones(len(self.special), dtype=np.int64)

    def forget(self, most_bytes: int) -> None:
        """Forget the chunks met last, so that about ``most_bytes`` remain."""
        if self.used <= most_bytes:
            return
        kept = max(len(self.special), len(self.known) * most_bytes // self.used)
        self.known = dict(islice(self.known.items(), kept))
        self.used = sum(map(len, self.known)) + _BYTES_PER_CHUNK * kept
        self.lengths = self.lengths[:kept].copy()
        self.ids = self.ids[: self.lengths.sum()].copy()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of neighbours, by binary search."""
        key = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_rank[at], _NO_PAIR)

    def _merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in one array, and the number of ids of each piece."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        home = np.cumsum(lengths) - lengths
        out = self.byte_id[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        counts = lengths.copy()
        symbols, active = out.copy(), np.arange(len(pieces))
        last = np.zeros(len(symbols), dtype=bool)  # a piece's last symbol has no right neighbour
        last[home + lengths - 1] = True
        rank = np.full(len(symbols), _NO_PAIR, dtype=np.int32)
        rank[:-1] = self._rank(symbols[:-1], symbols[1:])
        rank[last] = _NO_PAIR
        while len(active):
            size = counts[active]
            lowest = np.minimum.reduceat(rank, np.cumsum(size) - size)
            going = lowest != _NO_PAIR
            if not going.all():
                done = ~going
                out[_ragged(home[active[done]], size[done])] = symbols[np.repeat(done, size)]
                keep = np.repeat(going, size)
                symbols, rank, last = symbols[keep], rank[keep], last[keep]
                active, size, lowest = active[going], size[going], lowest[going]
                if not len(active):
                    break

            chosen = np.flatnonzero(rank == np.repeat(lowest, size))
            # In a run of equal symbols the pairs overlap: take every other one from the left.
            first = np.ones(len(chosen), dtype=bool)
            first[1:] = chosen[1:] != chosen[:-1] + 1
            order = np.arange(len(chosen))
            chosen = chosen[(order - np.maximum.accumulate(np.where(first, order, 0))) % 2 == 0]
            counts[active] -= np.bincount(np.searchsorted(np.cumsum(size), chosen, side="right"), minlength=len(active))
            symbols[chosen] = self.merged_id[rank[chosen]]
            last[chosen] = last[chosen + 1]
            keep = np.ones(len(symbols), dtype=bool)
            keep[chosen + 1] = False
            symbols, rank, last = symbols[keep], rank[keep], last[keep]

            merged = chosen - np.arange(len(chosen))
            changed = np.concatenate([merged, merged[merged > 0] - 1])
            changed, ends = changed[~last[changed]], changed[last[changed]]
            rank[changed] = self._rank(symbols[changed], symbols[changed + 1])
            rank[ends] = _NO_PAIR
        return out[_ragged(home, counts)], counts

    def _learn(self, chunks: list[str]) -> None:
        pieces = [PIECE.findall(c) for c in chunks]
        number: dict[str, int] = {}
        which = np.fromiter((number.setdefault(p, len(number)) for p in chain.from_iterable(pieces)), np.int64)
        ids, lengths = self._merge([p.encode() for p in number])
        ids = ids[_ragged((np.cumsum(lengths) - lengths)[which], lengths[which])]
        first = np.cumsum([0, *map(len, pieces[:-1])])
        self.known.update(zip(chunks, range(len(self.known), len(self.known) + len(chunks)), strict=True))
        self.used += sum(map(len, chunks)) + _BYTES_PER_CHUNK * len(chunks)
        self.ids = np.concatenate([self.ids, ids])
        self.lengths = np.concatenate([self.lengths, np.add.reduceat(lengths[which], first)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each text."""
        if self.used > REMEMBERED_BYTES:
            self.forget(REMEMBERED_BYTES // 2)
        per_text = [self._chunks(text) for text in texts]
        chunks = list(chain.from_iterable(per_text))
        number = np.fromiter(map(self.known.get, chunks, repeat(-1)), np.int64, len(chunks))
        unknown = np.flatnonzero(number < 0)
        if len(unknown):
            new = [chunks[i] for i in unknown.tolist()]
            self._learn(list(dict.fromkeys(new)))
            number[unknown] = np.fromiter(map(self.known.__getitem__, new), np.int64, len(new))
        starts = np.cumsum(self.lengths) - self.lengths
        lengths = self.lengths[number]
        ids = self.ids[_ragged(starts[number], lengths)]
        text_ends = np.cumsum(np.fromiter(map(len, per_text), np.int64, len(per_text)))
        until = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], text_ends])]
        return ids, np.diff(until)

    def _chunks(self, text: str) -> list[str]:
        if self.special_at is None or not any(token in text for token in self.special):
            return CHUNK.findall(text)
        parts = self.special_at.split(text)
        return [c for part in parts for c in ([part] if part in self.special else CHUNK.findall(part))]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; ids outside the vocabulary stand for nothing."""
        ids = ids[(ids >= 0) & (ids < self.width)]
        return self.token_bytes[_ragged(self.token_start[ids], self.token_length[ids])].tobytes().decode(
            errors="replace"
        )


@lru_cache(maxsize=1)
def _coder(vocabulary_json: str) -> BytePairCoder:
    return BytePairCoder(vocabulary_json)


def _read(vocabulary: str) -> str:
    with open(vocabulary, encoding="utf-8") as file:
        return file.read()


def _slices(texts: pa.Array):
    """Lists of texts of ``BATCH_CHARS`` characters at most; nulls become empty."""
    batch, chars = [], 0
    for text in texts:
        text = text.as_py() or ""
        if batch and chars + len(text) > BATCH_CHARS:
            yield batch
            batch, chars = [], 0
        batch.append(text)
        chars += len(text)
    if batch:
        yield batch


def _id_lists(coder: BytePairCoder, texts: pa.Array) -> pa.Array:
    found = [coder.encode(batch) for batch in _slices(texts)]
    ids = np.concatenate([np.empty(0, np.int32), *(x for x, _ in found)])
    ends = np.cumsum(np.concatenate([np.zeros(1, np.int64), *(n for _, n in found)]))
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids, pa.int32()))


def encoded(text: Column | str, vocabulary: str) -> Column:
    """Token ids of a text column, as ``array<int>``.

    ``vocabulary`` is the path of a byte-level BPE file in the JSON format of the
    ``tokenizers`` library; the driver reads it and ships it to the tasks. The
    strings of its special tokens are encoded as those tokens. Null and empty
    texts have no ids.
    """
    stored = _read(vocabulary)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(stored)
        for texts in batches:
            yield _id_lists(coder, texts)
        coder.forget(RESTING_BYTES)

    return encode(text)


def decoded(ids: Column | str, vocabulary: str) -> Column:
    """The text of a column of token ids; the inverse of :func:`encoded`.

    Bytes that are no valid UTF-8 become U+FFFD, null arrays an empty text.
    """
    stored = _read(vocabulary)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        coder = _coder(stored)
        return pa.array((coder.decode(np.array(x.values or [], np.int64)) for x in lists), pa.string())

    return decode(ids)


def encode_documents(docs: DataFrame, vocabulary: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of each text; a column already named ``into`` is replaced."""
    return docs.withColumn(into, encoded(F.col(text), vocabulary))


def encoding_digest(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text decoded from them."""
    ids = F.col("_ids")
    return docs.select("doc_id", encoded("text", vocabulary).alias("_ids")).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids, ","), 256).alias("ids_sha256"),
        F.sha2(decoded(ids, vocabulary), 256).alias("decoded_sha256"),
    )
