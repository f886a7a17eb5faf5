"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two fingerprints within ``2 * r`` bits of each other share at least one value
within ``r`` bits of both. So every distinct fingerprint emits all values within
``r`` bits, and fingerprints that meet on a value are candidates. At most as
many fingerprints can meet on a value as there are values within ``r`` bits
(65 for ``r = 1``), however many copies the corpus holds.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored
from .components import connected_components

HASH_SEED = 42
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def simhash(text: bytes, shingle_words: int) -> int:
    """The fingerprint of one text as a signed 64-bit number.

    A-Z are lower-cased; words are separated by ASCII white space. A text of
    fewer than ``shingle_words`` words is one shingle, one without words gives 0.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[: max(0, len(words) - shingle_words)].tolist()]
    stops = (ends[min(len(words), shingle_words) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, stops, strict=True)], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """SimHash of a text column as a ``long``; null counts as empty."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array((simhash(t.as_py() or b"", shingle_words) for t in texts.cast(pa.binary())), pa.int64())

    return of(text)


def _near(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all of the distinct ``fp`` within ``max_bits`` bits of each other."""
    flips = [sum(1 << i for i in c) for k in range(max_bits // 2 + 1) for c in combinations(range(64), k)]
    masks = F.array(*(F.lit(m - (1 << 64) if m >> 63 else m) for m in flips))
    variants = fingerprints.select(F.explode(F.transform(masks, lambda m: F.col("fp").bitwiseXOR(m))).alias("value"), "fp")
    # All that meet on a value are within max_bits of each other, so links to the smallest connect them.
    # A join would do too, but the optimizer takes the variants for as few as the fingerprints and may broadcast them.
    return (
        variants.select(F.col("fp").alias("a"), F.min("fp").over(Window.partitionBy("value")).alias("b"))
        .where("a != b")
        .distinct()
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    )


def _rooted(marked: DataFrame, max_bits: int) -> DataFrame:
    """``(fp, first, root)``: each distinct fingerprint's smallest key and its group's smallest fingerprint.

    ``max_bits`` must be even, as both documents of a pair emit half of it.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    distinct = stored(marked.groupBy("fp").agg(F.min("key").alias("first")))
    roots = connected_components(_near(distinct.select("fp"), max_bits))
    return distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "root", F.coalesce("root", "fp")
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row ``(key, fingerprint, component_id)`` per document.

    Documents whose fingerprints differ in ``max_bits`` bits or fewer (an even
    number) are linked; ``component_id`` is the smallest key that links lead to. Null
    and empty texts have fingerprint 0 and are linked like others. Null keys keep
    their rows and never name a component, unless it has no other key (then it is null).
    """
    marked = stored(docs.select(F.col(key).alias("key"), fingerprint(text, shingle_words).alias("fp")))
    rooted = _rooted(marked, max_bits)
    component = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(rooted.join(component, "root").select("fp", "component_id"), "fp").select(
        F.col("key").alias(key), F.col("fp").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each group of near duplicates, with its own columns.

    It is the one with the smallest ``doc_id``; a document without one stays only
    where its whole group has none. Groups are those of :func:`near_duplicates`.
    """
    own = F.struct(*(F.col(c) for c in docs.columns)).alias("own")
    marked = docs.select(F.col("doc_id").alias("key"), fingerprint("text", shingle_words).alias("fp"))
    best = F.min(F.struct(F.col("first").isNull().alias("missing"), "first", "fp")).alias("best")
    kept = _rooted(stored(marked), max_bits).groupBy("root").agg(best).select("best.first", F.col("best.fp").alias("_fp"))
    return (
        docs.select(own, F.col("doc_id").alias("key"), fingerprint("text", shingle_words).alias("fp"))
        .join(kept, (F.col("fp") == F.col("_fp")) & F.col("key").eqNullSafe(F.col("first")), "left_semi")
        .dropDuplicates(["key", "fp"])
        .select("own.*")
    )
