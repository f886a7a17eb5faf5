"""Shards of nearly equal bytes by sampled splitters.

A sample of keys, drawn in proportion to size, gives the boundaries of many ranges
of about equal bytes. Ranges that turn out overfull are subdivided by key, and by
document only within a key that too many records share. Running totals over the ranges then tell which bytes
of the whole each record covers, and so its shard and its place there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import running_totals, stored

RANGES = 256
SAMPLED_PER_RANGE = 64
ROWS_PER_PIECE = 100_000


def splitters(keyed: DataFrame, total: int, ranges: int = RANGES) -> list[int]:
    """Up to ``ranges - 1`` boundaries between ranges of ``key``, from a sample weighted by ``size``.

    About ``ranges * SAMPLED_PER_RANGE`` keys are drawn, by a hash of the record.
    """
    drawn = ranges * SAMPLED_PER_RANGE / max(total, 1)
    chance = F.pmod(F.xxhash64(F.lit("sample"), "key", "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    shares = [i / ranges for i in range(1, ranges)]
    found = keyed.where(chance < F.col("size") * drawn).agg(F.percentile_approx("key", shares, 10_000)).first()[0]
    return sorted(set(found or []))


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """One row per document with its ``shard`` and its ``slot`` there, gapless from 0.

    A document's size is its text's UTF-8 bytes and eight for its key; shards differ
    by about one document's size. Documents are ordered by a hash of their text, so
    equal texts stay together unless a shard ends among them. Null texts count as
    empty. Equal rows are interchangeable; any number may be equal.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
        )
    )
    total, rows = keyed.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    bounds = splitters(keyed, total)
    # The number of boundaries at or below the key.
    within = F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<long>"), lambda b: b <= F.col("key")))
    ranged = keyed.withColumn("range", within)
    fair = min(ROWS_PER_PIECE, rows // RANGES + 1)
    counted = ranged.groupBy("range").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
    overfull = counted.where(F.col("n") > 2 * fair).collect()
    # Where an overfull range starts, and the width of its slices. Keys are hashes, so equal widths hold about equal numbers.
    widths = {r["range"]: (float(r["low"]), max(1.0, (r["high"] - r["low"]) / -(-r["n"] // fair))) for r in overfull}
    sliced = F.try_element_at(
        F.create_map(*(v for r, pair in widths.items() for v in (F.lit(r), F.array(*map(F.lit, pair))))).cast("map<int,array<double>>"),
        F.col("range"),
    )
    # Keys that are too large for a piece, few by their size, are split by document.
    large = (
        ranged.where(F.col("range").isin(list(widths)))
        .groupBy(F.col("key").alias("large"))
        .agg(F.ceil(F.count(F.lit(1)) / fair).alias("parts"))
        .where("parts > 1")
    )
    alone = F.col("large").isNotNull()
    piece = F.struct(
        "range",
        F.coalesce(F.floor((F.col("key").cast("double") - sliced[0]) / sliced[1]), F.lit(0)).alias("slice"),
        alone.alias("alone"),
        F.when(alone, F.col("key")).otherwise(0).alias("of"),
        F.when(alone, F.pmod(F.xxhash64("doc_id"), F.col("parts"))).otherwise(0).alias("part"),
    )
    pieces = ranged.join(F.broadcast(large), F.col("key") == F.col("large"), "left").withColumn("piece", piece).drop("large", "parts")
    placed = stored(running_totals(pieces, [], "piece", [F.col("key"), F.col("doc_id")], "size"))
    middle = F.col("before_size") + F.col("size") / 2
    sharded = placed.withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / max(total, 1))).cast("int"))
    first = sharded.groupBy("shard").agg(F.min("before_rows").alias("first"))  # a row per shard
    return sharded.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before_rows") - F.col("first")).alias("slot")
    )
