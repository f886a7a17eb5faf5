"""Mixtures of sources by packed blocks of words.

Every source's words, document after document in pseudorandom order, are packed
into blocks of fixed length (a source's last block may be shorter). The mixture is
a row of output shards with about equal numbers of slots. Every source's slots are
fixed by its target. They are dealt to the shards evenly, and for those that remain,
fewer than there are shards, a multinomial draw decides which shards get them. A
source's slots are numbered through and mapped to its blocks by a pseudorandom
permutation, a new one each time all blocks are used. So no document is repeated more
often than the limit, however small its source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import WORD, broadcast_up_to, let, running_totals, stored

SLOTS_PER_SHARD = 4096
ROWS_PER_PIECE = 50_000
MOST_REPEATS = 3
SHIPPED_SOURCES = 10_000

# Multipliers of the permutations. No source has so many blocks that all three divide their number.
PRIMES = (15_485_863, 32_452_843, 49_979_687)


def words_in(text: Column | str) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.size(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).cast("long")


def with_targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``sources`` (source, source_size), numbered, with the words that the mixture should take of each.

    Sources in code point order, null last, have the ``weights``, repeating. They
    share the sum of all sizes by weight; a target stops at ``MOST_REPEATS`` times
    its source's size, and what it can't take is shared by the others. In order of
    size per weight, the sources that stop come first, so running sums find them.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    fullest = Window.orderBy(F.col("most") / F.col("weight"), "number")
    earlier = fullest.rowsBetween(Window.unboundedPreceding, -1)
    onward = fullest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0))
    full = F.col("per_weight") * F.col("weight") >= F.col("most")
    return (
        sources.withColumn("number", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.col("number") % len(weights)))
        .withColumn("most", MOST_REPEATS * F.col("source_size"))
        .withColumn("per_weight", left / F.sum("weight").over(onward))
        .withColumn("open", F.max(F.when(~full, F.struct(-F.col("most") / F.col("weight"), -F.col("number"), "per_weight"))).over(everything))
        .select(
            "number",
            "source",
            "source_size",
            F.when(full, F.col("most").cast("double")).otherwise(F.col("open.per_weight") * F.col("weight")).alias("target"),
        )
    )


def dealt_slots(sources: DataFrame, seed: int) -> DataFrame:
    """``(number, shard, slots)``: how many of each shard's slots every source gets.

    ``sources`` has ``number`` and ``wanted``, the whole number of blocks to take of it.
    """
    shards = int((sources.agg(F.sum("wanted")).first()[0] or 0) // SLOTS_PER_SHARD) + 1
    even, left = F.floor(F.col("wanted") / shards), F.col("wanted") % shards
    whole = sources.where(even > 0).select(
        "number", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), even.alias("slots")
    )
    drawn = (
        sources.where(left > 0)
        .select("number", F.explode(F.sequence(F.lit(1).cast("long"), left)).alias("draw"))
        .select(
            "number",
            F.pmod(F.xxhash64(F.lit(seed), "number", "draw"), F.lit(shards)).cast("int").alias("shard"),
            F.lit(1).cast("long").alias("slots"),
        )
    )
    return whole.unionByName(drawn).groupBy("number", "shard").agg(F.sum("slots").alias("slots"))


def _block_uses(sources: DataFrame, seed: int) -> DataFrame:
    """``(number, block, uses)``: how often the mixture takes each block that it takes at all."""
    before = Window.partitionBy("number").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    blocks, slot = F.col("blocks"), F.col("slot")
    factor = F.lit(PRIMES[-1])
    for prime in reversed(PRIMES[:-1]):
        factor = F.when(blocks % prime != 0, prime).otherwise(factor)
    turn = F.pmod(F.xxhash64(F.lit(seed), "number", F.floor(slot / blocks)), blocks)
    return (
        dealt_slots(sources, seed)
        .withColumn("first", F.coalesce(F.sum("slots").over(before), F.lit(0)))
        .where("slots > 0")
        .select("number", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("slots") - 1)).alias("slot"))
        .join(sources.select("number", "blocks"), "number")
        .groupBy("number", ((slot % blocks * factor + turn) % blocks).alias("block"))
        .agg(F.count(F.lit(1)).alias("uses"))
    )


def mixed_parts(docs: DataFrame, block_words: int = 128, seed: int = 0) -> DataFrame:
    """What the mixture takes of each document.

    One row per document: ``doc_id``, ``text_hash``, ``size`` in words, its source's
    ``source_size`` and ``target``, and ``parts``, an array of ``(from_word, n_words,
    uses)`` in order. Null texts have no words; documents without words are never
    taken. Equal rows are interchangeable. The same documents give the same result,
    however they are stored.
    """
    sized = stored(
        docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), words_in("text").alias("size"))
    )
    sources = stored(
        with_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
        .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
        .withColumn("wanted", F.round(F.try_divide(F.col("target") * F.col("blocks"), "source_size")).cast("long"))
        # No source with words is left out, however small.
        .withColumn("wanted", F.when(F.col("blocks") > 0, F.greatest("wanted", F.lit(1))).otherwise(0))
    )
    known = broadcast_up_to(sources.select("number", F.col("source").alias("_source"), "source_size", "target"), SHIPPED_SOURCES)
    placed = sized.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    pieces = sized.count() // ROWS_PER_PIECE + 1
    order = F.xxhash64(F.lit(seed), "doc_id", "text_hash")
    packed = stored(
        running_totals(
            placed.withColumn("piece", F.pmod(order, F.lit(pieces))).withColumn("order", order),
            ["number"], "piece", [F.col("order"), F.col("doc_id"), F.col("text_hash")], "size", total="start",
        ).drop("piece", "order")
    )
    end = F.col("start") + F.col("size")
    at = F.greatest(F.col("start"), F.col("block") * block_words)
    part = F.struct(
        (at - F.col("start")).alias("from_word"),
        (F.least(end, (F.col("block") + 1) * block_words) - at).alias("n_words"),
        "uses",
    )
    own = ["doc_id", "text_hash", "size", "source_size", "target"]
    taken = (
        packed.where("size > 0")
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))))
        .join(_block_uses(sources, seed), ["number", "block"], "left")
        .groupBy("number", "before_rows", *own)
        .agg(F.sort_array(F.collect_list(F.when(F.col("uses").isNotNull(), part))).alias("parts"))
        .select(*own, "parts")
    )
    empty = packed.where("size = 0").select(*own, F.array().cast(taken.schema["parts"].dataType).alias("parts"))
    return taken.unionByName(empty)


def taken_words(docs: DataFrame, block_words: int = 128, seed: int = 0) -> DataFrame:
    """One row per document with the words that the mixture takes of it, repeats counted."""
    taken = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["n_words"] * p["uses"])
    return mixed_parts(docs, block_words, seed).select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def mix_documents(docs: DataFrame, block_words: int = 1024, seed: int = 0) -> DataFrame:
    """The mixture itself, with the columns of ``docs``: a row for each use of each part of a document.

    ``text`` is that part with its white space; ``n_chars``, if there is such a
    column, its length. Rows that agree in doc_id and text share their other columns.
    """
    parts = mixed_parts(docs, block_words, seed).where(F.size("parts") > 0)
    key = [F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")]
    parts = parts.groupBy(*key).agg(F.flatten(F.collect_list("parts")).alias("_parts"))
    own = F.struct(*(F.col(c) for c in docs.columns)).alias("own")
    texts = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"), own).groupBy("_id", "_hash").agg(F.first("own").alias("own"))
    words = F.regexp_extract_all("own.text", F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))
    cut = let(
        words,
        lambda w: F.flatten(
            F.transform(
                "_parts",
                lambda p: F.array_repeat(
                    F.array_join(F.slice(w, p["from_word"].cast("int") + 1, p["n_words"].cast("int")), ""), p["uses"].cast("int")
                ),
            )
        ),
    )
    renamed = parts.withColumnsRenamed({"_id": "_part_id", "_hash": "_part_hash"})
    same = F.col("_id").eqNullSafe(F.col("_part_id")) & (F.col("_hash") == F.col("_part_hash"))
    rows = texts.join(renamed, same).select("own", F.explode(cut).alias("_text"))
    changed = {"text": F.col("_text"), "n_chars": F.char_length("_text").cast("long")}
    return rows.select(*(changed.get(c, F.col(f"own.`{c}`")).alias(c) for c in docs.columns))
