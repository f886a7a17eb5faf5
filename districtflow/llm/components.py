"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def _state(links: DataFrame) -> tuple:
    """Row count and combined hash: equal for equal sets of links."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (columns ``a`` and ``b``), root being its component's smallest node.

    Each round hangs every node's larger neighbours below its smallest one, then
    does the same with its smaller neighbours, until only stars are left; the
    number of rounds grows with the logarithm of the component's size. A node
    with very many links is no obstacle: its smallest neighbour comes from a
    partial aggregate, and the join back to its links can be split. Links from a
    node to itself and links with a null end are ignored.
    """
    links = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (
            both.where("b > a")
            .join(_lowest_neighbour(both), "a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
            .distinct()
        )
        smaller = larger.join(_lowest_neighbour(larger), "a")
        links = stored(
            smaller.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .where("a != b")
            .unionByName(smaller.select("a", F.col("low").alias("b")))
            .distinct()
        )
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
