"""A Merkle manifest of the documents, with a proof for each of them.

Documents are leaves of one tree for each language; the roots of these trees are
the leaves of a last tree, whose root stands for the whole dataset. Every node is
labelled with the interval of leaf ranks below it. Levels are dealt with in
buckets: one pass builds the subtrees of a bucket's levels, at most
``fanout ** LEVELS`` nodes wide, and a join by containment of intervals hangs each
of them below its ancestors in the next bucket. Within a parent, what remains of
its interval without a node's own is that node's siblings, whose digests are all
that is needed to recompute the root from one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import broadcast_up_to, stored

LEVELS = 10
SMALL_TABLE = 100_000
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a document's fields, each as ``length:value`` in UTF-8, or ``-`` if null.

    ``changed`` replaces fields, to get the digest of another version of the document.
    """
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.unhex(
        F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)), 256)
    )


def _hex(digest: Column | str) -> Column:
    return F.lower(F.hex(digest))


def _parent(children: list[bytes]) -> bytes:
    return hashlib.sha256(b"".join(children).hex().encode()).digest()


def ranked(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with their interval ``first`` to ``last`` in the ``tree`` they name, and its number of ``leaves``.

    Sorted ranges of all rows are written first; a leaf's rank is its place there plus
    the number of its tree's leaves in earlier ranges. So a tree of any size is spread
    over the cluster.
    """
    placed = stored(
        leaves.repartitionByRange("tree", *order)
        .sortWithinPartitions("tree", *order)
        .withColumn("place", F.monotonically_increasing_id())
    )
    task = F.shiftright("place", 33)
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        placed.groupBy("tree", task.alias("task"))
        .agg(F.min("place").alias("start"), F.count(F.lit(1)).alias("n"))
        .select(
            "tree",
            "task",
            (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("start")).alias("shift"),
            F.sum("n").over(whole).alias("leaves"),
        )
    )
    rank = F.col("place") + F.col("shift")
    return (
        placed.withColumn("task", task)
        .join(broadcast_up_to(ranges, SMALL_TABLE), ["tree", "task"])
        .withColumn("first", rank)
        .withColumn("last", rank)
        .drop("task", "place", "shift")
    )


def _levels(leaves: int, fanout: int) -> int:
    """Levels above the leaves of a tree."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // fanout), levels + 1
    return levels


def _subtree(nodes: pa.Table, fanout: int, done: int, more: int) -> pa.Table:
    """``nodes``, ``done`` levels up and all below one node ``more`` levels higher, with their siblings level by level.

    ``before`` and ``after`` have, for each level, the digests of the siblings on either
    side. ``top`` is the uppermost node, given once, with the last leaf it covers.
    """
    nodes = nodes.sort_by("first")
    spans = list(zip(nodes["first"].to_pylist(), nodes["last"].to_pylist(), nodes["digest"].to_pylist(), strict=True))
    paths: list[tuple[list[bytes], list[bytes]]] = [([], []) for _ in spans]
    below = [[i] for i in range(len(spans))]
    for _ in range(min(more, _levels(nodes["leaves"][0].as_py(), fanout) - done)):
        parents, inside = [], []
        for at in range(0, len(spans), fanout):
            children = spans[at : at + fanout]
            for child, leaves in zip(children, below[at : at + fanout], strict=True):
                left = b"".join(d for _, last, d in children if last < child[0])
                right = b"".join(d for first, _, d in children if first > child[1])
                for i in leaves:
                    paths[i][0].append(left)
                    paths[i][1].append(right)
            parents.append((children[0][0], children[-1][1], _parent([d for _, _, d in children])))
            inside.append([i for leaves in below[at : at + fanout] for i in leaves])
        spans, below = parents, inside
    rest = [None] * (len(paths) - 1)
    return (
        nodes.append_column("before", pa.array([b for b, _ in paths], pa.list_(pa.binary())))
        .append_column("after", pa.array([a for _, a in paths], pa.list_(pa.binary())))
        .append_column("top", pa.array([spans[0][2], *rest], pa.binary()))
        .append_column("top_last", pa.array([spans[0][1], *rest], pa.int64()))
    )


def _subtrees(fanout: int, done: int, more: int) -> Callable[[pa.Table], pa.Table]:
    return lambda nodes: _subtree(nodes, fanout, done, more)


def with_siblings(
    leaves: DataFrame, order: list[str], fanout: int = 2, at_once: int = LEVELS
) -> tuple[DataFrame, DataFrame]:
    """Each leaf's siblings up to the root of its tree, and each tree's root.

    ``leaves`` has ``tree`` (not null) and ``digest``; its other columns are kept. Leaves
    ascend by ``order``. Equal leaves are interchangeable. ``at_once`` is the number of levels in a bucket.
    """
    nodes = ranked(leaves, order)
    span, width, done = fanout**at_once, 1, 0
    levels = _levels(nodes.agg(F.max("leaves")).first()[0] or 0, fanout)
    buckets = []
    while not buckets or done < levels:
        width *= span
        schema = f"{_ddl(nodes)}, before array<binary>, after array<binary>, top binary, top_last bigint"
        bucket = stored(
            nodes.groupBy("tree", F.floor(F.col("first") / width)).applyInArrow(_subtrees(fanout, done, at_once), schema)
        )
        buckets.append((bucket, width))
        nodes = bucket.where("top is not null").select(
            "tree", "leaves", "first", F.col("top_last").alias("last"), F.col("top").alias("digest")
        )
        done += at_once
    found = buckets[-1][0]
    for bucket, width in reversed(buckets[:-1]):
        above = found.select(
            F.col("tree").alias("_tree"),
            F.col("first").alias("_first"),
            F.col("last").alias("_last"),
            F.col("before").alias("_before"),
            F.col("after").alias("_after"),
        )
        # One node for each stretch of ``width`` leaves: the only one that can contain what starts there.
        same = (F.col("tree") == F.col("_tree")) & (F.floor(F.col("first") / width) == F.floor(F.col("_first") / width))
        contained = (F.col("first") >= F.col("_first")) & (F.col("last") <= F.col("_last"))
        found = (
            bucket.join(broadcast_up_to(above, SMALL_TABLE), same & contained)
            .withColumn("before", F.concat("before", "_before"))
            .withColumn("after", F.concat("after", "_after"))
            .drop("_tree", "_first", "_last", "_before", "_after")
        )
    return found.drop("first", "last", "leaves", "top", "top_last"), nodes.select("tree", F.col("digest").alias("root"))


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)


def manifest(docs: DataFrame, keep: tuple[str, ...] = (), fanout: int = 2, at_once: int = LEVELS) -> DataFrame:
    """One row per document: ``doc_id``, its ``leaf``, its language's ``subroot``, the ``root``, and its siblings.

    ``before`` and ``after`` hold the siblings' digests level by level, for
    :func:`folded`. Columns named in ``keep`` are kept, all others ignored. Documents
    ascend by doc_id, null first, then by digest; null is a language of its own; null
    fields count as such, and repeated rows are leaves of their own. No documents, no
    rows. Digests are binary.
    """
    digest = leaf_digest()
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit("")).alias("tree"), "doc_id", *keep, digest.alias("digest")
    )
    found, subroots = with_siblings(leaves, ["doc_id", "digest"], fanout, at_once)
    # The languages' roots in turn are the leaves of one tree; null, the empty name, comes first.
    last, root = with_siblings(
        subroots.select(F.lit("").alias("tree"), F.col("tree").alias("lang_tree"), F.col("root").alias("digest")),
        ["lang_tree"],
        fanout,
        at_once,
    )
    ends = last.crossJoin(F.broadcast(root.select("root"))).select(  # the root is one row
        F.col("lang_tree").alias("tree"),
        F.col("digest").alias("subroot"),
        "root",
        F.col("before").alias("_before"),
        F.col("after").alias("_after"),
    )
    return found.join(broadcast_up_to(ends, SMALL_TABLE), "tree").select(
        "doc_id",
        *keep,
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.concat("before", "_before").alias("before"),
        F.concat("after", "_after").alias("after"),
    )


def folded(leaf: Column | str) -> Column:
    """The root that ``leaf`` leads to with the siblings of its row in a manifest."""
    return F.unhex(
        F.aggregate(
            F.arrays_zip("before", "after"),
            _hex(leaf),
            lambda digest, level: F.sha2(F.concat(_hex(level["before"]), digest, _hex(level["after"])), 256),
        )
    )


def verify(manifest: DataFrame, delivered: str = "delivered") -> DataFrame:
    """Check each document's ``delivered`` digest (as :func:`leaf_digest` gives it) against the manifest.

    Adds ``folded_root`` and ``verified``, and ``proof_sha256``, a digest of all siblings
    from the leaf up. Digests are in lower-case hexadecimal.
    """
    siblings = F.transform(F.arrays_zip("before", "after"), lambda s: F.concat(_hex(s["before"]), _hex(s["after"])))
    root = _hex("root")
    return manifest.withColumn("folded_root", _hex(folded(delivered))).select(
        "doc_id",
        _hex("leaf").alias("leaf"),
        _hex("subroot").alias("subroot"),
        root.alias("root"),
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == root).alias("verified"),
    )
