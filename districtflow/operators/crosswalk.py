"""From the district lists and the boundary crosswalk to a code map.

A *changed* district is a target district the simulation did not run under
its own code; it is built from its predecessors, the crosswalk rows whose
``new_code`` is that district, taken in crosswalk order (one hop only). The
first predecessor (``ord`` 0) keeps its ids; later ones are re-keyed.

All inputs here are lookup tables of at most a few thousand rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..errors import NoPredecessorError
from ..functions.joins import broadcast_if_small
from ..session import checkpoint_dir


def changed_districts(target: DataFrame, source: DataFrame) -> DataFrame:
    """Target districts whose code is not in the source list (exact match)."""
    ran = source.select("code").distinct()
    return target.join(ran, "code", "left_anti").select("code", "name", "country")


def code_map(source: DataFrame, target: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per changed district and predecessor, numbered in crosswalk order.

    A changed district without any predecessor yields one row whose ``ord``,
    ``old_code`` and ``map_pos`` are null; :func:`require_predecessors`
    turns that into an error for the merge jobs.
    """
    changed = changed_districts(target, source).select(F.col("code").alias("new_code"))
    rows = changes.select("new_code", "old_code", "map_pos")
    joined = changed.join(rows, "new_code", "left")
    order = Window.partitionBy("new_code").orderBy("map_pos")
    return joined.select(
        "new_code",
        F.when(F.col("map_pos").isNotNull(), F.row_number().over(order) - 1).cast("int").alias("ord"),
        "old_code",
        "map_pos",
    )


def require_predecessors(cmap: DataFrame) -> DataFrame:
    """Fail when a changed district has no predecessor; return the valid rows."""
    orphans = [r.new_code for r in cmap.filter(F.col("ord").isNull()).select("new_code").collect()]
    if orphans:
        raise NoPredecessorError(f"changed districts without predecessors: {sorted(orphans)}")
    return cmap


def constituents(source: DataFrame, target: DataFrame, changes: DataFrame) -> DataFrame:
    """Which source districts make up each target district, and in what order.

    A changed target is made of its code-map predecessors; any other target
    district is made of itself. Columns: ``target``, ``ord``, ``source``.
    """
    cmap = code_map(source, target, changes).filter(F.col("ord").isNotNull())
    merged = cmap.select(F.col("new_code").alias("target"), "ord", F.col("old_code").alias("source"))
    unchanged = target.join(source.select("code").distinct(), "code", "left_semi").select(
        F.col("code").alias("target"), F.lit(0).cast("int").alias("ord"), F.col("code").alias("source")
    )
    return merged.unionByName(unchanged)


def district_lineage(source: DataFrame, target: DataFrame, changes: DataFrame) -> DataFrame:
    """Where each simulated district ends up: unchanged, merged, renamed or dropped."""
    cmap = code_map(source, target, changes).filter(F.col("ord").isNotNull())
    size = Window.partitionBy("new_code")
    preds = cmap.select(
        F.col("old_code").alias("code"),
        F.col("new_code").alias("target_code"),
        "ord",
        F.when(F.count(F.lit(1)).over(size) >= 2, "merged").otherwise("renamed").alias("status"),
    )
    codes = source.select("code").distinct()
    kept = codes.join(target.select("code"), "code", "left_semi").select(
        "code", F.col("code").alias("target_code"), F.lit(0).cast("int").alias("ord"), F.lit("unchanged").alias("status")
    )
    fed = codes.join(preds, "code", "inner")
    dropped = (
        codes.join(target.select("code"), "code", "left_anti")
        .join(preds.select("code"), "code", "left_anti")
        .select(
            "code",
            F.lit(None).cast("string").alias("target_code"),
            F.lit(None).cast("int").alias("ord"),
            F.lit("dropped").alias("status"),
        )
    )
    return kept.unionByName(fed).unionByName(dropped)


def crosswalk_anomalies(source: DataFrame, target: DataFrame, changes: DataFrame) -> DataFrame:
    """Flag every crosswalk row: applied, self-mapping, chained, listed, known."""
    changed = changed_districts(target, source).select(F.col("code").alias("_c")).withColumn("_applied", F.lit(True))
    listed = target.select(F.col("code").alias("_t")).distinct().withColumn("_listed", F.lit(True))
    known = source.select(F.col("code").alias("_s")).distinct().withColumn("_known", F.lit(True))
    real = changes.filter(F.col("old_code") != F.col("new_code"))
    as_new = real.select(F.col("new_code").alias("_n")).distinct().withColumn("_is_new", F.lit(True))
    as_old = real.select(F.col("old_code").alias("_o")).distinct().withColumn("_is_old", F.lit(True))
    rows = changes.select("map_pos", "old_code", "new_code")
    self_map = F.coalesce(F.col("old_code") == F.col("new_code"), F.lit(False))
    return (
        rows.join(changed, F.col("new_code") == F.col("_c"), "left")
        .join(listed, F.col("new_code") == F.col("_t"), "left")
        .join(known, F.col("old_code") == F.col("_s"), "left")
        .join(as_new, F.col("old_code") == F.col("_n"), "left")
        .join(as_old, F.col("new_code") == F.col("_o"), "left")
        .select(
            "map_pos",
            "old_code",
            "new_code",
            F.coalesce("_applied", F.lit(False)).alias("applied"),
            self_map.alias("self_mapping"),
            (~self_map & (F.coalesce("_is_new", F.lit(False)) | F.coalesce("_is_old", F.lit(False)))).alias("chained"),
            F.coalesce("_listed", F.lit(False)).alias("target_listed"),
            F.coalesce("_known", F.lit(False)).alias("old_in_source"),
        )
    )


def resolve_code_chains(changes: DataFrame, target: DataFrame) -> DataFrame:
    """Follow the crosswalk through every hop to each old code's final code.

    The successor of a code is the ``new_code`` of its latest (greatest
    ``map_pos``) non-self-mapping row; a code without a successor is final.
    The walk uses pointer doubling: every round joins the jump table with
    itself, so after round ``r`` each code points ``2**r`` hops ahead (or at
    its final code) and a chain of ``L`` hops needs about ``log2(L)`` rounds
    instead of ``L``. Each round is checkpointed, which keeps its plan one
    join deep. After ``ceil(log2(n)) + 1`` rounds for ``n`` codes, a code
    that still points at a code with a successor can never reach a final
    code: it lies on, or leads into, a cycle.
    """
    real = changes.filter(F.col("old_code") != F.col("new_code"))
    succ = real.groupBy("old_code").agg(F.max_by("new_code", "map_pos").alias("_to"))
    keys = succ.select(F.col("old_code").alias("_key"), F.lit(False).alias("_final"))
    jump = succ.join(broadcast_if_small(keys), F.col("_to") == F.col("_key"), "left").select(
        F.col("old_code").alias("code"),
        F.col("_to").alias("cur"),
        F.lit(1).cast("long").alias("hops"),
        F.coalesce("_final", F.lit(True)).alias("final"),
    )
    checkpoint_dir(changes.sparkSession)
    jump = jump.checkpoint()
    codes = jump.count()
    for _ in range(max(codes, 1).bit_length() + 1):
        if jump.filter(~F.col("final")).limit(1).count() == 0:
            break
        ahead = jump.select(
            F.col("code").alias("_key"), F.col("cur").alias("_cur"), F.col("hops").alias("_hops"),
            F.col("final").alias("_final"),
        )
        jump = jump.join(broadcast_if_small(ahead), F.col("cur") == F.col("_key"), "left").select(
            "code",
            F.coalesce("_cur", "cur").alias("cur"),
            (F.col("hops") + F.coalesce("_hops", F.lit(0))).alias("hops"),
            F.coalesce("_final", "final").alias("final"),
        ).checkpoint()
    listed = target.select(F.col("code").alias("_t")).distinct().withColumn("_listed", F.lit(True))
    done = F.col("final")
    return jump.join(listed, F.col("cur") == F.col("_t"), "left").select(
        "code",
        F.when(done, F.col("cur")).alias("final_code"),
        F.when(done, F.col("hops")).cast("int").alias("hops"),
        (done & F.coalesce("_listed", F.lit(False))).alias("in_target"),
    )


# Reference SQL (DuckDB, over the lookup tables as views) stating what the
# crosswalk operators return; the test suite compares the operators with it.

CODE_MAP_CTE = """
changed AS (
  SELECT code, name, country FROM target_districts
  WHERE code NOT IN (SELECT code FROM source_districts)
),
cmap AS (
  SELECT b.new_code, CAST(row_number() OVER (PARTITION BY b.new_code ORDER BY b.map_pos) - 1 AS INTEGER) AS ord,
         b.old_code, b.map_pos
  FROM boundary_changes b JOIN changed c ON b.new_code = c.code
),
members AS (
  SELECT new_code AS target, ord, old_code AS source FROM cmap
  UNION ALL
  SELECT code, 0, code FROM target_districts WHERE code IN (SELECT code FROM source_districts)
)"""

CHANGED_DISTRICTS_SQL = f"WITH {CODE_MAP_CTE} SELECT code, name, country FROM changed"

CODE_MAP_SQL = f"""WITH {CODE_MAP_CTE}
SELECT c.code AS new_code, m.ord, m.old_code, m.map_pos
FROM changed c LEFT JOIN cmap m ON m.new_code = c.code"""

DISTRICT_LINEAGE_SQL = f"""WITH {CODE_MAP_CTE},
sizes AS (SELECT new_code, count(*) AS n FROM cmap GROUP BY new_code)
SELECT s.code, s.code AS target_code, 0 AS ord, 'unchanged' AS status
FROM source_districts s WHERE s.code IN (SELECT code FROM target_districts)
UNION ALL
SELECT s.code, m.new_code, m.ord, CASE WHEN z.n >= 2 THEN 'merged' ELSE 'renamed' END
FROM source_districts s JOIN cmap m ON m.old_code = s.code JOIN sizes z ON z.new_code = m.new_code
UNION ALL
SELECT s.code, NULL, NULL, 'dropped' FROM source_districts s
WHERE s.code NOT IN (SELECT code FROM target_districts) AND s.code NOT IN (SELECT old_code FROM cmap)"""

CROSSWALK_ANOMALIES_SQL = f"""WITH {CODE_MAP_CTE}
SELECT b.map_pos, b.old_code, b.new_code,
  b.new_code IN (SELECT code FROM changed) AS applied,
  b.old_code = b.new_code AS self_mapping,
  b.old_code <> b.new_code AND (
    EXISTS (SELECT 1 FROM boundary_changes o WHERE o.old_code <> o.new_code AND o.map_pos <> b.map_pos
            AND (o.new_code = b.old_code OR o.old_code = b.new_code))) AS chained,
  b.new_code IN (SELECT code FROM target_districts) AS target_listed,
  b.old_code IN (SELECT code FROM source_districts) AS old_in_source
FROM boundary_changes b"""

RESOLVE_CODE_CHAINS_SQL = """
WITH RECURSIVE real AS (SELECT * FROM boundary_changes WHERE old_code <> new_code),
succ AS (SELECT old_code, arg_max(new_code, map_pos) AS nxt FROM real GROUP BY old_code),
walk(code, cur, hops, seen, state) AS (
  SELECT old_code, old_code, 0, [old_code], 'moving' FROM succ
  UNION ALL
  SELECT w.code, coalesce(s.nxt, w.cur), w.hops + CASE WHEN s.nxt IS NULL THEN 0 ELSE 1 END,
         CASE WHEN s.nxt IS NULL THEN w.seen ELSE list_append(w.seen, s.nxt) END,
         CASE WHEN s.nxt IS NULL THEN 'done' WHEN list_contains(w.seen, s.nxt) THEN 'cycle' ELSE 'moving' END
  FROM walk w LEFT JOIN succ s ON s.old_code = w.cur WHERE w.state = 'moving'
)
SELECT code, CASE WHEN state = 'done' THEN cur END AS final_code,
       CAST(CASE WHEN state = 'done' THEN hops END AS INTEGER) AS hops,
       state = 'done' AND cur IN (SELECT code FROM target_districts) AS in_target
FROM walk WHERE state <> 'moving'"""
