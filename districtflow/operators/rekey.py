"""Collision-free re-keying of merged districts.

For one changed district and year, constituents ``k = 0, 1, ...`` are its
predecessors in crosswalk order, each with ``n_k`` rows in its projected
cell::

    k = 0:  new_id = old_id                       (kept, gaps included)
    k > 0:  new_id = start_k + position           (file position, not id rank)
            start_k = max(id of constituent 0) + 1 + n_1 + ... + n_(k-1)

An id repeated within a cell takes the new id of its last position. The id
maps are built from the projected cells and applied to the assigned ones, so
that a person keeps one new id in both tables and links stay valid.

The per-cell statistics and offsets have one row per predecessor district and
year, so they are broadcast; the id maps are fact-sized and joined with a
shuffle on ``(district, year, source district, id)``, which spreads even the
largest district over all tasks. Rows of first constituents need no lookup and
stay where they are; sentinels and nulls of later ones can't pile up on one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import UNASSIGNED
from ..functions.joins import small_table
from ..functions.position import with_position
from ..sources.kinds import Kind
from .crosswalk import code_map, require_predecessors


@dataclass(frozen=True)
class CodeMap:
    """The validated code map of a merge run.

    ``rows`` has ``new_code, ord, old_code`` for every changed district and
    predecessor; ``old_codes`` lists the predecessor codes so that scans of
    the population tables can skip every other district. ``stats`` and
    ``rows_held`` keep the per-cell statistics and the predecessors' rows of each
    table already scanned in this run (see :func:`cell_stats`, :func:`recoded`).
    """

    rows: DataFrame
    old_codes: tuple[str, ...]
    later_codes: tuple[str, ...]
    stats: dict = field(default_factory=dict, compare=False, hash=False, repr=False)
    rows_held: dict = field(default_factory=dict, compare=False, hash=False, repr=False)

    @classmethod
    def build(cls, source: DataFrame, target: DataFrame, changes: DataFrame, strict: bool = True) -> "CodeMap":
        cmap = code_map(source, target, changes)
        if strict:
            require_predecessors(cmap)
        return cls.of(cmap.filter(F.col("ord").isNotNull()).select("new_code", "ord", "old_code"))

    @classmethod
    def of(cls, rows: DataFrame) -> "CodeMap":
        """The code map of given mergers: ``new_code``, ``ord`` (from 0) and ``old_code``."""
        rows = small_table(rows)
        codes = rows.select("old_code", "ord").collect()
        old = tuple(sorted({r.old_code for r in codes}))
        later = tuple(sorted({r.old_code for r in codes if r.ord > 0}))
        return cls(rows, old, later)


def predecessor_rows(table: DataFrame, cmap: CodeMap, years: Sequence[int]) -> DataFrame:
    """Rows of predecessor districts in the given years (pushed to the scan)."""
    return table.filter(F.col("district").isin(list(cmap.old_codes)) & F.col("year").isin(list(years)))


ID_COLUMNS = ("pid", "hid")


def cell_stats(table: DataFrame, cmap: CodeMap, years: Sequence[int]) -> DataFrame:
    """Rows and largest ids of every predecessor cell, as a local table.

    One row per predecessor district and year present: ``old_code, year,
    rows``, ``min_<id>`` and ``max_<id>`` for each id column the table has. A merge run
    needs these statistics of the same table several times (positions,
    offsets, id maps, row checks); they come from one scan per table and set
    of years, and a request for fewer years reuses the statistics of a
    larger set.
    """
    wanted = {int(y) for y in years}
    for held, years_held, stats in cmap.stats.get(id(table), ()):
        if held is table and wanted <= years_held:
            return stats.filter(F.col("year").isin(sorted(wanted)))
    ids = [c for c in ID_COLUMNS if c in table.columns]
    stats = small_table(
        predecessor_rows(table, cmap, sorted(wanted))
        .groupBy("district", "year")
        .agg(F.count(F.lit(1)).alias("rows"), *[of(c).alias(f"{name}_{c}") for c in ids for name, of in (("min", F.min), ("max", F.max))])
        .withColumnRenamed("district", "old_code")
    )
    cmap.stats.setdefault(id(table), []).append((table, wanted, stats))
    return stats


def _year_grid(cmap: CodeMap, years: Sequence[int]) -> DataFrame:
    return cmap.rows.select(
        "new_code", "ord", "old_code", F.explode(F.array(*[F.lit(int(y)) for y in years])).alias("year")
    )


def constituent_offsets(table: DataFrame, id_col: str, cmap: CodeMap, years: Sequence[int]) -> DataFrame:
    """Row count, largest id and first new id of every constituent cell.

    One row per changed district, year and code-map row, empty constituents
    included. ``start`` is null for the first constituent, whose ids are
    kept; ``out_start`` is the number of merged rows that precede the
    constituent in the merged cell.
    """
    stats = cell_stats(table, cmap, years).select("old_code", "year", "rows", F.col(f"max_{id_col}").alias("max_id"))
    cells = _year_grid(cmap, years).join(stats, ["old_code", "year"], "left")
    cells = cells.withColumn("rows", F.coalesce("rows", F.lit(0)).cast("long"))
    merged_cell = Window.partitionBy("new_code", "year")
    before = merged_cell.orderBy("ord").rowsBetween(Window.unboundedPreceding, -1)
    base = F.max(F.when(F.col("ord") == 0, F.coalesce("max_id", F.lit(-1)))).over(merged_cell)
    later_before = F.coalesce(F.sum(F.when(F.col("ord") > 0, F.col("rows")).otherwise(0)).over(before), F.lit(0))
    return small_table(cells.select(
        "new_code",
        "year",
        "ord",
        "old_code",
        "rows",
        "max_id",
        F.when(F.col("ord") == 0, F.lit(None)).otherwise(base + 1 + later_before).cast("long").alias("start"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).cast("long").alias("out_start"),
    ))


def id_offsets(table: DataFrame, kind: Kind, cmap: CodeMap, years: Sequence[int]) -> DataFrame:
    """First new id of every constituent, in the published column names."""
    off = constituent_offsets(table, kind.id_col, cmap, years)
    return off.select(
        F.lit(kind.id_kind).alias("id_kind"),
        F.col("new_code").alias("district"),
        F.col("year").cast("int").alias("year"),
        "ord",
        F.col("old_code").alias("source_district"),
        "rows",
        "max_id",
        "start",
    )


def id_ranges(table: DataFrame, kind: Kind, cmap: CodeMap, years: Sequence[int]) -> DataFrame:
    """The ids that each constituent occupies in every merged cell, constituents without rows included.

    The first constituent keeps its ids, which lie between ``first_id`` and ``last_id``.
    Those of a later one are ``first_id`` plus the row's position in its own file.
    """
    smallest = cell_stats(table, cmap, years).select("old_code", "year", F.col(f"min_{kind.id_col}").alias("min_id"))
    cells = constituent_offsets(table, kind.id_col, cmap, years).join(smallest, ["old_code", "year"], "left")
    kept, filled = F.col("ord") == 0, F.col("rows") > 0
    return cells.select(
        F.lit(kind.id_kind).alias("id_kind"),
        F.col("new_code").alias("district"),
        F.col("year").cast("int").alias("year"),
        F.col("ord").cast("int").alias("ord"),
        F.col("old_code").alias("source_district"),
        "rows",
        F.when(filled, F.when(kept, F.col("min_id")).otherwise(F.col("start"))).cast("long").alias("first_id"),
        F.when(filled, F.when(kept, F.col("max_id")).otherwise(F.col("start") + F.col("rows") - 1)).cast("long").alias("last_id"),
    )


def traced(ids: DataFrame, ranges: DataFrame) -> DataFrame:
    """Where merged ids (``id_kind, district, year, id``) come from, without the id map.

    Adds ``source_district`` and either ``old_id``, for ids that were kept, or the row's
    ``position`` in its file. Ids in no range are left out. A cell has a range for each
    constituent, so each id meets a handful of them.
    """
    cell = ["id_kind", "district", "year"]
    inside = F.col("id").between(F.col("first_id"), F.col("last_id"))
    return ids.join(small_table(ranges), cell).where(inside).select(
        *cell,
        "id",
        "source_district",
        F.when(F.col("ord") == 0, F.col("id")).alias("old_id"),
        F.when(F.col("ord") > 0, F.col("id") - F.col("first_id")).alias("position"),
    )


def positioned(table: DataFrame, cmap: CodeMap, years: Sequence[int]) -> DataFrame:
    """Predecessor rows with their zero-based position in the source cell."""
    return with_position(predecessor_rows(table, cmap, years), reused=True)


def id_map(
    table: DataFrame,
    kind: Kind,
    cmap: CodeMap,
    years: Sequence[int],
    later_only: bool = False,
) -> DataFrame:
    """Old id to new id for every constituent cell of a projected kind.

    One row per distinct old id (``-1`` and null excluded) of each
    constituent: ``district`` (the changed district), ``year``,
    ``source_district``, ``ord``, ``old_id``, ``new_id``. With
    ``later_only`` the identity rows of first constituents are left out, as
    the merges never look them up.
    """
    off = constituent_offsets(table, kind.id_col, cmap, years)
    rows = recoded(table, cmap, years)
    if later_only:
        rows = rows.filter(F.col("ord") > 0)
    last = (
        rows.filter(F.col(kind.id_col).isNotNull() & (F.col(kind.id_col) != UNASSIGNED))
        .groupBy("new_code", "ord", "district", "year", kind.id_col)
        .agg(F.max("position").alias("last_pos"))
    )
    return last.join(off.select("new_code", "year", "ord", "start"), ["new_code", "year", "ord"]).select(
        F.col("new_code").alias("district"),
        F.col("year").cast("int").alias("year"),
        F.col("district").alias("source_district"),
        "ord",
        F.col(kind.id_col).alias("old_id"),
        F.when(F.col("ord") == 0, F.col(kind.id_col)).otherwise(F.col("start") + F.col("last_pos")).alias("new_id"),
    )


def recoded(table: DataFrame, cmap: CodeMap, years: Sequence[int]) -> DataFrame:
    """Predecessor rows gathered under their new code, with constituent order.

    Adds ``new_code``, ``ord``, ``position`` and, from the table's own cell
    counts, ``out_start`` (rows of earlier constituents in the merged cell).
    A source listed for two changed districts appears under both.

    Merging, mapping ids and checking all start from these rows, so a run plans
    them once for each table; fewer years are taken from those held. Only rows that had
    to be ranked are written: the others cost less to read again from the table, where each
    step takes just the columns it needs.
    """
    wanted = {int(y) for y in years}
    for held, years_held, rows in cmap.rows_held.get(id(table), ()):
        if held is table and wanted <= years_held:
            return rows.filter(F.col("year").isin(sorted(wanted)))
    rows = positioned(table, cmap, years)
    counts = cell_stats(table, cmap, years).select("old_code", "year", "rows")
    cells = _year_grid(cmap, years).join(counts, ["old_code", "year"], "left")
    before = Window.partitionBy("new_code", "year").orderBy("ord").rowsBetween(Window.unboundedPreceding, -1)
    out = small_table(cells.select(
        F.col("old_code").alias("district"),
        "year",
        "new_code",
        "ord",
        F.coalesce(F.sum(F.coalesce("rows", F.lit(0))).over(before), F.lit(0)).cast("long").alias("out_start"),
    ))
    rows = rows.join(out, ["district", "year"])
    cmap.rows_held.setdefault(id(table), []).append((table, wanted, rows))
    return rows


def remap(rows: DataFrame, changes: Sequence[tuple[str, DataFrame, str]], keep_sentinel: bool = True) -> DataFrame:
    """Rewrite columns of recoded rows through id maps: ``changes`` has ``(column, id map, new column)``.

    The first constituent keeps every value, so its rows take no part in the
    joins and aren't shuffled. For later constituents a value
    found in the map takes its new id and an unknown value becomes null;
    ``-1`` stays ``-1`` when ``keep_sentinel`` (a link's "unassigned"),
    else it is looked up like any id and so becomes null. Null stays null.

    Their rows without a value to look up take part in the same join with a key
    that cannot match (``_probe`` false) and that is spread by their own
    position, so they never pile up on one task.
    """
    first, later = rows.where("ord = 0"), rows.where("ord > 0")
    for column, ids, out in changes:
        first = first.withColumn(out, F.col(column))
        later = _looked_up(later, column, ids, out, keep_sentinel)
    return first.unionByName(later)


def _looked_up(rows: DataFrame, column: str, ids: DataFrame, out: str, keep_sentinel: bool) -> DataFrame:
    value = F.col(column)
    lookup = value.isNotNull()
    if keep_sentinel:
        lookup = lookup & (value != UNASSIGNED)
    keyed = rows.withColumn("_probe", lookup).withColumn(
        "_key", F.when(F.col("_probe"), value).otherwise(F.col("row_pos"))
    )
    ids = ids.select(
        F.col("district").alias("_to"),
        F.col("year").alias("_year"),
        F.col("source_district").alias("_from"),
        F.col("old_id").alias("_old"),
        F.col("new_id").alias("_mapped"),
        F.lit(True).alias("_hit"),
    )
    joined = keyed.join(
        ids,
        (F.col("new_code") == F.col("_to"))
        & (F.col("year") == F.col("_year"))
        & (F.col("district") == F.col("_from"))
        & (F.col("_key") == F.col("_old"))
        & (F.col("_probe") == F.col("_hit")),
        "left",
    )
    result = F.when(F.col("_probe"), F.col("_mapped")).otherwise(value)
    return joined.withColumn(out, result).drop("_to", "_year", "_from", "_old", "_mapped", "_hit", "_probe", "_key")


# Reference SQL (DuckDB) for the re-keying, written as a direct statement of
# the rules with correlated subqueries; the test suite compares the
# operators with it. Placeholders name the projected table and its id.

_POSITIONED = """
pos_{t} AS (
  SELECT district, year, row_pos, {id} AS id,
         CAST(rank() OVER (PARTITION BY district, year ORDER BY row_pos) - 1 AS BIGINT) AS p
  FROM {t}
),
stats_{t} AS (SELECT district, year, count(*) AS n, max({id}) AS mx FROM {t} GROUP BY district, year),
off_{t} AS (
  SELECT c.new_code, y.year, c.ord, c.old_code, coalesce(s.n, 0) AS n, s.mx
  FROM cmap c CROSS JOIN (SELECT unnest(range({y0}, {y1})) AS year) y
  LEFT JOIN stats_{t} s ON s.district = c.old_code AND s.year = y.year
),
start_{t} AS (
  SELECT o.*, CASE WHEN o.ord = 0 THEN NULL ELSE
    1 + (SELECT coalesce(max(z.mx), -1) FROM off_{t} z WHERE z.new_code = o.new_code AND z.year = o.year AND z.ord = 0)
      + (SELECT coalesce(sum(z.n), 0) FROM off_{t} z
         WHERE z.new_code = o.new_code AND z.year = o.year AND z.ord > 0 AND z.ord < o.ord) END AS start
  FROM off_{t} o
),
map_{t} AS (
  SELECT s.new_code, s.year, s.old_code, s.ord, q.id AS old_id,
         CASE WHEN s.ord = 0 THEN q.id ELSE s.start + max(q.p) END AS new_id
  FROM start_{t} s JOIN pos_{t} q ON q.district = s.old_code AND q.year = s.year
  WHERE q.id IS NOT NULL AND q.id <> -1
  GROUP BY s.new_code, s.year, s.old_code, s.ord, s.start, q.id
)"""


def _positioned(table: str, id_col: str, years: tuple[int, int]) -> str:
    return _POSITIONED.format(t=table, id=id_col, y0=years[0], y1=years[1])


_PROJ_YEARS = (2011, 2040)
_SNAP = "(2012, 2020, 2022, 2032, 2039)"

REKEY_PROJECTED_CTE = (
    _positioned("person_projection", "pid", _PROJ_YEARS) + "," + _positioned("household_projection", "hid", _PROJ_YEARS)
)

_ASSIGNED = """
a0_{t} AS (
  SELECT *, CAST(rank() OVER (PARTITION BY district, year ORDER BY row_pos) - 1 AS BIGINT) AS p
  FROM {t} WHERE year IN {snap}
),
a_{t} AS (SELECT a.*, c.new_code, c.ord FROM a0_{t} a JOIN cmap c ON a.district = c.old_code),
cnt_{t} AS (SELECT district, year, count(*) AS n FROM a0_{t} GROUP BY district, year),
outoff_{t} AS (
  SELECT c.new_code, c.ord, c.old_code, y.year,
    (SELECT coalesce(sum(k.n), 0) FROM cmap c2 JOIN cnt_{t} k ON k.district = c2.old_code
     WHERE c2.new_code = c.new_code AND c2.ord < c.ord AND k.year = y.year) AS out_start
  FROM cmap c CROSS JOIN (SELECT unnest([2012, 2020, 2022, 2032, 2039]) AS year) y
),
m_{t} AS (
  SELECT a.new_code AS district, a.year, o.out_start + a.p AS row_pos, a.ord,
    CASE WHEN a.ord = 0 OR a.{id} IS NULL OR a.{id} = -1 THEN a.{id} ELSE mi.new_id END AS new_id,
    CASE WHEN a.ord = 0 OR a.{link} IS NULL OR a.{link} = -1 THEN a.{link} ELSE ml.new_id END AS new_link,
    CASE WHEN a.ord = 0 THEN a.{id} ELSE mi.new_id END AS pk_id,
    a.{id} AS old_id, a.{link} AS old_link, a.area,
    a.district AS source_district, a.row_pos AS source_row_pos
  FROM a_{t} a
  JOIN outoff_{t} o ON o.new_code = a.new_code AND o.ord = a.ord AND o.year = a.year
  LEFT JOIN map_{idt} mi ON mi.new_code = a.new_code AND mi.year = a.year AND mi.old_code = a.district
       AND mi.old_id = a.{id} AND mi.ord > 0
  LEFT JOIN map_{linkt} ml ON ml.new_code = a.new_code AND ml.year = a.year AND ml.old_code = a.district
       AND ml.old_id = a.{link} AND ml.ord > 0
)"""

REKEY_ASSIGNED_CTE = (
    _ASSIGNED.format(t="person_assignment", id="pid", link="hid", idt="person_projection",
                     linkt="household_projection", snap=_SNAP)
    + ","
    + _ASSIGNED.format(t="household_assignment", id="hid", link="hrpid", idt="household_projection",
                       linkt="person_projection", snap=_SNAP)
)

PROJECTED_MERGE_CTE = """
pm_{t} AS (
  SELECT s.new_code AS district, q.year,
    (SELECT coalesce(sum(z.n), 0) FROM off_{t} z WHERE z.new_code = s.new_code AND z.year = q.year AND z.ord < s.ord)
      + q.p AS row_pos,
    CASE WHEN s.ord = 0 THEN q.id ELSE mp.new_id END AS id,
    q.district AS source_district, q.row_pos AS source_row_pos
  FROM start_{t} s JOIN pos_{t} q ON q.district = s.old_code AND q.year = s.year
  LEFT JOIN map_{t} mp ON mp.new_code = s.new_code AND mp.year = q.year AND mp.old_code = q.district
       AND mp.old_id = q.id AND mp.ord = s.ord
)"""

def with_code_map(body: str) -> str:
    from .crosswalk import CODE_MAP_CTE

    return f"WITH {CODE_MAP_CTE}, {body}"


ID_OFFSETS_SQL = with_code_map(
    REKEY_PROJECTED_CTE
    + """
SELECT 'person' AS id_kind, new_code AS district, CAST(year AS INTEGER) AS year, ord, old_code AS source_district,
       CAST(n AS BIGINT) AS rows, mx AS max_id, CAST(start AS BIGINT) AS start FROM start_person_projection
UNION ALL
SELECT 'household', new_code, CAST(year AS INTEGER), ord, old_code, CAST(n AS BIGINT), mx, CAST(start AS BIGINT)
FROM start_household_projection"""
)

ID_MAP_SQL = with_code_map(
    REKEY_PROJECTED_CTE
    + """
SELECT 'person' AS id_kind, new_code AS district, CAST(year AS INTEGER) AS year, old_code AS source_district,
       old_id, CAST(new_id AS BIGINT) AS new_id FROM map_person_projection
UNION ALL
SELECT 'household', new_code, CAST(year AS INTEGER), old_code, old_id, CAST(new_id AS BIGINT) FROM map_household_projection"""
)

MERGE_PROJECTIONS_SQL = with_code_map(
    REKEY_PROJECTED_CTE
    + ","
    + PROJECTED_MERGE_CTE.format(t="person_projection")
    + ","
    + PROJECTED_MERGE_CTE.format(t="household_projection")
    + """
SELECT 'person_projection' AS kind, district, CAST(year AS INTEGER) AS year, CAST(row_pos AS BIGINT) AS row_pos,
       CAST(id AS BIGINT) AS id, source_district, source_row_pos FROM pm_person_projection
UNION ALL
SELECT 'household_projection', district, CAST(year AS INTEGER), CAST(row_pos AS BIGINT), CAST(id AS BIGINT),
       source_district, source_row_pos FROM pm_household_projection"""
)

_ASSIGNED_SELECT = """
SELECT '{t}' AS kind, district, CAST(year AS INTEGER) AS year, CAST(row_pos AS BIGINT) AS row_pos,
       CAST(new_id AS BIGINT) AS id, CAST(new_link AS BIGINT) AS link, source_district, source_row_pos FROM m_{t}"""

MERGE_ASSIGNMENTS_SQL = with_code_map(
    REKEY_PROJECTED_CTE + "," + REKEY_ASSIGNED_CTE
    + _ASSIGNED_SELECT.format(t="person_assignment") + " UNION ALL " + _ASSIGNED_SELECT.format(t="household_assignment")
)

MERGED_DISTRICT_SUMMARY_SQL = with_code_map(
    REKEY_PROJECTED_CTE + "," + REKEY_ASSIGNED_CTE
    + """
SELECT district, CAST(year AS INTEGER) AS year, count(*) AS people,
       count(*) FILTER (WHERE new_link = -1) AS unassigned,
       count(DISTINCT new_link) FILTER (WHERE new_link <> -1) AS occupied_households,
       min(new_id) AS min_pid, max(new_id) AS max_pid
FROM m_person_assignment GROUP BY district, year"""
)

_REMAP_SELECT = """
SELECT '{t}' AS kind, district, CAST(year AS INTEGER) AS year, source_district, source_row_pos,
       CAST({old} AS BIGINT) AS {old_name}, CAST({new} AS BIGINT) AS {new_name} FROM m_{t}"""

REMAP_PRIMARY_KEY_SQL = with_code_map(
    REKEY_PROJECTED_CTE + "," + REKEY_ASSIGNED_CTE
    + _REMAP_SELECT.format(t="person_assignment", old="old_id", new="pk_id", old_name="old_id", new_name="new_id")
    + " UNION ALL "
    + _REMAP_SELECT.format(t="household_assignment", old="old_id", new="pk_id", old_name="old_id", new_name="new_id")
)

REMAP_FOREIGN_KEY_SQL = with_code_map(
    REKEY_PROJECTED_CTE + "," + REKEY_ASSIGNED_CTE
    + _REMAP_SELECT.format(t="person_assignment", old="old_link", new="new_link", old_name="old_link",
                           new_name="new_link")
    + " UNION ALL "
    + _REMAP_SELECT.format(t="household_assignment", old="old_link", new="new_link", old_name="old_link",
                           new_name="new_link")
)

ROW_POSITION_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS kind, district, CAST(year AS INTEGER) AS year, row_pos,
       CAST(rank() OVER (PARTITION BY district, year ORDER BY row_pos) - 1 AS BIGINT) AS position FROM {t}"""
    for t in ("person_projection", "household_projection", "person_assignment", "household_assignment")
)

RECODE_DISTRICTS_SQL = with_code_map(
    "x AS (SELECT 1)\n"
    + " UNION ALL ".join(
        f"""SELECT '{t}' AS kind, c.new_code AS district, CAST(r.year AS INTEGER) AS year, c.ord,
       r.district AS source_district, r.row_pos AS source_row_pos, CAST(r.{i} AS BIGINT) AS id
FROM {t} r JOIN cmap c ON r.district = c.old_code WHERE r.year IN {yrs}"""
        for t, i, yrs in (
            ("person_projection", "pid", "(SELECT unnest(range(2011, 2040)))"),
            ("household_projection", "hid", "(SELECT unnest(range(2011, 2040)))"),
            ("person_assignment", "pid", _SNAP),
            ("household_assignment", "hid", _SNAP),
        )
    )
)
