"""Data-quality rules for population cells.

A cell is one (kind, district, year) of a population table. Every rule is a
plain or distinct aggregate grouped by cell (or by cell and id), so Spark
aggregates partially before shuffling and a large district is spread over
many tasks by its ids. Rules return DataFrames of violations; only the
harmonise gate turns them into an error.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ..config import UNASSIGNED
from ..sources.kinds import HOUSEHOLD_ASSIGNMENT, KINDS, PERSON_ASSIGNMENT, Kind
from ..sources.tables import Population

CELL = ("district", "year")


def _unpivot(df: DataFrame, kind: str, cell: Sequence[str], measures: dict[str, str], name: str) -> DataFrame:
    """Turn one column per checked column into one row per checked column."""
    pairs = [F.struct(F.lit(col).alias("column"), F.col(alias).cast("long").alias(name)) for col, alias in measures.items()]
    return df.select(
        F.lit(kind).alias("kind"), *cell, F.explode(F.array(*pairs)).alias("_m")
    ).select("kind", *cell, "_m.column", f"_m.{name}")


def _cell_cols(cell: Sequence[str]) -> list:
    return [F.col(c).cast("int").alias(c) if c == "year" else F.col(c) for c in cell]


def unique_columns(kind: Kind) -> dict[str, bool]:
    """Columns whose values must be unique in a cell, and whether -1 is exempt."""
    cols = {kind.id_col: False}
    if kind is HOUSEHOLD_ASSIGNMENT:
        cols["hrpid"] = True
    return cols


def _repeats(col: str, sentinel_exempt: bool):
    value = F.col(col)
    if sentinel_exempt:
        value = F.when(value != UNASSIGNED, value)
    return F.count(value) - F.count_distinct(value)


def check_unique(pop: Population, cell: Sequence[str] = CELL) -> DataFrame:
    """Cells where an id that must be unique occurs more than once."""
    parts = []
    for kind in KINDS:
        cols = unique_columns(kind)
        agg = pop.table(kind.name).groupBy(*cell).agg(
            *[_repeats(c, exempt).alias(f"_v_{c}") for c, exempt in cols.items()]
        )
        parts.append(_unpivot(agg, kind.name, cell, {c: f"_v_{c}" for c in cols}, "violations"))
    out = _union(parts).filter(F.col("violations") > 0)
    return out.select("kind", *_cell_cols(cell), "column", "violations")


def bound_columns(kind: Kind) -> dict[str, int]:
    """Lower bound of each id column: own ids 0, links -1."""
    cols = {kind.id_col: 0}
    if kind.link_col:
        cols[kind.link_col] = UNASSIGNED
    return cols


def check_id_bounds(pop: Population, cell: Sequence[str] = CELL) -> DataFrame:
    """Cells holding ids below their allowed range."""
    parts = []
    for kind in KINDS:
        bounds = bound_columns(kind)
        aggs = []
        for col, low in bounds.items():
            aggs += [F.count(F.when(F.col(col) < low, 1)).alias(f"_v_{col}"), F.min(col).alias(f"_m_{col}")]
        agg = pop.table(kind.name).groupBy(*cell).agg(*aggs)
        pairs = [
            F.struct(F.lit(c).alias("column"), F.col(f"_v_{c}").cast("long").alias("violations"),
                     F.col(f"_m_{c}").cast("long").alias("min_value"))
            for c in bounds
        ]
        parts.append(
            agg.select(F.lit(kind.name).alias("kind"), *cell, F.explode(F.array(*pairs)).alias("_m")).select(
                "kind", *cell, "_m.column", "_m.violations", "_m.min_value"
            )
        )
    out = _union(parts).filter(F.col("violations") > 0)
    return out.select("kind", *_cell_cols(cell), "column", "violations", "min_value")


def _is_missing(df: DataFrame, col: str):
    dtype = df.schema[col].dataType
    missing = F.col(col).isNull()
    if isinstance(dtype, (DoubleType, FloatType)):
        missing = missing | F.isnan(col)
    return missing


def null_counts(df: DataFrame, kind: str, cell: Sequence[str] = CELL) -> DataFrame:
    """Nulls per cell and column of one table, one row per column."""
    cols = [c for c in df.columns]
    agg = df.groupBy(*cell).agg(*[F.count(F.when(_is_missing(df, c), 1)).alias(f"_n_{i}") for i, c in enumerate(cols)])
    return _unpivot(agg, kind, cell, {c: f"_n_{i}" for i, c in enumerate(cols)}, "nulls")


def check_no_nulls(pop: Population, cell: Sequence[str] = CELL) -> DataFrame:
    """Cells and columns holding missing values; ``-1`` is a value."""
    out = _union([null_counts(pop.table(k.name), k.name, cell) for k in KINDS]).filter(F.col("nulls") > 0)
    return out.select("kind", *_cell_cols(cell), "column", "nulls")


def area_groups(table: DataFrame, key: str, cell: Sequence[str] = CELL) -> DataFrame:
    """Households (by ``hid``) or heads (by ``hrpid``) and their distinct areas."""
    k = F.col(key)
    return (
        table.filter(k.isNotNull() & (k != UNASSIGNED))
        .groupBy(*cell, key)
        .agg(F.count_distinct("area").alias("areas"), F.count(F.lit(1)).alias("rows"))
    )


def check_single_area(pop: Population, cell: Sequence[str] = CELL) -> DataFrame:
    """Households whose members, or heads whose rows, sit in several areas."""
    parts = []
    for kind, key in ((PERSON_ASSIGNMENT, "hid"), (HOUSEHOLD_ASSIGNMENT, "hrpid")):
        g = area_groups(pop.table(kind.name), key, cell).filter(F.col("areas") > 1)
        parts.append(
            g.select(
                F.lit(kind.name).alias("kind"), *_cell_cols(cell), F.col(key).cast("long").alias("key_value"),
                F.col("areas").cast("long"), F.col("rows").cast("long"),
            )
        )
    return _union(parts)


def reference_rules(pop: Population) -> list[tuple[Kind, str, DataFrame, bool]]:
    """(assigned kind, column, projected id table, sentinel allowed) per rule."""
    pp = pop.person_projection.select(*CELL, F.col("pid").alias("_ref"))
    hp = pop.household_projection.select(*CELL, F.col("hid").alias("_ref"))
    return [
        (PERSON_ASSIGNMENT, "pid", pp, False),
        (PERSON_ASSIGNMENT, "hid", hp, True),
        (HOUSEHOLD_ASSIGNMENT, "hid", hp, False),
        (HOUSEHOLD_ASSIGNMENT, "hrpid", pp, True),
    ]


def dangling(rows: DataFrame, column: str, ref: DataFrame, sentinel: bool, cell: Sequence[str] = CELL) -> DataFrame:
    """Rows whose ``column`` is not among the referenced ids of their cell.

    Sentinel and null links are not references and are skipped before the
    join, so they can never concentrate on one task.
    """
    value = F.col(column)
    if sentinel:
        rows = rows.filter(value.isNotNull() & (value != UNASSIGNED))
    keys = [rows[c] == ref[c] for c in cell] + [value == ref["_ref"]]
    cond = keys[0]
    for k in keys[1:]:
        cond = cond & k
    return rows.join(ref, cond, "left_anti")


def check_references(pop: Population) -> DataFrame:
    """Assigned rows pointing at people or households absent from the projection."""
    parts = []
    for kind, col, ref, sentinel in reference_rules(pop):
        rows = pop.table(kind.name)
        bad = dangling(rows, col, ref, sentinel)
        parts.append(
            bad.select(
                F.lit(kind.name).alias("kind"), "district", F.col("year").cast("int"),
                F.col("row_pos").cast("long"), F.lit(col).alias("column"), F.col(col).cast("long").alias("value"),
            )
        )
    return _union(parts)


def check_head_membership(people: DataFrame, households: DataFrame) -> DataFrame:
    """Households whose head is not a person assigned to that household."""
    head = F.col("hrpid")
    hh = households.filter(head.isNotNull() & (head != UNASSIGNED)).select(*CELL, "row_pos", "hid", "hrpid")
    persons = people.filter(F.col("pid").isNotNull())
    per_pid = persons.groupBy(*CELL, F.col("pid").alias("hrpid")).agg(
        F.count(F.lit(1)).alias("person_rows"), F.min_by("hid", "row_pos").alias("head_hid")
    )
    members = (
        persons.filter(F.col("hid").isNotNull())
        .select(*CELL, F.col("pid").alias("hrpid"), "hid")
        .distinct()
        .withColumn("_member", F.lit(True))
    )
    return (
        hh.join(per_pid, [*CELL, "hrpid"], "left")
        .join(members, [*CELL, "hrpid", "hid"], "left")
        .filter(F.col("_member").isNull())
        .select(
            "district", F.col("year").cast("int"), F.col("row_pos").cast("long"), F.col("hid").cast("long"),
            F.col("hrpid").cast("long"), F.coalesce("person_rows", F.lit(0)).cast("long").alias("person_rows"),
            F.col("head_hid").cast("long"),
        )
    )


def projection_assignment_gap(pop: Population, years: Iterable[int]) -> DataFrame:
    """People and households the assignment dropped or invented, per cell."""
    years = list(years)

    def flags(proj: DataFrame, assigned: DataFrame, col: str, prefix: str) -> DataFrame:
        p = proj.filter(F.col("year").isin(years) & F.col(col).isNotNull()).select(
            *CELL, F.col(col).alias("_id"), F.lit(1).alias("_p"), F.lit(0).alias("_a")
        )
        a = assigned.filter(F.col("year").isin(years) & F.col(col).isNotNull()).select(
            *CELL, F.col(col).alias("_id"), F.lit(0).alias("_p"), F.lit(1).alias("_a")
        )
        ids = p.unionByName(a).groupBy(*CELL, "_id").agg(F.max("_p").alias("_p"), F.max("_a").alias("_a"))
        return ids.groupBy(*CELL).agg(
            F.sum("_p").alias(f"projected_{prefix}"),
            F.sum("_a").alias(f"assigned_{prefix}"),
            F.sum(F.when((F.col("_p") == 1) & (F.col("_a") == 0), 1).otherwise(0)).alias(f"missing_{prefix}"),
            F.sum(F.when((F.col("_a") == 1) & (F.col("_p") == 0), 1).otherwise(0)).alias(f"unknown_{prefix}"),
        )

    people = flags(pop.person_projection, pop.person_assignment, "pid", "people")
    households = flags(pop.household_projection, pop.household_assignment, "hid", "households")
    cells = _union(
        [pop.table(k.name).filter(F.col("year").isin(years)).select(*CELL).distinct() for k in KINDS]
    ).distinct()
    measures = [f"{m}_{p}" for p in ("people", "households") for m in ("projected", "assigned", "missing", "unknown")]
    return (
        cells.join(people, list(CELL), "left")
        .join(households, list(CELL), "left")
        .select("district", F.col("year").cast("int"), *[F.coalesce(m, F.lit(0)).cast("long").alias(m) for m in measures])
    )


def quality_report(pop: Population) -> DataFrame:
    """One line per populated cell: rows and the violation count of every rule."""
    per_kind = []
    for kind in KINDS:
        t = pop.table(kind.name)
        uniq = unique_columns(kind)
        bounds = bound_columns(kind)
        repeated = sum((_repeats(c, e) for c, e in uniq.items()), F.lit(0))
        below = sum((F.count(F.when(F.col(c) < low, 1)) for c, low in bounds.items()), F.lit(0))
        nulls = sum((F.count(F.when(_is_missing(t, c), 1)) for c in t.columns), F.lit(0))
        per_kind.append(
            t.groupBy(*CELL).agg(
                F.count(F.lit(1)).alias("rows"),
                repeated.alias("repeated_ids"),
                below.alias("out_of_bounds"),
                nulls.alias("nulls"),
            ).withColumn("kind", F.lit(kind.name))
        )
    base = _union(per_kind)
    split = check_single_area(pop).groupBy("kind", *CELL).agg(F.count(F.lit(1)).alias("split_groups"))
    dang = check_references(pop).groupBy("kind", *CELL).agg(F.count(F.lit(1)).alias("dangling"))
    return (
        base.withColumn("year", F.col("year").cast("int"))
        .join(split, ["kind", *CELL], "left")
        .join(dang, ["kind", *CELL], "left")
        .select(
            "kind", "district", "year", F.col("rows").cast("long"),
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
              for c in ("repeated_ids", "out_of_bounds", "nulls", "split_groups", "dangling")],
        )
    )


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) for the cell checks; the test suite compares the
# operators with it.

_ID_COLUMNS = (
    ("person_projection", "pid", None),
    ("household_projection", "hid", None),
    ("person_assignment", "pid", "hid"),
    ("household_assignment", "hid", "hrpid"),
)

CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (SELECT '{t}' AS kind, district, CAST(year AS INTEGER) AS year, '{c}' AS "column",
       count({e}) - count(DISTINCT {e}) AS violations FROM {t} GROUP BY district, year) WHERE violations > 0"""
    for t, c, e in (
        ("person_projection", "pid", "pid"),
        ("household_projection", "hid", "hid"),
        ("person_assignment", "pid", "pid"),
        ("household_assignment", "hid", "hid"),
        ("household_assignment", "hrpid", "CASE WHEN hrpid <> -1 THEN hrpid END"),
    )
)

CHECK_ID_BOUNDS_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (SELECT '{t}' AS kind, district, CAST(year AS INTEGER) AS year, '{c}' AS "column",
       count(*) FILTER (WHERE {c} < {b}) AS violations, min({c}) AS min_value FROM {t} GROUP BY district, year)
       WHERE violations > 0"""
    for t, i, link in _ID_COLUMNS
    for c, b in ((i, 0),) + (((link, -1),) if link else ())
)

CHECK_SINGLE_AREA_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS kind, district, CAST(year AS INTEGER) AS year, {k} AS key_value,
       count(DISTINCT area) AS areas, count(*) AS rows FROM {t}
       WHERE {k} IS NOT NULL AND {k} <> -1 GROUP BY district, year, {k} HAVING count(DISTINCT area) > 1"""
    for t, k in (("person_assignment", "hid"), ("household_assignment", "hrpid"))
)

CHECK_REFERENCES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS kind, a.district, CAST(a.year AS INTEGER) AS year, a.row_pos, '{c}' AS "column",
       a.{c} AS value FROM {t} a
       WHERE {skip} NOT EXISTS (SELECT 1 FROM {ref} r WHERE r.district = a.district AND r.year = a.year
                                AND r.{rc} = a.{c})"""
    for t, c, ref, rc, skip in (
        ("person_assignment", "pid", "person_projection", "pid", ""),
        ("person_assignment", "hid", "household_projection", "hid", "a.hid IS NOT NULL AND a.hid <> -1 AND"),
        ("household_assignment", "hid", "household_projection", "hid", ""),
        ("household_assignment", "hrpid", "person_projection", "pid", "a.hrpid IS NOT NULL AND a.hrpid <> -1 AND"),
    )
)

CHECK_HEAD_MEMBERSHIP_SQL = """
SELECT h.district, CAST(h.year AS INTEGER) AS year, h.row_pos, h.hid, h.hrpid,
  (SELECT count(*) FROM person_assignment p WHERE p.district = h.district AND p.year = h.year AND p.pid = h.hrpid)
    AS person_rows,
  (SELECT p.hid FROM person_assignment p WHERE p.district = h.district AND p.year = h.year AND p.pid = h.hrpid
   ORDER BY p.row_pos LIMIT 1) AS head_hid
FROM household_assignment h
WHERE h.hrpid IS NOT NULL AND h.hrpid <> -1
  AND NOT EXISTS (SELECT 1 FROM person_assignment p WHERE p.district = h.district AND p.year = h.year
                  AND p.pid = h.hrpid AND p.hid = h.hid)"""

PROJECTION_ASSIGNMENT_GAP_SQL = """
WITH cells AS (
  SELECT DISTINCT district, year FROM (
    SELECT district, year FROM person_projection UNION ALL SELECT district, year FROM household_projection
    UNION ALL SELECT district, year FROM person_assignment UNION ALL SELECT district, year FROM household_assignment)
  WHERE year IN (2012, 2020, 2022, 2032, 2039)
),
pp AS (SELECT DISTINCT district, year, pid AS id FROM person_projection WHERE pid IS NOT NULL),
pa AS (SELECT DISTINCT district, year, pid AS id FROM person_assignment WHERE pid IS NOT NULL),
hp AS (SELECT DISTINCT district, year, hid AS id FROM household_projection WHERE hid IS NOT NULL),
ha AS (SELECT DISTINCT district, year, hid AS id FROM household_assignment WHERE hid IS NOT NULL)
SELECT c.district, CAST(c.year AS INTEGER) AS year,
  (SELECT count(*) FROM pp WHERE pp.district = c.district AND pp.year = c.year) AS projected_people,
  (SELECT count(*) FROM pa WHERE pa.district = c.district AND pa.year = c.year) AS assigned_people,
  (SELECT count(*) FROM pp WHERE pp.district = c.district AND pp.year = c.year
     AND pp.id NOT IN (SELECT id FROM pa WHERE pa.district = c.district AND pa.year = c.year)) AS missing_people,
  (SELECT count(*) FROM pa WHERE pa.district = c.district AND pa.year = c.year
     AND pa.id NOT IN (SELECT id FROM pp WHERE pp.district = c.district AND pp.year = c.year)) AS unknown_people,
  (SELECT count(*) FROM hp WHERE hp.district = c.district AND hp.year = c.year) AS projected_households,
  (SELECT count(*) FROM ha WHERE ha.district = c.district AND ha.year = c.year) AS assigned_households,
  (SELECT count(*) FROM hp WHERE hp.district = c.district AND hp.year = c.year
     AND hp.id NOT IN (SELECT id FROM ha WHERE ha.district = c.district AND ha.year = c.year)) AS missing_households,
  (SELECT count(*) FROM ha WHERE ha.district = c.district AND ha.year = c.year
     AND ha.id NOT IN (SELECT id FROM hp WHERE hp.district = c.district AND hp.year = c.year)) AS unknown_households
FROM cells c"""

# Columns of the four population tables, as stored.
TABLE_COLUMNS = {
    "person_projection": ("district", "year", "row_pos", "pid", "area", "sex", "age", "ethnicity"),
    "household_projection": (
        "district", "year", "row_pos", "hid", "area", "dwelling_type", "tenure", "rooms", "bedrooms", "occupants",
        "central_heating", "composition", "hrp_nssec", "hrp_ethnicity", "communal_size",
    ),
    "person_assignment": ("district", "year", "row_pos", "pid", "hid", "area", "sex", "age", "ethnicity"),
    "household_assignment": (
        "district", "year", "row_pos", "hid", "hrpid", "area", "dwelling_type", "tenure", "rooms", "bedrooms",
        "occupants", "central_heating", "composition", "hrp_nssec", "hrp_ethnicity", "communal_size",
    ),
}

CHECK_NO_NULLS_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (SELECT '{t}' AS kind, district, CAST(year AS INTEGER) AS year, '{c}' AS "column",
       count(*) FILTER (WHERE "{c}" IS NULL) AS nulls FROM {t} GROUP BY district, year) WHERE nulls > 0"""
    for t, cols in TABLE_COLUMNS.items()
    for c in cols
)

_BOUNDS = {"person_projection": "pid < 0", "household_projection": "hid < 0",
           "person_assignment": "pid < 0) + count(*) FILTER (WHERE hid < -1",
           "household_assignment": "hid < 0) + count(*) FILTER (WHERE hrpid < -1"}
_REPEATS = {"person_projection": "count(pid) - count(DISTINCT pid)",
            "household_projection": "count(hid) - count(DISTINCT hid)",
            "person_assignment": "count(pid) - count(DISTINCT pid)",
            "household_assignment": "count(hid) - count(DISTINCT hid) + count(CASE WHEN hrpid <> -1 THEN hrpid END)"
                                    " - count(DISTINCT CASE WHEN hrpid <> -1 THEN hrpid END)"}

QUALITY_REPORT_SQL = f"""
WITH base AS ({" UNION ALL ".join(
    f'''SELECT '{t}' AS kind, district, year, count(*) AS rows, {_REPEATS[t]} AS repeated_ids,
       count(*) FILTER (WHERE {_BOUNDS[t]}) AS out_of_bounds,
       {" + ".join(f'count(*) FILTER (WHERE "{c}" IS NULL)' for c in cols)} AS nulls
       FROM {t} GROUP BY district, year'''
    for t, cols in TABLE_COLUMNS.items())}),
split AS (SELECT kind, district, year, count(*) AS n FROM ({CHECK_SINGLE_AREA_SQL}) GROUP BY ALL),
dang AS (SELECT kind, district, year, count(*) AS n FROM ({CHECK_REFERENCES_SQL}) GROUP BY ALL)
SELECT b.kind, b.district, CAST(b.year AS INTEGER) AS year, b.rows, b.repeated_ids, b.out_of_bounds, b.nulls,
  coalesce(s.n, 0) AS split_groups, coalesce(d.n, 0) AS dangling
FROM base b LEFT JOIN split s ON s.kind = b.kind AND s.district = b.district AND s.year = b.year
LEFT JOIN dang d ON d.kind = b.kind AND d.district = b.district AND d.year = b.year"""

FILTER_ASSIGNED_SQL = """
SELECT 'person_assignment' AS kind, district, CAST(year AS INTEGER) AS year, row_pos, pid AS id, hid AS link
FROM person_assignment WHERE hid IS NULL OR hid <> -1
UNION ALL
SELECT 'household_assignment', district, CAST(year AS INTEGER), row_pos, hid, hrpid
FROM household_assignment WHERE hrpid IS NULL OR hrpid <> -1"""

FORMAT_FILE_NAMES_SQL = """
SELECT DISTINCT 'person_projection' AS kind, district, CAST(year AS INTEGER) AS year,
  'ssm_' || district || '_MSOA11_ppp_' || lpad(CAST(year AS VARCHAR), 4, '0') || '.csv' AS file_name FROM person_projection
UNION ALL SELECT DISTINCT 'household_projection', district, CAST(year AS INTEGER),
  'ssm_hh_' || district || '_OA11_' || lpad(CAST(year AS VARCHAR), 4, '0') || '.csv' FROM household_projection
UNION ALL SELECT DISTINCT 'person_assignment', district, CAST(year AS INTEGER),
  'ass_' || district || '_MSOA11_' || lpad(CAST(year AS VARCHAR), 4, '0') || '.csv' FROM person_assignment
UNION ALL SELECT DISTINCT 'household_assignment', district, CAST(year AS INTEGER),
  'ass_hh_' || district || '_OA11_' || lpad(CAST(year AS VARCHAR), 4, '0') || '.csv' FROM household_assignment"""

DERIVE_COUNTRY_SQL = """
WITH codes AS (
  SELECT district AS code FROM person_projection UNION SELECT district FROM household_projection
  UNION SELECT district FROM person_assignment UNION SELECT district FROM household_assignment
  UNION SELECT code FROM target_districts
)
SELECT c.code,
  CASE WHEN c.code LIKE 'E%' THEN 'England' WHEN c.code LIKE 'W%' THEN 'Wales'
       WHEN c.code LIKE 'S%' THEN 'Scotland' END AS country,
  t.country AS listed_country
FROM codes c LEFT JOIN target_districts t ON t.code = c.code"""

SCAN_POPULATION_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS kind, district, CAST(year AS INTEGER) AS year,
       CAST(rank() OVER (PARTITION BY district, year ORDER BY row_pos) - 1 AS BIGINT) AS position,
       {i} AS id, {link} AS link, area FROM {t}
       WHERE district IN (SELECT code FROM source_districts) AND year BETWEEN 2011 AND 2039 {extra}"""
    for t, i, link, extra in (
        ("person_projection", "pid", "CAST(NULL AS BIGINT)", ""),
        ("household_projection", "hid", "CAST(NULL AS BIGINT)", ""),
        ("person_assignment", "pid", "hid", "AND year IN (2012, 2020, 2022, 2032, 2039)"),
        ("household_assignment", "hid", "hrpid", "AND year IN (2012, 2020, 2022, 2032, 2039)"),
    )
)
