"""The rule set applied to merged cells before anything is written.

Merged cells are every kind, changed district and year of that kind, empty
ones included. Per cell and rule the gate counts violations:

* ``rows``: merged rows differ from the constituents' rows together;
* ``unique_id`` / ``unique_head``: repeated own ids, or repeated heads
  other than ``-1``;
* ``id_bounds``: own ids below 0 or links below ``-1``;
* ``nulls``: missing values in any column, payload included;
* ``single_area``: households (or heads) spread over several areas;
* ``references``: constituent rows whose id or link is not in the
  constituent's projected cell (checked before re-keying, for every
  constituent, the first one included).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import UNASSIGNED
from ..sources.kinds import HOUSEHOLD_ASSIGNMENT, KINDS, Kind
from ..sources.tables import Population
from .checks import _is_missing, area_groups, dangling, reference_rules
from .rekey import CodeMap, cell_stats, predecessor_rows, recoded

RULES = {
    "person_projection": ("rows", "unique_id", "id_bounds", "nulls"),
    "household_projection": ("rows", "unique_id", "id_bounds", "nulls"),
    "person_assignment": ("rows", "unique_id", "id_bounds", "nulls", "single_area", "references"),
    "household_assignment": ("rows", "unique_id", "unique_head", "id_bounds", "nulls", "single_area", "references"),
}


def years_of(kind: Kind, years: Sequence[int] | None) -> list[int]:
    """The years of ``years`` (all, if None) that ``kind`` covers."""
    return [y for y in kind.years if years is None or y in years]


def merged_cells(cmap: CodeMap, years: Sequence[int]) -> DataFrame:
    return cmap.rows.select(F.col("new_code").alias("district")).distinct().select(
        "district", F.explode(F.array(*[F.lit(int(y)) for y in years])).alias("year")
    )


def input_counts(table: DataFrame, years: Sequence[int], cmap: CodeMap) -> DataFrame:
    """Rows of all constituents together per merged cell (0 when none)."""
    per_source = cell_stats(table, cmap, years).select("old_code", "year", F.col("rows").alias("_n"))
    per_new = cmap.rows.join(per_source, "old_code").groupBy(
        F.col("new_code").alias("district"), "year"
    ).agg(F.sum("_n").alias("input_rows"))
    return merged_cells(cmap, years).join(per_new, ["district", "year"], "left").select(
        "district", "year", F.coalesce("input_rows", F.lit(0)).cast("long").alias("input_rows")
    )


def row_counts(pop: Population, merged: Mapping[str, DataFrame], cmap: CodeMap) -> DataFrame:
    """Input and output rows of every merged cell of every kind."""
    parts = []
    for kind in KINDS:
        out = merged[kind.name].groupBy("district", "year").agg(F.count(F.lit(1)).alias("output_rows"))
        part = input_counts(pop.table(kind.name), kind.years, cmap).join(out, ["district", "year"], "left").select(
            F.lit(kind.name).alias("kind"),
            "district",
            F.col("year").cast("int"),
            "input_rows",
            F.coalesce("output_rows", F.lit(0)).cast("long").alias("output_rows"),
        )
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("ok", F.col("input_rows") == F.col("output_rows"))


def _cell_rules(merged: DataFrame, kind: Kind) -> DataFrame:
    value = F.col(kind.id_col)
    below = value < 0
    if kind.link_col:
        below = below | (F.col(kind.link_col) < UNASSIGNED)
    aggs = [
        F.count(F.lit(1)).alias("output_rows"),
        (F.count(value) - F.count_distinct(value)).alias("unique_id"),
        F.count(F.when(below, 1)).alias("id_bounds"),
        sum((F.count(F.when(_is_missing(merged, c), 1)) for c in merged.columns), F.lit(0)).alias("nulls"),
    ]
    if kind is HOUSEHOLD_ASSIGNMENT:
        head = F.when(F.col("hrpid") != UNASSIGNED, F.col("hrpid"))
        aggs.append((F.count(head) - F.count_distinct(head)).alias("unique_head"))
    return merged.groupBy("district", "year").agg(*aggs)


def validate_tables(
    pop: Population, merged: Mapping[str, DataFrame], cmap: CodeMap, years: Sequence[int] | None = None
) -> DataFrame:
    """Violations per merged cell and applicable rule, zeros included.

    Checks the kinds that ``merged`` holds, in ``years`` if given.

    The merged row count is taken in the same aggregation pass as the id and
    null rules, so each merged table is aggregated once per grouping.
    """
    parts = []
    for kind in (k for k in KINDS if k.name in merged):
        rules = RULES[kind.name]
        checked = years_of(kind, years)
        table_cols = [c for c in pop.table(kind.name).columns]
        per_cell = _cell_rules(merged[kind.name].select(*table_cols), kind)
        cells = (
            input_counts(pop.table(kind.name), checked, cmap)
            .withColumn("year", F.col("year").cast("int"))
            .join(per_cell.withColumn("year", F.col("year").cast("int")), ["district", "year"], "left")
            .withColumn("rows", F.abs(F.coalesce("output_rows", F.lit(0)) - F.col("input_rows")))
        )
        if kind.assigned:
            key = "hid" if kind.name == "person_assignment" else "hrpid"
            split = (
                area_groups(merged[kind.name], key)
                .filter(F.col("areas") > 1)
                .groupBy("district", F.col("year").cast("int").alias("year"))
                .agg(F.count(F.lit(1)).alias("single_area"))
            )
            refs = constituent_references(pop, kind, cmap, checked)
            cells = cells.join(split, ["district", "year"], "left").join(refs, ["district", "year"], "left")
        pairs = [F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("long").alias("violations")) for r in rules]
        parts.append(
            cells.select(F.lit(kind.name).alias("kind"), "district", "year", F.explode(F.array(*pairs)).alias("_r"))
            .select("kind", "district", F.col("year").cast("int"), "_r.rule", "_r.violations")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dangling_rows(pop: Population, kind: Kind, cmap: CodeMap, years: Sequence[int]) -> DataFrame:
    """Constituent rows, once each, with an id or link absent from their projected cell."""
    rows = recoded(pop.table(kind.name), cmap, years).select(
        "new_code", "district", "year", "row_pos", kind.id_col, kind.link_col
    )
    parts = []
    for k, col, ref, sentinel in reference_rules(pop):
        if k is kind:
            parts.append(dangling(rows, col, predecessor_rows(ref, cmap, years), sentinel))
    return reduce(DataFrame.unionByName, parts).select("new_code", "district", "year", "row_pos").distinct()


def constituent_references(pop: Population, kind: Kind, cmap: CodeMap, years: Sequence[int]) -> DataFrame:
    """Number of such rows per merged cell."""
    return (
        dangling_rows(pop, kind, cmap, years)
        .groupBy(F.col("new_code").alias("district"), F.col("year").cast("int").alias("year"))
        .agg(F.count(F.lit(1)).alias("references"))
    )


def column_sets(headers: DataFrame, cmap: CodeMap) -> DataFrame:
    """Whether every file that goes into a merged cell has the columns of the merged table.

    ``headers`` has the ``kind``, ``district``, ``year`` and ``header`` of each file; no rows
    are read, so a column without values counts as present. The merged table has every
    column that any of its constituents has. One row per merged cell and constituent
    with a file: the columns it lacks, and ``ok`` if none.
    """
    files = headers.where("kind is not null and not copy").select(
        "kind", F.col("district").alias("old_code"), "year", "header"
    )
    constituents = files.join(cmap.rows, "old_code")
    merged = constituents.groupBy("kind", "new_code", "year").agg(
        F.array_distinct(F.flatten(F.collect_set("header"))).alias("merged")
    )
    return (
        constituents.join(merged, ["kind", "new_code", "year"])
        .select(
            "kind",
            F.col("new_code").alias("district"),
            "year",
            "ord",
            F.col("old_code").alias("source_district"),
            F.array_sort(F.array_except("merged", "header")).alias("missing_columns"),
        )
        .withColumn("ok", F.size("missing_columns") == 0)
    )


def violating_rows(pop: Population, merged: Mapping[str, DataFrame], cmap: CodeMap) -> DataFrame:
    """The input rows that break each rule: ``kind, district, year, rule, source_district, source_row_pos``.

    A row is named once for each rule it breaks. Where rows break a rule together, by
    sharing an id or by splitting a household over areas, all of them are named.
    """
    cell = ["district", "year"]
    parts = []

    def named(kind: Kind, rule: str, rows: DataFrame) -> None:
        parts.append(
            rows.select(
                F.lit(kind.name).alias("kind"), "district", F.col("year").cast("int"), F.lit(rule).alias("rule"),
                "source_district", F.col("source_row_pos").cast("long").alias("source_row_pos"),
            )
        )

    def sharing(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
        return rows.join(groups.select(*cell, key), [*cell, key], "left_semi")

    for kind in (k for k in KINDS if k.name in merged):
        rows = merged[kind.name]
        for rule, column, values in (
            ("unique_id", kind.id_col, rows.where(F.col(kind.id_col).isNotNull())),
            *([("unique_head", "hrpid", rows.where(F.col("hrpid") != UNASSIGNED))] if kind is HOUSEHOLD_ASSIGNMENT else []),
        ):
            named(kind, rule, sharing(values, values.groupBy(*cell, column).count().where("count > 1"), column))
        below = F.col(kind.id_col) < 0
        if kind.link_col:
            below = below | (F.col(kind.link_col) < UNASSIGNED)
        named(kind, "id_bounds", rows.where(below))
        named(kind, "nulls", rows.where(reduce(or_, (_is_missing(rows, c) for c in pop.table(kind.name).columns))))
        if kind.assigned:
            key = "hrpid" if kind is HOUSEHOLD_ASSIGNMENT else "hid"
            named(kind, "single_area", sharing(rows, area_groups(rows, key).where("areas > 1"), key))
            dangling_source = dangling_rows(pop, kind, cmap, kind.years).select(
                F.col("new_code").alias("_new"), "year", F.col("district").alias("source_district"),
                F.col("row_pos").alias("source_row_pos"),
            )
            named(kind, "references", dangling_source.withColumnRenamed("_new", "district"))
    return reduce(DataFrame.unionByName, parts)
