"""Merge predecessor districts into changed districts.

Projected tables have only their own id rewritten. Assigned tables have
their own id and their link rewritten through the maps built from the
projected tables of the same district and year. Merged rows are numbered
``row_pos = 0, 1, ...`` in the order (constituent, position in its file).
Every input column is kept; ``source_district`` and ``source_row_pos``
record where each row came from.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.joins import small_table
from ..session import stored
from ..sources.kinds import Kind
from ..sources.tables import Population
from .rekey import CodeMap, constituent_offsets, id_map, recoded, remap

PROVENANCE = ("source_district", "source_row_pos")


def _output(rows: DataFrame, columns: Sequence[str], kind: Kind, new_id: str, new_link: str | None) -> DataFrame:
    replaced = {
        "district": F.col("new_code"),
        "row_pos": (F.col("out_start") + F.col("position")).cast("long"),
        kind.id_col: F.col(new_id).cast("long"),
    }
    if kind.link_col and new_link:
        replaced[kind.link_col] = F.col(new_link).cast("long")
    cols = [replaced.get(c, F.col(c)).alias(c) for c in columns]
    return rows.select(
        *cols, F.col("district").alias("source_district"), F.col("row_pos").alias("source_row_pos")
    )


def merge_projection(table: DataFrame, kind: Kind, cmap: CodeMap, years: Sequence[int] | None = None) -> DataFrame:
    """Merged projected table of every changed district and year."""
    years = kind.years if years is None else years
    rows = recoded(table, cmap, years)
    starts = (
        constituent_offsets(table, kind.id_col, cmap, years)
        .filter(F.col("ord") > 0)
        .select("new_code", "year", "ord", "start")
    )
    # A repeated id takes the new id of its last position. Only ids that do repeat
    # are joined back, which are few in any sound simulation.
    cell_id = ["new_code", "district", "year", kind.id_col]
    last = rows.filter(F.col("ord") > 0).groupBy(*cell_id).agg(F.max("position").alias("_last"), F.count(F.lit(1)).alias("_n"))
    last = small_table(last.filter("_n > 1").select(*[F.col(c).alias(f"_l_{c}") for c in cell_id], "_last"))
    same = reduce(and_, (rows[c].eqNullSafe(last[f"_l_{c}"]) for c in cell_id))
    new_id = F.coalesce(F.col("start") + F.coalesce("_last", "position"), kind.id_col)
    merged = rows.join(last, same, "left").join(starts, ["new_code", "year", "ord"], "left").withColumn("_new_id", new_id)
    return _output(merged, table.columns, kind, "_new_id", None)


def assignment_maps(pop: Population, cmap: CodeMap, years: Sequence[int]) -> dict[str, DataFrame]:
    """Person and household id maps of later constituents, from projections."""
    from ..sources.kinds import HOUSEHOLD_PROJECTION, PERSON_PROJECTION

    return {
        "person": stored(id_map(pop.person_projection, PERSON_PROJECTION, cmap, years, later_only=True)),
        "household": stored(id_map(pop.household_projection, HOUSEHOLD_PROJECTION, cmap, years, later_only=True)),
    }


def merge_assignment(
    table: DataFrame,
    kind: Kind,
    cmap: CodeMap,
    maps: dict[str, DataFrame],
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Merged assigned table: own id and link re-keyed with the shared maps."""
    years = kind.years if years is None else years
    changes = [(kind.id_col, maps[kind.id_kind], "_new_id"), (kind.link_col, maps[kind.link_kind], "_new_link")]
    rows = remap(recoded(table, cmap, years), changes)
    return _output(rows, table.columns, kind, "_new_id", "_new_link")


def contract_view(merged: DataFrame, kind: Kind, with_link: bool = True) -> DataFrame:
    """The key columns of a merged or harmonised table, named generically."""
    cols = [
        F.lit(kind.name).alias("kind"),
        F.col("district"),
        F.col("year").cast("int").alias("year"),
        F.col("row_pos").cast("long").alias("row_pos"),
        F.col(kind.id_col).cast("long").alias("id"),
    ]
    if with_link:
        link = F.col(kind.link_col) if kind.link_col else F.lit(None)
        cols.append(link.cast("long").alias("link"))
    cols += [F.col("source_district"), F.col("source_row_pos").cast("long").alias("source_row_pos")]
    return merged.select(*cols)
