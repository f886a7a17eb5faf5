"""Merged rows under the districts and ids that they had before the merger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import UNASSIGNED
from ..functions.joins import small_table
from ..session import stored
from ..sources.kinds import HOUSEHOLD_PROJECTION, PERSON_PROJECTION, Kind
from ..sources.tables import Population
from .rekey import CodeMap, id_ranges, recoded


def former_ids(pop: Population, cmap: CodeMap, years: tuple[int, ...]) -> dict[str, tuple[DataFrame, DataFrame]]:
    """For people and households, the ranges of ids that were kept and the former id of every other one."""
    found = {}
    for kind in (PERSON_PROJECTION, HOUSEHOLD_PROJECTION):
        table = pop.table(kind.name)
        ranges = small_table(id_ranges(table, kind, cmap, years).select("district", "year", "ord", "source_district", "first_id", "last_id"))
        starts = ranges.where("ord > 0").select(F.col("district").alias("new_code"), "year", "ord", "first_id")
        given = recoded(table, cmap, years).join(starts, ["new_code", "year", "ord"]).select(
            F.col("new_code").alias("_to"), F.col("year").alias("_year"), (F.col("first_id") + F.col("position")).alias("_id"),
            F.struct(F.col("district").alias("source_district"), F.col(kind.id_col).alias("id")).alias("_given"),
        )
        found[kind.id_kind] = ranges.where("ord = 0").drop("ord"), stored(given)
    return found


def _with_former(rows: DataFrame, column: str, former: tuple[DataFrame, DataFrame], into: str) -> DataFrame:
    """Add the struct ``into`` with the ``source_district`` and former ``id`` of ``column``; null if it is in no range."""
    kept, given = former
    value = F.col(column)
    # Values that can't be found take a key of their own, so that they don't pile up in one task.
    key = F.when(value >= 0, value).otherwise(-2 - F.col("row_pos"))
    joined = rows.join(kept, ["district", "year"], "left").withColumn("_key", key).join(
        given, (F.col("district") == F.col("_to")) & (F.col("year") == F.col("_year")) & (F.col("_key") == F.col("_id")), "left"
    )
    own = F.struct("source_district", value.cast("long").alias("id"))
    former_id = F.when(value.between(F.col("first_id"), F.col("last_id")), own).otherwise(F.col("_given"))
    return joined.withColumn(into, former_id).drop("source_district", "first_id", "last_id", "_key", "_to", "_year", "_id", "_given")


def restored(merged: DataFrame, kind: Kind, former: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """A merged assigned table with the ``source_district``, ``former_id`` and ``former_link`` of each row.

    Needs nothing but merged ids: they lie in ranges that tell the constituent. Links of
    ``-1`` stay; null, and ids in no range, give null.
    """
    rows = _with_former(merged, kind.id_col, former[kind.id_kind], "_own")
    rows = _with_former(rows, kind.link_col, former[kind.link_kind], "_link")
    link = F.when(F.col(kind.link_col) == UNASSIGNED, F.col(kind.link_col)).otherwise(F.col("_link.id"))
    return rows.select(
        *merged.columns, F.col("_own.source_district").alias("source_district"), F.col("_own.id").alias("former_id"),
        link.cast("long").alias("former_link"),
    )
