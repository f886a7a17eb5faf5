"""Joins across the linked tables of harmonised output, on merged ids."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import UNASSIGNED
from ..functions.joins import small_table


def people_with_households(people: DataFrame, households: DataFrame) -> DataFrame:
    """Each assigned person with the attributes of the household it links to.

    One row per (person, matching household); a person whose link is
    ``-1``, null or matches nothing gives one row with null attributes.
    People without a usable link skip the join, so they never gather on one
    task.
    """
    link = F.col("hid")
    p = people.select("district", "year", "row_pos", "pid", "hid")
    hh = households.select(
        "district", "year", "hid", "tenure", "dwelling_type", F.col("area").alias("household_area")
    )
    linked = p.filter(link.isNotNull() & (link != UNASSIGNED)).join(hh, ["district", "year", "hid"], "left")
    unlinked = p.filter(link.isNull() | (link == UNASSIGNED)).select(
        *p.columns,
        F.lit(None).cast("int").alias("tenure"),
        F.lit(None).cast("int").alias("dwelling_type"),
        F.lit(None).cast("string").alias("household_area"),
    )
    return linked.unionByName(unlinked).select(
        "district", F.col("year").cast("int"), F.col("row_pos").cast("long"), F.col("pid").cast("long"),
        F.col("hid").cast("long"), F.col("tenure").cast("int"), F.col("dwelling_type").cast("int"), "household_area",
    )


def household_heads(people: DataFrame, households: DataFrame) -> DataFrame:
    """Each household with the age and sex of its head person.

    People are reduced to one row per (district, year, pid) first, taking
    the row with the smallest ``row_pos``, so the join is one-to-one.
    """
    heads = people.filter(F.col("pid").isNotNull()).groupBy("district", "year", F.col("pid").alias("hrpid")).agg(
        F.min_by(F.struct("age", "sex"), "row_pos").alias("_head")
    )
    head = F.col("hrpid")
    hh = households.select("district", "year", "row_pos", "hid", "hrpid")
    linked = hh.filter(head.isNotNull() & (head != UNASSIGNED)).join(heads, ["district", "year", "hrpid"], "left")
    unlinked = hh.filter(head.isNull() | (head == UNASSIGNED)).withColumn(
        "_head", F.lit(None).cast("struct<age:int,sex:int>")
    )
    return linked.unionByName(unlinked).select(
        "district", F.col("year").cast("int"), F.col("row_pos").cast("long"), F.col("hid").cast("long"),
        F.col("hrpid").cast("long"), F.col("_head.age").cast("int").alias("head_age"),
        F.col("_head.sex").cast("int").alias("head_sex"),
    )


def household_rosters(people: DataFrame, households: DataFrame) -> DataFrame:
    """Each household with the ids and ages of its members, in the order of the people's file.

    Null ids and ages keep their place. A household without members, or whose id is null
    or ``-1``, has two empty lists. Households that share an id each list all its members.
    """
    hid = F.col("hid")
    members = (
        people.filter(hid.isNotNull() & (hid != UNASSIGNED))
        .groupBy("district", "year", "hid")
        .agg(F.sort_array(F.collect_list(F.struct("row_pos", "pid", "age"))).alias("_m"))
    )
    listed = F.coalesce(F.array_contains("members", F.col("hrpid")), F.lit(False)) & (F.col("hrpid") != UNASSIGNED)
    return (
        households.select("district", "year", "row_pos", "hid", "hrpid", "area")
        .join(members, ["district", "year", "hid"], "left")
        .select(
            "district", F.col("year").cast("int").alias("year"), "row_pos", "hid", "hrpid", "area",
            F.coalesce("_m.pid", F.array().cast("array<bigint>")).alias("members"),
            F.coalesce("_m.age", F.array().cast("array<int>")).alias("ages"),
        )
        .withColumn("head_listed", F.coalesce(listed, F.lit(False)))
    )


def people_without_household(people: DataFrame, households: DataFrame) -> DataFrame:
    """People whose link is ``-1`` or null, or names no household of their district and year.

    Only the distinct links are compared with the households, not the people's whole rows.
    """
    key, hid = ["district", "year", "hid"], F.col("hid")
    linked = hid.isNotNull() & (hid != UNASSIGNED)
    lost = people.filter(linked).select(*key).distinct().join(households.select(*key), key, "left_anti")
    lost = small_table(lost.select(*(F.col(c).alias(f"_{c}") for c in key)))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key))
    return people.filter(~linked).unionByName(people.filter(linked).join(lost, same, "left_semi"))
