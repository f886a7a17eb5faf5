"""Releasing finished simulation runs, each district and year on its own merits.

Every current district is a merger of its constituents, unchanged ones of just
themselves. A district-year is released if all its constituents' simulations have
succeeded, none of their tables lacks rows, and no rule is broken. Otherwise it
alone is held back; other years and districts go out.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import SNAPSHOT_YEARS
from ..functions.filenames import country_of
from ..functions.joins import small_table
from ..operators.crosswalk import constituents
from ..operators.rekey import CodeMap, cell_stats
from ..operators.tasks import district_run_status
from ..operators.validate import validate_tables
from ..session import stored
from ..sources.kinds import KINDS
from ..sources.tables import Lookups, Population
from .harmonise import merged_tables
from .publish import publish_country_year


@dataclass(frozen=True)
class Release:
    """What a release did: a row for each district and year, and the broken rules of those held back."""

    report: DataFrame
    held_back: DataFrame


def release_population(
    spark: SparkSession, pop: Population, lookups: Lookups, task_log: DataFrame, output: str
) -> Release:
    """Harmonise, check and publish the snapshot years below ``output`` by country, year and district."""
    members = small_table(constituents(lookups.source_districts, lookups.target_districts, lookups.boundary_changes))
    cmap = CodeMap.of(members.select(F.col("target").alias("new_code"), "ord", F.col("source").alias("old_code")))
    merged = merged_tables(pop, cmap, SNAPSHOT_YEARS)
    rules = stored(validate_tables(pop, merged, cmap, SNAPSHOT_YEARS))

    status = district_run_status(task_log, lookups.source_districts)
    runs = members.join(status, members["source"] == status["district"], "left").groupBy(F.col("target").alias("district"))
    unfinished = runs.agg(F.count_if(~F.col("status").eqNullSafe(F.lit("succeeded"))).alias("unfinished"))
    filled = reduce(
        DataFrame.unionByName,
        (cell_stats(pop.table(k.name), cmap, SNAPSHOT_YEARS).select("old_code", "year").distinct() for k in KINDS),
    ).groupBy(F.col("old_code").alias("source"), "year").agg(F.count(F.lit(1)).alias("tables"))
    years = F.explode(F.array(*map(F.lit, SNAPSHOT_YEARS))).alias("year")
    missing = (
        members.select("target", "source", years)
        .join(filled, ["source", "year"], "left")
        .groupBy(F.col("target").alias("district"), "year")
        .agg(F.sum(len(KINDS) - F.coalesce("tables", F.lit(0))).alias("missing"))
    )
    broken = rules.groupBy("district", "year").agg(F.sum("violations").alias("violations"))
    counts = ("unfinished", "missing", "violations")
    judged = small_table(
        lookups.target_districts.select(F.col("code").alias("district"), years)
        .join(unfinished, "district", "left")
        .join(missing, ["district", "year"], "left")
        .join(broken, ["district", "year"], "left")
        .withColumn("released", F.coalesce(reduce(lambda a, b: a & b, (F.col(c) == 0 for c in counts)), F.lit(False)))
    )
    passed = judged.where("released").select("district", "year")
    released = {name: rows.join(passed, ["district", "year"], "left_semi") for name, rows in merged.items()}
    published = publish_country_year(spark, released, output).groupBy("district", "year").agg(F.sum("rows").alias("rows"))
    report = judged.join(published, ["district", "year"], "left").select(
        country_of("district").alias("country"),
        "district",
        "year",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
        "released",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
    )
    held_back = rules.where("violations > 0").join(judged.where("not released"), ["district", "year"], "left_semi")
    return Release(report, held_back)
