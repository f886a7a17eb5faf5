"""Access to the stored tables of one data set.

Every table lives at ``{base}/{name}.parquet``. Readers return lazy
DataFrames, so filters and column selections made later reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Population:
    """The four population tables of a data set."""

    person_projection: DataFrame
    household_projection: DataFrame
    person_assignment: DataFrame
    household_assignment: DataFrame

    def table(self, kind: str) -> DataFrame:
        return getattr(self, kind)


@dataclass(frozen=True)
class Lookups:
    """Source district list, target district list and the crosswalk."""

    source_districts: DataFrame
    target_districts: DataFrame
    boundary_changes: DataFrame


def read_population(spark: SparkSession, base: str) -> Population:
    return Population(
        person_projection=read_table(spark, base, "person_projection"),
        household_projection=read_table(spark, base, "household_projection"),
        person_assignment=read_table(spark, base, "person_assignment"),
        household_assignment=read_table(spark, base, "household_assignment"),
    )


def read_lookups(spark: SparkSession, base: str) -> Lookups:
    return Lookups(
        source_districts=read_table(spark, base, "source_districts"),
        target_districts=read_table(spark, base, "target_districts"),
        boundary_changes=read_table(spark, base, "boundary_changes"),
    )
