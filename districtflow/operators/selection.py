"""Choosing the districts a batch run works on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..errors import NoDistrictSourceError


def select_districts(
    targets: DataFrame | None,
    codes: Sequence[str] | None = None,
    use_table: bool = True,
    spark: SparkSession | None = None,
) -> DataFrame:
    """An explicit code list (with its positions), else the table's codes.

    Codes are returned exactly as given; repeats in an explicit list are
    kept. Fails with :class:`NoDistrictSourceError` when no list is given and
    no table is chosen, or when the table has no ``code`` column.
    """
    if codes:
        session = spark or (targets.sparkSession if targets is not None else SparkSession.getActiveSession())
        rows = [(str(c), i) for i, c in enumerate(codes)]
        return session.createDataFrame(rows, "code string, position int")
    if not use_table or targets is None:
        raise NoDistrictSourceError("no district list given and no district table chosen")
    if "code" not in targets.columns:
        raise NoDistrictSourceError("the district table has no code column")
    return targets.select(F.col("code").cast("string"), F.lit(None).cast("int").alias("position"))
