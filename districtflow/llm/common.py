"""Small helpers that the operators of this package share."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

# Words are runs of anything but the ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A column that is named several times, or inside a lambda, may be computed
    again at each place. Binding it to a lambda's argument prevents that.
    """
    return F.transform(F.array(value), body)[0]


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a table below the shared checkpoint folder, and read from there.

    That cuts the lineage, survives the loss of executors and tells the optimizer
    the real size. (After ``checkpoint()`` it goes on with the estimate, which grows
    beyond all bounds where a loop joins a table with itself.)
    """
    path = f"{checkpoint_dir(df.sparkSession)}/tables/{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_totals(
    df: DataFrame, group: list[str], piece: str, order: list[Column], size: str, count: str = "before_rows",
    total: str = "before_size",
) -> DataFrame:
    """Add the rows and the summed ``size`` that come before each row of its group.

    Rows are ordered by ``piece``, then by ``order`` (ties must be equal rows).
    Each window holds one piece; only the totals of the pieces, one row each,
    are summed over a whole group. So a group of any size is spread over the
    cluster as long as its pieces are small. Groups may be null.
    """
    name = "_totals_"
    keys = [F.col(c).alias(f"{name}{i}") for i, c in enumerate([*group, piece])]
    names = [f"{name}{i}" for i in range(len(keys))]
    earlier = Window.partitionBy(*names[:-1]).orderBy(names[-1]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"), F.sum(size).alias("_size"))
        .select(
            *names,
            F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows"),
            F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_size"),
        )
    )
    within = Window.partitionBy(*group, piece).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    same = [F.col(c).eqNullSafe(F.col(n)) for c, n in zip([*group, piece], names, strict=True)]
    condition = same[0]
    for one in same[1:]:
        condition &= one
    return (
        df.withColumn(count, F.count(F.lit(1)).over(within))
        .withColumn(total, F.coalesce(F.sum(size).over(within), F.lit(0)))
        .join(offsets, condition)
        .withColumn(count, F.col(count) + F.col("_rows"))
        .withColumn(total, F.col(total) + F.col("_size"))
        .drop(*names, "_rows", "_size")
    )


def broadcast_up_to(df: DataFrame, most_rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has ``most_rows`` rows at most; else as it is, to be shuffled."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df
