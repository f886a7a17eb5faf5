"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored

# Lookup-derived tables (district lists, crosswalk, code map, per-cell
# offsets) hold one row per district or per district and year. Up to this
# many rows they are shipped whole to every task; beyond it the join falls
# back to a shuffle, which adaptive execution may still turn into a
# broadcast once it has measured the real size.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def small_table(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Materialise a lookup-sized result as a local table, after a size check.

    Statistics per district and year (row counts, offsets) are tiny but sit
    on top of deep plans over the fact tables. Materialising them once keeps
    later plans shallow. The optimizer doesn't know how small such a table is, so
    it is marked for broadcast; else joins would shuffle the fact table. Beyond
    ``max_rows`` the result is written and stays distributed.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return stored(df)
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
