"""Zero-based position of each row within its cell.

A row's position is the number of rows of the same cell with a smaller
``row_pos``. Rows fall into blocks of consecutive ``row_pos`` values, and a small
table of the blocks gives each its offset within the cell. In a block whose values
follow each other without gap or repetition, as those of a file do, a row's place
is its distance from the first value, so these rows stay where they are. Only the
rows of other blocks are shuffled and ranked, in windows of one block each, so no
window grows with its cell (one district may hold a third of all rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .joins import small_table

BLOCK_BITS = 16
MASK_BITS = 6  # a long marks which of 2 ** 6 values occur


def with_position(
    df: DataFrame,
    cell: Sequence[str] = ("district", "year"),
    order_col: str = "row_pos",
    name: str = "position",
    block_bits: int = BLOCK_BITS,
    reused: bool = False,
) -> DataFrame:
    """``df`` with each row's position as ``name``; if ``reused``, rows are ranked once and written, not for each reader."""
    cell = list(cell)
    value, block = F.col(order_col), F.shiftright(F.col(order_col), block_bits)
    mask_bits = min(MASK_BITS, block_bits)
    bit = F.expr(f"shiftleft(1L, cast(`{order_col}` & {(1 << mask_bits) - 1} as int))")
    marked = df.groupBy(*cell, F.shiftright(value, mask_bits).alias("_few")).agg(
        F.count(F.lit(1)).alias("_rows"), F.bit_or(bit).alias("_mask"), F.min(value).alias("_low"), F.max(value).alias("_high")
    )
    rows, length = F.sum("_rows"), F.max("_high") - F.min("_low") + 1
    sizes = marked.groupBy(*cell, F.shiftright("_few", block_bits - mask_bits).alias("_block")).agg(
        rows.alias("_block_rows"),
        F.min("_low").alias("_first"),
        ((rows == length) & (F.sum(F.bit_count("_mask")) == length)).alias("_gapless"),
    )
    before = Window.partitionBy(*cell).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = small_table(sizes.select(
        *cell, "_block", "_first", "_gapless", F.coalesce(F.sum("_block_rows").over(before), F.lit(0)).alias("_block_start")
    ))

    def placed(rows: DataFrame, place: Column) -> DataFrame:
        return rows.withColumn(name, (F.col("_block_start") + place).cast("long")).drop(
            "_block", "_first", "_gapless", "_block_start"
        )

    located = df.withColumn("_block", block).join(blocks, [*cell, "_block"])
    out = placed(located.where("_gapless"), value - F.col("_first"))
    if blocks.where("not _gapless").isEmpty():
        return out
    in_block = Window.partitionBy(*cell, "_block").orderBy(order_col)
    ranked = placed(located.where("not _gapless"), F.rank().over(in_block) - 1)
    return out.unionByName(stored(ranked) if reused else ranked)
