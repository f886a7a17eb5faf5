"""Positions of rows within their cells."""

import pytest

from districtflow.functions.position import with_position

SCHEMA = "district string, year int, row_pos long"


@pytest.mark.parametrize("block_bits", [2, 7])
def test_position_counts_smaller_values(spark, block_bits):
    values = {
        "A": range(300),
        "B": [*range(5, 150), *range(160, 290)],
        "C": [*range(128), 130, 130, 133],
        "D": [0, 1, 1, 3],  # as many rows as values from the first to the last, but one is missing
    }
    rows = [(d, 2020, v) for d, own in values.items() for v in own]
    found = with_position(spark.createDataFrame(rows[::-1], SCHEMA), block_bits=block_bits).collect()
    expected = [(d, v, sum(w < v for w in values[d])) for d, _, v in rows]
    assert sorted((r.district, r.row_pos, r.position) for r in found) == sorted(expected)


def test_rows_in_file_order_are_not_shuffled(spark):
    rows = spark.range(1000).selectExpr("'A' district", "2020 year", "id row_pos")
    plan = with_position(rows)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan
