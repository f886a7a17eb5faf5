"""Joins with small tables."""

from districtflow.functions.joins import small_table


def test_small_tables_are_broadcast(spark):
    rows = spark.range(1000)
    plan = rows.join(small_table(rows.limit(3)), "id")._jdf.queryExecution().executedPlan().toString()
    assert "BuildRight" in plan
