"""Ids looked up for merged rows."""

from pyspark.sql import functions as F

from districtflow.operators.rekey import remap


def test_only_rows_of_later_constituents_are_looked_up(spark):
    rows = spark.range(0, 80, 1, 4).select(
        F.lit("N").alias("new_code"), F.when(F.col("id") % 2 == 0, "A").otherwise("B").alias("district"), F.lit(2020).alias("year"),
        (F.col("id") % 2).alias("ord"), F.col("id").alias("row_pos"),
        F.when(F.col("id") == 3, -1).when(F.col("id") == 5, 999).otherwise(F.col("id")).alias("pid"),
        F.spark_partition_id().alias("home"),
    )
    ids = spark.range(80).select(
        F.lit("N").alias("district"), F.lit(2020).alias("year"), F.lit("B").alias("source_district"), F.col("id").alias("old_id"),
        (F.col("id") + 1000).alias("new_id"),
    )
    found = remap(rows, [("pid", ids.hint("shuffle_merge"), "new")]).withColumn("now", F.spark_partition_id()).collect()
    expected = {i: i if i % 2 == 0 else 1000 + i for i in range(80)} | {3: -1, 5: None}
    assert {r.row_pos: r.new for r in found} == expected and len(found) == 80
    assert all(r.now == r.home for r in found if r.ord == 0)
