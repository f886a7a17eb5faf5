"""Streaming monitors give the batch answer whatever the arrival order, and
resume from their checkpoint without counting anything twice."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from districtflow.operators import audit, tasks
from districtflow.streaming import monitor


def split_files(df, folder, name, parts):
    """Write ``df`` as several files in a shuffled order, with repeats."""
    shuffled = df.unionByName(df.limit(5)).withColumn("_r", F.rand(7)).orderBy("_r").drop("_r")
    for i, chunk in enumerate(shuffled.randomSplit([1.0] * parts, seed=11)):
        chunk.coalesce(1).write.parquet(f"{folder}/_tmp_{i}")
        # Spark names the file itself; rename it into the watched folder.
        src = glob.glob(f"{folder}/_tmp_{i}/*.parquet")[0]
        os.replace(src, f"{folder}/{name}-{i:02d}.parquet")


def batch_phase_counts(log):
    latest = tasks.latest_task_state(log)
    return sorted(
        tuple(r)
        for r in latest.groupBy("job_id", monitor.task_phase(F.col("state"), F.col("exit_code")).alias("phase"))
        .count()
        .collect()
    )


@pytest.fixture(scope="module")
def log(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/task_states.parquet")


def test_task_monitor_matches_batch_and_resumes(spark, log, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    split_files(log, str(src), "task_states", 4)
    cp, res = str(tmp_path / "cp"), str(tmp_path / "res")
    monitor.monitor_task_states(spark, str(src), "task_states-0[01].parquet", cp, res).awaitTermination()
    # Restart with the same checkpoint once the remaining files are visible.
    monitor.monitor_task_states(spark, str(src), "task_states-*.parquet", cp, res).awaitTermination()
    got = sorted(tuple(r) for r in monitor.read_result(spark, res).collect())
    assert got == batch_phase_counts(log)


def test_download_progress_matches_batch(spark, data_root, tmp_path):
    listing = spark.read.parquet(f"{data_root}/sf0.01/file_listing.parquet")
    root = "/srv/popsim/downloads/batch-2026-05-11-09-30-12"
    src = tmp_path / "in"
    src.mkdir()
    split_files(listing, str(src), "file_listing", 3)
    cp, res = str(tmp_path / "cp"), str(tmp_path / "res")
    monitor.stream_download_progress(spark, str(src), "file_listing-*.parquet", root, 69, cp, res).awaitTermination()
    got = {r.folder: (r.files, r.complete) for r in monitor.read_result(spark, res).collect()}
    counts = audit.audit_file_counts(listing, root, expected=-1)
    want = {r.folder: (r.files, r.files >= 69) for r in counts.collect()}
    assert got == want
