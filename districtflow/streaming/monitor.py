"""Live views of a batch run while observations and listings stream in.

The jobs keep their state in Spark's state store (checkpointed), so a
restarted query resumes where it stopped without counting anything twice,
and results do not depend on the order rows arrive in:

* task monitoring keeps, per task, the greatest observation (``max`` over
  a struct is order-independent and ignores repeats) and counts tasks per
  job and phase;
* download progress drops repeated listing entries, then counts files per
  top-level folder.

* readiness keeps each district's deciding observation, so a later failed
  resubmission takes an earlier answer back.

Each micro-batch's complete result is written beside the earlier ones through
``foreachBatch`` and readers take the latest, so they never find it missing;
rewriting the same batch after a restart changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.joins import small_table
from ..operators.tasks import latest_by, run_status, state_rank


def task_phase(state, exit_code):
    return (
        F.when(state == "completed", F.when(F.coalesce(exit_code == 0, F.lit(False)), "succeeded").otherwise("failed"))
        .otherwise(state)
    )


def latest_per_task(log: DataFrame) -> DataFrame:
    """State and exit code of every task's current observation, as a (streaming) aggregation.

    The state store keeps these two and what orders them, not the long error texts.
    """
    order = F.struct(
        F.col("reported_at").alias("_t"), state_rank().alias("_r"), F.col("exit_code"), F.col("state"),
    )
    return log.groupBy("job_id", "task_id").agg(F.max(order).alias("_obs"))


def phase_counts(tasks: DataFrame) -> DataFrame:
    phase = task_phase(F.col("_obs.state"), F.col("_obs.exit_code"))
    return tasks.groupBy("job_id", phase.alias("phase")).agg(F.count(F.lit(1)).alias("tasks")).select(
        "job_id", "phase", F.col("tasks").cast("long")
    )


def _keep_result(path: str, result: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """Write each micro-batch's result as one file in a folder of its own; see :func:`read_result`."""

    def write(batch: DataFrame, batch_id: int) -> None:
        result(batch).coalesce(1).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete result of a monitor, also while it is running."""
    results = spark.read.parquet(path)
    return results.where(F.col("batch") == results.agg(F.max("batch")).first()[0]).drop("batch")


def _stream(spark: SparkSession, folder: str, pattern: str, files_per_trigger: int) -> DataFrame:
    """Parquet files and tables named like ``pattern`` in ``folder``, with what arrives there, as a stream."""
    source = f"{folder.rstrip('/')}/{pattern}"
    return (
        spark.readStream.schema(spark.read.parquet(source).schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source)
    )


def monitor_task_states(spark: SparkSession, folder: str, pattern: str, checkpoint: str, result: str,
                        files_per_trigger: int = 1) -> StreamingQuery:
    """Start the task monitor over task-log files named ``pattern`` arriving in ``folder``."""
    stream = _stream(spark, folder, pattern, files_per_trigger)
    per_task = latest_per_task(stream)
    return (
        per_task.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_keep_result(result, phase_counts))
        .trigger(availableNow=True)
        .start()
    )


def folder_progress(listing: DataFrame, root: str) -> DataFrame:
    """Files, completeness markers and latest time per top-level folder."""
    rows = listing.filter(F.col("root") == root).dropDuplicates(["root", "rel_path", "entry_type"])
    top_dir = (F.col("entry_type") == "dir") & ~F.col("rel_path").contains("/")
    below = (F.col("entry_type") == "file") & F.col("rel_path").contains("/")
    return rows.groupBy(F.substring_index("rel_path", "/", 1).alias("folder")).agg(
        F.max(top_dir.cast("int")).alias("_listed"),
        F.count(F.when(below, 1)).alias("files"),
        F.max(F.when(below, F.col("modified_at"))).alias("last_modified"),
    )


def progress_result(progress: DataFrame, expected: int) -> DataFrame:
    return progress.filter(F.col("_listed") == 1).select(
        "folder", F.col("files").cast("long"), (F.col("files") >= expected).alias("complete"), "last_modified"
    )


def stream_download_progress(spark: SparkSession, folder: str, pattern: str, root: str, expected: int,
                             checkpoint: str, result: str, files_per_trigger: int = 1) -> StreamingQuery:
    """Start the download-progress tracker over listing files named ``pattern`` arriving in ``folder``."""
    stream = _stream(spark, folder, pattern, files_per_trigger)
    return (
        folder_progress(stream, root)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_keep_result(result, lambda progress: progress_result(progress, expected)))
        .trigger(availableNow=True)
        .start()
    )


def ready_districts(latest: DataFrame, members: DataFrame, targets: DataFrame) -> DataFrame:
    """Which target districts can be harmonised, because every constituent's latest task succeeded.

    ``latest`` has each simulated district's deciding observation; ``members`` tells the
    constituents (``source``) of each ``target``. Districts without constituents are never ready.
    """
    seen = latest.select(F.col("district").alias("source"), run_status(F.col("state"), F.col("exit_code")).alias("status"), "reported_at")
    per_target = (
        members.select("target", "source").distinct()
        .join(seen, "source", "left")
        .groupBy(F.col("target").alias("district"))
        .agg(
            F.count(F.lit(1)).alias("constituents"),
            F.count_if(F.col("status") == "succeeded").alias("succeeded"),
            F.max("reported_at").alias("latest"),
        )
    )
    ready = F.coalesce(F.col("succeeded") == F.col("constituents"), F.lit(False))
    none = F.lit(0).cast("long")
    return targets.select(F.col("code").alias("district")).distinct().join(per_target, "district", "left").select(
        "district",
        F.coalesce("constituents", none).alias("constituents"),
        F.coalesce("succeeded", none).alias("succeeded"),
        ready.alias("ready"),
        F.when(ready, F.col("latest")).alias("ready_at"),
    )


def stream_ready_districts(spark: SparkSession, folder: str, pattern: str, members: DataFrame, targets: DataFrame,
                           checkpoint: str, result: str, files_per_trigger: int = 1) -> StreamingQuery:
    """Start telling, from task-log files named ``pattern`` arriving in ``folder``, which districts are ready."""
    log = _stream(spark, folder, pattern, files_per_trigger).drop("failure_info", "node_id")
    members, targets = small_table(members.select("target", "source")), small_table(targets.select("code"))
    return (
        latest_by(log, ["district"])
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_keep_result(result, lambda latest: ready_districts(latest, members, targets)))
        .trigger(availableNow=True)
        .start()
    )
