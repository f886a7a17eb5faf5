"""Reductions of the batch-run task log.

The log holds one row per observation of a simulation task. Rows arrive out
of order and can repeat, so every reduction picks, per task or district, the
observation with the greatest ``reported_at`` (ties: the later state, then
the larger exit code) with a single ``max`` over a struct: a partial
aggregation with no window and no sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.joins import broadcast_if_small

OBSERVATION = ("job_id", "task_id", "district", "state", "exit_code", "node_id", "started_at", "ended_at",
               "reported_at", "failure_info")


def state_rank(state: Column | str = "state") -> Column:
    """Order of task states: active < running < completed; others lowest."""
    s = F.col(state) if isinstance(state, str) else state
    return F.when(s == "active", 0).when(s == "running", 1).when(s == "completed", 2)


def latest_by(df: DataFrame, keys: list[str], extra_aggs: list[Column] | None = None) -> DataFrame:
    """The current observation of each group, whatever order the rows come in."""
    present = [c for c in OBSERVATION if c in df.columns]
    order = F.struct(
        F.col("reported_at").alias("_t"),
        state_rank().alias("_r"),
        F.col("exit_code").alias("_e"),
        *[F.col(c).alias(c) for c in present if c not in keys],
    )
    out = df.groupBy(*keys).agg(F.max(order).alias("_obs"), *(extra_aggs or []))
    return out.select(*keys, *[F.col(f"_obs.{c}").alias(c) for c in present if c not in keys],
                      *[c for c in out.columns if c not in keys and c != "_obs"])


def latest_task_state(log: DataFrame) -> DataFrame:
    """The current observation of every (job_id, task_id)."""
    out = latest_by(log, ["job_id", "task_id"])
    return out.select("job_id", "task_id", "district", "state", "exit_code", "started_at", "ended_at", "reported_at")


def run_status(state: Column, exit_code: Column) -> Column:
    return (
        F.when(state.isNull(), "not_submitted")
        .when((state == "completed") & (exit_code == 0), "succeeded")
        .when(state == "completed", "failed")
        .otherwise("unfinished")
    )


def district_run_status(log: DataFrame, sources: DataFrame) -> DataFrame:
    """Outcome of each district's most recent task across all batch jobs."""
    latest = latest_by(log, ["district"], [F.count_distinct("job_id").alias("jobs")])
    codes = sources.select(F.col("code").alias("district")).unionByName(latest.select("district")).distinct()
    joined = codes.join(latest, "district", "left")
    return joined.select(
        "district",
        run_status(F.col("state"), F.col("exit_code")).alias("status"),
        F.coalesce("jobs", F.lit(0)).cast("long").alias("jobs"),
        F.col("job_id").alias("last_job_id"),
    )


def _failed(log: DataFrame) -> Column:
    return (F.col("state") == "completed") & F.coalesce(F.col("exit_code") != 0, F.lit(True))


def last_nonblank_line(text: Column | str) -> Column:
    """The last line that is not blank, trimmed; lines split at ``\\n``."""
    text = F.col(text) if isinstance(text, str) else text
    lines = F.transform(
        F.split(text, "\n"), lambda line: F.regexp_replace(F.regexp_replace(line, "\r$", ""), r"^\s+|\s+$", "")
    )
    kept = F.filter(lines, lambda line: line != "")
    return F.try_element_at(kept, F.lit(-1))


def task_failures(log: DataFrame) -> DataFrame:
    """Failed task attempts with the final line of their error text."""
    failed = log.filter(_failed(log))
    latest = latest_by(failed, ["job_id", "task_id"])
    return latest.select(
        "job_id", "task_id", "district", "exit_code", "ended_at",
        last_nonblank_line("failure_info").alias("last_line"),
    )


def task_runtimes(log: DataFrame) -> DataFrame:
    """Run time in hours of every finished task attempt."""
    done = log.filter(
        (F.col("state") == "completed") & F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
    )
    latest = latest_by(done, ["job_id", "task_id"])
    micros = F.unix_micros("ended_at") - F.unix_micros("started_at")
    return latest.select(
        "job_id", "task_id", "district", "node_id",
        F.coalesce(F.col("exit_code") == 0, F.lit(False)).alias("succeeded"),
        (micros / F.lit(3_600_000_000.0)).alias("hours"),
    )


def districts_to_rerun(status: DataFrame, sources: DataFrame, folder_files: DataFrame, expected: int) -> DataFrame:
    """Source districts to resubmit: task not succeeded or output incomplete."""
    src = broadcast_if_small(sources.select(F.col("code").alias("district")))
    joined = (
        status.join(src, "district", "left_semi")
        .join(folder_files.select(F.col("folder").alias("district"), "files"), "district", "left")
        .withColumn("files", F.coalesce("files", F.lit(0)).cast("long"))
    )
    bad_task = F.col("status") != "succeeded"
    bad_files = F.col("files") != expected
    return joined.filter(bad_task | bad_files).select(
        "district", "status", "files",
        F.when(bad_task & bad_files, "both").when(bad_task, "task").otherwise("files").alias("reason"),
    )


# Reference SQL (DuckDB) for the task-log reductions; the test suite
# compares the operators with it.

_RANKED = """
obs AS (SELECT DISTINCT * FROM task_states),
ranked AS (
  SELECT *, CASE state WHEN 'active' THEN 0 WHEN 'running' THEN 1 WHEN 'completed' THEN 2 END AS r FROM obs
)"""

LATEST_TASK_STATE_SQL = f"""WITH {_RANKED}
SELECT job_id, task_id, district, state, exit_code, started_at, ended_at, reported_at FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id, task_id
                               ORDER BY reported_at DESC, r DESC NULLS LAST, exit_code DESC NULLS LAST,
                                        district DESC NULLS LAST, state DESC NULLS LAST, node_id DESC NULLS LAST, started_at DESC NULLS LAST, ended_at DESC NULLS LAST, failure_info DESC NULLS LAST) AS n
  FROM ranked) WHERE n = 1"""

DISTRICT_RUN_STATUS_SQL = f"""WITH {_RANKED},
latest AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY district
                               ORDER BY reported_at DESC, r DESC NULLS LAST, exit_code DESC NULLS LAST,
                               job_id DESC, task_id DESC, state DESC NULLS LAST, node_id DESC NULLS LAST, started_at DESC NULLS LAST, ended_at DESC NULLS LAST, failure_info DESC NULLS LAST) AS n
  FROM ranked) WHERE n = 1),
jobs AS (SELECT district, count(DISTINCT job_id) AS jobs FROM obs GROUP BY district),
codes AS (SELECT code AS district FROM source_districts UNION SELECT district FROM obs)
SELECT c.district,
  CASE WHEN l.state IS NULL THEN 'not_submitted'
       WHEN l.state = 'completed' AND l.exit_code = 0 THEN 'succeeded'
       WHEN l.state = 'completed' THEN 'failed' ELSE 'unfinished' END AS status,
  coalesce(j.jobs, 0) AS jobs, l.job_id AS last_job_id
FROM codes c LEFT JOIN latest l ON l.district = c.district LEFT JOIN jobs j ON j.district = c.district"""

TASK_RUNTIMES_SQL = f"""WITH {_RANKED}
SELECT job_id, task_id, district, node_id, coalesce(exit_code = 0, false) AS succeeded,
  (epoch_us(ended_at) - epoch_us(started_at)) / 3600000000.0 AS hours
FROM (SELECT *, row_number() OVER (PARTITION BY job_id, task_id ORDER BY reported_at DESC, exit_code DESC NULLS LAST,
                                        district DESC NULLS LAST, state DESC NULLS LAST, node_id DESC NULLS LAST, started_at DESC NULLS LAST, ended_at DESC NULLS LAST, failure_info DESC NULLS LAST) AS n
      FROM ranked WHERE state = 'completed' AND started_at IS NOT NULL AND ended_at IS NOT NULL) WHERE n = 1"""

TASK_FAILURES_SQL = f"""WITH {_RANKED},
failed AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id, task_id ORDER BY reported_at DESC, exit_code DESC NULLS LAST,
                                        district DESC NULLS LAST, state DESC NULLS LAST, node_id DESC NULLS LAST, started_at DESC NULLS LAST, ended_at DESC NULLS LAST, failure_info DESC NULLS LAST) AS n
  FROM ranked WHERE state = 'completed' AND coalesce(exit_code, 1) <> 0) WHERE n = 1),
lines AS (SELECT job_id, task_id,
  list_filter(list_transform(string_split(failure_info, chr(10)),
              lambda x: trim(regexp_replace(x, chr(13) || '$', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))),
              lambda x: x <> '') AS l FROM failed)
SELECT f.job_id, f.task_id, f.district, f.exit_code, f.ended_at,
  CASE WHEN len(l.l) > 0 THEN l.l[-1] END AS last_line
FROM failed f JOIN lines l USING (job_id, task_id)"""

DISTRICTS_TO_RERUN_SQL = f"""WITH status AS ({DISTRICT_RUN_STATUS_SQL}),
files AS (SELECT DISTINCT rel_path FROM file_listing
          WHERE root = '/srv/popsim/downloads/batch-2026-05-11-09-30-12' AND entry_type = 'file'),
x AS (SELECT s.district, s.status,
        (SELECT count(*) FROM files f WHERE starts_with(f.rel_path, s.district || '/')) AS files
      FROM status s WHERE s.district IN (SELECT code FROM source_districts))
SELECT district, status, files,
  CASE WHEN status <> 'succeeded' AND files <> 69 THEN 'both' WHEN status <> 'succeeded' THEN 'task'
       ELSE 'files' END AS reason
FROM x WHERE status <> 'succeeded' OR files <> 69"""

MONITOR_TASK_STATES_SQL = f"""WITH latest AS ({LATEST_TASK_STATE_SQL})
SELECT job_id, CASE WHEN state = 'completed' AND exit_code = 0 THEN 'succeeded'
                    WHEN state = 'completed' THEN 'failed' ELSE state END AS phase, count(*) AS tasks
FROM latest GROUP BY ALL"""
