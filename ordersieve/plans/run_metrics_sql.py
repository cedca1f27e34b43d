"""DuckDB SQL equivalents of the ``run_metrics`` reports."""

_MEASURES = "launch_ms duration_ms gc_ms input_bytes shuffle_read_bytes shuffle_write_bytes spill_bytes".split()
_SETTINGS = "cores_per_worker memory_gb shuffle_partitions worker_count".split()
_COSTS = "task_count elapsed_ms spill_bytes gc_ms busiest_share".split()

_CLAMPED_MEASURES = ", ".join(f"greatest({name}, 0) AS {name}" for name in _MEASURES)
_ATTEMPTS = (
    f"attempts AS (SELECT DISTINCT * REPLACE ({_CLAMPED_MEASURES}) FROM task_metrics)"
)
_ELAPSED_MS = "max(launch_ms + duration_ms) - min(launch_ms)"

SLOW_STAGE_DIAGNOSIS = f"""
WITH {_ATTEMPTS},
stages AS (
    SELECT run_id, stage_no, count(*) FILTER (ok) AS task_count,
           coalesce(list_sort(list(duration_ms) FILTER (ok))[(task_count + 1) // 2], 0) AS median_ms,
           max(if(ok, duration_ms, 0)) AS max_ms, sum(if(ok, duration_ms, 0))::BIGINT AS total_ms,
           sum(if(ok, gc_ms, 0))::BIGINT AS gc_ms,
           sum(if(ok, input_bytes + shuffle_read_bytes, 0))::BIGINT AS read_bytes,
           sum(if(ok, spill_bytes, 0))::BIGINT AS spill_bytes, bool_or(status = 'out_of_memory') AS ran_out
    FROM (SELECT *, status = 'success' AS ok FROM attempts) GROUP BY run_id, stage_no)
SELECT stages.* EXCLUDE (ran_out),
       CASE WHEN max_ms > 10000 AND max_ms > 5 * median_ms THEN 'salting'
            WHEN read_bytes > task_count * 268435456 THEN 'more_partitions'
            WHEN ran_out OR 10 * spill_bytes > read_bytes OR 10 * gc_ms > total_ms THEN 'more_memory'
            WHEN task_count > 2::BIGINT * worker_count * cores_per_worker
            THEN if(median_ms < 200, 'fewer_partitions', 'more_workers') ELSE 'none' END AS advice
FROM stages LEFT JOIN job_runs USING (run_id)
"""

TUNING_RUN_COMPARISON = f"""
WITH {_ATTEMPTS},
stages AS (
    SELECT run_id, stage_no, count(DISTINCT task_no) AS task_count, {_ELAPSED_MS} AS elapsed_ms,
           sum(spill_bytes)::BIGINT AS spill_bytes, sum(gc_ms)::BIGINT AS gc_ms, max(peers) / count(*) AS busiest_share
    FROM (SELECT *, count(*) OVER (PARTITION BY run_id, stage_no, executor_no) AS peers FROM attempts)
    GROUP BY run_id, stage_no),
experiments AS (
    SELECT DISTINCT tuned.run_id, stage_no, tuned.baseline_run_id,
           {" || ".join(f"if(tuned.{name} IS DISTINCT FROM base.{name}, ['{name}'], [])" for name in _SETTINGS)}
           AS changed_settings
    FROM job_runs AS tuned JOIN job_runs AS base ON tuned.baseline_run_id = base.run_id
    JOIN stages ON stages.run_id IN (tuned.run_id, base.run_id))
SELECT experiments.*, {", ".join(f"tuned.{name}" for name in _COSTS)},
       {", ".join(f"base.{name} AS base_{name}" for name in _COSTS)},
       base.elapsed_ms / nullif(tuned.elapsed_ms, 0) AS speedup
FROM experiments
LEFT JOIN stages AS tuned ON tuned.run_id = experiments.run_id AND tuned.stage_no = experiments.stage_no
LEFT JOIN stages AS base ON base.run_id = baseline_run_id AND base.stage_no = experiments.stage_no
"""

SLOW_ACTION_REPORT = f"""
WITH {_ATTEMPTS},
spanned AS (
    SELECT *, max(launch_ms + duration_ms) OVER stage - min(launch_ms) OVER stage AS stage_ms,
           bool_or(status = 'success') OVER (PARTITION BY run_id, action, stage_no, task_no) AS task_succeeded
    FROM attempts WINDOW stage AS (PARTITION BY run_id, action, stage_no)),
actions AS (
    SELECT run_id, action, {_ELAPSED_MS} AS elapsed_ms, count(DISTINCT stage_no) AS stage_count,
           bool_and(task_succeeded) AS succeeded,
           first([stage_no, stage_ms, task_no, duration_ms] ORDER BY stage_ms DESC, stage_no, duration_ms DESC, task_no)
           AS slowest
    FROM spanned GROUP BY run_id, action)
SELECT run_id, action,
       row_number() OVER (PARTITION BY run_id ORDER BY elapsed_ms DESC, action NULLS LAST)::INT AS rank_no,
       elapsed_ms, stage_count, succeeded, slowest[1] AS slowest_stage_no, slowest[2] AS slowest_stage_ms,
       slowest[3] AS slowest_task_no, slowest[4] AS slowest_task_ms
FROM actions
"""

EXECUTOR_HEALTH = f"""
WITH {_ATTEMPTS},
placed AS (SELECT *, launch_ms + duration_ms AS end_ms FROM attempts WHERE executor_no IS NOT NULL),
measured AS (
    SELECT *, max(end_ms) OVER (PARTITION BY run_id) - min(launch_ms) OVER (PARTITION BY run_id) AS run_ms,
           greatest(end_ms - greatest(launch_ms, max(end_ms) OVER earlier), 0) AS newly_covered_ms,
           (SELECT count(*) FROM placed AS other
            WHERE other.run_id = placed.run_id AND other.executor_no = placed.executor_no
              AND other.launch_ms <= placed.launch_ms AND placed.launch_ms < other.end_ms) AS running
    FROM placed
    WINDOW earlier AS (
        PARTITION BY run_id, executor_no ORDER BY launch_ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT run_id, executor_no, count(*) AS attempt_count,
       count(*) FILTER (status IN ('failed', 'out_of_memory')) AS failed_count, sum(duration_ms)::BIGINT AS total_ms,
       sum(gc_ms)::BIGINT AS gc_ms, sum(shuffle_read_bytes)::BIGINT AS shuffle_read_bytes,
       sum(shuffle_write_bytes)::BIGINT AS shuffle_write_bytes,
       sum(duration_ms) / nullif(avg(sum(duration_ms)) OVER (PARTITION BY run_id), 0) AS load_ratio,
       max(running) AS peak_tasks, (max(run_ms) - sum(newly_covered_ms))::BIGINT AS idle_ms
FROM measured GROUP BY run_id, executor_no
"""
