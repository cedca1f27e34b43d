"""Analyze task metrics from past runs to find bottlenecks and evaluate tuning changes.

Task attempts are deduplicated, and null or negative times and sizes are treated as zero. The log may be heavily skewed
toward one stage, so reports use aggregations; windows only run over a run's stages, actions or executors.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersieve.functions.columns import zero_if_null, total, totals
from ordersieve.operators.joins import broadcast_if_small
from ordersieve.operators.ranking import lower_median, with_running_total
from ordersieve.sources.tables import read_table
from ordersieve.sources.workspace import Scratch, materialize, scratch_space

STAGE_KEYS = ("run_id", "stage_no")
EXECUTOR_KEYS = ("run_id", "executor_no")
SETTINGS = ("cores_per_worker", "memory_gb", "shuffle_partitions", "worker_count")

STRAGGLER_MS, STRAGGLER_FACTOR = 10_000, 5
"""A stage is skewed if its longest task exceeds both this duration and this multiple of the median."""

MAX_TASK_BYTES = 256 * 2**20
MIN_TASK_MS = 200
"""Task sizing thresholds: the maximum average bytes read, and the minimum median duration worth the launch overhead."""


def slow_stage_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose whether each stage of past runs needs salting, more or fewer partitions, more memory or more workers.

    Metrics cover successful attempts only. A stage needs more memory if an attempt ran out of memory, spill exceeds 10%
    of bytes read, or GC exceeds 10% of task time. It is oversubscribed if it has more than two tasks per available core.
    """
    metric_cols = (
        "duration_ms",
        "gc_ms",
        "input_bytes",
        "shuffle_read_bytes",
        "spill_bytes",
    )
    attempts = _read_task_attempts(spark, data_dir, ["stage_no", "status"], metric_cols)
    succeeded = F.col("status") == "success"
    stages = attempts.groupBy(*STAGE_KEYS).agg(
        F.count_if(succeeded).alias("task_count"),
        zero_if_null(F.max(F.when(succeeded, F.col("duration_ms")))).alias("max_ms"),
        total(F.when(succeeded, F.col("duration_ms"))).alias("total_ms"),
        total(F.when(succeeded, F.col("gc_ms"))).alias("gc_ms"),
        total(
            F.when(succeeded, F.col("input_bytes") + F.col("shuffle_read_bytes"))
        ).alias("read_bytes"),
        total(F.when(succeeded, F.col("spill_bytes"))).alias("spill_bytes"),
        F.bool_or(F.col("status") == "out_of_memory").alias("ran_out"),
    )
    medians = lower_median(attempts.where(succeeded), STAGE_KEYS, "duration_ms")
    cores = F.col("worker_count").cast("long") * F.col("cores_per_worker")
    runs = read_table(spark, data_dir, "job_runs").select(
        "run_id", cores.alias("cores")
    )
    joined = stages.join(medians, list(STAGE_KEYS), "left").join(
        broadcast_if_small(runs), "run_id", "left"
    )

    is_oversubscribed = F.expr("task_count > 2 * cores")
    advice = (
        F.when(
            F.expr(
                f"max_ms > greatest({STRAGGLER_MS}, {STRAGGLER_FACTOR} * median_ms)"
            ),
            "salting",
        )
        .when(
            F.col("read_bytes") > F.col("task_count") * MAX_TASK_BYTES,
            "more_partitions",
        )
        .when(
            F.expr("ran_out OR 10 * spill_bytes > read_bytes OR 10 * gc_ms > total_ms"),
            "more_memory",
        )
        .when(
            is_oversubscribed & (F.col("median_ms") < MIN_TASK_MS), "fewer_partitions"
        )
        .when(is_oversubscribed, "more_workers")
        .otherwise("none")
    )
    output_cols = (
        "task_count",
        "median_ms",
        "max_ms",
        "total_ms",
        "gc_ms",
        "read_bytes",
        "spill_bytes",
    )
    return joined.withColumn("median_ms", zero_if_null("duration_ms")).select(
        *STAGE_KEYS, *output_cols, advice.alias("advice")
    )


def tuning_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tuning experiment with its baseline run stage by stage, and list the settings that changed.

    Metrics are null for a run without that stage. ``busiest_share`` is the largest share of attempts on one executor.
    """
    runs = read_table(spark, data_dir, "job_runs")
    baselines = runs.select(
        F.col("run_id").alias("baseline_run_id"), F.struct(*SETTINGS).alias("before")
    )
    changed_settings = (
        F.when(~F.col(name).eqNullSafe(F.col("before")[name]), name)
        for name in SETTINGS
    )
    compared_runs = runs.join(broadcast_if_small(baselines), "baseline_run_id").select(
        F.col("run_id").alias("experiment"),
        "baseline_run_id",
        F.array_compact(F.array(*changed_settings)).alias("changed_settings"),
        F.expr("stack(2, run_id, '', baseline_run_id, 'base_') AS (run_id, side)"),
    )
    stages = _compute_stage_costs(spark, data_dir)
    pivot_exprs = (
        F.max(F.when(F.col("side") == prefix, F.col(name))).alias(prefix + name)
        for prefix in ("", "base_")
        for name in stages.drop(*STAGE_KEYS).columns
    )
    return (
        compared_runs.join(stages, "run_id")
        .groupBy(
            F.col("experiment").alias("run_id"),
            "stage_no",
            "baseline_run_id",
            "changed_settings",
        )
        .agg(*pivot_exprs)
        .withColumn("speedup", F.try_divide("base_elapsed_ms", "elapsed_ms"))
    )


def slow_action_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each past run's actions by elapsed time, and report each action's slowest stage and task.

    An action succeeds if all of its tasks do. Ties are broken by ascending action name, stage number and task number.
    """
    attempts = _read_task_attempts(
        spark,
        data_dir,
        ["action", "stage_no", "task_no", "status"],
        ["launch_ms", "duration_ms"],
    )
    attempts = attempts.withColumns(
        {"end_ms": _task_end_ms(), "succeeded": F.col("status") == "success"}
    )
    time_bounds = F.min("launch_ms").alias("launch_ms"), F.max("end_ms").alias("end_ms")
    all_succeeded = F.bool_and("succeeded").alias("succeeded")
    elapsed = F.col("end_ms") - F.col("launch_ms")

    def find_slowest(duration: Column, *id_cols: str) -> Column:
        return F.min(
            F.struct((-duration).alias("order"), *id_cols, duration.alias("ms"))
        )

    tasks = attempts.groupBy("run_id", "action", "stage_no", "task_no").agg(
        *time_bounds,
        F.bool_or("succeeded").alias("succeeded"),
        F.max("duration_ms").alias("duration_ms"),
    )
    stages = tasks.groupBy("run_id", "action", "stage_no").agg(
        *time_bounds,
        all_succeeded,
        find_slowest(F.col("duration_ms"), "task_no").alias("task"),
    )
    actions = stages.groupBy("run_id", "action").agg(
        *time_bounds,
        all_succeeded,
        F.count("*").alias("stage_count"),
        find_slowest(elapsed, "stage_no", "task").alias("stage"),
    )
    rank_window = Window.partitionBy("run_id").orderBy(
        elapsed.desc(), F.asc_nulls_last("action")
    )
    return actions.select(
        "run_id",
        "action",
        F.row_number().over(rank_window).alias("rank_no"),
        elapsed.alias("elapsed_ms"),
        "stage_count",
        "succeeded",
        F.col("stage.stage_no").alias("slowest_stage_no"),
        F.col("stage.ms").alias("slowest_stage_ms"),
        F.col("stage.task.task_no").alias("slowest_task_no"),
        F.col("stage.task.ms").alias("slowest_task_ms"),
    )


def executor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures, GC time, shuffle volume, relative load and idle time for each executor of past runs.

    ``idle_ms`` is the time the executor ran no tasks between its run's first task launch and last task end.
    """
    sum_cols = "gc_ms", "shuffle_read_bytes", "shuffle_write_bytes"
    attempts = _read_task_attempts(
        spark,
        data_dir,
        ["executor_no", "status"],
        ["launch_ms", "duration_ms", *sum_cols],
    )
    with scratch_space(spark) as scratch:
        attempts = scratch.store(attempts.where("executor_no IS NOT NULL"))
        executors = attempts.groupBy(*EXECUTOR_KEYS).agg(
            F.count("*").alias("attempt_count"),
            F.count_if(F.col("status").isin("failed", "out_of_memory")).alias(
                "failed_count"
            ),
            F.sum("duration_ms").alias("total_ms"),
            *totals(*sum_cols),
            F.min("launch_ms").alias("launch_ms"),
            F.max(_task_end_ms()).alias("end_ms"),
        )
        run_window = Window.partitionBy("run_id")
        report = executors.join(
            _compute_executor_utilization(attempts, scratch), list(EXECUTOR_KEYS)
        ).select(
            *executors.drop("launch_ms", "end_ms").columns,
            F.try_divide("total_ms", F.avg("total_ms").over(run_window)).alias(
                "load_ratio"
            ),
            "peak_tasks",
            (
                F.max("end_ms").over(run_window)
                - F.min("launch_ms").over(run_window)
                - F.col("busy_ms")
            ).alias("idle_ms"),
        )
        return materialize(report)


def _read_task_attempts(
    spark: SparkSession,
    data_dir: str,
    dimension_cols: list[str],
    metric_cols: list[str],
) -> DataFrame:
    clamped_metrics = (F.greatest(name, F.lit(0)).alias(name) for name in metric_cols)
    task_metrics = read_table(spark, data_dir, "task_metrics")
    return (
        task_metrics.select("attempt_id", "run_id", *dimension_cols, *clamped_metrics)
        .distinct()
        .drop("attempt_id")
    )


def _task_end_ms() -> Column:
    return F.col("launch_ms") + F.col("duration_ms")


def _compute_stage_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-stage costs, using grouping sets to count tasks and per-executor attempts in a single pass."""
    metric_cols = ["launch_ms", "duration_ms", "spill_bytes", "gc_ms"]
    attempts = _read_task_attempts(
        spark, data_dir, ["stage_no", "task_no", "executor_no"], metric_cols
    )
    grouping_sets = [[*STAGE_KEYS, "task_no"], [*STAGE_KEYS, "executor_no"]]
    group_totals = attempts.groupingSets(
        grouping_sets, *STAGE_KEYS, "task_no", "executor_no"
    ).agg(
        (F.grouping("task_no") == 1).alias("is_executor"),
        F.count("*").alias("attempts"),
        F.min("launch_ms").alias("launch_ms"),
        F.max(_task_end_ms()).alias("end_ms"),
        *totals("spill_bytes", "gc_ms"),
    )

    def get_executor_metric(name: str) -> Column:
        return F.when(F.col("is_executor"), F.col(name))

    return group_totals.groupBy(*STAGE_KEYS).agg(
        F.count_if(~F.col("is_executor")).alias("task_count"),
        (F.max("end_ms") - F.min("launch_ms")).alias("elapsed_ms"),
        *(
            F.sum(get_executor_metric(name)).alias(name)
            for name in ("spill_bytes", "gc_ms")
        ),
        (
            F.max(get_executor_metric("attempts"))
            / F.sum(get_executor_metric("attempts"))
        ).alias("busiest_share"),
    )


def _compute_executor_utilization(attempts: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute each executor's ``peak_tasks`` and ``busy_ms`` with a sweep line over task launch and end events.

    Each executor's deltas sum to zero, so a single global running total works without partitioning by executor.
    """
    events = attempts.selectExpr(
        *EXECUTOR_KEYS,
        "stack(2, launch_ms, 1, launch_ms + duration_ms, -1) AS (time, change)",
    )
    deltas = events.groupBy(*EXECUTOR_KEYS, "time").agg(*totals("change"))
    active_before = F.col("weight_before")
    active_after = F.col("weight_before") + F.col("change")
    event_time = F.col("time")
    busy_ms = total(F.when(active_after == 0, event_time)) - total(
        F.when(active_before == 0, event_time)
    )
    running_totals = with_running_total(
        deltas, [*EXECUTOR_KEYS, "time"], "change", scratch
    )
    return running_totals.groupBy(*EXECUTOR_KEYS).agg(
        F.max(active_after).alias("peak_tasks"), busy_ms.alias("busy_ms")
    )
