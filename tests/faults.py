"""Fault injection helpers that simulate crashes around commits and lost shuffle output."""

import os
import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from ordersieve.session import overridden
from ordersieve.sources.committed import AppendTable

_TASKS_PER_STAGE = 8 * os.cpu_count()


@contextmanager
def stopping_at(folder: str, *, after_commit: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before or after committing a write whose path contains ``folder``."""
    original_commit = AppendTable.commit

    def commit_or_fail(table: AppendTable, load_id) -> None:
        should_fail = folder in table.folder(load_id)
        if after_commit or not should_fail:
            original_commit(table, load_id)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(AppendTable, "commit", commit_or_fail)
        yield


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by unregistering all shuffle output once per stage, after its first tasks complete.

    The stage's remaining tasks then read recomputed output, while completed tasks keep their original results.
    """
    tracker = spark.sparkContext.statusTracker()
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()
    faulted_stages = set()
    retried_stages = set()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.005):
            for stage in filter(
                None, map(tracker.getStageInfo, tracker.getActiveStageIds())
            ):
                if stage.currentAttemptId > 0:
                    retried_stages.add(stage.stageId)
                elif (
                    stage.numTasks >= _TASKS_PER_STAGE
                    and stage.numCompletedTasks
                    and stage.stageId not in faulted_stages
                ):
                    faulted_stages.add(stage.stageId)
                    spark_env.mapOutputTracker().removeOutputsOnExecutor(
                        spark_env.executorId()
                    )

    injector_thread = threading.Thread(target=inject_shuffle_loss)
    injector_thread.start()
    try:
        with overridden(spark, {"spark.sql.shuffle.partitions": str(_TASKS_PER_STAGE)}):
            yield
    finally:
        stop_event.set()
        injector_thread.join()
    assert faulted_stages & retried_stages, "no stage had to be run again"
