"""Tests for profiling a table that is too large for a single task."""

from ordersieve.operators import profile
from tests.compare import assert_same_rows


def test_map_and_reduce_task_counts_scale_with_cell_count(spark, monkeypatch):
    columns = (
        "id",
        "if(id % 4 = 0, NULL, 'hot') AS word",
        "double(array('0.0', '-0.0', 'NaN')[id % 3]) AS amount",
    )
    df = spark.range(3000, numPartitions=1).selectExpr(*columns)
    sc = spark.sparkContext
    monkeypatch.setattr(profile, "CELLS_PER_TASK", 300)
    sc.setLocalProperty("spark.jobGroup.id", "profile")
    try:
        actual = profile.profile_columns(df)
        expected = [
            ("id", 3000, 0, 3000, 1, None),
            ("word", 3000, 750, 1, 2250, 3),
            ("amount", 3000, 0, 2, 2000, None),
        ]
        assert_same_rows(actual, expected)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup("profile")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    assert [
        stage.numCompletedTasks
        for stage in filter(None, map(tracker.getStageInfo, stage_ids))
    ].count(30) >= 2
