"""Intermediate data is written only to the cluster's shared directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from ordersieve.jobs import discover_jobs
from ordersieve.session import (
    build_session,
    run_concurrently,
    overridden,
    shuffle_partitions,
)
from ordersieve.sources.workspace import materialize, shared_folder, staged
from tests.compare import get_physical_plan


def mock_session_without_checkpoint_dir(master: str):
    spark_context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=spark_context, conf={})


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_session_without_checkpoint_dir(master))


def test_local_session_falls_back_to_temp_dir():
    assert Path(shared_folder(mock_session_without_checkpoint_dir("local[2]"))).is_dir()


def test_materialize_writes_to_shared_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(urlparse(shared_folder(spark)).path in file for file in files)


def test_staged_table_is_removed_on_failure(spark):
    with pytest.raises(ZeroDivisionError), staged(spark.range(3)) as staged_df:
        file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert file.exists()
        raise ZeroDivisionError
    assert not file.parents[1].exists() and file.parents[2].exists()


def test_concurrent_actions_inherit_job_description(spark):
    spark.sparkContext.setJobDescription("nightly")
    try:
        assert run_concurrently(
            spark, lambda: spark.sparkContext.getLocalProperty("spark.job.description")
        ) == ["nightly"]
    finally:
        spark.sparkContext.setJobDescription(None)


@pytest.mark.parametrize(
    "name", ["ranked_orders_export", "amount_outliers", "revenue_by_merged_customer"]
)
def test_job_cleans_up_intermediate_files_not_used_by_result(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    shared_folder(spark)
    monkeypatch.setattr(
        "ordersieve.sources.workspace.shared_folder", lambda _: str(tmp_path)
    )
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_files = set(checkpoint_dir.rglob("part-*"))
    result_df = discover_jobs()[name](spark, awkward_dir)
    remaining_files = {
        *tmp_path.rglob("part-*"),
        *checkpoint_dir.rglob("part-*"),
    } - existing_files
    assert remaining_files and remaining_files <= {
        Path(urlparse(file).path) for file in result_df.inputFiles()
    }


def test_build_session_sets_shuffle_partitions(spark):
    with overridden(spark, {"spark.sql.shuffle.partitions": "9"}):
        assert shuffle_partitions(build_session(shuffle_partitions=5)) == 5
        assert ", 5)" in get_physical_plan(
            spark.range(10).selectExpr("id % 3").distinct()
        )


def test_session_enables_aqe_skew_join(spark, no_broadcast):
    size_configs = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    with overridden(
        spark, {f"spark.sql.adaptive.{config}": "10k" for config in size_configs}
    ):
        skewed_df = spark.range(50_000, numPartitions=8).selectExpr(
            "if(id % 10 = 0, id, 1) AS key", "id"
        )
        joined_df = skewed_df.join(
            spark.range(100).selectExpr("id * 3 + 1 AS key"), "key"
        )
        joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)
