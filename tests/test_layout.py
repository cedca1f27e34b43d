"""Tests for partitioning, bucketing and file layout, verified against the output on disk."""

import math
import re
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordersieve.operators import packing
from ordersieve.operators.bucketing import store_bucketed_pair
from ordersieve.operators.skew import partition_histogram
from ordersieve.orders import ORDER_FIELDS, clean, read_orders, with_received_day
from ordersieve.plans import diagnostics, layout
from ordersieve.session import overridden
from ordersieve.sources.committed import PartitionedTable, VersionedTable
from ordersieve.sources.tables import read_table
from tests.brute_force import KEYS, group_rows_by, get_partition_id
from tests.compare import (
    assert_same_rows,
    get_parquet_mtimes,
    get_physical_plan,
    collect_rows,
    read_table_rows,
)
from tests.feeds import timestamp_at, order, write_tables


def test_input_histogram_accounts_for_every_clean_order(
    spark, data_dir, all_partitions
):
    partition_sizes = Counter(
        get_partition_id(row.order_id, 8)
        for row in clean(read_orders(spark, data_dir)).collect()
    )
    assert_same_rows(
        diagnostics.input_partition_histogram(spark, data_dir),
        [
            (partition_id, size, len(partition_sizes), size / partition_sizes.total())
            for partition_id, size in partition_sizes.items()
        ],
    )


def test_product_histogram_matches_actual_repartition(spark, data_dir):
    orders = clean(read_orders(spark, data_dir))
    histogram = diagnostics.product_partition_histogram(spark, data_dir)
    assert_same_rows(
        histogram.drop("product_count"),
        partition_histogram(orders.repartition(20, "product_id")),
    )
    products_by_partition = group_rows_by(
        (row.product_id for row in orders.collect()),
        lambda product: get_partition_id(product, 20),
    )
    assert_same_rows(
        histogram,
        [
            (partition_id, len(ids), len(set(ids)))
            for partition_id, ids in products_by_partition.items()
        ],
    )


def test_partition_key_comparison(spark, data_dir):
    orders = read_table_rows(data_dir, "orders_raw")
    expected = []
    for key in KEYS:
        for num_partitions in (8, 16, 20, 40):
            non_empty_sizes = Counter(
                get_partition_id(row[key], num_partitions) for row in orders
            )
            sizes = [
                non_empty_sizes[partition_id] for partition_id in range(num_partitions)
            ]
            skew_ratio = max(sizes) * num_partitions / len(orders) if orders else None
            expected.append(
                (
                    key,
                    num_partitions,
                    len(non_empty_sizes),
                    min(sizes),
                    max(sizes),
                    skew_ratio,
                )
            )
    assert_same_rows(diagnostics.partition_key_comparison(spark, data_dir), expected)


def test_all_join_strategies_match_same_customers(spark, data_dir):
    order_customer_ids = [
        row["customer_id"] for row in read_table_rows(data_dir, "orders_raw")
    ]
    known_customer_ids = {
        row["customer_id"] for row in read_table_rows(data_dir, "customers")
    }
    comparison = diagnostics.join_strategy_comparison(spark, data_dir).collect()
    counts = len(order_customer_ids), sum(
        customer_id in known_customer_ids for customer_id in order_customer_ids
    )
    assert [row[:3] for row in comparison] == [
        (name, *counts) for name in ("automatic", "merge", "shuffle_hash")
    ]
    assert not order_customer_ids or all(
        row.task_count == 8 and 1 <= row.skew_ratio < 2 for row in comparison[1:]
    )
    auto_strategy = (
        "merge"
        if spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
        else "broadcast"
    )
    assert [row.executed_as for row in comparison] == [
        auto_strategy,
        "merge",
        "shuffle_hash",
    ]
    assert len({row.row_checksum for row in comparison}) == 1


def test_join_comparison_reports_executed_strategy_and_counts_empty_tasks(
    spark, tmp_path, no_broadcast
):
    data_dir = write_tables(
        tmp_path, orders_raw=[order(1)], customers=[{"customer_id": 1}]
    )
    comparison = diagnostics.join_strategy_comparison(spark, data_dir)
    assert_same_rows(
        comparison.select(
            "strategy", "executed_as", "skew_ratio", "unsalted_skew_ratio"
        ),
        [
            ("automatic", "merge", 8.0, 8.0),
            ("merge", "merge", 8.0, 8.0),
            ("shuffle_hash", "shuffle_hash", 8.0, 8.0),
        ],
    )


def assert_partitions_balanced(spark, data_dir, root):
    product_counts = Counter(
        row["product_id"] for row in read_table_rows(data_dir, "orders_raw")
    )
    assignments = collect_rows(
        layout.skew_balanced_partitions(spark, data_dir, str(root))
    )
    by_product = group_rows_by(assignments, lambda row: row[1])
    assert {
        product: sum(row[2] for row in rows) for product, rows in by_product.items()
    } == product_counts
    assert all(
        len(by_product[product]) == 1
        for product, count in product_counts.items()
        if count * 100 <= product_counts.total()
    )
    for partition_id, rows in group_rows_by(assignments, lambda row: row[0]).items():
        assert 0 <= partition_id < 20 and sum(row[2] for row in rows) <= math.ceil(
            1.5 * product_counts.total() / 20
        )


def test_balanced_partitions_contain_every_row_exactly_once(spark, data_dir, tmp_path):
    assert_partitions_balanced(spark, data_dir, tmp_path)
    orders = read_orders(spark, data_dir)
    output_df = spark.read.schema(orders.schema).parquet(
        str(tmp_path / "layouts/orders_by_product")
    )
    assert_same_rows(output_df.select(*ORDER_FIELDS), orders)


@pytest.mark.parametrize("copies", [13, 5000])
def test_balanced_partitions_split_exact_duplicates(spark, tmp_path, copies):
    data_dir = write_tables(
        tmp_path / "data", orders_raw=[order(1, product_id=None)] * copies
    )
    assert_partitions_balanced(spark, data_dir, tmp_path / "output")


def test_customer_bucket_report_and_files_match_hash_partitioning(
    spark, data_dir, tmp_path
):
    order_customer_ids = [
        row["customer_id"] for row in read_table_rows(data_dir, "orders_raw")
    ]
    known_customer_ids = {
        row["customer_id"] for row in read_table_rows(data_dir, "customers")
    }
    matched_ids = [
        customer_id
        for customer_id in order_customer_ids
        if customer_id in known_customer_ids
    ]
    bucket_sizes = [
        Counter(get_partition_id(customer_id, 20) for customer_id in ids)
        for ids in (order_customer_ids, known_customer_ids, matched_ids)
    ]
    assert_same_rows(
        layout.customer_aligned_tables(spark, data_dir, str(tmp_path)),
        [
            (bucket_id, *(sizes[bucket_id] for sizes in bucket_sizes))
            for bucket_id in range(20)
        ],
    )
    for file in get_parquet_mtimes(tmp_path):
        file_bucket_id = int(re.search(r"_(\d+)\.c\d+", file.name)[1])
        assert {
            get_partition_id(key, 20)
            for key in pq.ParquetFile(file).read()["customer_id"].to_pylist()
        } == {file_bucket_id}


def test_bucketed_pair_joins_without_shuffle(spark, tmp_path, no_broadcast):
    facts = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS account", "id"
    )
    lookup = spark.range(2000).selectExpr("id AS account", "-id AS detail")
    pair = store_bucketed_pair(
        facts, lookup, "account", 4, str(tmp_path / "facts"), str(tmp_path / "lookup")
    )
    assert {row.account for row in pair.facts.where("is_hot = 1").collect()} == {
        7,
        None,
    }
    assert "Exchange hashpartitioning" not in get_physical_plan(pair.join("left"))
    assert_same_rows(
        pair.join("left").drop("partition_id"), facts.join(lookup, "account", "left")
    )


def test_bucketed_join_distributes_hot_key_across_tasks(spark, tmp_path, no_broadcast):
    facts = spark.range(8000).selectExpr("7L AS account", "id")
    lookup = spark.range(10).toDF("account")
    with overridden(spark, {"spark.sql.files.maxRecordsPerFile": "500"}):
        pair = store_bucketed_pair(
            facts,
            lookup,
            "account",
            4,
            str(tmp_path / "facts"),
            str(tmp_path / "lookup"),
        )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        rows_per_task = [
            task.row_count for task in partition_histogram(pair.join("semi")).collect()
        ]
    assert sum(rows_per_task) == 8000 and max(rows_per_task) == 500


def test_hot_key_threshold_is_relative_to_bucket_size(spark, tmp_path):
    facts = spark.range(100_000).selectExpr("if(id < 90, 7L, 8L) AS account", "id")
    lookup = spark.range(7, 9).toDF("account")
    pair = store_bucketed_pair(
        facts,
        lookup,
        "account",
        1200,
        str(tmp_path / "facts"),
        str(tmp_path / "lookup"),
    )
    assert pair.hot_facts.where("account = 7").count() == 90


def test_many_hot_keys_are_salted_instead_of_broadcast(
    spark, tmp_path, no_broadcast, all_partitions
):
    facts = spark.range(8000).selectExpr("7L AS account", "id")
    lookup = spark.range(10).toDF("account")
    pair = store_bucketed_pair(
        facts, lookup, "account", 4, str(tmp_path / "facts"), str(tmp_path / "lookup")
    )
    joined = replace(pair, hot_keys=100_000).join()
    rows_per_task = [task.row_count for task in partition_histogram(joined).collect()]
    assert (
        "Broadcast" not in get_physical_plan(joined)
        and sum(rows_per_task) == 8000
        and max(rows_per_task) < 3000
    )


def test_large_tables_use_multiple_buckets_per_partition(spark, tmp_path, no_broadcast):
    facts = spark.range(4000).selectExpr("id DIV 2 AS account")
    lookup = spark.range(1000).toDF("account")
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        pair = store_bucketed_pair(
            facts,
            lookup,
            "account",
            2,
            str(tmp_path / "facts"),
            str(tmp_path / "lookup"),
        )
    joined = pair.join().select(
        "account", "partition_id", F.spark_partition_id().alias("task")
    )
    assert (
        "Exchange hashpartitioning" not in get_physical_plan(joined)
        and joined.select("task").distinct().count() == 8
    )
    assert_same_rows(
        joined.drop("task"),
        [(account, get_partition_id(account, 2)) for account in range(1000)] * 2,
    )


def test_exported_files_are_globally_sorted(
    spark, sample_dir, tmp_path, all_partitions
):
    row_count = layout.ranked_orders_export(spark, sample_dir, str(tmp_path)).count()
    files = sorted(get_parquet_mtimes(tmp_path))
    assert len(files) > 1
    assert [
        rank for file in files for rank in pq.read_table(file)["rank_no"].to_pylist()
    ] == list(range(1, row_count + 1))


def test_file_count_is_minimal_for_row_limit(
    spark, sample_dir, tmp_path, all_partitions
):
    orders = clean(read_orders(spark, sample_dir))
    country_counts = Counter(row.country for row in orders.collect())
    report = layout.sized_output_files(spark, sample_dir, str(tmp_path), max_rows=700)
    assert_same_rows(
        report,
        [
            (country, count, math.ceil(count / 700), 700)
            for country, count in country_counts.items()
        ],
    )

    output_dir = tmp_path / "layouts/orders_by_country"
    assert len(get_parquet_mtimes(output_dir)) == sum(
        math.ceil(count / 700) for count in country_counts.values()
    )
    assert_same_rows(spark.read.parquet(str(output_dir)), orders)


def test_failed_compaction_is_not_committed_and_can_be_rerun(
    spark, awkward_dir, tmp_path, monkeypatch
):
    raw = with_received_day(read_table(spark, awkward_dir, "orders_raw"))
    table = VersionedTable(spark, str(tmp_path / "raw/orders_landed"), raw.schema)
    original_write_packed = packing.write_packed

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="old files stay in use"
    ):
        patch.setattr(
            packing,
            "write_packed",
            lambda df, *args: original_write_packed(df.where("country = 'US'"), *args),
        )
        layout.compact_small_files(spark, awkward_dir, str(tmp_path), max_rows=25)
    assert table.version() == 0
    assert_same_rows(table.read(), raw)

    report = layout.compact_small_files(spark, awkward_dir, str(tmp_path), max_rows=25)
    assert table.version() == 1
    assert_same_rows(table.read(), raw)
    assert report.where("files_after != ceil(row_count / 25)").isEmpty()
    file_counts = tuple(
        len(get_parquet_mtimes(table.versions.folder(version))) for version in (0, 1)
    )
    assert (
        file_counts == report.agg(F.sum("files_before"), F.sum("files_after")).first()
    )


def test_compaction_rewrites_only_fragmented_partitions(spark, tmp_path):
    initial_orders = [
        order(1),
        order(2, channel="app"),
        order(3, received_at=timestamp_at(1)),
    ]
    all_orders = [
        *initial_orders,
        *(
            order(4, channel=channel, received_at=timestamp_at(2))
            for channel in ("web", "app", None)
        ),
    ]
    root = tmp_path / "output"
    layout.compact_small_files(
        spark, write_tables(tmp_path / "first", orders_raw=initial_orders), str(root)
    )
    mtimes_before = get_parquet_mtimes(root)

    data_dir = write_tables(tmp_path / "all", orders_raw=all_orders)
    report = layout.compact_small_files(spark, data_dir, str(root))
    assert_same_rows(
        report,
        [
            (timestamp_at(0).date(), 2, 1, 2),
            (timestamp_at(1).date(), 1, 1, 1),
            (timestamp_at(2).date(), 3, 1, 3),
        ],
    )
    assert {
        file.parent.name
        for file, _ in get_parquet_mtimes(root).items() ^ mtimes_before.items()
    } == {"received_day=2025-03-05"}
    raw = with_received_day(read_table(spark, data_dir, "orders_raw"))
    assert_same_rows(
        PartitionedTable(
            spark, str(root / "raw/orders_landed"), raw.schema, "received_day"
        ).read(),
        raw,
    )
