"""Tests for the generic operators, compared with plain Spark or Python reference implementations."""

import math
import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordersieve.operators.chains import resolve_chain_ends
from ordersieve.operators.checks import Check, CheckKind, build_check_report
from ordersieve.operators.differences import diff_by_key
from ordersieve.operators.intervals import join_points_to_intervals
from ordersieve.operators.join_size import compute_join_sizes
from ordersieve.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    join_lookup,
    prune_to_matching_keys,
)
from ordersieve.operators.ranges import RangeCondition, count_in_ranges
from ordersieve.operators.ranking import lower_median, with_rank, with_running_total
from ordersieve.operators.running_sums import (
    BANDS_TYPE,
    apply_bands,
    aggregate_to_bands,
)
from ordersieve.operators.skew import estimate_hot_keys, partition_histogram
from ordersieve.operators.upserts import KeyedTable
from ordersieve.session import overridden
from ordersieve.sources.tables import (
    ROW_TAG,
    create_literal_df,
    read_table,
    with_row_tag,
)
from ordersieve.sources.workspace import materialize, scratch_space
from tests.brute_force import group_rows_by
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    read_table_rows,
)
from tests.feeds import INF, NAN


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows share one hot key and another third have a null key."""
    return spark.range(30_000).selectExpr(
        "int(CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END) AS key", "id"
    )


@pytest.fixture
def lookup(spark):
    return (
        spark.range(900)
        .selectExpr("id % 800 AS key", "-id AS detail")
        .union(spark.sql("SELECT NULL, 1L"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize(
    ("strategy", "operator"),
    [
        (None, "BroadcastHashJoin"),
        ("merge", "SortMergeJoin"),
        ("shuffle_hash", "ShuffledHashJoin"),
    ],
)
def test_every_strategy_matches_plain_join(facts, lookup, how, strategy, operator):
    joined = join_lookup(
        facts, lookup, ["key"], how, spread_by=["id"], strategy=strategy
    )
    assert operator in get_physical_plan(joined)
    assert_same_rows(joined, facts.join(lookup, "key", how))


def test_null_safe_join_matches_null_keys(facts, lookup, no_broadcast):
    expected = facts.join(lookup, facts.key.eqNullSafe(lookup.key)).drop(lookup.key)
    assert_same_rows(
        join_lookup(facts, lookup, ["key"], "inner", spread_by=["id"], null_safe=True),
        expected,
    )


def test_hot_and_null_keys_are_distributed_across_tasks(
    facts, lookup, no_broadcast, all_partitions
):
    joined = join_lookup(facts, lookup, ["key"], spread_by=["id"]).withColumn(
        "task", F.spark_partition_id()
    )
    for key in (7, None):
        rows_per_task = [
            row["count"]
            for row in joined.where(joined.key.eqNullSafe(key))
            .groupBy("task")
            .count()
            .collect()
        ]
        assert max(rows_per_task) < sum(rows_per_task) / 3


def test_only_small_tables_are_broadcast(spark, facts):
    assert fits_broadcast(spark.range(1000))
    large_df = spark.range(10**9).selectExpr("id AS key")
    assert "Broadcast" not in get_physical_plan(
        join_lookup(facts, large_df, ["key"], spread_by=["id"])
    )
    with pytest.raises(ValueError, match="full join"):
        join_lookup(facts, large_df, ["key"], "full", spread_by=["id"])


def test_highly_compressed_large_table_is_not_broadcast(spark, facts):
    duplicates_df = materialize(spark.range(12_000_000).selectExpr("7L AS key"))
    assert not fits_broadcast(duplicates_df)
    assert "Broadcast" not in get_physical_plan(
        prune_to_matching_keys(facts, duplicates_df, ["key"])
    )
    assert "Broadcast" not in get_physical_plan(
        facts.join(broadcast_if_small(duplicates_df), "key", "semi")
    )
    assert "Broadcast" not in get_physical_plan(
        join_lookup(facts, duplicates_df, ["key"], "semi", spread_by=["id"])
    )


def test_interval_join_includes_both_bounds(spark, all_partitions):
    intervals = spark.range(150).selectExpr(
        "id % 2 AS key", "id AS start", "id + id % 90 AS end"
    )
    points = spark.range(500).selectExpr("id % 3 AS key", "id % 170 AS time", "id")
    with scratch_space(spark) as scratch:
        expected = intervals.join(points, "key").where("time BETWEEN start AND end")
        assert_same_rows(
            join_points_to_intervals(intervals, points, "key", scratch), expected
        )


def test_interval_join_avoids_row_explosion_when_key_is_hot_on_both_sides(
    spark, no_broadcast, all_partitions
):
    intervals = spark.range(200_000).selectExpr(
        "7 AS key", "200000 + id AS start", "900000L AS end"
    )
    points = spark.range(200_001).selectExpr("7 AS key", "id AS time")
    with scratch_space(spark) as scratch:
        assert_same_rows(
            join_points_to_intervals(intervals, points, "key", scratch),
            [(7, 200_000, 900_000, 200_000)],
        )


def test_join_sizes_match_actual_row_counts(facts, lookup):
    expected_counts = [
        facts.join(lookup, "key", how).count()
        for how in ("inner", "left", "right", "full")
    ]
    assert collect_rows(compute_join_sizes(facts, lookup, "key")) == [
        (*expected_counts, 2 * facts.where("key = 7").count())
    ]


def test_hot_key_sketch_has_no_false_negatives(spark):
    # Twenty keys are just above the 1% threshold; the other 158,000 occur once each.
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "if(id % 2000 < 420, id % 20, id + 20) AS key"
    )
    frequencies = estimate_hot_keys(df, ["key"], 0.01)["key"]
    assert frequencies.keys() == set(range(20))
    assert all(
        0.0105 <= frequency <= 0.0105 + 0.01 / 3 for frequency in frequencies.values()
    )


@pytest.mark.parametrize("id_type", ["tinyint", "int", "long", "string"])
def test_duplicate_count_is_exact_across_block_boundaries(spark, id_type):
    ids = [
        *range(-130, 130),
        *range(-65, 65, 7),
        None,
        None,
        -(2**63),
        2**63 - 1,
        2**63 - 1,
        2**31 - 1,
        -(2**31),
    ]
    df = create_literal_df(spark, [(value,) for value in ids], "id long").select(
        F.col("id").try_cast(id_type)
    )
    values = [value for (value,) in collect_rows(df)]
    report = build_check_report(df, [Check("repeats", CheckKind.UNIQUE, "id")])
    assert_same_rows(report, [("repeats", len(values) - len(set(values)), len(values))])


def test_diff_reports_changed_rows_and_columns(spark):
    schema = "key long, amount double, label string"
    old_df = create_literal_df(
        spark, [(1, NAN, None), (2, 1.0, None), (3, 1.0, "a"), (4, None, None)], schema
    )
    new_df = create_literal_df(
        spark, [(1, NAN, None), (2, 1.0, ""), (3, None, "A"), (5, None, None)], schema
    )
    assert_same_rows(
        diff_by_key(old_df, new_df, "key"),
        [
            (2, "changed", ["label"]),
            (3, "changed", ["amount", "label"]),
            (4, "removed", None),
            (5, "added", None),
        ],
    )


def test_ranks_and_running_totals_are_global_across_partitions(spark, all_partitions):
    df = spark.range(5000).selectExpr("id", "id * 7919 % 13 AS weight")
    sorted_rows = sorted(collect_rows(df), key=lambda row: (row[1], row[0]))
    ranked = with_rank(df, [F.asc("weight"), F.asc("id")])
    assert collect_rows(ranked) == [
        (rank, *row) for rank, row in enumerate(sorted_rows, start=1)
    ]
    assert max(row.row_count for row in partition_histogram(ranked).collect()) < 1000

    *prefix_sums, grand_total = accumulate(
        (weight for _, weight in sorted_rows), initial=0
    )
    expected = [
        (*row, prefix_sum, grand_total)
        for row, prefix_sum in zip(sorted_rows, prefix_sums)
    ]
    assert_same_rows(with_running_total(df, ["weight", "id"], "weight"), expected)


def test_lower_median_handles_groups_spanning_partitions(facts, all_partitions):
    df = facts.selectExpr("key", "nullif(id * 7919 % 4001, 5) / 8 AS value")
    groups = group_rows_by(
        (row for row in collect_rows(df) if row[1] is not None), lambda row: row[0]
    )
    expected = [
        sorted(rows, key=lambda row: row[1])[math.ceil(len(rows) / 2) - 1]
        for rows in groups.values()
    ]
    assert_same_rows(lower_median(df, ["key"], "value"), expected)


@pytest.mark.parametrize("searchable_limits", [1000, 2])
def test_range_counts_with_search_and_sort_strategies(
    spark, awkward_dir, searchable_limits
):
    def is_in_coupon_range(row: dict, coupon: dict) -> bool:
        amount = row["amount"]
        min_amount = coupon["min_amount"]
        return (
            row["ordered_at"] is not None
            and amount is not None
            and (
                coupon["valid_from"] is None
                or row["ordered_at"] >= coupon["valid_from"]
            )
            and (coupon["valid_to"] is None or row["ordered_at"] < coupon["valid_to"])
            and (min_amount is None or math.isnan(amount) or amount >= min_amount)
        )

    counts = count_in_ranges(
        with_row_tag(read_table(spark, awkward_dir, "orders_raw")).select(
            "ordered_at", "amount", ROW_TAG
        ),
        read_table(spark, awkward_dir, "coupons"),
        "coupon_code",
        [
            RangeCondition("ordered_at", "valid_from", "valid_to"),
            RangeCondition("amount", "min_amount"),
        ],
        spread_by=ROW_TAG,
        searchable_limits=searchable_limits,
    )
    orders = read_table_rows(awkward_dir, "orders_raw")
    coupons = read_table_rows(awkward_dir, "coupons")
    expected = [
        (coupon["coupon_code"], sum(is_in_coupon_range(row, coupon) for row in orders))
        for coupon in coupons
    ]
    assert_same_rows(counts, expected)


@pytest.mark.parametrize("limits", [1, 7, 8])
def test_range_counts_for_all_bound_combinations(spark, limits):
    bounds = [None, *range(0, 2 * limits, 2)]
    ranges = [(f"{low} {high}", low, high) for low in bounds for high in bounds]
    values = range(-1, 2 * limits)
    counts = count_in_ranges(
        spark.range(values.start, values.stop).selectExpr("id", "id AS value"),
        create_literal_df(spark, ranges, "name string, low long, high long"),
        "name",
        [RangeCondition("value", "low", "high")],
        spread_by="id",
    )
    assert_same_rows(
        counts,
        [
            (
                name,
                sum(
                    (low is None or low <= value) and (high is None or value < high)
                    for value in values
                ),
            )
            for name, low, high in ranges
        ],
    )


def test_long_chains_are_resolved_and_cycles_are_excluded(spark):
    chain = [(node, node + 1) for node in range(1000)]
    cycle_with_tail = [(2000 + i, 2000 + (i + 1) % 64) for i in range(64)] + [
        (3000, 2000)
    ]
    rows = [*chain, (1000, None), *cycle_with_tail, (4000, 4000), (5000, -1)]
    edges = create_literal_df(spark, rows, "node long, next long")
    assert_same_rows(
        resolve_chain_ends(edges, "node", "next"),
        [*((node, 1000) for node in range(1000)), (5000, -1)],
    )


def test_retracted_values_do_not_affect_running_sum(spark):
    rng = random.Random(0)
    retained = [rng.uniform(0, 500) for _ in range(200)]
    retracted = [
        NAN,
        INF,
        -INF,
        0.0,
        5e-324,
        1e20,
        1.7e308,
        1.7e308,
        -3.5,
        *retained[:50],
    ]

    def apply_changes(sums, rows):
        bands = aggregate_to_bands(
            create_literal_df(spark, rows, "shop string, value double, sign int"),
            ["shop"],
            "value",
            "sign",
        )
        return apply_bands(sums, bands, ["shop"], "count", "total")

    sums = create_literal_df(spark, [], f"shop string, bands {BANDS_TYPE}")
    sums = apply_changes(
        sums,
        [("closed", 1.0, 1), *((None, value, 1) for value in retained + retracted)],
    )
    assert_same_rows(
        sums.drop("bands"), [("closed", 1, 1.0), (None, len(retained + retracted), NAN)]
    )
    sums = apply_changes(
        sums, [("closed", 1.0, -1), *((None, value, -1) for value in retracted)]
    )
    assert_same_rows(sums.drop("bands"), [(None, 200, math.fsum(retained))])


def test_keyed_table_matches_dict_model_across_compactions(spark, tmp_path):
    schema = StructType.fromDDL("key long, value long")
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], fold_after=3)
    assert table.read().isEmpty()
    rng, model = random.Random(0), {}
    for batch_id in range(8, 13):
        rows = {key: rng.randrange(100) for key in rng.sample([None, *range(12)], 7)}
        upserted = {
            key: value for key, value in rows.items() if value > model.get(key, -1)
        }
        source_df = create_literal_df(spark, rows.items(), schema)
        assert table.merge(
            batch_id, source_df, lambda new, old: new["value"] > old["value"]
        )
        assert not table.upsert(batch_id, source_df)
        retractions = [(key, model[key], -1) for key in upserted if key in model]
        assert_same_rows(
            table.net_changes(batch_id),
            [*((key, value, 1) for key, value in upserted.items()), *retractions],
        )
        model |= upserted
        assert_same_rows(table.read(), model.items())
    assert [version_dir.name for version_dir in (tmp_path / "base").iterdir()] == [
        "version=10"
    ]


def test_small_upsert_does_not_rewrite_large_base(spark, tmp_path):
    df = spark.range(100_000).selectExpr("id AS key", "xxhash64(id) AS value")
    table = KeyedTable(spark, str(tmp_path), df.schema, ["key"], fold_after=1)
    table.load(0, df)
    table.upsert(1, create_literal_df(spark, [(5, 0)], df.schema))
    assert [version_dir.name for version_dir in (tmp_path / "base").iterdir()] == [
        "version=0"
    ]
    assert_same_rows(table.read().where("key = 5"), [(5, 0)])


def test_keyed_table_avoids_shuffle_and_prunes_buckets_for_point_lookup(
    spark, tmp_path, no_broadcast
):
    df = spark.range(5000).selectExpr("id AS key", "id AS value")
    path = str(tmp_path / "o'clock table")
    KeyedTable(spark, path, df.schema, ["key"]).load(0, df)
    with overridden(spark, {"spark.sql.shuffle.partitions": "13"}):
        table = KeyedTable(spark, path, df.schema, ["key"])
        table.upsert(1, create_literal_df(spark, [(5, 0)], df.schema))
        assert "Exchange" not in get_physical_plan(table.read())

        point_lookup = table.look_up(create_literal_df(spark, [(5, 9)], df.schema))
        assert (
            "SelectedBucketsCount: 1 out of 8" in get_physical_plan(point_lookup)
            and point_lookup.first().replaced.value == 0
        )
        bulk_lookup = table.look_up(df)
        assert "ENSURE_REQUIREMENTS" not in get_physical_plan(
            bulk_lookup
        ) and "Bucketed: true" in get_physical_plan(bulk_lookup)
        assert bulk_lookup.where("replaced.value = value").count() == 4999
