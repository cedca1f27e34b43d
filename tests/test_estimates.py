"""Tests for approximate and model-based jobs: error bounds of estimates and accuracy on held-out rows."""

import logging
import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from statistics import fmean, median

from ordersieve.plans.diagnostics import approx_hot_keys
from ordersieve.plans.imputation import estimate_missing_amount, suggest_missing_country
from ordersieve.plans.monitoring import sampled_quality_report
from ordersieve.plans.profiling import approx_key_cardinality, approx_sort_bounds
from ordersieve.plans.quarantine import quarantine_audit_sample
from tests.brute_force import COUNTRIES, FIELDS, KEYS, failed_checks, group_rows_by
from tests.compare import assert_same_rows, collect_rows, read_table_rows
from tests.feeds import timestamp_at, order, write_tables


def has_amount(row) -> bool:
    return row["amount"] is not None and 0 <= row["amount"] < math.inf


def hold_out_last_week(orders: list[dict]) -> tuple[list[dict], list[dict]]:
    max_received_at = max((row["received_at"] for row in orders), default=None)
    splits = group_rows_by(
        orders, lambda row: max_received_at - row["received_at"] < timedelta(hours=168)
    )
    return splits.get(False, []), splits.get(True, [])


def test_detects_hot_keys_with_exact_counts(spark, data_dir):
    orders = read_table_rows(data_dir, "orders_raw")
    counts = Counter((key, row[key]) for row in orders for key in KEYS)
    expected = [
        (*key_value, count)
        for key_value, count in counts.items()
        if count * 200 > len(orders)
    ]
    assert_same_rows(approx_hot_keys(spark, data_dir), expected)


def test_key_cardinality_is_within_error_bounds(spark, data_dir):
    orders = read_table_rows(data_dir, "orders_raw")
    orders_by_day = {
        None: orders,
        **group_rows_by(orders, lambda row: row["received_at"].date()),
    }
    estimates = collect_rows(approx_key_cardinality(spark, data_dir))
    assert Counter(row[:2] for row in estimates) == Counter(
        (key, day) for key in KEYS for day in orders_by_day
    )
    for key, day, non_null_rows, estimate in estimates:
        values = [row[key] for row in orders_by_day[day] if row[key] is not None]
        assert non_null_rows == len(values)
        assert abs(estimate - len(set(values))) <= (
            max(2, 0.05 * len(set(values))) if values else 0
        )


def test_key_cardinality_merges_incremental_runs(spark, awkward_dir, tmp_path):
    approx_key_cardinality(
        spark, awkward_dir, str(tmp_path), last_day=timestamp_at(5).date()
    )
    merged_df = approx_key_cardinality(
        spark, awkward_dir, str(tmp_path), first_day=timestamp_at(5).date()
    )
    assert_same_rows(merged_df, approx_key_cardinality(spark, awkward_dir))


def test_sort_bounds_are_within_quantile_tolerance(spark, data_dir):
    amounts = (row["amount"] for row in read_table_rows(data_dir, "orders_raw"))
    amounts = sorted(
        amount for amount in amounts if amount is not None and math.isfinite(amount)
    )
    bounds = sorted(collect_rows(approx_sort_bounds(spark, data_dir)))
    assert [bound_index for bound_index, _, _ in bounds] == (
        list(range(1, 20)) if amounts else []
    )
    for bound_index, bound, count in bounds:
        assert count == len(amounts) and bound in amounts
        assert bisect_left(amounts, bound) / count <= bound_index / 20 + 0.002
        assert bisect_right(amounts, bound) / count >= bound_index / 20 - 0.002


def test_sampled_quality_report_is_within_sampling_error(spark, data_dir):
    orders = read_table_rows(data_dir, "orders_raw")
    failure_counts = Counter(name for row in orders for name in failed_checks(row))
    report = collect_rows(sampled_quality_report(spark, data_dir))
    assert len(report) == 7
    for name, sample_rows, sample_failed, estimate in report:
        assert abs(sample_rows - len(orders) / 10) <= 5 + 1.5 * math.sqrt(len(orders))
        assert (
            sample_failed <= min(failure_counts[name], sample_rows)
            and estimate == 10 * sample_failed
        )
        assert abs(estimate - failure_counts[name]) <= 50 + 15 * math.sqrt(
            failure_counts[name]
        )


def test_audit_sample_draws_real_failures_without_replacement(spark, data_dir):
    failures = [
        (name, row["channel"], repr(tuple(row[field] for field in FIELDS)))
        for row in read_table_rows(data_dir, "orders_raw")
        for name in failed_checks(row)
    ]
    populations = group_rows_by(failures, lambda failure: failure[:2])
    samples = group_rows_by(
        collect_rows(quarantine_audit_sample(spark, data_dir)), lambda row: row[:2]
    )
    assert samples.keys() == populations.keys()
    for group, sample in samples.items():
        population_size = len(populations[group])
        assert sorted(row[2:4] for row in sample) == [
            (i + 1, population_size) for i in range(min(population_size, 20))
        ]
        assert Counter(repr(row[4:]) for row in sample) <= Counter(
            failure[2] for failure in populations[group]
        )


def test_audit_sample_is_uniform_across_feed(spark, tmp_path):
    orders = [
        order(order_id, amount=None, channel=str(order_id % 50))
        for order_id in range(10_000)
    ]
    sample = quarantine_audit_sample(
        spark, write_tables(tmp_path, orders_raw=orders)
    ).collect()
    quartile_counts = Counter(row.order_id // 2500 for row in sample)
    assert all(190 < quartile_counts[quartile] < 310 for quartile in range(4))


def test_every_recent_or_missing_amount_gets_an_estimate(spark, data_dir):
    earlier, recent = hold_out_last_week(read_table_rows(data_dir, "orders_raw"))
    expected = recent + [row for row in earlier if row["amount"] is None]
    estimates_df = estimate_missing_amount(spark, data_dir)
    passthrough_df = estimates_df.drop("estimated_amount")
    assert_same_rows(
        passthrough_df,
        [tuple(row[name] for name in passthrough_df.columns) for row in expected],
    )
    assert all(0 <= row.estimated_amount < math.inf for row in estimates_df.collect())


def test_amount_estimates_meet_median_baselines_on_held_out_week(
    spark, sample_dir, caplog
):
    training = list(
        filter(
            has_amount, hold_out_last_week(read_table_rows(sample_dir, "orders_raw"))[0]
        )
    )
    global_median = median(row["amount"] for row in training)
    by_product = group_rows_by(
        (row for row in training if row["product_id"] is not None),
        lambda row: row["product_id"],
    )
    product_medians = {
        product_id: median(row["amount"] for row in rows)
        for product_id, rows in by_product.items()
    }

    with caplog.at_level(logging.INFO, "ordersieve"):
        held_out = list(
            filter(has_amount, estimate_missing_amount(spark, sample_dir).collect())
        )
    mae = fmean(abs(row.amount - row.estimated_amount) for row in held_out)
    assert mae <= 1.02 * fmean(
        abs(row.amount - product_medians.get(row.product_id, global_median))
        for row in held_out
    )
    assert mae <= 0.5 * fmean(abs(row.amount - global_median) for row in held_out)
    assert (
        f"mean absolute error on {len(held_out)} held-out rows: {str(mae)[:6]}"
        in caplog.text
    )


def test_every_recent_or_invalid_country_gets_a_suggestion(spark, data_dir):
    earlier, recent = hold_out_last_week(read_table_rows(data_dir, "orders_raw"))
    expected = recent + [row for row in earlier if row["country"] not in COUNTRIES]
    suggestions_df = suggest_missing_country(spark, data_dir)
    passthrough_df = suggestions_df.drop("suggested_country", "confidence")
    assert_same_rows(
        passthrough_df,
        [tuple(row[name] for name in passthrough_df.columns) for row in expected],
    )
    assert all(
        row.suggested_country in COUNTRIES and 0 <= row.confidence <= 1
        for row in suggestions_df.collect()
    )


def test_country_suggestions_beat_home_country_baseline_and_are_calibrated(
    spark, sample_dir
):
    home_countries = {
        row["customer_id"]: row["home_country"]
        for row in read_table_rows(sample_dir, "customers")
    }
    home_countries = {
        customer_id: country
        for customer_id, country in home_countries.items()
        if country in COUNTRIES
    }
    held_out = [
        row
        for row in suggest_missing_country(spark, sample_dir).collect()
        if row.country in COUNTRIES
    ]
    accuracy = fmean(row.country == row.suggested_country for row in held_out)
    assert accuracy > fmean(
        row.country == home_countries.get(row.customer_id, "US") for row in held_out
    )
    assert abs(accuracy - fmean(row.confidence for row in held_out)) < 0.05


def test_held_out_week_does_not_leak_into_training(spark, tmp_path):
    orders = [
        order(order_id, customer_id=order_id % 2, amount=99.0, country="CA")
        for order_id in range(10)
    ]
    data_dir = write_tables(
        tmp_path,
        orders_raw=orders,
        customers=[{"customer_id": 1, "home_country": "IN"}],
    )
    assert {
        row.estimated_amount
        for row in estimate_missing_amount(spark, data_dir).collect()
    } == {0.0}
    suggested = {
        (row.customer_id, row.suggested_country)
        for row in suggest_missing_country(spark, data_dir).collect()
    }
    assert suggested == {(0, "US"), (1, "IN")}
