"""Test jobs on small synthetic datasets against hand-computed results."""

import pytest

from ordersieve.jobs import discover_jobs
from ordersieve.plans.drills import compare_category_totals, compare_quality
from ordersieve.sources.tables import read_table, with_row_tag
from tests.compare import assert_same_rows
from tests.feeds import INF, NAN, timestamp_at, order, write_tables

JOBS = discover_jobs()

ORDERS = [
    order(1),
    order(1, amount=4.0, country="UK", received_at=timestamp_at(1)),
    order(2, customer_id=2, product_id=2, amount=20.0),
    order(2, customer_id=2, product_id=2, amount=20.0),
    order(3, product_id=9, amount=-5.0, received_at=timestamp_at(2)),
    order(3, product_id=9, amount=6.0, received_at=timestamp_at(1)),
    order(4, customer_id=8, amount=1.0, ordered_at=None),
    order(
        None, customer_id=None, amount=None, channel="app", ordered_at=timestamp_at(1)
    ),
]
PRODUCTS = [
    {"product_id": 1, "category": "audio"},
    {"product_id": 2, "category": "garden"},
]
RULES = [
    ("orders_raw", "not_null", "amount", None),
    ("orders_raw", "non_negative", "amount", None),
    ("orders_raw", "accepted_values", "country", ["UK"]),
    ("orders_raw", "unique", "order_id", None),
    ("products", "unique", "product_id", None),
    ("products", "non_negative", "category", None),
]

EXPECTED = {
    "conflicting_duplicates": [(1, 2, 2, ["amount", "country"]), (3, 2, 2, ["amount"])],
    "cleaning_rule_differences": [(3, "added", None)],
    "arrival_delays": [
        ("web", 0, 3, 3 / 6),
        ("web", 1, 2, 5 / 6),
        ("web", 2, 1, 1.0),
        ("app", -1, 1, 1.0),
    ],
    "orphan_references": [
        ("product_id", 9, 2, timestamp_at(1), timestamp_at(2)),
        ("customer_id", 8, 1, timestamp_at(0), timestamp_at(0)),
    ],
    "feed_reconciliation": [
        (1, 2, 1, 4.0, 4.004, "match"),
        (2, 2, 1, 20.0, None, "mismatch"),
        (3, 2, 0, -5.0, None, "raw_only"),
        (4, 1, 0, 1.0, None, "raw_only"),
        (5, 0, 1, None, 100.0, "legacy_only"),
    ],
    "revenue_subtotals": [
        ("country_category", "UK", "audio", 1, 1, 4.0),
        ("country_category", "US", "audio", 1, 1, 1.0),
        ("country_category", "US", "garden", 1, 1, 20.0),
        ("country", "UK", None, 1, 1, 4.0),
        ("country", "US", None, 2, 2, 21.0),
        ("category", None, "audio", 2, 2, 5.0),
        ("category", None, "garden", 1, 1, 20.0),
        ("all", None, None, 3, 3, 25.0),
    ],
    "revenue_distortion": [
        ("audio", 4, 15.0, 0.0, 2, 5.0),
        ("garden", 2, 40.0, 0.0, 1, 20.0),
        (None, 2, 1.0, -5.0, 0, 0.0),
    ],
    "rule_table_report": [
        (0, "orders_raw", "not_null", "failed", 1, 8),
        (1, "orders_raw", "non_negative", "failed", 1, 8),
        (2, "orders_raw", "accepted_values", "failed", 7, 8),
        (3, "orders_raw", "unique", "failed", 3, 8),
        (4, "products", "unique", "passed", 0, 2),
        (5, "products", "non_negative", "skipped", None, None),
    ],
    "column_profile": [
        ("order_id", 8, 1, 4, 2, None),
        ("customer_id", 8, 1, 3, 4, None),
        ("product_id", 8, 0, 3, 4, None),
        ("amount", 8, 1, 6, 2, None),
        ("country", 8, 0, 2, 7, 2),
        ("coupon_code", 8, 8, 0, 0, None),
        ("channel", 8, 0, 2, 7, 3),
        ("ordered_at", 8, 1, 2, 6, None),
        ("received_at", 8, 0, 3, 5, None),
        ("remark", 8, 8, 0, 0, None),
    ],
}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory) -> str:
    rule_columns = "dataset", "kind", "column_name", "accepted"
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        orders_raw=ORDERS,
        orders_legacy=[
            {"order_id": order_id, "amount": amount}
            for order_id, amount in ((1, " 4.004"), (2, "20,0"), (5, "1e2"))
        ],
        products=PRODUCTS,
        customers=[{"customer_id": 1}, {"customer_id": 2}],
        quality_rules=[
            dict(zip(rule_columns, rule), rule_id=rule_id, check_name=rule[1])
            for rule_id, rule in enumerate(RULES)
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, shop_dir, name):
    assert_same_rows(JOBS[name](spark, shop_dir), EXPECTED[name])


def test_key_skew_report_returns_most_frequent_value_per_key(spark, shop_dir):
    assert_same_rows(
        JOBS["key_skew_report"](spark, shop_dir, top=1),
        [
            ("order_id", 1, 1, 2, 0.25, 1.25),
            ("customer_id", 1, 1, 4, 0.5, 2.0),
            ("product_id", 1, 1, 4, 0.5, 1.5),
        ],
    )


def test_partition_advice_for_eight_rows_of_85_bytes(spark, shop_dir):
    assert_same_rows(
        JOBS["partition_count_advice"](
            spark, shop_dir, target_bytes=170, min_partitions=1
        ),
        [
            ("order_id", 680, 170, 4, 1),
            ("customer_id", 680, 340, 4, 2),
            ("product_id", 680, 340, 4, 2),
        ],
    )


def test_drills_compare_modified_feed_with_baseline(spark, shop_dir):
    raw_df = with_row_tag(read_table(spark, shop_dir, "orders_raw"))
    products_df = read_table(spark, shop_dir, "products")
    changed_checks_df = compare_quality(raw_df, raw_df.replace("UK", "??")).where(
        "failed_before != failed_after"
    )
    assert_same_rows(changed_checks_df, [("invalid_country", 0, 1, 8)])
    totals_df = compare_category_totals(
        {"plain": raw_df, "skewed": raw_df.replace({2: 1, 9: 1}, subset="product_id")},
        products_df,
    )
    baseline_rows = [
        ("plain", "audio", 4, 2, 15.0),
        ("plain", "garden", 2, 1, 40.0),
        ("plain", None, 2, 1, 1.0),
    ]
    assert_same_rows(totals_df, [*baseline_rows, ("skewed", "audio", 8, 3, 56.0)])


def test_country_repair_normalizes_only_recognized_variants(spark, tmp_path):
    expected_codes = {
        "US\N{NO-BREAK SPACE}": "US",
        "\t\N{IDEOGRAPHIC SPACE}in ": "IN",
        "ＣＡ": "CA",
        "gbr": "UK",
    }
    orders = [
        order(1, country=raw_country)
        for raw_country in (*expected_codes, "US", "U S", "UNKNOWN", "", None)
    ]
    data_dir = write_tables(
        tmp_path, orders_raw=[*orders, order(2, country="us", amount=None)]
    )
    assert_same_rows(
        JOBS["repair_country_spelling"](spark, data_dir).select(
            "sent_country", "country"
        ),
        expected_codes.items(),
    )


def test_outliers_are_non_finite_or_exceed_100x_median(spark, tmp_path):
    amounts = 0.0, 0.0, 0.0, 1.0, 2.0, 2.0, 200.0, 200.5, NAN, INF
    data_dir = write_tables(
        tmp_path,
        orders_raw=[
            order(order_id, amount=amount) for order_id, amount in enumerate(amounts)
        ],
    )
    outliers_df = JOBS["amount_outliers"](spark, data_dir).select(
        "order_id", "median_amount"
    )
    assert_same_rows(outliers_df, [(7, 2.0), (8, 2.0), (9, 2.0)])


def test_spike_alert_requires_invalid_rate_above_3x_previous_week(spark, tmp_path):
    def make_daily_orders(channel: str, day: int, invalid_count: int) -> list[dict]:
        return [
            order(
                i,
                channel=channel,
                received_at=timestamp_at(day),
                amount=i - invalid_count,
            )
            for i in range(10)
        ]

    orders = (
        make_daily_orders("web", 0, 9)
        + make_daily_orders("web", 1, 1)
        + make_daily_orders("web", 8, 4)
        + make_daily_orders("app", 1, 1)
        + make_daily_orders("app", 8, 3)
    )
    alerts_df = JOBS["quality_spike_alerts"](
        spark, write_tables(tmp_path, orders_raw=orders)
    )
    assert_same_rows(alerts_df, [("web", timestamp_at(8).date(), 10, 4, 10, 1)])


def test_missing_amount_is_imputed_exactly_for_fixed_price_product(spark, tmp_path):
    orders = [
        *[order(1, amount=199.99)] * 99,
        order(2, amount=199.90),
        order(3, amount=None, received_at=timestamp_at(30)),
    ]
    estimates_df = JOBS["estimate_missing_amount"](
        spark, write_tables(tmp_path, orders_raw=orders)
    )
    assert_same_rows(estimates_df.select("order_id", "estimated_amount"), [(3, 199.99)])


def test_performance_reports_for_run_with_one_straggler(spark, tmp_path):
    columns = "run_id", "task_no", "executor_no", "launch_ms", "duration_ms", "status"
    attempts = [
        (1, 0, 0, 0, 100, "success"),
        (1, 1, 0, 50, 100, "success"),
        (1, 2, 0, 150, 50, "failed"),
        (1, 2, 1, 300, 19_700, "success"),
        (2, 0, 0, 0, 5000, "killed"),
    ]
    task_metrics = [
        dict(zip(columns, row), attempt_id=attempt_id, stage_no=4, action="write")
        for attempt_id, row in enumerate(attempts)
    ]
    runs = [
        {"run_id": 1, "memory_gb": 8},
        {"run_id": 2, "baseline_run_id": 1, "memory_gb": 16},
    ]
    data_dir = write_tables(
        tmp_path, task_metrics=task_metrics + task_metrics[:2], job_runs=runs
    )
    expected = {
        "slow_stage_diagnosis": [
            (1, 4, 3, 100, 19_700, 19_900, 0, 0, 0, "salting"),
            (2, 4, *[0] * 7, "none"),
        ],
        "tuning_run_comparison": [
            (2, 4, 1, ["memory_gb"], 1, 5000, 0, 0, 1.0, 3, 20_000, 0, 0, 0.75, 4.0)
        ],
        "slow_action_report": [
            (1, "write", 1, 20_000, 1, True, 4, 20_000, 2, 19_700),
            (2, "write", 1, 5000, 1, False, 4, 5000, 0, 5000),
        ],
        "executor_health": [
            (1, 0, 3, 1, 250, 0, 0, 0, 250 / 9975, 2, 19_800),
            (1, 1, 1, 0, 19_700, 0, 0, 0, 19_700 / 9975, 1, 300),
            (2, 0, 1, 0, 5000, 0, 0, 0, 1.0, 1, 0),
        ],
    }
    for name, rows in expected.items():
        assert_same_rows(JOBS[name](spark, data_dir), rows)
