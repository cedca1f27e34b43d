"""Tests for the CLI, using synthetic feeds with known defects."""

import pytest

from ordersieve.cli import main
from ordersieve.orders import (
    CURATED_PATH,
    QUALITY_REPORT_PATH,
    QUARANTINE,
    REVENUE_PATH,
)
from ordersieve.sources.synthetic import COUNTRY_SHARES, generate_orders
from tests.compare import assert_same_rows, get_parquet_mtimes


@pytest.fixture(scope="module")
def generated(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("generated")
    assert main(["generate", "--data-dir", str(data_dir), "--size", "small"]) == 0
    return data_dir


def build_etl_args(data_dir, output_dir, *flags: str) -> list[str]:
    input_args = [
        "--orders",
        f"{data_dir}/orders_raw.parquet",
        "--products",
        f"{data_dir}/products.parquet",
    ]
    return ["etl", *input_args, "--output", str(output_dir), *flags]


def test_etl_reports_exactly_the_injected_defects(spark, generated, tmp_path, capsys):
    assert main(build_etl_args(generated, tmp_path)) == 0
    assert "category_1" in capsys.readouterr().out
    counts = [
        spark.read.parquet(str(tmp_path / output)).count()
        for output in (CURATED_PATH, QUARANTINE, REVENUE_PATH)
    ]
    assert counts == [99_772, 228, 40]
    failures_df = spark.read.parquet(str(tmp_path / QUALITY_REPORT_PATH)).where(
        "failed_count > 0"
    )
    assert_same_rows(
        failures_df.select("check_name", "failed_count"),
        [("negative_amount", 101), ("null_customer_id", 81), ("invalid_country", 48)],
    )


@pytest.mark.parametrize(
    ("flag", "reason"),
    [("--fail-fast", "failed_total is 230"), ("--strict-schema", "coupon_code")],
)
def test_validation_failure_exits_with_status_1(
    generated, tmp_path, caplog, flag, reason
):
    assert main(build_etl_args(generated, tmp_path, flag)) == 1
    assert reason in caplog.records[-1].getMessage()
    assert not (tmp_path / CURATED_PATH).exists()


def test_each_policy_overwrites_previous_outputs_unless_run_fails(
    spark, generated, tmp_path
):
    runs = [
        ("quarantine", 0, 99_772, 228),
        ("fail_fast", 1, 99_772, 228),
        ("drop", 0, 99_772, 0),
    ]
    for policy, status, *counts in [*runs, runs[0], ("continue", 0, 100_000, 0)]:
        flags = ["--storage", "disk", "--audit"] if policy == "continue" else []
        assert (
            main(build_etl_args(generated, tmp_path, "--policy", policy, *flags))
            == status
        )
        assert [
            spark.read.parquet(str(tmp_path / output)).count()
            for output in (CURATED_PATH, QUARANTINE)
        ] == counts
        assert (
            spark.read.parquet(str(tmp_path / REVENUE_PATH))
            .selectExpr("sum(order_count)")
            .first()[0]
            == counts[0]
        )


def test_job_can_be_listed_and_run(spark, generated, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "approx_hot_keys" in capsys.readouterr().out
    assert (
        main(
            [
                "run",
                "approx_hot_keys",
                "--data-dir",
                str(generated),
                "--result",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).drop("estimated_rows"), [("product_id", 1)]
    )


def test_job_parameters_are_exposed_as_cli_options(
    spark, awkward_dir, tmp_path, capsys
):
    date_args = ["--first-day", "2025-03-04", "--last-day", "2025-03-04"]
    assert (
        main(
            [
                "run",
                "daily_quality_history",
                "--data-dir",
                awkward_dir,
                "--output",
                str(tmp_path),
                *date_args,
            ]
        )
        == 0
    )
    assert {file.parent.name for file in get_parquet_mtimes(tmp_path)} == {
        "received_day=2025-03-04"
    }
    assert (
        main(
            [
                "run",
                "top_customers",
                "--data-dir",
                awkward_dir,
                "--top",
                "3",
                "--explain",
            ]
        )
        == 0
    )
    assert "Arguments: 3, [round(total_amount" in capsys.readouterr().out


def test_trial_runs_without_input_files(spark, tmp_path):
    clean_run_flags = ["--no-defects", "--no-drift", "--fail-fast", "--strict-schema"]
    assert (
        main(["trial", "--output", str(tmp_path), "--size", "5000", *clean_run_flags])
        == 0
    )
    assert [
        spark.read.parquet(str(tmp_path / output)).count()
        for output in (CURATED_PATH, QUARANTINE)
    ] == [5000, 0]


def test_usage_errors_exit_with_status_2(spark, tmp_path):
    assert main(["run", "top_customers", "--data-dir", str(tmp_path)]) == 2
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "run",
                "top_customers",
                "--data-dir",
                str(tmp_path),
                "--output",
                str(tmp_path),
            ]
        )


def test_generated_orders_match_expected_distributions(spark):
    orders_df = generate_orders(spark, 200_000, defects=False)
    shares = {
        country: count / 200_000
        for country, count in orders_df.groupBy("country").count().collect()
    }
    assert shares == pytest.approx(COUNTRY_SHARES, rel=0.15, abs=0)
    assert orders_df.where("product_id = 1").count() / 200_000 == pytest.approx(
        0.55, abs=0.01
    )
    assert orders_df.where(
        "amount <= 0 OR amount >= 500 OR customer_id NOT BETWEEN 0 AND 99999"
    ).isEmpty()
    assert {row.coupon_code for row in orders_df.limit(10).collect()} == {
        f"CPN_{i}" for i in range(5)
    }

    unskewed_df = generate_orders(spark, 200_000, skew=False, drift=False)
    assert (
        "coupon_code" not in unskewed_df.columns
        and unskewed_df.where("product_id = 1").count() < 400
    )


def test_generated_orders_are_deterministic_per_seed(spark):
    assert_same_rows(
        generate_orders(spark, 500),
        generate_orders(spark, 5000).where("order_id < 500"),
    )
    assert (
        generate_orders(spark, 500)
        .intersect(generate_orders(spark, 500, seed=1))
        .isEmpty()
    )
