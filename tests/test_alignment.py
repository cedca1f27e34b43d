"""Tests for schema alignment and data quality checks on non-standard input tables."""

import pytest
from pyspark.sql.types import StructType

from ordersieve.operators.alignment import SchemaDriftError, align_schema, detect_drift
from ordersieve.operators.checks import (
    Check,
    CheckKind,
    build_check_report,
    fails_any,
    passes_all,
)
from ordersieve.orders import ORDER_FIELDS, ORDER_SCHEMA, ROW_CHECKS, read_orders
from ordersieve.plans.drift import conversion_failures
from ordersieve.session import overridden
from ordersieve.sources.tables import create_literal_df
from tests.brute_force import converted
from tests.compare import assert_same_rows, collect_rows
from tests.feeds import NUMERIC_STRINGS


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_casts_only_plain_numeric_strings(spark, ansi):
    with overridden(spark, {"spark.sql.ansi.enabled": ansi}):
        rows = [[text] * 3 for text in NUMERIC_STRINGS]
        df = create_literal_df(
            spark, rows, "order_id string, amount string, country string"
        )
        assert_same_rows(
            align_schema(df, ORDER_SCHEMA),
            [
                (
                    converted("order_id", text),
                    None,
                    None,
                    converted("amount", text),
                    text,
                )
                for text in NUMERIC_STRINGS
            ],
        )


def test_column_matching_ignores_case_and_order(spark, caplog):
    df = create_literal_df(
        spark,
        [("US", 3, 1, "x")],
        "COUNTRY string, Amount int, Order_ID long, `a.b` string",
    )
    aligned_df = align_schema(df, ORDER_SCHEMA)
    assert aligned_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in ORDER_SCHEMA
    ]
    assert (
        collect_rows(aligned_df)
        == collect_rows(align_schema(aligned_df, ORDER_SCHEMA, strict=True))
        == [(1, None, None, 3.0, "US")]
    )
    assert (
        "adding missing columns as null: ['customer_id', 'product_id']" in caplog.text
    )
    assert "dropping unexpected columns: ['a.b']" in caplog.text


def test_rename_applies_only_when_target_column_is_missing():
    renames = {"CUST_ID": "customer_id"}
    legacy_schema = StructType().add("cust_id", "long")
    assert detect_drift(legacy_schema, ORDER_SCHEMA, renames).renamed == {
        "cust_id": "customer_id"
    }
    drift = detect_drift(
        StructType().add("customer_id", "long").add("cust_id", "long"),
        ORDER_SCHEMA,
        renames,
    )
    assert (drift.renamed, drift.extra) == ({}, ["cust_id"])


def test_overflowing_and_incompatible_casts_return_null(spark):
    df = spark.sql(
        "SELECT 3000000000 AS narrow, array(1) AS number, 'x' AS listed, double('nan') AS whole"
    )
    target_schema = StructType.fromDDL(
        "narrow int, number double, listed array<int>, whole long"
    )
    assert collect_rows(align_schema(df, target_schema)) == [(None, None, None, None)]


def test_strict_mode_enforces_types_but_ignores_case_order_and_nullability(spark):
    df = spark.sql(
        "SELECT 'US' AS Country, 1D AS amount, 1L AS product_id, 1L AS customer_id, 1L AS ORDER_ID"
    )
    assert tuple(align_schema(df, ORDER_SCHEMA, strict=True).columns) == ORDER_FIELDS
    with pytest.raises(SchemaDriftError) as exc_info:
        align_schema(
            df.withColumn("amount", df.amount.cast("float")), ORDER_SCHEMA, strict=True
        )
    assert exc_info.value.drift.retyped == ["amount"]


def test_feed_without_numeric_strings_has_no_conversion_failures(spark, awkward_dir):
    assert conversion_failures(spark, awkward_dir, "orders_raw").isEmpty()


def test_every_row_either_passes_or_fails(spark, awkward_dir):
    outcomes_df = (
        read_orders(spark, awkward_dir)
        .select(passes_all(ROW_CHECKS), fails_any(ROW_CHECKS))
        .distinct()
    )
    assert_same_rows(outcomes_df, [(True, False), (False, True)])


def test_checks_support_arbitrary_schemas_and_grouping(spark):
    rows = [("a", -1, "x"), ("a", -1, None), ("a", None, None), (None, 0, "y")]
    df = create_literal_df(spark, rows, "shop string, `net.weight` int, unit string")
    checks = [
        Check("negative", CheckKind.NON_NEGATIVE, "net.weight"),
        Check("unknown", CheckKind.ACCEPTED_VALUES, "unit", ("x",)),
        Check("repeated", CheckKind.UNIQUE, "unit"),
    ]
    assert_same_rows(
        build_check_report(df, checks, ["shop"]),
        [
            *(("a", "negative", 2, 3), ("a", "unknown", 0, 3), ("a", "repeated", 1, 3)),
            *(
                (None, "negative", 0, 1),
                (None, "unknown", 1, 1),
                (None, "repeated", 0, 1),
            ),
        ],
    )
    with pytest.raises(ValueError, match="single row"):
        checks[2].fails()
