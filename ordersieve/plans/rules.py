"""Run data quality checks defined in a rules table rather than in code."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.functions.columns import named, zero_if_null
from ordersieve.operators.checks import Check, CheckKind, build_check_report
from ordersieve.operators.joins import broadcast_if_small
from ordersieve.sources.tables import create_literal_df, read_table, union_by_name

# The tables that rules may reference.
DATASETS = ("orders_raw", "customers", "products")

_TARGET_KEYS = ["dataset", "column_name", "kind"]
_TARGET_SCHEMA = "dataset string, column_name string, kind string, measure string"


def rule_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rules in the ``quality_rules`` table and flag those that no longer match their dataset's schema."""
    datasets = {name: read_table(spark, data_dir, name) for name in DATASETS}
    return apply_rules(read_table(spark, data_dir, "quality_rules"), datasets)


def apply_rules(rules: DataFrame, datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per rule: passed, failed, or skipped (unknown dataset, column or kind, or incompatible type).

    The rules stay in a DataFrame. The query plan depends only on the distinct column and check kind pairs, which are
    bounded by the schemas, so any number of rules on a dataset share the same scans.
    """
    supported_targets = [
        (name, field.name, kind.value)
        for name, table in datasets.items()
        for field in table.schema
        for kind in CheckKind
        if kind.suits(field.dataType)
    ]
    target_rows = [
        (*target, str(index)) for index, target in enumerate(supported_targets)
    ]
    targets = broadcast_if_small(
        create_literal_df(rules.sparkSession, target_rows, _TARGET_SCHEMA)
    )
    rules = rules.join(targets, _TARGET_KEYS, "left")

    # An accepted_values check with an empty list fails all non-null rows; each rule's accepted rows are then subtracted.
    checks: dict[str, list[Check]] = {}
    for target in (
        rules.where("measure IS NOT NULL")
        .select(*_TARGET_KEYS, "measure")
        .distinct()
        .collect()
    ):
        checks.setdefault(target.dataset, []).append(
            Check(target.measure, CheckKind(target.kind), target.column_name)
        )

    failed_count = F.col("failed_count") - zero_if_null("accepted_rows")
    status = (
        F.when(F.isnull("measure"), "skipped")
        .when(failed_count == 0, "passed")
        .otherwise("failed")
    )
    return (
        rules.join(
            _compute_measures(rules.sparkSession, datasets, checks), "measure", "left"
        )
        .join(_count_accepted_rows(rules, datasets, checks), "rule_id", "left")
        .withColumns({"status": status, "failed_count": failed_count})
        .select(
            "rule_id", "dataset", "check_name", "status", "failed_count", "total_count"
        )
    )


def _compute_measures(
    spark: SparkSession,
    datasets: Mapping[str, DataFrame],
    checks: Mapping[str, list[Check]],
) -> DataFrame:
    empty_df = create_literal_df(
        spark, [], "check_name string, failed_count long, total_count long"
    )
    reports = (build_check_report(datasets[name], checks[name]) for name in checks)
    return union_by_name([empty_df, *reports]).withColumnRenamed(
        "check_name", "measure"
    )


def _count_accepted_rows(
    rules: DataFrame,
    datasets: Mapping[str, DataFrame],
    checks: Mapping[str, list[Check]],
) -> DataFrame:
    empty_df = create_literal_df(rules.sparkSession, [], "measure string, value string")
    unpivoted_dfs = []
    for name, table in datasets.items():
        value_checks = [
            check
            for check in checks.get(name, [])
            if check.kind == CheckKind.ACCEPTED_VALUES
        ]
        if value_checks:
            projected = table.select(
                *(named(check.column).alias(check.name) for check in value_checks)
            )
            unpivoted_dfs.append(projected.unpivot([], None, "measure", "value"))
    counts = (
        union_by_name([empty_df, *unpivoted_dfs]).groupBy("measure", "value").count()
    )
    accepted = rules.select(
        "rule_id", "measure", F.explode(F.array_distinct("accepted")).alias("value")
    )
    return (
        accepted.join(counts, ["measure", "value"])
        .groupBy("rule_id")
        .agg(F.sum("count").alias("accepted_rows"))
    )
