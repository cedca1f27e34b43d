"""Tests that each job with a DuckDB reference query returns the same rows as that query."""

import importlib
import pkgutil

import pytest

from ordersieve import plans, streaming
from ordersieve.jobs import discover_jobs
from ordersieve.plans.screening import quality_report
from ordersieve.plans.screening_sql import UNTIMED_QUALITY_REPORT
from tests.compare import assert_matches_sql, get_physical_plan

JOBS = discover_jobs()
SQL_STATEMENTS = {
    name.lower(): statement
    for package in (plans, streaming)
    for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    if module.name.endswith("_sql")
    for name, statement in vars(importlib.import_module(module.name)).items()
    if name.isupper() and name.lower() in JOBS
}


@pytest.mark.parametrize("name", sorted(SQL_STATEMENTS))
def test_job_matches_reference_sql(spark, data_dir, name):
    result = JOBS[name](spark, data_dir)
    assert_matches_sql(result, SQL_STATEMENTS[name], data_dir)
    assert not any(
        operator in get_physical_plan(result)
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )


def test_quality_report_matches_reference_sql_and_has_single_timestamp(spark, data_dir):
    report = quality_report(spark, data_dir)
    assert_matches_sql(report.drop("checked_at"), UNTIMED_QUALITY_REPORT, data_dir)
    assert (
        report.where("checked_at > now() - INTERVAL 10 MINUTES")
        .select("checked_at")
        .distinct()
        .count()
        == 1
    )
