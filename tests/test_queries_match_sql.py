"""Tests that each query with a reference SQL statement matches that statement's DuckDB result."""

import re
from importlib import import_module

import pytest

from holdfast.plans import monitoring, monitoring_sql
from tests.support import assert_matches_sql, get_physical_plan

PLAN_MODULES = (
    "profiling",
    "preparation",
    "tracking",
    "evaluation",
    "scoring",
    "retention",
    "monitoring",
)


def iter_queries_with_sql():
    for module_name in PLAN_MODULES:
        queries = vars(import_module(f"holdfast.plans.{module_name}"))
        for name, sql in vars(
            import_module(f"holdfast.plans.{module_name}_sql")
        ).items():
            if (
                name.isupper()
                and not name.startswith("_")
                and callable(queries.get(name.lower()))
            ):
                yield pytest.param(queries[name.lower()], sql, id=name.lower())


@pytest.mark.parametrize(("query", "sql"), list(iter_queries_with_sql()))
def test_query_matches_reference_sql(spark, small_data, many_partitions, query, sql):
    result_df = query(spark, small_data)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, small_data, sql)


def test_monitoring_report_contains_all_checks(spark, medium_data):
    report_df = monitoring.monitoring_cycle_report(spark, medium_data)
    checks_df = report_df.drop("evaluated_on", "limits", "action", "analyst")
    assert_matches_sql(checks_df, medium_data, monitoring_sql.MONITORING_CHECKS)
    assert report_df.filter(
        "(action is null) != (status = 'ok') or limits is null"
    ).isEmpty()


def test_alert_routing_follows_playbook(spark, medium_data):
    routed_df = monitoring.route_alerts(spark, medium_data)
    assert_matches_sql(
        routed_df.drop("action"), medium_data, monitoring_sql.ALERT_ROUTES
    )
    assert routed_df.filter("(action is null) != (recipients is null)").isEmpty()
