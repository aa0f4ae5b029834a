"""Regression tests for physical plans: scans, shuffles, Python UDFs, codegen and pushdown."""

import re

import pytest

from holdfast.plans import (
    evaluation,
    monitoring,
    preparation,
    profiling,
    retention,
    scoring,
)
from holdfast.sources import tables
from tests.support import get_physical_plan


@pytest.fixture(autouse=True)
def as_if_large(many_partitions, monkeypatch):
    monkeypatch.setattr(tables, "_SPREAD_BELOW_BYTES_PER_CORE", 0)


def count(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("query", "n_shuffles", "n_python_steps"),
    [
        (preparation.production_features, 0, 0),
        (preparation.baseline_features, 0, 0),
        (preparation.stratified_folds, 0, 0),
        (scoring.rule_risk_scores, 0, 0),
        (scoring.network_scores, 0, 1),
        (profiling.service_bundle_churn, 1, 0),
        (profiling.weekly_input_quality, 1, 0),
        (profiling.weekly_quartiles_approx, 1, 0),
        (evaluation.classification_report, 1, 0),
        (evaluation.threshold_sweep, 2, 0),
        (retention.customer_risk_changes, 2, 0),
    ],
)
def test_plan_has_single_scan_and_no_extra_shuffles(
    spark, small_data, query, n_shuffles, n_python_steps
):
    plan = get_physical_plan(query(spark, small_data))
    assert count("Scan", plan) == 1
    assert count("Exchange", plan) == n_shuffles
    assert count(r"\w*Python", plan) == n_python_steps


def test_production_features_fit_whole_stage_codegen_method_limit(
    spark, small_data, capsys
):
    preparation.production_features(spark, small_data).explain("codegen")
    (max_method_bytes,) = re.findall(
        r"maxMethodCodeSize:(\d+)", capsys.readouterr().out
    )
    assert int(max_method_bytes) <= int(
        spark.conf.get("spark.sql.codegen.hugeMethodLimit")
    )


def test_weekly_joins_reuse_partitioning_by_customer_and_week(spark, small_data):
    plan = get_physical_plan(monitoring.missed_churner_profile(spark, small_data))
    assert count("Exchange", plan) == count("Scan", plan) + 1 == 4


@pytest.mark.parametrize(
    ("query", "n_scoring_steps"),
    [(scoring.request_field_errors, 0), (scoring.answer_predict_requests, 1)],
)
def test_request_bodies_are_parsed_once_and_only_oversized_ones_use_python_udf(
    spark, small_data, query, n_scoring_steps
):
    plan = get_physical_plan(query(spark, small_data))
    _, regular_branch, oversized_branch, after_union = re.split(
        r"\n\(\d+\) (?:Scan|Union)", plan
    )
    assert [
        part.count("from_json(")
        for part in (regular_branch, oversized_branch, after_union)
    ] == [1, 1, 1]
    n_python_steps = [
        count(r"\w*Python", part)
        for part in (regular_branch, oversized_branch, after_union)
    ]
    assert n_python_steps == [0, 1, n_scoring_steps]
    assert count("Exchange", plan) == 1


def test_filters_and_projections_are_pushed_down_to_scan(spark, small_data):
    plan = get_physical_plan(retention.label_observations(spark, small_data))
    assert "GreaterThanOrEqual(report_date,2025-04-01)" in plan
    assert "ReadSchema: struct<customerid:string,report_date:date>" in plan
    assert "EqualTo(url_path,/predict)" in get_physical_plan(
        monitoring.client_latency_approx(spark, small_data)
    )
