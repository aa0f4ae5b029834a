"""Tests for column functions: numeric helpers, periods, alert thresholds and p-values."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from holdfast.functions import numbers, periods, statistics
from holdfast.functions.labels import AlertThresholds, flag_at_threshold, to_yes_no
from holdfast.runtime import create_small_df
from tests.support import records


def apply_column_function(spark, function, data_type, values):
    df = create_small_df(spark, [(value,) for value in values], f"x {data_type}")
    return [record["y"] for record in records(df.select(function(col("x")).alias("y")))]


def test_parse_number_parses_numeric_strings(spark):
    inputs = ["7", "+.5", "-3.", "1.2e3", " 8\t\n", "1E-2", "\x0b4\x0c"]
    assert apply_column_function(spark, numbers.parse_number, "string", inputs) == [
        7,
        0.5,
        -3,
        1200,
        8,
        0.01,
        4,
    ]


def test_parse_number_returns_null_for_invalid_strings(spark):
    inputs = [
        None,
        "",
        " ",
        ".",
        "NaN",
        "Infinity",
        "12d",
        "1f",
        "0x1p3",
        "1_0",
        "1.234,50",
        "1e999",
    ]
    inputs += ["$8", "1 2", "1e", "\u0663", "\u00a07", "9" * 100_000 + "x"]
    assert apply_column_function(spark, numbers.parse_number, "string", inputs) == [
        None
    ] * len(inputs)


def test_ceil_fraction_rounds_up_without_floating_point_error(spark):
    seven_percent = apply_column_function(
        spark, lambda n: numbers.ceil_fraction_of(n, 0.07), "bigint", [0, 1, 100, 101]
    )
    assert seven_percent == [0, 1, 7, 8]
    with pytest.raises(ValueError, match="between 0 and 1"):
        numbers.exact_fraction(1.5)


def test_sigmoid_and_softplus_are_finite_for_extreme_logits(spark):
    logits = [-800.0, 0.0, 800.0, None]
    assert apply_column_function(spark, numbers.sigmoid, "double", logits) == [
        0,
        0.5,
        1,
        None,
    ]
    assert apply_column_function(spark, numbers.softplus, "double", logits) == [
        0,
        math.log(2),
        800,
        None,
    ]


def test_score_equal_to_threshold_is_labelled_yes(spark):
    labels = apply_column_function(
        spark,
        lambda score: to_yes_no(flag_at_threshold(score)),
        "double",
        [0.4999, 0.5, None],
    )
    assert labels == ["No", "Yes", None]


def test_alert_thresholds_are_exclusive(spark):
    values = [800.0, 800.1, 2000.0, 2000.1, None]
    statuses = ["ok", "alert", "alert", "critical", "ok"]
    assert (
        apply_column_function(spark, AlertThresholds(800, 2000).above, "double", values)
        == statuses
    )
    assert apply_column_function(
        spark, AlertThresholds(0.05).below, "double", [0.05, 0.0]
    ) == ["ok", "alert"]
    assert (
        AlertThresholds(0.48, 0.43).describe("below")
        == "alert if below 0.48, critical if below 0.43"
    )


def test_hour_in_session_time_zone_dst_gap_is_preserved(spark):
    def truncate_to_hour(timestamp):
        return periods.epoch_to_timestamp("HOUR", periods.epoch_hours(timestamp))

    dst_gap_time = datetime(2026, 3, 8, 2, 30)
    assert apply_column_function(
        spark, truncate_to_hour, "timestamp_ntz", [dst_gap_time]
    ) == [datetime(2026, 3, 8, 2)]


def test_weeks_start_on_monday(spark):
    timestamps = [datetime(2026, 1, 4, 23, 59, 59, 999999), datetime(2026, 1, 5)]
    mondays = [date(2025, 12, 29), date(2026, 1, 5)]
    assert (
        apply_column_function(spark, periods.week_of, "timestamp_ntz", timestamps)
        == mondays
    )


def test_ks_p_value_matches_tabulated_values(spark):
    def compute_p_value(statistic):
        return statistics.ks_p_value(statistic, lit(2), lit(2))

    p_values = apply_column_function(
        spark, compute_p_value, "double", [0.1, 1.3581, 1.6276, 50.0, None]
    )
    assert p_values == pytest.approx([1, 0.05, 0.01, 0, None], abs=1e-5)


def reference_chi_square_tail(statistic, dof):
    """Return the chi-square p-value using the finite series for integer degrees of freedom."""
    x, offset = statistic / 2, dof % 2 / 2
    powers = (j + offset for j in range(dof // 2))
    series_sum = sum(math.exp(p * math.log(x) - x - math.lgamma(p + 1)) for p in powers)
    return series_sum + (math.erfc(math.sqrt(x)) if dof % 2 else 0)


def test_chi_square_p_value_matches_reference_over_wide_range(spark):
    cases = [
        (dof * factor, dof)
        for dof in (1, 2, 3, 9, 100, 20_001)
        for factor in (1e-6, 0.5, 0.98, 1.0, 1.03, 3.0, 60.0, 300.0, 1e9)
    ]
    df = create_small_df(spark, cases, "statistic double, dof int")
    p_values_df = df.select(
        statistics.chi_square_p_value(col("statistic"), col("dof")).alias("p")
    )
    expected = [reference_chi_square_tail(*case) for case in cases]
    assert [record["p"] for record in records(p_values_df)] == pytest.approx(
        expected, abs=1e-9
    )
