"""Tests for lenient cleaning of training data and strict validation of scoring data."""

from holdfast.operators import cleaning, validation
from holdfast.runtime import create_small_df
from holdfast.spec import BINARY, CATEGORICAL, NUMERIC, FeatureSpec
from tests.support import MONDAY, customer, make_report_row, rows, table


def test_missing_or_malformed_charges_default_to_zero(spark):
    raw_charges = [(1, "10.5"), (2, " "), (3, "junk"), (4, None), (5, "NaN"), (6, "-2")]
    repaired_df = cleaning.repair_numbers(
        create_small_df(spark, raw_charges, "id int, totalcharges string")
    )
    assert [value for _, value in rows(repaired_df)] == [10.5, 0, 0, 0, 0, -2]


def test_churn_label_requires_exact_yes(spark):
    df = create_small_df(
        spark, [("Yes",), ("yes",), ("Yes ",), ("No",), (None,)], "churn string"
    )
    assert rows(cleaning.with_label(df).filter("label = 1"), "churn") == [("Yes",)]
    assert cleaning.with_label(df).filter("label = 0").count() == 4


def test_truncates_floats_and_casts_booleans_to_integers(spark):
    df = create_small_df(
        spark, [(1.7, -0.9, True, "x")], "a double, `b.c` double, d boolean, e string"
    )
    assert rows(cleaning.booleans_to_integers(cleaning.truncate_floats(df))) == [
        (1, 0, 1, "x")
    ]


def test_infers_feature_roles_from_schema(spark):
    schema = """line_no int, customerid string, plan string, age int, vip string, fee double,
        churn string"""
    df = create_small_df(spark, [], schema)
    spec = FeatureSpec.infer(df.schema, binary=["vip"])
    assert (spec.names(BINARY), spec.names(CATEGORICAL)) == (["vip"], ["plan"])
    assert cleaning.select_features(df, NUMERIC, spec=spec).columns == ["age", "fee"]
    assert cleaning.select_features(df, spec=spec).columns == [
        "plan",
        "age",
        "vip",
        "fee",
    ]


def test_quarantine_lists_all_invalid_fields_and_drops_no_rows(spark):
    reports = [
        make_report_row(1, "a", totalcharges=" \t"),
        make_report_row(2, "a", totalcharges=" 1.5e2 "),
        make_report_row(3, None),
        make_report_row(4, "b", gender="male", seniorcitizen=2, tenure=None),
        make_report_row(5, None, contract="Two year ", totalcharges="-1"),
        make_report_row(6, "c", monthlycharges=float("nan"), totalcharges="12d"),
        make_report_row(7, "d", totalcharges=None),
    ]
    valid_df, quarantined_df = validation.quarantine(
        table(spark, "crm_reports", reports)
    )
    assert rows(valid_df, "line_no", "totalcharges") == [(1, 0.0), (2, 150.0)]
    assert rows(quarantined_df, "line_no", "bad_fields", "totalcharges") == [
        (3, ["customerid"], "195.0"),
        (4, ["gender", "seniorcitizen", "tenure"], "195.0"),
        (5, ["customerid", "contract", "totalcharges"], "-1"),
        (6, ["monthlycharges", "totalcharges"], "12d"),
        (7, ["totalcharges"], None),
    ]


def test_input_quality_distinguishes_missing_from_invalid_values(spark):
    reports = [
        make_report_row(i, "a", gender=value)
        for i, value in enumerate(["Male", "", "M", None])
    ]
    quality_df = validation.compute_input_quality(
        table(spark, "crm_reports", reports), ["report_date"]
    )
    assert rows(quality_df.filter("bad_share > 0")) == [
        (MONDAY, "gender", 4, 1, 2, 0.75)
    ]
