"""Strict validation of scoring input, where imputed values would send misleading scores to the CRM."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    try_divide,
    when,
)

from holdfast.functions.numbers import is_blank, is_finite, parse_number
from holdfast.operators.cleaning import numbers_held_as_text
from holdfast.operators.records import aggregate_per_feature
from holdfast.spec import NUMERIC, TELECOM, Feature, FeatureSpec


def is_allowed_category(text: Column, feature: Feature) -> Column:
    """Check that a string exactly matches one of the feature's allowed values."""
    return text.isin(*feature.choices) if feature.choices else text.isNotNull()


def is_valid_number(number: Column, feature: Feature) -> Column:
    """Check that a number is finite, and an integer if the feature requires one."""
    return number % 1 == 0 if feature.whole else is_finite(number)


def is_in_range(number: Column, feature: Feature) -> Column:
    """Check that a number lies within the feature's inclusive bounds."""
    lower_bound = float("-inf") if feature.minimum is None else feature.minimum
    upper_bound = float("inf") if feature.maximum is None else feature.maximum
    return number.between(lower_bound, upper_bound)


def build_feature_checks(
    df: DataFrame, spec: FeatureSpec = TELECOM
) -> dict[str, Column]:
    """Build a predicate per feature that is true for valid values and false or null otherwise."""
    numeric_text_columns = numbers_held_as_text(df, spec)
    checks = {}
    for feature in spec:
        value = col(feature.name)
        if feature.role != NUMERIC:
            checks[feature.name] = is_allowed_category(value, feature)
        elif feature.name in numeric_text_columns:
            checks[feature.name] = _is_allowed_numeric_text(value, feature)
        else:
            checks[feature.name] = is_valid_number(value, feature) & is_in_range(
                value, feature
            )
    return checks


def _is_allowed_numeric_text(text: Column, feature: Feature) -> Column:
    # Once the string is known to be numeric, a plain cast is cheaper than parsing it again.
    is_number = is_valid_number(parse_number(text), feature)
    is_allowed = is_number & is_in_range(text.try_cast("double"), feature)
    return is_allowed | is_blank(text) if feature.blank_is_zero else is_allowed


def is_valid(df: DataFrame, spec: FeatureSpec = TELECOM) -> Column:
    """Check that every feature in a row is valid. The result is never null."""
    return coalesce(reduce(and_, build_feature_checks(df, spec).values()), lit(False))


def failed_check_names(checks: Mapping[str, Column]) -> Column:
    """Return an array of the names of the checks that a row fails, in ``checks`` order."""
    names = [when(check, None).otherwise(name) for name, check in checks.items()]
    return array_compact(array(*names))


def with_parsed_numbers(df: DataFrame, spec: FeatureSpec = TELECOM) -> DataFrame:
    """Cast the numeric string columns of validated rows to double, treating blanks as 0."""
    return df.withColumns(
        {
            name: coalesce(col(name).try_cast("double"), lit(0.0))
            for name in numbers_held_as_text(df, spec)
        }
    )


def filter_valid_rows(df: DataFrame, spec: FeatureSpec = TELECOM) -> DataFrame:
    """Return the rows whose features are all valid, with numeric strings parsed for scoring."""
    return with_parsed_numbers(df.filter(is_valid(df, spec)), spec)


def with_bad_fields(df: DataFrame, spec: FeatureSpec = TELECOM) -> DataFrame:
    """Add ``bad_fields``, listing the customer column if it is null, then each invalid feature."""
    checks = {spec.customer: isnotnull(spec.customer), **build_feature_checks(df, spec)}
    return df.withColumn("bad_fields", failed_check_names(checks))


def quarantine(
    df: DataFrame, spec: FeatureSpec = TELECOM
) -> tuple[DataFrame, DataFrame]:
    """Split rows into accepted (with parsed numbers) and rejected (raw, with ``bad_fields``).

    Every input row appears in exactly one of the two outputs.
    """
    is_accepted = isnotnull(spec.customer) & is_valid(df, spec)
    return with_parsed_numbers(df.filter(is_accepted), spec), with_bad_fields(
        df.filter(~is_accepted), spec
    )


def compute_input_quality(
    df: DataFrame, by: Sequence[str], spec: FeatureSpec = TELECOM
) -> DataFrame:
    """Count null and disallowed values per group and feature in a single aggregation."""
    checks = build_feature_checks(df, spec)
    n_rows = count("*")

    def build_count_exprs(name: str) -> dict[str, Column]:
        n_non_null = count(name)
        n_allowed = count_if(checks[name])
        return {
            "n_rows": n_rows,
            "n_null": n_rows - n_non_null,
            "n_disallowed": n_non_null - n_allowed,
        }

    bad_share = try_divide(col("n_null") + col("n_disallowed"), "n_rows")
    return aggregate_per_feature(df, spec.names(), by, build_count_exprs).withColumn(
        "bad_share", bad_share
    )
