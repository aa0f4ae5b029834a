"""Parse, validate and score raw scoring requests.

A request has a ``request_id`` and a ``body``, which should be one JSON *record* (an object with
exactly the feature fields) or an array of records. Rows with the same ID are duplicates.
Deduplication runs on the results, which are much smaller than the bodies, so that no body is ever
shuffled.
"""

import itertools
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from holdfast.functions import json_values
from holdfast.functions.constants import array_literal
from holdfast.functions.labels import DEFAULT_THRESHOLD, flag_at_threshold, to_yes_no
from holdfast.functions.numbers import is_blank
from holdfast.operators.validation import (
    is_allowed_category,
    is_in_range,
    is_valid_number,
)
from holdfast.spec import NUMERIC, TELECOM, Feature, FeatureSpec

# Error messages of the scoring service. Clients match on these exact strings.
BODY_ERRORS = {
    "empty": "Request body is required",
    "malformed": "Malformed JSON",
    "scalar": "JSON body must be an object or a list of objects",
}
MISSING_MESSAGE = "Field required"
EXTRA_MESSAGE = "Extra inputs are not permitted"
NOT_OBJECT_MESSAGE = "Input should be an object"

_FEATURE_ERROR_TYPES = ("missing", "choice", "type", "range")


def classify_bodies(requests: DataFrame) -> DataFrame:
    """Return each request's body ``kind``, its ``error`` if the kind is invalid, and ``n_records``.

    The kinds are ``empty``, ``malformed``, ``scalar``, ``object`` and ``array``.
    """
    error = _body_error().alias("error")
    n_records = array_size("records").alias("n_records")
    return (
        _parse_bodies(requests)
        .select("request_id", "kind", error, n_records)
        .distinct()
    )


def explode_records(requests: DataFrame, spec: FeatureSpec = TELECOM) -> DataFrame:
    """Return one typed row per record, with its position ``pos``. Mistyped values become null."""

    def cast_feature(feature: Feature) -> Column:
        if feature.role == NUMERIC:
            return json_values.as_number_or_numeric_text(_feature_token(feature))
        return json_values.as_string(_feature_token(feature))

    records = _parse_records(requests, spec).select(
        "request_id",
        "pos",
        "is_object",
        *[cast_feature(feature).alias(feature.name) for feature in spec],
        array_size(_extra_field_names(spec)).alias("n_extra"),
    )
    return records.distinct()


def parse_charges(requests: DataFrame, spec: FeatureSpec = TELECOM) -> DataFrame:
    """Return the parsed ``amount`` and the parse ``outcome`` of each charge in each record.

    Blank strings parse as 0, but unparseable values are an ``error``; those are coerced to 0 only
    in training data.
    """
    charge_spec = FeatureSpec(
        tuple(feature for feature in spec if feature.blank_is_zero)
    )

    def build_parse_result(feature: Feature) -> Column:
        text = json_values.as_string(_feature_token(feature))
        outcome = (
            when(~_is_present(feature), "missing")
            .when(isnull(feature.name), "error")
            .when(text.isNull(), "number")
            .when(is_blank(text), "blank")
            .otherwise("text")
        )
        return struct(
            lit(feature.field).alias("field"),
            outcome.alias("outcome"),
            col(feature.name).alias("amount"),
        )

    parse_results = when(col("is_object"), array(*map(build_parse_result, charge_spec)))
    records = _with_feature_values(_parse_records(requests, charge_spec), charge_spec)
    return records.select("request_id", "pos", inline(parse_results)).distinct()


def find_field_errors(requests: DataFrame, spec: FeatureSpec = TELECOM) -> DataFrame:
    """Return every validation error in every record, with its ``field`` and ``message``.

    The ``fault`` column holds the error type: ``missing``, ``extra``, ``choice``, ``type``,
    ``range`` or ``not_object``.
    """
    records = _with_feature_values(_parse_records(requests, spec), spec)
    validated_df = records.withColumn("faults", _record_errors(spec))
    return validated_df.select(
        "request_id", "pos", inline(array_compact("faults"))
    ).distinct()


def score_requests(
    requests: DataFrame,
    score_fn: Callable[[DataFrame, Column], DataFrame],
    threshold: float = DEFAULT_THRESHOLD,
    keep: Sequence[str] = (),
    spec: FeatureSpec = TELECOM,
) -> DataFrame:
    """Return one response per request: a label per record, in order, or the first error.

    A single invalid record rejects the whole request. Labels are collected as a set of
    (position, label) pairs, so duplicate requests never add more labels than one body has records.

    Args:
        requests: Raw requests.
        score_fn: Adds ``score`` to the rows that meet a condition, as ``ChurnModel.score`` does.
        threshold: The minimum score for a ``Yes`` prediction.
        keep: Additional request columns to pass through.
        spec: The record schema.
    """
    records = _with_feature_values(
        _explode_with_members(_parse_bodies(requests, keep), spec), spec
    )
    request_cols = ["request_id", *keep, "kind"]
    validated_df = records.select(
        *request_cols, "pos", *spec.names(), _first_record_error(spec).alias("fault")
    )
    is_record = isnotnull("pos")
    has_error = isnotnull("fault")
    label = to_yes_no(flag_at_threshold(col("score"), threshold)).alias("label")
    responses = (
        score_fn(validated_df, ~has_error)
        .groupBy(*request_cols)
        .agg(
            F.min(when(is_record & has_error, struct("pos", "fault.*"))).alias("first"),
            sort_array(collect_set(when(is_record, struct("pos", label)))).alias(
                "labels"
            ),
        )
    )
    is_batch = col("kind") == "array"
    position_prefix = when(is_batch, concat("first.pos", lit("."))).otherwise("")
    field_error = concat(position_prefix, "first.field", lit(": "), "first.message")
    error = coalesce(_body_error(), field_error)
    return responses.select(
        "request_id",
        *keep,
        when(error.isNull(), 200).otherwise(400).alias("status_code"),
        is_batch.alias("is_batch"),
        when(error.isNull(), col("labels.label")).alias("predictions"),
        col("first.pos").alias("error_pos"),
        col("first.field").alias("error_field"),
        error.alias("error"),
    )


def _parse_bodies(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each request body into its ``kind`` and, for an object or array, its ``records``."""
    body, document = col("body"), col("document")
    kind = (
        when(body.isNull() | (body == ""), "empty")
        .when(document.isNull(), "malformed")
        .when(document["is_array"], "array")
        .when(json_values.is_object(get(document["tokens"], 0)), "object")
        .otherwise("scalar")
    )
    records = when(kind.isin("object", "array"), document["tokens"])
    parsed_df = json_values.with_parsed_json(
        requests.select("request_id", *keep, "body"), "body"
    )
    return parsed_df.select(
        "request_id", *keep, kind.alias("kind"), records.alias("records")
    )


def _body_error() -> Column:
    return coalesce(
        *[when(col("kind") == kind, message) for kind, message in BODY_ERRORS.items()]
    )


def _explode_with_members(bodies: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Explode to one row per record. A request with no records keeps one row with null ``pos``."""
    record = col("record")
    is_object = json_values.is_object(record)
    fields = [feature.field for feature in spec]
    return (
        bodies.select(*bodies.drop("records").columns, posexplode_outer("records"))
        .withColumnRenamed("col", "record")
        .withColumn("members", when(is_object, json_values.members(record)))
        .withColumns(
            {
                "is_object": is_object,
                "names": col("members.names"),
                "members": json_values.select_members(col("members"), fields),
            }
        )
    )


def _parse_records(requests: DataFrame, spec: FeatureSpec) -> DataFrame:
    # An inner explode would make the optimizer add a filter that parses each body a second time.
    return _explode_with_members(_parse_bodies(requests), spec).filter(isnotnull("pos"))


def _with_feature_values(records: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add a column per feature using the service's type coercion rules; null if unparseable."""

    def parse_feature(feature: Feature) -> Column:
        token = _feature_token(feature)
        if feature.role != NUMERIC:
            return json_values.as_string(token)
        coercions = [
            json_values.as_number_or_numeric_text(token),
            json_values.as_boolean_number(token),
        ]
        if feature.blank_is_zero:
            coercions.append(when(is_blank(json_values.as_string(token)), 0.0))
        return coalesce(*coercions)

    return records.withColumns(
        {feature.name: parse_feature(feature) for feature in spec}
    )


def _feature_token(feature: Feature) -> Column:
    return col("members")[json_values.member_name_token(feature.field)]


def _is_present(feature: Feature) -> Column:
    return array_contains("names", json_values.member_name_token(feature.field))


def _extra_field_names(spec: FeatureSpec) -> Column:
    expected_names = [json_values.member_name_token(feature.field) for feature in spec]
    return array_except("names", array_literal(expected_names, "array<string>"))


def _record_errors(spec: FeatureSpec) -> Column:
    """Return an array of a record's validation errors, with a null for each valid feature."""
    catalog = _error_catalog(spec)
    errors = concat(
        transform(array(*_error_indices(spec)), lambda index: catalog[index]),
        transform(_extra_field_names(spec), _extra_field_error),
    )
    return when(col("is_object"), errors).otherwise(array(_not_object_error()))


def _first_record_error(spec: FeatureSpec) -> Column:
    """Return the first error in ``_record_errors`` without building the array; null if valid."""
    first_extra_field = get(_extra_field_names(spec), 0)
    feature_error = _error_catalog(spec)[coalesce(*_error_indices(spec))]
    error = coalesce(
        feature_error,
        when(first_extra_field.isNotNull(), _extra_field_error(first_extra_field)),
    )
    return when(col("is_object"), error).otherwise(_not_object_error())


def _extra_field_error(name: Column) -> Column:
    return _error_struct(json_values.as_string(name), "extra", EXTRA_MESSAGE)


def _not_object_error() -> Column:
    return _error_struct("", "not_object", NOT_OBJECT_MESSAGE)


def _error_catalog(spec: FeatureSpec) -> Column:
    """Build a lookup array of each feature's ``_FEATURE_ERROR_TYPES``, in feature order.

    Validation checks then only need to return an index into this array.
    """

    def build_entries(feature: Feature) -> list[dict[str, str]]:
        type_message = (
            f"Input should be {'a whole number' if feature.whole else 'a number'}"
        )
        messages = (
            MISSING_MESSAGE,
            _choice_message(feature),
            type_message,
            _range_message(feature),
        )
        return [
            {"field": feature.field, "fault": error_type, "message": message}
            for error_type, message in zip(_FEATURE_ERROR_TYPES, messages, strict=True)
        ]

    entries = [entry for feature in spec for entry in build_entries(feature)]
    return array_literal(
        entries, "array<struct<field string, fault string, message string>>"
    )


def _error_indices(spec: FeatureSpec) -> Iterator[Column]:
    """Yield each feature's error as an index into ``_error_catalog``; null if it is valid."""
    indices = itertools.count()
    for feature in spec:
        missing_idx, choice_idx, type_idx, range_idx = itertools.islice(
            indices, len(_FEATURE_ERROR_TYPES)
        )
        value = col(feature.name)
        if feature.role == NUMERIC:
            range_check = when(~is_in_range(value, feature), range_idx)
            value_check = when(is_valid_number(value, feature), range_check)
            invalid_idx = type_idx
        else:
            value_check = when(is_allowed_category(value, feature), None)
            invalid_idx = choice_idx
        yield value_check.when(_is_present(feature), invalid_idx).otherwise(missing_idx)


def _error_struct(field: Column | str, error_type: str, message: str) -> Column:
    return struct(
        lit(field).alias("field"),
        lit(error_type).alias("fault"),
        lit(message).alias("message"),
    )


def _choice_message(feature: Feature) -> str:
    *others, last = [f"'{choice}'" for choice in feature.choices] or ["text"]
    return (
        f"Input should be {', '.join(others)} or {last}"
        if others
        else f"Input should be {last}"
    )


def _range_message(feature: Feature) -> str:
    bounds = {"at least": feature.minimum, "at most": feature.maximum}
    constraints = [
        f"{qualifier} {bound:g}"
        for qualifier, bound in bounds.items()
        if bound is not None
    ]
    return f"Input should be {' and '.join(constraints)}"
