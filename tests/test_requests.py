"""Test request handling against Python's JSON parser. The malformed bodies are synthetic."""

import json
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_compact, array_size, col, when

from holdfast.functions import oversized_json
from holdfast.operators import requests
from holdfast.operators.risk import with_rule_score
from holdfast.plans import scoring
from holdfast.sources.tables import read_table
from holdfast.spec import NUMERIC, TELECOM
from tests.support import (
    LOYAL_RECORD,
    RISKY_RECORD,
    assert_same_rows,
    make_request,
    rows,
    table,
)

FIELDS = [feature.field for feature in TELECOM]
WHITESPACE = " \t\n\r\f\v"
MALFORMED = object()
VALID_BODY = json.dumps(RISKY_RECORD)

EDGE_CASE_BODIES = [
    *(
        None,
        "",
        " ",
        "null",
        "17",
        '"text"',
        "true",
        json.dumps(VALID_BODY),
        "[]",
        " [ ] ",
        "{}",
        "[[]]",
    ),
    *(
        VALID_BODY + VALID_BODY,
        VALID_BODY + " x",
        VALID_BODY + "]",
        VALID_BODY + "," + VALID_BODY,
        VALID_BODY[:-1],
        f"[{VALID_BODY},]",
    ),
    *(
        "[1],[2]",
        "1],[2",
        "[1]]",
        "[1],null",
        "[NaN]",
        "[Infinity]",
        "[01]",
        "[1.]",
        "{'a': 1}",
    ),
    *(
        "\ufeff{}",
        "{}\x0c",
        '["a\tb"]',
        r'["\x"]',
        '["\\',
        "[1] // note",
        r"[\"a\"]",
        '{"a" "b"}',
    ),
    f"\n\t{VALID_BODY}\r\n",
    f"[null, 3, {json.dumps(VALID_BODY)}, [{VALID_BODY}], {VALID_BODY}]",
    VALID_BODY.replace('"gender"', r'"\u0067ender"').replace(
        "Fiber optic", r"Fiber\u0020optic"
    ),
    VALID_BODY[:-1] + ', "gender": "Other", "tenure": null}',
    '{"gender": "Other", "tenure": {"a": 1, "a": 2},' + VALID_BODY[1:],
    VALID_BODY[:-1]
    + r', "z": 1, "a": {"b": 1, "b": 2}, "z": 2, "": 3, "Gender": 4, "q\" \\": 5}',
    VALID_BODY.replace("195.0", "1e999").replace("97.5", "1" + "0" * 30),
    *(
        RISKY_RECORD | {name: value}
        for name in ("gender", "SeniorCitizen", "tenure", "TotalCharges")
        for value in (
            None,
            True,
            "true",
            7,
            7.0,
            7.5,
            -1,
            "7",
            " 7.0\t",
            "",
            " ",
            "12d",
            [1],
            {},
        )
    ),
    *(
        RISKY_RECORD | {"gender": text}
        for text in (" Male", "Male ", 'a" b', "\\", '\\"', "é😀")
    ),
    *(
        "[" * 1000 + "]" * 1000,
        "[" * 1001 + "]" * 1000,
        "[" * 1500 + "1 2" + "]" * 1500,
    ),
    *(
        "0." + "3" * 1100,
        VALID_BODY.replace("195.0", "195." + "0" * 1100),
        f"[{VALID_BODY * 3}",
    ),
    VALID_BODY[:-1]
    + f', "{"é" * 60_000}": 1, "z": [], "{"é" * 60_000}": 2, "name": "value"}}',
    '[null, "a", 1e999, {"tenure": '
    + '{"a":' * 3000
    + "1"
    + "}" * 3001
    + f", {VALID_BODY}]",
]


def load(body):
    def reject_constant(_):
        raise ValueError

    try:
        return json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return MALFORMED


def classify_body(body):
    value = load(body)
    if value is MALFORMED:
        return ("malformed" if body else "empty"), None
    if isinstance(value, list):
        return "array", len(value)
    return ("object", 1) if isinstance(value, dict) else ("scalar", None)


def elements(bodies):
    for request_id, body in bodies.items():
        value = load(body)
        if isinstance(value, list | dict):
            for pos, element in enumerate(
                value if isinstance(value, list) else [value]
            ):
                yield request_id, pos, element


def parse_number(value):
    is_numeric_text = isinstance(value, str) and re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value.strip(WHITESPACE)
    )
    if (is_numeric_text or type(value) in (int, float)) and abs(float(value)) < float(
        "inf"
    ):
        return float(value)
    return None


def parse_service_number(value, feature):
    if isinstance(value, bool):
        return float(value)
    if feature.blank_is_zero and isinstance(value, str) and not value.strip(WHITESPACE):
        return 0.0
    return parse_number(value)


def iter_validation_errors(record):
    if not isinstance(record, dict):
        yield "", "not_object"
        return
    for feature in TELECOM:
        value = record.get(feature.field)
        number = parse_service_number(value, feature)
        if feature.field not in record:
            yield feature.field, "missing"
        elif feature.role != NUMERIC:
            if value not in feature.choices:
                yield feature.field, "choice"
        elif number is None or (feature.whole and number % 1):
            yield feature.field, "type"
        elif number < 0 or (feature.field == "SeniorCitizen" and number > 1):
            yield feature.field, "range"
    yield from ((name, "extra") for name in record if name not in FIELDS)


def make_requests_df(spark, bodies):
    return table(
        spark,
        "predict_requests",
        [make_request(i, body) for i, body in enumerate(bodies)],
    )


def by_rule(customers, only):
    scored_df = with_rule_score(
        customers.withColumn("seniorcitizen", when(only, col("seniorcitizen")))
    )
    return scored_df.withColumn("score", when(only, col("score")))


@pytest.fixture(scope="module")
def sent(spark, medium_data):
    edge_cases_df = make_requests_df(spark, EDGE_CASE_BODIES)
    return (
        read_table(spark, medium_data, "predict_requests")
        .union(edge_cases_df)
        .union(edge_cases_df)
    )


@pytest.fixture(scope="module")
def bodies(sent):
    return dict(rows(sent, "request_id", "body"))


def test_bodies_are_classified(sent, bodies):
    expected = [
        (request_id, *classify_body(body)) for request_id, body in bodies.items()
    ]
    assert (
        rows(requests.classify_bodies(sent), "request_id", "kind", "n_records")
        == expected
    )


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_random_json_fragments_are_classified(spark, rng):
    tokens = [
        "[",
        "]",
        "[",
        "]",
        "{",
        "}",
        ",",
        ":",
        '"',
        "\\",
        '"a"',
        '"a":',
        "1",
        "null",
        " ",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(1, 7))) for _ in range(5000)]
    classified_df = requests.classify_bodies(make_requests_df(spark, texts))
    expected = [
        (request_id, *classify_body(text)) for request_id, text in enumerate(texts)
    ]
    assert rows(classified_df, "request_id", "kind", "n_records") == expected


@settings(max_examples=3000, database=None)
@given(
    st.lists(st.sampled_from([*'[[]]{},:"\\ 1-.', '"a":', "[[[", "]]]", "null", "NaN"]))
)
def test_oversized_json_parser_rejects_same_inputs_as_python(tokens):
    text = "".join(tokens)
    assert (oversized_json.parse_tokens(text) is None) == (load(text) is MALFORMED)


def test_records_are_exploded_and_typed(sent, bodies):
    def to_typed_row(record):
        if not isinstance(record, dict):
            return [False] + [None] * (len(FIELDS) + 1)
        values = [(feature.role, record.get(feature.field)) for feature in TELECOM]
        columns = [
            (
                parse_number(value)
                if role == NUMERIC
                else value if isinstance(value, str) else None
            )
            for role, value in values
        ]
        return [True, *columns, len(record.keys() - FIELDS)]

    expected = [
        (request_id, pos, *to_typed_row(record))
        for request_id, pos, record in elements(bodies)
    ]
    assert_same_rows(rows(requests.explode_records(sent)), expected)


def test_all_validation_errors_are_reported(sent, bodies):
    expected = [
        (i, pos, *error)
        for i, pos, record in elements(bodies)
        for error in iter_validation_errors(record)
    ]
    assert rows(requests.find_field_errors(sent).drop("message")) == sorted(expected)


def test_charges_are_parsed_strictly(sent, bodies):
    def parse_charge(record, feature):
        value = record.get(feature.field)
        amount = parse_service_number(value, feature)
        if amount is None:
            return ("error" if feature.field in record else "missing"), None
        if isinstance(value, str):
            return ("text" if value.strip(WHITESPACE) else "blank"), amount
        return "number", amount

    expected = [
        (request_id, pos, feature.field, *parse_charge(record, feature))
        for request_id, pos, record in elements(bodies)
        for feature in TELECOM
        if isinstance(record, dict) and feature.field.endswith("Charges")
    ]
    assert_same_rows(rows(requests.parse_charges(sent)), expected)


def test_invalid_request_is_rejected_with_first_error(spark, sent, bodies, medium_data):
    first_errors = {}
    for request_id, pos, record in elements(bodies):
        for field, _ in iter_validation_errors(record):
            first_errors.setdefault(request_id, (pos, field))
    expected = []
    for request_id, body in bodies.items():
        n_labels = None if request_id in first_errors else classify_body(body)[1]
        error = first_errors.get(request_id, (None, None))
        expected.append(
            (request_id, 400 if n_labels is None else 200, n_labels, *error)
        )

    responses_df = requests.score_requests(
        sent, scoring.published_model(spark, medium_data).score
    )
    n_labels = array_size(array_compact("predictions"))
    actual = rows(
        responses_df, "request_id", "status_code", n_labels, "error_pos", "error_field"
    )
    assert actual == expected


def test_response_predictions_and_error_messages(spark):
    without_contract = {
        name: value for name, value in RISKY_RECORD.items() if name != "Contract"
    }
    cases = [
        (RISKY_RECORD | {"TotalCharges": "", "tenure": "2"}, False, ["Yes"], None),
        ([LOYAL_RECORD, RISKY_RECORD] * 6, True, ["No", "Yes"] * 6, None),
        ([], True, [], None),
        ("", False, None, "Request body is required"),
        (VALID_BODY[:40], False, None, "Malformed JSON"),
        ("5", False, None, "JSON body must be an object or a list of objects"),
        (without_contract, False, None, "Contract: Field required"),
        (
            RISKY_RECORD | {"z": 1, "a": 2},
            False,
            None,
            "z: Extra inputs are not permitted",
        ),
        (
            [RISKY_RECORD, RISKY_RECORD | {"gender": "X"}],
            True,
            None,
            "1.gender: Input should be 'Female' or 'Male'",
        ),
        (
            RISKY_RECORD | {"InternetService": None},
            False,
            None,
            "InternetService: Input should be 'DSL', 'Fiber optic' or 'No'",
        ),
    ]
    responses_df = requests.score_requests(
        make_requests_df(spark, [body for body, *_ in cases]), by_rule
    )
    expected = [
        (request_id, *response) for request_id, (_, *response) in enumerate(cases)
    ]
    assert (
        rows(responses_df, "request_id", "is_batch", "predictions", "error") == expected
    )


def test_threshold_determines_label(spark):
    responses_df = requests.score_requests(
        make_requests_df(spark, [LOYAL_RECORD]), by_rule, threshold=0.1
    )
    assert rows(responses_df, "predictions") == [(["Yes"],)]
