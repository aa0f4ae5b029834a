"""PII detection and redaction tests. All addresses, numbers and credentials are synthetic."""

import random
import re

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler

from holdfast.llm.pii import detect_pii, train_redaction_model, trees_as_sql
from holdfast.llm.pii_examples import generate_synthetic_examples
from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(value)[::-1])
    )
    return 14 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def redacted(text, spans):
    output, cursor = "", 0
    for span in spans:
        if span.start >= cursor:
            output += f"{text[cursor : span.start]}<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return text and output + text[cursor:]


@pytest.fixture(scope="module")
def model(spark):
    return train_redaction_model(generate_synthetic_examples(spark))


def test_rule_based_spans_match_regex_reference(spark, model):
    rng = random.Random(8)
    parts = [
        *"0125 .-+@_(a😀\n",
        "1.2.",
        "255.",
        "256",
        "a@b.c",
        "+1 555 ",
        "4111111111111111",
    ]
    rows = [
        (n, "".join(rng.choices(parts, k=40))) for n in range(400)
    ] + edge_case_rows()
    rows += [
        (500, "1 " * 30_000 + "x@y" + ".z" * 30_000),
        (501, generate_text(1, 30_000) + " 000.1.2.3"),
    ]
    rows += [(502, "a@b.cd")] * 2 + [(None, "a@b.c_d@e.f"), (502, "then a@b.cd")]
    actual = detect_pii(
        with_conflicting_columns(documents(spark, rows), "spans", "redacted"), model
    )
    actual = actual.collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert [
            (s.kind, s.start, s.end) for s in row.spans if s.certain
        ] == reference_pii_spans(row.text)
        assert row.redacted == redacted(row.text, row.spans)
    assert {s.kind for row in actual for s in row.spans if s.certain} == set(
        REFERENCE_RULES
    )


def test_ambiguous_spans_are_redacted_based_on_context(spark, model):
    digest = "0123456789abcdef" * 2
    cases = {
        "😀 call 2025550143 today": "😀 call <PHONE> today",
        f'token = "{digest}"': 'token = "<SECRET>"',
        "write to ann [at] nowhere [dot] org, ok": "write to <EMAIL>, ok",
        "so +1 (202) 555-0143 and 10.0.0.1.": "so <PHONE> and <IP>.",
        "x 4111111111111111 4012888888881881 y": "x <CARD> <CARD> y",
        "1.2.3.4@b.cd!": "<EMAIL>!",
        **{
            text: text
            for text in ("order 2025550143", f"commit {digest}", "In 1999.", "", None)
        },
    }
    result_df = detect_pii(documents(spark, list(enumerate(cases))), model)
    assert dict(result_df.select("text", "redacted").collect()) == cases
    assert not re.search(
        "Python|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_redacts_all_spans_in_long_text(spark, model):
    docs = documents(spark, [(1, "é😀 write a@b.cd " * 30_000 + "ü")])
    actual = detect_pii(docs, model).selectExpr("size(spans)", "redacted").collect()
    assert actual == [(30_000, "é😀 write <EMAIL> " * 30_000 + "ü")]


def test_span_accuracy_on_held_out_examples(spark, model):
    examples = generate_synthetic_examples(spark, 1000, seed=7).selectExpr(
        "0 doc_id", "text", "spans truth"
    )
    predictions = detect_pii(examples, model).collect()
    correct = [
        [(s.start, s.end) for s in row.spans] == row.truth for row in predictions
    ]
    assert sum(correct) >= 0.9 * len(correct)


def test_only_rule_based_spans_are_redacted_without_training_data(spark):
    model = train_redaction_model(generate_synthetic_examples(spark, 0))
    docs = documents(spark, [(1, "a@b.cd 202-555-0143")])
    assert detect_pii(docs, model).first().redacted == "<EMAIL> 202-555-0143"
    assert detect_pii(documents(spark, []), model).collect() == []


def test_trees_as_sql_matches_mllib_predictions(spark):
    columns = (
        "sin(id) / 1e6 AS x",
        "id % 7 AS y",
        "int(1e6 * x + y / 7 + cos(9 * id) > 1) AS label",
    )
    assembler = VectorAssembler(inputCols=["x", "y"], outputCol="features")
    train_df = assembler.transform(
        spark.range(300, numPartitions=1).selectExpr(*columns)
    )
    gbt_model = GBTClassifier(maxIter=3, maxDepth=3).fit(train_df)
    predictions = gbt_model.transform(train_df).selectExpr(
        "rawPrediction", trees_as_sql(gbt_model, ["x", "y"])
    )
    for raw, margin in predictions.collect():
        assert margin == pytest.approx(raw[1])
