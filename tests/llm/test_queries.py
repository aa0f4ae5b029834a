"""Tests for the built-in queries, run against the sample data."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from holdfast.llm import queries, queries_sql
from tests.llm.test_pii import reference_pii_spans
from tests.llm.test_quality import reference_quality_counts
from tests.llm.test_simhash import fingerprint


@pytest.fixture(scope="module")
def database(medium_data):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_data}/documents.parquet").create_view("documents")
    return connection


@pytest.fixture(scope="module")
def texts(database):
    return dict(database.sql("SELECT doc_id, text FROM documents").fetchall())


@pytest.mark.parametrize(
    "name", ["repeated_passages", "collocations", "source_divergence"]
)
def test_query_matches_reference_sql(spark, medium_data, database, name):
    expected = database.sql(getattr(queries_sql, name.upper()))
    actual = getattr(queries, name)(spark, medium_data)
    assert actual.columns == expected.columns
    assert sorted(actual.collect()) == sorted(expected.fetchall())


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="Set TOKENIZER_DIR"):
        queries.resolve_tokenizer_file()


def test_unigram_scores_match_reference_sql(spark, medium_data, database, texts):
    held_out = [
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    ]
    database.register("held_out", pa.table({"doc_id": held_out}))
    expected = sorted(database.sql(queries_sql.UNIGRAM_SCORES).fetchall())
    actual = sorted(queries.perplexities(spark, medium_data).collect())
    assert [row.doc_id for row in actual if row.held_out] == sorted(held_out)
    assert [(row.doc_id, *row[2:6]) for row in actual] == list(
        map(pytest.approx, expected)
    )
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def test_quality_counts_match_reference(spark, medium_data, texts):
    actual = {
        row.doc_id: row[1:7]
        for row in queries.document_quality(spark, medium_data).collect()
    }
    assert actual == {
        doc_id: reference_quality_counts(text) for doc_id, text in texts.items()
    }


def test_fingerprints_are_unsigned_hexadecimal(spark, medium_data, texts):
    actual = dict(
        queries.near_duplicates(spark, medium_data).drop("component_id").collect()
    )
    assert actual == {
        doc_id: f"{fingerprint(text):016x}" for doc_id, text in texts.items()
    }


def test_personal_data_digests_match_rule_based_spans(spark, medium_data, texts):
    for row in queries.personal_data(spark, medium_data).collect():
        spans = [
            ":".join(map(str, span)) for span in reference_pii_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert set(spans) <= set(row.spans.split(","))


def test_source_mix_meets_per_source_targets(spark, medium_data):
    rows = queries.source_mix(spark, medium_data).collect()
    taken = Counter()
    for row in rows:
        taken[row.source] += row.taken
    assert all(
        abs(taken[r.source] - r.target) <= 0.5 and r.taken <= 3 * r.size for r in rows
    )
