from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from holdfast.llm.mixing import mix_sources
from holdfast.llm.queries import source_weights
from holdfast.runtime import materialize, create_small_df
from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)


def junk(seed):
    """Generate deliberately corrupted, low-quality text."""
    return generate_text(seed, 80).replace(" ", "### ")


@pytest.fixture
def data_dir(spark, tmp_path):
    labels = [(n, int(n < 60)) for n in range(80)] + [(None, 1), (9006, None)]
    items = [(1, generate_text("item", 40)), (2, None)]
    for name, rows, schema in [
        ("labels", labels, "doc_id long, quality int"),
        ("benchmark", items, "item_id long, text string"),
    ]:
        create_small_df(spark, rows, schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    rows = [(n, generate_text(n, 100), "abc"[n % 3]) for n in range(60)]
    rows += [(n, junk(n), "a") for n in range(60, 90)] + edge_case_rows()
    rows += [
        (100, generate_text(7, 100), "c"),
        (101, f"{generate_text(101, 90)} {generate_text('item', 40)}", "a"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "kept", "fingerprint", "leaks", "label", "taken"
    )
    columns, results = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir), name)
        results.append(docs.collect())

    filtered, deduplicated, decontaminated, mixed, encoded = (
        Counter(r.doc_id for r in rows) for rows in results
    )
    assert filtered == Counter([*range(60), 100, 101, 9006, 9007, 9007, None])
    assert deduplicated == filtered - Counter([100, 9007])
    assert decontaminated == deduplicated - Counter([101])
    assert mixed[0] == 3 and set(mixed) <= set(decontaminated) and encoded == mixed
    words_before_mix, words_after_mix = (
        sum(len(words(row.text)) for row in rows) for rows in results[2:4]
    )
    assert words_before_mix == words_after_mix
    assert all(row.n_chars == len(row.text) for row in results[3])


def test_tokens_are_written_in_mix_order(spark, data_dir, monkeypatch):
    mix_with_small_shards = partial(mix_sources, block_words=100, shard_blocks=5)
    monkeypatch.setattr(corpus_pipeline, "mix_sources", mix_with_small_shards)
    docs = documents(
        spark, [(n, generate_text(n, 100), "abc"[n % 3]) for n in range(60)]
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    expected_df = (
        mix_with_small_shards(docs, source_weights)
        .pieces.sort("shard", "slot")
        .select("key.doc_id")
    )
    written = (
        corpus_pipeline.run(spark, data_dir).sort("start").select("doc_id").collect()
    )
    assert written == expected_df.collect() != sorted(written)


def test_pipeline_handles_empty_corpus(spark, data_dir, tmp_path):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert (
        corpus_pipeline.run(spark, data_dir, str(tmp_path / "tokens")).collect() == []
    )
    assert (tmp_path / "tokens" / "manifest.json").exists()
