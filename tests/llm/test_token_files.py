import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdfast.llm import pfor
from holdfast.llm.queries import TOKENIZER_FILE, export_tokens
from holdfast.llm.token_files import read_token_range, read_tokens, write_tokens
from holdfast.llm.tokenizing import TextEncoder
from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"  \n\t\x1f\x85\xa0\u2003\u3000'sé7.<😀",
    "the",
    "'ll",
    "a,",
    "<|endoftext|>",
    "\x00",
]
texts = (
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
    | st.text()
    | st.none()
)


@pytest.fixture(scope="module")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request, tokenizer_dir):
    tokenizer_json = (tokenizer_dir / request.param).read_text()
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.fixture(scope="module")
def ids_of(tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILE))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@settings(max_examples=500, deadline=None)
@given(batch=st.lists(texts, min_size=1, max_size=5))
@example(batch=["", "\n\n", "0", "end.\n\n", None, "next"])
def test_cached_encoding_matches_full_text_tokenization(encoders, batch):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(batch, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in batch
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None)
@given(
    st.integers(0, 900),
    st.integers(0, 32),
    st.sampled_from([0, 0.5, 0.95, 1]),
    st.data(),
)
def test_pfor_round_trips_any_slice(n_values, n_bits, percentile, data):
    rng = np.random.default_rng(n_values)
    values = rng.integers(0, 1 << n_bits, n_values) >> rng.integers(0, 12, n_values)
    segment = pfor.encode(values, percentile)
    start = data.draw(st.integers(0, 1000))
    stop = data.draw(st.integers(0, 1000))
    assert pfor.decode(segment).tolist() == values.tolist()
    assert pfor.decode(segment, start, stop).tolist() == values[start:stop].tolist()


def test_outliers_do_not_increase_block_bit_width():
    values = 70_000 + np.arange(256) % 8
    values[[5, 200]] += 1 << 17
    segment = pfor.encode(values)
    assert len(segment) == 17 + 12 + 3 * 32 + 2 * (1 + 2)
    with pytest.raises(ValueError, match="whole segment"):
        pfor.decode(segment[:-1])


def test_writes_all_tokens_ordered_by_doc_id(spark, tmp_path, tokenizer_dir, ids_of):
    rows = [(n, generate_text(n, 150)) for n in range(-20, 100)] + edge_case_rows()
    docs = with_conflicting_columns(documents(spark, rows[::-1]), "ids", "shard")
    output_dir = str(tmp_path / "tokens")
    write_tokens(
        docs, output_dir, str(tokenizer_dir / TOKENIZER_FILE), shard_bytes=80_000
    )
    assert len(list(tmp_path.glob("tokens/shards/*.parquet"))) > 2

    actual = read_tokens(spark, output_dir).orderBy("start").collect()
    expected_ids = [token for _, text in rows for token in ids_of(text)]
    assert [(row.doc_id, row.n_tokens) for row in actual] == [
        (i, len(ids_of(t))) for i, t in rows
    ]
    for row in actual:
        assert (
            np.frombuffer(row.ids, "<u4").tolist()
            == expected_ids[row.start :][: row.n_tokens]
        )
    assert (
        read_token_range(spark, output_dir, 777, 30_000).tolist()
        == expected_ids[777:30_000]
    )


def test_tokenizer_is_initialized_once_per_worker(
    spark, tmp_path, tokenizer_dir, monkeypatch
):
    def spy_init(self, definition, original_init=TextEncoder.__init__):
        with open(tmp_path / "builds", "a") as log:
            print(os.getpid(), file=log)
        original_init(self, definition)

    monkeypatch.setattr(TextEncoder, "__init__", spy_init)
    docs = documents(spark, [(n, generate_text(n, 20)) for n in range(60)])
    write_tokens(
        docs,
        str(tmp_path / "ids"),
        str(tokenizer_dir / TOKENIZER_FILE),
        shard_bytes=150,
    )
    worker_pids = (tmp_path / "builds").read_text().split()
    assert len(list(tmp_path.glob("ids/shards/*.parquet"))) > 30
    assert 1 < len(worker_pids) == len(set(worker_pids))


def test_export_returns_checksums_of_written_tokens(spark, ids_of):
    actual = export_tokens(documents(spark, [(2, "Hello world"), (1, None)])).collect()
    checksum = zlib.crc32(np.array(ids_of("Hello world"), "<u4"))
    assert sorted(actual) == [(1, 0, 1, zlib.crc32(bytes(4))), (2, 1, 3, checksum)]
    assert export_tokens(documents(spark, [])).collect() == []
