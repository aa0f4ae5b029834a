"""Read and write token ids as patched frame-of-reference (PFOR) blocks.

A token folder contains one file per shard under ``shards`` and a ``manifest.json``, which is
written last and records each shard's start offset. A shard is a sequence of ``pfor`` segments of
whole documents, each stored with its document ids and lengths. Uncompressed Parquet is the
container format, so Spark can commit the files on any file system, even if executors are lost.
"""

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    input_file_block_start,
    input_file_name,
    length,
    monotonically_increasing_id,
    xxhash64,
)

from holdfast.llm import pfor
from holdfast.llm.arrays import binary_array, lengths_to_offsets
from holdfast.llm.frames import broadcast, num_partitions_for, total_text_bytes
from holdfast.llm.tokenizing import TextEncoder
from holdfast.llm.words import SMALL_SLICE_BYTES, rebatch_by_text_size
from holdfast.sources import files

_SEGMENT_SCHEMA = """
    shard int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>,
    segment binary"""
_ROW_GROUP_BYTES = 8 << 20


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    percentile: float = 0.95,
    shard_bytes: int = 64 << 20,
    keep_order: bool = False,
) -> None:
    """Tokenize each text in full, append ``end_id`` and write the token ids to a new ``folder``.

    ``tokenizer_file`` is a driver-local path to a ``tokenizers`` definition. Each shard holds about
    ``shard_bytes`` of text. A null or empty text is encoded as just ``end_id``, texts may be of any
    length, and empty input produces a folder with no tokens. All rows are written, sorted by
    ascending ``doc_id`` with nulls last and ties broken by text hash. With ``keep_order``, rows
    retain the order of their input partitions or source files instead.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = broadcast(spark, TextEncoder(file.read()))

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        offset = 0
        for batch in rebatch_by_text_size(batches, SMALL_SLICE_BYTES):
            # Arrow's pool retains freed memory, which NumPy and the tokenizer cannot reuse.
            pa.default_memory_pool().release_unused()
            ids, doc_offsets = encoder.value.encode(batch["text"])
            ids = np.insert(ids, doc_offsets[1:], end_id)
            yield pa.record_batch(
                {
                    "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "offset": [offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "lengths": [np.diff(doc_offsets) + 1],
                    "segment": [pfor.encode(ids, percentile)],
                }
            )
            offset += len(ids)

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    if keep_order:
        # Spark reads the largest files first, so sort by file name, which has the partition number.
        source_cols = {"file": input_file_name(), "split": input_file_block_start()}
        texts = texts.withColumns({**source_cols, "row": monotonically_increasing_id()})
        sort_keys = length("file"), "file", "split", "row"
    sharded = texts.repartitionByRange(
        num_partitions_for(total_text_bytes(texts), shard_bytes), *sort_keys
    )
    segments = sharded.sortWithinPartitions(*sort_keys).mapInArrow(
        encode_segments, _SEGMENT_SCHEMA
    )
    # Rows are megabytes in size, so the Parquet writer must run its size check after every row.
    write_options = {
        "parquet.block.size": _ROW_GROUP_BYTES,
        "parquet.page.size.row.check.min": 1,
        "parquet.page.size.row.check.max": 1,
        "parquet.enable.dictionary": False,
    }
    segments.write.options(**write_options).parquet(
        files.join(folder, "shards"), compression="none"
    )

    sizes = dict(
        _read_segments(spark, folder).groupBy("shard").agg(F.sum("n_tokens")).collect()
    )
    starts = lengths_to_offsets(
        [sizes.get(shard, 0) for shard in range(max(sizes, default=-1) + 1)]
    )
    manifest = {
        "tokenizer": os.path.basename(tokenizer_file),
        "end_id": end_id,
        "shard_starts": starts.tolist(),
    }
    files.write_bytes(
        spark, files.join(folder, "manifest.json"), json.dumps(manifest).encode()
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian uint32 values, which can be read with ``np.frombuffer(ids, "<u4")``.
    """
    shard_starts = _read_shard_starts(spark, folder)

    def decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            ids = pfor.decode(row["segment"].as_buffer()).astype("<u4", copy=False)
            doc_offsets = lengths_to_offsets(row["lengths"].values.to_numpy())
            segment_start = shard_starts[row["shard"].as_py()] + row["offset"].as_py()
            yield pa.record_batch(
                {
                    "doc_id": row["doc_ids"].values,
                    "start": segment_start + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                    "ids": binary_array(ids, doc_offsets * ids.itemsize),
                }
            )

    output_schema = "doc_id long, start long, n_tokens long, ids binary"
    return _read_segments(spark, folder).mapInArrow(decode_segments, output_schema)


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> np.ndarray:
    """Read the token ids at global offsets ``[start, stop)``, such as one training sequence."""
    shard_starts = _read_shard_starts(spark, folder)
    parts = [np.zeros(0, np.uint32)]
    for shard in np.flatnonzero(
        (shard_starts[:-1] < stop) & (shard_starts[1:] > start)
    ).tolist():
        local_start = int(start - shard_starts[shard])
        local_stop = int(stop - shard_starts[shard])
        overlaps = (col("offset") < local_stop) & (
            col("offset") + col("n_tokens") > local_start
        )
        segments = _read_segments(spark, folder).filter(
            (col("shard") == shard) & overlaps
        )
        for offset, segment in sorted(segments.select("offset", "segment").collect()):
            parts.append(
                pfor.decode(segment, max(local_start - offset, 0), local_stop - offset)
            )
    return np.concatenate(parts)


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(files.join(folder, "shards"))


def _read_shard_starts(spark: SparkSession, folder: str) -> np.ndarray:
    manifest = json.loads(files.read_bytes(spark, files.join(folder, "manifest.json")))
    return np.array(manifest["shard_starts"], np.int64)
