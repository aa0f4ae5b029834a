"""Shuffles large numbers of small records as compressed columnar packets rather than as rows.

If each task wrote one packet per bucket, packets would shrink as the corpus grows, so the fan-out
per task is bounded. When there are more buckets than that, a packet covers a range of buckets and
is merged and split again in later shuffle stages. The packet count thus scales with data volume.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from holdfast.llm.arrays import pack, is_run_start, splitmix64, unpack
from holdfast.llm.frames import num_partitions_for

PACKETS = "bucket long, columns array<binary>"

_FAN_OUT = 128


class Codec(NamedTuple):
    """The encoder and decoder for one column."""

    encode: Callable[[np.ndarray], bytes]
    decode: Callable[[bytes], np.ndarray]


def _pack_deltas(values: np.ndarray) -> bytes:
    deltas = np.diff(values, prepend=0)
    return pack(deltas << 1 ^ deltas >> 63)


def _unpack_deltas(data: bytes) -> np.ndarray:
    zigzag = unpack(data)
    return np.cumsum(zigzag >> 1 ^ -(zigzag & 1))


def _pack_strings(strings: np.ndarray) -> bytes:
    lengths = np.array([len(strings), *map(len, strings)], np.uint32)
    return lengths.tobytes() + zstandard.compress(b"".join(strings), 1)


def _unpack_strings(data: bytes) -> np.ndarray:
    lengths = np.frombuffer(
        data, np.uint32, np.frombuffer(data, np.uint32, 1)[0], 4
    ).tolist()
    joined = zstandard.decompress(data[4 + 4 * len(lengths) :])
    return np.array(
        [joined[a:b] for a, b in pairwise(accumulate(lengths, initial=0))], object
    )


# Codecs for non-negative 64-bit integers: small values, and mostly ascending ones with small deltas.
SMALL = Codec(pack, unpack)
RISING = Codec(_pack_deltas, _unpack_deltas)
# Codecs for 64-bit integer arrays too short to be worth compressing, and for arrays of ``bytes``.
FEW = Codec(lambda values: values.tobytes(), lambda data: np.frombuffer(data, np.int64))
STRINGS = Codec(_pack_strings, _unpack_strings)


def delta_codec(kind: type) -> Codec:
    """Return a delta + zstd codec for any integers of dtype ``kind``. Runs compress well."""
    return Codec(
        lambda values: zstandard.compress(
            np.ediff1d(values, to_begin=values[0]).tobytes(), 1
        ),
        lambda data: np.cumsum(
            np.frombuffer(zstandard.decompress(data), kind), dtype=kind
        ),
    )


class PacketShuffle(NamedTuple):
    """Shuffles records to numbered buckets. Records have one column per codec in ``codecs``.

    Records sent to the same bucket in one ``send`` call arrive contiguously and in order.
    """

    n_buckets: int
    codecs: Sequence[Codec]

    def send(self, buckets: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Encode records as a batch with the ``PACKETS`` schema."""
        return self._pack(buckets, columns, self._spans()[0])

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Shuffle and split packets until each holds only records for its own ``bucket``."""

        def run_stage(packets: DataFrame, span: int) -> DataFrame:
            def repack(group: pa.Table) -> pa.Table:
                *columns, buckets = self.open(group)
                return pa.table(self._pack(buckets, columns, span))

            return packets.groupBy("bucket").applyInArrow(repack, PACKETS)

        return reduce(run_stage, self._spans()[1:], packets)

    def open(self, packets: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
        """Decode packets into columns. Intermediate packets have an extra, final bucket column."""
        columns = zip(
            (*self.codecs, SMALL), *packets["columns"].to_pylist(), strict=False
        )
        return [
            np.concatenate(list(map(codec.decode, parts))) for codec, *parts in columns
        ]

    def _spans(self) -> list[int]:
        """Return the number of buckets that a packet covers at each shuffle stage."""
        spans = [num_partitions_for(self.n_buckets, _FAN_OUT)]
        while spans[-1] > 1:
            spans.append(num_partitions_for(spans[-1], _FAN_OUT))
        return spans

    def _pack(
        self, buckets: np.ndarray, columns: Sequence[np.ndarray], span: int
    ) -> pa.RecordBatch:
        codec_columns = list(zip(self.codecs, columns, strict=True))
        bucket_ids = []
        payloads = []
        for indices in _split_by_bucket_range(buckets, span):
            bucket_ids.append(int(buckets[indices[0]]) // span * span)
            payloads.append(
                [codec.encode(column[indices]) for codec, column in codec_columns]
            )
            if span > 1:
                # Any bucket in the range can split the packet. Salt with a sum of hashes so that a
                # task retry picks the same one.
                bucket_ids[-1] += int(splitmix64(columns[0][indices]).sum()) % span
                payloads[-1].append(SMALL.encode(buckets[indices]))
        arrays = pa.array(bucket_ids, pa.int64()), pa.array(
            payloads, pa.list_(pa.binary())
        )
        return pa.record_batch(list(arrays), ["bucket", "columns"])


def _split_by_bucket_range(buckets: np.ndarray, span: int) -> list[np.ndarray]:
    # Range ids are few and consecutive, so the low byte is enough to distinguish them.
    range_ids = (buckets // span).astype(np.uint8)
    order = np.argsort(range_ids, kind="stable")
    return np.split(order, np.flatnonzero(is_run_start(range_ids[order])))[1:]
