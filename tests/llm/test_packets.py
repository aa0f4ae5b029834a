import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import packets
from holdfast.llm.packets import PACKETS, RISING, SMALL, PacketShuffle


@pytest.mark.parametrize("n_buckets", [64, 6400, 10**7])
def test_packets_per_task_are_bounded_regardless_of_bucket_count(n_buckets):
    buckets = np.random.default_rng(0).integers(n_buckets, size=50_000)
    assert 1 < len(PacketShuffle(n_buckets, [SMALL]).send(buckets, buckets)) <= 128


@pytest.mark.parametrize("n_buckets", [4, 16, 64])
def test_all_to_all_shuffle_packet_count_scales_linearly(spark, monkeypatch, n_buckets):
    monkeypatch.setattr(packets, "_FAN_OUT", 4)
    shuffle = PacketShuffle(n_buckets, [RISING])
    destinations = np.tile(np.arange(n_buckets), 2)
    payloads = [
        1000 * sender + np.arange(2 * n_buckets)[::-1] for sender in range(n_buckets)
    ]
    sent = pa.Table.from_batches(
        shuffle.send(destinations, payload) for payload in payloads
    )
    delivered = shuffle.deliver(spark.createDataFrame(sent, PACKETS)).toArrow()
    assert len(sent) <= 4 * n_buckets and len(delivered) <= 4 * n_buckets
    for bucket in range(n_buckets):
        (received,) = shuffle.open(
            delivered.filter(delivered["bucket"].to_numpy() == bucket)
        )
        expected = [payload[destinations == bucket].tolist() for payload in payloads]
        assert sorted(received.reshape(-1, 2).tolist()) == expected
