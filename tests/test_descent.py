"""Tests that training shards batched in one task matches training each shard independently."""

from dataclasses import replace

import numpy as np
import pytest

from holdfast.ml import layers


@pytest.mark.parametrize("dropout", [1e-9, 0.3, 0.5, 1 - 1e-9])
def test_dropout_mask_matches_uniform_sampling(dropout):
    rngs, reference_rngs = (
        [np.random.default_rng(seed) for seed in range(3)] for _ in range(2)
    )
    # Odd sizes leave half of a 64-bit RNG word buffered for the next draw.
    for n in (0, 4096, 1, 0, 4096, 2, 4097, 333, 1):
        expected = [
            (rng.random(n, np.float32) >= dropout).tolist() for rng in reference_rngs
        ]
        assert layers._dropout_keep_mask(n, dropout, rngs).tolist() == expected
