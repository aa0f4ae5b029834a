"""Test that training jobs avoid redundant parsing and shuffles outside the epoch loop."""

from dataclasses import replace

import pytest

from holdfast.jobs import experiments
from holdfast.ml.network import WEIGHTED_NETWORK
from holdfast.sources.tables import read_table
from tests.support import get_physical_plan

FAST_NETWORK_CONFIG = replace(WEIGHTED_NETWORK, hidden=(4,), max_epochs=1)


def test_model_families_share_features_encoded_without_shuffle(
    spark, small_data, monkeypatch
):
    def raise_with_physical_plan(encoded_df):
        raise InterruptedError(get_physical_plan(encoded_df))

    monkeypatch.setattr(experiments, "checkpoint", raise_with_physical_plan)
    with pytest.raises(InterruptedError, match="features") as exc_info:
        experiments.compare_model_families(
            read_table(spark, small_data, "subscribers"), FAST_NETWORK_CONFIG
        )
    assert "Exchange" not in str(exc_info.value)
