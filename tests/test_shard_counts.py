"""Tests that the shard count is a multiple of the core count, so no core is idle at the end of a pass."""

import pytest

from riskladder.models import shards


@pytest.mark.parametrize(("n_needed", "n_shards"), [(1, 4), (4, 4), (5, 8), (9, 12)])
def test_shard_count_rounds_up_to_multiple_of_core_count(
    training, monkeypatch, n_needed, n_shards
):
    monkeypatch.setattr(shards, "core_count", lambda _: 4)
    monkeypatch.setattr(shards, "MIN_SHARD_ROWS", 1)
    monkeypatch.setattr(shards, "MAX_SHARD_ROWS", training.n_rows // n_needed + 1)
    with shards.Shards(training, 64) as training_shards:
        assert (
            training_shards.n_shards == n_shards
            and training_shards.shard_rows <= shards.MAX_SHARD_ROWS
        )
