"""Tests that per-task memory during a training pass does not grow with forest size."""

import numpy as np

from riskladder.config import ForestSettings
from riskladder.models import forest, growth, shards
from riskladder.models.training_set import TrainingSet
from tests.helpers import make_examples_df


def test_shard_output_size_is_bounded_per_pass(spark, monkeypatch):
    rng, bytes_per_pass = np.random.default_rng(0), []
    matrix = rng.integers(0, 8, (12_000, 40))
    labels = rng.integers(0, 5, 12_000)
    training = TrainingSet(
        make_examples_df(spark, matrix, labels), [f"x{i}" for i in range(40)]
    )
    ids = np.arange(len(labels) // 2)
    shard = {
        "id": ids,
        "label": labels[ids],
        "fold": 0 * ids,
        "weight": ids**0.0,
        "bins": matrix[ids].astype(np.uint8),
    }

    def run_pass_spy(training_shards, sweeps, compute_stats):
        bytes_per_pass.append(
            sum(
                values.nbytes
                for *_, partial_stats in compute_stats(shard)
                for values in partial_stats
            )
        )
        return growth.run_pass(training_shards, sweeps, compute_stats)

    monkeypatch.setattr(shards, "MIN_SHARD_ROWS", training.n_rows)
    monkeypatch.setattr(forest, "run_pass", run_pass_spy)
    trees = forest.fit_forest(training, ForestSettings(n_trees=200, max_depth=1)).trees
    assert [tree.shape.depth for tree in trees] == [1] * 200
    assert max(bytes_per_pass) < 20e6 < sum(bytes_per_pass) / 2
