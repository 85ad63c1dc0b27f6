"""Test that boosting passes avoid recomputing earlier work and produce exact sums."""

import numpy as np
import pytest

from riskladder.config import BoostedSettings
from riskladder.models import boosting, shards
from riskladder.models.training_set import TrainingSet
from tests.helpers import make_blobs, make_examples_df
from tests.model_data import FEATURE_NAMES


def test_large_shards_do_not_replay_completed_rounds(spark, monkeypatch):
    training = TrainingSet(make_examples_df(spark, *make_blobs(70_000)), FEATURE_NAMES)
    run_steps, replay_counts = boosting._run_steps, []

    def spy_run_steps(training_shards, steps):
        replay_counts.append(len(steps[0].new_rounds))
        return run_steps(training_shards, steps)

    monkeypatch.setattr(shards, "MIN_SHARD_ROWS", training.n_rows)
    monkeypatch.setattr(boosting, "_run_steps", spy_run_steps)
    model = boosting.fit_boosted(training, BoostedSettings(max_depth=2, n_rounds=2))
    assert replay_counts == [0] * 5 and len(model.history) == 2


@pytest.mark.parametrize("weight", [0, 1, 2**14])
@pytest.mark.parametrize("n_bins", [1, 7])
def test_histogram_counts_and_sums_are_exact_at_any_weight(weight, n_bins):
    rng, n_rows = np.random.default_rng(0), 2**14
    grad_hess = (
        weight
        * rng.integers([[-(2**20)], [0]], 2**19, (2, n_rows))
        * boosting._QUANTIZATION_STEP
    ).astype(np.float32)
    bin_indices = rng.integers(0, n_bins, (3, n_rows)) + 8 * np.arange(3)[:, None]
    expected = [
        np.bincount(bin_indices.ravel(), np.tile(values, 3), 24)
        for values in (*grad_hess, np.ones(n_rows))
    ]
    assert np.array_equal(
        boosting._NewtonCriterion(0, 1, 1).tally(grad_hess, iter(bin_indices), 24),
        expected,
    )
