"""Tests that forest training passes limit recomputation and produce exact aggregates."""

import numpy as np
import pytest

from riskladder.config import ForestSettings
from riskladder.models import forest, growth
from riskladder.models.trees import TreeStructure
from tests.model_data import TRAIN
from tests.test_trees import assert_same_trees


def test_per_row_traversal_skips_first_eight_levels(training, monkeypatch):
    settings = ForestSettings(n_trees=2, max_depth=11)
    baseline_model = forest.fit_forest(training, settings)
    (matrix, labels), leaf_of, depths = TRAIN, TreeStructure.leaf_of, []
    ids = np.arange(len(labels))
    bins = np.column_stack(
        list(map(np.searchsorted, training.bin_edges(), matrix.T))
    ).astype(np.uint8)
    shard = {
        "id": ids,
        "label": labels,
        "fold": 0 * ids,
        "weight": ids**0.0,
        "bins": bins,
    }

    def run_pass_spy(training_shards, sweeps, compute_stats):
        with monkeypatch.context() as patch:
            patch.setattr(
                TreeStructure,
                "leaf_of",
                lambda tree, *args: depths.append(tree.depth) or leaf_of(tree, *args),
            )
            assert list(compute_stats(shard))
        return growth.run_pass(training_shards, sweeps, compute_stats)

    monkeypatch.setattr(growth, "SMALL_LEAF_ROWS", 10)
    monkeypatch.setattr(forest, "run_pass", run_pass_spy)
    assert_same_trees(forest.fit_forest(training, settings), baseline_model)
    assert max(depths) == settings.max_depth - 8


@pytest.mark.parametrize("weight", [0, 0.3, 1, 2**40])
@pytest.mark.parametrize("n_bins", [1, 7])
def test_class_weight_sums_and_row_counts_are_exact_for_any_weight(weight, n_bins):
    rng, n_rows = np.random.default_rng(0), 2**10
    labels = rng.integers(0, 2, n_rows)
    weights = weight * rng.integers(1, 4, n_rows).astype(float)
    bin_indices = rng.integers(0, n_bins, (3, n_rows)) + 8 * np.arange(3)[:, None]
    statistics = (weights * (labels == 0), weights * (labels == 1), np.ones(n_rows))
    expected = [
        np.bincount(bin_indices.ravel(), np.tile(values, 3), 24)
        for values in statistics
    ]
    assert np.array_equal(
        forest._GiniCriterion(np.ones(2), 1, 2).tally(
            np.array([labels, weights]), iter(bin_indices), 24
        ),
        expected,
    )


def test_large_leaves_are_aggregated_without_copying_rows(training, monkeypatch):
    settings = ForestSettings(n_trees=1, max_depth=10)
    baseline_model = forest.fit_forest(training, settings)
    (matrix, labels), rows_cls, copies = TRAIN, growth.Rows, []
    ids = np.arange(len(labels))
    bins = np.column_stack(
        list(map(np.searchsorted, training.bin_edges(), matrix.T))
    ).astype(np.uint8)
    shard = {
        "id": ids,
        "label": labels,
        "fold": 0 * ids,
        "weight": ids**0.0,
        "bins": bins,
    }

    def run_pass_spy(training_shards, sweeps, compute_stats):
        with monkeypatch.context() as patch:
            patch.setattr(
                growth,
                "Rows",
                lambda *arrays: copies.append(arrays) or rows_cls(*arrays),
            )
            assert list(compute_stats(shard))
        return growth.run_pass(training_shards, sweeps, compute_stats)

    monkeypatch.setattr(growth, "SMALL_LEAF_ROWS", 0)
    monkeypatch.setattr(growth, "_FRONTIER_LEAVES", 5)
    monkeypatch.setattr(forest, "run_pass", run_pass_spy)
    assert_same_trees(forest.fit_forest(training, settings), baseline_model)
    assert not copies
