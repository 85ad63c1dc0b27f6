"""Test histogram subtraction: shards aggregate only the smaller sibling, and the boosted trees are unchanged."""

import numpy as np
import pytest

from riskladder.config import BoostedSettings
from riskladder.models import boosting, growth
from riskladder.models.paths import Paths
from tests.model_data import TRAIN
from tests.test_trees import assert_same_trees


def test_passes_below_root_aggregate_at_most_half_of_rows(training, monkeypatch):
    (matrix, labels), rows_per_pass = TRAIN, []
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

    def spy_run_pass(shards, sweeps, measure, n_totals):
        rows_per_pass.append(
            sum(
                part.sums[-1].sum()
                for sweep, _, part in measure(shard)
                if sweep < len(sweeps)
            )
        )
        return growth.run_pass(shards, sweeps, measure, n_totals)

    monkeypatch.setattr(growth, "SMALL_LEAF_ROWS", 0)
    monkeypatch.setattr(boosting, "run_pass", spy_run_pass)
    boosting.fit_boosted(training, BoostedSettings(max_depth=3, n_rounds=1))
    assert (
        0 < rows_per_pass[1] <= rows_per_pass[0] / 2
        and 0 < rows_per_pass[2] <= rows_per_pass[0] / 2
    )


@pytest.mark.parametrize("small_leaf_rows", [10, 150])
def test_deep_trees_with_mixed_sibling_sizes_match_row_based_trees(
    training, monkeypatch, small_leaf_rows
):
    settings = BoostedSettings(max_depth=8, n_rounds=1)
    row_based_model = boosting.fit_boosted(training, settings)
    monkeypatch.setattr(growth, "SMALL_LEAF_ROWS", small_leaf_rows)
    assert_same_trees(boosting.fit_boosted(training, settings), row_based_model)


def test_fold_models_share_split_comparisons_within_each_pass(training, monkeypatch):
    (matrix, labels), paths_calls, calls_per_pass = TRAIN, [], []
    ids = np.arange(len(labels))
    cv_training = training.refolded(3)
    settings = BoostedSettings(max_depth=3, n_rounds=1)
    bins = np.column_stack(
        list(map(np.searchsorted, cv_training.bin_edges(), matrix.T))
    ).astype(np.uint8)
    shard = {
        "id": ids,
        "label": labels,
        "fold": ids % 3,
        "weight": ids**0.0,
        "bins": bins,
    }
    row_based_models = boosting.fit_boosters(cv_training, settings, cv_training.folds)

    def spy_run_pass(shards, sweeps, measure, n_totals):
        paths_calls.clear()
        with monkeypatch.context() as patch:
            patch.setattr(
                boosting, "Paths", lambda bins: paths_calls.append(bins) or Paths(bins)
            )
            assert list(measure(shard))
        calls_per_pass.append(len(paths_calls))
        return growth.run_pass(shards, sweeps, measure, n_totals)

    monkeypatch.setattr(growth, "SMALL_LEAF_ROWS", 100)
    monkeypatch.setattr(boosting, "run_pass", spy_run_pass)
    for model, expected in zip(
        boosting.fit_boosters(cv_training, settings, cv_training.folds),
        row_based_models,
        strict=True,
    ):
        assert_same_trees(model, expected)
    assert max(calls_per_pass) == 1
