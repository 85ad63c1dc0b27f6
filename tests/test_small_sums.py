"""Tests that a few small histograms are aggregated without a shuffle, while larger ones and raw rows are shuffled."""

import pytest
from pyspark import RDD

from riskladder.config import BoostedSettings
from riskladder.models import growth, shards
from riskladder.models.boosting import fit_boosted
from tests.test_trees import assert_same_trees

SETTINGS = BoostedSettings(max_depth=2, n_rounds=1)


@pytest.fixture
def shuffles(monkeypatch) -> list:
    reduce_by_key, calls = RDD.reduceByKey, []
    monkeypatch.setattr(
        RDD, "reduceByKey", lambda *args: calls.append(args) or reduce_by_key(*args)
    )
    return calls


def test_histograms_are_shuffled_only_when_too_large_to_collect(
    training, monkeypatch, shuffles
):
    monkeypatch.setattr(growth, "SMALL_LEAF_ROWS", 0)
    baseline_model = fit_boosted(training, SETTINGS)
    assert not shuffles
    monkeypatch.setattr(shards, "_COLLECTED_BYTES", 1000)
    assert_same_trees(fit_boosted(training, SETTINGS), baseline_model)
    assert len(shuffles) == 2


def test_small_leaf_rows_are_never_collected_to_driver(training, shuffles):
    fit_boosted(training, SETTINGS)
    assert len(shuffles) == 1
