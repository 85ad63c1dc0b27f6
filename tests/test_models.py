"""Tests for ensembles and for behaviour shared by all models."""

import json
from dataclasses import replace

import numpy as np
import pytest

from riskladder.config import (
    EnsembleSettings,
    LogisticSettings,
)
from riskladder.models.ensemble import EnsembleModel, build_ensemble
from riskladder.models.fitting import fit
from riskladder.models.logistic import LogisticModel
from riskladder.models.training_set import TrainingSet
from tests.helpers import column, make_examples_df
from tests.model_data import FEATURE_NAMES, FAST_MODEL_SETTINGS, TEST, TRAIN

ENSEMBLE_METHODS = ["soft_vote", "hard_vote", "stacking"]


@pytest.fixture(scope="module")
def models(training, trained):
    return trained | {
        method: build_ensemble(training, trained, EnsembleSettings(method))
        for method in ENSEMBLE_METHODS
    }


@pytest.fixture(scope="module")
def folded(spark):
    return TrainingSet.of(make_examples_df(spark, *TRAIN), FEATURE_NAMES, n_folds=3)


@pytest.mark.parametrize("name", FAST_MODEL_SETTINGS)
def test_fit_accepts_single_row_and_rejects_empty_input(spark, name):
    examples_df = make_examples_df(spark, [[1.0] * 6], [3])
    assert (
        fit(TrainingSet(examples_df, FEATURE_NAMES), FAST_MODEL_SETTINGS[name])
        .predict(examples_df)
        .first()
        .y_pred
        == 3
    )
    with pytest.raises(ValueError, match="no rows"):
        fit(TrainingSet(examples_df.limit(0), FEATURE_NAMES), FAST_MODEL_SETTINGS[name])


def test_ensembles_combine_base_model_probabilities(spark, models):
    test_df = make_examples_df(spark, *TEST)
    probs_by_model = {
        name: column(model.predict(test_df), "probabilities")
        for name, model in models.items()
    }
    base_probs = np.array([probs_by_model[name] for name in FAST_MODEL_SETTINGS])
    assert probs_by_model["soft_vote"] == pytest.approx(base_probs.mean(axis=0))
    assert probs_by_model["hard_vote"] == pytest.approx(
        np.eye(5)[base_probs.argmax(axis=2)].mean(axis=0)
    )

    stacking_model = models["stacking"]
    margins = sum(
        probs_by_model[name] @ coefs.T
        for name, coefs in stacking_model.member_coefficients().items()
    )
    ovr_probs = 1 / (1 + np.exp(-margins - stacking_model.combiner.intercepts))
    assert probs_by_model["stacking"] == pytest.approx(
        ovr_probs / ovr_probs.sum(axis=1, keepdims=True)
    )
    assert (np.diag(sum(stacking_model.member_coefficients().values())) > 0).all()


def test_ensemble_weights_normalised_importances_by_meta_learner_coefficients():
    def make_base_model(coefficients):
        return LogisticModel(LogisticSettings(), ["a", "b"], [0], [coefficients], [0.0])

    meta_learner = LogisticModel(
        LogisticSettings(), [], [0], [[3.0] * 5 + [-1.0] * 5], [0.0]
    )
    base_models = {
        "first": make_base_model([90.0, -10.0]),
        "second": make_base_model([0.1, 0.4]),
    }
    model = EnsembleModel(base_models, EnsembleSettings("stacking"), meta_learner)
    assert model.importance() == pytest.approx({"a": 0.55, "b": 0.45})
    assert model.importance(weighted=True) == pytest.approx({"a": 0.725, "b": 0.275})
