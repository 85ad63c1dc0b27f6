"""Tests comparing logistic regression fits with a reference NumPy solver for the same objectives."""

import numpy as np
import pytest

from riskladder.config import LogisticSettings
from riskladder.models.logistic import LogisticModel, fit_logistic
from riskladder.models.training_set import TrainingSet
from riskladder.plans.training import cost_weighted_classifier, logistic_coefficients
from riskladder.sources.tables import read_matrix_examples
from tests.helpers import column, make_examples_df
from tests.model_data import FEATURE_NAMES, TRAIN


def load_examples_with_intercept(spark, input_dir, split):
    examples_df = read_matrix_examples(spark, input_dir, split)
    return np.pad(
        column(examples_df, "features"), ((0, 0), (0, 1)), constant_values=1
    ), column(examples_df, "label")


def minimise(design, weights, residual_fn, shape, l1, l2):
    """Run accelerated proximal gradient descent. The intercept (last coefficient row) is not penalised."""
    step = 1 / (np.linalg.norm(design * np.sqrt(weights)[:, None], 2) ** 2 / 2 + l2)
    penalty_mask = (np.arange(shape[0]) < shape[0] - 1)[:, None]
    coefs = lookahead = np.zeros(shape)
    for iteration in range(20_000):
        updated = lookahead - step * (
            design.T @ (weights[:, None] * residual_fn(design @ lookahead))
            + l2 * penalty_mask * lookahead
        )
        prev_coefs = coefs
        coefs = updated - penalty_mask * updated.clip(-step * l1, step * l1)
        lookahead = coefs + iteration / (iteration + 3) * (coefs - prev_coefs)
    return coefs


def softmax(scores):
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


@pytest.mark.parametrize("folder", ["tiny_dir", "data_dir"], indirect=True)
def test_coefficients_minimise_elastic_net_objective_per_class(spark, folder):
    design, labels = load_examples_with_intercept(spark, folder, "train")
    rows = logistic_coefficients(spark, folder).collect()
    fitted_coefs = np.reshape([row.coefficient for row in rows], (5, 21))
    assert [row.importance for row in rows[:21]] == pytest.approx(
        [*np.abs(fitted_coefs).mean(axis=0)[:-1], None]
    )

    for class_idx, coefs in enumerate(fitted_coefs):
        is_positive = labels == class_idx
        weights = len(is_positive) / (
            2 * np.where(is_positive, is_positive.sum(), (~is_positive).sum())
        )
        optimal_coefs = minimise(
            design,
            weights,
            lambda z, y=is_positive: 1 / (1 + np.exp(-z)) - y[:, None],
            (21, 1),
            0.5,
            0.5,
        )
        actual_loss, optimal_loss = (
            weights @ np.logaddexp(0, np.where(is_positive, -1, 1) * (design @ beta))
            + 0.5 * abs(beta[:-1]).sum()
            + 0.25 * beta[:-1] @ beta[:-1]
            for beta in (coefs, optimal_coefs[:, 0])
        )
        assert actual_loss == pytest.approx(optimal_loss, rel=1e-3)


@pytest.mark.parametrize("folder", ["tiny_dir", "data_dir"], indirect=True)
def test_cost_weighted_model_matches_reference_solver(spark, folder):
    design, labels = load_examples_with_intercept(spark, folder, "train")
    weights = np.array([5.25, 4, 3, 3, 6.75])[labels]
    optimal_coefs = minimise(
        design, weights, lambda z: softmax(z) - np.eye(5)[labels], (21, 5), 0, 1
    )
    expected = softmax(
        load_examples_with_intercept(spark, folder, "test")[0] @ optimal_coefs
    )
    actual = column(
        cost_weighted_classifier(spark, folder), "probabilities", "sample_id"
    )
    assert abs(actual - expected).max() < 0.005


@pytest.mark.parametrize("class_mode", ["ovr", "multinomial"])
def test_unseen_classes_have_zero_probability(spark, class_mode):
    examples_df = make_examples_df(spark, *TRAIN)
    settings = LogisticSettings(class_mode=class_mode, max_iterations=5)
    model = fit_logistic(
        TrainingSet(examples_df.filter("label IN (1, 3)"), FEATURE_NAMES), settings
    )
    probabilities = column(model.predict(examples_df), "probabilities")
    assert not probabilities[:, [0, 2, 4]].any() and probabilities.sum(
        axis=1
    ) == pytest.approx(1)


def test_one_vs_rest_probabilities_are_normalised_despite_underflow(spark):
    model = LogisticModel(
        LogisticSettings(), ["x"], [0, 1], [[1.0], [1.0]], [0.0, np.log(3)]
    )
    regular_probs, underflow_probs = column(
        model.predict(make_examples_df(spark, [[0], [-1e4]], [0, 0])), "probabilities"
    )
    assert regular_probs == pytest.approx(
        [0.4, 0.6, 0, 0, 0]
    ) and underflow_probs == pytest.approx([0.25, 0.75, 0, 0, 0])
