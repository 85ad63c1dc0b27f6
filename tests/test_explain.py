"""Tests comparing model explanations with brute-force reference implementations."""

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pytest

from riskladder.models import explain, shapley
from riskladder.models.base import Classifier
from tests.helpers import column, make_examples_df, macro_f1
from tests.model_data import FEATURE_NAMES, TEST


@dataclass
class SqlExpressionModel(Classifier):
    """Stub model that computes the class 0 probability from a SQL expression and gives class 1 its complement."""

    chance: str
    feature_names = FEATURE_NAMES

    def with_probabilities(self, df, name="probabilities"):
        self.last_input = df
        return df.selectExpr(
            "*", f"array({self.chance}, 1 - ({self.chance}), 0D, 0D, 0D) AS {name}"
        )

    def importance(self):
        return {}


def expected_output(tree, sample, subset, node=0):
    left = tree.shape.left[node]
    feature = tree.shape.feature[node]
    if left == node:
        return tree.value[node, 0]
    if feature in subset:
        return expected_output(
            tree, sample, subset, left + (sample[feature] > tree.shape.threshold[node])
        )
    child_weights = {
        child: tree.cover[child] / tree.cover[node] for child in (left, left + 1)
    }
    return sum(
        weight * expected_output(tree, sample, subset, child)
        for child, weight in child_weights.items()
    )


def test_shap_values_match_brute_force_shapley_formula(spark, trained):
    model = trained["boosted"]
    feature_indices = range(len(FEATURE_NAMES))
    shap_df = shapley.compute_shap_values(
        model, make_examples_df(spark, TEST[0][:4], TEST[1][:4])
    )
    rows = shap_df.collect()
    assert len(rows) == 20
    for row in rows:
        trees = model.trees[row.risk_class :: 5]
        subset_values = {
            frozenset(subset): sum(
                expected_output(tree, TEST[0][row.id], subset) for tree in trees
            )
            for size in range(len(FEATURE_NAMES) + 1)
            for subset in combinations(feature_indices, size)
        }
        expected = [
            sum(
                (subset_values[subset | {feature_idx}] - subset_values[subset])
                / 6
                / comb(5, len(subset))
                for subset in subset_values
                if feature_idx not in subset
            )
            for feature_idx in feature_indices
        ]
        assert row.contributions == pytest.approx(expected, abs=1e-10)
        assert (row.base_value, row.raw_score) == pytest.approx(
            (subset_values[frozenset()], subset_values[frozenset(feature_indices)])
        )
    means = {
        row[:2]: row[2]
        for row in shapley.compute_mean_absolute_shap(shap_df, model).collect()
    }
    assert means[3, "x1"] == pytest.approx(
        np.mean([abs(row.contributions[1]) for row in rows if row.risk_class == 3])
    )


def test_permutation_importance_permutes_one_feature_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(explain, "_RING_ROWS", 50)
    model = SqlExpressionModel("double(features[2] < 0)")
    matrix = TEST[0]
    labels = (matrix[:, 2] >= 0).astype(int)
    importance_df = explain.permutation_importance(
        model, make_examples_df(spark, matrix, labels)
    )
    rows = {row.feature: row for row in importance_df.collect()}
    assert {row[1:3] for row in rows.values()} == {(400, 1)}
    assert [name for name in FEATURE_NAMES if rows[name].importance] == ["x2"]

    permuted_rows = model.last_input.filter("changed = 2").collect()
    permuted = np.array([row.features for row in permuted_rows])
    assert np.array_equal(np.sort(permuted, axis=0), np.sort(matrix, axis=0))
    assert rows["x2"].permuted_f1 == pytest.approx(
        macro_f1([row.y_true for row in permuted_rows], permuted[:, 2] >= 0)
    )
    assert rows["x2"].permuted_f1 == pytest.approx(0.5, abs=0.1)


def test_partial_dependence_matches_brute_force(spark, trained):
    matrix = np.column_stack([TEST[0][:, :5], np.full(400, 0.5)])
    rows = explain.partial_dependence(
        trained["forest"], make_examples_df(spark, matrix, TEST[1])
    ).collect()
    assert len({row[:3] for row in rows}) == len(rows) == 6 * 5 * 5
    for row in rows:
        feature_idx, modified = FEATURE_NAMES.index(row.feature), matrix.copy()
        modified[:, feature_idx] = row.grid_value
        expected = np.mean(
            [
                tree.outputs(modified)[:, row.risk_class]
                for tree in trained["forest"].trees
            ]
        )
        assert row.grid_value == pytest.approx(
            np.percentile(matrix[:, feature_idx], row.pct)
        )
        assert row.mean_probability == pytest.approx(expected)


def test_local_surrogates_recover_linear_model_exactly(spark):
    slopes = np.array([0, 0.02, 0, -0.03, 0, 0])
    model = SqlExpressionModel("0.5D + 0.02D * features[1] - 0.03D * features[3]")
    rows = explain.local_surrogates(
        model, make_examples_df(spark, *TEST), n_terms=2
    ).collect()
    assert len(rows) == 400
    for row in rows:
        assert row.coefficients == pytest.approx(
            (-1) ** row.y_pred * slopes * TEST[0].std(axis=0), abs=1e-12
        )
        assert (row.intercept, row.fidelity) == pytest.approx((row.probability, 1))
        assert row.top_features == ["x3", "x1"]


def test_local_surrogates_approximate_forest_near_each_row(spark, trained):
    test_df = make_examples_df(spark, *TEST)
    surrogates_df = explain.local_surrogates(trained["forest"], test_df).cache()
    assert np.array_equal(
        column(surrogates_df, "y_pred"),
        column(trained["forest"].predict(test_df), "y_pred"),
    )
    assert np.median(column(surrogates_df, "fidelity")) > 0.5
    assert abs(column(surrogates_df, "coefficients")).mean(axis=0).argmin() == 5


@pytest.mark.parametrize(
    "method",
    [
        explain.permutation_importance,
        explain.partial_dependence,
        explain.local_surrogates,
    ],
)
def test_empty_input_returns_no_explanations(spark, trained, method):
    assert (
        method(
            trained["forest"], make_examples_df(spark, np.empty((0, 6)), [])
        ).collect()
        == []
    )
