import numpy as np
import pytest

from riskladder.functions.frames import create_local_df
from riskladder.operators.blending import optimize_blend_weights
from riskladder.plans.evaluation import optimal_blend_weights
from tests.helpers import run_sql

BLEND_CASES_SQL = """
    WITH valid AS (
        SELECT DISTINCT run_id, model_name, application_id, y_true, greatest(probabilities[y_true + 1], 1e-6) AS p
        FROM predictions
        WHERE y_true BETWEEN 0 AND 4 AND len(probabilities) = 5
          AND len([p FOR p IN probabilities IF p BETWEEN 0 AND 1]) = 5)
    SELECT run_id, list(model_name ORDER BY model_name) AS members, list(p ORDER BY model_name) AS chances
    FROM valid JOIN (SELECT run_id, count(DISTINCT model_name) AS n FROM valid GROUP BY run_id) USING (run_id)
    GROUP BY run_id, application_id, y_true, n HAVING count(*) = n AND n > 1"""


def assert_optimal_blend(rows, likelihoods):
    """Check the reported losses and first-order optimality, which implies a global minimum for a convex loss."""
    rows = sorted(rows, key=lambda row: row.model_name)
    weights = np.array([row.weight for row in rows])
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert np.log((likelihoods.T / (likelihoods @ weights)).mean(axis=1).max()) <= 1e-4
    expected = (
        len(likelihoods),
        -np.log(likelihoods @ weights).mean(),
        -np.log(likelihoods.mean(axis=1)).mean(),
    )
    assert all(
        (row.n_cases, row.blend_loss, row.equal_loss) == pytest.approx(expected)
        for row in rows
    )
    assert [row.own_loss for row in rows] == pytest.approx(
        -np.log(likelihoods).mean(axis=0)
    )


@pytest.mark.parametrize(
    "folder", ["data_dir", "awkward_dir", "empty_dir"], indirect=True
)
def test_weights_are_optimal_for_every_run_with_shared_cases(spark, folder):
    rows = optimal_blend_weights(spark, folder).collect()
    cases = run_sql(BLEND_CASES_SQL, folder).to_pylist()
    members = {(case["run_id"], name) for case in cases for name in case["members"]}
    assert sorted(row[:2] for row in rows) == sorted(members)
    for run_id in {row.run_id for row in rows}:
        likelihoods = np.array(
            [case["chances"] for case in cases if case["run_id"] == run_id]
        )
        assert_optimal_blend([row for row in rows if row.run_id == run_id], likelihoods)


def test_blends_duplicate_and_overconfident_models(spark):
    rng = np.random.default_rng(0)
    baseline = rng.uniform(0.1, 0.6, 400)
    runs = [
        np.column_stack([baseline, baseline, baseline / 2]),
        np.column_stack([np.arange(400) > 0, baseline]),
        rng.random((400, 6)) < [0.9, 0.5, 0.1, 0.01, 0, 0.9],
        np.array([[0.2, 0.9, 0.0]]),
    ]
    predictions = [
        (run_id, f"m{model}", case, 0, [float(p), 0.0, 0.0, 0.0, 0.0])
        for run_id, likelihoods in enumerate(runs)
        for (case, model), p in np.ndenumerate(likelihoods)
    ]
    schema = "run_id bigint, model_name string, application_id bigint, y_true int, probabilities array<double>"
    rows = optimize_blend_weights(create_local_df(spark, predictions, schema)).collect()
    for run_id, likelihoods in enumerate(runs):
        assert_optimal_blend(
            [row for row in rows if row.run_id == run_id], np.maximum(likelihoods, 1e-6)
        )
