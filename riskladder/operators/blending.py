"""Comparison and blending of a run's models on the applications they have in common."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskladder.functions.frames import aggregate, union_all
from riskladder.functions.sql import is_valid_class, literal
from riskladder.operators.curves import VALID_PROBABILITIES
from riskladder.operators.metrics import HAS_VALID_LABELS
from riskladder.session import ship_package
from riskladder.sources.storage import (
    checkpoint_frame,
    broadcast_or_checkpoint,
    stage_frame,
)

# Chi-square critical value for one degree of freedom at the 5% significance level.
CHI_SQUARE_CRITICAL_VALUE = 3.841

MIN_PROBABILITY = 1e-6
LOSS_TOLERANCE = 5e-5

# Maximum relative decrease of a weight per step: a weight that reaches zero too early is slow to recover.
_MAX_DECREASE = 0.95
_RIDGE = 1e-9
_MAX_ITERATIONS = 100

_BLENDED_PROBABILITY_EXPR = "aggregate(zip_with(chances, weights, (p, w) -> p * w), 0D, (total, term) -> total + term)"


def run_mcnemar_tests(predictions: DataFrame) -> DataFrame:
    """Run McNemar's test with continuity correction for each pair of a run's models that share an application.

    Applications are pre-aggregated by which models predicted them correctly before model pairs are generated.
    """
    correctness = aggregate(
        predictions.filter(HAS_VALID_LABELS),
        ["run_id", "application_id", "y_true"],
        "sort_array(collect_set(struct(model_name, y_pred = y_true AS is_right))) AS answers",
    )
    pattern_counts = aggregate(correctness, ["run_id", "answers"], "count(*) AS n")
    pairs = pattern_counts.selectExpr(
        "*", "posexplode(answers) AS (place, a)"
    ).selectExpr("*", "explode(slice(answers, place + 2, size(answers))) AS b")
    pair_stats = aggregate(
        pairs,
        ["run_id", "a.model_name AS model_a", "b.model_name AS model_b"],
        "sum(n) AS n_shared",
        "sum(n * int(a.is_right)) / sum(n) AS accuracy_a",
        "sum(n * int(b.is_right)) / sum(n) AS accuracy_b",
        "sum(n * int(a.is_right > b.is_right)) AS n_only_a",
        "sum(n * int(a.is_right < b.is_right)) AS n_only_b",
    )
    chi_square = "pow(greatest(abs(n_only_a - n_only_b) - 1, 0), 2) / greatest(n_only_a + n_only_b, 1)"
    winner = f"if(chi_square > {literal(CHI_SQUARE_CRITICAL_VALUE)}, if(n_only_a > n_only_b, model_a, model_b), NULL)"
    return pair_stats.selectExpr("*", f"{chi_square} AS chi_square").selectExpr(
        "*", f"{winner} AS winner"
    )


def optimize_blend_weights(predictions: DataFrame) -> DataFrame:
    """For each run, find the weights that minimise the log loss of the weighted mean of its models' probabilities.

    Only complete cases are used: applications where all the run's models logged valid probabilities and the same label.
    """
    ship_package(predictions.sparkSession)
    valid = predictions.filter(f"{is_valid_class('y_true')} AND {VALID_PROBABILITIES}")
    members = aggregate(
        valid, ["run_id"], "sort_array(collect_set(model_name)) AS members"
    ).filter("size(members) > 1")
    members = broadcast_or_checkpoint(members)
    clipped_prob = f"greatest(probabilities[y_true], {literal(MIN_PROBABILITY)})"
    model_probs = aggregate(
        valid,
        ["run_id", "application_id", "y_true"],
        f"sort_array(collect_set(struct(model_name, {clipped_prob} AS p))).p AS chances",
    )
    cases = stage_frame(
        model_probs.join(members, "run_id")
        .filter("size(chances) = size(members)")
        .select("run_id", "chances")
    )
    losses = aggregate(
        _with_equal_weights(cases).selectExpr(
            "run_id",
            f"{_BLENDED_PROBABILITY_EXPR} AS blended",
            "posexplode(chances) AS (place, p)",
        ),
        ["run_id", "place"],
        "count(*) AS n_cases",
        "avg(0 - ln(p)) AS own_loss",
        "avg(0 - ln(blended)) AS equal_loss",
    )
    return (
        losses.join(members, "run_id")
        .join(_fit_weights(cases), "run_id")
        .selectExpr(
            "run_id",
            "members[place] AS model_name",
            "n_cases",
            "own_loss",
            "weights[place] AS weight",
            "loss AS blend_loss",
            "equal_loss",
        )
    )


def _fit_weights(cases: DataFrame) -> DataFrame:
    """Fit the weights of all runs at once with constrained Newton steps (Kim et al., 2020), one pass per step.

    The loss is convex, so its gradient bounds the optimality gap. A run converges once that bound is within tolerance.
    """
    trials = _with_equal_weights(cases).select("run_id", "weights").distinct()
    trials = trials.selectExpr(
        "*", "weights AS best_weights", "double('inf') AS best_loss"
    )
    converged = []
    newton_step = F.arrow_udf(_compute_newton_steps, "array<double>")
    for _ in range(_MAX_ITERATIONS):
        evaluated = checkpoint_frame(
            _evaluate_trial_weights(cases, broadcast_or_checkpoint(trials))
        )
        converged.append(
            evaluated.filter(f"room <= {LOSS_TOLERANCE}").select(
                "run_id", "weights", "loss"
            )
        )
        unconverged = evaluated.filter(f"room > {LOSS_TOLERANCE}")
        if unconverged.isEmpty():
            return union_all(converged)
        trials = unconverged.withColumn(
            "stepped", newton_step("weights", "hessian")
        ).selectExpr(
            "run_id",
            "if(loss <= best_loss, stepped, zip_with(weights, best_weights, (a, b) -> (a + b) / 2)) AS weights",
            "if(loss <= best_loss, weights, best_weights) AS best_weights",
            "least(loss, best_loss) AS best_loss",
        )
    raise RuntimeError("the blend weights did not converge")


def _evaluate_trial_weights(cases: DataFrame, trials: DataFrame) -> DataFrame:
    """Add the ``loss``, ``hessian`` and optimality gap bound (``room``) for each run's trial ``weights``."""
    blended = cases.join(trials.select("run_id", "weights"), "run_id").selectExpr(
        "*", f"{_BLENDED_PROBABILITY_EXPR} AS blended"
    )
    pairs = blended.selectExpr("*", "posexplode(chances) AS (i, p)").selectExpr(
        "*", "posexplode(chances) AS (j, q)"
    )
    stats = aggregate(
        pairs,
        ["run_id", "i", "j"],
        "avg(0 - ln(blended)) AS loss",
        "avg(p / blended) AS slope",
        "avg(p * q / (blended * blended)) AS curvature",
    )
    hessian = "sort_array(collect_list(struct(i, j, curvature))).curvature AS hessian"
    return aggregate(
        stats, ["run_id"], "max(loss) AS loss", "ln(max(slope)) AS room", hessian
    ).join(trials, "run_id")


def _with_equal_weights(cases: DataFrame) -> DataFrame:
    return cases.selectExpr(
        "*", "array_repeat(1 / size(chances), size(chances)) AS weights"
    )


def _compute_newton_steps(weights: pa.Array, hessians: pa.Array) -> pa.Array:
    def update_weights(current: np.ndarray, flat_hessian: np.ndarray) -> np.ndarray:
        hessian = flat_hessian.reshape(len(current), -1)
        target = _solve_nonnegative_qp(
            hessian + _RIDGE * np.diag(np.diag(hessian)),
            2 * hessian @ current - 1,
            current,
        )
        return _MAX_DECREASE * target / target.sum() + (1 - _MAX_DECREASE) * current

    return pa.array(
        map(
            update_weights,
            *(column.to_numpy(zero_copy_only=False) for column in (weights, hessians)),
        )
    )


def _solve_nonnegative_qp(
    hessian: np.ndarray, linear_term: np.ndarray, x: np.ndarray
) -> np.ndarray:
    """Minimise x'Hx / 2 - linear_term'x subject to x >= 0, using an active-set method from a positive initial ``x``."""
    free = np.ones(len(x), bool)
    for _ in range(10 * len(x)):
        candidate = np.zeros(len(x))
        candidate[free] = np.linalg.solve(
            hessian[np.ix_(free, free)], linear_term[free]
        )
        if len(blocking := np.flatnonzero(candidate < 0)):
            step_sizes = x[blocking] / (x[blocking] - candidate[blocking])
            x, free[blocking[step_sizes.argmin()]] = (
                x + step_sizes.min() * (candidate - x),
                False,
            )
            continue
        x = candidate
        residual = np.where(free, 0, linear_term - hessian @ candidate)
        if residual.max() <= 0:
            break
        free[residual.argmax()] = True
    return x.clip(min=0)
