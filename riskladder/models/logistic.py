"""Regularised logistic regression, one-vs-rest or multinomial, fitted with Spark MLlib."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskladder.config import LogisticSettings
from riskladder.domain import CLASSES, COST_MATRIX, N_CLASSES
from riskladder.functions.sql import array, literal, sum_exprs, weighted_sum
from riskladder.models.base import Classifier
from riskladder.models.training_set import TrainingSet
from riskladder.session import run_concurrently

# MLlib stops once the gradient is this small relative to the objective, which is flatter in the multinomial case.
_TOLERANCES = {"binomial": 1e-4, "multinomial": 1e-6}

# Every iteration is a Spark job, and below this row count a task's startup overhead exceeds its run time.
_MIN_TASK_ROWS = 50_000


@dataclass(frozen=True)
class LogisticModel(Classifier):
    """A fitted logistic model with one coefficient row and one intercept per class seen in training."""

    kind: ClassVar[str] = "logistic"
    settings: LogisticSettings
    feature_names: Sequence[str]
    classes: list[int]
    coefficients: list[list[float]]
    intercepts: list[float]

    def with_probabilities(
        self, df: DataFrame, output_col: str = "probabilities", source: str = "features"
    ) -> DataFrame:
        """Add class probabilities using SQL only. One-vs-rest outputs are normalised in log space for stability."""
        margins = array(
            f"{literal(intercept)} + {weighted_sum({f'{source}[{i}]': weight for i, weight in enumerate(row)})}"
            for row, intercept in zip(self.coefficients, self.intercepts)
        )
        scores = [f"{output_col}[{i}]" for i in range(len(self.classes))]
        exprs = [margins]
        if self.settings.class_mode == "ovr":
            exprs.append(
                array(
                    f"least({score}, 0D) - log1p(exp(-abs({score})))"
                    for score in scores
                )
            )
        exprs.append(
            array(f"exp({score} - array_max({output_col}))" for score in scores)
        )
        probabilities = {
            c: f"{score} / {sum_exprs(scores)}"
            for c, score in zip(self.classes, scores)
        }
        exprs.append(array(probabilities.get(c, "0D") for c in CLASSES))
        for expr in exprs:
            df = df.withColumn(output_col, F.expr(expr))
        return df

    def importance(self) -> dict[str, float]:
        """Return each feature's mean absolute coefficient across classes."""
        return dict(
            zip(self.feature_names, np.abs(self.coefficients).mean(axis=0).tolist())
        )


def fit_logistic(
    training: TrainingSet, settings: LogisticSettings = LogisticSettings()
) -> LogisticModel:
    return fit_logistics(training, settings, [None])[0]


def fit_logistics(
    training: TrainingSet, settings: LogisticSettings, held_outs: Sequence[int | None]
) -> list[LogisticModel]:
    """Fit one model per held-out fold, running the fits for all folds and classes concurrently."""
    classes = {
        held_out: list(training.class_totals(held_out)) for held_out in held_outs
    }
    problems = [
        (held_out, positive)
        for held_out in held_outs
        if len(classes[held_out]) > 1
        for positive in (classes[held_out] if settings.class_mode == "ovr" else [None])
    ]
    solutions = run_concurrently(
        training.spark,
        [
            partial(_fit_coefficients, training, settings, *problem)
            for problem in problems
        ],
    )

    models = []
    for held_out in held_outs:
        fold_solutions = [
            solution
            for (fold, _), solution in zip(problems, solutions)
            if fold == held_out
        ]
        params = (
            np.concatenate(fold_solutions)
            if fold_solutions
            else np.zeros((1, len(training.feature_names) + 1))
        )
        coefficients = params[:, :-1].tolist()
        intercepts = params[:, -1].tolist()
        models.append(
            LogisticModel(
                settings,
                training.feature_names,
                classes[held_out],
                coefficients,
                intercepts,
            )
        )
    return models


def with_cost_weights(
    examples: DataFrame, costs: Sequence[Sequence[int]] = COST_MATRIX
) -> DataFrame:
    """Add a ``weight`` column for cost-sensitive training: the mean misclassification cost of the row's class."""
    return examples.selectExpr(
        "*",
        f"{literal([sum(row) / (N_CLASSES - 1) for row in costs])}[label] AS weight",
    )


def _fit_coefficients(
    training: TrainingSet,
    settings: LogisticSettings,
    held_out: int | None,
    positive: int | None,
) -> np.ndarray:
    """Fit a one-vs-rest or multinomial model. Each returned row holds the coefficients followed by the intercept."""
    class_counts = training.class_totals(held_out)
    class_weights = training.class_totals(held_out, "weight")
    targets = {
        c: i if positive is None else int(c == positive)
        for i, c in enumerate(class_counts)
    }
    target_counts = np.bincount(list(targets.values()), list(class_counts.values()))
    balance_weights = (
        target_counts.mean() / target_counts
        if settings.balanced
        else np.ones(len(target_counts))
    )
    class_factors = {c: balance_weights[target] for c, target in targets.items()}

    train_df = training.without(held_out).coalesce(
        math.ceil(training.n_rows / _MIN_TASK_ROWS)
    )
    prepared_df = train_df.select(
        array_to_vector(F.expr("features")).alias("features"),
        F.expr(f"{literal(targets)}[label] AS label"),
        F.expr(f"{literal(class_factors)}[label] * weight AS weight"),
    )
    # MLlib scales the penalty against the mean loss, whereas ``inverse_strength`` is relative to the total loss.
    total_weight = sum(class_factors[c] * class_weights[c] for c in class_counts)
    family = "multinomial" if positive is None else "binomial"
    model = LogisticRegression(
        family=family,
        regParam=float(1 / (settings.inverse_strength * total_weight)),
        elasticNetParam={"l1": 1.0, "l2": 0.0, "elasticnet": settings.l1_share}[
            settings.penalty
        ],
        standardization=False,
        weightCol="weight",
        maxIter=settings.max_iterations,
        tol=_TOLERANCES[family],
    ).fit(prepared_df)
    return np.column_stack(
        [model.coefficientMatrix.toArray(), model.interceptVector.toArray()]
    )
