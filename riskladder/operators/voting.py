"""Soft and hard voting over logged predictions, deduplicated to one vote per model in each group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskladder.domain import CLASSES
from riskladder.functions.frames import aggregate
from riskladder.functions.sql import argmax, array, is_valid_class, literal
from riskladder.operators.curves import VALID_PROBABILITIES

MIN_VOTERS = 2

# Mean probabilities within this tolerance are tied, so floating-point summation order cannot change the result.
TIE_TOLERANCE = 1e-12


def soft_vote(
    predictions: DataFrame, group_cols: Sequence[str], model_col: str
) -> DataFrame:
    """Return the mean probabilities across models and the most probable class. Ties go to the lowest class."""
    prob_cols = [f"p{c}" for c in CLASSES]
    valid = predictions.filter(VALID_PROBABILITIES)
    votes = aggregate(
        valid,
        [*group_cols, model_col],
        *(f"max(probabilities[{c}]) AS p{c}" for c in CLASSES),
    )
    means = aggregate(
        votes,
        group_cols,
        "int(count(*)) AS n_models",
        *(f"avg({col}) AS {col}" for col in prob_cols),
    )
    is_max_flags = array(
        f"greatest({', '.join(prob_cols)}) - {col} <= {literal(TIE_TOLERANCE)}"
        for col in prob_cols
    )
    return means.filter(f"n_models >= {MIN_VOTERS}").selectExpr(
        "*", f"{argmax(is_max_flags)} AS voted_class"
    )


def hard_vote(
    predictions: DataFrame, group_cols: Sequence[str], model_col: str
) -> DataFrame:
    """Return the class with the most votes and its vote count. Ties go to the lowest class."""
    votes = aggregate(
        predictions.filter(is_valid_class("y_pred")),
        [*group_cols, model_col],
        "max(y_pred) AS y_pred",
    )
    counts_expr = array(f"count_if(y_pred = {c})" for c in CLASSES)
    vote_counts = aggregate(
        votes, group_cols, "int(count(*)) AS n_models", f"{counts_expr} AS tally"
    )
    return vote_counts.filter(f"n_models >= {MIN_VOTERS}").selectExpr(
        *group_cols,
        "n_models",
        f"{argmax('tally')} AS voted_class",
        "int(array_max(tally)) AS n_votes",
    )
