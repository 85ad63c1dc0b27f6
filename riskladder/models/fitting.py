"""Train base models, dispatching on the type of their settings."""

from collections.abc import Mapping, Sequence
from functools import partial

from riskladder.config import (
    BoostedSettings,
    ForestSettings,
    LogisticSettings,
    ModelSettings,
)
from riskladder.models.base import Classifier
from riskladder.models.boosting import fit_boosters
from riskladder.models.forest import fit_forests
from riskladder.models.logistic import fit_logistics
from riskladder.models.training_set import TrainingSet
from riskladder.session import run_concurrently

_LEARNERS = {
    LogisticSettings: fit_logistics,
    BoostedSettings: fit_boosters,
    ForestSettings: fit_forests,
}


def fit(training: TrainingSet, settings: ModelSettings) -> Classifier:
    """Train one model on all training rows."""
    return _LEARNERS[type(settings)](training, settings, [None])[0]


def fit_per_fold(
    training: TrainingSet,
    settings: Mapping[str, ModelSettings],
    held_outs: Sequence[int | None],
) -> dict[int | None, dict[str, Classifier]]:
    """Train every named model once per held-out fold, excluding that fold. A fold of None trains on all rows."""
    fit_tasks = (
        partial(_LEARNERS[type(config)], training, config, held_outs)
        for config in settings.values()
    )
    results_by_model = run_concurrently(training.spark, fit_tasks)
    return {
        fold: dict(zip(settings, models))
        for fold, models in zip(held_outs, zip(*results_by_model))
    }
