"""Voting and stacking ensembles of trained models (Wolpert, 1992)."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame

from riskladder.config import EnsembleSettings, LogisticSettings, ModelSettings
from riskladder.domain import CLASSES, N_CLASSES
from riskladder.errors import require
from riskladder.functions.frames import union_all
from riskladder.functions.sql import argmax, array, sum_exprs
from riskladder.models.base import Classifier
from riskladder.models.fitting import fit_per_fold
from riskladder.models.logistic import LogisticModel, fit_logistic
from riskladder.models.training_set import TrainingSet
from riskladder.models.trees import normalize_to_proportions

MIN_MEMBERS = 2
META_LEARNER_SETTINGS = LogisticSettings(penalty="l2", l1_share=None, balanced=False)


@dataclass(frozen=True, eq=False)
class EnsembleModel(Classifier):
    """An ensemble of named models. For stacking, ``combiner`` is the meta-learner fitted on their probabilities."""

    kind: ClassVar[str] = "ensemble"
    members: Mapping[str, Classifier]
    settings: EnsembleSettings = EnsembleSettings()
    combiner: LogisticModel | None = None

    def __post_init__(self) -> None:
        _require_min_members(self.members)
        require(
            all(isinstance(member, Classifier) for member in self.members.values()),
            "a member is not trained",
        )
        require(
            len({tuple(m.feature_names) for m in self.members.values()}) == 1,
            "the members' features differ",
        )
        require(
            (self.settings.method == "stacking") == bool(self.combiner),
            "stacking, and only it, has a combiner",
        )

    @property
    def feature_names(self) -> Sequence[str]:
        return next(iter(self.members.values())).feature_names

    def with_probabilities(
        self, df: DataFrame, name: str = "probabilities"
    ) -> DataFrame:
        """Add the ensemble's class probabilities, plus each member's as ``p_<member>``."""
        scored_df = with_member_probabilities(df, self.members)
        if self.combiner:
            meta_features_df = scored_df.selectExpr(
                "*", f"{_concat_probabilities(self.members)} AS inputs"
            )
            return self.combiner.with_probabilities(
                meta_features_df, name, source="inputs"
            ).drop("inputs")

        def build_vote_expr(member: str, c: int) -> str:
            is_soft_vote = self.settings.method == "soft_vote"
            return (
                f"p_{member}[{c}]"
                if is_soft_vote
                else f"int({argmax(f'p_{member}')} = {c})"
            )

        mean_votes = array(
            f"{sum_exprs(build_vote_expr(member, c) for member in self.members)} / {len(self.members)}"
            for c in CLASSES
        )
        return scored_df.selectExpr("*", f"{mean_votes} AS {name}")

    def member_coefficients(self) -> dict[str, np.ndarray]:
        """Return the meta-learner's coefficients for each member, indexed by predicted class, then input class."""
        matrix = np.zeros((N_CLASSES, N_CLASSES * len(self.members)))
        matrix[self.combiner.classes] = self.combiner.coefficients
        return dict(zip(self.members, np.split(matrix, len(self.members), axis=1)))

    def member_weights(self) -> dict[str, float]:
        """Return each member's weight: 1 for voting, or its coefficients' L1 norm averaged over predicted classes."""
        if not self.combiner:
            return dict.fromkeys(self.members, 1.0)
        return {
            name: float(np.abs(coefs).sum() / N_CLASSES)
            for name, coefs in self.member_coefficients().items()
        }

    def importance(self, weighted: bool = False) -> dict[str, float]:
        """Average the members' normalized feature importances, optionally weighted by ``member_weights``."""
        weights = (
            np.array(list(self.member_weights().values()))
            if weighted
            else np.ones(len(self.members))
        )
        importances = normalize_to_proportions(
            np.array(
                [list(member.importance().values()) for member in self.members.values()]
            )
        )
        return dict(
            zip(
                self.feature_names,
                (normalize_to_proportions(weights) @ importances).tolist(),
            )
        )

    def info(self) -> dict:
        return {**super().info(), "member_weights": self.member_weights()}


def fit_ensemble(
    training: TrainingSet,
    members: Mapping[str, ModelSettings],
    settings: EnsembleSettings = EnsembleSettings(),
) -> EnsembleModel:
    """Train the members and combine them. For stacking, the final and per-fold models share passes over the data."""
    _require_min_members(members)
    if settings.method != "stacking":
        return EnsembleModel(fit_per_fold(training, members, [None])[None], settings)
    cv_set = training.refolded(settings.stacking_folds)
    models_by_fold = fit_per_fold(cv_set, members, [None, *cv_set.folds])
    return EnsembleModel(
        models_by_fold.pop(None), settings, _fit_meta_learner(cv_set, models_by_fold)
    )


def build_ensemble(
    training: TrainingSet, members: Mapping[str, Classifier], settings: EnsembleSettings
) -> EnsembleModel:
    """Combine members that were already trained on ``training``."""
    _require_min_members(members)
    if settings.method != "stacking":
        return EnsembleModel(members, settings)
    cv_set = training.refolded(settings.stacking_folds)
    models_by_fold = fit_per_fold(
        cv_set,
        {name: member.settings for name, member in members.items()},
        cv_set.folds,
    )
    return EnsembleModel(members, settings, _fit_meta_learner(cv_set, models_by_fold))


def with_member_probabilities(
    df: DataFrame, members: Mapping[str, Classifier]
) -> DataFrame:
    """Add each model's probabilities as ``p_<name>``, unless that column already exists."""
    for name, member in members.items():
        if f"p_{name}" not in df.columns:
            df = member.with_probabilities(df, f"p_{name}")
    return df


def predictions_by_model(
    examples: DataFrame, models: Mapping[str, Classifier], *extra_cols: str
) -> DataFrame:
    """Return one row per example and ``model_name`` in a single scan. Ensembles reuse their members' predictions."""
    stack_args = ", ".join(f"'{name}', p_{name}" for name in models)
    unpivoted_df = with_member_probabilities(examples, models).selectExpr(
        "id",
        *extra_cols,
        "label AS y_true",
        f"stack({len(models)}, {stack_args}) AS (model_name, probabilities)",
    )
    return unpivoted_df.selectExpr("*", f"{argmax('probabilities')} AS y_pred")


def _fit_meta_learner(
    cv_set: TrainingSet, models_by_fold: Mapping[int, Mapping[str, Classifier]]
) -> LogisticModel:
    names = next(iter(models_by_fold.values()))
    out_of_fold_df = union_all(
        with_member_probabilities(cv_set.rows.filter(f"fold = {fold}"), members)
        for fold, members in models_by_fold.items()
    )
    meta_features_df = out_of_fold_df.selectExpr(
        "id", "label", "weight", f"{_concat_probabilities(names)} AS features"
    )
    return fit_logistic(
        TrainingSet(
            meta_features_df, [f"{name}_p{c}" for name in names for c in CLASSES]
        ),
        META_LEARNER_SETTINGS,
    )


def _concat_probabilities(names: Collection[str]) -> str:
    return f"concat({', '.join(f'p_{name}' for name in names)})"


def _require_min_members(members: Collection[str]) -> None:
    require(
        len(members) >= MIN_MEMBERS,
        f"an ensemble needs at least {MIN_MEMBERS} trained members",
    )
