"""Training run configuration and defaults. Unknown settings and invalid choices fail fast."""

import json
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from pathlib import Path
from typing import Any, TypeVar

from riskladder.domain import COST_MATRIX, N_CLASSES, SEED
from riskladder.errors import require, require_choice

BASE_MODELS = ("logistic", "boosted", "forest")
MODELS = (*BASE_MODELS, "ensemble")
SCALINGS = ("standard", "minmax", "robust")
ENCODINGS = ("target", "onehot", "ordinal")
SELECTIONS = ("mutual_info", "mutual_info_continuous", "chi_square", "anova_f", "none")
RESAMPLINGS = (
    "smote",
    "adasyn",
    "smote_enn",
    "smote_tomek",
    "oversample",
    "undersample",
    "none",
)
NEIGHBOUR_SEARCHES = ("exact", "approximate")
LABEL_METRICS = (
    "accuracy",
    "precision_macro",
    "recall_macro",
    "f1_macro",
    "f1_weighted",
    "cohen_kappa",
)

# Maximum number of leaves broadcast to the executors at once. Larger forests are scored in batches of trees.
MAX_MODEL_LEAVES = 2**22

# Split thresholds are chosen from the edges of ``max_bins`` bins per feature; a bin index must fit in one byte.
DEFAULT_BINS, MAX_BINS = 64, 256
MAX_FOREST_DEPTH = 30

Settings = TypeVar("Settings")


@dataclass(frozen=True)
class LogisticSettings:
    """Logistic regression hyperparameters.

    ``inverse_strength`` weights the summed loss relative to the penalty; ``l1_share`` is the elastic net L1 ratio.
    """

    penalty: str = "elasticnet"
    inverse_strength: float = 1.0
    l1_share: float | None = 0.5
    class_mode: str = "ovr"
    balanced: bool = True
    max_iterations: int = 1000

    def __post_init__(self) -> None:
        require_choice("penalty", self.penalty, ("l1", "l2", "elasticnet"))
        require_choice("class mode", self.class_mode, ("ovr", "multinomial"))
        require(self.inverse_strength > 0, "inverse_strength must be positive")
        require(
            self.penalty != "elasticnet" or self.l1_share is not None,
            "the elastic net needs an l1_share",
        )


@dataclass(frozen=True)
class BoostedSettings:
    """Gradient boosting hyperparameters.

    Training stops after ``patience`` rounds without improvement in validation loss; None disables early stopping.

    With ``overlap_rounds``, each round takes one pass over the data instead of one per level of large nodes. This
    is an approximation: large nodes are split using stale gradients, so the behaviour depends on the row count.
    """

    max_depth: int = 6
    learning_rate: float = 0.1
    n_rounds: int = 100
    row_share: float = 0.8
    feature_share: float = 0.8
    l1_penalty: float = 0.0
    l2_penalty: float = 1.0
    min_child_weight: float = 1
    patience: int | None = 10
    overlap_rounds: bool = False
    max_bins: int = DEFAULT_BINS
    seed: int = SEED

    def __post_init__(self) -> None:
        require(
            self.max_depth >= 1 and self.n_rounds >= 1,
            "boosting needs at least one level and one round",
        )
        require(
            0 < self.row_share <= 1 and 0 < self.feature_share <= 1,
            "shares must lie in (0, 1]",
        )
        require(
            N_CLASSES * self.n_rounds * 2**self.max_depth <= MAX_MODEL_LEAVES,
            "too many leaves to broadcast",
        )
        require(
            2 <= self.max_bins <= MAX_BINS, f"max_bins must be from 2 to {MAX_BINS}"
        )


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Trees grow to ``max_depth`` or until leaves are pure or too small to split."""

    n_trees: int = 100
    max_depth: int = 10
    min_split_rows: int = 5
    min_leaf_rows: int = 2
    features_per_split: str = "sqrt"
    bootstrap: bool = True
    class_weight: str = "balanced"
    max_bins: int = DEFAULT_BINS
    seed: int = SEED

    def __post_init__(self) -> None:
        require_choice(
            "features per split", self.features_per_split, ("sqrt", "log2", "all")
        )
        require_choice(
            "class weight",
            self.class_weight,
            ("none", "balanced", "balanced_subsample"),
        )
        require(
            min(self.n_trees, self.max_depth, self.min_leaf_rows) >= 1,
            "counts must be at least 1",
        )
        require(
            self.max_depth <= MAX_FOREST_DEPTH,
            f"a tree can be {MAX_FOREST_DEPTH} deep at most",
        )
        require(
            2 <= self.max_bins <= MAX_BINS, f"max_bins must be from 2 to {MAX_BINS}"
        )


@dataclass(frozen=True)
class EnsembleSettings:
    method: str = "soft_vote"
    stacking_folds: int = 3

    def __post_init__(self) -> None:
        require_choice(
            "ensemble method", self.method, ("soft_vote", "hard_vote", "stacking")
        )


@dataclass(frozen=True)
class SearchSettings:
    """Hyperparameter search settings. No new trials start after ``n_trials`` trials or ``time_limit`` seconds."""

    n_trials: int = 100
    time_limit: float = 3600.0
    metric: str = "f1_macro"
    n_folds: int = 5
    seed: int = SEED

    def __post_init__(self) -> None:
        require_choice("search metric", self.metric, LABEL_METRICS)
        require(
            self.n_trials >= 1 and self.n_folds >= 2,
            "a search needs a trial and two folds",
        )


@dataclass(frozen=True)
class BandingSettings:
    """Risk banding settings.

    Deep trees overfit the outcomes, so ``out_of_bag`` scores each row using only the trees not trained on it.
    """

    method: str = "probability"
    out_of_bag: bool = False
    forest: ForestSettings = ForestSettings(
        max_depth=16, min_split_rows=2, min_leaf_rows=1
    )

    def __post_init__(self) -> None:
        require_choice("banding method", self.method, ("probability", "rules"))


@dataclass(frozen=True)
class PreprocessingSettings:
    """Preprocessing settings. Set ``fit_on`` to 'train' to exclude validation and test rows from fitted statistics."""

    scaling: str = "standard"
    encoding: str = "target"
    selection: str = "mutual_info"
    k_best: int = 15
    fit_on: str = "all"

    def __post_init__(self) -> None:
        require_choice("scaling", self.scaling, SCALINGS)
        require_choice("encoding", self.encoding, ENCODINGS)
        require_choice("selection", self.selection, SELECTIONS)
        require_choice("fit_on", self.fit_on, ("all", "train"))
        require(self.k_best >= 1, "k_best must be at least 1")


@dataclass(frozen=True)
class SplitSettings:
    """Train/validation/test split settings. ``validation_share`` is a fraction of the non-test rows."""

    test_share: float = 0.2
    validation_share: float = 0.2
    stratify: bool = True
    seed: int = SEED

    def __post_init__(self) -> None:
        require(
            0 <= self.test_share < 1 and 0 <= self.validation_share < 1,
            "shares must lie in [0, 1)",
        )


@dataclass(frozen=True)
class Config:
    """Top-level configuration for a training run. Set ``cv_folds`` to 0 to skip cross-validation.

    ``resampling`` applies to the train split and uses ``neighbour_search`` to find nearest neighbours.
    """

    banding: BandingSettings = BandingSettings()
    preprocessing: PreprocessingSettings = PreprocessingSettings()
    split: SplitSettings = SplitSettings()
    resampling: str = "none"
    neighbour_search: str = "exact"
    models: tuple[str, ...] = MODELS
    logistic: LogisticSettings = LogisticSettings()
    boosted: BoostedSettings = BoostedSettings()
    forest: ForestSettings = ForestSettings()
    ensemble: EnsembleSettings = EnsembleSettings()
    search: SearchSettings = SearchSettings()
    cv_folds: int = 0
    cost_matrix: tuple[tuple[int, ...], ...] = COST_MATRIX

    def __post_init__(self) -> None:
        require_choice("resampling", self.resampling, RESAMPLINGS)
        require_choice("neighbour search", self.neighbour_search, NEIGHBOUR_SEARCHES)
        require(
            [len(row) for row in self.cost_matrix] == [N_CLASSES] * N_CLASSES,
            "the cost matrix must be 5 by 5",
        )
        for name in self.models:
            require_choice("model", name, MODELS)

    @property
    def base_models(self) -> dict[str, "ModelSettings"]:
        """Settings for each selected model except the ensemble, in training order."""
        return {
            name: getattr(self, name) for name in BASE_MODELS if name in self.models
        }


ModelSettings = LogisticSettings | BoostedSettings | ForestSettings
DEFAULT_CONFIG = Config()
SMOTE_CONFIG = Config(resampling="smote")


def load_config(path: str, defaults: Config = DEFAULT_CONFIG) -> Config:
    """Load overrides from a TOML or JSON file and apply them to ``defaults``."""
    text = Path(path).read_text(encoding="utf-8")
    return apply_overrides(
        defaults,
        json.loads(text) if str(path).endswith(".json") else tomllib.loads(text),
    )


def apply_overrides(settings: Settings, overrides: Mapping[str, Any]) -> Settings:
    """Return a copy of ``settings`` with ``overrides`` applied recursively."""
    updates = {}
    for name, value in overrides.items():
        require_choice("setting", name, [field.name for field in fields(settings)])
        current = getattr(settings, name)
        updates[name] = (
            apply_overrides(current, value)
            if is_dataclass(current)
            else _lists_to_tuples(value)
        )
    return replace(settings, **updates)


def _lists_to_tuples(value: Any) -> Any:
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value
