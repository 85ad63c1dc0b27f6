"""Training data that is materialised once and shared by all models."""

from collections import Counter
from collections.abc import Sequence
from threading import Lock

import numpy as np
from pyspark.sql import DataFrame

from riskladder.config import DEFAULT_BINS
from riskladder.domain import CLASSES, SEED
from riskladder.errors import require
from riskladder.functions.frames import aggregate, union_all
from riskladder.functions.sql import literal
from riskladder.models.bins import bin_edges
from riskladder.operators.splitting import with_folds
from riskladder.sources.storage import checkpoint_frame

# Fold ID of the validation rows, which are used for early stopping and never for training.
VALIDATION_FOLD = -1


class TrainingSet:
    """Examples (``id``, ``label``, ``features``) with optional ``weight`` and ``fold`` columns.

    Training folds are numbered from 0. A model is trained on all of them, or on all but one held-out fold.
    """

    def __init__(self, examples: DataFrame, feature_names: Sequence[str]):
        defaults = {"weight": "1D", "fold": "0"}
        default_exprs = (
            f"{value} AS {name}"
            for name, value in defaults.items()
            if name not in examples.columns
        )
        self.spark = examples.sparkSession
        self.feature_names = tuple(feature_names)
        self.rows = checkpoint_frame(examples.selectExpr("*", *default_exprs))
        fold_stats = aggregate(
            self.rows, ["fold", "label"], "count(*) AS n_rows", "sum(weight) AS weight"
        )
        self._tallies = fold_stats.collect()
        require(
            all(row.label in CLASSES for row in self._tallies),
            "labels must be risk classes",
        )
        self._bin_edges: dict[int, list[np.ndarray]] = {}
        self._lock = Lock()

    @classmethod
    def of(
        cls,
        train: DataFrame,
        feature_names: Sequence[str],
        validation: DataFrame | None = None,
        n_folds: int = 1,
        seed: int = SEED,
    ) -> "TrainingSet":
        """Build a training set with class-stratified folds and optional validation rows."""
        dfs = [
            (
                with_folds(train, "id", "label", n_folds, seed)
                if n_folds > 1
                else train.selectExpr("*", "0 AS fold")
            )
        ]
        if validation is not None:
            dfs.append(validation.selectExpr("*", f"{VALIDATION_FOLD} AS fold"))
        combined = union_all(dfs)
        return cls(
            (
                combined.fillna({"weight": 1.0})
                if "weight" in combined.columns
                else combined
            ),
            feature_names,
        )

    def refolded(self, n_folds: int, seed: int = SEED) -> "TrainingSet":
        """Return a copy with the training rows reassigned to ``n_folds`` folds."""
        train, validation = (
            self.rows.filter(f"fold {op} {VALIDATION_FOLD}").drop("fold")
            for op in ("!=", "=")
        )
        return TrainingSet.of(train, self.feature_names, validation, n_folds, seed)

    @property
    def n_rows(self) -> int:
        return sum(row.n_rows for row in self._tallies)

    @property
    def folds(self) -> list[int]:
        return sorted({row.fold for row in self._tallies} - {VALIDATION_FOLD})

    def without(self, held_out: int | None) -> DataFrame:
        """Return the training rows, excluding the validation and held-out folds."""
        return self.rows.filter(
            f"fold != {VALIDATION_FOLD} AND NOT fold <=> {literal(held_out)}"
        )

    def class_totals(
        self, held_out: int | None, measure: str = "n_rows"
    ) -> dict[int, float]:
        """Return the total ``n_rows`` or ``weight`` per class, excluding the validation and held-out folds."""
        totals: Counter = Counter()
        for row in self._tallies:
            if row.fold not in (VALIDATION_FOLD, held_out):
                totals[row.label] += row[measure]
        require(bool(totals), "there are no rows to train on")
        return dict(sorted(totals.items()))

    def bin_edges(self, max_bins: int = DEFAULT_BINS) -> list[np.ndarray]:
        """Return each feature's ascending bin edges, computed from all training rows without using labels."""
        with self._lock:
            if max_bins not in self._bin_edges:
                self._bin_edges[max_bins] = bin_edges(self.without(None), max_bins)
            return self._bin_edges[max_bins]
