"""Base class and shared helpers for trained models."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import asdict
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskladder.functions.arrow import to_lists, to_matrix
from riskladder.functions.sql import argmax
from riskladder.session import ship_package


class Classifier(ABC):
    """A trained model. Its input is the array column ``features``, ordered as in ``feature_names``."""

    kind: ClassVar[str]
    settings: Any
    feature_names: Sequence[str]

    @abstractmethod
    def with_probabilities(
        self, df: DataFrame, name: str = "probabilities"
    ) -> DataFrame:
        """Add the probabilities of the five classes as an array column."""

    @abstractmethod
    def importance(self) -> dict[str, float]:
        """Return feature importances on a model-specific scale."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities`` and ``y_pred``, the most probable class. Ties resolve to the lowest class."""
        return self.with_probabilities(df).selectExpr(
            "*", f"{argmax('probabilities')} AS y_pred"
        )

    def top_features(self, limit: int = 20) -> list[tuple[str, float]]:
        return sorted(self.importance().items(), key=lambda item: -item[1])[:limit]

    def info(self) -> dict:
        return {
            "kind": self.kind,
            "settings": asdict(self.settings),
            "feature_names": list(self.feature_names),
            "top_features": dict(self.top_features(10)),
        }


def with_model_outputs(
    df: DataFrame,
    name: str,
    predict_fn: Callable[[np.ndarray], np.ndarray],
    element_type: str = "double",
) -> DataFrame:
    """Add an array column by applying a matrix-to-matrix function to Arrow batches of ``features``."""
    ship_package(df.sparkSession)

    @F.arrow_udf(f"array<{element_type}>")
    def apply_to_batch(features: pa.Array) -> pa.Array:
        return to_lists(predict_fn(to_matrix(features)))

    return df.withColumn(name, apply_to_batch("features"))
