"""Exact SHAP values of boosted trees (Lundberg et al., 2020) for every row of a DataFrame.

Each leaf defines a cooperative game over the features on its path. A known feature weights the leaf by 1 or 0,
depending on whether the row satisfies its condition; an unknown feature weights it by its cover fraction.
Shapley values are precomputed for every bitmask of satisfied conditions, so each row needs only a table lookup.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskladder.domain import CLASSES, N_CLASSES
from riskladder.functions.arrow import to_lists, to_matrix
from riskladder.functions.frames import aggregate
from riskladder.functions.sql import literal
from riskladder.models.boosting import BoostedModel, raw_scores
from riskladder.models.trees import Tree, gather, get_batch_slices
from riskladder.session import ship_package

_SCHEMA = "id bigint, risk_class int, base_value double, contributions array<double>, raw_score double"
_LEAVES_PER_BATCH = 64

# Conditions are evaluated in batches of this many values so that they fit in the CPU cache.
_VALUES_PER_BATCH = 2**16


class _LeafPaths(NamedTuple):
    """Per leaf and path feature: the interval leading to the leaf and the fraction of training weight within it."""

    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray
    value: np.ndarray


def compute_shap_values(model: BoostedModel, examples: DataFrame) -> DataFrame:
    """Decompose the ``raw_score`` of each example and class into ``base_value`` plus one contribution per feature."""
    ship_package(examples.sparkSession)
    trees = model.trees
    paths = [_extract_leaf_paths(trees[c::N_CLASSES]) for c in CLASSES]

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch["features"])
            for c, scores in enumerate(raw_scores(trees, matrix)):
                columns = {
                    "id": batch["id"],
                    "risk_class": np.full(len(matrix), c, np.int32),
                    "base_value": np.full(
                        len(matrix),
                        (paths[c].value * paths[c].share.prod(axis=1)).sum(),
                    ),
                    "contributions": to_lists(_compute_contributions(paths[c], matrix)),
                    "raw_score": scores,
                }
                yield pa.record_batch(columns)

    return examples.selectExpr("id", "features").mapInArrow(explain_batches, _SCHEMA)


def compute_mean_absolute_shap(shap_df: DataFrame, model: BoostedModel) -> DataFrame:
    """Return the mean absolute SHAP value per class and feature."""
    exploded = shap_df.selectExpr(
        "risk_class", "posexplode(contributions) AS (place, contribution)"
    )
    means = aggregate(
        exploded,
        ["risk_class", "place"],
        "avg(abs(contribution)) AS mean_absolute_contribution",
    )
    feature_expr = f"{literal(model.feature_names)}[place] AS feature"
    return means.selectExpr("risk_class", feature_expr, "mean_absolute_contribution")


def _extract_leaf_paths(trees: list[Tree]) -> _LeafPaths:
    """Extract each leaf's path. Short paths are padded with always-true conditions, which do not affect SHAP values."""
    width = max(1, *(tree.shape.depth for tree in trees))
    conditions, values = [], []
    for tree in trees:
        features, thresholds, left_children = (
            field.tolist() for field in tree.shape[:3]
        )
        cover, path_by_node = tree.cover.tolist(), {0: {}}
        for node, (feature, threshold, left) in enumerate(
            zip(features, thresholds, left_children)
        ):
            path = path_by_node.pop(node)
            if left == node:
                padding = [(0, -np.inf, np.inf, 1.0)] * (width - len(path))
                conditions.append(
                    [
                        (feature_idx, *condition)
                        for feature_idx, condition in path.items()
                    ]
                    + padding
                )
                values.append(tree.value[node, 0])
                continue
            low, high, cover_fraction = path.get(feature, (-np.inf, np.inf, 1.0))
            for child, interval in (
                (left, (low, min(high, threshold))),
                (left + 1, (max(low, threshold), high)),
            ):
                path_by_node[child] = {
                    **path,
                    feature: (*interval, cover_fraction * cover[child] / cover[node]),
                }
    feature, low, high, cover_fraction = np.moveaxis(np.array(conditions), 2, 0)
    return _LeafPaths(
        feature.astype(np.intp), low, high, cover_fraction, np.array(values)
    )


def _compute_contributions(paths: _LeafPaths, matrix: np.ndarray) -> np.ndarray:
    columns = np.ascontiguousarray(matrix.T)
    contributions = np.zeros(columns.shape)
    for start in range(0, len(paths.value), _LEAVES_PER_BATCH):
        batch = _LeafPaths(
            *(field[start : start + _LEAVES_PER_BATCH] for field in paths)
        )
        shap_tables = batch.value[:, None, None] * _build_shapley_table(batch.share)
        for features, shap_table, bitmasks in zip(
            batch.feature, shap_tables, _iter_condition_bitmasks(batch, columns)
        ):
            for feature_idx, contribution in zip(
                features, gather(shap_table, bitmasks, axis=1)
            ):
                contributions[feature_idx] += contribution
    return contributions.T


def _iter_condition_bitmasks(
    paths: _LeafPaths, columns: np.ndarray
) -> Iterator[np.ndarray]:
    """For each leaf, yield one bitmask per row encoding the path conditions that the row satisfies."""
    width = paths.feature.shape[1]
    bits = (2 ** np.arange(width)).astype(np.min_scalar_type(2**width - 1))[:, None]
    for batch in get_batch_slices(
        len(paths.value), 1 + _VALUES_PER_BATCH // (1 + width * columns.shape[1])
    ):
        values = columns[paths.feature[batch]]
        satisfied = (values > paths.low[batch, :, None]) & (
            values <= paths.high[batch, :, None]
        )
        yield from (satisfied.view(np.uint8) * bits).sum(
            axis=1, dtype=bits.dtype
        ).astype(np.intp)


def _build_shapley_table(cover_fraction: np.ndarray) -> np.ndarray:
    """Build a lookup table of Shapley values by leaf, condition and bitmask, assuming a leaf value of 1.

    A feature's value is its marginal contribution when each other feature is present with probability t, integrated
    over t (Owen, 1972). The integrand is a polynomial, so Gauss-Legendre quadrature is exact with only a few points.
    """
    width = cover_fraction.shape[1]
    satisfied = (np.arange(2**width) >> np.arange(width)[:, None]) & 1
    delta = satisfied - cover_fraction[..., None]
    points, weights = np.polynomial.legendre.leggauss((width + 1) // 2)
    integral = np.zeros(delta.shape)
    for t, weight in zip((points + 1) / 2, weights / 2):
        factors = cover_fraction[..., None] + t * delta
        integral += weight * factors.prod(axis=1, keepdims=True) / factors
    return delta * integral
