"""Model-agnostic explanations: Spark generates perturbed copies of each row, then scores and aggregates them."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from riskladder.domain import CLASSES, SEED
from riskladder.errors import require
from riskladder.functions.draws import random_index, random_int64
from riskladder.functions.frames import aggregate
from riskladder.functions.sql import array, literal, sum_exprs
from riskladder.models.base import Classifier
from riskladder.operators.metrics import compute_averaged_metrics, count_label_pairs
from riskladder.operators.quantiles import percentiles
from riskladder.session import core_count

GRID_PERCENTILES = (5, 25, 50, 75, 95)

_UNCHANGED = -1
_RING_ROWS = 50_000
_MIN_TASK_ROWS, _MAX_TASK_ROWS = 20_000, 5_000_000


def repartition_for_explode(examples: DataFrame, n_rows: int, copies: int) -> DataFrame:
    """Repartition based on the row count after the explode, which the input size in bytes doesn't reflect."""
    n_exploded_rows = n_rows * copies
    parallelism = min(
        math.ceil(n_exploded_rows / _MIN_TASK_ROWS), core_count(examples.sparkSession)
    )
    return examples.repartition(
        max(1, parallelism, n_exploded_rows // _MAX_TASK_ROWS), "id"
    )


def permutation_importance(
    model: Classifier, examples: DataFrame, seed: int = SEED
) -> DataFrame:
    """Compute the drop in macro F1 when each feature's values are permuted across rows.

    Rows are randomly assigned to buckets of bounded size, and each takes its value from the next row in its
    bucket, wrapping around at the end. This gives a true permutation without a global sort.
    """
    n_rows = examples.count()
    n_features = len(model.feature_names)
    bucket_expr = random_index(str(1 + n_rows // _RING_ROWS), "ring", seed, "id")
    window = f"OVER (PARTITION BY {bucket_expr} ORDER BY {random_int64('permutation', seed, 'id')})"
    paired_df = examples.selectExpr(
        "*", f"coalesce(lead(features) {window}, first(features) {window}) AS donor"
    )
    exploded_df = repartition_for_explode(paired_df, n_rows, n_features + 1).selectExpr(
        "*", f"explode(sequence({_UNCHANGED}, {n_features - 1})) AS changed"
    )
    permuted_df = exploded_df.selectExpr(
        "changed",
        "label AS y_true",
        _replace_feature_expr(n_features, "donor[changed]"),
    )
    metrics_df = compute_averaged_metrics(
        count_label_pairs(model.predict(permuted_df), ["changed"]), ["changed"]
    )
    summary_df = metrics_df.selectExpr(
        "max(n_rows) AS n_test",
        f"max(if(changed = {_UNCHANGED}, f1_macro, NULL)) AS baseline_f1",
        f"collect_list(if(changed = {_UNCHANGED}, NULL, struct(changed, f1_macro AS permuted_f1))) AS permuted",
    )
    return summary_df.selectExpr("*", "inline(permuted)").selectExpr(
        f"{literal(model.feature_names)}[changed] AS feature",
        "n_test",
        "baseline_f1",
        "permuted_f1",
        "baseline_f1 - permuted_f1 AS importance",
    )


def partial_dependence(
    model: Classifier, examples: DataFrame, percents: Sequence[int] = GRID_PERCENTILES
) -> DataFrame:
    """Compute mean class probabilities with one feature at a time fixed at each of the given percentiles."""
    names = model.feature_names
    columns = [f"value_{i}" for i in range(len(names))]
    values_df = examples.selectExpr(
        *(f"features[{i}] AS {column}" for i, column in enumerate(columns))
    )
    # Deduplicate grid points: percentiles with the same value share one result.
    grid_points: dict[tuple[int, float], list[int]] = {}
    for column, grid in sorted(percentiles(values_df, columns, percents).items()):
        for percent, value in zip(percents, grid):
            grid_points.setdefault((columns.index(column), value), []).append(percent)
    grid = array(
        f"({i}, {literal(value)}, {literal(pcts)})"
        for (i, value), pcts in grid_points.items()
    )
    typed_grid = f"CAST({grid} AS array<struct<changed int, grid_value double, percents array<int>>>)"

    keys = ["changed", "grid_value", "percents"]
    exploded_df = repartition_for_explode(
        examples, examples.count(), len(grid_points)
    ).selectExpr("features", f"inline({typed_grid})")
    scored_df = model.with_probabilities(
        exploded_df.selectExpr(*keys, _replace_feature_expr(len(names), "grid_value"))
    )
    means_df = aggregate(
        scored_df,
        keys,
        f"{array(f'avg(probabilities[{c}])' for c in CLASSES)} AS means",
    )
    return means_df.selectExpr(
        "*", "explode(percents) AS pct", "posexplode(means)"
    ).selectExpr(
        f"{literal(names)}[changed] AS feature",
        "pct",
        "pos AS risk_class",
        "grid_value",
        "col AS mean_probability",
    )


def local_surrogates(
    model: Classifier,
    examples: DataFrame,
    n_copies: int = 200,
    width: float = 0.5,
    n_terms: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Fit a local linear model of each row's predicted class probability (based on LIME, Ribeiro et al., 2016).

    Copies of each row are perturbed with Gaussian noise of ``width`` standard deviations. ``coefficients`` are per
    standard deviation of each feature, ``top_features`` names the ``n_terms`` largest by magnitude, and
    ``fidelity`` is the fraction of the probability's variance explained by the linear model (R-squared).

    All rows use the same perturbations, constructed to be exactly uncorrelated. Least squares then reduces to
    averages, which Spark aggregates map-side, so the copies are never shuffled.
    """
    names = model.feature_names
    indices = range(len(names))
    stats_df = examples.selectExpr(
        "count(*)", array(f"coalesce(stddev_pop(features[{i}]), 0D)" for i in indices)
    )
    ((n_rows, stddevs),) = stats_df.collect()
    shifts = (
        width
        * draw_uncorrelated_noise(n_copies, len(names), seed)
        * (np.array(stddevs) > 0)
    )

    predictions_df = model.predict(repartition_for_explode(examples, n_rows, n_copies))
    base_df = predictions_df.selectExpr(
        "id", "y_pred", "probabilities[y_pred] AS probability", "features"
    )
    perturbed_expr = array(
        f"features[{i}] + shift[{i}] * {literal(stddevs[i])}" for i in indices
    )
    exploded_df = base_df.selectExpr(
        "*", f"explode(from_json('{shifts.tolist()}', 'array<array<double>>')) AS shift"
    )
    scored_df = model.with_probabilities(
        exploded_df.selectExpr("* EXCEPT (features)", f"{perturbed_expr} AS features")
    )
    fitted_df = aggregate(
        scored_df.selectExpr("*", "probabilities[y_pred] AS p"),
        ["id", "y_pred", "probability"],
        "avg(p) AS intercept",
        f"{array(f'sum(p * shift[{i}]) / {literal(n_copies * width**2)}' for i in indices)} AS coefficients",
        "var_pop(p) AS variance",
    )
    explained_variance = f"{literal(width**2)} * {sum_exprs(f'pow(coefficients[{i}], 2)' for i in indices)}"
    ranked_terms = f"sort_array(zip_with(coefficients, {literal(names)}, (c, name) -> struct(-abs(c), name AS name)))"
    return fitted_df.selectExpr(
        "* EXCEPT (variance)",
        f"slice({ranked_terms}.name, 1, {n_terms}) AS top_features",
        f"least(try_divide({explained_variance}, variance), 1D) AS fidelity",
    )


def draw_uncorrelated_noise(n_copies: int, n_features: int, seed: int) -> np.ndarray:
    """Draw antithetic pairs of Gaussian samples whose columns are uncorrelated, with mean 0 and variance 1."""
    require(
        n_copies % 2 == 0 and n_copies >= 2 * n_features,
        "need an even number of copies, two per feature",
    )
    basis, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((n_copies // 2, n_features))
    )
    return np.concatenate([basis, -basis]) * math.sqrt(n_copies / 2)


def _replace_feature_expr(n_features: int, value_expr: str) -> str:
    return (
        array(
            f"if(changed = {i}, {value_expr}, features[{i}])" for i in range(n_features)
        )
        + " AS features"
    )
