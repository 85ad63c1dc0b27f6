"""Distributions of numeric features: summary statistics, histograms, box plots and outliers."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskladder.functions.frames import aggregate, create_local_df, unpivot_features
from riskladder.functions.sql import is_finite, literal, quoted
from riskladder.operators.profiling import count_values
from riskladder.operators.quantiles import (
    QUARTILES,
    Distribution,
    approx_percentiles_expr,
)
from riskladder.sources.storage import checkpoint_frame, broadcast_or_checkpoint

# A value is an outlier if it lies more than this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5

_QUARTILE_SCHEMA = "q25 double, q50 double, q75 double"
_IS_OUTLIER = "(value < lower_fence OR value > upper_fence)"


def compute_numeric_summary(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each feature."""
    distribution = Distribution(df, features)
    rows = {name: (name, 0, *[None] * 7) for name in features}
    for (name,), quartiles in distribution.percentiles(QUARTILES).items():
        n_values, _, mean, squared_deviations, minimum, maximum = (
            distribution.summaries[name,]
        )
        stddev = (
            math.sqrt(squared_deviations / (n_values - 1)) if n_values > 1 else None
        )
        rows[name] = (name, n_values, mean, stddev, minimum, *quartiles, maximum)
    value_type = dict(unpivot_features(df, features, "value").dtypes)["value"]
    schema = (
        f"feature string, n_values bigint, mean_value double, std_value double, min_value {value_type}, "
        f"{_QUARTILE_SCHEMA}, max_value {value_type}"
    )
    return create_local_df(df.sparkSession, rows.values(), schema)


def estimate_quartiles(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Estimate the quartiles of each feature's finite values in one pass, without shuffling the input rows."""
    values_df = unpivot_features(df, features, "value").filter(is_finite("value"))
    estimates_df = aggregate(
        values_df,
        ["feature"],
        "count(*) AS n_values",
        f"{approx_percentiles_expr('value', QUARTILES)} AS estimates",
    )
    return (
        create_local_df(df.sparkSession, zip(features), "feature string")
        .join(estimates_df, "feature", "left")
        .selectExpr("*", f"posexplode({literal(QUARTILES)}) AS (place, pct)")
        .selectExpr(
            "feature",
            "pct",
            "coalesce(n_values, 0) AS n_values",
            "double(estimates[place]) AS estimate",
        )
    )


def histograms(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str], n_bins: int = 20
) -> DataFrame:
    """Compute equal-width histograms of integer features between each group's min and max, including empty bins.

    Binning uses exact arithmetic: a value on an edge goes to the upper bin, and the maximum to the last bin.
    """
    keys = ["feature", *group_cols]
    counts_df = checkpoint_frame(
        count_values(df, features, group_cols).filter("value IS NOT NULL")
    )
    bounds_df = aggregate(counts_df, keys, "min(value) AS lo", "max(value) AS hi")
    offset_expr, span_expr = (
        f"(CAST({upper_col} AS decimal(20)) - lo)" for upper_col in ("value", "hi")
    )
    bin_expr = f"if(lo = hi, {n_bins // 2}, least(({n_bins} * {offset_expr}) div {span_expr}, {n_bins - 1}))"
    joined_df = counts_df.join(broadcast_or_checkpoint(bounds_df), keys)
    bin_counts_df = aggregate(
        joined_df, [*keys, "lo", "hi", f"int({bin_expr}) AS bin_no"], "sum(n) AS n"
    )
    histograms_df = aggregate(
        bin_counts_df,
        [
            *keys,
            "lo - if(lo = hi, 0.5D, 0D) AS start",
            f"if(lo = hi, 1D, double({span_expr})) AS span",
        ],
        "map_from_entries(collect_list(struct(bin_no, n))) AS sizes",
    )
    return histograms_df.selectExpr(
        "*", f"explode(sequence(0, {n_bins - 1})) AS bin_no"
    ).selectExpr(
        *keys,
        "bin_no",
        f"start + bin_no * span / {n_bins} AS bin_low",
        f"start + (bin_no + 1) * span / {n_bins} AS bin_high",
        "coalesce(try_element_at(sizes, bin_no), 0) AS n_rows",
    )


def compute_box_plot_stats(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per feature and group, for a small number of groups.

    The input is scanned several times, so checkpoint it first if it is expensive to compute.
    """
    return aggregate(
        _unpivot_with_fences(df, features, group_cols).filter("value IS NOT NULL"),
        ["feature", *group_cols],
        "count(*) AS n_values",
        *(f"any_value(q{percent}) AS q{percent}" for percent in QUARTILES),
        f"min(if({_IS_OUTLIER}, NULL, value)) AS whisker_low",
        f"max(if({_IS_OUTLIER}, NULL, value)) AS whisker_high",
        f"count_if({_IS_OUTLIER}) AS n_outliers",
    )


def compute_outlier_summary(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's IQR fences, outlier count and outliers as a percentage of all rows."""
    fences = _get_fence_literals(df, features)
    outlier_count_exprs = {
        name: f"count_if({quoted(name)} < {lower} OR {quoted(name)} > {upper})"
        for name, (lower, upper) in fences.items()
    }
    stack_args = ", ".join(
        f"{literal(name)}, {', '.join(fences[name])}, {outlier_count_exprs[name]}, count(*)"
        for name in features
    )
    counts_df = df.selectExpr(
        f"stack({len(features)}, {stack_args}) AS (feature, lower_fence, upper_fence, n_outliers, n)"
    )
    return counts_df.selectExpr(
        "* EXCEPT (n)", "try_divide(100D * n_outliers, n) AS pct_outliers"
    )


def find_outliers(df: DataFrame, key_col: str, features: Sequence[str]) -> DataFrame:
    """Return one row per value outside its feature's IQR fences, with the side and the fence that it crosses."""
    fences = _get_fence_literals(df, features)
    stack_args = ", ".join(
        f"{literal(name)}, {quoted(name)}, {', '.join(fences[name])}"
        for name in features
    )
    values_df = df.selectExpr(
        key_col,
        f"stack({len(features)}, {stack_args}) AS (feature, value, lower_fence, upper_fence)",
    )
    return values_df.filter(_IS_OUTLIER).selectExpr(
        key_col,
        "feature",
        "value AS feature_value",
        "if(value < lower_fence, 'low', 'high') AS side",
        "if(value < lower_fence, lower_fence, upper_fence) AS fence",
    )


def _get_fence_literals(df: DataFrame, features: Sequence[str]) -> dict[str, list[str]]:
    """Return each feature's lower and upper fences as SQL literals, or nulls if it has no values."""
    quartiles_by_group = Distribution(df, features).percentiles((25, 75))
    fences = {
        name: list(map(literal, _compute_iqr_fences(*quartiles)))
        for (name,), quartiles in quartiles_by_group.items()
    }
    return {name: fences.get(name, ["double(NULL)"] * 2) for name in features}


def _unpivot_with_fences(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and feature, adding the quartiles and IQR fences of its group."""
    join_keys = ["feature", *group_cols]
    values_df = unpivot_features(df, features, "value", group_cols)
    fence_rows = [
        (*group, q25, q50, q75, *_compute_iqr_fences(q25, q75))
        for group, (q25, q50, q75) in Distribution(df, features, group_cols)
        .percentiles(QUARTILES)
        .items()
    ]
    schema = f"{values_df.select(join_keys).schema.toDDL()}, {_QUARTILE_SCHEMA}, lower_fence double, upper_fence double"
    return values_df.join(
        F.broadcast(create_local_df(df.sparkSession, fence_rows, schema)), join_keys
    )


def _compute_iqr_fences(q25: float, q75: float) -> tuple[float, float]:
    return q25 - IQR_MULTIPLIER * (q75 - q25), q75 + IQR_MULTIPLIER * (q75 - q25)
