"""Classification, cost and ordinal-error metrics for any number of models at once.

Predictions are scanned once to count their (true, predicted) label pairs. All metrics are derived
from those counts. ``model_cols`` names the columns that identify a model.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskladder.domain import COST_MATRIX
from riskladder.functions.frames import aggregate, union_all
from riskladder.functions.sql import is_valid_class, column_list, literal, ratio_or_zero
from riskladder.operators.lookup import with_class_names

HAS_VALID_LABELS = f"{is_valid_class('y_true')} AND {is_valid_class('y_pred')}"
PER_CLASS_METRICS = ("precision", "recall", "f1")
AVERAGED_METRICS = (
    "accuracy",
    *(
        f"{metric}_{average}"
        for average in ("macro", "micro", "weighted")
        for metric in PER_CLASS_METRICS
    ),
    "cohen_kappa",
)


def count_label_pairs(
    predictions_df: DataFrame, model_cols: Sequence[str]
) -> DataFrame:
    """Count the rows for each observed non-null (``y_true``, ``y_pred``) pair and repartition by model."""
    labelled_df = predictions_df.filter("y_true IS NOT NULL AND y_pred IS NOT NULL")
    return aggregate(
        labelled_df, [*model_cols, "y_true", "y_pred"], "count(*) AS n_rows"
    ).repartition(*model_cols)


def confusion_matrix(counts_df: DataFrame, model_cols: Sequence[str]) -> DataFrame:
    """Build a dense confusion matrix over all true or predicted classes, with each cell's share of its true class."""
    classes_df = aggregate(
        counts_df,
        model_cols,
        "array_union(collect_set(y_true), collect_set(y_pred)) AS classes",
    )
    zeros_df = classes_df.selectExpr(
        *model_cols,
        "explode(classes) AS y_true",
        "explode(classes) AS y_pred",
        "0L AS n_rows",
    )
    cells_df = aggregate(
        union_all([zeros_df, counts_df]),
        [*model_cols, "y_true", "y_pred"],
        "sum(n_rows) AS n_rows",
    )
    return cells_df.selectExpr(
        "*",
        f"try_divide(n_rows, {_window_sum_expr([*model_cols, 'y_true'], 'n_rows')}) AS row_share",
    )


def compute_class_metrics(counts_df: DataFrame, model_cols: Sequence[str]) -> DataFrame:
    """Compute support, precision, recall and F1 for each true or predicted class. A zero denominator gives 0."""
    class_counts_df = counts_df.selectExpr(
        *model_cols,
        """stack(2, y_true, n_rows, 0L, if(y_true = y_pred, n_rows, 0), y_pred, 0L, n_rows, 0L)
           AS (risk_class, support, n_predicted, hits)""",
    )
    agg_exprs = (
        f"sum({name}) AS {name}" for name in ("support", "n_predicted", "hits")
    )
    return aggregate(
        class_counts_df, [*model_cols, "risk_class"], *agg_exprs
    ).selectExpr(
        "*",
        f"{ratio_or_zero('hits', 'n_predicted')} AS precision_score",
        f"{ratio_or_zero('hits', 'support')} AS recall_score",
        "2 * hits / (support + n_predicted) AS f1_score",
    )


def compute_averaged_metrics(
    counts_df: DataFrame, model_cols: Sequence[str]
) -> DataFrame:
    """Compute accuracy, the macro, micro and weighted averages, and Cohen's kappa (null if undefined)."""
    accuracy_expr = "sum(hits) / sum(support)"
    chance_expr = "sum(double(support) * n_predicted)"
    return aggregate(
        compute_class_metrics(counts_df, model_cols),
        model_cols,
        "sum(support) AS n_rows",
        f"{accuracy_expr} AS accuracy",
        *(f"avg({metric}_score) AS {metric}_macro" for metric in PER_CLASS_METRICS),
        *(f"{accuracy_expr} AS {metric}_micro" for metric in PER_CLASS_METRICS),
        *(
            f"sum({metric}_score * support) / sum(support) AS {metric}_weighted"
            for metric in PER_CLASS_METRICS
        ),
        f"try_divide(double(sum(support)) * sum(hits) - {chance_expr}, pow(sum(support), 2) - {chance_expr}) AS cohen_kappa",
    )


def compute_business_metrics(
    counts_df: DataFrame,
    model_cols: Sequence[str],
    cost_matrix: Sequence[Sequence[int]] = COST_MATRIX,
) -> DataFrame:
    """Compute the cost of valid predictions and how many overstate (conservative) or understate (aggressive) risk."""
    cost_expr = f"sum(n_rows * {literal(cost_matrix)}[y_true][y_pred])"
    conservative_expr, aggressive_expr = (
        f"sum(if(y_pred {op} y_true, n_rows, 0))" for op in "><"
    )
    return aggregate(
        counts_df.filter(HAS_VALID_LABELS),
        model_cols,
        "sum(n_rows) AS n_rows",
        f"{cost_expr} AS total_cost",
        f"{cost_expr} / sum(n_rows) AS mean_cost",
        f"{conservative_expr} AS n_conservative",
        f"{aggressive_expr} AS n_aggressive",
        f"{conservative_expr} / sum(n_rows) AS conservative_rate",
        f"{aggressive_expr} / sum(n_rows) AS aggressive_rate",
    )


def compute_schedule_costs(
    counts_df: DataFrame, model_cols: Sequence[str], schedules_df: DataFrame
) -> DataFrame:
    """Compute each model's cost under each custom cost matrix. Label pairs missing from a schedule cost 0.

    Each model and schedule gets a sentinel row with an empty pair as its join key; the model's holds its total
    count. These rows always match, so a model still appears under a schedule that covers none of its predictions.
    """
    pair_expr = "explode(array(array(y_true, y_pred), array())) AS pair"
    pair_counts_df = aggregate(
        counts_df.selectExpr(*model_cols, "n_rows", pair_expr),
        [*model_cols, "pair"],
        "sum(n_rows) AS n",
    )
    unit_costs_df = aggregate(
        schedules_df.selectExpr("*", pair_expr),
        ["schedule_name", "pair"],
        "max(unit_cost) AS unit_cost",
    )
    return aggregate(
        pair_counts_df.join(unit_costs_df, "pair").selectExpr(
            "*", "size(pair) = 0 AS is_total"
        ),
        [*model_cols, "schedule_name"],
        "sum(if(is_total, n, 0)) AS n_rows",
        "sum(if(is_total, n, -n)) AS n_unpriced",
        "sum(if(is_total, 0, n * unit_cost)) AS total_cost",
    ).selectExpr("*", "total_cost / n_rows AS mean_cost")


def compute_class_distributions(
    counts_df: DataFrame, model_cols: Sequence[str], classes_df: DataFrame
) -> DataFrame:
    """Compute the true and predicted class distributions as counts and percentages."""
    total_expr = _window_sum_expr(model_cols, "support")
    percentages_df = compute_class_metrics(counts_df, model_cols).selectExpr(
        "*",
        f"100D * support / {total_expr} AS pct_true",
        f"100D * n_predicted / {total_expr} AS pct_predicted",
    )
    return with_class_names(percentages_df, classes_df, "risk_class").selectExpr(
        *model_cols,
        "risk_class",
        "class_name",
        "support AS n_true",
        "n_predicted",
        "pct_true",
        "pct_predicted",
    )


def get_top_misclassifications(
    counts_df: DataFrame,
    model_cols: Sequence[str],
    classes_df: DataFrame,
    limit: int = 10,
) -> DataFrame:
    """Return each model's most frequent misclassifications, with their percentage of the true class."""
    percentages_df = counts_df.selectExpr(
        "*",
        f"100D * n_rows / {_window_sum_expr([*model_cols, 'y_true'], 'n_rows')} AS pct_of_true",
    )
    rank_expr = f"row_number() OVER (PARTITION BY {column_list(model_cols)} ORDER BY n_rows DESC, y_true, y_pred)"
    top_errors_df = (
        percentages_df.filter("y_true != y_pred")
        .selectExpr("*", f"{rank_expr} AS rank_no")
        .filter(f"rank_no <= {limit}")
    )
    named_df = with_class_names(top_errors_df, classes_df, "y_true", "true_name")
    named_df = with_class_names(named_df, classes_df, "y_pred", "predicted_name")
    return named_df.selectExpr(
        *model_cols,
        "rank_no",
        "y_true",
        "y_pred",
        "true_name",
        "predicted_name",
        "n_rows",
        "pct_of_true",
    )


def compute_error_distances(
    counts_df: DataFrame, model_cols: Sequence[str]
) -> DataFrame:
    """Count predictions by absolute distance from the true class, with each model's mean and maximum distance."""
    distances_df = aggregate(
        counts_df,
        [*model_cols, "abs(bigint(y_true) - y_pred) AS error_distance"],
        "sum(n_rows) AS n_rows",
    )
    return distances_df.selectExpr(
        "*",
        f"{_window_sum_expr(model_cols, 'double(error_distance) * n_rows')} / {_window_sum_expr(model_cols, 'n_rows')} AS mean_distance",
        f"max(error_distance) OVER (PARTITION BY {column_list(model_cols)}) AS max_distance",
    )


def _window_sum_expr(partition_cols: Sequence[str], value_expr: str) -> str:
    return f"sum({value_expr}) OVER (PARTITION BY {column_list(partition_cols)})"
