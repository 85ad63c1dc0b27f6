"""Model comparison within a run: rankings, best model per metric, feature importances and learning curves."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskladder.domain import RANKING_WEIGHTS, SELECTION_WEIGHTS
from riskladder.functions.frames import aggregate, unpivot_features
from riskladder.functions.sql import is_finite, column_list, round_half_up, weighted_sum
from riskladder.operators.windows import with_salt, with_group_aggregates

MODEL_KEY = ("run_id", "model_name")
TOP_FEATURES_LIMIT = 20


def rank_models(
    metrics_df: DataFrame, weights: Mapping[str, float] = RANKING_WEIGHTS
) -> DataFrame:
    """Rank each run's models by weighted metric score, breaking ties by name. Undefined metrics count as 0."""
    scored_df = metrics_df.fillna(0.0, list(weights)).selectExpr(
        *MODEL_KEY,
        *(f"{round_half_up(name)} AS {name}" for name in weights),
        f"{round_half_up(weighted_sum(weights))} AS weighted_score",
    )
    rank_expr = "row_number() OVER (PARTITION BY run_id ORDER BY weighted_score DESC, model_name)"
    return scored_df.selectExpr("*", f"{rank_expr} AS rank_no")


def get_best_model_per_metric(
    metrics_df: DataFrame, metric_names: Sequence[str] = tuple(RANKING_WEIGHTS)
) -> DataFrame:
    """Return the best model per run and metric, breaking ties by name. Undefined metrics count as 0."""
    scores_df = unpivot_features(
        metrics_df, metric_names, "value", MODEL_KEY
    ).selectExpr("*", f"{round_half_up('coalesce(value, 0D)')} AS score")
    return aggregate(
        scores_df,
        ["run_id", "feature AS metric"],
        "min(struct(-score, model_name)).model_name AS best_model",
        "max(score) AS best_score",
        "int(count(*)) AS n_models",
    )


def with_best_model_flags(
    results_df: DataFrame, weights: Mapping[str, float] = SELECTION_WEIGHTS
) -> DataFrame:
    """Add ``weighted_score``, ``is_best`` (best model in its run) and ``best_in`` (metrics where it ranks first).

    Ties are broken by training order (``model_pos``), then by name.
    """
    scored_df = with_salt(
        results_df.selectExpr("*", f"{weighted_sum(weights)} AS weighted_score"),
        "model_name",
    )
    best_model_aggs = {
        f"{name}_winner": (
            "min",
            f"struct(-{round_half_up(name)} AS lead, model_pos, model_name)",
        )
        for name in (*weights, "weighted_score")
    }
    best_in_args = ", ".join(
        f"if({name}_winner.model_name = model_name, '{name}', NULL)" for name in weights
    )
    return with_group_aggregates(scored_df, ["run_id"], best_model_aggs).selectExpr(
        *results_df.columns,
        "weighted_score",
        "weighted_score_winner.model_name = model_name AS is_best",
        f"concat_ws(',', {best_in_args}) AS best_in",
    )


def build_run_summaries(
    flagged_df: DataFrame, metric_names: Sequence[str] = tuple(SELECTION_WEIGHTS)
) -> DataFrame:
    """Summarise ``with_best_model_flags`` output per run: metrics by model, best per metric and best overall."""
    by_model_exprs = (
        f"map_from_entries(sort_array(collect_list(struct(model_name, {name})))) AS {name}"
        for name in metric_names
    )
    best_model_exprs = (
        f"max(if(find_in_set('{name}', best_in) > 0, struct(model_name, {name} AS score), NULL)) AS {name}"
        for name in metric_names
    )
    return aggregate(
        flagged_df,
        ["run_id"],
        f"struct({', '.join(by_model_exprs)}) AS metric_by_model",
        f"struct({', '.join(best_model_exprs)}) AS best_per_metric",
        f"max(if(is_best, struct(model_name, weighted_score, {column_list(metric_names)}), NULL)) AS best_overall",
    )


def top_features(
    importances_df: DataFrame, limit: int = TOP_FEATURES_LIMIT
) -> DataFrame:
    """Return each model's top features, breaking ties by name. Spark applies the limit before the shuffle."""
    rank_expr = f"row_number() OVER (PARTITION BY {column_list(MODEL_KEY)} ORDER BY importance DESC, feature)"
    finite_df = importances_df.filter(is_finite("importance"))
    ranked_df = finite_df.selectExpr(
        *MODEL_KEY, f"{rank_expr} AS rank_no", "feature", "importance"
    )
    return ranked_df.filter(f"rank_no <= {limit}")


def combine_feature_importances(
    importances_df: DataFrame, weights_df: DataFrame, limit: int = TOP_FEATURES_LIMIT
) -> DataFrame:
    """Average the top feature importances of each run's models, both unweighted and by ``ensemble_weight``.

    A feature missing from a model's top features counts as 0, as does a weight that isn't positive and finite.
    """
    valid_weights_df = weights_df.filter(
        f"ensemble_weight > 0 AND {is_finite('ensemble_weight')}"
    )
    valid_weights_df = valid_weights_df.selectExpr(*MODEL_KEY, "ensemble_weight")
    top_features_df = top_features(importances_df, limit).join(
        valid_weights_df, list(MODEL_KEY), "left"
    )
    # Each model has exactly one rank-1 feature, so use that row to count the model once in the run's totals.
    feature_totals_df = aggregate(
        top_features_df.fillna(0.0, ["ensemble_weight"]),
        ["run_id", "feature"],
        "sum(importance) AS plain",
        "sum(importance * ensemble_weight) AS weighted",
        "count_if(rank_no = 1) AS members",
        "sum(if(rank_no = 1, ensemble_weight, 0)) AS member_weight",
    )
    mean_expr = "plain / sum(members) OVER (PARTITION BY run_id)"
    weighted_mean_expr = (
        "try_divide(weighted, sum(member_weight) OVER (PARTITION BY run_id))"
    )
    combined_df = feature_totals_df.selectExpr(
        "run_id",
        "feature",
        f"{mean_expr} AS average_importance",
        f"coalesce({weighted_mean_expr}, {mean_expr}) AS weighted_importance",
    )
    rank_expr = f"row_number() OVER (PARTITION BY run_id ORDER BY {round_half_up('average_importance')} DESC, feature)"
    return combined_df.selectExpr("*", f"{rank_expr} AS rank_no")


def find_learning_curve_peaks(saved_models_df: DataFrame) -> DataFrame:
    """Return each model's highest finite training and validation scores, and the first iteration to reach each."""
    splits = ("train", "val")
    peaks_df = saved_models_df.selectExpr(
        "*",
        *(
            f"array_max(filter({split}_scores, s -> {is_finite('s')})) AS best_{split}_score"
            for split in splits
        ),
    )
    select_exprs = []
    for split in splits:
        select_exprs.append(
            f"int(array_position({split}_scores, best_{split}_score)) AS best_{split}_iteration"
        )
        select_exprs.append(f"best_{split}_score")
    return peaks_df.filter(
        "coalesce(best_train_score, best_val_score) IS NOT NULL"
    ).selectExpr(*MODEL_KEY, *select_exprs)
