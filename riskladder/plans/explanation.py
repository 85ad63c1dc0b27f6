"""Model explainability jobs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from riskladder.config import DEFAULT_CONFIG, Config
from riskladder.functions.frames import create_local_df
from riskladder.models import explain, shapley
from riskladder.models.ensemble import fit_ensemble
from riskladder.models.fitting import fit_per_fold
from riskladder.plans.common import train_classifier, load_training_set
from riskladder.sources.storage import resolve_output_dir, write_table
from riskladder.sources.tables import read_matrix_examples


def tree_importance(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Rank features by normalised gain importance in the random forest and boosted tree models."""
    model_configs = {"forest": config.forest, "boosted": config.boosted}
    models = fit_per_fold(load_training_set(spark, data_dir), model_configs, [None])[
        None
    ]
    importance_stds = {"forest": models["forest"].importance_spread(), "boosted": {}}
    rows = [
        (name, feature, importance, importance_stds[name].get(feature), rank)
        for name, model in models.items()
        for rank, (feature, importance) in enumerate(
            model.top_features(len(model.feature_names)), start=1
        )
    ]
    schema = "model_name string, feature string, importance double, importance_std double, rank_no int"
    return create_local_df(spark, rows, schema)


def ensemble_importance(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Rank features by mean normalised importance across the base models, including per-model importances.

    The weighted importance uses each base model's weight in the stacking meta-learner.
    """
    model = fit_ensemble(
        load_training_set(spark, data_dir),
        config.base_models,
        replace(config.ensemble, method="stacking"),
    )
    columns = {
        f"{name}_importance": base_model.importance()
        for name, base_model in model.members.items()
    }
    columns |= {
        "average_importance": model.importance(),
        "weighted_importance": model.importance(weighted=True),
    }
    rows = [
        (feature, *(importances[feature] for importances in columns.values()), rank)
        for rank, (feature, _) in enumerate(
            model.top_features(len(model.feature_names)), start=1
        )
    ]
    return create_local_df(
        spark,
        rows,
        f"feature string, {', '.join(f'{name} double' for name in columns)}, rank_no int",
    )


def tree_attributions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute and write the boosted model's test set SHAP values and the mean absolute SHAP value per feature."""
    output_path = resolve_output_dir(spark, output_dir, "tree_attributions")
    model = train_classifier(spark, data_dir, config.boosted)
    test_df = read_matrix_examples(spark, data_dir, "test")
    shap_df = shapley.compute_shap_values(
        model,
        explain.repartition_for_explode(
            test_df, test_df.count(), copies=model.n_rounds_kept
        ),
    )
    attributions_df = write_table(
        shap_df.withColumnRenamed("id", "sample_id"), f"{output_path}/attributions"
    )
    write_table(
        shapley.compute_mean_absolute_shap(attributions_df, model),
        f"{output_path}/mean_absolute_contributions",
    )
    return attributions_df


def permutation_importance(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Measure the drop in the random forest's macro F1 when each feature is permuted in the test set."""
    model = train_classifier(spark, data_dir, config.forest)
    return explain.permutation_importance(
        model, read_matrix_examples(spark, data_dir, "test")
    )


def partial_dependence(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute per-feature partial dependence of the random forest's class probabilities over the test set."""
    model = train_classifier(spark, data_dir, config.forest)
    return explain.partial_dependence(
        model, read_matrix_examples(spark, data_dir, "test")
    )


def local_surrogates(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Explain each random forest test prediction with a linear surrogate fitted on perturbed copies of the row."""
    model = train_classifier(spark, data_dir, config.forest)
    explanations_df = explain.local_surrogates(
        model, read_matrix_examples(spark, data_dir, "test")
    )
    return explanations_df.withColumnRenamed("id", "sample_id")
