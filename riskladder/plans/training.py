"""Jobs that train, ensemble, tune and cross-validate models on the numeric training set."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from riskladder.config import DEFAULT_CONFIG, Config, LogisticSettings
from riskladder.domain import MATRIX_FEATURES
from riskladder.functions.frames import create_local_df
from riskladder.functions.sql import argmax, array
from riskladder.models import tuning
from riskladder.models.base import Classifier
from riskladder.models.cross_validation import cross_validate
from riskladder.models.ensemble import EnsembleModel, fit_ensemble
from riskladder.models.fitting import fit
from riskladder.models.logistic import with_cost_weights
from riskladder.models.store import saved_copy
from riskladder.models.training_set import TrainingSet
from riskladder.plans.common import train_classifier, load_training_set
from riskladder.sources.storage import checkpoint_frame, resolve_output_dir
from riskladder.sources.tables import read_matrix_examples

COST_WEIGHTED_SETTINGS = LogisticSettings(
    penalty="l2", l1_share=None, class_mode="multinomial", balanced=False
)

_GROUND_TRUTH_COLUMNS = ("id AS sample_id", "label AS y_true")
_HYPERPARAMETER_SCHEMAS = {
    "logistic": (
        "penalty string, inverse_strength double, l1_share double, class_mode string, balanced boolean, "
        "max_iterations int"
    ),
    "boosted": (
        "max_depth int, learning_rate double, n_rounds int, row_share double, feature_share double, "
        "l1_penalty double, l2_penalty double, min_child_weight int"
    ),
    "forest": (
        "n_trees int, max_depth int, min_split_rows int, min_leaf_rows int, features_per_split string, "
        "bootstrap boolean, class_weight string"
    ),
}


def logistic_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Train and save the one-versus-rest elastic-net logistic model and predict on the test set."""
    model = train_classifier(spark, data_dir, config.logistic)
    return _predict_test_set(
        spark,
        data_dir,
        model,
        resolve_output_dir(spark, output_dir, "logistic_classifier"),
    )


def logistic_coefficients(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return the logistic model's per-class coefficients and intercepts, with feature importances."""
    model = train_classifier(spark, data_dir, config.logistic)
    importance = model.importance()
    rows = [
        (risk_class, term, value, importance.get(term))
        for risk_class, coefficients, intercept in zip(
            model.classes, model.coefficients, model.intercepts
        )
        for term, value in [
            *zip(model.feature_names, coefficients),
            ("intercept", intercept),
        ]
        if len(model.classes) > 1
    ]
    return create_local_df(
        spark,
        rows,
        "risk_class int, term string, coefficient double, importance double",
    )


def cost_weighted_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Train and save a multinomial logistic model weighted by misclassification cost and predict on the test set."""
    weighted_df = with_cost_weights(
        read_matrix_examples(spark, data_dir, "train"), config.cost_matrix
    )
    model = fit(TrainingSet(weighted_df, MATRIX_FEATURES), COST_WEIGHTED_SETTINGS)
    return _predict_test_set(
        spark,
        data_dir,
        model,
        resolve_output_dir(spark, output_dir, "cost_weighted_classifier"),
    )


def boosted_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Train and save gradient-boosted trees with early stopping and predict on the test set."""
    model = train_classifier(spark, data_dir, config.boosted)
    return _predict_test_set(
        spark,
        data_dir,
        model,
        resolve_output_dir(spark, output_dir, "boosted_classifier"),
    )


def boosted_learning_curve(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return the training and validation log loss per boosting round, flagging the best round."""
    model = train_classifier(spark, data_dir, config.boosted)
    rows = [
        (round_no, *losses, round_no == model.n_rounds_kept)
        for round_no, losses in enumerate(model.history, start=1)
    ]
    return create_local_df(
        spark,
        rows,
        "round_no int, train_loss double, validation_loss double, is_best boolean",
    )


def forest_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Train and save the class-balanced random forest and predict on the test set."""
    model = train_classifier(spark, data_dir, config.forest)
    return _predict_test_set(
        spark,
        data_dir,
        model,
        resolve_output_dir(spark, output_dir, "forest_classifier"),
    )


def forest_out_of_bag(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute out-of-bag predictions for the training rows to estimate accuracy without a test set."""
    model = train_classifier(spark, data_dir, config.forest)
    oob_predictions = model.out_of_bag(read_matrix_examples(spark, data_dir, "train"))
    oob_predictions = checkpoint_frame(
        oob_predictions.selectExpr(*_GROUND_TRUTH_COLUMNS, "n_trees", "y_pred")
    )
    return oob_predictions.withColumn(
        "oob_accuracy",
        oob_predictions.selectExpr("avg(double(y_pred = y_true))").scalar(),
    )


def forest_tree_votes(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return the per-tree predictions, majority class and agreement rate for each test row."""
    votes = train_classifier(spark, data_dir, config.forest).with_tree_votes(
        read_matrix_examples(spark, data_dir, "test")
    )
    return votes.selectExpr(
        *_GROUND_TRUTH_COLUMNS, "tree_votes", "majority_class", "agreement"
    )


def voting_ensemble(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Train and save a soft-voting ensemble and predict on the test set, with each member's probabilities and vote."""
    model = _train_ensemble(spark, data_dir, config, "soft_vote")
    folder = resolve_output_dir(spark, output_dir, "voting_ensemble")
    return _predict_test_set(
        spark,
        data_dir,
        model,
        folder,
        *(f"p_{name}" for name in model.members),
        _member_votes_expr(model),
    )


def hard_voting_ensemble(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Train and save a hard-voting ensemble and predict on the test set, with each member's vote.

    Each class's probability is the fraction of votes it received.
    """
    model = _train_ensemble(spark, data_dir, config, "hard_vote")
    folder = resolve_output_dir(spark, output_dir, "hard_voting_ensemble")
    return _predict_test_set(spark, data_dir, model, folder, _member_votes_expr(model))


def stacking_ensemble(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Train and save a stacking ensemble with an out-of-fold meta-learner and predict on the test set."""
    model = _train_ensemble(spark, data_dir, config, "stacking")
    return _predict_test_set(
        spark,
        data_dir,
        model,
        resolve_output_dir(spark, output_dir, "stacking_ensemble"),
    )


def stacking_weights(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return the stacking meta-learner's coefficients and raw and normalised weights for each base model."""
    model = _train_ensemble(spark, data_dir, config, "stacking")
    weights = model.member_weights()
    total_weight = sum(weights.values())
    rows = [
        (
            name,
            coefficients.ravel().tolist(),
            weights[name],
            weights[name] / total_weight if total_weight else None,
        )
        for name, coefficients in model.member_coefficients().items()
    ]
    return create_local_df(
        spark,
        rows,
        "model_name string, coefficients array<double>, raw_weight double, weight double",
    )


def cross_validate_models(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Cross-validate the base models and their ensemble on the combined training and validation sets."""
    examples = read_matrix_examples(spark, data_dir, "train", "validation")
    training_set = TrainingSet.of(
        examples, MATRIX_FEATURES, n_folds=config.cv_folds or config.search.n_folds
    )
    return cross_validate(
        training_set,
        config.base_models,
        config.ensemble if "ensemble" in config.models else None,
    )


def tune_logistic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Tune logistic regression hyperparameters to maximise cross-validated macro F1 and save the best settings."""
    return _tune_hyperparameters(spark, data_dir, output_dir, config, "logistic").drop(
        "best_round"
    )


def tune_boosted(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Tune gradient boosting hyperparameters to minimise cross-validated log loss and save the best settings."""
    return _tune_hyperparameters(spark, data_dir, output_dir, config, "boosted")


def tune_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Tune random forest hyperparameters to maximise cross-validated macro F1 and save the best settings."""
    return _tune_hyperparameters(spark, data_dir, output_dir, config, "forest").drop(
        "best_round"
    )


def _train_ensemble(
    spark: SparkSession, data_dir: str, config: Config, method: str
) -> EnsembleModel:
    return fit_ensemble(
        load_training_set(spark, data_dir),
        config.base_models,
        replace(config.ensemble, method=method),
    )


def _member_votes_expr(model: EnsembleModel) -> str:
    return array(argmax(f"p_{name}") for name in model.members) + " AS member_votes"


def _predict_test_set(
    spark: SparkSession, data_dir: str, model: Classifier, folder: str, *extra: str
) -> DataFrame:
    predictions = saved_copy(spark, model, f"{folder}/model").predict(
        read_matrix_examples(spark, data_dir, "test")
    )
    return predictions.selectExpr(
        *_GROUND_TRUTH_COLUMNS, *extra, "probabilities", "y_pred"
    )


def _tune_hyperparameters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    config: Config,
    name: str,
) -> DataFrame:
    train_df = read_matrix_examples(spark, data_dir, "train")
    training_set = TrainingSet.of(
        train_df,
        MATRIX_FEATURES,
        n_folds=config.search.n_folds,
        seed=config.search.seed,
    )
    search = tuning.tune(training_set, getattr(config, name), config.search)
    search.save(
        spark,
        f"{resolve_output_dir(spark, output_dir, f'tune_{name}')}/best_settings.json",
        name,
    )
    rows = []
    for trial in search.trials:
        param_values = tuning.searched_settings(trial.settings).values()
        rows.append(
            (
                trial.number,
                *param_values,
                trial.best_round,
                trial.fold_scores,
                trial.cv_score,
                trial is search.best,
            )
        )
    result_schema = (
        "best_round int, fold_scores array<double>, cv_score double, is_best boolean"
    )
    return create_local_df(
        spark, rows, f"trial_no int, {_HYPERPARAMETER_SCHEMAS[name]}, {result_schema}"
    )
