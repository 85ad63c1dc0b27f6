"""Jobs that evaluate the logged predictions of each model in each run."""

from pyspark.sql import DataFrame, SparkSession

from riskladder.config import DEFAULT_CONFIG, Config
from riskladder.functions.sql import round_half_up
from riskladder.operators import blending, comparison, curves, metrics, reports, voting
from riskladder.operators.comparison import MODEL_KEY
from riskladder.operators.lookup import with_class_names
from riskladder.sources.storage import resolve_output_dir, write_json_documents
from riskladder.sources.tables import read_table

_VOTE_KEY = ("run_id", "application_id")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full confusion matrix, both as counts and normalised by true class."""
    return metrics.confusion_matrix(_load_label_pair_counts(spark, data_dir), MODEL_KEY)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class support, precision, recall and F1 for each model."""
    class_metrics = metrics.compute_class_metrics(
        _load_label_pair_counts(spark, data_dir), MODEL_KEY
    )
    report = with_class_names(
        class_metrics, _read_risk_classes(spark, data_dir), "risk_class"
    )
    return report.selectExpr(
        *MODEL_KEY,
        "risk_class",
        "class_name",
        *class_metrics.columns[len(MODEL_KEY) + 1 :],
    )


def averaged_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy, its macro, micro and weighted averages, and Cohen's kappa."""
    averaged = metrics.compute_averaged_metrics(
        _load_label_pair_counts(spark, data_dir), MODEL_KEY
    )
    return averaged.selectExpr(
        *MODEL_KEY,
        "n_rows",
        *(f"{round_half_up(name)} AS {name}" for name in metrics.AVERAGED_METRICS),
    )


def business_metrics(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each model's misclassification cost from the configured cost matrix and count errors by direction."""
    return metrics.compute_business_metrics(
        _load_label_pair_counts(spark, data_dir), MODEL_KEY, config.cost_matrix
    )


def cost_by_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's misclassification cost under every custom cost matrix."""
    return metrics.compute_schedule_costs(
        _load_label_pair_counts(spark, data_dir),
        MODEL_KEY,
        read_table(spark, data_dir, "cost_schedules"),
    )


def class_distribution_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted class distribution with the true distribution."""
    return metrics.compute_class_distributions(
        _load_label_pair_counts(spark, data_dir),
        MODEL_KEY,
        _read_risk_classes(spark, data_dir),
    )


def top_misclassifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each model's ten most frequent misclassifications."""
    return metrics.get_top_misclassifications(
        _load_label_pair_counts(spark, data_dir),
        MODEL_KEY,
        _read_risk_classes(spark, data_dir),
    )


def error_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions by the distance between the predicted and true class."""
    return metrics.compute_error_distances(
        _load_label_pair_counts(spark, data_dir), MODEL_KEY
    )


def auc_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact one-vs-rest ROC AUC for every class."""
    return curves.one_vs_rest_areas(
        curves.pairwise_wins(_read_predictions(spark, data_dir), MODEL_KEY), MODEL_KEY
    )


def auc_one_vs_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact one-vs-one ROC AUC for every pair of classes."""
    return curves.one_vs_one_areas(
        curves.pairwise_wins(_read_predictions(spark, data_dir), MODEL_KEY), MODEL_KEY
    )


def auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's per-class ROC AUC across all runs, to within 0.005."""
    return curves.estimated_areas(_read_predictions(spark, data_dir), ["model_name"])


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all ROC curve points for each model and class."""
    return curves.roc_curves(_read_predictions(spark, data_dir), MODEL_KEY)


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all precision-recall curve points for each model and class."""
    return curves.precision_recall_curves(_read_predictions(spark, data_dir), MODEL_KEY)


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed frequencies in ten bins per class."""
    return curves.calibration(_read_predictions(spark, data_dir), MODEL_KEY)


def soft_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the probabilities of a run's models into one prediction per application."""
    return voting.soft_vote(_read_predictions(spark, data_dir), _VOTE_KEY, "model_name")


def hard_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each application's class by plurality vote across a run's models."""
    return voting.hard_vote(_read_predictions(spark, data_dir), _VOTE_KEY, "model_name")


def optimal_blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the blend weights that minimise the log loss of the weighted mean of each run's logged probabilities."""
    return blending.optimize_blend_weights(_read_predictions(spark, data_dir))


def model_ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run McNemar's test for a significant accuracy difference between each pair of models in a run."""
    return blending.run_mcnemar_tests(_read_predictions(spark, data_dir))


def model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models of each run by a weighted score of six metrics."""
    return comparison.rank_models(
        metrics.compute_averaged_metrics(
            _load_label_pair_counts(spark, data_dir), MODEL_KEY
        )
    )


def best_model_per_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's best model for each of six metrics."""
    return comparison.get_best_model_per_metric(
        metrics.compute_averaged_metrics(
            _load_label_pair_counts(spark, data_dir), MODEL_KEY
        )
    )


def evaluation_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Write a nested JSON evaluation report for each model and return its summary metrics."""
    predictions = _read_predictions(spark, data_dir)
    classes = _read_risk_classes(spark, data_dir)
    documents = reports.evaluation_documents(
        predictions, MODEL_KEY, classes, config.cost_matrix
    )
    written = write_json_documents(
        documents,
        f"{resolve_output_dir(spark, output_dir, 'evaluation_report')}/documents",
    )
    return written.selectExpr(
        *MODEL_KEY,
        "dataset.n_rows",
        "dataset.n_classes",
        "classification.averages.accuracy",
        "classification.averages.f1_macro",
        f"{round_half_up('classification.averages.cohen_kappa')} AS cohen_kappa",
        "errors.mean_distance AS mean_error_distance",
        "business.mean_cost",
        "classification.auc_ovr",
    )


def dashboard_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each model's chart data and return a manifest of the output."""
    job_dir = resolve_output_dir(spark, output_dir, "dashboard_export")
    return reports.write_dashboards(
        _read_predictions(spark, data_dir),
        MODEL_KEY,
        _read_risk_classes(spark, data_dir),
        job_dir,
    )


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions")


def _load_label_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.count_label_pairs(_read_predictions(spark, data_dir), MODEL_KEY)


def _read_risk_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "risk_classes")
