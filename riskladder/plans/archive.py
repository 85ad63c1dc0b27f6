"""Jobs that analyse the archive of saved models."""

from pyspark.sql import DataFrame, SparkSession

from riskladder.domain import SELECTION_WEIGHTS
from riskladder.operators import comparison
from riskladder.operators.comparison import MODEL_KEY
from riskladder.session import run_concurrently
from riskladder.sources.result_documents import read_metrics
from riskladder.sources.storage import (
    checkpoint_frame,
    resolve_output_dir,
    write_json_documents,
    write_table,
)
from riskladder.sources.tables import read_table


def comparison_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each archived run's models on their saved metrics and write a JSON summary per run."""
    job_dir = resolve_output_dir(spark, output_dir, "comparison_summary")
    documents = read_table(spark, data_dir, "saved_models").selectExpr(
        *MODEL_KEY, "model_pos", "results_json"
    )
    parsed = checkpoint_frame(
        read_metrics(documents, SELECTION_WEIGHTS).selectExpr(
            "* EXCEPT (results_json)",
            "if(is_readable, NULL, results_json) AS results_json",
        )
    )
    malformed = parsed.filter("NOT is_readable").selectExpr(*documents.columns)
    scored = checkpoint_frame(
        comparison.with_best_model_flags(parsed.filter("is_readable"))
    )
    run_concurrently(
        spark,
        [
            lambda: write_table(malformed, f"{job_dir}/unreadable"),
            lambda: write_json_documents(
                comparison.build_run_summaries(scored), f"{job_dir}/summaries"
            ),
        ],
    )
    return scored.selectExpr(
        *MODEL_KEY, *SELECTION_WEIGHTS, "weighted_score", "is_best", "best_in"
    )


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 most important features of every archived model."""
    return comparison.top_features(read_table(spark, data_dir, "model_importances"))


def combined_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the top features of each archived run's models into one ranking."""
    importances, saved_models = (
        read_table(spark, data_dir, name)
        for name in ("model_importances", "saved_models")
    )
    return comparison.combine_feature_importances(importances, saved_models)


def learning_curve_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the iterations with the best training and validation scores for each archived model."""
    return comparison.find_learning_curve_peaks(
        read_table(spark, data_dir, "saved_models")
    )
