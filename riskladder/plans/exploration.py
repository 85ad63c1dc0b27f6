"""Exploratory data analysis jobs for applications and their outcomes."""

from pyspark.sql import DataFrame, SparkSession

from riskladder.domain import (
    CATEGORICAL_FEATURES,
    FEATURES,
    MATRIX_FEATURES,
    NUMERIC_FEATURES,
)
from riskladder.operators import distributions, profiling
from riskladder.sources.storage import resolve_output_dir, stage_frame
from riskladder.sources.tables import (
    read_classes_or_default,
    read_applications_with_outcome,
    read_table,
    with_outcome,
)
from riskladder.workflows.data_profile import (
    CROSSTAB_FEATURES,
    build_feature_summary,
    write_profile,
)


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null values per feature."""
    return profiling.missing_values(
        read_table(spark, data_dir, "applications"), FEATURES
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric feature."""
    return distributions.compute_numeric_summary(
        read_table(spark, data_dir, "applications"), NUMERIC_FEATURES
    )


def matrix_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each feature matrix column in a single pass."""
    return distributions.estimate_quartiles(
        read_table(spark, data_dir, "feature_matrix"), MATRIX_FEATURES
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the values of every categorical feature by frequency."""
    return profiling.rank_categories(
        read_table(spark, data_dir, "applications"), CATEGORICAL_FEATURES
    )


def duplicate_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applications that duplicate an earlier application on all features."""
    return profiling.find_duplicates(
        read_table(spark, data_dir, "applications"), "application_id", FEATURES
    )


def outcome_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per outcome and compute the good-to-bad imbalance ratio."""
    return profiling.compute_outcome_distribution(
        read_table(spark, data_dir, "outcomes")
    )


def outcome_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count good and bad loans for every value of the categorical features."""
    return profiling.outcome_crosstabs(
        read_applications_with_outcome(spark, data_dir), CROSSTAB_FEATURES
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the numeric features and the outcome."""
    applications_df, outcomes_df = (
        read_table(spark, data_dir, name) for name in ("applications", "outcomes")
    )
    return profiling.compute_correlations(
        with_outcome(applications_df, outcomes_df, "left"), NUMERIC_FEATURES, "outcome"
    )


def histograms_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram of each numeric feature, grouped by outcome."""
    return distributions.histograms(
        read_applications_with_outcome(spark, data_dir), NUMERIC_FEATURES, ["outcome"]
    )


def boxplots_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each numeric feature, grouped by outcome."""
    numeric_df = stage_frame(
        read_applications_with_outcome(spark, data_dir).selectExpr(
            *NUMERIC_FEATURES, "outcome"
        )
    )
    return distributions.compute_box_plot_stats(
        numeric_df, NUMERIC_FEATURES, ["outcome"]
    )


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values outside the IQR fences for each numeric feature."""
    return distributions.compute_outlier_summary(
        read_table(spark, data_dir, "applications"), NUMERIC_FEATURES
    )


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlier value with its application ID."""
    return distributions.find_outliers(
        read_table(spark, data_dir, "applications"), "application_id", NUMERIC_FEATURES
    )


def scatter_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all scatter plot points for credit amount against duration and age, grouped by outcome."""
    applications_df = read_applications_with_outcome(spark, data_dir)
    return profiling.count_scatter_points(
        applications_df, ["duration_months", "age_years"], "credit_amount", "outcome"
    )


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all profile tables and return one summary row per feature, built from the written tables."""
    applications_df, outcomes_df = (
        read_table(spark, data_dir, name) for name in ("applications", "outcomes")
    )
    output_path = resolve_output_dir(spark, output_dir, "exploration_report")
    return build_feature_summary(
        write_profile(
            applications_df,
            outcomes_df,
            read_classes_or_default(spark, data_dir),
            output_path,
        )
    )
