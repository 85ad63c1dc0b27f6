"""Profile applications and their outcomes, and write the results as a directory of tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from riskladder.domain import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from riskladder.functions.frames import create_local_df
from riskladder.operators import banding, distributions, profiling
from riskladder.session import run_concurrently
from riskladder.sources.storage import stage_frame, write_table
from riskladder.sources.tables import with_outcome

CROSSTAB_FEATURES = (*CATEGORICAL_FEATURES, "existing_credits")
PREVIEW_ROWS = 5


def write_profile(
    applications: DataFrame, outcomes: DataFrame, classes: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Compute the profile tables concurrently, write each to its own directory and return the written tables."""
    spark = applications.sparkSession
    banded_df, numeric_df = run_concurrently(
        spark,
        [
            lambda: banding.compute_rule_bands(applications, outcomes),
            lambda: stage_frame(
                with_outcome(applications, outcomes, "left").selectExpr(
                    *NUMERIC_FEATURES, "outcome"
                )
            ),
        ],
    )
    labelled_df = with_outcome(applications, outcomes)
    labelled_numeric_df = numeric_df.filter("outcome IS NOT NULL")
    table_builders = {
        "duplicate_applications": lambda: profiling.find_duplicates(
            applications, "application_id", FEATURES
        ),
        "boxplots_by_outcome": lambda: distributions.compute_box_plot_stats(
            labelled_numeric_df, NUMERIC_FEATURES, ["outcome"]
        ),
        "histograms_by_outcome": lambda: distributions.histograms(
            labelled_numeric_df, NUMERIC_FEATURES, ["outcome"]
        ),
        "outlier_summary": lambda: distributions.compute_outlier_summary(
            numeric_df, NUMERIC_FEATURES
        ),
        "numeric_summary": lambda: distributions.compute_numeric_summary(
            numeric_df, NUMERIC_FEATURES
        ),
        "correlation_matrix": lambda: profiling.compute_correlations(
            numeric_df, NUMERIC_FEATURES, "outcome"
        ),
        "category_counts": lambda: profiling.rank_categories(
            applications, CATEGORICAL_FEATURES
        ),
        "commonest_values": lambda: profiling.compute_modes(applications, FEATURES),
        "outcome_crosstabs": lambda: profiling.outcome_crosstabs(
            labelled_df, CROSSTAB_FEATURES
        ),
        "band_distribution": lambda: banding.band_distribution(banded_df, classes),
        "band_outcome_crosstab": lambda: banding.crosstab_bands_by_outcome(banded_df),
        "outcome_distribution": lambda: profiling.compute_outcome_distribution(
            outcomes
        ),
        "missing_values": lambda: profiling.missing_values(applications, FEATURES),
        "first_applications": lambda: applications.orderBy("application_id").limit(
            PREVIEW_ROWS
        ),
        "shape": lambda: applications.selectExpr(
            "count(*) AS n_rows", f"{len(FEATURES)} AS n_features"
        ),
        "column_types": lambda: create_local_df(
            spark, applications.dtypes, "column string, type string"
        ),
    }

    def build_and_write(name: str) -> DataFrame:
        return write_table(table_builders[name](), f"{output_dir}/{name}")

    return dict(
        zip(
            table_builders,
            run_concurrently(
                spark, (partial(build_and_write, name) for name in table_builders)
            ),
        )
    )


def build_feature_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build per-feature summary statistics from the tables returned by ``write_profile``."""
    correlations = tables["correlation_matrix"].filter("feature_b = 'outcome'")
    return (
        tables["missing_values"]
        .join(tables["commonest_values"], "feature", "left")
        .join(tables["outlier_summary"], "feature", "left")
        .join(
            correlations.selectExpr("feature_a AS feature", "correlation"),
            "feature",
            "left",
        )
        .withColumn(
            "n_duplicate_rows",
            tables["duplicate_applications"].selectExpr("count(*)").scalar(),
        )
        .selectExpr(
            "feature",
            "kind",
            "n_missing",
            "coalesce(n_distinct, 0) AS n_distinct",
            "top_value",
            "top_count",
            "n_outliers",
            "correlation AS outcome_correlation",
            "n_duplicate_rows",
        )
    )
