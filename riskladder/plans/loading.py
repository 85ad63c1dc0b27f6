"""Data ingestion and validation jobs."""

from pyspark.sql import DataFrame, SparkSession

from riskladder.domain import CATEGORICAL_FEATURES, FEATURES
from riskladder.functions.frames import union_all
from riskladder.operators import validation
from riskladder.operators.lookup import CategoryLookup
from riskladder.operators.profiling import OUTCOME_NAME_EXPR
from riskladder.sources import raw_export
from riskladder.sources.storage import resolve_output_dir
from riskladder.sources.tables import read_table, get_stored_columns, with_outcome


def ingest_raw_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Parse raw CSV exports into typed feature and outcome files and quarantine invalid lines."""
    output_path = resolve_output_dir(spark, output_dir, "ingest_raw_export")
    return raw_export.ingest(
        read_table(spark, data_dir, "export_lines"), output_path, refresh
    )


def load_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks to verify that applications and outcomes are consistent and ready for training."""
    n_features = len(
        set(get_stored_columns(spark, data_dir, "applications")) - {"application_id"}
    )
    applications_df, outcomes_df = (
        read_table(spark, data_dir, name) for name in ("applications", "outcomes")
    )
    return validation.run_quality_checks(applications_df, outcomes_df, n_features)


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category codes in the stored applications and the feed that are missing from the lookup table."""
    code_labels_df = read_table(spark, data_dir, "code_labels")

    def find_in_table(table_name: str, key_col: str) -> DataFrame:
        unknown_df = validation.find_unknown_codes(
            read_table(spark, data_dir, table_name),
            key_col,
            CATEGORICAL_FEATURES,
            code_labels_df,
        )
        return unknown_df.selectExpr(f"'{table_name}' AS source_table", "*")

    return union_all(
        [
            find_in_table("applications", "application_id"),
            find_in_table("application_feed", "event_id"),
        ]
    )


def decode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each application's category codes and outcome to human-readable labels."""
    code_labels_df = read_table(spark, data_dir, "code_labels")
    lookup = CategoryLookup(
        code_labels_df.selectExpr(
            "feature", "code AS category", "code_label AS value", "0 AS n_rows"
        )
    )
    applications_df, outcomes_df = (
        read_table(spark, data_dir, name) for name in ("applications", "outcomes")
    )
    decoded_df = lookup.apply(
        with_outcome(applications_df, outcomes_df, "left"),
        "application_id",
        CATEGORICAL_FEATURES,
    )
    return decoded_df.selectExpr("application_id", *FEATURES, OUTCOME_NAME_EXPR)
