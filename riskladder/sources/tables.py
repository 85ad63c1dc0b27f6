"""Input table schemas, table readers and base datasets shared by several jobs.

A data directory stores each table as ``<name>.parquet`` or, if it has no array columns, as ``<name>.csv`` with a
header. Either can be a single file or a directory of files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskladder.domain import (
    BAD,
    CLASS_NAMES,
    FEATURES,
    GOOD,
    MATRIX_FEATURES,
    NUMERIC_FEATURES,
)
from riskladder.functions.frames import shuffle_join, create_local_df
from riskladder.functions.sql import array, is_valid_class, is_finite, literal, quoted
from riskladder.sources.csv_files import read_csv
from riskladder.sources.storage import exists

FEATURE_TYPES = {
    name: "bigint" if name in NUMERIC_FEATURES else "string" for name in FEATURES
}
_FEATURE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in FEATURE_TYPES.items())
_MATRIX_SCHEMA = ", ".join(f"{name} double" for name in MATRIX_FEATURES)

SCHEMAS = {
    "applications": f"application_id bigint, {_FEATURE_SCHEMA}",
    "outcomes": "application_id bigint, outcome int",
    "risk_labels": "application_id bigint, risk_class int",
    "export_lines": "line_id bigint, file_name string, line_text string",
    "application_feed": (
        "event_id bigint, application_id bigint, submitted_at timestamp_ntz, received_at timestamp_ntz, "
        f"{_FEATURE_SCHEMA}"
    ),
    "feature_matrix": f"sample_id bigint, source_set string, {_MATRIX_SCHEMA}, risk_class int",
    "predictions": (
        "run_id bigint, model_name string, application_id bigint, scored_at timestamp_ntz, "
        "y_true int, y_pred int, probabilities array<double>"
    ),
    "saved_models": (
        "run_id bigint, model_name string, model_pos int, ensemble_weight double, "
        "train_scores array<double>, val_scores array<double>, results_json string"
    ),
    "model_importances": "run_id bigint, model_name string, feature string, importance double",
    "code_labels": "feature string, code string, code_label string",
    "risk_classes": "risk_class int, class_name string, recommendation string",
    "cost_schedules": "schedule_name string, y_true int, y_pred int, unit_cost int",
}


def get_table_path(data_dir: str, table_name: str, extension: str = "parquet") -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.{extension}"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using its declared schema."""
    if _is_csv(spark, data_dir, table_name):
        return read_csv(
            spark, get_table_path(data_dir, table_name, "csv"), SCHEMAS[table_name]
        )
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Read a table's Parquet files as a stream using its declared schema."""
    # The file source treats a plain path as a directory, whereas a glob pattern also matches a single file.
    path_glob = get_table_path(data_dir, f"{{{table_name}}}")
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    ).parquet(path_glob)


def get_stored_columns(
    spark: SparkSession, data_dir: str, table_name: str
) -> list[str]:
    """Return the column names stored in a table's files, regardless of the declared schema."""
    if _is_csv(spark, data_dir, table_name):
        return spark.read.csv(
            get_table_path(data_dir, table_name, "csv"), header=True
        ).columns
    return spark.read.parquet(get_table_path(data_dir, table_name)).columns


def build_default_classes(spark: SparkSession) -> DataFrame:
    """Build a ``risk_classes`` DataFrame with the built-in class names and null recommendations."""
    return create_local_df(
        spark,
        ((*entry, None) for entry in enumerate(CLASS_NAMES)),
        SCHEMAS["risk_classes"],
    )


def read_classes_or_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``risk_classes`` table, falling back to the default classes if it does not exist."""
    has_table = any(
        exists(spark, get_table_path(data_dir, "risk_classes", ext))
        for ext in ("parquet", "csv")
    )
    return (
        read_table(spark, data_dir, "risk_classes")
        if has_table
        else build_default_classes(spark)
    )


def with_outcome(
    applications: DataFrame, outcomes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join valid (good or bad) outcomes to applications on ``application_id``, never by row position."""
    return shuffle_join(
        applications,
        outcomes.filter(f"outcome IN ({GOOD}, {BAD})"),
        "application_id",
        how,
    )


def read_applications_with_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the applications with a good or bad loan outcome, including the ``outcome`` column."""
    return with_outcome(
        read_table(spark, data_dir, "applications"),
        read_table(spark, data_dir, "outcomes"),
    )


def read_labelled_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the applications with a valid analyst-assigned ``risk_class``."""
    labels = read_table(spark, data_dir, "risk_labels").filter(
        is_valid_class("risk_class")
    )
    return shuffle_join(
        read_table(spark, data_dir, "applications"), labels, "application_id"
    )


def read_complete_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feature matrix rows whose features are all finite."""
    return read_table(spark, data_dir, "feature_matrix").filter(
        " AND ".join(map(is_finite, MATRIX_FEATURES))
    )


def read_labelled_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the complete feature matrix rows that have a valid ``risk_class``."""
    return read_complete_samples(spark, data_dir).filter(is_valid_class("risk_class"))


def as_examples(
    df: DataFrame,
    id_col: str,
    label_col: str,
    features: Sequence[str],
    *extra_cols: str,
) -> DataFrame:
    """Project to the schema used for resampling and modelling: ``id``, ``label`` and a ``features`` array."""
    array_expr = array(f"double({quoted(name)})" for name in features)
    return df.selectExpr(
        f"bigint({id_col}) AS id",
        f"int({label_col}) AS label",
        f"{array_expr} AS features",
        *extra_cols,
    )


def read_matrix_examples(
    spark: SparkSession, data_dir: str, *source_sets: str
) -> DataFrame:
    """Read the labelled feature matrix rows as examples, optionally filtered to ``source_sets``."""
    samples = read_labelled_samples(spark, data_dir)
    if source_sets:
        samples = samples.filter(
            f"source_set IN ({', '.join(map(literal, source_sets))})"
        )
    return as_examples(samples, "sample_id", "risk_class", MATRIX_FEATURES)


def _is_csv(spark: SparkSession, data_dir: str, name: str) -> bool:
    return not exists(spark, get_table_path(data_dir, name)) and exists(
        spark, get_table_path(data_dir, name, "csv")
    )
