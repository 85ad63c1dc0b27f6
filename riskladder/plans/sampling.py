"""Jobs that split, weight, sample and rebalance labelled rows."""

from pyspark.sql import DataFrame, SparkSession

from riskladder.config import DEFAULT_CONFIG, SMOTE_CONFIG, Config
from riskladder.domain import MATRIX_FEATURES
from riskladder.functions.sql import array
from riskladder.operators import neighbours, resampling, splitting
from riskladder.plans.common import build_preprocessed_examples
from riskladder.sources.storage import (
    checkpoint_frame,
    resolve_output_dir,
    stage_frame,
    write_table,
)
from riskladder.sources.tables import (
    read_complete_samples,
    read_labelled_applications,
    read_matrix_examples,
)

BACKGROUND_ROWS = 100

_SAMPLE_COLUMNS = ("id AS sample_id", "label AS risk_class")
_RESAMPLED_COLUMNS = (
    "if(is_synthetic, NULL, id) AS sample_id",
    "label AS risk_class",
    "is_synthetic",
    "base_id",
    "neighbour_id",
    "gap",
    "features",
)


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Split the labelled applications into train, validation and test sets and write them partitioned by split."""
    split_df = splitting.with_split(
        read_labelled_applications(spark, data_dir),
        "application_id",
        "risk_class",
        config.split,
    )
    written_df = write_table(
        split_df,
        f"{resolve_output_dir(spark, output_dir, 'stratified_split')}/sets",
        ["split_name"],
    )
    return written_df.selectExpr("application_id", "risk_class", "split_name")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled applications to five folds, stratified by risk class."""
    return splitting.with_folds(
        _load_labels(spark, data_dir), "application_id", "risk_class"
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the labelled applications so that every class has the same total weight."""
    return splitting.with_class_weights(_load_labels(spark, data_dir), "risk_class")


def background_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 100 complete test rows as background data for model explanations."""
    test_df = read_complete_samples(spark, data_dir).filter("source_set = 'test'")
    feature_vectors = test_df.selectExpr(
        "sample_id", f"{array(MATRIX_FEATURES)} AS features"
    )
    return splitting.sample(feature_vectors, "sample_id", BACKGROUND_ROWS)


def oversample_random(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Balance the classes by random oversampling and write the balanced dataset."""
    copy_counts = checkpoint_frame(
        resampling.with_copies(read_matrix_examples(spark, data_dir))
    )
    balanced_df = resampling.repeated(copy_counts).selectExpr(
        "base_id AS sample_id", "label AS risk_class", "features"
    )
    write_table(
        balanced_df,
        f"{resolve_output_dir(spark, output_dir, 'oversample_random')}/balanced",
    )
    return copy_counts.selectExpr(*_SAMPLE_COLUMNS, "target_size", "copies")


def undersample_random(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Balance the classes by randomly undersampling the larger ones and write the retained rows."""
    flagged_df = resampling.undersample(read_matrix_examples(spark, data_dir))
    balanced_df = flagged_df.filter("kept").selectExpr(*_SAMPLE_COLUMNS, "features")
    write_table(
        balanced_df,
        f"{resolve_output_dir(spark, output_dir, 'undersample_random')}/balanced",
    )
    return flagged_df.selectExpr(*_SAMPLE_COLUMNS, "target_size", "kept")


def class_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each row's five nearest same-class neighbours using exact search."""
    return _find_same_class_neighbours(spark, data_dir, neighbours.EXACT)


def class_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each row's five approximate nearest same-class neighbours, checked against a 90% recall target."""
    return _find_same_class_neighbours(spark, data_dir, neighbours.APPROXIMATE)


def resample_smote(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Balance the classes with SMOTE, interpolating synthetic rows between same-class neighbours."""
    return _apply_smote(spark, data_dir, config).selectExpr(*_RESAMPLED_COLUMNS)


def resample_adasyn(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Oversample the minority classes with ADASYN, concentrating synthetic rows near class boundaries."""
    balanced_df = resampling.adasyn(
        read_matrix_examples(spark, data_dir), search=config.neighbour_search
    )
    return balanced_df.selectExpr(*_RESAMPLED_COLUMNS)


def resample_smote_enn(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Apply SMOTE and edited nearest neighbours (ENN), then write the rows whose neighbours share their class."""
    flagged_df = resampling.edit_by_neighbours(
        _apply_smote(spark, data_dir, config), config.neighbour_search
    )
    return _write_retained_samples(
        flagged_df, resolve_output_dir(spark, output_dir, "resample_smote_enn")
    )


def resample_smote_tomek(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Apply SMOTE, then write all rows except Tomek links (mutual nearest neighbours of different classes)."""
    flagged_df = resampling.cut_tomek_links(
        _apply_smote(spark, data_dir, config), config.neighbour_search
    )
    return _write_retained_samples(
        flagged_df, resolve_output_dir(spark, output_dir, "resample_smote_tomek")
    )


def preprocess_and_resample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = SMOTE_CONFIG,
) -> DataFrame:
    """Preprocess the labelled applications into model features, rebalance the classes and write the result.

    Generated rows are flagged with ``is_synthetic`` and have a null ``sample_id``.
    """
    job_dir = resolve_output_dir(spark, output_dir, "preprocess_and_resample")
    examples, _ = build_preprocessed_examples(
        spark, data_dir, f"{job_dir}/preprocessor", config
    )
    balanced_df = resampling.rebalance(
        checkpoint_frame(examples), config.resampling, search=config.neighbour_search
    )
    return write_table(
        balanced_df.selectExpr(*_RESAMPLED_COLUMNS[:3], "features"),
        f"{job_dir}/balanced",
    )


def _apply_smote(spark: SparkSession, data_dir: str, config: Config) -> DataFrame:
    return resampling.smote(
        read_matrix_examples(spark, data_dir), search=config.neighbour_search
    )


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and checkpoint the labels so that the operators' repeated reads don't recompute the join."""
    return checkpoint_frame(
        read_labelled_applications(spark, data_dir).selectExpr(
            "application_id", "risk_class"
        )
    )


def _find_same_class_neighbours(
    spark: SparkSession, data_dir: str, search: str
) -> DataFrame:
    neighbours_df = neighbours.nearest_neighbours(
        read_matrix_examples(spark, data_dir), resampling.SMOTE_NEIGHBOURS, True, search
    )
    return neighbours_df.selectExpr(
        "id AS sample_id",
        "neighbour_no",
        "label AS risk_class",
        "neighbour_id",
        "distance",
    )


def _write_retained_samples(flagged_df: DataFrame, job_dir: str) -> DataFrame:
    staged_df = stage_frame(flagged_df.selectExpr(*_RESAMPLED_COLUMNS, "kept"))
    write_table(staged_df.filter("kept").drop("kept"), f"{job_dir}/balanced")
    return staged_df
