"""Preprocessing and training steps shared across job modules."""

from pyspark.sql import DataFrame, SparkSession

from riskladder.config import Config, ModelSettings
from riskladder.domain import FEATURES, MATRIX_FEATURES
from riskladder.models.base import Classifier
from riskladder.models.fitting import fit
from riskladder.models.training_set import TrainingSet
from riskladder.operators.preprocessing import Preprocessor
from riskladder.sources.storage import stage_frame
from riskladder.sources.tables import (
    as_examples,
    read_labelled_applications,
    read_matrix_examples,
)


def fit_saved_preprocessor(
    spark: SparkSession, data_dir: str, artifact_dir: str, config: Config
) -> tuple[DataFrame, Preprocessor]:
    """Fit and save a preprocessor on the labelled applications, and return them with the reloaded preprocessor."""
    labelled = stage_frame(read_labelled_applications(spark, data_dir))
    Preprocessor(config.preprocessing).fit(
        labelled, "application_id", FEATURES, "risk_class"
    ).save(spark, artifact_dir)
    return labelled, Preprocessor.load(spark, artifact_dir)


def build_preprocessed_examples(
    spark: SparkSession, data_dir: str, artifact_dir: str, config: Config
) -> tuple[DataFrame, Preprocessor]:
    """Preprocess the labelled applications into examples and return them with the saved preprocessor."""
    labelled, preprocessor = fit_saved_preprocessor(
        spark, data_dir, artifact_dir, config
    )
    features = preprocessor.transform(labelled, "application_id", "risk_class")
    return (
        as_examples(
            features, "application_id", "risk_class", preprocessor.feature_names
        ),
        preprocessor,
    )


def load_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    """Load the 'train' split of the numeric feature matrix, with the 'validation' split for early stopping."""
    train, validation = (
        read_matrix_examples(spark, data_dir, split)
        for split in ("train", "validation")
    )
    return TrainingSet.of(train, MATRIX_FEATURES, validation)


def train_classifier(
    spark: SparkSession, data_dir: str, settings: ModelSettings
) -> Classifier:
    return fit(load_training_set(spark, data_dir), settings)
