"""Feature scaling, encoding and selection jobs."""

from pyspark.sql import DataFrame, SparkSession

from riskladder.config import DEFAULT_CONFIG, Config
from riskladder.domain import (
    CATEGORICAL_FEATURES,
    FEATURES,
    MATRIX_FEATURES,
    NUMERIC_FEATURES,
)
from riskladder.functions.frames import create_local_df
from riskladder.operators import encoding, preprocessing, selection
from riskladder.operators.encoding import Encoder
from riskladder.operators.information import continuous_mutual_information
from riskladder.operators.scaling import Scaler
from riskladder.plans.common import fit_saved_preprocessor
from riskladder.sources.storage import resolve_output_dir
from riskladder.sources.tables import (
    read_labelled_applications,
    read_labelled_samples,
    read_table,
)

_RANKING_SCHEMA = (
    "feature string, feature_no int, score double, rank_no int, selected boolean"
)


def scoring_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and standardise all 20 features as input to the banding model."""
    return preprocessing.scoring_matrix(
        read_table(spark, data_dir, "applications"), "application_id", FEATURES
    )


def scale_standard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale the numeric features to mean 0 and population standard deviation 1 and save the fitted scaler."""
    return _scale_features(
        spark,
        data_dir,
        "standard",
        resolve_output_dir(spark, output_dir, "scale_standard"),
    )


def scale_minmax(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale the numeric features to [0, 1] and save the fitted scaler."""
    return _scale_features(
        spark, data_dir, "minmax", resolve_output_dir(spark, output_dir, "scale_minmax")
    )


def scale_robust(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale the numeric features by median and interquartile range and save the fitted scaler."""
    return _scale_features(
        spark, data_dir, "robust", resolve_output_dir(spark, output_dir, "scale_robust")
    )


def encode_onehot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a one-hot encoder on the stored applications, save it and encode the application feed."""
    fitted_encoder = encoding.fit_onehot_encoder(
        read_table(spark, data_dir, "applications"), CATEGORICAL_FEATURES
    )
    encoder = _save_and_reload(
        spark, fitted_encoder, resolve_output_dir(spark, output_dir, "encode_onehot")
    )
    return encoding.to_sparse_onehot(
        encoder, _encode_events(spark, data_dir, encoder), "event_id"
    )


def encode_ordinal(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the stored categories by first appearance, save the encoder and encode the application feed."""
    fitted_encoder = encoding.fit_ordinal_encoder(
        read_table(spark, data_dir, "applications"),
        CATEGORICAL_FEATURES,
        "application_id",
    )
    return _encode_events(
        spark,
        data_dir,
        _save_and_reload(
            spark,
            fitted_encoder,
            resolve_output_dir(spark, output_dir, "encode_ordinal"),
        ),
    )


def encode_target(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Target-encode each category as its smoothed mean risk class and save the encoder."""
    labelled_df = read_labelled_applications(spark, data_dir)
    fitted_encoder = encoding.fit_target_encoder(
        labelled_df, CATEGORICAL_FEATURES, "risk_class"
    )
    encoder = _save_and_reload(
        spark, fitted_encoder, resolve_output_dir(spark, output_dir, "encode_target")
    )
    return encoder.transform(
        labelled_df.selectExpr("application_id", *CATEGORICAL_FEATURES),
        "application_id",
    )


def select_mutual_info(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Rank the application features by their mutual information with the risk class."""
    labelled_df = read_labelled_applications(spark, data_dir)
    scores = selection.mutual_information(
        labelled_df, NUMERIC_FEATURES, CATEGORICAL_FEATURES, "risk_class"
    )
    return _build_ranking(spark, scores, config)


def select_mutual_info_continuous(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Rank the feature matrix columns by a nearest-neighbour estimate of mutual information."""
    samples_df = read_labelled_samples(spark, data_dir)
    scores = continuous_mutual_information(
        samples_df, MATRIX_FEATURES, "risk_class", "sample_id"
    )
    return _build_ranking(spark, scores, config).drop("feature_no")


def select_chi_square(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Rank the min-max scaled feature matrix columns by their chi-square statistic."""
    samples_df = read_labelled_samples(spark, data_dir)
    scaled_df = Scaler.fit(samples_df, MATRIX_FEATURES, "minmax").transform(samples_df)
    return _build_ranking(
        spark, selection.chi_square(scaled_df, MATRIX_FEATURES, "risk_class"), config
    ).drop("feature_no")


def select_anova_f(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Rank the feature matrix columns by their ANOVA F-statistic."""
    scores = selection.anova_f(
        read_labelled_samples(spark, data_dir), MATRIX_FEATURES, "risk_class"
    )
    return _build_ranking(spark, scores, config).drop("feature_no")


def preprocess_fit_transform(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Fit and save the preprocessor on the labelled applications and transform them into model features."""
    output_path = resolve_output_dir(spark, output_dir, "preprocess_fit_transform")
    labelled_df, preprocessor = fit_saved_preprocessor(
        spark, data_dir, output_path, config
    )
    return preprocessor.transform(labelled_df, "application_id", "risk_class")


def preprocess_new_applications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Transform the application feed into model features with a saved and reloaded preprocessor."""
    output_path = resolve_output_dir(spark, output_dir, "preprocess_new_applications")
    _, preprocessor = fit_saved_preprocessor(spark, data_dir, output_path, config)
    feed_df = read_table(spark, data_dir, "application_feed")
    return preprocessor.transform(feed_df, "event_id", "application_id").dropDuplicates(
        ["event_id"]
    )


def _scale_features(
    spark: SparkSession, data_dir: str, method: str, folder: str
) -> DataFrame:
    numeric_df = read_table(spark, data_dir, "applications").selectExpr(
        "application_id", *NUMERIC_FEATURES
    )
    scaler = Scaler.fit(numeric_df, NUMERIC_FEATURES, method)
    scaler.save(spark, folder)
    return scaler.transform(numeric_df)


def _save_and_reload(spark: SparkSession, encoder: Encoder, folder: str) -> Encoder:
    encoder.save(folder)
    return Encoder.load(spark, folder)


def _encode_events(spark: SparkSession, data_dir: str, encoder: Encoder) -> DataFrame:
    """Encode the feed, then deduplicate redelivered events once the rows hold numbers rather than strings."""
    feed_df = read_table(spark, data_dir, "application_feed").selectExpr(
        "event_id", *encoder.features
    )
    return encoder.transform(feed_df, "event_id").dropDuplicates(["event_id"])


def _build_ranking(
    spark: SparkSession, scores: selection.Scores, config: Config
) -> DataFrame:
    return create_local_df(
        spark,
        selection.rank_features(scores, config.preprocessing.k_best),
        _RANKING_SCHEMA,
    )
