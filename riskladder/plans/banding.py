"""Jobs that score applications and map their outcomes to five risk bands."""

from pyspark.sql import DataFrame, SparkSession

from riskladder.config import DEFAULT_CONFIG, Config
from riskladder.domain import RISK_WEIGHTS
from riskladder.operators import banding
from riskladder.operators.distributions import compute_box_plot_stats
from riskladder.operators.scoring import RuleScorer
from riskladder.sources.tables import read_table, with_outcome


def rule_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each application from its weighted numeric features and categorical adjustments."""
    applications = read_table(spark, data_dir, "applications")
    return RuleScorer.fit(applications).breakdown(applications, "application_id")


def risk_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the contribution of each of the four numeric features to the rule-based score."""
    applications = read_table(spark, data_dir, "applications")
    return RuleScorer.fit(applications).contributions(applications)


def rule_risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign risk bands using exact per-outcome percentiles of the rule-based score as cutoffs."""
    return banding.compute_rule_bands(*_read_inputs(spark, data_dir))


def probability_risk_bands(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Assign risk bands from a blend of the predicted probability of default and the weighted numeric features."""
    return banding.compute_probability_bands(
        *_read_inputs(spark, data_dir), config.banding
    ).drop("base_band")


def band_cuts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the three band cutoffs of the rule-based score without sorting."""
    applications, outcomes = _read_inputs(spark, data_dir)
    scored = RuleScorer.fit(applications).scored(applications, "application_id")
    return banding.estimate_band_cutoffs(with_outcome(scored, outcomes))


def band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, percentage, name and recommendation of each rule-based band."""
    return banding.band_distribution(
        rule_risk_bands(spark, data_dir), read_table(spark, data_dir, "risk_classes")
    )


def band_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule-based band's description and observed savings, employment, credit history and instalment rate."""
    banded = banding.compute_rule_bands(
        *_read_inputs(spark, data_dir), "installment_rate", *banding.MODE_COLUMNS
    )
    classes, code_labels = (
        read_table(spark, data_dir, name) for name in ("risk_classes", "code_labels")
    )
    return banding.build_band_profiles(banded, classes, code_labels)


def band_outcome_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count good and bad loans in each rule-based band."""
    return banding.crosstab_bands_by_outcome(rule_risk_bands(spark, data_dir))


def boxplots_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the four numeric scoring features in each rule-based band."""
    return compute_box_plot_stats(
        banding.compute_rule_bands(*_read_inputs(spark, data_dir), *RISK_WEIGHTS),
        list(RISK_WEIGHTS),
        ["band"],
    )


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "applications"), read_table(
        spark, data_dir, "outcomes"
    )
