"""Tests that each exact job matches its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from riskladder.plans import (
    archive,
    archive_sql,
    banding,
    banding_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    loading,
    loading_sql,
    monitoring,
    monitoring_sql,
)
from riskladder.session import temporary_settings
from tests.helpers import LARGE_DATA_CONF, assert_same_table, run_sql

REFERENCE_SQL_BY_JOB = {
    banding.rule_risk_scores: banding_sql.RULE_RISK_SCORES,
    banding.rule_risk_bands: banding_sql.RULE_RISK_BANDS,
    banding.band_distribution: banding_sql.BAND_DISTRIBUTION,
    banding.band_profiles: banding_sql.BAND_PROFILES,
    banding.band_outcome_crosstab: banding_sql.BAND_OUTCOME_CROSSTAB,
    banding.boxplots_by_band: banding_sql.BOXPLOTS_BY_BAND,
    banding.risk_contributions: banding_sql.RISK_CONTRIBUTIONS,
    loading.ingest_raw_export: loading_sql.PARSED_EXPORT_LINES,
    loading.load_and_validate: loading_sql.QUALITY_CHECKS,
    loading.unknown_codes: loading_sql.UNKNOWN_CODES,
    loading.decode_categories: loading_sql.DECODED_APPLICATIONS,
    exploration.exploration_report: exploration_sql.FEATURE_SUMMARY,
    exploration.missing_values: exploration_sql.MISSING_VALUES,
    exploration.numeric_summary: exploration_sql.NUMERIC_SUMMARY,
    exploration.category_counts: exploration_sql.CATEGORY_COUNTS,
    exploration.duplicate_applications: exploration_sql.DUPLICATE_APPLICATIONS,
    exploration.outcome_distribution: exploration_sql.OUTCOME_DISTRIBUTION,
    exploration.outcome_crosstabs: exploration_sql.OUTCOME_CROSSTABS,
    exploration.correlation_matrix: exploration_sql.CORRELATION_MATRIX,
    exploration.histograms_by_outcome: exploration_sql.HISTOGRAMS_BY_OUTCOME,
    exploration.boxplots_by_outcome: exploration_sql.BOXPLOTS_BY_OUTCOME,
    exploration.outlier_summary: exploration_sql.OUTLIER_SUMMARY,
    exploration.outlier_rows: exploration_sql.OUTLIER_ROWS,
    exploration.scatter_by_outcome: exploration_sql.SCATTER_BY_OUTCOME,
    features.scoring_matrix: features_sql.SCORING_MATRIX,
    features.scale_standard: features_sql.STANDARD_SCALED,
    features.scale_minmax: features_sql.MINMAX_SCALED,
    features.scale_robust: features_sql.ROBUST_SCALED,
    features.encode_onehot: features_sql.ONEHOT_ENCODED,
    features.encode_target: features_sql.TARGET_ENCODED,
    features.encode_ordinal: features_sql.ORDINAL_ENCODED,
    features.select_mutual_info: features_sql.MUTUAL_INFORMATION_RANKING,
    features.select_chi_square: features_sql.CHI_SQUARE_RANKING,
    features.select_anova_f: features_sql.ANOVA_F_RANKING,
    features.preprocess_fit_transform: features_sql.PREPROCESSED_APPLICATIONS,
    features.preprocess_new_applications: features_sql.PREPROCESSED_EVENTS,
    evaluation.evaluation_report: evaluation_sql.EVALUATION_SUMMARY,
    evaluation.dashboard_export: evaluation_sql.DASHBOARD_LISTING,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.averaged_metrics: evaluation_sql.AVERAGED_METRICS,
    evaluation.business_metrics: evaluation_sql.BUSINESS_METRICS,
    evaluation.cost_by_schedule: evaluation_sql.COST_BY_SCHEDULE,
    evaluation.class_distribution_comparison: evaluation_sql.CLASS_DISTRIBUTIONS,
    evaluation.top_misclassifications: evaluation_sql.TOP_MISCLASSIFICATIONS,
    evaluation.error_severity: evaluation_sql.ERROR_SEVERITY,
    evaluation.auc_one_vs_rest: evaluation_sql.ONE_VS_REST_AUC,
    evaluation.auc_one_vs_one: evaluation_sql.ONE_VS_ONE_AUC,
    evaluation.roc_curve_points: evaluation_sql.ROC_CURVES,
    evaluation.precision_recall_points: evaluation_sql.PRECISION_RECALL_CURVES,
    evaluation.calibration_bins: evaluation_sql.CALIBRATION_BINS,
    evaluation.soft_vote: evaluation_sql.SOFT_VOTES,
    evaluation.hard_vote: evaluation_sql.HARD_VOTES,
    evaluation.model_ab_test: evaluation_sql.MCNEMAR_TESTS,
    evaluation.model_ranking: evaluation_sql.MODEL_RANKING,
    evaluation.best_model_per_metric: evaluation_sql.BEST_MODEL_PER_METRIC,
    archive.comparison_summary: archive_sql.COMPARISON_SUMMARY,
    archive.top_features: archive_sql.TOP_FEATURES,
    archive.combined_importance: archive_sql.COMBINED_IMPORTANCE,
    archive.learning_curve_peaks: archive_sql.LEARNING_CURVE_PEAKS,
    monitoring.stream_band_shares: monitoring_sql.DAILY_BAND_SHARES,
    monitoring.stream_latest_scores: monitoring_sql.LATEST_SCORES,
    monitoring.stream_model_performance: monitoring_sql.WEEKLY_PERFORMANCE,
    monitoring.score_drift: monitoring_sql.MONTHLY_SCORE_DRIFT,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__
)


def run_jobs_concurrently(request, spark, input_dir):
    """Run the jobs for all selected tests concurrently, since small jobs mostly wait on Spark.

    Returns one future per job, so an exception fails only that job's test.
    """
    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            job: pool.submit(lambda job=job: job(spark, input_dir).toArrow())
            for job in jobs
        }


@pytest.fixture(scope="module")
def sample_results(request, spark, data_dir):
    return run_jobs_concurrently(request, spark, data_dir)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    with temporary_settings(spark, LARGE_DATA_CONF):
        return run_jobs_concurrently(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    return run_jobs_concurrently(request, spark, empty_dir)


@parametrize_jobs
def test_matches_sql_on_sample_data(sample_results, data_dir, job):
    assert_same_table(
        sample_results[job].result(), run_sql(REFERENCE_SQL_BY_JOB[job], data_dir)
    )


@parametrize_jobs
def test_matches_sql_on_edge_case_tables_with_small_partitions(
    awkward_results, awkward_dir, job
):
    assert_same_table(
        awkward_results[job].result(), run_sql(REFERENCE_SQL_BY_JOB[job], awkward_dir)
    )


@parametrize_jobs
def test_matches_sql_on_empty_tables(empty_results, empty_dir, job):
    assert_same_table(
        empty_results[job].result(), run_sql(REFERENCE_SQL_BY_JOB[job], empty_dir)
    )
