"""Tests for model jobs and end-to-end runs, using small models and datasets."""

import inspect
import json
from dataclasses import replace

import numpy as np
import pytest

from riskladder.config import MODELS, apply_overrides
from riskladder.plans import banding, banding_sql, explanation, training
from riskladder.plans.shared_sql import APPLICATIONS_WITH_OUTCOME, NUMERIC_RISK_EXPR
from riskladder.sources.tables import read_matrix_examples, read_table
from tests.helpers import assert_same_table, column, macro_f1, run_sql
from tests.model_data import FAST_CONFIG


def labels_from_confusion_matrix(confusion_counts):
    return np.divmod(np.repeat(np.arange(25), confusion_counts), 5)


@pytest.mark.parametrize(
    "job",
    [
        training.logistic_classifier,
        training.boosted_classifier,
        training.forest_classifier,
    ],
)
def test_classifier_exceeds_f1_threshold_with_default_settings(spark, data_dir, job):
    result = job(spark, data_dir).toArrow()
    assert macro_f1(result["y_true"], result["y_pred"]) > 0.6


def test_cross_validation_reports_every_model_on_all_training_and_validation_rows(
    spark, data_dir
):
    rows = training.cross_validate_models(spark, data_dir, FAST_CONFIG).collect()
    n_rows = read_matrix_examples(spark, data_dir, "train", "validation").count()
    assert len(rows) == 16 and {row.model_name for row in rows} == set(MODELS)
    assert all(
        row.n_rows == n_rows and len(row.fold_scores) == 5 and row.mean_score > 0.55
        for row in rows
    )


def test_reporting_jobs_are_consistent_with_models(spark, data_dir):
    curve = training.boosted_learning_curve(spark, data_dir, FAST_CONFIG).collect()
    assert [row for row in curve if row.is_best] == [
        min(curve, key=lambda row: row.validation_loss)
    ]

    oob_rows = training.forest_out_of_bag(spark, data_dir, FAST_CONFIG).collect()
    assert oob_rows[0].oob_accuracy == pytest.approx(
        np.mean([row.y_pred == row.y_true for row in oob_rows])
    )
    votes = training.forest_tree_votes(spark, data_dir, FAST_CONFIG).collect()
    accuracy = np.mean([row.majority_class == row.y_true for row in votes])
    assert accuracy == pytest.approx(oob_rows[0].oob_accuracy, abs=0.08)

    weights = training.stacking_weights(spark, data_dir, FAST_CONFIG).collect()
    assert sum(row.weight for row in weights) == pytest.approx(1)
    assert all(
        row.raw_weight == pytest.approx(np.abs(row.coefficients).sum() / 5)
        for row in weights
    )


def test_explanation_jobs_rank_informative_feature_first(spark, data_dir, tmp_path):
    importance_df = explanation.tree_importance(spark, data_dir, FAST_CONFIG)
    assert [
        row[1]
        for row in importance_df.groupBy("model_name").sum("importance").collect()
    ] == pytest.approx([1, 1])
    explanation.tree_attributions(spark, data_dir, tmp_path, FAST_CONFIG)
    mean_shap_df = spark.read.parquet(
        f"{tmp_path}/tree_attributions/mean_absolute_contributions"
    )
    grouped_dependence = explanation.partial_dependence(
        spark, data_dir, FAST_CONFIG
    ).groupBy("feature", "risk_class")
    surrogates_df = explanation.local_surrogates(
        spark, data_dir, FAST_CONFIG
    ).selectExpr("top_features[0] AS feature")
    rankings = [
        importance_df.select("feature", "importance"),
        explanation.ensemble_importance(spark, data_dir, FAST_CONFIG).select(
            "feature", "average_importance"
        ),
        explanation.permutation_importance(spark, data_dir, FAST_CONFIG),
        mean_shap_df,
        grouped_dependence.agg({"mean_probability": "stddev"}),
        surrogates_df.groupBy("feature").count(),
    ]
    for ranking_df in rankings:
        top_feature = max(ranking_df.collect(), key=lambda row: row[-1]).feature
        assert top_feature not in {f"feature_{i}" for i in (3, 8, 13, 16, 19)}


@pytest.mark.parametrize(
    "job", [training.tune_logistic, training.tune_boosted, training.tune_forest]
)
def test_tuning_defaults_to_100_trials_and_one_hour_limit(job):
    search_settings = inspect.signature(job).parameters["config"].default.search
    assert (search_settings.n_trials, search_settings.time_limit) == (100, 3600)


def test_probability_bands_match_score_thresholds(spark, tiny_dir):
    bands_pdf = (
        banding.probability_risk_bands(spark, tiny_dir)
        .toPandas()
        .sort_values("application_id")
    )
    sql = f"SELECT application_id, {NUMERIC_RISK_EXPR} AS risk FROM {APPLICATIONS_WITH_OUTCOME} WHERE risk IS NOT NULL ORDER BY 1"
    risk = run_sql(sql, tiny_dir)["risk"].to_numpy()
    score = bands_pdf.score.to_numpy()
    is_good = bands_pdf.outcome.to_numpy() == 1
    assert bands_pdf.feature_risk.to_numpy() == pytest.approx(
        (risk - risk.min()) / np.ptp(risk)
    )
    assert score == pytest.approx(
        (0.6 * bands_pdf.p_bad + 0.4 * bands_pdf.feature_risk).to_numpy(), abs=1e-9
    )
    assert bands_pdf.p_bad[~is_good].mean() > bands_pdf.p_bad[is_good].mean() + 0.5

    good_bands = np.where(
        score > 0.7, 2, score > np.percentile(score[is_good], 70).round(9)
    )
    bad_bands = (
        2
        + np.searchsorted(np.percentile(score[~is_good], [33, 67]).round(9), score)
        - (score < 0.3)
    )
    assert np.array_equal(bands_pdf.band, np.where(is_good, good_bands, bad_bands))


def test_out_of_bag_bands_do_not_overfit_outcomes(spark, tiny_dir):
    config = apply_overrides(
        FAST_CONFIG, {"banding": {"out_of_bag": True, "forest": {"max_depth": 16}}}
    )
    mean_p_bad = dict(
        banding.probability_risk_bands(spark, tiny_dir, config)
        .groupBy("outcome")
        .avg("p_bad")
        .collect()
    )
    assert 0 < mean_p_bad[2] - mean_p_bad[1] < 0.4


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"], indirect=True)
def test_probability_bands_cover_same_applications_as_rule_bands(spark, folder):
    bands_df = (
        banding.probability_risk_bands(spark, folder, FAST_CONFIG)
        .dropna()
        .select("application_id", "outcome")
    )
    assert_same_table(
        bands_df.toArrow(),
        run_sql(banding_sql.RULE_RISK_BANDS, folder).select(bands_df.columns),
    )
