"""Tests for known metric values and the output files of reporting jobs."""

import json

import pytest

from riskladder.config import DEFAULT_CONFIG, apply_overrides
from riskladder.functions.frames import create_local_df
from riskladder.operators import comparison, metrics
from riskladder.plans import (
    archive,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
)
from tests.helpers import assert_same_table, read_documents, run_sql

# Two confusion matrices of 200 test rows (true class by predicted class) whose metrics are known.
CONFUSION_MATRICES = {
    "boosted": [
        [84, 8, 5, 1, 0],
        [10, 20, 1, 5, 6],
        [16, 1, 2, 1, 0],
        [6, 9, 1, 4, 0],
        [0, 7, 0, 0, 13],
    ],
    "forest": [
        [75, 4, 14, 4, 1],
        [7, 13, 2, 10, 10],
        [11, 1, 5, 2, 1],
        [5, 5, 2, 7, 1],
        [0, 3, 0, 0, 17],
    ],
}
EXPECTED_METRICS = {
    "accuracy": (0.615, 0.585),
    "precision_macro": (0.48773029753066055, 0.4707423839100858),
    "recall_macro": (0.45666666666666667, 0.5049659863945578),
    "f1_macro": (0.46149581223858976, 0.4771597197018343),
    "precision_weighted": (0.5751678307576674, 0.5888405797101448),
    "recall_weighted": (0.615, 0.585),
    "f1_weighted": (0.5874908430620384, 0.5791080711354308),
    "cohen_kappa": (0.406825360142, 0.402533832422),
}


@pytest.fixture
def predictions(spark):
    rows = [
        (1, name, y_true, y_pred, None)
        for name, matrix in CONFUSION_MATRICES.items()
        for y_true, counts in enumerate(matrix)
        for y_pred, count in enumerate(counts)
        for _ in range(count)
    ]
    schema = "run_id int, model_name string, y_true int, y_pred int, probabilities array<double>"
    return create_local_df(spark, rows, schema)


def test_metrics_and_best_model_match_expected_values(predictions):
    metrics_df = metrics.compute_averaged_metrics(
        metrics.count_label_pairs(predictions, comparison.MODEL_KEY),
        comparison.MODEL_KEY,
    )
    flagged_df = comparison.with_best_model_flags(
        metrics_df.selectExpr("*", "1 AS model_pos")
    )
    boosted, forest = flagged_df.orderBy("model_name").collect()
    for name, expected in EXPECTED_METRICS.items():
        assert (boosted[name], forest[name]) == pytest.approx(expected, abs=1e-12)
    assert boosted.weighted_score == pytest.approx(0.5090772208172462, abs=1e-12)
    assert (boosted.is_best, forest.is_best, forest.best_in) == (
        False,
        True,
        "recall_macro,f1_macro",
    )


def test_business_metrics_use_configured_cost_matrix(spark, tiny_dir):
    config = apply_overrides(
        DEFAULT_CONFIG,
        {"cost_matrix": [[int(p > t) for p in range(5)] for t in range(5)]},
    )
    rows = evaluation.business_metrics(spark, tiny_dir, config).collect()
    assert rows and all(row.total_cost == row.n_conservative for row in rows)


def test_evaluation_documents_are_written_as_json(spark, tiny_dir, tmp_path):
    summary_rows = evaluation.evaluation_report(spark, tiny_dir, tmp_path).collect()
    documents = read_documents(tmp_path / "evaluation_report" / "documents")
    assert sorted((doc["run_id"], doc["model_name"]) for doc in documents) == sorted(
        row[:2] for row in summary_rows
    )
    assert all(doc["evaluated_at"] for doc in documents)
    assert any(doc["classification"]["auc_ovo"] for doc in documents)


def test_dashboard_export_overwrites_previous_output(
    spark, tiny_dir, awkward_dir, tmp_path
):
    for input_dir in (tiny_dir, awkward_dir):
        evaluation.dashboard_export(spark, input_dir, tmp_path)
    sql_by_chart = {
        "confusion_matrix": evaluation_sql.CONFUSION_MATRIX,
        "risk_distribution": evaluation_sql.CLASS_DISTRIBUTIONS,
        "roc_curves": evaluation_sql.ROC_CURVES,
    }
    for chart, sql in sql_by_chart.items():
        output_df = spark.read.parquet(f"{tmp_path}/dashboard_export/{chart}")
        assert_same_table(output_df.toArrow(), run_sql(sql, awkward_dir))


def test_comparison_summary_writes_summaries_and_quarantines_malformed_documents(
    spark, awkward_dir, tmp_path
):
    rows = archive.comparison_summary(spark, awkward_dir, tmp_path).collect()
    malformed_rows = spark.read.parquet(
        f"{tmp_path}/comparison_summary/unreadable"
    ).collect()
    assert (
        len(rows) + len(malformed_rows)
        == spark.read.parquet(f"{awkward_dir}/saved_models.parquet").count()
    )
    for row in malformed_rows:
        with pytest.raises((ValueError, TypeError, AttributeError)):
            json.loads(row.results_json).keys()
    for summary in read_documents(tmp_path / "comparison_summary" / "summaries"):
        run_rows = [row for row in rows if row.run_id == summary["run_id"]]
        assert summary["metric_by_model"]["accuracy"] == {
            row.model_name: row.accuracy for row in run_rows
        }
        assert [summary["best_overall"]["model_name"]] == [
            row.model_name for row in run_rows if row.is_best
        ]
        assert summary["best_per_metric"]["f1_macro"]["score"] == max(
            row.f1_macro for row in run_rows
        )


def test_exploration_report_writes_all_tables(spark, tiny_dir, tmp_path):
    exploration.exploration_report(spark, tiny_dir, tmp_path)
    tables = {
        path.name: spark.read.parquet(str(path))
        for path in (tmp_path / "exploration_report").iterdir()
    }
    assert len(tables) == 16
    assert tables["shape"].first() == (1000, 20)
    assert (
        tables["first_applications"].count(),
        tables["band_distribution"].count(),
    ) == (5, 5)
    assert_same_table(
        tables["outcome_crosstabs"].toArrow(),
        run_sql(exploration_sql.OUTCOME_CROSSTABS, tiny_dir),
    )
