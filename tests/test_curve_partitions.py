"""Test that probability ranking scales the task count, rather than task size, with the number of predictions."""

import re

import numpy as np
import pytest

from riskladder.operators import windows
from riskladder.plans import evaluation, evaluation_sql
from riskladder.session import core_count, temporary_settings
from tests.helpers import assert_same_table, run_sql, write_rows

JOBS = {
    evaluation.dashboard_export: evaluation_sql.DASHBOARD_LISTING,
    evaluation.precision_recall_points: evaluation_sql.PRECISION_RECALL_CURVES,
    evaluation.evaluation_report: evaluation_sql.EVALUATION_SUMMARY,
    evaluation.auc_one_vs_rest: evaluation_sql.ONE_VS_REST_AUC,
    evaluation.roc_curve_points: evaluation_sql.ROC_CURVES,
    evaluation.auc_one_vs_one: evaluation_sql.ONE_VS_ONE_AUC,
}


def write_predictions(folder, n_rows):
    """Write skewed predictions: half in one run, the rest across five, and about 20% with tied probabilities."""
    rng = np.random.default_rng(9)
    rows = (
        {
            "run_id": i % 10 * (i % 2),
            "model_name": "forest",
            "application_id": i,
            "y_true": int(rng.integers(5)),
            "y_pred": int(rng.integers(5)),
            "probabilities": (
                [0.2] * 5 if rng.random() < 0.2 else rng.dirichlet(np.ones(5)).tolist()
            ),
        }
        for i in range(n_rows)
    )
    write_rows(folder / "predictions.parquet", "predictions", rows)
    classes = (
        {"risk_class": c, "class_name": f"class {c}", "recommendation": "review"}
        for c in range(5)
    )
    write_rows(folder / "risk_classes.parquet", "risk_classes", classes)


@pytest.mark.usefixtures("explained_steps")
@pytest.mark.parametrize("job", JOBS)
def test_partition_count_scales_with_rows_for_small_and_large_groups(
    spark, tmp_path, monkeypatch, capsys, job
):
    n_partitions = core_count(spark) + 3
    write_predictions(tmp_path, 100 * n_partitions)
    monkeypatch.setattr(windows, "TASK_ROWS", 250)
    with temporary_settings(
        spark, {windows.CHUNK_ROWS_SETTING: str(11 * n_partitions)}
    ):
        result_df = job(spark, str(tmp_path))
    result_df.explain()
    plans = capsys.readouterr().out
    assert re.search(
        rf"hashpartitioning\(run_id#\w+, model_name#\w+, {2 * n_partitions}\), REPARTITION_BY_NUM",
        plans,
    )
    assert re.search(rf"falling#\w+\)*, {n_partitions}\), REPARTITION_BY_NUM", plans)
    assert_same_table(result_df.toArrow(), run_sql(JOBS[job], str(tmp_path)))
