"""Tests that tasks rank predictions one small model at a time, without holding probability counts for all models."""

import re

import pytest

from riskladder.plans import evaluation
from tests.helpers import assert_same_table, run_sql
from tests.test_curve_partitions import JOBS, write_predictions

RANKING_JOBS = [
    evaluation.auc_one_vs_rest,
    evaluation.precision_recall_points,
    evaluation.auc_one_vs_one,
    evaluation.evaluation_report,
    evaluation.roc_curve_points,
]


@pytest.mark.usefixtures("explained_steps")
@pytest.mark.parametrize("job", RANKING_JOBS)
def test_plan_does_not_aggregate_or_sort_probabilities_across_models(
    spark, tmp_path, capsys, job
):
    write_predictions(tmp_path, 400)
    result_df = job(spark, str(tmp_path))
    result_df.explain()
    assert not re.search(
        r"(Aggregate\(keys=|Sort )\[[^]]*falling#", capsys.readouterr().out
    )
    assert_same_table(result_df.toArrow(), run_sql(JOBS[job], str(tmp_path)))
