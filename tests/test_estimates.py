"""Test exact percentiles against NumPy and approximate results against their error bounds."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskladder.functions.frames import create_local_df
from riskladder.operators import quantiles
from riskladder.operators.quantiles import Distribution, percentiles
from riskladder.plans.banding import band_cuts_approx
from riskladder.plans.banding_sql import RULE_RISK_BANDS
from riskladder.plans.evaluation import auc_approx
from riskladder.plans.exploration import matrix_quartiles_approx
from tests.helpers import run_sql

parametrize_data_dirs = pytest.mark.parametrize(
    "folder", ["data_dir", "awkward_dir", "empty_dir"], indirect=True
)


def assert_rank_error_is_small(values, pct, n_values, estimate):
    assert n_values == len(values)
    if not len(values):
        assert estimate is None
        return
    assert (values < estimate).sum() <= (pct / 100 + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (pct / 100 - 0.001) * len(values) - 1


def compute_pairwise_auc(positives, negatives):
    negatives = np.sort(negatives)
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives) if len(negatives) else None


@pytest.mark.parametrize("n_rows", [1, 2, 101, 1000])
def test_exact_percentiles_match_numpy(spark, n_rows):
    values = np.random.default_rng(n_rows).lognormal(0, 3, n_rows).round(1)
    df = create_local_df(
        spark,
        [(value, None) for value in [*values.tolist(), None]],
        "x double, empty double",
    )
    percents = [0, 1, 33, 50, 70, 99, 100]
    assert percentiles(df, ["x", "empty"], percents) == {
        "x": pytest.approx(np.percentile(values, percents))
    }


@pytest.mark.parametrize(
    "kind, values",
    [
        (
            "double",
            [1 + n * 2.0**-52 for n in range(60)]
            + [1e-300, -1e-300, -0.0, 0.0, 1e150, -1e150]
            + [1.001] * 30,
        ),
        (
            "bigint",
            [2**63 - 1 - n * n for n in range(60)]
            + [-(2**63), -1, 0]
            + [2**63 - 50] * 30,
        ),
    ],
)
def test_rank_lookup_handles_clustered_and_extreme_values(
    spark, monkeypatch, kind, values
):
    monkeypatch.setattr(quantiles, "_PARTS_PER_BUCKET", 4)
    df = create_local_df(
        spark, [(n % 2, value) for n, value in enumerate(values)], f"side int, x {kind}"
    )
    expected = {("x", side): sorted(values[side::2]) for side in (0, 1)}
    ranks = {
        group: range(len(group_values)) for group, group_values in expected.items()
    }
    assert Distribution(df, ["x"], ["side"]).values_at(ranks) == expected


def test_summary_counts_nan_as_null_and_has_numerically_stable_variance(spark):
    values = 1e9 + np.random.default_rng(0).random(500)
    df = create_local_df(spark, zip([*values.tolist(), None, np.nan]), "x double")
    summary = Distribution(df, ["x"]).summaries["x",]
    assert summary == pytest.approx(
        (500, 2, values.mean(), 500 * values.var(), values.min(), values.max()),
        rel=1e-5,
    )


@parametrize_data_dirs
def test_approx_quartiles_are_within_error_bound(spark, folder):
    matrix = pq.read_table(f"{folder}/feature_matrix.parquet")
    rows = matrix_quartiles_approx(spark, folder).collect()
    assert len({(row.feature, row.pct) for row in rows}) == len(rows) == 60
    for feature, *estimate in rows:
        values = matrix[feature].to_numpy()
        assert_rank_error_is_small(values[np.isfinite(values)], *estimate)


@parametrize_data_dirs
def test_approx_band_cuts_are_within_error_bound(spark, folder):
    scored = run_sql(RULE_RISK_BANDS, folder).to_pandas()
    rows = sorted(band_cuts_approx(spark, folder).collect())
    assert [row[:2] for row in rows] == [(1, 70), (2, 33), (2, 67)]
    for outcome, *estimate in rows:
        assert_rank_error_is_small(scored.score[scored.outcome == outcome], *estimate)


@parametrize_data_dirs
def test_approx_auc_is_within_error_bound(spark, folder):
    valid_rows = [
        row
        for row in pq.read_table(f"{folder}/predictions.parquet").to_pylist()
        if row["y_true"] in range(5)
        and [p is not None and 0 <= p <= 1 for p in row["probabilities"] or []]
        == [True] * 5
    ]
    rows = auc_approx(spark, folder).collect()
    assert {row[:2] for row in rows} == {
        (row["model_name"], row["y_true"]) for row in valid_rows
    }
    for model_name, c, n_positive, n_negative, estimate in rows:
        model_rows = [row for row in valid_rows if row["model_name"] == model_name]
        positives = [
            row["probabilities"][c] for row in model_rows if row["y_true"] == c
        ]
        negatives = [
            row["probabilities"][c] for row in model_rows if row["y_true"] != c
        ]
        assert (n_positive, n_negative) == (len(positives), len(negatives))
        assert estimate == pytest.approx(
            compute_pairwise_auc(positives, negatives), abs=0.005
        )
