from collections import Counter

import numpy as np
import pytest

from riskladder.config import SplitSettings
from riskladder.functions.draws import random_int64
from riskladder.operators import quantiles, splitting
from riskladder.plans import sampling
from riskladder.plans.shared_sql import LABELLED_APPLICATIONS
from tests.helpers import column, run_sql

CLASS_SIZES = {0: 9000, 1: 1003, 2: 7, 3: 2, 4: 1}
parametrize_data_dirs = pytest.mark.parametrize(
    "folder", ["data_dir", "awkward_dir", "empty_dir"], indirect=True
)


@pytest.fixture(scope="module")
def rows(spark):
    bounds = np.cumsum(list(CLASS_SIZES.values()))
    return spark.range(bounds[-1]).selectExpr(
        "id", " + ".join(f"int(id >= {end})" for end in bounds) + " AS label"
    )


def test_stratified_split_expr_matches_row_number_ranges(rows, monkeypatch):
    monkeypatch.setattr(quantiles, "_PARTS_PER_BUCKET", 4)
    sort_key = random_int64("test", 1, "id")
    split_expr = splitting.stratified_split_expr(
        rows, sort_key, "label", lambda n: [0, n // 3, 0, n - n // 3]
    )
    row_number = f"row_number() OVER (PARTITION BY label ORDER BY {sort_key})"
    expected = f"if({row_number} <= count(*) OVER (PARTITION BY label) div 3, 1, 3)"
    assert (
        rows.selectExpr(f"{split_expr} = {expected} AS same")
        .filter("NOT same")
        .isEmpty()
    )


def test_split_has_exact_sizes_and_is_independent_of_id_order_and_partitioning(rows):
    split_df = splitting.with_split(rows, "id", "label")
    names = column(split_df, "split_name")
    labels = column(split_df, "label")
    for label, size in CLASS_SIZES.items():
        counts = Counter(names[labels == label])
        assert (counts["test"], counts["validation"]) == (
            round(size / 5),
            round((size - counts["test"]) / 5),
        )
    assert np.flatnonzero(names == "test").mean() == pytest.approx(
        len(names) / 2, rel=0.05
    )
    assert np.array_equal(
        column(splitting.with_split(rows.repartition(3), "id", "label"), "split_name"),
        names,
    )


def test_split_respects_custom_settings(rows):
    settings = SplitSettings(test_share=0.5, validation_share=0, stratify=False, seed=1)
    names = column(splitting.with_split(rows, "id", "label", settings), "split_name")
    assert Counter(names) == {"test": 5006, "train": 5007}


def test_folds_differ_by_at_most_one_row_per_class_and_are_shuffled(rows):
    folds_df = splitting.with_folds(rows, "id", "label")
    folds = column(folds_df, "fold")
    labels = column(folds_df, "label")
    assert all(
        np.ptp(np.bincount(folds[labels == label], minlength=5)) <= 1
        for label in CLASS_SIZES
    )
    assert (folds[1:] == folds[:-1]).mean() == pytest.approx(0.2, abs=0.03)


def test_sample_is_deterministic_and_capped_at_input_size(rows):
    sampled = splitting.sample(rows, "id", 100).orderBy("draw_no").collect()
    assert [row.draw_no for row in sampled] == list(range(1, 101))
    assert (
        len({row.id for row in sampled}) == 100
        and 25 <= sum(row.id < 5000 for row in sampled) <= 75
    )
    assert (
        splitting.sample(rows.repartition(3), "id", 100).orderBy("draw_no").collect()
        == sampled
    )
    assert splitting.sample(rows.filter("label = 2"), "id", 100).count() == 7


@parametrize_data_dirs
def test_sampling_jobs_preserve_all_labelled_applications(spark, folder, tmp_path):
    expected = run_sql(
        f"SELECT application_id, risk_class FROM {LABELLED_APPLICATIONS} ORDER BY 1",
        folder,
    ).to_pylist()
    split_df = sampling.stratified_split(spark, folder, tmp_path)
    weights_df = sampling.balanced_class_weights(spark, folder)
    for df in (split_df, weights_df, sampling.stratified_folds(spark, folder)):
        assert (
            df.select("application_id", "risk_class")
            .orderBy("application_id")
            .toArrow()
            .to_pylist()
            == expected
        )
    for name, size in split_df.groupBy("split_name").count().collect():
        partition_df = spark.read.parquet(
            f"{tmp_path}/stratified_split/sets/split_name={name}"
        )
        assert (partition_df.count(), len(partition_df.columns)) == (size, 22)
    totals = [
        row[1] for row in weights_df.groupBy("risk_class").sum("weight").collect()
    ]
    assert totals == [pytest.approx(len(expected) / len(totals)) for _ in totals]


def test_background_sample_returns_complete_test_rows_unchanged(spark, awkward_dir):
    source = run_sql(
        "SELECT * FROM feature_matrix WHERE source_set = 'test' AND isfinite(feature_8)",
        awkward_dir,
    )
    vectors = {
        row["sample_id"]: [row[f"feature_{n}"] for n in range(20)]
        for row in source.to_pylist()
    }
    sampled = sampling.background_sample(spark, awkward_dir).collect()
    assert len(sampled) == min(100, len(vectors))
    assert all(row.features == vectors[row.sample_id] for row in sampled)
