from collections import Counter

import numpy as np
import pytest
from riskladder.plans import features_sql, sampling
from tests.helpers import (
    make_blobs,
    column,
    make_examples_df,
    brute_force_neighbours,
    run_sql,
)

MATRIX, LABELS = make_blobs(400, spread=1.5)
# Include two very small classes and a few duplicate feature vectors.
LABELS = np.concatenate([np.minimum(LABELS[:-3], 2), [3, 3, 4]])
MATRIX[:8] = MATRIX[0]
IDS = np.arange(len(LABELS))
CLASS_SIZES = Counter(LABELS.tolist())
SAME_CLASS_NEIGHBOURS = brute_force_neighbours(MATRIX, LABELS, IDS, 5)


@pytest.fixture(scope="module")
def examples(spark):
    return make_examples_df(spark, MATRIX, LABELS)


def validate_synthetic_rows(balanced_df):
    """Validate a resampled dataset and return its synthetic rows.

    Original rows must be unchanged, and each synthetic row must interpolate between a base row and one of
    its nearest same-class neighbours.
    """
    rows = sorted(balanced_df.collect())
    assert len({row.id for row in rows}) == len(rows)
    assert [row.features for row in rows if not row.is_synthetic] == MATRIX.tolist()
    synthetic_rows = [row for row in rows if row.is_synthetic]
    for row in synthetic_rows:
        base = MATRIX[row.base_id]
        neighbour = MATRIX[row.neighbour_id]
        assert (
            row.label == LABELS[row.base_id]
            and row.neighbour_id in SAME_CLASS_NEIGHBOURS[row.base_id]
            and 0 <= row.gap < 1
        )
        assert row.features == pytest.approx(base + row.gap * (neighbour - base))
    return synthetic_rows


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"], indirect=True)
@pytest.mark.parametrize(
    "job, n_written",
    [
        (sampling.oversample_random, "copies"),
        (sampling.undersample_random, "kept"),
        (sampling.resample_smote_enn, "kept"),
        (sampling.resample_smote_tomek, "kept"),
    ],
)
def test_resampling_jobs_write_balanced_dataset(
    spark, folder, tmp_path, job, n_written
):
    rows = job(spark, folder, tmp_path).collect()
    output_df = spark.read.parquet(f"{tmp_path}/{job.__name__}/balanced")
    assert {"risk_class", "features"} <= set(output_df.columns)
    assert output_df.count() == sum(row[n_written] for row in rows)


def test_preprocess_and_resample_preserves_originals_and_balances_classes(
    spark, awkward_dir
):
    balanced_rows = sampling.preprocess_and_resample(spark, awkward_dir).collect()
    originals_by_id = {
        row.sample_id: row for row in balanced_rows if not row.is_synthetic
    }
    expected_rows = run_sql(
        features_sql.PREPROCESSED_APPLICATIONS, awkward_dir
    ).to_pylist()
    for sample_id, label, *features in map(dict.values, expected_rows):
        assert (
            originals_by_id[sample_id].risk_class,
            originals_by_id[sample_id].features,
        ) == (label, pytest.approx(features))
    class_sizes = Counter(row["risk_class"] for row in expected_rows)
    assert Counter(row.risk_class for row in balanced_rows) == dict.fromkeys(
        class_sizes, max(class_sizes.values())
    )
    assert len(originals_by_id) == len(expected_rows) and all(
        row.sample_id is None for row in balanced_rows if row.is_synthetic
    )


@pytest.mark.parametrize("job", [sampling.resample_smote, sampling.resample_adasyn])
def test_only_original_rows_have_a_sample_id(spark, awkward_dir, empty_dir, job):
    flags_df = job(spark, awkward_dir).selectExpr(
        "is_synthetic", "sample_id IS NULL", "base_id IS NULL", "gap IS NULL"
    )
    assert set(flags_df.collect()) == {
        (True, True, False, False),
        (False, False, True, True),
    }
    assert job(spark, empty_dir).isEmpty()
