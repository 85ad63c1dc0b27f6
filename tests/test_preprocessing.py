import numpy as np
import pytest
from riskladder.functions.frames import create_local_df
from riskladder.plans.features import select_mutual_info_continuous

SCHEMA = (
    "id bigint, label int, signal double, noise bigint, grade string, colour string"
)
FEATURES = ["signal", "noise", "grade", "colour"]


@pytest.fixture(scope="module")
def labelled(spark):
    rng = np.random.default_rng(3)
    rows = [
        (
            i,
            i % 3,
            i % 3 + rng.normal(0, 0.3),
            int(rng.integers(50)),
            "abc"[i % 3],
            str(rng.integers(3)),
        )
        for i in range(300)
    ]
    return create_local_df(
        spark, [*rows, (300, 0, None, None, None, None)], SCHEMA
    ).coalesce(1)


def brute_force_mutual_information(values, labels):
    values, labels = (
        array[np.bincount(labels)[labels] > 1] for array in (values, labels)
    )
    class_sizes = np.bincount(labels)[labels]
    n_neighbours = np.minimum(3, class_sizes - 1)
    n_within_radius = [
        (
            abs(values - value)
            < np.partition(abs(values[labels == label] - value), k)[k]
        ).sum()
        for value, label, k in zip(values, labels, n_neighbours)
    ]
    psi = np.concatenate([[np.nan, 0], np.cumsum(1 / np.arange(1, len(values)))])
    return max(
        0,
        psi[len(values)]
        + psi[n_neighbours].mean()
        - psi[class_sizes].mean()
        - psi[n_within_radius].mean(),
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"], indirect=True)
def test_continuous_mutual_info_ranks_all_features(spark, folder):
    rows = select_mutual_info_continuous(spark, folder).orderBy("rank_no").collect()
    assert [(row.rank_no, row.selected) for row in rows] == [
        (rank, rank <= 15) for rank in range(1, 21)
    ]
    assert [row.score for row in rows] == sorted(
        (row.score for row in rows), reverse=True
    )
