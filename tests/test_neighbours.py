import numpy as np
import pytest
from riskladder.plans.sampling import class_neighbours, class_neighbours_approx
from riskladder.sources.tables import read_matrix_examples
from tests.helpers import column


def collect_neighbour_lists(neighbours_df, key="id"):
    neighbours_by_id = {}
    for row in neighbours_df.orderBy(key, "neighbour_no").toArrow().to_pylist():
        neighbours_by_id.setdefault(row[key], []).append(row["neighbour_id"])
        assert row["neighbour_no"] == len(neighbours_by_id[row[key]])
    return neighbours_by_id


def make_edge_case_points():
    """Generate coarse grid points with tied distances, one-third duplicates, an extreme outlier and two tiny classes."""
    rng = np.random.default_rng(2)
    extra_points = [[1e6, 0, -0.0], [0, 0, 0], [1, 1, 1], [2, 0, 0]]
    matrix = np.vstack(
        [rng.integers(0, 9, (800, 3)), np.full((400, 3), 4), extra_points]
    )
    labels = np.concatenate([rng.integers(0, 2, 1201), [3, 3, 4]])
    return matrix + 2.0**30, labels, rng.permutation(len(labels)) * 7 - 500


@pytest.mark.parametrize("job", [class_neighbours, class_neighbours_approx])
def test_neighbour_jobs_report_exact_euclidean_distances(
    spark, awkward_dir, empty_dir, job
):
    vectors = {
        row.id: np.array(row.features)
        for row in read_matrix_examples(spark, awkward_dir).collect()
    }
    rows = job(spark, awkward_dir).collect()
    assert len(rows) == 5 * (len(vectors) - 1)
    for row in rows:
        diff = vectors[row.sample_id] - vectors[row.neighbour_id]
        assert row.distance == pytest.approx(np.linalg.norm(diff), abs=1e-12)
    assert job(spark, empty_dir).isEmpty()
