import numpy as np
import pytest

from riskladder.llm.embedding_dedup import (
    EmbeddingSettings,
    tune_beam_width,
    find_similar_vectors,
)
from riskladder.llm.hnsw import Graph
from tests.llm.helpers import make_partitioned_df, sort_rows

SCHEMA = "vec_id long, embedding array<double>"


def normalise_vectors(vectors):
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def brute_force_deduplicate(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    labels = np.arange(len(vectors))
    while (
        (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return [
        (i, int(adjacency[i].sum()) - 1, int(labels[i]), bool(labels[i] == i))
        for i in range(len(vectors))
    ]


def test_neighbour_counts_and_components_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base = rng.standard_normal((1500, 32))
    perturbed = base[:200] + rng.uniform(0.05, 0.45, (200, 1)) * rng.standard_normal(
        (200, 32)
    )
    cluster = base[200] + 0.22 * rng.standard_normal((700, 32))
    angles = np.arange(12)[:, None] * 0.25
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    vectors = rng.permutation(
        np.vstack(
            [
                base,
                perturbed,
                cluster,
                chain,
                np.repeat(perturbed[:2], 150, axis=0),
                1e6 * base[:3],
            ]
        )
    )
    actual = find_similar_vectors(
        make_partitioned_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_deduplicate(vectors)


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1e300, 2e300]),
        (21, [1.0, 2.0, 0.0]),
        (None, [-1.0, 0.0]),
    ]
    rows += [(20, [2.0, -1.0]), (22, [3.0]), (23, [1e-320])]
    actual = find_similar_vectors(
        make_partitioned_df(spark, [*enumerate(invalid_vectors), *rows], SCHEMA)
    ).collect()
    expected = [(i, 0, i, True) for i in range(len(invalid_vectors))]
    expected += [
        (20, 2, 20, True),
        (20, 2, 20, True),
        (None, 2, 20, False),
        (21, 0, 21, True),
        (None, 0, None, True),
    ]
    expected += [(20, 0, 20, True), (22, 1, 22, True), (23, 1, 22, False)]
    assert sort_rows(actual) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vectors(make_partitioned_df(spark, [], SCHEMA)).collect() == []


def test_hnsw_search_has_high_recall():
    rng = np.random.default_rng(1)
    vectors = normalise_vectors(rng.standard_normal((3000, 24)))
    queries = normalise_vectors(rng.standard_normal((100, 24)))
    graph = Graph.build(vectors, 0.95, 32, 32)
    assert [len(layer) for layer in graph.layers] == [11, 187, 3000]
    ground_truth = np.argsort(-queries @ vectors.T)[:, :10]
    assert (
        np.mean(
            [np.isin(*pair) for pair in zip(ground_truth, graph.search(queries, 32)[0])]
        )
        >= 0.95
    )


@pytest.mark.parametrize("min_recall", [0.9, 0.99])
def test_tuning_widens_beam_to_reach_min_recall(min_recall):
    rng = np.random.default_rng(2)
    vectors = normalise_vectors(rng.standard_normal((3000, 48)))
    queries = normalise_vectors(vectors[:1000] + 0.03 * rng.standard_normal((1000, 48)))
    graph = Graph.build(vectors, 0.95, 12, 16)
    tuned_width = tune_beam_width(
        graph, queries, EmbeddingSettings(beam=1, min_recall=min_recall)
    )
    recall = {
        width: np.equal(*graph.hubs_in_reach(queries, 0.95, width)).sum() / 1000
        for width in (1, tuned_width)
    }
    assert recall[1] < 0.6 and recall[tuned_width] >= min_recall - 0.02
