"""Test random forests and boosted trees against brute-force references, on held-out data and across shard layouts."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from riskladder.config import BoostedSettings, ForestSettings
from riskladder.functions.sql import literal
from riskladder.models import boosting, forest, growth, shards
from riskladder.models.boosting import fit_boosted, raw_scores
from riskladder.models.fitting import fit, fit_per_fold
from riskladder.models.forest import fit_forest, bootstrap_counts
from riskladder.models.training_set import TrainingSet
from tests.helpers import make_blobs, column, make_examples_df
from tests.model_data import FEATURE_NAMES, FAST_MODEL_SETTINGS, TEST, TRAIN, VALIDATION

MATRIX, LABELS = TRAIN
IDS = np.arange(len(LABELS))
ROW_WEIGHTS = np.where(LABELS == 4, 20, 0.5 + IDS % 3)
parametrize_tree_models = pytest.mark.parametrize("kind", ["forest", "boosted"])


@pytest.fixture(scope="module", params=["plain", "weighted"])
def rows_and_weights(request, spark, training):
    if request.param == "plain":
        return training, np.ones(len(IDS))
    examples_df = make_examples_df(spark, *TRAIN).selectExpr(
        "*", f"{literal(ROW_WEIGHTS)}[int(id)] AS weight"
    )
    return TrainingSet(examples_df, FEATURE_NAMES), ROW_WEIGHTS


@pytest.fixture
def large_nodes(monkeypatch):
    """Lower the row thresholds so that upper nodes are split using merged histograms, as on large datasets."""
    monkeypatch.setattr(growth, "SMALL_LEAF_ROWS", 150)
    monkeypatch.setattr(growth, "FRONTIER_ROWS", 400)


def iter_node_rows(tree, rows):
    """Traverse a tree depth-first, yielding each node and the indices of the rows that reach it."""
    stack = [(0, rows)]
    while stack:
        node, rows = stack.pop()
        yield node, rows
        if not tree.shape.is_leaf[node]:
            left_mask = (
                MATRIX[rows, tree.shape.feature[node]] <= tree.shape.threshold[node]
            )
            stack += [
                (tree.shape.left[node], rows[left_mask]),
                (tree.shape.left[node] + 1, rows[~left_mask]),
            ]


def compute_best_split_gain(training, rows, score_fn, is_valid):
    left_masks = (
        MATRIX[rows, feature] <= edge
        for feature, edges in enumerate(training.bin_edges())
        for edge in edges
    )
    splits = [(rows[mask], rows[~mask]) for mask in left_masks]
    return max(
        (
            score_fn(a) + score_fn(b) - score_fn(rows)
            for a, b in splits
            if is_valid(a) and is_valid(b)
        ),
        default=0,
    )


def softmax(scores):
    return np.exp(scores) / np.exp(scores).sum(axis=0)


def log_loss(trees, matrix, labels):
    return -np.log(
        softmax(raw_scores(trees, matrix))[labels, np.arange(len(labels))]
    ).mean()


def assert_same_trees(first, second):
    def flatten_tree(tree):
        nodes = [node for node, _ in iter_node_rows(tree, IDS)]
        return (
            tree.shape.feature[nodes],
            tree.shape.threshold[nodes],
            tree.value[nodes],
            tree.shape.depth,
        )

    for a, b in zip(first.trees, second.trees, strict=True):
        assert all(map(np.array_equal, flatten_tree(a), flatten_tree(b)))


@pytest.mark.usefixtures("large_nodes")
@pytest.mark.parametrize("class_weight", ["none", "balanced", "balanced_subsample"])
def test_forest_splits_maximize_gini_gain_on_bootstrap_samples(
    rows_and_weights, class_weight
):
    training, row_weights = rows_and_weights
    settings = ForestSettings(
        n_trees=2,
        max_depth=4,
        min_split_rows=40,
        min_leaf_rows=9,
        features_per_split="all",
        class_weight=class_weight,
    )
    for tree_index, tree in enumerate(fit_forest(training, settings).trees):
        bootstrap_weights = (
            bootstrap_counts(IDS, settings.seed, tree_index, True) * row_weights
        )
        class_sizes = {"none": np.ones(5), "balanced": np.bincount(LABELS)}.get(
            class_weight, np.bincount(LABELS, bootstrap_weights)
        )
        weights = bootstrap_weights * (class_sizes.mean() / class_sizes)[LABELS]

        def purity(rows, weights=weights):
            return (
                np.square(np.bincount(LABELS[rows], weights[rows])).sum()
                / weights[rows].sum()
            )

        for node, rows in iter_node_rows(tree, np.flatnonzero(bootstrap_weights)):
            assert len(rows) >= (9 if tree.shape.is_leaf[node] else 40)
            assert tree.value[node] == pytest.approx(
                np.bincount(LABELS[rows], weights[rows], 5) / weights[rows].sum()
            )
            if not tree.shape.is_leaf[node]:
                assert tree.gain[node] == pytest.approx(
                    compute_best_split_gain(
                        training, rows, purity, lambda child: len(child) >= 9
                    )
                )


def test_tree_size_is_limited_only_by_max_depth(spark):
    rng = np.random.default_rng(0)
    noise_df = make_examples_df(
        spark, rng.random((20_000, 6)), rng.integers(0, 5, 20_000)
    )
    settings = ForestSettings(
        n_trees=1, max_depth=30, min_split_rows=2, min_leaf_rows=1, bootstrap=False
    )
    (tree,) = fit_forest(TrainingSet(noise_df, FEATURE_NAMES), settings).trees
    assert tree.shape.depth == 30 and tree.shape.is_leaf.sum() > 8192


def test_oob_predictions_use_only_trees_not_trained_on_the_row(spark, trained):
    model = trained["forest"]
    oob_masks = np.array(
        [
            bootstrap_counts(IDS, model.settings.seed, i, True) == 0
            for i in range(len(model.trees))
        ]
    )
    sums = sum(
        tree.outputs(MATRIX) * mask[:, None]
        for tree, mask in zip(model.trees, oob_masks)
    )
    oob_df = model.out_of_bag(make_examples_df(spark, *TRAIN))
    assert oob_masks.mean() == pytest.approx(1 / np.e, abs=0.015)
    assert np.array_equal(column(oob_df, "n_trees"), oob_masks.sum(axis=0))
    assert np.array_equal(column(oob_df, "y_pred"), sums.argmax(axis=1))
    no_bootstrap_model = replace(
        model, settings=replace(model.settings, bootstrap=False)
    )
    assert set(
        column(no_bootstrap_model.out_of_bag(make_examples_df(spark, *TRAIN)), "y_pred")
    ) == {None}


def test_with_tree_votes_returns_ordered_votes_and_majority_class(spark, trained):
    votes_df = trained["forest"].with_tree_votes(make_examples_df(spark, *TEST))
    votes = np.array(
        [tree.outputs(TEST[0]).argmax(axis=1) for tree in trained["forest"].trees]
    ).T
    vote_counts = np.array([np.bincount(row, minlength=5) for row in votes])
    assert np.array_equal(column(votes_df, "tree_votes"), votes)
    assert np.array_equal(
        column(votes_df, "majority_class"), vote_counts.argmax(axis=1)
    )
    assert np.array_equal(column(votes_df, "agreement"), vote_counts.max(axis=1) / 30)


@pytest.mark.usefixtures("large_nodes")
@pytest.mark.parametrize("overlap", [True, False])
def test_boosted_leaves_match_newton_steps_and_last_splits_maximize_gain(
    rows_and_weights, overlap
):
    training, row_weights = rows_and_weights
    settings = BoostedSettings(
        3, 0.5, 6, 1, 1, l1_penalty=0.5, l2_penalty=2, min_child_weight=3, patience=None
    )
    trees = fit_boosted(training, replace(settings, overlap_rounds=overlap)).trees
    assert len(trees) == 30
    for tree_index in (0, 7, 29):
        tree = trees[tree_index]
        class_index = tree_index % 5
        p = softmax(raw_scores(trees[: tree_index - class_index], MATRIX))[class_index]
        gradient, hessian = row_weights * (
            p - (LABELS == class_index)
        ), row_weights * 2 * p * (1 - p)

        def newton_step(rows, gradient=gradient, hessian=hessian):
            return (
                -np.sign(gradient[rows].sum())
                * max(abs(gradient[rows].sum()) - 0.5, 0)
                / (hessian[rows].sum() + 2)
            )

        def score(rows, newton_step=newton_step, hessian=hessian):
            return newton_step(rows) ** 2 * (hessian[rows].sum() + 2)

        for node, rows in iter_node_rows(tree, IDS):
            assert tree.cover[node] == pytest.approx(hessian[rows].sum(), abs=1e-3)
            if tree.shape.is_leaf[node]:
                assert tree.value[node, 0] == pytest.approx(
                    0.5 * newton_step(rows), abs=1e-5
                )
            elif not overlap or tree.shape.left[node] == len(tree.gain) - 2:
                best_gain = compute_best_split_gain(
                    training,
                    rows,
                    score,
                    lambda child, hessian=hessian: hessian[child].sum() >= 3,
                )
                assert tree.gain[node] == pytest.approx(best_gain, rel=1e-3)


def test_overlapping_rounds_give_comparable_log_loss_at_default_settings(
    training, monkeypatch
):
    sequential_model = fit_boosted(training, BoostedSettings(overlap_rounds=False))
    monkeypatch.setattr(growth, "SMALL_LEAF_ROWS", 0)
    overlapped_model = fit_boosted(training, BoostedSettings(overlap_rounds=True))
    assert log_loss(overlapped_model.trees, *TEST) < 1.03 * log_loss(
        sequential_model.trees, *TEST
    )


def test_boosted_trees_are_independent_of_small_leaf_threshold_by_default(
    training, monkeypatch
):
    settings = BoostedSettings(max_depth=3, n_rounds=3)
    row_based_model = fit_boosted(training, settings)
    monkeypatch.setattr(growth, "SMALL_LEAF_ROWS", 0)
    assert_same_trees(fit_boosted(training, settings), row_based_model)


def test_early_stopping_keeps_the_best_round(training):
    model = fit_boosted(
        training, BoostedSettings(max_depth=4, learning_rate=0.9, patience=3)
    )
    train_losses, validation_losses = np.array(model.history).T
    assert len(model.history) == model.n_rounds_kept + 3 < 100
    assert validation_losses.argmin() + 1 == model.n_rounds_kept
    assert validation_losses.min() == pytest.approx(log_loss(model.trees, *VALIDATION))
    assert train_losses[model.n_rounds_kept - 1] == pytest.approx(
        log_loss(model.trees, *TRAIN)
    )


@pytest.mark.usefixtures("large_nodes")
@parametrize_tree_models
def test_multilevel_shard_aggregation_produces_identical_trees(
    spark, training, trained, monkeypatch, kind
):
    monkeypatch.setattr(shards, "_FAN_IN", 2)
    monkeypatch.setattr(shards, "MAX_SHARD_ROWS", 300)
    assert_same_trees(fit(training, FAST_MODEL_SETTINGS[kind]), trained[kind])


def test_default_sharding_covers_all_rows_and_merges_histograms(spark, monkeypatch):
    matrix, labels = make_blobs(20_000)
    training = TrainingSet(make_examples_df(spark, matrix, labels), FEATURE_NAMES)
    is_small_by_pass = []
    with shards.Shards(training, 64) as sharded:
        sizes = sharded.aggregate(
            lambda shard: [(shard["shard"], len(shard["id"]))],
            lambda _, size: size,
            sharded.n_shards,
        )
    assert len(sizes) >= 2 and sum(sizes.values()) == len(labels)

    def run_pass_spy(shards, sweeps, map_fn):
        is_small_by_pass.append(sweeps[0].frontiers[0].is_small)
        return growth.run_pass(shards, sweeps, map_fn)

    monkeypatch.setattr(forest, "run_pass", run_pass_spy)
    (tree,) = fit_forest(
        training, ForestSettings(n_trees=1, bootstrap=False, class_weight="none")
    ).trees
    assert (is_small_by_pass[0], is_small_by_pass[-1]) == (False, True)
    assert np.array_equal(
        tree.cover * tree.shape.is_leaf, np.bincount(tree.shape.leaf_of(matrix))
    )


@pytest.mark.parametrize("n_other_values", [0, 500], ids=["few values", "many values"])
@pytest.mark.parametrize("rare", [-1.0, 0.5, 2.0], ids=["low", "middle", "high"])
def test_trees_isolate_value_with_one_percent_frequency(spark, rare, n_other_values):
    values = np.concatenate(
        [
            np.full(50, rare),
            np.arange(4950) % 2,
            np.full(200, 3),
            4 + np.arange(n_other_values),
        ]
    )
    values = values if n_other_values else values[:5000]
    examples_df = make_examples_df(spark, values[:, None], values == rare)
    settings = {
        "forest": ForestSettings(n_trees=5),
        "boosted": BoostedSettings(n_rounds=8, learning_rate=0.5),
    }
    for model in fit_per_fold(TrainingSet(examples_df, ["x"]), settings, [None])[
        None
    ].values():
        assert model.predict(examples_df).filter("y_pred != label").isEmpty()


def test_bins_separate_close_values_and_have_similar_row_counts(spark):
    rng = np.random.default_rng(0)
    close = rng.choice([1, 1 + 1e-12, 1e300, -1e300], 3000)
    skewed = np.exp(5 * rng.standard_normal(3000) + 15)
    matrix = np.column_stack([close, skewed, 2.0**30 + rng.random(3000)])
    edges = TrainingSet(
        make_examples_df(spark, matrix, np.zeros(3000)), FEATURE_NAMES[:3]
    ).bin_edges(32)
    assert edges[0].tolist() == [-1e300, 1, 1 + 1e-12]
    for feature in (1, 2):
        assert np.bincount(
            np.searchsorted(edges[feature], matrix[:, feature])
        ) == pytest.approx([3000 / 32] * 32, rel=0.2)


def test_batched_forest_inference_matches_unbatched(spark, trained, monkeypatch):
    def collect_outputs():
        model = trained["forest"]
        examples_df = make_examples_df(spark, *TRAIN)
        dfs = [
            model.predict(examples_df),
            model.out_of_bag(examples_df),
            model.with_tree_votes(examples_df),
        ]
        return list(map(column, dfs, ["probabilities", "n_trees", "tree_votes"]))

    unbatched_outputs = collect_outputs()
    monkeypatch.setattr(forest, "MAX_MODEL_LEAVES", 400)
    assert all(map(np.allclose, collect_outputs(), unbatched_outputs))


def test_boosting_recovers_from_shard_cache_eviction(training, trained, monkeypatch):
    original_aggregate = shards.Shards.aggregate

    def aggregate_and_unpersist(self, *args):
        results = original_aggregate(self, *args)
        self._cached[-1].unpersist(blocking=True)
        return results

    monkeypatch.setattr(shards, "_UPDATES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(shards.Shards, "aggregate", aggregate_and_unpersist)
    assert_same_trees(fit(training, FAST_MODEL_SETTINGS["boosted"]), trained["boosted"])


@parametrize_tree_models
def test_no_label_leakage_from_held_out_fold(spark, kind):
    def fit_without_fold_one(labels):
        training = TrainingSet(
            make_examples_df(spark, MATRIX, labels).selectExpr(
                "*", "int(id % 3) AS fold"
            ),
            FEATURE_NAMES,
        )
        return fit_per_fold(training, {kind: FAST_MODEL_SETTINGS[kind]}, [0, 1])[1][
            kind
        ]

    assert_same_trees(
        fit_without_fold_one(LABELS),
        fit_without_fold_one(np.where(IDS % 3 == 1, 4, LABELS)),
    )


def test_row_weights_shift_the_boosted_probabilities(spark, trained):
    examples_df = make_examples_df(spark, *TRAIN)
    weighted_model = fit(
        TrainingSet(
            examples_df.selectExpr("*", "if(label = 4, 20D, 1D) AS weight"),
            FEATURE_NAMES,
        ),
        FAST_MODEL_SETTINGS["boosted"],
    )
    before, after = (
        column(model.predict(examples_df), "probabilities")
        for model in (trained["boosted"], weighted_model)
    )
    assert after[:, 4].mean() > before[:, 4].mean() + 0.02


def test_forest_predicts_weighted_class_priors_for_constant_features(spark):
    examples_df = make_examples_df(spark, np.ones_like(MATRIX), LABELS)
    weighted_df = examples_df.selectExpr(
        "*", f"{literal(ROW_WEIGHTS)}[int(id)] AS weight"
    )
    model = fit(
        TrainingSet(weighted_df, FEATURE_NAMES),
        ForestSettings(n_trees=2, bootstrap=False, class_weight="none"),
    )
    priors = np.bincount(LABELS, ROW_WEIGHTS) / ROW_WEIGHTS.sum()
    assert model.predict(examples_df).first().probabilities == pytest.approx(priors)


def test_boosting_task_memory_does_not_scale_with_shard_size(training, monkeypatch):
    original_aggregate = shards.Shards.aggregate
    peak_bytes = []

    def profile_memory_and_aggregate(self, map_fn, *args):
        for n_rows in () if peak_bytes else (2**16, 2**18):
            ids = np.arange(n_rows)
            bins = np.random.default_rng(0).integers(
                0, 64, (n_rows, len(FEATURE_NAMES)), np.uint8
            )
            shard = {
                "id": ids,
                "label": ids % 5,
                "fold": 0 * ids,
                "weight": np.ones(n_rows),
                "bins": bins,
            }
            tracemalloc.start()
            assert sum(1 for _ in map_fn(shard))
            peak_bytes.append(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()
        return original_aggregate(self, map_fn, *args)

    monkeypatch.setattr(growth, "SMALL_LEAF_ROWS", 0)
    monkeypatch.setattr(shards.Shards, "aggregate", profile_memory_and_aggregate)
    fit_boosted(training, BoostedSettings(max_depth=2, n_rounds=1))
    assert peak_bytes[1] < 1.5 * peak_bytes[0]


def test_boosted_trees_are_independent_of_shard_slicing(spark, monkeypatch):
    training = TrainingSet(
        make_examples_df(spark, *make_blobs(5 * boosting._SLICE_ROWS // 2)),
        FEATURE_NAMES,
    )
    settings = BoostedSettings(max_depth=2, n_rounds=6)
    monkeypatch.setattr(shards, "MIN_SHARD_ROWS", training.n_rows)
    sliced_model = fit_boosted(training, settings)
    monkeypatch.setattr(shards, "MAX_SHARD_ROWS", boosting._SLICE_ROWS // 2)
    assert_same_trees(sliced_model, fit_boosted(training, settings))


def test_histogram_does_not_materialize_candidate_bins_for_all_rows():
    n_rows = 2**18
    params = growth.GrowthParams(
        forest._GiniCriterion(np.ones(2), 1, 2), 40, 40, 64, redraws=False
    )
    bins = np.random.default_rng(0).integers(0, 64, (n_rows, 40), np.uint8)
    rows = np.arange(n_rows)
    sweep = growth.TreeBatch(params, np.array([1]), 3, n_rows).sweep(np.array([True]))
    partial_histograms = sweep.parts(bins, 0 * rows, rows, np.ones((2, n_rows)))
    tracemalloc.start()
    ((_, histogram),) = partial_histograms
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert histogram.sums[-1].sum() == bins.size and peak_bytes < 8 * bins.size
