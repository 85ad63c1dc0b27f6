"""Random forests with reproducible bootstrap samples (Breiman, 2001).

A row's count in a tree's sample is a Poisson draw seeded by the row id. The samples therefore don't need to be
persisted, are independent of partitioning, and can be recomputed for out-of-bag predictions.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskladder.config import MAX_MODEL_LEAVES, ForestSettings
from riskladder.domain import CLASSES, N_CLASSES
from riskladder.functions.arrow import to_lists, to_matrix
from riskladder.functions.draws import uniform_array
from riskladder.functions.sql import argmax, array, sum_exprs
from riskladder.models.base import Classifier
from riskladder.models.growth import (
    FRONTIER_ROWS,
    TreeBatch,
    GrowthParams,
    SweepPlan,
    random_keys,
    run_pass,
    concat_samples,
)
from riskladder.models.paths import PATH_LEVELS, Paths
from riskladder.models.shards import (
    PartialAggregate,
    Shard,
    Shards,
    SumAggregate,
    get_training_mask,
)
from riskladder.models.training_set import TrainingSet
from riskladder.models.trees import (
    Tree,
    normalize_to_proportions,
    gather,
    get_batch_slices,
)
from riskladder.session import ship_package
from riskladder.sources.storage import checkpoint_frame

# Limits on total leaves and on rows per shard for trees trained in the same passes.
_LEAVES_PER_PASS, _ROWS_PER_PASS = 2**22, 2**22

# A task buffers all of its output, so remaining trees are deferred to a later pass once a shard emits this many bytes.
_BYTES_PER_PASS = 2**24

_ARRAY_SUM_TEMPLATE = "zip_with({}, {}, (first, second) -> first + second)"
_WEIGHT_EPSILON = 1e-12
_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(count)) for count in range(8)])
_POISSON_QUANTILES = np.searchsorted(
    _POISSON_CDF, (np.arange(4096) + 0.5) / 4096
).astype(np.uint8)


@dataclass(frozen=True, eq=False)
class ForestModel(Classifier):
    kind: ClassVar[str] = "forest"
    settings: ForestSettings
    feature_names: Sequence[str]
    trees: list[Tree]

    def with_probabilities(
        self, df: DataFrame, name: str = "probabilities"
    ) -> DataFrame:
        def sum_probabilities(trees: dict[int, Tree], features: pa.Array) -> np.ndarray:
            matrix = to_matrix(features)
            return _pad_missing_classes(
                sum(tree.outputs(matrix) for tree in trees.values())
            )

        return self._applied(
            df, name, sum_probabilities, _ARRAY_SUM_TEMPLATE, "features"
        ).withColumn(name, F.expr(_normalize_class_sums(name)))

    def with_tree_votes(self, df: DataFrame) -> DataFrame:
        """Add each tree's predicted class, the ``majority_class`` (the lowest on ties) and its vote share."""

        def predict_votes(trees: dict[int, Tree], features: pa.Array) -> np.ndarray:
            matrix = to_matrix(features)
            return np.column_stack(
                [tree.outputs(matrix).argmax(axis=1) for tree in trees.values()]
            ).astype(float)

        n_trees = len(self.trees)
        votes_df = self._applied(
            df, "tree_votes", predict_votes, "concat({}, {})", "features"
        )
        vote_counts_expr = array(
            f"{n_trees} - size(array_remove(tree_votes, {c}))" for c in CLASSES
        )
        vote_counts_df = votes_df.withColumns(
            {
                "tree_votes": F.col("tree_votes").cast("array<int>"),
                "tally": F.expr(vote_counts_expr),
            }
        )
        return vote_counts_df.selectExpr(
            "* EXCEPT (tally)",
            f"{argmax('tally')} AS majority_class",
            f"array_max(tally) / {n_trees} AS agreement",
        )

    def out_of_bag(self, training_df: DataFrame) -> DataFrame:
        """Add out-of-bag ``probabilities`` and ``y_pred`` from the ``n_trees`` trees not trained on the row, if any."""
        seed = self.settings.seed
        bootstrap = self.settings.bootstrap

        def compute_oob_sums_and_counts(
            trees: dict[int, Tree], ids: pa.Array, features: pa.Array
        ) -> np.ndarray:
            row_ids = ids.to_numpy()
            matrix = to_matrix(features)
            sums = np.zeros((len(row_ids), N_CLASSES + 1))
            for tree_index, tree in trees.items():
                oob_rows = np.flatnonzero(
                    bootstrap_counts(row_ids, seed, tree_index, bootstrap) == 0
                )
                sums[oob_rows, : tree.value.shape[1]] += tree.outputs(matrix, oob_rows)
                sums[oob_rows, -1] += 1
            return sums

        scored_df = self._applied(
            training_df,
            "sums",
            compute_oob_sums_and_counts,
            _ARRAY_SUM_TEMPLATE,
            "id",
            "features",
        ).selectExpr(
            "* EXCEPT (sums)",
            f"int(sums[{N_CLASSES}]) AS n_trees",
            f"if(sums[{N_CLASSES}] > 0, {_normalize_class_sums('sums')}, NULL) AS probabilities",
        )
        return scored_df.selectExpr("*", f"{argmax('probabilities')} AS y_pred")

    def importance(self) -> dict[str, float]:
        """Return each feature's share of the split gain, averaged over the trees."""
        return dict(
            zip(self.feature_names, self._shares_by_tree().mean(axis=0).tolist())
        )

    def importance_spread(self) -> dict[str, float]:
        """Return the population standard deviation of each feature's importance across trees."""
        return dict(
            zip(self.feature_names, self._shares_by_tree().std(axis=0).tolist())
        )

    def _applied(
        self,
        df: DataFrame,
        name: str,
        predict_fn: Callable[..., np.ndarray],
        merge_template: str,
        *columns: str,
    ) -> DataFrame:
        """Add column ``name`` by applying ``predict_fn`` to ``columns``, in tree batches that fit in executor memory.

        ``merge_template`` is the SQL template that combines the result arrays of two batches.
        """
        ship_package(df.sparkSession)
        batch_ids = (
            np.cumsum([0, *(len(tree.gain) // 2 + 1 for tree in self.trees)])
            // MAX_MODEL_LEAVES
        )
        for batch_id, tree_indices in groupby(
            range(len(self.trees)), batch_ids.__getitem__
        ):
            predict_udf = _make_tree_predictor(
                predict_fn, {i: self.trees[i].for_prediction() for i in tree_indices}
            )
            if batch_id:
                batch_df = checkpoint_frame(df).withColumn(
                    f"{name}_next", predict_udf(*columns)
                )
                df = batch_df.withColumn(
                    name, F.expr(merge_template.format(name, f"{name}_next"))
                ).drop(f"{name}_next")
            else:
                df = df.withColumn(name, predict_udf(*columns))
        return df

    def _shares_by_tree(self) -> np.ndarray:
        trees_with_splits = [
            tree for tree in self.trees if tree.shape.depth
        ] or self.trees
        return normalize_to_proportions(
            np.array(
                [
                    tree.gain_by_feature(len(self.feature_names))
                    for tree in trees_with_splits
                ]
            )
        )


def fit_forest(
    training: TrainingSet, settings: ForestSettings = ForestSettings()
) -> ForestModel:
    return fit_forests(training, settings, [None])[0]


def fit_forests(
    training: TrainingSet, settings: ForestSettings, held_outs: Sequence[int | None]
) -> list[ForestModel]:
    """Fit one forest per held-out fold, training their trees in shared passes over the data."""
    totals_by_fold = {
        held_out: training.class_totals(held_out) for held_out in held_outs
    }
    classes = range(max(map(max, totals_by_fold.values())) + 1)
    class_sizes_by_fold = {
        held_out: np.array([totals.get(c, 0) for c in classes], float)
        for held_out, totals in totals_by_fold.items()
    }
    # Trees with per-tree class weights can't share a TreeBatch.
    trees_per_batch = (
        1
        if settings.class_weight == "balanced_subsample"
        else max(1, FRONTIER_ROWS // training.n_rows)
    )
    samples = [
        _BootstrapSample(settings, tree_indices, held_out)
        for held_out in held_outs
        for tree_indices in batched(range(settings.n_trees), trees_per_batch)
    ]
    trees_by_fold: dict[int | None, list[Tree]] = {
        held_out: [] for held_out in held_outs
    }
    with Shards(training, settings.max_bins) as shards:
        max_leaves = min(2**settings.max_depth, training.n_rows)
        batches_per_pass = (
            min(_LEAVES_PER_PASS // max_leaves, _ROWS_PER_PASS // shards.shard_rows)
            // trees_per_batch
        )
        for sample_group in batched(samples, max(1, batches_per_pass)):
            class_weights = _class_weights(shards, sample_group, class_sizes_by_fold)
            tree_batches = [
                sample.grove(training, weights)
                for sample, weights in zip(sample_group, class_weights)
            ]
            _grow_trees(shards, sample_group, tree_batches)
            for sample, tree_batch, weights in zip(
                sample_group, tree_batches, class_weights
            ):
                for shape, nodes in tree_batch.trees(
                    training.bin_edges(settings.max_bins)
                ):
                    # If a tree's sample is empty, fall back to the class totals of all training rows.
                    class_counts = (
                        nodes["sums"][:, :-1].clip(min=0)
                        if nodes["sums"].any()
                        else class_sizes_by_fold[sample.held_out][None]
                    )
                    tree = Tree(
                        shape,
                        normalize_to_proportions(class_counts * weights),
                        (class_counts * weights).sum(axis=1),
                        nodes["gain"].copy(),
                    )
                    trees_by_fold[sample.held_out].append(tree)
    return [
        ForestModel(settings, training.feature_names, trees)
        for trees in trees_by_fold.values()
    ]


def bootstrap_counts(
    ids: np.ndarray, seed: int, tree_index: int, bootstrap: bool
) -> np.ndarray:
    """Return the number of times each row appears in a tree's sample."""
    if not bootstrap:
        return np.ones(len(ids), np.uint8)
    counts = np.empty(len(ids), np.uint8)
    for batch_slice in get_batch_slices(len(ids)):
        draws = uniform_array(ids[batch_slice], "bootstrap", seed, tree_index)
        counts[batch_slice] = gather(
            _POISSON_QUANTILES, (draws * len(_POISSON_QUANTILES)).astype(np.intp)
        )
    return counts


class _GiniCriterion(NamedTuple):
    """Gini split criterion. Its statistics are the sampled weight per class, followed by the distinct row count."""

    class_weights: np.ndarray
    min_leaf_rows: int
    min_split_rows: int

    @property
    def n_statistics(self) -> int:
        return len(self.class_weights) + 1

    def tally(
        self, row_values: np.ndarray, cells: Iterable[np.ndarray], n_cells: int
    ) -> np.ndarray:
        labels, weights = row_values
        class_offsets = labels.astype(np.intp) * n_cells
        sums = np.zeros((self.n_statistics, n_cells))
        # With integer weights, pack the row count into the fractional bits so that one addition accumulates both.
        count_unit = 0.5 ** len(weights).bit_length()
        can_pack = np.abs(weights).sum() + 1 < count_unit * 2**52 and np.array_equal(
            weights, np.floor(weights)
        )
        packed_weights = weights + count_unit * can_pack
        for feature_cells in cells:
            np.add.at(sums.ravel(), feature_cells + class_offsets, packed_weights)
            if not can_pack:
                np.add.at(sums[-1], feature_cells, 1.0)
        if can_pack:
            packed_sums = sums[:-1].sum(axis=0)
            sums[-1] = (
                packed_sums - np.floor(sums[:-1], out=sums[:-1]).sum(axis=0)
            ) / count_unit
        return sums

    def score(self, sums: np.ndarray) -> np.ndarray:
        weighted_sums = sums[:-1] * self.class_weights[:, None]
        total_weight = np.maximum(weighted_sums.sum(axis=0), _WEIGHT_EPSILON)
        return np.square(weighted_sums, out=weighted_sums).sum(axis=0) / total_weight

    def may_be_leaf(self, sums: np.ndarray) -> np.ndarray:
        return sums[-1] >= self.min_leaf_rows

    def may_split(self, sums: np.ndarray) -> np.ndarray:
        has_enough_rows = sums[-1] >= max(self.min_split_rows, 2 * self.min_leaf_rows)
        return has_enough_rows & ((sums[:-1] > 0).sum(axis=0) > 1)


class _BootstrapSample(NamedTuple):
    """The bootstrap samples for a batch of trees from one forest."""

    settings: ForestSettings
    numbers: Sequence[int]
    held_out: int | None

    def grove(self, training: TrainingSet, class_weights: np.ndarray) -> TreeBatch:
        settings = self.settings
        n_features = len(training.feature_names)
        max_features = {"sqrt": math.sqrt, "log2": math.log2, "all": int}[
            settings.features_per_split
        ](n_features)
        criterion = _GiniCriterion(
            class_weights, settings.min_leaf_rows, settings.min_split_rows
        )
        params = GrowthParams(
            criterion,
            n_features,
            max(1, int(max_features)),
            settings.max_bins,
            redraws=max_features < n_features,
        )
        expected_rows = sum(training.class_totals(self.held_out).values()) * (
            1 - settings.bootstrap / math.e
        )
        return TreeBatch(
            params,
            random_keys(np.array(self.numbers), settings.seed),
            settings.max_depth,
            round(expected_rows),
        )

    def draws(self, shard: Shard) -> list[np.ndarray]:
        """Return each tree's per-row bootstrap counts."""
        if cached_counts := shard.get("draws", {}).get(self):
            return cached_counts
        seed = self.settings.seed
        bootstrap = self.settings.bootstrap
        training_mask = get_training_mask(shard, self.held_out)
        return [
            bootstrap_counts(shard["id"], seed, tree_index, bootstrap) * training_mask
            for tree_index in self.numbers
        ]

    def parts(
        self, shard: Shard, paths: Paths, sweep: SweepPlan
    ) -> Iterator[tuple[int, PartialAggregate]]:
        """Return a shard's partial aggregates for a sweep, using each row's label and weight * bootstrap count."""
        is_frontier = np.zeros(len(sweep.shape.left), bool)
        is_frontier[
            np.concatenate([frontier.nodes for frontier in sweep.frontiers])
        ] = True
        remaining_shape = sweep.shape._replace(
            depth=max(0, sweep.shape.depth - PATH_LEVELS)
        )

        def route_to_frontier(
            root: int, counts: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            nodes, rows = paths.towards(is_frontier, sweep.shape, root, counts > 0)
            if not remaining_shape.depth:
                return nodes, rows
            leaves = remaining_shape.leaf_of(shard["bins"], rows, nodes)
            matched_indices = gather(is_frontier, leaves).nonzero()[0]
            return gather(leaves, matched_indices), gather(rows, matched_indices)

        def get_row_values(counts: np.ndarray, rows: np.ndarray) -> np.ndarray:
            row_values = np.empty((2, len(rows)))
            row_values[0] = gather(shard["label"], rows)
            np.multiply(
                gather(counts, rows), gather(shard["weight"], rows), out=row_values[1]
            )
            return row_values

        counts_by_tree = self.draws(shard)
        leaf_assignments = [
            route_to_frontier(*root_and_counts)
            for root_and_counts in enumerate(counts_by_tree)
        ]
        if len(counts_by_tree) == 1 and not any(
            frontier.is_small for frontier in sweep.frontiers
        ):
            return sweep.histograms(
                shard["bins"],
                *leaf_assignments[0],
                partial(get_row_values, counts_by_tree[0]),
            )
        samples = [
            (leaves, rows, get_row_values(counts, rows))
            for (leaves, rows), counts in zip(leaf_assignments, counts_by_tree)
        ]
        return sweep._replace(shape=remaining_shape._replace(depth=0)).parts(
            shard["bins"], *concat_samples(samples)
        )


def _grow_trees(
    shards: Shards, samples: Sequence[_BootstrapSample], tree_batches: list[TreeBatch]
) -> None:
    """Split large leaves level by level, deferring small ones so that a tree's rows are shuffled only once."""
    if any(tree_batch.is_large.any() for tree_batch in tree_batches):
        shards.update(partial(_with_bootstrap_counts, samples))
    while pending := [
        pair
        for pair in zip(samples, tree_batches)
        if pair[1].nodes["levels_left"].any()
    ]:
        scheduled, sweeps, n_bytes = [], [], 0
        for sample, tree_batch in pending:
            is_splittable = tree_batch.nodes["levels_left"] > 0
            split_mask = (
                is_splittable & tree_batch.is_large
                if (is_splittable & tree_batch.is_large).any()
                else is_splittable
            )
            batch_bytes = tree_batch.bytes_per_shard(split_mask, shards.n_shards)
            if not scheduled or n_bytes + batch_bytes <= _BYTES_PER_PASS:
                scheduled.append((sample, tree_batch))
                sweeps.append(tree_batch.sweep(split_mask))
                n_bytes += batch_bytes
        compute_stats = partial(
            _compute_shard_stats, [sample for sample, _ in scheduled], sweeps
        )
        for (_, tree_batch), sweep, branches in zip(
            scheduled, sweeps, run_pass(shards, sweeps, compute_stats)
        ):
            tree_batch.graft(sweep, branches)


def _with_bootstrap_counts(samples: Sequence[_BootstrapSample], shard: Shard) -> Shard:
    """Cache bootstrap counts on the shard for reuse across passes, replacing those of earlier trees."""
    return {**shard, "draws": {sample: sample.draws(shard) for sample in samples}}


def _compute_shard_stats(
    samples: list[_BootstrapSample], sweeps: list[SweepPlan], shard: Shard
) -> Iterator[tuple[int, int, PartialAggregate]]:
    paths = Paths(shard["bins"])
    for sweep_index, (sample, sweep) in enumerate(zip(samples, sweeps)):
        yield from ((sweep_index, *part) for part in sample.parts(shard, paths, sweep))


def _class_weights(
    shards: Shards,
    samples: Sequence[_BootstrapSample],
    class_sizes_by_fold: dict[int | None, np.ndarray],
) -> list[np.ndarray]:
    """Return the class weights for each sample. ``balanced_subsample`` needs an extra pass to count the classes."""
    method = samples[0].settings.class_weight
    if method != "balanced_subsample":
        return [
            (_balanced_weights if method == "balanced" else np.ones_like)(
                class_sizes_by_fold[sample.held_out]
            )
            for sample in samples
        ]

    def count_classes(shard: Shard) -> Iterator[tuple[int, SumAggregate]]:
        for sample_index, sample in enumerate(samples):
            (counts,) = sample.draws(shard)
            labels = shard["label"][counts > 0]
            weights = (counts * shard["weight"])[counts > 0]
            yield sample_index, SumAggregate(
                np.bincount(
                    labels.astype(np.intp),
                    weights,
                    len(class_sizes_by_fold[sample.held_out]),
                )
            )

    weights = shards.aggregate(
        count_classes,
        lambda _, class_totals: _balanced_weights(class_totals.sums),
        len(samples),
    )
    return [weights[sample_index] for sample_index in range(len(samples))]


def _balanced_weights(class_sizes: np.ndarray) -> np.ndarray:
    """Return class weights that give every non-empty class the same total weight."""
    is_present = class_sizes > 0
    return np.divide(
        class_sizes.sum(),
        is_present.sum() * class_sizes,
        out=np.ones(len(is_present)),
        where=is_present,
    )


def _make_tree_predictor(
    predict_fn: Callable[..., np.ndarray], trees: dict[int, Tree]
) -> Callable:
    @F.arrow_udf("array<double>")
    def apply_trees(*columns: pa.Array) -> pa.Array:
        return to_lists(predict_fn(trees, *columns))

    return apply_trees


def _pad_missing_classes(sums: np.ndarray) -> np.ndarray:
    """Zero-pad to ``N_CLASSES`` columns, since trees omit classes above the highest one seen in training."""
    return np.pad(sums, ((0, 0), (0, N_CLASSES - sums.shape[1])))


def _normalize_class_sums(sums_col: str) -> str:
    return array(
        f"{sums_col}[{c}] / {sum_exprs(f'{sums_col}[{other}]' for other in CLASSES)}"
        for c in CLASSES
    )
