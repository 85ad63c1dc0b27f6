"""Multi-class gradient boosting with second-order leaf values (Friedman, 2001; Chen and Guestrin, 2016).

Each round adds one tree per class, fitted to the exact gradients after all previous rounds. This takes one pass over
the data per level of large nodes. With ``overlap_rounds``, rounds are pipelined: each pass starts a new round, deepens
those in progress and completes the oldest. Splits of a tree's large upper nodes then use gradients that are a few
rounds stale, while all other splits and all leaf values remain exact.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, count, islice, starmap
from typing import ClassVar, NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from riskladder.config import BoostedSettings
from riskladder.domain import CLASSES, N_CLASSES
from riskladder.functions.draws import uniform_array
from riskladder.models.base import Classifier, with_model_outputs
from riskladder.models.growth import (
    TreeBatch,
    GrowthParams,
    SweepPlan,
    random_keys,
    run_pass,
    concat_samples,
)
from riskladder.models.levels import LevelwiseSplitter, LevelPlan
from riskladder.models.paths import Paths
from riskladder.models.shards import (
    PartialAggregate,
    Shard,
    Shards,
    SumAggregate,
    get_training_mask,
)
from riskladder.models.training_set import VALIDATION_FOLD, TrainingSet
from riskladder.models.trees import (
    TreeStructure,
    Tree,
    normalize_to_proportions,
    gather,
)

# Gradients are quantized to multiples of this, so sums are exact and trees don't depend on aggregation order.
_QUANTIZATION_STEP = 2.0**-20

# Refresh the scores cached in the shards once they are this many rounds stale. Refresh sooner if each pass
# would otherwise replay more than this many rows per shard through the completed trees.
_ROUNDS_PER_UPDATE = 4
_REPLAYED_ROWS = 32_768

# Computing statistics takes over a kilobyte per row, so a task processes its shard in slices of this many rows.
_SLICE_ROWS = 32_768

# One row of raw scores per class, or 0 before the first round.
Scores = np.ndarray | float


@dataclass(frozen=True, eq=False)
class BoostedModel(Classifier):
    """A gradient-boosted tree classifier. ``trees`` is ordered by round, then by class.

    ``history`` holds the training and evaluation log loss after every round that was run, including rounds
    discarded by early stopping.
    """

    kind: ClassVar[str] = "boosted"
    settings: BoostedSettings
    feature_names: Sequence[str]
    trees: list[Tree]
    history: Sequence[Sequence[float | None]]

    @property
    def n_rounds_kept(self) -> int:
        return len(self.trees) // N_CLASSES

    def with_probabilities(
        self, df: DataFrame, name: str = "probabilities"
    ) -> DataFrame:
        trees = self.trees
        return with_model_outputs(
            df, name, lambda features: _softmax(raw_scores(trees, features)).T
        )

    def importance(self) -> dict[str, float]:
        """Return each feature's fraction of the total split gain."""
        gains = sum(
            tree.gain_by_feature(len(self.feature_names)) for tree in self.trees
        )
        return dict(zip(self.feature_names, normalize_to_proportions(gains).tolist()))

    def info(self) -> dict:
        return {**super().info(), "n_rounds_kept": self.n_rounds_kept}


def raw_scores(
    trees: Sequence[Tree], features: np.ndarray, start: Scores = 0.0
) -> np.ndarray:
    """Add the tree outputs to ``start``, returning one row of scores per class."""
    scores = np.zeros((N_CLASSES, len(features))) + start
    for tree_idx, tree in enumerate(trees):
        scores[tree_idx % N_CLASSES] += tree.outputs(features)[:, 0]
    return scores


def fit_boosted(
    training: TrainingSet, settings: BoostedSettings = BoostedSettings()
) -> BoostedModel:
    return fit_boosters(training, settings, [None])[0]


def fit_boosters(
    training: TrainingSet, settings: BoostedSettings, held_outs: Sequence[int | None]
) -> list[BoostedModel]:
    """Fit one model per held-out fold in shared passes over the data. Each is evaluated on the validation set."""
    boosters = [
        _BoosterState(training, settings, fold, VALIDATION_FOLD) for fold in held_outs
    ]
    _run_boosting(training, boosters)
    return [booster.model() for booster in boosters]


def held_out_losses(
    training: TrainingSet, trials: Sequence[BoostedSettings]
) -> list[np.ndarray]:
    """Return each trial's held-out log loss by fold and round. All trials must have the same ``max_bins``.

    All trials and folds share passes over the data, and their trees are discarded.
    """
    by_trial = [
        [_BoosterState(training, settings, fold, fold) for fold in training.folds]
        for settings in trials
    ]
    _run_boosting(training, [booster for boosters in by_trial for booster in boosters])
    return [
        np.array([[loss for _, loss in booster.history] for booster in boosters])
        for boosters in by_trial
    ]


class _NewtonCriterion(NamedTuple):
    """Second-order split criterion. Its statistics are the gradient sum, the Hessian sum and the row count."""

    l1_penalty: float
    l2_penalty: float
    min_child_weight: float
    n_statistics: int = 3

    def tally(
        self, grad_hess: np.ndarray, cells: Iterable[np.ndarray], n_cells: int
    ) -> np.ndarray:
        # Pack each row's gradient and Hessian into a complex number, so that one addition accumulates both.
        # The row count is packed into the bits below the quantization step, unless large weights leave too few bits.
        packed = np.empty(grad_hess.shape[1], complex)
        sums = np.zeros(n_cells, complex)
        packed.real, packed.imag = grad_hess
        count_unit = _QUANTIZATION_STEP / 2 ** len(packed).bit_length()
        can_pack_count = (
            np.abs(grad_hess[1]).sum() + _QUANTIZATION_STEP < count_unit * 2**52
        )
        packed.imag += count_unit * can_pack_count
        histogram = np.zeros((self.n_statistics, n_cells))
        for feature_cells in cells:
            np.add.at(sums, feature_cells, packed)
            if not can_pack_count:
                np.add.at(histogram[2], feature_cells, 1.0)
        histogram[0], histogram[1] = (
            sums.real,
            np.floor(sums.imag / _QUANTIZATION_STEP) * _QUANTIZATION_STEP,
        )
        histogram[2] += (sums.imag - histogram[1]) / count_unit
        return histogram

    def score(self, sums: np.ndarray) -> np.ndarray:
        return np.square(self._shrunk(sums[0])) / (
            sums[1] + max(self.l2_penalty, _QUANTIZATION_STEP**2)
        )

    def may_be_leaf(self, sums: np.ndarray) -> np.ndarray:
        return sums[1] >= max(self.min_child_weight, _QUANTIZATION_STEP)

    def may_split(self, sums: np.ndarray) -> np.ndarray:
        return sums[1] >= 2 * max(self.min_child_weight, _QUANTIZATION_STEP)

    def leaf_values(self, sums: np.ndarray) -> np.ndarray:
        return -self._shrunk(sums[0]) / np.maximum(
            sums[1] + self.l2_penalty, _QUANTIZATION_STEP
        )

    def _shrunk(self, gradient: np.ndarray) -> np.ndarray:
        return (
            gradient - gradient.clip(-self.l1_penalty, self.l1_penalty)
            if self.l1_penalty
            else gradient
        )


class _BoostingRound(NamedTuple):
    """A completed round's trees, with one root per class, and each node's contribution to the score."""

    shape: TreeStructure
    values: np.ndarray


class _PassPlan(NamedTuple):
    """The plan sent to executors for one pass of one model. ``levels`` and ``sweeps`` are keyed by round.

    If a round has both, its sweep covers only the small leaves.
    """

    new_rounds: list[_BoostingRound]
    levels: dict[int, LevelPlan]
    sweeps: dict[int, SweepPlan]
    settings: BoostedSettings
    held_out: int | None
    watched: int
    needs_losses: bool

    def measure(
        self, shard: Shard, cached_scores: Scores, paths: Paths | None
    ) -> tuple[SumAggregate | None, list[Iterator[tuple[int, PartialAggregate]]]]:
        """Return the losses (only on the first pass after a round) and partial aggregates for each level and sweep."""
        probabilities = _softmax(
            _add_round_scores(cached_scores, self.new_rounds, shard["bins"])
        )
        train_mask = get_training_mask(shard, self.held_out)
        keys = shard["id"] * N_CLASSES
        scale = shard["weight"] / _QUANTIZATION_STEP

        def is_sampled(round_idx: int, c: int, row_keys: np.ndarray) -> np.ndarray:
            return (
                uniform_array(row_keys + c, "rows", self.settings.seed, round_idx)
                < self.settings.row_share
            )

        def compute_grad_hess(c: int, rows: np.ndarray) -> np.ndarray:
            probs, labels, scales = (
                gather(values, rows)
                for values in (probabilities[c], shard["label"], scale)
            )
            grad_hess = np.empty((2, len(rows)), np.float32)
            # Twice the Hessian's diagonal is an upper bound on the Hessian, so all classes can be updated at once.
            for output, derivative in zip(
                grad_hess, (probs - (labels == c), 2 * probs * (1 - probs))
            ):
                derivative *= scales
                np.multiply(
                    np.ceil(derivative, out=derivative), _QUANTIZATION_STEP, out=output
                )
            return grad_hess

        def sample_rows(
            round_idx: int, c: int
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            rows = np.flatnonzero(train_mask & is_sampled(round_idx, c, keys))
            return np.full(len(rows), c), rows, compute_grad_hess(c, rows)

        def sample_leaf_rows(
            leaves: np.ndarray, round_idx: int, c: int
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            shape = self.levels[round_idx].shape
            leaf_mask = np.zeros(len(shape.left), bool)
            leaf_mask[leaves] = True
            leaf_ids, rows = paths.towards(leaf_mask, shape, c, train_mask)
            sampled_idx = np.flatnonzero(is_sampled(round_idx, c, gather(keys, rows)))
            rows = gather(rows, sampled_idx)
            return gather(leaf_ids, sampled_idx), rows, compute_grad_hess(c, rows)

        def aggregate_level(
            round_idx: int, level: LevelPlan
        ) -> Iterator[tuple[int, PartialAggregate]]:
            frontier_idx = np.zeros(len(level.shape.left), np.intp)
            for c, leaves in enumerate(level.frontiers):
                if len(leaves):
                    frontier_idx[leaves] = np.arange(len(leaves))
                    leaf_ids, *sample = sample_leaf_rows(leaves, round_idx, c)
                    yield c, level.part(
                        c, paths.columns, gather(frontier_idx, leaf_ids), *sample
                    )

        def aggregate_sweep(
            round_idx: int, sweep: SweepPlan
        ) -> Iterator[tuple[int, PartialAggregate]]:
            if round_idx in self.levels:
                leaves = np.concatenate(
                    [frontier.nodes for frontier in sweep.frontiers]
                )
                leaf_sweep = sweep._replace(shape=sweep.shape._replace(depth=0))
                yield from leaf_sweep.parts(
                    shard["bins"],
                    *concat_samples(
                        [sample_leaf_rows(leaves, round_idx, c) for c in CLASSES]
                    ),
                )
            else:
                for classes in batched(CLASSES, max(1, _SLICE_ROWS // len(train_mask))):
                    yield from sweep.parts(
                        shard["bins"],
                        *concat_samples([sample_rows(round_idx, c) for c in classes]),
                    )

        loss_totals = self._losses(shard, probabilities) if self.needs_losses else None
        return loss_totals, [
            *starmap(aggregate_level, self.levels.items()),
            *starmap(aggregate_sweep, self.sweeps.items()),
        ]

    @property
    def shares(self) -> list[LevelPlan | SweepPlan]:
        return [*self.levels.values(), *self.sweeps.values()]

    def _losses(self, shard: Shard, probabilities: np.ndarray) -> SumAggregate:
        """Sum the weighted log loss and the weights, separately for training and evaluation rows."""
        one_hot = shard["label"] == np.arange(N_CLASSES)[:, None]
        losses = -np.log(
            (probabilities * one_hot).sum(axis=0).clip(min=np.finfo(float).tiny)
        )
        weights = shard["weight"] * np.array(
            [get_training_mask(shard, self.held_out), shard["fold"] == self.watched]
        )
        return SumAggregate(
            np.array([(weights * losses).sum(axis=1), weights.sum(axis=1)])
        )


class _BoosterState:
    """Training state of one model between passes.

    A model evaluated on its own held-out fold runs all rounds and retains only its loss history.
    """

    def __init__(
        self,
        training: TrainingSet,
        settings: BoostedSettings,
        held_out: int | None,
        eval_fold: int,
    ):
        self.training = training
        self.settings = settings
        self.held_out = held_out
        self.watched = eval_fold
        self.patience = settings.patience if eval_fold == VALIDATION_FOLD else None
        self.n_drawn = round(
            settings.row_share * sum(training.class_totals(held_out).values())
        )
        n_features = len(training.feature_names)
        criterion = _NewtonCriterion(
            settings.l1_penalty, settings.l2_penalty, settings.min_child_weight
        )
        max_features = max(1, round(settings.feature_share * n_features))
        self.rules = GrowthParams(
            criterion, n_features, max_features, settings.max_bins, redraws=False
        )
        self.growing: dict[int, TreeBatch] = {}
        self.crown: LevelwiseSplitter | None = None
        self.finished: list[TreeBatch] = []
        self.unstored: list[_BoostingRound] = []
        self.history: list[list[float | None]] = []
        self.n_finished = 0

    @property
    def best_round(self) -> int:
        """The number of rounds to keep: up to the first with the lowest eval loss, or all without early stopping."""
        eval_losses = [loss for _, loss in self.history if loss is not None]
        return (
            int(np.argmin(eval_losses)) + 1
            if eval_losses and self.patience
            else len(self.history)
        )

    @property
    def is_done(self) -> bool:
        should_stop_early = (
            self.patience and len(self.history) - self.best_round >= self.patience
        )
        return should_stop_early or len(self.history) == self.settings.n_rounds

    def catch_up(self) -> list[_BoostingRound]:
        """Return and clear the rounds that have not yet been applied to the cached scores."""
        pending_rounds, self.unstored = self.unstored, []
        return pending_rounds

    def next_step(self) -> _PassPlan:
        """Plan the next pass, which splits the large nodes of all active rounds, except at the last level.

        The oldest round is completed once it has no such nodes left.
        """
        settings = self.settings
        n_started = self.n_finished + len(self.growing)
        if n_started < settings.n_rounds and len(self.growing) < (
            settings.max_depth if settings.overlap_rounds else 1
        ):
            keys = random_keys(np.arange(N_CLASSES), settings.seed, n_started)
            self.growing[n_started] = TreeBatch(
                self.rules, keys, settings.max_depth, self.n_drawn
            )
            # With overlapping rounds, gradients change between the passes for a parent node and its children.
            self.crown = (
                None
                if settings.overlap_rounds
                else LevelwiseSplitter(self.growing[n_started])
            )
        levels, sweeps = {}, {}
        for round_idx, tree_batch in self.growing.items():
            shallow_mask = _large_shallow_leaf_mask(tree_batch)
            sweep_mask = (
                shallow_mask
                if shallow_mask.any() or round_idx != self.n_finished
                else tree_batch.shape.is_leaf
            )
            if self.crown and (
                level := self.crown.level(_large_open_leaves(tree_batch))
            ):
                levels[round_idx], sweep_mask = level, sweep_mask & ~tree_batch.is_large
            if sweep_mask.any():
                sweeps[round_idx] = tree_batch.sweep(sweep_mask)
        needs_losses = len(self.history) < self.n_finished
        return _PassPlan(
            self.unstored,
            levels,
            sweeps,
            settings,
            self.held_out,
            self.watched,
            needs_losses,
        )

    def take(
        self,
        step: _PassPlan,
        loss_totals: SumAggregate | None,
        split_results: Iterator[dict],
    ) -> None:
        if step.needs_losses:
            self.history.append(
                [
                    loss / weight if weight else None
                    for loss, weight in loss_totals.sums.T.tolist()
                ]
            )
        for round_idx in step.levels | step.sweeps:
            tree_batch = self.growing[round_idx]
            is_final_pass = not _large_shallow_leaf_mask(tree_batch).any()
            if round_idx in step.levels:
                self.crown.split(
                    _large_open_leaves(tree_batch),
                    step.levels[round_idx],
                    next(split_results),
                )
            if round_idx in step.sweeps:
                tree_batch.graft(step.sweeps[round_idx], next(split_results))
            if is_final_pass:
                del self.growing[round_idx]
                self.n_finished += 1
                self.unstored.append(
                    _BoostingRound(tree_batch.shape, self._values(tree_batch.nodes))
                )
                self.finished += [tree_batch] if self.watched == VALIDATION_FOLD else []

    def model(self) -> BoostedModel:
        edges = self.training.bin_edges(self.settings.max_bins)
        trees = [
            self._tree(*tree)
            for batch in self.finished[: self.best_round]
            for tree in batch.trees(edges)
        ]
        return BoostedModel(
            self.settings, self.training.feature_names, trees, self.history
        )

    def _values(self, nodes: np.ndarray) -> np.ndarray:
        return self.settings.learning_rate * self.rules.criterion.leaf_values(
            nodes["sums"].T
        )

    def _tree(self, shape: TreeStructure, nodes: np.ndarray) -> Tree:
        """Build a tree, deriving the cover of internal nodes from the leaf statistics of the final pass."""
        cover = nodes["sums"][:, 1].copy()
        internal_nodes = np.flatnonzero(~shape.is_leaf)
        for _ in range(shape.depth):
            cover[internal_nodes] = (
                cover[shape.left[internal_nodes]]
                + cover[shape.left[internal_nodes] + 1]
            )
        return Tree(
            shape,
            (self._values(nodes) * shape.is_leaf)[:, None],
            cover,
            nodes["gain"].copy(),
        )


def _run_boosting(training: TrainingSet, boosters: list[_BoosterState]) -> None:
    with Shards(training, boosters[0].settings.max_bins) as shards:
        while active := {
            model_id: booster
            for model_id, booster in enumerate(boosters)
            if not booster.is_done
        }:
            pending_counts = [len(booster.unstored) for booster in active.values()]
            exceeds_replay_limit = (
                shards.shard_rows * min(pending_counts) > _REPLAYED_ROWS
            )
            if exceeds_replay_limit or max(pending_counts) >= _ROUNDS_PER_UPDATE:
                _store_scores(
                    shards,
                    {
                        model_id: booster.catch_up()
                        for model_id, booster in active.items()
                    },
                )
            steps = {
                model_id: booster.next_step() for model_id, booster in active.items()
            }
            *split_results, loss_totals = _run_steps(shards, steps)
            results_iter = iter(split_results)
            for step_idx, (model_id, step) in enumerate(steps.items()):
                boosters[model_id].take(step, loss_totals.get(step_idx), results_iter)


def _run_steps(shards: Shards, steps: dict[int, _PassPlan]) -> list[dict]:
    plans = [plan for step in steps.values() for plan in step.shares]

    def aggregate_shard(shard: Shard) -> Iterator[tuple[int, int, PartialAggregate]]:
        for rows, cached_scores in _iter_shard_slices(shard):
            paths = (
                Paths(rows["bins"])
                if any(step.levels for step in steps.values())
                else None
            )
            plan_counter = count()
            for step_idx, (model_id, step) in enumerate(steps.items()):
                plan_ids = list(islice(plan_counter, len(step.shares)))
                loss_totals, partials_by_plan = step.measure(
                    rows, cached_scores.get(model_id, 0.0), paths
                )
                if loss_totals is not None:
                    yield len(plans), step_idx, loss_totals
                for partials, plan_id in zip(partials_by_plan, plan_ids):
                    yield from ((plan_id, *partial) for partial in partials)

    return run_pass(shards, plans, aggregate_shard, n_totals=len(steps))


def _iter_shard_slices(shard: Shard) -> Iterator[tuple[Shard, dict[int, Scores]]]:
    """Yield contiguous slices of a shard, each with its cached scores keyed by model."""
    for start in range(0, len(shard["id"]), _SLICE_ROWS):
        row_slice = slice(start, start + _SLICE_ROWS)
        rows = {
            name: values[row_slice]
            for name, values in shard.items()
            if isinstance(values, np.ndarray)
        }
        yield rows, {
            model_id: scores[:, row_slice]
            for model_id, scores in shard.get("scores", {}).items()
        }


def _store_scores(shards: Shards, new_rounds: dict[int, list[_BoostingRound]]) -> None:
    def update_scores(shard: Shard) -> Shard:
        slices = list(_iter_shard_slices(shard))
        scores = {
            model_id: np.hstack(
                [
                    _add_round_scores(cached.get(model_id, 0.0), rounds, rows["bins"])
                    for rows, cached in slices
                ]
            )
            for model_id, rounds in new_rounds.items()
        }
        return {**shard, "scores": scores}

    shards.update(
        update_scores, share=max(map(len, new_rounds.values())) / _ROUNDS_PER_UPDATE
    )


def _add_round_scores(
    cached_scores: Scores, rounds: list[_BoostingRound], bins: np.ndarray
) -> np.ndarray:
    scores = np.full((N_CLASSES, len(bins)), cached_scores)
    for shape, values in rounds:
        roots, rows = np.indices(scores.shape).reshape(2, -1)
        scores += gather(values, shape.leaf_of(bins, rows, roots)).reshape(scores.shape)
    return scores


def _large_shallow_leaf_mask(tree_batch: TreeBatch) -> np.ndarray:
    return tree_batch.is_large & (tree_batch.nodes["levels_left"] > 1)


def _large_open_leaves(tree_batch: TreeBatch) -> np.ndarray:
    return np.flatnonzero(tree_batch.is_large & (tree_batch.nodes["levels_left"] > 0))


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = scores - scores.max(axis=0)
    np.exp(exp_scores, out=exp_scores)
    return np.divide(exp_scores, exp_scores.sum(axis=0), out=exp_scores)
