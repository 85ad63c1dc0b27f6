"""Distributed tree growth as an aggregation over row partitions (Panda et al., PLANET, 2009).

In each pass, every shard routes its rows to the active leaves. For a large leaf it emits a histogram of statistics
summed per feature and bin; the task that merges these histograms splits the leaf once. For a small leaf the histogram
would be larger than the rows, so the shard emits the rows instead and the task builds the entire subtree. A pass
returns only the new nodes. Forests and boosting differ only in their statistics and in how they score them.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple, Protocol

import numpy as np

from riskladder.functions.draws import uniform_array
from riskladder.models.shards import PartialAggregate, Shard, Shards
from riskladder.models.trees import (
    ROWS_PER_BATCH,
    TreeStructure,
    gather,
    get_batch_slices,
)

# In order: the maximum rows in a small leaf, the small-leaf rows per task, and the large leaves per task.
SMALL_LEAF_ROWS = 8192
FRONTIER_ROWS = 8192
_FRONTIER_LEAVES = 64

_MAX_BIN_INDEX = 255
_MIN_GAIN = 1e-9

# Drop rows in finished leaves only once the active fraction falls below this; until then, keeping them is cheaper.
_COMPACTION_THRESHOLD = 0.8


class Criterion(Protocol):
    """Scores nodes from their sums, which have one column per node and one row per statistic (row count last)."""

    n_statistics: int

    def tally(
        self, amounts: np.ndarray, cells: Iterable[np.ndarray], n_cells: int
    ) -> np.ndarray:
        """Sum the statistics per cell. ``cells`` yields the rows' cell indices for each candidate feature in turn."""

    def score(self, sums: np.ndarray) -> np.ndarray: ...

    def may_be_leaf(self, sums: np.ndarray) -> np.ndarray: ...

    def may_split(self, sums: np.ndarray) -> np.ndarray: ...


class Histogram(NamedTuple):
    """Sparse histogram: the non-empty (leaf, candidate feature, bin) cells in ascending order, and their sums."""

    cells: np.ndarray
    sums: np.ndarray

    def merged(self, other: "Histogram") -> "Histogram":
        cells = np.concatenate([self.cells, other.cells])
        unique_cells, inverse = _factorize_cells(cells, cells.max(initial=0) + 1)
        sums = np.concatenate([self.sums, other.sums], axis=1)
        return Histogram(
            unique_cells,
            np.stack([np.bincount(inverse, row, len(unique_cells)) for row in sums]),
        )


class Rows(NamedTuple):
    """Binned rows, each with its leaf index (``place``) and a column of ``amounts`` for the criterion to aggregate."""

    place: np.ndarray
    bins: np.ndarray
    amounts: np.ndarray

    def merged(self, other: "Rows") -> "Rows":
        return Rows(
            *(np.concatenate(pair, axis) for *pair, axis in zip(self, other, (0, 0, 1)))
        )


class GrowthParams(NamedTuple):
    """Parameters for growing a tree batch. Features are sampled per node if ``redraws`` is set, otherwise per tree."""

    criterion: Criterion
    n_features: int
    n_tried: int
    n_bins: int
    redraws: bool

    def tried_features(self, keys: np.ndarray) -> np.ndarray:
        """Sample candidate features, returning one column per key."""
        draws = uniform_array(keys[:, None] + np.arange(self.n_features), "features")
        return np.ascontiguousarray(draws.argsort(axis=1)[:, : self.n_tried].T)

    def tried_bins(self, features: np.ndarray, rows: Rows) -> np.ndarray:
        """Return flat (candidate, bin) indices for the candidate ``features`` of each row's leaf, one column per row."""
        indices = gather(features, rows.place, axis=1)
        indices += np.arange(len(rows.place)) * self.n_features
        return np.add(
            gather(rows.bins.ravel(), indices),
            self.n_bins * np.arange(self.n_tried)[:, None],
            out=indices,
        )

    def histogram(
        self, features: np.ndarray, rows: Rows, candidate_bins: np.ndarray | None = None
    ) -> Histogram:
        """Build a histogram of ``rows``. If ``candidate_bins`` is omitted, look bins up in chunks to limit memory."""
        cells_per_leaf = self.n_tried * self.n_bins

        def get_cells(chunk: slice) -> np.ndarray:
            chunk_rows = rows._replace(
                place=rows.place[chunk].astype(np.intp), bins=rows.bins[chunk]
            )
            chunk_bins = (
                self.tried_bins(features, chunk_rows)
                if candidate_bins is None
                else candidate_bins[:, chunk]
            )
            return chunk_rows.place * cells_per_leaf + chunk_bins

        def iter_feature_cells(chunk: slice) -> Iterator[np.ndarray]:
            leaf_idx = rows.place[chunk].astype(np.intp)
            bins = rows.bins[chunk]
            cell_offsets = (leaf_idx * cells_per_leaf).astype(
                np.min_scalar_type(n_cells)
            )
            row_offsets = np.arange(0, bins.size, self.n_features)
            for candidates, is_shared in zip(
                features, (features == features[:, :1]).all(axis=1)
            ):
                feature_bins = (
                    bins[:, candidates[0]]
                    if is_shared
                    else gather(
                        bins.ravel(), gather(candidates, leaf_idx) + row_offsets
                    )
                )
                yield (feature_bins.astype(cell_offsets.dtype) + cell_offsets).astype(
                    np.intp
                )
                cell_offsets += self.n_bins

        n_cells = features.shape[1] * cells_per_leaf
        n_rows = len(rows.place)
        if n_cells > self.n_tried * n_rows:
            nonempty_cells, inverse = _factorize_cells(get_cells(slice(None)), n_cells)
            return Histogram(
                nonempty_cells,
                self.criterion.tally(rows.amounts, inverse, len(nonempty_cells)),
            )
        cells_fn = iter_feature_cells if candidate_bins is None else get_cells
        chunks = get_batch_slices(
            n_rows, max(ROWS_PER_BATCH, 8 * n_cells // self.n_tried)
        )
        partial_sums = (
            self.criterion.tally(rows.amounts[:, chunk], cells_fn(chunk), n_cells)
            for chunk in chunks
        )
        sums = reduce(np.add, partial_sums)
        nonempty_cells = (sums[-1] > 0).nonzero()[0]
        return Histogram(
            nonempty_cells.astype(np.int32), gather(sums, nonempty_cells, axis=1)
        )


class Frontier(NamedTuple):
    """A group of leaves expanded by a single task."""

    nodes: np.ndarray
    keys: np.ndarray
    levels_left: np.ndarray
    is_small: bool


class SweepPlan(NamedTuple):
    """The work for one tree batch in a single pass, as sent to the executors."""

    rules: GrowthParams
    shape: TreeStructure
    frontiers: list[Frontier]

    @property
    def most_bytes(self) -> float:
        """Upper bound on a shard's output size; infinite because the size depends on the shard's rows."""
        return np.inf

    def parts(
        self, bins: np.ndarray, roots: np.ndarray, rows: np.ndarray, amounts: np.ndarray
    ) -> Iterator[tuple]:
        """Map step: route a shard's ``rows`` from their ``roots`` and yield (frontier index, partial aggregate)."""
        frontier_by_node = np.full(
            len(self.shape.left),
            len(self.frontiers),
            np.min_scalar_type(len(self.frontiers)),
        )
        position_by_node = np.zeros(
            len(self.shape.left), np.min_scalar_type(len(self.shape.left))
        )
        for i, frontier in enumerate(self.frontiers):
            frontier_by_node[frontier.nodes], position_by_node[frontier.nodes] = (
                i,
                np.arange(len(frontier.nodes)),
            )
        leaves = self.shape.leaf_of(bins, rows, roots)
        frontier_ids = gather(frontier_by_node, leaves)
        if frontier_ids.any():
            order = frontier_ids.argsort(kind="stable")[
                : np.count_nonzero(frontier_ids < len(self.frontiers))
            ]
            frontier_ids = gather(frontier_ids, order)
        for start, end in zip(*_runs(frontier_ids)):
            frontier, arrays = self.frontiers[frontier_ids[start]], (
                leaves,
                rows,
                amounts,
            )
            if end - start < len(rows):
                arrays = [
                    gather(values, order[start:end], axis=-1) for values in arrays
                ]
            agg = Rows(
                gather(position_by_node, arrays[0]), gather(bins, arrays[1]), arrays[2]
            )
            if not frontier.is_small:
                agg = self.rules.histogram(
                    self.rules.tried_features(frontier.keys), agg
                )
            yield int(frontier_ids[start]), agg

    def histograms(
        self,
        bins: np.ndarray,
        leaves: np.ndarray,
        rows: np.ndarray,
        get_amounts: Callable,
    ) -> Iterator[tuple]:
        """Like ``parts``, but for rows already routed to large ``leaves``. Aggregates the rows without sorting them.

        ``get_amounts`` returns the amounts for the given row indices.
        """
        params = self.rules
        cells_per_leaf = self.rules.n_tried * self.rules.n_bins
        nodes, keys = (
            np.concatenate(arrays)
            for arrays in zip(*(frontier[:2] for frontier in self.frontiers))
        )
        node_offsets = np.zeros(len(self.shape.left), np.intp)
        n_cells = len(nodes) * cells_per_leaf
        node_features = np.zeros((params.n_tried, len(node_offsets)), np.intp)
        node_offsets[nodes], node_features[:, nodes] = np.arange(
            0, n_cells, cells_per_leaf
        ), params.tried_features(keys)

        def iter_feature_cells(chunk: slice) -> Iterator[np.ndarray]:
            cell_offsets = gather(node_offsets, leaves[chunk])
            row_offsets = rows[chunk] * params.n_features
            for candidates in node_features:
                indices = gather(candidates, leaves[chunk])
                indices += row_offsets
                yield np.add(gather(bins.ravel(), indices), cell_offsets, out=indices)
                cell_offsets += params.n_bins

        chunks = get_batch_slices(
            len(rows), max(ROWS_PER_BATCH, 8 * n_cells // params.n_tried)
        )
        partial_sums = (
            params.criterion.tally(
                get_amounts(rows[chunk]), iter_feature_cells(chunk), n_cells
            )
            for chunk in chunks
        )
        sums, offset = reduce(np.add, partial_sums), 0
        for frontier_idx, frontier in enumerate(self.frontiers):
            frontier_sums = sums[
                :, offset : (offset := offset + len(frontier.nodes) * cells_per_leaf)
            ]
            if len(nonempty_cells := (frontier_sums[-1] > 0).nonzero()[0]):
                yield frontier_idx, Histogram(
                    nonempty_cells.astype(np.int32),
                    frontier_sums[:, nonempty_cells].copy(),
                )

    def branches(self, frontier_idx: int, agg: Rows | Histogram) -> np.ndarray:
        """Reduce step: build a frontier's subtree nodes from the aggregate merged across all shards."""
        frontier = self.frontiers[frontier_idx]
        batch = TreeBatch(self.rules, frontier.keys, frontier.levels_left)
        if frontier.is_small:
            batch.grow_out(agg)
        else:
            batch.split(np.arange(len(frontier.keys)), agg)
        return batch.nodes


class TreeBatch:
    """A batch of trees trained together. The roots are the first nodes, and thresholds are bin indices.

    A node's random ``key`` is derived from its path, so a tree is the same regardless of which task builds each part.
    """

    def __init__(
        self,
        params: GrowthParams,
        keys: np.ndarray,
        levels_left: np.ndarray | int,
        n_rows: int = 0,
    ):
        fields = {
            "key": "i8",
            "gain": "f8",
            "left": "i4",
            "root": "i4",
            "feature": "i2",
            "threshold": "u1",
        }
        counters = [("depth", "i1"), ("levels_left", "i1")]
        layout = np.dtype(
            [
                ("sums", "f8", (params.criterion.n_statistics,)),
                *fields.items(),
                *counters,
            ],
            align=True,
        )
        self.rules = params
        self.nodes = _allocate_leaves(layout, 0, len(keys))
        self.nodes["root"], self.nodes["key"], self.nodes["levels_left"] = (
            self.nodes["left"],
            keys,
            levels_left,
        )
        self.nodes["sums"][:, -1] = n_rows

    @property
    def shape(self) -> TreeStructure:
        return _build_shape(self.nodes, self.nodes["threshold"].copy())

    @property
    def is_large(self) -> np.ndarray:
        return self.nodes["sums"][:, -1] > SMALL_LEAF_ROWS

    def sweep(self, leaf_mask: np.ndarray) -> SweepPlan:
        """Plan a pass for the selected leaves. Large ones are grouped by tree, as they may share candidate features."""
        large = np.flatnonzero(leaf_mask & self.is_large)
        small = np.flatnonzero(leaf_mask & ~self.is_large)
        roots = self.nodes["root"][large]
        by_tree = (large[roots == root] for root in np.unique(roots))
        groups = [
            (leaves[chunk], False)
            for leaves in by_tree
            for chunk in get_batch_slices(len(leaves), _FRONTIER_LEAVES)
        ]
        n_rows = self.nodes["sums"][small, -1]
        groups += [
            (small[start:end], True)
            for start, end in zip(*_runs((n_rows.cumsum() - n_rows) // FRONTIER_ROWS))
        ]
        keys = self.nodes["key"]
        levels_left = self.nodes["levels_left"]
        frontiers = [
            Frontier(leaves, keys[leaves], levels_left[leaves], is_small)
            for leaves, is_small in groups
        ]
        return SweepPlan(self.rules, self.shape, frontiers)

    def bytes_per_shard(self, leaf_mask: np.ndarray, n_shards: int) -> float:
        """Estimate a shard's output size for the selected leaves: histograms for large ones, rows for small ones."""
        params = self.rules
        n_rows = self.nodes["sums"][leaf_mask, -1]
        n_cells = params.n_tried * np.minimum(params.n_bins, n_rows / n_shards)
        histogram_bytes = n_cells * (4 + 8 * params.criterion.n_statistics)
        row_bytes = n_rows / n_shards * (20 + params.n_features)
        return np.where(self.is_large[leaf_mask], histogram_bytes, row_bytes).sum()

    def graft(self, plan: SweepPlan, subtrees: dict[int, np.ndarray]) -> None:
        """Attach the subtrees built in a pass. Leaves that received no rows remain leaves."""
        node_arrays = [self.nodes]
        n_nodes = len(self.nodes)
        for frontier_idx, (leaves, *_) in enumerate(plan.frontiers):
            self.nodes["sums"][leaves], self.nodes["levels_left"][leaves] = 0, 0
            if (subtree := subtrees.get(frontier_idx)) is not None:
                node_ids = np.concatenate(
                    [leaves, n_nodes + np.arange(len(subtree) - len(leaves))]
                )
                subtree["left"] = node_ids[subtree["left"]]
                subtree["depth"] += self.nodes["depth"][leaves][subtree["root"]]
                subtree["root"] = self.nodes["root"][leaves][subtree["root"]]
                self.nodes[leaves] = subtree[: len(leaves)]
                node_arrays.append(subtree[len(leaves) :])
                n_nodes += len(node_arrays[-1])
        self.nodes = _concat_records(node_arrays)

    def trees(
        self, bin_edges: Sequence[np.ndarray]
    ) -> Iterator[tuple[TreeStructure, np.ndarray]]:
        """Yield each tree's structure, with bin indices converted to feature values, and its nodes."""
        thresholds = np.full((len(bin_edges), _MAX_BIN_INDEX + 1), np.inf)
        for row, values in zip(thresholds, bin_edges):
            row[: len(values)] = values
        order = self.nodes["root"].argsort(kind="stable")
        nodes = self.nodes.take(order)
        inverse_order = order.argsort()
        for start, end in zip(*_runs(nodes["root"])):
            values = nodes[start:end]
            values["left"] = inverse_order[values["left"]] - start
            yield _build_shape(
                values, thresholds[values["feature"], values["threshold"]]
            ), values

    def grow_out(self, rows: Rows) -> None:
        """Grow the trees to completion locally, given all rows of their roots."""
        leaves = np.arange(len(self.nodes))
        candidate_bins = None
        while len(rows.place):
            features = self.rules.tried_features(self.nodes["key"][leaves])
            if candidate_bins is None or self.rules.redraws:
                candidate_bins = self.rules.tried_bins(features, rows)
            self.split(leaves, self.rules.histogram(features, rows, candidate_bins))
            shape = self.shape._replace(depth=1)
            row_leaves, keep_mask = (
                shape.leaf_of(rows.bins, roots=gather(leaves, rows.place)),
                self.nodes["levels_left"] > 0,
            )
            active_idx = gather(keep_mask, row_leaves).nonzero()[0]
            if len(active_idx) < _COMPACTION_THRESHOLD * len(row_leaves):
                rows = Rows(
                    *(
                        gather(values, active_idx, axis)
                        for values, axis in zip((row_leaves, *rows[1:]), (0, 0, 1))
                    )
                )
                row_leaves, candidate_bins = rows.place, (
                    None
                    if self.rules.redraws
                    else gather(candidate_bins, active_idx, axis=1)
                )
            else:
                keep_mask[row_leaves] = True
            leaves, rows = keep_mask.nonzero()[0], rows._replace(
                place=gather(keep_mask.cumsum() - 1, row_leaves)
            )

    def split(self, leaves: np.ndarray, histogram: Histogram) -> None:
        """Split leaves with enough gain. With ``redraws``, others may retry on new features at the cost of a level."""
        criterion = self.rules.criterion
        nodes = self.nodes
        leaf_idx, candidate_idx, threshold, gain, left, right = _find_best_splits(
            histogram, self.rules
        )
        levels_left = nodes["levels_left"][leaves[leaf_idx]] * criterion.may_split(
            left + right
        )
        nodes["levels_left"][leaves] = 0
        leaves = leaves[leaf_idx]
        is_split = (gain > _MIN_GAIN) & (levels_left > 0)
        nodes["sums"][leaves] = (left + right).T

        parents = leaves[is_split]
        children = _allocate_leaves(nodes.dtype, len(nodes), 2 * len(parents))
        keys = nodes["key"][parents]
        nodes["feature"][parents] = self.rules.tried_features(keys)[
            candidate_idx[is_split], np.arange(len(parents))
        ]
        nodes["threshold"][parents], nodes["gain"][parents] = (
            threshold[is_split],
            gain[is_split],
        )
        nodes["left"][parents] = children["left"][::2]
        children["sums"][::2], children["sums"][1::2] = (
            left.T[is_split],
            right.T[is_split],
        )
        children["root"], children["depth"] = (
            nodes["root"][parents].repeat(2),
            nodes["depth"][parents].repeat(2) + 1,
        )
        children["levels_left"] = (levels_left[is_split] - 1).repeat(
            2
        ) * criterion.may_split(children["sums"].T)
        children["key"] = keys.repeat(2)
        if self.rules.redraws:
            children["key"] = random_keys(
                2 * children["key"] + np.arange(len(children)) % 2, "child"
            )
            nodes["key"][leaves[~is_split]] += self.rules.n_features
            nodes["levels_left"][leaves[~is_split]] = np.maximum(
                levels_left[~is_split] - 1, 0
            )
        self.nodes = _concat_records([nodes, children])


def run_pass(
    shards: Shards,
    plans: Sequence[SweepPlan],
    map_fn: Callable[[Shard], Iterator[tuple[int, int, PartialAggregate]]],
    n_totals: int = 0,
) -> list[dict]:
    """Merge the partial aggregates from all shards and return each plan's subtrees, keyed by frontier index.

    ``map_fn`` yields (plan index, frontier index, partial aggregate). Under plan index ``len(plans)`` it may yield
    ``n_totals`` additional aggregates, which are merged and returned without further processing.
    """
    key_offsets = np.cumsum(
        [0, *(len(plan.frontiers) for plan in plans), n_totals]
    ).tolist()
    plan_by_key = np.repeat(np.arange(len(plans) + 1), np.diff(key_offsets))

    def finalize(key: int, agg: PartialAggregate) -> np.ndarray | PartialAggregate:
        plan_idx = plan_by_key[key]
        return (
            plans[plan_idx].branches(key - key_offsets[plan_idx], agg)
            if plan_idx < len(plans)
            else agg
        )

    def map_shard(shard: Shard) -> Iterator[tuple[int, PartialAggregate]]:
        return (
            (key_offsets[plan_idx] + frontier_idx, agg)
            for plan_idx, frontier_idx, agg in map_fn(shard)
        )

    results: list[dict] = [{} for _ in key_offsets[1:]]
    max_bytes = sum(plan.most_bytes for plan in plans)
    for key, result in shards.aggregate(
        map_shard, finalize, key_offsets[-1], max_bytes
    ).items():
        results[plan_by_key[key]][key - key_offsets[plan_by_key[key]]] = result
    return results


def concat_samples(samples: Sequence[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Concatenate several (roots, rows, amounts) samples into one."""
    return (
        samples[0]
        if len(samples) == 1
        else tuple(np.concatenate(arrays, axis=-1) for arrays in zip(*samples))
    )


def random_keys(ids: np.ndarray, *stream: int | str) -> np.ndarray:
    return (uniform_array(ids, *stream) * 2**53).astype(np.int64)


def _find_best_splits(
    histogram: Histogram, params: GrowthParams
) -> tuple[np.ndarray, ...]:
    """Return each non-empty leaf's best split: leaf index, candidate index, bin, gain, left sums and right sums."""
    (cells, sums), criterion = histogram, params.criterion
    starts, ends = _runs(cells // params.n_bins)
    totals = np.add.reduceat(sums, starts, axis=1)
    # Subtract the previous run's total so that a single cumulative sum resets at the start of each run.
    sums[:, starts[1:]] -= totals[:, :-1]
    left = sums.cumsum(axis=1, out=sums)
    right = totals.repeat(ends - starts, axis=1)
    right -= left
    is_valid = criterion.may_be_leaf(left) & criterion.may_be_leaf(right)
    scores = (criterion.score(left) + criterion.score(right)) * is_valid

    leaf_starts = starts[:: params.n_tried]
    leaf_ends = ends[params.n_tried - 1 :: params.n_tried]
    max_indices = (
        scores
        == np.maximum.reduceat(scores, leaf_starts).repeat(leaf_ends - leaf_starts)
    ).nonzero()[0]
    best = max_indices[max_indices.searchsorted(leaf_starts)]
    # Place the threshold halfway to the next non-empty bin to leave a margin on both sides.
    threshold = (cells[best] + gather(cells, best + 1) - 1) // 2 % params.n_bins
    gain = scores[best] - criterion.score(totals[:, :: params.n_tried])
    return (
        *divmod(cells[best] // params.n_bins, params.n_tried),
        threshold,
        gain,
        left[:, best],
        right[:, best],
    )


def _allocate_leaves(layout: np.dtype, first: int, count: int) -> np.ndarray:
    leaves = np.zeros(count, layout)
    leaves["left"], leaves["threshold"] = (
        np.arange(first, first + count),
        _MAX_BIN_INDEX,
    )
    return leaves


def _concat_records(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate structured arrays as raw bytes, which is much faster in NumPy than copying field by field."""
    return np.concatenate([records.view(np.uint8) for records in arrays]).view(
        arrays[0].dtype
    )


def _build_shape(nodes: np.ndarray, thresholds: np.ndarray) -> TreeStructure:
    return TreeStructure(
        nodes["feature"].copy(),
        thresholds,
        nodes["left"].copy(),
        int(nodes["depth"].max()),
    )


def _factorize_cells(cells: np.ndarray, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique cells in ascending order and the inverse indices, like ``np.unique`` but without sorting."""
    seen = np.zeros(n_cells, bool)
    seen[cells] = True
    unique_cells = seen.nonzero()[0]
    index_by_cell = np.empty(n_cells, np.int32)
    index_by_cell[unique_cells] = np.arange(len(unique_cells), dtype=np.int32)
    return unique_cells.astype(np.int32), gather(index_by_cell, cells).astype(np.intp)


def _runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:]
