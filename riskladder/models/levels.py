"""Level-wise growth of the top levels of boosted trees using histogram subtraction (Ke et al., LightGBM, 2017).

All nodes of a boosted tree use the same candidate features and gradients, so sibling histograms sum to their parent's.
The shards aggregate only the sibling with fewer rows. All sums are exact, so subtraction does not change the trees.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from riskladder.models.growth import TreeBatch, Histogram, GrowthParams
from riskladder.models.shards import SumAggregate
from riskladder.models.trees import TreeStructure, gather

# Merged histograms are cached with the model for one pass, subject to these limits on depth and cells per level.
_MAX_DEPTH, _MAX_CELLS = 5, 2**18


class LevelPlan(NamedTuple):
    """A tree batch's plan for one pass: per tree, the leaves to aggregate and a column of candidate ``features``."""

    rules: GrowthParams
    shape: TreeStructure
    frontiers: list[np.ndarray]
    features: np.ndarray

    @property
    def most_bytes(self) -> int:
        """Upper bound on a shard's output size in bytes, independent of its row count."""
        params = self.rules
        return (
            8
            * params.criterion.n_statistics
            * params.n_tried
            * params.n_bins
            * sum(map(len, self.frontiers))
        )

    def part(
        self,
        tree: int,
        columns: np.ndarray,
        leaf_idx: np.ndarray,
        rows: np.ndarray,
        stats: np.ndarray,
    ) -> SumAggregate:
        """Map step: sum ``stats`` by leaf, candidate feature and bin. ``leaf_idx`` is each row's frontier index."""
        n_bins = self.rules.n_bins
        cells_per_leaf = self.rules.n_tried * self.rules.n_bins
        n_cells = len(self.frontiers[tree]) * cells_per_leaf

        def iter_cell_indices() -> Iterator[np.ndarray]:
            offsets = (leaf_idx * cells_per_leaf).astype(np.min_scalar_type(n_cells))
            for feature in self.features[:, tree]:
                yield (gather(columns[feature], rows) + offsets).astype(np.intp)
                offsets += n_bins

        return SumAggregate(
            self.rules.criterion.tally(stats, iter_cell_indices(), n_cells)
        )

    def branches(self, _: int, merged: SumAggregate) -> np.ndarray:
        """Reduce step: reshape the merged sums to (statistic, leaf, cell)."""
        return merged.sums.reshape(
            len(merged.sums), -1, self.rules.n_tried * self.rules.n_bins
        )


class LevelwiseSplitter:
    """Splits the large leaves of a tree batch level by level, caching parent histograms for subtraction."""

    def __init__(self, tree_batch: TreeBatch):
        self.grove = tree_batch
        self._inherited: dict[int, tuple[int, np.ndarray]] = {}

    def level(self, leaves: np.ndarray) -> LevelPlan | None:
        """Plan a pass for ``leaves``. Return None if there are no leaves or the depth or cell limit is exceeded."""
        params, nodes = self.grove.rules, self.grove.nodes
        n_cells = len(leaves) * params.n_tried * params.n_bins
        if not 0 < n_cells <= _MAX_CELLS or nodes["depth"].max() > _MAX_DEPTH:
            self._inherited = {}
            return None
        selected = np.unique([self._summed_for(leaf) for leaf in leaves])
        roots = np.flatnonzero(nodes["depth"] == 0)
        frontiers = [selected[nodes["root"][selected] == root] for root in roots]
        return LevelPlan(
            params,
            self.grove.shape,
            frontiers,
            params.tried_features(nodes["key"][roots]),
        )

    def split(
        self,
        leaves: np.ndarray,
        plan: LevelPlan,
        histograms_by_tree: dict[int, np.ndarray],
    ) -> None:
        """Split ``leaves`` using the histograms aggregated for ``plan``, deriving the rest by subtraction."""
        tree_batch, histograms = self.grove, {}
        for tree, tree_histograms in histograms_by_tree.items():
            histograms |= zip(plan.frontiers[tree], tree_histograms.swapaxes(0, 1))
        for leaf in set(leaves) - set(histograms):
            sibling, parent_histogram = self._inherited[leaf]
            histograms[leaf] = parent_histogram - histograms[sibling]
        cells = np.concatenate([histograms[leaf] for leaf in leaves], axis=1)
        tree_batch.nodes["sums"][leaves] = 0
        if len(nonempty := np.flatnonzero(cells[-1] > 0)):
            tree_batch.split(
                leaves,
                Histogram(nonempty.astype(np.int32), gather(cells, nonempty, axis=1)),
            )
        tree_batch.nodes["levels_left"][leaves] = 0
        self._inherited = {
            left + side: (left + 1 - side, histograms[leaf])
            for leaf, left in zip(leaves, tree_batch.nodes["left"][leaves])
            if left != leaf
            for side in (0, 1)
        }

    def _summed_for(self, leaf: int) -> int:
        sibling, _ = self._inherited.get(leaf, (leaf, None))
        return min(
            leaf, sibling, key=lambda node: (self.grove.nodes["sums"][node, -1], node)
        )
