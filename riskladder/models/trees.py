"""Decision trees stored as flat arrays."""

from typing import NamedTuple

import numpy as np

# Rows are processed in batches small enough for their arrays to fit in the CPU cache.
ROWS_PER_BATCH = 2**14


class TreeStructure(NamedTuple):
    """The splits of a tree. A row goes to ``left`` if its value is at most the threshold, otherwise to ``left + 1``.

    Node 0 is the root and children are stored after their parent. A leaf points to itself.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    depth: int

    def leaf_of(
        self,
        matrix: np.ndarray,
        rows: np.ndarray | None = None,
        roots: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the leaf index for each selected row, traversing from node 0 or from the row's entry in ``roots``."""
        flat_values = matrix.ravel()
        row_offsets = (np.arange(len(matrix)) if rows is None else rows) * matrix.shape[
            1
        ]
        feature = self.feature.astype(np.intp)
        left = self.left.astype(np.intp)
        leaves = (
            np.zeros(len(row_offsets), np.intp)
            if roots is None
            else roots.astype(np.intp)
        )
        for batch in get_batch_slices(len(row_offsets)):
            node = leaves[batch]
            batch_offsets = row_offsets[batch]
            for _ in range(self.depth):
                indices = gather(feature, node)
                indices += batch_offsets
                goes_right = gather(flat_values, indices) > gather(self.threshold, node)
                np.add(gather(left, node), goes_right.view(np.uint8), out=node)
        return leaves

    @property
    def is_leaf(self) -> np.ndarray:
        return self.left == np.arange(len(self.left))


class Tree(NamedTuple):
    """A fitted tree with each node's output values, cover (the training weight reaching it) and split gain."""

    shape: TreeStructure
    value: np.ndarray
    cover: np.ndarray
    gain: np.ndarray

    def outputs(self, matrix: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
        return gather(self.value, self.shape.leaf_of(matrix, rows))

    def for_prediction(self) -> "Tree":
        """Return a copy without cover and gain, to reduce the data sent to the executors."""
        return self._replace(cover=self.cover[:0], gain=self.gain[:0])

    def gain_by_feature(self, n_features: int) -> np.ndarray:
        return np.bincount(self.shape.feature, self.gain, n_features)


def gather(values: np.ndarray, indices: np.ndarray, axis: int = 0) -> np.ndarray:
    """Select values at indices known to be valid, at a third of the cost of bounds-checked indexing."""
    return values.take(indices, axis, mode="wrap")


def get_batch_slices(n_rows: int, batch_size: int = ROWS_PER_BATCH) -> list[slice]:
    """Return slices for consecutive batches of rows, or a single empty batch if there are no rows."""
    return [
        slice(start, start + batch_size)
        for start in range(0, max(n_rows, 1), batch_size)
    ]


def normalize_to_proportions(values: np.ndarray) -> np.ndarray:
    """Divide values by their sum along the last axis, returning 0 where the sum is 0."""
    sums = values.sum(axis=-1, keepdims=True)
    return np.divide(values, sums, out=np.zeros(values.shape), where=sums > 0)
