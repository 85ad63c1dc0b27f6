"""Routing of binned rows through the top levels of many trees, using one row bitmap per node."""

from functools import lru_cache

import numpy as np

from riskladder.models.trees import TreeStructure, gather

# A row's branch decisions for this many levels fit in one byte.
PATH_LEVELS = 8

_SPLIT_CACHE_SIZE = 256


class Paths:
    """Routes rows with vectorised column comparisons, which are cached and reused by trees with the same split."""

    def __init__(self, bins: np.ndarray):
        self.columns = columns = np.ascontiguousarray(bins.T)
        self._goes_right = lru_cache(_SPLIT_CACHE_SIZE)(
            lambda feature, edge: np.packbits(columns[feature] > edge)
        )

    def towards(
        self,
        leaf_mask: np.ndarray,
        structure: TreeStructure,
        root: int,
        row_mask: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes the selected rows reach within ``PATH_LEVELS``, and the row indices in ascending order.

        Rows that reach a leaf excluded by ``leaf_mask`` are dropped.
        """
        active_bitmap = np.packbits(row_mask)
        level_bitmaps = np.zeros(
            (min(structure.depth, PATH_LEVELS), len(active_bitmap)), np.uint8
        )
        node_by_path = np.zeros(2**PATH_LEVELS, np.intp)
        stack = [(root, 0, 0, active_bitmap.copy())]
        while stack:
            node, level, path, bitmap = stack.pop()
            left = int(structure.left[node])
            if left == node and not leaf_mask[node]:
                active_bitmap ^= bitmap
            elif left == node or level == PATH_LEVELS:
                node_by_path[path] = node
            else:
                right_bitmap = bitmap & self._goes_right(
                    int(structure.feature[node]), int(structure.threshold[node])
                )
                level_bitmaps[level] |= right_bitmap
                bitmap ^= right_bitmap
                stack += [
                    (left, level + 1, path, bitmap),
                    (left + 1, level + 1, path + 2**level, right_bitmap),
                ]
        paths = np.zeros(len(row_mask), np.uint8)
        for level_bitmap in level_bitmaps[::-1]:
            paths += paths
            paths += np.unpackbits(level_bitmap, count=len(paths))
        rows = np.unpackbits(active_bitmap).view(bool).nonzero()[0]
        return gather(node_by_path, gather(paths, rows)), rows
