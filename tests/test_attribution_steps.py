"""Test that SHAP values for large batches are computed in small chunks and match single-row results."""

import tracemalloc

import numpy as np
import pytest

from riskladder.models import shapley


@pytest.mark.parametrize("depth", [6, 9])
def test_batch_contributions_use_bounded_memory(depth):
    rng, shape = np.random.default_rng(0), (70, depth)
    low = rng.normal(size=shape) - 1
    shares = rng.random(shape)
    matrix = rng.normal(size=(20_000, 8))
    paths = shapley._LeafPaths(
        rng.integers(0, 8, shape), low, low + 2, shares, rng.normal(size=70)
    )
    tracemalloc.start()
    contributions = shapley._compute_contributions(paths, matrix)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 20 * matrix.nbytes
    assert np.array_equal(
        contributions[-1:], shapley._compute_contributions(paths, matrix[-1:])
    )

    values = matrix[:500, paths.feature]
    leaf_mask = ((values > paths.low) & (values <= paths.high)).all(axis=2)
    assert contributions[:500].sum(axis=1) == pytest.approx(
        (leaf_mask - shares.prod(axis=1)) @ paths.value
    )
