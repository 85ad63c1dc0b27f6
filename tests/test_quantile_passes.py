"""Tests that quantile refinement avoids broadcasts and is exact for integer and floating-point values."""

import numpy as np
import pytest

from riskladder.functions.frames import create_local_df
from riskladder.operators import quantiles

RANDOM_OFFSETS = np.random.default_rng(3).integers(0, 10**6, 300).tolist()
CLOSELY_SPACED_VALUES = {
    "bigint": [-(2**63) + offset for offset in [0, *RANDOM_OFFSETS]],
    "double": [1e22 * (1 + offset * 1e-13) for offset in RANDOM_OFFSETS],
    "float": [float(np.float32(0.1 + offset * 1e-10)) for offset in RANDOM_OFFSETS],
}


@pytest.mark.parametrize("kind", CLOSELY_SPACED_VALUES)
def test_closely_spaced_values_are_ranked_exactly_without_broadcast(
    spark, monkeypatch, capsys, kind
):
    values = CLOSELY_SPACED_VALUES[kind]
    original_ascending = quantiles._ascending
    ranks = [1, 70, 148]
    monkeypatch.setattr(
        quantiles,
        "_ascending",
        lambda counts_df: counts_df.explain() or original_ascending(counts_df),
    )
    df = create_local_df(
        spark,
        ((i % 2, value) for i, value in enumerate(values)),
        f"side int, amount {kind}",
    )
    groups = [("amount", 0), ("amount", 1)]
    actual = quantiles.Distribution(df, ["amount"], ["side"]).values_at(
        dict.fromkeys(groups, ranks)
    )
    assert actual == {
        group: [sorted(values[group[1] :: 2])[rank] for rank in ranks]
        for group in groups
    }
    plans = capsys.readouterr().out
    assert "bucket_no" in plans and "Broadcast" not in plans
