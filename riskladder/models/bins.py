"""Feature binning: candidate split thresholds for trees, computed from histograms over all rows."""

import numpy as np
from pyspark.sql import DataFrame

from riskladder.functions.frames import aggregate
from riskladder.functions.sql import literal

# Values are counted in buckets that are fine-grained on both a linear and a logarithmic scale.
_CELLS_PER_RANGE = 4096
_LOGARITHMIC_CELL = "signum(col) * floor(128 * log1p(abs(col)))"

# Safety factor for the estimation error of approx_count_distinct.
_ESTIMATE_MARGIN = 2


def bin_edges(examples: DataFrame, max_bins: int) -> list[np.ndarray]:
    """Return the ascending upper bin edges for each of the ``features``, excluding the last bin.

    Each distinct value gets its own bin if there are at most ``max_bins``. Otherwise the bins are approximately
    equal-frequency, and a value frequent enough to fill a bin gets an edge on both sides, so that rare adjacent
    values aren't merged with it.
    """
    values_df = examples.selectExpr("posexplode(features)")
    ranges = sorted(
        aggregate(
            values_df, ["pos"], "min(col)", "max(col)", "approx_count_distinct(col)"
        ).collect()
    )
    lows = literal([low / _CELLS_PER_RANGE for _, low, _, _ in ranges])
    widths = literal(
        [
            high / _CELLS_PER_RANGE - low / _CELLS_PER_RANGE or 1.0
            for _, low, high, _ in ranges
        ]
    )
    is_low_cardinality = literal(
        [n_distinct <= _ESTIMATE_MARGIN * max_bins for *_, n_distinct in ranges]
    )
    linear_bucket = f"floor((col / {_CELLS_PER_RANGE} - {lows}[pos]) / {widths}[pos] * {_CELLS_PER_RANGE})"
    bucket = (
        f"if({is_low_cardinality}[pos], col, {linear_bucket} + {_LOGARITHMIC_CELL})"
    )
    counts_df = aggregate(
        values_df, ["pos", bucket], "max(col) AS high", "count(*) AS n"
    ).select("pos", "high", "n")
    buckets = counts_df.toArrow().sort_by([("pos", "ascending"), ("high", "ascending")])
    feature_offsets = np.flatnonzero(np.diff(buckets["pos"].to_numpy())) + 1
    by_feature = zip(
        *(np.split(buckets[name].to_numpy(), feature_offsets) for name in ("high", "n"))
    )
    return [
        upper_bounds[_find_bin_boundaries(counts, max_bins)]
        for upper_bounds, counts in by_feature
    ]


def _find_bin_boundaries(counts: np.ndarray, max_bins: int) -> np.ndarray:
    """Return the boundary bucket indices for the smallest bin size that yields at most ``max_bins`` bins."""
    if len(counts) <= max_bins:
        return np.arange(len(counts) - 1)
    cumulative_counts = counts.cumsum()

    def get_boundaries(bin_size: int) -> np.ndarray:
        is_heavy_hitter = counts >= bin_size
        is_full = np.diff(cumulative_counts // bin_size, prepend=0) > 0
        return np.flatnonzero(is_full[:-1] | is_heavy_hitter[1:])

    low, high = 1, cumulative_counts[-1] + 1
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (low, mid) if len(get_boundaries(mid)) < max_bins else (mid, high)
    return get_boundaries(high)
