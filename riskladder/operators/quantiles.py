"""Exact and approximate quantiles.

Spark's exact ``percentile`` holds all distinct values of a group in one task, and a sort shuffles every row.
This module only counts values per bucket. The counts locate the bucket containing a target rank, and further
passes subdivide only that bucket until the rank's value is known. This takes two or three scans at any data size.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from riskladder.functions.frames import aggregate, unpivot_features
from riskladder.functions.sql import array, literal, quoted

QUARTILES = (25, 50, 75)

# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY, well within the documented bound of 0.001.
SKETCH_ACCURACY = 4000

# The initial buckets are log-scaled, so a few thousand cover any feature without knowing its range in advance.
_INITIAL_BUCKET_EXPR = "signum(value) * floor(128 * log1p(abs(double(value))))"
_PARTS_PER_BUCKET = 8192
_BUCKET_AGGREGATES = ("min(value) AS low", "max(value) AS high", "count(*) AS n")

# A feature name, followed by the values of the grouping columns.
GroupKey = tuple


class SummaryStats(NamedTuple):
    n_values: int
    n_nulls: int
    mean: float
    squared_deviations: float
    minimum: float
    maximum: float


class _Bucket(NamedTuple):
    """A range of values from ``low`` to ``high``, covering ranks ``first`` to ``last`` inclusive."""

    low: float
    high: float
    first: int
    last: int

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank`` if the bucket's bounds determine it, otherwise None."""
        if rank == self.first or self.low == self.high:
            return self.low
        return self.high if rank == self.last else None


class Distribution:
    """The distribution of numeric features over a small number of groups, such as outcomes or classes.

    NaN is treated as null. ``summaries`` has an entry for each group with a non-null value. The input is
    rescanned on every pass, so checkpoint it first if it is expensive to compute.
    """

    def __init__(
        self, df: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
    ):
        self._frame = df
        self._features = features
        self._by = group_cols
        values_df = unpivot_features(df, features, "value", group_cols)
        keys = [
            "feature",
            *group_cols,
            f"nanvl({_INITIAL_BUCKET_EXPR}, NULL) AS bucket",
        ]
        stats_df = aggregate(
            values_df,
            keys,
            *_BUCKET_AGGREGATES,
            "avg(value) AS mean",
            "var_pop(value) AS variance",
        )
        null_counts: Counter = Counter()
        bucket_rows: dict[GroupKey, list[dict]] = {}
        for row in _ascending(stats_df):
            group = tuple(row[name] for name in ("feature", *group_cols))
            if row["bucket"] is None:
                null_counts[group] = row["n"]
            elif None not in group:
                bucket_rows.setdefault(group, []).append(row)
        self.summaries = {
            group: _merge_bucket_stats(rows, null_counts[group])
            for group, rows in sorted(bucket_rows.items())
        }
        self._buckets = {
            group: _rank_buckets(rows, first=0) for group, rows in bucket_rows.items()
        }

    def percentiles(self, percents: Sequence[int]) -> dict[GroupKey, list[float]]:
        """Compute each group's exact percentiles using linear interpolation."""
        positions = {
            group: [
                divmod(percent * (summary.n_values - 1), 100) for percent in percents
            ]
            for group, summary in self.summaries.items()
        }
        ranks = {
            group: [
                rank + offset
                for rank, remainder in group_positions
                for offset in (0, remainder > 0)
            ]
            for group, group_positions in positions.items()
        }
        return {
            group: [
                float(lower) + (float(upper) - float(lower)) * (remainder / 100)
                for lower, upper, (_, remainder) in zip(
                    values[::2], values[1::2], positions[group]
                )
            ]
            for group, values in self.values_at(ranks).items()
        }

    def values_at(
        self, ranks: Mapping[GroupKey, Sequence[int]]
    ) -> dict[GroupKey, list[float]]:
        """Return the values at the given zero-based ranks in each group's ascending order."""
        buckets = {
            (group, rank): _find_bucket_by_rank(self._buckets[group], rank)
            for group in ranks
            for rank in ranks[group]
        }
        while unresolved := {
            key: bucket
            for key, bucket in buckets.items()
            if bucket.value_at(key[1]) is None
        }:
            sub_buckets = self._divided(
                sorted({(group, bucket) for (group, _), bucket in unresolved.items()})
            )
            buckets |= {
                (group, rank): _find_bucket_by_rank(sub_buckets[group, bucket], rank)
                for (group, rank), bucket in unresolved.items()
            }
        return {
            group: [buckets[group, rank].value_at(rank) for rank in ranks[group]]
            for group in ranks
        }

    def _divided(
        self, buckets: list[tuple[GroupKey, _Bucket]]
    ) -> dict[tuple[GroupKey, _Bucket], list[_Bucket]]:
        """Split the given buckets into equal-width sub-buckets in one pass, reading only the required features."""
        required_features = {group[0] for group, _ in buckets}
        values_df = unpivot_features(
            self._frame, self._features, "value", self._by, only=required_features
        )
        ranges_expr = _group_buckets_expr(
            ["feature", *self._by],
            buckets,
            values_df.schema["value"].dataType.simpleString(),
        )
        in_range_df = values_df.selectExpr("value", f"inline({ranges_expr})").filter(
            "value >= start AND value <= stop"
        )
        sub_bucket_expr = (
            f"floor((value - start) / (stop - start) * {_PARTS_PER_BUCKET})"
        )
        sub_bucket_rows: dict[int, list[dict]] = {}
        for row in _ascending(
            aggregate(in_range_df, ["bucket_no", sub_bucket_expr], *_BUCKET_AGGREGATES)
        ):
            sub_bucket_rows.setdefault(row["bucket_no"], []).append(row)
        sub_buckets = {
            key: _rank_buckets(sub_bucket_rows.get(bucket_no, []), key[1].first)
            for bucket_no, key in enumerate(buckets)
        }
        if any(
            not children or children[-1].last != parent.last
            for (_, parent), children in sub_buckets.items()
        ):
            raise RuntimeError("the rows changed between two passes")
        return sub_buckets


def percentiles(
    df: DataFrame, features: Sequence[str], percents: Sequence[int]
) -> dict[str, list[float]]:
    """Compute exact percentiles for each feature that has non-null values."""
    return {
        feature: values
        for (feature,), values in Distribution(df, features)
        .percentiles(percents)
        .items()
    }


def approx_percentiles_expr(value_expr: str, percents: Iterable[int]) -> str:
    """Build an aggregate that estimates percentiles in one pass and fixed memory, within 0.001 relative rank error."""
    return f"percentile_approx({value_expr}, {literal([percent / 100 for percent in percents])}, {SKETCH_ACCURACY})"


def _group_buckets_expr(
    keys: Sequence[str], buckets: list[tuple[GroupKey, _Bucket]], kind: str
) -> str:
    """Build an expression that returns the numbered bucket ranges for a row's group.

    The ranges are inlined as literals, because a broadcast allocates a whole memory page regardless of row count.
    """
    ranges: dict[str, list[str]] = {}
    for bucket_no, (group, bucket) in enumerate(buckets):
        condition = " AND ".join(
            f"{quoted(key)} = {literal(value)}" for key, value in zip(keys, group)
        )
        start, stop = (
            f"CAST({literal(str(bound))} AS {kind})"
            for bound in (bucket.low, bucket.high)
        )
        ranges.setdefault(condition, []).append(
            f"struct({bucket_no} AS bucket_no, {start} AS start, {stop} AS stop)"
        )
    return f"CASE {' '.join(f'WHEN {condition} THEN {array(structs)}' for condition, structs in ranges.items())} END"


def _ascending(counted: DataFrame) -> list[dict]:
    return counted.toArrow().sort_by("low").to_pylist()


def _merge_bucket_stats(counted: list[dict], n_nulls: int) -> SummaryStats:
    counts, means, variances = (
        np.array([row[name] for row in counted]) for name in ("n", "mean", "variance")
    )
    n_values = int(counts.sum())
    minimum = counted[0]["low"]
    maximum = counted[-1]["high"]
    if minimum == maximum:
        return SummaryStats(n_values, n_nulls, float(minimum), 0.0, minimum, maximum)
    mean = float(counts @ means / n_values)
    return SummaryStats(
        n_values,
        n_nulls,
        mean,
        float(counts @ (variances + (means - mean) ** 2)),
        minimum,
        maximum,
    )


def _rank_buckets(counted: list[dict], first: int) -> list[_Bucket]:
    start_ranks = accumulate((row["n"] for row in counted), initial=first)
    return [
        _Bucket(row["low"], row["high"], start, start + row["n"] - 1)
        for row, start in zip(counted, start_ranks)
    ]


def _find_bucket_by_rank(buckets: list[_Bucket], rank: int) -> _Bucket:
    return buckets[bisect_right(buckets, rank, key=lambda bucket: bucket.first) - 1]
