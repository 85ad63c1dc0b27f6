"""Skew-tolerant window calculations.

A standard window processes each group in one task, which fails when a group holds a large fraction of the table.
These operators split large groups into chunks, process the chunks in parallel and propagate totals across them.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from riskladder.domain import SEED
from riskladder.functions.draws import uniform
from riskladder.functions.frames import aggregate, shuffle_join
from riskladder.functions.sql import column_list, quoted
from riskladder.session import core_count, get_shuffle_partitions

CHUNK_ROWS_SETTING = "spark.riskladder.pieceRows"
DEFAULT_CHUNK_ROWS = 100_000

# Target number of rows for a task to sort or count, used to choose the number of shuffle partitions.
TASK_ROWS = 500_000

_CHUNKS_PER_PARTITION = 16
_SAMPLED_PARTITIONS = 2048
_MIN_BOUNDARIES_PER_GROUP = 4


def split_by_group_size(
    df: DataFrame, group_cols: Sequence[str], fanout: int = 1
) -> list[tuple[DataFrame, bool]]:
    """Return ``(df, may_be_large)`` pairs: one for the small groups and one for the large groups, if any.

    Each small group is co-located in one partition, so per-group computations need no further shuffle.
    Partitions are sized for each row to expand into ``fanout`` rows.
    """
    spark = df.sparkSession
    n_partitions = _estimate_num_partitions(spark, fanout * df.count())
    keyed = df.selectExpr("*", f"struct({column_list(group_cols)}) AS group_key")
    group_sizes = aggregate(df, group_cols, "count(*) AS n_rows").filter(
        f"n_rows > {_get_chunk_rows(spark)}"
    )
    # Any group excluded by this limit is smaller than a chunk would be.
    largest_groups = group_sizes.orderBy(F.desc("n_rows")).limit(
        _get_max_chunks(spark, n_partitions)
    )
    skewed_keys = largest_groups.selectExpr(
        f"struct({column_list(group_cols)}) AS group_key"
    )
    collected_keys = skewed_keys.toArrow()
    if not len(collected_keys):
        return [(df.repartition(n_partitions, *group_cols), False)]
    broadcast_keys = F.broadcast(
        spark.createDataFrame(collected_keys, skewed_keys.schema)
    )
    return [
        (
            keyed.join(broadcast_keys, "group_key", "left_anti")
            .drop("group_key")
            .repartition(n_partitions, *group_cols),
            False,
        ),
        (keyed.join(broadcast_keys, "group_key", "left_semi").drop("group_key"), True),
    ]


def expand_and_count_in_chunks(
    df: DataFrame,
    expand: Callable,
    fanout: int,
    group_cols: Sequence[str],
    counts: Mapping[str, str],
) -> DataFrame:
    """Expand each row into ``fanout`` rows and count, per group, the rows matching each condition in ``counts``.

    Partial counts are computed on chunks of bounded size and then merged, so neither high-cardinality keys nor a
    single skewed group can overload a task. ``expand`` must preserve the ``part`` column.
    """
    n_partitions = _estimate_num_partitions(df.sparkSession, fanout * df.count())
    chunked = df.selectExpr(
        "*", f"pmod(xxhash64(*), {_CHUNKS_PER_PARTITION * n_partitions}) AS part"
    )
    count_exprs = (
        f"count_if({condition}) AS {name}" for name, condition in counts.items()
    )
    partial_counts = aggregate(
        expand(chunked.repartition(n_partitions, "part")),
        ["part", *group_cols],
        *count_exprs,
    )
    return aggregate(
        partial_counts.repartition(n_partitions, *group_cols),
        group_cols,
        *(f"sum({name}) AS {name}" for name in counts),
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    may_be_large: bool = True,
) -> DataFrame:
    """Add per-group ``running_<col>`` (including the current row) and ``total_<col>`` sums for each value column.

    ``order_cols`` sort ascending and must be unique within a group, so aggregate ties first or add a tiebreaker.
    If any group is large, the result also has ``piece``, a salt column that splits it into evenly sized chunks.
    """
    boundaries, n_partitions = (
        _sample_range_boundaries(df, group_cols, order_cols)
        if may_be_large
        else ([], 0)
    )
    if not boundaries:
        return df.selectExpr(
            "*", *_window_sum_exprs(group_cols, order_cols, value_cols)
        )

    chunked = _assign_chunks(df, [*group_cols, *order_cols], boundaries)
    keys = ["piece", *group_cols]
    repartitioned = chunked.repartition(n_partitions, *keys)
    local_totals = repartitioned.selectExpr(
        "*",
        *_window_sum_exprs(keys, order_cols, value_cols),
        f"struct({column_list(keys)}) AS piece_key",
    )
    # Only groups containing a boundary span multiple chunks, so at most two rows per boundary are broadcast.
    with_offsets = local_totals.join(
        F.broadcast(_compute_chunk_offsets(chunked, group_cols, value_cols)),
        "piece_key",
        "left",
    )
    return with_offsets.selectExpr(
        *map(quoted, chunked.columns),
        *(
            f"running_{name} + coalesce(before_{name}, 0) AS running_{name}"
            for name in value_cols
        ),
        *(
            f"coalesce(whole_{name}, total_{name}) AS total_{name}"
            for name in value_cols
        ),
    )


def numbered(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``place``, the one-based row number within each group, and ``group_size``."""
    with_counts = with_running_totals(
        df.selectExpr("*", "1L AS one"), group_cols, order_cols, ["one"]
    )
    return with_counts.selectExpr(
        *map(quoted, df.columns), "running_one AS place", "total_one AS group_size"
    )


def with_group_aggregates(
    df: DataFrame, group_cols: Sequence[str], aggs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add group-level aggregates to every row of the output of ``with_running_totals`` or ``with_salt``.

    ``aggs`` maps each output column to an aggregate function ('sum', 'min' or 'max') and its input expression.
    The group columns must not be null.
    """
    over_clause = f"OVER (PARTITION BY {column_list(group_cols)})"
    if "piece" not in df.columns:
        return df.selectExpr(
            "*",
            *(
                f"{func}({expr}) {over_clause} AS {name}"
                for name, (func, expr) in aggs.items()
            ),
        )
    keys = ["piece", *group_cols]
    partial_aggs = aggregate(
        df, keys, *(f"{func}({expr}) AS {name}" for name, (func, expr) in aggs.items())
    )
    merge_exprs = (
        f"{func}({name}) {over_clause} AS {name}" for name, (func, _) in aggs.items()
    )
    return shuffle_join(df, partial_aggs.selectExpr(*keys, *merge_exprs), keys)


def with_range_chunks(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``piece``, a chunk ID that increases with ``order_cols`` and splits large groups into contiguous ranges."""
    return _assign_chunks(
        df,
        [*group_cols, *order_cols],
        _sample_range_boundaries(df, group_cols, order_cols)[0],
    )


def with_salt(df: DataFrame, key: str) -> DataFrame:
    """Add the salt column ``piece`` by hashing ``key``, which should vary within each group."""
    salt = f"pmod(xxhash64({key}), {get_shuffle_partitions(df.sparkSession)})"
    return df.selectExpr("*", f"coalesce({salt}, 0) AS piece")


def _get_chunk_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(CHUNK_ROWS_SETTING, str(DEFAULT_CHUNK_ROWS)))


def _estimate_num_partitions(spark: SparkSession, n_rows: float) -> int:
    """Estimate the partition count for ``n_rows``. Spark never adds shuffle partitions and coalesces by compressed size."""
    return max(core_count(spark), math.ceil(n_rows / TASK_ROWS))


def _get_max_chunks(spark: SparkSession, width: int) -> int:
    return _CHUNKS_PER_PARTITION * max(width, get_shuffle_partitions(spark))


def _window_sum_exprs(
    group_cols: Sequence[str], order_cols: Sequence[str], value_cols: Sequence[str]
) -> list[str]:
    window = f"PARTITION BY {column_list(group_cols)} ORDER BY {column_list(order_cols)} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    running_exprs = [
        f"sum({name}) OVER ({window} CURRENT ROW) AS running_{name}"
        for name in value_cols
    ]
    return running_exprs + [
        f"sum({name}) OVER ({window} UNBOUNDED FOLLOWING) AS total_{name}"
        for name in value_cols
    ]


def _compute_chunk_offsets(
    chunked: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the sum of the preceding chunks and the group total for each chunk of a multi-chunk group."""
    keys = ["piece", *group_cols]
    chunk_sums = aggregate(
        chunked, keys, *(f"sum({name}) AS {name}" for name in value_cols)
    )
    cumulative_sums = chunk_sums.selectExpr(
        "*",
        *_window_sum_exprs(group_cols, ["piece"], value_cols),
        f"count(*) OVER (PARTITION BY {column_list(group_cols)}) AS n_pieces",
    )
    return cumulative_sums.filter("n_pieces > 1").selectExpr(
        f"struct({column_list(keys)}) AS piece_key",
        *(f"running_{name} - {name} AS before_{name}" for name in value_cols),
        *(f"total_{name} AS whole_{name}" for name in value_cols),
    )


def _sample_range_boundaries(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> tuple[list[str], int]:
    """Return the range boundaries for large groups, as ascending JSON sort keys, and the estimated partition count.

    The boundaries are a hash-based sample of all keys, so chunks are balanced regardless of the value distribution.
    """
    spark = df.sparkSession
    columns = column_list([*group_cols, *order_cols])
    keys = df.selectExpr(
        *map(quoted, [*group_cols, *order_cols]),
        f"{uniform('pieces', SEED, columns)} AS draw",
    )
    candidates = keys.filter(f"draw * {_get_chunk_rows(spark)} < 1").orderBy("draw")
    sample = candidates.limit(_get_max_chunks(spark, _SAMPLED_PARTITIONS)).toArrow()
    if len(sample) < _MIN_BOUNDARIES_PER_GROUP:
        return [], 0
    n_partitions = _estimate_num_partitions(
        spark, len(sample) / sample["draw"][-1].as_py()
    )
    sample = sample[: _get_max_chunks(spark, n_partitions)]
    group_boundaries = aggregate(
        spark.createDataFrame(sample, keys.schema),
        group_cols,
        f"collect_list(struct({columns})) AS cuts",
    )
    large_groups = group_boundaries.filter(f"size(cuts) >= {_MIN_BOUNDARIES_PER_GROUP}")
    ((boundaries,),) = large_groups.selectExpr(
        "transform(sort_array(flatten(collect_list(cuts))), cut -> to_json(cut))"
    ).collect()
    return boundaries, n_partitions


def _assign_chunks(df: DataFrame, key: Sequence[str], cuts: list[str]) -> DataFrame:
    """Add ``piece``, the number of boundaries at or below a row's key, by binary search with one projection per step.

    The boundaries in ``cuts`` are embedded in the plan as literals, so they are stable across task retries.
    """
    key_type = StructType([StructField(name, df.schema[name].dataType) for name in key])
    search_state = df.withColumns(
        {"sort_key": F.struct(*map(quoted, key)).cast(key_type), "passed": F.lit(0)}
    )
    for power in reversed(range(len(cuts).bit_length())):
        stride = 2**power
        midpoints = F.from_json(
            F.lit(f"[{','.join(cuts[stride - 1 :: 2 * stride])}]"), ArrayType(key_type)
        )
        in_upper_half = F.coalesce(
            F.get(midpoints, "passed") <= F.col("sort_key"), F.lit(False)
        )
        search_state = search_state.withColumn(
            "passed", 2 * F.col("passed") + in_upper_half.cast("int")
        )
    # The explode stops the optimizer from inlining the steps into one expression, which would double in size per step.
    return search_state.selectExpr(
        *map(quoted, df.columns), "explode(array(passed)) AS piece"
    )
