"""Stratified splits, cross-validation folds, sampling and class weights.

A hash of the row key defines a pseudorandom order. Splitting that order into ranges of exact sizes requires only
the boundary hashes, which are computed with a few small aggregations. The rows are neither sorted nor shuffled.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from riskladder.config import SplitSettings
from riskladder.domain import SEED
from riskladder.functions.draws import random_int64
from riskladder.functions.frames import aggregate
from riskladder.functions.sql import bucket_index, literal, case_when
from riskladder.operators.quantiles import Distribution

SPLIT_NAMES = ("test", "validation", "train")


def count_rows_per_class(df: DataFrame, label_col: str) -> dict[int, int]:
    return dict(sorted(aggregate(df, [label_col], "count(*)").collect()))


def with_split(
    df: DataFrame,
    key_col: str,
    label_col: str,
    settings: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Add ``split_name``, assigning the configured fractions of each class, rounded, to 'test' and 'validation'."""

    def get_split_sizes(n_rows: int) -> list[int]:
        n_test = round(n_rows * settings.test_share)
        return [n_test, round((n_rows - n_test) * settings.validation_share)]

    hash_expr = random_int64("split", settings.seed, key_col)
    split_index = stratified_split_expr(
        df, hash_expr, label_col if settings.stratify else "0", get_split_sizes
    )
    return df.selectExpr("*", f"{literal(SPLIT_NAMES)}[{split_index}] AS split_name")


def with_folds(
    df: DataFrame, key_col: str, label_col: str, n_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold`` column. Within each class, fold sizes differ by at most one."""

    def get_fold_sizes(n_rows: int) -> list[int]:
        return [(n_rows + n_folds - 1 - fold) // n_folds for fold in range(n_folds - 1)]

    return df.selectExpr(
        "*",
        f"{stratified_split_expr(df, random_int64('folds', seed, key_col), label_col, get_fold_sizes)} AS fold",
    )


def with_class_weights(df: DataFrame, label_col: str) -> DataFrame:
    """Add ``class_size`` and a balanced ``weight`` that gives every class the same total weight."""
    class_counts = count_rows_per_class(df, label_col)
    size_expr = case_when(
        label_col,
        {label: f"{n_rows}L" for label, n_rows in class_counts.items()},
        "bigint(NULL)",
    )
    weight_expr = f"{sum(class_counts.values())}D / ({len(class_counts)} * class_size)"
    return df.selectExpr("*", f"{size_expr} AS class_size").selectExpr(
        "*", f"{weight_expr} AS weight"
    )


def sample(df: DataFrame, key_col: str, size: int, seed: int = SEED) -> DataFrame:
    """Sample exactly ``size`` rows (or all, if there are fewer) without replacement, numbered by ``draw_no``."""
    hashed = df.selectExpr(
        f"{random_int64('sample', seed, key_col)} AS draw", "struct(*) AS row"
    )
    sampled = (
        hashed.orderBy("draw")
        .limit(size)
        .selectExpr("sort_array(collect_list(struct(draw, row))).row AS rows")
    )
    return sampled.selectExpr("posexplode(rows)").selectExpr(
        "pos + 1 AS draw_no", "col.*"
    )


def stratified_split_expr(
    df: DataFrame,
    hash_expr: str,
    label_col: str,
    get_sizes: Callable[[int], Sequence[int]],
) -> str:
    """Return a SQL expression for the zero-based split index, dividing each class into ranges of ``hash_expr``.

    ``get_sizes`` takes the row count of a class and returns the size of every split except the last.
    """
    hashes = Distribution(
        df.selectExpr(f"{label_col} AS label", f"{hash_expr} AS hash"),
        ["hash"],
        ["label"],
    )
    end_offsets = {
        group: list(accumulate(get_sizes(summary.n_values)))
        for group, summary in hashes.summaries.items()
    }
    boundaries = hashes.values_at(
        {group: [end - 1 for end in end_offsets[group] if end] for group in end_offsets}
    )
    index_exprs = {
        group[
            1
        ]: f"{end_offsets[group].count(0)} + {bucket_index(hash_expr, boundaries[group])}"
        for group in end_offsets
    }
    return case_when(label_col, index_exprs, "0")
