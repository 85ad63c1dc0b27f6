"""Data profiling: missing values, category frequencies, duplicates, cross-tabulations and correlations."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from riskladder.domain import BAD, GOOD, OUTCOME_NAMES
from riskladder.functions.frames import (
    aggregate,
    split_features_by_type,
    unpivot_features,
    union_all,
)
from riskladder.functions.sql import array, literal, quoted, round_half_up
from riskladder.operators.windows import (
    with_running_totals,
    with_salt,
    with_group_aggregates,
)
from riskladder.sources.storage import checkpoint_frame

OUTCOME_NAME_EXPR = f"try_element_at({literal(OUTCOME_NAMES)}, outcome) AS outcome_name"


def missing_values(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's position, type (numeric or categorical) and null count, using a single aggregation."""
    numeric_cols, _ = split_features_by_type(df, features)
    counts_df = df.selectExpr(
        "count(*) AS n_rows",
        *(f"count({quoted(name)}) AS filled_{i}" for i, name in enumerate(features, 1)),
    )
    stack_args = ", ".join(
        f"{literal(name)}, {i}, '{'numeric' if name in numeric_cols else 'categorical'}', n_rows, n_rows - filled_{i}"
        for i, name in enumerate(features, 1)
    )
    report_df = counts_df.selectExpr(
        f"stack({len(features)}, {stack_args}) AS (feature, column_no, kind, n_rows, n_missing)"
    )
    return report_df.selectExpr(
        "*", "try_divide(100D * n_missing, n_rows) AS pct_missing"
    )


def count_values(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences (``n``) of each ``value`` per ``feature`` and group, including nulls."""
    return aggregate(
        unpivot_features(df, features, "value", group_cols),
        ["feature", *group_cols, "value"],
        "count(*) AS n",
    )


def count_categories(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count the rows per ``feature`` and ``category``, including nulls."""
    return count_values(df, features).toDF("feature", "category", "n_rows")


def rank_categories(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank each feature's non-null categories by descending frequency, with their percentage of all rows."""
    counts_df = checkpoint_frame(count_categories(df, features)).selectExpr(
        "*", "-n_rows AS rarity", "bigint(category IS NOT NULL) AS named"
    )
    ranked_df = with_running_totals(
        counts_df, ["feature"], ["rarity", "category"], ["n_rows", "named"]
    )
    return ranked_df.filter("category IS NOT NULL").selectExpr(
        "feature",
        "category",
        "n_rows",
        "100D * n_rows / total_n_rows AS pct",
        "total_named AS n_categories",
        "running_named AS rank_no",
    )


def compute_modes(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's distinct count and mode (as a string), choosing the smallest value on ties."""
    return union_all(
        aggregate(
            count_values(df, same_type_features).filter("value IS NOT NULL"),
            ["feature"],
            "count(*) AS n_distinct",
            "string(min(struct(-n, value)).value) AS top_value",
            "max(n) AS top_count",
        )
        for same_type_features in split_features_by_type(df, features)
        if same_type_features
    )


def find_duplicates(df: DataFrame, key_col: str, features: Sequence[str]) -> DataFrame:
    """Return rows that duplicate all features of a row with a smaller key, with the group's smallest key and size.

    A hash of the features is shuffled instead of their values, and salting spreads large groups across tasks.
    """
    hashed_df = with_salt(
        df.selectExpr(key_col, _row_hash_expr(df, features)), key_col
    ).repartition("piece", "digest")
    grouped_df = with_group_aggregates(
        hashed_df,
        ["digest"],
        {"first_id": ("min", key_col), "group_size": ("sum", "1")},
    )
    return grouped_df.filter(
        f"group_size > 1 AND NOT {key_col} <=> first_id"
    ).selectExpr(key_col, "first_id", "group_size")


def compute_outcome_distribution(outcomes_df: DataFrame) -> DataFrame:
    """Compute the count and percentage of each outcome, and the ratio of good to bad outcomes."""
    counts_df = aggregate(outcomes_df, ["outcome"], "count(*) AS n_rows")
    n_good_expr, n_bad_expr = (
        f"sum(if(outcome = {outcome}, n_rows, 0))" for outcome in (GOOD, BAD)
    )
    totals_df = counts_df.selectExpr(
        f"struct(sum(n_rows) AS n_rows, try_divide({n_good_expr}, {n_bad_expr}) AS imbalance_ratio)"
    )
    return (
        counts_df.withColumn("overall", totals_df.scalar())
        .filter("outcome IS NOT NULL")
        .selectExpr(
            "outcome",
            OUTCOME_NAME_EXPR,
            "n_rows",
            "100D * n_rows / overall.n_rows AS pct",
            "overall.imbalance_ratio",
        )
    )


def outcome_crosstabs(labelled_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Cross-tabulate good and bad outcomes by feature value, with a total row per feature and row percentages."""
    strings_df = labelled_df.selectExpr(
        "outcome", *(f"string({quoted(name)}) AS {quoted(name)}" for name in features)
    )
    counts_df = aggregate(
        unpivot_features(strings_df, features, "category", ["outcome"]).filter(
            "category IS NOT NULL"
        ),
        ["feature", "category"],
        f"count_if(outcome = {GOOD}) AS n_good",
        f"count_if(outcome = {BAD}) AS n_bad",
    )
    stacked_df = counts_df.selectExpr(
        "* EXCEPT (category)",
        "stack(2, category, false, 'All', true) AS (category, is_total)",
    )
    return aggregate(
        stacked_df,
        ["feature", "category", "is_total"],
        "sum(n_good) AS n_good",
        "sum(n_bad) AS n_bad",
        "sum(n_good + n_bad) AS n_rows",
    ).selectExpr(
        "*", "100D * n_good / n_rows AS pct_good", "100D * n_bad / n_rows AS pct_bad"
    )


def compute_correlations(
    df: DataFrame, features: Sequence[str], target_col: str
) -> DataFrame:
    """Compute pairwise Pearson correlations among the features and target, using rows where both are non-null.

    ``<target_col>_rank`` ranks the features by their absolute correlation with the target.
    """
    columns = [*features, target_col]
    pairs = list(combinations(columns, 2))
    values_df = df.selectExpr(
        f"{array(f'double({quoted(name)})' for name in columns)} AS numbers"
    )
    pair_indices_expr = f"posexplode({literal(combinations(range(len(columns)), 2))}) AS (pair_no, places)"
    pair_values_df = values_df.selectExpr("*", pair_indices_expr).selectExpr(
        "pair_no", "numbers[places[0]] AS a", "numbers[places[1]] AS b"
    )
    correlation_expr = "try_divide(covar_pop(a, b), sqrt(var_pop(a) * var_pop(b)))"
    correlations_df = aggregate(
        pair_values_df.filter("a IS NOT NULL AND b IS NOT NULL"),
        ["pair_no"],
        "count(*) AS n_pairs",
        f"if(min(a) < max(a) AND min(b) < max(b), {correlation_expr}, NULL) AS correlation",
    )
    pair_names_df = df.sparkSession.sql(
        f"SELECT posexplode({literal(pairs)}) AS (pair_no, pair)"
    )
    rank_expr = f"row_number() OVER (PARTITION BY pair[1] ORDER BY {round_half_up('abs(correlation)')} DESC, pair_no)"
    return pair_names_df.join(correlations_df, "pair_no", "left").selectExpr(
        "pair[0] AS feature_a",
        "pair[1] AS feature_b",
        "coalesce(n_pairs, 0) AS n_pairs",
        "correlation",
        f"if(pair[1] = {literal(target_col)} AND correlation IS NOT NULL, {rank_expr}, NULL) AS {target_col}_rank",
    )


def count_scatter_points(
    df: DataFrame, x_features: Sequence[str], y_feature: str, group_col: str
) -> DataFrame:
    """Count the rows at each distinct scatter plot point of ``y_feature`` against each x feature, per group."""
    points_df = unpivot_features(
        df.filter(f"{y_feature} IS NOT NULL"),
        x_features,
        "x_value",
        [group_col, y_feature],
    )
    keys = ["feature AS x_feature", group_col, "x_value", y_feature]
    return aggregate(
        points_df.filter("x_value IS NOT NULL"), keys, "count(*) AS n_rows"
    )


def _row_hash_expr(df: DataFrame, features: Sequence[str]) -> str:
    """Build a SHA-256 row hash expression. String lengths precede the strings to keep serialisation unambiguous."""
    numeric_cols, categorical_cols = (
        list(map(quoted, names)) for names in split_features_by_type(df, features)
    )
    string_exprs = [f"string({name})" for name in categorical_cols]
    prefix_exprs = (
        f"coalesce(string({expr}), '')"
        for expr in [
            *numeric_cols,
            *(f"octet_length({string_expr})" for string_expr in string_exprs),
        ]
    )
    return f"coalesce(unhex(sha2(concat_ws(',', {', '.join([*prefix_exprs, *string_exprs])}), 256)), X'') AS digest"
