"""Categorical encoders. Fitted state is stored in a Spark table, so features can have any cardinality."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from riskladder.functions.frames import aggregate, unpivot_features
from riskladder.functions.sql import array, literal, quoted, case_when
from riskladder.operators.lookup import CategoryLookup
from riskladder.operators.profiling import count_categories
from riskladder.operators.windows import numbered
from riskladder.sources.storage import (
    checkpoint_frame,
    read_json,
    write_json,
    write_table,
)

# Target encoding smoothing: the row count at which a category's mean gets weight 0.5, and the sigmoid's scale.
TRUST_MIDPOINT, TRUST_SCALE = 20, 10

# Ordinal codes for categories not seen during fitting, and for null.
UNSEEN_NUMBER, NULL_NUMBER = -1, -2


@dataclass(frozen=True)
class Encoder:
    """Maps categories to numeric values. For 'onehot', the value is the index of the category's indicator column."""

    method: str
    features: list[str]
    dictionary: CategoryLookup
    unknown: float | None = None
    missing: float | None = None
    n_columns: int | None = None

    def transform(self, df: DataFrame, key_col: str) -> DataFrame:
        """Encode the fitted features present in ``df``, leaving other columns unchanged."""
        present_features = [name for name in self.features if name in df.columns]
        return self.dictionary.apply(
            df, key_col, present_features, self.unknown, self.missing
        )

    def save(self, path: str) -> None:
        lookup_df = self.dictionary.table
        write_table(lookup_df, f"{path}/categories")
        state = {
            name: value for name, value in vars(self).items() if name != "dictionary"
        }
        write_json(
            lookup_df.sparkSession,
            f"{path}/encoder.json",
            {**state, "schema": lookup_df.schema.toDDL()},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoder":
        state = read_json(spark, f"{path}/encoder.json")
        lookup_df = spark.read.schema(state.pop("schema")).parquet(f"{path}/categories")
        return cls(dictionary=CategoryLookup(lookup_df), **state)


def fit_target_encoder(
    df: DataFrame, features: Sequence[str], label_col: str
) -> Encoder:
    """Fit an encoder that maps each category to its mean label, smoothed towards the global mean (the prior).

    Rarer categories are smoothed more. Null and unseen categories are encoded as the prior.
    """
    values_df = unpivot_features(df, features, "category", [f"{label_col} AS label"])
    stats_df = checkpoint_frame(
        aggregate(
            values_df,
            ["feature", "category"],
            "count(*) AS n_rows",
            "sum(label) AS mass",
        )
    )
    ((prior,),) = stats_df.selectExpr("sum(mass) / sum(n_rows)").collect()
    weight_expr = f"(1 / (1 + exp(({TRUST_MIDPOINT} - n_rows) / {TRUST_SCALE})))"
    smoothed_mean_expr = (
        f"{weight_expr} * (mass / n_rows) + (1 - {weight_expr}) * {literal(prior)}"
    )
    lookup_df = stats_df.filter("category IS NOT NULL").selectExpr(
        "feature", "category", f"{smoothed_mean_expr} AS value", "n_rows"
    )
    return Encoder(
        "target",
        list(features),
        CategoryLookup(lookup_df),
        unknown=prior or 0.0,
        missing=prior or 0.0,
    )


def fit_ordinal_encoder(
    df: DataFrame, features: Sequence[str], key_col: str
) -> Encoder:
    """Fit an encoder that indexes each feature's categories from 1, ordered by their minimum ``key_col``."""
    values_df = unpivot_features(df, features, "category", [key_col]).filter(
        "category IS NOT NULL"
    )
    counts_df = aggregate(
        values_df,
        ["feature", "category"],
        "count(*) AS n_rows",
        f"min({key_col}) AS first_key",
    )
    indexed_df = numbered(
        checkpoint_frame(counts_df), ["feature"], ["first_key", "category"]
    )
    lookup_df = indexed_df.selectExpr(
        "feature", "category", "int(place) AS value", "n_rows"
    )
    return Encoder(
        "ordinal",
        list(features),
        CategoryLookup(lookup_df),
        unknown=UNSEEN_NUMBER,
        missing=NULL_NUMBER,
    )


def fit_standardised_ordinal_encoder(df: DataFrame, features: Sequence[str]) -> Encoder:
    """Fit an encoder that indexes each feature's categories from 0 in code point order and standardises the codes.

    Null has code -1 before standardisation. Unseen categories are encoded as 0, the mean.
    """
    codes_df = _index_sorted_categories(df, features).selectExpr(
        "*", "double(nvl2(category, place - 1, -1)) AS code"
    )
    moment_exprs = (
        f"sum(n_rows * pow(code, {power})) / sum(n_rows)" for power in (1, 2)
    )
    zscore_exprs = {
        feature: f"(code - {literal(mean)}) / {literal(math.sqrt(mean_square - mean**2))}"
        for feature, mean, mean_square in aggregate(
            codes_df, ["feature"], *moment_exprs
        ).collect()
        if mean_square > mean**2
    }
    lookup_df = codes_df.selectExpr(
        "feature",
        "category",
        f"{case_when('feature', zscore_exprs, '0D')} AS value",
        "n_rows",
    )
    return Encoder(
        "standardised_codes",
        list(features),
        CategoryLookup(lookup_df),
        unknown=0.0,
        missing=0.0,
    )


def fit_onehot_encoder(df: DataFrame, features: Sequence[str]) -> Encoder:
    """Fit a one-hot encoder that drops each feature's first category. Null is treated as the last category."""
    indexed_df = _index_sorted_categories(df, features)
    widths = dict(
        indexed_df.filter("place = 1").selectExpr("feature", "group_size - 1").collect()
    )
    *offsets, n_columns = accumulate(
        (widths.get(name, 0) for name in features), initial=0
    )
    index_expr = f"if(place = 1, NULL, int({literal(dict(zip(features, offsets)))}[feature] + place - 2))"
    lookup_df = indexed_df.selectExpr(
        "feature", "category", f"{index_expr} AS value", "n_rows"
    )
    return Encoder(
        "onehot", list(features), CategoryLookup(lookup_df), n_columns=n_columns
    )


def to_sparse_onehot(
    encoder: Encoder, encoded_df: DataFrame, key_col: str
) -> DataFrame:
    """Convert one-hot encoded rows to sparse form: the indices of the non-zero indicators, in ascending order."""
    indices_expr = f"array_compact({array(map(quoted, encoder.features))})"
    return encoded_df.selectExpr(
        key_col, f"{encoder.n_columns} AS n_columns", f"{indices_expr} AS hot_columns"
    )


def _index_sorted_categories(df: DataFrame, features: Sequence[str]) -> DataFrame:
    counts_df = checkpoint_frame(count_categories(df, features))
    return numbered(
        counts_df.selectExpr("*", "category IS NULL AS is_null"),
        ["feature"],
        ["is_null", "category"],
    )
