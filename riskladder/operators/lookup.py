"""Mapping of categories to values using lookup tables of any size."""

from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from riskladder.functions.sql import literal, quoted

MAX_INLINE_CATEGORIES = 64


class CategoryLookup:
    """A lookup table with columns ``feature``, ``category``, ``value`` and ``n_rows`` (the category's frequency).

    Each feature's most frequent categories are inlined into the query plan as literals, so low-cardinality
    features need no join and a common category never becomes a skewed join key. Only high-cardinality
    features, such as free text, are joined to the table for their remaining categories.
    """

    def __init__(self, table: DataFrame):
        self.table = table

    @cached_property
    def _frequent(self) -> dict[str, dict]:
        rank_expr = "row_number() OVER (PARTITION BY feature ORDER BY category IS NOT NULL, n_rows DESC, category)"
        ranked_df = self.table.selectExpr(
            f"{rank_expr} AS place", "feature", "category", "value"
        )
        mappings: dict[str, dict] = {}
        for row in sorted(
            ranked_df.filter(f"place <= {MAX_INLINE_CATEGORIES}").collect()
        ):
            mappings.setdefault(row.feature, {})[row.category] = row.value
        return mappings

    def apply(
        self,
        df: DataFrame,
        key_col: str,
        features: Sequence[str],
        unknown: object = None,
        missing: object = None,
    ) -> DataFrame:
        """Replace each feature's categories with their lookup values.

        Unmatched categories map to ``unknown``. Null maps to ``missing`` unless it has its own entry.
        ``key_col`` is a high-cardinality column used to salt rows that don't need the join, avoiding skew.
        """
        value_type = self.table.schema["value"].dataType.simpleString()
        select_exprs = {name: quoted(name) for name in df.columns}
        for i, feature in enumerate(features):
            inline_mapping = dict(self._frequent.get(feature, {}))
            needs_join = len(inline_mapping) == MAX_INLINE_CATEGORIES
            null_value = inline_mapping.pop(None, missing)
            feature_col = quoted(feature)
            lookup_exprs = (
                [f"try_element_at({literal(inline_mapping)}, {feature_col})"]
                if inline_mapping
                else []
            )
            if needs_join:
                lookup_exprs.append(f"rare_value_{i}")
                df = self._with_rare_values(
                    df, key_col, feature, inline_mapping, lookup_exprs[-1]
                )
            value_expr = f"if({feature_col} IS NULL, {literal(null_value)}, coalesce({', '.join([*lookup_exprs, literal(unknown)])}))"
            select_exprs[feature] = (
                f"CAST({value_expr} AS {value_type}) AS {feature_col}"
            )
        return df.selectExpr(*select_exprs.values())

    def _with_rare_values(
        self,
        df: DataFrame,
        key_col: str,
        feature: str,
        frequent_categories: Iterable,
        output_col: str,
    ) -> DataFrame:
        """Join the lookup values for rare categories. Other rows are salted by ``key_col`` to avoid skew."""
        is_rare = (
            f"{quoted(feature)} NOT IN ({', '.join(map(literal, frequent_categories))})"
        )
        salt_expr = (
            f"if({is_rare}, xxhash64({quoted(feature)}), xxhash64({quoted(key_col)}))"
        )
        salted_df = df.selectExpr(
            "*", f"{salt_expr} AS probe_salt", f"{quoted(feature)} AS probe"
        )
        entries_df = self.table.filter(f"feature = {literal(feature)}")
        lookup_df = entries_df.selectExpr(
            "xxhash64(category) AS probe_salt",
            "category AS probe",
            f"value AS {output_col}",
        )
        return salted_df.join(lookup_df, ["probe_salt", "probe"], "left").drop(
            "probe_salt", "probe"
        )


def with_class_names(
    df: DataFrame, classes_df: DataFrame, class_col: str, output_col: str = "class_name"
) -> DataFrame:
    """Add the class name for ``class_col``, defaulting to 'Class_<number>' if it is missing from ``classes_df``."""
    joined_df = df.join(
        classes_df.selectExpr(
            f"risk_class AS {class_col}", f"class_name AS {output_col}"
        ),
        class_col,
        "left",
    )
    return joined_df.selectExpr(
        *map(quoted, df.columns),
        f"coalesce({output_col}, 'Class_' || {class_col}) AS {output_col}",
    )
