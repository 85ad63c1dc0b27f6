"""Common DataFrame helpers shared across operators."""

from collections.abc import Container, Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from riskladder.functions.sql import literal, quoted


def aggregate(df: DataFrame, group_exprs: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group and aggregate a DataFrame using SQL expressions."""
    return df.groupBy(*map(F.expr, group_exprs)).agg(*map(F.expr, agg_exprs))


def unpivot_features(
    df: DataFrame,
    features: Sequence[str],
    value_col: str,
    ids: Sequence[str] = (),
    only: Container[str] | None = None,
) -> DataFrame:
    """Unpivot features to long format, returning the ``ids`` columns, ``feature`` and ``value_col``.

    ``only`` limits the output to a subset of features. Values are cast to double if ``features`` has mixed types.
    """
    cast = "" if len({df.schema[name].dataType for name in features}) == 1 else "double"
    pairs = [
        f"{literal(name)}, {cast}({quoted(name)})"
        for name in features
        if only is None or name in only
    ]
    return df.selectExpr(
        *ids, f"stack({len(pairs)}, {', '.join(pairs)}) AS (feature, {value_col})"
    )


def shuffle_join(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join two large DataFrames with a sort-merge hint to prevent a broadcast join.

    Spark estimates table size from compressed bytes, so it could otherwise collect millions of narrow rows on the
    driver.
    """
    return left.join(right.hint("merge"), on, how)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from settings or fitted statistics, so the optimizer knows its exact size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def split_features_by_type(
    df: DataFrame, features: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Split feature names into numeric and categorical lists based on the schema."""
    numeric_cols = [
        name for name in features if isinstance(df.schema[name].dataType, NumericType)
    ]
    return numeric_cols, [name for name in features if name not in numeric_cols]
