"""Corpus table readers and the row key helpers shared by operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskladder.session import ensure_parallelism
from riskladder.sources.tables import get_table_path

NULL_ID_RANK = 2**63 - 1
ROW_KEY_COLUMNS = ["rank", "variant"]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``embeddings`` or ``pages`` with enough partitions to use every core."""
    return ensure_parallelism(spark.read.parquet(get_table_path(data_dir, name)))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``quality`` and ``toxic`` labels for the annotated subset of documents."""
    return spark.read.parquet(get_table_path(data_dir, "labels"))


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def id_to_rank(column: str) -> Column:
    """Convert an id to a non-null numeric sort key. Null ids sort last."""
    return F.coalesce(F.col(column).cast("long"), F.lit(NULL_ID_RANK))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` as UTF-8 bytes, and the ``ROW_KEY_COLUMNS`` used to join results back to their rows.

    ``variant`` is a text hash that distinguishes different texts with the same id or a null id.
    """
    return documents.select(
        "doc_id",
        id_to_rank("doc_id").alias("rank"),
        F.xxhash64(text_or_empty()).alias("variant"),
        text_or_empty().cast("binary").alias("text"),
    )


def nest_row(df: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with an operator's intermediate columns."""
    return df.select(F.struct("*").alias("row"))


def unnest_row(df: DataFrame, *result_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_columns``, which replace fields of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(F.col("row").getField(name).alias(name) for name in names), *result_columns
    )
