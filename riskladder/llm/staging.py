"""Intermediate tables on shared storage that truncate lineage and survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame

from riskladder.session import get_shuffle_partitions, temporary_settings
from riskladder.sources.storage import (
    resolve_hadoop_path,
    resolve_output_dir,
    stage_frame,
    write_table,
)

# Upstream shuffle files are never read again once a table is written, so they can be cleaned up immediately.
_WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def materialize(frame: DataFrame) -> DataFrame:
    """Compute a DataFrame once and write it to a table that persists for the lifetime of the application.

    Materialize an aggregate before joining it back to its source rows; otherwise Spark can't split the join's hot keys.
    """
    with temporary_settings(frame.sparkSession, _WRITE_SETTINGS):
        return stage_frame(frame)


def materialize_bucketed(frame: DataFrame, key: str) -> DataFrame:
    """Materialize a DataFrame bucketed by ``key``, so grouping or joining on that key does not shuffle it."""
    spark = frame.sparkSession
    table_name = f"riskladder_{uuid4().hex}"
    output_dir = resolve_output_dir(spark, None, "buckets")
    n_buckets = min(
        get_shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    with temporary_settings(spark, _WRITE_SETTINGS):
        frame.write.bucketBy(n_buckets, key).saveAsTable(
            table_name, format="parquet", path=output_dir
        )
    table = spark.table(table_name)
    # This drops only the catalog entry; the DataFrame has already resolved the file location and bucket spec.
    spark.sql(f"DROP TABLE {table_name}")
    file_system, hadoop_path = resolve_hadoop_path(spark, output_dir)
    file_system.deleteOnExit(hadoop_path)
    return table


@contextmanager
def scratch(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large, short-lived DataFrame and delete its files when the ``with`` block exits."""
    output_dir = resolve_output_dir(frame.sparkSession, None, "scratch")
    file_system, hadoop_path = resolve_hadoop_path(frame.sparkSession, output_dir)
    try:
        with temporary_settings(frame.sparkSession, _WRITE_SETTINGS):
            table = write_table(frame, output_dir)
        yield table
    finally:
        file_system.delete(hadoop_path, True)
