"""Shared storage: checkpoints, output directories, Parquet tables and small JSON files.

Paths may point to any file system that Spark can access.
"""

import json
import re
import tempfile
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 50_000


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it on the SparkContext if needed.

    On a cluster it must be configured with ``spark.checkpoint.dir``. Only local mode falls back to a
    temporary directory.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="riskladder-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return the job's subdirectory of ``output_dir``, defaulting to a unique path in the checkpoint directory."""
    if output_dir is None:
        return (
            f"{ensure_checkpoint_dir(spark)}/riskladder/{job_name}-{uuid.uuid4().hex}"
        )
    return f"{str(output_dir).rstrip('/')}/{job_name}"


def checkpoint_frame(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def broadcast_or_checkpoint(frame: DataFrame) -> DataFrame:
    """Materialise a narrow DataFrame for later joins: broadcast it if it is small, otherwise checkpoint it."""
    arrow_table = frame.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if len(arrow_table) > MAX_BROADCAST_ROWS:
        return checkpoint_frame(frame)
    return frame.sparkSession.createDataFrame(arrow_table, frame.schema).hint(
        "broadcast"
    )


def write_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, overwriting any existing output, and read it back."""
    frame.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_json_documents(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write one JSON document per row, overwriting any existing output, and read them back."""
    frame.write.mode("overwrite").partitionBy(*partition_by).json(
        path, ignoreNullFields=False
    )
    return frame.sparkSession.read.schema(frame.schema).json(path)


def stage_frame(frame: DataFrame) -> DataFrame:
    """Materialise a DataFrame as a temporary Parquet table that is deleted when the application exits.

    This is a columnar alternative to ``checkpoint_frame`` for frequently read data.
    """
    staging_dir = resolve_output_dir(frame.sparkSession, None, "stage")
    staged_df = write_table(frame, staging_dir)
    file_system, hadoop_path = resolve_hadoop_path(frame.sparkSession, staging_dir)
    file_system.deleteOnExit(hadoop_path)
    return staged_df


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write settings or fitted parameters to a single JSON file."""
    content = json.dumps(document, indent=2).encode()
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def read_json_or_empty(spark: SparkSession, path: str) -> dict:
    """Read a JSON file, returning an empty dict if it is missing or malformed, e.g. after an interrupted write."""
    try:
        return read_json(spark, path)
    except (FileNotFoundError, ValueError):
        return {}


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
