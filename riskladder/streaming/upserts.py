"""A keyed, merge-on-read Parquet table for streaming upserts.

Each micro-batch writes its changed rows to its own partition, and readers select the latest version of each key.
Write cost therefore scales with the changes rather than the table size, and a batch replayed after a failure
simply overwrites its partition. Periodically a batch writes a full snapshot instead, and readers start from it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from riskladder.functions.frames import aggregate, union_all
from riskladder.functions.sql import column_list
from riskladder.session import temporary_settings
from riskladder.sources.storage import (
    exists,
    read_json_or_empty,
    write_json,
    write_table,
)

BATCHES_PER_SNAPSHOT = 100
_INITIAL_VERSION = -1

# Arbitrarily late data is accepted, so state never expires. RocksDB keeps it on disk instead of on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class UpsertTable:
    """A table with one row per combination of ``keys``. It can be read independently of its streaming query."""

    spark: SparkSession
    schema: str
    keys: Sequence[str]
    folder: str

    def start_with(self, rows: DataFrame) -> None:
        """Write the initial snapshot. Rows from any micro-batch take precedence over it."""
        write_table(rows, self._path(_INITIAL_VERSION))

    def first_version(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._path(_INITIAL_VERSION))

    def catch_up(self, updates: DataFrame) -> "UpsertTable":
        """Upsert a streaming aggregation's changes since the last checkpoint, blocking until it is caught up."""
        writer = updates.writeStream.outputMode("update").foreachBatch(
            self._write_batch
        )
        with _QUERY_START_LOCK, temporary_settings(self.spark, STATE_STORE_SETTINGS):
            query = writer.trigger(availableNow=True).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        if not exists(self.spark, f"{self.folder}/table"):
            return self.spark.createDataFrame([], self.schema)
        return self._latest(self._versions(self.spark))

    def _path(self, batch_no: int) -> str:
        return f"{self.folder}/table/batch_no={batch_no}"

    def _write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        spark = batch_df.sparkSession
        path = self._path(batch_no)
        batches_since_snapshot = batch_no - self._snapshot_no(spark)
        if batches_since_snapshot >= BATCHES_PER_SNAPSHOT:
            prior_df = self._versions(spark).filter(f"batch_no < {batch_no}")
            write_table(
                self._latest(
                    union_all(
                        [prior_df, batch_df.selectExpr("*", f"{batch_no}L AS batch_no")]
                    )
                ),
                path,
            )
            write_json(spark, f"{self.folder}/snapshot.json", {"batch_no": batch_no})
        elif batches_since_snapshot > 0:
            write_table(batch_df, path)
        else:
            # A replayed snapshot is already written, but the batch must still run to advance the streaming state.
            batch_df.write.format("noop").mode("append").save()

    def _snapshot_no(self, spark: SparkSession) -> int:
        """Return the latest snapshot's batch number. Without readable snapshot metadata, all batches are read."""
        return read_json_or_empty(spark, f"{self.folder}/snapshot.json").get(
            "batch_no", _INITIAL_VERSION
        )

    def _versions(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.schema(f"{self.schema}, batch_no bigint")
        return reader.parquet(f"{self.folder}/table").filter(
            f"batch_no >= {self._snapshot_no(spark)}"
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        value_cols = column_list(
            name for name in versions_df.columns if name not in (*self.keys, "batch_no")
        )
        latest_df = aggregate(
            versions_df, self.keys, f"max_by(struct({value_cols}), batch_no) AS latest"
        )
        return latest_df.selectExpr(*self.keys, "latest.*")
