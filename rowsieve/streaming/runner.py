"""Streaming job runner and exactly-once sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowsieve.sources.store import StepStore

# Rows can arrive arbitrarily late, so state is never evicted. State that grows with the row count
# must be stored on disk rather than on the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SALT_BUCKETS_PER_KEY = 1024


@dataclass(frozen=True)
class StreamJob:
    """A ready-to-start streaming query that stores its checkpoint and output in ``folder``.

    Starting a job with a previously used folder resumes from its checkpoint.
    ``result`` reads the current output and can be called while the query is running.
    """

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]
    large_state: bool = False

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (e.g. ``"1 minute"``) or ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer.trigger(**trigger)

        # A query copies the session config at startup, so these settings can be unset afterwards.
        conf = self.spark.conf
        unset_keys = [
            key
            for key in _ROCKSDB_STATE_CONFIG
            if self.large_state and conf.get(key, None) is None
        ]
        for key in unset_keys:
            conf.set(key, _ROCKSDB_STATE_CONFIG[key])
        try:
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")
        finally:
            for key in unset_keys:
                conf.unset(key)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start().awaitTermination()
        return self.result()


def write_by_status(df: DataFrame, folder: str) -> StreamJob:
    """Write Parquet partitioned by ``status``, exactly once via the file sink's metadata log."""
    spark, path = df.sparkSession, f"{folder}/rows"
    writer = df.writeStream.format("parquet").partitionBy("status").option("path", path)
    return StreamJob(
        spark, folder, writer, lambda: spark.read.schema(df.schema).parquet(path)
    )


def write_to_store(
    stream: DataFrame, store: StepStore, commit: Callable[[str, DataFrame], None]
) -> DataStreamWriter:
    """Build an idempotent sink. ``commit`` must store each batch as a step with the given label."""

    def commit_once(batch: DataFrame, batch_id: int) -> None:
        label = f"batch {batch_id}"
        if store.steps and store.steps[-1].label == label:
            # Replayed after a restart. Skip the commit, but run the batch to rebuild the state.
            batch.write.format("noop").mode("append").save()
        else:
            commit(label, batch)

    return stream.writeStream.foreachBatch(commit_once)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate in two stages, salting the first to mitigate skew.

    On a stream, ``dropDuplicates`` alone sends all rows for a key to one task.
    """
    salted_df = stream.withColumn(
        "_slice", F.spark_partition_id() % _SALT_BUCKETS_PER_KEY
    )
    return (
        salted_df.dropDuplicates([*keys, "_slice"])
        .drop("_slice")
        .dropDuplicates(list(keys))
    )


def create_empty_df(stream: DataFrame) -> DataFrame:
    """Create an empty DataFrame with the stream's schema, as the result before the first batch."""
    return stream.sparkSession.createDataFrame([], stream.schema)
