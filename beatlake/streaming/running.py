"""Helpers for starting streaming queries and replaying static tables as streams."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from beatlake.storage.keyed import KeyedTable
from beatlake.storage.scratch import new_scratch_path

# State is unbounded without a watermark, so keep it on disk in RocksDB rather than on the heap.
# With changelog checkpointing, each micro-batch uploads only its changes.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

REPLAY_BATCHES = 3

_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming query.

    Without an ``interval`` such as ``'1 minute'``, the query processes available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start the stream, or resume it if its checkpoint exists."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _start_lock, _state_defaults(spark):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def upsert_into(
        self,
        stream_df: DataFrame,
        table: KeyedTable,
        transform_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> StreamingQuery:
        """Start a query that upserts each micro-batch. Aggregations emit only changed groups."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            latest_version = table.latest_version()
            if batch_id > latest_version:
                table.upsert(transform_batch(batch_df), batch_id)
            elif batch_id == latest_version:
                # The table committed this batch before a restart, but the state store still has to.
                batch_df.write.format("noop").mode("overwrite").save()
            else:
                raise ValueError(
                    f"{table.folder.root} is ahead of checkpoint {self.checkpoint}"
                )

        writer = stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
        return self.start(stream_df.sparkSession, writer)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving under ``path`` as a stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay_as_stream(df: DataFrame, num_batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay a static DataFrame as several micro-batches, without event-time ordering."""
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession, "feed")
    batched_df = df.withColumn(
        "delivery", F.monotonically_increasing_id() % num_batches
    )
    batched_df.write.partitionBy("delivery").parquet(path)
    num_files = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    return read_parquet_stream(
        spark, path, df.schema.toDDL(), ceil(num_files / num_batches)
    )


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset configs. A query copies the settings when it starts."""
    defaults = dict(STATE_STORE_DEFAULTS)
    # The state partition count can't change later, and the core count is only known in local mode.
    if spark.sparkContext.master.partition("[")[0] == "local":
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
