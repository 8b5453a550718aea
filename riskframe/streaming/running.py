"""Shared helpers for starting streaming queries and deduplicating redelivered messages."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskframe.runtime import is_local
from riskframe.sources.store import TableStore

# RocksDB keeps state on executor disks, off the heap; changelog checkpointing uploads only changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger options for a streaming query.

    Without an ``interval`` such as ``"1 minute"``, the query processes all available data and stops.
    """

    interval: str | None = None


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on a non-null ``key``, assuming rows with the same key are identical.

    No watermark is set because it would silently drop late rows, so the state retains every key.
    """

    # Streaming deduplication has no map-side combine, so without this step a retry storm
    # would shuffle all duplicates of a message to a single task.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[key].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_indices)

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def append_to_files(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    options: StreamOptions,
    *partition_by: str,
) -> StreamingQuery:
    """Append to the store's Parquet directory ``name``. Spark's sink log ensures exactly-once output."""
    writer = stream_df.writeStream.format("parquet").option(
        "path", f"{store.root}/{name}"
    )
    return _start_query(writer.partitionBy(*partition_by), store, name, options)


def start_update_sink(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    options: StreamOptions,
    write_batch: Callable[[DataFrame], None],
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch's updated rows in a single store transaction.

    The batch ID is committed with the tables, which makes replays after a failure idempotent.
    """
    batch_id_key = f"{name}_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.note(batch_id_key, -1):
            # Spark commits the streaming state only if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.transaction():
            write_batch(batch_df)
            store.set_note(batch_id_key, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(commit_batch)
    return _start_query(writer, store, name, options)


def _start_query(
    writer: DataStreamWriter, store: TableStore, name: str, options: StreamOptions
) -> StreamingQuery:
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", f"{store.root}/_streams/{name}"
    )
    with _state_defaults(store.spark):
        return writer.start()


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings while a query starts."""
    defaults = dict(_STATE_DEFAULTS)
    if is_local(spark):
        # Every shuffle partition opens a state store, and streams cannot coalesce small partitions.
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
