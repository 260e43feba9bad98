"""Micro-batch execution and stream deduplication."""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame

from tensortables.sources.storage import setting

# Unless the session overrides them, use the RocksDB state store so state can exceed the heap, and
# changelog checkpointing so only changes are saved.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep only the first row for each key, no matter how late its duplicates arrive.

    No watermark is set because it would drop late rows, so the state store retains every key seen.
    """
    return stream.dropDuplicates([key])


def run(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    every_seconds: int | None,
    mode: str = "append",
) -> None:
    """Call ``process_batch(batch_df, batch_id)`` for each micro-batch until the query terminates.

    After a restart the last micro-batch may be replayed with the same id and rows.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # Materialise the whole batch so streaming state advances even if the handler skips it.
            batch_df.write.format("noop").mode("append").save()
            process_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    writer = stream.writeStream.outputMode(mode).foreachBatch(process_cached_batch)
    if every_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{every_seconds} seconds")
    spark = stream.sparkSession
    with ExitStack() as stack:
        for key, default in _STATE_DEFAULTS.items():
            stack.enter_context(setting(spark, key, spark.conf.get(key, default)))
        query = writer.option("checkpointLocation", f"{output}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
