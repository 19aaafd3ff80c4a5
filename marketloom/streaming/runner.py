"""Run a checkpointed streaming query with a ``foreachBatch`` sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from marketloom.runtime import briefly_set, temporary_results

# Without a watermark, state outgrows the heap, so keep it in RocksDB and upload only a changelog per micro-batch.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None = None,
) -> None:
    """Stream ``df`` in update mode to ``write_batch``, which must be idempotent if the last micro-batch is replayed.

    Without an ``interval``, process all available data and return; otherwise keep triggering at that interval.
    DataFrames materialized during a micro-batch are deleted when it ends, so a long-running stream does not fill the
    shared directory.
    """

    def write_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_results(batch_df.sparkSession):
            write_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output}/progress")
        .trigger(**trigger)
    )
    with briefly_set(df.sparkSession, _ROCKSDB_STATE_STORE_CONF):
        query = writer.foreachBatch(write_with_cleanup).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
