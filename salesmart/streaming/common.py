"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Writes one micro-batch as partition ``batch_id`` of the table at ``path``.

    Dynamic partition overwrite replaces only that partition, so replaying a
    micro-batch after a restart leaves exactly one copy of its rows.
    """
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, so that it need not fit in memory. A provider that is already chosen stays."""
    chosen = spark.conf.get(STATE_STORE)
    if not chosen.endswith(".HDFSBackedStateStoreProvider"):
        yield
        return
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, chosen)


def started(writer: DataStreamWriter, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    """Starts a stream that ends when it has caught up, or looks for new files every ten seconds."""
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()


def run_available_now(query) -> None:
    """Waits for an available-now query to finish and surfaces its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
