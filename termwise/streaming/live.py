"""Helpers for streaming queries that write to stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from termwise.session import borrowed_defaults, is_single_machine
from termwise.sources.partitioned import KeyedTable

# State store defaults, applied only where the session has not set its own values.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LiveTable:
    """A table stored under `output` and the stream writer that updates it.

    The checkpoint is stored alongside the table, so a restart resumes where the last run ended.
    """

    spark: SparkSession
    output: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start the stream with a trigger such as `processingTime="1 minute"`."""
        writer = self.writer.option("checkpointLocation", f"{self.output}/checkpoint")
        # A query copies the session config on start, so the settings can be restored afterwards.
        with borrowed_defaults(
            self.spark, STATE_SETTINGS | _state_partition_settings(self.spark)
        ):
            return writer.trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def upsert_stream(
    updates: DataFrame, output: str, key: Sequence[str], partition: str | None = None
) -> LiveTable:
    """Store a streaming aggregate by upserting only the keys that changed in each micro-batch.

    Rows hold the complete new value for each key, so replaying a batch on restart is idempotent.
    """
    spark = updates.sparkSession
    table = KeyedTable(spark, f"{output}/table", key, partition)
    writer = updates.writeStream.foreachBatch(lambda batch, _: table.upsert(batch))
    return LiveTable(spark, output, writer.outputMode("update"), table.read)


@contextmanager
def computed_once(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch for reuse within the block. Partitions lost with an executor are recomputed."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def _state_partition_settings(spark: SparkSession) -> dict[str, str]:
    """Use one state partition per core on a single machine, since AQE cannot coalesce them."""
    num_cores = str(spark.sparkContext.defaultParallelism)
    return (
        {"spark.sql.shuffle.partitions": num_cores} if is_single_machine(spark) else {}
    )
