"""Helpers for reading tables as streams and running streaming queries with a `foreachBatch` sink."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidebook.schemas import TableSchema
from tidebook.sources import files
from tidebook.sources.warehouse import Warehouse

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_stream(
    spark: SparkSession,
    path: str,
    table: TableSchema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream with the table's schema."""
    path = str(path)
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so build a glob that matches only this file.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(table.ddl)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its micro-batch writer. Offsets and state are checkpointed in the warehouse."""

    name: str
    warehouse: Warehouse
    stream: DataFrame
    store_batch: Callable[[DataFrame, int], None]
    output_mode: str = "append"

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._start(availableNow=True).awaitTermination()

    def start(self, trigger_interval: str = "1 minute") -> StreamingQuery:
        """Process new data every `trigger_interval` until the returned query is stopped."""
        return self._start(processingTime=trigger_interval)

    def _start(self, **trigger: bool | str) -> StreamingQuery:
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store_batch)
            .trigger(**trigger)
        )
        with _use_rocksdb_state_store(self.stream.sparkSession):
            return writer.start(
                checkpointLocation=self.warehouse.path(f"_checkpoints/{self.name}")
            )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless a provider is already configured.

    Spark's default state store uses the executor heap, which cannot hold the keys of all ledger rows.
    """
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
