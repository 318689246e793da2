"""Base class and helpers for reading table folders as streams and running checkpointed queries."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fairlead.sources.readers import Tables, load_tables
from fairlead.sources.schemas import SCHEMAS
from fairlead.storage import folders
from fairlead.storage.keyed_table import KeyedTable

# Approximate micro-batch size per table when processing a backlog.
BYTES_PER_BATCH = 2**38

# State grows unbounded without a watermark, so store it on disk rather than on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_streams(
    spark: SparkSession,
    folder: str,
    table_names: tuple[str, ...],
    required_columns: tuple[str, ...] = (),
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> dict[str, DataFrame]:
    """Read the tables in a Parquet folder as streams that pick up newly added files.

    Raises:
        SourceError: If a table or a required column is missing. This avoids streaming nulls.
    """
    load_tables(spark, folder, table_names, required_columns)
    # The braces make the path a glob pattern, which can match a single file or a folder.
    return {
        name: spark.readStream.schema(SCHEMAS[name].ddl)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(folders.child(folders.glob_escape(str(folder)), f"{{{name}.parquet}}"))
        for name in table_names
    }


class StreamJob(ABC):
    """Base class for streaming jobs that store their results and checkpoints in one folder."""

    #: The tables that the job reads as streams.
    streamed: tuple[str, ...]
    #: The on-demand columns that the job requires from those tables.
    needs: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, streams: Tables) -> dict[str, DataStreamWriter]:
        """Return the stream writers by query name, with no checkpoint location or trigger set."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the latest completed micro-batch."""

    def start(self, streams: Tables, **trigger: object) -> list[StreamingQuery]:
        """Start the queries with a trigger, such as ``processingTime="1 minute"``."""
        with _use_default_settings(self.spark, _STATE_STORE_SETTINGS):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=folders.child(self.folder, "checkpoints", name)
                )
                for name, writer in self.writers(streams).items()
            ]

    def catch_up(self, source_folder: str) -> DataFrame:
        """Process all data added to a Parquet folder since the checkpoint and return the result."""
        streams = read_streams(self.spark, source_folder, self.streamed, self.needs)
        queries = self.start(streams, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def table(
        self, name: str, schema: str, *keys: str, **options: object
    ) -> KeyedTable:
        """Return a keyed table stored in the job's folder."""
        return KeyedTable(
            self.spark, folders.child(self.folder, name), schema, keys, **options
        )


def for_each_update(
    aggregated_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    target: KeyedTable,
) -> DataStreamWriter:
    """Build an update-mode writer that processes each batch not yet applied to ``target``."""

    def process_batch_idempotently(updates: DataFrame, batch_id: int) -> None:
        if target.has_applied(batch_id):
            # A replayed batch must still run, since that is what commits the stream's state.
            updates.write.format("noop").mode("append").save()
        else:
            process_batch(updates, batch_id)

    return aggregated_df.writeStream.outputMode("update").foreachBatch(
        process_batch_idempotently
    )


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. Queries retain their startup config."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
