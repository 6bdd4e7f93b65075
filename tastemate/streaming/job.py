"""Base class and helpers for checkpointed streaming jobs with exactly-once table writes.

On restart, Spark replays the last micro-batch with the same batch ID. Batch ``n`` is written as version ``n + 1``
of the job's tables, which skip versions already committed, so a restart neither loses nor duplicates rows.

No job sets a watermark: a rating can arrive a year late and must still count. State therefore grows with the
number of distinct keys, so it is stored off-heap in RocksDB unless the session configures a state store provider.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tastemate.operators.frames import alias_columns
from tastemate.sources.scratch import materialize, new_folder, scratch_scope
from tastemate.sources.versioned import KeyedTable

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_stream_start_lock = Lock()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily set defaults for unset config keys. A streaming query copies the session config when it starts."""
    with _stream_start_lock:
        missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in missing_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``folder``. Reuse the folder to resume the job."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark, self.folder = spark, folder or new_folder(
            spark, type(self).__name__
        )

    def prepare(self) -> None:
        """Load initial data into any uninitialized tables. By default, tables start empty."""
        return

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, whose state is managed by Spark."""
        return stream_df

    @abstractmethod
    def commit(self, batch_df: DataFrame, version: int) -> None:
        """Write a micro-batch to the tables as ``version``. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result of all committed micro-batches."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"1 minute"``, or with ``availableNow`` if omitted."""
        self.prepare()
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._take)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with _temporary_conf_defaults(self.spark, _ROCKSDB_STATE_CONF):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so its stateful operators run only once, and read it back in a session with AQE enabled.
        with scratch_scope(self.spark):
            self.commit(materialize(batch_df, reader=self.spark), batch_id + 1)


def merge_running_totals(
    table: KeyedTable, rows: DataFrame, version: int, **aggregates: Column
) -> None:
    """Merge ``rows`` into a table of running totals. The ``aggregates`` must support re-aggregating their output."""
    delta_df = materialize(rows.groupBy(*table.keys).agg(*alias_columns(**aggregates)))
    existing_df = table.read(near=delta_df).join(delta_df, table.keys, "left_semi")
    table.update(
        delta_df.unionByName(existing_df)
        .groupBy(*table.keys)
        .agg(*alias_columns(**aggregates)),
        version,
    )
