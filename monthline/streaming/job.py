"""Base classes for streaming jobs, each with a folder, a checkpoint and a result table.

No job sets a watermark, because publishers revise months that are years old and late data must
never be dropped. Each result is built from operations that do not depend on arrival order.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from monthline.session import changed_settings, task_count
from monthline.sources.tables import ParquetTable
from monthline.storage import checkpoint

# Defaults the session can override. Use RocksDB, as state without a watermark outgrows the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``folder``, on shared storage."""

    spark: SparkSession
    folder: str

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def table(self) -> ParquetTable:
        """Open a new handle to the result table."""

    def result(self) -> DataFrame:
        """Read the current contents of the result table."""
        return self.table().read()

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query. By default, process all available data and then stop."""
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        spark = stream.sparkSession
        session_conf = spark.conf.getAll
        settings = {
            name: session_conf.get(name, value)
            for name, value in STATE_SETTINGS.items()
        }
        settings["spark.sql.shuffle.partitions"] = task_count(spark)
        # A streaming query copies the session config at startup, so it can be restored afterwards.
        with changed_settings(spark, settings):
            return writer.trigger(**trigger or {"availableNow": True}).start()


class AggregateJob(StreamJob):
    """A streaming aggregation whose updated rows are upserted into a table.

    The rows hold totals rather than deltas, so writing a micro-batch is idempotent.
    """

    key: ClassVar[list[str]]

    @abstractmethod
    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Aggregate all rows received so far."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.aggregate(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.upsert)
        )

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.table()
        with table.bounded_tasks():
            table.replace(checkpoint(batch_df), self.key, batch_id=batch_id)


def is_batch_committed(table: ParquetTable, batch_id: int) -> bool:
    """Return whether a micro-batch is already committed. Spark may replay one after a restart."""
    last_batch_id = table.progress("batch_id")
    return last_batch_id is not None and last_batch_id >= batch_id
