"""Base class for incremental jobs.

Late rows must never be dropped, so state cannot be bounded by a watermark. Spark's state store also
processes each key in a single task, which a hot key such as a placeholder name or a frequently
polled URL would overload. These jobs therefore keep their state in tables and update it in
``foreachBatch`` using the batch operators.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rankcast.errors import RankcastError
from rankcast.sources.files import StoragePath
from rankcast.sources.workspace import materialize, scratch_scope
from rankcast.streaming.store import StateStore, TableSpec


class IncrementalJob(ABC):
    """Maintain tables in ``folder`` that match a batch job's output for all rows seen so far."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.store = StateStore(spark, folder)
        self._checkpoint = f"{folder}/_stream"

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a micro-batch to the data ``changes`` needs, so it never rereads the source."""
        return batch_df

    @abstractmethod
    def changes(self, batch_df: DataFrame) -> dict[TableSpec, DataFrame]:
        """Return the rows to insert or update in each table for a prepared micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last committed micro-batch."""

    def merge(self, batch_df: DataFrame, batch_id: int | None = None) -> None:
        """Apply a micro-batch atomically, skipping it if ``batch_id`` is already committed."""
        if batch_id is None or batch_id >= self.store.n_batches:
            with scratch_scope(self.spark):
                self.store.commit(
                    self.changes(materialize(self.prepare(batch_df), self.spark))
                )

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that merges available data, or runs every ``interval`` (``1 minute``)."""
        if (
            self.store.n_batches
            and not StoragePath(self.spark, self._checkpoint).exists()
        ):
            raise RankcastError(
                f"Stored batches would be confused: {self._checkpoint} is missing"
            )
        writer = stream_df.writeStream.option("checkpointLocation", self._checkpoint)
        writer = writer.trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        return writer.foreachBatch(self.merge).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Merge all data that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()
