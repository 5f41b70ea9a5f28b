"""Base class for streaming jobs.

Changes can arrive arbitrarily late and must still be processed, so no watermark could safely evict
state. Jobs therefore keep their state in stored tables instead of a state store. Each write records its
batch ID and is skipped if already committed, which makes replaying a batch after a restart idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from exportlake import sizing
from exportlake.sources.stored_table import StoredTable
from exportlake.staging import job_scope

_EMPTY_BATCH_ID = -1


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def start(self, stream_df: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the query from its last checkpoint, with a trigger such as `processingTime`."""
        writer = (
            self.prepare(stream_df)
            .writeStream.foreachBatch(self._process_tidily)
            .trigger(**trigger_options)
        )
        return writer.option(
            "checkpointLocation", f"{self.location}/checkpoint"
        ).start()

    def run(self, stream_df: DataFrame) -> DataFrame:
        """Process all data available since the last checkpoint and return the job's result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        try:
            return self.result()
        except FileNotFoundError:
            # No data has ever arrived, so process an empty batch to create the tables.
            self._process_tidily(
                sizing.create_empty_df(self.spark, self.prepare(stream_df).schema),
                _EMPTY_BATCH_ID,
            )
            return self.result()

    def table(self, name: str, by: str | None = None) -> StoredTable:
        return StoredTable(self.spark, f"{self.location}/{name}", by)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the initial stateless transformations. Only these are pushed down to the streaming source."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one prepared micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last completed micro-batch."""

    def _process_tidily(self, batch_df: DataFrame, batch_id: int) -> None:
        with job_scope(self.spark):
            self.process(batch_df, batch_id)
