"""Streaming source readers and a base class for exactly-once micro-batch jobs."""

from __future__ import annotations

import os
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimloom.sources.schemas import LEDGER, Table
from claimloom.storage.folders import Folder, Location
from claimloom.storage.scratch import materialized


def read_feed(
    spark: SparkSession,
    table: Table,
    input_dir: Location,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory, renaming columns to the library's standard names.

    Jobs also accept any other stream with the same columns.
    """
    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return table.renamed(reader.parquet(os.fspath(input_dir)))


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in a single directory.

    On restart, Spark replays the unfinished micro-batch with the same batch ID and rows. Writes
    are idempotent: tables skip batches they already contain, so no data is lost or duplicated.
    """

    feeds: ClassVar[tuple[Table, ...]] = (LEDGER,)
    """The job's streaming source tables, in the order that `start` expects them."""

    def __init__(self, spark: SparkSession, location: Location):
        self.spark = spark
        self.folder = Folder(spark, location)

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint.

        `every` is the trigger interval, e.g. '1 minute'. If omitted, the query processes all
        available data and then stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(**trigger)
            .foreachBatch(self._run_batch)
            .start()
        )

    def watch(
        self,
        input_dir: Location,
        *,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query, streaming each source table from `<input_dir>/<table name>`."""
        input_dir = Folder(self.spark, input_dir)
        streams = [
            read_feed(
                self.spark,
                table,
                input_dir / table.name,
                files_per_batch=files_per_batch,
            )
            for table in self.feeds
        ]
        return self.start(*streams, every=every)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply streaming transformations. By default, return the single input unchanged."""
        (stream_df,) = streams
        return stream_df

    @abstractmethod
    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        """Update the stored tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last committed batch."""

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so it can be scanned repeatedly in the job's own session. A stateful
        # stream's session has adaptive query execution disabled, so it cannot split skewed keys.
        with materialized(batch_df, self.spark) as materialized_df:
            self.apply(batch_id, materialized_df)
