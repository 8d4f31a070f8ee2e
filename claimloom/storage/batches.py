"""Parquet tables written incrementally in numbered batches, each applied exactly once.

A batch is committed by an atomic folder rename, so a failure never leaves a partial batch, and
replaying a committed batch is a no-op. Each table supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from claimloom.operators.joins import semi_join
from claimloom.storage.folders import COMPRESSION, Folder, creating

_BATCH_FOLDER_PATTERN = re.compile(r"batches-(\d+)-(\d+)")


class BatchLog:
    """An append-only table that records each row's batch ID in a `batch` column."""

    fan_in = 16
    """Number of equal-span folders compacted into one, which keeps the folder count logarithmic."""

    def __init__(self, folder: Folder, schema_ddl: str):
        self.folder = folder
        self.schema = StructType.fromDDL(f"{schema_ddl}, batch bigint")

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return any(batch_id in span for span in self._spans())

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch unless it is already committed. Batch IDs must be consecutive."""
        spans = self._spans()
        if any(batch_id in span for span in spans):
            return
        if batch_id < 0 or (spans and batch_id != spans[-1].stop):
            raise ValueError(
                f"{self.folder.path}: batch {batch_id} is not the next one"
            )
        self._compact(spans)
        self._write(
            range(batch_id, batch_id + 1), df.withColumn("batch", lit(batch_id))
        )

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._read(self._spans())

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows of a single batch."""
        spans = [span for span in self._spans() if batch_id in span]
        return self._read(spans).filter(col("batch") == batch_id)

    def obsolete_folders(self) -> list[str]:
        """List the paths superseded by compaction, which the table owner may delete."""
        active_names = {_format_folder_name(span) for span in self._spans()}
        stored_names = filter(_BATCH_FOLDER_PATTERN.fullmatch, self.folder.names())
        return [
            f"{self.folder.path}/{name}"
            for name in stored_names
            if name not in active_names
        ]

    def _spans(self) -> list[range]:
        """Return the widest stored batch ID ranges in ascending order, covering all batches."""
        matches = filter(
            None, map(_BATCH_FOLDER_PATTERN.fullmatch, self.folder.names())
        )
        stored_spans = [range(int(match[1]), int(match[2]) + 1) for match in matches]
        spans: list[range] = []
        for span in sorted(stored_spans, key=lambda span: (span.start, -span.stop)):
            if not spans or span.start >= spans[-1].stop:
                spans.append(span)
        return spans

    def _compact(self, spans: list[range]) -> None:
        while len(spans) >= self.fan_in and len(spans[-self.fan_in]) == len(spans[-1]):
            spans, spans_to_merge = spans[: -self.fan_in], spans[-self.fan_in :]
            spans.append(range(spans_to_merge[0].start, spans_to_merge[-1].stop))
            self._write(spans[-1], self._still_needed(self._read(spans_to_merge)))

    def _still_needed(self, df: DataFrame) -> DataFrame:
        """Return the rows to retain during compaction."""
        return df

    def _write(self, span: range, df: DataFrame) -> None:
        with creating(self.folder / _format_folder_name(span)) as staging:
            df = df.select(*self.schema.names).to(self.schema)
            df.write.parquet(staging.path, compression=COMPRESSION)

    def _read(self, spans: Sequence[range]) -> DataFrame:
        paths = [f"{self.folder.path}/{_format_folder_name(span)}" for span in spans]
        if not paths:
            return self.folder.spark.range(0).select().to(self.schema).limit(0)
        return self.folder.spark.read.schema(self.schema).parquet(*paths)


class KeyedTable(BatchLog):
    """A merge-on-read table with upserts and deletes by key. Batches write only changed rows."""

    def __init__(self, folder: Folder, schema_ddl: str, keys: Sequence[str]):
        super().__init__(folder, f"{schema_ddl}, deleted boolean")
        self.keys = keys

    def merge(
        self, batch_id: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Apply a batch of upserts and deletes. Each key must appear only once in the batch.

        `deletes` needs only the key columns. Changes already in a single DataFrame can instead be
        passed to `append` with a `deleted` column.
        """
        changes = upserts.withColumn("deleted", lit(False))
        if deletes is not None:
            deletes = deletes.select(*self.keys, lit(True).alias("deleted"))
            changes = changes.unionByName(deletes, allowMissingColumns=True)
        self.append(batch_id, changes)

    def current(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows with their latest `batch`, optionally only for keys in `among`."""
        return self.latest(among).filter(~col("deleted")).drop("deleted")

    def current_of(self, versions: DataFrame) -> DataFrame:
        """Return the current rows in a subset of `read`, which must hold all versions of its keys."""
        return self._still_needed(versions).filter(~col("deleted")).drop("deleted")

    def latest(self, among: DataFrame | None = None) -> DataFrame:
        """Return the same rows as `current`, plus tombstones (rows marked `deleted`)."""
        versions = self.read()
        if among is not None:
            versions = semi_join(versions, among, *self.keys, match_null=True)
        return self._still_needed(versions)

    def _still_needed(self, df: DataFrame) -> DataFrame:
        # Each key has at most one version per folder, so the window partitions stay small.
        version_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("batch"))
        )
        return df.withColumn("_age", version_rank).filter(col("_age") == 1).drop("_age")


def _format_folder_name(span: range) -> str:
    return f"batches-{span.start:08d}-{span.stop - 1:08d}"
