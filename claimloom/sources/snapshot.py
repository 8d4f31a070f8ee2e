"""Snapshots of the ten billing tables, so that all downstream jobs read the same data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from claimloom.sources.schemas import TABLES
from claimloom.sources.tables import (
    BillingTables,
    Source,
    TableReader,
    open_tables,
    resolve_reader,
)
from claimloom.storage.folders import Folder, Location, creating

COMPLETE_MARKER = "_COMPLETE"


class IncompleteSnapshotError(RuntimeError):
    """Raised when a snapshot is opened before all its tables have been written."""


def create_snapshot(
    spark: SparkSession, source: Location | TableReader, snapshot_path: Location
) -> BillingTables:
    """Copy the source tables unchanged into a snapshot folder and open the snapshot.

    Each table is written atomically, and existing tables are skipped. Rerunning therefore resumes
    an interrupted snapshot and is a no-op on a complete one.
    """
    reader = resolve_reader(source)
    folder = Folder(spark, snapshot_path)
    for table in TABLES:
        target = folder / f"{table.name}.parquet"
        if not target.exists():
            with creating(target) as staging:
                reader.read(spark, table).write.parquet(staging.path)
    (folder / COMPLETE_MARKER).touch()
    return open_snapshot(spark, folder)


def open_snapshot(spark: SparkSession, snapshot_path: Location) -> BillingTables:
    """Open a snapshot, raising `IncompleteSnapshotError` if its completion marker is missing."""
    folder = Folder(spark, snapshot_path)
    if not (folder / COMPLETE_MARKER).exists():
        raise IncompleteSnapshotError(folder.path)
    return open_tables(spark, folder)


def table_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Count total and distinct rows per table, to reconcile a copy with its source."""
    tables = open_tables(spark, source).preload()
    row_counts = [
        tables.raw(table)
        .groupBy(*table.schema.names)
        .count()
        .select(
            lit(table.name).alias("table_name"),
            coalesce(F.sum("count"), lit(0)).alias("row_count"),
            count("*").alias("distinct_rows"),
        )
        for table in TABLES
    ]
    return reduce(DataFrame.unionByName, row_counts)
