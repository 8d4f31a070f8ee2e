"""Intermediate tables materialized to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from claimloom.storage.folders import COMPRESSION, Folder, Location, ManagedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """Return the session's checkpoint folder.

    It must be configured except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    location = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not location:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimloom-"))
        location = sc.getCheckpointDir()
    return Folder(spark, location)


def resolve_output_folder(
    spark: SparkSession, location: Location | None = None
) -> Folder:
    """Return the output folder at `location`, defaulting to a new one in the checkpoint folder.

    Each job writes to its own subfolder and leaves the other contents untouched.
    """
    if location is None:
        return ManagedFolder(get_checkpoint_folder(spark), "claimloom-result")
    return Folder(spark, location)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a Parquet table that is deleted on application exit, and read it back.

    This computes the rows once, truncates lineage, and gives downstream steps column pruning and
    accurate size statistics for join planning.
    """
    folder = ManagedFolder(
        get_checkpoint_folder(rows.sparkSession), "claimloom-scratch"
    )
    folder.remove_at_exit()
    return _materialize_to_parquet(rows, folder)


@contextmanager
def materialized(
    rows: DataFrame, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of a `with` block, so long-running jobs free the space.

    Pass `spark` to read the copy in a different session from the one `rows` belongs to.
    """
    folder = ManagedFolder(
        get_checkpoint_folder(spark or rows.sparkSession), "claimloom-scratch"
    )
    try:
        yield _materialize_to_parquet(rows, folder, COMPRESSION)
    finally:
        folder.remove()


def _materialize_to_parquet(
    rows: DataFrame, folder: Folder, compression: str | None = None
) -> DataFrame:
    path = f"{folder.path}/rows"
    rows.write.parquet(path, compression=compression)
    return folder.spark.read.schema(rows.schema).parquet(path)
