"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from claimloom.storage.folders import ManagedFolder
from claimloom.storage.scratch import get_checkpoint_folder

BATCH_BYTES = 2 * 2**20
ARCHIVE = "claimloom-library.zip"

BatchFunction = Callable[[pa.BinaryArray], pa.Array]

_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    package = Path(__file__).parents[1]
    with _ship_lock:
        already_shipped = any(
            path.endswith(ARCHIVE) for path in spark.sparkContext.listFiles
        )
        # If the package is not a directory, it is in an archive that spark-submit has distributed.
        if already_shipped or not package.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package.rglob("*.py"):
                archive.write(module, module.relative_to(package.parent))
        folder = ManagedFolder(get_checkpoint_folder(spark), "claimloom-code")
        folder.remove_at_exit()
        (folder / ARCHIVE).write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile((folder / ARCHIVE).path)


def apply_arrow_udf(
    spark: SparkSession,
    func: BatchFunction,
    input_col: Column | str,
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to a string or binary column's bytes, treating null as empty.

    `func` is broadcast with the model it is bound to. It receives values of similar length, about
    `batch_bytes` at a time, so task memory scales with that size or the longest single value.
    """
    ship_library(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    @arrow_udf(return_type)
    def process_batch(batch: pa.Array) -> pa.Array:
        results = _apply_in_batches(broadcast_func.value, batch, batch_bytes)
        # Workers are reused across tasks, and NumPy cannot use memory retained by Arrow's pool.
        pa.default_memory_pool().release_unused()
        return results

    column = col(input_col) if isinstance(input_col, str) else input_col
    return process_batch(coalesce(column.cast("binary"), lit(b"")))


def _apply_in_batches(
    func: BatchFunction, batch: pa.Array, batch_bytes: int
) -> pa.Array:
    lengths = pc.binary_length(batch).to_numpy()
    if lengths.sum() <= batch_bytes:
        return func(batch.cast(pa.binary()))
    order = np.argsort(lengths, kind="stable")
    split_points = np.flatnonzero(np.diff(np.cumsum(lengths[order]) // batch_bytes)) + 1
    sub_batches = (
        batch.take(indices).cast(pa.binary())
        for indices in np.split(order, split_points)
    )
    return pa.concat_arrays(map(func, sub_batches)).take(np.argsort(order))
