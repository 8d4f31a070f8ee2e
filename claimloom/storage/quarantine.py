"""Write clean and quarantined rows in a single pass and publish them together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from claimloom.storage.folders import COMPRESSION, Folder, replacing

CLEAN = "clean"
QUARANTINE = "quarantine"


def write_with_quarantine(rows: DataFrame, faulty: Column, folder: Folder) -> DataFrame:
    """Write each row to the `status=clean` or `status=quarantine` partition and read both back."""
    labeled_df = rows.withColumn("status", when(faulty, QUARANTINE).otherwise(CLEAN))
    with replacing(folder) as staging:
        labeled_df.write.partitionBy("status").parquet(
            staging.path, compression=COMPRESSION
        )
        for status in (CLEAN, QUARANTINE):
            partition = staging / f"status={status}"
            if not partition.exists():
                rows.limit(0).write.parquet(partition.path)
    return rows.sparkSession.read.schema(labeled_df.schema).parquet(folder.path)
