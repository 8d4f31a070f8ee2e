"""Export of the extract to payers, and import of delivered extract files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from claimloom.operators.extract import EXTRACT_SCHEMA
from claimloom.plans.extract import claims_extract
from claimloom.sources.csv_files import read_csv, read_damaged_csv, write_csv
from claimloom.sources.tables import Source
from claimloom.storage.folders import Folder, Location, replacing
from claimloom.storage.quarantine import write_with_quarantine
from claimloom.storage.scratch import resolve_output_folder


def export_extract_by_payer(
    spark: SparkSession,
    source: Source,
    *,
    output: Location | None = None,
    archive: Location | None = None,
) -> DataFrame:
    """Write the extract as CSV partitioned by payer, and return the manifest.

    `<output>/delivery` contains the `payers/for_payer=<id>` folders and a `manifest` computed from
    the written files. It is fully overwritten, so no stale payer partitions remain.
    The previous delivery is moved to `archive`, which must be outside `output`.
    """
    folder = resolve_output_folder(spark, output) / "delivery"
    # Rebalancing gives a small payer one file and spreads a large one over many tasks.
    extract_df = claims_extract(spark, source).withColumn("for_payer", col("payer_id"))
    with replacing(folder, archive) as staging:
        write_csv(
            extract_df.hint("rebalance", "for_payer"),
            staging / "payers",
            folder_per="for_payer",
        )
        manifest = (
            read_csv(spark, staging / "payers", EXTRACT_SCHEMA)
            .groupBy("payer_id")
            .agg(
                count("*").alias("row_count"),
                count("advice_list").alias("with_advice"),
                F.min("submitted_date").alias("first_submitted"),
                F.max("submitted_date").alias("last_submitted"),
            )
        )
        write_csv(manifest, staging / "manifest")
    return read_csv(spark, folder / "manifest", manifest.schema)


def import_extract(spark: SparkSession, files: Location, output: Location) -> DataFrame:
    """Load extract files into a typed table and quarantine malformed records.

    Both are written to `<output>/imported_extract`, and quarantined records keep their original
    text. Returns every record with its `bad_columns`.
    """
    imported_df = write_with_quarantine(
        read_damaged_csv(spark, files, EXTRACT_SCHEMA),
        col("bad_columns").isNotNull(),
        Folder(spark, output) / "imported_extract",
    )
    return imported_df.drop("original_text", "status")
