"""Suggest primary diagnoses for a charge, for medical coders reviewing missing or unusual codes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
)

from claimloom.functions.dates import to_timestamp_ntz
from claimloom.functions.text import non_blank, standard_code
from claimloom.operators.diagnoses import get_first_codes
from claimloom.operators.joins import lookup_join
from claimloom.periods import LAST_CLOSE_DATE
from claimloom.sources.tables import Source, open_tables
from claimloom.storage.folders import Location, replacing
from claimloom.storage.scratch import materialize, resolve_output_folder


def diagnosis_suggestions(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = LAST_CLOSE_DATE,
    count: int = 3,
    output: Location | None = None,
) -> DataFrame:
    """Return the actual diagnosis and `count` suggestions per charge serviced on or after `cutoff`.

    The saved model is a table of diagnosis frequencies per procedure, built from earlier charges.
    """
    tables = open_tables(spark, source)
    primary_codes = get_first_codes(tables.diagnoses.filter(non_blank("code")))
    charges = materialize(
        tables.charges.join(primary_codes, "charge_id", "left").select(
            "charge_id",
            "service_date",
            "procedure_id",
            standard_code("code").alias("actual_code"),
        )
    )
    before_cutoff = col("service_date") < to_timestamp_ntz(cutoff)
    code_counts = (
        charges.filter(before_cutoff & col("actual_code").isNotNull())
        .groupBy("procedure_id", col("actual_code").alias("code"))
        .agg(F.count("*").alias("uses"))
    )
    folder = resolve_output_folder(spark, output) / "diagnosis_model"
    with replacing(folder) as staging:
        code_counts.write.parquet(staging.path)
    saved_counts = spark.read.schema(code_counts.schema).parquet(folder.path)
    predictions = with_suggestions(charges.filter(~before_cutoff), saved_counts, count)
    return predictions.select("charge_id", "actual_code", "suggestions")


def with_suggestions(
    charges: DataFrame, code_counts: DataFrame, top_n: int
) -> DataFrame:
    """Add each procedure's `top_n` most frequent codes, padded with the most frequent overall."""
    frequency_order = (desc("uses"), col("code"))
    # The collected list is bounded by `top_n` rows per group.
    sorted_codes = sort_array(collect_list(struct(-col("uses"), "code")))["code"]
    rank = row_number().over(
        Window.partitionBy("procedure_id").orderBy(*frequency_order)
    )
    top_by_procedure = (
        code_counts.withColumn("place", rank)
        .filter(col("place") <= top_n)
        .groupBy("procedure_id")
        .agg(sorted_codes.alias("own"))
    )
    top_overall = (
        code_counts.groupBy("code")
        .agg(F.sum("uses").alias("uses"))
        .orderBy(*frequency_order)
        .limit(top_n)
    )
    candidates = array_union(
        coalesce("own", array()), top_overall.select(sorted_codes).scalar()
    )
    suggestions = F.slice(candidates, 1, top_n).alias("suggestions")
    return lookup_join(charges, top_by_procedure, "procedure_id").select(
        *charges.columns, suggestions
    )
