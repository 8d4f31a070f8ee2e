"""Diagnosis codes per charge, ordered by sequence (nulls first) and then by code."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, struct, substring, when

from claimloom.functions.text import (
    LIST_SEPARATOR,
    first_item,
    concat_ordered,
    escape_xml,
)

# The width of the diagnosis list in the extract format, in characters.
LIST_WIDTH = 1000


def get_first_codes(diagnoses: DataFrame) -> DataFrame:
    """Return the first non-null `code` for each `charge_id`, unchanged."""
    return (
        diagnoses.filter(col("code").isNotNull())
        .groupBy("charge_id")
        .agg(F.min(struct("sequence", "code"))["code"].alias("code"))
    )


def get_primary_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Return the first item of each charge's diagnosis list as `diagnosis_code`.

    The list is XML-escaped before it is split, so 'A&B' becomes 'A&amp'.
    """
    primary_code = first_item(substring(escape_xml("code"), 1, LIST_WIDTH))
    return get_first_codes(diagnoses).select(
        "charge_id", primary_code.alias("diagnosis_code")
    )


def build_diagnosis_lists(diagnoses: DataFrame) -> DataFrame:
    """Build each charge's `diagnosis_list` of XML-escaped codes, truncated to `LIST_WIDTH`.

    The list is null if all of the charge's codes are null, or if `charge_id` is null.
    """
    # Each code takes at least a separator, so codes ranked beyond LIST_WIDTH can never fit.
    # Spark also applies this filter before the shuffle, which limits skew from very large charges.
    row_number = F.row_number().over(
        Window.partitionBy("charge_id").orderBy("sequence", "code")
    )
    code_lists = (
        diagnoses.dropna(subset=["charge_id", "code"])
        .withColumn("place", row_number)
        .filter(col("place") <= LIST_WIDTH)
        .groupBy("charge_id")
        .agg(concat_ordered(escape_xml("code"), "place").alias("shown"))
    )
    counts = diagnoses.groupBy("charge_id").agg(count("code").alias("codes"))
    suffix = when(col("codes") > LIST_WIDTH, LIST_SEPARATOR).otherwise("")
    return counts.join(code_lists, "charge_id", "left").select(
        "charge_id",
        substring(concat("shown", suffix), 1, LIST_WIDTH).alias("diagnosis_list"),
    )
