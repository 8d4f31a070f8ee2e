"""Column profiling and referential integrity checks for a newly connected source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)

from claimloom.functions.text import non_blank
from claimloom.sources import schemas
from claimloom.sources.schemas import Field, Table
from claimloom.sources.tables import BillingTables, Source, open_tables

# Foreign keys that the extract joins on, as (table, column, referenced table).
FOREIGN_KEYS = (
    (schemas.LEDGER, "transactionid", schemas.CHARGES),
    (schemas.LEDGER, "claimid", schemas.CLAIMS),
    (schemas.CHARGES, "performinglabid", schemas.LABS),
    (schemas.CHARGES, "clientid", schemas.CLIENTS),
    (schemas.CHARGES, "providerid", schemas.PROVIDERS),
    (schemas.CLAIMS, "payerid", schemas.PAYERS),
    (schemas.PAYERS, "financialclassid", schemas.FINANCIAL_CLASSES),
    (schemas.ADVICE, "transactiondetailid", schemas.LEDGER),
    (schemas.DIAGNOSES, "transactionid", schemas.CHARGES),
)


def source_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact row, null and distinct counts for every column, scanning each table once.

    Text columns also get a blank count and a maximum length.
    """
    tables = open_tables(spark, source).preload()
    profiles = [
        tables.raw(table)
        .agg(array(*map(_profile_column, table.fields)).alias("columns"))
        .select(lit(table.name).alias("table_name"), inline("columns"))
        for table in schemas.TABLES
    ]
    return reduce(DataFrame.unionByName, profiles)


def broken_references(spark: SparkSession, source: Source) -> DataFrame:
    """For each foreign key, count the rows where it is null or references a missing id."""
    tables = open_tables(spark, source).preload()
    return reduce(
        DataFrame.unionByName,
        (_count_foreign_key_violations(tables, *fk) for fk in FOREIGN_KEYS),
    )


def _profile_column(field: Field) -> Column:
    column = col(field.source_name)
    is_text = field.data_type == schemas.TEXT
    blank_count = count_if(~non_blank(column)) if is_text else lit(None)
    max_length = F.max(length(column)) if is_text else lit(None)
    return struct(
        lit(field.source_name).alias("column_name"),
        count("*").alias("row_count"),
        count_if(column.isNull()).alias("null_count"),
        count_distinct(column).alias("distinct_count"),
        blank_count.cast("bigint").alias("blank_count"),
        max_length.cast("int").alias("max_length"),
    )


def _count_foreign_key_violations(
    tables: BillingTables, table: Table, column: str, target: Table
) -> DataFrame:
    # Reduce both sides to one row per id first, so hot keys do not skew the join.
    key_counts = tables.raw(table).groupBy(col(column).alias("id")).count()
    target_ids = tables.raw(target).select("id", lit(True).alias("present")).distinct()
    is_dangling = col("id").isNotNull() & col("present").isNull()

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    return key_counts.join(target_ids, "id", "left").select(
        lit(table.name).alias("table_name"),
        lit(column).alias("column_name"),
        count_rows_where(lit(True)).alias("row_count"),
        count_rows_where(col("id").isNull()).alias("null_rows"),
        count_rows_where(is_dangling).alias("dangling_rows"),
        count_if(is_dangling).alias("dangling_ids"),
    )
