"""Nested claim records for claim follow-up staff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    nvl,
    sort_array,
    struct,
    upper,
    when,
)

from claimloom.functions import entry_types
from claimloom.functions.money import coalesce_amount, total
from claimloom.functions.text import without_spaces
from claimloom.operators.advice import join_advice_to_entries
from claimloom.operators.joins import lookup_join
from claimloom.sources.tables import BillingTables, Source, open_tables
from claimloom.storage.folders import Location, replacing
from claimloom.storage.scratch import resolve_output_folder


def claim_records(
    spark: SparkSession, source: Source, *, output: Location | None = None
) -> DataFrame:
    """Write every claim with its nested lines to `<output>/claim_records` and return the table.

    Unlike the extract, this includes claims superseded by a rebill. `status` is the outcome shared
    by all lines, 'mixed' if they differ, or null if there are no lines. Each claim must fit in one
    row, so the ledger is aggregated to lines and their distinct codes before nesting.
    """
    tables = open_tables(spark, source)
    line_struct = struct(
        "charge_id", "cpt_code", "billed", "paid", "outcome", "advice_codes"
    )
    status = when(F.min("outcome") == F.max("outcome"), F.min("outcome")).otherwise(
        "mixed"
    )
    claim_summaries = (
        _build_claim_lines(tables)
        .groupBy("claim_id")
        .agg(
            total("billed").alias("billed"),
            total("paid").alias("paid"),
            status.alias("status"),
            sort_array(collect_list(line_struct)).alias("lines"),
        )
    )
    records = tables.claims.join(claim_summaries, "claim_id", "left").withColumns(
        {
            "billed": coalesce_amount("billed"),
            "paid": coalesce_amount("paid"),
            "lines": nvl("lines", array()),
        }
    )
    folder = resolve_output_folder(spark, output) / "claim_records"
    with replacing(folder) as staging:
        records.write.parquet(staging.path)
    return spark.read.schema(records.schema).parquet(folder.path)


def _build_claim_lines(tables: BillingTables) -> DataFrame:
    """Return one row per (claim, charge) pair that has a bill, payer cash or a remittance."""
    line_keys = ["claim_id", "charge_id"]
    ledger = tables.ledger.dropna(subset=line_keys)
    codes = sort_array(collect_set(upper(without_spaces("code"))))
    advice = (
        join_advice_to_entries(tables.advice, ledger)
        .groupBy(*line_keys)
        .agg(codes.alias("codes"))
    )
    outcome = (
        when(bool_or(entry_types.is_payment()), "paid")
        .when(bool_or(entry_types.is_remittance()), "denied")
        .otherwise("open")
    )
    lines = (
        ledger.filter(entry_types.is_bill() | entry_types.is_payer_response())
        .dropDuplicates(["entry_id"])
        .groupBy(*line_keys)
        .agg(
            total("amount", entry_types.is_bill()).alias("billed"),
            total(-col("amount"), entry_types.is_payer_cash()).alias("paid"),
            outcome.alias("outcome"),
        )
        .join(advice, line_keys, "left")
        .withColumn("advice_codes", coalesce("codes", array()))
    )
    return lookup_join(lines, tables.charges, "charge_id")
