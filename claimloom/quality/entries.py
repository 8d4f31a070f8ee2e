"""Data quality checks for individual ledger entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from claimloom.functions import entry_types
from claimloom.functions.dates import to_calendar_date, days_between
from claimloom.functions.text import concat_matching_names
from claimloom.operators.joins import lookup_join
from claimloom.operators.ledger import deduplicate_entries, split_duplicate_entries
from claimloom.operators.running import max_before, with_running_aggregates
from claimloom.sources.tables import Source, open_tables
from claimloom.storage.folders import Location
from claimloom.storage.quarantine import QUARANTINE, write_with_quarantine
from claimloom.storage.scratch import resolve_output_folder


def validate_ledger(
    spark: SparkSession, source: Source, *, output: Location | None = None
) -> DataFrame:
    """Write deduplicated entries to the clean or quarantine table, and return the invalid ones.

    `reasons` lists the rules an entry fails. `copies` counts its source rows; duplicates do not
    fail validation. Both tables are written under `<output>/validated_ledger`.
    """
    tables = open_tables(spark, source)
    columns = tables.ledger.columns
    unique_entries, possible_duplicates = split_duplicate_entries(tables.ledger)
    deduplicated = possible_duplicates.groupBy(*columns).agg(count("*").alias("copies"))
    entries = deduplicated.unionByName(unique_entries.withColumn("copies", lit(1)))
    entries = lookup_join(
        entries, tables.charges.withColumn("has_charge", lit(True)), "charge_id"
    )
    entries = lookup_join(
        entries, tables.claims.withColumn("has_claim", lit(True)), "claim_id"
    )
    post_date = to_calendar_date("post_date")
    rules = {
        "no_charge": col("has_charge").isNull(),
        "unknown_claim": col("claim_id").isNotNull() & col("has_claim").isNull(),
        "null_type": col("type_id").isNull(),
        "null_amount": col("amount").isNull(),
        "null_postdate": post_date.isNull(),
        "before_service": post_date < to_calendar_date("service_date"),
        "before_submission": entry_types.is_payer_response()
        & (post_date < to_calendar_date("submitted_date")),
    }
    validated = write_with_quarantine(
        entries.select(
            *columns, "copies", concat_matching_names(rules).alias("reasons")
        ),
        col("reasons").isNotNull(),
        resolve_output_folder(spark, output) / "validated_ledger",
    )
    return validated.filter(col("status") == QUARANTINE).select(
        "entry_id", "copies", "reasons"
    )


def backdated_entries(
    spark: SparkSession, source: Source, *, grace_days: int = 7
) -> DataFrame:
    """Find entries posted more than `grace_days` before the latest post date of preceding entries.

    Entries are ordered by id. Backdated ones may change periods that were already reported.
    """
    ledger = open_tables(spark, source).ledger
    entries = deduplicate_entries(
        ledger.filter(col("post_date").isNotNull()), "post_date"
    )
    return (
        with_running_aggregates(
            entries,
            [],
            ["entry_id"],
            ledger_date=max_before(to_calendar_date("post_date")),
        )
        .withColumn("days_back", days_between("post_date", "ledger_date"))
        .filter(col("days_back") > grace_days)
    )


def duplicate_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Find payments that duplicate an earlier one's charge, claim, amount and day with a new id."""
    ledger = open_tables(spark, source).ledger
    key_cols = ("charge_id", "claim_id", "amount", "post_day")
    payments = ledger.filter(entry_types.is_payment()).withColumn(
        "post_day", to_calendar_date("post_date")
    )
    payments = deduplicate_entries(payments, *key_cols)
    originals = (
        payments.groupBy(*key_cols)
        .agg(F.min("entry_id").alias("original_id"), count("*").alias("entries"))
        .filter(col("entries") > 1)
    )
    return (
        lookup_join(payments, originals, *key_cols, how="inner")
        .filter(col("entry_id") > col("original_id"))
        .select("entry_id", "original_id", "charge_id", "claim_id", "amount")
    )
