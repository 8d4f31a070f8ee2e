"""Claims and claim lines with their adjudication outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, min_by, when

from claimloom.functions import entry_types
from claimloom.functions.dates import to_calendar_date
from claimloom.functions.money import total
from claimloom.operators.joins import lookup_join
from claimloom.operators.ledger import with_payer
from claimloom.sources.tables import BillingTables


def claim_lines(ledger: DataFrame, claims: DataFrame) -> DataFrame:
    """Aggregate the ledger to one row per `charge_id` and `claim_id`, for claims with a payer.

    `billed` is the total billed and `paid` is the net payer cash. A line `is_paid` if it has any
    payment, even a reversed one, and `is_denied` if it has a remittance but no payment.
    `remittance_entry_id` and `remittance_date` come from its first remittance. The claim's columns
    are included.
    """
    remittance_id = when(entry_types.is_remittance(), col("entry_id"))
    lines = (
        ledger.filter(col("charge_id").isNotNull() & col("claim_id").isNotNull())
        .dropDuplicates(["entry_id"])
        .groupBy("charge_id", "claim_id")
        .agg(
            total("amount", entry_types.is_bill()).alias("billed"),
            (-total("amount", entry_types.is_payer_cash())).alias("paid"),
            (count_if(entry_types.is_payment()) > 0).alias("is_paid"),
            F.min(remittance_id).alias("remittance_entry_id"),
            min_by("post_date", remittance_id).alias("remittance_date"),
        )
        .withColumn(
            "is_denied", col("remittance_entry_id").isNotNull() & ~col("is_paid")
        )
    )
    return with_payer(lines, claims)


def claim_answers(tables: BillingTables) -> DataFrame:
    """Return the claims that have a payer and a submission date, with their first response time.

    `answered_at` is the posting time of the earliest payment or remittance at or after submission,
    or null if there is none.
    """
    submitted_claims = tables.claims.filter(
        col("payer_id").isNotNull() & col("submitted_date").isNotNull()
    )
    postings = tables.ledger.filter(entry_types.is_payer_response()).select(
        "claim_id", "post_date"
    )
    first_responses = (
        lookup_join(postings.distinct(), submitted_claims, "claim_id", how="inner")
        .filter(col("post_date") >= col("submitted_date"))
        .groupBy("claim_id")
        .agg(F.min("post_date").alias("answered_at"))
    )
    return submitted_claims.join(first_responses, "claim_id", "left")


def aggregate_payer_cash(tables: BillingTables) -> DataFrame:
    """Sum payer payments and reversals per claim and `post_day`, for claims with a payer."""
    daily_cash = (
        tables.ledger.filter(entry_types.is_payer_cash() & col("post_date").isNotNull())
        .dropDuplicates(["entry_id"])
        .groupBy("claim_id", to_calendar_date("post_date").alias("post_day"))
        .agg(F.sum("amount").alias("amount"))
    )
    return with_payer(daily_cash, tables.claims)
