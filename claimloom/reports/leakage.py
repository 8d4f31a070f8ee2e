"""Revenue leakage reports: unclaimed procedures, payment takebacks and credit balances."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, max_by, struct, when

from claimloom.functions import entry_types
from claimloom.functions.dates import days_between
from claimloom.functions.money import total
from claimloom.operators.joins import lookup_join
from claimloom.operators.ledger import (
    deduplicate_entries,
    get_keyed_charges,
    charge_procedure_key,
)
from claimloom.operators.running import max_before, sum_before, with_running_aggregates
from claimloom.periods import REPORT_DATE
from claimloom.sources.tables import Source, open_tables
from claimloom.storage.scratch import materialize


def unclaimed_procedures(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORT_DATE,
    filing_days: int = 365,
) -> DataFrame:
    """Return procedures with no claim reference and no payer response in the ledger.

    Each is represented by its latest charge; a charge without an order number is a separate procedure.
    `days_left` counts down to the timely filing deadline, `filing_days` after the first service date.
    """
    tables = open_tables(spark, source)
    claim_entries = tables.ledger.filter(
        col("claim_id").isNotNull() | entry_types.is_payer_response()
    )
    claimed_charges = claim_entries.select(
        "charge_id", lit(True).alias("claimed")
    ).distinct()
    return (
        get_keyed_charges(tables)
        .join(claimed_charges, "charge_id", "left")
        .groupBy(charge_procedure_key())
        .agg(
            F.max("charge_id").alias("charge_id"),
            max_by("client_id", "charge_id").alias("client_id"),
            F.min("service_date").alias("first_served"),
            count("claimed").alias("claimed"),
        )
        .filter(col("claimed") == 0)
        .select(
            "charge_id",
            "client_id",
            "first_served",
            (filing_days - days_between("first_served", lit(as_of))).alias("days_left"),
        )
    )


def payment_takebacks(spark: SparkSession, source: Source) -> DataFrame:
    """Match each payer cash reversal to its original payment and compute the days between them.

    Matching is LIFO: a reversal applies to the latest earlier unreversed payment with the same
    amount, charge and claim. An unmatched reversal is a partial takeback or a posting error.
    """
    ledger = open_tables(spark, source).ledger
    cash = ledger.filter(entry_types.is_payer_cash() & (col("amount") != 0))
    cash = deduplicate_entries(cash, "charge_id", "claim_id", "amount", "post_date")
    is_applied_payment = (col("amount") < 0) & col("charge_id").isNotNull()
    group_keys = ["charge_id", "claim_id", "size"]
    depth_delta = when(col("amount") < 0, 1).otherwise(-1)
    cash = materialize(cash.withColumn("size", F.abs("amount")))
    cash_with_depth = with_running_aggregates(
        cash, group_keys, ["entry_id"], height=sum_before(depth_delta)
    )
    # Payments push onto a stack and reversals pop from it, so the two alternate at each stack level.
    stack_level = least("height", col("height") + depth_delta)
    matched = with_running_aggregates(
        materialize(cash_with_depth.withColumn("level", stack_level)),
        [*group_keys, "level"],
        ["entry_id"],
        payment=max_before(when(is_applied_payment, struct("entry_id", "post_date"))),
    )
    return matched.filter(col("amount") > 0).select(
        col("entry_id").alias("reversal_id"),
        "charge_id",
        "claim_id",
        "amount",
        col("payment.entry_id").alias("payment_id"),
        days_between("payment.post_date", "post_date").alias("days_held"),
    )


def find_credit_balances(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return charges with a credit balance and its start date, from which a refund is due.

    The credit starts at the entry after which the running balance stayed negative.
    """
    tables = open_tables(spark, source)
    entries = deduplicate_entries(tables.ledger, "charge_id", "amount", "post_date")
    overpaid_charges = (
        entries.groupBy("charge_id")
        .agg(F.sum("amount").alias("balance"))
        .filter(col("balance") < 0)
        .join(tables.charges, "charge_id", "semi")
    )
    entries = materialize(
        lookup_join(entries, overpaid_charges, "charge_id", how="semi")
    )
    candidate_start_id = when(col("owed") >= 0, col("entry_id"))
    return (
        with_running_aggregates(
            entries, ["charge_id"], ["entry_id"], owed=sum_before(col("amount"))
        )
        .groupBy("charge_id")
        .agg(
            total(-col("amount")).alias("credit"),
            F.max(candidate_start_id).alias("since_entry_id"),
            max_by("post_date", candidate_start_id).alias("since"),
        )
        .withColumn("days_in_credit", days_between("since", lit(as_of)))
    )
