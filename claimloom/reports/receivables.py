"""Accounts receivable reports: balances, aging and collections."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    dayofmonth,
    explode,
    last_day,
    least,
    lit,
    max_by,
    months_between,
    sequence,
    struct,
    when,
)

from claimloom.functions import entry_types
from claimloom.functions.dates import age_bucket, seconds_between, truncate_date
from claimloom.functions.money import coalesce_amount, safe_divide, total
from claimloom.operators.joins import lookup_join
from claimloom.operators.ledger import deduplicate_entries
from claimloom.operators.running import (
    count_before,
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from claimloom.operators.series import fill_missing_periods
from claimloom.periods import REPORT_DATE
from claimloom.sources.tables import Source, open_tables


def compute_running_charge_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each charge's running balance after every ledger entry, ordered by entry ID."""
    ledger = open_tables(spark, source).ledger.filter(col("charge_id").isNotNull())
    entries = with_running_aggregates(
        deduplicate_entries(ledger, "charge_id", "amount"),
        ["charge_id"],
        ["entry_id"],
        earlier=count_before(),
        owed=sum_before(col("amount")),
    )
    return entries.select(
        "entry_id",
        "charge_id",
        (col("earlier") + 1).alias("position"),
        "amount",
        coalesce_amount(col("owed") + coalesce_amount("amount")).alias("balance"),
    )


def compute_receivables_aging(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Aggregate open balances by last billed payer and service date aging bucket."""
    tables = open_tables(spark, source)
    bill_id = when(entry_types.is_bill(), col("entry_id"))
    open_charges = (
        tables.ledger.dropDuplicates(["entry_id"])
        .groupBy("charge_id")
        .agg(
            F.sum("amount").alias("balance"),
            max_by("claim_id", bill_id).alias("claim_id"),
        )
        .filter(col("balance") > 0)
        .join(tables.charges, "charge_id")
    )
    return (
        lookup_join(open_charges, tables.claims, "claim_id")
        .groupBy("payer_id", age_bucket("service_date", as_of).alias("bucket"))
        .agg(count("*").alias("charges"), total("balance").alias("balance"))
    )


def compute_receivables_rollforward(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each lab's monthly opening and closing balances, bills, payer cash and other activity."""
    tables = open_tables(spark, source)
    entries = tables.ledger.filter(col("post_date").isNotNull()).dropDuplicates(
        ["entry_id"]
    )
    is_bill = entry_types.is_bill()
    is_cash = entry_types.is_payer_cash()
    movement_filters = {
        "charged": is_bill,
        "payer_payments": is_cash,
        "other_amount": col("type_id").isNull() | ~(is_bill | is_cash),
    }
    monthly_totals = (
        lookup_join(entries, tables.charges, "charge_id")
        .groupBy("lab_id", truncate_date("month", "post_date").alias("post_month"))
        .agg(
            *(
                total("amount", condition).alias(name)
                for name, condition in movement_filters.items()
            )
        )
    )
    monthly_totals = fill_missing_periods(
        monthly_totals, "lab_id", "post_month", "1 MONTH", list(movement_filters)
    )
    net_change = col("charged") + col("payer_payments") + col("other_amount")
    closing_balance = F.sum(net_change).over(
        Window.partitionBy("lab_id").orderBy("post_month")
    )
    return monthly_totals.select(
        "lab_id",
        "post_month",
        coalesce_amount(closing_balance - net_change).alias("opening"),
        *movement_filters,
        coalesce_amount(closing_balance).alias("closing"),
    )


def compute_days_in_receivables(
    spark: SparkSession, source: Source, *, months: int = 3
) -> DataFrame:
    """Compute each lab's month-end days in receivables from its billing over the trailing `months`.

    The metric is null if nothing was billed in that period.
    """
    trailing_window = (
        Window.partitionBy("lab_id").orderBy("post_month").rowsBetween(1 - months, 0)
    )
    days_in_window = F.sum(dayofmonth(last_day("post_month"))).over(trailing_window)
    daily_billing = safe_divide(F.sum("charged").over(trailing_window), days_in_window)
    days_outstanding = when(daily_billing > 0, col("closing") / daily_billing)
    return compute_receivables_rollforward(spark, source).select(
        "lab_id", "post_month", "closing", days_outstanding.alias("days_outstanding")
    )


def compute_collection_cohorts(
    spark: SparkSession, source: Source, *, months: int = 12
) -> DataFrame:
    """Compute cumulative payer cash per service month cohort, at month offsets 0 to `months`."""
    tables = open_tables(spark, source)
    is_bill = entry_types.is_bill()
    is_cash = entry_types.is_payer_cash()
    charges = tables.charges.filter(col("service_date").isNotNull()).select(
        "charge_id", truncate_date("month", "service_date").alias("service_month")
    )
    entries = tables.ledger.filter(is_bill | is_cash).dropDuplicates(["entry_id"])
    delay_months = months_between(truncate_date("month", "post_date"), "service_month")
    totals_by_delay = (
        lookup_join(entries, charges, "charge_id", how="inner")
        .groupBy("service_month", delay_months.alias("delay"))
        .agg(
            total("amount", is_bill).alias("billed"),
            total(-col("amount"), is_cash).alias("cash"),
        )
    )
    return (
        charges.select("service_month")
        .distinct()
        .unionByName(totals_by_delay, allowMissingColumns=True)
        .withColumn("months_after", explode(sequence(lit(0), lit(months))))
        .groupBy("service_month", "months_after")
        .agg(
            total("billed").alias("charged"),
            total("cash", col("delay") <= col("months_after")).alias("collected"),
        )
        .withColumn("collected_share", safe_divide(col("collected"), col("charged")))
    )


def payment_remittance_matching(
    spark: SparkSession, source: Source, *, max_hours: int = 168
) -> DataFrame:
    """Match each payment to the nearest remittance in time on the same charge, within `max_hours`.

    Ties are broken by the lowest entry ID. `gap_seconds` is positive if the remittance came later.
    """
    ledger = open_tables(spark, source).ledger
    events = deduplicate_entries(
        ledger.filter(entry_types.is_payment() | entry_types.is_remittance()),
        "charge_id",
        "type_id",
        "post_date",
    )
    is_candidate = entry_types.is_remittance() & col("charge_id").isNotNull()
    # Bitwise NOT reverses the ID order, so the max also breaks timestamp ties by the lowest ID.
    preceding_sort_key = struct("post_date", bitwise_not("entry_id"), "entry_id")
    neighbors = with_running_aggregates(
        events,
        ["charge_id"],
        ["post_date", "entry_id"],
        before=max_before(when(is_candidate, preceding_sort_key)),
        after=min_after(when(is_candidate, struct("post_date", "entry_id"))),
    )

    def build_candidate(direction: str) -> Column:
        gap = seconds_between(col("post_date"), col(f"{direction}.post_date"))
        candidate = struct(
            F.abs(gap).alias("distance"), f"{direction}.entry_id", gap.alias("gap")
        )
        return when(F.abs(gap) <= max_hours * 3600, candidate)

    nearest = least(build_candidate("before"), build_candidate("after"))
    return neighbors.filter(entry_types.is_payer_cash()).select(
        col("entry_id").alias("payment_id"),
        "charge_id",
        nearest["entry_id"].alias("remittance_entry_id"),
        nearest["gap"].cast("bigint").alias("gap_seconds"),
    )
