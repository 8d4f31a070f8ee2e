"""Payer reports on claim response times and payment amounts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    inline,
    least,
    lit,
    product,
    stddev_samp,
    struct,
    when,
)

from claimloom.functions import entry_types
from claimloom.functions.dates import (
    to_calendar_date,
    days_between,
    to_timestamp_ntz,
    truncate_date,
)
from claimloom.functions.money import safe_divide, total
from claimloom.operators.claims import claim_answers, aggregate_payer_cash
from claimloom.operators.joins import lookup_join
from claimloom.operators.ledger import with_payer
from claimloom.operators.series import fill_missing_periods
from claimloom.periods import FIRST_DAY, REPORT_DATE
from claimloom.sources.tables import Source, open_tables
from claimloom.storage.scratch import materialize

# Effects within this tolerance are floating-point error and are reported as zero.
EPSILON = 1e-6


def estimate_claim_survival_curve(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate the share of each payer's claims still open by days since submission (Kaplan-Meier).

    Claims with no response before `as_of` are right-censored at that date rather than dropped.
    """
    cutoff = to_timestamp_ntz(as_of)
    duration = days_between("submitted_date", least("answered_at", cutoff))
    histogram = (
        claim_answers(open_tables(spark, source))
        .filter(col("submitted_date") < cutoff)
        .groupBy("payer_id", duration.alias("duration_days"))
        .agg(
            count_if(col("answered_at") < cutoff).alias("answered"),
            count("*").alias("ended"),
        )
    )
    payer_window = Window.partitionBy("payer_id")
    survival_rate = 1 - safe_divide(col("answered"), col("at_risk"))
    return (
        histogram.withColumn(
            "at_risk", F.sum("ended").over(payer_window.orderBy(desc("duration_days")))
        )
        .filter(col("answered") > 0)
        .withColumn(
            "still_open",
            product(survival_rate).over(payer_window.orderBy("duration_days")),
        )
        .drop("ended")
    )


def count_daily_open_claims(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = FIRST_DAY,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Count end-of-day open claims per payer from `first_day` to `as_of` (exclusive)."""
    start_date = lit(first_day)
    end_date = lit(as_of - timedelta(days=1))
    open_event = struct(
        to_calendar_date("submitted_date").alias("on"), lit(1).alias("change")
    )
    close_event = struct(
        to_calendar_date("answered_at").alias("on"), lit(-1).alias("change")
    )
    events = claim_answers(open_tables(spark, source)).select(
        "payer_id", inline(array(open_event, close_event))
    )
    # Clamp event dates to the reporting period, so earlier events form the opening backlog.
    event_date, change = col("on"), col("change")
    daily_counts = (
        events.filter(event_date.isNotNull())
        .groupBy(
            "payer_id", least(greatest(event_date, start_date), end_date).alias("day")
        )
        .agg(
            count_if(event_date.between(start_date, end_date) & (change > 0)).alias(
                "opened"
            ),
            count_if(event_date.between(start_date, end_date) & (change < 0)).alias(
                "closed"
            ),
            F.sum(when(event_date <= end_date, change).otherwise(0)).alias("change"),
        )
    )
    daily_counts = fill_missing_periods(
        daily_counts,
        "payer_id",
        "day",
        "1 DAY",
        ["opened", "closed", "change"],
        first=start_date,
        last=end_date,
    )
    backlog = F.sum("change").over(Window.partitionBy("payer_id").orderBy("day"))
    return daily_counts.withColumn("open_claims", backlog).drop("change")


def payer_payment_anomalies(
    spark: SparkSession, source: Source, *, weeks: int = 12, z_limit: float = 3.0
) -> DataFrame:
    """Return weeks where a payer's absolute cash z-score against the prior `weeks` exceeds `z_limit`."""
    weekly_cash = (
        aggregate_payer_cash(open_tables(spark, source))
        .groupBy("payer_id", truncate_date("week", "post_day").alias("week_start"))
        .agg(total(-col("amount")).alias("cash"))
    )
    weekly_cash = fill_missing_periods(
        weekly_cash, "payer_id", "week_start", "7 DAYS", ["cash"]
    )
    trailing_window = (
        Window.partitionBy("payer_id").orderBy("week_start").rowsBetween(-weeks, -1)
    )
    cash = col("cash").cast("double")
    # Detect a constant baseline from the exact decimals: its floating-point stddev may not be 0.
    has_valid_baseline = (count("*").over(trailing_window) == weeks) & (
        F.min("cash").over(trailing_window) < F.max("cash").over(trailing_window)
    )
    trailing_mean = F.sum("cash").over(trailing_window).cast("double") / weeks
    z_score = when(
        has_valid_baseline,
        safe_divide(cash - trailing_mean, stddev_samp(cash).over(trailing_window)),
    )
    scored = weekly_cash.withColumns({"usual_cash": trailing_mean, "z_score": z_score})
    return scored.filter(F.abs("z_score") > z_limit)


def compute_payer_rate_index(
    spark: SparkSession, source: Source, *, iterations: int = 10
) -> DataFrame:
    """Compute each payer's payment rate relative to all payers, adjusted for procedure mix.

    A payment is modelled as its procedure's base rate times its payer's index, and the two are
    fitted alternately (iterative proportional fitting). The mean index over all payments is 1.
    """
    tables = open_tables(spark, source)
    payments = tables.ledger.filter(entry_types.is_payment()).dropDuplicates(
        ["entry_id"]
    )
    procedures = tables.charges.filter(col("procedure_id").isNotNull())
    claim_lines = payments.groupBy("charge_id", "claim_id").agg(
        count("*").alias("payments"), total(-col("amount")).alias("paid")
    )
    payer_procedure_totals = (
        lookup_join(
            with_payer(claim_lines, tables.claims), procedures, "charge_id", how="inner"
        )
        .groupBy("payer_id", "procedure_id")
        .agg(F.sum("payments").alias("payments"), total("paid").alias("paid"))
        .withColumn("factor", lit(1.0))
    )
    # The ledger is scanned once. Each window partition has only one row per payer or procedure.
    for partition_key in ["procedure_id", "payer_id"] * iterations:
        window = Window.partitionBy(partition_key)
        expected = F.sum(col("payments") * col("factor")).over(window)
        payer_procedure_totals = payer_procedure_totals.withColumn(
            "factor", safe_divide(F.sum("paid").over(window), expected)
        )
    payer_totals = materialize(
        payer_procedure_totals.groupBy("payer_id").agg(
            F.sum("payments").alias("payments"),
            total("paid").alias("paid"),
            F.max("factor").alias("factor"),
        )
    )
    mean_factor = payer_totals.select(
        F.sum(col("payments") * col("factor")) / F.sum("payments")
    ).scalar()
    return payer_totals.withColumn("rate_index", col("factor") / mean_factor).drop(
        "factor"
    )


def payer_cash_drivers(
    spark: SparkSession, source: Source, *, year: int = REPORT_DATE.year - 1
) -> DataFrame:
    """Decompose each payer's year-over-year cash change in `year` into volume, rate and mix effects.

    A unit is a charge with cash in a given year. The volume effect prices the change in units at
    the prior year's mean rate. The rate effect applies the rate change to the current year's units
    for procedures present in both years. The mix effect is the residual.
    """
    tables = open_tables(spark, source)
    years = {"old": year - 1, "new": year}
    claim_lines = (
        tables.ledger.filter(entry_types.is_payer_cash())
        .filter(F.year("post_date").isin(*years.values()))
        .dropDuplicates(["entry_id"])
        .groupBy("charge_id", "claim_id", F.year("post_date").alias("year"))
        .agg(total(-col("amount")).alias("cash"))
    )
    units = with_payer(claim_lines, tables.claims).groupBy(
        "payer_id", "charge_id", "year"
    )
    procedures = tables.charges.filter(col("procedure_id").isNotNull())
    payer_procedure_totals = (
        lookup_join(
            units.agg(total("cash").alias("cash")), procedures, "charge_id", how="inner"
        )
        .groupBy("payer_id", "procedure_id")
        .agg(
            *(
                count_if(col("year") == y).alias(f"{period}_units")
                for period, y in years.items()
            ),
            *(
                total("cash", col("year") == y).alias(f"{period}_cash")
                for period, y in years.items()
            ),
        )
    )

    def unit_rate(period: str) -> Column:
        return safe_divide(col(f"{period}_cash"), col(f"{period}_units"))

    def yoy_change(measure: str) -> Column:
        return (col(f"new_{measure}") - col(f"old_{measure}")).cast("double")

    payer_totals = payer_procedure_totals.groupBy("payer_id").agg(
        *(F.sum(name).alias(name) for name in payer_procedure_totals.columns[2:]),
        F.sum(col("new_units") * (unit_rate("new") - unit_rate("old"))).alias(
            "repriced"
        ),
    )
    volume_effect = coalesce(yoy_change("units") * unit_rate("old"), yoy_change("cash"))
    rate_effect = coalesce("repriced", lit(0.0))
    effects = {
        "volume": volume_effect,
        "rate": rate_effect,
        "mix": yoy_change("cash") - volume_effect - rate_effect,
    }
    return payer_totals.withColumns(
        {
            f"{name}_effect": when(F.abs(effect) > EPSILON, effect).otherwise(0.0)
            for name, effect in effects.items()
        }
    ).drop("repriced")
