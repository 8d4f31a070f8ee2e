"""Models for remittance lag, expected payments and weekly cash forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    exp,
    explode,
    expm1,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    sequence,
    when,
)

from claimloom.functions import entry_types
from claimloom.functions.dates import days_between, to_timestamp_ntz
from claimloom.functions.money import coalesce_amount, safe_divide, total
from claimloom.models.effects import fit_effects, with_prediction
from claimloom.operators.claims import claim_answers, claim_lines, aggregate_payer_cash
from claimloom.operators.joins import lookup_join
from claimloom.periods import FORECAST_START_DATE, LAST_CLOSE_DATE
from claimloom.sources.tables import Source, open_tables
from claimloom.storage.folders import Location
from claimloom.storage.scratch import materialize, resolve_output_folder

LAG_FACTORS = [("class_id",), ("payer_id",)]
PAYMENT_FACTORS = [
    ("class_id",),
    ("payer_id",),
    ("procedure_id",),
    ("payer_id", "procedure_id"),
]

WEEKS_PER_QUARTER = 13
WEEKS_PER_YEAR = 52


def remittance_lag_model(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = LAST_CLOSE_DATE,
    output: Location | None = None,
) -> DataFrame:
    """Return actual and predicted days to payer response for claims submitted on or after `cutoff`.

    The prediction is the payer's typical lag on earlier claims, shrunk toward that of its financial
    class when the payer has few claims.
    """
    tables = open_tables(spark, source)
    lag_days = days_between("submitted_date", "answered_at").alias("actual_days")
    claims = lookup_join(claim_answers(tables), tables.payers, "payer_id")
    claims = materialize(
        claims.select("claim_id", "submitted_date", "payer_id", "class_id", lag_days)
    )

    before_cutoff = col("submitted_date") < to_timestamp_ntz(cutoff)
    folder = resolve_output_folder(spark, output) / "lag_model"
    training = claims.filter(before_cutoff & col("actual_days").isNotNull())
    training = training.withColumn("log_days", log1p("actual_days"))
    fit_effects(training, "log_days", LAG_FACTORS, folder)
    predicted_days = greatest(expm1("prediction"), lit(0.0))
    return with_prediction(claims.filter(~before_cutoff), LAG_FACTORS, folder).select(
        "claim_id", "actual_days", predicted_days.alias("predicted_days")
    )


def expected_payment_model(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = LAST_CLOSE_DATE,
    output: Location | None = None,
) -> DataFrame:
    """Predict the payment for billed lines submitted on or after `cutoff`, assuming they are paid.

    The paid-to-billed ratio is modeled as a product of payer and procedure factors, learned from
    the earlier paid lines.
    """
    tables = open_tables(spark, source)
    entries = tables.ledger.filter(entry_types.is_bill() | entry_types.is_payer_cash())
    lines = claim_lines(entries, tables.claims).filter(col("billed") > 0)
    lines = lookup_join(
        lookup_join(lines, tables.charges, "charge_id"), tables.payers, "payer_id"
    )
    output_columns = ("charge_id", "claim_id", "billed", "paid")
    lines = materialize(
        lines.select(
            *output_columns, "submitted_date", "class_id", *PAYMENT_FACTORS[-1]
        )
    )

    before_cutoff = col("submitted_date") < to_timestamp_ntz(cutoff)
    folder = resolve_output_folder(spark, output) / "payment_model"
    training = lines.filter(before_cutoff & (col("paid") > 0))
    training = training.withColumn(
        "log_share", log(safe_divide(col("paid"), col("billed")))
    )
    fit_effects(training, "log_share", PAYMENT_FACTORS, folder)
    return with_prediction(
        lines.filter(~before_cutoff), PAYMENT_FACTORS, folder
    ).select(
        *output_columns, (col("billed") * exp("prediction")).alias("expected_paid")
    )


def weekly_cash_forecast(
    spark: SparkSession,
    source: Source,
    *,
    start: date = FORECAST_START_DATE,
    weeks: int = WEEKS_PER_QUARTER,
) -> DataFrame:
    """Return forecast and actual payer cash per financial class for `weeks` weeks from `start`.

    The forecast averages the class's mean weekly cash over the trailing quarter and trailing year:
    the quarter tracks level shifts, and the year smooths the noise in small classes.
    It uses nothing that was posted or submitted on or after `start`.
    """
    tables = open_tables(spark, source)
    week_offset = floor(days_between(lit(start), "post_day") / 7).cast("int")
    known_at_start = coalesce(
        col("submitted_date") < to_timestamp_ntz(start), lit(True)
    )
    weekly_cash = materialize(
        lookup_join(aggregate_payer_cash(tables), tables.payers, "payer_id")
        .groupBy("class_id", week_offset.alias("week"))
        .agg(
            total(-col("amount")).alias("cash"),
            total(-col("amount"), known_at_start).alias("known"),
        )
    )

    def trailing_mean(num_weeks: int) -> Column:
        """Average weekly cash over the last `num_weeks`, or the class's full history if shorter."""
        history_weeks = -F.min(when(col("known") != 0, col("week")))
        return safe_divide(
            total("known", col("week") >= -num_weeks),
            least(history_weeks, lit(num_weeks)),
        )

    blended_mean = (
        trailing_mean(WEEKS_PER_QUARTER) + trailing_mean(WEEKS_PER_YEAR)
    ) / 2
    forecast = (
        weekly_cash.filter(col("week") < 0)
        .groupBy("class_id")
        .agg(blended_mean.alias("forecast_cash"))
        .withColumn("week", explode(sequence(lit(0), lit(weeks - 1))))
    )
    return lookup_join(
        forecast, weekly_cash, "class_id", "week", match_null=True
    ).select(
        "class_id",
        date_add(lit(start), 7 * col("week")).alias("week_start"),
        coalesce_amount("cash").alias("actual_cash"),
        "forecast_cash",
    )
