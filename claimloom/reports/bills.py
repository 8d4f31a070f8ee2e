"""Reports on the bill extract. Each report builds only the part of the extract that it needs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping,
    lit,
    nullif,
    row_number,
    split,
    stack,
    struct,
    upper,
    when,
)

from claimloom.functions import entry_types
from claimloom.functions.dates import age_bucket, days_between, truncate_date
from claimloom.functions.money import safe_divide
from claimloom.functions.text import LIST_SEPARATOR, standard_code, without_spaces
from claimloom.operators.extract import (
    PAID_WITHOUT_ADVICE,
    get_bills_with_remittance_date,
    get_bill_outcomes,
    get_bills_and_codes,
    get_charges_with_diagnoses,
)
from claimloom.operators.joins import lookup_join
from claimloom.operators.labels import build_payer_labels
from claimloom.periods import REPORT_DATE
from claimloom.sources.tables import Source, open_tables


def payer_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each payer's response count, turnaround time and payments without advice.

    The mean and exact median use the days from submission to remittance, excluding null and
    negative values.
    """
    tables = open_tables(spark, source)
    bills, codes = get_bills_and_codes(tables)
    single_code = when(F.sum("count") == 1, F.max(without_spaces("code")))
    pwa_remittances = (
        codes.groupBy(col("remittance_id").alias("answer_remittance_id"))
        .agg((single_code == PAID_WITHOUT_ADVICE).alias("is_marked"))
        .filter("is_marked")
    )
    lag_days = days_between("submitted_date", "remittance_date")
    # A histogram by day has a bounded number of rows per payer and still gives the exact median.
    histogram = (
        lookup_join(bills, pwa_remittances, "answer_remittance_id")
        .groupBy("payer_id", when(lag_days >= 0, lag_days).alias("days"))
        .agg(
            count("*").alias("bills"),
            count("remittance_date").alias("answered"),
            count_if(_is_payment_without_advice() | col("is_marked")).alias(
                "paid_without_advice"
            ),
            count_if(lag_days >= 0).alias("timed"),
        )
    )
    payer_window = Window.partitionBy("payer_id")
    histogram = histogram.withColumns(
        {
            "reached": F.sum("timed").over(payer_window.orderBy("days")),
            "all_timed": F.sum("timed").over(payer_window),
        }
    )
    lower_median = F.min(when(2 * col("reached") >= col("all_timed"), col("days")))
    upper_median = F.min(when(2 * col("reached") > col("all_timed"), col("days")))
    metrics = histogram.groupBy("payer_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("bills", "answered", "paid_without_advice")
        ),
        safe_divide(F.sum(col("days") * col("timed")), F.sum("timed")).alias(
            "mean_days"
        ),
        ((lower_median + upper_median) / 2).alias("median_days"),
    )
    labels = build_payer_labels(tables.payers, tables.financial_classes)
    return metrics.join(labels, "payer_id", "left").select(
        *labels.columns, *metrics.columns[1:]
    )


def top_advice_codes(
    spark: SparkSession, source: Source, *, top: int = 10
) -> DataFrame:
    """Return each payer's most frequent advice codes and the share of its bills with each code."""
    bills, remittance_codes = get_bills_and_codes(open_tables(spark, source))
    code_array = array_remove(split(upper(without_spaces("code")), LIST_SEPARATOR), "")
    codes = remittance_codes.select(
        col("remittance_id").alias("answer_remittance_id"),
        explode(code_array).alias("code"),
    )
    # Every bill also gets the sentinel code '', whose count is the payer's total and so ranks first.
    pwa_code = when(_is_payment_without_advice(), PAID_WITHOUT_ADVICE)
    stack_expr = stack(
        lit(2), col("answer_remittance_id"), pwa_code, lit(None), lit("")
    )
    responses = bills.select(
        "payer_id", stack_expr.alias("answer_remittance_id", "own_code")
    )
    counts = (
        lookup_join(
            responses.groupBy(*responses.columns).count(),
            codes.distinct(),
            "answer_remittance_id",
        )
        .groupBy("payer_id", coalesce("own_code", "code").alias("code"))
        .agg(F.sum("count").alias("bills"))
        .filter(col("code").isNotNull())
    )
    rank_window = Window.partitionBy("payer_id").orderBy(desc("bills"), "code")
    return (
        counts.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top + 1)
        .select(
            *counts.columns,
            safe_divide(col("bills"), F.max("bills").over(rank_window)).alias("share"),
            (col("place") - 1).alias("position"),
        )
        .filter(col("code") != "")
    )


def summarize_procedure_diagnosis_outcomes(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Summarize payer responses by procedure and primary diagnosis.

    `usual_advice` is the most frequent full advice list; ties go to the one that sorts first.
    """
    code_cols = ["cpt_code", "diagnosis_code"]
    tables = open_tables(spark, source)
    bills = get_bill_outcomes(tables, get_charges_with_diagnoses(tables)).withColumns(
        {
            **{name: standard_code(name) for name in code_cols},
            "advice": nullif("advice_list", lit(PAID_WITHOUT_ADVICE)),
        }
    )
    counts = bills.groupingSets(
        [[*code_cols, "payer_id"], [*code_cols, "advice"]],
        *code_cols,
        "payer_id",
        "advice",
    ).agg(
        count("*").alias("bills"),
        count_if(col("remittance_date").isNull()).alias("unanswered"),
        count_if(col("advice_list") == PAID_WITHOUT_ADVICE).alias(
            "paid_without_advice"
        ),
    )

    def sum_across_payers(name: str) -> Column:
        return F.sum(when(col("payer_id").isNotNull(), col(name))).alias(name)

    advice_sort_key = when(col("advice").isNotNull(), struct(-col("bills"), "advice"))
    return counts.groupBy(*code_cols).agg(
        sum_across_payers("bills"),
        count("payer_id").alias("payers"),
        sum_across_payers("unanswered"),
        sum_across_payers("paid_without_advice"),
        F.min(advice_sort_key)["advice"].alias("usual_advice"),
    )


def compute_unanswered_bill_aging(
    spark: SparkSession, source: Source, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count bills with no remittance date and no advice, by payer and age since submission."""
    # A bill has an advice list if and only if it is a payment or its response references a remittance.
    has_no_advice = entry_types.is_bill() & col("answer_remittance_id").isNull()
    return (
        get_bills_with_remittance_date(open_tables(spark, source))
        .filter(col("remittance_date").isNull() & has_no_advice)
        .groupBy("payer_id", age_bucket("submitted_date", as_of).alias("bucket"))
        .agg(
            count("*").alias("bills"),
            count_distinct("client_id").alias("client_count"),
            F.min("submitted_date").alias("oldest_submitted"),
        )
    )


def compute_extract_volume_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Count bills by payer group, payer and submission month, with a subtotal at every `level`."""
    tables = open_tables(spark, source)
    payers = lookup_join(tables.payers, tables.financial_classes, "class_id")
    bills = lookup_join(get_bills_with_remittance_date(tables), payers, "payer_id")
    level = (
        when(grouping("payer_group") == 1, "all")
        .when(grouping("payer_id") == 1, "group")
        .when(grouping("submitted_month") == 1, "payer")
        .otherwise("month")
    )
    keys = ("payer_group", "payer_id", "submitted_month")
    return (
        bills.withColumn("submitted_month", truncate_date("month", "submitted_date"))
        .rollup(*keys)
        .agg(
            level.alias("level"),
            count("*").alias("bills"),
            count("remittance_date").alias("answered"),
            count_distinct("client_id").alias("client_count"),
        )
        .select("level", *keys, "bills", "answered", "client_count")
    )


def _is_payment_without_advice() -> Column:
    """Match payments whose response references no remittance, shown as 'PWA' in the extract."""
    return entry_types.is_payer_cash() & col("answer_remittance_id").isNull()
