"""Reports on denials, rebills, underpayments and revenue recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    struct,
    upper,
    when,
)

from claimloom.functions import entry_types
from claimloom.functions.dates import days_between, truncate_date
from claimloom.functions.money import TOTAL_TYPE, safe_divide, total
from claimloom.functions.text import without_spaces
from claimloom.operators.advice import join_advice_to_entries
from claimloom.operators.claims import claim_lines
from claimloom.operators.joins import lookup_join
from claimloom.operators.ledger import (
    deduplicate_entries,
    enrich_entries,
    get_keyed_charges,
    charge_procedure_key,
)
from claimloom.operators.running import (
    count_before,
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from claimloom.sources.tables import Source, open_tables
from claimloom.storage.scratch import materialize


def compute_denial_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the denial rate among adjudicated lines per payer and submission month."""
    tables = open_tables(spark, source)
    paid_count = count_if("is_paid")
    denied_count = count_if("is_denied")
    return (
        claim_lines(tables.ledger, tables.claims)
        .groupBy(
            "payer_id",
            truncate_date("month", "submitted_date").alias("submitted_month"),
        )
        .agg(
            count("*").alias("line_count"),
            paid_count.alias("paid_lines"),
            denied_count.alias("denied_lines"),
            safe_divide(denied_count, paid_count + denied_count).alias("denial_rate"),
            total("billed", col("is_denied")).alias("denied_amount"),
        )
    )


def summarize_denial_reasons(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize denied lines and their billed amounts by payer and advice code.

    `denial_rate` is the denied share of all adjudicated lines with the code, which distinguishes
    denial reasons from routine adjustments. A line with several codes counts under each.
    """
    tables = open_tables(spark, source)
    line_keys = ("charge_id", "claim_id")
    advice = tables.advice.select(
        "entry_id", upper(without_spaces("code")).alias("code")
    )
    remittances = tables.ledger.filter(entry_types.is_remittance())
    codes = (
        join_advice_to_entries(advice.distinct(), remittances)
        .select(*line_keys, "code")
        .distinct()
    )
    denied_count = count_if("is_denied")
    return (
        lookup_join(
            codes, claim_lines(tables.ledger, tables.claims), *line_keys, how="inner"
        )
        .groupBy("payer_id", "code")
        .agg(
            denied_count.alias("denied_lines"),
            total("billed", col("is_denied")).alias("denied_amount"),
            safe_divide(denied_count, count("*")).alias("denial_rate"),
        )
        .filter(col("denied_lines") > 0)
    )


def first_pass_yield(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of procedures paid on their first claim, per payer and month.

    A procedure is attributed to the payer and month of its first claim. `paid_later` measures
    rework: procedures paid only after another claim or a rebill. A charge without an order number
    counts as a separate procedure, and claims with a null date sort last.
    """
    tables = open_tables(spark, source)
    lines = claim_lines(tables.ledger, tables.claims)
    claim_cols = ("submitted_date", "claim_id", "payer_id")
    first_claim = F.min(struct(isnull("submitted_date"), *claim_cols, "is_paid"))
    first_pass_count = count_if("first.is_paid")
    return (
        lookup_join(lines, get_keyed_charges(tables), "charge_id", how="inner")
        .groupBy(charge_procedure_key().alias("procedure"), *claim_cols)
        .agg(bool_or("is_paid").alias("is_paid"))
        .groupBy("procedure")
        .agg(first_claim.alias("first"), bool_or("is_paid").alias("ever_paid"))
        .groupBy(
            "first.payer_id",
            truncate_date("month", "first.submitted_date").alias("first_month"),
        )
        .agg(
            count("*").alias("procedures"),
            first_pass_count.alias("paid_at_once"),
            (count_if("ever_paid") - first_pass_count).alias("paid_later"),
            safe_divide(first_pass_count, count("*")).alias("first_pass_share"),
        )
    )


def compute_denial_recovery(spark: SparkSession, source: Source) -> DataFrame:
    """Match each denied line to the next payment for its procedure, across claims and rebills."""
    tables = open_tables(spark, source)
    denials = (
        claim_lines(
            tables.ledger.filter(entry_types.is_payer_response()), tables.claims
        )
        .filter("is_denied")
        .selectExpr(
            "charge_id",
            "claim_id",
            "payer_id",
            "remittance_entry_id AS entry_id",
            "remittance_date AS post_date",
        )
    )
    payments = deduplicate_entries(
        tables.ledger.filter(entry_types.is_payment()),
        "charge_id",
        "post_date",
        "amount",
    )
    # Union denials and payments into one timeline per key to avoid a many-to-many join.
    match_keys = get_keyed_charges(tables).select("charge_id", "match_key")
    events = denials.unionByName(payments, allowMissingColumns=True)
    events = materialize(lookup_join(events, match_keys, "charge_id", how="inner"))
    is_payment = col("amount").isNotNull()
    payment = when(is_payment, struct("entry_id", "amount", "post_date"))
    return (
        with_running_aggregates(
            events, ["match_key"], ["entry_id"], recovery=min_after(payment)
        )
        .filter(~is_payment)
        .select(
            "charge_id",
            "claim_id",
            "payer_id",
            col("entry_id").alias("denial_id"),
            col("recovery.entry_id").alias("payment_id"),
            (-col("recovery.amount")).alias("recovered_amount"),
            days_between("post_date", "recovery.post_date").alias("days_to_recover"),
        )
    )


def get_rebill_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each rebill with the days since the procedure's previous bill and any payer change."""
    tables = open_tables(spark, source)
    bills = enrich_entries(
        tables.ledger.filter(entry_types.is_bill()),
        get_keyed_charges(tables),
        tables.claims,
    )
    bill_cols = ("entry_id", "payer_id", "post_date")
    bills = bills.filter(col("charge_id").isNotNull()).select(
        "match_key", "charge_id", *bill_cols
    )
    history = with_running_aggregates(
        materialize(bills),
        ["match_key"],
        ["entry_id"],
        earlier=count_before(),
        previous=max_before(struct(*bill_cols)),
    )
    return history.filter(col("earlier") > 0).select(
        "entry_id",
        "charge_id",
        (col("earlier") + 1).alias("bill_number"),
        col("previous.entry_id").alias("previous_entry_id"),
        "payer_id",
        col("previous.payer_id").alias("previous_payer_id"),
        (~col("payer_id").eqNullSafe(col("previous.payer_id"))).alias("payer_changed"),
        days_between("previous.post_date", "post_date").alias("days_since"),
    )


def underpaid_lines(
    spark: SparkSession, source: Source, *, below_percent: int = 80, min_lines: int = 5
) -> DataFrame:
    """Return lines paid below `below_percent` of the payer's median payment for the procedure.

    Uses the exact lower median and requires at least `min_lines` paid lines per payer and procedure.
    """
    tables = open_tables(spark, source)
    fee_keys = ["payer_id", "procedure_id"]
    lines = claim_lines(
        tables.ledger.filter(entry_types.is_payer_cash()), tables.claims
    )
    procedures = tables.charges.filter(col("procedure_id").isNotNull())
    lines = lookup_join(
        lines.filter(col("paid") > 0), procedures, "charge_id", how="inner"
    )
    lines = materialize(lines.select("charge_id", "claim_id", *fee_keys, "paid"))

    histogram = lines.groupBy(*fee_keys, "paid").count()
    cumulative_counts = with_running_aggregates(
        histogram, fee_keys, ["paid"], below=sum_before(col("count"))
    )
    group_sizes = (
        lines.groupBy(*fee_keys)
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_lines)
    )
    medians = (
        lookup_join(cumulative_counts, group_sizes, *fee_keys, how="inner")
        .filter(2 * col("below") < col("size"))
        .groupBy(*fee_keys)
        .agg(F.max("paid").alias("usual_paid"))
    )
    return (
        lookup_join(lines, medians, *fee_keys, how="inner")
        .filter(col("paid") * 100 < col("usual_paid") * below_percent)
        .withColumn("shortfall", (col("usual_paid") - col("paid")).cast(TOTAL_TYPE))
    )
