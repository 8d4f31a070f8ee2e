"""Audits that find where the extract's rules drop, merge or misclassify data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    inline,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from claimloom.functions import entry_types
from claimloom.functions.money import coalesce_amount, total
from claimloom.functions.text import LIST_SEPARATOR, fold
from claimloom.operators.advice import filter_coded_advice
from claimloom.operators.joins import lookup_join
from claimloom.operators.ledger import (
    get_candidate_entries,
    deduplicate_entries,
    get_keyed_charges,
    flag_candidate_entries,
    with_charge,
)
from claimloom.sources.tables import Source, open_tables


def reconcile_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Count and total all ledger entries by outcome (`fate`): extracted or an exclusion reason."""
    default_outcome = (
        when(col("is_candidate"), "superseded")
        .when(entry_types.is_payer_cash(), "payment_not_candidate")
        .otherwise("other_type")
    )
    candidate_match_key = when(col("is_candidate"), col("match_key"))
    groups = (
        flag_candidate_entries(open_tables(spark, source))
        .groupBy(default_outcome.alias("fate"), candidate_match_key.alias("match_key"))
        .agg(
            count("*").alias("entries"),
            total("amount").alias("amount"),
            coalesce_amount(max_by("amount", "entry_id")).alias("newest_amount"),
            max_by("payer_id", "entry_id").alias("newest_payer_id"),
        )
    )

    def build_subtotal(outcome: Column, entry_count: Column, amount: Column) -> Column:
        return struct(
            outcome.alias("fate"), entry_count.alias("entries"), amount.alias("amount")
        )

    # Split each group into its latest entry and the rest. The outcomes differ only for candidates.
    latest_outcome = (
        when(col("match_key").isNull(), col("fate"))
        .when(col("newest_payer_id").isNull(), "no_payer")
        .otherwise("extracted")
    )
    latest = build_subtotal(latest_outcome, lit(1), col("newest_amount"))
    earlier = build_subtotal(
        col("fate"), col("entries") - 1, col("amount") - col("newest_amount")
    )
    return (
        groups.select(inline(array(latest, earlier)))
        .filter(col("entries") > 0)
        .groupBy("fate")
        .agg(F.sum("entries").alias("entries"), total("amount").alias("amount"))
    )


def find_charge_key_collisions(spark: SparkSession, source: Source) -> DataFrame:
    """Find keys shared by distinct (order, lab, procedure) tuples; the extract keeps only one."""
    key_parts = struct(fold("order_number"), "lab_id", "procedure_id")
    return (
        get_keyed_charges(open_tables(spark, source))
        .groupBy("match_key")
        .agg(
            count_distinct(key_parts).alias("variants"),
            count("*").alias("charges"),
            F.min("charge_id").alias("first_charge_id"),
            F.max("charge_id").alias("last_charge_id"),
        )
        .filter(col("variants") > 1)
    )


def find_misclassified_ledger_types(spark: SparkSession, source: Source) -> DataFrame:
    """Find charges whose 'paid without remittance' status differs between digit matching and exact
    type code matching. `odd_types` lists the local codes that cause the mismatch.
    """
    tables = open_tables(spark, source)
    has_payment_digit = entry_types.has_payment_digit()
    has_remittance_digit = entry_types.has_remittance_digit()
    is_payer_cash = entry_types.is_payer_cash()
    is_remittance = entry_types.is_remittance()
    # The collected set is bounded: only a few dozen short codes contain a 3 or 5.
    ambiguous_types = sort_array(
        collect_set(when(~is_payer_cash & ~is_remittance, col("type_id")))
    )
    return (
        tables.ledger.filter(has_payment_digit | has_remittance_digit)
        .groupBy("charge_id")
        .agg(
            (bool_or(has_payment_digit) & ~bool_or(has_remittance_digit)).alias(
                "by_digits"
            ),
            (bool_or(is_payer_cash) & ~bool_or(is_remittance)).alias("by_codes"),
            array_join(ambiguous_types.cast("array<string>"), LIST_SEPARATOR).alias(
                "odd_types"
            ),
        )
        .filter(col("by_digits") != col("by_codes"))
        .join(tables.charges, "charge_id", "semi")
    )


def find_latest_bills_without_payer(spark: SparkSession, source: Source) -> DataFrame:
    """Find procedures excluded from the extract because their latest candidate has no payer.

    `earlier_payer_id` is the procedure's last non-null payer, included to help correct the record.
    """
    reason = (
        when(col("claim_id").isNull(), "no_claim")
        .when(~col("has_claim"), "unknown_claim")
        .otherwise("no_payer")
    )
    latest_cols = ("entry_id", "charge_id", "claim_id", "has_claim", "payer_id")
    id_with_payer = when(col("payer_id").isNotNull(), col("entry_id"))
    return (
        get_candidate_entries(open_tables(spark, source))
        .groupBy("match_key")
        .agg(
            *(max_by(name, "entry_id").alias(name) for name in latest_cols),
            max_by("payer_id", id_with_payer).alias("earlier_payer_id"),
        )
        .filter(col("payer_id").isNull())
        .select("entry_id", "charge_id", reason.alias("reason"), "earlier_payer_id")
    )


def find_cross_key_remittances(spark: SparkSession, source: Source) -> DataFrame:
    """Find remittances that span multiple procedures, each of which gets the combined code list."""
    tables = open_tables(spark, source)
    counts = (
        filter_coded_advice(tables.advice)
        .filter(col("remittance_id").isNotNull())
        .groupBy("remittance_id", "entry_id")
        .count()
    )
    entries = lookup_join(
        counts, deduplicate_entries(tables.ledger, "charge_id"), "entry_id", how="inner"
    )
    return (
        with_charge(entries, get_keyed_charges(tables))
        .groupBy("remittance_id")
        .agg(
            count_distinct("match_key").alias("key_count"),
            count("*").alias("entries"),
            F.sum("count").alias("advice_rows"),
        )
        .filter(col("key_count") > 1)
    )
