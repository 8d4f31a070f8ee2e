"""Intermediate steps of the claims extract, exposed as tables for tracing row lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    when,
)

from claimloom.functions import entry_types
from claimloom.functions.text import fold
from claimloom.operators import advice, diagnoses, labels, ledger
from claimloom.operators.bills import summarize_charges, get_latest_bills
from claimloom.operators.extract import CHARGE_ID_COLUMNS, get_bill_outcomes
from claimloom.operators.joins import lookup_join
from claimloom.operators.running import count_after, with_running_aggregates
from claimloom.sources.tables import Source, open_tables
from claimloom.storage.scratch import materialize

# Output columns for an entry with its charge and claim. Billing staff call an entry a transaction.
LEDGER_SELECT_EXPRS = (
    "charge_id",
    "entry_id AS transaction_id",
    "charge_key",
    "type_id",
    "service_date",
    "amount AS charged_amount",
    "cpt_code",
    "payer_id",
    "submitted_date",
    "client_id",
    "provider_id",
    "post_date",
    "amount",
)


def charge_key(spark: SparkSession, source: Source) -> DataFrame:
    """Return each charge's raw business key and the normalized key used to match rebills."""
    charges = ledger.get_keyed_charges(open_tables(spark, source))
    return charges.select("charge_id", "charge_key", "match_key")


def billing_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return deduplicated ledger entries, left-joined to their charge and claim."""
    tables = open_tables(spark, source)
    entries = ledger.enrich_entries(
        tables.ledger, ledger.get_keyed_charges(tables), tables.claims
    )
    return entries.selectExpr(*LEDGER_SELECT_EXPRS)


def unremitted_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Return charges with a payment entry but no remittance entry, based on type code digits.

    `type_list` lists all their entry types. Orphan entries are grouped under a null charge id.
    """
    tables = open_tables(spark, source)
    flags = (
        tables.ledger.groupBy("charge_id")
        .agg(
            bool_or(entry_types.has_payment_digit()).alias("paid"),
            bool_or(entry_types.has_remittance_digit()).alias("remitted"),
        )
        .join(
            tables.charges.selectExpr("charge_id", "charge_id AS known_id"),
            "charge_id",
            "left",
        )
    )
    # Filter on the flags first to avoid building type lists for excluded groups.
    is_orphan = col("known_id").isNull()
    orphans_unremitted = (
        flags.filter(is_orphan).select(bool_or("paid") & ~bool_or("remitted")).scalar()
    )
    unremitted = flags.filter(
        when(is_orphan, orphans_unremitted).otherwise(col("paid") & ~col("remitted"))
    )
    entries = ledger.deduplicate_entries(tables.ledger, "charge_id", "type_id")
    entries = lookup_join(
        entries, unremitted, "charge_id", how="inner", match_null=True
    )
    return ledger.build_type_lists(entries.withColumn("charge_id", col("known_id")))


def get_unremitted_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return payments with a payer on existing charges whose entries have no remittance digit."""
    payments = ledger.flag_candidate_entries(
        open_tables(spark, source), entry_types.is_payment()
    )
    return payments.filter("is_candidate").selectExpr(*LEDGER_SELECT_EXPRS)


def get_billing_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Return all bills and unremitted payments, ranked within each key by descending entry id."""
    candidates = ledger.get_candidate_entries(open_tables(spark, source))
    df = materialize(candidates.selectExpr("match_key", *LEDGER_SELECT_EXPRS))
    ranked = with_running_aggregates(
        df, ["match_key"], ["transaction_id"], newer=count_after()
    )
    return ranked.withColumn("seq", col("newer") + 1).drop("match_key", "newer")


def get_latest_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest candidate per key, dropping keys whose latest candidate has no payer."""
    tables = open_tables(spark, source)
    charge_cols = (*CHARGE_ID_COLUMNS, "charge_key", "service_date", "cpt_code")
    charges = ledger.get_keyed_charges(tables).select(*charge_cols)
    summaries = summarize_charges(
        tables.ledger, tables.claims, charges, with_amounts=True
    )
    return get_latest_bills(summaries).selectExpr(*LEDGER_SELECT_EXPRS)


def get_charge_advice(spark: SparkSession, source: Source) -> DataFrame:
    """Return each advice code with its ledger entry and charge key, ranked within the key.

    Rows are ordered by entry id, normalized code, sequence, remittance id and code, all descending.
    """
    df = advice.join_advice_to_charges(open_tables(spark, source)).withColumns(
        {
            "transaction_id": col("entry_id"),
            "folded_code": fold("code"),
            "copy": monotonically_increasing_id(),
        }
    )
    output_cols = [
        "transaction_id",
        "remittance_id",
        "code",
        "post_date",
        "type_id",
        "charge_key",
    ]
    # `copy` breaks ties between identical rows; materializing keeps its values stable.
    df = materialize(
        df.select(*output_cols, "match_key", "folded_code", "sequence", "copy")
    )
    order_cols = [
        "transaction_id",
        "folded_code",
        "sequence",
        "remittance_id",
        "code",
        "copy",
    ]
    ranked = with_running_aggregates(df, ["match_key"], order_cols, above=count_after())
    return ranked.select(*output_cols, (col("above") + 1).alias("seq"))


def build_remittance_advice_lists(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each remittance's advice codes into a sorted list, keeping duplicates."""
    tables = open_tables(spark, source)
    entries = ledger.deduplicate_entries(tables.ledger)
    return advice.build_advice_lists(advice.count_advice_codes(tables.advice, entries))


def get_remittance_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the payer's response date and advice codes for each latest bill.

    The response is the key's top-ranked advice, which may belong to an earlier charge with the
    same key. 'PWA' marks a payment without advice.
    """
    return get_bill_outcomes(open_tables(spark, source)).selectExpr(
        "entry_id AS transaction_id",
        "charge_id",
        "type_id",
        "remittance_date",
        "advice_list",
    )


def payer_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return each payer's label and financial class, appending the code to duplicate names."""
    tables = open_tables(spark, source)
    return labels.build_payer_labels(tables.payers, tables.financial_classes)


def get_payer_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each payer's financial class name and claim count."""
    tables = open_tables(spark, source)
    payers = lookup_join(tables.payers, tables.financial_classes, "class_id")
    return payers.join(
        tables.claims.groupBy("payer_id").count(), "payer_id", "left"
    ).select("payer_id", "payer_group", coalesce("count", lit(0)).alias("claims"))


def client_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return each client's label, appending the code to duplicate names."""
    return labels.build_client_labels(open_tables(spark, source).clients)


def provider_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return each provider's code and full name, built from five optional parts."""
    providers = labels.with_provider_name(open_tables(spark, source).providers)
    return providers.select("provider_id", "code", "name")


def provider_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return each provider's full name and label, appending the code to duplicate names."""
    return labels.build_provider_labels(open_tables(spark, source).providers)


def diagnosis_list(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each charge's diagnoses into an XML-escaped list of at most 1,000 characters."""
    return diagnoses.build_diagnosis_lists(open_tables(spark, source).diagnoses)


def primary_diagnosis(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first diagnosis of each candidate's charge, as it appears in the extract."""
    tables = open_tables(spark, source)
    primary_diagnoses = diagnoses.get_primary_diagnoses(tables.diagnoses)
    charges = tables.charges.select("charge_id").join(
        primary_diagnoses, "charge_id", "left"
    )
    return ledger.get_candidate_entries(tables, charges).selectExpr(
        "entry_id AS transaction_id", "diagnosis_code AS code"
    )
