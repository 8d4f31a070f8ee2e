"""Assembly of the claims extract from latest bills, advice lists, diagnoses and labels."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, when
from pyspark.sql.types import StructField, StructType

from claimloom.functions import entry_types
from claimloom.operators import labels
from claimloom.operators.advice import (
    build_advice_lists,
    get_top_advice_per_entry,
    count_advice_codes,
)
from claimloom.operators.bills import (
    summarize_charges,
    get_latest_bills,
    merge_summaries,
)
from claimloom.operators.diagnoses import get_primary_diagnoses
from claimloom.operators.joins import (
    prefilter_by_keys,
    find_broadcastable_tables,
    lookup_join,
)
from claimloom.operators.ledger import deduplicate_entries, get_keyed_charges
from claimloom.sources.schemas import ID, TEXT, TIMESTAMP
from claimloom.sources.tables import BillingTables

# The columns that downstream consumers of the extract expect, in order.
EXTRACT_SCHEMA = StructType(
    [
        StructField("charge_id", ID),
        StructField("submitted_date", TIMESTAMP),
        StructField("remittance_date", TIMESTAMP),
        StructField("cpt_code", TEXT),
        StructField("diagnosis_code", TEXT),
        StructField("payer", TEXT),
        StructField("payer_id", ID),
        StructField("payer_group", TEXT),
        StructField("client", TEXT),
        StructField("client_id", ID),
        StructField("provider", TEXT),
        StructField("provider_id", ID),
        StructField("advice_list", TEXT),
    ]
)
EXTRACT_COLUMNS = tuple(EXTRACT_SCHEMA.names)

# Placeholder advice list for a payment that has no advice.
PAID_WITHOUT_ADVICE = "PWA"

# The charge columns included with each latest bill by default.
CHARGE_ID_COLUMNS = ("charge_id", "match_key", "client_id", "provider_id")


def get_charges_with_diagnoses(tables: BillingTables) -> DataFrame:
    """Return each charge's `match_key` and the columns it contributes to the extract."""
    charges = get_keyed_charges(tables).select(*CHARGE_ID_COLUMNS, "cpt_code")
    return charges.join(get_primary_diagnoses(tables.diagnoses), "charge_id", "left")


def with_remittance_date(bills: DataFrame) -> DataFrame:
    """Add `remittance_date` to latest bills: `post_date` for payments, else `answer_post_date`."""
    payment_date = when(entry_types.is_payer_cash(), col("post_date"))
    return bills.withColumn(
        "remittance_date", payment_date.otherwise(col("answer_post_date"))
    )


def with_advice_list(bills: DataFrame, advice_lists: DataFrame) -> DataFrame:
    """Look up `advice_list` by `answer_remittance_id`. Payments default to `PAID_WITHOUT_ADVICE`."""
    advice_lists = advice_lists.withColumnRenamed(
        "remittance_id", "answer_remittance_id"
    )
    advice_or_default = coalesce(
        "advice_list", when(entry_types.is_payer_cash(), PAID_WITHOUT_ADVICE)
    )
    return lookup_join(bills, advice_lists, "answer_remittance_id").withColumn(
        "advice_list", advice_or_default
    )


def get_bills_with_remittance_date(tables: BillingTables) -> DataFrame:
    """Return the latest bills with their `remittance_date`."""
    return _build_latest_bills(
        tables, get_top_advice_per_entry(tables.advice, tables.ledger)
    )


def get_bills_and_codes(
    tables: BillingTables, charges: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the latest bills with `remittance_date`, and advice code counts for all remittances.

    Pass keyed `charges` to include additional charge columns.
    """
    # Both outputs depend on the top advice, and Spark reuses an exchange only if its consumers
    # need identical data. Repartitioning by all columns with a non-nullable id prevents column
    # pruning and filter pushdown from making the two plans differ.
    top_advice = get_top_advice_per_entry(tables.advice, tables.ledger).fillna(
        0, ["entry_id"]
    )
    top_advice = top_advice.repartition(*top_advice.columns)
    return _build_latest_bills(tables, top_advice, charges), count_advice_codes(
        tables.advice, top_advice
    )


def get_bill_outcomes(
    tables: BillingTables, charges: DataFrame | None = None
) -> DataFrame:
    """Return the unlabeled extract: the bills from `get_bills_and_codes` with `advice_list`."""
    bills, code_counts = get_bills_and_codes(tables, charges)
    return with_advice_list(bills, build_advice_lists(code_counts))


def build_party_labels(tables: BillingTables) -> dict[str, DataFrame]:
    """Build a label lookup table keyed by `<party>_id` for 'provider', 'client' and 'payer'."""
    return {
        "provider": labels.build_provider_labels(tables.providers).drop("name"),
        "client": labels.build_client_labels(tables.clients),
        "payer": labels.build_payer_labels(tables.payers, tables.financial_classes),
    }


def find_broadcastable_parties(tables: BillingTables) -> set[str]:
    """Return the parties whose labels can be broadcast, based on their source table sizes."""
    payers = lookup_join(tables.payers, tables.financial_classes, "class_id")
    return find_broadcastable_tables(
        {"provider": tables.providers, "client": tables.clients, "payer": payers}
    )


def assemble_extract(
    bills: DataFrame,
    code_counts: DataFrame,
    party_labels: Mapping[str, DataFrame],
    broadcast_parties: Collection[str] = (),
) -> DataFrame:
    """Join labels and advice lists to bills, returning `match_key` and the extract columns.

    Labels for `broadcast_parties` are broadcast and joined after the final shuffle.
    """
    for party, labels_df in party_labels.items():
        if party not in broadcast_parties:
            bills = lookup_join(bills, labels_df, f"{party}_id")
    # One task must hold a remittance's whole list anyway, so its counts can be aggregated there too.
    advice_lists = build_advice_lists(code_counts.repartition("remittance_id"))
    # Lists are unbounded, so join them in the final shuffle to avoid reshuffling their copies.
    bills = with_advice_list(bills, advice_lists)
    for party, labels_df in party_labels.items():
        if party in broadcast_parties:
            bills = lookup_join(bills, broadcast(labels_df), f"{party}_id")
    return bills.select("match_key", *EXTRACT_COLUMNS)


def keyed_extract(
    tables: BillingTables, party_labels: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Return `match_key` and the extract columns. Labels default to `build_party_labels`."""
    bills, code_counts = get_bills_and_codes(tables, get_charges_with_diagnoses(tables))
    return assemble_extract(
        bills,
        code_counts,
        party_labels or build_party_labels(tables),
        find_broadcastable_parties(tables),
    )


def summarize_ledger(
    tables: BillingTables, ledger: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the charge summaries and advice code counts for a subset of the ledger."""
    charges = get_charges_with_diagnoses(tables)
    top_advice = get_top_advice_per_entry(tables.advice, ledger)
    summaries = summarize_charges(ledger, tables.claims, charges, top_advice)
    return summaries, count_advice_codes(tables.advice, deduplicate_entries(ledger))


def get_affected_keys(
    summaries: DataFrame, new_summaries: DataFrame, new_codes: DataFrame
) -> DataFrame:
    """Return a superset of the keys with a new entry or remittance code. May contain duplicates."""
    updated_remittances = new_codes.selectExpr("remittance_id AS answer_remittance_id")
    affected_summaries = prefilter_by_keys(
        summaries, updated_remittances, "answer_remittance_id"
    )
    return new_summaries.select("match_key").union(
        affected_summaries.select("match_key")
    )


def build_bills_from_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial ledger summaries into the bills that `assemble_extract` expects."""
    bills = with_remittance_date(get_latest_bills(merge_summaries(summaries)))
    return bills.drop("entry_id", "post_date", "answer_entry_id", "answer_post_date")


def _build_latest_bills(
    tables: BillingTables, top_advice: DataFrame, charges: DataFrame | None = None
) -> DataFrame:
    if charges is None:
        charges = get_keyed_charges(tables).select(*CHARGE_ID_COLUMNS)
    summaries = summarize_charges(tables.ledger, tables.claims, charges, top_advice)
    return with_remittance_date(get_latest_bills(summaries))
