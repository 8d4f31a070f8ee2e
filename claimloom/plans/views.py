"""Drill-down views for analysts. Each applies a single extract rule to the full tables,
to answer questions such as "why is this payment missing?" or "where does this label come from?".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc,
    expr,
    instr,
    length,
    lit,
    rtrim,
    substr,
    when,
)

from claimloom.functions import entry_types, text
from claimloom.operators import advice, labels, ledger
from claimloom.operators.joins import lookup_join, salted_lookup
from claimloom.plans import steps
from claimloom.sources.tables import Source, open_tables


def get_raw_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw source ledger in its declared schema, including duplicates."""
    return open_tables(spark, source).ledger


def select_charge_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Select the charge columns that are joined onto bills, using their extract names."""
    charges = open_tables(spark, source).charges
    return charges.select(
        "charge_id", "service_date", "cpt_code", "client_id", "provider_id"
    )


def get_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ledger rows for payments received from a payer."""
    return open_tables(spark, source).ledger.filter(entry_types.is_payment())


def get_claims_without_payer(spark: SparkSession, source: Source) -> DataFrame:
    """Return submitted claims with no payer. Their bills are excluded from the extract."""
    claims = open_tables(spark, source).claims
    return claims.filter(col("payer_id").isNull() & col("submitted_date").isNotNull())


def get_nonblank_advice(spark: SparkSession, source: Source) -> DataFrame:
    """Return advice rows whose code is not null, empty or all spaces."""
    return advice.filter_coded_advice(open_tables(spark, source).advice)


def get_payments_by_type_digit(spark: SparkSession, source: Source) -> DataFrame:
    """Return ledger rows whose formatted type has a payment digit but no remittance digit."""
    type_code = entry_types.format_type_code()
    return open_tables(spark, source).ledger.filter(
        type_code.like("%3%") & ~type_code.like("%5%")
    )


def classify_ledger_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Label each ledger row with a human-readable entry kind."""
    kind = (
        when(entry_types.is_bill(), "bill")
        .when(entry_types.is_payment(), "payment")
        .when(entry_types.is_payer_cash() & (col("amount") > 0), "reversal")
        .when(entry_types.is_remittance(), "remittance")
        .when(
            entry_types.has_payment_digit() | entry_types.has_remittance_digit(),
            "ambiguous",
        )
        .otherwise("other")
    )
    return open_tables(spark, source).ledger.select(
        "entry_id", "type_id", kind.alias("kind")
    )


def classify_diagnosis_formats(spark: SparkSession, source: Source) -> DataFrame:
    """Classify non-null diagnoses as 'single', 'several' or 'empty_first' by separator position."""
    code_format = expr(
        "CASE instr(code, ';') WHEN 0 THEN 'single' WHEN 1 THEN 'empty_first' ELSE 'several' END"
    )
    diagnoses = open_tables(spark, source).diagnoses.filter(col("code").isNotNull())
    return diagnoses.withColumn("shape", code_format)


def join_ledger_with_claims(spark: SparkSession, source: Source) -> DataFrame:
    """Left-join ledger rows to claims to add the payer and submission date."""
    tables = open_tables(spark, source)
    return salted_lookup(tables.ledger, tables.claims, "claim_id")


def join_advice_with_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Inner-join non-blank advice rows to their ledger entries."""
    tables = open_tables(spark, source)
    return advice.join_advice_to_entries(tables.advice, tables.ledger)


def get_charge_parties(spark: SparkSession, source: Source) -> DataFrame:
    """Return each charge with its client label, provider label and lab name."""
    tables = open_tables(spark, source)
    charges = lookup_join(
        tables.charges, labels.build_provider_labels(tables.providers), "provider_id"
    )
    charges = lookup_join(
        charges, labels.build_client_labels(tables.clients), "client_id"
    )
    charges = lookup_join(charges, tables.labs, "lab_id")
    return charges.select("charge_id", "lab_name", "client", "provider")


def get_remitted_charge_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return payments excluded from the candidates because their charge has a remittance."""
    ledger_df = open_tables(spark, source).ledger
    remitted_ids = (
        ledger_df.filter(entry_types.has_remittance_digit())
        .select("charge_id")
        .distinct()
    )
    payments = ledger_df.filter(entry_types.is_payment())
    return salted_lookup(payments, remitted_ids, "charge_id", how="semi")


def label_latest_candidates_with_payer(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Return all ranked candidates, adding the payer label only to the latest one per key."""
    tables = open_tables(spark, source)
    payers = steps.payer_labels(spark, tables).withColumnRenamed(
        "payer_id", "labelled_id"
    )
    join_condition = (col("payer_id") == col("labelled_id")) & (col("seq") == 1)
    joined = steps.get_billing_candidates(spark, tables).join(
        payers, join_condition, "left"
    )
    return joined.select("transaction_id", "seq", "payer_id", "payer")


def join_charges_with_key_response(spark: SparkSession, source: Source) -> DataFrame:
    """Join each charge to its key's latest payer response, which may belong to another charge."""
    tables = open_tables(spark, source)
    responses = get_latest_response_per_key(spark, tables).selectExpr(
        "match_key", "entry_id AS answer_entry_id", "charge_id AS answered_charge_id"
    )
    joined = lookup_join(ledger.get_keyed_charges(tables), responses, "match_key")
    return joined.select("charge_id", "answer_entry_id", "answered_charge_id")


def count_clients_sharing_name(spark: SparkSession, source: Source) -> DataFrame:
    """Count the clients that share each client's name. The count is null for a null name."""
    clients = labels.with_name_group(open_tables(spark, source).clients)
    return clients.select("client_id", "name", "namesakes")


def count_diagnoses_per_charge(spark: SparkSession, source: Source) -> DataFrame:
    """Count each charge's non-null diagnosis codes, from which its primary diagnosis is chosen."""
    tables = open_tables(spark, source)
    charge_diagnoses = tables.diagnoses.filter(
        col("charge_id") == col("charge.charge_id").outer()
    )
    code_count = charge_diagnoses.select(count("code")).scalar()
    return tables.charges.alias("charge").select("charge_id", code_count.alias("codes"))


def entry_advice_lists(spark: SparkSession, source: Source) -> DataFrame:
    """List the distinct advice codes per entry id, ordered by their lowest sequence number."""
    coded_advice = advice.filter_coded_advice(open_tables(spark, source).advice)
    return (
        coded_advice.groupBy("entry_id", text.without_spaces("code").alias("code"))
        .agg(F.min("sequence").alias("sequence"))
        .groupBy("entry_id")
        .agg(text.concat_ordered(col("code"), "sequence").alias("advice_list"))
    )


def get_rebilled_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return keys with multiple charges, which the extract deduplicates to one row."""
    charges = ledger.get_keyed_charges(open_tables(spark, source))
    return (
        charges.groupBy("match_key")
        .agg(count("*").alias("charges"))
        .filter("charges > 1")
    )


def count_providers_by_name(spark: SparkSession, source: Source) -> DataFrame:
    """Count providers per normalized name, with the canonical spelling used in their labels."""
    return labels.build_name_groups(
        labels.with_provider_name(open_tables(spark, source).providers)
    )


def deduplicate_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Drop the duplicate ledger rows caused by reading the source without locks."""
    return open_tables(spark, source).ledger.distinct()


def rank_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Rank candidates within each key, latest first."""
    return steps.get_billing_candidates(spark, source).select(
        "charge_key", "transaction_id", "seq"
    )


def rank_advice(spark: SparkSession, source: Source) -> DataFrame:
    """Rank advice codes within each key, in the order defined by `steps.get_charge_advice`."""
    return steps.get_charge_advice(spark, source).select(
        "charge_key", "transaction_id", "code", "seq"
    )


def get_latest_response_per_key(spark: SparkSession, source: Source) -> DataFrame:
    """Return each key's latest entry with advice, which sets its bill's remittance and date."""
    tables = open_tables(spark, source)
    responses = advice.get_top_advice_per_entry(tables.advice, tables.ledger)
    # Spark keeps one row per key in each task before the shuffle, so hot keys do not cause skew.
    row_number = F.row_number().over(
        Window.partitionBy("match_key").orderBy(desc("entry_id"))
    )
    ranked = ledger.with_charge(responses, ledger.get_keyed_charges(tables)).withColumn(
        "place", row_number
    )
    return ranked.filter(col("place") == 1).select("match_key", *responses.columns)


def get_bills_and_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return the deduplicated bills and payments from which candidates are selected."""
    ledger_df = open_tables(spark, source).ledger
    bills = ledger_df.filter(entry_types.is_bill())
    payments = ledger_df.filter(entry_types.is_payment())
    return bills.unionByName(payments).distinct()


def format_client_names_with_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Format each client as "name (code)" for disambiguation, treating null parts as empty."""
    name_with_code = text.run_together("name", lit(" ("), "code", lit(")"))
    return open_tables(spark, source).clients.select(
        "client_id", name_with_code.alias("name_with_code")
    )


def get_complete_provider_names(spark: SparkSession, source: Source) -> DataFrame:
    """Concatenate each provider's first and last name, returning null if either is null."""
    name = concat("first_name", lit(" "), "last_name")
    return open_tables(spark, source).providers.select(
        "provider_id", name.alias("complete_name")
    )


def get_claim_payer_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return the long name of each claim's payer, falling back to the short name if it is null."""
    tables = open_tables(spark, source)
    claims = lookup_join(
        tables.claims, labels.with_payer_name(tables.payers), "payer_id"
    )
    return claims.select("claim_id", "payer_id", "name")


def summarize_entry_types(spark: SparkSession, source: Source) -> DataFrame:
    """Return each entry type in the ledger with its row count and two-character formatted code."""
    counts = (
        open_tables(spark, source)
        .ledger.groupBy("type_id")
        .agg(count("*").alias("rows"))
    )
    return counts.withColumn("written", text.format_fixed_width(col("type_id"), 2))


def format_advice_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each advice row with its code stripped of spaces, as it appears in advice lists."""
    return open_tables(spark, source).advice.withColumn(
        "listed_as", text.without_spaces("code")
    )


def get_name_part_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Return the trimmed length of each provider name part. Full names omit zero-length parts."""
    lengths = [
        text.trimmed_length(part).alias(f"{part}_length") for part in labels.NAME_PARTS
    ]
    return open_tables(spark, source).providers.select("provider_id", *lengths)


def trim_order_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Trim and flag trailing spaces in order numbers, which stop a rebill from matching its key."""
    trimmed = rtrim("order_number")
    return open_tables(spark, source).charges.select(
        "charge_id",
        trimmed.alias("unpadded"),
        (trimmed != col("order_number")).alias("padded"),
    )


def locate_diagnosis_separators(spark: SparkSession, source: Source) -> DataFrame:
    """Add the position of the first separator in each diagnosis code, or 0 if there is none."""
    position = instr("code", text.LIST_SEPARATOR)
    return open_tables(spark, source).diagnoses.withColumn("separator_at", position)


def split_diagnosis_codes(spark: SparkSession, source: Source) -> DataFrame:
    """XML-escape each diagnosis code and split it into its first item and the remainder."""
    escaped = text.escape_xml("code")
    first_code = text.first_item(escaped)
    remainder = substr(escaped, length(first_code) + 1)
    return open_tables(spark, source).diagnoses.withColumns(
        {"kept": first_code, "lost": remainder}
    )
