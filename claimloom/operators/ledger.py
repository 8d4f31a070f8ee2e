"""Deduplication of ledger entries and enrichment with their charges and claims."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
)

from claimloom.functions import entry_types
from claimloom.functions.text import (
    fold,
    non_blank,
    concat_ordered,
    repeat_item,
    run_together,
)
from claimloom.operators.joins import prefilter_by_keys, fits_broadcast, lookup_join
from claimloom.sources.tables import BillingTables
from claimloom.storage.scratch import materialize, materialized


def get_keyed_charges(tables: BillingTables) -> DataFrame:
    """Return the charges with the business key that links a procedure to its rebills.

    `charge_key` concatenates order number, lab name and procedure id without a separator, so keys
    can collide. Comparisons use the normalized form, `match_key`. Neither column is ever null.
    """
    key = run_together("order_number", "lab_name", col("procedure_id").cast("string"))
    with_lab = lookup_join(tables.charges, tables.labs, "lab_id")
    return with_lab.withColumns({"charge_key": key, "match_key": fold(key)})


def charge_procedure_key() -> Column:
    """Build the reporting procedure key: `match_key`, plus `charge_id` if there is no order number."""
    fallback_id = when(non_blank("order_number"), None).otherwise(col("charge_id"))
    return struct("match_key", fallback_id.alias("charge_id"))


def deduplicate_entries(ledger: DataFrame, *columns: str) -> DataFrame:
    """Select `entry_id` and the given columns, dropping duplicate source rows."""
    return ledger.select("entry_id", *columns).distinct()


def split_duplicate_entries(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the ledger into rows known to be unique by `entry_id` and possible duplicates.

    The split shuffles only ids, so only the possible duplicates need a shuffle to deduplicate.
    """
    return _split_by_duplicate_ids(
        ledger, materialize(ledger.groupBy("entry_id").count().filter("count > 1"))
    )


@contextmanager
def unseen_entries(batch: DataFrame, stored: DataFrame) -> Iterator[DataFrame]:
    """Yield the deduplicated `batch` entries not in `stored`. Valid only within the context."""
    existing_ids = prefilter_by_keys(
        stored.select("entry_id"), batch, "entry_id"
    ).withColumn("known", lit(True))
    grouped_ids = existing_ids.union(batch.select("entry_id", lit(False))).groupBy(
        "entry_id"
    )
    counts = grouped_ids.agg(count("*").alias("count"), bool_or("known").alias("known"))
    with materialized(counts.filter("count > 1")) as duplicate_ids:
        unique, possible_duplicates = _split_by_duplicate_ids(batch, duplicate_ids)
        deduplicated = possible_duplicates.dropDuplicates(["entry_id"])
        yield unique.unionByName(
            deduplicated.join(duplicate_ids.filter("known"), "entry_id", "anti")
        )


def with_charge(
    df: DataFrame, charges: DataFrame, *, one_per_charge: bool = False
) -> DataFrame:
    """Left join keyed `charges` on `charge_id`.

    Unmatched rows get a null `charge_id` and share the key ''. With `one_per_charge`, the input
    cannot be skewed, so its partitioning is reused.
    """
    charges = charges.withColumn("_found_id", col("charge_id"))
    if one_per_charge:
        joined = df.join(charges, "charge_id", "left")
    else:
        joined = lookup_join(df, charges, "charge_id")
    keys = [name for name in ("charge_key", "match_key") if name in charges.columns]
    return (
        joined.withColumn("charge_id", col("_found_id"))
        .drop("_found_id")
        .fillna("", keys)
    )


def with_payer(df: DataFrame, claims: DataFrame) -> DataFrame:
    """Keep the rows whose claim has a payer, and add the claim's columns."""
    return lookup_join(
        df, claims.filter(col("payer_id").isNotNull()), "claim_id", how="inner"
    )


def enrich_entries(
    ledger: DataFrame, charges: DataFrame, claims: DataFrame
) -> DataFrame:
    """Deduplicate entries and join each to its claim and keyed charge."""
    unique, possible_duplicates = split_duplicate_entries(ledger)
    entries = unique.unionByName(possible_duplicates.dropDuplicates(["entry_id"]))
    return with_charge(lookup_join(entries, claims, "claim_id"), charges)


def flag_candidate_entries(
    tables: BillingTables,
    condition: Column | None = None,
    charges: DataFrame | None = None,
) -> DataFrame:
    """Return enriched entries matching `condition`, with `is_candidate` and `has_claim` flags.

    A candidate is an entry that can represent its procedure in the extract: any bill, or a payment
    with a payer on an existing charge that has no entry classified as a remittance. Pass `charges`
    to use different columns from those of the default keyed charges.
    """
    if charges is None:
        charges = get_keyed_charges(tables)
    remitted_charges = (
        tables.ledger.filter(entry_types.has_remittance_digit())
        .select("charge_id", lit(True).alias("remitted"))
        .distinct()
    )
    entries = enrich_entries(
        tables.ledger if condition is None else tables.ledger.filter(condition),
        charges.join(remitted_charges, "charge_id", "left"),
        tables.claims.withColumn("has_claim", lit(True)),
    )
    is_unremitted_payment = (
        entry_types.is_payment()
        & col("payer_id").isNotNull()
        & col("charge_id").isNotNull()
        & col("remitted").isNull()
    )
    return entries.withColumns(
        {
            "is_candidate": coalesce(
                entry_types.is_bill() | is_unremitted_payment, lit(False)
            ),
            "has_claim": col("has_claim").isNotNull(),
        }
    ).drop("remitted")


def get_candidate_entries(
    tables: BillingTables, charges: DataFrame | None = None
) -> DataFrame:
    """Return the entries that `flag_candidate_entries` marks as candidates."""
    is_bill_or_payment = entry_types.is_bill() | entry_types.is_payment()
    return (
        flag_candidate_entries(tables, is_bill_or_payment, charges)
        .filter("is_candidate")
        .drop("is_candidate")
    )


def build_type_lists(entries: DataFrame) -> DataFrame:
    """Build each charge's ascending `type_list` of formatted codes from deduplicated `entries`."""
    # All long codes format identically, so clamp them and keep one count per formatted type.
    short_codes = entry_types.SHORT_TYPE_CODES
    clamped = least(
        greatest("type_id", lit(short_codes.start - 1)), lit(short_codes.stop)
    )
    counts = (
        entries.filter(col("type_id").isNotNull())
        .groupBy("charge_id", clamped.alias("type_id"))
        .agg(count("*").alias("entries"))
    )
    repeated_code = repeat_item(entry_types.format_type_code(), col("entries"))
    return counts.groupBy("charge_id").agg(
        concat_ordered(repeated_code, "type_id").alias("type_list")
    )


def _split_by_duplicate_ids(
    ledger: DataFrame, duplicate_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return unique rows and possible duplicates (all rows, if the ids are too many to broadcast)."""
    if not fits_broadcast(duplicate_ids):
        return ledger.limit(0), ledger
    ids = broadcast(duplicate_ids.select("entry_id"))
    has_id = col("entry_id").isNotNull()
    possible_duplicates = ledger.join(ids, "entry_id", "semi").unionByName(
        ledger.filter(~has_id)
    )
    return ledger.filter(has_id).join(ids, "entry_id", "anti"), possible_duplicates
