"""Transformations for remittance advice codes, which explain payer responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from claimloom.functions.text import (
    fold,
    non_blank,
    concat_ordered,
    repeat_item,
    without_spaces,
)
from claimloom.operators.joins import lookup_join, salted_lookup, prefilter_by_bitmap
from claimloom.operators.ledger import get_keyed_charges, with_charge
from claimloom.sources.tables import BillingTables


def filter_coded_advice(advice: DataFrame) -> DataFrame:
    """Return the advice rows with a non-blank code, keeping duplicates."""
    return advice.filter(non_blank("code"))


def get_top_advice_per_entry(advice: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return one row per entry that has advice, with the `remittance_id` of its top advice row.

    Rows are ranked by normalized code, then sequence, then remittance id, descending with nulls last.
    """
    top_row = F.max(struct(fold("code"), "sequence", "remittance_id"))
    coded_advice = filter_coded_advice(advice)
    top_advice = coded_advice.groupBy("entry_id").agg(top_row.alias("top"))
    # Both sides are already partitioned and unique by entry, so the join has no extra shuffle or skew.
    return (
        prefilter_by_bitmap(ledger, coded_advice, "entry_id")
        .dropDuplicates(["entry_id"])
        .join(top_advice, "entry_id")
        .select("entry_id", "charge_id", "post_date", "top.remittance_id")
    )


def count_advice_codes(advice: DataFrame, entries: DataFrame) -> DataFrame:
    """Count each non-blank `code` per remittance and entry, for the deduplicated `entries`."""
    counts = (
        filter_coded_advice(advice)
        .filter(col("remittance_id").isNotNull())
        .groupBy("remittance_id", "entry_id", "code")
        .count()
    )
    return lookup_join(counts, entries.select("entry_id"), "entry_id", how="semi")


def build_advice_lists(code_counts: DataFrame) -> DataFrame:
    """Aggregate the output of `count_advice_codes` into one `advice_list` per remittance.

    Codes are sorted by normalized value, then by raw value. Spaces are removed only after sorting.
    """
    # Pre-aggregate so that a remittance's task gets one row per distinct code, regardless of duplicates.
    code_totals = code_counts.groupBy("remittance_id", "code").agg(
        F.sum("count").alias("count")
    )
    repeated_code = repeat_item(without_spaces("code"), col("count"))
    # Repartition first to shuffle only the counts; partial lists would hold each code in three forms.
    remittances = code_totals.repartition("remittance_id").groupBy("remittance_id")
    return remittances.agg(
        concat_ordered(repeated_code, fold("code"), "code").alias("advice_list")
    )


def join_advice_to_entries(advice: DataFrame, ledger: DataFrame) -> DataFrame:
    """Inner join the coded advice rows to the deduplicated ledger entries."""
    return with_entry(filter_coded_advice(advice), ledger.dropDuplicates(["entry_id"]))


def join_advice_to_charges(tables: BillingTables) -> DataFrame:
    """Return the rows of `join_advice_to_entries` with the columns of each entry's keyed charge."""
    # Join entries to charges first, so that duplicate advice rows pass through only one join.
    advice = filter_coded_advice(tables.advice)
    entries_with_advice = tables.ledger.dropDuplicates(["entry_id"]).join(
        advice.select("entry_id").distinct(), "entry_id"
    )
    return with_entry(
        advice, with_charge(entries_with_advice, get_keyed_charges(tables))
    )


def with_entry(advice: DataFrame, entries: DataFrame, how: str = "inner") -> DataFrame:
    """Join advice to deduplicated `entries`, salting to handle skewed keys and duplicate rows."""
    return salted_lookup(advice, entries, "entry_id", how=how)
