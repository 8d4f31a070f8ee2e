"""Display labels for payers, clients and providers that disambiguate duplicate names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, rtrim, when

from claimloom.functions.text import fold, non_blank, run_together
from claimloom.operators.joins import lookup_join

NAME_PARTS = ("first_name", "middle_initial", "last_name", "suffix", "degree")


def with_payer_name(payers: DataFrame) -> DataFrame:
    """Add `name`: the long name if it is non-null (even if empty), otherwise the short name."""
    return payers.withColumn("name", coalesce("long_name", "short_name"))


def with_provider_name(providers: DataFrame) -> DataFrame:
    """Add `name`: the non-blank name parts joined by spaces, or '' if there are none."""
    parts = [when(non_blank(part), col(part)) for part in NAME_PARTS]
    return providers.withColumn("name", rtrim(concat_ws(" ", *parts)))


def build_name_groups(df: DataFrame) -> DataFrame:
    """Return the row count (`namesakes`) and minimum `spelling` per non-null `folded_name`."""
    return (
        df.filter(col("name").isNotNull())
        .groupBy(fold("name").alias("folded_name"))
        .agg(count("*").alias("namesakes"), F.min("name").alias("spelling"))
    )


def with_name_group(df: DataFrame) -> DataFrame:
    """Add the columns from `build_name_groups`, which are null for a null name."""
    return lookup_join(
        df.withColumn("folded_name", fold("name")), build_name_groups(df), "folded_name"
    )


def with_label(df: DataFrame, label_col: str) -> DataFrame:
    """Add `label_col`: the `name`, or '<minimum spelling> (<code>)' for duplicate names."""
    disambiguated = run_together("spelling", lit(" ("), "code", lit(")"))
    label = when(col("namesakes") > 1, disambiguated).otherwise(col("name"))
    return with_name_group(df).select(*df.columns, label.alias(label_col))


def build_payer_labels(payers: DataFrame, financial_classes: DataFrame) -> DataFrame:
    """Return each `payer_id` with its `payer` label and `payer_group`."""
    labeled = with_label(with_payer_name(payers), "payer")
    with_class = lookup_join(labeled, financial_classes, "class_id")
    return with_class.select("payer_id", "payer", "payer_group")


def build_client_labels(clients: DataFrame) -> DataFrame:
    """Return each `client_id` with its `client` label."""
    return with_label(clients, "client").select("client_id", "client")


def build_provider_labels(providers: DataFrame) -> DataFrame:
    """Return each `provider_id` with its full `name` and `provider` label."""
    labeled = with_label(with_provider_name(providers), "provider")
    return labeled.select("provider_id", "name", "provider")
