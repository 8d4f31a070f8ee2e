"""Jobs for pseudonymization, de-identification and measuring re-identification risk."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    substring,
    when,
    year,
)

from claimloom.functions.dates import to_calendar_date, days_between, truncate_date
from claimloom.functions.text import non_blank, standard_code
from claimloom.operators import pseudonyms
from claimloom.operators.bills import summarize_charges, get_latest_bills
from claimloom.operators.extract import get_charges_with_diagnoses
from claimloom.operators.joins import lookup_join
from claimloom.operators.labels import with_provider_name
from claimloom.plans.export import DEFAULT_SPEC, extract_with_pseudonyms
from claimloom.sources.tables import Source, open_tables
from claimloom.storage.folders import Location
from claimloom.storage.scratch import materialize

CHARGE_PARTIES_SPEC = Path(__file__).with_name("charge_parties_spec.json")

# k-anonymity threshold: rows in smaller groups are considered identifiable.
MIN_GROUP_SIZE = 5
MASK = "*"

# ICD-10 code format: a three-character category followed by up to four characters. Any other
# value in the column is free text, which may contain patient information.
DIAGNOSIS_PATTERN = r"\A[A-Z][0-9][0-9A-Z](\.?[0-9A-Z]{1,4})?\z"
CATEGORY_LENGTH = 3


def company_pseudonyms(
    spark: SparkSession, source: Source, *, secret: str | None = None
) -> DataFrame:
    """Map each distinct client name, including null, to a unique company pseudonym."""
    clients = open_tables(spark, source).clients
    return pseudonyms.pseudonym_map(clients, "name", pseudonyms.COMPANY, secret)


def build_provider_pseudonyms(
    spark: SparkSession, source: Source, *, secret: str | None = None
) -> DataFrame:
    """Map each distinct provider full name to a unique person pseudonym."""
    providers = with_provider_name(open_tables(spark, source).providers)
    return pseudonyms.pseudonym_map(providers, "name", pseudonyms.PERSON, secret)


def replace_client_names_with_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Replace each charge's client name with an account code, where one is available.

    Each name maps to the minimum non-blank code among clients with exactly that name.
    """
    tables = open_tables(spark, source)
    codes = (
        tables.clients.filter(col("name").isNotNull() & non_blank("code"))
        .groupBy(col("name").alias("original"))
        .agg(F.min("code").alias("replacement"))
    )
    # Replace names in the clients table to avoid a second join on the much larger charges table.
    clients = tables.clients.select("client_id", col("name").alias("client"))
    clients = pseudonyms.replace_values(clients, "client", codes)
    return lookup_join(tables.charges, clients, "client_id").select(
        "charge_id", "client", coalesce("replaced", lit(False)).alias("replaced")
    )


def pseudonymize_columns(
    spark: SparkSession,
    source: Source,
    *,
    spec_file: Location = CHARGE_PARTIES_SPEC,
    secret: str | None = None,
) -> DataFrame:
    """Join charges to their client, lab and provider, and pseudonymize the columns in the spec."""
    tables = open_tables(spark, source)
    df = tables.charges
    df = lookup_join(
        df, tables.clients.selectExpr("client_id", "name AS client"), "client_id"
    )
    providers = tables.providers.selectExpr("provider_id", "last_name AS provider")
    df = lookup_join(df, providers, "provider_id")
    df = lookup_join(df, tables.labs.selectExpr("lab_id", "lab_name AS lab"), "lab_id")
    df = df.select("charge_id", "cpt_code", "client", "lab", "provider")
    return pseudonyms.pseudonymize(df, pseudonyms.read_spec(spec_file), secret)


def reidentification_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Count extract rows identifiable by the quasi-identifiers left after pseudonymization.

    Rows are grouped by procedure, diagnosis and submission date at four granularities, from year
    only down to day plus client id.
    """
    tables = open_tables(spark, source)
    bills = get_latest_bills(
        summarize_charges(
            tables.ledger, tables.claims, get_charges_with_diagnoses(tables)
        )
    )
    views = {
        "client_day": (to_calendar_date("submitted_date"), col("client_id")),
        "day": (to_calendar_date("submitted_date"), lit(None)),
        "month": (truncate_date("month", "submitted_date"), lit(None)),
        "year": (truncate_date("year", "submitted_date"), lit(None)),
    }
    view_structs = [
        struct(
            lit(name).alias("view_name"), period.alias("period"), client.alias("client")
        )
        for name, (period, client) in views.items()
    ]
    df = bills.select("cpt_code", "diagnosis_code", inline(array(*view_structs)))
    groups = (
        df.groupBy(*df.columns)
        .agg(count("*").alias("size"))
        .select("view_name", "size")
    )
    # Add one empty group per view so that an empty extract still returns four rows.
    empty_groups = spark.range(1).select(explode(lit(list(views))), lit(0))
    size = col("size")
    return (
        groups.union(empty_groups)
        .groupBy("view_name")
        .agg(
            count_if(size > 0).alias("group_count"),
            count_if(size == 1).alias("unique_rows"),
            F.sum(when(size < MIN_GROUP_SIZE, size).otherwise(0)).alias(
                f"rows_below_{MIN_GROUP_SIZE}"
            ),
            F.max(size).alias("largest_group"),
        )
    )


def build_deidentified_extract(
    spark: SparkSession,
    source: Source,
    *,
    secret: str | None = None,
    min_group: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Build a de-identified extract for external release, retaining every row.

    - Client and provider names are pseudonymized. Charge, client and provider ids become keyed
      tokens, which link rows to each other but not to the source. Payers are unchanged.
    - Dates are generalized to the submission year and the number of days to remittance.
    - A diagnosis is released only if at least `min_group` rows with the same year and procedure
      share it. Otherwise it falls back to its category, under the same threshold, and then to '*'.
      Free text is always masked.

    Payer, client and provider are not part of the grouping key. Including them makes most rows
    unique, so a recipient who knows them for a lab test can still re-identify its row and read
    the released diagnosis.
    """
    df = extract_with_pseudonyms(
        spark, source, pseudonyms.read_spec(DEFAULT_SPEC), secret
    )
    code = standard_code("diagnosis_code")
    df = df.withColumns(
        {
            "submitted_year": year("submitted_date"),
            "days_to_remittance": days_between("submitted_date", "remittance_date"),
            "diagnosis_code": when(~code.rlike(DIAGNOSIS_PATTERN), MASK).otherwise(
                code
            ),
        }
    )
    df = materialize(df.drop("submitted_date", "remittance_date", "payer_id"))
    group_cols = ("submitted_year", "cpt_code", "diagnosis_code")
    released_codes = _generalize_diagnoses(
        df.groupBy(*group_cols).count(), group_cols[:2], min_group
    )

    def tokenize_id(entity: str) -> Column:
        source_id = col(f"{entity}_id")
        digest = pseudonyms.keyed_digest(secret, lit(entity), source_id)
        return when(source_id.isNotNull(), substring(digest, 1, 32)).alias(
            f"{entity}_token"
        )

    return lookup_join(df, released_codes, *group_cols, match_null=True).select(
        tokenize_id("charge"),
        "submitted_year",
        "days_to_remittance",
        "cpt_code",
        col("released").alias("diagnosis_code"),
        "payer",
        "payer_group",
        "client",
        tokenize_id("client"),
        "provider",
        tokenize_id("provider"),
        "advice_list",
    )


def _generalize_diagnoses(
    counts: DataFrame, group_cols: tuple[str, ...], min_group: int
) -> DataFrame:
    """Map each non-null `diagnosis_code` to its `released` value: full code, category or mask."""
    code = col("diagnosis_code")
    meets_threshold = col("count") >= min_group
    counts = counts.filter(code.isNotNull())
    counts = counts.withColumn("category", substring(code, 1, CATEGORY_LENGTH))
    # Rows that keep a longer code do not count toward their category's group size.
    category_counts = (
        counts.filter(~meets_threshold | (code == col("category")))
        .groupBy(*group_cols, "category")
        .agg(F.sum("count").alias("covered"))
    )
    released_code = (
        when(meets_threshold, code)
        .when(col("covered") >= min_group, col("category"))
        .otherwise(MASK)
    )
    return lookup_join(
        counts, category_counts, *group_cols, "category", match_null=True
    ).select(*group_cols, code, released_code.alias("released"))
