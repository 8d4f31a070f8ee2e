"""Entity resolution for clients, providers and billing episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    nullif,
    overlay,
    sequence,
    xxhash64,
)

from claimloom.functions.text import fold, non_blank
from claimloom.operators.components import build_edges, with_component
from claimloom.operators.joins import lookup_join
from claimloom.operators.ledger import get_keyed_charges
from claimloom.sources.tables import Source, open_tables


def find_similar_client_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return all pairs of normalized client names with a Levenshtein distance of 1.

    Client labels treat these names as unrelated, although one of them is likely a typo.
    """
    names = (
        open_tables(spark, source)
        .clients.filter(non_blank("name"))
        .groupBy(fold("name").alias("name"))
        .agg(F.min("client_id").alias("id"), count("*").alias("clients"))
    )
    pairs = _generate_one_edit_candidates(names)
    for side in ("x", "y"):
        details = names.selectExpr(f"id AS {side}", f"struct(name, clients) AS _{side}")
        pairs = lookup_join(pairs, details, side, how="inner", shuffled=True)
    a, b = least("_x", "_y"), greatest("_x", "_y")
    return pairs.filter(levenshtein("_x.name", "_y.name", 1) == 1).select(
        a["name"].alias("name_a"),
        b["name"].alias("name_b"),
        a["clients"].alias("clients_a"),
        b["clients"].alias("clients_b"),
    )


def cluster_provider_identities(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster provider records into connected components, linked by matching code or matching
    first and last name. Values are normalized before comparison, and blanks never match.
    """
    providers = open_tables(spark, source).providers
    normalized = providers.withColumns(
        {
            name: nullif(fold(name), lit(""))
            for name in ("code", "first_name", "last_name")
        }
    )
    edges = build_edges(normalized, "provider_id", "code").unionByName(
        build_edges(normalized, "provider_id", "first_name", "last_name")
    )
    return with_component(providers, "provider_id", edges).selectExpr(
        "provider_id", "component_id AS cluster_id", "component_size AS cluster_size"
    )


def assign_billing_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Group charges into episodes: connected components linked by rebills and shared claims.

    Charges with the same match key count as a rebill only if they have an order number.
    """
    tables = open_tables(spark, source)
    charges_with_order = get_keyed_charges(tables).filter(non_blank("order_number"))
    lines = tables.ledger.select("charge_id", "claim_id").dropna().distinct()
    valid_lines = lookup_join(lines, tables.charges, "charge_id", how="semi")
    edges = build_edges(charges_with_order, "charge_id", "match_key").unionByName(
        build_edges(valid_lines, "charge_id", "claim_id")
    )
    return with_component(tables.charges, "charge_id", edges).selectExpr(
        "charge_id", "component_id AS episode_id", "component_size AS episode_size"
    )


def _generate_one_edit_candidates(names: DataFrame) -> DataFrame:
    """Return candidate pairs of name ids (`x`, `y`) by joining on single-character deletions.

    Two names differ by a substitution if deleting the same position from both makes them equal, and
    by an insertion if deleting a character from one gives the other. Names are shuffled only as
    hashes, and the joins produce no false positives other than hash collisions.
    """
    positions = names.withColumn("place", explode(sequence(lit(1), length("name"))))
    variant_hash = xxhash64(overlay("name", lit(""), "place", 1))
    # Force a sort-merge join: Spark estimates one row per name, not per character, and would broadcast.
    variants = positions.select(
        col("id").alias("x"), "place", variant_hash.alias("text")
    ).hint("merge")
    name_hashes = names.select(col("id").alias("y"), xxhash64("name").alias("text"))
    substitutions = variants.join(
        variants.withColumnRenamed("x", "y"), ["text", "place"]
    )
    insertions = variants.join(name_hashes, "text")
    pairs = substitutions.filter(col("x") < col("y")).unionByName(insertions)
    return pairs.select(
        least("x", "y").alias("x"), greatest("x", "y").alias("y")
    ).distinct()
