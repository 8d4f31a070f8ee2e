"""Detect providers whose billing deviates from their peers', as leads for a compliance review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    lit,
    log,
    nullif,
    std,
    struct,
    substring,
    try_divide,
    when,
)

from claimloom.functions import entry_types
from claimloom.functions.text import fold, non_blank, standard_code
from claimloom.operators.diagnoses import get_first_codes
from claimloom.operators.joins import lookup_join
from claimloom.operators.labels import build_provider_labels
from claimloom.operators.running import count_after, with_running_aggregates
from claimloom.sources.tables import BillingTables, Source, open_tables
from claimloom.storage.scratch import materialize

ASPECTS = ("test_mix", "diagnosis_mix", "rebills")
# Pseudo-count of charges used to smooth each peer group toward the distribution over all providers.
PRIOR_CHARGES = 200


def unusual_provider_billing(
    spark: SparkSession, source: Source, *, min_charges: int = 20
) -> DataFrame:
    """Rank known providers with at least `min_charges` charges by descending anomaly score.

    Peers are providers with the same most frequently ordered procedure, a proxy for specialty. The
    fewer charges the peers have, the more the baseline shrinks toward all other providers.
    Three distributions are compared with the peer baseline: procedures, primary diagnosis chapters,
    and rebilled versus once-billed charges. Each gives a KL divergence in nats per charge, 0 if it
    matches the peers'. `score` is the sum of their z-scores across the ranked providers, and
    `main_reason` names the largest. A high score warrants review but is not a finding in itself.
    """
    tables = open_tables(spark, source)
    counts = materialize(_count_provider_mixes(tables))
    providers = (
        counts.filter(col("aspect") == "test_mix")
        .groupBy("provider_id")
        .agg(
            F.sum("own").alias("charges"),
            F.max(struct("own", "item"))["item"].cast("bigint").alias("peer_group"),
        )
    )
    divergences = _compute_kl_divergences(lookup_join(counts, providers, "provider_id"))
    eligible_providers = materialize(
        divergences.filter(col("charges") >= min_charges).join(
            build_provider_labels(tables.providers).drop("name"), "provider_id"
        )
    )

    moments = [
        struct(avg(a).alias("mean"), std(a).alias("sd")).alias(a) for a in ASPECTS
    ]
    stats = eligible_providers.select(struct(*moments))
    z_scores = {
        aspect: coalesce(
            try_divide(
                col(aspect) - col(f"spread.{aspect}.mean"), f"spread.{aspect}.sd"
            ),
            lit(0.0),
        )
        for aspect in ASPECTS
    }
    reasons = [
        struct(z.alias("z"), lit(name).alias("name")) for name, z in z_scores.items()
    ]
    scored = eligible_providers.withColumn("spread", stats.scalar()).select(
        "provider_id",
        "provider",
        "peer_group",
        "charges",
        *ASPECTS,
        sum(z_scores.values()).alias("score"),
        greatest(*reasons)["name"].alias("main_reason"),
    )
    ranked = with_running_aggregates(
        materialize(scored), [], ["score", "provider_id"], above=count_after()
    )
    return ranked.withColumn("position", col("above") + 1).drop("above")


def _count_provider_mixes(tables: BillingTables) -> DataFrame:
    """Count charges per provider, `aspect` and `item`, in the `own` column."""
    bills = (
        tables.ledger.filter(entry_types.is_bill())
        .groupBy("charge_id")
        .agg((F.min("entry_id") < F.max("entry_id")).alias("billed_again"))
    )
    lab_test_keys = ("order_key", "lab_id", "procedure_id")
    charges = tables.charges.withColumn(
        "order_key", nullif(fold("order_number"), lit(""))
    )
    originals = charges.groupBy(*lab_test_keys).agg(
        F.min("charge_id").alias("original_id")
    )
    is_rebilled = col("billed_again") | (col("charge_id") > col("original_id"))
    items_by_aspect = {
        "test_mix": col("procedure_id"),
        "diagnosis_mix": substring(standard_code("code"), 1, 1),
        "rebills": coalesce(is_rebilled, lit(False)),
    }
    aspect_structs = [
        struct(lit(aspect).alias("aspect"), item.cast("string").alias("item"))
        for aspect, item in items_by_aspect.items()
    ]
    return (
        lookup_join(
            charges.filter(col("provider_id").isNotNull()), originals, *lab_test_keys
        )
        .join(
            get_first_codes(tables.diagnoses.filter(non_blank("code"))),
            "charge_id",
            "left",
        )
        .join(bills, "charge_id", "left")
        .select("provider_id", inline(array(*aspect_structs)))
        .groupBy("provider_id", "aspect", "item")
        .agg(count("*").alias("own"))
    )


def _compute_kl_divergences(counts: DataFrame) -> DataFrame:
    """Compute each provider's Kullback-Leibler divergence from its peers, per aspect."""
    group_keys = ("peer_group", "aspect", "item")
    peer_counts = counts.groupBy(*group_keys).agg(F.sum("own").alias("pooled"))
    peer_totals = peer_counts.groupBy(*group_keys[:2]).agg(
        F.sum("pooled").alias("pool_size")
    )
    global_counts = peer_counts.groupBy(*group_keys[1:]).agg(
        F.sum("pooled").alias("overall")
    )
    global_totals = global_counts.groupBy("aspect").agg(
        F.sum("overall").alias("overall_size"), count("*").alias("items")
    )
    peer_counts = lookup_join(
        peer_counts, peer_totals, *group_keys[:2], match_null=True
    )
    peer_counts = lookup_join(
        peer_counts,
        lookup_join(global_counts, global_totals, "aspect"),
        *group_keys[1:],
        match_null=True,
    )

    # Both baselines exclude the provider's own charges, and each item gets a pseudo-count of 0.5.
    share = col("own") / col("charges")
    global_share = expr(
        "(overall - own + 0.5D) / (overall_size - charges + 0.5D * items)"
    )
    expected_share = (col("pooled") - col("own") + PRIOR_CHARGES * global_share) / (
        col("pool_size") - col("charges") + PRIOR_CHARGES
    )
    # Small samples overestimate the divergence, so apply the Miller-Madow bias correction.
    bias = (count("*") - 1) / (2 * col("charges"))
    divergence = greatest(F.sum(share * log(share / expected_share)) - bias, lit(0.0))
    provider_keys = ("provider_id", "peer_group", "charges")
    return (
        lookup_join(counts, peer_counts, *group_keys, match_null=True)
        .groupBy(*provider_keys, "aspect")
        .agg(divergence.alias("divergence"))
        .groupBy(*provider_keys)
        .agg(
            *(
                F.max(when(col("aspect") == a, col("divergence"))).alias(a)
                for a in ASPECTS
            )
        )
    )
