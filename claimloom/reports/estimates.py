"""Approximate aggregations with known error bounds, and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    row_number,
    when,
    xxhash64,
)

from claimloom.functions import entry_types
from claimloom.functions.dates import seconds_between, truncate_date
from claimloom.functions.money import safe_divide
from claimloom.functions.text import fold, non_blank, standard_code
from claimloom.operators.joins import lookup_join, salted_lookup
from claimloom.sources.tables import Source, open_tables
from claimloom.storage.folders import Location, replacing
from claimloom.storage.scratch import materialize, resolve_output_folder

# 2^15 registers give a standard error of 0.6% in 32 KB.
HLL_LG_CONFIG_K = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
LAG_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
SECONDS_PER_DAY = 86_400


def estimate_distinct_orders(
    spark: SparkSession, source: Source, *, output: Location | None = None
) -> DataFrame:
    """Estimate the number of distinct orders per lab and month, with totals for each `level`.

    Writes one HyperLogLog sketch per lab and month. `estimate_orders_from_sketches` needs only the
    sketches, so later loads can be merged incrementally without rescanning old charges.
    """
    sketches = (
        open_tables(spark, source)
        .charges.filter(non_blank("order_number"))
        .groupBy(
            "lab_id", truncate_date("month", "service_date").alias("service_month")
        )
        .agg(
            count("*").alias("charges"),
            hll_sketch_agg(fold("order_number"), HLL_LG_CONFIG_K).alias("orders"),
        )
    )
    folder = resolve_output_folder(spark, output) / "order_sketches"
    with replacing(folder) as staging:
        sketches.write.parquet(staging.path)
    return estimate_orders_from_sketches(
        spark.read.schema(sketches.schema).parquet(folder.path)
    )


def estimate_orders_from_sketches(sketches: DataFrame) -> DataFrame:
    """Merge stored sketches into order estimates. An order in several sketches counts once."""
    all_labs = grouping("lab_id") == 1
    all_months = grouping("service_month") == 1
    level = (
        when(all_labs & all_months, "all")
        .when(all_labs, "month")
        .when(all_months, "lab")
        .otherwise("lab_month")
    )
    return (
        sketches.cube("lab_id", "service_month")
        .agg(
            level.alias("level"),
            F.sum("charges").alias("charges"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("order_estimate"),
        )
        .select("level", "lab_id", "service_month", "charges", "order_estimate")
    )


def estimate_remittance_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each payer's p50, p90 and p99 lag from submission to remittance, in days."""
    tables = open_tables(spark, source)
    remittances = tables.ledger.filter(entry_types.is_remittance())
    claims = tables.claims.filter(col("payer_id").isNotNull())
    lag_seconds = seconds_between(col("submitted_date"), col("post_date")).cast(
        "double"
    )
    quantiles = percentile_approx(
        lag_seconds / SECONDS_PER_DAY, list(LAG_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        salted_lookup(remittances, claims, "claim_id", how="inner")
        .filter(col("post_date") >= col("submitted_date"))
        .dropDuplicates(["entry_id"])
        .groupBy("payer_id")
        .agg(
            count("*").alias("remittances"),
            *(quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)),
        )
    )


def find_frequent_code_pairs(
    spark: SparkSession, source: Source, *, one_in: int = 1000
) -> DataFrame:
    """Find (procedure, diagnosis) code pairs that make up at least 1 / `one_in` of diagnosis rows.

    `estimate` is an exact count. Counts are partially aggregated in each task and merged in
    parallel, whereas sketches would all have to be merged in a single task.
    """
    tables = open_tables(spark, source)
    diagnoses = (
        tables.diagnoses.filter(non_blank("code")).groupBy("charge_id", "code").count()
    )
    counts = materialize(
        lookup_join(
            diagnoses,
            tables.charges.filter(non_blank("cpt_code")),
            "charge_id",
            how="inner",
        )
        .groupBy(
            standard_code("cpt_code").alias("cpt_code"),
            standard_code("code").alias("diagnosis_code"),
        )
        .agg(F.sum("count").alias("estimate"))
    )
    counts_with_total = counts.withColumn(
        "total_rows", counts.select(F.sum("estimate")).scalar()
    )
    return counts_with_total.filter(col("estimate") * one_in >= col("total_rows"))


def audit_sample(
    spark: SparkSession, source: Source, *, per_payer: int = 30, seed: int = 0
) -> DataFrame:
    """Draw a stratified random sample of up to `per_payer` claims per payer, with sampling weights.

    Claims are ranked by a hash of the seed and claim id, so the sample is independent of row order.
    """
    claims = open_tables(spark, source).claims
    stratum_sizes = claims.groupBy("payer_id").agg(count("*").alias("stratum_size"))
    sample_hash = xxhash64(lit(seed), "claim_id")
    sample_window = Window.partitionBy("payer_id").orderBy(sample_hash, "claim_id")
    # Spark applies the limit in each task before the shuffle, so large payers do not cause skew.
    sample = claims.withColumn("place", row_number().over(sample_window))
    sample = sample.filter(col("place") <= per_payer).drop("place")
    weight = safe_divide(col("stratum_size"), least("stratum_size", lit(per_payer)))
    return lookup_join(sample, stratum_sizes, "payer_id", match_null=True).withColumn(
        "weight", weight
    )
