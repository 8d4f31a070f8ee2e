"""Reports on client ordering patterns and top providers by payer cash."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    lag,
    lit,
    row_number,
    size,
    sort_array,
)

from claimloom.functions import entry_types
from claimloom.functions.dates import truncate_date
from claimloom.functions.money import safe_divide, total
from claimloom.functions.text import fold, non_blank
from claimloom.operators.series import fill_missing_periods
from claimloom.sources.tables import Source, open_tables
from claimloom.storage.scratch import materialize


def compute_client_volume_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct orders per client and quarter; `dropped` flags a quarterly decline of over 50%.

    Each series extends to the latest quarter across all clients, so churned clients show as zeros.
    """
    charges = (
        open_tables(spark, source)
        .charges.filter(col("client_id").isNotNull() & col("service_date").isNotNull())
        .filter(non_blank("order_number"))
        .withColumn("quarter_start", truncate_date("quarter", "service_date"))
    )
    quarterly_counts = charges.groupBy("client_id", "quarter_start").agg(
        count_distinct(fold("order_number")).alias("order_count")
    )
    last_quarter = charges.select(F.max("quarter_start")).scalar()
    series = fill_missing_periods(
        quarterly_counts,
        "client_id",
        "quarter_start",
        "3 MONTHS",
        ["order_count"],
        last=last_quarter,
    )
    previous_count = lag("order_count").over(
        Window.partitionBy("client_id").orderBy("quarter_start")
    )
    has_dropped = coalesce(2 * col("order_count") < previous_count, lit(False))
    return series.withColumns(
        {"previous_count": previous_count, "dropped": has_dropped}
    )


def get_top_providers_per_client(
    spark: SparkSession, source: Source, *, top: int = 3
) -> DataFrame:
    """Return each client's top providers by payer cash, breaking ties by highest charge count."""
    tables = open_tables(spark, source)
    cash_by_charge = (
        tables.ledger.filter(entry_types.is_payer_cash())
        .dropDuplicates(["entry_id"])
        .groupBy("charge_id")
        .agg(F.sum(-col("amount")).alias("cash"))
    )
    rank_window = Window.partitionBy("client_id").orderBy(
        desc("cash"), desc("charges"), "provider_id"
    )
    return (
        tables.charges.filter(
            col("client_id").isNotNull() & col("provider_id").isNotNull()
        )
        .join(cash_by_charge, "charge_id", "left")
        .groupBy("client_id", "provider_id")
        .agg(count("*").alias("charges"), total("cash").alias("cash"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top)
    )


def find_frequent_test_panels(
    spark: SparkSession, source: Source, *, one_in: int = 200, min_orders: int = 3
) -> DataFrame:
    """Find frequent itemsets of procedures, which are candidates for billing as a panel. An itemset
    must have a support of at least 1 / `one_in` and appear in at least `min_orders` orders.
    """
    # The collected set is bounded by the procedure catalog, however many charges an order has.
    orders = materialize(
        open_tables(spark, source)
        .charges.filter(non_blank("order_number") & col("procedure_id").isNotNull())
        .groupBy(fold("order_number"))
        .agg(collect_set("procedure_id").alias("items"))
        .select("items")
    )
    order_count = orders.count()
    min_count = max(min_orders, -(-order_count // one_in))
    # Subtract 0.5 so FPGrowth cannot round above `min_count` when converting support to a count.
    min_support = min(1.0, (min_count - 0.5) / max(order_count, 1))
    return (
        FPGrowth(minSupport=min_support)
        .fit(orders)
        .freqItemsets.filter((size("items") > 1) & (col("freq") >= min_count))
        .select(
            sort_array("items").alias("procedure_ids"),
            size("items").alias("set_size"),
            col("freq").alias("order_count"),
            safe_divide(col("freq"), lit(order_count)).alias("support"),
        )
    )
