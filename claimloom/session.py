"""Spark session setup and tuning. These settings do not affect job results."""

from __future__ import annotations

import warnings
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # The web UI would expose patient-related plans and paths to anyone who can reach its port.
    "spark.ui.enabled": "false",
    "spark.sql.redaction.string.regex": "pseudonym-key:[0-9a-f]+",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, Spark averages shuffle block sizes above 2,000 partitions, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Allow one sketch per payer, or per lab and month, before falling back to sort aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Streams never drop late rows, so their state is unbounded and must be kept off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The extract generates more classes than the default codegen cache holds, and streams rerun it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
INPUT_BYTES_PER_PARTITION = 128 * 2**20
MAX_PARTITIONS = 100_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("claimloom").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count from the Parquet input size, unless already configured."""
    if spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        target_partitions = min(
            input_bytes // INPUT_BYTES_PER_PARTITION, MAX_PARTITIONS
        )
        spark.conf.set(
            SHUFFLE_PARTITIONS_KEY,
            max(target_partitions, spark.sparkContext.defaultParallelism),
        )


def warn_if_skew_join_disabled(spark: SparkSession) -> None:
    """Warn if an externally configured session cannot split skewed join partitions."""
    get_conf = spark.conf.get
    aqe_flags = get_conf("spark.sql.adaptive.enabled"), get_conf(
        "spark.sql.adaptive.skewJoin.enabled"
    )
    compression_threshold = int(
        get_conf("spark.shuffle.minNumPartitionsToHighlyCompress", "2000")
    )
    averages_block_sizes = int(get_conf(SHUFFLE_PARTITIONS_KEY)) > compression_threshold
    tracks_skewed_blocks = (
        float(get_conf("spark.shuffle.accurateBlockSkewedFactor", "-1")) > 0
    )
    if "false" in map(str.lower, aqe_flags) or (
        averages_block_sizes and not tracks_skewed_blocks
    ):
        warnings.warn(
            "this session cannot split hot keys; see claimloom.session.SETTINGS"
        )
