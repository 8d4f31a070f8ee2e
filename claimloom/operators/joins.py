"""Skew-tolerant joins that stay parallel when one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial, reduce
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

# Maximum number of ids to broadcast explicitly: about 100 MB as a hash table.
MAX_BROADCAST_IDS = 2_000_000

# Larger id sets are broadcast as a Bloom filter, where each id sets this many bits in one word.
BITS_PER_ID = 3

# Broadcast size limit for tables with string columns, and the per-row overhead excluding strings.
MAX_BROADCAST_BYTES = 100 * 2**20
BYTES_PER_ROW = 56

# Hot keys are detected by counting rows per hash bucket, then salted into fractions of a partition.
BUCKETS_PER_PARTITION = 64
SHARES_PER_PARTITION = 4

# Limits on the blocks that summarize a batch's ids, and on the ranges pushed down to a scan.
MAX_ID_BLOCKS = 4096
MAX_ID_RANGES = 16
# Number of ids sampled up front to rule out block sizes that are too small.
PROBED_IDS = 32_768
# A narrower gap between ranges would not let a scan skip even a page.
MIN_ID_GAP = 20_000


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    *keys: str,
    how: str = "left",
    match_null: bool = False,
    shuffled: bool = False,
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup `table` with one or a few rows per key.

    Spark broadcasts `table` if its measured size is small. Otherwise adaptive query execution (AQE)
    splits skewed partitions across tasks, but only if both sides come directly from a shuffle and
    no later step relies on the join's partitioning. A `table` that was just grouped by the join key
    would therefore silently send an entire hot key to one task. Joining on a computed copy of the
    key forces dedicated shuffles, which can always be split.

    `how` is 'left', 'inner', 'semi' or 'anti'. `match_null` enables null-safe key comparison.
    Without it, rows with a null id never match and are distributed by another id column.
    If both sides are unique on the key, a plain join is cheaper.

    `shuffled` prevents either side from being broadcast. Use it for exploded rows, since Spark
    estimates their size as if each array had one element.
    """
    if shuffled:
        table = table.hint("merge")
    left_cols = {f"_left_{key}": greatest(key, key) for key in keys}
    right_cols = {f"_right_{key}": greatest(key, key) for key in keys}
    conditions = [
        col(a).eqNullSafe(col(b)) if match_null else col(a) == col(b)
        for a, b in zip(left_cols, right_cols)
    ]
    id_cols = [
        name for name, dtype in rows.dtypes if dtype == "bigint" and name.isidentifier()
    ]
    other_id_cols = [name for name in id_cols if name not in keys]
    restored_cols = {}
    if (
        how in ("left", "anti")
        and not match_null
        and keys[0] in id_cols
        and other_id_cols
    ):
        # A flag is cheaper to shuffle than the id, which is restored from its copy after the join.
        left_cols[f"_left_{keys[0]}"] = coalesce(keys[0], other_id_cols[0])
        left_cols["_has_id"] = col(keys[0]).isNotNull()
        conditions.append(col("_has_id"))
        restored_cols[keys[0]] = when(col("_has_id"), col(f"_left_{keys[0]}"))
    joined = rows.withColumns(left_cols).join(
        table.withColumns(right_cols).drop(*keys), conditions, how
    )
    return joined.withColumns(restored_cols).drop(*left_cols, *right_cols)


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    *keys: str,
    how: str = "left",
    match_null: bool = False,
    shuffled: bool = False,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Run `lookup_join` with hot keys salted, at the cost of counting the keys in `rows` first.

    AQE detects skew by compressed size, so it misses hot keys whose rows are duplicates. Here each
    key is salted in proportion to its row count, and its rows in `table` are replicated to match.

    The salt is derived from the input partition id and the `salt_by` columns. Without `salt_by`,
    salts are assigned round-robin, which also spreads exact duplicates. Each partition is then
    sorted first, so that a retried task assigns the same salts.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(BUCKETS_PER_PARTITION * num_partitions, MAX_BROADCAST_IDS)
    typed_keys = [
        col(key).cast(rows.schema[key].dataType.simpleString()) for key in keys
    ]
    bucket = pmod(xxhash64(*typed_keys), lit(num_buckets))

    counts = rows.groupBy(bucket.alias("_bucket")).count()
    row_fraction = col("count") / counts.agg(F.sum("count")).scalar()
    salts_per_bucket = (row_fraction * num_partitions * SHARES_PER_PARTITION).cast(
        "int"
    )
    hot_buckets = broadcast(
        counts.select("_bucket", salts_per_bucket.alias("_salts")).filter("_salts > 1")
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        bucketed = df.withColumn("_bucket", bucket).join(hot_buckets, "_bucket", "left")
        return bucketed.withColumn("_salt", salt).drop("_bucket", "_salts")

    num_salts = coalesce("_salts", lit(1))
    if salt_by:
        salt_source = F.hash(spark_partition_id(), *salt_by)
    else:
        rows, salt_source = (
            rows.sortWithinPartitions(rows.columns),
            monotonically_increasing_id(),
        )
    rows = with_salt(rows, pmod(salt_source, num_salts).cast("int"))
    table = with_salt(table, explode(sequence(lit(0), num_salts - 1)))
    joined = lookup_join(
        rows, table, *keys, "_salt", how=how, match_null=match_null, shuffled=shuffled
    )
    return joined.drop("_salt")


def semi_join(
    table: DataFrame, batch: DataFrame, *keys: str, match_null: bool = False
) -> DataFrame:
    """Return the rows of `table` whose key occurs in `batch`."""
    return make_key_filter(batch)(table, *keys, match_null=match_null)


def prefilter_by_keys(table: DataFrame, batch: DataFrame, *keys: str) -> DataFrame:
    """Approximate `semi_join` without shuffling `table`. May return false positives."""
    return make_key_filter(batch, exact=False)(table, *keys)


def make_key_filter(
    batch: DataFrame, *, exact: bool = True
) -> Callable[..., DataFrame]:
    """Build a reusable filter on `batch`: `semi_join` if `exact`, else `prefilter_by_keys`.

    The batch is counted once. A small batch's keys are broadcast to avoid shuffling the table.
    A large batch's keys are shuffled if `exact`, and otherwise used to build a Bloom filter that
    accepts the same keys in every table. Ids increase over time, so when the key is an id, the scan
    also skips files outside the batch's id ranges.
    """
    can_broadcast = fits_broadcast(batch)
    get_range_predicate = cache(partial(near_ids, batch))

    def filter_by_keys(
        table: DataFrame, *keys: str, match_null: bool = False
    ) -> DataFrame:
        keys_df = batch.select(*keys)
        if keys_df.dtypes == [(keys[0], "bigint")] and not match_null:
            table = table.filter(get_range_predicate(keys[0]))
        if not can_broadcast and not exact:
            return _apply_bloom_filter(table, keys_df)
        keys_df = broadcast(keys_df) if can_broadcast else keys_df.distinct()
        return lookup_join(table, keys_df, *keys, how="semi", match_null=match_null)

    return filter_by_keys


def fits_broadcast(ids: DataFrame) -> bool:
    """Count the rows and return whether they are within `MAX_BROADCAST_IDS`."""
    return ids.count() <= MAX_BROADCAST_IDS


def find_broadcastable_tables(tables: Mapping[str, DataFrame]) -> set[str]:
    """Estimate table sizes, including strings, in one job and return the broadcastable names."""
    if not all(map(_is_broadcast_enabled, tables.values())):
        return set()

    def estimate_row_sizes(name: str) -> DataFrame:
        string_cols = [
            column for column, dtype in tables[name].dtypes if dtype == "string"
        ]
        size = octet_length(concat_ws(" ", *string_cols)) + BYTES_PER_ROW
        return tables[name].select(lit(name).alias("table"), size.alias("size"))

    sizes = reduce(lambda acc, df: acc.union(df), map(estimate_row_sizes, tables))
    totals = dict(sizes.groupBy("table").sum("size").collect())
    return {name for name in tables if totals.get(name, 0) <= MAX_BROADCAST_BYTES}


def prefilter_by_bitmap(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter `table` to the ids in `keys_df` ahead of a shuffle. May return false positives.

    Each id sets one bit, chosen by modulo, in a broadcast bitmap of bounded size. This saturates
    more slowly than the Bloom filter in `prefilter_by_keys` and needs no up-front count.
    """
    if not _is_broadcast_enabled(table):
        return table
    # Use an odd modulus so that ids incremented in round steps still use every bit.
    bit_index = pmod(col(key), lit(64 * MAX_BROADCAST_IDS - 1))
    word = shiftright(bit_index, 6)
    mask = call_function(
        "shiftleft", lit(1).cast("long"), bit_index.bitwiseAND(63).cast("int")
    )
    return _apply_bit_filter(table, keys_df, word, mask)


def near_ids(batch: DataFrame, key: str) -> Column:
    """Build a data-skipping predicate from a few ranges that cover every id in the batch.

    The widest gaps between blocks of ids are excluded, so that a single outlier does not widen
    a range to cover everything in between.
    """
    ids = batch.select(key).dropna()
    sampled_ids = [value for (value,) in ids.limit(PROBED_IDS).collect()]
    for shift in range(8, 64, 6):
        if len({value >> shift for value in sampled_ids}) > MAX_ID_BLOCKS:
            continue
        bounds = ids.groupBy(shiftright(key, shift)).agg(F.min(key), F.max(key))
        blocks = sorted(row[1:] for row in bounds.limit(MAX_ID_BLOCKS + 1).collect())
        if len(blocks) <= MAX_ID_BLOCKS:
            break
    if not blocks:
        return lit(False)
    gaps = [(previous[1], current[0]) for previous, current in pairwise(blocks)]
    widest_gaps = nlargest(MAX_ID_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    gap_filters = [
        f"({key} <= {a} OR {key} >= {b})" for a, b in widest_gaps if b - a >= MIN_ID_GAP
    ]
    return expr(
        " AND ".join(
            [f"{key} >= {blocks[0][0]} AND {key} <= {blocks[-1][1]}", *gap_filters]
        )
    )


def _apply_bloom_filter(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter `table` to the keys in `keys_df`. The false positive rate grows with the key count."""
    digest = xxhash64(*(col(key).cast(dtype) for key, dtype in keys_df.dtypes))
    word = pmod(shiftright(digest, 6 * BITS_PER_ID), lit(MAX_BROADCAST_IDS // 2))
    offsets = (
        shiftright(digest, 6 * n).bitwiseAND(63).cast("int") for n in range(BITS_PER_ID)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), offset) for offset in offsets
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    return _apply_bit_filter(table, keys_df, word, mask)


def _apply_bit_filter(
    table: DataFrame, keys_df: DataFrame, word: Column, mask: Column
) -> DataFrame:
    """Build a bitmap from `keys_df` and keep rows whose `mask` bits are all set at index `word`."""
    bitmap = keys_df.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    condition = (word == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return table.join(broadcast(bitmap), condition, "semi")


def _is_broadcast_enabled(rows: DataFrame) -> bool:
    return not rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
