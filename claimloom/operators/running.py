"""Running aggregates over ordered groups of any size.

A window processes each group in one task, and a suspense charge can hold a third of the ledger.
To avoid this skew, large groups are split into range chunks at sampled rows. A window runs within
each chunk, and totals for the group's other chunks are joined from a small table. Small groups are
rarely sampled, so they stay unsplit, and the rows are shuffled once, as with a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

SPLITS_PER_PARTITION = 16
MAX_SPLITS = 65_535


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows that strictly precede, or follow, each row in its group."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def frame(self, group_by: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        # Spark evaluates a preceding frame incrementally but recomputes a following one per row.
        direction = desc if self.looks_ahead else asc
        window = Window.partitionBy(*group_by).orderBy(*map(direction, order_by))
        return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column) -> RunningAggregate:
    """Sum `value` over the preceding rows, defaulting to 0 if there are none."""
    return RunningAggregate(value, F.sum, _null_safe_add)


def count_before() -> RunningAggregate:
    """Count the preceding rows."""
    return RunningAggregate(lit(1), F.sum, _null_safe_add)


def count_after() -> RunningAggregate:
    """Count the following rows."""
    return RunningAggregate(lit(1), F.sum, _null_safe_add, looks_ahead=True)


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum preceding value. Acts as `lag` for a struct starting with the sort key."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column) -> RunningAggregate:
    """Take the minimum following value. Acts as `lead` for a struct starting with the sort key."""
    return RunningAggregate(value, F.min, least, looks_ahead=True)


def with_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates within each group, sorted by `order_by` ascending with nulls first.

    `order_by` must be unique within a group. If `group_by` is empty, all rows form one group. `df`
    is scanned three times, so it must be deterministic and should be materialized if expensive.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunked = with_range_chunks(
        df, group_by, order_by, SPLITS_PER_PARTITION * num_partitions
    )
    group_cols = ["_group", *group_by]
    chunk_totals = (
        chunked.filter("_is_cut")
        .groupBy(*group_cols, "_piece")
        .agg(
            *(
                spec.aggregate(spec.value).alias(name)
                for name, spec in aggregates.items()
            )
        )
    )
    chunk_offsets = chunk_totals.select(
        struct(*group_cols, "_piece").alias("_carried_to"),
        *(
            spec.aggregate(col(name))
            .over(spec.frame(group_cols, ["_piece"]))
            .alias(f"_other_{name}")
            for name, spec in aggregates.items()
        ),
    )
    local_aggregates = chunked.withColumns(
        {
            f"_own_{name}": spec.aggregate(spec.value).over(
                spec.frame([*group_cols, "_piece"], order_by)
            )
            for name, spec in aggregates.items()
        }
    )
    # Each split adds at most two chunks, so `chunk_offsets` has at most 2 * MAX_SPLITS rows.
    chunk_key = when(col("_is_cut"), struct(*group_cols, "_piece"))
    return local_aggregates.join(
        broadcast(chunk_offsets), chunk_key == col("_carried_to"), "left"
    ).select(
        *df.columns,
        *(
            spec.combine(col(f"_own_{name}"), col(f"_other_{name}")).alias(name)
            for name, spec in aggregates.items()
        ),
    )


def with_range_chunks(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], cut_count: int
) -> DataFrame:
    """Split ordered groups into contiguous chunks at `cut_count` rows sampled across all groups.

    Adds `_group` (the group hash), `_is_cut` (whether it was split) and `_piece` (the chunk index).
    """
    cut_count = min(cut_count, MAX_SPLITS)
    row_hash = xxhash64(*group_by, *order_by)
    # Without `group_by`, compute a group of 0 for every row; a literal cannot serve as a join key.
    df = df.withColumn(
        "_group", xxhash64(*group_by) if group_by else pmod(row_hash, lit(1))
    )
    sort_key = struct(*order_by) if len(order_by) > 1 else col(order_by[0])

    # Take the minimum hash in each of `cut_count` buckets: a uniform sample, stable across retries.
    split_points = (
        df.groupBy(pmod(row_hash, lit(cut_count)))
        .agg(*(min_by(name, row_hash).alias(name) for name in ("_group", *order_by)))
        .groupBy("_group")
        .agg(sort_array(collect_list(sort_key)).alias("_cuts"))
    )
    df = df.join(broadcast(split_points), "_group", "left").withColumn("_piece", lit(0))

    # Binary search for the number of the group's split points at or before the row.
    for bit in reversed(range(cut_count.bit_length())):
        reached_split = get("_cuts", col("_piece") + (2**bit - 1)) <= sort_key
        df = df.withColumn(
            "_piece", col("_piece") + when(reached_split, 2**bit).otherwise(0)
        )
    return df.withColumn("_is_cut", col("_cuts").isNotNull()).drop("_cuts")


def _null_safe_add(own: Column, other: Column) -> Column:
    return coalesce(own, lit(0)) + coalesce(other, lit(0))
