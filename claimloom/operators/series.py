"""Calendar time series per group.

A series has one row per day or longer period, so its length is bounded by the date range rather
than the data volume, and a plain window over it is safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lag,
    lead,
    sequence,
    when,
)


def fill_missing_periods(
    totals: DataFrame,
    group_by: str,
    period_col: str,
    step: str,
    measures: Sequence[str],
    *,
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Add the missing periods to each group's time series, with their measures set to 0.

    `period_col` is a date column and `step` an interval such as '1 MONTH'. A series runs from
    `first` to `last`, which default to the group's first and last period and must enclose them.
    """
    current_period = col(period_col)
    interval = expr(f"INTERVAL {step}")
    window = Window.partitionBy(group_by).orderBy(period_col)
    is_first = lag(period_col).over(window).isNull()
    start = (
        current_period
        if first is None
        else when(is_first, first).otherwise(current_period)
    )
    stop = coalesce(
        lead(period_col).over(window) - interval,
        current_period if last is None else last,
    )
    return (
        totals.withColumn("_span", sequence(start, stop, interval))
        .withColumn("_period", explode("_span"))
        .select(
            group_by,
            col("_period").alias(period_col),
            *(
                when(col("_period") == current_period, col(m)).otherwise(0).alias(m)
                for m in measures
            ),
        )
    )
