"""Exact decimal aggregation of monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

TOTAL_TYPE = "decimal(38,4)"


def coalesce_amount(amount: Column | str) -> Column:
    """Cast an amount to `TOTAL_TYPE`, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum a group's amounts, optionally filtered by `where`. Return 0 if there are none."""
    amount = col(amount) if isinstance(amount, str) else amount
    return coalesce_amount(F.sum(amount if where is None else when(where, amount)))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide at full double precision, returning null if `denominator` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
