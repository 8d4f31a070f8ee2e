"""Find the latest bill for each procedure by aggregating entries instead of ranking them.

The ledger is reduced to one summary per claim line, then per charge, then per charge key. Each step
partially aggregates before the shuffle, so a skewed charge or key costs one row per task. The steps
only take maxima, so duplicate ledger rows have no effect and summaries of different ledger batches
can be merged in any order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    greatest,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from claimloom.functions import entry_types
from claimloom.operators.joins import lookup_join
from claimloom.operators.ledger import with_charge
from claimloom.sources.schemas import TEXT

POSTING_COLUMNS = ("entry_id", "amount", "post_date")
CLAIM_COLUMNS = ("payer_id", "submitted_date")
RESPONSE_COLUMNS = ("entry_id", "post_date", "remittance_id")

# A summary holds the latest entry for each of these roles, in columns named `<role>_<column>`.
COLUMNS_BY_ROLE = {
    "bill": POSTING_COLUMNS + CLAIM_COLUMNS,
    "payment": POSTING_COLUMNS + CLAIM_COLUMNS,
    "answer": RESPONSE_COLUMNS,
}
SUMMARY_COLUMNS = (
    "remitted",
    *(f"{role}_{name}" for role in COLUMNS_BY_ROLE for name in COLUMNS_BY_ROLE[role]),
)


def summarize_charges(
    ledger: DataFrame,
    claims: DataFrame,
    charges: DataFrame,
    entries_with_advice: DataFrame | None = None,
    *,
    with_amounts: bool = False,
) -> DataFrame:
    """Build one summary per charge id in the ledger, joined to the keyed `charges`.

    A summary has the latest bill, the latest payment with a payer, and a `remitted` flag. If
    `entries_with_advice` is given, the latest of those fills the `answer_*` columns. All columns of
    `charges` are carried through to the latest bills, so pass only those that are needed. Amounts
    and the bill's posting date are included only if `with_amounts` is set.
    """
    is_bill = entry_types.is_bill()
    is_remittance = entry_types.has_remittance_digit()
    posting_columns = [
        name for name in POSTING_COLUMNS if with_amounts or name != "amount"
    ]
    entries = ledger.filter(is_bill | entry_types.is_payment() | is_remittance).select(
        "charge_id",
        "claim_id",
        when(is_remittance, True).alias("remitted"),
        *_select_role_columns(
            "bill", posting_columns if with_amounts else ["entry_id"], is_bill
        ),
        *_select_role_columns("payment", posting_columns, entry_types.is_payer_cash()),
    )
    claim_columns = {
        f"{role}_{name}": when(col(f"{role}_entry_id").isNotNull(), col(name))
        for role in ("bill", "payment")
        for name in CLAIM_COLUMNS
    }
    payment_id = when(col("payer_id").isNotNull(), col("payment_entry_id"))
    lines = (
        lookup_join(merge_summaries(entries), claims, "claim_id")
        .withColumns({**claim_columns, "payment_entry_id": payment_id})
        .drop(*claims.columns)
    )
    if entries_with_advice is not None:
        responses = entries_with_advice.select(
            "charge_id", *_select_role_columns("answer", RESPONSE_COLUMNS, lit(True))
        )
        lines = lines.unionByName(responses, allowMissingColumns=True)
    return with_charge(merge_summaries(lines), charges, one_per_charge=True)


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries, grouping by all columns that are not in `SUMMARY_COLUMNS`.

    A remitted summary's payment columns are set to null, as it can never be a candidate again.
    """
    latest_aggs = [
        column
        for role in COLUMNS_BY_ROLE
        for column in _agg_latest_entry(summaries, role)
    ]
    merged = summaries.groupBy(*_get_grouping_columns(summaries)).agg(
        bool_or("remitted").alias("remitted"), *latest_aggs
    )
    payment_columns = [
        f"payment_{n}"
        for n in COLUMNS_BY_ROLE["payment"]
        if f"payment_{n}" in merged.columns
    ]
    return merged.withColumns(
        {name: when(isnull("remitted"), col(name)) for name in payment_columns}
    )


def get_latest_bills(summaries: DataFrame) -> DataFrame:
    """Return the candidate with the highest entry id per `match_key`, given one summary per charge.

    Each row has that candidate's `type_id`, entry columns and charge columns, plus the key's latest
    payer response if the summaries have `answer_*` columns. If the latest candidate has no payer,
    the key is dropped rather than falling back to an older candidate.
    """
    use_payment = (
        col("charge_id").isNotNull()
        & col("remitted").isNull()
        & (col("payment_entry_id") == greatest("payment_entry_id", "bill_entry_id"))
    )
    bill_columns = {
        n: col(f"bill_{n}")
        for n in COLUMNS_BY_ROLE["bill"]
        if f"bill_{n}" in summaries.columns
    }
    candidate_columns = {
        name: when(use_payment, col(f"payment_{name}")).otherwise(
            bill_columns.get(name)
        )
        for name in COLUMNS_BY_ROLE["payment"]
        if f"payment_{name}" in summaries.columns
    }
    candidate_columns["type_id"] = when(
        use_payment, entry_types.PAYER_PAYMENT
    ).otherwise(entry_types.BILL)
    output_columns = [
        *candidate_columns,
        *(name for name in _get_grouping_columns(summaries) if name != "match_key"),
    ]
    candidates = summaries.withColumns(candidate_columns)
    response_aggs = _agg_latest_entry(
        summaries, "answer", sorts=_has_string_column(candidates, output_columns)
    )
    return (
        candidates.groupBy("match_key")
        .agg(*_agg_max_by(candidates, "entry_id", output_columns), *response_aggs)
        .filter(col("payer_id").isNotNull())
    )


def _select_role_columns(
    role: str, columns: Sequence[str], condition: Column
) -> list[Column]:
    return [when(condition, col(name)).alias(f"{role}_{name}") for name in columns]


def _agg_latest_entry(
    summaries: DataFrame, role: str, sorts: bool = False
) -> list[Column]:
    """Build aggregates that select the latest entry for `role`, or none if the role is absent."""
    columns = [
        f"{role}_{name}"
        for name in COLUMNS_BY_ROLE[role]
        if f"{role}_{name}" in summaries.columns
    ]
    return _agg_max_by(summaries, f"{role}_entry_id", columns, sorts)


def _agg_max_by(
    df: DataFrame, order_by: str, columns: Sequence[str], sorts: bool = False
) -> list[Column]:
    """Build aggregates that select `columns` from the row with the highest `order_by` value.

    Set `sorts` if a string column elsewhere in the aggregation already forces a sort aggregate.
    """
    # Fixed-width columns are fastest aggregated separately, in a hash aggregate. Any string column
    # forces a sort aggregate, where a single struct is fastest and shuffles `order_by` only once.
    value_columns = [name for name in columns if name != order_by]
    if sorts or _has_string_column(df, value_columns):
        max_row = F.max(
            when(col(order_by).isNotNull(), struct(order_by, *value_columns))
        )
    else:
        max_row = {
            order_by: F.max(order_by),
            **{name: max_by(name, order_by) for name in value_columns},
        }
    return [max_row[name].alias(name) for name in columns]


def _has_string_column(df: DataFrame, columns: Sequence[str]) -> bool:
    return any(df.schema[name].dataType == TEXT for name in columns)


def _get_grouping_columns(summaries: DataFrame) -> list[str]:
    return [name for name in summaries.columns if name not in SUMMARY_COLUMNS]
