"""Predicates that classify ledger entries by their `type_id` and `amount` columns.

The `is_*` predicates match the type code exactly. The `has_*_digit` predicates follow the
extract's existing rule, a substring match on the code formatted to two characters:
13 matches as a payment, 15 and 50 as a remittance, and 105 as neither.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, rtrim

from claimloom.functions.text import format_fixed_width

# Ledger type codes.
BILL = 1
PAYER_PAYMENT = 3
REMITTANCE = 5

# Type codes that fit in two characters.
SHORT_TYPE_CODES = range(-9, 100)


def is_bill() -> Column:
    """Return true if the entry bills the charge."""
    return col("type_id") == BILL


def is_payer_cash() -> Column:
    """Return true if the entry is a payer payment or a payment reversal."""
    return col("type_id") == PAYER_PAYMENT


def is_payment() -> Column:
    """Return true if the entry is a payer payment that reduces the outstanding balance."""
    return is_payer_cash() & (col("amount") < 0)


def is_remittance() -> Column:
    """Return true if the entry records a payer's remittance advice."""
    return col("type_id") == REMITTANCE


def is_payer_response() -> Column:
    """Return true if the entry is a payer's response to a claim: cash or remittance advice."""
    return col("type_id").isin(PAYER_PAYMENT, REMITTANCE)


def has_payment_digit() -> Column:
    """Return true if the formatted type code contains the payment digit."""
    return _type_code_contains(PAYER_PAYMENT)


def has_remittance_digit() -> Column:
    """Return true if the formatted type code contains the remittance digit."""
    return _type_code_contains(REMITTANCE)


def format_type_code() -> Column:
    """Format the type code as a decimal string, or '*' if it exceeds two characters."""
    return rtrim(format_fixed_width(col("type_id"), 2))


def _type_code_contains(digit: int) -> Column:
    # An integer IN list supports predicate pushdown; a match on the formatted string would not.
    return col("type_id").isin(
        [code for code in SHORT_TYPE_CODES if str(digit) in str(code)]
    )
