"""Test boundary conditions of reports and audits against hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from claimloom.plans import steps, views
from claimloom.quality import entries
from claimloom.reports import bills, claims, denials, leakage, payers, receivables
from claimloom.sources.schemas import ADVICE, CHARGES, CLAIMS, LEDGER
from tests.support import day, collect_sorted_rows, collect_records, write_tables


def charge(charge_id, order_id="", procedure=1, cpt=None):
    return charge_id, order_id, None, procedure, day(1), cpt, None, None


def ledger(*rows):
    """Build ledger rows with IDs starting at 1 from (charge, type, amount, claim[, posting time])."""
    return [(entry_id, *row, day(entry_id))[:6] for entry_id, row in enumerate(rows, 1)]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, rows: job(spark, write_tables(tmp_path, rows))


def test_procedure_is_unclaimed_only_without_claim_or_payer_response(run):
    orders = [
        "paid",
        "answered",
        "adjusted",
        "undated",
        "rebilled",
        "REBILLED",
        "private",
        "",
        "",
    ]
    postings = [
        (0, 3, -5, None),
        (1, 5, 0, None),
        (2, 2, -1, 1),
        (3, 1, 9, 2),
        (5, 1, 9, 1),
    ]
    rows = {
        CHARGES: [charge(*indexed_order) for indexed_order in enumerate(orders)],
        CLAIMS: [(1, 7, day(1)), (2, None, None)],
        LEDGER: ledger(*postings, (6, 1, 9, None), (6, 4, -9, None), (7, 1, 9, 1)),
    }
    assert collect_sorted_rows(
        run(leakage.unclaimed_procedures, rows).select("charge_id")
    ) == [(6,), (8,)]


def test_payment_matches_at_most_one_reversal(run):
    amounts = [-10, -10, 10, 10, 10, -10, 4, 10]
    takebacks_df = run(
        leakage.payment_takebacks, {LEDGER: ledger(*((1, 3, a, 1) for a in amounts))}
    )
    pairs = collect_sorted_rows(
        takebacks_df.select("reversal_id", "payment_id", "days_held")
    )
    assert pairs == [(3, 2, 1), (4, 1, 3), (5, None, None), (7, None, None), (8, 6, 2)]


def test_first_pass_yield_counts_distinct_claims_and_includes_charges_without_order(
    run,
):
    orders = ["twice", "twice", "rebilled", "rebilled", None, " "]
    rows = {
        CHARGES: [charge(*indexed_order) for indexed_order in enumerate(orders)],
        CLAIMS: [(1, 7, day(1)), (2, 8, day(9))],
        LEDGER: ledger(
            (0, 1, 9, 1),
            (1, 3, -9, 1),
            (2, 5, 0, 1),
            (3, 3, -9, 2),
            (4, 3, -9, 1),
            (5, 1, 9, 1),
        ),
    }
    assert collect_sorted_rows(run(denials.first_pass_yield, rows)) == [
        (7, date(2024, 1, 1), 4, 2, 1, 0.5)
    ]


def test_remittance_matches_within_168_hours_inclusive(run):
    week = timedelta(hours=168)
    microsecond = timedelta(microseconds=1)
    payments = [(charge_id, 3, -1, None, day(10)) for charge_id in (1, 2, 3)]
    offsets = [(1, week), (2, week + microsecond), (3, week), (3, -week)]
    rows = {
        LEDGER: ledger(
            *payments, *((n, 5, 0, None, day(10) + offset) for n, offset in offsets)
        )
    }
    assert collect_sorted_rows(run(receivables.payment_remittance_matching, rows)) == [
        (1, 1, 4, 604_800),
        (2, 2, None, None),
        (3, 3, 6, 604_800),
    ]


def test_underpayment_requires_less_than_80_percent_and_at_least_five_lines(run):
    paid_by_procedure = {
        1: ["79.9999", "80", "100", "100", "100"],
        2: ["1", "100", "100", "100"],
    }
    lines = list(
        enumerate(
            (procedure, amount)
            for procedure in paid_by_procedure
            for amount in paid_by_procedure[procedure]
        )
    )
    rows = {
        CHARGES: [
            charge(charge_id, procedure=procedure)
            for charge_id, (procedure, _) in lines
        ],
        CLAIMS: [(1, 7, day(1))],
        LEDGER: ledger(
            *((charge_id, 3, f"-{amount}", 1) for charge_id, (_, amount) in lines)
        ),
    }
    expected = 0, 1, 7, 1, Decimal("79.9999"), 100, Decimal("20.0001")
    assert collect_sorted_rows(run(denials.underpaid_lines, rows)) == [expected]


def test_payment_anomaly_requires_twelve_prior_weeks_with_nonzero_variance(run):
    weekly_cash = {
        1: ["0.1"] * 12 + [900],
        2: [9, 11] * 6 + [900],
        3: [9, 11] * 5 + [9, 900],
    }
    rows = {
        CLAIMS: [(payer_id, payer_id, None) for payer_id in weekly_cash],
        LEDGER: [
            (
                100 * payer_id + week,
                1,
                3,
                f"-{amount}",
                payer_id,
                day(1) + timedelta(weeks=week),
            )
            for payer_id in weekly_cash
            for week, amount in enumerate(weekly_cash[payer_id])
        ],
    }
    expected = 2, date(2024, 3, 25), 900, 10, pytest.approx(890 / (12 / 11) ** 0.5)
    assert collect_sorted_rows(run(payers.payer_payment_anomalies, rows)) == [expected]


def test_entry_is_backdated_at_eight_calendar_days_but_not_seven(run):
    timestamps = [day(20, 23, 59), day(13), day(12, 23, 59), None]
    rows = {LEDGER: ledger(*((1, 2, 0, None, posted_at) for posted_at in timestamps))}
    assert collect_sorted_rows(run(entries.backdated_entries, rows)) == [
        (3, timestamps[2], date(2024, 1, 20), 8)
    ]


def test_duplicate_payment_requires_same_calendar_day(run):
    payments = ledger(
        *((1, 3, -5, 1, posted_at) for posted_at in (day(1), day(1, 23, 59), day(2)))
    )
    assert collect_sorted_rows(
        run(entries.duplicate_payments, {LEDGER: payments * 2})
    ) == [(2, 1, 1, 1, -5)]


@pytest.mark.parametrize("last_type, expected", [(2, [(None, "1;2;3")]), (15, [])])
def test_entries_without_matching_charge_are_evaluated_as_one_group(
    run, last_type, expected
):
    rows = {
        LEDGER: ledger((None, 3, -1, None), (8, 1, 1, None), (9, last_type, 0, None))
    }
    assert collect_sorted_rows(run(steps.unremitted_charges, rows)) == expected


def test_entry_advice_list_deduplicates_codes(run):
    advice = [
        (1, 5, "B", 2),
        (1, 6, "B", 9),
        (1, 5, "C 1", None),
        (1, 5, "A", 3),
        (2, 5, " ", 1),
    ]
    assert collect_sorted_rows(run(views.entry_advice_lists, {ADVICE: advice * 3})) == [
        (1, "C1;B;A")
    ]


def test_reports_normalize_codes_consistently_with_advice_lists(run):
    raw_codes = [(1, "P WA"), (2, "PWA"), (2, "PWA"), (3, "co1;;CO1"), (3, "pwa")]
    rows = {
        CHARGES: [charge(charge_id, str(charge_id)) for charge_id in range(1, 6)],
        CLAIMS: [(1, 7, day(1))],
        LEDGER: ledger(
            *((charge_id, 1, 9, 1) for charge_id in range(1, 5)), (5, 3, -9, 1)
        ),
        ADVICE: [(entry_id, entry_id, code, 1) for entry_id, code in raw_codes],
    }
    scorecard_df = run(bills.payer_scorecard, rows)
    assert collect_sorted_rows(scorecard_df.select("bills", "paid_without_advice")) == [
        (5, 2)
    ]
    top_codes = collect_sorted_rows(run(bills.top_advice_codes, rows))
    assert top_codes == [(7, "CO1", 1, 0.2, 2), (7, "PWA", 4, 0.8, 1)]


def test_cash_change_decomposes_into_volume_rate_and_mix(run):
    prior_period = datetime(2023, 12, 31, 23, 59)
    current_period = day(1)
    payments = [
        (1, -10, prior_period),
        (2, -30, prior_period),
        (3, -20, current_period),
        (3, 8, current_period),
        (4, -12, current_period),
        (5, -50, current_period),
    ]
    rows = {
        CHARGES: [
            charge(n, procedure=procedure)
            for n, procedure in enumerate([1, 2, 1, 1, 3], 1)
        ],
        CLAIMS: [(1, 7, None)],
        LEDGER: ledger(
            *(
                (charge_id, 3, amount, 1, posted_at)
                for charge_id, amount, posted_at in payments
            )
        ),
    }
    assert collect_sorted_rows(run(payers.payer_cash_drivers, rows)) == [
        (7, 2, 3, 40, 74, 20, 4, 10)
    ]


def test_claim_record_contains_nested_lines(run):
    rows = {
        CHARGES: [charge(1, cpt="007")],
        CLAIMS: [(1, 7, day(1)), (2, None, None)],
        LEDGER: ledger(
            (2, 5, 0, 1), (1, 1, 9, 1), (1, 3, -6, 1), (1, 2, -3, 1), (3, 2, 1, 2)
        ),
        ADVICE: [(4, None, "co 45", 1), (3, 1, "CO45", 1), (3, 1, "A", 2)],
    }
    populated_claim, empty_claim = collect_records(
        run(claims.claim_records, rows).orderBy("claim_id")
    )
    assert list(empty_claim.values()) == [2, None, None, 0, 0, None, []]
    assert (
        populated_claim["billed"],
        populated_claim["paid"],
        populated_claim["status"],
    ) == (9, 6, "mixed")
    assert [tuple(line.values()) for line in populated_claim["lines"]] == [
        (1, "007", 9, 6, "paid", ["A", "CO45"]),
        (2, None, 0, 0, "denied", []),
    ]
