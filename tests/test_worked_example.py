"""Nine charges whose extract was worked out by hand. All names are made up for the test."""

import pytest

from claimloom.plans import steps
from claimloom.quality.audits import reconcile_extract, find_latest_bills_without_payer
from claimloom.sources import schemas
from tests.support import day, collect_sorted_rows, write_tables

ROWS = {
    schemas.LABS: [(1, "Lab")],
    schemas.FINANCIAL_CLASSES: [(1, "Commercial"), (2, "Government")],
    schemas.PAYERS: [
        (1, "A1", "Acme", "Acme Health", 1),
        (2, "A2", "Acme Health", None, 1),
        (3, "S1", "State Plan", None, 2),
        (4, "N1", None, None, 9),
    ],
    schemas.CLIENTS: [
        (1, "C1", "North Clinic"),
        (2, None, "North Clinic"),
        (3, "C3", "South Clinic"),
    ],
    schemas.PROVIDERS: [
        (1, "P1", "Ann", None, "Lee", "", "MD"),
        (2, "P2", "Ann", " ", "Lee", None, "MD"),
        (3, "P3", "Bo", "Q", "Ray", "Jr", "DO"),
    ],
    schemas.CLAIMS: [
        (1, 1, day(2)),
        (2, 2, day(2)),
        (3, 3, day(3)),
        (4, 4, day(3)),
        (5, None, day(3)),
    ],
    schemas.CHARGES: [
        (1, "A", 1, 1, day(1), "80053", 1, 1),
        (2, "B", 1, 1, day(1), "80061", 2, 2),
        (3, "C", 1, 1, day(1), "85025", 3, 3),
        (4, "D", 1, 1, day(1), "81001", 3, 3),
        (5, "D", 1, 1, day(1), "81001", 3, 3),
        (6, "E", 1, 1, day(1), "84443", 3, 3),
        (7, "F1", None, 1, day(1), "82306", 3, 3),
        (8, "F", None, 11, day(1), "82607", 99, None),
        (9, "G", 1, 1, day(1), "83036", 3, 3),
    ],
    schemas.LEDGER: [
        # Billed, paid and remitted.
        (10, 1, 1, 100, 1, day(1)),
        (11, 1, 3, -80, 1, day(10)),
        (12, 1, 5, 0, 1, day(11)),
        # Paid without a remittance.
        (20, 2, 1, 50, 2, day(1)),
        (21, 2, 3, -50, 2, day(12)),
        # Type 15 is treated as a remittance, so the payment does not qualify as unremitted.
        (30, 3, 1, 40, 3, day(1)),
        (31, 3, 3, -40, 3, day(13)),
        (32, 3, 15, 0, 3, day(14)),
        # Denied, then rebilled as charge 5, which inherits the advice but not its date.
        (40, 4, 1, 60, 3, day(1)),
        (41, 4, 5, 0, 3, day(15)),
        (50, 5, 1, 60, 1, day(16)),
        (51, 5, 3, -60, 1, day(20)),
        # The latest bill has no payer, so the procedure is excluded from the extract.
        (60, 6, 1, 30, 3, day(1)),
        (61, 6, 1, 30, 5, day(2)),
        # The keys collide on 'F11'. Deduplication keeps the higher ID despite its earlier date.
        (70, 7, 1, 20, 3, day(9)),
        (80, 8, 1, 20, 4, day(1)),
        # A positive amount does not count as a payment.
        (90, 9, 1, 10, 3, day(1)),
        (91, 9, 3, 10, 3, day(21)),
    ],
    schemas.ADVICE: [
        (12, 500, "PR 2", 1),
        (12, 500, "CO45", 2),
        (12, 500, "CO45", 3),
        (12, 500, "", 4),
        (12, 500, None, 5),
        (41, 501, "CO16", 1),
        (91, None, "OA23", 1),
    ],
    schemas.DIAGNOSES: [
        (1, "I10", 2),
        (1, "E11.9", 1),
        (2, None, 1),
        (2, "Z00", 2),
        (3, "D64;D50", 1),
        (5, "A&B", 1),
        (8, "", 1),
        (8, "R53", 2),
    ],
}

ACME_1 = ("Acme Health (A1)", 1, "Commercial")
ACME_2 = ("Acme Health (A2)", 2, "Commercial")
STATE = ("State Plan", 3, "Government")
NORTH_1 = ("North Clinic (C1)", 1, "Ann Lee MD (P1)", 1)
NORTH_2 = ("North Clinic ()", 2, "Ann Lee MD (P2)", 2)
SOUTH = ("South Clinic", 3, "Bo Q Ray Jr DO", 3)
EXPECTED_EXTRACT = [
    (1, day(2), day(11), "80053", "E11.9", *ACME_1, *NORTH_1, "CO45;CO45;PR2"),
    (2, day(2), day(12), "80061", "Z00", *ACME_2, *NORTH_2, "PWA"),
    (3, day(3), None, "85025", "D64", *STATE, *SOUTH, None),
    (5, day(2), day(20), "81001", "A&amp", *ACME_1, *SOUTH, "CO16"),
    (8, day(3), None, "82607", "", None, 4, None, None, 99, None, None, None),
    (9, day(3), day(21), "83036", None, *STATE, *SOUTH, None),
]


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), ROWS)


def test_audits_account_for_excluded_procedure(spark, example):
    assert collect_sorted_rows(find_latest_bills_without_payer(spark, example)) == [
        (61, 6, "no_payer", 3)
    ]
    assert dict(
        collect_sorted_rows(reconcile_extract(spark, example).drop("amount"))
    ) == {
        "extracted": 6,
        "no_payer": 1,
        "superseded": 5,
        "payment_not_candidate": 3,
        "other_type": 3,
    }


@pytest.mark.parametrize("codes", [1000, 1001, 3000])
def test_diagnosis_list_of_empty_codes_keeps_delimiters_up_to_max_length(
    spark, tmp_path, codes
):
    folder = write_tables(
        tmp_path, {schemas.DIAGNOSES: [(1, "", n) for n in range(codes)]}
    )
    assert collect_sorted_rows(steps.diagnosis_list(spark, folder)) == [
        (1, (";" * (codes - 1))[:1000])
    ]
