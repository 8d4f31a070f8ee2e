"""Small billing tables with nulls, ties, duplicates, orphaned foreign keys and edge-case strings.

All names, codes and malformed strings are synthetic. Values are sampled from low-cardinality
pools to make key collisions and ties frequent.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from claimloom.sources import schemas
from tests.support import RowsByTable

NAMES = [
    None,
    "",
    "  ",
    "Oak Clinic",
    "oak clinic ",
    "OAK CLINIC",
    " Oak Clinic",
    "Oak Clinics",
    "Oak Clinik",
    "Oak\tClinic",
    "Oak Clinic\u00a0",
    "\u00d6ak Clinic",
    "O\u0308ak Clinic",
    "Клиника",
    "КЛИНИКА",
    'A, "B" \\ C\\',
    "Two\nLines",
    "Two\r\nLines",
    "Two\rLines",
    "\U0001f600a",
    "\uff5ea",
    "a",
]
NAME_PARTS = [
    None,
    "",
    " ",
    "Ann",
    "ann ",
    " Ann",
    "Lee",
    "LEE",
    "Zoë",
    "Bo",
    "Ray",
    "Kim",
]
CODES = [None, "", " ", "C1", "c1 ", "C2", "007", *(f"K{n}" for n in range(30))]
ADVICE_CODES = [
    None,
    "",
    "  ",
    "CO45",
    "co45",
    "CO45 ",
    "CO 97",
    " CO16",
    "CO16",
    "PR;2",
    ";",
    "PWA",
    "\t",
]
DIAGNOSIS_CODES = [
    None,
    "",
    " ",
    "I10",
    "i10 ",
    "E11.9",
    "E119",
    "D64;D50",
    ";x",
    "A&B",
    "<b>",
    '"q"',
    "x" * 998 + "&y",
    "é" * 1200,
]
TYPES = (
    [1] * 9
    + [3] * 9
    + [5] * 3
    + [None, 2, 4, 13, 15, 30, 35, 50, 103, 105, -3, -5, -15, 0]
)
AMOUNTS = [
    None,
    "0",
    "-0.0001",
    "-10",
    "-10",
    "-25.5",
    "-80",
    "-100",
    "10",
    "100",
    "250.1234",
]
EXTREME_IDS = [-(2**63), -1, 0, 2**53 + 1, 2**63 - 1]

# Period boundaries, New York DST transitions, and dates outside the reporting periods.
TIMESTAMPS = [
    datetime(2022, 12, 30),
    datetime(2023, 7, 1),
    datetime(2024, 1, 15),
    datetime(2024, 3, 10, 2),
    datetime(2024, 7, 1),
    datetime(2024, 9, 30),
    datetime(2024, 11, 3, 1),
    datetime(2025, 1, 1),
]
TIME_OFFSETS = [
    timedelta(0),
    timedelta(0),
    timedelta(microseconds=-1),
    timedelta(minutes=30),
    timedelta(minutes=-30),
    timedelta(hours=1),
    timedelta(hours=168),
    timedelta(days=45),
]


def generate_edge_case_rows(seed: int) -> RowsByTable:
    """Generate rows for all ten tables.

    The only guarantee is that primary keys are unique, apart from exact duplicate ledger rows.
    """
    rng = random.Random(seed)
    choice = rng.choice

    def generate_ids(count: int) -> list[int]:
        return EXTREME_IDS + rng.sample(range(1, 5 * count), count)

    def sample_foreign_key(parent_ids: list[int]) -> int | None:
        return rng.choices([None, -7, choice(parent_ids)], [1, 1, 18])[0]

    def sample_timestamp() -> datetime | None:
        return (
            None if rng.random() < 0.07 else choice(TIMESTAMPS) + choice(TIME_OFFSETS)
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    lab_ids = [1, 2, 3, 4]
    class_ids = [1, 2, 3, 4]
    payer_ids = [1, 2, 3, 4, 2**63 - 1]
    client_ids = generate_ids(30)
    provider_ids = generate_ids(30)
    claim_ids = generate_ids(40)
    charge_ids = generate_ids(150)
    entry_ids = generate_ids(900)
    claim_by_charge = {
        charge_id: sample_foreign_key(claim_ids)
        for charge_id in [None, -7, *charge_ids]
    }

    def make_ledger_row(entry_id: int) -> tuple:
        charge_id = (
            charge_ids[7] if rng.random() < 0.3 else sample_foreign_key(charge_ids)
        )
        claim_id = (
            claim_by_charge[charge_id]
            if rng.random() < 0.6
            else sample_foreign_key(claim_ids)
        )
        return (
            entry_id,
            charge_id,
            choice(TYPES),
            choice(AMOUNTS),
            claim_id,
            sample_timestamp(),
        )

    def make_charge_row(charge_id: int) -> tuple:
        order_key = choice(
            [None, "", " ", "K", "k", "K ", "K1", "L", "M", "N", "O", "P"]
        )
        cpt = choice([None, "", "00123", "00123 ", "8a", "8A"])
        party_ids = sample_foreign_key(client_ids[:12]), sample_foreign_key(
            provider_ids[:12]
        )
        return (
            charge_id,
            order_key,
            sample_foreign_key(lab_ids),
            choice([None, 1, 2, 11, 12]),
            sample_timestamp(),
            cpt,
            *party_ids,
        )

    def sample_sequence_number() -> int | None:
        return choice([None, 1, 1, 2, 3])

    advice_entry_ids = rng.sample(entry_ids, 120)
    return {
        schemas.LABS: list(zip(lab_ids, [None, "", "Lab", "LAB "])),
        schemas.FINANCIAL_CLASSES: list(
            zip(class_ids, [None, "", "Public", "public "])
        ),
        schemas.PAYERS: [
            (
                n,
                choice(CODES[:7]),
                choice(NAMES[:6]),
                choice(NAMES[:5]),
                sample_foreign_key(class_ids),
            )
            for n in payer_ids
        ],
        schemas.CLIENTS: [(n, choice(CODES[:9]), choice(NAMES)) for n in client_ids],
        schemas.PROVIDERS: [
            (
                n,
                choice(CODES),
                choice(NAME_PARTS),
                choice(NAME_PARTS[:3]),
                choice(NAME_PARTS),
            )
            + (choice(NAME_PARTS[:3]), choice([None, "", "MD "]))
            for n in provider_ids
        ],
        schemas.CLAIMS: [
            (n, sample_foreign_key(payer_ids), sample_timestamp()) for n in claim_ids
        ],
        schemas.CHARGES: [make_charge_row(n) for n in charge_ids],
        schemas.LEDGER: add_duplicates([make_ledger_row(n) for n in entry_ids]),
        schemas.ADVICE: add_duplicates(
            [
                (
                    sample_foreign_key(advice_entry_ids),
                    choice([None] * 8 + [*range(40)]),
                    choice(ADVICE_CODES),
                    sample_sequence_number(),
                )
                for _ in range(300)
            ]
        ),
        schemas.DIAGNOSES: add_duplicates(
            [
                (
                    sample_foreign_key(charge_ids),
                    choice(DIAGNOSIS_CODES),
                    sample_sequence_number(),
                )
                for _ in range(300)
            ]
        ),
    }
