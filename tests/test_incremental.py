"""Test that incremental results match a full recompute after each batch."""

import random

import pytest

from claimloom.expected import load_expected_sql
from claimloom.operators import joins
from claimloom.plans.incremental import IncrementalExtract, IncrementalLedger
from claimloom.sources import schemas
from claimloom.sources.tables import open_tables
from tests.odd_rows import generate_edge_case_rows
from tests.support import (
    assert_matches_duckdb,
    day,
    collect_sorted_rows,
    stopping_before,
    write_tables,
)


def make_ledger(spark, folder, rows):
    return open_tables(spark, write_tables(folder, {schemas.LEDGER: rows})).ledger


def test_overlapping_deliveries_are_deduplicated(spark, tmp_path):
    entries = {n: (n, 1, 1, 10, None, day(n) if n < 4 else None) for n in range(1, 5)}
    deliveries = {1: [2, 2, 3], 2: [], 3: [1, 3, 4, 4]}
    for step, delivery_id in enumerate([1, 2, 3, 3, 1]):
        delivery_df = make_ledger(
            spark, tmp_path / str(step), [entries[n] for n in deliveries[delivery_id]]
        )
        IncrementalLedger(spark, tmp_path / "ledger").load(delivery_id, delivery_df)
    incremental_ledger = IncrementalLedger(spark, tmp_path / "ledger")
    first_deliveries = collect_sorted_rows(
        incremental_ledger.read().select("entry_id", "first_delivery")
    )
    assert first_deliveries == [(1, 3), (2, 1), (3, 1), (4, 3)]
    month = day(1).date()
    assert set(collect_sorted_rows(incremental_ledger.monthly_totals())) == {
        (month, 1, 2, 20, 3),
        (month, 3, 1, 10, 1),
        (None, 3, 1, 10, 4),
    }


def test_incremental_extract_matches_full_recompute_after_each_batch(
    spark, tmp_path, monkeypatch
):
    # Only the second batch is small enough to have its ids broadcast.
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 100)
    rows = generate_edge_case_rows(seed=3)
    source = write_tables(tmp_path / "all", rows)
    entries = random.Random(3).sample(rows[schemas.LEDGER], len(rows[schemas.LEDGER]))
    extract = IncrementalExtract(spark, source, tmp_path / "extract")
    for batch_id, (start, stop) in enumerate(
        [(0, 400), (380, 430), (430, len(entries))]
    ):
        extract.merge(
            batch_id,
            make_ledger(spark, tmp_path / f"batch{batch_id}", entries[start:stop]),
        )
        cumulative_source = write_tables(
            tmp_path / f"upto{batch_id}", {**rows, schemas.LEDGER: entries[:stop]}
        )
        assert_matches_duckdb(
            extract.read().drop("changed_in"),
            cumulative_source,
            load_expected_sql("keyed_extract"),
        )


def test_merge_is_atomic_and_changes_only_affected_rows(spark, tmp_path):
    source = write_tables(
        tmp_path / "tables",
        {
            schemas.CLAIMS: [(1, 1, day(1))],
            schemas.CHARGES: [(n, key, *[None] * 6) for n, key in enumerate("abcde")],
            schemas.ADVICE: [(11, 500, "X", 1), (21, 500, "Y", 1)],
        },
    )
    bills = [(n, n, 1, 10, 1, day(1)) for n in range(5)]
    first_batch = [*bills, (11, 0, 5, 0, 1, day(2)), (12, 2, 3, -10, 1, day(2))]
    # b's remittance extends a's advice list, a remittance supersedes c's payment, d is rebilled
    # without a payer, and e gets an adjustment that does not affect the extract.
    second_batch = [
        (21, 1, 5, 0, 1, day(3)),
        (22, 2, 5, 0, 1, day(3)),
        (23, 3, 1, 10, None, day(3)),
    ]
    second_batch = make_ledger(
        spark, tmp_path / "second", [*second_batch, (24, 4, 2, -1, 1, day(3)), bills[4]]
    )

    extract = IncrementalExtract(spark, source, tmp_path / "extract")
    extract.merge(1, make_ledger(spark, tmp_path / "first", first_batch))
    rows_before = collect_sorted_rows(extract.read())
    with stopping_before("rows"), pytest.raises(InterruptedError):
        extract.merge(2, second_batch)
    assert collect_sorted_rows(extract.read()) == rows_before
    extract.merge(2, second_batch)
    assert collect_sorted_rows(
        extract.read().select("match_key", "advice_list", "changed_in")
    ) == [
        ("a", "X;Y", 2),
        ("b", "X;Y", 2),
        ("c", None, 2),
        ("e", None, 1),
    ]
