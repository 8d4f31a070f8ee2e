"""Test streaming jobs against brute-force results with shuffled edge cases and a mid-batch crash."""

from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from claimloom.expected import load_expected_sql
from claimloom.sources.schemas import ADVICE, CHARGES, CLAIMS, CLIENTS, LEDGER, PAYERS
from claimloom.storage.batches import BatchLog
from claimloom.streaming.ledger import AdviceMatching, LiveLedger
from claimloom.streaming.postings import DailyPostings, PostingBatches
from claimloom.streaming.privacy import PseudonymizedCharges
from claimloom.streaming.worklists import OverdueClaims, UnremittedWorklist
from tests.odd_rows import generate_edge_case_rows
from tests.support import (
    assert_one_to_one,
    assert_matches_duckdb,
    day,
    collect_sorted_rows,
    sort_rows,
    stopping_before,
    write_table,
    write_tables,
)

ROWS = generate_edge_case_rows(seed=1)
ENTRIES = [
    (entry_id, charge_id, entry_type, Decimal(amount or 0), claim_id, posted_at)
    for entry_id, charge_id, entry_type, amount, claim_id, posted_at in set(
        ROWS[LEDGER]
    )
]
PAYER_BY_CLAIM = {claim_id: payer_id for claim_id, payer_id, _ in ROWS[CLAIMS]}


def write_and_process_batch(job, input_dir, batch_id, rows):
    """Write one new input file per source table and run the job until all input is processed."""
    for table in job.feeds:
        write_table(
            input_dir / table.name / f"{batch_id}.parquet", table, rows.get(table, ())
        )
    job.watch(input_dir).awaitTermination()


def run_with_crash(job, input_dir, last_table):
    """Process the rows in three batches, failing the second just before its last table write."""
    batches = [{table: ROWS[table][n::3] for table in job.feeds} for n in range(3)]
    write_and_process_batch(job, input_dir, 0, batches[0])
    with stopping_before(last_table), pytest.raises(
        StreamingQueryException, match="made up"
    ):
        write_and_process_batch(job, input_dir, 1, batches[1])
    write_and_process_batch(job, input_dir, 2, batches[2])
    return job.result()


def test_streaming_ledger(spark, odd_tables, tmp_path):
    actual_df = run_with_crash(
        LiveLedger(spark, odd_tables, tmp_path / "job"), tmp_path, "entries"
    )
    expected_sql = f"SELECT {', '.join(actual_df.columns)} FROM ({load_expected_sql('billing_ledger')})"
    assert_matches_duckdb(actual_df, odd_tables, expected_sql)


def test_advice_matching(spark, tmp_path):
    actual_df = run_with_crash(
        AdviceMatching(spark, tmp_path / "job"), tmp_path, "matches"
    )
    assert collect_sorted_rows(actual_df) == sort_rows(
        (entry_id, charge_id, entry_type, posted_at, *advice[1:])
        for advice in ROWS[ADVICE]
        for entry_id, charge_id, entry_type, _, _, posted_at in ENTRIES
        if advice[0] == entry_id and (advice[2] or "").strip(" ")
    )


def test_buffered_advice_is_evicted_after_matching(spark, tmp_path):
    job = AdviceMatching(spark, tmp_path / "job")
    first, second = ({LEDGER: [(n, None, 5, 0, None, None)]} for n in (1, 2))
    batches = [{ADVICE: [(1, 5, "A", 1), (2, 5, "B", 1)] * 2}, first, {}, {}, second]
    for batch_id, rows in enumerate(batches):
        write_and_process_batch(job, tmp_path, batch_id, rows)
    buffered_df = BatchLog(job.folder / "early_advice", ADVICE.columns).read()
    assert collect_sorted_rows(buffered_df.select("code")) == [("B",)] * 2
    assert (
        collect_sorted_rows(job.result().select("code")) == [("A",)] * 2 + [("B",)] * 2
    )


def test_unremitted_worklist(spark, odd_tables, tmp_path):
    job = UnremittedWorklist(spark, odd_tables, tmp_path / "job")
    expected = []
    for charge_id, *_ in ROWS[CHARGES]:
        short_type_entries = [
            e for e in ENTRIES if e[1] == charge_id and len(str(e[2])) <= 2
        ]
        payments = [e for e in short_type_entries if "3" in str(e[2])]
        if payments and not any("5" in str(e[2]) for e in short_type_entries):
            expected.append(
                (
                    charge_id,
                    len(payments),
                    sum(e[3] for e in payments),
                    max(e[0] for e in payments),
                )
            )
    assert sorted(
        collect_sorted_rows(run_with_crash(job, tmp_path, "worklist"))
    ) == sorted(expected)


def test_daily_postings(spark, odd_tables, tmp_path):
    job = DailyPostings(spark, odd_tables, tmp_path / "job")
    financial_class_by_payer = {payer[0]: payer[-1] for payer in ROWS[PAYERS]}
    amounts = defaultdict(list)
    for _, _, entry_type, amount, claim_id, posted_at in ENTRIES:
        if posted_at:
            amounts[
                posted_at.date(),
                financial_class_by_payer.get(PAYER_BY_CLAIM.get(claim_id)),
                entry_type,
            ].append(amount)
    expected = [(*key, len(values), sum(values)) for key, values in amounts.items()]
    assert collect_sorted_rows(run_with_crash(job, tmp_path, "totals")) == sort_rows(
        expected
    )


def test_posting_sessions(spark, odd_tables, tmp_path):
    job = PostingBatches(spark, odd_tables, tmp_path / "job")
    postings = sorted(
        (PAYER_BY_CLAIM[claim_id], posted_at, -amount if entry_type == 3 else 0)
        for _, _, entry_type, amount, claim_id, posted_at in ENTRIES
        if entry_type in (3, 5)
        and posted_at
        and PAYER_BY_CLAIM.get(claim_id) is not None
    )
    sessions = []
    for payer_id, posted_at, cash in postings:
        extends_session = (
            sessions
            and sessions[-1][0] == payer_id
            and posted_at - sessions[-1][2] <= timedelta(minutes=30)
        )
        _, start, _, entry_count, total_cash = (
            sessions.pop()
            if extends_session
            else (payer_id, posted_at, posted_at, 0, 0)
        )
        sessions.append(
            (payer_id, start, posted_at, entry_count + 1, total_cash + cash)
        )
    assert (
        sorted(collect_sorted_rows(run_with_crash(job, tmp_path, "runs"))) == sessions
    )


def test_late_entry_merges_two_posting_sessions(spark, tmp_path):
    tables = write_tables(tmp_path / "tables", {CLAIMS: [(1, 7, None)]})
    job = PostingBatches(spark, tables, tmp_path / "job")
    write_and_process_batch(
        job,
        tmp_path,
        0,
        {LEDGER: [(1, 1, 3, -1, 1, day(1, 9)), (2, 1, 3, -2, 1, day(1, 10))]},
    )
    assert job.result().count() == 2
    write_and_process_batch(
        job, tmp_path, 1, {LEDGER: [(3, 1, 5, -4, 1, day(1, 9, 30))]}
    )
    assert collect_sorted_rows(job.result()) == [(7, day(1, 9), day(1, 10), 3, 3)]


def test_overdue_claims(spark, tmp_path):
    max_event_time = max(entry[-1] for entry in ENTRIES if entry[-1])
    responses = [
        (claim_id, posted_at)
        for _, _, entry_type, _, claim_id, posted_at in ENTRIES
        if entry_type in (3, 5) and posted_at
    ]
    deadlines = [
        (claim_id, payer_id, sent_at + timedelta(45))
        for claim_id, payer_id, sent_at in ROWS[CLAIMS]
        if payer_id and sent_at
    ]
    expected = [
        (claim_id, payer_id, due_at)
        for claim_id, payer_id, due_at in deadlines
        if due_at < max_event_time
        and not any(
            response_claim_id == claim_id and posted_at <= due_at
            for response_claim_id, posted_at in responses
        )
    ]
    actual_df = run_with_crash(
        OverdueClaims(spark, tmp_path / "job"), tmp_path, "alerts"
    )
    assert expected and collect_sorted_rows(actual_df) == sort_rows(expected)


def test_alerts_use_ledger_event_time_and_are_retracted(spark, tmp_path):
    job = OverdueClaims(spark, tmp_path / "job", days_allowed=5)
    steps = [
        ({CLAIMS: [(1, 7, day(1))]}, []),
        ({LEDGER: [(1, None, 2, 0, None, day(6))]}, []),
        ({LEDGER: [(2, None, 2, 0, None, day(6, 0, 1))]}, [1]),
        ({CLAIMS: [(2, 7, day(1))], LEDGER: [(3, None, 5, 0, 1, day(6))]}, [2]),
    ]
    for batch_id, (rows, expected_claim_ids) in enumerate(steps):
        write_and_process_batch(job, tmp_path, batch_id, rows)
        assert collect_sorted_rows(job.result()) == [
            (claim_id, 7, day(6)) for claim_id in expected_claim_ids
        ]
    assert not (tmp_path / "job/checkpoint/state").exists()


def test_pseudonymized_charges(spark, odd_tables, tmp_path):
    job = PseudonymizedCharges(spark, odd_tables, tmp_path / "job")
    actual_rows = collect_sorted_rows(run_with_crash(job, tmp_path, "charges"))
    assert [row[:4] for row in actual_rows] == sort_rows(
        (c[0], c[5], c[4], c[6]) for c in ROWS[CHARGES]
    )
    name_by_client = {client_id: name for client_id, _, name in ROWS[CLIENTS]}
    assert_one_to_one((name_by_client.get(row[3]), row[4]) for row in actual_rows)
