"""Tests for the broadcast, shuffle and storage behavior of jobs."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, input_file_name, lit

from claimloom.expected import load_expected_sql
from claimloom.operators import advice, joins
from claimloom.operators.bills import summarize_charges
from claimloom.operators.extract import find_broadcastable_parties
from claimloom.plans.incremental import IncrementalExtract, IncrementalLedger
from claimloom.plans.privacy import build_deidentified_extract
from claimloom.plans.steps import billing_ledger
from claimloom.quality.entries import validate_ledger
from claimloom.quality.identities import find_similar_client_names
from claimloom.sources.schemas import ADVICE, CHARGES, CLAIMS, CLIENTS, LEDGER
from claimloom.sources.tables import open_tables
from claimloom.storage.batches import BatchLog
from claimloom.storage.folders import Folder
from claimloom.storage.quarantine import write_with_quarantine
from claimloom.streaming.ledger import AdviceMatching
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_duckdb,
    day,
    collect_sorted_rows,
    get_executed_plan,
    settings,
    get_shuffled_columns,
    write_tables,
)


def test_similar_names_are_found_without_broadcast(spark, tmp_path):
    clients = [
        (n, None, name)
        for n, name in enumerate(["lab", "Lab ", "labs", "lob", "other"])
    ]
    similar_df = find_similar_client_names(
        spark, write_tables(tmp_path, {CLIENTS: clients})
    )
    assert "Broadcast" not in get_executed_plan(similar_df)
    assert collect_sorted_rows(similar_df) == [
        ("lab", "labs", 2, 1),
        ("lab", "lob", 2, 1),
    ]


@pytest.fixture
def large(spark, monkeypatch):
    """Lower the broadcast limits so that small test tables count as too large to broadcast."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 20)
    with settings(spark, NO_BROADCAST_CONF):
        yield


def test_large_batch_prefilters_charges_without_shuffling_them(
    spark, small_tables, large
):
    tables = open_tables(spark, small_tables)
    batch_df = tables.ledger.filter("charge_id % 20 = 0")
    charges_df = tables.narrowed_to(batch_df).charges
    assert not any(
        "cpt_code" in columns for columns in get_shuffled_columns(charges_df).values()
    )
    required = set(
        collect_sorted_rows(tables.charges.join(batch_df, "charge_id", "semi"))
    )
    actual = collect_sorted_rows(charges_df)
    assert required and required <= set(actual)
    assert len(actual) == len(set(actual)) < tables.charges.count() / 4


@pytest.fixture
def appended(monkeypatch):
    """Record `get_shuffled_columns` for the last batch appended to each table, by table name."""
    shuffles_by_table = {}
    original_append = BatchLog.append

    def record_and_append(log, batch_id, df):
        shuffles_by_table[log.folder.name] = dict(get_shuffled_columns(df))
        original_append(log, batch_id, df)

    monkeypatch.setattr(BatchLog, "append", record_and_append)
    return shuffles_by_table


def test_large_merge_filters_stored_rows_without_extra_shuffle(
    spark, odd_tables, tmp_path, large, appended
):
    ledger_df = open_tables(spark, odd_tables).ledger
    extract = IncrementalExtract(spark, odd_tables, tmp_path)
    extract.merge(0, ledger_df.filter("entry_id % 10 <> 0"))
    extract.merge(1, ledger_df.filter("entry_id % 10 = 0"))
    assert [
        key for key, columns in appended["rows"].items() if "deleted" in columns
    ] == ["match_key"]
    assert_matches_duckdb(
        extract.read().drop("changed_in"),
        odd_tables,
        load_expected_sql("keyed_extract"),
    )


def test_advice_is_joined_to_entries_once_per_batch(spark, tmp_path, large):
    job = AdviceMatching(spark, tmp_path / "job")
    with patch.object(advice, "salted_lookup", wraps=advice.salted_lookup) as join_spy:
        for batch_id in range(2):
            rows = {
                ADVICE: [(n, batch_id, "A", 1) for n in range(70)],
                LEDGER: [(n, 1, 5, 0, 1, None) for n in range(batch_id, 60, 2)],
            }
            tables = open_tables(spark, write_tables(tmp_path / str(batch_id), rows))
            job.apply(batch_id, job.prepare(tables.advice, tables.ledger))
    assert join_spy.call_count == 2
    actual = collect_sorted_rows(job.result().select("transaction_id", "remittance_id"))
    assert sorted(actual) == [(n, batch_id) for n in range(60) for batch_id in range(2)]


@pytest.mark.parametrize("overlap", [5, 50])
def test_delivery_shuffles_full_rows_only_with_many_duplicates(
    spark, tmp_path, large, overlap
):
    incremental_ledger = IncrementalLedger(spark, tmp_path / "ledger")
    for delivery_id, entry_ids in enumerate(
        [range(100), [*range(100 - overlap, 200), 150]]
    ):
        rows = {LEDGER: [(n, 1, 1, 10, 1, None) for n in entry_ids]}
        ledger_df = open_tables(
            spark, write_tables(tmp_path / str(delivery_id), rows)
        ).ledger
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            inserted_df = incremental_ledger.load(delivery_id, ledger_df)
    assert collect_sorted_rows(inserted_df.select("entry_id")) == [
        (n,) for n in range(100, 200)
    ]
    # Rows that were not shuffled are still together in one file.
    rows_per_file = [
        count
        for _, count in collect_sorted_rows(
            inserted_df.groupBy(input_file_name()).count()
        )
    ]
    assert (max(rows_per_file) == 99) == (overlap == 5)


def test_deidentified_rows_are_not_joined_to_pseudonyms(spark, small_tables, large):
    shuffled_columns = set().union(
        *get_shuffled_columns(build_deidentified_extract(spark, small_tables)).values()
    )
    assert "advice_list" in shuffled_columns
    assert not shuffled_columns & {
        "_left_client",
        "_left_provider",
        "submitted_date",
        "remittance_date",
    }


def test_charge_summaries_omit_values_unused_by_extract(spark, tmp_path):
    entries = [
        (1, 1, 1, 10, 1, day(1)),
        (2, 1, 3, -10, 1, day(2)),
        (3, 1, 5, 0, 1, day(2)),
    ]
    rows = {LEDGER: entries, CLAIMS: [(1, 7, day(1))]}
    tables = open_tables(spark, write_tables(tmp_path, rows))
    summary = (
        summarize_charges(tables.ledger, tables.claims, tables.charges).first().asDict()
    )
    assert {name: value for name, value in summary.items() if value is not None} == {
        "remitted": True,
        "bill_entry_id": 1,
        "bill_payer_id": 7,
        "bill_submitted_date": day(1),
    }


def test_clean_and_quarantined_rows_use_zstd_compression(spark, tmp_path):
    stored_df = write_with_quarantine(
        spark.range(4), col("id") > 2, Folder(spark, tmp_path / "ids")
    )
    assert collect_sorted_rows(stored_df) == [
        (0, "clean"),
        (1, "clean"),
        (2, "clean"),
        (3, "quarantine"),
    ]
    assert all(file.endswith(".zstd.parquet") for file in stored_df.inputFiles())


def test_advice_lists_are_built_after_final_shuffle(spark):
    codes_df = spark.range(6).selectExpr(
        "id % 2 AS remittance_id", "string(id) AS code"
    )
    lists_df = advice.build_advice_lists(codes_df.withColumn("count", lit(2)))
    assert get_shuffled_columns(lists_df) == {
        "remittance_id": {"remittance_id", "code", "sum", "count"}
    }
    assert collect_sorted_rows(lists_df) == [(0, "0;0;2;2;4;4"), (1, "1;1;3;3;5;5")]


def test_lookup_shuffles_join_key_once(spark, large):
    left_df = spark.range(3).selectExpr("id", "nullif(id * 2, 2) AS key")
    joined_df = joins.lookup_join(
        left_df, spark.range(4).selectExpr("id AS key", "id + 10 AS value"), "key"
    )
    assert get_shuffled_columns(joined_df)["_left_key"] == {
        "id",
        "_left_key",
        "_has_id",
    }
    assert collect_sorted_rows(joined_df) == [(0, 0, 10), (1, None, None), (2, 4, None)]


@pytest.fixture
def with_repeats(tmp_path):
    return write_tables(
        tmp_path, {LEDGER: [(n, 1, 1, 10, None, day(1)) for n in (1, 2, 2, 3)]}
    )


def test_billing_ledger_skips_aggregation_for_unique_entries(
    spark, with_repeats, large
):
    entries_df = billing_ledger(spark, with_repeats)
    assert re.search(
        r"BroadcastHashJoin .*entry_id.*LeftAnti", get_executed_plan(entries_df)
    )
    assert collect_sorted_rows(entries_df.select("transaction_id")) == [
        (1,),
        (2,),
        (3,),
    ]


def test_validation_skips_aggregation_for_unique_entries(spark, with_repeats, large):
    target = "claimloom.quality.entries.write_with_quarantine"
    with patch(target, wraps=write_with_quarantine) as write_spy:
        invalid_df = validate_ledger(spark, with_repeats)
    written_df = write_spy.call_args.args[0]
    assert re.search(
        r"BroadcastHashJoin .*entry_id.*LeftAnti", get_executed_plan(written_df)
    )
    assert collect_sorted_rows(invalid_df) == [
        (1, 1, "no_charge"),
        (2, 2, "no_charge"),
        (3, 1, "no_charge"),
    ]


@pytest.mark.parametrize("step", [1, 64, -1000, 2**52 + 1])
def test_bitmap_prefilter_keeps_all_matches_when_ids_collide(spark, monkeypatch, step):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 6)
    df = spark.range(2000).selectExpr(f"id DIV 2 * {step} AS id")
    keys_df = spark.range(21).selectExpr(f"nullif(id, 20) * 50 * {step} AS id")
    actual = collect_sorted_rows(joins.prefilter_by_bitmap(df, keys_df, "id"))
    assert all(actual.count((n * 50 * step,)) == 2 for n in range(20))
    assert 40 < len(actual) < 200


def test_entries_without_advice_are_dropped_before_shuffle(spark, tmp_path):
    rows = {
        LEDGER: [(n, 1, 5, 0, 1, day(1)) for n in (1, 2, 2, 3)],
        ADVICE: [
            (2, 500, "A", 1),
            (3, 501, " ", 1),
            (4, 502, "B", 1),
            (None, 503, "C", 1),
        ],
    }
    tables = open_tables(spark, write_tables(tmp_path, rows))
    top_advice_df = advice.get_top_advice_per_entry(tables.advice, tables.ledger)
    plan_patterns = [
        r"hashpartitioning\(entry_id",
        "Aggregate",
        "Project",
        "BroadcastHashJoin .*LeftSemi",
    ]
    assert re.search(r".*\n.*".join(plan_patterns), get_executed_plan(top_advice_df))
    assert collect_sorted_rows(top_advice_df) == [(2, 1, day(1), 500)]


@pytest.fixture
def one_bill(tmp_path):
    rows = {
        CHARGES: [(1, "a", None, None, None, "80053", 1, None)],
        LEDGER: [(1, 1, 1, 10, 1, day(1)), (2, 1, 5, 0, 1, day(2))],
        CLAIMS: [(1, 7, day(1))],
        ADVICE: [(2, 500, code, 1) for code in "BAB"],
        CLIENTS: [(1, None, "x" * 1000)],
    }
    return write_tables(tmp_path / "tables", rows)
