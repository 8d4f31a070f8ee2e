"""Test models for holdout accuracy, absence of data leakage and valid output on edge cases."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, expr, when

from claimloom.expected import inline_dependencies
from claimloom.models import clients, payments
from claimloom.models.denials import denial_risk_model
from claimloom.models.diagnoses import diagnosis_suggestions
from claimloom.models.providers import unusual_provider_billing
from claimloom.sources import schemas
from claimloom.sources.tables import open_tables
from tests.support import (
    query_duckdb,
    assert_matches_duckdb,
    day,
    collect_sorted_rows,
    collect_records,
    settings,
    write_tables,
)

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["odd_tables", "medium_tables"]
)
BEFORE_CUTOFF_FILTER = "submitted_date < DATE '2024-07-01'"


@pytest.fixture
def folder(request, tables):
    return request.getfixturevalue(tables)


def over(dependency, query):
    return inline_dependencies(f"-- uses: {dependency}\n{query}")


def count_procedures(folder):
    counts = defaultdict(Counter)
    for client, procedure in query_duckdb(
        folder, "SELECT clientid, procedureid FROM tbltransaction"
    ):
        if client is not None and procedure is not None:
            counts[client][procedure] += 1
    return counts


@parametrize_datasets
def test_denial_risk(spark, tables, folder):
    scored_df = denial_risk_model(spark, folder)
    query = "SELECT charge_id, claim_id, is_denied AS denied FROM claim_lines"
    query = over(
        "claim_lines",
        f"{query} WHERE (is_paid OR is_denied) AND NOT {BEFORE_CUTOFF_FILTER}",
    )
    assert_matches_duckdb(scored_df.drop("risk"), folder, query)
    denied, risk = map(
        np.array, zip(*collect_sorted_rows(scored_df.select("denied", "risk")))
    )
    assert ((0 < risk) & (risk < 1)).all()
    if tables == "medium_tables":
        assert (np.sign(risk[denied, None] - risk[~denied]).mean() + 1) / 2 >= 0.65
        assert risk.mean() == pytest.approx(denied.mean(), abs=0.03)


@parametrize_datasets
def test_remittance_lag(spark, tables, folder):
    scored_df = payments.remittance_lag_model(spark, folder)
    lag_expr = "(answered_at::DATE - submitted_date::DATE)::INT AS actual_days"
    query_prefix = f"SELECT claim_id, {lag_expr} FROM claim_answers WHERE"
    holdout_query = over("claim_answers", f"{query_prefix} NOT {BEFORE_CUTOFF_FILTER}")
    assert_matches_duckdb(scored_df.drop("predicted_days"), folder, holdout_query)
    rows = collect_sorted_rows(scored_df)
    assert all(0 <= predicted < np.inf for *_, predicted in rows)
    labeled_pairs = [
        (actual, predicted) for _, actual, predicted in rows if actual is not None
    ]
    if tables == "medium_tables":
        training_rows = query_duckdb(
            folder,
            over(
                "claim_answers",
                f"{query_prefix} {BEFORE_CUTOFF_FILTER} AND actual_days >= 0",
            ),
        )
        median_lag = median(lag for _, lag in training_rows)
        mae = mean(abs(actual - predicted) for actual, predicted in labeled_pairs)
        assert mae <= 0.8 * mean(
            abs(actual - median_lag) for actual, _ in labeled_pairs
        )


@parametrize_datasets
def test_expected_payment(spark, tables, folder):
    scored_df = payments.expected_payment_model(spark, folder)
    query_prefix = (
        "SELECT charge_id, claim_id, billed, paid FROM claim_lines WHERE billed > 0 AND"
    )
    assert_matches_duckdb(
        scored_df.drop("expected_paid"),
        folder,
        over("claim_lines", f"{query_prefix} NOT {BEFORE_CUTOFF_FILTER}"),
    )
    billed, paid, predicted = np.array(
        [row[2:] for row in collect_sorted_rows(scored_df)], dtype=float
    ).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    if tables == "medium_tables":
        training_rows = query_duckdb(
            folder,
            over("claim_lines", f"{query_prefix} {BEFORE_CUTOFF_FILTER} AND paid > 0"),
        )
        paid_ratio = float(
            sum(row[3] for row in training_rows) / sum(row[2] for row in training_rows)
        )
        error = abs(paid - predicted)
        baseline_error = abs(paid - paid_ratio * billed)
        assert error[paid > 0].sum() <= 0.75 * baseline_error[paid > 0].sum()


@parametrize_datasets
def test_weekly_cash(spark, tables, folder):
    query = """
SELECT financialclassid, date_trunc('week', post_date)::DATE, sum(coalesce(-amount, 0))
FROM ledger_entries LEFT JOIN tblpayer ON id = payer_id
WHERE type_id = 3 AND payer_id IS NOT NULL AND post_date IS NOT NULL
GROUP BY ALL"""
    weekly_cash = {
        row[:2]: row[2] for row in query_duckdb(folder, over("ledger_entries", query))
    }
    week_starts = [date(2024, 9, 30) + timedelta(weeks=n) for n in range(-13, 13)]
    groups = {group for group, week in weekly_cash if week < week_starts[13]}
    forecast_rows = collect_sorted_rows(payments.weekly_cash_forecast(spark, folder))
    expected = [
        (g, week, weekly_cash.get((g, week), 0))
        for g in groups
        for week in week_starts[13:]
    ]
    assert Counter(row[:3] for row in forecast_rows) == Counter(expected)
    assert all(np.isfinite(row[3]) for row in forecast_rows)
    if tables == "medium_tables":
        baseline = {
            g: mean(float(weekly_cash.get((g, week), 0)) for week in week_starts[:13])
            for g in groups
        }
        error = sum(
            abs(float(actual) - forecast) for _, _, actual, forecast in forecast_rows
        )
        assert error <= 1.15 * sum(
            abs(float(actual) - baseline[g]) for g, _, actual, _ in forecast_rows
        )


@parametrize_datasets
def test_diagnosis_suggestions(spark, tables, folder):
    query_template = """
SELECT id AS charge_id,
       upper(rtrim(first(dxcode ORDER BY sequence NULLS FIRST, dxcode), ' ')) AS actual_code
FROM tbltransaction LEFT JOIN tbltransaction_dx ON transactionid = id AND rtrim(dxcode, ' ') <> ''
WHERE servicedate {} DATE '2024-07-01'
GROUP BY id"""
    scored_df = diagnosis_suggestions(spark, folder)
    assert_matches_duckdb(
        scored_df.drop("suggestions"), folder, query_template.format(">=")
    )
    training_counts = Counter(
        code for _, code in query_duckdb(folder, query_template.format("<")) if code
    )
    rows = collect_sorted_rows(scored_df)
    assert all(
        len(codes) == len(set(codes) & set(training_counts)) == 3 for *_, codes in rows
    )
    if tables == "medium_tables":
        top_codes = dict(training_counts.most_common(3))
        assert sum(code in codes for _, code, codes in rows) >= 2 * sum(
            r[1] in top_codes for r in rows
        )


@pytest.mark.parametrize(
    "model, outcome",
    [
        (denial_risk_model, "denied"),
        (payments.remittance_lag_model, "actual_days"),
        (payments.expected_payment_model, "paid"),
    ],
)
def test_predictions_have_no_target_leakage(spark, small_tables, model, outcome):
    tables = open_tables(spark, small_tables)
    is_holdout_payment = expr(f"type_id = 3 AND NOT {BEFORE_CUTOFF_FILTER}")
    denied_ledger_df = tables.ledger.join(
        tables.claims, "claim_id", "left"
    ).withColumns(
        {
            "type_id": when(is_holdout_payment, 5).otherwise(col("type_id")),
            "post_date": coalesce(
                when(is_holdout_payment, col("submitted_date")), "post_date"
            ),
        }
    )
    original_df = model(spark, tables)
    altered_df = model(spark, tables.with_rows(schemas.LEDGER, denied_ledger_df))
    assert collect_sorted_rows(original_df.select(outcome)) != collect_sorted_rows(
        altered_df.select(outcome)
    )
    altered_predictions = {
        row[:-1]: row[-1] for row in collect_sorted_rows(altered_df.drop(outcome))
    }
    for *key, prediction in collect_sorted_rows(original_df.drop(outcome)):
        assert altered_predictions[tuple(key)] == pytest.approx(prediction, 1e-3)


def test_cash_forecast_ignores_data_after_cutoff(spark, odd_tables):
    tables = open_tables(spark, odd_tables)
    historical_tables = tables.with_rows(
        schemas.LEDGER, tables.ledger.filter("post_date < DATE '2024-09-30'")
    )
    historical_claims_df = tables.claims.filter(
        "(submitted_date >= DATE '2024-09-30') IS NOT TRUE"
    )

    def collect_forecast(source):
        return set(
            collect_sorted_rows(
                payments.weekly_cash_forecast(spark, source).drop("actual_cash")
            )
        )

    assert (
        set()
        < collect_forecast(
            historical_tables.with_rows(schemas.CLAIMS, historical_claims_df)
        )
        <= collect_forecast(tables)
    )


@pytest.mark.parametrize("tables, least", [("odd_tables", 1), ("medium_tables", 10)])
def test_similar_clients_against_brute_force(spark, folder, least):
    procedure_sets = {
        c: set(counts)
        for c, counts in count_procedures(folder).items()
        if len(counts) >= least
    }

    def jaccard_similarity(a, b):
        return len(procedure_sets[a] & procedure_sets[b]) / len(
            procedure_sets[a] | procedure_sets[b]
        )

    peers_by_client = defaultdict(list)
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        similar_pairs = collect_sorted_rows(
            clients.similar_clients(spark, folder, min_procedures=least)
        )
    for client, peer, score, rank in similar_pairs:
        assert client != peer and 0 < score == jaccard_similarity(client, peer)
        peers_by_client[client].append((-score, peer, rank))
    for peers in peers_by_client.values():
        assert [rank for *_, rank in sorted(peers)] == [1, 2, 3][: len(peers)]
    optimal_score = sum(
        sum(sorted(jaccard_similarity(a, b) for b in procedure_sets if b != a)[-3:])
        for a in procedure_sets
    )
    assert (
        -sum(score for peers in peers_by_client.values() for score, *_ in peers)
        >= 0.9 * optimal_score
    )


@pytest.mark.parametrize("tables, least", [("odd_tables", 2), ("medium_tables", 20)])
def test_client_segments(spark, folder, least):
    counts = {c: n for c, n in count_procedures(folder).items() if n.total() >= least}
    actual = collect_sorted_rows(
        clients.client_segments(spark, folder, min_charges=least)
    )
    assert {row[0]: row[1] for row in actual} == {
        c: n.total() for c, n in counts.items()
    }

    procedures = list(set().union(*counts.values()))
    profiles = np.array(
        [
            [counts[c][p] / charge_count for p in procedures]
            for c, charge_count, *_ in actual
        ]
    )
    segments, distances = np.array([row[2:] for row in actual]).T
    assert set(segments) <= set(range(6))
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in segments]
    )
    assert distances == pytest.approx(
        np.linalg.norm(profiles - centroids, axis=1), abs=1e-7
    )
    assert (distances**2).sum() <= 0.75 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(
    "menus, groups",
    [
        ([[1] * 25], [[0]]),
        ([[1, 2] * 10, [1, 2] * 30], [[0, 1]]),
        ([range(1100), range(1100, 2200)] * 2, [[0, 2], [1, 3]]),
        ([[1] * 2000 + [2], [1] * 2000 + [3]], [[0], [1]]),
    ],
    ids=["one client", "equal profiles", "many procedures", "tiny shares"],
)
def test_segments_use_exact_procedure_proportions(spark, tmp_path, menus, groups):
    client_procedures = [
        (client, procedure)
        for client, procedures in enumerate(menus)
        for procedure in procedures
    ]
    charges = [
        (n, None, None, p, None, None, c, None)
        for n, (c, p) in enumerate(client_procedures)
    ]
    segments_df = clients.client_segments(
        spark, write_tables(tmp_path, {schemas.CHARGES: charges})
    )
    clients_by_segment = defaultdict(list)
    for client, _, segment, distance in collect_sorted_rows(segments_df):
        clients_by_segment[segment].append(client)
        assert distance == pytest.approx(0, abs=1e-7)
    assert sorted(clients_by_segment.values()) == groups


def test_provider_without_peers_ranks_first(spark, tmp_path):
    charges, diagnoses = [], []
    for charge_id in range(30 * 40):
        provider = charge_id // 40
        procedure = [1, 1, 1, 1, 2, 2, 3][charge_id % 7]
        procedure, code = (
            (99, "Z99") if provider == 7 else (procedure, ["E11", "I10"][charge_id % 2])
        )
        charges.append(
            (charge_id, str(charge_id), 1, procedure, day(1), None, None, provider)
        )
        diagnoses.append((charge_id, code, 1))
    providers = [(n, None, "Made", None, f"Up{n}", None, None) for n in range(30)]
    rows = {
        schemas.CHARGES: charges,
        schemas.DIAGNOSES: diagnoses,
        schemas.PROVIDERS: providers,
    }
    ranked_df = unusual_provider_billing(spark, write_tables(tmp_path, rows))
    (top_provider,) = collect_records(ranked_df.filter("position = 1"))
    assert (
        top_provider["provider_id"] == 7
        and min(top_provider["test_mix"], top_provider["diagnosis_mix"]) > 5
    )


def test_injected_outlier_providers_rank_first_with_expected_reasons(spark, tmp_path):
    charges, diagnoses = [], []
    for provider in range(30):
        for n in range(40):
            charge_id = provider * 100 + n
            procedure = 99 if provider == 7 and n % 5 > 2 else [1, 1, 1, 2, 3][n % 5]
            order_number = f"{provider}-{n % 5 if provider == 9 else n}"
            charges.append(
                (charge_id, order_number, 1, procedure, day(1), None, None, provider)
            )
            diagnoses.append(
                (charge_id, "Z99" if provider == 8 else ["E11", "I10"][n % 2], 1)
            )
    providers = [(n, None, "Made", None, f"Up{n}", None, None) for n in range(30)]
    rows = {
        schemas.CHARGES: charges,
        schemas.DIAGNOSES: diagnoses,
        schemas.PROVIDERS: providers,
    }
    ranked = collect_records(
        unusual_provider_billing(spark, write_tables(tmp_path, rows))
    )
    top_reasons = {
        r["provider_id"]: r["main_reason"] for r in ranked if r["position"] <= 3
    }
    assert top_reasons == {7: "test_mix", 8: "diagnosis_mix", 9: "rebills"}


def test_all_known_providers_are_ranked_on_edge_case_rows(spark, odd_tables):
    ranked = collect_records(
        unusual_provider_billing(spark, odd_tables, min_charges=1).orderBy("position")
    )
    charge_counts_query = (
        "SELECT p.id, count(*) FROM tbltransaction JOIN tblprovider p ON p.id = providerid"
        " GROUP BY p.id"
    )
    assert {r["provider_id"]: r["charges"] for r in ranked} == dict(
        query_duckdb(odd_tables, charge_counts_query)
    )
    assert [r["position"] for r in ranked] == list(range(1, len(ranked) + 1))
    scores = [r["score"] for r in ranked]
    assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)
