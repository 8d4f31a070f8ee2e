"""Test that estimates stay within their error bounds and samples are unbiased."""

import math
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql.functions import desc

from claimloom.expected import inline_dependencies
from claimloom.reports import estimates
from claimloom.sources.schemas import CLAIMS
from claimloom.sources.tables import open_tables
from tests.support import query_duckdb, collect_sorted_rows

pytestmark = pytest.mark.parametrize("tables", ["odd_tables", "medium_tables"])


@pytest.fixture
def folder(request, tables):
    return request.getfixturevalue(tables)


def test_order_estimates(spark, folder):
    orders_by_group = defaultdict(list)
    charges_query = "SELECT labtestidentifier, performinglabid, servicedate::DATE FROM tbltransaction"
    for order_number, lab, service_date in query_duckdb(folder, charges_query):
        month = service_date and service_date.replace(day=1)
        group_keys = [
            ("lab_month", lab, month),
            ("lab", lab, None),
            ("month", None, month),
        ]
        if (order_number or "").strip(" "):
            for group_key in [*group_keys, ("all", None, None)]:
                orders_by_group[group_key].append(order_number.rstrip(" ").lower())

    actual = collect_sorted_rows(estimates.estimate_distinct_orders(spark, folder))
    assert len(actual) == len(orders_by_group)
    for *group_key, charge_count, estimate in actual:
        exact_count = len(set(orders_by_group[tuple(group_key)]))
        assert charge_count == len(orders_by_group[tuple(group_key)])
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_lag_quantiles(spark, folder):
    query = inline_dependencies("""
-- uses: ledger_entries
SELECT payer_id, list_sort(list((epoch_us(post_date) - epoch_us(submitted_date)) / 86400e6))
FROM ledger_entries
WHERE type_id = 5 AND payer_id IS NOT NULL AND post_date >= submitted_date
GROUP BY payer_id
""")
    lags_by_payer = dict(query_duckdb(folder, query))
    actual = collect_sorted_rows(estimates.estimate_remittance_lag(spark, folder))
    assert {row[0]: row[1] for row in actual} == {
        payer: len(lags) for payer, lags in lags_by_payer.items()
    }
    for payer, n, *quantiles in actual:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            lower_bound = lags_by_payer[payer][
                max(math.floor((probability - 0.005) * n), 1) - 1
            ]
            upper_bound = lags_by_payer[payer][
                min(math.ceil((probability + 0.005) * n) + 1, n) - 1
            ]
            assert lower_bound - 1e-9 <= estimate <= upper_bound + 1e-9


def test_audit_sample(spark, folder):
    strata_query = (
        "SELECT payerid, list(id ORDER BY id) FROM tblclaims GROUP BY payerid"
    )
    strata = dict(query_duckdb(folder, strata_query))
    sample = collect_sorted_rows(estimates.audit_sample(spark, folder))
    assert Counter(row[1] for row in sample) == {
        p: min(30, len(ids)) for p, ids in strata.items()
    }
    assert sum(row[4] for row in sample) == pytest.approx(
        sum(map(len, strata.values()))
    )
    relative_ranks = [
        (strata[payer].index(claim) + 0.5) / size for claim, payer, _, size, _ in sample
    ]
    assert abs(mean(relative_ranks) - 0.5) < 1.5 / math.sqrt(len(relative_ranks))


def test_audit_sample_depends_on_seed_not_row_order(spark, folder):
    original_tables = open_tables(spark, folder)
    reordered_df = original_tables.claims.repartition(5).sortWithinPartitions(
        desc("claim_id")
    )
    reordered_tables = original_tables.with_rows(CLAIMS, reordered_df)

    def draw_sample(source, seed):
        return collect_sorted_rows(
            estimates.audit_sample(spark, source, per_payer=2, seed=seed)
        )

    assert (
        draw_sample(original_tables, 1)
        == draw_sample(reordered_tables, 1)
        != draw_sample(original_tables, 2)
    )
