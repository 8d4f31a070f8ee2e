import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql.functions import col

from claimloom.llm import exact_dedup, queries, sieve
from claimloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from claimloom.llm.expected import EXACT_DUPLICATE_GROUPS_SQL
from claimloom.storage.scratch import materialize
from tests.llm.support import (
    PYTHON_NODE_PATTERN,
    documents,
    collect_retained_rows,
    generate_text,
)
from tests.support import collect_sorted_rows, get_executed_plan, sort_rows

LONG_TEXT = generate_text(1, 200_000)
TEXTS = [None, "", " ", "Same", "sAME", "same ", "Éa", "éa", "ÉA", "\u212a", "k"]
TEXTS += [LONG_TEXT + "x", LONG_TEXT + "y", LONG_TEXT.upper() + "X"]
ROWS = [
    *enumerate(TEXTS),
    (4, "sAME"),
    (3, "an id again"),
    (None, "same"),
    *[(None, "no id")] * 2,
]
ROWS += [(100 + n, "hot" if n % 3 == 0 else f"{n:03d}") for n in range(300)]


def iter_duplicate_groups(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[(row[1] or "").encode().lower()].append(row)
    for group in groups.values():
        yield group, max(
            (doc_id for doc_id, _ in group if doc_id is not None), default=None
        )


@pytest.mark.parametrize("words", [sieve.MAX_WORDS, 1], ids=["roomy", "saturated"])
def test_deduplication_is_unaffected_by_bloom_filter_false_positives(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    expected = [
        (doc_id, max_id, len(group), doc_id == max_id)
        for group, max_id in iter_duplicate_groups(ROWS)
        for doc_id, _ in group
    ]
    assert collect_sorted_rows(
        find_exact_duplicates(documents(spark, ROWS))
    ) == sort_rows(expected)
    expected_retained = [
        next(row for row in group if row[0] == max_id)
        for group, max_id in iter_duplicate_groups(ROWS)
    ]
    assert collect_retained_rows(
        drop_exact_duplicates(documents(spark, ROWS))
    ) == Counter(expected_retained)


def test_hashes_full_text_only_when_length_and_prefix_match(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(
        exact_dedup, "materialize", lambda df: steps.append(df) or materialize(df)
    )
    prefix = "s" * exact_dedup.PREFIX_CHARACTERS
    rows = enumerate(
        [prefix + "a", prefix + "b", prefix + "longer", "x" + prefix, "short"]
    )
    steps.append(find_exact_duplicates(documents(spark, rows)))
    assert collect_sorted_rows(
        steps[-2].filter("digest IS NOT NULL").select("doc_id")
    ) == [(0,), (1,)]
    assert not any(
        re.search(PYTHON_NODE_PATTERN, get_executed_plan(step)) for step in steps
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    matched_df = (
        sieve.BloomFilter(spark.range(50_000), "id")
        .mark(spark.range(200_000))
        .filter("passes")
    )
    match_counts = dict(
        collect_sorted_rows(matched_df.groupBy(col("id") < 50_000).count())
    )
    assert match_counts[True] == 50_000 and match_counts.get(False, 0) < 100


def test_empty_table(spark):
    assert (
        collect_retained_rows(drop_exact_duplicates(documents(spark, []))) == Counter()
    )


def test_report_matches_reference_sql(spark, medium_tables):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_tables}/documents.parquet").create_view(
        "documents"
    )
    expected = connection.sql(EXACT_DUPLICATE_GROUPS_SQL)
    actual_df = queries.exact_duplicate_groups(spark, medium_tables)
    assert actual_df.columns == expected.columns and collect_sorted_rows(
        actual_df
    ) == sort_rows(expected.fetchall())
