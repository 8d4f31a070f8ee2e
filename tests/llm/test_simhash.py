import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from claimloom.llm import queries, simhash
from tests.llm.support import (
    documents,
    frame,
    collect_retained_rows,
    generate_text,
    table,
)
from tests.support import collect_sorted_rows, get_executed_plan, sort_rows

BASE_TEXT = generate_text(1, 3000)
TEXTS = [
    None,
    "",
    " \t\n",
    "One",
    "one  TWO",
    "ONE\ntwo",
    "É a b",
    "é a b",
    "a\u00a0b c\x1cd e",
]
TEXTS += [
    "a b c a b c a b c d",
    BASE_TEXT,
    BASE_TEXT + " more",
    "Before " + BASE_TEXT,
    generate_text(2, 60_000),
]
ROWS = [
    *enumerate(TEXTS),
    (10, BASE_TEXT),
    (3, "an id again"),
    (None, "one"),
    *[(None, "no id")] * 2,
]


def compute_reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            smaller, larger = sorted(
                [component_by_node[a], component_by_node[b]], key=len
            )
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return component_by_node


def find_near_duplicate_pairs(fingerprints, max_distance):
    bits = np.array([fp % 2**64 for fp in fingerprints], np.uint64)
    pairs = np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    return [(fingerprints[a], fingerprints[b]) for a, b in pairs.tolist()]


def compute_expected_groups(rows):
    """Yield each row with its fingerprint, its group's minimum ID and the group's rows."""
    fingerprints = [compute_reference_simhash(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    for row, fp in zip(rows, fingerprints):
        group = [
            other_row
            for other_row, other_fp in zip(rows, fingerprints)
            if other_fp in components[fp]
        ]
        yield row, fp, min(
            (doc_id for doc_id, _ in group if doc_id is not None), default=None
        ), group


def test_edge_case_rows_match_brute_force(spark):
    expected = list(compute_expected_groups(ROWS))
    actual = collect_sorted_rows(simhash.find_near_duplicates(documents(spark, ROWS)))
    assert sort_rows(
        (doc_id, fp % 2**64, min_id, size) for doc_id, fp, min_id, size in actual
    ) == sort_rows(
        (row[0], fp, min_id, len(group)) for row, fp, min_id, group in expected
    )
    assert {min_id for row, _, min_id, _ in expected if row[0] in (11, 12)} == {10}
    deduplicated_rows = {row for row, _, min_id, _ in expected if row[0] == min_id}
    assert collect_retained_rows(
        simhash.drop_near_duplicates(documents(spark, ROWS))
    ) == Counter(deduplicated_rows)


@pytest.mark.parametrize(
    "distance, bucket_size", [(3, 1024), (3, 40), (1, 12), (0, 12)]
)
def test_edges_preserve_connectivity_in_dense_cluster(spark, distance, bucket_size):
    rng = random.Random(7)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(300):
        chain.append(flip_random_bits(chain[-1], rng.randint(1, 4)))
    cluster = [flip_random_bits(centre, rng.randint(2, 6)) for _ in range(1200)]
    fingerprints = (
        np.array(sorted({*chain, *cluster}), np.uint64).view(np.int64).tolist()
    )

    fingerprints_df = frame(spark, "fingerprint long", zip(fingerprints))
    edges = collect_sorted_rows(
        simhash.find_similarity_edges(fingerprints_df, distance, bucket_size)
    )
    assert all(((a ^ b) % 2**64).bit_count() <= distance for a, b in edges)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_bucket_members_are_never_broadcast(spark, monkeypatch):
    plans = []
    original_materialize = simhash.materialize

    def materialize_spy(df):
        plans.append(get_executed_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(simhash, "materialize", materialize_spy)
    fingerprints_df = original_materialize(
        spark.range(2000).selectExpr("xxhash64(id DIV 2) ^ (id % 2) AS fingerprint")
    )
    edges_df = simhash.find_similarity_edges(fingerprints_df, 3)
    assert len({(a, b) for a, b in collect_sorted_rows(edges_df) if a != b}) == 1000
    assert not re.search(
        "BroadcastHashJoin.*mask", "".join([*plans, get_executed_plan(edges_df)])
    )


def test_empty_table(spark):
    assert (
        collect_retained_rows(simhash.drop_near_duplicates(documents(spark, [])))
        == Counter()
    )


def test_report_matches_brute_force(spark, small_tables):
    rows = [(row["doc_id"], row["text"]) for row in table(small_tables, "documents")]
    assert collect_sorted_rows(
        queries.near_duplicate_groups(spark, small_tables)
    ) == sort_rows(
        (row[0], f"{fp:016x}", min_id, len(group))
        for row, fp, min_id, group in compute_expected_groups(rows)
    )
