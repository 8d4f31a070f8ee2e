import math
from collections import defaultdict

import numpy as np
import pytest

from claimloom.llm import queries
from claimloom.llm.permutation_index import Shard, build_index, search
from tests.llm.support import frame, table, add_conflicting_columns
from tests.support import collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def compute_recall(result_df, vectors, k):
    """Return recall@k, asserting that scores and ordering are exact regardless of recall."""
    vectors = np.asarray(vectors, np.float64)
    neighbours_by_query = defaultdict(list)
    hits = 0
    for query_id, _, neighbour_id, score in sorted(collect_sorted_rows(result_df)):
        assert score == pytest.approx(
            vectors[query_id] @ vectors[neighbour_id], rel=1e-12
        )
        neighbours_by_query[query_id].append((-score, neighbour_id))
    assert sorted(neighbours_by_query) == list(range(0, len(vectors), 20))
    for query_id, neighbours in neighbours_by_query.items():
        assert len(neighbours) == k and neighbours == sorted(neighbours)
        scores = (vectors * vectors[query_id]).sum(axis=1)
        exact_top_k = [n for n in np.argsort(-scores, kind="stable") if n != query_id][
            :k
        ]
        hits += len(set(exact_top_k) & {neighbour_id for _, neighbour_id in neighbours})
    return hits / (k * len(neighbours_by_query))


@pytest.mark.parametrize(
    "shape", ["uniform", "clustered", "unequal lengths", "a third alike"]
)
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(12_000, 48))
    if shape == "clustered":
        vectors += 2 * rng.normal(size=(5, 48))[rng.integers(5, size=len(vectors))] + 1
    if shape == "unequal lengths":
        vectors *= rng.lognormal(size=(len(vectors), 1))
    if shape == "a third alike":
        vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32)
    vectors_df = frame(spark, VECTOR_SCHEMA, enumerate(vectors))
    index = build_index(vectors_df, shard_rows=4000)
    result_df = search(
        index, vectors_df.filter("vec_id % 20 = 0"), k=10, block_rows=250
    )
    assert index.shard_count == 3 and compute_recall(result_df, vectors, 10) >= 0.9


def test_inverted_index_computes_footrule_distance(spark):
    vectors = np.random.default_rng(2).normal(size=(200, 8)).astype(np.float32)
    index = build_index(
        frame(spark, VECTOR_SCHEMA, enumerate(vectors)), max_pivots=30, prefix=5
    )
    shard = Shard(index.shards.toArrow().to_struct_array()[0])
    permutations = np.argsort(-shard.vectors @ index.pivots.T, axis=1).tolist()
    query_prefix = permutations[0][:12]
    pivot_ranks = {pivot: rank for rank, pivot in enumerate(query_prefix)}
    expected = [
        sum(abs(pivot_ranks.get(p, 12) - n) for n, p in enumerate(perm[:5]))
        for perm in permutations
    ]
    assert shard.footrules(np.array(query_prefix)).tolist() == expected


def test_search_handles_invalid_rows_duplicates_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [1, 1, 1],
    ]
    rows = [
        (0, [1, 0]),
        (3, [2, 5]),
        (2, [2, -5]),
        (1, [-1, 0]),
        (1, [-1, 0]),
        (None, [9, 9]),
    ]
    input_df = add_conflicting_columns(
        frame(spark, VECTOR_SCHEMA, [*rows, *enumerate(invalid_vectors, 10)])
    )
    result_df = search(
        build_index(input_df), input_df.filter("vec_id = 0 OR vec_id >= 10"), k=20
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_search_returns_no_rows_without_neighbours(spark, rows):
    index = build_index(frame(spark, VECTOR_SCHEMA, rows))
    assert search(index, frame(spark, VECTOR_SCHEMA, [(0, [1.0])]), k=3).count() == 0


def test_report_schema_and_recall(spark, medium_tables):
    rows = sorted(table(medium_tables, "embeddings"), key=lambda row: row["vec_id"])
    result_df = queries.nearest_embeddings(spark, medium_tables)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert compute_recall(result_df, [row["embedding"] for row in rows], 20) >= 0.95
