"""Approximate nearest neighbour search by inner product, using a permutation index.

Each vector is represented by its ranked nearest pivots and added to each one's posting list with
that pivot's rank. A query reads the posting lists of its own nearest pivots, orders vectors by the
Spearman footrule distance between the two rankings, and reranks the top candidates by exact score
(Amato and Savino, "Approximate similarity search in metric spaces using inverted files",
InfoScale 2008).

Vectors are hash-partitioned by id into bounded shards, each with its own inverted index, and
queries into blocks. A task searches one shard for one block, so hot pivots or vectors cause no skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from claimloom.llm.arrays import lengths_to_offsets
from claimloom.llm.tasks import ship_library
from claimloom.storage.scratch import materialize

# Pivot rankings capture only direction, so candidates are selected among norms within this ratio.
LENGTH_BAND = 1.2
# Minimum candidates to rerank per band and requested neighbour, so small bands are not over-pruned.
MIN_CANDIDATES_PER_NEIGHBOUR = 10
VECTORS_PER_PRODUCT = 512

_VECTORS_SCHEMA = "ids array<long>, vectors array<double>"


@dataclass(frozen=True)
class PermutationIndex:
    """Unit-norm `pivots` and a materialized table with one row per shard.

    Each shard holds its `ids` and `vectors`, sorted by norm band, and its concatenated posting
    lists: their sizes (`file_sizes`) and, for each posting, the vector's row (`posted_rows`) and
    the pivot's rank for that vector (`posted_places`).
    """

    pivots: np.ndarray
    prefix: int
    shards: DataFrame
    shard_count: int


def build_index(
    embeddings: DataFrame,
    max_pivots: int = 4096,
    prefix: int = 64,
    shard_rows: int = 8192,
) -> PermutationIndex:
    """Index each `embedding` by its `prefix` nearest pivots. The only other column used is `vec_id`.

    Up to `max_pivots` distinct vectors are sampled by hash as pivots. A row is skipped if its id or
    vector is null, or if the vector is zero, has a null or non-finite component, or does not have
    the most common dimension. For duplicate ids, the vector that sorts first is kept.
    """
    ship_library(embeddings.sparkSession)
    dimension_counts = (
        _filter_valid_embeddings(embeddings)
        .groupBy(size("embedding").alias("size"))
        .count()
    )
    dimension, _ = dimension_counts.orderBy(desc("count"), "size").first() or (1, 0)
    vectors = _deduplicate_embeddings(embeddings, dimension)

    vector_hash = xxhash64("embedding")
    buckets = vectors.groupBy(pmod(vector_hash, lit(max_pivots))).agg(
        min_by("embedding", vector_hash)
    )
    sampled = np.array([vector for _, vector in sorted(buckets.collect())]).reshape(
        -1, dimension
    )
    pivots = _normalize_vectors(sampled)
    prefix = min(prefix, len(sampled))

    build_shard = partial(
        _build_postings, embeddings.sparkSession.sparkContext.broadcast(pivots), prefix
    )
    postings_schema = (
        "file_sizes array<long>, posted_rows array<int>, posted_places array<short>"
    )
    shards, shard_count = _partition_vectors(
        vectors, shard_rows, build_shard, f"{_VECTORS_SCHEMA}, {postings_schema}"
    )
    return PermutationIndex(pivots, prefix, materialize(shards), shard_count)


def search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    probes: int = 256,
    rerank_share: float = 0.08,
    block_rows: int = 4096,
) -> DataFrame:
    """Find the approximate top `k` indexed vectors by inner product for each query.

    Queries follow the same schema and validation rules as `build_index` and never match their own
    id. Each reads the posting lists of its `probes` nearest pivots and reranks the top
    `rerank_share` of every shard, including ties, so it gets `k` results if that many exist.

    Returns `query_id`, `rank` (1-based, ties broken by smaller id), `vec_id` and the exact `score`.
    """
    pivots = queries.sparkSession.sparkContext.broadcast(index.pivots)
    probes = min(max(probes, index.prefix), len(index.pivots))
    vectors = _deduplicate_embeddings(queries, index.pivots.shape[1])
    build_block = partial(_build_query_block, pivots, probes)
    blocks, block_count = _partition_vectors(
        vectors, block_rows, build_block, f"{_VECTORS_SCHEMA}, pivots array<int>"
    )

    def replicate(df: DataFrame, side: str, other_side: str, count: int) -> DataFrame:
        other_numbers = explode(sequence(lit(0), lit(count - 1))).alias(
            f"{other_side}_number"
        )
        return df.select(
            col("number").alias(f"{side}_number"),
            other_numbers,
            struct("*").alias(side),
        )

    tiles = replicate(index.shards, "shard", "block", block_count).join(
        replicate(blocks, "block", "shard", index.shard_count),
        ["shard_number", "block_number"],
    )
    neighbours = tiles.select("shard", "block").mapInArrow(
        partial(_search_tiles, k, rerank_share),
        "query_id long, vec_id long, score double",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return neighbours.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class Shard:
    """One row of the index table, deserialized for searching."""

    def __init__(self, row: pa.StructScalar):
        self.ids, self.vectors = _unpack_vectors(row)
        self._sizes = row["file_sizes"].values.to_numpy()
        split_points = lengths_to_offsets(self._sizes)[1:-1]
        self._rows = np.split(
            row["posted_rows"].values.to_numpy().astype(np.intp), split_points
        )
        self._places = np.split(row["posted_places"].values.to_numpy(), split_points)
        self._prefix = self._sizes.sum() // len(self.ids)
        band_boundaries = np.flatnonzero(np.diff(_bands(self.vectors))) + 1
        self._bands = list(pairwise([0, *band_boundaries, len(self.ids)]))

    def footrules(self, pivots: np.ndarray) -> np.ndarray:
        """Return the Spearman footrule distance from each vector's pivot ranking to the query's.

        Pivots missing from the query are ranked right after its last one. Distances start by
        assuming all pivots are missing, and only the query's posting lists are read to correct them.
        """
        missing_rank = len(pivots)
        pivot_ids = pivots.tolist()
        rows = np.concatenate([self._rows[pivot] for pivot in pivot_ids])
        ranks = np.concatenate([self._places[pivot] for pivot in pivot_ids])
        query_ranks = np.repeat(
            np.arange(missing_rank, dtype=np.int16), self._sizes[pivots]
        )
        corrections = missing_rank - ranks - np.abs(query_ranks - ranks)
        max_distance = (missing_rank - np.arange(self._prefix)).sum()
        return max_distance - np.bincount(rows, corrections, len(self.ids))

    def candidates(
        self, pivots: np.ndarray, share: float, min_candidates: int
    ) -> np.ndarray:
        """Return the rows with the smallest footrule distances in each norm band, including ties."""
        distances, selected = self.footrules(pivots), []
        for start, end in self._bands:
            band = distances[start:end]
            cutoff = (
                min(max(math.ceil(share * len(band)), min_candidates), len(band)) - 1
            )
            selected.append(
                start + np.flatnonzero(band <= np.partition(band, cutoff)[cutoff])
            )
        return np.concatenate(selected)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(col("vec_id").cast("long"), "embedding").dropna()
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    return vectors.filter(f"{is_finite} AND exists(embedding, x -> x != 0)")


def _deduplicate_embeddings(embeddings: DataFrame, dimension: int) -> DataFrame:
    vectors = _filter_valid_embeddings(embeddings).filter(
        size("embedding") == dimension
    )
    return materialize(
        vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )


def _partition_vectors(
    vectors: DataFrame, target_rows: int, pack_fn: partial, schema: str
) -> tuple[DataFrame, int]:
    """Hash vectors into groups of about `target_rows`, packing each into one row with `pack_fn`."""
    group_count = max(math.ceil(vectors.count() / target_rows), 1)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id")
        flat = (
            group["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
        )
        arrays = pack_fn(group["vec_id"].to_numpy(), flat.reshape(len(group), -1))
        array_columns = {name: [array.ravel()] for name, array in arrays.items()}
        return pa.table({"number": group["number"][:1], **array_columns})

    groups = vectors.withColumn(
        "number", pmod(F.hash("vec_id"), lit(group_count))
    ).groupBy("number")
    return groups.applyInArrow(pack_group, f"number int, {schema}"), group_count


def _build_postings(
    pivots: Broadcast, prefix: int, ids: np.ndarray, vectors: np.ndarray
) -> dict:
    band_order = np.argsort(_bands(vectors), kind="stable")
    nearest = _find_nearest_pivots(vectors[band_order], pivots.value, prefix).ravel()
    rows, ranks = np.divmod(np.argsort(nearest, kind="stable"), prefix)
    return {
        "ids": ids[band_order],
        "vectors": vectors[band_order],
        "file_sizes": np.bincount(nearest, minlength=len(pivots.value)),
        "posted_rows": rows.astype(np.int32),
        "posted_places": ranks.astype(np.int16),
    }


def _build_query_block(
    pivots: Broadcast, probes: int, ids: np.ndarray, vectors: np.ndarray
) -> dict:
    nearest = _find_nearest_pivots(vectors, pivots.value, probes)
    return {"ids": ids, "vectors": vectors, "pivots": nearest}


def _search_tiles(
    k: int, share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, block in zip(map(Shard, batch["shard"]), batch["block"]):
            ids, vectors = _unpack_vectors(block)
            pivot_rankings = block["pivots"].values.to_numpy().reshape(len(ids), -1)
            results = []
            for query_id, vector, pivots in zip(ids, vectors, pivot_rankings):
                rows = shard.candidates(pivots, share, MIN_CANDIDATES_PER_NEIGHBOUR * k)
                rows = rows[shard.ids[rows] != query_id]
                # Unlike a matrix product, einsum gives equal vectors bit-identical scores.
                scores = np.einsum("ij,j->i", shard.vectors.take(rows, axis=0), vector)
                top_k = np.lexsort((shard.ids[rows], -scores))[:k]
                results.append(
                    (
                        np.full(len(top_k), query_id),
                        shard.ids[rows[top_k]],
                        scores[top_k],
                    )
                )
            columns = [np.concatenate(column) for column in zip(*results)]
            yield pa.record_batch(columns, names=["query_id", "vec_id", "score"])


def _find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, count: int
) -> np.ndarray:
    """Return each vector's `count` nearest pivots by cosine similarity, nearest first."""
    nearest = np.empty((len(vectors), count), np.int32)
    for start in range(0, len(vectors) if count else 0, VECTORS_PER_PRODUCT):
        batch_slice = slice(start, start + VECTORS_PER_PRODUCT)
        distances = -_normalize_vectors(vectors[batch_slice]) @ pivots.T
        top = np.argpartition(distances, count - 1, axis=1)[:, :count]
        order = np.argsort(np.take_along_axis(distances, top, axis=1), axis=1)
        nearest[batch_slice] = np.take_along_axis(top, order, axis=1)
    return nearest


def _unpack_vectors(row: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    ids = row["ids"].values.to_numpy()
    return ids, row["vectors"].values.to_numpy().reshape(len(ids), -1)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return (vectors / _lengths(vectors)[:, None]).astype(np.float32)


def _bands(vectors: np.ndarray) -> np.ndarray:
    return np.rint(np.log(_lengths(vectors)) / math.log(LENGTH_BAND))


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(vectors, axis=1, initial=0)
