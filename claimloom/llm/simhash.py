"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocking.

If the 64 bits are split into d + 3 blocks, fingerprints within Hamming distance d match on at least
three of them (Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", WWW 2007).
Fingerprints are joined on every combination of three blocks, and their distance is then verified.
They are deduplicated before the search, and oversized buckets are split again by applying the same
principle to their varying bits. This loses no matches and keeps large buckets out of any one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    sort_array,
    struct,
)
from xxhash import xxh64_intdigest

from claimloom.llm.arrays import iter_word_aligned_spans
from claimloom.llm.sieve import apply_dedup_decisions
from claimloom.llm.tables import document_key
from claimloom.llm.tasks import apply_arrow_udf, ship_library
from claimloom.operators.components import with_component
from claimloom.operators.joins import salted_lookup
from claimloom.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHINGLE_SEED = 42
SECTION_BYTES = 2**18
BITS = 64
MATCHING_BLOCKS = 3
# Buckets up to ROW_JOIN_SIZE are self-joined. Those up to MAX_BUCKET_SIZE are collected into arrays
# and yield a spanning forest instead of all matching pairs. Larger buckets are split.
ROW_JOIN_SIZE = 8
MAX_BUCKET_SIZE = 1024


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. Repeated shingles count each time.
    A text shorter than `shingle_words` forms one shingle, and one with no words has fingerprint 0.
    """
    bit_counts = np.zeros(BITS, np.uint32)
    num_shingles = 0
    for shingles in _iter_shingles_by_chunk(text, shingle_words):
        digests = map(xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED))
        bits = np.unpackbits(np.fromiter(digests, np.uint64).view(np.uint8)).reshape(
            -1, BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
        num_shingles += len(bits)
    return np.packbits(bit_counts > num_shingles // 2).view(np.int64).item()


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group rows into connected components, linking fingerprints within `max_distance` bits.

    Returns `doc_id`, the `fingerprint` of the full `text`, `component_id` (the group's smallest
    non-null id) and `group_size`; other columns are ignored. A null, empty or blank text has
    fingerprint 0 and is matched like any other. Rows with duplicate ids each get an output row.
    """
    groups = _group_near_duplicates(documents, shingle_words, max_distance)
    return groups.select("document.doc_id", "fingerprint", "component_id", "group_size")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row with the smallest id, unchanged, from each `find_near_duplicates` group."""
    return apply_dedup_decisions(
        documents, _group_near_duplicates(documents, shingle_words, max_distance)
    )


def find_similarity_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) between similar values of a deduplicated `fingerprint` column.

    Every edge is verified, and every pair within `max_distance` is connected by an edge or a path.
    """
    ship_library(fingerprints.sparkSession)
    masks = array(*(lit(mask).cast("long") for mask in _block_masks(max_distance)))
    members = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    # If at most `max_distance` bits vary within a bucket, every member matches the first one.
    all_match = bit_count("varying") <= max_distance
    needs_split = ~all_match & (col("size") > max_bucket_size)

    edges = []
    while True:
        members = _drop_singleton_buckets(members)
        edges.append(
            members.filter(all_match).selectExpr("first AS a", "fingerprint AS b")
        )
        edges.append(
            _verify_candidate_pairs(
                members.filter(~all_match & ~needs_split), max_distance
            )
        )
        if members.filter(needs_split).isEmpty():
            return reduce(lambda acc, df: acc.union(df), edges)
        refined_mask = explode(_refine_masks(max_distance)).alias("mask")
        members = (
            members.filter(needs_split).select("fingerprint", refined_mask).distinct()
        )


def _group_near_duplicates(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint_col = apply_arrow_udf(
        documents.sparkSession,
        partial(_compute_fingerprints, shingle_words),
        "text",
        "long",
    )
    fingerprints = documents.select(
        document_key().alias("document"), fingerprint_col.alias("fingerprint")
    )
    fingerprints = materialize(fingerprints)

    sort_key = struct(isnull("document.doc_id").alias("unnamed"), "document")
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("keeper"), count("*").alias("copies")
    )
    distinct = materialize(distinct)
    clustered = with_component(
        distinct, "fingerprint", find_similarity_edges(distinct, max_distance)
    )
    clustered = materialize(clustered.filter("component_size > 1 OR copies > 1"))
    components = clustered.groupBy("component_id").agg(
        F.min("keeper")["document"].alias("keeper"), F.sum("copies").alias("group_size")
    )
    group_lookup = salted_lookup(
        clustered.select("fingerprint", "component_id"),
        components,
        "component_id",
        salt_by=["fingerprint"],
    )
    canonical_key = coalesce("keeper", "document")
    return salted_lookup(
        fingerprints, group_lookup, "fingerprint", salt_by=["document"]
    ).select(
        "document",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (canonical_key == col("document")).alias("kept"),
    )


def _compute_fingerprints(shingle_words: int, texts: pa.BinaryArray) -> pa.Array:
    return pa.array(
        [fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64()
    )


def _iter_shingles_by_chunk(
    text: bytes, size: int
) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield each shingle occurrence once, holding only one chunk's words in memory at a time."""
    words, is_short = [], True
    for start, end in iter_word_aligned_spans(text, SECTION_BYTES):
        words = words[max(len(words) - size + 1, 0) :] + text[start:end].lower().split()
        if len(words) >= size:
            is_short = False
            yield zip(*(words[offset:] for offset in range(size)))
    if is_short and words:
        yield [words]


def _block_masks(max_distance: int) -> list[int]:
    """Return a signed bitmask for each combination of blocks that near duplicates may match on."""
    num_blocks = max_distance + MATCHING_BLOCKS
    blocks = [
        sum(1 << bit for bit in range(offset, BITS, num_blocks))
        for offset in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, MATCHING_BLOCKS)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _refine_masks(max_distance: int) -> Column:
    """Return d + 1 masks, each with a bucket's constant bits and one block of its varying bits."""
    bits = f"filter(sequence(0, {BITS - 1}), bit -> getbit(varying, bit) = 1)"
    block = f"filter({bits}, (bit, place) -> place % {max_distance + 1} = block)"
    mask = f"aggregate({block}, ~varying, (mask, bit) -> mask | shiftleft(1L, bit))"
    return expr(f"transform(sequence(0, {max_distance}), block -> {mask})")


def _drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Drop single-member buckets and add each bucket's `size`, `first` and `varying` bits."""
    members = members.withColumn("blocks", expr("fingerprint & mask"))
    buckets = members.groupBy("mask", "blocks").agg(
        count("*").alias("size"),
        F.min("fingerprint").alias("first"),
        expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias("varying"),
    )
    candidate_buckets = buckets.filter("size > 1")
    return materialize(
        salted_lookup(
            members,
            candidate_buckets,
            "mask",
            "blocks",
            how="inner",
            shuffled=True,
            salt_by=["fingerprint"],
        )
    )


def _verify_candidate_pairs(members: DataFrame, max_distance: int) -> DataFrame:
    """Compare the members of each size-bounded bucket and return edges within `max_distance`."""
    small_buckets = members.filter(col("size") <= ROW_JOIN_SIZE)
    left, right = (
        small_buckets.selectExpr("mask", "blocks", f"fingerprint AS {alias}")
        for alias in "ab"
    )
    match_condition = f"a < b AND bit_count(a ^ b) <= {max_distance}"
    pairs = (
        left.join(right.hint("merge"), ["mask", "blocks"])
        .filter(match_condition)
        .select("a", "b")
    )

    large_buckets = members.filter(col("size") > ROW_JOIN_SIZE).groupBy(
        "mask", "blocks"
    )
    buckets = large_buckets.agg(
        sort_array(collect_list("fingerprint")).alias("members")
    )
    return pairs.union(
        buckets.mapInArrow(
            partial(_build_spanning_forests, max_distance), "a long, b long"
        )
    )


def _build_spanning_forests(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets = batch["members"].to_numpy(False)
        edges = [
            level_edges
            for members in buckets
            for level_edges in _iter_spanning_edges(members, max_distance)
        ]
        if edges:
            yield pa.record_batch(list(np.hstack(edges)), names=["a", "b"])


def _iter_spanning_edges(
    members: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the edges of a BFS spanning forest of the similarity graph, one level at a time."""
    bits = members.view(np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    unvisited = adjacency.sum(axis=1) > 1
    while unvisited.any():
        frontier = np.flatnonzero(unvisited)[:1]
        while len(frontier):
            unvisited[frontier] = False
            next_frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
            parents = frontier[
                adjacency[np.ix_(frontier, next_frontier)].argmax(axis=0)
            ]
            yield members[np.stack([parents, next_frontier])]
            frontier = next_frontier
