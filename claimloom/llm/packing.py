"""Pack tokenized documents into training sequences with the minimum bin slack heuristic.

Each sequence takes the combination of remaining pieces with the least slack (Gupta and Ho, "A new
heuristic algorithm for the one-dimensional bin-packing problem", 1999). Pieces of equal length are
interchangeable, so the packing plan is built from a histogram of lengths. The plan's size depends
on the capacity rather than the corpus size, and it is global rather than per partition.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sort_array,
    struct,
)

from claimloom.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    flatten_binary_array,
    get_segment_positions,
)
from claimloom.llm.tasks import apply_arrow_udf
from claimloom.llm.tokenization import BATCH_BYTES, TOKEN_DTYPE, Vocabulary
from claimloom.operators.running import count_before, with_running_aggregates
from claimloom.storage.scratch import materialize

CAPACITY = 2048

_SLOT_COLUMNS = (
    "size",
    "first_rank",
    "end_rank",
    "first_sequence",
    "copies",
    "first_offset",
)


def split_documents(
    documents: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each full `text`, append `end_id`, and split it only if it exceeds `capacity`.

    Returns `doc_id`, `piece` (0-based), `start` (token offset), `length` and `token_ids`. All
    pieces except the first are full. A null or empty text yields only `end_id`. Every row counts as
    a document, even if its id is null or duplicated. Other columns are ignored.
    """
    split_fn = partial(_tokenize_and_split, vocabulary, end_id, capacity)
    pieces = apply_arrow_udf(
        documents.sparkSession, split_fn, "text", "array<binary>", BATCH_BYTES
    )
    first_length = F.length(get("pieces", 0)) / TOKEN_DTYPE.itemsize
    start = col("first_length") + (col("piece").cast("long") - 1) * capacity
    return (
        documents.select("doc_id", pieces.alias("pieces"))
        .withColumn("first_length", first_length.cast("long"))
        # Use posexplode_outer so Spark does not tokenize a second time to filter out empty arrays.
        .select(
            "doc_id",
            "first_length",
            posexplode_outer("pieces").alias("piece", "token_ids"),
        )
        .select(
            "doc_id",
            "piece",
            greatest(start, lit(0)).alias("start"),
            (F.length("token_ids") / TOKEN_DTYPE.itemsize).cast("long").alias("length"),
            "token_ids",
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add or replace each piece's 0-based `sequence_id` and its `offset`, leaving no gaps.

    `pieces` must have `doc_id`, `piece` and `length`; other columns pass through. Pieces of equal
    length are assigned in `doc_id`, `piece` order, and duplicate rows each get their own position.
    Pieces whose length is null or outside 1 to `capacity` are kept, with both columns null.
    """
    rows = pieces.drop("sequence_id", "offset")
    rows = rows.select(struct("*").alias("row"), "length", "doc_id", "piece")
    # `copy` breaks ties between duplicate rows; materializing it keeps the values stable.
    rows = materialize(rows.withColumn("copy", monotonically_increasing_id()))
    length_counts = (
        rows.filter(col("length").between(1, capacity))
        .groupBy("length")
        .count()
        .collect()
    )
    plan = np.array(list(_slots(dict(length_counts), capacity)), np.int64).reshape(
        -1, len(_SLOT_COLUMNS)
    )
    slots = pieces.sparkSession.createDataFrame(
        pa.table(list(plan.T), names=_SLOT_COLUMNS)
    )

    ranked = with_running_aggregates(
        rows, ["length"], ["doc_id", "piece", "copy"], rank=count_before()
    )
    join_condition = expr("length = size AND rank >= first_rank AND rank < end_rank")
    return ranked.join(broadcast(slots), join_condition, "left").select(
        "row.*",
        expr("first_sequence + (rank - first_rank) DIV copies").alias("sequence_id"),
        expr("first_offset + (rank - first_rank) % copies * size").alias("offset"),
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the `token_ids` of packed pieces into training sequences.

    Returns `sequence_id`, `token_ids`, and the pieces' `doc_ids` and `offsets`, which can be used
    to mask attention across documents. Group size is bounded by the sequence capacity.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    grouped = (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
    )
    token_ids = aggregate("parts.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    return grouped.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def iter_bin_patterns(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[dict[int, int], int]]:
    """Yield the bin patterns that pack the given items, as (copies by length, number of bins).

    The minimum-slack combination stays optimal while enough items remain, so it is applied as many
    times as possible. One of its lengths then has too few items left for another bin, so the number
    of patterns is a small multiple of `capacity`, however large the counts are.
    """
    remaining = {
        length: length_counts[length]
        for length in sorted(length_counts)
        if length_counts[length]
    }
    while remaining:
        pattern = find_min_slack_combination(remaining, capacity)
        num_bins = min(
            remaining[length] // copies for length, copies in pattern.items()
        )
        yield pattern, num_bins
        for length, copies in pattern.items():
            remaining[length] -= copies * num_bins
            if not remaining[length]:
                del remaining[length]


def find_min_slack_combination(
    length_counts: Mapping[int, int], capacity: int
) -> dict[int, int]:
    """Return the number of copies of each length that minimizes the slack in one bin.

    `length_counts` must be sorted by ascending length. Ties favour the longest items, saving short
    ones to fill later bins. Subset sums are tracked in a bitset: bit `s` is set if `s` is reachable.
    """
    capacity_mask = (1 << capacity + 1) - 1
    reachable, reachable_history = 1, []
    for length, count in length_counts.items():
        reachable_history.append(reachable)
        remaining_copies = min(count, capacity // length)
        group_size = 1
        while remaining_copies and reachable != capacity_mask:
            group_size = min(group_size, remaining_copies)
            reachable |= (reachable << group_size * length) & capacity_mask
            remaining_copies = remaining_copies - group_size
            group_size = 2 * group_size

    pattern = {}
    remaining_sum = reachable.bit_length() - 1
    for length, previous_reachable in zip(
        reversed(length_counts), reversed(reachable_history)
    ):
        if length <= remaining_sum:
            copies = min(length_counts[length], remaining_sum // length)
            while not previous_reachable >> (remaining_sum - copies * length) & 1:
                copies -= 1
            if copies:
                pattern[length], remaining_sum = copies, remaining_sum - copies * length
    return pattern


def _slots(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield `_SLOT_COLUMNS` rows that map each length's rank ranges to sequences and offsets."""
    next_rank, sequence_id = Counter(), 0
    for pattern, num_bins in iter_bin_patterns(length_counts, capacity):
        offset = 0
        for length, copies in pattern.items():
            yield length, next_rank[length], next_rank[
                length
            ] + copies * num_bins, sequence_id, copies, offset
            next_rank[length] += copies * num_bins
            offset += copies * length
        sequence_id += num_bins


def _tokenize_and_split(
    vocabulary: Vocabulary, end_id: int, capacity: int, texts: pa.BinaryArray
) -> pa.Array:
    encoded = pc.binary_join_element_wise(
        vocabulary.encode(texts), np.array(end_id, TOKEN_DTYPE).tobytes(), b""
    )
    data, offsets = flatten_binary_array(encoded)
    capacity_bytes = capacity * TOKEN_DTYPE.itemsize
    counts = -(-np.diff(offsets) // capacity_bytes)
    ends = (
        np.repeat(offsets[1:] - (counts - 1) * capacity_bytes, counts)
        + get_segment_positions(counts) * capacity_bytes
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(counts), to_binary_array(data, np.append(0, ends))
    )
