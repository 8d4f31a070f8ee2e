import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimloom.llm import packing, queries
from claimloom.llm.tokenization import Vocabulary
from tests.llm.support import (
    documents,
    frame,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows, sort_rows, collect_records

PIECE_SCHEMA = "doc_id long, piece int, length long"


def compute_expected_pieces(rows, capacity):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.PACKING_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def validate_and_count_sequences(packed_rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 6), min_size=1, max_size=4))
def test_min_slack_combination_matches_brute_force(counts):
    counts = dict(sorted(counts.items()))
    lengths = list(reversed(counts))
    candidates = product(*(range(counts[length] + 1) for length in lengths))
    _, best = max(
        (np.dot(c, lengths), c) for c in candidates if np.dot(c, lengths) <= 40
    )
    expected = {length: copies for length, copies in zip(lengths, best) if copies}
    assert packing.find_min_slack_combination(counts, 40) == expected


def test_min_slack_uses_fewer_bins_than_best_fit_decreasing():
    assert list(packing.iter_bin_patterns({3: 4, 4: 2}, 10)) == [({4: 1, 3: 2}, 2)]


def test_pattern_count_is_bounded_for_large_piece_counts():
    rng = random.Random(1)
    counts = {length: rng.randrange(1, 10**10) for length in range(1, 257)}
    patterns = list(packing.iter_bin_patterns(counts, 256))
    packed_counts = Counter()
    for pattern, bin_count in patterns:
        packed_counts.update(
            {length: copies * bin_count for length, copies in pattern.items()}
        )
    assert packed_counts == counts and len(patterns) < 4 * 256


def test_splits_packs_and_assembles_edge_case_documents(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " a" * 15),
        (4, " a" * 16),
        (5, generate_text(5, 30_000)),
    ]
    rows += [(6, "twice"), (6, "twice"), (None, "no id"), (7, "x<|endoftext|>y")]
    vocabulary = Vocabulary.named(queries.PACKING_TOKENIZER)
    pieces_df = packing.split_documents(
        documents(spark, rows), vocabulary, end_id=0, capacity=16
    )
    packed_df = packing.pack_pieces(
        add_conflicting_columns(pieces_df).selectExpr("*", "map(1, 2) AS copy"), 16
    )
    assert collect_sorted_rows(packed_df.select(*pieces_df.columns)) == sort_rows(
        compute_expected_pieces(rows, 16)
    )

    packed_rows = collect_records(packed_df)
    sequences_by_id = {
        row["sequence_id"]: row
        for row in collect_records(packing.build_sequences(packed_df))
    }
    assert len(sequences_by_id) == validate_and_count_sequences(packed_rows, 16)
    for row in packed_rows:
        sequence = sequences_by_id[row["sequence_id"]]
        assert sequence["token_ids"][4 * row["offset"] :].startswith(row["token_ids"])
        assert (row["doc_id"], row["offset"]) in zip(
            sequence["doc_ids"], sequence["offsets"]
        )


def test_packs_pieces_with_skewed_lengths(spark):
    lengths = [7 if n % 3 == 0 else n % 64 + 1 for n in range(30_000)]
    pieces_df = frame(
        spark, PIECE_SCHEMA, [(n, 0, length) for n, length in enumerate(lengths)]
    )
    packed_df = packing.pack_pieces(pieces_df, 64)
    assert (
        validate_and_count_sequences(collect_records(packed_df), 64)
        <= 1.01 * sum(lengths) / 64
    )
    assert collect_sorted_rows(
        packing.pack_pieces(pieces_df.repartition(5), 64)
    ) == collect_sorted_rows(packed_df)


@pytest.mark.parametrize("rows", [[], [(1, 0, 0), (2, 0, 65), (3, 0, None)]])
def test_pieces_with_invalid_lengths_are_retained_unassigned(spark, rows):
    assert collect_sorted_rows(
        packing.pack_pieces(frame(spark, PIECE_SCHEMA, rows), 64)
    ) == [(*r, None, None) for r in rows]


def test_packing_report(spark, medium_tables):
    rows = [(row["doc_id"], row["text"]) for row in table(medium_tables, "documents")]
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in compute_expected_pieces(rows, 2048)
    ]
    packed_df = queries.packed_documents(spark, medium_tables)
    assert collect_sorted_rows(packed_df.drop("sequence_id", "offset")) == sort_rows(
        expected
    )
    min_sequences = math.ceil(sum(piece[3] for piece in expected) / 2048)
    assert (
        validate_and_count_sequences(collect_records(packed_df), 2048)
        <= 1.01 * min_sequences
    )
