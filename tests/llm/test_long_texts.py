"""Tests that processing long texts in chunks does not change results. All texts are synthetic."""

import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm import language, quality, simhash
from claimloom.llm.arrays import iter_text_chunks
from tests.llm.support import generate_text

LANGUAGES = ["de", "en", "es", "fr"]
# The last two fragments are intentionally invalid UTF-8.
FRAGMENTS = [
    *map(
        str.encode,
        ["a", "a ", "The", "é", "中", "7", "?!", " ", "   ", "\n", "\x0b", "\xa0"],
    ),
    b"\xe4\xb8",
    b"\xff",
]

text = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map(b"".join)
text_arrays = st.lists(text, min_size=1, max_size=5).map(
    lambda values: pa.array(values, pa.binary())
)
sizes = st.integers(1, 12)
hypothesis_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def model():
    """Build a model with weak features and strong transitions, so labels depend on distant words."""
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.2, (len(LANGUAGES), 2**language.HASH_BITS))
    transitions = 4 * np.eye(len(LANGUAGES)) + rng.normal(size=(len(LANGUAGES),) * 2)
    lexicon = language.Lexicon([("the", "en")])
    return language.LanguageModel(LANGUAGES, lexicon, np.hstack([weights, transitions]))


def patch_language_chunk_size(size):
    return patch.object(
        language, "PORTION_BYTES_TIMES_LANGUAGES", size * len(LANGUAGES)
    )


def measure_peak_bytes(compute, value):
    compute(value[:1])
    tracemalloc.start()
    try:
        compute(value)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@hypothesis_settings
@given(text_arrays, sizes)
def test_chunking_preserves_bytes_and_word_boundaries(values, size):
    chunks_by_row = [[] for _ in values]
    for row_slice, chunks in iter_text_chunks(values, size):
        for row_chunks, chunk in zip(
            chunks_by_row[row_slice], chunks.to_pylist(), strict=True
        ):
            row_chunks.append(chunk)
    for chunks, original in zip(chunks_by_row, values.to_pylist()):
        assert chunks and b"".join(chunks) == original
        assert [word for chunk in chunks for word in chunk.split()] == original.split()


@hypothesis_settings
@given(text, sizes, st.integers(1, 5))
def test_fingerprints_do_not_depend_on_chunk_size(value, size, shingle_words):
    expected = simhash.fingerprint(value, shingle_words)
    with patch.object(simhash, "SECTION_BYTES", size):
        assert simhash.fingerprint(value, shingle_words) == expected


@hypothesis_settings
@given(text_arrays, sizes)
def test_quality_features_do_not_depend_on_chunk_size(values, size):
    expected = quality.extract_ngram_features(values)
    with patch.object(quality, "SECTION_BYTES", size):
        np.testing.assert_array_equal(quality.extract_ngram_features(values), expected)


@hypothesis_settings
@given(values=text_arrays, size=sizes)
def test_language_labels_do_not_depend_on_chunk_size(model, values, size):
    word_labels = model.label_words(values).to_pylist()
    text_labels = model.label_texts(values).to_pylist()
    with patch_language_chunk_size(size):
        assert model.label_texts(values).to_pylist() == list(
            map(pytest.approx, text_labels)
        )
        for actual, expected in zip(
            model.label_words(values).to_pylist(), word_labels, strict=True
        ):
            assert actual == list(map(pytest.approx, expected))


def test_peak_memory_does_not_scale_with_text_length(model):
    passage = f"{generate_text(1, 2_000)} ".encode()
    computations = [
        simhash.fingerprint,
        lambda value: quality.extract_ngram_features(pa.array([value])),
        lambda value: model.label_texts(pa.array([value])),
    ]
    with (
        patch.object(simhash, "SECTION_BYTES", 4_000),
        patch.object(quality, "SECTION_BYTES", 4_000),
        patch_language_chunk_size(2_000),
    ):
        for compute in computations:
            assert measure_peak_bytes(compute, 20 * passage) < 1.5 * measure_peak_bytes(
                compute, 2 * passage
            )
