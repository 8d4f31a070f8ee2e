"""A quality classifier: logistic regression on hashed word n-grams.

It is trained with follow-the-regularised-leader updates (McMahan et al., "Ad click prediction: a
view from the trenches", KDD 2013), whose L1 term leaves most weights at exactly zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from claimloom.llm.arrays import (
    CodePoints,
    CharClass,
    mixed,
    iter_text_chunks,
    hash_to_slots,
)
from claimloom.llm.tasks import apply_arrow_udf
from claimloom.llm.training import fit_by_parameter_mixing, sample_examples

HASH_BITS = 18
BIAS_SLOT = 0
MIN_SCORE = 0.7
BATCH_BYTES = 2**18
SECTION_BYTES = 2 * BATCH_BYTES

# Sorted sparse matrix cell keys (row and hash slot packed into one integer) and their counts.
CellCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser. Its state has two rows of per-weight accumulators: `z` and `n`."""

    alpha: float = 2.0
    beta: float = 0.3
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(
        self, state: np.ndarray, slots: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update `state` in place from one sparse example."""
        z, n = state[:, slots]
        weights = self.weights(z, n)
        gradient = (_sigmoid(weights @ values) - label) * values
        sigma = (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha
        state[:, slots] = z + gradient - sigma * weights, n + gradient**2

    def learn(self, state: np.ndarray, examples: pa.RecordBatch) -> None:
        """Update `state` in place from a batch of labelled texts, one example at a time."""
        rows, slots, values = extract_ngram_features(examples["text"])
        offsets = np.searchsorted(rows, np.arange(len(examples) + 1))
        for label, (start, end) in zip(
            examples["label"].to_pylist(), pairwise(offsets)
        ):
            self.update(state, slots[start:end], values[start:end], label)


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per hash slot."""

    weights: np.ndarray

    def scores(self, texts: pa.BinaryArray) -> pa.Array:
        """Score each text as the sigmoid of the dot product of its features and the weights."""
        rows, slots, values = extract_ngram_features(texts)
        return pa.array(_sigmoid(np.bincount(rows, self.weights[slots] * values)))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    epochs: int = 4,
    learner: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a classifier on the full document `text` and `labels` (`doc_id`, `quality` 0 or 1).

    At most `max_examples` labelled documents are sampled by hash. Invalid or null labels and null
    ids are ignored. Examples are deduplicated by id, and conflicting labels resolve to 0. With no
    examples, the model scores every text 0.5.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1))
    valid_labels = valid_labels.select("doc_id", col("quality").alias("label"))
    examples = sample_examples(documents, valid_labels, max_examples)
    state = np.zeros((2, 2**HASH_BITS), np.float32)
    state = fit_by_parameter_mixing(
        examples, state, learner.learn, epochs, step_rows=64
    )
    return QualityModel(learner.weights(*state))


def with_quality_score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace `quality_score`, the predicted probability that the full `text` has label 1.

    Rows are scored independently, without a shuffle, so duplicates are kept and get equal scores.
    A null, empty or blank text is scored from the bias term alone.
    """
    return documents.withColumn("quality_score", _score(documents, model))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows that `with_quality_score` scores at least `min_score`, preserving the schema."""
    return documents.filter(_score(documents, model) >= min_score)


def extract_ngram_features(
    texts: pa.BinaryArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse COO matrix (rows, slots, values) with one row per text, sorted by row.

    A word is a run of letters and digits, or a run of symbols. The features are word unigrams,
    word bigrams and word shape bigrams. Each value is sqrt(n-gram count / word count), so long and
    short texts have vectors of about the same norm.
    """
    cells, counts = reduce(_merge_counts, _count_ngrams_by_chunk(texts))
    rows = cells >> HASH_BITS
    slots = cells & (2**HASH_BITS - 1)
    word_counts = np.maximum(counts[slots == BIAS_SLOT], 1)
    return (
        rows,
        slots,
        np.where(slots == BIAS_SLOT, 1, np.sqrt(counts / word_counts[rows])),
    )


def _count_ngrams_by_chunk(texts: pa.BinaryArray) -> Iterator[CellCounts]:
    """Yield counts of the n-grams ending in each chunk. A row's bias cell holds its word count."""
    # Element 0 carries over the previous chunk's last word. It starts as a sentinel with row -1.
    rows = np.array([-1])
    words = np.zeros(1, np.uint64)
    shapes = np.zeros(1, np.uint64)
    for row_range, chunk in iter_text_chunks(texts, SECTION_BYTES):
        characters = CodePoints(chunk)
        starts, ends = characters.runs(
            np.minimum(characters.kinds, np.uint8(CharClass.DIGIT))
        )
        text_indices = characters.texts_at(starts)
        rows = np.append(rows[-1], row_range.start + text_indices)
        words = np.append(words[-1], characters.hashes(starts, ends))
        same_row = rows[1:] == rows[:-1]

        # A shape encodes a word's first and last character classes and whether it repeats the
        # previous word. This generalises all-caps and repetition signals to unseen words.
        class_bits = characters.kinds[starts] << 4 | characters.kinds[ends - 1] << 1
        shapes = np.append(
            shapes[-1], class_bits | (same_row & (words[1:] == words[:-1]))
        )

        bias_cells = np.arange(row_range.start, row_range.stop) << HASH_BITS | BIAS_SLOT
        ngrams = [
            rows[1:] << HASH_BITS | _slots(words[1:], 1),
            (rows[1:] << HASH_BITS | _slots(mixed(words[:-1], words[1:]), 2))[same_row],
            (rows[1:] << HASH_BITS | _slots(mixed(shapes[:-1], shapes[1:]), 3))[
                same_row
            ],
        ]
        cells, counts = np.unique(
            np.concatenate([bias_cells, *ngrams]), return_counts=True
        )
        counts[np.searchsorted(cells, bias_cells)] = np.bincount(
            text_indices, minlength=len(chunk)
        )
        yield cells, counts


def _merge_counts(some: CellCounts, more: CellCounts) -> CellCounts:
    cells, counts = map(np.concatenate, zip(some, more))
    unique_cells, inverse = np.unique(cells, return_inverse=True)
    return unique_cells, np.bincount(inverse, counts)


def _slots(hashes: np.ndarray, family: int) -> np.ndarray:
    return np.maximum(hash_to_slots(hashes, family, HASH_BITS), BIAS_SLOT + 1)


def _score(documents: DataFrame, model: QualityModel) -> Column:
    return apply_arrow_udf(
        documents.sparkSession, model.scores, "text", "double", BATCH_BYTES
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
