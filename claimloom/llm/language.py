"""Word-level language identification with a linear-chain conditional random field (CRF).

A word is a token delimited by ASCII whitespace that contains a letter. Its features are its
affixes, its character trigrams and the languages whose lexicon contains it. Learned transitions use
neighbouring words to disambiguate words shared by several languages. Training needs only
document-level labels: it synthesizes code-switched text by splicing spans of different documents.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
    row_number,
)

from claimloom.llm.arrays import (
    CodePoints,
    CharClass,
    lengths_to_offsets,
    get_segment_ids,
    get_segment_positions,
    iter_text_chunks,
    hash_to_slots,
)
from claimloom.llm.chains import NO_MESSAGE, ChainPosterior, Message
from claimloom.llm.tasks import apply_arrow_udf
from claimloom.llm.training import fit_by_parameter_mixing, sample_examples

UNDETERMINED = "und"
MIN_SHARE = 0.5
MAX_LANGUAGES = 100

HASH_BITS = 17
AFFIX_LENGTHS = (1, 2, 3, 4)
LEXICON_WORD = r"(?<![\p{L}\p{M}])\p{L}[\p{L}\p{M}]{0,31}(?![\p{L}\p{M}])"

LEARNING_RATE = 0.2
WORDS_PER_SPAN = 20
SPANS_PER_SEQUENCE = 4
# Inference stores a few values per word and language, so batches shrink as languages are added.
PORTION_BYTES_TIMES_LANGUAGES = 6 * 2**20

_LABELLED_WORD = "struct<word: string, language: string, probability: double>"


class Lexicon:
    """Lookup from each frequent word to a hash of the set of languages it is listed under."""

    def __init__(self, entries: Iterable[tuple[str, str]]):
        languages_by_word = defaultdict(list)
        for word, language in sorted(entries):
            languages_by_word[word].append(language)
        code_points = CodePoints(pa.array(list(languages_by_word), pa.binary()))
        offsets = lengths_to_offsets([len(word) + 1 for word in languages_by_word])
        self._words = pa.array(code_points.hashes(offsets[:-1] + 1, offsets[1:]))
        language_set_hashes = [
            zlib.crc32(repr(languages).encode())
            for languages in [*languages_by_word.values(), []]
        ]
        self._listings = np.array(language_set_hashes, np.uint64)

    def listings(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the language-set hash for each word hash. Unknown words map to the empty set."""
        return self._listings[
            pc.index_in(word_hashes, self._words).fill_null(-1).to_numpy()
        ]


class WordBatch:
    """The words in a batch of texts. Features are extracted once per distinct token."""

    def __init__(self, texts: pa.BinaryArray, lexicon: Lexicon):
        tokens = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
        encoded = tokens.flatten().dictionary_encode()
        self._spellings = encoded.dictionary.view(pa.binary())
        self._owners, self.slots = _extract_features(self._spellings, lexicon)

        indices = encoded.indices.to_numpy()
        is_word = np.bincount(self._owners, minlength=len(self._spellings))[indices] > 0
        self._indices = indices[is_word]
        self.counts = np.diff(lengths_to_offsets(is_word)[tokens.offsets.to_numpy()])

    def strings(self) -> pa.Array:
        decoded_tokens = [
            word.decode(errors="replace") for word in self._spellings.to_numpy(False)
        ]
        return pa.array(decoded_tokens, pa.string()).take(self._indices)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of each word's feature weights, with one column per language."""
        num_distinct = len(self._spellings)
        sums = [
            np.bincount(self._owners, row[self.slots], num_distinct) for row in weights
        ]
        return np.column_stack(sums).take(self._indices, axis=0)

    def by_feature(self, values: np.ndarray) -> np.ndarray:
        """For each entry of `slots`, sum the per-word `values` over all occurrences of its token."""
        return np.bincount(self._indices, values, len(self._spellings))[self._owners]


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF. `parameters` has one row per language: feature weights, then transitions."""

    languages: list[str]
    lexicon: Lexicon
    parameters: np.ndarray

    def label_words(self, texts: pa.BinaryArray) -> pa.Array:
        """Return each text's words, labelled with the most likely language and its probability."""
        word_counts = np.zeros(len(texts), np.int64)
        labelled_chunks = []
        for rows, words, marginals in self._marginals_by_section(texts):
            word_counts[rows] += words.counts
            fields = {
                "word": words.strings(),
                "language": pa.array(self.languages).take(marginals.argmax(axis=1)),
                "probability": marginals.max(axis=1),
            }
            labelled_chunks.append(pa.record_batch(fields).to_struct_array())
        return pa.ListArray.from_arrays(
            lengths_to_offsets(word_counts), pa.concat_arrays(labelled_chunks)
        )

    def label_texts(self, texts: pa.BinaryArray) -> pa.Array:
        """Return the language with the largest expected share of words in each text."""
        word_counts = np.zeros(len(texts), np.int64)
        marginal_sums = np.zeros((len(self.languages), len(texts)))
        for rows, words, marginals in self._marginals_by_section(texts):
            text_indices, num_texts = get_segment_ids(words.counts), len(words.counts)
            word_counts[rows] += words.counts
            marginal_sums[:, rows] += [
                np.bincount(text_indices, column, num_texts) for column in marginals.T
            ]
        shares = marginal_sums / np.maximum(word_counts, 1)
        language_indices = np.where(
            word_counts > 0, shares.argmax(axis=0), len(self.languages)
        )
        fields = {
            "language": pa.array([*self.languages, UNDETERMINED]).take(
                language_indices
            ),
            "share": np.minimum(shares.max(axis=0), 1),
        }
        return pa.record_batch(fields).to_struct_array()

    @property
    def portion_bytes(self) -> int:
        return PORTION_BYTES_TIMES_LANGUAGES // max(len(self.languages), 4)

    def _marginals_by_section(
        self, texts: pa.BinaryArray
    ) -> Iterator[tuple[slice, WordBatch, np.ndarray]]:
        """Yield each chunk's row slice, words and marginals, conditioned on the full texts.

        A backward pass stores one message per chunk, which the forward pass then consumes.
        """
        chunks = list(iter_text_chunks(texts, 2 * self.portion_bytes))
        forward_message = NO_MESSAGE
        backward_messages = [NO_MESSAGE]
        for _, chunk_texts in reversed(chunks[1:]):
            words = WordBatch(chunk_texts, self.lexicon)
            backward_messages.append(
                self._chains(
                    words, NO_MESSAGE, backward_messages[-1]
                ).message_backward()
            )
        for rows, chunk_texts in chunks:
            words = WordBatch(chunk_texts, self.lexicon)
            posterior = self._chains(words, forward_message, backward_messages.pop())
            marginals = posterior.marginals()
            forward_message = posterior.message_forward()
            if self.languages == [UNDETERMINED]:
                marginals[:] = 0
            yield rows, words, marginals

    def _chains(
        self, words: WordBatch, before: Message, after: Message
    ) -> ChainPosterior:
        weights, transitions = np.hsplit(self.parameters, [2**HASH_BITS])
        return ChainPosterior(
            words.scores(weights), transitions, words.counts, before, after
        )


def fit_language_model(
    documents: DataFrame,
    max_examples_per_language: int = 1_000,
    lexicon_words_per_language: int = 500,
    epochs: int = 3,
) -> LanguageModel:
    """Train a model on the full `text` and `lang` label of a hash-based sample of documents.

    Rows with a null `doc_id` or `lang` are ignored, and duplicate ids count once. With no examples,
    the model labels every text 'und'. Raises `ValueError` for more than `MAX_LANGUAGES` languages.
    """
    labels = documents.select("doc_id", col("lang").alias("label")).dropna()
    distinct_labels = (
        labels.select("label").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(distinct_labels) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(row.label for row in distinct_labels) or [UNDETERMINED]

    examples = sample_examples(
        documents, labels, max_examples_per_language, per_label=True
    )
    lexicon = Lexicon(
        _get_frequent_words(examples, lexicon_words_per_language).collect()
    )
    state = np.zeros((2, len(languages), 2**HASH_BITS + len(languages)), np.float32)
    train_step = partial(_adagrad_step, languages, lexicon)
    parameters, _ = fit_by_parameter_mixing(
        examples, state, train_step, epochs, step_rows=16
    )
    return LanguageModel(languages, lexicon, parameters)


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the main `language` of the full `text` and its `language_share` of words.

    Texts that are null or have no letters get 'und' with share 0. Ties go to the language that
    sorts first. Rows are labelled independently, without a shuffle, so duplicates are preserved.
    """
    prediction = _detect_main_language(documents, model)
    return documents.withColumns(
        {"language": prediction["language"], "language_share": prediction["share"]}
    )


def with_word_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `words`: each `word` of the text with its `language` and `probability`.

    Texts that are null or have no letters get an empty array.
    """
    spark = documents.sparkSession
    return_type = f"array<{_LABELLED_WORD}>"
    words = apply_arrow_udf(
        spark, model.label_words, "text", return_type, model.portion_bytes
    )
    return documents.withColumn("words", words)


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Iterable[str] | None = None,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Keep rows whose main language is in `languages` and covers at least `min_share` of words.

    Rows are returned unchanged. All of the model's languages are allowed by default. Texts with no
    letters are always dropped.
    """
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    prediction = _detect_main_language(documents, model)
    return documents.filter(
        prediction["language"].isin(sorted(allowed_languages))
        & (prediction["share"] >= min_share)
    )


def _detect_main_language(documents: DataFrame, model: LanguageModel) -> Column:
    return_type = "struct<language: string, share: double>"
    return apply_arrow_udf(
        documents.sparkSession,
        model.label_texts,
        "text",
        return_type,
        model.portion_bytes,
    )


def _get_frequent_words(examples: DataFrame, words_per_language: int) -> DataFrame:
    """Return (`word`, `label`) pairs for each language's top words by document frequency."""
    words = array_distinct(regexp_extract_all(lower("text"), lit(LEXICON_WORD), 0))
    grouped = examples.select(explode(words).alias("word"), "label").groupBy(
        "word", "label"
    )
    rank = row_number().over(Window.partitionBy("label").orderBy(desc("count"), "word"))
    ranked = grouped.count().filter("count > 1").withColumn("place", rank)
    return ranked.filter(col("place") <= words_per_language).select("word", "label")


def _extract_features(
    tokens: pa.BinaryArray, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the features of each token's letter runs into parallel token index and slot arrays."""
    code_points = CodePoints(tokens, lower_case=True)
    starts, ends = code_points.runs(code_points.kinds >= CharClass.MARK)
    letters_before = lengths_to_offsets(code_points.kinds >= CharClass.LOWER)
    has_letter = letters_before[ends] > letters_before[starts]
    starts = starts[has_letter]
    ends = ends[has_letter]
    token_indices = code_points.texts_at(starts)
    lengths = ends - starts

    trigram_centres = np.repeat(starts, lengths) + get_segment_positions(lengths)
    feature_families = [
        (
            np.repeat(token_indices, lengths),
            code_points.hashes(trigram_centres - 1, trigram_centres + 2),
        ),
        (token_indices, lexicon.listings(code_points.hashes(starts, ends))),
    ]
    for length in AFFIX_LENGTHS:
        feature_families.append(
            (
                token_indices,
                code_points.hashes(starts, np.minimum(starts + length, ends)),
            )
        )
        feature_families.append(
            (token_indices, code_points.hashes(np.maximum(ends - length, starts), ends))
        )
    slots = [
        hash_to_slots(hashes, family, HASH_BITS)
        for family, (_, hashes) in enumerate(feature_families)
    ]
    return np.concatenate([indices for indices, _ in feature_families]), np.concatenate(
        slots
    )


def _adagrad_step(
    languages: list[str], lexicon: Lexicon, state: np.ndarray, examples: pa.RecordBatch
) -> None:
    """Take one in-place AdaGrad ascent step on the spliced examples' conditional log-likelihood."""
    words = WordBatch(examples["text"], lexicon)
    labels = [languages.index(label) for label in examples["label"].to_pylist()]
    targets = np.eye(len(languages))[np.repeat(labels, words.counts)]
    order, lengths = _shuffle_spans(len(targets))

    parameters, squared_grad_sums = state
    weights, transitions = np.hsplit(parameters, [2**HASH_BITS])
    posterior = ChainPosterior(words.scores(weights)[order], transitions, lengths)
    successors = np.flatnonzero(get_segment_positions(lengths))
    transition_grad = (
        targets[order[successors - 1]].T @ targets[order[successors]]
        - posterior.expected_transitions()
    )
    residuals = targets - posterior.marginals()[np.argsort(order)]

    active_slots, slot_indices = np.unique(words.slots, return_inverse=True)
    feature_grad = [
        np.bincount(slot_indices, words.by_feature(column)) for column in residuals.T
    ]
    gradient = np.hstack([np.array(feature_grad), transition_grad])
    columns = np.concatenate([active_slots, 2**HASH_BITS + np.arange(len(languages))])
    squared_grad_sums[:, columns] += gradient**2
    parameters[:, columns] += (
        LEARNING_RATE * gradient / np.sqrt(1 + squared_grad_sums[:, columns])
    )


def _shuffle_spans(num_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a word permutation that shuffles whole spans, and the resulting sequence lengths."""
    rng = np.random.default_rng(num_words)
    span_ids = np.cumsum(rng.random(num_words) < 1 / WORDS_PER_SPAN)
    span_positions = rng.permutation(span_ids.max(initial=0) + 1)[span_ids]
    return np.argsort(span_positions, kind="stable"), np.bincount(
        span_positions // SPANS_PER_SEQUENCE
    )
