"""The two languages here are made up for the tests. Both have the word 'mo'."""

import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from claimloom.llm import language, queries
from claimloom.llm.chains import ChainPosterior
from tests.llm.support import (
    documents,
    frame,
    collect_retained_rows,
    table,
    count_shuffles,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows, collect_records

LABELLED_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {"ka": ["ka", "ti", "ku", "ra"], "žu": ["žu", "ël", "бо", "sv"]}


def generate_language_text(lang, seed, num_words):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join("mo" if n % 5 == 2 else word for n, word in enumerate(words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_language_text(lang, n, 80), lang)
        for n, lang in enumerate([*SYLLABLES] * 150)
    ]
    rows += [
        (300, None, "ka"),
        (301, "123", "žu"),
        (302, "x", None),
        (None, "x", "xx"),
        rows[0],
    ]
    return language.fit_language_model(
        add_conflicting_columns(frame(spark, LABELLED_SCHEMA, rows))
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 1, 5, 2, 0])
    scores = rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for positions in np.split(np.arange(11), np.cumsum(lengths)[:-1]):
        paths = [list(path) for path in product(range(3), repeat=len(positions))]
        weights = np.exp(
            [sum(scores[positions, p]) + sum(transitions[p[:-1], p[1:]]) for p in paths]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    posterior = ChainPosterior(scores, transitions, lengths)
    assert posterior.marginals() == pytest.approx(marginals)
    assert posterior.expected_transitions() == pytest.approx(transition_counts)


def test_extreme_scores_do_not_underflow():
    scores = np.tile([[5000.0, 0], [0, 5000.0]], (2000, 1))
    marginals = ChainPosterior(scores, 9 * np.eye(2), np.array([4000])).marginals()
    assert marginals == pytest.approx(scores / 5000)


def test_labels_code_switched_and_ambiguous_words_from_context(spark, model):
    text = f"{generate_language_text('ka', 900, 15)} -- 42 {generate_language_text('žu', 901, 10).upper()}!\n{generate_language_text('ka', 902, 5)}"
    input_df = documents(spark, [(1, text), (2, None), (3, "4 + 4")])
    words = dict(
        collect_sorted_rows(
            language.with_word_languages(input_df, model).select("doc_id", "words")
        )
    )
    assert [word["word"] for word in words[1]] == [
        w for w in text.split() if w not in ("--", "42")
    ]
    assert [word["language"] for word in words[1]] == ["ka"] * 15 + ["žu"] * 10 + [
        "ka"
    ] * 5
    assert words[2] == words[3] == []


def test_edge_case_rows(spark, model):
    code_switched_text = f"{generate_language_text('ka', 1, 40_000)} {generate_language_text('žu', 2, 60_000)}"
    without_letters = [None, "", " \n", "12 ½ !", "\u0301 😀"]
    rows = [
        *enumerate(without_letters),
        (10, code_switched_text),
        (11, "ka" * 100_000),
        (12, "汉"),
    ]
    rows += [(None, "tiku")] * 2
    labelled_df = language.with_language(documents(spark, rows), model)
    predictions = {
        row["doc_id"]: (row["language"], row["language_share"])
        for row in collect_records(labelled_df)
    }
    assert model.languages == ["ka", "žu"] and count_shuffles(labelled_df) == 0
    assert {predictions[n] for n in range(5)} == {("und", 0)}
    assert predictions[10] == ("žu", pytest.approx(0.6, abs=0.02))
    assert (
        predictions[11][0] == predictions[None][0] == "ka"
        and predictions[12][0] in model.languages
    )

    input_df = documents(spark, rows)
    assert collect_retained_rows(
        language.filter_by_language(input_df, model)
    ) == Counter(rows[5:])
    strict_df = language.filter_by_language(
        input_df, model, ["ka", "und"], min_share=0.9
    )
    assert collect_retained_rows(strict_df) == Counter([rows[6], *rows[8:]])


def test_untrained_model_labels_text_as_undetermined(spark):
    untrained_model = language.fit_language_model(frame(spark, LABELLED_SCHEMA, []))
    assert language.with_language(documents(spark, []), untrained_model).count() == 0
    input_df = documents(spark, [(1, "word")])
    assert language.with_language(input_df, untrained_model).first()[-2:] == ("und", 0)
    assert language.filter_by_language(input_df, untrained_model).count() == 0


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError):
        language.fit_language_model(
            frame(spark, LABELLED_SCHEMA, [(n, "a", str(n)) for n in range(200)])
        )


def test_held_out_accuracy(spark, medium_tables):
    true_labels = {
        row["doc_id"]: row["lang"] for row in table(medium_tables, "documents")
    }
    predictions = collect_records(queries.document_languages(spark, medium_tables))
    assert len(predictions) == len(true_labels) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert np.mean(is_correct) >= 0.98
