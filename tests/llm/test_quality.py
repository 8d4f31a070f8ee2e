import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from claimloom.llm import quality, queries
from tests.llm.support import (
    documents,
    frame,
    collect_retained_rows,
    generate_text,
    table,
    count_shuffles,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows, collect_records

LABEL_SCHEMA = "doc_id long, quality int"


def stuttering(seed):
    """Junk that is made up for the test: a few words, each many times over."""
    return " ".join(word for word in generate_text(seed, 6).split() for _ in range(10))


def make_training_tables(spark):
    rows = [(n, generate_text(n, 60) if n % 2 else stuttering(n)) for n in range(300)]
    labels = [(n, n % 2) for n in range(302)] + [
        (0, 1),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
    ]
    edge_case_rows = [(300, None), (None, "no id"), rows[1]]
    return documents(spark, rows + edge_case_rows), add_conflicting_columns(
        frame(spark, LABEL_SCHEMA, labels)
    )


@pytest.fixture(scope="module")
def model(spark):
    return quality.fit_quality_model(*make_training_tables(spark))


def test_ftrl_updates_match_per_coordinate_reference():
    optimizer = quality.Ftrl(alpha=0.5, beta=1, l1=0.8, l2=0.1)
    rng = np.random.default_rng(1)
    state = np.zeros((2, 30))
    z = [0.0] * 30
    n = [0.0] * 30

    def compute_weight(i):
        if abs(z[i]) <= 0.8:
            return 0
        return (math.copysign(0.8, z[i]) - z[i]) / ((1 + math.sqrt(n[i])) / 0.5 + 0.1)

    for _ in range(100):
        indices, values = rng.choice(30, 4, replace=False), rng.random(4)
        label = int(indices.min() < 5)
        optimizer.update(state, indices, values, label)
        error = (
            1
            / (
                1
                + math.exp(-sum(compute_weight(i) * x for i, x in zip(indices, values)))
            )
            - label
        )
        for i, gradient in zip(indices, error * values):
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / 0.5 * compute_weight(i)
            n[i] += gradient**2
    assert optimizer.weights(*state) == pytest.approx(
        [compute_weight(i) for i in range(30)]
    )
    assert 0 < np.count_nonzero(optimizer.weights(*state)) < 30


def test_batch_features_match_single_text_features():
    texts = [b"a b", b"b b!", b"", b"\xff", "é é".encode()]
    rows, indices, values = quality.extract_ngram_features(pa.array(texts))
    for row, text in enumerate(texts):
        _, expected_indices, expected_values = quality.extract_ngram_features(
            pa.array([text])
        )
        assert indices[rows == row].tolist() == expected_indices.tolist()
        assert values[rows == row].tolist() == expected_values.tolist()


def test_scores_and_filters_edge_case_rows(spark, model):
    mostly_repetitive_text = (
        generate_text(1, 100) + " " + " ".join(map(stuttering, range(5000)))
    )
    high_quality_rows = [
        (1, generate_text(900, 200_000)),
        (None, generate_text(901, 50)),
        (None, generate_text(901, 50)),
    ]
    rows = [
        *high_quality_rows,
        (2, stuttering(902)),
        (3, mostly_repetitive_text),
        (4, None),
        (5, ""),
        (6, " \n"),
    ]
    scored_df = quality.with_quality_score(documents(spark, rows), model).select(
        "doc_id", "quality_score"
    )
    scores = dict(collect_sorted_rows(scored_df))
    assert min(scores[1], scores[None]) > 0.9 and max(scores[2], scores[3]) < 0.1
    bias_only_score = 1 / (1 + math.exp(-model.weights[quality.BIAS_SLOT]))
    assert scores[4] == scores[5] == scores[6] == pytest.approx(bias_only_score)
    assert count_shuffles(scored_df) == 0
    retained_rows = collect_retained_rows(
        quality.filter_by_quality(documents(spark, rows), model)
    )
    assert sorted(retained_rows.elements(), key=rows.index) == [
        r for r in rows if scores[r[0]] >= 0.7
    ]


def test_model_does_not_depend_on_partitioning(spark, model):
    retrained_model = quality.fit_quality_model(
        *(df.repartition(3) for df in make_training_tables(spark))
    )
    assert np.array_equal(retrained_model.weights, model.weights)


def test_score_is_one_half_without_training_data(spark):
    untrained_model = quality.fit_quality_model(
        documents(spark, []), frame(spark, LABEL_SCHEMA, [])
    )
    assert (
        quality.with_quality_score(documents(spark, []), untrained_model).count() == 0
    )
    assert (
        quality.with_quality_score(
            documents(spark, [(1, "a")]), untrained_model
        ).first()[-1]
        == 0.5
    )


def test_held_out_accuracy(spark, medium_tables):
    labels_by_id = {
        row["doc_id"]: row["quality"] for row in table(medium_tables, "labels")
    }
    scored_rows = collect_records(queries.quality_scores(spark, medium_tables))
    assert len(scored_rows) == len(table(medium_tables, "documents"))
    for row in scored_rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert row["predicted"] == (row["score"] >= 0.7)
    held_out_rows = [
        row for row in scored_rows if row["held_out"] and row["doc_id"] in labels_by_id
    ]
    for label, min_recall in {0: 0.9, 1: 0.98}.items():
        is_correct = [
            row["predicted"] == label
            for row in held_out_rows
            if labels_by_id[row["doc_id"]] == label
        ]
        assert np.mean(is_correct) >= min_recall
