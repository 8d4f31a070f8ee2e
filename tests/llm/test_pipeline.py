"""The stages in a row, on given documents with copies and junk that are made up for the test."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from claimloom.llm import queries
from claimloom.llm.tables import held_out, read_table
from claimloom.llm.training import sample_examples
from claimloom.storage.scratch import materialize
from tests.llm.support import documents, frame, collect_retained_rows, table
from tests.support import collect_sorted_rows


def write_transformed_corpus(spark, source_dir, target_dir, **transforms):
    """Transform each named table, write it to the target directory and return that directory."""
    for name, transform in transforms.items():
        transform(read_table(spark, source_dir, name)).write.parquet(
            f"{target_dir}/{name}.parquet"
        )
    return str(target_dir)


def test_each_stage_removes_expected_rows(spark, medium_tables):
    high_quality_ids = {
        row["doc_id"] for row in table(medium_tables, "labels") if row["quality"]
    }
    texts = {
        row["text"]
        for row in table(medium_tables, "documents")
        if row["doc_id"] in high_quality_ids
    }
    longest, *_, text_a, text_b = sorted(
        filter(str.isascii, texts), key=len, reverse=True
    )[:60]
    clean_rows = [(1, longest * 20), (20, text_a), (None, text_b)]
    removed_by_stage = {
        "language_id": [(2, None), (3, ""), (4, "12 + 34")],
        "quality_filter": [
            (5, " ".join(f"{word.upper()}!!" for word in text_b.split()))
        ],
        "exact_dedup": [(6, text_a.lower()), (20, text_a), (None, text_b)],
        "near_dedup": [(7, f"{longest * 20} and")],
    }
    docs_df = documents(spark, clean_rows + sum(removed_by_stage.values(), []))
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(removed_by_stage)
    for name, stage in filter_stages:
        rows_before = collect_retained_rows(docs_df)
        docs_df = materialize(stage(spark, docs_df, medium_tables))
        assert dict(rows_before - collect_retained_rows(docs_df)) == dict.fromkeys(
            removed_by_stage[name], 1
        )
    assert set(
        collect_sorted_rows(
            packing_stage(spark, docs_df, medium_tables).select("doc_id")
        )
    ) == {row[:1] for row in clean_rows}


def test_empty_corpus(spark, small_tables, tmp_path):
    transforms = dict.fromkeys(["documents", "labels"], lambda df: df.limit(0))
    packed_df = corpus_pipeline.run(
        spark, write_transformed_corpus(spark, small_tables, tmp_path, **transforms)
    )
    assert packed_df.count() == 0 and packed_df.columns[-2:] == [
        "sequence_id",
        "offset",
    ]


def test_held_out_rows_do_not_leak_into_training(spark, small_tables, tmp_path):
    def corrupt_held_out(**values):
        overrides = {
            n: when(held_out(), value).otherwise(col(n)) for n, value in values.items()
        }
        return lambda df: df.withColumns(overrides)

    transforms = {
        "documents": corrupt_held_out(lang="xx", text="spoiled"),
        "labels": corrupt_held_out(quality=0),
    }
    corpus_dirs = small_tables, write_transformed_corpus(
        spark, small_tables, tmp_path, **transforms
    )
    assert np.array_equal(
        *(queries.train_quality_model(spark, path).weights for path in corpus_dirs)
    )
    assert np.array_equal(
        *(queries.train_language_model(spark, path).parameters for path in corpus_dirs)
    )


@pytest.mark.parametrize("per_label, expected", [(False, 10), (True, 20)])
def test_training_sample_is_bounded_with_duplicate_ids(spark, per_label, expected):
    docs_df = documents(spark, [(n % 500, str(n)) for n in range(2000)])
    labels_df = frame(
        spark, "doc_id long, label int", [(n % 500, n % 2) for n in range(2000)]
    )
    assert sample_examples(docs_df, labels_df, 10, per_label).count() == expected
