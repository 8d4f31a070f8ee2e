"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes all of `docs`. Both classifiers are trained
on the training fold of the tables in `sf_dir`. Every stage except the last is a filter that returns
retained rows unchanged. See each operator's docstring for how it handles nulls, ties and duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.llm.exact_dedup import drop_exact_duplicates
from claimloom.llm.language import filter_by_language
from claimloom.llm.quality import filter_by_quality
from claimloom.llm.queries import (
    train_language_model,
    build_packing_plan,
    train_quality_model,
)
from claimloom.llm.simhash import drop_near_duplicates
from claimloom.llm.tables import read_table
from claimloom.storage.scratch import materialize


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or have no language covering half their words."""
    return filter_by_language(docs, train_language_model(spark, sf_dir))


def quality_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts with a quality score below 0.7. Null text is scored as an empty string."""
    return filter_by_quality(docs, train_quality_model(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring ASCII case, keeping one row with the largest ID per group."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts by SimHash (Hamming distance <= 3) and keep one row with the smallest ID each."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's chunks into 2,048-token sequences. Null text is a single EOS token."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", language_id),
    ("quality_filter", quality_filter),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
