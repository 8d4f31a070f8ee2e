"""Exact deduplication by progressive refinement, using only DataFrame operations.

Documents are grouped by length, then by prefix hash where lengths match. Only the remaining
duplicate candidates are hashed in full. No text is shuffled to find the groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    left,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from claimloom.llm.sieve import BloomFilter, apply_dedup_decisions
from claimloom.llm.tables import ascii_lower, document_key, text_or_empty
from claimloom.operators.joins import salted_lookup
from claimloom.storage.scratch import materialize

PREFIX_CHARACTERS = 128


def find_exact_duplicates(documents: DataFrame, **extra_cols: Column) -> DataFrame:
    """Assign each row to a group of rows with identical `text`, ignoring ASCII case.

    Returns `doc_id`, `keep_id` (the group's largest id), `group_size`, `kept`, and `extra_cols`;
    other columns are ignored. Null text is treated as empty, and null ids sort lowest. Rows that
    share an id are counted separately, and are all `kept` if that id is their group's `keep_id`.
    """
    keyed_df = documents.select(
        "doc_id",
        octet_length(text_or_empty()).alias("length"),
        xxhash64(ascii_lower(left(text_or_empty(), lit(PREFIX_CHARACTERS)))).alias(
            "prefix"
        ),
        text_or_empty().alias("text"),
        struct(
            "doc_id", *(value.alias(name) for name, value in extra_cols.items())
        ).alias("own"),
    )
    signatures_df = materialize(keyed_df.select("length", "prefix"))
    same_length_df = (
        _build_duplicate_key_filter(signatures_df, "length")
        .mark(signatures_df)
        .filter("passes")
    )
    flagged_df = _build_duplicate_key_filter(same_length_df, "length", "prefix").mark(
        keyed_df
    )

    digest = when(col("passes"), unhex(sha2(ascii_lower(col("text")), 256)))
    hashed_df = materialize(flagged_df.select("doc_id", "own", digest.alias("digest")))
    candidates_df = hashed_df.filter("digest IS NOT NULL")
    groups_df = candidates_df.groupBy("digest").agg(
        F.max("doc_id").alias("top"), count("*").alias("n")
    )
    joined_df = salted_lookup(candidates_df, groups_df, "digest", salt_by=["doc_id"])

    keep_id = coalesce("top", "doc_id")
    return joined_df.unionByName(
        hashed_df.filter("digest IS NULL"), allowMissingColumns=True
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("n", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        *(col("own")[name].alias(name) for name in extra_cols),
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one unmodified row with the largest id from each `find_exact_duplicates` group."""
    return apply_dedup_decisions(
        documents, find_exact_duplicates(documents, document=document_key())
    )


def _build_duplicate_key_filter(df: DataFrame, *keys: str) -> BloomFilter:
    return BloomFilter(df.groupBy(*keys).count().filter("count > 1"), *keys)
