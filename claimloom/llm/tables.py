"""Corpus table reader and shared column expressions, including the train/holdout split."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

FOLDS = 4
HELD_OUT_FOLD = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from a folder on any file system that Spark supports."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """Return whether `doc_id` is in the fold held out from training. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = length(text) == octet_length(text)
    # `lower` is many times faster than `translate`, and equivalent for ASCII-only text.
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def document_key() -> Column:
    """Return a composite key of id and text hash, since ids may be null or duplicated."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash"))
