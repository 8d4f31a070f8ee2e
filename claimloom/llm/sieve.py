"""Bloom filter pre-filtering, to select candidate documents without shuffling the other texts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, struct

from claimloom.llm.tables import document_key
from claimloom.storage.scratch import materialize

MAX_WORDS = 2**21
BITS_PER_KEY = 3


class BloomFilter:
    """A Bloom filter over key columns, stored as a table of at most `MAX_WORDS` 64-bit words.

    There are no false negatives. The false positive rate is about 1% at ten million keys and over
    50% beyond a hundred million, so use it only as a pre-filter, never to decide a result.
    """

    def __init__(self, df: DataFrame, *keys: str):
        self._word = expr(
            f"shiftrightunsigned(xxhash64({', '.join(keys)}), 32) % {MAX_WORDS}"
        )
        bits = [
            expr(
                f"shiftleft(1L, int(shiftright(xxhash64({', '.join(keys)}), {6 * n}) & 63))"
            )
            for n in range(BITS_PER_KEY)
        ]
        self._bits: Column = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
        words = df.groupBy(self._word.alias("_word")).agg(
            bit_or(self._bits).alias("_bits")
        )
        self._words = materialize(words)

    def mark(self, df: DataFrame) -> DataFrame:
        """Add `passes`, true if the key may be in the filter. `df` must have the key columns."""
        joined = df.join(broadcast(self._words), self._word == col("_word"), "left")
        might_contain = col("_bits").bitwiseAND(self._bits).eqNullSafe(self._bits)
        return joined.withColumn("passes", might_contain).drop("_word", "_bits")


def split_by_candidate_keys(
    documents: DataFrame, candidate_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents using a Bloom filter of the `document` keys in `candidate_keys`.

    Returns the possible matches, as `document` and a `row` struct, and the other rows unchanged.
    """
    keyed = documents.select(struct("*").alias("row"), document_key().alias("document"))
    flagged = BloomFilter(candidate_keys, "document").mark(keyed)
    return flagged.filter("passes").drop("passes"), flagged.filter("NOT passes").select(
        "row.*"
    )


def apply_dedup_decisions(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Deduplicate documents according to `decisions` (`document`, `group_size`, `kept`).

    If several rows share a kept document's id and text, an arbitrary one is retained.
    """
    duplicates = materialize(
        decisions.filter("group_size > 1").select("document", "kept")
    )
    candidates, unaffected = split_by_candidate_keys(documents, duplicates)
    keys_to_drop = duplicates.filter("NOT kept").select("document").distinct()
    deduplicated = candidates.dropDuplicates(["document"]).join(
        keys_to_drop, "document", "anti"
    )
    return unaffected.union(deduplicated.select("row.*"))
