"""Line-level deduplication: remove repeated runs of lines, found by winnowing over line hashes.

A window is the shortest run of whole lines that starts or ends at a given line and has at least
`min_words` words. Its fingerprint is its minimum line hash (Schleimer, Wilkerson and Aiken,
"Winnowing: local algorithms for document fingerprinting", SIGMOD 2003). A long enough repeated run
contains a window, so all of its occurrences are guaranteed to select the same line. With the
default of one word, every non-blank line is a window and duplicates of any length are detected.

Positions are counted by fingerprint. Each position with a non-unique fingerprint is extended
backwards and forwards to the windows that selected it, and matched to the earliest identical
window. Overlapping matches are merged into runs. This removes the same lines as extending every
pair of positions but generates no pairs, so it scales to a passage shared by a third of the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    expr,
    flatten,
    inline,
    isnull,
    posexplode,
    sort_array,
    split,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from claimloom.llm.sieve import split_by_candidate_keys
from claimloom.llm.tables import document_key
from claimloom.llm.tasks import apply_arrow_udf
from claimloom.operators.joins import salted_lookup
from claimloom.storage.scratch import materialize

MIN_WORDS = 1

_RUNS_TYPE = "array<struct<first_line: int, last_line: int>>"
_MINIMA_TYPE = f"array<struct<line: int, windows: {_RUNS_TYPE}>>"
_SIGNATURE_TYPE = (
    f"struct<hashes: array<long>, minima: {_MINIMA_TYPE}, blanks: array<int>>"
)
_ARROW_RUNS_TYPE = pa.list_(
    pa.struct({"first_line": pa.int32(), "last_line": pa.int32()})
)
_ARROW_MINIMA_TYPE = pa.list_(
    pa.struct({"line": pa.int32(), "windows": _ARROW_RUNS_TYPE})
)
_ARROW_SIGNATURE_TYPE = pa.struct(
    {
        "hashes": pa.list_(pa.int64()),
        "minima": _ARROW_MINIMA_TYPE,
        "blanks": pa.list_(pa.int32()),
    }
)


def find_repeated_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return each `document` that repeats earlier lines, with its sorted, 0-based duplicate `runs`.

    See `drop_repeated_lines` for what counts as a duplicate.
    """
    signature = apply_arrow_udf(
        documents.sparkSession,
        partial(_compute_signatures, min_words),
        "text",
        _SIGNATURE_TYPE,
    )
    signatures = documents.select(
        document_key().alias("document"), signature.alias("outline")
    )
    signatures = materialize(
        signatures.dropDuplicates(["document"]).select("document", "outline.*")
    )

    fingerprints = expr("transform(minima, minimum -> hashes[minimum.line])")
    positions = signatures.select(
        "document", posexplode(fingerprints).alias("minimum", "print")
    )
    # Find the unique positions and exclude them, which avoids joining the rest on a hot fingerprint.
    fingerprint_counts = positions.groupBy("print").agg(
        F.min(struct("document", "minimum")).alias("first"), count("*").alias("count")
    )
    unique_positions = fingerprint_counts.filter("count = 1").select("first.*")
    unique_positions = unique_positions.groupBy("document").agg(
        collect_list("minimum").alias("alone")
    )
    seeds = (
        "array_except(transform(minima, (minimum, n) -> n), coalesce(alone, array()))"
    )

    line_hashes = (
        "slice(hashes, run.first_line + 1, run.last_line - run.first_line + 1)"
    )
    span = "struct(run.first_line, run.last_line, blanks[run.first_line] AS blanks)"
    extension = f"struct(hashes[minima[seed].line] AS print, xxhash64({line_hashes}) AS content, {span})"
    extended_seeds = f"transform({seeds}, seed -> transform(minima[seed].windows, run -> {extension}))"
    candidates = signatures.join(unique_positions, "document", "left").select(
        "document",
        inline(flatten(expr(extended_seeds))).alias("print", "content", "run"),
    )
    candidates = materialize(candidates)

    location = struct("document", "run")
    first_occurrences = candidates.groupBy("print", "content").agg(
        F.min(location).alias("origin"), count("*").alias("count")
    )
    duplicates = salted_lookup(
        candidates,
        first_occurrences.filter("count > 1"),
        "print",
        "content",
        how="inner",
        salt_by=["document", "run"],
    ).filter(location > col("origin"))
    windows = duplicates.groupBy("document").agg(
        sort_array(collect_list("run")).alias("windows")
    )
    return windows.select("document", _merge_windows("windows").alias("runs"))


def drop_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove from `text` each run of lines with at least `min_words` words that also starts earlier.

    Occurrences are ordered by `doc_id` (nulls first), then by position in the text. Lines are split
    on line feeds and compared by a 64-bit hash of their words. Blank lines do not break a run and
    are removed only between two removed lines. Each distinct non-blank line is therefore kept
    exactly once by default, and at least once with a larger `min_words`.

    Keeps every row and adds or replaces `removed_runs` (0-based `first_line` and `last_line`). Null
    and empty texts are unchanged. Rows with the same id and text count as one document and get the
    same result. Different texts that share an id are ordered by hash.
    """
    runs = materialize(find_repeated_runs(documents, min_words))
    documents = documents.withColumn("removed_runs", array().cast(_RUNS_TYPE))
    candidates, unaffected = split_by_candidate_keys(documents, runs)

    lines = split("row.text", "\n").alias("lines")
    joined = salted_lookup(
        materialize(candidates), runs, "document", salt_by=["document"]
    )
    joined = joined.select("row", "runs", lines)
    starts = "concat(array(0), transform(runs, run -> run.last_line + 1))"
    ends = "concat(runs.first_line, array(size(lines)))"
    retained_slices = expr(
        f"zip_with({starts}, {ends}, (a, b) -> slice(lines, a + 1, b - a))"
    )
    cleaned = col("row").withField("text", array_join(flatten(retained_slices), "\n"))
    cleaned = cleaned.withField("removed_runs", col("runs"))
    row = when(isnull("runs"), col("row")).otherwise(cleaned)
    return unaffected.union(joined.select(row.alias("row")).select("row.*"))


def winnow(text: bytes, min_words: int) -> tuple[list, list]:
    """Return the line hashes (None for blank lines) and each selected line with its windows."""
    lines = [line.split() for line in text.split(b"\n")]
    hashes = [
        xxh64_intdigest(b" ".join(words)) - 2**63 if words else None for words in lines
    ]
    non_blank_indices = [index for index, words in enumerate(lines) if words]
    word_offsets = [0, *accumulate(len(lines[index]) for index in non_blank_indices)]

    windows = set()
    for boundary, offset in enumerate(word_offsets):
        windows.add((boundary, bisect_left(word_offsets, offset + min_words)))
        windows.add((bisect_right(word_offsets, offset - min_words) - 1, boundary))

    minima = defaultdict(list)
    for start, end in sorted(windows):
        if 0 <= start < end <= len(non_blank_indices):
            window = non_blank_indices[start:end]
            minima[min(reversed(window), key=hashes.__getitem__)].append(
                (window[0], window[-1])
            )
    return hashes, list(minima.items())


def _compute_signatures(min_words: int, texts: pa.BinaryArray) -> pa.Array:
    winnowed = (winnow(text, min_words) for text in texts.to_pylist())
    signatures = [
        (hashes, minima, _count_preceding_blanks(hashes)) for hashes, minima in winnowed
    ]
    return pa.array(signatures, _ARROW_SIGNATURE_TYPE)


def _count_preceding_blanks(hashes: list) -> list[int]:
    """Count the consecutive blank lines immediately before each line."""
    blank_counts = [0]
    for previous_hash in hashes[:-1]:
        blank_counts.append(blank_counts[-1] + 1 if previous_hash is None else 0)
    return blank_counts


def _merge_windows(windows_col: str) -> Column:
    """Merge windows into runs unless a non-blank line separates them.

    The windows must be sorted by both first and last line.
    """

    def has_gap(left: str, right: str) -> str:
        return f"coalesce({left}.last_line + 1 + {right}.blanks < {right}.first_line, true)"

    is_run_start = "(run, n) -> " + has_gap(f"get({windows_col}, n - 1)", "run")
    is_run_end = "(run, n) -> " + has_gap("run", f"get({windows_col}, n + 1)")
    to_run = "(a, b) -> struct(a.first_line AS first_line, b.last_line AS last_line)"
    return expr(
        f"zip_with(filter({windows_col}, {is_run_start}), filter({windows_col}, {is_run_end}), {to_run})"
    )
