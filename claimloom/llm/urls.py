"""URL filtering with rules and a fallback boosted-tree classifier on lexical features.

Parsing, training and scoring are all DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    lit,
    log2,
    lower,
    nvl,
    pmod,
    regexp_count,
    regexp_extract,
    rint,
    struct,
    when,
    xxhash64,
)

from claimloom.llm.boosting import BoostedTrees, fit_trees
from claimloom.llm.tables import ascii_lower
from claimloom.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Number of hash buckets for suffix counts. Hashing bounds the broadcast size without dropping URLs.
SUFFIX_SLOTS = 2**20
SUFFIXES = {
    "host_suffix": ("host", r"\.([^.:]*+)(?::\d*)?\z"),
    "file_suffix": ("path", r"\.([^./]*+)\z"),
}
FEATURES = (
    "length",
    "host_length",
    "path_length",
    "host_depth",
    "path_depth",
    "hyphens",
    "digit_ratio",
    "entropy",
    "parameters",
    "empty_parameters",
    *(f"{suffix}_{metric}" for suffix in SUFFIXES for metric in ("block_rate", "urls")),
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a `path` prefix on `host` and all of its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{self.host}")
        return host_matches & col("path").startswith(self.path)


@dataclass(frozen=True)
class UrlModel:
    """Fitted trees and the training counts (`urls`, `blocked`) per suffix hash bucket (`slot`)."""

    trees: BoostedTrees
    suffixes: DataFrame


def with_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add or replace each `url`'s `host`, `path`, longest matching `rule` and `verdict`.

    The host runs from the first '://' to '/', '?', '#' or the end, with ASCII letters lowercased.
    The path runs from there to '?', '#' or the end. Both are empty if the URL is null or has no
    '://'. Ties on rule length go to the first rule listed. If no rule matches, `rule` and `verdict`
    are null.
    """
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    null_string = lit(None).cast("string")
    return pages.withColumns(_parse_url_parts()).withColumns(
        {
            "rule": coalesce(
                *(when(rule.fits(), rule.name) for rule in sorted_rules), null_string
            ),
            "verdict": coalesce(
                *(when(rule.fits(), rule.verdict) for rule in sorted_rules), null_string
            ),
        }
    )


def fit_url_model(
    labelled_urls: DataFrame,
    trees: int = 10,
    max_depth: int = 3,
    learning_rate: float = 0.5,
) -> UrlModel:
    """Train on every `url` whose `verdict` is allow or block. Rows are not deduplicated."""
    examples = labelled_urls.filter(col("verdict").isin(ALLOW, BLOCK))
    examples = examples.select(
        "url", (col("verdict") == BLOCK).cast("int").alias("label")
    )
    buckets = explode(array(*map(_slot, SUFFIXES))).alias("slot")
    suffix_counts = materialize(
        examples.withColumns(_parse_url_parts())
        .select(buckets, "label")
        .groupBy("slot")
        .agg(count("*").alias("urls"), F.sum("label").alias("blocked"))
    )
    fitted_trees = fit_trees(
        with_features(examples, suffix_counts),
        FEATURES,
        trees,
        max_depth,
        learning_rate,
    )
    return UrlModel(fitted_trees, suffix_counts)


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel
) -> DataFrame:
    """Apply `with_rules`, add the model's `block_score`, and block unmatched URLs scoring over 0.5.

    Every row gets a verdict, without a shuffle. A null URL is scored as an empty string. A model
    trained on no labelled URLs scores 0.5, so it allows every unmatched URL.
    """
    with_verdicts = with_rules(pages, rules).withColumn("block_score", lit(0.0))
    scored = with_features(
        with_verdicts.select(struct("*").alias("row"), "url"), model.suffixes
    )
    scored = scored.select("row", model.trees.probability().alias("score"))
    verdict = coalesce("row.verdict", when(col("score") > 0.5, BLOCK).otherwise(ALLOW))
    row = (
        col("row").withField("verdict", verdict).withField("block_score", col("score"))
    )
    return scored.select(row.alias("row")).select("row.*")


def with_features(urls: DataFrame, suffix_counts: DataFrame) -> DataFrame:
    """Add the `FEATURES` columns for each `url`, quantized to small integers.

    Sizes are log-scaled, ratios are percentages, and entropy is in sixteenths of a bit.
    """
    urls = urls.withColumn("url", coalesce("url", lit(""))).withColumns(
        _parse_url_parts()
    )
    for suffix in SUFFIXES:
        urls = urls.join(broadcast(suffix_counts), _slot(suffix) == col("slot"), "left")
        # Smooth with ten pseudo-counts, half of them blocked, to limit target leakage on rare suffixes.
        block_rate = expr("coalesce((blocked + 5) / (urls + 10), 0.5)")
        log_count = _log_scale(coalesce("urls", lit(0)))
        urls = urls.withColumns(
            {f"{suffix}_urls": log_count, f"{suffix}_block_rate": 100 * block_rate}
        )
        urls = urls.drop(*suffix_counts.columns)

    length = greatest(F.length("url"), lit(1))
    query = regexp_extract("url", r"\A[^?#]*\?([^#]*)", 1)
    urls = urls.withColumns(
        {
            "length": _log_scale(F.length("url")),
            "host_length": _log_scale(F.length("host")),
            "path_length": _log_scale(F.length("path")),
            "host_depth": regexp_count("host", lit(r"[^.]+")),
            "path_depth": regexp_count("path", lit(r"[^/]+")),
            "hyphens": regexp_count("host", lit("-")),
            "digit_ratio": 100 * regexp_count("url", lit(r"\d")).cast("long") / length,
            "entropy": 16 * _entropy("url"),
            "parameters": regexp_count(query, lit(r"[^&]+")),
            "empty_parameters": regexp_count(query, lit(r"=(&|\z)")),
        }
    )
    return urls.withColumns({name: rint(name).cast("int") for name in FEATURES})


def _parse_url_parts() -> dict[str, Column]:
    host, path = (
        regexp_extract(nvl("url", lit("")), HOST_AND_PATH_PATTERN, n) for n in (1, 2)
    )
    return {"host": ascii_lower(host), "path": path}


def _slot(suffix: str) -> Column:
    column, pattern = SUFFIXES[suffix]
    suffix_value = lower(regexp_extract(column, pattern, 1))
    return pmod(xxhash64(lit(suffix), suffix_value), lit(SUFFIX_SLOTS))


def _log_scale(size: Column) -> Column:
    return 8 * log2(size + 1)


def _entropy(column: str) -> Column:
    """Return the character-level Shannon entropy of a string column, in bits."""
    char_prob = (
        f"1 - length(replace({column}, letter, '')) / greatest(length({column}), 1)"
    )
    char_probs = (
        f"transform(array_distinct(split({column}, '')), letter -> {char_prob})"
    )
    return expr(
        f"aggregate({char_probs}, 0D, (bits, p) -> bits - coalesce(p * log2(p), 0))"
    )
