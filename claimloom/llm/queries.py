"""Reports that apply each operator, with production parameters, to a whole corpus folder.

Each report takes `(spark, folder)` and returns a DataFrame. `held_out` rows are excluded from
training so they can be used for evaluation. Digests make large outputs easy to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha2

from claimloom.llm.exact_dedup import find_exact_duplicates
from claimloom.llm.language import LanguageModel, fit_language_model, with_language
from claimloom.llm.line_dedup import drop_repeated_lines
from claimloom.llm.packing import split_documents, pack_pieces
from claimloom.llm.permutation_index import build_index, search
from claimloom.llm.quality import (
    MIN_SCORE,
    QualityModel,
    fit_quality_model,
    with_quality_score,
)
from claimloom.llm.simhash import find_near_duplicates
from claimloom.llm.tables import ascii_lower, held_out, read_table, text_or_empty
from claimloom.llm.tokenization import (
    TOKEN_DTYPE,
    Vocabulary,
    with_decoded_text,
    with_token_ids,
)
from claimloom.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    fit_url_model,
    classify_urls,
    with_rules,
)

NEIGHBOURS = 20
QUERY_ID_STRIDE = 20
WORD_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def train_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train the quality classifier on the corpus's training split."""
    labels = read_table(spark, folder, "labels").filter(~held_out())
    return fit_quality_model(read_table(spark, folder, "documents"), labels)


def train_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Train the language identification model on the corpus's training split."""
    return fit_language_model(
        read_table(spark, folder, "documents").filter(~held_out())
    )


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's packed position, replacing its token ids with their CRC-32."""
    vocabulary = Vocabulary.named(PACKING_TOKENIZER, tokenizer_dir)
    pieces = split_documents(documents, vocabulary, END_OF_DOCUMENT)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours, excluding itself, of each vector with `vec_id % 20 == 0`."""
    embeddings = read_table(spark, folder, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_ID_STRIDE == 0)
    return search(build_index(embeddings), queries, NEIGHBOURS)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether it meets the `MIN_SCORE` threshold."""
    scored = with_quality_score(
        read_table(spark, folder, "documents"), train_quality_model(spark, folder)
    )
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        col("quality_score").alias("score"),
        (col("quality_score") >= MIN_SCORE).cast("int").alias("predicted"),
    )


def token_round_trips(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = Vocabulary.named(WORD_TOKENIZER, tokenizer_dir)
    encoded = with_token_ids(read_table(spark, folder, "documents"), vocabulary)
    return with_decoded_text(encoded, vocabulary).select(
        "doc_id",
        (length("token_ids") / TOKEN_DTYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and a digest of its normalised text."""
    digest = sha2(ascii_lower(text_or_empty()), 256)
    return find_exact_duplicates(
        read_table(spark, folder, "documents"), text_sha256=digest
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's main language, scored by the fraction of words in that language."""
    predictions = with_language(
        read_table(spark, folder, "documents"), train_language_model(spark, folder)
    )
    return predictions.select(
        "doc_id",
        held_out().alias("held_out"),
        col("language").alias("lang_pred"),
        col("language_share").alias("score"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL by rule, falling back to a model trained on rule-matched URLs."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return classify_urls(
        pages, URL_RULES, fit_url_model(with_rules(pages, URL_RULES))
    ).drop("url")


def packed_documents(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the plan for packing document pieces into sequences of 2,048 tokens."""
    return build_packing_plan(read_table(spark, folder, "documents"), tokenizer_dir)


def texts_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with duplicate runs of lines removed, plus the removed runs."""
    return drop_repeated_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
