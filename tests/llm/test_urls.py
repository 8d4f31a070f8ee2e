"""All URLs here are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, rint

from claimloom.llm import queries, urls
from claimloom.llm.boosting import fit_trees
from tests.llm.support import (
    PYTHON_NODE_PATTERN,
    frame,
    table,
    count_shuffles,
    add_conflicting_columns,
)
from tests.support import (
    collect_sorted_rows,
    get_executed_plan,
    sort_rows,
    collect_records,
)

LABELLED_SCHEMA = "url string, verdict string"
CASES = [
    (None, "", "", None, None),
    ("", "", "", None, None),
    ("example.com/en/", "", "", None, None),
    ("http://a.com", "a.com", "", None, None),
    ("http://com/", "com", "/", "com/", "allow"),
    ("http://telecom/x", "telecom", "/x", None, None),
    (
        "http://A.EXAMPLE.com/en/1?x=/y#z",
        "a.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://anexample.com/en/", "anexample.com", "/en/", "com/", "allow"),
    (
        "x://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("://Ü.net/fr/\n", "Ü.net", "/fr/\n", "net/fr/", "block"),
    ("http://a.net:80/es/", "a.net:80", "/es/", None, None),
    ("http://a.org?to=http://b.net/es/", "a.org", "", None, None),
    (
        "http://a.net/es/" + "x" * 200_000,
        "a.net",
        "/es/" + "x" * 200_000,
        "net/es/",
        "block",
    ),
]


def generate_labelled_urls(seed, count):
    """Yield labelled URLs. Spam has a suspicious suffix, a random path or many query parameters."""
    rng = random.Random(seed)
    for _ in range(count):
        spam_signal = rng.choice([None, None, None, "suffix", "path", "parameters"])
        suffix = "zzz" if spam_signal == "suffix" else rng.choice(["com", "org", "net"])
        path = "/".join(
            rng.choices(["news", "about", "articles", "2024"], k=rng.randint(1, 5))
        )
        path = f"{rng.getrandbits(120):x}" if spam_signal == "path" else path
        query = "&".join(
            ["a=b"] * (rng.randint(4, 6) if spam_signal == "parameters" else 1)
        )
        yield f"https://site.{suffix}/{path}?{query}", (
            "block" if spam_signal else "allow"
        )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_labelled_urls(1, 2000),
        (None, "block"),
        ("x", None),
        ("x", "unsure"),
    ]
    return urls.fit_url_model(
        add_conflicting_columns(frame(spark, LABELLED_SCHEMA, rows)), trees=5
    )


def test_rules_take_precedence_and_every_row_is_classified(spark, model):
    pages_df = add_conflicting_columns(
        frame(spark, "url string, host int", [(c[0], 1) for c in CASES * 2])
    )
    columns = ["url", "host", "path", "rule", "verdict"]
    assert collect_sorted_rows(
        urls.with_rules(pages_df, queries.URL_RULES).select(*columns)
    ) == sort_rows(CASES * 2)

    classified_rows = collect_records(
        urls.classify_urls(pages_df, queries.URL_RULES, model)
    )
    rule_verdicts = {case[0]: case[-1] for case in CASES}
    assert Counter(row["url"] for row in classified_rows) == dict.fromkeys(
        rule_verdicts, 2
    )
    for row in classified_rows:
        assert 0 < row["block_score"] < 1 and (row["length"], row["slot"]) == (
            "length",
            "slot",
        )
        assert row["verdict"] == (
            rule_verdicts[row["url"]] or ["allow", "block"][row["block_score"] > 0.5]
        )


def test_held_out_accuracy(spark, model):
    pages_df = frame(spark, "url string, truth string", generate_labelled_urls(2, 1000))
    assert (
        urls.classify_urls(pages_df, [], model).filter("verdict = truth").count() >= 970
    )


def test_extracts_expected_url_features(spark, model):
    url = "http://my-site.zzz/a/12.php?x=1&y=#z"
    (actual,) = collect_records(
        urls.with_features(frame(spark, "url string", [(url,)]), model.suffixes)
    )
    entropy = -sum(
        n / len(url) * math.log2(n / len(url)) for n in Counter(url).values()
    )
    blocked_count = sum(
        ".zzz/" in training_url for training_url, _ in generate_labelled_urls(1, 2000)
    )
    expected = {
        "length": round(8 * math.log2(len(url) + 1)),
        "host_depth": 2,
        "path_depth": 2,
        "hyphens": 1,
        "digit_ratio": round(300 / len(url)),
        "entropy": round(16 * entropy),
        "parameters": 2,
        "empty_parameters": 1,
        "host_suffix_block_rate": round(
            100 * (blocked_count + 5) / (blocked_count + 10)
        ),
        "file_suffix_block_rate": 50,
        "file_suffix_urls": 0,
    }
    assert {name: actual[name] for name in expected} == expected


def test_first_tree_takes_the_newton_step(spark):
    train_df = spark.range(40).selectExpr("int(id) AS x", "int(id >= 20) AS label")
    (tree,) = fit_trees(train_df, ["x"], trees=1, depth=2, rate=1).trees
    assert (tree.feature, tree.threshold) == ("x", 19)
    assert [leaf.step for leaf in tree.leaves()] == pytest.approx([-10 / 6, 10 / 6])


def test_trees_learn_feature_interaction_regardless_of_partitioning(spark):
    train_df = spark.range(900).selectExpr("id % 30 AS x", "id DIV 30 AS y")
    train_df = train_df.withColumn("label", expr("int((x < 10) != (y < 12))"))
    model_a, model_b = (
        fit_trees(train_df.repartition(n), ["x", "y"], 2, 2, 0.5) for n in (1, 7)
    )
    assert model_a == model_b
    assert train_df.filter(rint(model_a.probability()) != col("label")).count() == 0


def test_allows_all_urls_without_training_data(spark):
    empty_df = frame(spark, LABELLED_SCHEMA, [])
    untrained_model = urls.fit_url_model(empty_df)
    assert urls.classify_urls(empty_df, queries.URL_RULES, untrained_model).count() == 0
    classified_df = urls.classify_urls(
        frame(spark, LABELLED_SCHEMA, [("x", None)]), [], untrained_model
    )
    assert collect_sorted_rows(classified_df.select("verdict", "block_score")) == [
        ("allow", 0.5)
    ]


def test_report_has_no_python_operators_or_shuffles(spark, small_tables):
    verdicts_df = queries.url_verdicts(spark, small_tables)
    assert verdicts_df.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    assert (
        not re.search(PYTHON_NODE_PATTERN, get_executed_plan(verdicts_df))
        and count_shuffles(verdicts_df) == 0
    )
    assert verdicts_df.dropna(subset="verdict").count() == len(
        table(small_tables, "pages")
    )
