"""Test the generic operators against brute-force results and on skewed data."""

import random

import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, spark_partition_id, when

from claimloom.operators import joins, running
from claimloom.operators.components import build_edges, with_component
from claimloom.operators.joins import lookup_join
from tests.support import collect_sorted_rows, get_executed_plan, sort_rows, settings

SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}
NO_AQE_CONF = {**SMALL_CLUSTER_CONF, "spark.sql.adaptive.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    return spark.range(0, 90_000, 1, 16).withColumn("key", key)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_splits_skewed_key_between_aggregations(spark, skewed, how):
    lookup_df = skewed.groupBy("key").count().filter("key < 4000")
    with settings(spark, SMALL_CLUSTER_CONF):
        aggregated_df = (
            lookup_join(skewed, lookup_df, "key", how=how)
            .groupBy("key")
            .agg(F.sum("id"))
        )
        assert "skew=true" in get_executed_plan(aggregated_df)


def test_lookup_join_splits_skewed_key_with_thousands_of_partitions(spark, skewed):
    with settings(
        spark, {**SMALL_CLUSTER_CONF, "spark.sql.shuffle.partitions": "2500"}
    ):
        joined_df = lookup_join(skewed, skewed.groupBy("key").count(), "key")
        assert "skew=true" in get_executed_plan(
            joined_df.agg(F.sum("id"), F.sum("count"))
        )


def test_plain_join_to_aggregated_table_does_not_split_skewed_key(spark, skewed):
    with settings(spark, SMALL_CLUSTER_CONF):
        assert "skew=true" not in get_executed_plan(
            skewed.join(skewed.groupBy("key").count(), "key")
        )


def test_lookup_join_is_null_safe_only_when_requested(spark):
    df = spark.sql("VALUES (NULL), (''), ('a') AS t(key)")
    lookup_df = spark.sql("VALUES (NULL, 1), ('', 2) AS t(key, value)")
    assert dict(collect_sorted_rows(lookup_join(df, lookup_df, "key"))) == {
        None: None,
        "": 2,
        "a": None,
    }
    assert dict(
        collect_sorted_rows(lookup_join(df, lookup_df, "key", match_null=True))
    ) == {None: 1, "": 2, "a": None}


def compute_largest_partition_share(df):
    sizes = [
        size
        for _, size in collect_sorted_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "anti"])
def test_lookup_join_distributes_null_keys_without_matching_them(spark, skewed, how):
    df = skewed.withColumn("key", nullif("key", lit(0)))
    lookup_df = spark.range(4000).selectExpr("id AS key", "-id AS value")
    with settings(spark, NO_AQE_CONF):
        joined_df = lookup_join(df, lookup_df, "key", how=how)
        assert compute_largest_partition_share(joined_df) < 0.05
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how).select(joined_df.columns)
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_distributes_duplicate_rows(spark, skewed, how):
    duplicates_df = skewed.select("key").coalesce(1)
    lookup_df = spark.range(int(how == "anti"), 4000).selectExpr(
        "int(id) AS key", "-id AS value"
    )
    with settings(spark, NO_AQE_CONF):
        joined_df = joins.salted_lookup(duplicates_df, lookup_df, "key", how=how)
        assert compute_largest_partition_share(joined_df) < 0.1
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        duplicates_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("limit, broadcast", [(10, True), (9, False)])
def test_batch_size_affects_semi_join_strategy_but_not_result(
    spark, monkeypatch, limit, broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", limit)
    with settings(spark, SMALL_CLUSTER_CONF):
        filtered_df = joins.semi_join(spark.range(100), spark.range(10), "id")
        assert ("Broadcast" in get_executed_plan(filtered_df)) == broadcast
    assert collect_sorted_rows(filtered_df) == [(n,) for n in range(10)]


@pytest.mark.parametrize("blocks", [4096, 4])
def test_late_arriving_id_does_not_cause_full_scan(spark, monkeypatch, blocks):
    monkeypatch.setattr(joins, "MAX_ID_BLOCKS", blocks)
    batch_df = spark.range(90_000, 95_000).union(
        spark.sql(f"VALUES (7), (NULL), ({-2**63})")
    )
    assert spark.range(100_000).filter(joins.near_ids(batch_df, "id")).count() == 5001


def test_skewed_group_is_split_into_small_contiguous_chunks(skewed):
    # Most sort key values fall in a narrow range, which equal-width chunks would not split.
    df = skewed.withColumn("id", when(col("id") == 3, 2**62).otherwise(col("id")))
    chunked_df = running.with_range_chunks(df, ["key"], ["id"], cut_count=128).filter(
        "key = 0"
    )
    chunk_stats = sorted(
        collect_sorted_rows(
            chunked_df.groupBy("_piece").agg(F.min("id"), F.max("id"), count("*"))
        )
    )
    assert max(size for *_, size in chunk_stats) < 30_000 / 4
    assert all(
        previous[2] < current[1]
        for previous, current in zip(chunk_stats, chunk_stats[1:])
    )


@search(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([None, "a", "a", "b"]),
            st.none() | st.integers(0, 3),
            st.none() | st.integers(-50, 50),
        ),
        min_size=40,
        max_size=400,
    )
)
def test_running_aggregates_match_brute_force(spark, samples):
    rows = [
        (key, timestamp, row_id, value)
        for row_id, (key, timestamp, value) in enumerate(samples)
    ]
    actual_df = running.with_running_aggregates(
        spark.createDataFrame(rows, "key string, moment int, number int, value int"),
        ["key"],
        ["moment", "number"],
        earlier=running.count_before(),
        later=running.count_after(),
        summed=running.sum_before(col("value")),
        greatest=running.max_before(col("value")),
        least=running.min_after(col("value")),
    )
    expected = []
    for key in {row[0] for row in rows}:
        group = [row for row in rows if row[0] == key]
        group.sort(key=lambda row: (row[1] is not None, row[1], row[2]))
        for index, row in enumerate(group):
            preceding = [r[3] for r in group[:index] if r[3] is not None]
            following = [r[3] for r in group[index + 1 :] if r[3] is not None]
            extremes = max(preceding, default=None), min(following, default=None)
            expected.append(
                (*row, index, len(group) - index - 1, sum(preceding), *extremes)
            )
    assert collect_sorted_rows(actual_df) == sort_rows(expected)


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    nodes = random.Random(3).sample(range(-5000, 5000), 900)
    chain = nodes[:500]
    star = nodes[500:850]
    isolated = nodes[850:]
    links = [
        (node, link_key)
        for index, node in enumerate(chain)
        for link_key in (index, index + 1)
    ]
    links += [(node, -1) for node in star] + [(node, None) for node in isolated]
    links_df = spark.createDataFrame(links, "node long, tie int")
    actual_df = with_component(
        links_df.select("node").distinct(), "node", build_edges(links_df, "node", "tie")
    )
    components = [chain, star, *([node] for node in isolated)]
    assert collect_sorted_rows(actual_df) == sort_rows(
        (n, min(component), len(component))
        for component in components
        for n in component
    )
