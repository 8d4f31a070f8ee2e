"""Connected components of records that are linked by shared values.

Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). Each iteration removes a constant fraction of the nodes in expectation, so
even a long chain converges in a logarithmic number of progressively smaller iterations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from claimloom.operators.joins import lookup_join
from claimloom.storage.scratch import materialize


def build_edges(df: DataFrame, node_col: str, *keys: str) -> DataFrame:
    """Build edges (`a`, `b`) that connect rows with equal non-null `keys`.

    Each row is linked only to its group's minimum node, so the edge count is linear in the rows.
    """
    hubs = (
        df.groupBy(*keys)
        .agg(F.min(node_col).alias("a"), F.max(node_col).alias("greatest"))
        .filter(col("a") < col("greatest"))
    )
    return lookup_join(df, hubs, *keys, how="inner").select(
        "a", col(node_col).alias("b")
    )


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add each node's `component_id` (the minimum node in its component) and `component_size`."""
    roots = _find_component_roots(edges)
    components = roots.groupBy("head").agg(
        F.min("node").alias("least"), count("*").alias("size")
    )
    membership = lookup_join(roots, components, "head").withColumnRenamed(
        "node", node_col
    )
    return df.join(membership, node_col, "left").select(
        *df.columns,
        coalesce("least", node_col).alias("component_id"),
        coalesce("size", lit(1)).alias("component_size"),
    )


def _find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each connected `node` to a root (`head`) that uniquely identifies its component."""
    parent_maps = []
    edges = _materialize_edges(edges)
    while not parent_maps or not edges.isEmpty():
        parents = _choose_parents(edges, seed=len(parent_maps))
        parent_maps.append(parents)
        edges = _materialize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", parents), "b", parents)
        )

    # Compose the mappings in reverse, so each join is only as large as its own iteration.
    roots = parent_maps.pop()
    while parent_maps:
        roots = _relabel_nodes(parent_maps.pop(), "head", roots)
    return materialize(roots)


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a parent (`head`): whichever of it and its neighbors hashes lowest."""

    def node_hash(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    parent = when(node_hash("a") < node_hash("b"), col("a")).otherwise(col("b"))
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), parent.alias("head")
    )
    return endpoints.groupBy("node").agg(
        min_by("head", node_hash("head")).alias("head")
    )


def _relabel_nodes(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each node in `column` with its parent, if it has one."""
    mapping = parents.select(col("node").alias(column), col("head").alias("moved_to"))
    relabeled = lookup_join(df, mapping, column).withColumn(
        column, coalesce("moved_to", column)
    )
    return relabeled.drop("moved_to")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate edges, and materialize the result."""
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(ordered.filter(col("a") < col("b")).distinct())
