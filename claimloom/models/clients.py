"""Client similarity and segmentation based on ordered procedures.

Each client's procedures are collected into one row. The row size is bounded by the procedure
catalog, regardless of how many charges the client has.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_sort,
    col,
    collect_list,
    collect_set,
    dense_rank,
    desc,
    explode,
    expr,
    from_json,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructType

from claimloom.operators.joins import lookup_join
from claimloom.operators.running import (
    count_before,
    with_range_chunks,
    with_running_aggregates,
)
from claimloom.sources.tables import Source, open_tables
from claimloom.storage.scratch import materialize

# Approximate minimum size of a range chunk, so that few neighbor pairs cross a chunk boundary.
CLIENTS_PER_CHUNK = 2_000


def similar_clients(
    spark: SparkSession,
    source: Source,
    *,
    top: int = 3,
    min_procedures: int = 10,
    orderings: int = 32,
    neighbors: int = 4,
) -> DataFrame:
    """Return each client's `top` peers by the Jaccard similarity of their procedure sets.

    Similarities are exact, but the search is approximate, since comparing all pairs does not scale.
    Clients are sorted by MinHash signature, which places similar ones close together, and compared
    with their `neighbors` on each side. Increasing `orderings` improves recall.
    """
    procedure_sets = materialize(
        _load_client_procedures(spark, source)
        .groupBy("client_id")
        .agg(collect_set("procedure_id").alias("menu"))
        .filter(size("menu") >= min_procedures)
    )
    signature = array_sort(transform("menu", lambda item: F.hash("ordering", item)))
    ordering = explode(sequence(lit(1), lit(orderings)))
    signatures = procedure_sets.withColumn("ordering", ordering).withColumn(
        "sketch", signature
    )
    num_splits = 1 + procedure_sets.count() * orderings // CLIENTS_PER_CHUNK
    sort_columns = ["sketch", "client_id"]
    chunk_window = Window.partitionBy("ordering", "_piece").orderBy(*sort_columns)
    following = collect_list(struct("client_id", "menu")).over(
        chunk_window.rowsBetween(1, neighbors)
    )

    client_id = col("client_id")
    peer_id = col("other.client_id")
    symmetric_pairs = [
        struct(a.alias("client_id"), b.alias("peer_id"))
        for a, b in ((client_id, peer_id), (peer_id, client_id))
    ]
    rank_window = Window.partitionBy("client_id").orderBy(desc("similarity"), "peer_id")
    return (
        with_range_chunks(signatures, ["ordering"], sort_columns, num_splits)
        .withColumn("following", following)
        .withColumn("other", explode("following"))
        .withColumn("similarity", _jaccard(col("menu"), col("other.menu")))
        .filter(col("similarity") > 0)
        .select(inline(array(*symmetric_pairs)), "similarity")
        .withColumn("position", dense_rank().over(rank_window))
        .filter(col("position") <= top)
        .distinct()
    )


def client_segments(
    spark: SparkSession,
    source: Source,
    *,
    segments: int = 6,
    min_charges: int = 20,
    restarts: int = 3,
) -> DataFrame:
    """Cluster clients with k-means on each procedure's share of their charges.

    `distance` is the Euclidean distance from a client to its segment's centroid. K-means can
    converge to a poor local optimum, so the best of several `restarts` is kept. The number of
    segments is capped at the number of distinct profiles.
    """
    counts = (
        _load_client_procedures(spark, source)
        .groupBy("client_id", "procedure_id")
        .count()
    )
    counts = materialize(counts)
    catalog = counts.select("procedure_id").distinct()
    catalog = materialize(
        with_running_aggregates(catalog, [], ["procedure_id"], slot=count_before())
    )
    profiles = (
        lookup_join(counts, catalog, "procedure_id")
        .groupBy("client_id")
        .agg(
            F.sum("count").alias("charges"),
            sort_array(collect_list(struct("slot", "count"))).alias("counts"),
        )
        .filter(col("charges") >= min_charges)
        .select(
            "client_id",
            "charges",
            col("counts.slot").alias("slot"),
            transform("counts.count", lambda count: count / col("charges")).alias(
                "share"
            ),
        )
    )
    clustered = _with_segment(
        _with_feature_vector(profiles, catalog.count()), segments, restarts
    )
    shares = clustered.selectExpr(
        "client_id", "charges", "segment", "inline(arrays_zip(slot, share))"
    )

    segment_sizes = clustered.groupBy("segment").agg(F.count("*").alias("members"))
    centroids = (
        shares.groupBy("segment", "slot")
        .agg(F.sum("share").alias("summed"))
        .join(segment_sizes, "segment")
        .select("segment", "slot", (col("summed") / col("members")).alias("mean"))
        .withColumn("norm", F.sum(col("mean") ** 2).over(Window.partitionBy("segment")))
    )
    # Procedures that the client never orders contribute the rest of the centroid's squared norm.
    present_sq_dist = F.sum((col("share") - col("mean")) ** 2)
    absent_sq_dist = greatest(F.max("norm") - F.sum(col("mean") ** 2), lit(0.0))
    return (
        lookup_join(shares, centroids, "segment", "slot")
        .groupBy("client_id", "charges", "segment")
        .agg(sqrt(present_sq_dist + absent_sq_dist).alias("distance"))
    )


def _load_client_procedures(spark: SparkSession, source: Source) -> DataFrame:
    return (
        open_tables(spark, source).charges.select("client_id", "procedure_id").dropna()
    )


def _jaccard(a: Column, b: Column) -> Column:
    intersection_size = size(array_intersect(a, b))
    return intersection_size / (size(a) + size(b) - intersection_size)


def _with_feature_vector(profiles: DataFrame, num_features: int) -> DataFrame:
    """Materialize the profiles with their exact shares as a sparse `features` vector."""
    # No column function builds a sparse vector, so serialize its fields to JSON and parse them back.
    fields = f"named_struct('type', 0, 'size', {num_features}, 'indices', slot, 'values', share)"
    vector_json = to_json(struct(expr(fields).alias("features")))
    vector = from_json(vector_json, StructType().add("features", VectorUDT()))[
        "features"
    ]
    return materialize(profiles.withColumn("features", vector))


def _with_segment(profiles: DataFrame, max_segments: int, restarts: int) -> DataFrame:
    k = profiles.select("slot", "share").distinct().limit(max_segments).count()
    if k < 2:
        # This is 0 on every row; a literal could not serve as a join key.
        return profiles.withColumn("segment", pmod("client_id", lit(1)).cast("int"))
    estimators = (
        KMeans(k=k, seed=seed, predictionCol="segment") for seed in range(restarts)
    )
    best_model = min(
        (kmeans.fit(profiles) for kmeans in estimators),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(profiles)
