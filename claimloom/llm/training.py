"""Training online learners on Spark by iterative parameter mixing.

Each epoch makes one pass over every shard, starting from the same parameters, and averages the
results (McDonald, Hall and Mann, "Distributed training strategies for the structured perceptron",
NAACL 2010). Sampling, sharding and ordering are all based on id hashes, so the model is
deterministic regardless of input partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

from claimloom.llm.tables import text_or_empty
from claimloom.llm.tasks import ship_library
from claimloom.storage.scratch import materialize

SHARDS = 8
VALUES_PER_SLICE = 2**14

Learner = Callable[[np.ndarray, pa.RecordBatch], None]


def sample_examples(
    documents: DataFrame, labels: DataFrame, limit: int, per_label: bool = False
) -> DataFrame:
    """Return a materialized sample of labelled documents: `doc_id`, `label` and full `text`.

    Ids in `labels` are hashed into `limit` buckets, overall or `per_label`, and one is sampled from
    each. Only sampled ids are broadcast, and only their texts are shuffled. Rows with a null id or
    label are dropped. If an id has several labels or texts, the minimum is used.
    """
    id_hash = xxhash64("doc_id")
    bucket_keys = [pmod(id_hash, lit(limit)), *(["label"] if per_label else [])]
    sampled_labels = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy(*bucket_keys)
        .agg(F.min(struct(id_hash, "doc_id", "label")).alias("first"))
        .select("first.doc_id", "first.label")
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    examples = texts.join(broadcast(sampled_labels), "doc_id").groupBy("doc_id")
    return materialize(
        examples.agg(F.min("label").alias("label"), F.min("text").alias("text"))
    )


def fit_by_parameter_mixing(
    examples: DataFrame,
    state: np.ndarray,
    update_state: Learner,
    epochs: int,
    step_rows: int,
) -> np.ndarray:
    """Train for `epochs` epochs and return the final state.

    `update_state` modifies the state in place from `step_rows` examples at a time. Only the
    averaged state is collected to the driver, regardless of the number of examples.
    """
    ship_library(examples.sparkSession)
    shards = (
        examples.repartitionById(SHARDS, pmod(F.hash("doc_id"), lit(SHARDS)))
        .sortWithinPartitions(xxhash64(lit("order"), "doc_id"))
        .select("label", col("text").cast("binary"))
        .persist()
    )
    try:
        for _ in range(epochs):
            state = _run_epoch(shards, state, update_state, step_rows)
    finally:
        shards.unpersist()
    return state


def _run_epoch(
    shards: DataFrame, state: np.ndarray, update_state: Learner, step_rows: int
) -> np.ndarray:
    broadcast_state = shards.sparkSession.sparkContext.broadcast(state)
    dtype = state.dtype

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = broadcast_state.value.copy()
        num_examples = 0
        for batch in batches:
            num_examples += len(batch)
            for offset in range(0, len(batch), step_rows):
                update_state(local_state, batch.slice(offset, step_rows))
        values = local_state.ravel()
        for offset in range(0, len(values) if num_examples else 0, VALUES_PER_SLICE):
            state_slice = values[offset : offset + VALUES_PER_SLICE]
            yield pa.record_batch(
                {
                    "first": [offset],
                    "seen": [num_examples],
                    "values": [state_slice.tobytes()],
                }
            )

    def average_slices(slices: pa.Table) -> pa.Table:
        slices = slices.sort_by([("seen", "ascending"), ("values", "ascending")])
        values = [
            np.frombuffer(buffer, dtype) for buffer in slices["values"].to_pylist()
        ]
        mean = np.average(values, axis=0, weights=slices["seen"]).astype(dtype)
        return pa.table({"first": slices["first"][:1], "values": [mean.tobytes()]})

    shard_states = shards.mapInArrow(
        train_shard, "first long, seen long, values binary"
    )
    means = (
        shard_states.groupBy("first")
        .applyInArrow(average_slices, "first long, values binary")
        .collect()
    )
    broadcast_state.unpersist()
    state_bytes = b"".join(values for _, values in sorted(means))
    return np.frombuffer(state_bytes, dtype).reshape(state.shape) if means else state
