"""Gradient-boosted trees for binary classification, trained and scored with DataFrame operations.

Each tree level takes one aggregation of gradients by node, feature and value, using the split
gain of Chen and Guestrin ("XGBoost: a scalable tree boosting system", KDD 2016). The model is a sum
of CASE expressions, so scoring runs in generated code with no vectors, UDFs or Python.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, posexplode, rint, when

from claimloom.storage.scratch import materialized

MAX_VALUE = 255
L2 = 1.0
MIN_LEAF_WEIGHT = 1.0
# Sum gradients as fixed-point integers (millionths) so summation order cannot change a split.
UNIT = 10**6


@dataclass
class Node:
    """A tree node: a leaf, or a split that sends rows with `feature <= threshold` to the left."""

    gradient: float = 0.0
    weight: float = 0.0
    feature: str | None = None
    threshold: int = 0
    children: tuple[Node, ...] = ()

    @property
    def step(self) -> float:
        return -self.gradient / (self.weight + L2)

    @property
    def merit(self) -> float:
        return self.gradient**2 / (self.weight + L2)

    def leaves(self) -> list[Node]:
        return [leaf for child in self.children for leaf in child.leaves()] or [self]

    def sql(self, leaf_values: Sequence[object]) -> str:
        """Build a SQL expression that maps each row to its leaf's entry in `leaf_values`."""
        if not self.children:
            return str(leaf_values[0])
        left, right = self.children
        n_left = len(left.leaves())
        branches = f"THEN {left.sql(leaf_values[:n_left])} ELSE {right.sql(leaf_values[n_left:])}"
        return f"CASE WHEN `{self.feature}` <= {self.threshold} {branches} END"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values, scaled by `rate`, sum to the log-odds of label 1."""

    trees: tuple[Node, ...]
    rate: float

    def probability(self) -> Column:
        """Return the predicted probability of label 1 from each row's feature columns."""
        terms = [
            t.sql([f"{self.rate * leaf.step}D" for leaf in t.leaves()])
            for t in self.trees
        ]
        return expr(f"1 / (1 + exp(-({' + '.join(terms) or '0D'})))")


def fit_trees(
    train_df: DataFrame, features: Sequence[str], trees: int, depth: int, rate: float
) -> BoostedTrees:
    """Fit boosted trees to `label` (0 or 1) using logistic loss and balanced class weights.

    Features must be integers and are clipped to [0, `MAX_VALUE`], which bounds the histograms
    collected to the driver. With no training rows, the model predicts a probability of 0.5.
    """
    clipped_cols = [
        expr(f"least(greatest(`{n}`, 0), {MAX_VALUE})").alias(n) for n in features
    ]
    model = BoostedTrees((), rate)
    with materialized(train_df.groupBy("label", *clipped_cols).count()) as counts_df:
        class_counts = dict(counts_df.groupBy("label").sum("count").collect())
        if not class_counts:
            return model
        class_size = when(col("label") == 1, class_counts.get(1)).otherwise(
            class_counts.get(0)
        )
        weight = (
            col("count")
            / class_size
            * (sum(class_counts.values()) / len(class_counts) * UNIT)
        )
        for _ in range(trees):
            p = col("probability")
            gradients_df = counts_df.withColumn(
                "probability", model.probability()
            ).select(
                *features,
                rint(weight * (p - col("label"))).cast("long").alias("gradient"),
                rint(weight * p * (1 - p)).cast("long").alias("weight"),
            )
            model = BoostedTrees(
                (*model.trees, _grow_tree(gradients_df, features, depth)), rate
            )
    return model


def _grow_tree(gradients_df: DataFrame, features: Sequence[str], depth: int) -> Node:
    root = Node()
    for _ in range(depth):
        leaves = root.leaves()
        histogram_df = (
            gradients_df.withColumn("leaf", expr(root.sql(range(len(leaves)))))
            .select("leaf", posexplode(array(*features)), "gradient", "weight")
            .groupBy("leaf", "pos", "col")
            .sum("gradient", "weight")
        )
        histograms = defaultdict(lambda: defaultdict(list))
        for leaf, feature, value, gradient, hessian in sorted(histogram_df.collect()):
            histograms[leaf][features[feature]].append(
                (value, gradient / UNIT, hessian / UNIT)
            )
        for leaf, feature_histograms in histograms.items():
            _split_leaf(leaves[leaf], feature_histograms)
        if len(root.leaves()) == len(leaves):
            break
    return root


def _split_leaf(
    leaf: Node, histograms: dict[str, list[tuple[int, float, float]]]
) -> None:
    """Apply the split with the highest positive gain, if any. Ties go to the first candidate."""
    _, leaf.gradient, leaf.weight = map(sum, zip(*next(iter(histograms.values()))))
    best = leaf.merit
    for feature, histogram in histograms.items():
        left = Node()
        for value, gradient, hessian in histogram:
            left = Node(left.gradient + gradient, left.weight + hessian)
            right = Node(leaf.gradient - left.gradient, leaf.weight - left.weight)
            if (
                min(left.weight, right.weight) >= MIN_LEAF_WEIGHT
                and left.merit + right.merit > best
            ):
                best = left.merit + right.merit
                leaf.feature, leaf.threshold, leaf.children = (
                    feature,
                    value,
                    (left, right),
                )
