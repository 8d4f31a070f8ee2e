"""A robust additive model over categorical columns, stored as one readable table per factor.

It is fitted with one sweep of Tukey's median polish: for each factor in turn, a level's effect is
the median residual after the earlier factors. Medians minimize absolute error and are robust to
outliers such as duplicate payments or stale claims.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, percentile_approx

from claimloom.operators.joins import lookup_join
from claimloom.storage.folders import Folder, replacing

Factor = tuple[str, ...]

MEDIAN_ACCURACY = 1_000

# Pseudo-count of zero-effect rows used to shrink each level's effect toward zero.
PRIOR_ROWS = 1


def fit_effects(
    df: DataFrame, target: str, factors: Sequence[Factor], folder: Folder
) -> None:
    """Fit the intercept and then the factors, coarsest first, and write the effects to `folder`."""
    df = df.withColumn("prediction", lit(0.0))
    median_residual = percentile_approx(
        col(target) - col("prediction"), 0.5, MEDIAN_ACCURACY
    )
    shrunk_effect = median_residual * count("*") / (count("*") + PRIOR_ROWS)
    with replacing(folder) as staging:
        for factor in [(), *factors]:
            effects = df.groupBy(*factor).agg(
                (shrunk_effect if factor else median_residual).alias("effect")
            )
            effects.write.parquet(_effect_table_path(staging, factor))
            df = _with_effect(df, factor, staging)


def with_prediction(
    df: DataFrame, factors: Sequence[Factor], folder: Folder
) -> DataFrame:
    """Add the saved model's `prediction`. Levels unseen in training have no effect."""
    df = df.withColumn("prediction", lit(0.0))
    for factor in [(), *factors]:
        df = _with_effect(df, factor, folder)
    return df


def _with_effect(df: DataFrame, factor: Factor, folder: Folder) -> DataFrame:
    schema = df.select(*factor, col("prediction").alias("effect")).schema
    effects = folder.spark.read.schema(schema).parquet(
        _effect_table_path(folder, factor)
    )
    if factor:
        df = lookup_join(df, effects, *factor, match_null=True)
    else:
        df = df.withColumn("effect", effects.scalar())
    updated_prediction = col("prediction") + coalesce("effect", lit(0.0))
    return df.withColumn("prediction", updated_prediction).drop("effect")


def _effect_table_path(folder: Folder, factor: Factor) -> str:
    return f"{folder.path}/{'-'.join(factor) or 'overall'}"
