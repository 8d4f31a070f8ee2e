"""Predict the risk that a payer denies a claim line."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from claimloom.functions import entry_types
from claimloom.functions.dates import to_timestamp_ntz
from claimloom.functions.text import run_together
from claimloom.operators.claims import claim_lines
from claimloom.operators.joins import lookup_join
from claimloom.periods import LAST_CLOSE_DATE
from claimloom.sources.tables import BillingTables, Source, open_tables
from claimloom.storage.folders import Location, replacing
from claimloom.storage.scratch import materialize, resolve_output_folder

# Features available at claim submission time.
FEATURE_COLUMNS = ("payer_id", "class_id", "procedure_id", "has_diagnosis")

# Precision of the Gaussian prior on each log-odds coefficient (L2 regularization). It shrinks rare
# payers and procedures toward the average, and has less effect as their line counts grow.
PRIOR_PRECISION = 3.0


def denial_risk_model(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = LAST_CLOSE_DATE,
    output: Location | None = None,
) -> DataFrame:
    """Return the outcome and predicted `risk` of adjudicated lines submitted on or after `cutoff`.

    A logistic regression is trained on the earlier lines, saved, and reloaded for scoring.
    """
    lines = materialize(get_adjudicated_lines(open_tables(spark, source)))
    before_cutoff = col("submitted_date") < to_timestamp_ntz(cutoff)
    folder = resolve_output_folder(spark, output) / "denial_model"
    with replacing(folder) as staging:
        fit_denial_model(lines.filter(before_cutoff)).save(staging.path)
    scored = score_denials(
        PipelineModel.load(folder.path), lines.filter(~before_cutoff)
    )
    return scored.select("charge_id", "claim_id", "denied", "risk")


def get_adjudicated_lines(tables: BillingTables) -> DataFrame:
    """Return the paid or `denied` claim lines with their submission date and features."""
    diagnosed = tables.diagnoses.select(
        "charge_id", lit(True).alias("has_diagnosis")
    ).distinct()
    lines = claim_lines(
        tables.ledger.filter(entry_types.is_payer_response()), tables.claims
    )
    lines = lines.filter(col("is_paid") | col("is_denied"))
    lines = lookup_join(
        lines, tables.charges.join(diagnosed, "charge_id", "left"), "charge_id"
    )
    return lookup_join(lines, tables.payers, "payer_id").select(
        "charge_id",
        "claim_id",
        "submitted_date",
        col("is_denied").alias("denied"),
        *FEATURE_COLUMNS,
    )


def fit_denial_model(lines: DataFrame) -> PipelineModel:
    """Fit the denial model on lines pre-aggregated by features and label.

    This bounds the data read in each optimizer iteration by payers times procedures rather than by
    the size of the ledger.
    """
    counts = _with_tokens(lines.groupBy(*FEATURE_COLUMNS, "denied").count()).select(
        "tokens", col("denied").cast("double").alias("label"), "count"
    )
    # One pseudo-observation per class keeps the odds finite if the training data has only one class.
    prior = lines.sparkSession.range(0, 2, 1, 1).select(
        array(lit("prior")), "id", lit(1)
    )
    counts = materialize(counts.union(prior))
    regression = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_PRECISION / counts.agg(F.sum("count")).first()[0],
        standardization=False,
    )
    one_hot = CountVectorizer(inputCol="tokens", outputCol="features")
    return Pipeline(stages=[one_hot, regression]).fit(counts)


def score_denials(model: PipelineModel, lines: DataFrame) -> DataFrame:
    """Add the denial probability as `risk`. Feature values unseen in training have no effect."""
    risk = vector_to_array(col("probability"))[1].alias("risk")
    return model.transform(_with_tokens(lines)).select(*lines.columns, risk)


def _with_tokens(lines: DataFrame) -> DataFrame:
    tokens = [
        run_together(lit(f"{name}="), col(name).cast("string"))
        for name in FEATURE_COLUMNS
    ]
    return lines.withColumn("tokens", array(*tokens))
