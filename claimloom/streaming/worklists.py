"""Streaming worklists of charges and claims that need follow-up by billing staff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, make_dt_interval, when

from claimloom.functions import entry_types
from claimloom.functions.money import total
from claimloom.operators.joins import semi_join
from claimloom.plans.incremental import IncrementalLedger
from claimloom.sources.schemas import CLAIMS, LEDGER
from claimloom.sources.tables import Source, open_tables
from claimloom.storage.batches import BatchLog, KeyedTable
from claimloom.storage.folders import Location
from claimloom.storage.scratch import materialized
from claimloom.streaming.jobs import StreamJob


class UnremittedWorklist(StreamJob):
    """Tracks existing charges that have a payment but no remittance in the ledger stream.

    An entry classified as a payment adds its charge to the worklist. An entry classified as a
    remittance removes it permanently, regardless of arrival order.
    """

    def __init__(self, spark: SparkSession, source: Source, location: Location):
        super().__init__(spark, location)
        self._tables = open_tables(spark, source)
        self._ledger = IncrementalLedger(spark, self.folder / "entries")
        self._worklist = KeyedTable(
            self.folder / "worklist",
            "charge_id bigint, payments bigint, amount decimal(38,4), last_payment_id bigint",
            ["charge_id"],
        )

    def prepare(self, ledger_df: DataFrame) -> DataFrame:
        return ledger_df.filter(
            entry_types.has_payment_digit() | entry_types.has_remittance_digit()
        )

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        entries_df = self._ledger.load(batch_id, batch_df)
        # Counting a remittance as a payment is safe: it tombstones the charge, hiding its totals.
        increments_df = entries_df.select(
            "charge_id",
            lit(1).alias("payments"),
            "amount",
            col("entry_id").alias("last_payment_id"),
            entry_types.has_remittance_digit().alias("deleted"),
        )
        changes_df = (
            increments_df.unionByName(
                self._worklist.latest(among=entries_df).drop("batch")
            )
            .groupBy("charge_id")
            .agg(
                F.sum("payments").alias("payments"),
                total("amount").alias("amount"),
                F.max("last_payment_id").alias("last_payment_id"),
                bool_or("deleted").alias("deleted"),
            )
            .join(self._tables.narrowed_to(entries_df).charges, "charge_id", "semi")
        )
        self._worklist.append(batch_id, changes_df)

    def result(self) -> DataFrame:
        return self._worklist.current().drop("batch")


class OverdueClaims(StreamJob):
    """Alerts on claims with no payer response by `due`, using the claims and ledger streams.

    Uses event time (the latest posting seen in the ledger), not processing time. A late-arriving
    response that was posted on time retracts the alert. Each batch re-evaluates only the claims
    that it references or that become due as it advances event time.
    """

    feeds = (CLAIMS, LEDGER)

    def __init__(
        self, spark: SparkSession, location: Location, *, days_allowed: int = 45
    ):
        super().__init__(spark, location)
        self._allowed = make_dt_interval(lit(days_allowed))
        self._clock = BatchLog(self.folder / "clock", "latest_posting timestamp_ntz")
        alert_schema = "claim_id bigint, payer_id bigint, due timestamp_ntz"
        self._claims = BatchLog(
            self.folder / "claims", f"{alert_schema}, first_answer timestamp_ntz"
        )
        self._alerts = KeyedTable(self.folder / "alerts", alert_schema, ["claim_id"])

    def prepare(self, claims_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
        submitted_df = claims_df.filter(col("payer_id").isNotNull())
        return submitted_df.unionByName(ledger_df, allowMissingColumns=True).select(
            "claim_id",
            "payer_id",
            (col("submitted_date") + self._allowed).alias("due"),
            when(entry_types.is_payer_response(), col("post_date")).alias(
                "first_answer"
            ),
            "post_date",
        )

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        self._claims.append(
            batch_id,
            _aggregate_by_claim(batch_df.dropna("all", subset=["due", "first_answer"])),
        )
        self._clock.append(
            batch_id, batch_df.agg(F.max("post_date").alias("latest_posting"))
        )

        postings_df = self._clock.read()
        events_df = self._claims.read()
        due = col("due")
        event_time = postings_df.select(F.max("latest_posting")).scalar()
        previous_event_time = (
            postings_df.filter(col("batch") < batch_id)
            .select(F.max("latest_posting"))
            .scalar()
        )
        was_due = coalesce(due < previous_event_time, lit(False))
        responded_on_time = coalesce(col("first_answer") <= due, lit(False))
        affected_df = events_df.filter(
            (col("batch") == batch_id) | ((due < event_time) & ~was_due)
        )
        with materialized(affected_df.select("claim_id")) as claim_ids_df:
            claims_df = _aggregate_by_claim(
                semi_join(events_df, claim_ids_df, "claim_id")
            )
            changes_df = claims_df.filter(
                (due < event_time) & (was_due | ~responded_on_time)
            )
            self._alerts.append(
                batch_id, changes_df.withColumn("deleted", responded_on_time)
            )

    def result(self) -> DataFrame:
        return self._alerts.current().drop("batch")


def _aggregate_by_claim(events_df: DataFrame) -> DataFrame:
    min_exprs = [
        F.min(name).alias(name) for name in ("payer_id", "due", "first_answer")
    ]
    return events_df.groupBy("claim_id").agg(*min_exprs)
