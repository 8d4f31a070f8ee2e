"""Streaming aggregations of ledger postings for the daily close and deposit reconciliation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
    when,
)

from claimloom.functions import entry_types
from claimloom.functions.dates import (
    to_calendar_date,
    to_timestamp_ntz,
    seconds_between,
)
from claimloom.functions.money import total
from claimloom.operators.joins import lookup_join, semi_join
from claimloom.operators.ledger import with_payer
from claimloom.plans.incremental import IncrementalLedger
from claimloom.sources.tables import Source, open_tables
from claimloom.storage.batches import KeyedTable
from claimloom.storage.folders import Location
from claimloom.storage.scratch import materialized
from claimloom.streaming.jobs import StreamJob


class DailyPostings(StreamJob):
    """Aggregates the ledger stream by posting day, financial class and entry type.

    A backdated entry updates the total for its posting day.
    """

    def __init__(self, spark: SparkSession, source: Source, location: Location):
        super().__init__(spark, location)
        self._tables = open_tables(spark, source)
        self._ledger = IncrementalLedger(spark, self.folder / "entries")
        self._totals = KeyedTable(
            self.folder / "totals",
            "post_day date, class_id bigint, type_id int, entries bigint, amount decimal(38,4)",
            ["post_day", "class_id", "type_id"],
        )

    def prepare(self, ledger_df: DataFrame) -> DataFrame:
        return ledger_df.filter(col("post_date").isNotNull())

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        entries_df = self._ledger.load(batch_id, batch_df)
        claims_df = self._tables.narrowed_to(entries_df).claims
        increments_df = lookup_join(
            lookup_join(entries_df, claims_df, "claim_id"),
            self._tables.payers,
            "payer_id",
        ).select(
            to_calendar_date("post_date").alias("post_day"),
            "class_id",
            "type_id",
            lit(1).alias("entries"),
            "amount",
            lit(batch_id).alias("batch"),
        )
        totals_df = (
            increments_df.unionByName(self._totals.current())
            .groupBy(*self._totals.keys)
            .agg(
                F.sum("entries").alias("entries"),
                total("amount").alias("amount"),
                F.max("batch").alias("batch"),
            )
        )
        self._totals.merge(batch_id, totals_df.filter(col("batch") == batch_id))

    def result(self) -> DataFrame:
        return self._totals.current().drop("batch")


class PostingBatches(StreamJob):
    """Sessionizes each payer's payments and remittances from the ledger stream. A gap longer than
    `gap_minutes` starts a new session. A late entry can extend a session or merge two sessions.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        location: Location,
        *,
        gap_minutes: int = 30,
    ):
        super().__init__(spark, location)
        self._gap_seconds = gap_minutes * 60
        self._tables = open_tables(spark, source)
        self._ledger = IncrementalLedger(spark, self.folder / "entries")
        self._runs = KeyedTable(
            self.folder / "runs",
            "payer_id bigint, batch_start timestamp_ntz, batch_end timestamp_ntz, entries bigint,"
            " cash decimal(38,4)",
            ["payer_id", "batch_start"],
        )

    def prepare(self, ledger_df: DataFrame) -> DataFrame:
        return ledger_df.filter(
            entry_types.is_payer_response() & col("post_date").isNotNull()
        )

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        with (
            materialized(
                self._slots(self._ledger.load(batch_id, batch_df))
            ) as slots_df,
            materialized(self._keys_near(slots_df)) as keys_df,
            materialized(
                self._in_changed_runs(slots_df, self._runs.current(among=keys_df))
            ) as intervals_df,
        ):
            sessions_df = intervals_df.groupBy(
                "payer_id", col("run_start").alias("batch_start")
            ).agg(
                F.max("batch_end").alias("batch_end"),
                F.sum("entries").alias("entries"),
                total("cash").alias("cash"),
            )
            superseded_df = intervals_df.filter(
                ~col("is_new") & (col("batch_start") > col("run_start"))
            )
            self._runs.merge(batch_id, sessions_df, deletes=superseded_df)

    def result(self) -> DataFrame:
        return self._runs.current().drop("batch")

    def _slots(self, entries_df: DataFrame) -> DataFrame:
        """Pre-aggregate entries by payer and time slot.

        Slots are as long as the session gap, so all entries in a slot belong to one session. This
        leaves a few dozen rows per payer per day at any volume, keeping window partitions small.
        """
        claims_df = self._tables.narrowed_to(entries_df).claims
        return (
            with_payer(entries_df, claims_df)
            .groupBy("payer_id", self._slot("post_date").alias("slot"))
            .agg(
                F.min("post_date").alias("batch_start"),
                F.max("post_date").alias("batch_end"),
                count("*").alias("entries"),
                total(-col("amount"), entry_types.is_payer_cash()).alias("cash"),
            )
        )

    def _slot(self, timestamp_col: str) -> Column:
        epoch_seconds = seconds_between(
            to_timestamp_ntz(date(1970, 1, 1)), col(timestamp_col)
        )
        return floor(epoch_seconds / self._gap_seconds).cast("bigint")

    def _keys_near(self, slots_df: DataFrame) -> DataFrame:
        """Return the keys of stored sessions in or adjacent to the slots. Only these can change."""
        slot_range = sequence(
            self._slot("batch_start") - 1, self._slot("batch_end") + 1
        )
        versions_df = self._runs.read().select(
            *self._runs.keys, explode(slot_range).alias("slot")
        )
        return (
            semi_join(versions_df, slots_df, "payer_id", "slot").drop("slot").distinct()
        )

    def _in_changed_runs(
        self, slots_df: DataFrame, sessions_df: DataFrame
    ) -> DataFrame:
        """Return the new slots and the stored sessions they merge with.

        Each row's `run_start` is the start time of its merged session.
        """
        intervals_df = slots_df.unionByName(sessions_df, allowMissingColumns=True)
        intervals_df = intervals_df.withColumn("is_new", col("slot").isNotNull())
        payer_window = Window.partitionBy("payer_id").orderBy("batch_start", "is_new")
        max_prior_end = F.max("batch_end").over(
            payer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = (
            seconds_between(max_prior_end, col("batch_start")) <= self._gap_seconds
        )
        session_window = Window.partitionBy("payer_id", "run_start")
        return (
            intervals_df.withColumn(
                "opens", when(is_within_gap, None).otherwise(col("batch_start"))
            )
            .withColumn("run_start", F.max("opens").over(payer_window))
            .withColumn("changed", bool_or("is_new").over(session_window))
            .filter("changed")
        )
