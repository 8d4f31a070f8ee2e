"""Streaming jobs for the ledger, remittance advice and claims extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimloom.operators.advice import filter_coded_advice, with_entry
from claimloom.operators.extract import EXTRACT_COLUMNS
from claimloom.operators.joins import prefilter_by_keys, lookup_join, semi_join
from claimloom.operators.ledger import get_keyed_charges, unseen_entries, with_charge
from claimloom.plans.incremental import IncrementalExtract, IncrementalLedger
from claimloom.sources.schemas import ADVICE, LEDGER
from claimloom.sources.tables import Source, open_tables
from claimloom.storage.batches import BatchLog
from claimloom.storage.folders import Folder, Location
from claimloom.storage.scratch import materialized
from claimloom.streaming.jobs import StreamJob


class LiveLedger(StreamJob):
    """Deduplicates the ledger stream and appends each entry with its charge key and payer."""

    def __init__(self, spark: SparkSession, source: Source, location: Location):
        super().__init__(spark, location)
        self._tables = open_tables(spark, source)
        self._entries = BatchLog(
            self.folder / "entries",
            "transaction_id bigint, type_id int, amount decimal(19,4), post_date timestamp_ntz,"
            " charge_id bigint, cpt_code string, charge_key string, payer_id bigint,"
            " submitted_date timestamp_ntz",
        )

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        tables = self._tables.narrowed_to(batch_df)
        existing_df = self.result().withColumnRenamed("transaction_id", "entry_id")
        with unseen_entries(batch_df, existing_df) as new_df:
            entries_df = with_charge(
                lookup_join(new_df, tables.claims, "claim_id"),
                get_keyed_charges(tables),
            )
            self._entries.append(
                batch_id, entries_df.withColumnRenamed("entry_id", "transaction_id")
            )

    def result(self) -> DataFrame:
        return self._entries.read().drop("batch")


class LiveExtract(StreamJob):
    """Incrementally updates the claims extract from the ledger stream."""

    def __init__(self, spark: SparkSession, source: Source, location: Location):
        super().__init__(spark, location)
        self._extract = IncrementalExtract(spark, source, self.folder / "extract")

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        self._extract.merge(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._extract.read().select(*EXTRACT_COLUMNS)


class AdviceMatching(StreamJob):
    """Joins the remittance advice stream to the ledger stream, regardless of arrival order.

    A stream-stream join without a watermark would keep both streams in state indefinitely and send
    all advice for an entry to one task. This job buffers only advice still waiting for its entry.
    """

    feeds = (ADVICE, LEDGER)

    def __init__(self, spark: SparkSession, location: Location):
        super().__init__(spark, location)
        self._ledger = IncrementalLedger(spark, self.folder / "entries")
        self._matches = BatchLog(
            self.folder / "matches",
            "transaction_id bigint, charge_id bigint, type_id int, post_date timestamp_ntz,"
            " remittance_id bigint, code string, sequence int",
        )
        self._early = _PendingAdviceBuffer(self.folder / "early_advice", self._matches)

    def prepare(self, advice_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
        return filter_coded_advice(advice_df).unionByName(
            ledger_df, allowMissingColumns=True
        )

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        is_advice = col("code").isNotNull()
        advice_df = batch_df.filter(is_advice).select(*ADVICE.names)
        new_entries_df = self._ledger.load(batch_id, batch_df.filter(~is_advice))
        buffered_df = prefilter_by_keys(
            self._early.read().filter(col("batch") < batch_id),
            new_entries_df,
            "entry_id",
        )
        pending_df = advice_df.withColumn("batch", lit(batch_id)).unionByName(
            buffered_df
        )

        entry_batch_id = col("first_delivery")
        is_new_advice = col("batch") == batch_id
        entries_df = self._ledger.read().drop("amount", "claim_id")
        prior_entries_df = prefilter_by_keys(
            entries_df.filter(entry_batch_id < batch_id), advice_df, "entry_id"
        )
        entries_df = prior_entries_df.unionByName(
            entries_df.filter(entry_batch_id == batch_id)
        )

        # An entry is new in exactly one batch, so buffered advice cannot be matched twice.
        joined_df = with_entry(pending_df, entries_df, how="left").filter(
            is_new_advice | (entry_batch_id == batch_id)
        )
        with materialized(joined_df) as materialized_df:
            self._early.append(
                batch_id, materialized_df.filter(entry_batch_id.isNull())
            )
            matched_df = materialized_df.filter(entry_batch_id.isNotNull())
            self._matches.append(
                batch_id, matched_df.withColumnRenamed("entry_id", "transaction_id")
            )

    def result(self) -> DataFrame:
        return self._matches.read().drop("batch")


class _PendingAdviceBuffer(BatchLog):
    """Buffers advice that arrived before its entry. Compaction removes rows once they are matched."""

    fan_in = 4

    def __init__(self, folder: Folder, matches: BatchLog):
        super().__init__(folder, ADVICE.columns)
        self._matches = matches

    def _still_needed(self, advice_df: DataFrame) -> DataFrame:
        matched_ids_df = self._matches.read().selectExpr("transaction_id AS entry_id")
        return with_entry(
            advice_df,
            semi_join(matched_ids_df, advice_df, "entry_id").distinct(),
            how="anti",
        )
