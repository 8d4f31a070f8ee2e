"""Incremental tables, updated one batch at a time by a scheduled job or a stream.

Batch ids must be consecutive. Writes are idempotent: a committed batch is skipped, and an
interrupted batch is completed by retrying it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from claimloom.functions.dates import truncate_date
from claimloom.functions.money import total
from claimloom.operators import extract
from claimloom.operators.joins import prefilter_by_keys, lookup_join, make_key_filter
from claimloom.operators.ledger import unseen_entries
from claimloom.operators.pseudonyms import COMPANY, with_pseudonym
from claimloom.sources import schemas
from claimloom.sources.tables import Source, open_tables
from claimloom.storage.batches import BatchLog, KeyedTable
from claimloom.storage.folders import Folder, Location, creating
from claimloom.storage.scratch import materialized

_SUMMARY_SCHEMA = """
    match_key string, charge_id bigint, cpt_code string, diagnosis_code string,
    client_id bigint, provider_id bigint, remitted boolean,
    bill_entry_id bigint, bill_payer_id bigint, bill_submitted_date timestamp_ntz,
    payment_entry_id bigint, payment_post_date timestamp_ntz,
    payment_payer_id bigint, payment_submitted_date timestamp_ntz,
    answer_entry_id bigint, answer_post_date timestamp_ntz, answer_remittance_id bigint
"""


class IncrementalLedger:
    """A ledger table that deduplicates entries within and across deliveries."""

    def __init__(self, spark: SparkSession, location: Location):
        self._entries = BatchLog(Folder(spark, location), schemas.LEDGER.columns)

    def load(self, delivery_id: int, ledger: DataFrame) -> DataFrame:
        """Append a delivery's new entries and return them."""
        if not self._entries.has(delivery_id):
            with unseen_entries(ledger, self._entries.read()) as new_entries:
                self._entries.append(delivery_id, new_entries)
        return self._entries.read_batch(delivery_id).drop("batch")

    def read(self) -> DataFrame:
        """Return all entries, each with the `first_delivery` it appeared in."""
        first_delivery = col("batch").cast("int")
        return (
            self._entries.read()
            .withColumn("first_delivery", first_delivery)
            .drop("batch")
        )

    def monthly_totals(self) -> DataFrame:
        """Compute control totals per posting month and delivery."""
        month = truncate_date("month", "post_date").alias("post_month")
        return (
            self.read()
            .groupBy(month, "first_delivery")
            .agg(
                count("*").alias("entries"),
                total("amount").alias("amount"),
                F.max("entry_id").alias("max_entry_id"),
            )
        )


class PseudonymRegistry:
    """An append-only mapping to stable pseudonyms. It contains real names, so keep it private."""

    def __init__(
        self, spark: SparkSession, location: Location, fake_type: str = COMPANY
    ):
        self._fake_type = fake_type
        self._names = BatchLog(
            Folder(spark, location),
            "original string, base_name string, number int, pseudonym string",
        )

    def register(self, run_id: int, df: DataFrame, column: str) -> None:
        """Assign a pseudonym to each unregistered value in `column`, including null."""
        registered = self._names.read()
        values = df.select(col(column).alias("original")).distinct()
        new_values = lookup_join(
            values,
            registered.select("original"),
            "original",
            how="anti",
            match_null=True,
        )
        self._names.append(
            run_id, with_pseudonym(new_values, lit(self._fake_type), taken=registered)
        )

    def read(self) -> DataFrame:
        """Return each `original` value with the `first_run` it appeared in and its `pseudonym`."""
        first_run = col("batch").cast("int").alias("first_run")
        return self._names.read().select("original", first_run, "pseudonym")


class IncrementalExtract:
    """The claims extract, updated per ledger batch. The other nine tables must not change.

    Per-batch charge and remittance summaries are stored alongside the extract rows. Each batch
    recomputes only the affected keys, using those summaries instead of rereading earlier entries,
    and writes only the changed rows.
    """

    def __init__(self, spark: SparkSession, source: Source, location: Location):
        self._folder = folder = Folder(spark, location)
        self._tables = open_tables(spark, source).preload()
        self._summaries = BatchLog(folder / "summaries", _SUMMARY_SCHEMA)
        self._codes = BatchLog(
            folder / "codes",
            "remittance_id bigint, entry_id bigint, code string, count bigint",
        )
        self._rows = KeyedTable(
            folder / "rows",
            f"match_key string, {extract.EXTRACT_SCHEMA.toDDL()}",
            ["match_key"],
        )

    def merge(self, batch_id: int, ledger: DataFrame) -> None:
        """Merge a batch of ledger rows, which may duplicate entries from earlier batches."""
        if self._rows.has(batch_id):
            return
        self._store_facts(batch_id, ledger)
        with materialized(self._touched_keys(batch_id)) as affected_keys:
            # False positives are safe: they pass the filter in both tables and produce no diff.
            key_filter = make_key_filter(affected_keys, exact=False)
            summaries = key_filter(self._summaries.read().drop("batch"), "match_key")
            current_df = self._rows.current_of(
                key_filter(self._rows.read(), "match_key")
            )
            with materialized(extract.build_bills_from_summaries(summaries)) as bills:
                self._rows.append(
                    batch_id, _diff_extract_rows(current_df, self._completed(bills))
                )

    def read(self) -> DataFrame:
        """Return the current extract with `match_key` and the last-modified batch, `changed_in`."""
        changed_in = col("batch").cast("int")
        return self._rows.current().withColumn("changed_in", changed_in).drop("batch")

    def _store_facts(self, batch_id: int, ledger: DataFrame) -> None:
        summaries, codes = extract.summarize_ledger(
            self._tables.narrowed_to(ledger), ledger
        )
        self._codes.append(batch_id, codes)
        self._summaries.append(batch_id, summaries)

    def _touched_keys(self, batch_id: int) -> DataFrame:
        prior_summaries = self._summaries.read().filter(col("batch") < batch_id)
        summaries = self._summaries.read_batch(batch_id)
        codes = self._codes.read_batch(batch_id)
        return extract.get_affected_keys(prior_summaries, summaries, codes)

    def _completed(self, bills: DataFrame) -> DataFrame:
        """Enrich bills with their advice lists and party labels."""
        remittance_ids = bills.selectExpr("answer_remittance_id AS remittance_id")
        codes = prefilter_by_keys(self._codes.read(), remittance_ids, "remittance_id")
        key_filter = make_key_filter(bills, exact=False)
        parties = {
            party: key_filter(df, f"{party}_id") for party, df in self._parties.items()
        }
        # Deduplicate: an entry delivered in several batches has its codes stored once per batch.
        codes = codes.drop("batch").distinct()
        return extract.assemble_extract(bills, codes, parties, self._small_parties)

    @cached_property
    def _small_parties(self) -> set[str]:
        return extract.find_broadcastable_parties(self._tables)

    @cached_property
    def _parties(self) -> dict[str, DataFrame]:
        """Label tables for all parties, computed and persisted during the first batch."""
        parties = {}
        for party, df in extract.build_party_labels(self._tables).items():
            folder = self._folder / f"{party}_labels"
            if not folder.exists():
                with creating(folder) as staging_folder:
                    df.write.parquet(staging_folder.path)
            parties[party] = folder.spark.read.schema(df.schema).parquet(folder.path)
        return parties


def _diff_extract_rows(current_df: DataFrame, updated_df: DataFrame) -> DataFrame:
    """Return changed rows by `match_key`, setting `deleted` for keys missing from `updated_df`."""
    row_struct = struct(*extract.EXTRACT_COLUMNS)
    return (
        current_df.select("match_key", row_struct.alias("old"))
        .join(
            updated_df.select("match_key", row_struct.alias("new")), "match_key", "full"
        )
        .filter(~col("old").eqNullSafe(col("new")))
        .select("match_key", "new.*", col("new").isNull().alias("deleted"))
    )
