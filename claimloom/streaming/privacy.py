"""Streaming job that publishes charges with pseudonymized client names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators.joins import lookup_join, semi_join
from claimloom.plans.incremental import PseudonymRegistry
from claimloom.sources.schemas import CHARGES
from claimloom.sources.tables import Source, open_tables
from claimloom.storage.batches import BatchLog
from claimloom.storage.folders import Location
from claimloom.streaming.jobs import StreamJob


class PseudonymizedCharges(StreamJob):
    """Appends the charges stream with stable pseudonyms in place of client names.

    Share only the `charges` subdirectory. The sibling `registry` contains the real names.
    """

    feeds = (CHARGES,)

    def __init__(self, spark: SparkSession, source: Source, location: Location):
        super().__init__(spark, location)
        self._tables = open_tables(spark, source)
        self._registry = PseudonymRegistry(spark, self.folder / "registry")
        self._charges = BatchLog(
            self.folder / "charges",
            "charge_id bigint, cpt_code string, service_date timestamp_ntz, client_id bigint,"
            " client string",
        )

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        clients_df = semi_join(self._tables.clients, batch_df, "client_id")
        named_charges_df = lookup_join(
            batch_df,
            clients_df.selectExpr("client_id", "name AS original"),
            "client_id",
        )
        # Register pseudonyms before publishing any rows so a replayed batch reuses the same ones.
        self._registry.register(batch_id, named_charges_df, "original")
        pseudonyms_df = self._registry.read().selectExpr(
            "original", "pseudonym AS client"
        )
        self._charges.append(
            batch_id,
            lookup_join(named_charges_df, pseudonyms_df, "original", match_null=True),
        )

    def result(self) -> DataFrame:
        return self._charges.read().drop("batch")
