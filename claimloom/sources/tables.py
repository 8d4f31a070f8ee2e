"""A common interface for reading the ten billing tables from any source."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache
from typing import ClassVar, Protocol

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from claimloom.operators.joins import make_key_filter
from claimloom.session import warn_if_skew_join_disabled
from claimloom.sources import schemas
from claimloom.sources.schemas import SchemaError, Table
from claimloom.storage.folders import Location
from claimloom.storage.scratch import materialize


class TableReader(Protocol):
    """Protocol for reading billing tables from a data source."""

    live: ClassVar[bool]
    """Whether a table's rows can change between scans."""

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the table with its declared schema."""


@dataclass(frozen=True)
class ParquetFolderReader:
    """Reader for a folder with one Parquet file or subfolder per table, named `<table>.parquet`."""

    location: Location
    live: ClassVar[bool] = False

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        path = f"{os.fspath(self.location)}/{table.name}.parquet"
        try:
            actual_schema = spark.read.parquet(path).schema
        except AnalysisException as error:
            raise SchemaError(f"{table.name}: no Parquet table at {path}") from error
        # Validate first: reading with an explicit schema would fill missing columns with nulls.
        table.check(actual_schema)
        return spark.read.schema(table.schema).parquet(path)


@dataclass(frozen=True)
class InMemoryTableReader:
    """Reader for caller-supplied DataFrames, keyed by table name."""

    frames: Mapping[str, DataFrame]
    live: ClassVar[bool] = False

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        if table.name not in self.frames:
            raise SchemaError(f"{table.name}: no such table")
        table.check(self.frames[table.name].schema)
        return self.frames[table.name].select(*table.schema.names)


def _renamed_table_property(table: Table) -> property:
    return property(lambda tables: table.renamed(tables.raw(table)))


class BillingTables:
    """The billing tables with the library's column names, loaded and validated on first access.

    `ledger` may contain duplicate entries, `advice` and `diagnoses` have no primary key, and the
    other tables have unique IDs. `raw(table)` returns a table with its source column names.
    """

    charges = _renamed_table_property(schemas.CHARGES)
    ledger = _renamed_table_property(schemas.LEDGER)
    claims = _renamed_table_property(schemas.CLAIMS)
    advice = _renamed_table_property(schemas.ADVICE)
    diagnoses = _renamed_table_property(schemas.DIAGNOSES)
    labs = _renamed_table_property(schemas.LABS)
    payers = _renamed_table_property(schemas.PAYERS)
    financial_classes = _renamed_table_property(schemas.FINANCIAL_CLASSES)
    clients = _renamed_table_property(schemas.CLIENTS)
    providers = _renamed_table_property(schemas.PROVIDERS)

    def __init__(self, spark: SparkSession, load: Callable[[Table], DataFrame]):
        self._spark = spark
        self.raw = cache(load)

    def preload(self, tables: Sequence[Table] = schemas.TABLES) -> BillingTables:
        """Load tables concurrently to speed up jobs that need many of them."""
        with ThreadPoolExecutor(len(schemas.TABLES)) as pool:
            # Each thread needs its own copy of the caller's job group and other local properties.
            futures = [
                pool.submit(inheritable_thread_target(self._spark)(self.raw), table)
                for table in tables
            ]
        for future in futures:
            future.result()
        return self

    def with_rows(self, table: Table, df: DataFrame) -> BillingTables:
        """Return a copy with `table` replaced by `df`, which must use the library's column names."""
        raw_df = df.select(*table.names).toDF(*table.schema.names)
        return BillingTables(
            self._spark, lambda t: raw_df if t == table else self.raw(t)
        )

    def narrowed_to(self, ledger: DataFrame) -> BillingTables:
        """Prefilter the tables by a ledger batch's join keys to make joins with it cheaper.

        Charges, claims, advice and diagnoses keep the rows whose ID appears in the batch. For large
        batches they also keep unmatched rows, since exact filtering would need an extra shuffle.
        """
        filter_by_key = make_key_filter(ledger, exact=False)

        def load_filtered(table: Table) -> DataFrame:
            if table.names[0] not in schemas.LEDGER.names:
                return self.raw(table)
            return filter_by_key(table.renamed(self.raw(table)), table.names[0]).toDF(
                *table.schema.names
            )

        return BillingTables(self._spark, load_filtered)


Source = Location | TableReader | BillingTables


def resolve_reader(source: Location | TableReader) -> TableReader:
    """Wrap a path in a `ParquetFolderReader`, or return an existing reader unchanged."""
    return ParquetFolderReader(source) if isinstance(source, Location) else source


def open_tables(spark: SparkSession, source: Source) -> BillingTables:
    """Open the billing tables from a Parquet folder, a database or any other reader.

    A live source's tables are materialized to shared storage on first access, so the source is read
    once and every scan and task retry in a job sees the same rows.
    """
    if isinstance(source, BillingTables):
        return source
    warn_if_skew_join_disabled(spark)
    reader = resolve_reader(source)
    if reader.live:
        return BillingTables(
            spark, lambda table: materialize(reader.read(spark, table))
        )
    return BillingTables(spark, lambda table: reader.read(spark, table))
