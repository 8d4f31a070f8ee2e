"""Tests for exports, restarts, imports and snapshots, using synthetic errors and corrupt rows."""

import csv
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from claimloom.operators.extract import EXTRACT_COLUMNS
from claimloom.plans.delivery import export_extract_by_payer, import_extract
from claimloom.sources import schemas
from claimloom.sources.snapshot import (
    IncompleteSnapshotError,
    create_snapshot,
    open_snapshot,
)
from claimloom.sources.tables import (
    InMemoryTableReader,
    ParquetFolderReader,
    open_tables,
)
from tests.support import (
    query_duckdb,
    day,
    collect_sorted_rows,
    collect_records,
    settings,
    write_tables,
)

SPARK_ERRORS = (PySparkException, Py4JJavaError)


class FailingSource:
    """Parquet source that raises the given errors, one per read of `table`, then succeeds."""

    live = False

    def __init__(self, folder, errors, table=schemas.LEDGER):
        self.folder = ParquetFolderReader(folder)
        self.errors = list(errors)
        self.table = table
        self.reads = []

    def read(self, spark, table):
        self.reads.append(table)
        if table == self.table and self.errors:
            raise self.errors.pop(0)
        return self.folder.read(spark, table)


def read_csv_records(folder):
    """Return the header and records of each CSV file, parsed independently of Spark."""
    parsed_files = []
    for path in Path(folder).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            parsed_files.append(list(csv.reader(file)))
    return parsed_files


def test_export_removes_stale_payer_partitions(spark, tmp_path):
    for payer in (7, 8):
        rows = {
            schemas.CLAIMS: [(1, payer, day(2))],
            schemas.LEDGER: [(1, None, 1, 5, 1, day(1))],
        }
        tables = write_tables(tmp_path / f"tables{payer}", rows)
        manifest_df = export_extract_by_payer(spark, tables, output=tmp_path / "out")
        assert collect_sorted_rows(manifest_df) == [(payer, 1, 0, day(2), day(2))]
    (partition_dir,) = (tmp_path / "out").rglob("*=*")
    assert partition_dir.name == "for_payer=8"
    assert [tuple(records[0]) for records in read_csv_records(partition_dir)] == [
        EXTRACT_COLUMNS
    ]


def test_import_quarantines_malformed_records_with_original_text(spark, tmp_path):
    lines = {
        1: '1,2024-01-02 00:00:00,,007,I10," A ""B""\nC",5,,,,,,PWA',
        2: '2,2024-13-45 00:00:00,,007,I10," A ""B""\nC",n/a,,,,,,PWA',
        3: "3,,,,,,5,,,9223372036854775808,,,",
        4: "4,,,007",
        5: "5,,,,,,5,,,,,,,surplus",
    }
    (tmp_path / "in").mkdir()
    header = ",".join(EXTRACT_COLUMNS)
    (tmp_path / "in/part.csv").write_text("\n".join([header, *lines.values(), ""]))
    imported_df = import_extract(spark, tmp_path / "in", tmp_path)
    records_by_id = {
        record["charge_id"]: record for record in collect_records(imported_df)
    }

    assert [records_by_id[n]["bad_columns"] for n in lines] == [
        None,
        "submitted_date;payer_id",
        "client_id",
        "field_count",
        "field_count",
    ]
    assert records_by_id[1]["payer"] == records_by_id[2]["payer"] == ' A "B"\nC'
    assert (records_by_id[2]["payer_id"], records_by_id[2]["cpt_code"]) == (None, "007")
    clean_df = spark.read.parquet(str(tmp_path / "imported_extract/status=clean"))
    assert collect_sorted_rows(clean_df.select("charge_id", "submitted_date")) == [
        (1, day(2))
    ]
    quarantine_df = spark.read.parquet(
        str(tmp_path / "imported_extract/status=quarantine")
    )
    assert (
        collect_sorted_rows(quarantine_df.select("charge_id", "original_text"))
        == list(lines.items())[1:]
    )


def test_import_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "in").mkdir()
    header = ",".join(reversed(EXTRACT_COLUMNS))
    (tmp_path / "in/part.csv").write_text(f"{header}\n,,,,,,,,,,,,\n")
    with pytest.raises(SPARK_ERRORS):
        import_extract(spark, tmp_path / "in", tmp_path)
    assert [path.name for path in tmp_path.iterdir()] == ["in"]


def test_snapshot_resumes_after_interruption(spark, odd_tables, tmp_path):
    source = FailingSource(odd_tables, [KeyboardInterrupt()], table=schemas.DIAGNOSES)
    with pytest.raises(KeyboardInterrupt):
        create_snapshot(spark, source, tmp_path)
    with pytest.raises(IncompleteSnapshotError):
        open_snapshot(spark, tmp_path)
    for _ in range(2):
        create_snapshot(spark, source, tmp_path)

    assert len(source.reads) == len(schemas.TABLES) + 1
    for table in schemas.TABLES:
        query = f"SELECT * FROM {table.name}"
        assert query_duckdb(str(tmp_path), query) == query_duckdb(odd_tables, query)


@pytest.mark.parametrize(
    "columns, fault",
    [
        (["id", "'x' AS code"], "name is missing"),
        (
            ["string(id) AS id", "'x' AS code", "'x' AS name"],
            "id is string, not bigint",
        ),
    ],
)
def test_missing_or_mistyped_column_raises_schema_error(
    spark, tmp_path, columns, fault
):
    clients_df = spark.range(1).selectExpr(*columns)
    clients_df.write.parquet(str(tmp_path / "tblclient.parquet"))
    for source in (tmp_path, InMemoryTableReader({"tblclient": clients_df})):
        with pytest.raises(schemas.SchemaError, match=fault):
            open_tables(spark, source).raw(schemas.CLIENTS)
