"""Helpers for writing small test tables and comparing results with DuckDB."""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from claimloom.session import build_session
from claimloom.sources.schemas import MONEY, TABLES, Table
from claimloom.storage.batches import BatchLog

RowsByTable = Mapping[Table, Sequence[tuple]]

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def build_local_session() -> SparkSession:
    """Build a local session in a time zone with DST. Results must not depend on the zone."""
    spark = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-Duser.timezone=America/New_York"
            " -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            " -Dderby.stream.error.method=java.io.Writer.nullWriter",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def get_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def day(day_of_month: int, hour: int = 0, minute: int = 0) -> datetime:
    """Return a datetime in January 2024."""
    return datetime(2024, 1, day_of_month, hour, minute)


def write_table(path: Path, table: Table, rows: Iterable[tuple]) -> None:
    records = [
        {
            f.source_name: (
                Decimal(value) if f.data_type == MONEY and value is not None else value
            )
            for f, value in zip(table.fields, row, strict=True)
        }
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(table.schema)), path)


def write_tables(folder: Path, rows_by_table: RowsByTable) -> str:
    """Write all ten tables and return the folder path. Unspecified tables are written empty."""
    for table in TABLES:
        write_table(
            folder / f"{table.name}.parquet", table, rows_by_table.get(table, ())
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return sort_rows(zip(*columns))


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values so that rounding errors cannot affect the order."""
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def query_duckdb(folder: str, query: str) -> list[tuple]:
    return sort_rows(_build_duckdb_relation(folder, query).fetchall())


def assert_matches_duckdb(df: DataFrame, folder: str, query: str) -> None:
    """Assert that the DataFrame has the same column names and rows as the DuckDB query result."""
    relation = _build_duckdb_relation(folder, query)
    assert df.columns == list(relation.columns)
    actual = collect_sorted_rows(df)
    expected = sort_rows(relation.fetchall())
    for row, expected_row in zip(actual, expected):
        assert all(map(_values_match, row, expected_row)), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_one_to_one(pairs: Iterable[tuple]) -> None:
    """Assert that originals map one-to-one to non-blank pseudonyms and never to themselves."""
    pairs = set(pairs)
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
    assert all(
        pseudonym and pseudonym.strip() and pseudonym != original
        for original, pseudonym in pairs
    )


def run_checks_concurrently(
    request, check: Callable[..., None]
) -> dict[frozenset, Future]:
    """Run a check with the parameters of each selected test that uses the requesting fixture.

    Jobs on tiny tables are dominated by single-threaded query planning, so several run at once.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    cases = [test.callspec.params for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {frozenset(case.values()): pool.submit(check, **case) for case in cases}


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffled_columns(df: DataFrame) -> dict[str, set[str]]:
    """Map the first partitioning key of each planned shuffle to the shuffled column names."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    columns_by_key = defaultdict(set)
    for columns, key in re.findall(
        r"Exchange\nInput (.*)\nArguments: hash\w+\((\w+)", plan
    ):
        columns_by_key[key] |= set(re.findall(r"(\w+)#", columns))
    return columns_by_key


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopping_before(table: str) -> Iterator[None]:
    """Simulate a crash just before a batch is appended to the named table."""
    original_append = BatchLog.append

    def crash_or_append(log: BatchLog, batch_id: int, df: DataFrame) -> None:
        if log.folder.name == table:
            raise InterruptedError("made up for the test")
        original_append(log, batch_id, df)

    with patch.object(BatchLog, "append", crash_or_append):
        yield


def _build_duckdb_relation(folder: str, query: str):
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(folder, f"{table.name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table.name} AS SELECT * FROM '{files}'")
    return connection.sql(query)


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(found) is type(expected) and found == expected
