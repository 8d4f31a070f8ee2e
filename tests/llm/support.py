"""Test helpers for the corpus operators. All texts in these tests are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import get_executed_plan

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row document passes length prefix digest own count label key side part score slot lines runs"
    " fingerprint mask size rank number _word _bits _salt _bucket a.b"
).split()

PYTHON_NODE_PATTERN = "Python|Pandas|Arrow|ExistingRDD|UDF"


def frame(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which operators must pass through unchanged."""
    return df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with `doc_id` and `text`, followed by the conflicting columns."""
    return add_conflicting_columns(frame(spark, "doc_id long, text string", rows))


def collect_retained_rows(filtered_df: DataFrame) -> Counter:
    """Count the retained `(doc_id, text)` pairs and assert that the other columns are unchanged."""
    rows = filtered_df.collect()
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert all(list(row[2:]) == CONFLICTING_COLUMNS for row in rows)
    return Counter(tuple(row[:2]) for row in rows)


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshr", k=rng.randint(2, 7))) for _ in range(num_words)
    )


def count_shuffles(df: DataFrame) -> int:
    """Count the hash-partitioning shuffles in the executed plan."""
    return get_executed_plan(df).count("Exchange hashpartitioning")
