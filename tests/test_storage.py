import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, nullif

from claimloom.quality.entries import validate_ledger
from claimloom.storage.batches import BatchLog, KeyedTable
from claimloom.storage.folders import Folder, creating
from claimloom.storage.scratch import materialized, get_checkpoint_folder
from tests.support import query_duckdb, collect_sorted_rows


def test_materialized_table_is_written_to_checkpoint_dir_and_cleaned_up(spark):
    with materialized(spark.range(5)) as df:
        file = Path(urlparse(df.inputFiles()[0]).path)
        assert file.is_relative_to(urlparse(get_checkpoint_folder(spark).path).path)
        assert df.count() == 5
    assert not file.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[3,2,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_creating_does_not_overwrite_existing_folder(spark, tmp_path):
    (tmp_path / "taken").mkdir()
    with pytest.raises(FileExistsError), creating(
        Folder(spark, tmp_path / "taken")
    ) as staging_folder:
        spark.range(1).write.parquet(staging_folder.path)
    assert [path.name for path in tmp_path.rglob("*")] == ["taken"]


def test_append_is_idempotent_and_rejects_out_of_order_batches(spark, tmp_path):
    log = BatchLog(Folder(spark, tmp_path), "id bigint")
    assert collect_sorted_rows(log.read()) == []
    log.append(4, spark.range(2))
    log.append(4, spark.range(9))
    for out_of_order_id in (3, 6):
        with pytest.raises(ValueError):
            log.append(out_of_order_id, spark.range(1))
    assert collect_sorted_rows(log.read()) == [(0, 4), (1, 4)]


def test_keyed_table_matches_reference_dict_across_compactions(spark, tmp_path):
    table = KeyedTable(Folder(spark, tmp_path), "key bigint, value int", ["key"])
    table.fan_in = 3
    rng, expected = random.Random(5), {}

    def build_keys_df(keys):
        selected_df = spark.range(0, 6, 1, 1).filter(col("id").isin(keys))
        return selected_df.select(nullif("id", lit(0)).alias("key"))

    for batch_id in range(11):
        delete_key, *upsert_keys = rng.sample(range(6), 3)
        table.merge(
            batch_id,
            build_keys_df(upsert_keys).withColumn("value", lit(batch_id)),
            deletes=build_keys_df([delete_key]),
        )
        expected.update({key or None: batch_id for key in upsert_keys})
        expected.pop(delete_key or None, None)
        assert set(collect_sorted_rows(table.current())) == {
            (key, n, n) for key, n in expected.items()
        }

    assert all(map(table.has, range(11)))
    in_use = {Path(file).parent.name for file in table.read().inputFiles()}
    obsolete = {Path(folder).name for folder in table.obsolete_folders()}
    assert len(in_use) == 3 and len(obsolete) == 12 and not in_use & obsolete


def test_each_entry_is_written_once_as_valid_or_invalid(spark, odd_tables, tmp_path):
    invalid_rows = collect_sorted_rows(
        validate_ledger(spark, odd_tables, output=tmp_path)
    )
    valid_df = spark.read.parquet(str(tmp_path / "validated_ledger/status=clean"))
    assert valid_df.filter("reasons IS NOT NULL").isEmpty()
    stored_ids = [row[0] for row in invalid_rows + collect_sorted_rows(valid_df)]
    entries = query_duckdb(odd_tables, "SELECT DISTINCT id FROM tbltransaction_detail")
    assert sorted(stored_ids) == sorted(row[0] for row in entries)
