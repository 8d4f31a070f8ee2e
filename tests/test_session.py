import pytest

from claimloom.session import SHUFFLE_PARTITIONS_KEY, tune_shuffle_partitions
from claimloom.sources.tables import open_tables
from tests.support import settings


def test_shuffle_partitions_are_tuned_to_input_size_unless_already_set(spark):
    with settings(spark, {SHUFFLE_PARTITIONS_KEY: "7"}):
        tune_shuffle_partitions(spark, 2**40)
        assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "7"
        spark.conf.unset(SHUFFLE_PARTITIONS_KEY)
        tune_shuffle_partitions(spark, 2**40)
        assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "8192"


def test_warns_about_skew_when_aqe_is_disabled(spark, small_tables):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}), pytest.warns(
        match="hot keys"
    ):
        open_tables(spark, small_tables)
