"""Test physical plan structure and job behavior on empty tables."""

import re

import pytest

from claimloom.catalog import batch_jobs
from claimloom.reports.bills import compute_extract_volume_rollup
from tests.support import get_executed_plan, settings, run_checks_concurrently

JOBS = batch_jobs()
EMPTY_INPUT_ROW_COUNTS = {
    "reidentification_risk": 4,
    "broken_references": 9,
    "table_sizes": 10,
    "source_column_profile": 43,
}
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "999",
}


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_tables):
    def check_job(job):
        df = JOBS[job](spark, empty_tables)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas", plan)
        assert len(df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(job, 0)

    return run_checks_concurrently(request, check_job)


def test_report_prunes_unused_inputs_and_pushes_down_filters(spark, small_tables):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(compute_extract_volume_rollup(spark, small_tables))
    assert not re.search(
        "tbltransaction_dx|tblclient|tblprovider|cpt|servicedate", plan
    )
    assert re.search(r"PushedFilters: \[[^\]]*\(type,", plan)


@pytest.mark.parametrize("job", ["payer_scorecard", "top_advice_codes"])
def test_report_does_not_build_advice_lists(spark, small_tables, job):
    assert "collect_list" not in get_executed_plan(JOBS[job](spark, small_tables))


def test_primary_diagnosis_does_not_read_labs_table(spark, small_tables):
    assert "tbllabcompany" not in str(
        JOBS["primary_diagnosis"](spark, small_tables).inputFiles()
    )
