import pytest

from claimloom.cli import SECRET_ENV_VAR, main
from claimloom.sources.schemas import LEDGER
from claimloom.streaming.ledger import LiveLedger
from tests.support import query_duckdb, day, collect_sorted_rows, write_table


def test_run_passes_typed_options(spark, odd_tables, tmp_path):
    command = ["run", "audit_sample", "--tables", odd_tables, "--output", str(tmp_path)]
    main([*command, "--set", "per_payer=1"])
    payers_df = spark.read.parquet(f"{tmp_path}/audit_sample.parquet").select(
        "payer_id"
    )
    assert collect_sorted_rows(payers_df) == query_duckdb(
        odd_tables, "SELECT DISTINCT payerid FROM tblclaims"
    )
    with pytest.raises(SystemExit, match="per_payer, seed"):
        main([*command, "--set", "size=1"])


def test_run_reads_secret_from_environment(spark, odd_tables, tmp_path, monkeypatch):
    monkeypatch.setenv(SECRET_ENV_VAR, "made up for the test")
    results = []
    for _ in range(2):
        main(
            [
                "run",
                "company_pseudonyms",
                "--tables",
                odd_tables,
                "--output",
                str(tmp_path),
            ]
        )
        results.append(
            collect_sorted_rows(
                spark.read.parquet(f"{tmp_path}/company_pseudonyms.parquet")
            )
        )
    assert results[0] == results[1]


def test_stream_processes_backlog_in_batches(spark, odd_tables, tmp_path):
    for n in (1, 2):
        entry = (n, None, 1, 5, None, day(1))
        write_table(tmp_path / LEDGER.name / f"{n}.parquet", LEDGER, [entry])
    path_args = [
        "--inbox",
        str(tmp_path),
        "--tables",
        odd_tables,
        "--output",
        f"{tmp_path}/job",
    ]
    main(["stream", "ledger", *path_args, "--files-per-batch", "1"])
    assert LiveLedger(spark, odd_tables, tmp_path / "job").result().count() == 2


def test_jobs_are_listed_with_descriptions(capsys):
    main(["jobs"])
    assert "claims_extract: One row per billed procedure" in capsys.readouterr().out
