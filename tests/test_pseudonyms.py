"""All names and secrets here are made up for the tests."""

import json
import re

import pytest

from claimloom.expected import load_expected_sql
from claimloom.plans import privacy
from tests.support import query_duckdb, assert_one_to_one, collect_sorted_rows


def test_each_client_name_maps_to_unique_pseudonym(spark, odd_tables):
    pairs = collect_sorted_rows(privacy.company_pseudonyms(spark, odd_tables))
    assert [pair[:1] for pair in pairs] == query_duckdb(
        odd_tables, "SELECT DISTINCT name FROM tblclient"
    )
    assert_one_to_one(pairs)


def test_each_provider_name_maps_to_unique_pseudonym(spark, odd_tables):
    pairs = collect_sorted_rows(privacy.build_provider_pseudonyms(spark, odd_tables))
    provider_rows = query_duckdb(odd_tables, load_expected_sql("provider_names"))
    assert {original for original, _ in pairs} == {name for *_, name in provider_rows}
    assert_one_to_one(pairs)
    assert all(
        re.fullmatch(r"[A-Z][a-z]+ [A-Z]\. [A-Z][a-z]+", name) for _, name in pairs
    )


def test_pseudonyms_are_reproducible_only_with_same_secret(spark, odd_tables):
    def collect_pseudonyms(secret):
        return collect_sorted_rows(
            privacy.company_pseudonyms(spark, odd_tables, secret=secret)
        )

    assert (
        collect_pseudonyms("one")
        == collect_pseudonyms("one")
        != collect_pseudonyms("two")
    )
    assert collect_pseudonyms(None) != collect_pseudonyms(None)


def test_secret_key_is_redacted_from_explain_output(spark, odd_tables, capsys):
    privacy.company_pseudonyms(spark, odd_tables).explain(extended=True)
    plans = capsys.readouterr().out
    assert "(redacted)" in plans and not re.search("pseudonym-key:[0-9a-f]", plans)


def test_spec_file_selects_columns_to_pseudonymize(spark, odd_tables, tmp_path):
    spec_path = tmp_path / "spec.json"
    spec_path.write_text("[]")
    original_rows = collect_sorted_rows(
        privacy.pseudonymize_columns(spark, odd_tables, spec_file=spec_path)
    )
    pseudonymized_rows = collect_sorted_rows(
        privacy.pseudonymize_columns(spark, odd_tables)
    )
    assert [row[:2] for row in pseudonymized_rows] == query_duckdb(
        odd_tables, "SELECT id, cpt FROM tbltransaction"
    )
    assert_one_to_one(
        ((n, a[n]), b[n])
        for a, b in zip(original_rows, pseudonymized_rows)
        for n in (2, 3, 4)
    )


@pytest.mark.parametrize(
    "entry", [{"name": "patient", "fake_type": "name"}, {"name": "client"}]
)
def test_invalid_spec_is_rejected(spark, odd_tables, tmp_path, entry):
    spec_path = tmp_path / "spec.json"
    spec_path.write_text(json.dumps([entry]))
    with pytest.raises(ValueError):
        privacy.pseudonymize_columns(spark, odd_tables, spec_file=spec_path)
