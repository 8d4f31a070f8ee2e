from datetime import date

import pytest
from pyspark.sql.functions import col, date_sub, lit

from claimloom.functions import dates, entry_types, text
from tests.support import collect_sorted_rows

TEXTS = [None, "", "  ", " A b ", "É\t", "x\u00a0"]


@pytest.mark.parametrize(
    "function, expected",
    [
        (text.fold, [None, "", "", " a b", "é\t", "x\u00a0"]),
        (text.standard_code, [None, "", "", " A B", "É\t", "X\u00a0"]),
        (text.non_blank, [None, False, False, True, True, True]),
        (text.trimmed_length, [None, 0, 0, 4, 2, 2]),
        (text.without_spaces, [None, "", "", "Ab", "É\t", "x\u00a0"]),
        (text.run_together, ["", *TEXTS[1:]]),
    ],
)
def test_only_ascii_spaces_count_as_whitespace(spark, function, expected):
    columns = [function(lit(value).cast("string")) for value in TEXTS]
    assert list(spark.range(1).select(*columns).first()) == expected


def test_delimited_list_functions(spark):
    df = spark.range(1).select(
        text.first_item(text.escape_xml(lit("A&B"))),
        text.escape_xml(lit("<&>")),
        text.repeat_item(lit("x"), lit(3)),
        text.concat_matching_names(
            {"a": lit(True), "b": lit(None).cast("boolean"), "c": lit(True)}
        ),
        text.concat_matching_names({"a": lit(False)}),
    )
    assert tuple(df.first()) == ("A&amp", "&lt;&amp;&gt;", "x;x;x", "a;c", None)


def test_digit_predicates_match_formatted_type_code(spark):
    types_df = spark.range(-120, 120).select(col("id").cast("int").alias("type_id"))
    result_df = types_df.select(
        "type_id",
        entry_types.format_type_code(),
        entry_types.has_payment_digit(),
        entry_types.has_remittance_digit(),
    )
    for type_id, type_code, has_payment, has_remittance in collect_sorted_rows(
        result_df
    ):
        assert type_code == (str(type_id) if len(str(type_id)) <= 2 else "*")
        assert (has_payment, has_remittance) == ("3" in type_code, "5" in type_code)


def test_seconds_between_uses_wall_clock_time_across_dst(spark):
    start = lit("2024-03-10 01:30:00").cast("timestamp_ntz")
    end = lit("2024-03-10 02:45:00.000001").cast("timestamp_ntz")
    assert (
        str(spark.range(1).select(dates.seconds_between(start, end)).first()[0])
        == "4500.000001"
    )


def test_age_buckets_include_upper_bound(spark):
    today = date(2025, 1, 1)
    ages = [-5, 30, 31, 120, 121, None]
    columns = [dates.age_bucket(date_sub(lit(today), lit(age)), today) for age in ages]
    buckets = list(spark.range(1).select(*columns).first())
    assert buckets == ["0-30", "0-30", "31-60", "91-120", "121+", "unknown"]
