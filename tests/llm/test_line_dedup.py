import random
from itertools import combinations

import pytest

from claimloom.llm import queries
from claimloom.llm.line_dedup import drop_repeated_lines, winnow
from tests.llm.support import CONFLICTING_COLUMNS, documents, generate_text, table
from tests.support import collect_sorted_rows, sort_rows, collect_records


def brute_force_deduplicate(texts, min_words):
    """Remove later occurrences of any repeated run of lines with at least `min_words` words.

    The input must not contain blank lines.
    """
    lines = [text.split("\n") for text in texts]
    positions = [
        (doc, n) for doc, doc_lines in enumerate(lines) for n in range(len(doc_lines))
    ]
    deleted = set()
    for (earlier_doc, earlier_start), (later_doc, later_start) in combinations(
        positions, 2
    ):
        run = []
        for earlier_line, later_line in zip(
            lines[earlier_doc][earlier_start:], lines[later_doc][later_start:]
        ):
            if earlier_line != later_line:
                break
            run.append(earlier_line)
        if len(" ".join(run).split()) >= min_words:
            deleted.update((later_doc, later_start + n) for n in range(len(run)))
    return [
        "\n".join(line for n, line in enumerate(doc_lines) if (doc, n) not in deleted)
        for doc, doc_lines in enumerate(lines)
    ]


@pytest.mark.parametrize("min_words", [1, 6, 10])
def test_matches_brute_force_deduplication(spark, min_words):
    rng = random.Random(min_words)
    line_pool = [
        generate_text(n, num_words) for n, num_words in enumerate([1, 1, 2, 2, 3, 7])
    ]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randint(1, 25))) for _ in range(50)]
    deduped_df = drop_repeated_lines(documents(spark, enumerate(texts)), min_words)
    expected = brute_force_deduplicate(texts, min_words)
    assert expected != texts
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == sort_rows(
        enumerate(expected)
    )


@pytest.mark.parametrize(
    "options", [{}, {"min_words": 20}], ids=["every_line", "long_runs"]
)
def test_edge_case_rows(spark, options):
    first = generate_text(1, 12)
    second = generate_text(2, 12)
    short_line = generate_text(3, 5)
    short_repeat_result = (f"{first}\n{short_line}", []) if options else ("", [(0, 1)])
    long_text = "\n".join(f"line {n}" for n in range(50_000))
    cases = [
        (None, f"{first}\n{second}", f"{first}\n{second}", []),
        (1, None, None, []),
        (2, "", "", []),
        (
            3,
            f"{short_line}\n\n  {first}\r\n\n{second}\n\nend\n",
            f"{short_line}\n\n\nend\n",
            [(2, 4)],
        ),
        (4, f"{first}\n{short_line}", *short_repeat_result),
        *[(5, f"{first}\n{second}", "", [(0, 1)])] * 2,
        *[(6, generate_text(6, 30), generate_text(6, 30), [])] * 2,
        (7, "\n".join(["again and again"] * 500), "again and again", [(1, 499)]),
        (8, long_text, long_text, []),
        (9, f"top\n{long_text}\nbottom", "top\nbottom", [(1, 50_000)]),
    ]
    input_df = documents(spark, [case[:2] for case in cases])
    deduped_df = drop_repeated_lines(
        input_df.withColumnRenamed("row", "removed_runs"), **options
    )
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "removed_runs",
        *CONFLICTING_COLUMNS[1:],
    ]
    actual = [
        (*row[:2], list(map(tuple, row.removed_runs))) for row in deduped_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, *expected) for doc_id, _, *expected in cases
    )


def test_keeps_one_copy_of_high_frequency_passage(spark):
    passage = "\n".join(generate_text(-n, 9) for n in range(5000, 5006))
    rows = [
        (n, f"a{n}\n{passage}\nz{n}" if n % 3 == 0 else f"a{n}\nz{n}")
        for n in range(3000)
    ]
    deduped_df = drop_repeated_lines(documents(spark, rows)).select("doc_id", "text")
    assert collect_sorted_rows(deduped_df) == sort_rows(
        [rows[0], *((n, f"a{n}\nz{n}") for n in range(1, 3000))]
    )


def test_removes_short_lines_after_first_occurrence(spark):
    cases = [
        (1, "Menu\nfirst page\nfirst page", "Menu\nfirst page"),
        (2, "second page\nMenu\nback to top", "second page\nback to top"),
        (3, "back to top", ""),
    ]
    deduped_df = drop_repeated_lines(documents(spark, [case[:2] for case in cases]))
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == sort_rows(
        case[::2] for case in cases
    )


def test_removes_blank_lines_only_between_deleted_lines(spark):
    rows = [(1, "a\n\nb\n\nc"), (2, "\na\n\n \nb\n\nown\n\nc\n"), (3, "a\n\nb\n\nc")]
    deduped_rows = (
        drop_repeated_lines(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert [(row.text, list(map(tuple, row.removed_runs))) for row in deduped_rows] == [
        ("a\n\nb\n\nc", []),
        ("\n\nown\n\n", [(1, 4), (8, 8)]),
        ("", [(0, 4)]),
    ]


def test_winnowing_covers_every_window_at_expected_density():
    _, minima = winnow("\n".join(map(str, range(5000))).encode(), min_words=20)
    windows = [
        (first, line, last)
        for line, line_windows in minima
        for first, last in line_windows
    ]
    assert [first for first, _, _ in windows] == list(range(5000 - 19))
    assert all(first <= line <= last == first + 19 for first, line, last in windows)
    assert len(minima) == pytest.approx(5000 * 2 / 21, rel=0.15)


def test_empty_table(spark):
    assert drop_repeated_lines(documents(spark, [])).count() == 0


def test_report_preserves_distinct_lines_and_deduplicates_long_lines(
    spark, small_tables
):
    def tokenize_lines(rows):
        return [
            tuple(line.split())
            for row in rows
            for line in row["text"].split("\n")
            if line
        ]

    input_rows = table(small_tables, "documents")
    deduped_rows = collect_records(
        queries.texts_without_repeated_lines(spark, small_tables)
    )
    assert len(deduped_rows) == len(input_rows) and set(
        tokenize_lines(deduped_rows)
    ) == set(tokenize_lines(input_rows))
    long_lines = [line for line in tokenize_lines(deduped_rows) if len(line) >= 20]
    assert len(long_lines) == len(set(long_lines)) and len(
        tokenize_lines(deduped_rows)
    ) < len(tokenize_lines(input_rows))


def test_report_keeps_only_first_occurrence_of_each_line(spark, small_tables):
    def get_line_occurrences(rows):
        rows = sorted(rows, key=lambda row: row["doc_id"])
        lines = [
            (line.split(), row["doc_id"])
            for row in rows
            for line in row["text"].split("\n")
        ]
        return [(tuple(words), doc_id) for words, doc_id in lines if words]

    first_occurrences = {}
    for line, doc_id in get_line_occurrences(table(small_tables, "documents")):
        first_occurrences.setdefault(line, doc_id)
    deduped_rows = collect_records(
        queries.texts_without_repeated_lines(spark, small_tables)
    )
    assert get_line_occurrences(deduped_rows) == list(first_occurrences.items())
