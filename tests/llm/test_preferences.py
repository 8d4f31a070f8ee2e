"""All chat turns here are made up for the tests."""

import random
import re
from collections import defaultdict
from itertools import takewhile

import pytest

from claimloom.llm.preferences import ChatTemplate, format_preferences
from tests.llm.support import PYTHON_NODE_PATTERN, frame, add_conflicting_columns
from tests.support import get_executed_plan, collect_records

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
SIMPLE_TEMPLATE = ChatTemplate("[", "]", "$", "|")


def formatted(spark, chosen, rejected, **options):
    """Return the prompt, both completions and the text of their mask spans, keyed by conv_id."""
    input_dfs = (
        add_conflicting_columns(frame(spark, TURN_SCHEMA, rows))
        for rows in (chosen, rejected)
    )
    pairs = defaultdict(lambda: ["", "", "", [], []])
    for row in collect_records(
        format_preferences(*input_dfs, **options).orderBy("part")
    ):
        span_texts = [
            [row[side][span["start"] : span["end"]] for span in row[f"{side}_mask"]]
            for side in ("chosen", "rejected")
        ]
        for index, value in enumerate(
            [row["prompt"], row["chosen"], row["rejected"], *span_texts]
        ):
            pairs[row["conv_id"]][index] += value
    return pairs


def test_chatml_example(spark):
    prompt_turns = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi 😀")]
    chosen_turn = (1, 2, "assistant", "Hello 😀")
    rejected_turn = (1, 2, "assistant", "What?")
    assert formatted(
        spark, [*prompt_turns, chosen_turn], [rejected_turn, *prompt_turns]
    )[1] == [
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nHi 😀<|im_end|>\n",
        "<|im_start|>assistant\nHello 😀<|im_end|>\n",
        "<|im_start|>assistant\nWhat?<|im_end|>\n",
        ["Hello 😀<|im_end|>"],
        ["What?<|im_end|>"],
    ]


def test_formats_edge_case_rows(spark):
    long_text = "long " * 400_000
    shared_turns = [
        (1, 0, "user", "q"),
        (2, None, None, None),
        (None, -5, "user", long_text),
    ]
    chosen = [
        *shared_turns,
        *shared_turns,
        (2, 7, "assistant", "b"),
        (2, 7, "assistant", "a"),
        (3, 0, "user", "q"),
    ]
    rejected = [
        *shared_turns,
        (2, 7, "assistant", None),
        (None, 9, "assistant", "[user]x$"),
    ]
    assert formatted(spark, chosen, rejected, template=SIMPLE_TEMPLATE) == {
        1: ["[user]q$|", "", "", [], []],
        2: [
            "[]$|",
            "[assistant]a$|[assistant]b$|",
            "[assistant]$|",
            ["a$", "b$"],
            ["$"],
        ],
        3: ["", "[user]q$|", "", [], []],
        None: [f"[user]{long_text}$|", "", "[assistant][user]x$$|", [], ["[user]x$$"]],
    }


@pytest.mark.parametrize("turns_per_part", [3, 512])
def test_concatenated_parts_match_reference_implementation(spark, turns_per_part):
    rng = random.Random(1)
    chosen, rejected, expected = [], [], {}
    for conv_id, length in enumerate([1500, *(rng.randint(1, 12) for _ in range(200))]):
        chosen_turns = [
            (conv_id, n, ("user", "assistant")[n % 2], f"t{n}") for n in range(length)
        ]
        rejected_turns = [
            (*t[:3], "other") if rng.random() < 1.5 / length else t
            for t in chosen_turns
        ]
        rejected_turns = rejected_turns[: rng.randint(length // 2, length)]
        prefix_len = len(
            list(
                takewhile(
                    lambda turns: turns[0] == turns[1],
                    zip(chosen_turns, rejected_turns),
                )
            )
        )
        parts = (
            chosen_turns[:prefix_len],
            chosen_turns[prefix_len:],
            rejected_turns[prefix_len:],
        )
        expected[conv_id] = [
            *(
                "".join(f"[{role}]{text}$|" for *_, role, text in part)
                for part in parts
            ),
            *(
                [f"{text}$" for *_, role, text in part if role == "assistant"]
                for part in parts[1:]
            ),
        ]
        chosen = chosen + chosen_turns
        rejected = rejected + rejected_turns
    options = {"template": SIMPLE_TEMPLATE, "turns_per_part": turns_per_part}
    assert formatted(spark, chosen[::-1], rejected, **options) == expected


def test_part_size_is_bounded_regardless_of_turn_numbering(spark):
    prefix = "An opening that is too long to tell the turns apart: "
    hot_key_turns = [(None, 0, "user", f"{prefix}{n}") for n in range(2_050)]
    timestamp_turns = [(1, 1_700_000_000 + 60_000 * n, "user", "q") for n in range(3)]
    chosen_df = frame(
        spark,
        TURN_SCHEMA,
        [
            *hot_key_turns,
            *hot_key_turns,
            *timestamp_turns,
            (None, 1, "assistant", "good"),
        ],
    )
    rejected_df = frame(
        spark,
        TURN_SCHEMA,
        [*hot_key_turns[::-1], *timestamp_turns, (None, 1, "assistant", "bad")],
    )
    pairs_df = format_preferences(
        chosen_df, rejected_df, SIMPLE_TEMPLATE, turns_per_part=100
    )

    *parts, timestamp_part = sorted(
        collect_records(pairs_df), key=lambda row: (row["conv_id"] or 0, row["part"])
    )
    assert (
        timestamp_part["conv_id"],
        timestamp_part["part"],
        timestamp_part["prompt_turns"],
    ) == (1, 0, 3)
    assert [part["prompt_turns"] for part in parts] == [100] * 20 + [50]
    prompt_turns = "".join(part["prompt"] for part in parts).split("|")[:-1]
    assert sorted(prompt_turns) == sorted(
        f"[user]{text}$" for *_, text in hot_key_turns
    )
    assert "".join(part["chosen"] for part in parts) == "[assistant]good$|"
    assert "".join(part["rejected"] for part in parts) == "[assistant]bad$|"


def test_empty_tables(spark):
    assert formatted(spark, [], []) == {}


def test_plan_has_no_python_or_window_operators(spark, small_tables):
    turns_df = spark.read.parquet(f"{small_tables}/conversations.parquet")
    assert not re.search(
        f"{PYTHON_NODE_PATTERN}|Window",
        get_executed_plan(format_preferences(turns_df, turns_df)),
    )
