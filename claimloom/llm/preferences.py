"""Format conversation pairs for preference training, using only DataFrame operations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    left,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from claimloom.llm.sieve import BloomFilter
from claimloom.llm.tables import text_or_empty
from claimloom.operators.joins import lookup_join
from claimloom.operators.running import count_before, with_running_aggregates
from claimloom.storage.scratch import materialize

SIDES = ("chosen", "rejected")
TURNS_PER_PART = 512
# Length of the role and text prefixes used to break ties between turns with the same number.
SORT_KEY_CHARACTERS = 32


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and the roles to train on. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>"
    between_turns: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def header(self, turn: Column) -> Column:
        return concat(lit(self.before_role), turn["role"], lit(self.after_role))

    def body(self, turn: Column) -> Column:
        return concat(turn["text"], lit(self.after_text))

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        separator = lit(self.between_turns)
        rendered = transform(
            turns, lambda t: concat(self.header(t), self.body(t), separator)
        )
        return array_join(rendered, "")

    def mask(self, turns: Column) -> Column:
        """Return the spans of `render` output that cover trained roles' text and end markers."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["length"] + length(self.header(turn))
            end = start + length(self.body(turn))
            appended = array_append(
                acc["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn["role"].isin(*self.trained_roles), appended).otherwise(
                acc["spans"]
            )
            return struct(
                (end + len(self.between_turns)).alias("length"), spans.alias("spans")
            )

        empty_spans = array().cast("array<struct<start: int, end: int>>")
        initial = struct(lit(0).alias("length"), empty_spans.alias("spans"))
        return aggregate(turns, initial, accumulate_spans, lambda acc: acc["spans"])


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each pair's longest common turn prefix as the prompt and the rest as two completions.

    Both inputs have one row per turn: `conv_id` (the pairing key), `turn`, `role` and `text`. Other
    columns are ignored. A turn is common if its number, role and text match on both sides.

    Returns `conv_id`, `part`, `prompt_turns`, `prompt`, `chosen`, `rejected`, `chosen_mask` and
    `rejected_mask`. The masks are the character spans (0-based `start`, exclusive `end`) of each
    completion that count towards the loss. A row holds up to `turns_per_part` turns per side, so a
    typical pair fits in part 0. Longer pairs continue in further parts, which concatenate in order
    to the full prompt and completions. The limit holds however the turns are numbered, so no single
    task collects an oversized conversation.

    Duplicate rows count once. Turns with the same number are ordered by role and text prefix, then
    by hash, and null numbers sort first. A null role or text is treated as empty, and null is a
    valid id. Identical conversations have empty completions, and an unmatched conversation has an
    empty prompt. Empty inputs produce no rows.
    """
    turn = struct(
        "turn", coalesce("role", lit("")).alias("role"), text_or_empty().alias("text")
    )
    chosen_turns, rejected_turns = (
        df.select("conv_id", lit(side).alias("side"), turn.alias("turn"))
        for side, df in zip(SIDES, (chosen, rejected))
    )
    single_part, multi_part = _partition_turns(
        chosen_turns.union(rejected_turns), turns_per_part
    )
    parts = _collect_by_side(single_part.union(multi_part), col("turn")).join(
        _get_keys_after_divergence(multi_part), "key", "left"
    )
    parts = parts.withColumns({side: _sort_turns(side) for side in SIDES})

    turn_matches = "zip_with(chosen, rejected, (a, b) -> a <=> b)"
    prefix_length = expr(
        f"if(fork IS NULL, array_position(array_append({turn_matches}, false), false) - 1, 0)"
    )
    parts = parts.withColumn("prompt_turns", prefix_length.cast("int"))
    completions = {
        side: F.slice(side, col("prompt_turns") + 1, size(side)) for side in SIDES
    }
    return parts.select(
        "key.*",
        "prompt_turns",
        template.render(F.slice("chosen", 1, col("prompt_turns"))).alias("prompt"),
        *(
            template.render(completion).alias(side)
            for side, completion in completions.items()
        ),
        *(
            template.mask(completion).alias(f"{side}_mask")
            for side, completion in completions.items()
        ),
    )


def _partition_turns(
    turns: DataFrame, turns_per_part: int
) -> tuple[DataFrame, DataFrame]:
    """Key turns by `conv_id` and `part`, splitting pairs known to fit in one part from the rest.

    Only the rest need a running turn count, which is computed in chunks of each conversation.
    """
    turn_counts = turns.groupBy("conv_id", "side").count()
    flagged = BloomFilter(
        turn_counts.filter(col("count") > turns_per_part), "conv_id"
    ).mark(turns)
    multi_part = (
        flagged.filter("passes")
        .distinct()
        .withColumn("order", _turn_sort_key(col("turn")))
    )
    multi_part = with_running_aggregates(
        materialize(multi_part), ["conv_id", "side"], ["order"], place=count_before()
    )

    def with_part_key(df: DataFrame, part_expr: str) -> DataFrame:
        return df.selectExpr(
            f"struct(conv_id, {part_expr} AS part) AS key", "side", "turn"
        )

    single_part = with_part_key(flagged.filter("NOT passes"), "0L")
    return single_part, materialize(
        with_part_key(multi_part, f"place DIV {turns_per_part}")
    )


def _get_keys_after_divergence(turns: DataFrame) -> DataFrame:
    """Return the `key` of each part after `fork`, the first part where the pair's sides differ."""
    signatures = _collect_by_side(turns, xxhash64("turn")).select(
        "key",
        "key.conv_id",
        expr("sort_array(chosen) != sort_array(rejected)").alias("differs"),
    )
    divergence_points = (
        signatures.filter("differs")
        .groupBy("conv_id")
        .agg(F.min("key.part").alias("fork"))
    )
    joined = lookup_join(
        signatures, divergence_points, "conv_id", how="inner", match_null=True
    )
    return joined.filter("fork < key.part").select("key", "fork")


def _collect_by_side(turns: DataFrame, value: Column) -> DataFrame:
    aggregations = (
        collect_set(when(col("side") == side, value)).alias(side) for side in SIDES
    )
    return turns.groupBy("key").agg(*aggregations)


def _sort_turns(turns_col: str) -> Column:
    keyed = transform(
        turns_col, lambda turn: struct(_turn_sort_key(turn), turn.alias("turn"))
    )
    return sort_array(keyed)["turn"]


def _turn_sort_key(turn: Column) -> Column:
    """Build a sort key of bounded size, since sampled keys are broadcast to split conversations."""
    prefixes = (
        left(turn[name], lit(SORT_KEY_CHARACTERS)).alias(name)
        for name in ("role", "text")
    )
    return struct(turn["turn"].alias("number"), *prefixes, xxhash64(turn).alias("hash"))
