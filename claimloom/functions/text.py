"""String functions that follow the billing database's semantics where Spark's defaults differ.

"Space" always means U+0020. Tabs, line breaks and non-breaking spaces are ordinary characters.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    nullif,
    repeat,
    replace,
    rpad,
    rtrim,
    sort_array,
    struct,
    substring_index,
    upper,
    when,
)

LIST_SEPARATOR = ";"

# XML escape sequences, in the order they must be applied.
XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def fold(text: Column | str) -> Column:
    """Normalize keys, names and advice codes for comparison: lowercase, no trailing spaces."""
    return lower(rtrim(text))


def standard_code(text: Column | str) -> Column:
    """Normalize billing codes for reports: uppercase, no trailing spaces."""
    return upper(rtrim(text))


def non_blank(text: Column | str) -> Column:
    """Return true if the text contains a non-space character, or null for null input."""
    return rtrim(text) != ""


def trimmed_length(text: Column | str) -> Column:
    """Return the number of characters, excluding trailing spaces."""
    return length(rtrim(text))


def without_spaces(text: Column | str) -> Column:
    """Remove all spaces from the text."""
    return replace(text, lit(" "), lit(""))


def run_together(*parts: Column | str) -> Column:
    """Concatenate without a separator, treating null as ''. The result is never null."""
    return concat_ws("", *parts)


def format_fixed_width(number: Column, width: int) -> Column:
    """Right-pad an integer to `width` characters, or return a padded '*' on overflow."""
    digits = number.cast("string")
    return rpad(when(length(digits) > width, "*").otherwise(digits), width, " ")


def escape_xml(text: Column | str) -> Column:
    """Escape text for use as XML element content."""
    for character, entity in XML_ESCAPES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def first_item(items: Column | str) -> Column:
    """Return the first item of a delimited string, or the whole string if it has no separator."""
    return substring_index(items, LIST_SEPARATOR, 1)


def repeat_item(item: Column, count: Column) -> Column:
    """Build a delimited string of `count` copies, so duplicates can be shuffled as a count."""
    return concat(
        repeat(concat(item, lit(LIST_SEPARATOR)), (count - 1).cast("int")), item
    )


def concat_ordered(item: Column, *order_by: Column | str) -> Column:
    """Aggregate items into a delimited string, sorted by `order_by` ascending with nulls first.

    The whole group is collected into one row, so reduce it to the required items first.
    """
    sorted_items = sort_array(collect_list(struct(*order_by, item.alias("item"))))
    return array_join(sorted_items["item"], LIST_SEPARATOR)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Join the names whose condition is true, in the given order. Return null if none match."""
    names = [when(condition, name) for name, condition in conditions.items()]
    return nullif(concat_ws(LIST_SEPARATOR, *names), lit(""))
