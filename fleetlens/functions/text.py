"""String comparison, concatenation and escaping."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

MARKUP_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def concat(*parts: Column | str) -> Column:
    """Concatenate columns and string literals. Returns null if any column is null."""
    return F.concat(
        *(
            F.lit(part) if isinstance(part, str) else part.cast("string")
            for part in parts
        )
    )


def normalize_name(text: Column) -> Column:
    """Lowercase and trim trailing spaces to match how the database engine compares names."""
    return F.lower(F.rtrim(text))


def contains_ignore_case(text: Column, substring: str) -> Column:
    """Check whether `text` contains `substring`, ignoring case."""
    return F.lower(text).contains(substring.lower())


def concat_ordered(text: Column, order: Column, separator: str | Column = "") -> Column:
    """Aggregate a group's strings by concatenating in ascending `order`. The group must fit in a single value."""
    items = F.sort_array(
        F.collect_list(F.struct(order.alias("order"), text.alias("text")))
    )
    return F.call_function("array_join", items["text"], F.lit(separator))


def array_join_or_null(items: Column, separator: str) -> Column:
    """Join array elements with `separator`. Returns null if the result is empty."""
    return F.nullif(F.array_join(items, separator), F.lit(""))


def _escape_entities(text: Column, entities: Mapping[str, str]) -> Column:
    for character, entity in entities.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def html_text(text: Column) -> Column:
    """Escape text for use as HTML element content."""
    return _escape_entities(text, MARKUP_ENTITIES)


def xml_element(name: str, text: Column) -> Column:
    """Wrap `text` in an XML element (empty string if null). Carriage returns are escaped, as parsers drop them."""
    content = _escape_entities(text, {**MARKUP_ENTITIES, "\r": "&#x0D;"})
    return F.coalesce(concat(f"<{name}>", content, f"</{name}>"), F.lit(""))
