"""Aggregate ordered rows into documents on the executors.

A busy server can produce more lines than fit in a single value or task, so documents are stored in parts
of roughly `spark.fleetlens.partBytes`. Concatenating the part bodies in `part_no` order reproduces the
document exactly, regardless of part size. Nearly all documents fit in a single part.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from html import escape

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numbers import integer_divide
from fleetlens.functions.text import concat, html_text, concat_ordered
from fleetlens.functions.times import format_iso_seconds
from fleetlens.operators.keyed import join_summary, broadcast_if_small, join_lookup
from fleetlens.operators.ordered import WindowColumns, detect_skewed_groups, running
from fleetlens.session import materialize

PART_BYTES_CONF = "spark.fleetlens.partBytes"
DEFAULT_PART_BYTES = 4 << 20

RED, YELLOW = "red", "yellow"
HEADING_WORDS = {
    "pct": "%",
    **{word: word.upper() for word in ("cpu", "ple", "io", "kb", "mb", "gb")},
}
STYLE = (
    "table{border-collapse:collapse}th,td{border:1px solid #999;padding:2px 6px;text-align:left}"
    "tr:nth-child(even){background:#f4f4f4}tr.red{background:#f8c9c4}tr.yellow{background:#fdeeb3}"
)
_TABLE_CLOSING = "</table>"
_PAGE_CLOSING = "</body></html>"


@dataclass(frozen=True, eq=False)
class Layout:
    """A document's prefix, line separator and suffix, each a literal or an expression over the document's row."""

    opening: str | Column = ""
    separator: str | Column = ""
    closing: str | Column = ""


def aggregate_lines_into_parts(
    lines: DataFrame,
    documents: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    layout: Layout,
    *aggregates: Column,
    sections: Sequence[str] = (),
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Aggregate each document's `text` lines into parts. Documents with no lines still get a part.

    The `sections` columns split a document into sections, each with the layout applied and its own output rows.
    Adds `part_no`, `line_count`, `body`, the `aggregates`, `closes` (the part ends its section) and `is_empty`
    (the section has no lines). `sized_like` is a cheap-to-compute DataFrame with at least as many rows per key
    as `lines`, used to detect skewed keys.
    """
    part_bytes = _get_part_bytes(lines)
    # End each section with a null-text sentinel row. An outer join would put all parts of a large section in one task.
    terminated_lines = lines.unionByName(documents.select(*keys, *sections), True)
    is_sentinel = F.col("text").isNull()
    window_columns = WindowColumns(
        [*sections, is_sentinel, *order],
        "_line",
        sums={"_bytes": F.octet_length("text")},
        latest={"_follows_end": is_sentinel},
    )
    groups = detect_skewed_groups(lines if sized_like is None else sized_like, keys)
    parts = (
        running(terminated_lines, groups, window_columns)
        .groupBy(
            *keys,
            *sections,
            (integer_divide(F.col("_bytes"), part_bytes) + 1).alias("part_no"),
        )
        .agg(
            F.count("text").alias("line_count"),
            concat_ordered(F.col("text"), F.col("_line"), layout.separator).alias(
                "body"
            ),
            F.bool_or(F.coalesce("_follows_end", F.lit(True))).alias("_opens"),
            F.bool_or(is_sentinel).alias("closes"),
            *aggregates,
        )
    )
    prefix = F.when(F.col("_opens"), layout.opening).when(
        F.col("line_count") > 0, layout.separator
    )
    body = F.concat_ws("", prefix, "body", F.when(F.col("closes"), layout.closing))
    enriched_parts = join_lookup(
        parts, documents, [*keys, *sections], ["part_no"], "inner", groups
    )
    is_empty = F.col("_opens") & (F.col("line_count") == 0)
    return enriched_parts.withColumns({"body": body, "is_empty": is_empty}).drop(
        "_opens"
    )


def aggregate_short_document_parts(
    lines: DataFrame,
    documents: DataFrame,
    keys: Sequence[str],
    order: str,
    layout: Layout,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate lines into parts, optimized for many `documents` that are all non-empty and nearly all short.

    Single-part documents need no cumulative size and are built in one aggregation. Only the rest are split
    with `aggregate_lines_into_parts`. Lines with no match in `documents` are dropped.
    Returns the `keys`, `part_no`, `line_count`, `body` and the `aggregates`.
    """
    # Lead with a hash: sorting is fast when the first key's leading bytes differ, but server names share a prefix.
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    hashed_keys = ["_key_hash", *keys]
    sizes = lines.groupBy(key_hash).agg(F.sum(F.octet_length("text")).alias("size"))
    long_doc_keys = materialize(
        sizes.filter(F.col("size") >= _get_part_bytes(lines)).drop("size")
    )
    matched_lines = join_summary(
        lines.select(key_hash, "*"),
        documents.select(key_hash, *keys),
        hashed_keys,
        "left_semi",
    )

    def aggregate_single_part(short_doc_lines: DataFrame) -> DataFrame:
        joined_text = concat_ordered(F.col("text"), F.col(order), layout.separator)
        body = F.concat_ws(
            "", F.lit(layout.opening), joined_text, F.lit(layout.closing)
        ).alias("body")
        part_columns = F.lit(1).cast("long").alias("part_no"), F.count("text").alias(
            "line_count"
        )
        return (
            short_doc_lines.groupBy(*hashed_keys)
            .agg(*part_columns, body, *aggregates)
            .drop("_key_hash")
        )

    if long_doc_keys.isEmpty():
        return aggregate_single_part(matched_lines)
    long_doc_keys = broadcast_if_small(long_doc_keys)
    short_doc_lines, long_doc_lines = (
        matched_lines.join(long_doc_keys, "_key_hash", how)
        for how in ("left_anti", "left_semi")
    )
    long_doc_parts = aggregate_lines_into_parts(
        long_doc_lines,
        long_doc_lines.select(*keys).distinct(),
        keys,
        [order],
        layout,
        *aggregates,
        sized_like=lines,
    )
    return aggregate_single_part(short_doc_lines).unionByName(
        long_doc_parts.drop("closes", "is_empty")
    )


def _get_part_bytes(lines: DataFrame) -> int:
    return int(lines.sparkSession.conf.get(PART_BYTES_CONF, str(DEFAULT_PART_BYTES)))


def concat_parts(
    parts: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Concatenate each key's parts into one `body`, for consumers that need the document as a single value."""
    return parts.groupBy(*keys).agg(
        *aggregates, concat_ordered(F.col("body"), F.col("part_no")).alias("body")
    )


@dataclass(frozen=True, eq=False)
class Section:
    """Rendering options for one table of an HTML report.

    `severity` colors a row `RED` or `YELLOW`. `columns` defaults to all columns except `server`; an array
    column renders one cell per element. `headings` is an array computed from the server's row, for headings
    that vary by server. `when_empty` is the message shown for a server with no rows; if None,
    the empty section is omitted.
    """

    name: str
    title: str
    order: Sequence[str] = ("server",)
    severity: Column | None = None
    columns: Sequence[str] | None = None
    headings: Column | None = None
    when_empty: str | None = "Nothing to report."

    def lines(self, number: int, df: DataFrame) -> DataFrame:
        """Render each row of `df` as an HTML table row in `text`, tagged with section `number`."""
        severity = F.lit(self.severity).cast("string")
        opening_tag = F.coalesce(concat('<tr class="', severity, '">'), F.lit("<tr>"))
        return df.select(
            "server",
            F.lit(number).alias("section_no"),
            F.struct(*self.order).alias(f"order_{number}"),
            severity.alias("severity"),
            concat(opening_tag, html_cells(df, self._shown(df)), "</tr>").alias("text"),
        )

    def opening(self, df: DataFrame) -> Column:
        headings = self._shown(df) if self.headings is None else self.headings
        return concat(f"<h2>{escape(self.title)}</h2>", _table_opening(headings))

    def _shown(self, df: DataFrame) -> Sequence[str]:
        return self.columns or [name for name in df.columns if name != "server"]


def html_cells(df: DataFrame, columns: Sequence[str]) -> Column:
    """Render the given columns as HTML-escaped table cells, leaving nulls blank."""
    dtypes = dict(df.dtypes)

    def format_cell(name: str) -> Column:
        if dtypes[name].startswith("array"):
            return F.array_join(
                F.transform(F.col(name).cast("array<string>"), html_text),
                "</td><td>",
                "",
            )
        if dtypes[name].startswith("timestamp"):
            return format_iso_seconds(F.col(name))
        return (
            html_text(F.col(name))
            if dtypes[name] == "string"
            else F.col(name).cast("string")
        )

    return concat(
        "<td>",
        F.array_join(F.array(*map(format_cell, columns)), "</td><td>", ""),
        "</td>",
    )


def _format_heading(column: str) -> str:
    text = " ".join(
        HEADING_WORDS.get(word, word) for word in column.removeprefix("is_").split("_")
    )
    return text[:1].upper() + text[1:]


def _table_opening(headings: Sequence[str] | Column) -> Column:
    if isinstance(headings, Column):
        header = F.array_join(F.transform(headings, html_text), "</th><th>")
    else:
        header = "</th><th>".join(escape(_format_heading(name)) for name in headings)
    return concat("<table><tr><th>", header, "</th></tr>")


def _page_opening(subject: Column) -> Column:
    head = f'<!DOCTYPE html><html><head><meta charset="utf-8"/><style>{STYLE}</style></head>'
    return concat(head, "<body><h1>", html_text(subject), "</h1>")


def html_table(headings: Sequence[str] | Column, table_rows: Column) -> Column:
    """Wrap rendered rows in an HTML table. `headings` is a sequence of column names or an array column of labels."""
    return concat(_table_opening(headings), table_rows, _TABLE_CLOSING)


def html_page(subject: Column, content: Column) -> Column:
    return concat(_page_opening(subject), content, _PAGE_CLOSING)


def render_section_parts(
    servers: DataFrame, sections: Mapping[Section, DataFrame]
) -> DataFrame:
    """Render each section as one HTML table per row of `servers`, which must have `server` and `subject` columns.

    Returns those two columns plus `section_no`, `section_name`, `part_no`, `line_count`, `flagged_rows` (the
    number of red rows), `body` and `is_last` (the part ends the document). Omitted sections have an
    empty body. All sections share one shuffle.
    """
    sections_by_number = dict(enumerate(sections, start=1))
    section_no = F.col("section_no")
    lines = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (
            section.lines(number, sections[section])
            for number, section in sections_by_number.items()
        ),
    )
    openings = (
        F.when(section_no == number, section.opening(sections[section]))
        for number, section in sections_by_number.items()
    )
    parts = aggregate_lines_into_parts(
        lines,
        servers.withColumn("section_no", F.explode(F.lit(list(sections_by_number)))),
        ["server"],
        [f"order_{number}" for number in sections_by_number],
        Layout(F.coalesce(*openings), "", _TABLE_CLOSING),
        F.count_if(F.col("severity") == RED).alias("flagged_rows"),
        sections=["section_no"],
    )
    empty_messages = F.lit(
        [
            section.when_empty and f"<p>{escape(section.when_empty)}</p>"
            for section in sections
        ]
    )
    empty_section_body = F.coalesce(
        concat(F.col("body"), F.element_at(empty_messages, section_no)), F.lit("")
    )
    return parts.select(
        "server",
        "subject",
        section_no,
        F.element_at(F.lit([section.name for section in sections]), section_no).alias(
            "section_name"
        ),
        "part_no",
        "line_count",
        "flagged_rows",
        F.when(F.col("is_empty"), empty_section_body)
        .otherwise(F.col("body"))
        .alias("body"),
        (F.col("closes") & (section_no == len(sections))).alias("is_last"),
    )


def render_html_documents(parts: DataFrame) -> DataFrame:
    """Combine the output of `render_section_parts` into the parts of each server's HTML document.

    Returns `server`, `part_no`, `subject` and `body`.
    """
    body = F.concat_ws(
        "",
        F.when(F.col("part_no") == 1, _page_opening(F.col("subject"))),
        concat_ordered(F.col("body"), F.col("section_no")),
        F.when(F.bool_or("is_last"), _PAGE_CLOSING),
    )
    return parts.groupBy("server", "part_no", "subject").agg(body.alias("body"))
