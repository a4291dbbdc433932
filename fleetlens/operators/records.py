"""Reassemble multiline CSV records (quoted fields containing line breaks) without a sequential file scan.

A multiline record starts on a line with an odd number of quotes and ends on the next such line. Running sums determine
whether two consecutive odd-quote lines enclose a valid record, so a truncated line does not absorb the lines after it,
and a file of any size can be processed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.logic import is_true
from fleetlens.functions.text import concat, concat_ordered
from fleetlens.operators.ordered import WindowColumns, detect_skewed_groups, running

_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_COMPLETE_FIELDS_PATTERN = (
    rf"\A(?:{_QUOTED_FIELD_PATTERN})?+(?:,(?:{_QUOTED_FIELD_PATTERN})?+)*+\z"
)


def merge_multiline_csv_records(
    lines: DataFrame, num_fields: int, line_ending: str
) -> DataFrame:
    """Merge the lines of each `source_file` that together form a record of `num_fields` empty or quoted fields.

    Other lines pass through unchanged. As in a sequential parser, a line that closes one record cannot open the next.
    A record keeps the `file_line` of its first line. All columns other than `file_line` and `line_text` must be
    constant within a file.
    """
    text = F.col("line_text")
    is_odd = F.col("is_odd")
    order_by = [F.col("file_line")]
    quote_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))
    annotated_lines = lines.withColumn("is_odd", quote_count % 2 == 1).withColumns(
        {
            "opening": F.when(is_odd, _count_delimiters(concat(text, '"'), num_fields)),
            "inner": F.when(
                ~is_odd, _count_delimiters(concat('"', text, '"'), num_fields)
            ),
            "closing": F.when(is_odd, _count_delimiters(concat('"', text), num_fields)),
        }
    )

    opening_line = F.struct(
        "file_line", (F.col("opening") - F.col("inner_before")).alias("commas")
    )
    can_close_record = is_true(
        F.col("opener.commas") + F.col("inner_before") + F.col("closing")
        == num_fields - 1
    )
    # When consecutive odd-quote lines could each close a record, every second one must open a record instead.
    closes_record = can_close_record & (
        (F.col("odd_before") - F.col("chain_start")) % 2 == 1
    )
    windowed_lines = running(
        annotated_lines,
        detect_skewed_groups(lines, ["source_file"]),
        WindowColumns(
            order_by,
            sums={"odd_before": is_odd.cast("int"), "inner_before": F.col("inner")},
        ),
        WindowColumns(order_by, latest={"opener": F.when(is_odd, opening_line)}),
        WindowColumns(
            order_by,
            latest={
                "chain_start": F.when(is_odd & ~can_close_record, F.col("odd_before"))
            },
        ),
        WindowColumns(
            [F.desc("file_line")], latest={"next_closes": F.when(is_odd, closes_record)}
        ),
    )
    is_continuation = F.when(is_odd, closes_record).otherwise(F.col("next_closes"))
    first_line = F.when(is_continuation, F.col("opener.file_line")).otherwise(
        F.col("file_line")
    )
    lines_by_record = windowed_lines.groupBy(
        *lines.drop("file_line", "line_text").columns, first_line.alias("first_line")
    )
    records = lines_by_record.agg(
        concat_ordered(text, F.col("file_line"), line_ending).alias("line_text")
    )
    return records.withColumnRenamed("first_line", "file_line").select(*lines.columns)


def _count_delimiters(text: Column, num_fields: int) -> Column:
    """Count the commas between empty or quoted fields; for any other text return `num_fields`, too many for a record."""
    return F.when(
        text.rlike(_COMPLETE_FIELDS_PATTERN),
        F.length(F.regexp_replace(text, _QUOTED_FIELD_PATTERN, "")),
    ).otherwise(num_fields)
