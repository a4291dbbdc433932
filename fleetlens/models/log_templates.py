"""Mine message templates from the fleet's error logs and detect new or surging ones.

Regexes mask recognizable variable fields, leaving few distinct normalized messages (`shape`). Names
cannot be matched by regex, so they are learned: a position is variable when many distinct words occur
in the same context, meaning the same neighboring words and the same first word of the message. This
needs only counts, with no pairwise message comparison.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.times import moment
from fleetlens.operators.keyed import join_summary
from fleetlens.operators.logs import get_distinct_error_entries
from fleetlens.session import materialize

WILDCARD = "<*>"
MAX_NAME_WORDS = 3

# Patterns for variable fields, applied in order. Each pattern matches its first character before any
# lookbehind, which is several times faster than evaluating the lookbehind at every position.
MASKS = {
    "<text>": r"""['"](?:(?<=")[^"]*+"|(?<=')(?<!\w')[^']*+')""",
    "<path>": r"\\(?<=[A-Za-z]:\\|\\\\)(?:[^,;\r\n]{0,260}?\.[A-Za-z]{3}\b|[^\s,;]++)",
    "<uuid>": r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",
    "<id>": r"0x(?<!\w0x)\p{XDigit}++",
    "<n>": r"\d(?<!\w\d)\d*+(?:[.:]\d++)*+",
}


def normalize_message(text: Column) -> Column:
    """Apply `MASKS` and deduplicate the masked lines, so dumps of any length normalize to the same shape."""
    for mask, pattern in MASKS.items():
        text = F.regexp_replace(text, pattern, mask)
    lines = F.array_distinct(F.split(text, r"[\r\n]+"))
    return F.trim(F.regexp_replace(F.array_join(lines, " "), r"\s+", " "))


def learn_templates(shapes: DataFrame, min_variants: int = 4) -> DataFrame:
    """Derive a `template` per distinct `shape`. Positions with at least `min_variants` distinct words become `<*>`.

    A learned position also matches names of up to `MAX_NAME_WORDS` words. Adjacent identical masks are merged.
    """
    words = F.col("words")
    position = F.col("at")
    width = F.col("width")
    tokenized = shapes.select(
        "shape",
        F.unhex(F.sha2("shape", 256)).alias("shape_id"),
        F.split("shape", " ").alias("words"),
    )
    context_hash = F.xxhash64(
        words[0], F.get(words, position - 1), F.get(words, position + width)
    )
    spans = (
        tokenized.select("shape_id", words, F.posexplode(words).alias("at", "word"))
        .withColumn("width", F.explode(F.sequence(F.lit(1), F.lit(MAX_NAME_WORDS))))
        .filter((position > 0) & ((width == 1) | (position + width < F.size(words))))
        .select("shape_id", position, width, "word", context_hash.alias("spot"))
    )
    variant_counts = (
        spans.filter(width == 1)
        .groupBy("spot")
        .agg(F.count_distinct("word").alias("variants"))
    )
    variable_positions = (
        join_summary(
            spans,
            variant_counts.filter(F.col("variants") >= min_variants),
            ["spot"],
            "left_semi",
        )
        .groupBy("shape_id")
        .agg(
            F.flatten(F.collect_list(F.sequence(position, position + width - 1))).alias(
                "variable"
            )
        )
    )
    masked_words = F.transform(
        words,
        lambda word, index: F.when(
            F.array_contains("variable", index), WILDCARD
        ).otherwise(word),
    )
    template = F.regexp_replace(
        F.array_join(masked_words, " "), r"(<[a-z*]+>)(?: \1)++", "$1"
    )
    return tokenized.join(variable_positions, "shape_id", "left").select(
        "shape", template.alias("template")
    )


def template_trends(
    log_lines: DataFrame,
    as_of: datetime,
    hours: float = 24,
    surge_factor: float = 2,
    min_variants: int = 4,
) -> DataFrame:
    """Compare each template's entry count in the lookback window with the count expected from its historical rate.

    `status` is `new` if it never occurred before the window, `gone` if it is absent from the window, `surging` if its
    count is at least `surge_factor` times expected and three Poisson standard deviations above it, else `steady`.
    """
    window_start = as_of - timedelta(hours=hours)
    logged_at = F.col("logged_at")
    counts = materialize(
        get_distinct_error_entries(log_lines)
        .filter((logged_at <= moment(as_of)) & F.col("line_text").rlike(r"\S"))
        .groupBy("line_text", "server")
        .agg(
            F.count_if(logged_at < moment(window_start)).alias("earlier_entries"),
            F.count_if(logged_at >= moment(window_start)).alias("recent_entries"),
            F.min(logged_at).alias("first_at"),
            F.max(logged_at).alias("last_at"),
        )
        .withColumn("shape", normalize_message(F.col("line_text")))
    )
    history_start = counts.agg(F.min("first_at")).first()[0] or window_start
    history_hours = max((window_start - history_start) / timedelta(hours=1), 1)

    templates = learn_templates(
        materialize(counts.select("shape").distinct()), min_variants
    )
    recent = F.col("recent_entries")
    earlier = F.col("earlier_entries")
    expected = F.col("expected_entries")
    status = (
        F.when(earlier == 0, "new")
        .when(recent == 0, "gone")
        .when(
            recent
            >= F.greatest(expected * surge_factor, expected + 3 * F.sqrt(expected)),
            "surging",
        )
        .otherwise("steady")
    )
    return (
        counts.join(templates, "shape")
        .groupBy("template")
        .agg(
            F.min("line_text").alias("example"),
            F.count_distinct("server").alias("servers"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum(earlier).alias("earlier_entries"),
            F.sum(recent).alias("recent_entries"),
        )
        .withColumn("expected_entries", F.round(earlier * (hours / history_hours), 2))
        .withColumn("status", status)
    )
