"""Detection and masking of personal data (PII).

Regex patterns with validators detect standard formats of e-mail addresses, IP addresses, card numbers and phone
numbers. A semi-Markov CRF covers what they miss: obfuscated addresses, national phone formats, IPv6, social security
numbers, and values that run into an adjacent number. Rows are processed within their partition, without a shuffle.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fleetlens.llm.arrays import bounds_of, numbers, iter_batch_slices
from fleetlens.llm.corpus import (
    repartition_if_needed,
    select_text_columns,
    sanitize_text,
)
from fleetlens.llm.span_examples import made_up_examples
from fleetlens.llm.span_model import ANCHOR, Span, SpanModel, luhn_sum

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "ssn")

_MAILBOX_CHARACTERS = f"{string.ascii_letters}{string.digits}._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"


def train_tagger(
    docs: DataFrame,
    annotated: DataFrame | None = None,
    sample_size: int = 1000,
    made_up: int = 4000,
    context_words: int = 32,
) -> SpanModel:
    """Train a tagger on `made_up` synthetic lines, using context words from up to `sample_size` documents.

    Each document contributes up to `context_words` words, sampled from its full text. Words longer than 200 characters
    are split. Words containing a digit or an at sign are skipped, since they could be PII themselves.
    `annotated` optionally adds up to `sample_size` short lines of `text` with `spans` of `kind`, `start` and `end`,
    which may introduce new kinds. Sampling is hash-based, so the same input produces the same model.
    """
    sampled_docs = _sample(
        select_text_columns(docs),
        sample_size,
        _sample_context_words(context_words).alias("words"),
    )
    examples = made_up_examples(
        [word for row in sampled_docs for word in row.words], made_up
    )
    if annotated is not None:
        annotated_rows = _sample(
            annotated.select(sanitize_text().alias("text"), "spans"),
            sample_size,
            "text",
            "spans",
        )
        examples += [
            (text, [Span(span.kind, span.start, span.end) for span in spans or []])
            for text, spans in annotated_rows
        ]
    kinds = dict.fromkeys(
        [*KINDS, *(span.kind for _, spans in examples for span in spans)]
    )
    return SpanModel.fit(examples, list(kinds))


def find_personal_data(docs: DataFrame, tagger: SpanModel) -> DataFrame:
    """Return each row's `doc_id` and its PII `spans`, sorted by kind and start.

    Each span has `kind`, `start` and `end` (code point offsets), and `by_pattern`. All pattern matches are kept, even
    where kinds overlap. Tagger spans are added only if they overlap no pattern match.

    Null or empty text has no spans. Duplicate rows and rows with a null id are processed like any other. Texts are
    searched in full regardless of length, other columns are ignored regardless of name, and empty input yields no rows.
    """
    tagger_broadcast = docs.sparkSession.sparkContext.broadcast(vars(tagger))
    span_type = pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "by_pattern": pa.bool_(),
        }
    )

    @F.arrow_udf(_SPANS_TYPE)
    def detect_spans_udf(texts: pa.Array) -> pa.Array:
        spans_by_row = {
            row: spans
            for row, _, spans in _detect_spans(
                texts, SpanModel(**tagger_broadcast.value)
            )
        }
        return pa.array(
            [spans_by_row.get(row, ()) for row in range(len(texts))],
            pa.list_(span_type),
        )

    return repartition_if_needed(select_text_columns(docs)).select(
        "doc_id", detect_spans_udf("text").alias("spans")
    )


def mask_personal_data(docs: DataFrame, tagger: SpanModel) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and take the kind of the first. Nulls and other columns are preserved.
    """
    tagger_broadcast = docs.sparkSession.sparkContext.broadcast(vars(tagger))

    @F.arrow_udf("string")
    def mask_text_udf(texts: pa.Array) -> pa.Array:
        masked_by_row = {
            row: _mask_spans(text, spans)
            for row, text, spans in _detect_spans(
                texts, SpanModel(**tagger_broadcast.value)
            )
        }
        return pa.array(
            [masked_by_row.get(row) for row in range(len(texts))], pa.string()
        )

    return docs.withColumn("text", F.coalesce(mask_text_udf(sanitize_text()), "text"))


def find_pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost matches that pass validation, in time linear in the text length."""
    spans, search_start = [], 0
    # Matching outwards from the at sign avoids trying every start position in a long word.
    for match in _MAIL_DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : match.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        has_mailbox = start < match.start()
        spans += [Span("email", start, match.end())] * has_mailbox
        search_start = match.end() if has_mailbox else match.start()
    detectors = {
        "ip": (_IP, _is_ip),
        "card": (_CARD, _is_card),
        "phone": (_PHONE, _is_phone),
    }
    for kind, (pattern, is_valid) in detectors.items():
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def _sample_context_words(count: int) -> Column:
    """Sample up to `count` words of `text` by lowest hash of word and position, excluding those matching `ANCHOR`."""
    words = F.filter(
        F.regexp_extract_all("text", F.lit(r"(?U)\S{1,200}"), 0),
        lambda word: ~word.rlike(ANCHOR),
    )
    hashed_words = F.transform(
        words,
        lambda word, pos: F.struct(F.xxhash64("doc_id", pos, word), word.alias("word")),
    )
    return F.slice(F.sort_array(hashed_words), 1, count)["word"]


def _sample(df: DataFrame, size: int, *columns: Column | str) -> list[Row]:
    """Collect `columns` for up to `size` rows with the lowest hashes.

    Rows are prefiltered by hash, since every task would otherwise send `size` rows.
    """
    sample_key = F.xxhash64(*df.columns) / 2.0**64 + 0.5
    prefiltered = df.filter(sample_key <= 2 * size / max(df.count(), 1)).select(
        sample_key.alias("draw"), *columns
    )
    return prefiltered.orderBy("draw").drop("draw").take(size)


def _is_ip(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_card(value: str) -> bool:
    digits = re.sub(r"\D", "", value)
    return 13 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= sum(map(str.isdigit, value)) <= 15


def _detect_spans(
    texts: pa.Array, tagger: SpanModel
) -> Iterator[tuple[int, str, list[tuple]]]:
    """Yield the row index, text and sorted spans of each text with PII. Spans never cross a line break."""
    prefilter_regex = "." if tagger.unanchored else ANCHOR
    is_candidate = re.compile(prefilter_regex).search
    kinds = list(dict.fromkeys([*PATTERN_KINDS, *tagger.kinds]))
    for batch_slice in iter_batch_slices(texts):
        rows = batch_slice.start + np.flatnonzero(
            numbers(pc.match_substring_regex(texts[batch_slice], prefilter_regex))
        )
        candidate_texts = {row: texts[row].as_py() for row in rows.tolist()}
        lines = [
            (row, line)
            for row in candidate_texts
            for line in re.finditer(".+", candidate_texts[row])
            if is_candidate(line[0])
        ]
        joined_text, bounds = "\n".join(line[0] for _, line in lines), bounds_of(
            [len(line[0]) + 1 for _, line in lines]
        )

        pattern_spans, in_pattern_span = find_pattern_spans(joined_text), np.zeros(
            len(joined_text), bool
        )
        for span in pattern_spans:
            in_pattern_span[span.start : span.end] = True
        tagger_spans = [
            span
            for span in tagger.tag(joined_text)
            if not in_pattern_span[span.start : span.end].any()
        ]

        spans_by_row: dict[int, list[tuple]] = {}
        for span in sorted(
            pattern_spans + tagger_spans, key=lambda s: (kinds.index(s.kind), s.start)
        ):
            line_idx = np.searchsorted(bounds, span.start, "right") - 1
            (row, line), by_pattern = lines[line_idx], bool(in_pattern_span[span.start])
            offset = line.start() - int(bounds[line_idx])
            spans_by_row.setdefault(row, []).append(
                (span.kind, span.start + offset, span.end + offset, by_pattern)
            )
        yield from (
            (row, candidate_texts[row], spans) for row, spans in spans_by_row.items()
        )


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
