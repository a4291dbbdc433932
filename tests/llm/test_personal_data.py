"""All addresses and numbers in these tests are synthetic."""

import itertools
import re
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm.personal_data import (
    KINDS,
    find_personal_data,
    mask_personal_data,
    find_pattern_spans,
    train_tagger,
)
from fleetlens.llm.span_examples import made_up_examples
from fleetlens.llm.span_model import Span, SpanModel, viterbi_decode
from tests.llm.texts import EDGE_CASE_ROWS, sort_rows, generate_text


@pytest.fixture(scope="module")
def tagger():
    return SpanModel.fit(made_up_examples(generate_text(0, 500).split(), 4000), KINDS)


def find_pii_with_regex(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn_sum = sum(
            digit * 2 % 10 + digit // 5 if pos % 2 else digit
            for pos, digit in enumerate(digits[::-1])
        )
        return {
            "email": lambda: True,
            "ip": lambda: max(map(int, value.split("."))) <= 255,
            "card": lambda: 13 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": lambda: 9 <= len(digits) <= 15,
        }[kind]()

    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    matches = (
        (kind, match)
        for kind, pattern in patterns.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


TEXT_FRAGMENTS = st.sampled_from(
    [*"a@.-+ (é\n٣", "@b.c", "1.", "255.", "0256", "0000000", "+1 555", "4242 "]
)


@settings(max_examples=1500)
@given(st.lists(TEXT_FRAGMENTS, min_size=10, max_size=30))
def test_pattern_spans_match_reference_regexes(fragments):
    assert find_pattern_spans("".join(fragments)) == find_pii_with_regex(
        "".join(fragments)
    )


def test_viterbi_decode_finds_optimal_segmentation():
    rng = np.random.default_rng(0)
    for _ in range(100):
        transitions = rng.normal(size=(2, 2))
        candidates = rng.integers((6, 3, 2), size=(8, 3))
        scores = {
            (start + size + 1, start, kind): rng.normal()
            for start, size, kind in candidates
        }

        def score_path(path):
            transition_scores = (
                transitions[prev[2], curr[2]]
                for prev, curr in zip(path, path[1:])
                if prev[0] == curr[1]
            )
            return sum(map(scores.get, path)) + sum(transition_scores)

        subsets = (
            path
            for size in range(7)
            for path in itertools.combinations(sorted(scores), size)
        )
        best_score = max(
            score_path(path)
            for path in subsets
            if all(prev[0] <= curr[1] for prev, curr in zip(path, path[1:]))
        )
        decoded = viterbi_decode(
            [(*key, score) for key, score in scores.items()], transitions
        )
        assert score_path(decoded) == pytest.approx(best_score)


def test_exact_span_precision_and_recall_on_held_out_examples(tagger):
    examples = made_up_examples(generate_text(1, 500).split(), 600, seed=1)
    expected = {(i, span) for i, (_, spans) in enumerate(examples) for span in spans}
    predicted = {
        (i, span) for i, (text, _) in enumerate(examples) for span in tagger.tag(text)
    }
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


def test_tagger_detects_pii_missed_by_patterns(corpus, tagger):
    text = "😀 ann@example.com\nask bob [at] example [dot] com or +1 (269) 555-3296 4242424242424242 on 2024-05-17"
    long_text = f"{'x' * 300_000} {'7 ' * 20_000}and 10.0.0.1"
    rows = [
        (1, text),
        (1, text),
        (2, long_text),
        (3, "Licensed under version 2.0. Order 4242424242424241"),
        *EDGE_CASE_ROWS,
    ]
    result = find_personal_data(corpus(rows), tagger).collect()
    actual = [
        (row.doc_id, kind, dict(rows)[row.doc_id][start:end], by_pattern)
        for row in result
        for kind, start, end, by_pattern in row.spans
    ]
    first_doc_matches = [
        (1, "email", "ann@example.com", True),
        (1, "email", "bob [at] example [dot] com", False),
        (1, "card", "4242424242424242", False),
        (1, "phone", "+1 (269) 555-3296", False),
    ]
    assert len(result) == len(rows)
    assert actual == [
        *first_doc_matches,
        *first_doc_matches,
        (2, "ip", "10.0.0.1", True),
    ]


def test_masking_preserves_columns_and_non_pii_text(corpus, tagger):
    docs_df = corpus([(1, "é root@10.0.0.1, then (555) 010-4477."), *EDGE_CASE_ROWS])
    masked_df = mask_personal_data(docs_df, tagger)
    assert masked_df.columns == docs_df.columns
    expected = [(1, "é [EMAIL], then [PHONE]."), *EDGE_CASE_ROWS]
    assert sort_rows(row[:2] for row in masked_df.collect()) == sort_rows(expected)


def test_tagger_learns_new_entity_type_from_annotations_with_empty_corpus(
    spark, corpus
):
    rows = [
        (f"badge EMP/{1000 + 7 * i} seen", [("badge", 6, 14)]) for i in range(200)
    ] + [(None, None)]
    annotations_df = spark.createDataFrame(
        rows, "text string, spans array<struct<kind: string, start: int, end: int>>"
    )
    tagger = train_tagger(corpus([]), annotations_df, made_up=300)
    assert tagger.tag("badge EMP/9876 seen") == [("badge", 6, 14)]
    assert find_personal_data(corpus([]), tagger).collect() == []


def test_masks_uppercase_obfuscated_email(corpus, tagger):
    docs_df = corpus([(1, "ask jo [AT] example [DOT] com or")])
    assert mask_personal_data(docs_df, tagger).first().text == "ask [EMAIL] or"


def test_tagger_learns_annotated_spans_without_digit_or_at_sign(corpus):
    examples = made_up_examples(generate_text(0, 500).split(), 300)
    for word in generate_text(2, 150).split():
        examples.append((f"dear {word} Doe, hello", [Span("name", 5, 9 + len(word))]))
        examples.append(
            (
                f"mail {word} at example dot com today",
                [Span("email", 5, 24 + len(word))],
            )
        )
    model = SpanModel.fit(examples, [*KINDS, "name"])
    docs_df = corpus(
        [(1, "dear Jo Doe, hello\nmail jo at example dot com today\nnothing more")]
    )
    assert (
        mask_personal_data(docs_df, model).first().text
        == "dear [NAME], hello\nmail [EMAIL] today\nnothing more"
    )
    assert model.unanchored == ("email", "name")


def test_fit_warns_about_skipped_spans():
    with pytest.warns(UserWarning, match="Left out 1 spans"):
        SpanModel.fit([("badge 12345", [Span("badge", 6, 9)])], ["badge"])


def test_context_words_are_sampled_from_entire_text(corpus, monkeypatch):
    sampled_words = []
    monkeypatch.setattr(
        "fleetlens.llm.personal_data.made_up_examples",
        lambda words, _: sampled_words.extend(words) or [],
    )
    train_tagger(
        corpus([(1, "early " * 300 + "middle 42 " * 300 + "late " * 300), (2, None)])
    )
    assert (
        set(sampled_words) == {"early", "middle", "late"} and len(sampled_words) == 32
    )


# Hand-written, independently of the training data generator. Braces mark the expected spans.
ANNOTATED_SAMPLES = """
    Call the front desk on {phone (415)555-0132} before noon.
    Our London office is at {phone 020 7946 0958}, weekdays only.
    Tel. {phone 030 12345678}
    Appelez le {phone 01 99 00 12 34} après 18h.
    Mobile {phone 07700 900123} or landline {phone 0161 496 0000}.
    Toll free: {phone 1-800-555-0199}
    In Sydney ring {phone (02) 5550 1234}.
    Zürich: {phone 044 555 01 23}
    Fax {phone 0221/4710999}; reception {phone 212.555.0175}
    Bel ons op {phone 020-555 0123}.
    Text me at {phone 555 0142} tonight.
    The resolver answered from {ip 2607:f8b0:4005:80a::200e} at once.
    Bind to {ip 2001:db8::1} or to {ip fe80::1ff:fe23:4567:890a}.
    Full form {ip 2001:0db8:85a3:0000:0000:8a2e:0370:7334} is rare.
    Blocked {ip 203.0.113.77} after 12 tries.
    Write to {email maria [at] example [dot] org} for a copy.
    Reach {email j.doe(at)example.com} today.
    The number on the form was {ssn 219-09-9999}.
    SSN: {ssn 078-05-1120}
    Paid with {card 4111 1111 1111 1111} last week.
    Amex {card 3782 822463 10005} expired.
    Invoice 100-20-3000 is overdue.
    See part 455-12-0099 and order 320-44-1001.
    The meeting moved from 09:30:00 to 11:45 on 03/04/2021.
    Revenue rose to 1,250,000 in 2019-2020, up 14%.
    Upgrade from v2.14.3 to 3.0.1 by 01.02.2024.
    ISBN 978-3-16-148410-0, pp. 112-119.
    The winning numbers were 12 19 23 31 44.
    Use std::vector2 or Foo::bar1 in C++11.
    The probe is at 48.8584, -2.2945 and 0.000125 off.
""".strip().splitlines()


def test_precision_and_recall_on_hand_written_lines(tagger):
    annotation_pattern = re.compile(r"\{(\w+) ([^}]*)\}")
    expected = {
        annotation
        for line in ANNOTATED_SAMPLES
        for annotation in annotation_pattern.findall(line)
    }
    lines = [annotation_pattern.sub(r"\2", line) for line in ANNOTATED_SAMPLES]
    predicted = {
        (kind, line[start:end])
        for line in lines
        for kind, start, end in tagger.tag(line)
    }
    assert len(expected & predicted) >= 0.9 * len(predicted), predicted - expected
    assert len(expected & predicted) >= 0.85 * len(expected), expected - predicted


def test_training_memory_per_example_is_bounded():
    def measure_peak_bytes(n_examples):
        examples = made_up_examples(generate_text(0, 500).split(), n_examples)
        tracemalloc.start()
        try:
            SpanModel.fit(examples, KINDS)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert (measure_peak_bytes(800) - measure_peak_bytes(160)) / 640 < 12_000
