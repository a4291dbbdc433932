import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetlens.llm.language_model import score_documents
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    replace_random_words,
    generate_text,
    words_of,
)

END_TOKEN = b" end"


class ReferenceModel:
    """Reference n-gram model that computes Witten-Bell smoothing recursively, without an automaton."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter()
        self.followed = Counter()
        for context, token in (ngram for text in texts for ngram in self.events(text)):
            for start in range(len(context) + 1):
                self.counts[context[start:], token] += 1
                self.followed[context[start:]] += 1
        self.followers = Counter(context for context, _ in self.counts)
        self.vocabulary = {token for _, token in self.counts}

    def events(self, text):
        tokens = [END_TOKEN, *words_of(text), END_TOKEN]
        return [
            (tuple(tokens[max(i - self.order + 1, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, context, token):
        count = self.counts[context, token]
        total = self.followed[context]
        if not context:
            return (count + 1) / (total + len(self.vocabulary) + 1)
        backoff_count = max(self.followers[context], 1)
        return (count + backoff_count * self.probability(context[1:], token)) / (
            total + backoff_count
        )

    def row(self, text):
        ngrams = self.events(text)
        return (
            len(ngrams),
            sum(token in self.vocabulary for _, token in ngrams),
            self.followed[()],
            sum(math.log10(self.probability((), token)) for _, token in ngrams),
            sum(math.log10(self.probability(*ngram)) for ngram in ngrams),
        )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_recursive_reference_model(corpus, small_blocks, order):
    rows = [
        (i, replace_random_words(generate_text(i % 9, 300), i, 20)) for i in range(30)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        rows[1],
        (40, generate_text(40, 20_000)),
        (45, "again " * 500),
        (50, generate_text(50, 200)),
    ]
    is_held_out = {doc_id: doc_id is not None and doc_id % 5 == 0 for doc_id, _ in rows}
    model = ReferenceModel(
        [text for doc_id, text in rows if not is_held_out[doc_id]], order
    )

    scored_rows = score_documents(
        corpus(rows), F.col("doc_id") % 5 == 0, order
    ).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored_rows:
        assert row.held_out == is_held_out[row.doc_id]
        assert row[2:] == pytest.approx(model.row(dict(rows)[row.doc_id]), rel=1e-9)
    if order > 1:
        assert all(
            row.score > row.base_score
            for row in scored_rows
            if row.held_out and row.doc_id < 30
        )


def test_context_with_single_continuation_has_low_backoff_weight(corpus):
    # "a", "b" and the end token each occur 10 times, always followed by the same token.
    scores = [
        row.score
        for row in score_documents(corpus([(1, "a b")] * 10), order=2).collect()
    ]
    assert scores == pytest.approx([3 * math.log10((10 + 11 / 34) / 11)] * 10)


def test_smoothed_probabilities_sum_to_one():
    model = ReferenceModel(["a b a c", "b a b", ""], 3)
    for context in [(), (END_TOKEN,), (b"a", b"b"), (b"c", b"c")]:
        assert sum(
            model.probability(context, token)
            for token in [*model.vocabulary, b"unknown"]
        ) == pytest.approx(1)


def test_handles_empty_training_set_and_empty_input(corpus):
    assert score_documents(corpus([(1, "a b")]), F.lit(True)).collect() == [
        (1, True, 3, 0, 0, 0.0, 0.0)
    ]
    assert score_documents(corpus([])).collect() == []
