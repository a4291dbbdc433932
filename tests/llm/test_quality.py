import math
from collections import Counter

import numpy as np
import pytest

from fleetlens.llm.quality import (
    BYTE_CLASSES,
    document_statistics,
    fit_quality,
    filter_by_quality,
    score_quality,
)
from tests.llm.texts import EDGE_CASE_ROWS, generate_text, make_shingles, words_of


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int").coalesce(1)


def document(number):
    """Generate a synthetic document, corrupted in one of four ways if `number` is a multiple of 3."""
    text = generate_text(number, 40 + number % 170)
    corrupted_texts = [
        text.upper(),
        text.replace(" ", "### "),
        text.replace(" ", " | "),
        f"{generate_text(number, 3)} " * 40,
    ]
    return text if number % 3 else corrupted_texts[number // 3 % 4]


def test_model_matches_reference_formula_and_generalises_to_unseen_documents(
    spark, corpus
):
    rows = [(doc_id, document(doc_id)) for doc_id in range(400)] + [
        *EDGE_CASE_ROWS,
        (1000, generate_text(0, 100_000)),
    ]
    docs_df = corpus([*rows, rows[399]])
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(300)]
    statistics_df = document_statistics(docs_df)
    model = fit_quality(
        statistics_df,
        make_labels_df(spark, [*labels, labels[0], (301, None), (None, 1), (7777, 0)]),
    )
    scored = score_quality(statistics_df, model).collect()

    assert len(scored) == len(rows) + 1 and all(0 <= row.score <= 1 for row in scored)
    assert all(row.predicted == (row.doc_id % 3 > 0) for row in scored[300:400])
    assert [row.doc_id for row in filter_by_quality(docs_df, model).collect()] == [
        row.doc_id for row in scored if row.predicted
    ]

    features = np.array([row.statistics for row in statistics_df.collect()])
    features_by_class = [
        features[[doc_id for doc_id, quality in labels if quality == label]]
        for label in (0, 1)
    ]
    pooled_covariance = (
        sum(
            len(samples) * np.cov(samples.T, bias=True) for samples in features_by_class
        )
        / 300
    )
    for class_features, class_model in zip(features_by_class, (model.poor, model.good)):
        blended_covariance = (
            0.8 * np.cov(class_features.T, bias=True) + 0.2 * pooled_covariance
        )
        covariance = 0.9 * blended_covariance + np.diag(
            0.1 * features[:300].var(axis=0) + 1e-6
        )
        centred = features - class_features.mean(axis=0)
        squared_distances = np.einsum(
            "ij,ji->i", centred, np.linalg.solve(covariance, centred.T)
        )
        expected = (
            np.log((len(class_features) + 1) / 302)
            - (np.linalg.slogdet(covariance)[1] + squared_distances) / 2
        )
        assert class_model.log_density(features) == pytest.approx(expected, rel=1e-6)


def reference_statistics(text):
    text_bytes = (text or "").encode()
    words = words_of(text)
    n_words = len(words)
    n_trigrams = max(len(words) - 2, bool(words))
    word_counts = [
        sum(len(word) <= 3 for word in words),
        n_words - len(set(words)),
        max(Counter(words).values(), default=1) - 1,
        n_trigrams - len(make_shingles(words, 3)),
    ]
    byte_counts = [
        sum(map(text_bytes.count, chars.encode())) for chars in BYTE_CLASSES.values()
    ]
    ratios = [count / max(n_words, 1) for count in word_counts] + [
        count / max(len(text_bytes), 1) for count in byte_counts
    ]
    length_features = [math.log1p(n_words), sum(map(len, words)) / max(n_words, 1)]
    return [
        *map(math.log1p, length_features),
        *(math.asin(math.sqrt(ratio)) for ratio in ratios),
    ]


def test_statistics_match_reference_implementation(corpus):
    texts = dict(
        [
            *enumerate(map(document, range(15))),
            *EDGE_CASE_ROWS,
            (50, "A1, a1,\n(b) $2\n" * 9),
            (51, generate_text(0, 9**5)),
        ]
    )
    for doc_id, statistics in document_statistics(
        corpus(list(texts.items()))
    ).collect():
        assert statistics == pytest.approx(reference_statistics(texts.pop(doc_id)))
    assert not texts


def test_model_trained_on_single_class_keeps_all_documents(spark, corpus):
    docs_df = corpus(EDGE_CASE_ROWS)
    model = fit_quality(document_statistics(docs_df), make_labels_df(spark, [(903, 0)]))
    scored = score_quality(document_statistics(docs_df), model).collect()
    assert [row.score for row in scored] == pytest.approx([1 / 3] * len(EDGE_CASE_ROWS))
    assert filter_by_quality(docs_df, model).count() == len(EDGE_CASE_ROWS)
    assert score_quality(document_statistics(corpus([])), model).collect() == []
