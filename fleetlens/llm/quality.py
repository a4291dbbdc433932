"""Quality classifier using regularised quadratic discriminant analysis of document statistics (Friedman, 1989)."""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import (
    to_byte_buffer,
    to_list_array,
    bounds_to_segment_ids,
    mark_run_starts,
    iter_batch_slices,
    flatten_lists,
)
from fleetlens.llm.corpus import (
    repartition_if_needed,
    select_text_columns,
    sanitize_text,
)
from fleetlens.llm.words import build_shingles, split_words

# Byte classes whose relative frequencies in a text are used as features.
BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "punctuation": ".,;:?'\"()-",
    "symbols": "!#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": "\n",
}
STATISTICS = (
    "words",
    "word_length",
    "short_words",
    "repeated_words",
    "top_word",
    "repeated_trigrams",
    *BYTE_CLASSES,
)
THRESHOLD = 0.7

_CLASS_OF_BYTE = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(BYTE_CLASSES.values(), 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian. `whitener` is the precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitener: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Gaussian:
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            math.log(prior) - np.log(np.diag(cholesky)).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        squared_mahalanobis = np.square((features - self.mean) @ self.whitener.T).sum(
            axis=1
        )
        return self.log_weight - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier. If either class had no labels, `is_informed` is False and only the priors differ."""

    poor: Gaussian
    good: Gaussian
    is_informed: bool = True

    def score(self, statistics: Column) -> Column:
        """Return the posterior probability that a document is good, given its statistics."""

        @F.arrow_udf("double")
        def posterior_udf(feature_lists: pa.Array) -> pa.Array:
            features = flatten_lists(feature_lists)[0].reshape(-1, len(self.good.mean))
            log_odds = self.good.log_density(features) - self.poor.log_density(features)
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return posterior_udf(statistics)


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `statistics` for each row, computed over the full text without truncation.

    Null text is treated as empty. Other columns are ignored regardless of name, and empty input returns no rows.
    """
    return repartition_if_needed(select_text_columns(docs)).select(
        "doc_id", _statistics_column(F.col("text")).alias("statistics")
    )


def fit_quality(
    statistics: DataFrame,
    labels: DataFrame,
    pooling: float = 0.2,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit the classifier on all `statistics` rows whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Only aggregated sums are collected to the driver. Each class covariance is shrunk towards the pooled covariance
    by `pooling`, then towards the overall variances by `shrinkage`. Labels are deduplicated and nulls are ignored.
    If a class is missing, every document gets the same score: the fraction of good labels with add-one smoothing.
    """
    valid_labels = (
        labels.select("doc_id", F.col("quality").cast("int"))
        .filter(F.col("quality").isin(0, 1))
        .distinct()
    )
    moments = _moments(
        statistics.select("doc_id", "statistics").join(valid_labels, "doc_id")
    )
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        fallbacks = (
            Gaussian.of(np.zeros(len(STATISTICS)), np.eye(len(STATISTICS)), prior)
            for prior in priors
        )
        return QualityModel(*fallbacks, is_informed=False)

    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled = np.average(covariances, axis=0, weights=counts)
    variances = np.diag(np.diag(_mean_and_covariance(moments.sum(axis=0))[1]))
    # The ridge term prevents a constant feature from making a covariance matrix singular.
    ridge = 1e-6 * np.eye(len(STATISTICS))
    blended = [
        (1 - pooling) * covariance + pooling * pooled for covariance in covariances
    ]
    regularised = [
        (1 - shrinkage) * covariance + shrinkage * variances + ridge
        for covariance in blended
    ]
    return QualityModel(*map(Gaussian.of, means, regularised, priors))


def score_quality(
    statistics: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, a `score` in [0, 1] and `predicted`, which is 1 if the score is at least `threshold`.

    Rows are scored independently, including duplicates and rows with a missing id or text.
    """
    scored = statistics.select(
        "doc_id", model.score(F.col("statistics")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows scoring at least `threshold`, with all columns. Keep every row if `model.is_informed` is False."""
    return (
        docs.filter(model.score(_statistics_column(sanitize_text())) >= threshold)
        if model.is_informed
        else docs
    )


def _moments(labelled_stats: DataFrame) -> np.ndarray:
    """Sum the outer product of (1, statistics) with itself over the rows of each class."""
    terms = ["1d", *(f"statistics[{index}]" for index in range(len(STATISTICS)))]
    rows, columns = np.triu_indices(len(terms))
    sums = F.expr(
        f"array({', '.join(f'sum({terms[row]} * {terms[column]})' for row, column in zip(rows, columns))})"
    )
    moments = np.zeros((2, len(terms), len(terms)))
    for quality, values in (
        labelled_stats.groupBy("quality").agg(sums.alias("sums")).collect()
    ):
        moments[quality, rows, columns] = moments[quality, columns, rows] = values
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)


def _statistics_column(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def statistics_udf(texts: pa.Array) -> pa.Array:
        values = np.concatenate(
            [
                _compute_statistics(texts[batch_slice])
                for batch_slice in iter_batch_slices(texts)
            ]
        )
        return to_list_array(
            values.ravel(), np.arange(len(texts) + 1) * len(STATISTICS)
        )

    return statistics_udf(text)


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` per text.

    Sizes are log-transformed and ratios are arcsine-square-root-transformed to make them approximately normal.
    """
    data, bounds = to_byte_buffer(texts)
    words = split_words(texts)
    text_ids = bounds_to_segment_ids(words.bounds)
    lengths = words.ends - words.starts
    counts = np.diff(words.bounds)
    repeats, max_repeats = _count_repeats(words.keys, words.bounds)
    short_counts = np.bincount(text_ids[lengths <= 3], minlength=len(texts))
    word_stats = np.column_stack(
        [
            short_counts,
            repeats,
            max_repeats,
            _count_repeats(*build_shingles(words, 3))[0],
        ]
    )

    class_ids = _CLASS_OF_BYTE[data]
    n_classes = len(BYTE_CLASSES)
    positions = np.flatnonzero(class_ids)
    bin_ids = (
        bounds_to_segment_ids(np.searchsorted(positions, bounds)) * n_classes
        + class_ids[positions]
        - 1
    )
    byte_stats = np.bincount(bin_ids, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )

    mean_word_length = np.bincount(text_ids, lengths, len(texts)) / np.maximum(
        counts, 1
    )
    ratios = np.hstack(
        [
            word_stats / np.maximum(counts, 1)[:, None],
            byte_stats / np.maximum(np.diff(bounds), 1)[:, None],
        ]
    )
    return np.column_stack(
        [
            np.log1p(np.log1p(counts)),
            np.log1p(mean_word_length),
            np.arcsin(np.sqrt(ratios)),
        ]
    )


def _count_repeats(
    keys: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count duplicate keys per text, in total and for the most frequent key, excluding first occurrences."""
    packed_keys = np.sort(
        bounds_to_segment_ids(bounds) << 40 | (keys >> np.uint64(24)).astype(np.int64)
    )
    run_starts = np.flatnonzero(mark_run_starts(packed_keys))
    text_ids = packed_keys[run_starts] >> 40
    repeats = np.diff(run_starts, append=len(packed_keys)) - 1
    max_repeats = np.zeros(len(bounds) - 1, np.int64)
    np.maximum.at(max_repeats, text_ids, repeats)
    return np.bincount(text_ids, repeats, len(max_repeats)), max_repeats
