"""Test the built-in queries on the sample tables against DuckDB or plain Python reference implementations."""

import hashlib
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from fleetlens.llm import queries
from fleetlens.llm.decontamination import CONTAMINATION_SQL
from fleetlens.llm.jaccard import LINK_COUNTS_SQL, jaccard_components
from fleetlens.llm.language_model import UNIGRAM_SCORES_SQL
from fleetlens.llm.vocabulary import SPLIT_PATTERN, read_ranks
from tests.comparison import assert_matches_sql, connect
from tests.llm.test_personal_data import find_pii_with_regex
from tests.llm.test_repeats import brute_force_repeats
from tests.llm.texts import words_of
from tests.llm.vectors import brute_force_top_k


def fetch_rows(folder, sql):
    with connect(folder) as connection:
        return connection.sql(sql).fetchall()


def sha256_hex(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_folder):
    return dict(
        fetch_rows(
            sample_folder,
            "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id",
        )
    )


def test_nearest_neighbours(spark, sample_folder):
    ids, vectors = map(
        np.array,
        zip(*fetch_rows(sample_folder, "SELECT vec_id, embedding FROM embeddings")),
    )
    result_df = queries.nearest_neighbours(spark, sample_folder)
    expected = {
        (query_id, vec_id)
        for query_id, vector in zip(ids, vectors)
        if query_id % 100 == 0
        for vec_id in ids[np.linalg.norm(vectors - vector, axis=1).argsort()[1:11]]
    }
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    actual = {(row.query_id, row.vec_id) for row in result_df.collect()}
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )


def test_personal_data_spans(spark, sample_folder, texts):
    result = queries.personal_data_spans(spark, sample_folder).collect()
    assert sorted(row.doc_id for row in result) == list(texts)
    for row in result:
        spans = find_pii_with_regex(texts[row.doc_id])
        span_strings = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert row[1:6] == (*counts, sha256_hex(",".join(span_strings)))
        assert set(span_strings) <= set(row.spans.split(","))
        assert bool(row.spans) <= bool(spans or re.search(r"\d \d", texts[row.doc_id]))


def test_benchmark_leaks(spark, sample_folder):
    assert_matches_sql(
        queries.benchmark_leaks(spark, sample_folder), CONTAMINATION_SQL, sample_folder
    )


def test_language_model_scores(spark, sample_folder, texts):
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts]
    with connect(sample_folder) as connection:
        docs_with_split = pa.table(
            {"doc_id": list(texts), "text": list(texts.values()), "held_out": held_out}
        )
        expected = sorted(
            connection.register("folded_documents", docs_with_split)
            .sql(UNIGRAM_SCORES_SQL)
            .fetchall()
        )
    result = sorted(queries.language_model_scores(spark, sample_folder).collect())
    assert [row[:6] for row in result] == [
        pytest.approx(row, rel=1e-9) for row in expected
    ]
    assert sum(row.score - row.base_score for row in result if row.held_out) > 0


def test_token_digests(spark, sample_folder, texts):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(), special_tokens={}
    )
    assert sorted(queries.token_digests(spark, sample_folder).collect()) == [
        (
            doc_id,
            len(token_ids),
            sha256_hex(",".join(map(str, token_ids))),
            sha256_hex(text),
        )
        for doc_id, text in texts.items()
        for token_ids in [encoding.encode_ordinary(text)]
    ]


def test_repeated_passages(spark, sample_folder, texts):
    def count_repeated_words(ngram_size):
        first_seen, counts = {}, {}
        for doc_id, words in (
            (doc_id, words_of(text)) for doc_id, text in texts.items()
        ):
            keys = (
                hash(tuple(words[pos : pos + ngram_size]))
                for pos in range(len(words) - ngram_size + 1)
            )
            starts = [
                pos
                for pos, key in enumerate(keys)
                if first_seen.setdefault(key, doc_id) < doc_id
            ]
            counts[doc_id] = len(
                {pos + offset for pos in starts for offset in range(ngram_size)}
            )
        return counts

    # Passages with Jaccard similarity >= 0.8 share 15 consecutive words; exact duplicates share all 50.
    exact_counts = count_repeated_words(50)
    candidate_counts = count_repeated_words(15)
    result = queries.repeated_passages(spark, sample_folder).collect()
    assert sorted(row.doc_id for row in result) == list(texts)
    assert all(row.n_removed >= exact_counts[row.doc_id] for row in result)
    assert all(candidate_counts[row.doc_id] for row in result if row.n_removed)


def test_texts_without_repeated_passages(spark, tiny_folder):
    texts = dict(
        fetch_rows(tiny_folder, "SELECT doc_id, coalesce(text, '') FROM documents")
    )
    result = queries.texts_without_repeated_passages(spark, tiny_folder).collect()
    assert len(result) == len(texts) and any(row.n_removed for row in result)
    for row in result:
        assert (
            len(words_of(row.text)) == len(words_of(texts[row.doc_id])) - row.n_removed
        )
        assert row.n_removed or row.text == texts[row.doc_id]


def test_near_duplicate_classes(spark, sample_folder):
    components_df = jaccard_components(
        queries.read_table(spark, sample_folder, "documents"), width=3, threshold=0.9
    )
    assert_matches_sql(
        components_df.drop("component_id"), LINK_COUNTS_SQL, sample_folder
    )
    result_df = queries.near_duplicate_classes(spark, sample_folder)
    assert sorted(result_df.collect()) == sorted(
        components_df.drop("n_links").collect()
    )


def test_repeated_bytes(spark, sample_folder, texts):
    assert sorted(queries.repeated_bytes(spark, sample_folder).collect()) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            sha256_hex(retained_bytes),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_repeats(
            list(texts.items()), 200
        )
    ]


def test_quality_scores(spark, sample_folder, texts):
    labels = dict(
        fetch_rows(
            sample_folder, "SELECT doc_id, quality FROM labels WHERE quality NOT NULL"
        )
    )
    result = queries.quality_scores(spark, sample_folder).collect()
    assert sorted(row[:2] for row in result) == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in texts
    ]
    eval_rows = [row for row in result if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) > 0.97


def test_highest_inner_products(spark, sample_folder):
    rows = fetch_rows(sample_folder, "SELECT vec_id, embedding FROM embeddings")
    result_df = queries.highest_inner_products(spark, sample_folder)
    assert sorted(result_df.collect()) == brute_force_top_k(
        rows, [row for row in rows if row[0] % 50 == 0], 5
    )
    assert_matches_sql(result_df, queries.HIGHEST_INNER_PRODUCTS_SQL, sample_folder)
