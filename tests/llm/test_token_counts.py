import pytest
from pyspark.sql import functions as F

from fleetlens import Table
from fleetlens.llm.queries import read_table
from fleetlens.llm.token_counts import (
    WORD_TOTALS_SQL,
    TokenRollup,
    bpe_tokenizer,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
    word_tokenizer,
)
from tests.comparison import assert_matches_sql
from tests.llm.texts import sort_rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def counts(spark, *rows):
    return spark.createDataFrame(
        rows, "source string, lang string, tokenizer string, n_tokens long"
    ).coalesce(1)


def test_totals_by_tokenizer_version_for_edge_case_documents(spark, output):
    rows = [
        *[(1, "ab ab", "web", "en")] * 2,
        (None, None, None, "en"),
        (3, "é " * 90_000, "web", None),
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, source string, lang string"
    )
    docs_df = docs_df.withColumns(
        {"n_tokens": docs_df["source"], "tokenizer": docs_df["source"]}
    )
    old_tokenizer = bpe_tokenizer(spark, "bytes", BYTE_RANKS)
    new_tokenizer = bpe_tokenizer(spark, "bytes", BYTE_RANKS | {b"ab": 256})
    rollup = TokenRollup(spark, output)
    assert rollup.totals().collect() == []
    rollup.commit(
        "nothing", build_insert_deltas(count_tokens(docs_df.limit(0), old_tokenizer))
    )
    rollup.commit(
        "all",
        build_insert_deltas(
            count_tokens(docs_df, word_tokenizer(), old_tokenizer, new_tokenizer)
        ),
    )
    expected = {
        "words": (4, 90_000),
        old_tokenizer.version: (10, 270_000),
        new_tokenizer.version: (6, 270_000),
    }
    assert sort_rows(rollup.totals().collect()) == sort_rows(
        row
        for version, (short_doc_tokens, long_doc_tokens) in expected.items()
        for row in [
            ("web", "en", version, 2, short_doc_tokens),
            (None, "en", version, 1, 0),
            ("web", None, version, 1, long_doc_tokens),
        ]
    )


def test_deltas_accumulate_and_commits_are_idempotent(spark, output):
    rollup = TokenRollup(spark, output)
    first_batch_df = counts(
        spark, ("web", "en", "v1", 10), ("web", "en", "v1", 5), ("books", "de", "v1", 7)
    )
    assert rollup.commit("first", build_insert_deltas(first_batch_df))
    assert rollup.commit(
        "second",
        build_delete_deltas(
            counts(spark, ("books", "de", "v1", 7), ("news", "fr", "v1", None))
        ),
        build_update_deltas(
            counts(spark, ("web", "en", "v1", 5)), counts(spark, ("web", "es", "v1", 6))
        ),
    )
    assert not TokenRollup(spark, output).commit(
        "first", build_insert_deltas(first_batch_df)
    )
    expected_totals = [
        ("news", "fr", "v1", -1, 0),
        ("web", "en", "v1", 1, 10),
        ("web", "es", "v1", 1, 6),
    ]
    assert sort_rows(rollup.totals().collect()) == expected_totals
    expected_deltas = [("books", "de", "v1", 1, 7), ("web", "en", "v1", 2, 15)]
    assert sort_rows(rollup.changes_of("first").collect()) == expected_deltas


def test_incremental_totals_match_full_recompute(spark, sample_folder, output):
    exact_df = count_tokens(
        read_table(spark, sample_folder, "documents"), word_tokenizer()
    )
    estimated_df = exact_df.withColumn("n_tokens", F.lit(7))
    wrong_source_df = exact_df.withColumn("source", F.lit("inbox"))
    rollup = TokenRollup(spark, output)
    for _ in range(2):
        rollup.commit("arrived", build_insert_deltas(wrong_source_df))
        rollup.commit(
            "filed",
            build_delete_deltas(wrong_source_df),
            build_insert_deltas(estimated_df),
        )
        rollup.commit("counted", build_update_deltas(estimated_df, exact_df))
    assert_matches_sql(rollup.totals(), WORD_TOTALS_SQL, sample_folder)


def test_commit_interrupted_before_publishing_can_be_retried(
    spark, output, monkeypatch
):
    def interrupt_commit(*_):
        raise InterruptedError

    rollup = TokenRollup(spark, output)
    deltas_df = build_insert_deltas(counts(spark, ("web", "en", "v1", 10)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "commit", interrupt_commit)
        rollup.commit("only", deltas_df)
    assert rollup.totals().collect() == []
    assert rollup.commit("only", deltas_df)
    assert rollup.totals().collect() == [("web", "en", "v1", 1, 10)]
