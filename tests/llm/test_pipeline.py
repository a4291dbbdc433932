"""The email address and low-quality texts in these tests are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlens.llm.bpe import decode
from fleetlens.llm.vocabulary import read_ranks
from tests.llm.test_quality import document
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    replace_random_words,
    sort_rows,
    generate_text,
)


@pytest.fixture
def folder(spark, output):
    labels_df = spark.range(120).select(
        F.col("id").alias("doc_id"), (F.col("id") % 3 > 0).cast("int").alias("quality")
    )
    labels_df.coalesce(1).write.parquet(f"{output}/labels.parquet")
    benchmark_df = (
        spark.range(1).toDF("item_id").withColumn("text", F.lit(generate_text(999, 20)))
    )
    benchmark_df.write.parquet(f"{output}/benchmark.parquet")
    return output


def test_pipeline_applies_all_stages(spark, corpus, folder):
    texts = {doc_id: document(doc_id) for doc_id in range(120)}
    expected = {doc_id: text for doc_id, text in texts.items() if doc_id % 3}
    texts |= {
        200: texts[100],
        201: replace_random_words(texts[101], 0, 1),
        202: f"{generate_text(202, 60)} {generate_text(999, 20)}",
    }
    texts[203], expected[203] = (
        f"{generate_text(203, 150)} {address} ka"
        for address in ("ann@example.com", "[EMAIL]")
    )
    corpus(list(texts.items())).write.parquet(f"{folder}/documents.parquet")
    decoded = decode(corpus_pipeline.run(spark, folder), read_ranks()).collect()
    assert sorted(decoded) == [
        (doc_id, text.encode()) for doc_id, text in expected.items()
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, corpus, folder, name, stage):
    rows = [
        *EDGE_CASE_ROWS,
        (1000, generate_text(0, 90)),
        (1000, generate_text(0, 90)),
        (1001, generate_text(1, 50_000)),
    ]
    docs_df = corpus(rows).withColumn("n_chars", F.length("text").cast("long"))
    result_df = stage(spark, docs_df, folder)
    if name == "tokens":
        assert result_df.count() == len(rows)
    else:
        assert (result_df.dtypes, sort_rows(result_df.collect())) == (
            docs_df.dtypes,
            sort_rows(docs_df.collect()),
        )
    assert stage(spark, corpus([]), folder).collect() == []


def test_quality_stage_filters_edge_case_rows_by_text_only(spark, corpus, folder):
    good_text, poor_text = document(100), document(99)
    edge_cases = [
        (1000, None),
        (1001, ""),
        (None, good_text),
        (None, poor_text),
        *[(1002, good_text), (1003, poor_text)] * 2,
    ]
    docs_df = corpus(
        [*enumerate(map(document, range(120))), *edge_cases, (1004, poor_text * 900)]
    )
    filtered_df = corpus_pipeline.keep_good_documents(spark, docs_df, folder)
    unlabelled = [
        row[:2]
        for row in filtered_df.filter("doc_id IS NULL OR doc_id >= 1000").collect()
    ]
    assert filtered_df.columns == docs_df.columns
    assert sort_rows(unlabelled) == sort_rows(
        [(None, good_text), (1002, good_text), (1002, good_text)]
    )
