"""Predefined queries that each apply one operator to a folder of Parquet tables and return per-document results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import (
    bpe,
    decontamination,
    jaccard,
    language_model,
    neighbours,
    passages,
    personal_data,
    quality,
    recall,
    repeats,
    top_k,
)
from fleetlens.llm.corpus import in_fold
from fleetlens.llm.vocabulary import read_ranks
from fleetlens.session import store

HIGHEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the 25% held out to evaluate the quality classifier."""
    return read_table(spark, data_dir, "labels").filter(~in_fold(2, 4))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours for ids divisible by 100, at a measured recall and excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % 100 == 0)
    return recall.search_to_recall(neighbours.build_graph(embeddings), queries).found


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end` items, with counts and a hash of the pattern matches."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return _count(F.filter(pattern_spans, lambda span: span.kind == kind)).alias(
            f"n_{kind}"
        )

    docs = read_table(spark, data_dir, "documents")
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    return personal_data.find_personal_data(
        docs, personal_data.train_tagger(docs)
    ).select(
        "doc_id",
        *map(count_matches, personal_data.PATTERN_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents containing at least 80% of a benchmark item's five-word shingles, with the matched item."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained with one of seven folds held out."""
    return language_model.score_documents(
        read_table(spark, data_dir, "documents"), held_out=in_fold(2, 7)
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with hashes of its token ids and decoded bytes."""
    return bpe.encode(
        read_table(spark, data_dir, "documents"), read_ranks(), round_trip=True
    ).select(
        "doc_id",
        _count("ids").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as near-duplicate 50-word passages, and list their source documents."""
    return passages.dedup_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        *_span_totals(),
        F.sort_array(F.array_distinct("passages.source_id")).alias("source_doc_ids"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages with a near duplicate in an earlier document, returning the text and removal counts."""
    deduplicated = passages.dedup_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "n_words", *_span_totals(), "text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using three-word shingles and a Jaccard threshold of 0.9."""
    return jaccard.jaccard_components(
        read_table(spark, data_dir, "documents"),
        width=3,
        threshold=0.9,
        count_links=False,
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes removed as duplicate 200-byte substrings, and hash the remaining bytes."""
    deduplicated = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_bytes", *_span_totals(), F.sha2("kept", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good, and whether its label was held out from training."""
    statistics = store(
        quality.document_statistics(read_table(spark, data_dir, "documents")),
        "statistics",
    )
    scores = quality.score_quality(
        statistics, quality.fit_quality(statistics, training_labels(spark, data_dir))
    )
    return scores.select(
        "doc_id", in_fold(2, 4).alias("held_out"), "score", "predicted"
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top five matches by quantised inner product for ids divisible by 50, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_k.top_k(embeddings, embeddings.filter(F.col("vec_id") % 50 == 0))


def _count(array_col: Column | str) -> Column:
    return F.size(array_col).cast("long")


def _span_totals() -> list[Column]:
    n_removed = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return [n_removed.alias("n_removed"), _count("spans").alias("n_spans")]
