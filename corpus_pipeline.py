"""Corpus preprocessing pipeline: quality filtering, near-deduplication, decontamination, PII masking, tokenization.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the `labels` and
`benchmark` tables. All stages except the last preserve their input columns, including extra ones. Null text is treated
as empty and long text is never truncated. Rows with a null id are evaluated on their text alone, and identical rows
are kept or dropped together. Every stage accepts empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import bpe, decontamination, jaccard, personal_data, quality
from fleetlens.llm.queries import read_table, training_labels
from fleetlens.llm.vocabulary import read_ranks
from fleetlens.scratch import ScratchStorage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. All are kept if either class is missing from the labels."""
    model = quality.fit_quality(
        quality.document_statistics(docs), training_labels(spark, sf_dir)
    )
    return quality.filter_by_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item of five words or more."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type, and recompute `n_chars` if present."""
    masked_df = personal_data.mask_personal_data(docs, personal_data.train_tagger(docs))
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, returning `doc_id`, token `ids`, `n_tokens` and the SHA-256 of the decoded text."""
    encoded_df = bpe.encode(docs, read_ranks(), round_trip=True)
    n_tokens = F.size("ids").cast("long")
    digest = F.sha2("decoded", 256)
    return encoded_df.select(
        "doc_id", "ids", n_tokens.alias("n_tokens"), digest.alias("decoded_sha256")
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result in shared scratch storage."""
    scratch = ScratchStorage(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        result_df = stage(spark, docs, sf_dir)
        docs = (
            scratch.replace(docs, result_df)
            if stage_index
            else scratch.store(result_df)
        )
    return docs
