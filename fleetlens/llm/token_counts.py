"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Totals are additive, so only changed documents are processed and unchanged ones are never recounted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.arrays import iter_batch_slices
from fleetlens.llm.corpus import repartition_if_needed, select_text_columns
from fleetlens.llm.vocabulary import SPLIT_PATTERN
from fleetlens.llm.words import split_words
from fleetlens.sources.table import Table

GROUP_KEYS = ("source", "lang", "tokenizer")
_SUM_COLUMNS = ("n_docs", "n_tokens")
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs long, n_tokens long"
)

WORD_TOTALS_SQL = r"""
SELECT source, lang, 'words' AS tokenizer, count(*) AS n_docs,
       sum(len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')))::BIGINT AS n_tokens
FROM documents GROUP BY ALL
"""


@dataclass(frozen=True)
class Tokenizer:
    """A versioned token counter for a text column. Counts from different versions are never summed together."""

    version: str
    count: Callable[[Column], Column]


def word_tokenizer() -> Tokenizer:
    """Return a tokenizer that counts words separated by ASCII whitespace."""

    @F.arrow_udf("long")
    def count_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [
                        np.diff(split_words(texts[chunk]).bounds)
                        for chunk in iter_batch_slices(texts)
                    ]
                )
            )

    return Tokenizer("words", count_words)


def bpe_tokenizer(
    spark: SparkSession,
    name: str,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
) -> Tokenizer:
    """Return a tokenizer that counts byte-level BPE tokens.

    The version ends in a digest of `ranks` and `pattern`, so it changes whenever either does.
    """
    broadcast_ranks = spark.sparkContext.broadcast(dict(ranks))

    @F.arrow_udf("long")
    def count_bpe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = tiktoken.Encoding(
            name,
            pat_str=pattern,
            mergeable_ranks=broadcast_ranks.value,
            special_tokens={},
        )
        for texts in batches:
            yield pa.array(
                [len(encoding.encode_ordinary(text.as_py())) for text in texts],
                pa.int64(),
            )

    digest = hashlib.sha256(repr((pattern, sorted(ranks.items()))).encode()).hexdigest()
    return Tokenizer(f"{name}@{digest[:8]}", count_bpe)


def count_tokens(docs: DataFrame, *tokenizers: Tokenizer) -> DataFrame:
    """Return `doc_id`, `source`, `lang`, `tokenizer` and `n_tokens` for each input row and tokenizer.

    Null or empty texts have zero tokens, and long texts are not truncated. Duplicate rows and null ids, sources and
    languages are kept. Extra columns are ignored regardless of their names, and empty input returns no rows.
    """
    counts = F.create_map(
        *(
            expr
            for tokenizer in tokenizers
            for expr in (F.lit(tokenizer.version), tokenizer.count(F.col("text")))
        )
    )
    texts = repartition_if_needed(select_text_columns(docs, "source", "lang"))
    return texts.select(
        "doc_id", "source", "lang", F.explode(counts).alias("tokenizer", "n_tokens")
    )


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Build positive deltas for inserted documents. Every row counts as one document, including duplicates."""
    return _build_signed_deltas(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Build negative deltas for deleted documents. `counts` must be the counts they were inserted with."""
    return _build_signed_deltas(counts, -1)


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build deltas that replace the `before` counts with `after`. A document's source or language may also change."""
    return build_delete_deltas(before).unionByName(build_insert_deltas(after))


class TokenRollup:
    """Token totals stored at `path`, along with the net delta of every applied batch.

    A null source or language forms its own group, and null counts are treated as 0. Groups whose totals are all zero
    are omitted. A delete may arrive before its insert, leaving the group negative until the insert is applied.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = Table(spark, path)

    def commit(self, batch_id: str, *deltas: DataFrame) -> bool:
        """Apply a batch idempotently. Return True if it was applied, or False if `batch_id` was ever applied before.

        The new totals and the batch record are committed atomically, so retries are always safe.
        """
        if self._table.has_load(batch_id):
            return False
        batch = reduce(DataFrame.unionByName, deltas).withColumns(
            {f"added_{name}": F.col(name) for name in _SUM_COLUMNS}
        )
        combined = batch.unionByName(self.totals(), allowMissingColumns=True).fillna(0)
        sums = combined.groupBy(*GROUP_KEYS).agg(
            *(F.sum(name).alias(name) for name in combined.drop(*GROUP_KEYS).columns)
        )
        self._table.replace(sums, load=batch_id)
        return True

    def totals(self) -> DataFrame:
        """Return `n_docs` and `n_tokens` by `source`, `lang` and `tokenizer`. Empty before the first batch."""
        last_commit = self._table.commits.last().number
        return self._sums_of([last_commit] if last_commit else [], "")

    def changes_of(self, batch_id: str) -> DataFrame:
        """Return the net delta that the given batch applied to each total."""
        return self._sums_of(self._table.commits.of_load(batch_id), "added_")

    def _sums_of(self, commit_numbers: list[int], prefix: str) -> DataFrame:
        if not commit_numbers:
            return self._table.spark.createDataFrame([], _TOTALS_SCHEMA).limit(0)
        sums = self._table.written(commit_numbers).select(
            *GROUP_KEYS, *(F.col(prefix + name).alias(name) for name in _SUM_COLUMNS)
        )
        return sums.filter((F.col("n_docs") != 0) | (F.col("n_tokens") != 0))


def _build_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    token_delta = sign * F.coalesce(F.col("n_tokens").cast("long"), F.lit(0))
    key_cols = (F.col(key).cast("string") for key in GROUP_KEYS)
    return counts.select(
        *key_cols,
        F.lit(sign).cast("long").alias("n_docs"),
        token_delta.alias("n_tokens"),
    )
