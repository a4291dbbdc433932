"""Find benchmark items in documents using size-partitioned MinHash containment search, in pure Spark SQL.

A short item inside a long document has a tiny Jaccard similarity, so no single signature length suits all pairs.
As in LSH Ensemble (Zhu et al., 2016), both sides are partitioned by set size, here in powers of two, and the
signatures are tuned for each pair of partitions. A signature is a set's k smallest shingle hashes.

An item's signature has one more hash than the number of shingles a match may lack, so it contains the smallest
shared hash. A document's signature is a random sample of its shingles, long enough to contain a shared hash, and
therefore the smallest one, except with probability `miss_rate`. Candidate pairs with overlapping signatures are then
verified against the actual shingle text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.corpus import select_text_columns, sanitize_text
from fleetlens.operators.keyed import broadcast_if_small
from fleetlens.session import store

_WORD = r"[\p{L}\p{M}\p{N}]+"

CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents UNION SELECT 'item', item_id, text FROM benchmark
), words AS (
    SELECT side, id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT side, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM texts)
), shingles AS (
    SELECT DISTINCT side, id, string_agg(word, ' ') OVER five AS shingle FROM words
    WINDOW five AS (PARTITION BY side, id ORDER BY place ROWS 4 PRECEDING) QUALIFY place >= 5
), items AS (
    SELECT id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE side = 'item'
)
SELECT d.id AS doc_id, i.id AS item_id, count(*) AS n_shared, i.size AS n_shingles, count(*) / i.size AS containment
FROM shingles d JOIN items i USING (shingle)
WHERE d.side = 'document'
GROUP BY d.id, i.id, i.size
HAVING count(*) / i.size >= 0.8
"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-9,
) -> DataFrame:
    """Find pairs where a document contains at least `threshold` of an item's distinct `width`-word shingles.

    `benchmark` must have `item_id` and `text`. Returns `doc_id`, `item_id`, `n_shared`, the item's `n_shingles` and
    their ratio, `containment`. Words are case-insensitive runs of letters and digits. An item shorter than `width`
    words is matched as one shingle; null texts and texts without words match nothing. Output pairs are deduplicated
    and null ids are preserved. Long texts are not truncated, other columns are ignored regardless of name, and the
    result is empty if either input is empty.
    """
    return (
        _find_matches(select_text_columns(docs), benchmark, width, threshold, miss_rate)
        .drop("row_key")
        .distinct()
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-9,
    shortest_item: int | None = None,
) -> DataFrame:
    """Drop the rows that `find_contamination` matches to a benchmark item, preserving all columns.

    Very short items occur in many clean documents, so items with fewer than `shortest_item` words (default: `width`)
    are ignored.
    """
    eligible_items = benchmark.filter(
        F.size(_words(sanitize_text())) >= (shortest_item or width)
    )
    matches = _find_matches(
        select_text_columns(docs), eligible_items, width, threshold, miss_rate
    )
    contaminated = broadcast_if_small(
        matches.select(F.struct("doc_id", "row_key").alias("leak")).distinct()
    )
    return docs.join(
        contaminated,
        F.struct(F.col("doc_id").cast("long"), _row_key()) == contaminated["leak"],
        "left_anti",
    )


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int,
    threshold: float,
    miss_rate: float,
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    items = store(
        _build_item_signatures(benchmark, width, threshold, miss_rate),
        "benchmark-items",
    )
    sample_rates = dict(items.groupBy("width").agg(F.max("share")).collect()) or {
        width: 0.0
    }
    return _compute_containment(docs, items, sample_rates).filter(
        F.col("containment") >= threshold
    )


def _build_item_signatures(
    benchmark: DataFrame, width: int, threshold: float, miss_rate: float
) -> DataFrame:
    """Compute each item's shingles, signature and the document sample rate (`share`) its size partition requires."""
    tokenized = (
        benchmark.select("item_id", _words(sanitize_text()).alias("words"))
        .filter(F.size("words") > 0)
        .distinct()
    )
    item_width = F.least(F.size("words"), F.lit(width))
    items = tokenized.select(
        "item_id",
        F.xxhash64("item_id", "words").alias("item_key"),
        item_width.alias("width"),
        _build_shingles(F.col("words"), item_width).alias("item_shingles"),
    )
    size = F.size("item_shingles")
    min_overlap = F.greatest(
        F.floor(threshold * F.pow(F.lit(2), F.floor(F.log2(size)))), F.lit(1)
    )
    hashes = F.sort_array(
        F.transform(
            "item_shingles",
            lambda shingle: F.xxhash64(_hash_words(F.split(shingle, " "))),
        )
    )
    return items.withColumns(
        {
            "signature": F.slice(
                hashes, 1, (size - F.floor(threshold * size) + 1).cast("int")
            ),
            "share": 1 - F.pow(F.lit(miss_rate), 1 / min_overlap),
        }
    )


def _compute_containment(
    docs: DataFrame, items: DataFrame, sample_rates: dict[int, float]
) -> DataFrame:
    index = broadcast_if_small(
        items.select(
            "item_key", "width", "share", F.explode("signature").alias("min_hash")
        )
    )
    hash_matches = _build_document_signatures(docs, sample_rates).join(
        index, "min_hash"
    )
    sampled = hash_matches.filter(
        F.col("place") < F.col("share") * F.col("partition_size")
    )
    candidates = store(
        sampled.select("row_key", "item_key", "width").distinct(),
        "benchmark-candidates",
    )

    # Only the text of candidate documents is shingled and shuffled.
    candidate_keys = broadcast_if_small(
        candidates.select("row_key", "width").distinct()
    )
    tokenized = docs.withColumn("row_key", _row_key()).join(candidate_keys, "row_key")
    tokenized = tokenized.select(
        "doc_id",
        "row_key",
        "width",
        _evaluate_once(_words(F.col("text"))).alias("words"),
    )
    shingle_sets = tokenized.select(
        "doc_id",
        "row_key",
        "width",
        _build_shingles(F.col("words"), F.col("width")).alias("shingles"),
    )
    candidate_items = candidates.join(
        items.select("item_key", "item_id", "item_shingles"), "item_key"
    )
    overlaps = shingle_sets.join(candidate_items, ["row_key", "width"]).select(
        "row_key",
        "doc_id",
        "item_id",
        F.size(F.array_intersect("shingles", "item_shingles"))
        .cast("long")
        .alias("n_shared"),
        F.size("item_shingles").cast("long").alias("n_shingles"),
    )
    return overlaps.withColumn("containment", F.col("n_shared") / F.col("n_shingles"))


def _build_document_signatures(
    docs: DataFrame, sample_rates: dict[int, float]
) -> DataFrame:
    """Return one row per `min_hash` of each document and width, sizing signatures by size partition and sample rate."""
    rate_by_width = F.create_map(
        *(F.lit(value) for entry in sample_rates.items() for value in entry)
    )
    width = F.col("width")
    tokenized = docs.select(
        _row_key(), _evaluate_once(_hash_words(_words(F.col("text")))).alias("words")
    )
    tokenized = tokenized.select(
        "*", F.explode(rate_by_width).alias("width", "share")
    ).filter(F.size("words") >= width)
    hashes = F.transform(
        _starts(F.col("words"), width),
        lambda pos: F.xxhash64(F.slice("words", pos, width)),
    )
    hash_sets = tokenized.select(
        "row_key",
        "share",
        _evaluate_once(F.sort_array(F.array_distinct(hashes))).alias("hashes"),
    )
    sized_sets = hash_sets.withColumn(
        "partition_size", F.pow(F.lit(2), F.ceil(F.log2(F.size("hashes"))))
    )
    signature = F.slice(
        "hashes", 1, F.ceil(F.col("share") * F.col("partition_size")).cast("int")
    )
    return sized_sets.select(
        "row_key", "partition_size", F.posexplode(signature).alias("place", "min_hash")
    )


def _hash_words(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _row_key() -> Column:
    """Hash `doc_id` and `text` into a key that distinguishes rows with null or duplicate ids."""
    return F.xxhash64(F.col("doc_id").cast("long"), sanitize_text()).alias("row_key")


def _evaluate_once(value: Column) -> Column:
    """Wrap `value` in a generator so that Catalyst does not inline it into downstream filters and lambdas."""
    return F.explode(F.array(value))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)


def _starts(words: Column, width: Column) -> Column:
    return F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))


def _build_shingles(words: Column, width: Column) -> Column:
    return F.array_distinct(
        F.transform(
            _starts(words, width),
            lambda pos: F.array_join(F.slice(words, pos, width), " "),
        )
    )
