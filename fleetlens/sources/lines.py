"""Read raw text exports as numbered lines.

Files are stored under `server=<name>/captured_at=<time>/`, with special characters percent-encoded as `%XX`. Neither
value appears in the file contents. A directory has more overhead than a small file, so files in any other directory may
be named `server=<name>,captured_at=<time>,...` instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.operators.keyed import broadcast_if_small
from fleetlens.scratch import ScratchStorage
from fleetlens.session import split_bytes, get_shuffle_partitions
from fleetlens.sources import mounted
from fleetlens.sources.arrivals import MOST_NAMED_FILES, IncrementalFileSource

LINE_ENDING = "\r\n"
# Uniquely identifies a line, even if the export directory is moved.
LINE_KEY = ["server", "captured_at", "file_name", "file_line"]

# Placeholder that Spark and Hive write in a path for a null or empty partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SPLIT_KEY = ["source_file", "split_start"]
_LINE_COLUMNS = [*LINE_KEY, "source_file", "line_text"]
_SMALL_FILE_BYTES = 1 << 20
# Estimated cost of opening a file, expressed as the bytes of text that could be processed in the same time.
_FILE_OPEN_COST_BYTES = 1 << 10
_COMPRESSED_FILE_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|lzo|snappy|zst|zstd)\z"
_CAPTURE_FILENAME_PATTERN = (
    r"^(?!.*/captured_at=[^/]*/)(.*/server=[^/]*),(captured_at=[^/,]*),([^/]+)\z"
)


def read_lines(
    spark: SparkSession,
    directory: str,
    scratch: ScratchStorage,
    file_source: IncrementalFileSource | None = None,
) -> DataFrame:
    """Read the UTF-8 files under `directory` into one row per line, with `LINE_KEY`, `source_file` and `line_text`.

    If `file_source` is given, only its new files are read. `file_line` is 1-based and counts empty lines.

    Small files in a mounted directory are read whole, many per task. All other files are read as parallel splits, each
    counting its own lines; only these counts are shuffled to compute each split's offset. `server` and `captured_at`
    are null if they cannot be parsed from the path. Invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def scan_text() -> DataFrame:
        text_df = spark.read.text(
            directory, lineSep=LINE_ENDING, recursiveFileLookup=True
        )
        return text_df.filter(file_source.is_wanted) if file_source else text_df

    if not mounted.is_mounted(spark, directory):
        return _read_lines_from_splits(scan_text(), scratch)

    max_partition_bytes = split_bytes(spark)

    def is_small_file(path_col: str = "file_path", size_col: str = "length") -> Column:
        return (
            F.col(size_col) <= min(max_partition_bytes, _SMALL_FILE_BYTES)
        ) & ~F.col(path_col).rlike(_COMPRESSED_FILE_PATTERN)

    files_df = (
        file_source.files
        if file_source
        else scratch.store(mounted.list_files(spark, directory))
    )
    small_files_df = files_df.filter(is_small_file())
    cost_bytes = (
        small_files_df.agg(
            F.sum(
                F.least(
                    F.col("length") + _FILE_OPEN_COST_BYTES, F.lit(max_partition_bytes)
                )
            )
        ).first()[0]
        or 0
    )
    lines_df = scratch.store(
        _read_lines_from_whole_files(
            small_files_df.repartition(
                max(
                    get_shuffle_partitions(small_files_df),
                    cost_bytes // max_partition_bytes,
                ),
                "file_path",
            )
        )
    )

    remaining_paths = [
        mounted.to_local_path(file.file_path)
        for file in files_df.filter(~is_small_file()).take(MOST_NAMED_FILES + 1)
    ]
    if not remaining_paths:
        return lines_df
    if len(remaining_paths) > MOST_NAMED_FILES or any(
        map(mounted.GLOB_CHARS_PATTERN.search, remaining_paths)
    ):
        text_df = scan_text().filter(
            ~is_small_file("_metadata.file_path", "_metadata.file_size")
        )
    else:
        text_df = spark.read.text(
            [f"file:{path}" for path in remaining_paths],
            lineSep=LINE_ENDING,
            recursiveFileLookup=True,
        )
    return lines_df.union(_read_lines_from_splits(text_df, scratch))


def _read_lines_from_whole_files(files_df: DataFrame) -> DataFrame:
    # Match Spark's text reader: strip the byte order mark, and emit no extra line after a trailing line separator.
    text = F.regexp_replace(
        F.make_valid_utf8(F.col("content").cast("string")), r"\A\uFEFF", ""
    )
    text_df = mounted.read_files(files_df).select(
        F.col("file_path").alias("source_file"), text.alias("text")
    )
    lines = F.split(F.regexp_replace("text", rf"{LINE_ENDING}\z", ""), LINE_ENDING)
    parsed_df = text_df.select(
        "source_file",
        *_parse_path_columns(),
        F.when(F.col("text") != "", lines).alias("lines"),
    )
    numbered_df = parsed_df.select(
        "*", F.posexplode("lines").alias("before", "line_text")
    )
    return numbered_df.withColumn("file_line", F.col("before").cast("long") + 1).select(
        *_LINE_COLUMNS
    )


def _read_lines_from_splits(text_df: DataFrame, scratch: ScratchStorage) -> DataFrame:
    # The generated IDs depend on how files are assigned to tasks, so materialize them before they are read twice.
    lines_df = scratch.store(
        text_df.select(
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("serial"),
            F.make_valid_utf8("value").alias("line_text"),
        )
    )
    splits_df = lines_df.groupBy(*_SPLIT_KEY).agg(
        F.count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    last_line_number = F.sum("lines").over(
        Window.partitionBy("source_file").orderBy("split_start")
    )
    offsets_df = splits_df.select(
        *_SPLIT_KEY,
        (last_line_number - F.col("last_serial")).alias("offset"),
        *_parse_path_columns(),
    )
    numbered_df = lines_df.join(broadcast_if_small(offsets_df), _SPLIT_KEY).withColumn(
        "file_line", F.expr("serial + offset")
    )
    return numbered_df.select(*_LINE_COLUMNS)


def _parse_path_columns() -> list[Column]:
    path = F.regexp_replace("source_file", _CAPTURE_FILENAME_PATTERN, "$1/$2/$3")
    return [
        F.replace(
            _extract_partition_value(path, "server"), F.lit(HIVE_DEFAULT_PARTITION)
        ).alias("server"),
        _extract_partition_value(path, "captured_at")
        .try_cast("timestamp_ntz")
        .alias("captured_at"),
        _url_decode(F.regexp_replace(path, "^.*/captured_at=[^/]*/", "")).alias(
            "file_name"
        ),
    ]


def _extract_partition_value(path: Column, partition_col: str) -> Column:
    """Extract a partition value, decoding it twice because the URI re-encodes the already escaped value."""
    return _url_decode(
        _url_decode(
            F.nullif(
                F.regexp_extract(path, f"^.*/{partition_col}=([^/]*)/", 1), F.lit("")
            )
        )
    )


def _url_decode(text: Column) -> Column:
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
