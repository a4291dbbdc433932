"""Tests for ingesting raw event and drive exports. All records, including malformed ones, are synthetic."""

import csv
import gzip
import random
import re
from collections import defaultdict
from datetime import datetime
from pathlib import Path
from urllib.parse import quote

import pytest
from pyspark.sql import DataFrameReader

from fleetlens import Table
from fleetlens.operators.capacity import drive_usage
from fleetlens.operators.ordered import SKEW_THRESHOLD_CONF
from fleetlens.operators.records import merge_multiline_csv_records
from fleetlens.plans import raw_files
from fleetlens.plans.health_report import HealthSources
from fleetlens.plans.log_digests import run_event_digest
from fleetlens.scratch import ScratchStorage
from fleetlens.sources.lines import read_lines
from fleetlens.sources.mounted import list_files
from tests.fleet import NOW, ago, create_df, values
from tests.stops import corrupt_files, stopped_after

FIELD_PATTERN = '(?:"(?:[^"]|"")*")?'
RECORD_PATTERN = re.compile(f"{FIELD_PATTERN},{FIELD_PATTERN},{FIELD_PATTERN}(?=\r\n)")
PAUSED_EVENT_LINE = '"3/10/2025 7:30:00 AM","MSSQL","paused"'


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def parse_records_sequentially(text):
    """Yield (starting line number, text) for each CSV record and each unparseable line."""
    offset, line_number = 0, 1
    while offset < len(text):
        match = RECORD_PATTERN.match(text, offset)
        record = match[0] if match else text[offset : text.index("\r\n", offset)]
        yield line_number, record
        offset = offset + len(record) + 2
        line_number = line_number + record.count("\r\n") + 1


def load_files_sequentially(files):
    rejected_rows = []
    occurrences_by_event = defaultdict(list)
    for server, captured_at, text in files:
        for line_number, record in parse_records_sequentially(text):
            fields = (
                [field or None for field in next(csv.reader([record]))]
                if RECORD_PATTERN.match(f"{record}\r\n")
                else None
            )
            if event_at := fields and parse_timestamp(fields[0] or ""):
                occurrences_by_event[server, event_at, *fields[1:]].append(
                    (captured_at, line_number)
                )
            elif record and not (fields and fields[0] == "TimeCreated"):
                rejected_rows.append(
                    (
                        server,
                        captured_at,
                        line_number,
                        "bad_time" if fields else "malformed",
                        *[None] * 4,
                    )
                )
    events = [
        (server, *min(occurrences), "ok", *event, len(occurrences))
        for (server, *event), occurrences in occurrences_by_event.items()
    ]
    return sort_rows(events + rejected_rows)


def parse_timestamp(text):
    try:
        matches_format = re.fullmatch(
            r"\d\d?/\d\d?/\d{4} \d\d?:\d\d:[0-5]\d [AP]M", text
        )
        return matches_format and datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p")
    except ValueError:
        return None


def join_lines(lines):
    return "".join(f"{line}\r\n" for line in lines)


def export(folder, server, captured_at, text):
    file = Path(
        folder,
        f"server={quote(server, safe='+ ')}",
        f"captured_at={quote(str(captured_at))}",
        "export.txt",
    )
    file.parent.mkdir(parents=True)
    file.write_bytes(text.encode())
    return file


@pytest.mark.parametrize("split_bytes", [7, 64, 1 << 20])
def test_line_numbers_and_paths_are_independent_of_split_size(
    spark, tmp_path, configure, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    rng = random.Random(0)
    lines = [
        "".join(rng.choices(["a", "é", "\r", "a\n", " "], k=rng.choice([0, 1, 2, 12])))
        for _ in range(60)
    ]
    files = {("db\\one+two %41/x", ago(microseconds=1)): lines, ("b", NOW): lines[:3]}
    for capture, file_lines in files.items():
        export(tmp_path, *capture, join_lines(file_lines))
    lines_df = read_lines(spark, str(tmp_path), ScratchStorage(spark, "test"))
    configure("spark.sql.files.maxPartitionBytes", 1 << 20)
    assert values(
        lines_df, "server", "captured_at", "file_line", "line_text"
    ) == sorted(
        (*capture, line_number, line)
        for capture, file_lines in files.items()
        for line_number, line in enumerate(file_lines, 1)
    )


@pytest.mark.parametrize("hot_rows", [100_000, 50])
def test_multiline_records_match_sequential_parser_at_any_skew_threshold(
    spark, configure, hot_rows
):
    configure(SKEW_THRESHOLD_CONF, hot_rows)
    rng = random.Random(hot_rows)
    fragments = ['"', '"', '","', '","', ",", '""', "a", '"a","b","c"', '"a","b","c']
    files = {
        f"file {line_count}": [
            "".join(rng.choices(fragments, k=rng.randint(0, 2)))
            for _ in range(line_count)
        ]
        for line_count in (1, 2, 30, 6000)
    }
    files["chain"] = ['"', *['",,"', '"'] * 9]
    rows = [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]
    records_df = merge_multiline_csv_records(
        create_df(
            spark, "source_file string, file_line long, line_text string", rows[::-1]
        ),
        3,
        "\r\n",
    )
    expected = [
        (name, *record)
        for name, lines in files.items()
        for record in parse_records_sequentially(join_lines(lines))
    ]
    assert sorted(records_df.collect()) == sorted(expected)
    assert sum(record.count("\r\n") > 1 for *_, record in expected) > 50


def test_event_load_is_order_independent_restartable_and_idempotent(
    spark, tmp_path, output
):
    multiline_record = ['"3/10/2025 7:40:00 AM","","first, ""quoted""', "", 'last"']
    dirty_lines = [
        '"3/10/2025 7:41:00 AM","MSSQL","cut off',
        PAUSED_EVENT_LINE,
        "",
        '"2/30/2025 1:00:00 AM",,',
        ",,",
        "plain",
    ]
    files = [
        (
            "a\\b",
            NOW,
            join_lines(
                [
                    '"TimeCreated","ProviderName","Message"',
                    *multiline_record,
                    *dirty_lines,
                    *multiline_record,
                ]
            ),
        ),
        ("a\\b", ago(microseconds=5), join_lines(["", PAUSED_EVENT_LINE])),
        ("c", NOW, join_lines([PAUSED_EVENT_LINE])),
    ]
    export(tmp_path / "first", *files[0])
    with stopped_after(writes=1):
        raw_files.load_event_files(spark, str(tmp_path / "first"), output)
    raw_files.load_event_files(spark, str(tmp_path / "first"), output)
    for file in files:
        export(tmp_path / "second", *file)
    raw_files.load_event_files(spark, str(tmp_path / "second"), output)

    events_df = raw_files.read_loaded_events(spark, output)
    assert sort_rows(events_df.collect()) == load_files_sequentially(files)
    assert values(
        events_df.dropna(subset="copies"), "file_line", "message", "copies"
    ) == [
        (1, "paused", 1),
        (2, 'first, "quoted"\r\n\r\nlast', 2),
        (2, "paused", 2),
    ]
    assert values(
        spark.read.parquet(f"{output}/quarantine"), "file_line", "verdict", "line_text"
    ) == [
        (5, "malformed", dirty_lines[0]),
        (8, "bad_time", dirty_lines[3]),
        (9, "bad_time", ",,"),
        (10, "malformed", "plain"),
    ]


def test_hourly_digest_matches_between_file_and_table_sources(
    spark, fleet, tmp_path, output
):
    lines = [
        PAUSED_EVENT_LINE,
        PAUSED_EVENT_LINE,
        '"3/10/2025 6:59:59 AM","MSSQL","early"',
        '"3/10/2025 8:00:00 AM","MSSQL","a\r\nb"',
        "?",
    ]
    fleet.deliver("fleet_servers", {})
    export(tmp_path / "raw", "a", NOW, join_lines(lines))
    raw_files.load_event_files(spark, str(tmp_path / "raw"), f"{output}/history")
    file_digest_df = run_event_digest(
        fleet.exports, f"{output}/files", NOW, events=f"{output}/history"
    )
    fleet.deliver(
        "log_lines", *({"log_name": "event", "line_text": line} for line in lines)
    )
    assert (
        file_digest_df.collect()
        == run_event_digest(fleet.exports, f"{output}/table", NOW).collect()
    )
    assert values(file_digest_df, "line_count") == [2]
    assert values(
        Table(spark, f"{output}/files/unparsed_lines").read(), "verdict", "line_count"
    ) == [("malformed", 1)]


def test_drive_section_matches_between_file_and_table_sources(
    spark, fleet, tmp_path, output
):
    low_space_line = "C:\\|10240%512*"
    healthy_line = "d:\\data |2048.5 % 1024*x"
    listings = {
        ("a", ago(days=2)): [healthy_line],
        ("a", NOW): [low_space_line, "", "Access denied", healthy_line, healthy_line],
        ("a", ago(hours=-1)): [low_space_line],
        ("silent", ago(days=40)): [low_space_line],
        ("emptied", ago(days=2)): [low_space_line],
        ("emptied", ago(hours=1)): [""],
    }
    for capture, lines in listings.items():
        export(tmp_path / "raw", *capture, join_lines(lines))
    raw_files.load_drive_files(spark, str(tmp_path / "raw"), output)
    drives_df = raw_files.read_loaded_drives(spark, output)
    assert drives_df.count() == 8
    assert drives_df.filter("verdict <> 'ok'").collect() == [
        ("a", NOW, 3, "Access denied", "malformed", *[None] * 6)
    ]

    corrupt_files(Path(output).glob("drives/row_period=20250308/*/*.parquet"))
    log_lines_df = fleet(
        "log_lines",
        *(
            {
                "server": server,
                "captured_at": captured_at,
                "log_name": "drive",
                "line_no": line_number,
                "line_text": line,
            }
            for (server, captured_at), lines in listings.items()
            for line_number, line in enumerate(lines, 1)
        ),
    )
    fleet.deliver("fleet_servers")
    section_df = HealthSources(fleet.exports, NOW, drives=output).rows_of("drive_usage")
    assert (section_df.dtypes, section_df.count()) == (
        drive_usage(log_lines_df, NOW).dtypes,
        4,
    )
    assert sorted(section_df.collect()) == sorted(
        drive_usage(log_lines_df, NOW).collect()
    )


def test_skips_loaded_files_and_quarantines_invalid_paths(spark, tmp_path, output):
    loaded_file = export(tmp_path / "raw", "a", NOW, join_lines(["C:|1%1*"]))
    raw_files.load_drive_files(spark, str(tmp_path / "raw"), output)
    corrupt_files([loaded_file])
    (tmp_path / "raw" / "stray.txt").write_bytes(b"C:|1%1*\xff")
    raw_files.load_drive_files(spark, str(tmp_path / "raw"), output)
    assert values(
        raw_files.read_loaded_drives(spark, output), "verdict", "line_text"
    ) == [
        ("bad_path", "C:|1%1*\N{REPLACEMENT CHARACTER}"),
        ("ok", "C:|1%1*"),
    ]


def test_small_event_files_load_without_driver_side_listing(
    spark, tmp_path, output, monkeypatch
):
    files = [
        (f"s{i % 7}", ago(minutes=i), join_lines([PAUSED_EVENT_LINE, "?"]))
        for i in range(200)
    ]
    for file in files:
        export(tmp_path / "raw", *file)
    for method_name in ("text", "load"):
        monkeypatch.delattr(DataFrameReader, method_name)
    raw_files.load_event_files(spark, str(tmp_path / "raw"), output)
    assert sort_rows(
        raw_files.read_loaded_events(spark, output).collect()
    ) == load_files_sequentially(files)


@pytest.mark.parametrize("long_name", ["long 100%.txt", "long[1].txt"])
def test_mounted_folder_listing_and_lines_match_builtin_spark_readers(
    spark, tmp_path, configure, long_name
):
    configure("spark.sql.files.maxPartitionBytes", 100)
    folder = export(tmp_path / "raw", "a\\b é", NOW, "one\r\n\r\n").parent
    contents = {
        "marked": b"\xef\xbb\xbfa\r\n\xef\xbb\xbfb",
        "mark": b"\xef\xbb\xbf",
        "empty": b"",
        "blank": b"\r\n",
        "é\xa0 +#%41;'?[x]": b"\xe2\x82\r\n\xff\n\r",
        "packed.gz": gzip.compress(b"a\r\nb\r\n"),
        "_a=b": b"x",
        long_name: b"line\r\n" * 40,
        "_SUCCESS": b"x",
        ".hidden": b"x",
        "half._COPYING_": b"x",
    }
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    expected_files_df = spark.read.load(
        f"{tmp_path}/raw", "binaryFile", recursiveFileLookup=True
    )
    expected_files_df = expected_files_df.select(
        "_metadata.file_path", "length", "modificationTime"
    )
    assert sorted(list_files(spark, f"{tmp_path}/raw").collect()) == sorted(
        expected_files_df.collect()
    )
    mounted_df, glob_df = (
        read_lines(spark, f"{tmp_path}/{name}", ScratchStorage(spark, "test"))
        for name in ("raw", "ra?")
    )
    assert (mounted_df.dtypes, sorted(mounted_df.collect())) == (
        glob_df.dtypes,
        sorted(glob_df.collect()),
    )


def test_drive_files_load_incrementally_without_driver_side_listing(
    spark, tmp_path, output, monkeypatch
):
    for method_name in ("text", "load"):
        monkeypatch.delattr(DataFrameReader, method_name)
    for server in "ab":
        export(tmp_path / "raw", server, NOW, join_lines(["", "C:|2048%1024*"]))
        raw_files.load_drive_files(spark, str(tmp_path / "raw"), output)
    drives_df = raw_files.read_loaded_drives(spark, output)
    assert values(drives_df, "server", "file_line", "total_gb") == [
        ("a", 2, 2),
        ("b", 2, 2),
    ]


@pytest.mark.parametrize("split_bytes", [7, 1 << 20])
def test_parses_capture_metadata_from_file_name_or_partition_folders(
    spark, tmp_path, configure, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    server = "db\\one+two,captured_at=%41/x"
    captured_at = ago(microseconds=1)
    name = f"server={quote(server, safe='+,')},captured_at={quote(str(captured_at))},a,b.txt"
    partitioned_file = export(tmp_path, "other", NOW, "").with_name(name)
    for file in (tmp_path / name, partitioned_file):
        file.write_bytes(b"first\r\nsecond\r\n")
    lines_df = read_lines(spark, str(tmp_path), ScratchStorage(spark, "test"))
    assert values(lines_df, "server", "captured_at", "file_line", "line_text") == [
        (server, captured_at, 1, "first"),
        (server, captured_at, 2, "second"),
        ("other", NOW, 1, "first"),
        ("other", NOW, 2, "second"),
    ]
    assert values(lines_df.filter("server <> 'other'"), "file_name") == ["a,b.txt"] * 2
