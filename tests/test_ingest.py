import json

import pytest

from fleetlens import Table
from fleetlens.plans import ingest
from tests.fleet import values
from tests.stops import stopped_after


def make_poll_json(minute, **fields):
    times = {
        "captured_at": f"2025-03-10T07:{minute:02d}:00.000001",
        "received_at": "2025-03-10T08:02:00.000001",
    }
    return json.dumps(
        {"server": "a", "ping_ok": True, "port_ok": True, **times, **fields}
    )


@pytest.fixture
def files(tmp_path):
    (tmp_path / "files").mkdir()
    return tmp_path / "files"


def test_ingest_classifies_every_line_and_is_idempotent(spark, files, output):
    # The malformed lines are synthetic test data.
    lines = [
        *[make_poll_json(1, counters=[{}, {}])] * 3,
        make_poll_json(2, port_ok=None),
        *[make_poll_json(3, engine_cpu=60, other_cpu=41)] * 2,
    ]
    lines += [
        make_poll_json(4, engine_cpu=100),
        make_poll_json(5)[:-9],
        make_poll_json(6, server=None),
        make_poll_json(7, engine_cpu="high"),
    ]
    (files / "first.json").write_text("\n".join(lines))
    with stopped_after(writes=1):
        ingest.ingest_polls(spark, str(files), output)

    for _ in range(2):
        validated_polls = ingest.ingest_polls(spark, str(files), output)
        summary = ingest.ingest_summary(validated_polls.filter("unread_text IS NULL"))
        assert values(
            validated_polls.dropna(subset="unread_text"), "unread_text"
        ) == sorted(lines[-3:])
        assert values(
            summary, "verdict", "row_count", "counter_count", "late_rows"
        ) == [
            ("accepted", 2, 2, 1),
            ("bad_cpu", 1, 0, 0),
            ("bad_probe", 1, 0, 0),
            ("repeat", 3, 4, 2),
        ]


def test_poll_redelivered_in_later_file_is_flagged_as_duplicate(spark, files, output):
    for name in ("b.json", "a.json"):
        (files / name).write_text(
            f"{make_poll_json(1)}\n{make_poll_json(2, other_cpu=-1)}"
        )
        validated_polls = ingest.ingest_polls(spark, str(files / name), output)
    assert [
        (verdict, path[-6:])
        for verdict, path in values(validated_polls, "verdict", "source_file")
    ] == [
        ("accepted", "b.json"),
        ("bad_cpu", "b.json"),
        ("repeat", "a.json"),
        ("repeat", "a.json"),
    ]


def test_rejected_event_lines_are_quarantined_with_raw_text(spark, fleet, output):
    lines = [
        {"log_name": "event", "line_text": text}
        for text in ('"3/9/2025 7:05:09 PM","Disk","ok"', '"cut off')
    ]
    for _ in range(2):
        fleet.deliver("log_lines", *lines)
        assert values(ingest.load_event_log(fleet.exports, output), "verdict") == [
            "malformed",
            "ok",
        ]
    assert values(Table(spark, f"{output}/quarantine").read(), "line_text") == [
        '"cut off'
    ]
