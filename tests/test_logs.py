import json
from datetime import datetime
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import digests, jobs, logs
from fleetlens.operators.documents import PART_BYTES_CONF, concat_parts
from fleetlens.operators.ordered import SKEW_THRESHOLD_CONF
from tests.fleet import NOW, ago, started, values


def make_event_lines(fleet, *texts):
    return fleet(
        "log_lines", *({"log_name": "event", "line_text": text} for text in texts)
    )


def test_parse_event_log_classifies_every_line(fleet):
    # The malformed lines are synthetic test data.
    expected_verdicts = {
        None: "blank",
        "": "blank",
        '"TimeCreated","ProviderName","Message"': "header",
        '"3/9/2025 7:05:09 PM","SQL","cut off': "malformed",
        '"3/9/2025 7:05:09 PM",SQL,"unquoted"': "malformed",
        '"3/9/2025 7:05:09 PM","SQL","x"\n': "malformed",
        '"2/30/2025 7:05:09 PM","SQL","x"': "bad_time",
        '"3/9/2025 13:05:09 PM","SQL","x"': "bad_time",
        ",,": "bad_time",
        '"03/09/2025 12:05:09 AM",,""': "ok",
    }
    parsed = logs.parse_event_log(make_event_lines(fleet, *expected_verdicts))
    assert dict(values(parsed, "line_text", "verdict")) == expected_verdicts
    assert values(
        parsed.dropna(how="all", subset=logs.EVENT_RECORD_SCHEMA.names),
        *logs.EVENT_RECORD_SCHEMA.names,
    ) == [
        (datetime(2025, 3, 9, 0, 5, 9), None, None),
    ]


def test_parse_event_log_preserves_long_message_with_custom_time_format(fleet):
    message = ' a,b. "c"\r\nD:\\ ' * 20_000
    line = '"09.03.2025 19:05:09","SQL","' + message.replace('"', '""') + '"'
    parsed = logs.parse_event_log(make_event_lines(fleet, line), "dd.MM.yyyy HH:mm:ss")
    assert values(parsed, "event_at", "message") == [
        (datetime(2025, 3, 9, 19, 5, 9), message)
    ]


def test_digest_parts_concatenate_into_complete_document(fleet, small_limits):
    texts = [f"<entry> & {i}\r" for i in range(8)]
    rows = [
        {"logged_at": ago(minutes=30 - i), "line_text": text}
        for i, text in enumerate(texts)
    ]
    lines = digests.format_errors_as_xml(
        logs.recent_error_log(fleet("log_lines", *rows, *rows), NOW)
    )
    parts = digests.build_digest_parts(
        lines, fleet("fleet_servers", {}, {"server": "quiet"}), digests.ERROR_DIGEST
    )

    part_bodies = [
        body for _, body in values(parts.filter("server = 'a'"), "part_no", "body")
    ]
    documents = dict(values(concat_parts(parts, ["server"]), "server", "body"))
    assert len(part_bodies) > 1
    assert documents == {
        "a": "".join(part_bodies),
        "quiet": "No errors found in last hour.",
    }
    assert [
        element.text for element in ElementTree.fromstring(documents["a"]).iter("Text")
    ] == texts


@pytest.mark.parametrize(
    "digest", [digests.ERROR_DIGEST, digests.EVENT_DIGEST, digests.JOB_DIGEST]
)
@pytest.mark.parametrize("part_bytes", [1, 1000, 10**9])
def test_long_digest_text_is_independent_of_part_size(
    spark, fleet, configure, digest, part_bytes
):
    configure(PART_BYTES_CONF, part_bytes)
    configure(SKEW_THRESHOLD_CONF, part_bytes)
    columns = {
        "server": F.lit("a"),
        "position": F.col("id"),
        "text": F.format_string("é%d", "id"),
    }
    parts = digests.build_digest_parts(
        spark.range(10_001).withColumns(columns), fleet("fleet_servers", {}), digest
    )
    bodies = [row.body for row in sorted(parts.collect())]
    layout = digest.layout
    assert (
        "".join(bodies)
        == layout.opening
        + layout.separator.join(f"é{n}" for n in range(10_001))
        + layout.closing
    )
    assert max(len(body.encode()) for body in bodies) < 1.4 * part_bytes + 30


def test_job_digest_sorts_newest_first_and_omits_null_fields(fleet):
    history = fleet(
        "job_history",
        started(ago(minutes=9), step_no=1, message='tab\t"é"/'),
        started(NOW, step_no=2, run_status=9),
    )
    steps = jobs.job_step_log(
        history,
        fleet("agent_jobs", {"steps": [{"step_no": 1, "step_name": "Load"}]}),
        NOW,
    )
    part = digests.build_digest_parts(
        digests.format_job_steps_as_json(steps),
        fleet("fleet_servers", {}),
        digests.JOB_DIGEST,
    ).first()
    newest, oldest = json.loads(part.body)["AgentJobLogs"]
    assert part.subject == " | a | MSSQL | SQL Agent Job Logs (Last 1 Hour)"
    assert newest == {"JobName": "Nightly", "RunDateTime": "2025-03-10T08:00:00"}
    assert list(oldest.values()) == [
        "Nightly",
        "Load",
        "2025-03-10T07:51:00",
        "SUCCEEDED",
        'tab\t"é"/',
    ]


def test_failure_context_uses_inclusive_bounds_and_prefers_earlier_entry_on_tie(fleet):
    entries = [
        (31, "before"),
        (30, "at start"),
        (21, "b"),
        (21, "a"),
        (20, None),
        (19, "later"),
        (15, "last"),
        (14, "after"),
    ]
    lines = fleet(
        "log_lines",
        *({"logged_at": ago(minutes=age), "line_text": text} for age, text in entries),
    )
    history = fleet(
        "job_history",
        started(ago(minutes=30), step_no=1, run_status=0, run_duration=1000),
        started(ago(minutes=13), step_no=1, run_status=0, run_duration=-1),
    )
    context = logs.job_failure_log_context(history, lines)
    assert values(context, "row_id", "entry_count", "nearest_text") == [
        (1, 6, "a"),
        (2, 0, None),
    ]
