from itertools import product
from xml.etree import ElementTree

from pyspark.sql import functions as F

from fleetlens import Exports
from fleetlens.functions.plan_xml import PARAMETER_ATTRIBUTES, PARAMETER_PATH
from fleetlens.operators import statements
from fleetlens.queries import sessions as queries
from tests.fleet import values


def test_statement_extraction_matches_utf16_slicing(fleet):
    batch_text = "a😀é🚨;b"
    offsets = list(
        product(
            [None, -2, *range(19), 2**31 - 1], [None, -3, -1, *range(19), 2**31 - 1]
        )
    )

    def extract_statement(start, end):
        if start is None or start < 0 or end is None or (end != -1 and end < start):
            return batch_text
        statement_bytes = batch_text.encode("utf-16-le")[
            start // 2 * 2 : None if end == -1 else end // 2 * 2 + 2
        ]
        return statement_bytes.decode("utf-16-le", "replace")

    requests_df = fleet(
        "session_captures",
        *(
            {"sql_handle": b"1", "start_offset": start, "end_offset": end}
            for start, end in offsets
        ),
    )
    plan_cache_df = fleet(
        "plan_cache", *[{"sql_handle": b"1", "batch_text": batch_text}] * 2
    )
    actual = values(
        statements.with_statement(requests_df, plan_cache_df),
        "session_id",
        "statement_text",
    )
    assert [text for _, text in actual] == [
        extract_statement(*pair) for pair in offsets
    ]


def parse_plan_parameters(xml, attribute_count):
    """Parse a plan with ElementTree and return its distinct parameter attribute tuples, skipping incomplete ones."""
    try:
        nodes = [[ElementTree.fromstring(xml or "")]]
    except ElementTree.ParseError:
        return set()
    for name in PARAMETER_PATH:
        nodes = [
            child
            for node in nodes
            for child in node
            if child.tag.rpartition("}")[2] == name
        ]
    parameters = {
        tuple(node.get(name) for name in PARAMETER_ATTRIBUTES[:attribute_count])
        for node in nodes
    }
    return {parameter for parameter in parameters if None not in parameter}


def summarize_compiled_parameters(xml):
    descriptions = sorted(
        "{} {{{}}}: {}".format(*parameter)
        for parameter in parse_plan_parameters(xml, 3)
    )
    return len(descriptions), ", ".join(descriptions) or None


def make_plan_xml(parameters, root="ShowPlanXML", sibling=""):
    statement = f"<StmtSimple><QueryPlan>{sibling}<ParameterList>{parameters}</ParameterList></QueryPlan></StmtSimple>"
    batches = f"<Batch/><Batch><Statements>{statement}</Statements></Batch>"
    return f"<{root}><BatchSequence>{batches}</BatchSequence></{root}>"


def test_edge_case_plans_match_strict_parser(fleet):
    # The malformed plans are synthetic test data.
    param_xml = '<ColumnReference Column="@a" ParameterDataType="int" ParameterCompiledValue=" &lt;5&#10; "/>'
    empty_type_xml = "<ColumnReference Column='@😀' ParameterDataType='' ParameterCompiledValue='null'>"
    empty_type_xml += "<X>text</X></ColumnReference>"
    nested_xml = (
        f"<RelOp><RelOp>{make_plan_xml(param_xml)}</RelOp><RelOp/>{param_xml}</RelOp>"
    )
    plans = [
        make_plan_xml(
            param_xml + '<ColumnReference Column="@b"/>' + empty_type_xml + param_xml
        ),
        '<?xml version="1.0"?>\n<!-- note -->'
        + make_plan_xml(param_xml).replace("><", ">\n  <")
        + "\n",
        make_plan_xml(param_xml)
        .replace("<", "<p:")
        .replace("<p:/", "</p:")
        .replace(">", ' xmlns:p="urn:x">', 1),
        make_plan_xml(empty_type_xml, sibling=nested_xml),
        make_plan_xml(f"<!--{param_xml}--><![CDATA[{param_xml}]]>"),
        make_plan_xml(param_xml, root="Other"),
        make_plan_xml(param_xml).lower(),
        make_plan_xml(param_xml).replace("ParameterList", "parameterlist"),
        make_plan_xml(
            empty_type_xml + param_xml.replace("ColumnReference", "COLUMNREFERENCE")
        ),
        make_plan_xml(param_xml.replace("Column=", "column=")),
        make_plan_xml(param_xml.replace("/>", ' column="@other"/>')),
        make_plan_xml(param_xml.replace("&lt;5", "a column='x' batch>")),
        "<!DOCTYPE ShowPlanXML>" + make_plan_xml(param_xml),
        '<?xml version="1.0"?><!-- note --><!DOCTYPE ShowPlanXML SYSTEM "a>b" [<!ELEMENT X ANY>]>\n'
        + make_plan_xml(param_xml),
        make_plan_xml(param_xml) + "<!DOCTYPE ShowPlanXML>",
        make_plan_xml(param_xml) + "junk",
        make_plan_xml(param_xml) + "<More/>",
        make_plan_xml(param_xml) * 2,
        make_plan_xml(param_xml)[:-3],
        make_plan_xml(param_xml + "&"),
        "",
        None,
    ]
    plan_cache_df = fleet(
        "plan_cache",
        {
            "plans": [
                {"plan_handle": bytes([i]), "plan_xml": xml}
                for i, xml in enumerate(plans)
            ],
        },
    )
    actual = values(
        statements.cached_plans(plan_cache_df),
        "plan_handle",
        "parameter_count",
        "parameter_info",
    )
    assert [row[1:] for row in actual] == [
        summarize_compiled_parameters(xml) for xml in plans
    ]
    assert [row[1] for row in actual[:4]] == [2, 1, 1, 1]


def test_sample_plans_match_strict_parser(spark, sample_folder):
    plans_df = Exports(spark, sample_folder)["plan_cache"].select(
        "server", "sql_handle", F.inline("plans")
    )
    expected = {
        (
            row.server,
            row.sql_handle.hex().upper(),
            row.plan_handle.hex().upper(),
            *summarize_compiled_parameters(row.plan_xml),
        )
        for row in plans_df.collect()
    }
    assert sorted(
        map(tuple, queries.plan_parameters(spark, sample_folder).collect())
    ) == sorted(expected)


def test_sample_live_plans_match_strict_parser(spark, sample_folder):
    expected = set()
    for row in (
        Exports(spark, sample_folder)["session_captures"]
        .dropna(subset="live_plan_xml")
        .collect()
    ):
        parameters = parse_plan_parameters(row.live_plan_xml, 4)
        descriptions = sorted(
            "{} {{{}}}: {} (Actual: {})".format(*parameter) for parameter in parameters
        )
        changed_count = sum(
            compiled_value != runtime_value
            for *_, compiled_value, runtime_value in parameters
        )
        expected.add(
            (
                row.server,
                row.captured_at,
                row.session_id,
                len(descriptions),
                changed_count,
                ", ".join(descriptions) or None,
            )
        )
    assert sorted(
        map(tuple, queries.live_plan_parameters(spark, sample_folder).collect())
    ) == sorted(expected)
