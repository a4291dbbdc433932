"""Extract parameter lists from execution plan XML."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.text import concat

# The element path from the plan root to a parameter, and the attributes to extract from it.
PARAMETER_PATH = (
    "ShowPlanXML",
    "BatchSequence",
    "Batch",
    "Statements",
    "StmtSimple",
    "QueryPlan",
    "ParameterList",
    "ColumnReference",
)
PARAMETER_ATTRIBUTES = (
    "Column",
    "ParameterDataType",
    "ParameterCompiledValue",
    "ParameterRuntimeValue",
)

_QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
_XML_MISC = r"(?:\s|<!--.*?-->|<\?.*?\?>)*+"
_DOCTYPE = rf"""<!DOCTYPE\s(?:[^>\["']|{_QUOTED})*+(?:\[(?:<!--.*?-->|[^\]"']|{_QUOTED})*+\]\s*+)?>"""
_PROLOG = rf"(?s)^\x{{FEFF}}?(?:<\?xml\s[^>]*\?>)?(?:({_XML_MISC}){_DOCTYPE})?"

# Match expected names in the wrong case. Attribute values are also matched, but only to skip their contents.
_NAMES = "|".join([*PARAMETER_PATH, *PARAMETER_ATTRIBUTES])
_WRONG_CASE_NAMES = rf"""(=\s*+(?:"[^"<]*+"|'[^'<]*+'))|([</:\s])(?!(?:{_NAMES})[\s/>=])((?i:{_NAMES}))(?=[\s/>=])"""

_OPTIONS = {
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
    "attributePrefix": "@",
    "valueTag": "#text",
    "wildcardColName": "#others",
    "columnNameOfCorruptRecord": "#broken",
}


def _document_schema() -> str:
    fields = ", ".join(f"`@{name}`: string" for name in PARAMETER_ATTRIBUTES)
    for element in reversed(PARAMETER_PATH):
        fields = f"{element}: array<struct<{fields}>>"
    return f"struct<{fields}, `#text`: array<string>, `#others`: array<string>, `#broken`: string>"


def _has_one_root(document: Column) -> Column:
    has_extra_text = F.coalesce(F.array_join(document["#text"], ""), F.lit("")).rlike(
        r"\S"
    )
    has_extra_element = F.get(document["#others"], 0).isNotNull()
    return (
        document["#broken"].isNull()
        & (F.size(document[PARAMETER_PATH[0]]) == 1)
        & ~has_extra_text
        & ~has_extra_element
    )


def _get_children(nodes: Column, element: str) -> Column:
    return F.flatten(F.array_compact(nodes.getField(element)))


def parse_plan_parameters(plan_xml: Column) -> Column:
    """Parse the plan's parameters into an array of attribute structs, empty for null or malformed XML.

    `from_xml` ignores the root's name and any trailing content, so the plan is wrapped in an outer
    element to detect a wrong root or trailing data. It also matches names case-insensitively,
    so names in the wrong case are doubled before parsing to stop them from matching the schema.
    """
    content = F.regexp_replace(
        F.regexp_replace(plan_xml, _PROLOG, "$1"), _WRONG_CASE_NAMES, "$1$2$3$3"
    )
    wrapped = concat("<plan-export>", content, "</plan-export>")
    nodes = F.filter(
        F.array(F.from_xml(wrapped, _document_schema(), _OPTIONS)), _has_one_root
    )
    for element in PARAMETER_PATH:
        nodes = _get_children(nodes, element)
    return nodes


def format_parameters(parameters: Column, with_actual: bool = False) -> Column:
    """Return sorted, distinct strings like `@p1 {int}: (5)`, skipping parameters that lack a required attribute."""

    def format_parameter(parameter: Column) -> Column:
        name, data_type, compiled, actual = (
            parameter[f"@{attribute}"] for attribute in PARAMETER_ATTRIBUTES
        )
        text = concat(name, " {", data_type, "}: ", compiled)
        return concat(text, " (Actual: ", actual, ")") if with_actual else text

    return F.sort_array(
        F.array_distinct(F.array_compact(F.transform(parameters, format_parameter)))
    )


def get_changed_parameters(parameters: Column) -> Column:
    """Return the parameters whose runtime value differs from their compiled value."""
    return F.filter(
        parameters,
        lambda param: param["@ParameterCompiledValue"]
        != param["@ParameterRuntimeValue"],
    )
