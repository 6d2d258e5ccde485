"""Tests for tool call linking, ordering and validation. All chat messages are synthetic."""

import json
import re

import pytest

from caseledger.llm.json_schema import schema_violations
from caseledger.llm.tool_calls import (
    TOOL_CALLS_SCHEMA,
    format_conversations,
    link_tool_calls,
)
from tests.llm.samples import to_sorted_tuples, table, with_conflicting_columns

BASE_MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TOOL_MESSAGE_SCHEMA = (
    f"{BASE_MESSAGE_SCHEMA}, tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id string"
)
TOOLS = {"echo": {"type": "object"}}

ORDER = {
    "type": "object",
    "required": ["item", "count"],
    "additionalProperties": False,
    "properties": {
        "item": {"type": "string", "minLength": 2, "pattern": "^[a-z]+$"},
        "count": {"type": "integer", "minimum": 1, "exclusiveMaximum": 10},
        "size": {"enum": ["S", 2, None]},
        "note": {"anyOf": [{"type": "null"}, {"type": "string", "maxLength": 3}]},
        "it's": {"type": ["boolean", "number"]},
        "parts": {"maxItems": 2, "items": {"type": "object", "required": ["id"]}},
    },
}


def call(call_id, *depends_on, name="echo", arguments="{}"):
    return call_id, name, arguments, list(depends_on)


def make_tool_call_message(turn, *calls, conv_id=1):
    return conv_id, turn, "assistant", None, list(calls), None


def make_tool_result_message(turn, call_id, text="done", conv_id=1):
    return conv_id, turn, "tool", text, None, call_id


def collect_linked_items(spark, messages) -> list:
    items_df = link_tool_calls(
        with_conflicting_columns(table(spark, messages, TOOL_MESSAGE_SCHEMA)), TOOLS
    )
    return items_df.orderBy("conv_id", "sort_key").collect()


def summarize_items(items) -> list[str]:
    """Format each item as a string of its kind, call ID and validation errors."""
    call_ids = (json.loads(item.json).get("call_id") or "-" for item in items)
    return [
        " ".join([item.kind, call_id, *item.problems])
        for item, call_id in zip(items, call_ids)
    ]


def assert_violations(spark, schema: dict, cases: list[tuple]) -> None:
    json_df = table(spark, [(json.dumps(value),) for value, _ in cases], "text string")
    violations_df = json_df.selectExpr("parse_json(text) AS value").selectExpr(
        schema_violations(schema, "value")
    )
    assert [row[0] for row in violations_df.collect()] == [
        expected for _, expected in cases
    ]


def test_orders_calls_after_dependencies_and_results_after_calls(spark, as_if_large):
    messages = [
        (1, 0, "user", "go", None, None),
        make_tool_call_message(
            1, call("d", "b", "c"), call("c", "a"), call("b", "a"), call("a")
        ),
        *(make_tool_result_message(2 + n, call_id) for n, call_id in enumerate("bdac")),
        make_tool_call_message(6, call("e", "d")),
        make_tool_result_message(7, "e"),
        make_tool_call_message(0, call("a"), conv_id=2),
    ]
    items = collect_linked_items(spark, messages[::-1])
    pairs = [f"{kind} {call_id}" for call_id in "acbde" for kind in ("call", "result")]
    first_conversation = ["message -", "message -", *pairs[:8], "message -", *pairs[8:]]
    assert summarize_items(items) == [
        *first_conversation,
        "message -",
        "call a no_result",
    ]
    assert [item.conv_id for item in items] == [1] * 13 + [2] * 2


def test_sorts_long_dependency_chain_topologically(spark):
    chain = [call(str(n), str(n - 1)) for n in range(999, 0, -1)] + [call("0")]
    call_ids = [
        json.loads(item.json)["call_id"]
        for item in collect_linked_items(spark, [make_tool_call_message(0, *chain)])[1:]
    ]
    assert call_ids == list(map(str, range(1000)))


def test_reports_all_validation_errors_without_dropping_items(spark):
    messages = [
        make_tool_result_message(0, "early"),
        make_tool_call_message(
            1,
            call("x", "y"),
            call("y", "x"),
            call("z", "y"),
            call("early", "gone", "late"),
        ),
        make_tool_call_message(
            2,
            call("late", name="nope"),
            call(None, arguments="{"),
            call("two", arguments="[]"),
        ),
        make_tool_call_message(3, call("two")),
        *(
            make_tool_result_message(4 + n, call_id)
            for n, call_id in enumerate(["x", "y", "z", "two", "two", "stray"])
        ),
        make_tool_result_message(10, None),
    ]
    assert [
        line
        for line in summarize_items(collect_linked_items(spark, messages))
        if line != "message -"
    ] == [
        "call early unknown_dependency later_dependency",
        "result early early_result",
        *(
            line
            for call_id in "xyz"
            for line in (f"call {call_id} cycle", f"result {call_id}")
        ),
        "call late unknown_tool no_result",
        "call - bad_json no_result",
        "call two type:$ repeated_id several_results",
        "result two",
        "result two",
        "call two repeated_id no_result",
        "result stray no_call",
        "result - no_call",
    ]


def test_links_reused_call_id_to_result_from_same_exchange(spark, as_if_large):
    messages = [make_tool_result_message(None, "0", "before all")]
    for n in range(30):
        messages.append(make_tool_call_message(3 * n, call("1", "0"), call("0")))
        messages += [
            make_tool_result_message(3 * n + 1, "1", f"{n}b"),
            make_tool_result_message(3 * n + 2, "0", f"{n}a"),
        ]
    items = collect_linked_items(
        spark, [*messages, make_tool_call_message(90, call("0"))][::-1]
    )
    contents = [
        json.loads(item.json)["content"] for item in items if item.kind == "result"
    ]
    assert contents == [
        "before all",
        *(f"{n}{suffix}" for n in range(30) for suffix in "ab"),
    ]
    valid_exchange = ["message -", "call 0", "result 0", "call 1", "result 1"]
    first_exchange = [
        "message -",
        "call 0 several_results",
        "result 0 early_result",
        *valid_exchange[2:],
    ]
    assert summarize_items(items) == [
        *first_exchange,
        *valid_exchange * 29,
        "message -",
        "call 0 no_result",
    ]


def test_json_is_canonical(spark):
    arguments = '{ "b": [1.50, {"z": null, "a": "\\u00e9\\n"}],\n "a": true }'
    items = collect_linked_items(
        spark,
        [
            make_tool_call_message(0, call("c", arguments=arguments)),
            make_tool_result_message(1, "c", 'say "é"'),
        ],
    )
    assert [item.json for item in items] == [
        '{"content":null,"role":"assistant","type":"message"}',
        '{"arguments":{"a":true,"b":[1.5,{"a":"é\\n","z":null}]},'
        '"call_id":"c","name":"echo","type":"call"}',
        '{"call_id":"c","content":"say \\"é\\"","type":"result"}',
    ]


def test_preserves_nulls_ties_duplicates_and_long_text_in_deterministic_order(spark):
    messages = [
        (None, None, None, None, None, None),
        make_tool_call_message(
            None, call("a", None), None, (None, None, None, None), conv_id=None
        ),
        make_tool_result_message(None, "a", conv_id=None),
        *[(1, 0, "user", "same", [], None)] * 2,
        (1, 0, "user", "", None, None),
        (1, 0, "user", "long " * 200_000, None, None),
    ]
    items = collect_linked_items(spark, messages)
    assert items == collect_linked_items(spark, messages[::-1])
    assert len(items) == len(messages) + 3
    assert "call a unknown_dependency, result a," in ", ".join(summarize_items(items))


def test_splits_long_conversation_into_parts(spark, as_if_large):
    messages_df = table(
        spark, [(n // 20, n, "user", str(n)) for n in range(22)], BASE_MESSAGE_SCHEMA
    )
    parts_df = format_conversations(link_tool_calls(messages_df, {}), items_per_part=8)
    assert not re.search(
        "Python|Arrow", parts_df._jdf.queryExecution().executedPlan().toString()
    )
    actual = [
        (*row[:2], [int(item["content"]) for item in json.loads(row.json)])
        for row in parts_df.collect()
    ]
    assert to_sorted_tuples(actual) == [
        (0, 0, list(range(8))),
        (0, 1, list(range(8, 16))),
        (0, 2, [16, 17, 18, 19]),
        (1, 0, [20, 21]),
    ]


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(
        link_tool_calls(table(spark, [], TOOL_MESSAGE_SCHEMA), TOOLS)
    ).isEmpty()


def test_validates_arguments_against_schema(spark):
    valid_order = {"item": "tea", "count": 2}
    cases = [
        (
            valid_order
            | {
                "count": 9.0,
                "size": None,
                "note": None,
                "it's": 1e30,
                "parts": [{"id": 1}],
            },
            [],
        ),
        (
            valid_order
            | {"size": 2.0, "note": "abc", "it's": False, "parts": "not a list"},
            [],
        ),
        ([valid_order], ["type:$"]),
        ({}, ["required:$.item", "required:$.count"]),
        ({"item": None, "count": "2"}, ["type:$.count", "type:$.item"]),
        (
            {"item": "T", "count": 1.5},
            ["type:$.count", "pattern:$.item", "minLength:$.item"],
        ),
        (valid_order | {"count": 0, "size": "2"}, ["minimum:$.count", "enum:$.size"]),
        (
            valid_order | {"count": 10, "other": 1},
            ["exclusiveMaximum:$.count", "unexpected:$.other"],
        ),
        (valid_order | {"note": "long", "it's": "x"}, ["type:$.it's", "anyOf:$.note"]),
        (
            valid_order | {"parts": [{"id": None}, {}, None]},
            ["maxItems:$.parts", "required:$.parts[1].id", "type:$.parts[2]"],
        ),
    ]
    assert_violations(spark, ORDER, cases)


def test_validates_refs_and_schema_composition(spark):
    route_schema = {
        "$defs": {
            "name": {"type": "string", "not": {"const": ""}},
            "stop": {
                "properties": {"at": {"$ref": "#/$defs/name"}},
                "minProperties": 1,
            },
        },
        "properties": {
            "stops": {
                "items": {"$ref": "#/$defs/stop", "maxProperties": 2},
                "uniqueItems": True,
            },
            "fare": {"oneOf": [{"type": "integer"}, {"minimum": 5}]},
            "$ref": {"allOf": [{"minimum": 1}, {"maximum": 2}]},
            "never": {"enum": []},
        },
    }
    cases = [
        ({"stops": [{"at": "a"}, {"at": "b"}, None], "fare": 5.5, "$ref": 2}, []),
        (
            {"stops": [{"at": "a", "n": 1}, {"n": 1.0, "at": "a"}]},
            ["uniqueItems:$.stops"],
        ),
        (
            {"stops": [{"at": ""}, {"at": 1}]},
            ["not:$.stops[0].at", "type:$.stops[1].at"],
        ),
        ({"stops": [{}]}, ["minProperties:$.stops[0]"]),
        ({"stops": [dict.fromkeys("xyz")]}, ["maxProperties:$.stops[0]"]),
        ({"fare": 6}, ["oneOf:$.fare"]),
        ({"fare": 1.5, "$ref": 3}, ["maximum:$.$ref", "oneOf:$.fare"]),
        ({"never": None}, ["enum:$.never"]),
    ]
    assert_violations(spark, route_schema, cases)


@pytest.mark.parametrize(
    ("part", "complaint"),
    [
        ({"patternProperties": {}}, "patternProperties"),
        ({"$ref": "#"}, "recursive"),
        ({"$ref": "#/$defs/absent"}, "not a named part"),
        ({"$ref": "other.json#/properties"}, "not a named part"),
    ],
)
def test_rejects_unsupported_schema_keywords_and_refs(part, complaint):
    with pytest.raises(ValueError, match=complaint):
        schema_violations({"properties": {"a": part}}, "value")
