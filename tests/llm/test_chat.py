"""All conversations and tools in this file are synthetic test data."""

import json
import random
import re

import pytest
from pyspark.sql import functions as F

from furrow.llm.chat import format_conversations
from furrow.llm.json_schema import find_violations
from tests.comparison import get_physical_plan
from tests.llm.corpus import collect_by_id, with_clashing_columns

COLUMNS = "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string"
TOOLS = {
    "look": {
        "type": "object",
        "properties": {"depth": {"type": "integer", "maximum": 3}},
    }
}


def make_tool_call(call_id, *depends_on, name="look", arguments=None):
    return {
        "name": name,
        "id": call_id,
        "depends_on": depends_on,
        "arguments": arguments or {},
    }


def make_text_message(turn, role, text, conv_id=1):
    return conv_id, turn, role, text, None, None


def make_tool_call_message(turn, *tool_calls, conv_id=1):
    return conv_id, turn, "assistant", None, json.dumps(tool_calls), None


def make_tool_result_message(turn, call_id, text="ok", conv_id=1):
    return conv_id, turn, "tool", text, None, call_id


def format_messages(spark, messages, **options):
    return format_conversations(
        with_clashing_columns(spark.createDataFrame(messages, COLUMNS)),
        TOOLS,
        **options,
    )


def test_formats_conversation_as_canonical_json(spark):
    nested_call = {
        "id": "a",
        "function": {
            "name": "look",
            "arguments": '{ "z": {"y": 1.50, "x": "\\u00e9"}, "depth": 2 }',
        },
    }
    messages = [
        make_tool_result_message(2, "b", '{"n": 2, "items": [{"b": null, "a": true}]}'),
        make_text_message(0, "user", 'Look "twice"\n'),
        make_tool_call_message(1, make_tool_call("b", "a"), nested_call),
        make_text_message(3, "assistant", "Done"),
        make_tool_result_message(9, "a", "42"),
    ]
    conversations_df = format_messages(spark, messages)
    expected = (
        '{"messages":[{"content":"Look \\"twice\\"\\n","role":"user"},'
        '{"arguments":{"depth":2,"z":{"x":"é","y":1.5}},"depends_on":[],"id":"a","name":"look","role":"tool_call"},'
        '{"content":"42","id":"a","name":"look","role":"tool"},'
        '{"arguments":{},"depends_on":["a"],"id":"b","name":"look","role":"tool_call"},'
        '{"content":{"items":[{"a":true,"b":null}],"n":2},"id":"b","name":"look","role":"tool"},'
        '{"content":"Done","role":"assistant"}]}'
    )
    assert not re.search(
        "Python|Arrow|Pandas|SortMergeJoin", get_physical_plan(conversations_df)
    )
    assert [tuple(row) for row in conversations_df.collect()] == [
        (1, 0, expected, 6, 2, [])
    ]


def test_sorts_tool_calls_topologically(spark):
    rng, messages = random.Random(1), []
    for conv_id in range(25):
        call_ids = [f"c{i}" for i in range(conv_id + 1)]
        tool_calls = [
            make_tool_call(call_id, *rng.sample(call_ids[:i], min(i, 2)))
            for i, call_id in enumerate(call_ids)
        ]
        messages.append(
            make_tool_call_message(
                0, *rng.sample(tool_calls, len(tool_calls)), conv_id=conv_id
            )
        )
        messages += [
            make_tool_result_message(rng.randrange(50), call_id, conv_id=conv_id)
            for call_id in call_ids
        ]
    for conv_id, row in collect_by_id(
        format_messages(spark, messages), "conv_id"
    ).items():
        entries = json.loads(row["json"])["messages"]
        completed_ids = set()
        for call, result in zip(entries[::2], entries[1::2], strict=True):
            assert completed_ids.issuperset(call["depends_on"]) and (
                result["role"],
                result["id"],
            ) == ("tool", call["id"])
            completed_ids.add(call["id"])
        assert (len(completed_ids), row["problems"]) == (conv_id + 1, [])


def test_reports_all_validation_errors_without_dropping_messages(spark):
    invalid_calls = [
        make_tool_call("loop1", "loop2"),
        make_tool_call("loop2", "loop1"),
        make_tool_call("early", "later"),
        make_tool_call("alien", name="fly"),
    ]
    invalid_calls += [
        make_tool_call("deep", arguments={"depth": 4}),
        make_tool_call("torn", arguments="{oops"),
        make_tool_call("twice"),
        make_tool_call("echo"),
    ]
    messages = [
        make_tool_call_message(
            0, *invalid_calls, make_tool_call("silent"), make_tool_call(None)
        ),
        make_tool_call_message(
            5, make_tool_call("later", "deep"), make_tool_call("twice")
        ),
    ]
    messages += [make_tool_result_message(1, call["id"]) for call in invalid_calls] + [
        make_tool_result_message(6, "later"),
        make_tool_result_message(2, "echo", "again"),
    ]
    messages += [
        make_tool_result_message(7, "nobody"),
        make_tool_result_message(7, None),
        (1, 8, "assistant", None, "{not a list", None),
    ]
    (row,) = format_messages(spark, messages).collect()
    assert (row.n_messages, row.n_calls) == (25, 12)
    assert [tuple(problem) for problem in row.problems] == [
        (None, "malformed_calls"),
        (None, "missing_result"),
        (None, "orphan_result"),
        ("alien", "unknown_tool"),
        ("deep", "invalid_arguments $.depth maximum"),
        ("early", "unknown_dependency"),
        ("echo", "duplicate_result"),
        ("loop1", "dependency_cycle"),
        ("loop2", "dependency_cycle"),
        ("nobody", "orphan_result"),
        ("silent", "missing_result"),
        ("torn", "malformed_arguments"),
        ("twice", "duplicate_call_id"),
    ]


def test_handles_edge_cases_and_splits_long_conversations(spark, either_route):
    long_text = "word " * 200_000
    messages = [
        make_text_message(None, "user", "last"),
        make_text_message(1, None, None),
        make_text_message(1, "user", ""),
        make_text_message(1, "system", long_text),
    ]
    messages += [make_text_message(0, "user", "first")] * 2 + [
        make_text_message(0, "user", "nameless", conv_id=None)
    ]
    parts = format_messages(spark, messages, part_messages=2).collect()
    contents = {
        row[:2]: [entry["content"] for entry in json.loads(row.json)["messages"]]
        for row in parts
    }
    assert contents == {
        (1, 0): ["first", long_text],
        (1, 1): ["", None],
        (1, 2): ["last"],
        (None, 0): ["nameless"],
    }


def test_handles_missing_tool_columns_and_empty_input(spark):
    text_only_df = spark.createDataFrame(
        [make_text_message(0, "user", "Hello")], COLUMNS
    ).drop("tool_calls", "tool_call_id")
    assert (
        format_conversations(text_only_df, {}).first().json
        == '{"messages":[{"content":"Hello","role":"user"}]}'
    )
    assert format_conversations(text_only_df.limit(0), TOOLS).isEmpty()


def test_validates_json_schema_keywords_at_any_depth(spark):
    schema = {
        "type": "object",
        "required": ["name"],
        "additionalProperties": False,
        "properties": {
            "name": {"type": ["string", "null"], "minLength": 2, "pattern": "^[a-z]"},
            "count": {"type": "integer", "exclusiveMinimum": 0},
            "mode": {"enum": ["fast", 1]},
            "either": {
                "anyOf": [{"type": "boolean"}, {"type": "array", "maxItems": 0}]
            },
            "stops": {
                "type": "array",
                "items": {
                    "required": ["at"],
                    "additionalProperties": {"type": "number"},
                },
            },
        },
    }
    cases = {
        '{"name": null, "count": 2.0, "mode": 1, "either": [], "stops": [{"at": 1}]}': [],
        '["name"]': ["$ type"],
        '{"other": 1}': ["$.name required", "$.other additionalProperties"],
        '{"name": "X", "count": "5"}': [
            "$.count type",
            "$.name minLength",
            "$.name pattern",
        ],
        '{"name": 7, "count": -0.5}': [
            "$.count exclusiveMinimum",
            "$.count type",
            "$.name type",
        ],
        '{"name": "ab", "mode": "1", "either": [0]}': ["$.either anyOf", "$.mode enum"],
        '{"name": "ab", "stops": [{"at": "x"}, {}, 3]}': [
            "$.stops[].* type",
            "$.stops[].at required",
        ],
    }
    json_df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert (
        dict(
            json_df.select(
                "text", F.sort_array(find_violations(F.parse_json("text"), schema))
            ).collect()
        )
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(F.col("text"), {"items": {"oneOf": []}})
