import json
import random

import pytest
from pyspark.sql import functions as F

from accountlens.llm.argument_schemas import find_schema_violations
from accountlens.llm.tool_calls import format_conversations
from accountlens.sources.literals import create_small_dataframe
from tests.llm.support import physical_plan

# All chat turns and tools in this file are synthetic test data.
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"x": {"type": "integer"}},
        "required": ["x"],
    },
    "any": {},
}


def make_tool_call(call_id, *dependencies, name="any", **extra_fields):
    return "tool_call", json.dumps(
        {"name": name, "id": call_id, "depends_on": dependencies, **extra_fields}
    )


def result(call_id, content="ok"):
    return "tool", json.dumps({"content": content, "call_id": call_id})


def make_conversation(conv_id, *messages):
    return [(conv_id, turn, *message) for turn, message in enumerate(messages)]


def format_and_collect(spark, rows, **options):
    messages = create_small_dataframe(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    ).repartition(3)
    with_name_collisions = messages.withColumns(
        {name: F.lit("mine") for name in ("json", "call_id", "errors", "part")}
    )
    output = format_conversations(with_name_collisions, TOOLS, **options)
    assert "Python" not in physical_plan(output)
    return output.orderBy("part").collect()


def extract_transcripts(rows):
    transcripts = {}
    for row in rows:
        transcripts.setdefault(row.conv_id, []).extend(json.loads(row.json)["messages"])
    return transcripts


def test_results_follow_their_calls_and_json_is_canonical(spark):
    rows = make_conversation(
        1,
        ("user", 'Say "é"\n'),
        make_tool_call(
            "b",
            "a",
            name="add",
            arguments='{ "x": 2, "a": {"z": null, "b": [1.50, true]} }',
        ),
        result("b", {"sum": 3, "exact": True}),
        make_tool_call("a"),
        ("assistant", "Wait."),
        result("a"),
    )
    (row,) = format_and_collect(spark, rows)
    assert (
        row.conv_id,
        row.part,
        row.n_messages,
        row.n_calls,
        row.errors,
        row.valid,
    ) == (1, 0, 6, 2, [], True)
    assert row.json == (
        '{"messages":[{"content":"Say \\"é\\"\\n","role":"user"},'
        '{"arguments":{},"call_id":"a","name":"any","role":"tool_call"},'
        '{"call_id":"a","content":"ok","name":"any","role":"tool"},'
        '{"arguments":{"a":{"b":[1.5,true],"z":null},"x":2},'
        '"call_id":"b","depends_on":["a"],"name":"add","role":"tool_call"},'
        '{"call_id":"b","content":{"exact":true,"sum":3},"name":"add","role":"tool"},'
        '{"content":"Wait.","role":"assistant"}]}'
    )


def test_reports_each_validation_error_without_dropping_messages(spark):
    cases = {
        "malformed_json": [("tool_call", '{"id": '), ("tool", None), ("tool", "")],
        "missing_id": [("tool", "{}")],
        "repeated_id": [
            make_tool_call("a"),
            make_tool_call("a", arguments={"x": 1}),
            result("a"),
            result("a", "again"),
        ],
        "unknown_tool": [make_tool_call("a", name="divide"), result("a")],
        "malformed_arguments": [make_tool_call("a", arguments="{oops"), result("a")],
        "$.x: type": [
            make_tool_call("a", name="add", arguments={"x": "1"}),
            result("a"),
        ],
        "unknown_dependency": [make_tool_call("a", "elsewhere"), result("a")],
        "unanswered_call": [make_tool_call("elsewhere")],
        "orphan_result": [result("a")],
        "circular_dependency": [
            make_tool_call("a", "b"),
            make_tool_call("b", "a"),
            make_tool_call("c", "c"),
            *map(result, "abc"),
        ],
    }
    rows = [
        row
        for conv_id, messages in enumerate(cases.values())
        for row in make_conversation(conv_id, *messages)
    ]
    actual = {
        row.conv_id: (row.errors, row.valid, row.n_messages)
        for row in format_and_collect(spark, rows)
    }
    assert actual == {
        n: ([error], False, len(messages))
        for n, (error, messages) in enumerate(cases.items())
    }


def test_random_dependencies_are_topologically_sorted_across_parts(spark):
    rng, rows = random.Random(5), []
    for conv_id in range(20):
        num_calls = 3 if conv_id % 2 else 8
        calls = [
            make_tool_call(f"c{n}", *(f"c{m}" for m in range(n) if rng.random() < 0.3))
            for n in range(num_calls)
        ]
        messages = [*calls, *(result(f"c{n}") for n in range(num_calls))]
        rows += make_conversation(conv_id, *rng.sample(messages, len(messages)))
    rows += make_conversation(
        20,
        *(
            message
            for n in range(300)
            for message in (
                make_tool_call(f"c{n}", *[f"c{n - 1}"][:n]),
                result(f"c{n}"),
            )
        ),
    )

    parts = format_and_collect(spark, rows, max_messages=7)
    assert max(row.n_messages for row in parts) == 7 and sum(
        row.n_messages for row in parts
    ) == len(rows)
    assert all(row.valid for row in parts)
    for messages in extract_transcripts(parts).values():
        completed_ids = set()
        for call, response in zip(messages[::2], messages[1::2]):
            assert (call["role"], response["role"], response["call_id"]) == (
                "tool_call",
                "tool",
                call["call_id"],
            )
            assert completed_ids >= set(call.get("depends_on", []))
            completed_ids.add(call["call_id"])


def test_handles_edge_case_rows(spark):
    long_text = "word " * 400_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, 1, None, None),
    ]
    rows += [
        (2, 0, "user", long_text),
        (2, 1, "assistant", ""),
        *make_conversation(None, make_tool_call("a"), result("a")) * 2,
    ]
    transcripts = extract_transcripts(format_and_collect(spark, rows))
    assert [message.get("content") for message in transcripts[1]] == [
        "a",
        "b",
        None,
        "last",
    ]
    assert [message["content"] for message in transcripts[2]] == [long_text, ""]
    assert [
        (message["role"], "errors" in message) for message in transcripts[None]
    ] == [("tool_call", False), ("tool", False)]
    assert format_and_collect(spark, []) == []


def test_validates_json_schema_keywords(spark):
    stop_schema = {"required": ["at"], "additionalProperties": {"type": "number"}}
    schema = {
        "type": "object",
        "required": ["n"],
        "additionalProperties": False,
        "properties": {
            "n": {"type": "integer", "minimum": 1, "exclusiveMaximum": 10},
            "unit": {"enum": ["m", 1, None]},
            "code": {"type": ["string", "null"], "pattern": "^[A-Z]+$", "maxLength": 3},
            "stops": {"type": "array", "minItems": 1, "items": stop_schema},
        },
    }
    cases = {
        '{"n": 2.0, "unit": null, "code": null, "stops": [{"at": 1e3}]}': [],
        '{"n": 1.5, "unit": "1"}': ["$.n: type", "$.unit: enum"],
        '{"n": 10, "code": "abcd"}': [
            "$.code: maxLength",
            "$.code: pattern",
            "$.n: exclusiveMaximum",
        ],
        '{"n": "0", "stops": [], "x": 1}': [
            "$.n: type",
            "$.stops: minItems",
            "$: additionalProperties",
        ],
        '{"stops": [{"at": true}, {}, 3]}': [
            "$.n: required",
            "$.stops[].*: type",
            "$.stops[].at: required",
        ],
        "[]": ["$: type"],
    }
    json_df = create_small_dataframe(spark, [(text,) for text in cases], "text string")
    assert (
        dict(
            json_df.select(
                "text",
                F.sort_array(find_schema_violations(F.parse_json("text"), schema)),
            ).collect()
        )
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_schema_violations(F.parse_json("text"), {"oneOf": []})
