"""Test tool call linking, ordering and validation. All chat turns, tools and arguments are synthetic."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clickcast.distributed.joins import Salting
from clickcast.distributed.workspace import stage
from clickcast.llm.json_values import parse_json_strict, find_schema_violations
from clickcast.llm.tool_calls import TOOL_CALLS_TYPE, link_tool_calls
from tests.llm.made_up import make_df

MESSAGES_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS_TYPE}, tool_call_id string"
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"a": {"type": "number"}},
        "required": ["a"],
    }
}


def call(call_id, *depends_on, name="add", arguments='{"a": 1}'):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on) or None,
    }


def make_tool_call_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def make_tool_result_message(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def collect_linked_messages(spark, messages):
    return (
        link_tool_calls(make_df(spark, messages, MESSAGES_SCHEMA), TOOLS)
        .orderBy("conv_id", "position")
        .collect()
    )


def test_transcript_uses_dependency_order_and_canonical_json(spark):
    non_canonical_json = '{ "z": [1.50, {"y": null, "x": "\\u00e9"}],\n"a": 2.0 }'
    rows = collect_linked_messages(
        spark,
        [
            (1, 0, "user", 'Add "these"\n', None, None),
            make_tool_call_message(
                1,
                1,
                call("sum", "left", "right"),
                call("right", arguments=non_canonical_json),
                call("left"),
            ),
            make_tool_result_message(1, 2, "sum", '{"b": 1, "a": 2}'),
            make_tool_result_message(1, 3, "left", "3 apples"),
            make_tool_result_message(1, 5, "right", "7"),
            (1, 4, "assistant", "Ten.", [], None),
        ],
    )
    assert [row.position for row in rows] == list(range(9)) and not any(
        row.problems for row in rows
    )
    assert [row.json for row in rows] == [
        '{"content":"Add \\"these\\"\\n","role":"user","type":"message"}',
        '{"content":null,"role":"assistant","type":"message"}',
        '{"arguments":{"a":2,"z":[1.5,{"x":"é","y":null}]},"id":"right","name":"add","type":"tool_call"}',
        '{"arguments":{"a":1},"id":"left","name":"add","type":"tool_call"}',
        '{"content":7,"id":"right","name":"add","type":"tool_result"}',
        '{"content":"3 apples","id":"left","name":"add","type":"tool_result"}',
        '{"arguments":{"a":1},"id":"sum","name":"add","type":"tool_call"}',
        '{"content":{"a":2,"b":1},"id":"sum","name":"add","type":"tool_result"}',
        '{"content":"Ten.","role":"assistant","type":"message"}',
    ]


def test_reports_all_validation_errors_without_dropping_rows(spark):
    first_turn_calls = [
        call("a", "b"),
        call("b", "a"),
        call("c", "a"),
        call("d", "later"),
        call(None),
        call("e", name="other"),
    ]
    first_turn_calls += [call("f", arguments="{"), call("g", arguments='{"a": "1"}')]
    messages = [
        make_tool_call_message(1, 1, *first_turn_calls),
        make_tool_call_message(1, 3, call("later", "g"), call("g")),
        make_tool_result_message(1, 0, "later"),
        make_tool_result_message(2, 0, "a"),
    ]
    messages += [make_tool_result_message(1, 2, call_id) for call_id in "abcdefg"] + [
        make_tool_result_message(1, 4, "f", "again"),
        make_tool_result_message(1, 5, None),
    ]
    rows = collect_linked_messages(spark, messages)
    assert len(rows) == 2 + 10 + 11
    assert {
        (row.conv_id, row.turn, row.call_id): row.problems
        for row in rows
        if row.problems
    } == {
        **{(1, 1, call_id): ["dependency cycle"] for call_id in "abc"},
        (1, 1, "d"): ["unknown dependency"],
        (1, 1, None): ["missing id", "no result"],
        (1, 1, "e"): ["unknown tool"],
        (1, 1, "f"): ["invalid json"],
        (1, 1, "g"): ["$.a: type"],
        (1, 3, "g"): ["duplicate id"],
        (1, 0, "later"): ["before its call"],
        (1, 4, "f"): ["duplicate result"],
        (1, 5, None): ["no call"],
        (2, 0, "a"): ["no call"],
    }


def test_topologically_sorts_random_dags_in_long_conversation(spark):
    rng, messages, dependencies = random.Random(0), [], {}
    for turn in range(0, 120, 2):
        call_ids = [f"{turn}-{n}" for n in range(8)]
        dependencies |= {
            call_id: rng.sample(call_ids[:n], rng.randint(0, min(n, 3)))
            for n, call_id in enumerate(call_ids)
        }
        messages.append(
            make_tool_call_message(
                7,
                turn,
                *(
                    call(call_id, *dependencies[call_id])
                    for call_id in rng.sample(call_ids, 8)
                ),
            )
        )
        messages += [
            make_tool_result_message(7, turn + rng.randint(1, 9), call_id)
            for call_id in call_ids
        ]
    rows = collect_linked_messages(spark, messages)
    positions = {(row.kind, row.call_id): row.position for row in rows}
    assert [row.position for row in rows] == list(range(60 * 17))
    for call_id, dependency_ids in dependencies.items():
        assert all(
            positions["result", dependency_id] < positions["call", call_id]
            for dependency_id in dependency_ids
        )
        assert positions["call", call_id] < positions["result", call_id]


def test_salts_null_and_duplicate_call_ids_to_avoid_skew(spark, monkeypatch):
    max_group_sizes, original_deal = [], Salting.deal

    def deal_spy(*arguments):
        salted_df = original_deal(*arguments)
        max_group_sizes.append(
            salted_df.groupBy("key", "salt").count().agg(F.max("count")).first()[0]
        )
        return salted_df

    monkeypatch.setattr(Salting, "deal", deal_spy)
    messages = [make_tool_call_message(1, turn, call("same")) for turn in range(300)]
    messages += [
        make_tool_call_message(1, turn, call(None, "same")) for turn in range(300, 600)
    ]
    messages += [
        make_tool_result_message(1, turn, call_id)
        for turn in range(600, 900)
        for call_id in ("same", None)
    ]
    assert Counter(
        tuple(row.problems) for row in collect_linked_messages(spark, messages)
    ) == {
        (): 602,
        ("duplicate id",): 299,
        ("missing id", "no result"): 300,
        ("duplicate result",): 299,
        ("no call",): 300,
    }
    assert len(max_group_sizes) == 3 and max(max_group_sizes) < 40


def test_texts_are_shuffled_once(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    messages_df = make_df(
        spark,
        [make_tool_call_message(1, 0, call("a")), make_tool_result_message(1, 1, "a")],
        MESSAGES_SCHEMA,
    )
    plan = (
        link_tool_calls(stage(messages_df, "messages"), TOOLS)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    # One of the two exchanges shuffles the message metadata rather than the texts.
    assert plan.count("Exchange hashpartitioning") == 2


def test_handles_nulls_ties_duplicates_long_texts_and_missing_or_extra_columns(spark):
    edge_cases = [
        (None, None, None, None, None, None),
        make_tool_call_message(None, 1, call("a"), None),
        *[make_tool_result_message(None, 2, "a", None)] * 2,
    ]
    assert [
        (row.position, row.kind, row.call_id)
        for row in collect_linked_messages(spark, edge_cases)
    ] == [
        (0, "message", None),
        (1, "message", None),
        (2, "call", "a"),
        (3, "call", None),
        (4, "result", "a"),
    ]
    texts = ["", "x" * 500_000]
    no_tools_df = make_df(
        spark,
        [(1, 0, "user", text, 9) for text in texts],
        "conv_id int, turn int, role string, text string, json int",
    )
    rows = link_tool_calls(no_tools_df, {}).collect()
    assert {row.position for row in rows} == {0, 1} and sorted(
        json.loads(row.json)["content"] for row in rows
    ) == texts
    assert collect_linked_messages(spark, []) == []


def test_validates_values_against_nested_schemas(spark):
    schema = {
        "type": "object",
        "required": ["n"],
        "additionalProperties": False,
        "properties": {
            "n": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
            "tags": {
                "type": "array",
                "maxItems": 2,
                "items": {"type": "string", "pattern": "^[a-z]+$", "minLength": 2},
            },
            "how": {
                "properties": {"mode": {"enum": ["fast", 1]}},
                "additionalProperties": {"type": "boolean"},
            },
        },
    }
    cases = {
        '{"n": 2.0, "tags": ["ab"], "how": {"mode": 1, "x": true}}': [],
        '{"n": null}': [],
        '{"n": 1.5, "other": 1}': ["$: additionalProperties", "$.n: type"],
        '{"n": "20"}': ["$.n: type"],
        '{"n": true}': ["$.n: type"],
        '{"n": 10, "tags": ["a", "B2", 3]}': ["$.n: maximum", "$.tags: maxItems"]
        + ["$.tags[]: minLength", "$.tags[]: pattern", "$.tags[]: type"],
        '{"how": {"mode": "1", "x": 0}}': [
            "$.n: required",
            "$.how.mode: enum",
            "$.how.*: type",
        ],
        '{"n": 1, "tags": null}': ["$.tags: type"],
        "[]": ["$: type"],
    }
    parsed_col = parse_json_strict(col("text"))
    texts_df = make_df(spark, [(text,) for text in cases], "text string")
    assert (
        dict(
            texts_df.select(
                "text", find_schema_violations(parsed_col, schema)
            ).collect()
        )
        == cases
    )
    invalid_json = ["", "{", '{"a": 1} more', "1, 2", "1] [", '{"a": 1, "a": 2}', None]
    assert (
        make_df(spark, [(text,) for text in invalid_json], "text string")
        .filter(parsed_col.isNotNull())
        .collect()
        == []
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_schema_violations(parsed_col, {"items": {"oneOf": []}})
