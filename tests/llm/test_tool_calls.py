"""Test tool call linking, ordering, validation and canonical JSON. All chat turns are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, lit, to_json

from fairlead.llm.json_schema import parse_json_variant, find_schema_violations
from fairlead.llm.tool_calls import (
    TOOL_CALLS_SCHEMA,
    link_tool_calls,
    build_transcripts,
)
from fairlead.operators.frames import literal_frame
from tests.llm.corpus import with_clashing_columns
from tests.support import to_multiset, evaluate_expression, collect_records

SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", 5]},
        "stops": {"type": "array", "maxItems": 2, "items": {"required": ["at"]}},
        "notes": {"additionalProperties": {"type": "boolean"}},
    },
}
TOOLS = {"weather": SCHEMA}
COLUMNS = (
    "conv_id long, turn long, role string, text string,"
    f" tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id string"
)


def make_tool_call(
    call_id, *dependencies, name="weather", arguments='{"city": "Lyon"}'
):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(dependencies),
    }


def make_assistant_turn(conv_id, turn, *calls, text=None):
    return conv_id, turn, "assistant", text, list(calls), None


def make_tool_turn(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def run_link_tool_calls(spark, rows):
    turns_df = literal_frame(spark, rows, COLUMNS).repartition(3)
    return link_tool_calls(with_clashing_columns(turns_df), TOOLS)


def summarize_events(events, conv_id):
    conv_events = sorted(
        (e for e in events if e["conv_id"] == conv_id), key=lambda e: e["position"]
    )
    assert [event["position"] for event in conv_events] == list(range(len(conv_events)))
    return [
        " ".join([event["kind"], str(event["call_id"]), *event["faults"]])
        for event in conv_events
    ]


def test_transcript_matches_handwritten_example(spark):
    noncanonical_json = '{"days":2.0 ,"city":"\\u004eice"}'
    rows = [
        (1, 0, "user", 'Météo "ici"?\n', None, None),
        make_tool_turn(1, 1, "b", "rain"),
        make_assistant_turn(
            1,
            2,
            make_tool_call("b", "a", arguments=noncanonical_json),
            make_tool_call("a"),
            text="Wait",
        ),
        (1, 3, "assistant", "Mixed", None, None),
        make_tool_turn(1, 9, "a", "sun"),
    ]

    def make_call_message(call_id, **arguments):
        tool_call = {"name": "weather", "id": call_id, "arguments": arguments}
        return {"role": "assistant", "tool_call": tool_call}

    expected = [
        {"role": "user", "content": 'Météo "ici"?\n'},
        {"role": "assistant", "content": "Wait"},
        make_call_message("a", city="Lyon"),
        {"role": "tool", "tool_call_id": "a", "content": "sun"},
        make_call_message("b", days=2, city="Nice"),
        {"role": "tool", "tool_call_id": "b", "content": "rain"},
        {"role": "assistant", "content": "Mixed"},
    ]
    canonical_json = json.dumps(
        expected, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert build_transcripts(run_link_tool_calls(spark, rows * 2)).collect() == [
        (1, 0, 7, 2, [], canonical_json)
    ]


def test_reports_all_faults_without_dropping_events(spark):
    rows = [
        make_assistant_turn(
            1,
            0,
            make_tool_call("a", "b"),
            make_tool_call("b", "a"),
            make_tool_call("c", "a"),
            make_tool_call("d", "z"),
            make_tool_call("e", "f"),
        ),
        make_assistant_turn(1, 1, make_tool_call("f", "d")),
        *(make_tool_turn(1, 2, call_id) for call_id in "abcdef"),
        make_assistant_turn(
            2,
            0,
            make_tool_call("a", name="wether"),
            make_tool_call("b", arguments="{"),
            make_tool_call("c", arguments="{}"),
        ),
        make_assistant_turn(2, 1, make_tool_call("a"), make_tool_call(None), None),
        make_tool_turn(2, 2, "a"),
        make_tool_turn(2, 3, "a", "again"),
        make_tool_turn(2, 4, "d"),
    ]
    events = collect_records(run_link_tool_calls(spark, rows))
    assert [
        line for line in summarize_events(events, 1) if line.startswith("call")
    ] == [
        "call d unknown_dependency",
        *(f"call {call_id} cyclic_dependency" for call_id in "eabc"),
        "call f",
    ]
    assert summarize_events(events, 2) == [
        "call a unknown_tool",
        "result a",
        "call b malformed_arguments missing_result",
        "call c $.city: required missing_result",
        "call a repeated_call_id",
        "call None missing_result",
        "call None malformed_arguments unknown_tool missing_result",
        "result a repeated_result",
        "result d orphan_result",
    ]
    assert all(json.loads(event["json"]) for event in events)


def test_calls_with_random_dependencies_are_topologically_sorted(spark):
    rng, dependencies, rows = random.Random(0), {}, []
    for conv_id in range(20):
        call_ids = [f"{conv_id}-{i}" for i in range(30)]
        for index, call_id in enumerate(call_ids):
            dependencies[call_id] = rng.sample(
                call_ids[:index], min(index, rng.randint(0, 3))
            )
        rows.append(
            make_assistant_turn(
                conv_id,
                1,
                *(
                    make_tool_call(call_id, *dependencies[call_id])
                    for call_id in rng.sample(call_ids, 30)
                ),
            )
        )
        rows += [
            make_tool_turn(conv_id, rng.randrange(5_000), call_id)
            for call_id in call_ids
        ]
    events = collect_records(run_link_tool_calls(spark, rows))
    positions = {
        (event["kind"], event["call_id"]): event["position"] for event in events
    }
    assert not any(event["faults"] for event in events)
    for call_id, dependency_ids in dependencies.items():
        assert positions["result", call_id] == positions["call", call_id] + 1
        assert all(
            positions["result", dependency_id] < positions["call", call_id]
            for dependency_id in dependency_ids
        )


def test_long_conversation_is_split_into_parts_in_turn_order(spark):
    columns = "1 AS conv_id", "id AS turn", "'user' AS role", "string(id) AS text"
    turns_df = spark.range(-1_500, 3_500).selectExpr(*columns)
    parts = (
        build_transcripts(link_tool_calls(turns_df, TOOLS), part_events=2_000)
        .orderBy("part")
        .collect()
    )
    assert [part.n_events for part in parts] == [2_000, 2_000, 1_000]
    contents = [
        int(event["content"]) for part in parts for event in json.loads(part.json)
    ]
    assert contents == list(range(-1_500, 3_500))


def test_handles_nulls_long_text_empty_input_and_tied_turns(spark):
    long_text = "x" * 2_000_000
    events_df = run_link_tool_calls(
        spark, [(None,) * 6, (None, 5, "user", long_text, [], None)]
    )
    assert to_multiset(events_df.select("conv_id", "position", "json")) == to_multiset(
        [
            (None, 0, f'{{"content":"{long_text}","role":"user"}}'),
            (None, 1, '{"content":"","role":"unknown"}'),
        ]
    )
    assert build_transcripts(run_link_tool_calls(spark, [])).count() == 0
    tied_turns = [(1, 0, "user", text, None, None) for text in "abcdef"]
    forward_df, reversed_df = (
        build_transcripts(run_link_tool_calls(spark, rows))
        for rows in (tied_turns, tied_turns[::-1])
    )
    assert forward_df.collect() == reversed_df.collect()


def test_validates_json_schema_keywords(spark):
    expected = {
        '{"city":"Lyon","days":7.0,"unit":5,"stops":[{"at":null},3],"notes":{"a":true}}': [],
        '{"city":"Lyon","days":null}': [],
        '{"city":"x"}': ["$.city: minLength", "$.city: pattern"],
        '{"city":null,"days":"3"}': ["$.city: type", "$.days: type"],
        '{"city":"Ax","days":7.5,"unit":"5"}': [
            "$.days: maximum",
            "$.days: type",
            "$.unit: enum",
        ],
        '{"city":"Lyon","stops":[{},{},{}]}': [
            "$.stops: maxItems",
            "$.stops[].at: required",
        ],
        '{"city":"Lyon","days":0,"notes":{"a":1}}': [
            "$.days: minimum",
            "$.notes.*: type",
        ],
        '{"City":"Lyon"}': ["$.city: required", "$: additionalProperties"],
        "[]": ["$: type"],
        "null": ["$: type"],
    }
    assert (
        evaluate_expression(
            spark,
            find_schema_violations(parse_json_variant(col("x")), SCHEMA),
            expected,
        )
        == expected
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_schema_violations(lit(None), {"oneOf": []})


def test_canonicalizes_json_and_returns_null_for_invalid_input(spark):
    expected = {
        ' { "b" : [1e2, 100.0, 0.50], "a": {"z": null, "\\u00e9": "\\/"} }': (
            '{"a":{"z":null,"é":"/"},"b":[100,100,0.5]}'
        ),
        '{"a":1,"a":2}': None,
        '{"a":1} trailing': None,
        '{"a":1},{"a":2}': None,
        '{"a":1}]': None,
        "": None,
    }
    assert (
        evaluate_expression(spark, to_json(parse_json_variant(col("x"))), expected)
        == expected
    )
